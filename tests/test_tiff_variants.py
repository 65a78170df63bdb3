"""Tests for TIFF compression from third-party encoders and for pixel-centre (PixelIsPoint) tie points."""

import io
import struct

import numpy as np
import pyarrow as pa
import pytest

from landlattice.kernels import tiff
from landlattice.kernels.decompression import decompress


def encode_tiff_with_java(spark, pixels: np.ndarray, compression: str) -> bytes:
    """Encode pixels as a non-georeferenced TIFF using Java's ImageIO."""
    java, imageio, (height, width) = (
        spark._jvm.java,
        spark._jvm.javax.imageio,
        pixels.shape,
    )
    source_tiff = tiff.encode(
        pixels, tiff.Grid(7899, width, height, 0, 0, 1, -1), no_data=0
    )
    image = imageio.ImageIO.read(java.io.ByteArrayInputStream(source_tiff))
    output_buffer = java.io.ByteArrayOutputStream()
    stream = imageio.stream.MemoryCacheImageOutputStream(output_buffer)

    def invoke(interface: str, method_name: str, target, *args):
        """Invoke a method by reflection on a public type, because the encoder's classes are not exported."""
        methods = java.lang.Class.forName(interface).getMethods()
        method = next(
            m
            for m in methods
            if m.getName() == method_name and m.getParameterCount() == len(args)
        )
        java_args = spark.sparkContext._gateway.new_array(java.lang.Object, len(args))
        for i, arg in enumerate(args):
            java_args[i] = arg
        return method.invoke(target, java_args)

    writer = invoke(
        "java.util.Iterator",
        "next",
        imageio.ImageIO.getImageWritersByFormatName("tiff"),
    )
    params = invoke("javax.imageio.ImageWriter", "getDefaultWriteParam", writer)
    invoke(
        "javax.imageio.ImageWriteParam",
        "setCompressionMode",
        params,
        imageio.ImageWriteParam.MODE_EXPLICIT,
    )
    invoke("javax.imageio.ImageWriteParam", "setCompressionType", params, compression)
    invoke("javax.imageio.ImageWriter", "setOutput", writer, stream)
    invoke(
        "javax.imageio.ImageWriter",
        "write",
        writer,
        None,
        imageio.IIOImage(image, None, None),
        params,
    )
    stream.close()
    return bytes(output_buffer.toByteArray())


@pytest.mark.parametrize("compression, scheme", [("LZW", 5), ("PackBits", 32773)])
def test_reads_tiffs_compressed_by_imageio(spark, monkeypatch, compression, scheme):
    # Random rows fill the LZW code table several times per strip, and constant rows produce maximum-length runs.
    pixels = (
        np.random.default_rng(0)
        .integers(0, [[256]] * 16 + [[3]] * 16 + [[1]] * 9, (41, 2000))
        .astype("u1")
    )
    content = encode_tiff_with_java(spark, pixels, compression)
    assert struct.pack(">HHIH", 259, 3, 1, scheme) in content
    monkeypatch.setattr(
        tiff.Image, "_read_grid", lambda self: tiff.Grid(None, 2000, 41, 0, 0, 1, -1)
    )
    image = tiff.Image(io.BytesIO(content))
    assert np.array_equal(image.read_rows(0, 41), pixels)
    assert np.array_equal(
        image.read_window(range(3, 35), range(70, 90)), pixels[3:35, 70:90]
    )


def test_decompresses_zstandard():
    assert (
        decompress(50000, pa.compress(b"cells" * 999, "zstd", asbytes=True), 4000)
        == b"cells" * 800
    )


# The corrupt blocks are synthetic.
@pytest.mark.parametrize(
    "scheme, data",
    [
        (5, b"\x80\x7f\xff"),
        (5, b"\x80\x0b\x60"),
        (32773, b"\x09ab"),
        (50000, b"no frame"),
        (7, b""),
    ],
)
def test_rejects_corrupt_and_unsupported_blocks(scheme, data):
    with pytest.raises(ValueError):
        decompress(scheme, data, 10)


def test_pixel_is_point_shifts_origin_by_half_a_pixel():
    content = tiff.encode(
        np.ones((2, 2), "u1"), tiff.Grid(7899, 2, 2, 100, 200, 10, -30), no_data=0
    )
    pixel_is_area, pixel_is_point = (
        struct.pack("<4H", 1025, 0, 1, raster_type) for raster_type in (1, 2)
    )
    assert tiff.Image(io.BytesIO(content)).grid[3:5] == (100, 200)
    assert tiff.Image(io.BytesIO(content.replace(pixel_is_area, pixel_is_point))).grid[
        3:5
    ] == (95, 215)
