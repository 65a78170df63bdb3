"""Single-band, north-up GeoTIFF support: header parsing, windowed reads and a minimal writer."""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Collection
from functools import cached_property
from typing import BinaryIO, NamedTuple

import numpy as np

from landlattice.kernels.decompression import decompress
from landlattice.sources.files import read_range

# TIFF and GeoTIFF tag numbers.
_WIDTH = 256
_HEIGHT = 257
_BITS = 258
_COMPRESSION = 259
_PHOTOMETRIC = 262
_STRIP_OFFSETS = 273
_SAMPLES = 277
_STRIP_ROWS = 278
_STRIP_BYTES = 279
_PREDICTOR = 317
_TILE_WIDTH = 322
_TILE_HEIGHT = 323
_TILE_OFFSETS = 324
_TILE_BYTES = 325
_SAMPLE_FORMAT = 339
_PIXEL_SCALE = 33550
_TIE_POINT = 33922
_GEO_KEYS = 34735
_NO_DATA = 42113

# GeoTIFF key numbers.
_MODEL_TYPE = 1024
_RASTER_TYPE = 1025
_GEOGRAPHIC_SYSTEM = 2048
_PROJECTED_SYSTEM = 3072

# Maps TIFF field types to NumPy dtypes. Rationals are left as raw bytes.
_FIELD_TYPES = {
    1: "u1",
    2: "S1",
    3: "u2",
    4: "u4",
    5: "V8",
    6: "i1",
    7: "V1",
    8: "i2",
    9: "i4",
    10: "V8",
    11: "f4",
    12: "f8",
    16: "u8",
}
_PLAIN, _DEFLATE = 1, 8

# RasterPixelIsPoint: the tie point is a cell's centre rather than its corner. Common in elevation models.
_PIXEL_IS_POINT = 2

# Exceptions raised when reading a corrupt or unsupported file.
CORRUPT_FILE_ERRORS = (
    ValueError,
    LookupError,
    TypeError,
    ArithmeticError,
    struct.error,
    zlib.error,
)


class Grid(NamedTuple):
    """Raster size and georeferencing. ``x0, y0`` is the outer upper-left corner, and ``dy`` is negative."""

    srid: int | None
    width: int
    height: int
    x0: float
    y0: float
    dx: float
    dy: float


class Image:
    """Reader for the first image in a classic TIFF or BigTIFF file. Only the header is read on construction."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        header = read_range(stream, 0, 16)
        if header[:4] not in (b"II*\0", b"MM\0*", b"II+\0", b"MM\0+"):
            raise ValueError("not a TIFF file")
        byte_order = self._order = "<" if header[:2] == b"II" else ">"
        offset_fmt, count_fmt = (
            struct.Struct(byte_order + code)
            for code in ("QQ" if b"+" in header[:4] else "IH")
        )
        entry_fmt = struct.Struct(
            f"{byte_order}HH{offset_fmt.format[1]}{offset_fmt.size}s"
        )
        (ifd_offset,) = offset_fmt.unpack_from(header, offset_fmt.size)
        (n_entries,) = count_fmt.unpack(read_range(stream, ifd_offset, count_fmt.size))
        self._tags = {}
        for tag, field_type, count, value in entry_fmt.iter_unpack(
            read_range(stream, ifd_offset + count_fmt.size, n_entries * entry_fmt.size)
        ):
            if field_type in _FIELD_TYPES:
                dtype = np.dtype(byte_order + _FIELD_TYPES[field_type])
                size = count * dtype.itemsize
                data = (
                    value[:size]
                    if size <= offset_fmt.size
                    else read_range(stream, *offset_fmt.unpack(value), size)
                )
                self._tags[tag] = np.frombuffer(data, dtype)
        self.grid = self._read_grid()

    def _number(self, tag: int, default: int | None = None) -> int:
        if tag not in self._tags and default is None:
            raise ValueError(f"tag {tag} is missing")
        return int(self._tags.get(tag, [default])[0])

    def _read_grid(self) -> Grid:
        if _PIXEL_SCALE not in self._tags or _TIE_POINT not in self._tags:
            raise ValueError("no pixel scale or tie point")
        (dx, dy), (col, row, _, x, y) = (
            self._tags[_PIXEL_SCALE][:2].tolist(),
            self._tags[_TIE_POINT][:5].tolist(),
        )
        if not (dx > 0 and dy > 0 and math.isfinite(x + y + dx + dy + col + row)):
            raise ValueError("not a north-up grid")
        key_entries = self._tags.get(_GEO_KEYS, np.empty(0))[4:].reshape(-1, 4).tolist()
        geo_keys = {
            key: value for key, location, _, value in key_entries if location == 0
        }
        srid = geo_keys.get(_PROJECTED_SYSTEM, geo_keys.get(_GEOGRAPHIC_SYSTEM))
        width = self._number(_WIDTH)
        height = self._number(_HEIGHT)
        if min(width, height) < 1 or max(width, height, srid or 0) >= 1 << 31:
            raise ValueError("impossible size or coordinate system")
        if geo_keys.get(_RASTER_TYPE) == _PIXEL_IS_POINT:
            col, row = col + 0.5, row + 0.5
        return Grid(
            srid and int(srid), width, height, x - col * dx, y + row * dy, dx, -dy
        )

    @property
    def block_shape(self) -> tuple[int, int]:
        """The shape of a strip or tile, as ``(rows, columns)``."""
        if _TILE_OFFSETS in self._tags:
            return self._number(_TILE_HEIGHT), self._number(_TILE_WIDTH)
        return (
            min(self._number(_STRIP_ROWS, self.grid.height), self.grid.height),
            self.grid.width,
        )

    @cached_property
    def _blocks(self) -> np.ndarray:
        """The byte offset and size of each strip or tile, indexed by block row and column."""
        if self._number(_SAMPLES, 1) != 1:
            raise ValueError("more than one band")
        tags = (
            (_TILE_OFFSETS, _TILE_BYTES)
            if _TILE_OFFSETS in self._tags
            else (_STRIP_OFFSETS, _STRIP_BYTES)
        )
        ny, nx = (
            -(-n_cells // side)
            for n_cells, side in zip(
                (self.grid.height, self.grid.width), self.block_shape
            )
        )
        return (
            np.column_stack([self._tags[tag][: ny * nx] for tag in tags])
            .astype(int)
            .reshape(ny, nx, 2)
        )

    def require_system(self, srids: Collection[int]) -> None:
        if self.grid.srid not in srids:
            raise ValueError(
                f"in EPSG:{self.grid.srid}, which is not among the wanted coordinate systems"
            )

    def require_all_blocks(self) -> None:
        """Raise if the file is truncated. Checks the file length without reading any cells."""
        read_range(self._stream, int(self._blocks.sum(axis=2).max()), 0)

    def read_window(self, rows: range, cols: range) -> np.ndarray:
        """Read a window of cells as float64, with NaN for no-data. Only overlapping strips or tiles are read."""
        (height, width), block_rows = self.block_shape, []
        for block_y in range(rows.start // height, -(-rows.stop // height)):
            local_rows = range(
                max(rows.start - block_y * height, 0),
                min(rows.stop - block_y * height, height),
            )
            blocks = self._blocks[
                block_y, cols.start // width : -(-cols.stop // width)
            ].tolist()
            block_rows.append(
                np.hstack(
                    [
                        self._read_block(offset, size, local_rows, width)
                        for offset, size in blocks
                    ]
                )
            )
        raw_cells = np.vstack(block_rows)[:, cols.start % width :][:, : len(cols)]
        with np.errstate(invalid="ignore", over="ignore"):
            return np.where(
                raw_cells == self._no_data(), np.nan, raw_cells.astype(float)
            )

    def read_rows(self, start: int, stop: int) -> np.ndarray:
        return self.read_window(range(start, stop), range(self.grid.width))

    def _read_block(
        self, offset: int, size: int, rows: range, width: int
    ) -> np.ndarray:
        sample_bytes = self._number(_BITS) // 8
        dtype = np.dtype(f"{'uif'[self._number(_SAMPLE_FORMAT, 1) - 1]}{sample_bytes}")
        start = rows.start * width * sample_bytes
        end = rows.stop * width * sample_bytes
        compression = self._number(_COMPRESSION, _PLAIN)
        predictor = self._number(_PREDICTOR, 1)
        if compression == _PLAIN:
            read_range(self._stream, offset + size, 0)
            data = read_range(self._stream, offset + start, min(end, size) - start)
        else:
            data = decompress(compression, read_range(self._stream, offset, size), end)[
                start:
            ]
        if predictor == 3:
            byte_planes = (
                np.frombuffer(data, "u1")
                .reshape(len(rows), -1)
                .cumsum(axis=1, dtype="u1")
            )
            interleaved = (
                byte_planes.reshape(len(rows), sample_bytes, width)
                .transpose(0, 2, 1)
                .copy()
            )
            return interleaved.view(dtype.newbyteorder(">"))[..., 0]
        bits = (
            np.frombuffer(data, f"{self._order}u{sample_bytes}")
            .reshape(len(rows), width)
            .astype(f"u{sample_bytes}")
        )
        return (bits.cumsum(axis=1, dtype=bits.dtype) if predictor == 2 else bits).view(
            dtype
        )

    def _no_data(self) -> float:
        try:
            return float(self._tags[_NO_DATA].tobytes().rstrip(b"\0"))
        except (KeyError, ValueError):
            return math.nan


def encode(
    cells: np.ndarray,
    grid: Grid,
    no_data: int,
    is_geographic: bool = False,
    strip_rows: int = 64,
) -> bytes:
    """Encode ``cells`` as a little-endian, Deflate-compressed GeoTIFF, preserving their data type."""
    raster = cells.astype(cells.dtype.newbyteorder("<"))
    strips = [
        zlib.compress(raster[row : row + strip_rows].tobytes(), 1)
        for row in range(0, grid.height, strip_rows)
    ]
    strip_sizes = [len(strip) for strip in strips]
    model_type, crs_key = (
        (2, _GEOGRAPHIC_SYSTEM) if is_geographic else (1, _PROJECTED_SYSTEM)
    )
    tags = {
        _WIDTH: (4, [grid.width]),
        _HEIGHT: (4, [grid.height]),
        _BITS: (3, [8 * cells.itemsize]),
        _COMPRESSION: (3, [_DEFLATE]),
        _PHOTOMETRIC: (3, [1]),
        _STRIP_OFFSETS: (4, np.cumsum([8, *strip_sizes[:-1]])),
        _SAMPLES: (3, [1]),
        _STRIP_ROWS: (4, [strip_rows]),
        _STRIP_BYTES: (4, strip_sizes),
        _SAMPLE_FORMAT: (3, ["uif".index(cells.dtype.kind) + 1]),
        _PIXEL_SCALE: (12, [grid.dx, -grid.dy, 0]),
        _TIE_POINT: (12, [0, 0, 0, grid.x0, grid.y0, 0]),
        _GEO_KEYS: (
            3,
            [
                1,
                1,
                0,
                3,
                _MODEL_TYPE,
                0,
                1,
                model_type,
                _RASTER_TYPE,
                0,
                1,
                1,
                crs_key,
                0,
                1,
                grid.srid,
            ],
        ),
        _NO_DATA: (2, list(f"{no_data}\0")),
    }
    body = bytearray(b"".join(strips))
    ifd = struct.pack("<H", len(tags))
    body += bytes(len(body) % 2)
    for tag, (field_type, values) in tags.items():
        data = np.array(values, "<" + _FIELD_TYPES[field_type]).tobytes()
        if len(data) > 4:
            offset = 8 + len(body)
            body += data + bytes(len(data) % 2)
            data = struct.pack("<I", offset)
        ifd += struct.pack("<HHI4s", tag, field_type, len(values), data)
    return b"II*\0" + struct.pack("<I", 8 + len(body)) + body + ifd + bytes(4)
