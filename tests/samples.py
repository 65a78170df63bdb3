"""Synthetic test inputs: small tables, and binary files built directly from their format specifications."""

from __future__ import annotations

import io
import struct
import zipfile
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landlattice.operators.geometry import geometry_from_wkt
from landlattice.sources.datasets import DATASETS


def make_df(spark, rows, schema: str):
    """Create a DataFrame from tuples via Arrow."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def shapes(spark, wkts, id_col: str = "id", srid: int | None = None):
    """Parse WKT strings into a geometry DataFrame with sequential IDs starting at 0."""
    return geometry_from_wkt(
        make_df(spark, enumerate(wkts), f"{id_col} bigint, text string"), "text", srid
    ).drop("text")


def write_datasets(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Unspecified tables are empty."""
    for name, dataset in DATASETS.items():
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []),
            to_arrow_schema(StructType.fromDDL(dataset.schema)),
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_files(folder: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def make_square(west, south, size) -> np.ndarray:
    """Return a square ring with counter-clockwise winding."""
    return np.array([(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)], float) * size + (
        west,
        south,
    )


def make_star(rng, centre, radius: float, num_vertices: int) -> np.ndarray:
    """Return a concave ring with random winding and vertices ``radius / 2`` to ``radius`` from ``centre``."""
    z = (
        radius
        * rng.uniform(0.5, 1, num_vertices)
        * np.exp(2j * np.pi * np.arange(num_vertices) / num_vertices)
    )
    ring = np.column_stack([z.real, z.imag])[[*range(num_vertices), 0]] + centre
    return ring[:: rng.choice([1, -1])]


def _format_ring(ring) -> str:
    return "(" + ", ".join(f"{x!r} {y!r}" for x, y in np.asarray(ring).tolist()) + ")"


def line_text(*lines) -> str:
    return f"MULTILINESTRING ({', '.join(map(_format_ring, lines))})"


def to_multipolygon_wkt(*polygons) -> str:
    return (
        "MULTIPOLYGON ("
        + ", ".join(
            f"({', '.join(map(_format_ring, polygon))})" for polygon in polygons
        )
        + ")"
    )


def build_zip(
    members: dict[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def encode_ring_record(shape_type: int, rings) -> bytes:
    offsets = np.cumsum([0, *map(len, rings)])
    header = struct.pack(
        f"<i4d2i{len(rings)}i",
        shape_type,
        0,
        0,
        0,
        0,
        len(rings),
        offsets[-1],
        *offsets[:-1],
    )
    return header + np.concatenate(rings).astype("<f8").tobytes()


def build_shapefile(
    stem: str,
    fields: list[tuple],
    records: list[tuple],
    encoding: str = "UTF-8",
    bounds=(0, 0, 0, 0),
) -> dict[str, bytes]:
    """Build the component files of a shapefile, keyed by file name.

    Fields are (name, type, width, decimals). Records are (is_deleted, shape bytes, one string per field).
    """
    header = struct.pack(">i32x", 9994) + struct.pack("<4d32x", *bounds)
    shp, shx = header, header
    dbf = struct.pack(
        "<4xIHH20x",
        len(records),
        33 + 32 * len(fields),
        1 + sum(field[2] for field in fields),
    )
    dbf += (
        b"".join(
            struct.pack("<11sc4xBB14x", name.encode(), field_type.encode(), *size)
            for name, field_type, *size in fields
        )
        + b"\r"
    )
    for record_number, (is_deleted, shape, *values) in enumerate(records, 1):
        shx += struct.pack(">2i", len(shp) // 2, len(shape) // 2)
        shp += struct.pack(">2i", record_number, len(shape) // 2) + shape
        dbf += (b"*" if is_deleted else b" ") + b"".join(
            v.encode(encoding).ljust(f[2]) for v, f in zip(values, fields)
        )
    return {
        f"{stem}.shp": shp,
        f"{stem}.shx": shx,
        f"{stem}.dbf": dbf,
        f"{stem}.cpg": encoding.encode(),
    }


def build_geotiff(
    cells,
    order="<",
    block=(4, None),
    deflate=False,
    predictor=1,
    srid=7899,
    no_data=None,
    corner=(0, 0),
    big=False,
):
    """Build a GeoTIFF with 10 m cells. ``block`` is (rows, columns) for tiles or (rows, None) for strips."""
    (height, width), (block_height, tile_width) = cells.shape, block
    block_width, blocks = tile_width or width, []
    padded = (
        np.pad(cells, ((0, -height % block_height), (0, -width % block_width)))
        if tile_width
        else cells
    )
    for block_row, block_col in np.ndindex(
        -(-height // block_height), -(-width // block_width)
    ):
        values = padded[block_row * block_height :, block_col * block_width :][
            :block_height, :block_width
        ].copy()
        bits = values.view(f"u{cells.itemsize}")
        if predictor == 3:
            bits = (
                bits.byteswap()
                .view("u1")
                .reshape(*values.shape, -1)
                .transpose(0, 2, 1)
                .reshape(len(values), -1)
            )
        if predictor > 1:
            bits = np.diff(bits, prepend=bits.dtype.type(0))
        data = bits.astype(bits.dtype.newbyteorder(order)).tobytes()
        blocks.append(zlib.compress(data) if deflate else data)

    data_offset = 4096
    byte_counts = list(map(len, blocks))
    offsets = np.cumsum([data_offset, *byte_counts[:-1]]).tolist()
    tags = {
        256: [width],
        257: [height],
        258: [8 * cells.itemsize],
        259: [8 if deflate else 1],
        317: [predictor],
    }
    tags |= (
        {322: [tile_width], 323: [block_height], 324: offsets, 325: byte_counts}
        if tile_width
        else {273: offsets, 278: [block_height], 279: byte_counts}
    )
    tags |= {339: [" uif".index(cells.dtype.kind)]} | (
        {34735: [1, 1, 0, 1, 3072, 0, 1, srid]} if srid else {}
    )
    fields = {tag: (4, "I", values) for tag, values in tags.items()}
    if corner:
        fields |= {
            33550: (12, "d", [10, 10, 0]),
            33922: (12, "d", [0, 0, 0, *corner, 0]),
        }
    if no_data:
        fields[42113] = (2, "B", f"{no_data}\0".encode())

    word = struct.Struct(order + ("Q" if big else "I"))
    header = (b"II" if order == "<" else b"MM") + (
        struct.pack(order + "3H2Q", 43, 8, 0, 16, len(fields))
        if big
        else struct.pack(order + "HIH", 42, 8, len(fields))
    )
    overflow = b""
    for tag, (field_type, format_char, values) in sorted(fields.items()):
        data = struct.pack(f"{order}{len(values)}{format_char}", *values)
        if len(data) > word.size:
            data, overflow = word.pack(512 + len(overflow)), overflow + data
        header += (
            struct.pack(order + "2H", tag, field_type)
            + word.pack(len(values))
            + data.ljust(word.size, b"\0")
        )
    return (header.ljust(512, b"\0") + overflow).ljust(data_offset, b"\0") + b"".join(
        blocks
    )
