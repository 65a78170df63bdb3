"""Reader for point feature classes in file geodatabases (version 10), split across tasks by row range.

A geodatabase is a ``.gdb`` directory of numbered tables. Each has a ``.gdbtable`` file of rows and a
``.gdbtablx`` file of row offsets, and table 1 is the system catalog. The format has no official
specification; this reader follows its public description. Lines, polygons, rasters and compressed
tables are rejected as unsupported.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator
from fnmatch import fnmatchcase
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landlattice.execution import with_columns, repartition_for_compute, materialize
from landlattice.functions.sql import quoted
from landlattice.kernels.batches import (
    expand_batches,
    expand_ranges,
    flat_map_rows,
    counts_to_offsets,
)
from landlattice.kernels.columns import (
    to_binary_array,
    decode_strings,
    cast_or_null,
    read_values_at,
)
from landlattice.sources.files import open_file, qualify_path, read_range
from landlattice.sources.layers import LoadResult

_ROWS_PER_SPLIT = 100_000
_BATCH_ROWS = 16_384

# Reads are coalesced for rows that start within this many bytes of each other.
_MAX_GAP_BYTES = 2048

# Raised by corrupt or incomplete geodatabases.
_READ_ERRORS = (ValueError, LookupError, struct.error, FileNotFoundError)

# Field type codes. Fixed-width numeric types map to their struct format and Spark SQL type.
_TEXT = 4
_DATE_TIME = 5
_OBJECT_ID = 6
_SHAPE = 7
_BINARY = 8
_GUID = 10
_GLOBAL_ID = 11
_XML = 12
_NUMERIC_TYPES = {
    0: ("<h", "smallint"),
    1: ("<i", "int"),
    2: ("<f", "float"),
    3: ("<d", "double"),
    13: ("<q", "bigint"),
}
_NON_NUMERIC_TYPES = {
    _TEXT: "string",
    _XML: "string",
    _GUID: "string",
    _GLOBAL_ID: "string",
    _BINARY: "binary",
    _DATE_TIME: "timestamp_ntz",
}
_EPOCH = np.datetime64("1899-12-30")

# The first three groups of a GUID are little-endian.
_GUID_ORDER = [3, 2, 1, 0, 5, 4, 7, 6, *range(8, 16)]

# Attributes are passed to Spark as one of these Arrow types, then cast to the target type if it differs.
_ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "double": pa.float64()}


class _Cursor(io.BytesIO):
    def number(self, fmt: str):
        return struct.unpack(fmt, self.read(struct.calcsize(fmt)))[0]

    def varint(self) -> int:
        value = shift = 0
        while (byte := self.read(1)[0]) & 0x80:
            value |= (byte & 0x7F) << shift
            shift += 7
        return value | byte << shift

    def name(self) -> str:
        return self.read(2 * self.number("B")).decode("utf-16-le")


class _Field(NamedTuple):
    name: str
    kind: int
    is_nullable: bool

    @property
    def sql_type(self) -> str:
        if self.kind == _SHAPE:
            return "struct<x: double, y: double>"
        return (
            _NUMERIC_TYPES[self.kind][1]
            if self.kind in _NUMERIC_TYPES
            else _NON_NUMERIC_TYPES[self.kind]
        )


class _Table:
    """A geodatabase table. The constructor reads only the index and table headers."""

    def __init__(self, folder: str, number: int):
        self._stem = f"{folder}/a{number:08x}"
        with open_file(f"{self._stem}.gdbtablx") as index_file, open_file(
            f"{self._stem}.gdbtable"
        ) as table_file:
            version, num_blocks, self.slots, self._offset_bytes = struct.unpack(
                "<4i", read_range(index_file, 0, 16)
            )
            if version != 3:
                raise ValueError(
                    f"{self._stem}: table version {version} is not supported"
                )
            self._blocks = self._stored_blocks(index_file, num_blocks)
            expected_size, fields_offset = struct.unpack(
                "<2q", read_range(table_file, 24, 16)
            )
            if expected_size != table_file.seek(0, io.SEEK_END):
                raise ValueError(
                    f"{self._stem}: the table does not have its stated size"
                )
            self.fields = list(
                self._read_fields(
                    _Cursor(_read_length_prefixed_record(table_file, fields_offset))
                )
            )

    def _stored_blocks(self, index_file: BinaryIO, num_blocks: int) -> dict[int, int]:
        """Map each block of 1,024 row offsets to its file position. A trailing bitmap identifies omitted blocks."""
        trailer_offset = 16 + 1024 * num_blocks * self._offset_bytes
        num_words = (
            struct.unpack("<i", read_range(index_file, trailer_offset, 4))[0]
            if num_blocks
            else 0
        )
        bitmap = (
            int.from_bytes(
                read_range(index_file, trailer_offset + 16, 4 * num_words), "little"
            )
            if num_words
            else (1 << num_blocks) - 1
        )
        present_blocks = (
            block for block, bit in enumerate(reversed(f"{bitmap:b}")) if bit == "1"
        )
        return {
            block: 16 + 1024 * i * self._offset_bytes
            for i, block in enumerate(present_blocks)
        }

    def _read_fields(self, header: _Cursor) -> Iterator[_Field]:
        version = header.number("<i")
        layer_flags = header.number("<I")
        num_fields = header.number("<H")
        if version < 4 or layer_flags & 0xFF > 1:
            raise ValueError(
                f"{self._stem}: only point layers of version 10 are supported"
            )
        self._encoding = "utf-8" if layer_flags & 0x100 else "utf-16-le"
        for _ in range(num_fields):
            name = header.name()
            _alias = header.name()
            field_type = header.number("B")
            if field_type not in (
                *_NUMERIC_TYPES,
                *_NON_NUMERIC_TYPES,
                _OBJECT_ID,
                _SHAPE,
            ):
                raise ValueError(
                    f"{self._stem}: field {name} has unsupported type {field_type}"
                )
            _width = header.read(4 if field_type == _TEXT else 1)
            flags = header.number("B")
            if field_type == _SHAPE:
                self._read_point_frame(
                    header,
                    has_z=bool(layer_flags >> 31),
                    has_m=bool(layer_flags >> 30 & 1),
                )
            elif field_type in (*_NUMERIC_TYPES, _TEXT, _DATE_TIME):
                header.read(header.varint())
            if field_type != _OBJECT_ID:
                yield _Field(name, field_type, bool(flags & 1))

    def _read_point_frame(self, header: _Cursor, has_z: bool, has_m: bool) -> None:
        """Read the XY origin and scale. Skip the CRS definition, tolerances, extent and spatial index grid sizes."""
        header.read(header.number("<H"))
        num_extra_dims = (header.number("B") & 6).bit_count()
        self._origin, self._scale = (
            header.number("<d"),
            header.number("<d"),
        ), header.number("<d")
        header.read(8 * (3 * num_extra_dims + 5 + 2 * (has_z + has_m)) + 1)
        header.read(8 * header.number("<I"))

    def _offsets(self, slots: range) -> tuple[np.ndarray, np.ndarray]:
        """Return the object IDs and byte offsets of the non-deleted rows in a range of slots."""
        first_block = slots.start // 1024
        offset_bytes = self._offset_bytes
        padded = np.zeros((-(-slots.stop // 1024) - first_block, 1024, 8), np.uint8)
        with open_file(f"{self._stem}.gdbtablx") as index_file:
            for block in self._blocks.keys() & range(
                first_block, first_block + len(padded)
            ):
                data = read_range(index_file, self._blocks[block], 1024 * offset_bytes)
                padded[block - first_block, :, :offset_bytes] = np.frombuffer(
                    data, np.uint8
                ).reshape(1024, offset_bytes)
        offsets = padded.view("<i8").ravel()[slots.start % 1024 :][: len(slots)]
        return slots.start + 1 + np.flatnonzero(offsets), offsets[offsets != 0]

    def _points(
        self, data: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
    ) -> pa.Array:
        varints = np.zeros((3, len(offsets)), np.int64)
        is_valid = sizes > 0
        for values in varints:
            values[is_valid], offsets[is_valid] = _decode_varints(
                data, offsets[is_valid]
            )
            is_valid &= values > 0
        coords = [
            (values - 1) / self._scale + origin
            for values, origin in zip(varints[1:], self._origin)
        ]
        return pa.StructArray.from_arrays(coords, ["x", "y"], mask=pa.array(~is_valid))

    def _values(
        self, data: np.ndarray, offsets: np.ndarray, field_type: int
    ) -> tuple[pa.Array, np.ndarray]:
        """Decode one field from its start offset in each row. Return the values and their end offsets."""
        if field_type in _NUMERIC_TYPES:
            values = read_values_at(data, offsets, _NUMERIC_TYPES[field_type][0])
            return pa.array(values), offsets + values.itemsize
        if field_type == _DATE_TIME:
            return (
                pa.array(
                    _EPOCH
                    + np.rint(read_values_at(data, offsets, "<d") * 86_400_000).astype(
                        "m8[ms]"
                    )
                ),
                offsets + 8,
            )
        if field_type in (_GUID, _GLOBAL_ID):
            hex_digits = np.frombuffer(
                data[offsets[:, None] + _GUID_ORDER].tobytes().hex().encode(), np.uint8
            ).reshape(-1, 32)
            guid_chars = np.insert(hex_digits, [8, 12, 16, 20], ord("-"), axis=1)
            return (
                decode_strings(guid_chars.ravel(), np.full(len(offsets), 36), "utf-8"),
                offsets + 16,
            )
        sizes, offsets = _decode_varints(data, offsets)
        if (offsets + sizes > len(data)).any():
            raise ValueError(f"{self._stem}: a row is cut off")
        if field_type == _SHAPE:
            return self._points(data, offsets.copy(), sizes), offsets + sizes
        content = data[expand_ranges(offsets, sizes)[1]]
        encoding = self._encoding if field_type == _TEXT else "utf-8"
        return (
            to_binary_array(content, sizes)
            if field_type == _BINARY
            else decode_strings(content, sizes, encoding)
        ), offsets + sizes

    def batches(self, slots: range) -> Iterator[list[pa.Array]]:
        """Yield batches of object IDs and field values for a range of slots, decoded column by column."""
        null_bitmap_bytes = (sum(field.is_nullable for field in self.fields) + 7) // 8
        for batch_start in range(0, len(slots), _BATCH_ROWS):
            ids, offsets = self._offsets(slots[batch_start : batch_start + _BATCH_ROWS])
            if not len(ids):
                continue
            with open_file(f"{self._stem}.gdbtable") as stream:
                data, row_starts = _fetch_rows(stream, offsets)
            null_flags = iter(
                np.unpackbits(
                    data[row_starts[:, None] + np.arange(null_bitmap_bytes)],
                    axis=1,
                    bitorder="little",
                ).T
            )
            field_offsets = row_starts + null_bitmap_bytes
            columns = [pa.array(ids)]
            for field in self.fields:
                is_valid = (
                    next(null_flags) == 0
                    if field.is_nullable
                    else np.ones(len(ids), bool)
                )
                values, field_offsets[is_valid] = self._values(
                    data, field_offsets[is_valid], field.kind
                )
                columns.append(
                    values.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))
                )
            yield columns


def _decode_varints(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the base-128 varints starting at ``offsets``. Return the values and their end offsets."""
    values = np.zeros(len(offsets), np.int64)
    end_offsets = offsets.copy()
    pending = np.arange(len(offsets))
    shift = 0
    while len(pending):
        byte = data[end_offsets[pending]].astype(np.int64)
        values[pending] |= (byte & 0x7F) << shift
        end_offsets[pending] += 1
        pending, shift = pending[byte >= 0x80], shift + 7
    return values, end_offsets


def _fetch_rows(stream: BinaryIO, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Read rows into a buffer, coalescing nearby reads. Return the buffer and each row's payload offset in it."""
    sorted_offsets = np.sort(offsets)
    is_chunk_start = np.diff(sorted_offsets, prepend=-_MAX_GAP_BYTES) >= _MAX_GAP_BYTES
    first_offsets = sorted_offsets[is_chunk_start]
    last_offsets = sorted_offsets[np.roll(is_chunk_start, -1)]
    bounds = zip(first_offsets.tolist(), last_offsets.tolist())
    chunks = [
        read_range(stream, first, last + 4 - first)
        + _read_length_prefixed_record(stream, last)
        for first, last in bounds
    ]
    chunk_ids = np.searchsorted(first_offsets, offsets, side="right") - 1
    return (
        np.frombuffer(b"".join(chunks), np.uint8),
        counts_to_offsets(list(map(len, chunks)))[chunk_ids]
        + offsets
        - first_offsets[chunk_ids]
        + 4,
    )


def _read_length_prefixed_record(stream: BinaryIO, offset: int) -> bytes:
    stream.seek(offset)
    size = int.from_bytes(stream.read(4), "little")
    if len(data := stream.read(size)) < max(size, 1):
        raise ValueError("the table is cut off")
    return data


def list_feature_classes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return a mapping of table name to table number, excluding system tables."""
    return _read_catalog(qualify_path(spark, folder))


def _read_catalog(folder: str) -> dict[str, int]:
    catalog = _Table(folder, 1)
    name_index = 1 + [field.name for field in catalog.fields].index("Name")
    batches = catalog.batches(range(catalog.slots))
    rows = (
        row
        for batch in batches
        for row in zip(batch[name_index].to_pylist(), batch[0].to_pylist())
    )
    return {
        name: number for name, number in rows if name and not name.startswith("GDB_")
    }


def ingest_geodatabases(
    folders_df: DataFrame,
    layer: str,
    schema: str,
    rows_per_split: int = _ROWS_PER_SPLIT,
) -> LoadResult:
    """Read one point layer from each geodatabase in the ``folder`` column, passing the other columns through.

    Each record has ``object_id``, the attributes in ``schema``, ``x`` and ``y``. Attributes are matched by name,
    ignoring case and order, and are null if they are missing or cannot be cast. A geodatabase whose layer is missing or
    incomplete is rejected with the reason in ``problem``. Headers are read on the executors, and large layers are
    split by row range.
    """
    target_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    transfer_types = {
        name: dtype if dtype in _ARROW_TYPES else "string"
        for name, dtype in target_types.items()
    }

    def find_layer(folder: str) -> tuple:
        try:
            if (number := _read_catalog(folder).get(layer)) is None:
                return None, None, f"no layer {layer}"
            return number, _Table(folder, number).slots, None
        except _READ_ERRORS as error:
            return None, None, f"unreadable geodatabase: {error}"

    def read_metadata(paths: pa.Array):
        yield range(len(paths)), paths, *zip(*map(find_layer, paths.to_pylist()))

    def read_splits(*split_columns: pa.Array):
        for i, (folder, number, start) in enumerate(
            zip(*(column.to_pylist() for column in split_columns))
        ):
            table = _Table(folder, number)
            names = [
                None if field.kind == _SHAPE else field.name.lower()
                for field in table.fields
            ]
            for ids, *columns in table.batches(
                range(table.slots)[start : start + rows_per_split]
            ):
                columns_by_name, nulls = dict(zip(names, columns)), pa.nulls(len(ids))
                attributes = (
                    cast_or_null(
                        columns_by_name.get(name.lower(), nulls),
                        _ARROW_TYPES[transfer_types[name]],
                    )
                    for name in transfer_types
                )
                yield np.full(len(ids), i), ids, *attributes, columns_by_name.get(
                    None, nulls
                )

    metadata_schema = "folder string, _table int, _slots int, problem string"
    layers_df = materialize(
        expand_batches(
            repartition_for_compute(folders_df),
            ["folder"],
            read_metadata,
            metadata_schema,
        )
    )
    passthrough_cols = [quoted(name) for name in folders_df.columns if name != "folder"]
    split_start_expr = f"explode(sequence(0, _slots - 1, {rows_per_split})) AS _first"
    splits_df = repartition_for_compute(
        layers_df.where("_slots > 0").selectExpr(
            *passthrough_cols, "folder", "_table", split_start_expr
        ),
        "folder",
        "_first",
    )
    attribute_schema = ", ".join(
        f"{quoted(name)} {dtype}" for name, dtype in transfer_types.items()
    )
    raw_df = expand_batches(
        splits_df,
        splits_df.columns[-3:],
        read_splits,
        f"object_id bigint, {attribute_schema}, _at struct<x: double, y: double>",
    )
    cast_exprs = {
        name: f"try_cast({quoted(name)} AS {dtype})"
        for name, dtype in target_types.items()
    }
    records_df = with_columns(raw_df, **cast_exprs).select("*", "_at.*").drop("_at")
    return LoadResult(
        records_df,
        layers_df.where("problem IS NOT NULL").selectExpr(*passthrough_cols, "problem"),
    )


def read_feature_classes(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> DataFrame:
    """Read ``object_id``, the attributes, ``x`` and ``y`` from the point layers whose names match a glob pattern.

    If several layers match, such as the regions of one register, they must have the same schema.
    """
    folder = qualify_path(spark, folder)
    table_numbers = [
        number
        for name, number in list_feature_classes(spark, folder).items()
        if fnmatchcase(name, pattern)
    ]
    if not table_numbers:
        raise ValueError(f"{folder} has no layer {pattern}")
    fields = _Table(folder, table_numbers[0]).fields

    def plan_splits(layer: dict) -> Iterator[dict]:
        table = _Table(folder, layer["number"])
        if table.fields != fields:
            raise ValueError(f"the layers {pattern} of {folder} have different fields")
        return (
            layer | {"first": start} for start in range(0, table.slots, _ROWS_PER_SPLIT)
        )

    def read_splits(table_numbers: pa.Array, split_starts: pa.Array):
        for i, (number, start) in enumerate(
            zip(table_numbers.to_pylist(), split_starts.to_pylist())
        ):
            table = _Table(folder, number)
            for batch in table.batches(
                range(table.slots)[start : start + _ROWS_PER_SPLIT]
            ):
                yield np.full(len(batch[0]), i), *batch

    layers_df = spark.sql(
        f"SELECT explode(array({', '.join(map(str, table_numbers))})) AS number"
    )
    schema = ", ".join(
        [
            "object_id bigint",
            *(f"{quoted(field.name)} {field.sql_type}" for field in fields),
        ]
    )
    raw_df = expand_batches(
        repartition_for_compute(
            flat_map_rows(layers_df, plan_splits, "number int, first int")
        ),
        ["number", "first"],
        read_splits,
        schema,
    )
    geometry_cols = [field.name for field in fields if field.kind == _SHAPE]
    return raw_df.selectExpr(
        "*", *(f"{quoted(column)}.*" for column in geometry_cols)
    ).drop(*geometry_cols)
