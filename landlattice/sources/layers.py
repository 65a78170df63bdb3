"""Ingest layers from newline-delimited GeoJSON, or from any other format using a caller-supplied reader."""

from __future__ import annotations

import io
import json
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import islice
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landlattice.execution import (
    with_columns,
    with_columns_once,
    repartition_for_compute,
    broadcast_if_small,
    materialize_with_stats,
    aggregate_by,
)
from landlattice.functions.json import from_json_object
from landlattice.functions.sql import quoted
from landlattice.kernels.batches import expand_batches
from landlattice.sources.files import (
    open_file,
    read_range,
    get_split_range,
    split_files,
)

_BATCH_RECORDS = 8192


class BadRecord(NamedTuple):
    """The raw text and error message that a reader yields for a malformed record."""

    text: str
    problem: str


# A reader yields an open file's records in order: a dict keyed by column name, a BadRecord, or None for a blank record.
Reader = Callable[[BinaryIO], Iterable[dict | BadRecord | None]]


class LoadResult(NamedTuple):
    """Parsed and rejected records. Both include the file table's passthrough columns; line numbers are 1-based."""

    records: DataFrame
    rejects: DataFrame


def ingest_layers(
    files: DataFrame,
    reader: Reader,
    schema: str,
    passthrough_columns: tuple[str, ...] = ("name",),
    split_bytes: int | None = None,
) -> LoadResult:
    """Stream each file of a file table through ``reader`` in a task. Values that do not fit the schema become null.

    For line-delimited formats, set ``split_bytes`` to split larger files across tasks.
    """
    splits = split_files(files, split_bytes or sys.maxsize).selectExpr(
        *passthrough_columns,
        "IF(splits > 1, path, NULL) AS _shared",
        "split AS _split",
        "struct(path, length, split, splits) AS _file",
    )
    read_fn = partial(
        _read_batches, reader, to_arrow_schema(StructType.fromDDL(schema))
    )
    output_schema = f"line_no int, {schema}, _reject struct<text: string, problem: string>, _is_blank boolean"
    materialized = materialize_with_stats(
        expand_batches(splits, ["_file"], read_fn, output_schema),
        any_shared="count(_shared) > 0",
    )
    df = (
        _assign_global_line_numbers(materialized.df)
        if materialized.figures["any_shared"]
        else materialized.df
    )
    rejects = df.where("_reject IS NOT NULL").select(
        *passthrough_columns, "line_no", "_reject.*"
    )
    records = df.where("_reject IS NULL AND NOT _is_blank").drop(
        "_reject", "_is_blank", "_shared", "_split"
    )
    return LoadResult(records, rejects)


def read_lines(
    files: DataFrame, passthrough_columns: tuple[str, ...], split_bytes: int
) -> DataFrame:
    """Lazily read each ``line`` of the files with its ``line_no``. Only multi-split files need a line-counting pass."""

    def read_split_bytes(file: dict) -> bytes:
        with open_file(file["path"]) as stream:
            return _read_split_lines(
                stream, get_split_range(file["length"], file)
            ).getvalue()

    def count_lines(batch: pa.Array):
        splits = batch.to_pylist()
        yield range(len(batch)), [
            read_split_bytes(s).count(b"\n") if s["split"] + 1 < s["splits"] else 0
            for s in splits
        ]

    def read_numbered_lines(batch: pa.Array, line_offsets: pa.Array):
        for split_index, (file, line_offset) in enumerate(
            zip(batch.to_pylist(), line_offsets.to_pylist())
        ):
            lines = pc.split_pattern(
                pa.array([read_split_bytes(file)]), b"\n"
            ).flatten()
            lines = lines if lines[-1].as_py() else lines[:-1]
            yield np.full(len(lines), split_index), line_offset + 1 + np.arange(
                len(lines), dtype=np.int32
            ), lines

    splits_df = with_columns(
        split_files(files, split_bytes), _file="struct(path, length, split, splits)"
    )
    counts = expand_batches(
        splits_df.selectExpr(*passthrough_columns, "_file", "_file AS _counted"),
        ["_counted"],
        count_lines,
        "_lines int",
    )
    offsets = with_columns(
        counts,
        _lines="int(sum(_lines) OVER (PARTITION BY _file.path ORDER BY _file.split) - _lines)",
    )
    lines = expand_batches(
        repartition_for_compute(offsets, "_file"),
        ["_file", "_lines"],
        read_numbered_lines,
        "line_no int, line binary",
    )
    return with_columns(lines, line="make_valid_utf8(string(line))")


def ingest_geojson_points(
    files: DataFrame,
    properties_schema: str,
    passthrough_columns: tuple[str, ...],
    split_bytes: int,
) -> LoadResult:
    """Lazily parse newline-delimited GeoJSON in the JVM into the ``properties_schema`` columns, then ``x`` and ``y``.

    Property names in the files must be upper case. Values that do not fit the schema become null.
    """
    fields = StructType.fromDDL(properties_schema)
    fields_ddl = ", ".join(
        f"{quoted(field.name.upper())}: {field.dataType.simpleString()}"
        for field in fields
    )
    feature_schema = f"struct<properties: struct<{fields_ddl}>, geometry: struct<coordinates: array<double>>>"
    lines = read_lines(files, passthrough_columns, split_bytes).where(
        r"line RLIKE r'\S'"
    )
    coordinates = "_json.value.geometry.coordinates"
    records = (
        with_columns_once(lines, _json=from_json_object("line", feature_schema))
        .where("_json.is_object")
        .selectExpr(
            *passthrough_columns,
            "line_no",
            *(
                f"_json.value.properties.{quoted(name.upper())} AS {quoted(name)}"
                for name in fields.names
            ),
            *(
                f"IF(array_size({coordinates}) > 1, {coordinates}[{i}], NULL) AS {axis}"
                for i, axis in enumerate("xy")
            ),
        )
    )
    validated = with_columns_once(
        lines, _json=from_json_object("line", "struct<type: string>")
    )
    rejects = validated.where("_json.is_object IS NULL")
    reject_exprs = (
        r"trim(TRAILING '\r' FROM line) AS text",
        "'not a JSON object' AS problem",
    )
    return LoadResult(
        records, rejects.selectExpr(*passthrough_columns, "line_no", *reject_exprs)
    )


def _assign_global_line_numbers(df: DataFrame) -> DataFrame:
    split_keys = ["_shared", "_split"]
    counts = aggregate_by(
        df.where("_shared IS NOT NULL"), split_keys, _lines="count(1)"
    )
    offsets = with_columns(
        counts,
        _lines="int(sum(_lines) OVER (PARTITION BY _shared ORDER BY _split) - _lines)",
    )
    renumbered = with_columns(
        df.join(broadcast_if_small(offsets), split_keys, "left"),
        line_no="line_no + coalesce(_lines, 0)",
    )
    return renumbered.drop("_lines")


def _read_split_lines(stream: BinaryIO, byte_range: range) -> BinaryIO:
    """Return a stream of the lines that start within ``byte_range``."""

    def find_line_start(offset: int) -> int:
        return offset and stream.seek(offset - 1) + len(stream.readline())

    start = find_line_start(byte_range.start)
    stop = find_line_start(byte_range.stop)
    return io.BytesIO(read_range(stream, start, stop - start))


def _read_numbered_records(reader: Reader, files: pa.Array) -> Iterator[tuple]:
    for file_index, file in enumerate(files.to_pylist()):
        with open_file(file["path"]) as stream:
            records = reader(
                stream
                if file["splits"] == 1
                else _read_split_lines(stream, get_split_range(file["length"], file))
            )
            yield from (
                (file_index, line_no, record)
                for line_no, record in enumerate(records, 1)
            )


def _read_batches(reader: Reader, fields: pa.Schema, files: pa.Array):
    numbered_records = _read_numbered_records(reader, files)
    while batch := list(islice(numbered_records, _BATCH_RECORDS)):
        file_indices, line_numbers, records = zip(*batch)
        rows = [record if isinstance(record, dict) else {} for record in records]
        columns = (
            _to_arrow_array([row.get(field.name) for row in rows], field.type)
            for field in fields
        )
        rejects = [
            record if isinstance(record, BadRecord) else None for record in records
        ]
        yield file_indices, line_numbers, *columns, rejects, [
            record is None for record in records
        ]


def _to_arrow_array(values: list, arrow_type: pa.DataType) -> pa.Array:
    try:
        return pa.array(values, arrow_type)
    except (ValueError, TypeError, OverflowError):
        if len(values) == 1:
            return pa.nulls(1, arrow_type)
        middle = len(values) // 2
        return pa.concat_arrays(
            [
                _to_arrow_array(values[:middle], arrow_type),
                _to_arrow_array(values[middle:], arrow_type),
            ]
        )


def read_geojson_points(stream: BinaryIO) -> Iterator[dict | BadRecord | None]:
    """Read one GeoJSON Feature per line, yielding its properties with lower-case names and its point as x and y."""
    for line in stream:
        try:
            feature = json.loads(line)
        except (ValueError, RecursionError):
            feature = None
        if not isinstance(feature, dict):
            yield (
                BadRecord(
                    line.decode(errors="replace").rstrip("\r\n"), "not a JSON object"
                )
                if line.strip()
                else None
            )
            continue
        properties = feature.get("properties")
        record = (
            {name.lower(): value for name, value in properties.items()}
            if isinstance(properties, dict)
            else {}
        )
        match feature.get("geometry"):
            case {"coordinates": [int() | float() as x, int() | float() as y, *_]}:
                yield record | {"x": x, "y": y}
            case _:
                yield record | {"x": None, "y": None}
