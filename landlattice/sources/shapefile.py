"""Read point, line and polygon shapefiles, split across tasks by record range and decoded column by column."""

from __future__ import annotations

import codecs
import copy
import struct
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from landlattice.execution import (
    with_columns,
    repartition_for_compute,
    materialize,
    materialize_with_stats,
    aggregate_by,
)
from landlattice.functions.geometry import BOX, GEOMETRY_TYPE
from landlattice.functions.sql import quoted, text
from landlattice.kernels import dbf, shp
from landlattice.kernels.batches import expand_batches, counts_to_offsets
from landlattice.operators.georeference import with_lon_lat_box
from landlattice.operators.grid import join_overlapping_boxes
from landlattice.sources.files import open_file, get_split_range, split_files
from landlattice.sources.prj import detect_srid

COMPONENT_EXTENSIONS = ("shp", "shx", "dbf", "cpg", "prj")
SPLIT_BYTES = 64 << 20

# Records per read, and the decode buffer size. Records from small files are buffered and decoded together.
_BATCH_RECORDS, _BATCH_BYTES = 8192, 4 << 20


class ShapefileMetadata(NamedTuple):
    """Header metadata for one shapefile, or an error message in ``problem`` if it is unreadable."""

    records: int | None = None
    encoding: str | None = None
    srid: int | None = None
    bounds: tuple[float, ...] | None = None
    fields: list[tuple[str, str]] | None = None
    problem: str | None = None


_METADATA_SCHEMA = (
    "records int, encoding string, srid int, bounds array<double>, fields array<struct<name: string, type: string>>, "
    "problem string"
)


class Shapefiles:
    """The shapefile layers in a file table. Files with the same name in different folders form one layer.

    The constructor eagerly reads the headers on the executors. ``keep`` lists the file table columns to pass through
    to each feature. ``srids`` holds the SRIDs declared by the .prj files.
    """

    def __init__(self, files: DataFrame, keep: tuple[str, ...] = ()):
        self._keep = keep
        components = with_columns(
            files, name="left(name, length(name) - 4)", _suffix="right(name, 4)"
        )
        paths = {
            ext: f"max(IF(_suffix RLIKE '(?i)[.]{ext}', path, NULL))"
            for ext in COMPONENT_EXTENSIONS
        }
        grouped = aggregate_by(
            repartition_for_compute(components, "name"),
            [*keep, "name"],
            length="sum(length)",
            **paths,
        )
        layers = grouped.dropna("all", subset=COMPONENT_EXTENSIONS)
        layers = with_columns(
            layers,
            layer="substring_index(name, '/', -1)",
            _paths=f"struct({', '.join(COMPONENT_EXTENSIONS)})",
        )
        metadata_df = expand_batches(
            layers, ["_paths"], _read_metadata_batch, _METADATA_SCHEMA
        )
        materialized = materialize_with_stats(metadata_df, srids="collect_set(srid)")
        self._layers = materialized.df
        self.srids = set(materialized.figures["srids"])

    @property
    def headers(self) -> DataFrame:
        """Each shapefile's ``name``, ``length``, component file paths and ``ShapefileMetadata`` fields."""
        return self._layers.select(
            "name", "length", *COMPONENT_EXTENSIONS, *ShapefileMetadata._fields
        )

    @property
    def incomplete(self) -> DataFrame:
        """The ``name`` and ``problem`` of each shapefile that cannot be read, or is in an unknown system."""
        return self._layers.where("problem IS NOT NULL").select("name", "problem")

    def attribute_types(self, layer: str) -> dict[str, str]:
        """Return the attribute types declared in a layer's headers, widening types that conflict across files."""
        return merge_field_types(
            self._layers.where(f"layer = {text(layer)}")
            .selectExpr("collect_set(fields)")
            .first()[0]
        )

    def meeting(self, boxes: DataFrame, srid: int) -> Shapefiles:
        """Keep files whose header bounds intersect any lon/lat box or are missing. See ``read`` for ``srid``."""
        bound_exprs = [f"get(bounds, {i})" for i in range(4)]
        extents_df = with_lon_lat_box(
            self._layers.where("records > 0"), bound_exprs, f"coalesce(srid, {srid})"
        )
        matched_df = join_overlapping_boxes(
            extents_df.select("shp", *BOX), boxes.select(*BOX)
        ).distinct()
        pruned = copy.copy(self)
        pruned._layers = materialize(
            self._layers.join(matched_df.hint("merge"), "shp", "left_semi")
        )
        return pruned

    def read(self, layer: str, srid: int, split_bytes: int = SPLIT_BYTES) -> DataFrame:
        """Return one row per non-deleted record: a 1-based ``record_no``, its attributes and ``geom`` without Z or M.

        Geometries use the CRS declared in their .prj file, or ``srid`` if there is no .prj.
        """
        types = self.attribute_types(layer)
        splits = split_files(
            self._layers.where(f"layer = {text(layer)} AND records > 0"), split_bytes
        )
        inputs = splits.selectExpr(
            *self._keep,
            "struct(shp, shx, dbf, encoding, srid, records, split, splits) AS _split",
        )
        read_splits = partial(read_features, types, srid)
        return expand_batches(
            inputs,
            ["_split"],
            lambda batch: read_splits(batch.to_pylist()),
            feature_schema(types),
        )


def merge_field_types(headers: Iterable[list[tuple[str, str]]]) -> dict[str, str]:
    types = {}
    for name, dtype in (field for header in sorted(headers) for field in header):
        candidates = {dtype, types.get(name, dtype)}
        types[name] = (
            dtype
            if len(candidates) == 1
            else "double" if candidates == {"bigint", "double"} else "string"
        )
    return types


def feature_schema(types: dict[str, str]) -> str:
    attributes = (f"{quoted(name)} {dtype}" for name, dtype in types.items())
    return ", ".join(["record_no int", *attributes, f"geom {GEOMETRY_TYPE}"])


def describe(paths: dict) -> ShapefileMetadata:
    """Read a shapefile's headers without reading any records. ``paths`` maps each extension to its file path."""
    if missing := [f".{ext}" for ext in ("shp", "shx", "dbf") if not paths.get(ext)]:
        return ShapefileMetadata(problem=f"incomplete layer: no {', '.join(missing)}")
    with open_file(paths["shp"]) as shp_file, open_file(
        paths["shx"]
    ) as shx_file, open_file(paths["dbf"]) as dbf_file:
        try:
            header, bounds, _ = dbf.Header.read(dbf_file), *map(
                shp.stated_bounds, (shp_file, shx_file)
            )
            header.read_rows(dbf_file, range(header.records, header.records))
            shp.require_records(shp_file, shx_file, header.records)
        except (ValueError, struct.error) as error:
            return ShapefileMetadata(problem=f"damaged layer: {error}")
    crs_wkt = _read_sidecar_text(paths.get("prj"))
    if crs_wkt and not detect_srid(crs_wkt):
        return ShapefileMetadata(problem=f"unknown coordinate system: {crs_wkt[:80]}")
    fields = [field[:2] for field in header.fields]
    return ShapefileMetadata(
        header.records,
        _encoding(_read_sidecar_text(paths.get("cpg"))),
        detect_srid(crs_wkt),
        bounds,
        fields,
    )


def _read_metadata_batch(layers: pa.Array) -> Iterator[tuple]:
    yield range(len(layers)), *zip(*map(describe, layers.to_pylist()))


def _read_sidecar_text(path: str | None) -> str:
    if not path:
        return ""
    with open_file(path) as stream:
        return stream.read().decode("ascii", "ignore").strip()


def _encoding(code_page: str) -> str:
    """Resolve a .cpg code page, such as UTF-8 or 1252, to a codec. Fall back to Latin-1, the format's default."""
    name = code_page.removeprefix("ANSI ")
    try:
        return codecs.lookup(f"cp{name}" if name.isdigit() else name).name
    except (LookupError, ValueError):
        return "latin-1"


class _RawRecordBatch(NamedTuple):
    """Non-deleted records before decoding: split indices, record numbers, and raw attribute and shape bytes."""

    splits: np.ndarray
    numbers: np.ndarray
    rows: np.ndarray
    spans: np.ndarray
    shapes: bytes


def _fetch_records(
    split_idx: int, split: dict
) -> Iterator[tuple[dbf.Header, _RawRecordBatch]]:
    indices = get_split_range(split["records"], split)
    with open_file(split["shp"]) as shp_file, open_file(
        split["shx"]
    ) as shx_file, open_file(split["dbf"]) as dbf_file:
        header = dbf.Header.read(dbf_file)
        for chunk in (
            indices[start : start + _BATCH_RECORDS]
            for start in range(0, len(indices), _BATCH_RECORDS)
        ):
            rows, (content, spans) = header.read_rows(
                dbf_file, chunk
            ), shp.read_records(shp_file, shx_file, chunk)
            live = np.flatnonzero(rows[:, 0] != ord("*"))
            yield header, _RawRecordBatch(
                np.full(len(live), split_idx),
                chunk.start + live + 1,
                rows[live],
                spans[live],
                content,
            )


def _decode_records(
    types: dict[str, str], layout: tuple, raw_batches: list[_RawRecordBatch]
) -> tuple:
    (_, fields, encoding, srid), (*arrays, shapes) = layout, zip(*raw_batches)
    split_indices, record_numbers, rows, spans = map(np.concatenate, arrays)
    spans += np.repeat(
        counts_to_offsets(list(map(len, shapes)))[:-1], list(map(len, arrays[0]))
    )[:, None]
    raw_cols = {field.name: rows[:, field.start : field.end] for field in fields}
    attributes = (
        dbf.decode_column(raw_cols.get(name, rows[:, :0]), encoding, dtype)
        for name, dtype in types.items()
    )
    geom_types, parts = shp.decode(b"".join(shapes), spans)
    geom_fields = [
        geom_types,
        pa.repeat(pa.scalar(srid, pa.int32()), len(geom_types)),
        parts.to_arrow(),
    ]
    geom = pa.StructArray.from_arrays(
        geom_fields, ["kind", "srid", "parts"], mask=geom_types.is_null()
    )
    return split_indices, record_numbers, *attributes, geom


def read_features(
    types: dict[str, str], srid: int | None, splits: Iterable[dict]
) -> Iterator[tuple]:
    """Yield batches of non-deleted records: each record's split index, followed by the ``feature_schema`` columns."""
    buffers, buffered_bytes = defaultdict(list), 0
    for split_idx, split in enumerate(splits):
        for header, raw_batch in _fetch_records(split_idx, split):
            buffers[
                header.record_bytes,
                header.fields,
                split["encoding"],
                split["srid"] or srid,
            ].append(raw_batch)
            buffered_bytes += raw_batch.rows.size + len(raw_batch.shapes)
            if buffered_bytes >= _BATCH_BYTES:
                yield from (_decode_records(types, *group) for group in buffers.items())
                buffers, buffered_bytes = defaultdict(list), 0
    yield from (_decode_records(types, *group) for group in buffers.items())
