"""A Spark Python data source for shapefiles.

    register_shapefile_format(spark)
    roads = spark.read.format("shapefile").options(layer="roads", bbox="145.0,-37.9,145.2,-37.7").load("/data/layers")

Each row contains its source ``file``, ``record_no``, attributes, ``geom``, and the bounds ``min_x``, ``min_y``,
``max_x`` and ``max_y`` in the file's native CRS. Options:

- ``layer``: the file name to read, without folder or extension, or a glob pattern. Defaults to all layers.
- ``srid``: the SRID to assume for files without a .prj.
- ``bbox``: comma-separated west, south, east and north in lon/lat. Only records whose bounds intersect it are returned.
- ``pushFilters``: if true, predicates on the bounds and on ``file`` also prune files. Use such a DataFrame for one
  query only: Spark 4.1 caches the pruned file list, so later queries would read only those files.
- ``splitBytes``: target bytes per task. Large files are split by record range, and small files are combined.
- ``problems``: if true, return the ``file`` and ``problem`` of each unreadable shapefile instead of features.
- ``headers``: a folder returned by ``store_headers``. It supplies the file list and overrides ``layer`` and
  ``splitBytes``.

Files whose header bounds do not intersect ``bbox`` are skipped without reading any records. Without ``headers``, a
single process lists the files and reads their headers during query planning, which scales to a few thousand files.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from fnmatch import fnmatchcase
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    LessThan,
    LessThanOrEqual,
    StringStartsWith,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landlattice.execution import get_parallelism
from landlattice.functions.geometry import PLANE_BOX
from landlattice.functions.projection import LON_LAT, STATE_GRID, convert_array
from landlattice.kernels.batches import FlatParts, split_by_cost
from landlattice.kernels.extents import lon_lat_extents
from landlattice.sources.files import open_file, qualify_path, split_files, walk
from landlattice.sources.folders import ScratchFolder
from landlattice.sources.shapefile import (
    COMPONENT_EXTENSIONS,
    SPLIT_BYTES,
    Shapefiles,
    merge_field_types,
    describe,
    feature_schema,
    read_features,
)

# Estimated cost of opening a shapefile, expressed as the equivalent number of bytes read.
_OPEN_COST_BYTES = 1 << 20

# Headers are stored as one Parquet file per task (about this many small shapefiles), plus an attribute types file.
_HEADERS_PER_TASK = 1024
_TYPES_FILE = "_types.json"


def register_shapefile_format(spark: SparkSession) -> None:
    """Register the "shapefile" format and enable filter pushdown for Python data sources in this session."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    # Spark checks the name against the thread's active session, which may be another one that already registered it.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    spark.dataSource.register(ShapefileFormat)


def store_headers(
    files: DataFrame, layer: str = "*", split_bytes: int = SPLIT_BYTES
) -> str:
    """Read a file table's shapefile headers on the executors, and return a folder for the ``headers`` option.

    Query planning then opens no shapefiles, and each task reads only its own headers. The folder is temporary and
    exists for the lifetime of the process.
    """

    @F.arrow_udf("boolean")
    def is_in_layer(names: pa.Array) -> pa.Array:
        return pa.array(
            [_matches_layer(name, layer) for name in names.to_pylist()], pa.bool_()
        )

    spark = files.sparkSession
    headers = Shapefiles(files.where(is_in_layer("name"))).headers
    schemas, num_files, total_bytes = headers.selectExpr(
        "collect_set(fields)", "count(1)", "coalesce(sum(length), 0)"
    ).first()
    num_partitions = max(
        get_parallelism(spark),
        math.ceil(num_files / _HEADERS_PER_TASK + total_bytes / split_bytes),
    )
    folder = ScratchFolder(spark, "headers")
    split_files(headers, split_bytes).repartition(num_partitions).write.parquet(
        folder.path, "append"
    )
    folder.write_note(_TYPES_FILE, json.dumps(merge_field_types(schemas)))
    return qualify_path(spark, folder.path)


def _matches_layer(file_name: str, layer: str) -> bool:
    name, _, ext = file_name.rpartition(".")
    return ext.lower() in COMPONENT_EXTENSIONS and fnmatchcase(
        name.rpartition("/")[2], layer
    )


def _get_partition_splits(partition: InputPartition) -> list[dict]:
    """Return a partition's splits, loading them from the stored headers file if the partition holds a path."""
    if not isinstance(partition.value, str):
        return partition.value
    with open_file(partition.value) as stream:
        return (
            pq.ParquetFile(pa.BufferReader(stream.read()))
            .read(use_threads=False)
            .to_pylist()
        )


class ShapefileFormat(DataSource):
    @classmethod
    def name(cls) -> str:
        return "shapefile"

    def schema(self) -> str:
        if self._is_set("problems"):
            return "file string, problem string"
        return ", ".join(
            [
                "file string",
                feature_schema(self._types),
                *(f"{column} double" for column in PLANE_BOX),
            ]
        )

    def reader(self, schema: StructType) -> DataSourceReader:
        files, types = self._files, self._types
        # Spark serializes the source and its reader for every task, but a task needs only its own partition's files.
        del self._files
        if self._is_set("problems"):
            return _ErrorReader(
                [file for file in files if file["problem"]], self.options
            )
        reader_cls = (
            _FilterPushdownReader if self._is_set("pushFilters") else _FeatureReader
        )
        return reader_cls(files, types, schema, self.options)

    def _is_set(self, option: str) -> bool:
        return self.options.get(option, "").lower() == "true"

    @property
    def _types(self) -> dict[str, str]:
        if "headers" in self.options:
            with open_file(f"{self.options['headers']}/{_TYPES_FILE}") as stream:
                return json.load(stream)
        return merge_field_types(
            file["fields"] for file in self._files if not file["problem"]
        )

    @cached_property
    def _files(self) -> list[dict]:
        """The paths, size and headers of each shapefile in the selected layers. Empty when using stored headers."""
        if "headers" in self.options:
            return []
        files_by_name = defaultdict(lambda: {"length": 0})
        for entry in walk(self.options["path"].rstrip("/")):
            name, _, ext = entry["name"].rpartition(".")
            if _matches_layer(entry["name"], self.options.get("layer", "*")):
                files_by_name[name] |= {"name": name, ext.lower(): entry["path"]}
                files_by_name[name]["length"] += entry["length"]
        with ThreadPoolExecutor() as pool:
            return list(
                pool.map(
                    lambda file: file | describe(file)._asdict(), files_by_name.values()
                )
            )


class _ShapefileReader(DataSourceReader):
    """Base reader that partitions listed files or stored headers. The file list is planning-only and not serialized."""

    def __init__(self, files: list[dict], options: dict[str, str]):
        self._files = files
        self._headers = options.get("headers")

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_files": None}

    def partitions(self) -> list[InputPartition]:
        partition_values = (
            [entry["path"] for entry in walk(self._headers)]
            if self._headers
            else self._shares()
        )
        return [InputPartition(value) for value in partition_values or [[]]]

    def _shares(self) -> list[list[dict]]:
        return [self._files]


class _ErrorReader(_ShapefileReader):
    def read(self, partition: InputPartition) -> Iterator[tuple]:
        files = (
            split
            for split in _get_partition_splits(partition)
            if not split.get("split")
        )
        return ((file["name"], file["problem"]) for file in files if file["problem"])


def _may_match_filter(file: dict, predicate: Filter) -> bool:
    """Return whether a file may contain records matching the predicate, based on its name and header bounds."""
    column = ".".join(getattr(predicate, "attribute", ()))
    if column == "file" and isinstance(predicate, (EqualTo, In)):
        return file["name"] in (
            predicate.value if isinstance(predicate, In) else [predicate.value]
        )
    if column == "file" and isinstance(predicate, StringStartsWith):
        return file["name"].startswith(predicate.value)
    if column in PLANE_BOX and file["bounds"]:
        min_value, max_value = file["bounds"][PLANE_BOX.index(column) % 2 :: 2]
        is_below = (
            isinstance(predicate, (EqualTo, GreaterThan, GreaterThanOrEqual))
            and max_value < predicate.value
        )
        is_above = (
            isinstance(predicate, (EqualTo, LessThan, LessThanOrEqual))
            and min_value > predicate.value
        )
        return not (is_below or is_above)
    return True


def _compute_bounds(xy: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the min and max x and y of each vertex range, or NaN for an empty range."""
    bounds = np.full((len(offsets) - 1, 4), np.nan)
    non_empty = np.diff(offsets) > 0
    bounds[non_empty] = np.hstack(
        [
            ufunc.reduceat(xy, offsets[:-1][non_empty])
            for ufunc in (np.minimum, np.maximum)
        ]
    )
    return bounds


class _FeatureReader(_ShapefileReader):
    def __init__(
        self,
        files: list[dict],
        types: dict[str, str],
        schema: StructType,
        options: dict[str, str],
    ):
        super().__init__(files, options)
        self._types = {
            name: dtype
            for name, dtype in types.items()
            if name in map(str.upper, schema.names)
        }
        self._schema = to_arrow_schema(schema)
        self._srid = int(options.get("srid", STATE_GRID))
        self._split_bytes = int(options.get("splitBytes", SPLIT_BYTES))
        self._box = (
            np.array(options["bbox"].split(","), float).reshape(2, 2)
            if "bbox" in options
            else None
        )
        self._filters: list[Filter] = []

    def _is_wanted(self, file: dict) -> bool:
        may_match = (_may_match_filter(file, predicate) for predicate in self._filters)
        return bool(file["records"]) and self._may_meet_box(file) and all(may_match)

    def _shares(self) -> list[list[dict]]:
        files = list(filter(self._is_wanted, self._files))
        split_counts = (
            min(math.ceil(file["length"] / self._split_bytes), file["records"])
            for file in files
        )
        files_with_counts = zip(files, split_counts)
        splits = [
            file | {"split": i, "splits": count}
            for file, count in files_with_counts
            for i in range(count)
        ]
        costs = np.array(
            [split["length"] // split["splits"] + _OPEN_COST_BYTES for split in splits]
        )
        return [splits[chunk] for chunk in split_by_cost(costs, self._split_bytes)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        splits = list(filter(self._is_wanted, _get_partition_splits(partition)))
        file_names = pa.array([split["name"] for split in splits], pa.string())
        for split_indices, record_numbers, *attributes, geom in read_features(
            self._types, self._srid, splits
        ):
            if not len(geom):
                continue
            flat = FlatParts.from_arrow(geom.field("parts"))
            bounds = (
                pa.array(bound, from_pandas=True)
                for bound in _compute_bounds(flat.xy, flat.vertex_offsets()).T
            )
            columns = dict(zip(map(str.lower, self._types), attributes)) | dict(
                zip(PLANE_BOX, bounds)
            )
            columns |= {
                "file": file_names.take(split_indices),
                "record_no": pa.array(record_numbers),
                "geom": geom,
            }
            output_columns = [
                columns[field.name.lower()].cast(field.type) for field in self._schema
            ]
            batch = pa.record_batch(output_columns, self._schema)
            if self._box is not None:
                lon_lat = convert_array(flat.xy, geom.field("srid")[0].as_py(), LON_LAT)
                batch = batch.filter(
                    self._meet_box(_compute_bounds(lon_lat, flat.vertex_offsets()))
                )
            yield batch

    def _meet_box(self, bounds: np.ndarray) -> np.ndarray:
        return ((bounds[:, :2] <= self._box[1]) & (bounds[:, 2:] >= self._box[0])).all(
            axis=1
        )

    def _may_meet_box(self, file: dict) -> bool:
        if self._box is None or not file["bounds"]:
            return True
        corners = np.reshape(file["bounds"], (2, 1, 2))
        return self._meet_box(
            lon_lat_extents(*corners, np.array([file["srid"] or self._srid]))
        )[0]


class _FilterPushdownReader(_FeatureReader):
    def pushFilters(self, filters: list[Filter]) -> list[Filter]:
        """Use the filters for file pruning only. Spark still applies every filter to the remaining records."""
        self._filters = filters
        return filters
