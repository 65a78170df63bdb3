"""A spatially partitioned table of lon/lat points, so that small bounding box queries scan little data.

The table is partitioned by whole degree. Within a partition, files hold disjoint ranges of narrow east-west
strips, so Parquet min/max statistics can skip irrelevant files and pages. Range partitioning adapts to the
data distribution, so dense areas get more files rather than larger ones.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from landlattice.execution import with_columns
from landlattice.functions.geometry import BOX
from landlattice.functions.planar import grid_range
from landlattice.functions.sql import double
from landlattice.sources.tables import Namespace

_STRIPS_PER_DEGREE = 64
_PARTITION_COLUMNS = ("lat_degree", "lon_degree")


def write_point_store(
    namespace: Namespace, table_name: str, points: DataFrame
) -> DataFrame:
    """Overwrite the point store and return a DataFrame that reads from it."""
    keyed_points = with_columns(
        points,
        lat_degree="floor(lat)",
        lon_degree="floor(lon)",
        strip=f"floor(lat * {_STRIPS_PER_DEGREE})",
    )
    sort_columns = [*_PARTITION_COLUMNS, "strip", "lon", points.columns[0]]
    return namespace.overwrite_table(
        table_name,
        keyed_points.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        ),
        _PARTITION_COLUMNS,
    )


def read_window(
    store: DataFrame, west: float, south: float, east: float, north: float
) -> DataFrame:
    """Return the stored points within a bounding box, including its boundary."""
    for axis, low, high in (("lon", west, east), ("lat", south, north)):
        store = store.where(
            f"{axis}_degree BETWEEN {math.floor(low)} AND {math.floor(high)}"
        )
        store = store.where(f"{axis} BETWEEN {double(low)} AND {double(high)}")
    return store.drop(*_PARTITION_COLUMNS, "strip")


def read_points_near_boxes(store: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return points in the partitions and strips that intersect ``boxes``. Even worldwide, the keys fit in an IN list."""
    west, south, east, north = (
        f"least(greatest({edge}, -{limit}), {limit})"
        for edge, limit in zip(BOX, (180, 90, 180, 90))
    )
    strips = with_columns(
        boxes,
        strip=f"explode({grid_range(south, north, double(1 / _STRIPS_PER_DEGREE))})",
    )
    partition_exprs = (
        f"floor(strip / {_STRIPS_PER_DEGREE})",
        f"explode({grid_range(west, east, '1')})",
    )
    box_partitions = with_columns(
        strips, **dict(zip(_PARTITION_COLUMNS, partition_exprs))
    )
    pruning_keys = (
        "1000 * lat_degree + least(greatest(lon_degree, -180), 180)",
        "strip",
    )
    for key, values in zip(
        pruning_keys,
        box_partitions.selectExpr(
            *(f"collect_set({key})" for key in pruning_keys)
        ).first(),
    ):
        store = store.where(
            f"{key} IN ({', '.join(map(str, values))})" if values else "false"
        )
    return store.drop(*_PARTITION_COLUMNS, "strip")
