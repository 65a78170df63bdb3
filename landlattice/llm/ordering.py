"""Assign global row numbers to a large table in sort order, without shuffling it into a single partition."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landlattice.execution import (
    with_columns,
    materialize,
    materialize_with_stats,
    get_shuffle_partitions,
    aggregate_by,
)

_RANGE_BYTES = 256 << 20

# Number of low bits ``monotonically_increasing_id`` uses for the row index; the high bits hold the partition id.
_ROW_BITS = 33


def with_positions(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Add a consecutive, 0-based ``position`` column, ordered by ``sort_cols`` ascending with nulls first.

    The sort columns should uniquely identify each row. Rows are range-partitioned, sorted and materialized, and only
    one count per partition is collected to the driver.
    """
    source = materialize_with_stats(df)
    num_partitions = max(
        math.ceil(source.size_bytes / _RANGE_BYTES),
        min(get_shuffle_partitions(df.sparkSession), source.rows),
        1,
    )
    sorted_df = source.df.repartitionByRange(
        num_partitions, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    numbered = materialize(
        with_columns(sorted_df, position="monotonically_increasing_id()")
    )
    with_partition_id = with_columns(
        numbered, _range=f"int(shiftright(position, {_ROW_BITS}))"
    )
    counts = dict(
        aggregate_by(with_partition_id, ["_range"], rows="count(1)").collect()
    )
    offsets = [
        0,
        *accumulate(
            counts.get(partition_id, 0) for partition_id in range(num_partitions)
        ),
    ]
    offset = F.get(F.from_json(F.lit(str(offsets)), "array<bigint>"), F.col("_range"))
    return with_partition_id.withColumn(
        "position", offset + F.col("position") % (1 << _ROW_BITS)
    ).drop("_range")
