"""DataFrame utilities shared by the operators: single evaluation, checkpointing and size-checked broadcasts."""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import Any, NamedTuple

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from landlattice.functions.sql import quoted
from landlattice.session import get_shared_folder

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
BROADCAST_LIMIT_SETTING = "spark.landlattice.broadcastLimitBytes"
TASK_ROWS_SETTING = "spark.landlattice.rowsPerTask"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_BROADCAST_LIMIT = 64 << 20
_DEFAULT_TASK_ROWS = 1 << 20
_SHAPE_BATCH_BYTES = 1 << 20


def with_columns(df: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns, given as SQL expressions over the columns of ``df``."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def with_columns_once(df: DataFrame, **expressions: str) -> DataFrame:
    """Like ``with_columns``, but evaluate expensive expressions only once. The new columns come last.

    The optimizer inlines a column's expression into every downstream filter and join key that references it.
    Passing the values through a single-row generator ensures one evaluation per row.
    """
    other_cols = [quoted(name) for name in df.columns if name not in expressions]
    new_cols_sql = ", ".join(map(quoted, expressions))
    return with_columns(df, **expressions).selectExpr(
        *other_cols, f"inline(array(struct({new_cols_sql})))"
    )


def with_column_once(df: DataFrame, name: str, column: Column) -> DataFrame:
    """Like ``with_columns_once``, but for a single Column, such as a UDF call."""
    return df.withColumn(name, F.explode(F.array(column)))


def aggregate_by(df: DataFrame, keys: list[str], **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute aggregates given as SQL expressions."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {quoted(name)}") for name, sql in aggregates.items())
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks that the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, if configured, with a minimum of one partition per core."""
    return max(
        get_parallelism(spark), int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING, "1"))
    )


def estimate_shuffle_partitions(spark: SparkSession, row_count: float | None) -> int:
    """Estimate the partition count for a post-shuffle stage that generates and sorts or groups ``row_count`` rows.

    The generated rows use far more memory than the shuffled input, so the task count must scale with them.
    """
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    return max(
        get_shuffle_partitions(spark), math.ceil((row_count or 0) / rows_per_task)
    )


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a join side is broadcast.

    Spark makes several copies while building a broadcast and holds a few at once, so the default is also capped
    relative to the driver heap size.
    """
    default = min(_DEFAULT_BROADCAST_LIMIT, _heap_bytes(spark.sparkContext) // 32)
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(default)))


@cache
def _heap_bytes(context: SparkContext) -> int:
    return context._jvm.java.lang.Runtime.getRuntime().maxMemory()


def limit_geometry_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to 1 MB, unless a limit is already configured. Only jobs call this.

    A default batch holds up to 10,000 geometries or 64 MB, and a Python worker keeps several copies plus its results.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, _SHAPE_BATCH_BYTES)


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a step that is compute-intensive relative to its input size.

    Adaptive query execution (AQE) sizes partitions by bytes and would coalesce this work into a few tasks.
    It does not override an explicit partition count.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


class MaterializedFrame(NamedTuple):
    """A materialized DataFrame and the metrics collected while writing it."""

    df: DataFrame
    rows: int
    size_bytes: int
    figures: dict[str, Any]

    @property
    def is_small(self) -> bool:
        return self.size_bytes <= get_broadcast_limit(self.df.sparkSession)

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it is small enough, otherwise with a sort-merge hint.

        Both strategies tolerate key skew on the other side: either that side is not shuffled, or AQE
        splits the skewed partition.
        """
        return self.df.hint("broadcast" if self.is_small else "merge")


def materialize_with_stats(df: DataFrame, **aggregates: str) -> MaterializedFrame:
    """Materialize ``df``, collecting its row count, size and any extra aggregates in the same pass."""
    exprs = {"_rows": "count(1)", "_bytes": f"sum({row_bytes(df)})", **aggregates}
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation, *(F.expr(f"{sql} AS {name}") for name, sql in exprs.items())
        )
    )
    metrics = observation.get
    return MaterializedFrame(
        materialized_df, metrics.pop("_rows"), metrics.pop("_bytes") or 0, metrics
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and add a join hint; see ``MaterializedFrame.for_join``."""
    return materialize_with_stats(df).for_join()


def prepare_shuffle_join_side(df: DataFrame) -> DataFrame:
    """Materialize an aggregate and hint a sort-merge join so that it is never broadcast.

    AQE splits skewed partitions on the other side only if this side is materialized, not aggregated in the same stage.
    """
    return materialize(df).hint("merge")


def row_bytes(df: DataFrame) -> str:
    """Return SQL that estimates the in-memory size of a row of ``df``, in bytes."""
    return " + ".join(
        ["16L", *(_size_of(quoted(field.name), field.dataType) for field in df.schema)]
    )


def _size_of(value: str, data_type: DataType, depth: int = 0) -> str:
    """Return SQL that estimates the size of one value in a Spark row, in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _size_of(f"{value}.{quoted(f.name)}", f.dataType, depth)
                    for f in data_type
                ),
            ]
        )
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _size_of(f"map_entries({value})", ArrayType(entry_type), depth)
    if isinstance(data_type, ArrayType):
        item = f"_item{depth}"
        item_size = _size_of(item, data_type.elementType, depth + 1)
        if item not in item_size:
            return f"24 + coalesce(array_size({value}), 0L) * ({item_size})"
        return f"24 + coalesce(aggregate({value}, 0L, (_sum, {item}) -> _sum + {item_size}), 0)"
    return "8"


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
