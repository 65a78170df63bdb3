"""Upserts into plain partitioned Parquet: read, merge and overwrite only the affected partitions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landlattice.execution import (
    with_columns,
    broadcast_if_small,
    materialize_with_stats,
    get_shuffle_partitions,
)
from landlattice.operators.features import first_per_group, union_tables
from landlattice.sources.folders import Folder
from landlattice.sources.tables import Namespace

# Below this mean file size, an upsert also compacts the affected partitions, at the cost of shuffling them.
_SMALL_FILE_BYTES = 1 << 20


def hash_bucket_expr(folder: Folder, *keys: str) -> str:
    """Return SQL for a row's hash bucket. A folder's bucket count is fixed on first use: one per shuffle partition."""
    if not folder.has("_buckets"):
        folder.make().write_note("_buckets", str(get_shuffle_partitions(folder.spark)))
    return f"pmod(hash({', '.join(keys)}), {folder.read_note('_buckets')})"


def read_partitions(
    folder: Folder, schema: str, buckets: Iterable[int] | None = None
) -> DataFrame:
    """Read a folder partitioned by ``bucket``. If ``buckets`` is given, only those partitions are listed and read."""
    existing_dirs = {name for name in folder.names() if name.startswith("bucket=")}
    selected_dirs = (
        existing_dirs
        if buckets is None
        else existing_dirs & {f"bucket={bucket}" for bucket in buckets}
    )
    reader = folder.spark.read.schema(f"{schema}, bucket int").option(
        "basePath", folder.make().path
    )
    return reader.parquet(*(f"{folder.path}/{name}" for name in selected_dirs))


def overwrite_partitions(
    df: DataFrame,
    folder: Folder,
    partition_columns: Sequence[str],
    sort_columns: Sequence[str],
    unchanged_df: DataFrame | None = None,
) -> None:
    """Overwrite only the partitions present in ``df``. Large partitions are written as multiple files.

    ``unchanged_df`` holds additional rows read from those partitions, which are written back without a shuffle.
    """
    rebalanced_df = df.hint("rebalance", *partition_columns)
    sorted_df = (
        rebalanced_df
        if unchanged_df is None
        else union_tables([rebalanced_df, unchanged_df])
    ).sortWithinPartitions(*partition_columns, *sort_columns)
    options = {
        "partitionOverwriteMode": "dynamic",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    sorted_df.write.options(**options).parquet(
        folder.make().path, "overwrite", list(partition_columns)
    )


class PartitionedTable:
    """A plain Parquet table with one row per key, directly readable by any tool.

    It is partitioned by ``bucket``, an integer SQL expression derived from the key (a hash by default). Choose one
    that keeps each batch within few partitions. Deduplication keeps the first row per key in the SQL sort order
    ``precedence``, breaking ties in favour of the most recently upserted row.
    """

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        keys: list[str],
        schema: str,
        precedence: Sequence[str] = (),
        bucket: str | None = None,
    ):
        self._folder = Folder(namespace.spark, namespace.folder(name))
        self._keys = keys
        self._schema = schema
        self._precedence = precedence
        self.bucket = f"int({bucket or hash_bucket_expr(self._folder, *keys)})"
        self._finish_stopped_write()

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        return read_partitions(self._folder, self._schema, buckets).drop("bucket")

    def upsert(self, df: DataFrame) -> None:
        """Merge ``df`` into the table. This is idempotent, so an interrupted upsert can be retried with the same rows."""
        columns = StructType.fromDDL(self._schema).names
        updates = materialize_with_stats(
            df.selectExpr(*columns, f"{self.bucket} AS bucket"),
            buckets="collect_set(bucket)",
        )
        if updates.rows:
            existing_df = read_partitions(
                self._folder, self._schema, updates.figures["buckets"]
            )
            unchanged_df = None
            if self._folder.mean_file_bytes() >= _SMALL_FILE_BYTES:
                existing_df, unchanged_df = self._split_by_keys(existing_df, updates.df)
            combined_df = union_tables(
                [
                    with_columns(existing_df, _is_new="false"),
                    with_columns(updates.df, _is_new="true"),
                ]
            )
            merged_df = first_per_group(
                combined_df, self._keys, ", ".join([*self._precedence, "_is_new DESC"])
            )
            overwrite_partitions(
                merged_df.drop("_is_new"),
                self._folder,
                ["bucket"],
                self._keys,
                unchanged_df,
            )

    def _split_by_keys(
        self, existing_df: DataFrame, updates_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split the existing rows into those that match a key in ``updates_df`` and those that do not."""
        update_keys = broadcast_if_small(
            updates_df.selectExpr(
                *(f"{key} AS _key{i}" for i, key in enumerate(self._keys))
            )
        )
        join_condition = F.expr(
            " AND ".join(f"{key} <=> _key{i}" for i, key in enumerate(self._keys))
        )
        return existing_df.join(
            update_keys, join_condition, "left_semi"
        ), existing_df.join(update_keys, join_condition, "left_anti")

    def _finish_stopped_write(self) -> None:
        """Complete an interrupted commit. Spark swaps in staged partitions one by one, so a crash can leave one missing."""
        for staging_dir in (
            self._folder / name
            for name in self._folder.names()
            if name.startswith(".spark-staging-")
        ):
            for name in staging_dir.names() if staging_dir.has("_SUCCESS") else ():
                if name.startswith("bucket="):
                    (self._folder / name).replace_with(staging_dir / name)
