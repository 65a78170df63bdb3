"""A two-pass external shuffle into shards, using only DataFrame operations.

The first pass partitions records by a seeded hash into buckets that fit in memory. The second loads each bucket,
permutes it with Fisher-Yates and writes it. Concatenating the buckets gives a uniform random permutation of all
records, which is split into contiguous shards of equal size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from landlattice.execution import (
    with_columns,
    broadcast_if_small,
    row_bytes,
    get_shuffle_partitions,
    aggregate_by,
)
from landlattice.functions.sql import let
from landlattice.llm.corpus import read_table, unnest_row, with_row_keys
from landlattice.sources.folders import ScratchFolder

BUCKET_BYTES = 8 << 20

# Compute prefix sums of bucket sizes in runs of this many buckets, so that no single task sorts them all.
_BUCKETS_PER_RUN = 4096


def fisher_yates_sql(count: str, seed: str) -> str:
    """Build SQL for a Fisher-Yates permutation of 0 to ``count - 1``.

    This is equivalent to swapping positions t and ``pmod(xxhash64(seed, t), t + 1)`` for t = 0, 1, and so on. SQL
    arrays are immutable, so the swaps are resolved in O(n log n), following Shun et al., "Sequential Random
    Permutation, List Contraction and Tree Contraction are Highly Parallel" (2015):

    - Step t moves item t to its swap target, so a position ends up with the item of the last step that targeted it.
    - A position that is never targeted keeps the item its own step displaced: that of the previous step with the same
      target, or else whatever the target's own step displaced. Pointer doubling resolves these chains.
    """
    steps = f"sequence(0, {count} - 1)"
    swaps = f"transform({steps}, t -> struct(int(pmod(xxhash64({seed}, t), t + 1)) AS place, t AS step))"
    # After sorting, the swaps that target each position are followed by a sentinel whose step is count + position.
    sorted_swaps = f"sort_array(concat({swaps}, transform({steps}, t -> struct(t AS place, {count} + t AS step))))"
    prev_step = (
        "IF(get(_visits, i - 1).place = v.place, get(_visits, i - 1).step, NULL)"
    )
    linked_swap = f"struct(v.step AS step, v.place AS place, {prev_step} AS earlier)"
    by_step = f"sort_array(transform(_visits, (v, i) -> {linked_swap}))"
    pointers = (
        f"transform({steps}, t -> IF(_steps[t].earlier IS NULL, _steps[t].place, t))"
    )
    roots = f"aggregate(sequence(0, int(log2({count}))), {pointers}, (hop, _) -> transform(hop, t -> hop[t]))"
    permutation = f"transform({roots}, (t, place) -> coalesce(_steps[{count} + place].earlier, _steps[t].earlier))"
    return let("_steps", let("_visits", sorted_swaps, by_step), permutation)


def _compute_bucket_offsets(bucketed_df: DataFrame) -> DataFrame:
    """Return each ``bucket`` with its ``start`` offset, the number of records in all preceding buckets."""
    bucket_sizes = with_columns(
        aggregate_by(bucketed_df, ["bucket"], records="count(1)"),
        run=f"bucket div {_BUCKETS_PER_RUN}",
    )
    run_sizes = aggregate_by(bucket_sizes, ["run"], records="sum(records)")
    run_offsets = run_sizes.selectExpr(
        "run", "sum(records) OVER (ORDER BY run) - records AS run_start"
    )
    return bucket_sizes.join(run_offsets, "run").selectExpr(
        "bucket",
        "run_start + sum(records) OVER (PARTITION BY run ORDER BY bucket) - records AS start",
    )


def shuffle_into_shards(
    records: DataFrame,
    shards: int,
    keys: Sequence[str] = ("doc_id",),
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Randomly assign every row a ``shard`` and a consecutive ``slot`` within it, both zero-based.

    Shard sizes differ by at most one row. The order depends only on the rows, the seed and ``bucket_bytes`` (the mean
    bucket size), not on the cluster or the input partitioning.

    ``keys`` are the columns to hash. Rows with null or duplicate keys, and fully duplicate rows, are kept and
    distributed like any others. Values are not interpreted, so null, empty and long texts pass through unchanged.
    Existing ``shard`` or ``slot`` columns are overwritten. Empty input returns no rows.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    row_count, total_bytes = records.selectExpr(
        "count(1)", f"sum({row_bytes(records)})"
    ).first()
    num_buckets = max(math.ceil((total_bytes or 0) / bucket_bytes), 1)
    bucketed_df = with_columns(
        with_row_keys(records, keys, seed), bucket=f"pmod(ticket, {num_buckets}L)"
    )
    bucket_offsets = broadcast_if_small(_compute_bucket_offsets(bucketed_df))

    partitioned_df = bucketed_df.repartition(
        max(get_shuffle_partitions(records.sparkSession), num_buckets), "bucket"
    )
    comparator = "(a, b) -> CASE WHEN a.ticket < b.ticket THEN -1 WHEN a.ticket > b.ticket THEN 1 ELSE 0 END"
    collected_df = aggregate_by(
        partitioned_df,
        ["bucket"],
        held=f"array_sort(collect_list(struct(ticket, row)), {comparator})",
    )
    permutation = fisher_yates_sql("size(held)", f"{seed}L, bucket")
    shuffled_df = collected_df.selectExpr(
        "bucket",
        f"posexplode(transform({permutation}, at -> held[at].row)) AS (place, row)",
    )

    ranked_df = with_columns(
        shuffled_df.join(bucket_offsets, "bucket"), rank="start + place"
    )
    sharded_df = with_columns(
        ranked_df, shard=f"int(rank * {shards} div {max(row_count, 1)})"
    )
    return unnest_row(
        sharded_df,
        shard="shard",
        slot=f"rank - (shard * {row_count}L + {shards - 1}) div {shards}",
    )


def write_shards(
    records: DataFrame, output_dir: str, shards: int, **options
) -> DataFrame:
    """Write the output of ``shuffle_into_shards`` to a new Parquet directory partitioned by shard, and read it back.

    Each bucket is written in slot order by the task that shuffled it, so no single task has to process a whole shard.
    """
    shuffled_df = shuffle_into_shards(records, shards, **options)
    shuffled_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)
    return records.sparkSession.read.schema(shuffled_df.schema).parquet(output_dir)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into eight stored shards with balanced row counts, and return a manifest of their rows."""
    stored_df = write_shards(
        read_table(spark, data_dir, "documents"),
        f"{ScratchFolder(spark, 'shuffle').path}/shards",
        8,
    )
    return stored_df.selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )
