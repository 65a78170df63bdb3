"""Streaming aggregation of address edit counts by day and H3 cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from landlattice.execution import with_columns, aggregate_by
from landlattice.operators.hexgrid import index_points
from landlattice.plans.inputs import COARSE_RESOLUTION, with_coordinates
from landlattice.sources.partitioned import PartitionedTable
from landlattice.sources.tables import Namespace
from landlattice.streaming.feeds import (
    checkpointed_writer,
    replay_table,
    run_available_now,
)


def daily_edit_counts(namespace: Namespace) -> PartitionedTable:
    """Return the daily counts table, partitioned by month so that a micro-batch rewrites only recent partitions."""
    schema = (
        "edit_day date, cellid bigint, edits bigint, inserts bigint, late_edits bigint"
    )
    month_expr = "100 * year(edit_day) + month(edit_day)"
    return PartitionedTable(
        namespace,
        "daily_edit_counts",
        ["edit_day", "cellid"],
        schema,
        bucket=month_expr,
    )


def daily_count_writer(edits: DataFrame, namespace: Namespace) -> DataStreamWriter:
    """Return a writer that upserts changed counts. Edits are counted by event date, however late they arrive."""
    valid_df = with_coordinates(edits.dropDuplicates(["edit_id"])).where(
        "lon IS NOT NULL"
    )
    counts = aggregate_by(
        with_columns(
            index_points(valid_df, COARSE_RESOLUTION, output="cellid"),
            edit_day="date(edited_at)",
        ),
        ["edit_day", "cellid"],
        edits="count(1)",
        inserts="count_if(edit_kind = 'insert')",
        late_edits="count_if(received_at > edited_at + INTERVAL 24 HOURS)",
    )
    table = daily_edit_counts(namespace)
    writer = checkpointed_writer(counts, namespace, "daily_edit_counts")
    return writer.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )


def stream_daily_edits_by_cell(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Replay the address edits, and return their counts per day and coarse H3 cell."""
    ns = Namespace.named_or_new(spark, namespace)
    run_available_now(
        spark,
        daily_count_writer(
            replay_table(ns, data_dir, "address_edits", "received_at", "edit_id"), ns
        ),
    )
    return daily_edit_counts(ns).read()
