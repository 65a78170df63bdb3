"""Streaming helpers for feeds: landing folders that continuously receive an input table's Parquet files.

Each streaming job has two parts. One function maps a stream to an unstarted ``DataStreamWriter``
and works with any source and trigger. A wrapper replays a stored table through it, as in a backfill,
and returns the final result. State and checkpoints are stored in the namespace, so a job restarted
with the same namespace resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from landlattice.execution import SHUFFLE_PARTITIONS_SETTING, get_parallelism
from landlattice.functions.sql import text
from landlattice.sources.datasets import DATASETS, read_dataset
from landlattice.sources.folders import Folder
from landlattice.sources.tables import Namespace

REPLAY_BATCHES = 3


def read_input_stream(
    spark: SparkSession, path: str, dataset: str, files_per_batch: int
) -> DataFrame:
    """Read a Parquet folder as a stream, using the dataset's declared schema."""
    reader = spark.readStream.schema(DATASETS[dataset].schema)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def replay_table(
    namespace: Namespace,
    data_dir: str,
    dataset: str,
    *arrival_order: str,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table as a stream of micro-batches, with files range-partitioned by ``arrival_order``."""
    df = read_dataset(namespace.spark, data_dir, dataset)
    path = namespace.folder(f"{dataset}_feed")
    files_per_batch = max(df.rdd.getNumPartitions(), 1)
    if not Folder(namespace.spark, path).has("_SUCCESS"):
        df.repartitionByRange(batches * files_per_batch, *arrival_order).write.mode(
            "overwrite"
        ).parquet(path)
    return read_input_stream(namespace.spark, path, dataset, files_per_batch)


def checkpointed_writer(
    stream: DataFrame, namespace: Namespace, name: str
) -> DataStreamWriter:
    return stream.writeStream.option(
        "checkpointLocation", namespace.folder(f"{name}_checkpoint")
    )


def append_to_table(
    stream: DataFrame, namespace: Namespace, table: str
) -> DataStreamWriter:
    """Return a writer that appends to a table with exactly-once semantics. Eagerly create the table if missing."""
    if not namespace.spark.catalog.tableExists(namespace.identifier(table)):
        Folder(namespace.spark, namespace.folder(table)).make()
        namespace.spark.catalog.createTable(
            namespace.identifier(table),
            namespace.folder(table),
            "parquet",
            stream.schema,
        )
    return (
        checkpointed_writer(stream, namespace, table)
        .format("parquet")
        .option("path", namespace.folder(table))
    )


def read_committed_rows(namespace: Namespace, table: str) -> DataFrame:
    """Return all rows that a stream has committed to the table so far."""
    namespace.spark.catalog.refreshTable(namespace.identifier(table))
    return namespace.scan_table(table)


def write_batch(df: DataFrame, namespace: Namespace, name: str, batch_id: int) -> None:
    """Write a micro-batch's rows to their own partition. Retries overwrite it, so the write is idempotent."""
    df.write.mode("overwrite").parquet(f"{namespace.folder(name)}/batch={batch_id}")


def read_batches(namespace: Namespace, table: str, schema: str) -> DataFrame:
    """Read all micro-batches written so far by ``write_batch`` under this name as a single table."""
    location = text(Folder(namespace.spark, namespace.folder(table)).make().path)
    definition = f"({schema}, batch bigint) USING parquet PARTITIONED BY (batch) LOCATION {location}"
    namespace.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {namespace.identifier(table)} {definition}"
    )
    namespace.spark.catalog.recoverPartitions(namespace.identifier(table))
    return namespace.scan_table(table).drop("batch")


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process all available data in micro-batches, then stop.

    A streaming query's state partition count is fixed when it first starts, and AQE never coalesces
    those partitions. If the session has not configured shuffle partitions, use one per core.
    """
    is_configured = spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None) is not None
    if not is_configured:
        spark.conf.set(SHUFFLE_PARTITIONS_SETTING, get_parallelism(spark))
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        if not is_configured:
            spark.conf.unset(SHUFFLE_PARTITIONS_SETTING)
    query.awaitTermination()
