"""Result tables, views and output folders, grouped under a namespace."""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from landlattice.execution import run_concurrently
from landlattice.functions.sql import quoted, text
from landlattice.session import get_namespace_root
from landlattice.sources.folders import Folder, ScratchFolder

DEFAULT_NAMESPACE = "landlattice"

# Written to a table's folder after its data. Holds the schema and format as a CREATE TABLE DDL fragment.
_DEFINITION_FILE = "_definition.sql"

_PROPERTY_PREFIX = "landlattice."

_catalog_lock = threading.RLock()


class BucketSpec(NamedTuple):
    """Hash bucketing into ``count`` files by ``column``, each sorted by it. Joins on that column avoid a shuffle."""

    column: str
    count: int


class Namespace:
    """A catalog database, ``schema`` or ``catalog.schema``, that holds Parquet tables.

    An existing database keeps its location. A new one is created by name under ``get_namespace_root``, so a later
    process with the same configuration can recover its tables, checkpoints and state, with or without a metastore.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str = DEFAULT_NAMESPACE,
        root: str | None = None,
    ):
        self.spark, self.name = spark, name
        self._identifier = ".".join(map(quoted, name.split(".")))
        if not spark.catalog.databaseExists(self._identifier):
            location = text(f"{root or get_namespace_root(spark)}/{name.lower()}.db")
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self._identifier} LOCATION {location}"
            )
        self._location = spark.catalog.getDatabase(self._identifier).locationUri.rstrip(
            "/"
        )

    @classmethod
    def named_or_new(cls, spark: SparkSession, name: str | None) -> Namespace:
        """Return the named namespace or, without a name, an empty, isolated one scoped to this process."""
        if name:
            return cls(spark, name)
        return cls(
            spark,
            f"{DEFAULT_NAMESPACE}_{uuid.uuid4().hex[:12]}",
            ScratchFolder(spark, "namespace").path,
        )

    def identifier(self, table: str) -> str:
        return f"{self._identifier}.{quoted(table)}"

    def folder(self, name: str) -> str:
        """Return the path of the named output folder."""
        return f"{self._location}/{name}"

    def has_table(self, table: str) -> bool:
        """Return whether the table exists, registering it in the catalog if an earlier process wrote it."""
        with _catalog_lock:
            if self.spark.catalog.tableExists(self.identifier(table)):
                return True
            table_dir = self._copies(table)
            latest = next(
                (
                    name
                    for name in reversed(table_dir.names())
                    if table_dir.has(f"{name}/{_DEFINITION_FILE}")
                ),
                None,
            )
            if latest:
                self._point_at(table, table_dir / latest)
            return latest is not None

    def scan_table(self, table: str) -> DataFrame:
        with _catalog_lock:
            self.has_table(table)
            return self.spark.table(self.identifier(table))

    def properties(self, table: str) -> dict[str, Any]:
        """Return the custom table properties that were written with the data."""
        with _catalog_lock:
            self.has_table(table)
            rows = self.spark.sql(
                f"SHOW TBLPROPERTIES {self.identifier(table)}"
            ).collect()
        prefixed = (
            (name, value) for name, value in rows if name.startswith(_PROPERTY_PREFIX)
        )
        return {
            name.removeprefix(_PROPERTY_PREFIX): json.loads(value)
            for name, value in prefixed
        }

    def require_absent(self, table: str) -> None:
        if self.has_table(table):
            raise FileExistsError(f"table {self.name}.{table} already exists")

    def create_table(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Create a Parquet table from ``df`` and return a DataFrame that reads it. Fail if the table exists."""
        self.require_absent(table)
        return self.overwrite_table(table, df, partition_by)

    def overwrite_table(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        buckets: BucketSpec | None = None,
        properties: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Overwrite a table's data and schema, and return a DataFrame that reads it. ``df`` may read the old table.

        Data is written to a new version folder before the table location is switched, so a failure leaves the
        previous version readable. The superseded folder is deleted if this process wrote it. ``properties`` are small
        metadata values that are replaced together with the data.
        """
        table_dir = self._copies(table)
        previous_versions = table_dir.names()
        version = (
            int(previous_versions[-1].partition("-")[0]) + 1 if previous_versions else 0
        )
        version_dir = (table_dir / f"{version:06d}-{uuid.uuid4().hex[:8]}").make()
        try:
            self._write(df, version_dir.path, partition_by, buckets)
        except Exception:
            version_dir.remove_if_own()
            raise
        clauses = (
            f" PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
            if partition_by
            else ""
        )
        if buckets:
            column = quoted(buckets.column)
            clauses += f" CLUSTERED BY ({column}) SORTED BY ({column}) INTO {buckets.count} BUCKETS"
        if properties:
            prefixed = (
                (_PROPERTY_PREFIX + name, json.dumps(value))
                for name, value in properties.items()
            )
            assignments = (f"{text(name)} = {text(value)}" for name, value in prefixed)
            clauses += f" TBLPROPERTIES ({', '.join(assignments)})"
        version_dir.write_note(
            _DEFINITION_FILE,
            f"({df.schema.toNullable().toDDL()}) USING parquet{clauses}",
        )
        self._point_at(table, version_dir)
        for name in previous_versions:
            if table_dir.has(f"{name}/{_DEFINITION_FILE}"):
                (table_dir / name).remove_if_own()
        return self.scan_table(table)

    def overwrite_tables(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several independent tables concurrently."""
        writes = (
            partial(self.overwrite_table, table, df) for table, df in tables.items()
        )
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def materialize_query(
        self, table: str, sql: str, args: dict | None = None
    ) -> DataFrame:
        """Emulate CREATE OR REPLACE TABLE ... AS SELECT. The query may read the table that it replaces."""
        return self.overwrite_table(table, self.spark.sql(sql, args))

    def _write(
        self,
        df: DataFrame,
        path: str,
        partition_by: Sequence[str],
        buckets: BucketSpec | None,
    ) -> None:
        if not buckets:
            df.write.parquet(path, "append", list(partition_by) or None)
            return
        # Spark supports bucketed writes only to tables. The staging table is external, so dropping it keeps the files.
        staging_table, (column, num_buckets) = (
            self.identifier(f"draft_{uuid.uuid4().hex}"),
            buckets,
        )
        writer = (
            df.repartition(num_buckets, column)
            .write.bucketBy(num_buckets, column)
            .sortBy(column)
        )
        writer.saveAsTable(
            staging_table, "parquet", partitionBy=list(partition_by) or None, path=path
        )
        self.spark.sql(f"DROP TABLE {staging_table}")

    def _copies(self, table: str) -> Folder:
        return Folder(self.spark, self.folder(f"{table.lower()}.table"))

    def _point_at(self, table: str, version_dir: Folder) -> None:
        definition = version_dir.read_note(_DEFINITION_FILE)
        with _catalog_lock:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.identifier(table)}")
            self.spark.sql(
                f"CREATE TABLE {self.identifier(table)} {definition} LOCATION {text(version_dir.path)}"
            )
            if "USING parquet PARTITIONED BY" in definition:
                self.spark.catalog.recoverPartitions(self.identifier(table))


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a session-scoped temporary view without materializing it."""
    df.createOrReplaceTempView(name)
    return df
