"""Jobs that apply the address change feed to stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landlattice.execution import (
    run_concurrently,
    with_columns,
    materialize,
    aggregate_by,
)
from landlattice.operators.features import first_per_group, union_tables
from landlattice.operators.grid import GridIndex
from landlattice.operators.joins import join_points_in_polygons
from landlattice.plans.inputs import build_flood_index, with_coordinates
from landlattice.sources.datasets import read_dataset
from landlattice.sources.partitioned import PartitionedTable
from landlattice.sources.tables import Namespace

_LATEST_EDIT_FIRST = "edited_at DESC NULLS LAST, edit_id DESC"
_ADDRESS_COLUMNS = (
    "pfi",
    "edit_id",
    "property_pfi",
    "ezi_address",
    "locality_name",
    "postcode",
    "lon",
    "lat",
)
_ADDRESS_SCHEMA = (
    "pfi bigint, edit_id bigint, property_pfi bigint, ezi_address string, locality_name string, postcode string, "
    "lon double, lat double, edited_at timestamp_ntz, is_deleted boolean"
)
_VERSION_COLUMNS = ["pfi", "edited_at", "edit_id"]
_BASELINE_EXPOSURE_TABLE = "flood_exposure_at_start"
_EXPOSURE_SCHEMA = (
    "pfi bigint, edited_at timestamp_ntz, edit_id bigint, floods array<bigint>"
)


def _read_latest_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_per_group(
        read_dataset(spark, data_dir, "addresses"), ["pfi"], "ufi DESC"
    )


def _with_null_edit_columns(addresses: DataFrame) -> DataFrame:
    return with_columns(
        addresses, edit_id="bigint(NULL)", edited_at="CAST(NULL AS TIMESTAMP_NTZ)"
    )


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each address."""
    return first_per_group(edits, ["pfi"], _LATEST_EDIT_FIRST)


class AddressRegister:
    """The ``current_address`` table. Deletes leave a tombstone so that older edits cannot restore the address."""

    def __init__(self, tables: Namespace):
        self.table = PartitionedTable(
            tables, "current_address", ["pfi"], _ADDRESS_SCHEMA, [_LATEST_EDIT_FIRST]
        )

    def start_from(self, addresses: DataFrame) -> None:
        """Upsert an initial snapshot of one raw address per ``pfi``, preserving any edits already merged."""
        snapshot = with_coordinates(_with_null_edit_columns(addresses))
        self.table.upsert(
            snapshot.selectExpr(*_ADDRESS_COLUMNS, "edited_at", "false AS is_deleted")
        )

    def merge(self, edits: DataFrame) -> None:
        """Upsert a batch of edits. The latest edit takes precedence, so batching and order do not affect the result."""
        latest_edits = with_coordinates(get_latest_edits(edits))
        self.table.upsert(
            latest_edits.selectExpr(
                *_ADDRESS_COLUMNS, "edited_at", "edit_kind = 'delete' AS is_deleted"
            )
        )

    def read(self) -> DataFrame:
        return self.table.read().where("NOT is_deleted").select(*_ADDRESS_COLUMNS)


def merge_address_edits(
    spark: SparkSession, data_dir: str, batches: int = 3, namespace: str | None = None
) -> DataFrame:
    """Store the latest version of each address, merge the edits in order of arrival, and return the result.

    Pass the ``namespace`` of an earlier run to merge the edits into that run's table.
    """
    register = AddressRegister(Namespace.named_or_new(spark, namespace))
    edits = with_columns(
        read_dataset(spark, data_dir, "address_edits"),
        arrival="timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', received_at)",
    )
    _, (min_arrival, max_arrival) = run_concurrently(
        spark,
        lambda: register.start_from(_read_latest_addresses(spark, data_dir)),
        edits.selectExpr("min(arrival)", "max(arrival)").first,
    )
    for batch_id in range(0 if min_arrival is None else batches):
        register.merge(
            edits.where(
                f"(arrival - {min_arrival}L) * {batches} DIV {max_arrival - min_arrival + 1} = {batch_id}"
            )
        )
    return register.read()


class FloodExposure:
    """The ``flood_exposure`` table, listing the floods that contain each currently or previously flooded address."""

    def __init__(self, tables: Namespace, floods: GridIndex):
        self.table = PartitionedTable(
            tables, "flood_exposure", ["pfi"], _EXPOSURE_SCHEMA, [_LATEST_EDIT_FIRST]
        )
        self._tables, self._floods = tables, floods

    def start_from(self, addresses: DataFrame) -> None:
        """Join one raw address per ``pfi`` to the floods and save ``flood_exposure_at_start``, unless it exists."""
        if not self._tables.has_table(_BASELINE_EXPOSURE_TABLE):
            pairs = materialize(self._tested(_with_null_edit_columns(addresses)))
            self._store(pairs)
            self._tables.create_table(
                _BASELINE_EXPOSURE_TABLE, pairs.select("pfi", "feature_id")
            )

    def apply(self, edits: DataFrame) -> None:
        """Recompute exposure for the edited addresses only. Edits older than the stored version are ignored."""
        latest_edits = materialize(get_latest_edits(edits))
        exposure_resets = latest_edits.selectExpr(
            *_VERSION_COLUMNS, "bigint(NULL) AS feature_id"
        )
        self._store(
            union_tables(
                [
                    self._tested(latest_edits.where("edit_kind != 'delete'")),
                    exposure_resets,
                ]
            )
        )

    def _tested(self, addresses: DataFrame) -> DataFrame:
        return join_points_in_polygons(
            with_coordinates(addresses), self._floods
        ).select(*_VERSION_COLUMNS, "feature_id")

    def _store(self, pairs: DataFrame) -> None:
        self.table.upsert(
            aggregate_by(pairs, _VERSION_COLUMNS, floods="collect_list(feature_id)")
        )

    def pairs(self) -> DataFrame:
        return self.table.read().selectExpr("pfi", "explode(floods) AS feature_id")

    def pairs_before_edits(self) -> DataFrame:
        return self._tables.scan_table(_BASELINE_EXPOSURE_TABLE)


def refresh_flood_exposure(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Store baseline exposure, apply the edits, and label each address-flood pair 'entered', 'left' or 'stayed'."""
    exposure = FloodExposure(
        Namespace.named_or_new(spark, namespace), build_flood_index(spark, data_dir)
    )
    exposure.start_from(_read_latest_addresses(spark, data_dir))
    baseline_pairs = exposure.pairs_before_edits()
    exposure.apply(read_dataset(spark, data_dir, "address_edits"))
    combined_pairs = union_tables(
        [
            with_columns(baseline_pairs, is_after="false"),
            with_columns(exposure.pairs(), is_after="true"),
        ]
    )
    outcome_expr = "CASE WHEN min(is_after) THEN 'entered' WHEN max(is_after) THEN 'stayed' ELSE 'left' END"
    return aggregate_by(combined_pairs, ["pfi", "feature_id"], outcome=outcome_expr)
