"""Streaming flood exposure jobs over address edits and flood extents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from landlattice.execution import (
    run_concurrently,
    with_columns,
    materialize,
    materialize_with_stats,
    aggregate_by,
)
from landlattice.functions.geometry import POLYGONS, bounds
from landlattice.functions.projection import LON_LAT, STATE_GRID
from landlattice.functions.sql import parse_strict_date
from landlattice.operators.geometry import assign_srid, reproject, validate_wkt
from landlattice.operators.grid import GridIndex
from landlattice.operators.joins import join_points_in_polygons
from landlattice.plans.inputs import (
    build_flood_index,
    build_grid_index,
    read_valid_points,
    with_coordinates,
)
from landlattice.sources.partitioned import PartitionedTable
from landlattice.sources.point_store import read_points_near_boxes, write_point_store
from landlattice.sources.tables import Namespace
from landlattice.streaming.feeds import (
    append_to_table,
    checkpointed_writer,
    read_committed_rows,
    replay_table,
    run_available_now,
    write_batch,
)


def alert_writer(
    edits: DataFrame, floods: GridIndex, tables: Namespace
) -> DataStreamWriter:
    """Append to ``flood_alerts`` whenever an edit places an address inside a known flood.

    An edit may be redelivered arbitrarily late, so there is no watermark. Deduplicating after the
    join keeps state for the alerts only, not for every edit.
    """
    matches = join_points_in_polygons(
        with_coordinates(edits.where("edit_kind != 'delete'")), floods
    )
    alerts = matches.select(
        "edit_id", "pfi", "edited_at", "ezi_address", "feature_id", "incident_n"
    )
    return append_to_table(
        alerts.dropDuplicates(["edit_id", "feature_id"]), tables, "flood_alerts"
    )


def stream_flood_alerts(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Replay the address edits against the known floods, and return all alerts."""
    tables = Namespace.named_or_new(spark, namespace)
    edits, floods = run_concurrently(
        spark,
        lambda: replay_table(
            tables, data_dir, "address_edits", "received_at", "edit_id"
        ),
        lambda: build_flood_index(spark, data_dir, "incident_n"),
    )
    run_available_now(spark, alert_writer(edits, floods, tables))
    return read_committed_rows(tables, "flood_alerts")


def flooded_addresses(tables: Namespace) -> PartitionedTable:
    """Return the flood counts table, partitioned by quarter-degree cell. ``batch`` is a row's last applied batch."""
    schema = "ufi bigint, floods bigint, first_day date, last_day date, lon double, lat double, batch bigint"
    bucket_expr = "10000 * floor(4 * lat) + floor(4 * lon)"
    return PartitionedTable(
        tables, "flooded_addresses", ["ufi"], schema, bucket=bucket_expr
    )


def observation_writer(
    flood_extents: DataFrame, addresses: DataFrame, tables: Namespace
) -> DataStreamWriter:
    """Join streaming flood extents to a point store of distinct addresses and upsert into ``flooded_addresses``.

    Each micro-batch reads only the parts of the store near its extents, and rewrites only the partitions that contain
    a matched address. Invalid extents are written to ``rejected_outlines``.
    """
    table = flooded_addresses(tables)
    address_columns = ["ufi", "lon", "lat"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated = assign_srid(
            validate_wkt(batch_df, "geometry", POLYGONS), STATE_GRID
        )
        reprojected = materialize(reproject(validated, LON_LAT, from_srid=STATE_GRID))
        floods = with_columns(
            reprojected.where("status = 'ok'"),
            day=parse_strict_date("flood_obs_"),
            **bounds("geom"),
        )
        flood_index, nearby_addresses, _ = run_concurrently(
            batch_df.sparkSession,
            lambda: build_grid_index(floods.select("feature_id", "day", "geom")),
            lambda: read_points_near_boxes(addresses, floods),
            lambda: write_batch(
                reprojected.where("status != 'ok'").drop("geom"),
                tables,
                "rejected_outlines",
                batch_id,
            ),
        )
        matches = join_points_in_polygons(nearby_addresses, flood_index)
        counts = aggregate_by(
            matches,
            address_columns,
            floods="count(1)",
            first_day="min(day)",
            last_day="max(day)",
        )
        increments = materialize_with_stats(
            counts, buckets=f"collect_set({table.bucket})"
        )
        existing = table.read(increments.figures["buckets"]).join(
            increments.for_join(), "ufi", "left_semi"
        )
        totals = aggregate_by(
            existing.unionByName(increments.df, allowMissingColumns=True),
            address_columns,
            floods="sum(floods)",
            first_day="min(first_day)",
            last_day="max(last_day)",
            batch="coalesce(max(batch), -1)",
        )
        table.upsert(
            with_columns(totals.where(f"batch < {batch_id}"), batch=f"{batch_id}L")
        )

    return checkpointed_writer(
        flood_extents.dropDuplicates(["feature_id"]), tables, "flooded_addresses"
    ).foreachBatch(process_batch)


def stream_flood_observations(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Replay the flood extents, and return the flood count and first and last flood date per flooded address."""
    tables = Namespace.named_or_new(spark, namespace)
    addresses = (
        read_valid_points(spark, data_dir, "addresses")
        .select("ufi", "lon", "lat")
        .distinct()
    )
    flood_extents, address_store = run_concurrently(
        spark,
        lambda: replay_table(tables, data_dir, "flood_extents", "feature_id"),
        lambda: write_point_store(tables, "address_store", addresses),
    )
    run_available_now(spark, observation_writer(flood_extents, address_store, tables))
    return flooded_addresses(tables).read().drop("lon", "lat", "batch")
