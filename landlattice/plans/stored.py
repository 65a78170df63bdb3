"""Locality, road and flood queries over pre-indexed tables. The queries do not read raw layers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from landlattice.execution import (
    run_concurrently,
    with_columns,
    limit_geometry_batches,
    broadcast_if_small,
    get_shuffle_partitions,
    aggregate_by,
)
from landlattice.functions.cells import cell_parent
from landlattice.operators.features import (
    filter_equals,
    filter_name_like,
    union_tables_with_source,
)
from landlattice.operators.hexgrid import coarsen_cells
from landlattice.operators.joins import (
    join_points_along_lines,
    join_points_in_chipped_polygons,
    join_points_in_chips,
)
from landlattice.operators.slots import CellSalting
from landlattice.plans.indexing import (
    SILVER_TABLES,
    SOURCE_COLUMNS,
    build_missing_indexes,
    feature_key_expr,
)
from landlattice.plans.inputs import COARSE_RESOLUTION
from landlattice.sources.tables import BucketSpec, Namespace

_TABLES_BY_QUERY = {
    "locality": ("silver_road_infra", "silver_locality"),
    "road": ("silver_road_infra", "silver_road"),
    "flood": ("silver_address", "silver_flooding"),
}
_LABEL_COLUMNS = {"locality": "locality", "road": "ezi_rdname", "flood": "incident_n"}
_POINT_AGGREGATES = {
    "pairs": "count(1)",
    "points": "count(DISTINCT ufi)",
    "first_ufi": "min(ufi)",
    "last_ufi": "max(ufi)",
}

# The H3 cell expression used as the join key for each point table.
_JOIN_CELLS = {
    "silver_road_infra": "h3",
    "silver_address": cell_parent("h3", COARSE_RESOLUTION),
}


def bucket_points(tables: Namespace, table: str, buckets: int) -> DataFrame:
    """Rewrite a silver point table, bucketed and sorted by ``slot``, a cell key that is salted for skewed cells.

    Joins in this module then avoid shuffling the table, even in later processes, until it is rebuilt.
    """
    points = tables.scan_table(table).drop("slot")
    cell_expr = _JOIN_CELLS[table]
    salting = CellSalting.plan(points, cell_expr, buckets)
    salted_points = salting.assign(points, cell_expr, "ufi")
    return tables.overwrite_table(
        table,
        salted_points,
        buckets=BucketSpec("slot", buckets),
        properties=salting._asdict(),
    )


def _points(tables: Namespace, table: str) -> tuple[DataFrame, CellSalting | None]:
    points = tables.scan_table(table).drop("geom_4326")
    return points, (
        CellSalting(**tables.properties(table)) if "slot" in points.columns else None
    )


def _read_chips(tables: Namespace, table: str) -> DataFrame:
    """Read a chip table with ``feature`` as a single numeric key."""
    limit_geometry_batches(tables.spark)
    chips = tables.scan_table(table)
    return with_columns(chips, feature=feature_key_expr(chips))


def stored_infra_in_localities(
    tables: Namespace, pattern: str | None = None, table: str = "silver_locality"
) -> DataFrame:
    """Return the infrastructure strictly inside each locality, optionally filtering locality names by LIKE pattern."""
    chips = (
        _read_chips(tables, table)
        .withColumnRenamed("ufi", "locality_ufi")
        .drop("pfi", *SOURCE_COLUMNS)
    )
    chips = chips if pattern is None else filter_name_like(chips, "locality", pattern)
    points, salting = _points(tables, "silver_road_infra")
    return join_points_in_chipped_polygons(points, chips, "feature", slots=salting)


def stored_infra_along_roads(
    tables: Namespace, road_name: str | None = None
) -> DataFrame:
    """Return the infrastructure that shares an H3 cell with each road, optionally filtered by road name."""
    points, salting = _points(tables, "silver_road_infra")
    return join_points_along_lines(
        points, _read_road_cells(tables, road_name), slots=salting
    ).drop("cellid")


def stored_addresses_in_floods(tables: Namespace) -> DataFrame:
    """Return addresses whose coarse parent cell is covered by a flood, or that lie inside its chip for that cell."""
    addresses, salting = _points(tables, "silver_address")
    chips = _read_chips(tables, "silver_flooding").select(
        "feature", "feature_id", "incident_n", "cellid", "core", "chip"
    )
    return join_points_in_chips(
        coarsen_cells(addresses, COARSE_RESOLUTION), chips, "parent", salting
    ).drop("cellid")


def join_stored_indexes(tables: Namespace) -> DataFrame:
    """Return the point-feature pairs of all three queries, with both source archives and the feature geometry."""
    joins = dict(
        locality=stored_infra_in_localities,
        road=stored_infra_along_roads,
        flood=stored_addresses_in_floods,
    )

    def build_enriched_pairs(question: str) -> DataFrame:
        features = (
            _read_chips(tables, _TABLES_BY_QUERY[question][1])
            .where("geom_4326 IS NOT NULL")
            .selectExpr(
                "feature",
                "archive_path AS feature_archive",
                "record_no",
                f"{_LABEL_COLUMNS[question]} AS label",
                "geom_4326 AS outline",
                "length(geom_4326) - length(replace(geom_4326, ',')) + 1 AS vertices",
            )
        )
        point_cols = ("archive_path AS point_archive", "ufi AS point_ufi", "lon", "lat")
        pairs = joins[question](tables).selectExpr("feature", *point_cols)
        return pairs.join(broadcast_if_small(features.distinct()), "feature").select(
            *features.columns[1:], *pairs.columns[1:]
        )

    results = run_concurrently(
        tables.spark, *(partial(build_enriched_pairs, query) for query in joins)
    )
    return union_tables_with_source(dict(zip(joins, results)), "question")


def _read_road_cells(tables: Namespace, road_name: str | None) -> DataFrame:
    cells = _read_chips(tables, "silver_road").selectExpr(
        "feature", "ufi AS road_ufi", "ezi_rdname", "cellid"
    )
    return cells if road_name is None else filter_equals(cells, "ezi_rdname", road_name)


def _run_query(
    tables: Namespace,
    locality_pattern: str | None,
    road_name: str | None,
    question: str,
) -> DataFrame:
    if question == "locality":
        pairs = stored_infra_in_localities(tables, locality_pattern)
        return aggregate_by(pairs, ["locality_ufi", "locality"], **_POINT_AGGREGATES)
    if question == "flood":
        return aggregate_by(
            stored_addresses_in_floods(tables),
            ["feature_id", "incident_n"],
            **_POINT_AGGREGATES,
        )
    # Pre-aggregate to avoid join fan-out in skewed cells. Each point has one cell and slot, so the counts are additive.
    points, salting = _points(tables, "silver_road_infra")
    cell_stats = aggregate_by(
        points, ["h3" if salting is None else "slot"], **_POINT_AGGREGATES
    )
    roads = aggregate_by(
        _read_road_cells(tables, road_name),
        ["road_ufi", "ezi_rdname", "cellid"],
        deliveries="count(1)",
    )
    pairs = with_columns(
        join_points_along_lines(cell_stats, roads, slots=salting),
        pairs="pairs * deliveries",
    )
    final_aggs = {
        name: f"{agg_func}({name})"
        for name, agg_func in zip(_POINT_AGGREGATES, ("sum", "sum", "min", "max"))
    }
    return aggregate_by(pairs, ["road_ufi", "ezi_rdname"], **final_aggs)


def answer_from_stored_indexes(
    spark: SparkSession,
    data_dir: str,
    namespace: str | None = None,
    question: str | None = None,
    locality_pattern: str | None = None,
    road_name: str | None = None,
) -> DataFrame:
    """Count points per 'locality', 'road' and 'flood' from stored indexes. Set ``question`` to run only one query.

    Existing indexes in the namespace, such as those from an earlier ``build_stored_indexes`` run, are reused
    unchanged. ``data_dir`` is read only to build any missing indexes first.
    """
    if question and question not in _TABLES_BY_QUERY:
        raise ValueError(f"the questions are {', '.join(_TABLES_BY_QUERY)}")
    tables = Namespace.named_or_new(spark, namespace)
    queries = [question] if question else list(_TABLES_BY_QUERY)
    build_missing_indexes(
        tables,
        data_dir,
        *(table for query in queries for table in _TABLES_BY_QUERY[query]),
    )
    run_query = partial(_run_query, tables, locality_pattern, road_name)
    results = run_concurrently(spark, *(partial(run_query, query) for query in queries))
    results_by_query = {
        query: df.toDF("feature_id", "label", *_POINT_AGGREGATES)
        for query, df in zip(queries, results)
    }
    return union_tables_with_source(results_by_query, "question")


def answer_from_bucketed_indexes(
    spark: SparkSession, data_dir: str, namespace: str | None = None, buckets: int = 0
) -> DataFrame:
    """Bucket the indexed points by cell and run all queries. ``buckets`` defaults to the shuffle partition count.

    Run this once when the chip tables are too large to broadcast. ``answer_from_stored_indexes`` on the same namespace
    then shuffles only the chips and reads the point buckets in place. Missing indexes are built first.
    """
    tables = Namespace.named_or_new(spark, namespace)
    build_missing_indexes(tables, data_dir, *SILVER_TABLES.values())
    num_buckets = buckets or get_shuffle_partitions(spark)
    run_concurrently(
        spark,
        *(partial(bucket_points, tables, table, num_buckets) for table in _JOIN_CELLS),
    )
    return answer_from_stored_indexes(spark, data_dir, tables.name)
