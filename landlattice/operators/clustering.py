"""Exact grid-based density clustering (DBSCAN), following Gan and Tao, "DBSCAN Revisited" (2015).

Grid cells are small enough that all points in a cell are neighbours. If a cell has enough points, they
are therefore all core points, and a cell's core points collapse into one graph node. Neighbours are
enumerated only for the few positions in sparse cells, so the cost stays linear regardless of density.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import DataFrame

from landlattice.execution import (
    with_columns,
    broadcast_if_small,
    materialize,
    materialize_with_stats,
    aggregate_by,
)
from landlattice.functions.geometry import BOX
from landlattice.functions.planar import min_box_distance_squared, grid_index
from landlattice.functions.sql import double
from landlattice.operators.features import union_tables
from landlattice.operators.graph import connected_components
from landlattice.operators.grid import GridIndex, explode_box_cells

# Cells with more distinct positions than this are dense (``is_crowded``) and are compared by their extreme points.
_MAX_LISTED_POSITIONS = 48


def cluster_by_density(
    points: DataFrame, key: str, radius: float, min_points: int
) -> DataFrame:
    """Label distinct ``key, x, y`` rows with their point type in ``standing`` (core, border or noise) and ``cluster_id``.

    A cluster's ID is its lowest core point key. A border point joins the cluster with the lowest ID within ``radius``.
    """
    cell_size = double(radius / math.sqrt(2) * (1 - 1e-9))
    points = materialize(points.select(key, "x", "y"))
    positions = aggregate_by(
        points, ["x", "y"], weight="count(1)", first_key=f"min({key})"
    )
    classified = materialize_with_stats(
        _find_core_points(positions, radius, cell_size, min_points),
        has_crowds="max(is_crowded)",
    )

    core_points = classified.df.where("is_core").selectExpr(
        "x", "y", "node AS core_node", "is_crowded AS is_crowded_core"
    )
    neighbours = _join_neighbours(
        classified.df.where("NOT is_crowded"), core_points, radius
    )
    edges = neighbours.where(
        "NOT is_core OR is_crowded_core OR node <= core_node"
    ).select("node", "is_core", "core_node")
    if classified.figures["has_crowds"]:
        edges = union_tables(
            [
                edges,
                with_columns(
                    _link_dense_cells(
                        classified.df.where("is_crowded"), radius, cell_size
                    ),
                    is_core="true",
                ),
            ]
        )
    edges = materialize(edges.distinct())

    clusters = connected_components(
        edges.where("is_core").selectExpr("node AS a", "core_node AS b")
    )
    border_points = edges.where("NOT is_core").join(
        clusters.for_join().withColumnRenamed("node", "core_node"), "core_node"
    )
    cluster_ids = broadcast_if_small(
        union_tables(
            [
                clusters.df,
                aggregate_by(border_points, ["node"], component="min(component)"),
            ]
        )
    )
    point_type = "CASE WHEN is_core THEN 'core' WHEN component IS NOT NULL THEN 'border' ELSE 'noise' END"
    labelled = points.join(classified.for_join(), ["x", "y"]).join(
        cluster_ids, "node", "left"
    )
    return labelled.selectExpr(
        key, f"{point_type} AS standing", "component AS cluster_id"
    )


def _find_core_points(
    positions: DataFrame, radius: float, cell_size: str, min_points: int
) -> DataFrame:
    """Label positions with ``is_core``, ``is_crowded`` and ``node`` (the cell's lowest core key if core, else their own key)."""
    cell_keys = ["cell_x", "cell_y"]
    gridded = materialize(
        with_columns(
            positions,
            cell_x=grid_index("x", cell_size),
            cell_y=grid_index("y", cell_size),
        )
    )
    is_dense = f"count(1) > {_MAX_LISTED_POSITIONS}"
    cells = aggregate_by(
        gridded,
        cell_keys,
        is_core=f"sum(weight) >= {min_points}",
        node="min(first_key)",
        is_crowded=is_dense,
    )
    flagged = gridded.join(
        broadcast_if_small(cells.where("is_core")), cell_keys, "left"
    )

    sparse = flagged.where("node IS NULL").select("x", "y", "first_key")
    neighbours = _join_neighbours(sparse, gridded.select("x", "y", "weight"), radius)
    core_flags = aggregate_by(
        neighbours, sparse.columns, is_core=f"sum(weight) >= {min_points}"
    )
    partition_keys = ", ".join(grid_index(axis, cell_size) for axis in "xy")
    node = f"IF(is_core, min(IF(is_core, first_key, NULL)) OVER (PARTITION BY {partition_keys}), first_key)"
    classified = with_columns(core_flags, node=node, is_crowded="false").drop(
        "first_key"
    )
    return union_tables(
        [classified, flagged.where("is_core").select(*classified.columns)]
    )


def _is_within_radius_sql(
    x: str, y: str, other_x: str, other_y: str, radius: float
) -> str:
    return f"({x} - {other_x}) * ({x} - {other_x}) + ({y} - {other_y}) * ({y} - {other_y}) <= {double(radius * radius)}"


def _join_neighbours(
    query_points: DataFrame, candidates: DataFrame, radius: float
) -> DataFrame:
    """Return pairs within ``radius``. ``query_points`` has few rows per cell, which bounds each candidate's join fan-out."""
    padded_radius = double(radius * (1 + 1e-9))
    search_box = [
        f"x - {padded_radius}",
        f"y - {padded_radius}",
        f"x + {padded_radius}",
        f"y + {padded_radius}",
    ]
    cells = explode_box_cells(
        with_columns(query_points, cell_size=double(2 * radius)), search_box
    )
    candidates = candidates.withColumnsRenamed({"x": "other_x", "y": "other_y"})
    is_within_radius = _is_within_radius_sql("x", "y", "other_x", "other_y", radius)
    return GridIndex.unmeasured(cells, 2 * radius).join_points(
        candidates, ("other_x", "other_y"), is_within_radius
    )


def _link_dense_cells(positions: DataFrame, radius: float, cell_size: str) -> DataFrame:
    """Return ``node``, ``core_node`` edges between dense cells that have a pair of positions within ``radius``.

    Two cells are linked if their extreme points are within the radius, and pruned if their bounding
    boxes are not. The few unresolved pairs are retested on progressively finer subcells.
    """

    def aggregate_subcells(level: int) -> DataFrame:
        gridded = with_columns(
            positions,
            **{
                f"part_{axis}": f"floor({axis} / {cell_size} * {4**level}D)"
                for axis in "xy"
            },
        )
        extreme_exprs = [
            f"{agg}_by(struct(x, y), {projection})"
            for agg in ("min", "max")
            for projection in ("x", "y", "x + y", "x - y")
        ]
        box = dict(zip(BOX, ("min(x)", "min(y)", "max(x)", "max(y)")))
        return aggregate_by(
            gridded,
            ["node", "part_x", "part_y"],
            extremes=f"array({', '.join(extreme_exprs)})",
            **box,
        )

    cells = materialize(aggregate_subcells(0))
    neighbour_cells = ", ".join(
        f"struct(part_x + {i} AS x, part_y + {j} AS y)"
        for i in range(3)
        for j in range(-2 if i else 0, 3)
    )
    pairs = cells.selectExpr(
        "struct(*) AS a", f"explode(array({neighbour_cells})) AS at"
    ).join(
        cells.selectExpr(
            "struct(*) AS b", "struct(part_x AS x, part_y AS y) AS at"
        ).hint("merge"),
        "at",
    )
    distance_squared = min_box_distance_squared(
        *([f"{side}.{edge}" for edge in BOX] for side in "ab")
    )
    boxes_within_radius = f"{distance_squared} <= {double(radius * radius)}"
    is_within_radius = _is_within_radius_sql("_p.x", "_p.y", "_q.x", "_q.y", radius)
    extremes_within_radius = (
        f"exists(a.extremes, _p -> exists(b.extremes, _q -> {is_within_radius}))"
    )
    edge_dfs = []
    for level in count(1):
        coord_exprs = (
            f"struct({side}.part_x AS x, {side}.part_y AS y) AS {side}_at"
            for side in "ab"
        )
        candidates = pairs.where(boxes_within_radius).selectExpr(
            "a.node AS node",
            "b.node AS core_node",
            *coord_exprs,
            f"{extremes_within_radius} AS touches",
        )
        candidates = materialize_with_stats(candidates, all_decided="min(touches)")
        edge_dfs.append(candidates.df.where("touches").select("node", "core_node"))
        if candidates.figures["all_decided"] is not False:
            return union_tables(edge_dfs)
        pairs = candidates.df.join(
            edge_dfs[-1].hint("merge"), ["node", "core_node"], "left_anti"
        ).select("a_at", "b_at")
        subcells = aggregate_subcells(level)
        for side in "ab":
            parent = f"struct(shiftright(part_x, 2) AS x, shiftright(part_y, 2) AS y) AS {side}_at"
            pairs = pairs.join(
                subcells.selectExpr(f"struct(*) AS {side}", parent).hint("merge"),
                f"{side}_at",
            )
