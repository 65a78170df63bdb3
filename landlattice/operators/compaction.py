"""Compact polygon covers, with coarse hexagonal cells in the interior and fine cells along the boundary.

The interior is never enumerated at the finest resolution. Starting from the cells that intersect the boundary, every
remaining child of their ancestors has no boundary cells among its descendants, so one point-in-polygon test of its
centre classifies them all. Row count and cost therefore scale with a polygon's perimeter, not its area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landlattice.execution import (
    run_concurrently,
    with_columns,
    repartition_for_compute,
    broadcast_if_small,
    materialize,
    materialize_with_stats,
    aggregate_by,
)
from landlattice.functions.cells import (
    BASE_CELLS,
    cell_children,
    cell_parent,
    cell_resolution,
)
from landlattice.functions.geometry import bounds
from landlattice.functions.planar import contains_point
from landlattice.functions.projection import LON_LAT
from landlattice.functions.sql import double
from landlattice.kernels.hexagons import side_length_range
from landlattice.operators.geometry import geometry_from_wkt, geometry_to_wkt
from landlattice.operators.grid import CELL_SIZE_DEGREES
from landlattice.operators.hexgrid import (
    with_cell_centres,
    explode_neighbourhoods,
    is_in_cell_interior_sql,
    with_inner_sides,
)
from landlattice.operators.joins import (
    LON_LAT_COLUMNS,
    join_points_in_chips,
    join_points_in_polygons,
)
from landlattice.operators.polygon_index import index_polygons
from landlattice.operators.tessellation import build_border_chips, tessellate_lines


def compact_cells(cells: DataFrame, key: str) -> DataFrame:
    """For each ``key``, repeatedly replace complete sets of siblings with their parent ``cellid``. Cells must not overlap."""
    parent = cell_parent("cellid", f"greatest({cell_resolution('cellid')} - 1, 0)")
    is_complete = f"size(_members) = size({cell_children('_parent')})"
    while True:
        sibling_groups = aggregate_by(
            with_columns(cells, _parent=parent),
            [key, "_parent"],
            _members="collect_set(cellid)",
        )
        sibling_groups = materialize_with_stats(
            sibling_groups, complete=f"count_if({is_complete})"
        )
        cells = sibling_groups.df.selectExpr(
            key, f"explode(IF({is_complete}, array(_parent), _members)) AS cellid"
        )
        if not sibling_groups.figures["complete"]:
            return cells


def expand_cells(cells: DataFrame, resolution: int) -> DataFrame:
    """Explode each ``cellid`` into its descendants at ``resolution``. Finer cells are left unchanged."""
    for level in range(resolution):
        children = f"IF({cell_resolution('cellid')} = {level}, {cell_children('cellid')}, array(cellid))"
        cells = with_columns(
            (
                repartition_for_compute(cells, "cellid")
                if resolution - level == 5
                else cells
            ),
            cellid=f"explode({children})",
        )
    return cells


def _find_untouched_siblings(boundary_cells: DataFrame, resolution: int) -> DataFrame:
    """Return the coarsest cells that have no boundary descendant and are small enough to fit inside the polygon."""
    levels = with_columns(
        boundary_cells, _level=f"explode(sequence(_polygon.coarsest, {resolution}))"
    )
    ancestor, parent = (
        cell_parent("cellid", level) for level in ("_level", "nullif(_level - 1, -1)")
    )
    ancestors = with_columns(levels, _own=ancestor, _parent=parent)
    sibling_groups = aggregate_by(
        ancestors, ["_polygon", "_parent"], _touched="collect_set(_own)"
    )
    children = f"IF(_parent IS NULL, {BASE_CELLS}, {cell_children('_parent')})"
    return sibling_groups.selectExpr(
        "_polygon", f"explode(array_except({children}, _touched)) AS cellid"
    )


def cover_polygons(polygons: DataFrame, key: str, resolution: int) -> DataFrame:
    """Return each lon/lat polygon's compact cover as its unique ``key``, ``cellid``, ``resolution``, ``core`` and ``chip``.

    The cover is a compacted form of the ``tessellate_polygons`` cells at the finest ``resolution``. A cell whose
    children are all core replaces them and is also marked core, regardless of its own boundary. Only non-core cells have
    a chip. One row per polygon stores the full WKT in ``geom_4326``. Polygons near a pole have no cover.
    """
    box = bounds("geom")
    coarsest_resolution = f"ceil(2 * log(7D, {double(side_length_range(0)[0])} / greatest({box['north']} - {box['south']}, 1e-9D)))"
    polygon_struct = f"""struct({key} AS key, int(least(greatest({coarsest_resolution}, 0), {resolution})) AS coarsest,
        ({box['west']} + {box['east']}) / 2 AS lon)"""
    shapes = materialize(
        repartition_for_compute(
            polygons.selectExpr(f"{polygon_struct} AS _polygon", "geom"), "_polygon"
        )
    )

    chips = build_border_chips(shapes, resolution).select("_polygon", "cellid", "chip")
    line_cells = tessellate_lines(shapes, resolution).selectExpr(
        "_polygon", "cellid", "binary(NULL) AS chip"
    )
    boundary_cells, index = run_concurrently(
        polygons.sparkSession,
        lambda: materialize(
            aggregate_by(
                chips.union(line_cells), ["_polygon", "cellid"], chip="max(chip)"
            )
        ),
        lambda: index_polygons(
            shapes.selectExpr("_polygon.key", "geom"), CELL_SIZE_DEGREES
        ),
    )
    candidates = _find_untouched_siblings(boundary_cells, resolution).union(
        boundary_cells.where("chip IS NULL").drop("chip")
    )
    centres = with_columns(
        with_cell_centres(candidates, "cellid"),
        lon="lon + 360 * rint((_polygon.lon - lon) / 360)",
    )
    core_cells = compact_cells(
        join_points_in_polygons(centres, index, test="_polygon.key = key"), "key"
    )

    chip_cells = boundary_cells.where("chip IS NOT NULL").select(
        "_polygon.key", "cellid", "chip"
    )
    cells = chip_cells.unionByName(core_cells, allowMissingColumns=True)
    polygon_wkt = (
        geometry_to_wkt(shapes, "geom_4326")
        .select("_polygon.key", "geom_4326")
        .hint("merge")
    )
    first_cells = aggregate_by(cells, ["key"], cellid="min(cellid)").join(
        polygon_wkt, "key"
    )
    return cells.join(first_cells.hint("merge"), ["key", "cellid"], "left").selectExpr(
        f"key AS {key}",
        "cellid",
        f"{cell_resolution('cellid')} AS resolution",
        "chip IS NULL AS core",
        "chip",
        "geom_4326",
    )


def with_cover_cells(
    points: DataFrame,
    cover: DataFrame,
    cell_col: str = "h3",
    output_col: str = "cellid",
) -> DataFrame:
    """Explode each point into one row per resolution in the cover, with its ancestor cell at that resolution."""
    levels = cover.selectExpr("sort_array(collect_set(resolution))").first()[0]
    ancestors = ", ".join(cell_parent(cell_col, level) for level in levels or [0])
    return with_columns(points, **{output_col: f"explode(array({ancestors}))"})


def join_points_in_cover(
    points: DataFrame, cover: DataFrame, key: str, resolution: int, cell_col: str = "h3"
) -> DataFrame:
    """Join each point to the ``key`` of every polygon that strictly contains it, using a ``cover_polygons`` result.

    ``cell_col`` holds each point's cell at the cover's finest ``resolution``, and its ancestors are the join keys. Only
    points in chips need a containment test. However, cell edges are straight in a chip but curved on the sphere, so the
    few points near a cell edge and within one cell of a polygon boundary are tested against the full polygon instead.
    Only points within nanometres of a polygon edge, between two vertices, can be misclassified, due to rounding where
    that edge was clipped.
    """
    polygons = geometry_from_wkt(
        cover.where("geom_4326 IS NOT NULL"), "geom_4326", LON_LAT
    )
    polygons = materialize_with_stats(
        polygons.selectExpr(f"{key} AS _key", "geom AS _whole")
    )
    line_cells = tessellate_lines(
        repartition_for_compute(polygons.df, "_key"), resolution, "_whole"
    ).select("_key", "cellid")
    boundary_buffer = (
        explode_neighbourhoods(line_cells, "cellid", "_cell").drop("cellid").distinct()
    )
    boundary_buffer, cell_matches = run_concurrently(
        points.sparkSession,
        lambda: broadcast_if_small(
            with_inner_sides(boundary_buffer, "_cell", "_sides")
        ),
        lambda: join_points_in_chips(
            with_cover_cells(points, cover, cell_col, "_ancestor"),
            cover.select(key, "cellid", "core", "chip"),
            "_ancestor",
        ),
    )
    is_near_cell_edge = f"{cell_col} = _cell AND NOT {is_in_cell_interior_sql('_sides', *LON_LAT_COLUMNS)}"
    definite_matches = cell_matches.join(
        boundary_buffer, F.expr(f"{key} = _key AND {is_near_cell_edge}"), "left_anti"
    )
    edge_candidates = points.join(boundary_buffer, F.expr(is_near_cell_edge)).join(
        polygons.for_join(), "_key"
    )
    edge_matches = edge_candidates.where(contains_point("_whole", *LON_LAT_COLUMNS))
    return definite_matches.select(*points.columns, key).union(
        edge_matches.select(*points.columns, "_key")
    )
