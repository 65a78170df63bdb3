"""Spatial joins of points with polygons, polygon chips and line chips.

Points are plain coordinate columns. The two sides must not share other column names. All joins preserve
duplicate rows, and a point inside several polygons appears once per polygon.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landlattice.execution import (
    run_concurrently,
    with_columns,
    broadcast_if_small,
    materialize,
)
from landlattice.functions.geometry import BOX, bounds
from landlattice.functions.planar import (
    contains_point,
    is_in_trapezoid,
    is_on_edge,
    intersects_box,
)
from landlattice.functions.projection import LON_LAT
from landlattice.functions.sql import double, quoted
from landlattice.kernels import wkb
from landlattice.kernels.batches import FlatParts, map_slices
from landlattice.operators.geometry import explode_edges, geometry_from_wkt
from landlattice.operators.grid import (
    CELL_KEY,
    CELL_SIZE_DEGREES,
    GridIndex,
    explode_edge_cells,
    join_overlapping_boxes,
)
from landlattice.operators.hexgrid import (
    explode_neighbourhoods,
    is_in_cell_interior_sql,
    with_inner_sides,
)
from landlattice.operators.polygon_index import (
    DEGREE_TRAPEZOIDS_TYPE,
    index_polygons,
    trapezoids_by_degree,
)
from landlattice.operators.slots import CellSalting

LON_LAT_COLUMNS = ("lon", "lat")


def join_points_in_polygons(
    points: DataFrame,
    index: GridIndex,
    xy: tuple[str, str] = LON_LAT_COLUMNS,
    test: str = "true",
) -> DataFrame:
    """Join points to the polygons that strictly contain them, filtered by ``test``. ``points`` may be a stream."""
    candidates = index.join_points(points, xy, test).selectExpr(
        "*", "explode(trapezoids) AS _trapezoid"
    )
    return candidates.where(is_in_trapezoid(*xy, "_trapezoid")).drop(
        "trapezoids", "_trapezoid"
    )


def join_contains(
    points: DataFrame, polygons: DataFrame, geom: str = "geom"
) -> DataFrame:
    """Index lon/lat polygons and run ``join_points_in_polygons``. Intended for one-off joins."""
    return join_points_in_polygons(
        points, index_polygons(polygons, CELL_SIZE_DEGREES, geom)
    )


def left_join_points_in_polygons(
    points: DataFrame, index: GridIndex, xy: tuple[str, str] = LON_LAT_COLUMNS
) -> DataFrame:
    """Left-join variant of ``join_points_in_polygons``, intended as input to a per-point aggregation.

    Every point has at least one row. Even a matched point may have a few extra rows with null polygon columns.
    """
    candidates = index.join_points(points, xy, how="left").selectExpr(
        "*", "posexplode_outer(trapezoids) AS (_no, _trapezoid)"
    )
    is_inside = is_in_trapezoid(*xy, "_trapezoid")
    polygon_columns = (
        quoted(name)
        for name in index.cells.columns
        if name not in (*CELL_KEY, "trapezoids")
    )
    filtered = with_columns(
        candidates.where(f"coalesce(_no, 0) = 0 OR {is_inside}"), _is_inside=is_inside
    )
    return filtered.selectExpr(
        *map(quoted, points.columns),
        *(f"IF(_is_inside, {name}, NULL) AS {name}" for name in polygon_columns),
    )


def join_points_on_rings(
    points: DataFrame,
    polygons: DataFrame,
    cell_size: float,
    xy: tuple[str, str] = LON_LAT_COLUMNS,
    geom: str = "geom",
) -> DataFrame:
    """Return one row per point and polygon edge it lies exactly on, with the columns of both sides."""
    cells = explode_edge_cells(
        with_columns(explode_edges(polygons, geom), cell_size=double(cell_size))
    )
    matches = GridIndex.unmeasured(cells, cell_size).join_points(
        points, xy, is_on_edge(*xy)
    )
    return matches.select(
        *(name for name in points.columns + polygons.columns if name != geom)
    )


def join_shapes_in_boxes(shapes: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join each lon/lat ``geom`` to the boxes it intersects, boundaries included, and add a ``contained`` flag.

    The join uses bounding boxes only. A shape's edges are tested only against boxes that do not contain it.
    """
    keyed_shapes = with_columns(
        shapes.where("size(flatten(flatten(geom.parts))) > 0"),
        _shape="monotonically_increasing_id()",
    )
    keyed_shapes = materialize(with_columns(keyed_shapes, **bounds("geom")))
    box_struct = f"struct({', '.join(BOX)})"
    pairs = join_overlapping_boxes(
        keyed_shapes.select("_shape", *BOX), with_columns(boxes, _box=box_struct)
    )
    box = [f"_box.{edge}" for edge in BOX]
    is_contained = " AND ".join(
        map("{} {} {}".format, BOX, (">=", ">=", "<=", "<="), box)
    )
    joined = with_columns(
        keyed_shapes.join(broadcast_if_small(pairs), "_shape"), contained=is_contained
    )
    return joined.where(f"contained OR {intersects_box('geom', box)}").drop(
        "_shape", "_box", *BOX
    )


def _join_on_cell(
    points: DataFrame, cells: DataFrame, cell: str, slots: CellSalting | None
) -> DataFrame:
    """Join on the cell ID, or on the salted ``slot`` key if ``slots`` is given, to avoid shuffling bucketed points."""
    if slots is None:
        return points.join(broadcast_if_small(cells), F.expr(f"{cell} = cellid"))
    salted_cells = broadcast_if_small(slots.spread(cells, "cellid", "_slot"))
    return points.join(salted_cells, F.expr("slot = _slot")).drop("slot", "_slot")


def join_points_along_lines(
    points: DataFrame,
    line_chips: DataFrame,
    cell: str = "h3",
    slots: CellSalting | None = None,
) -> DataFrame:
    """Join points to the line chips in the same cell, without a distance filter."""
    return _join_on_cell(points, line_chips, cell, slots)


def chip_trapezoids(chips: pa.Array) -> pa.Array:
    """Decompose WKB chips into trapezoids. Batches are sliced because peak memory is many times the input size."""

    def decompose(encoded: pa.Array) -> pa.Array:
        return trapezoids_by_degree(
            FlatParts.from_lists(
                [wkb.decode(c)[1] if c else [] for c in encoded.to_pylist()]
            )
        )

    return map_slices(decompose, chips, at_once=1 << 16)


def _with_trapezoids(chips: DataFrame) -> DataFrame:
    """Replace ``chip`` with ``_trapezoids``, skipping the decomposition for core chips."""
    decompose_udf = F.arrow_udf(chip_trapezoids, DEGREE_TRAPEZOIDS_TYPE)
    return chips.withColumn(
        "_trapezoids", decompose_udf(F.expr("IF(core, NULL, chip)"))
    ).drop("chip")


def _filter_points_in_chips(pairs: DataFrame, skip_condition: str) -> DataFrame:
    exploded = pairs.selectExpr(
        "*", f"explode_outer(IF({skip_condition}, NULL, _trapezoids)) AS _t"
    )
    is_inside = f"{is_in_trapezoid(*LON_LAT_COLUMNS, '_t')} AND floor(lon) = _t.degree"
    return exploded.where(f"{skip_condition} OR {is_inside}").drop("_trapezoids", "_t")


def join_points_in_chips(
    points: DataFrame,
    chips: DataFrame,
    cell: str = "h3",
    slots: CellSalting | None = None,
) -> DataFrame:
    """Join lon/lat points to polygon chips on ``cell``, keeping chips that are core or contain the point.

    ``cell`` may be the ancestor of a finer cell, which allows joining tables indexed at different resolutions. An
    ancestor does not always contain the point, so results can differ from the exact ``join_points_in_chipped_polygons``.
    """
    return _filter_points_in_chips(
        _join_on_cell(points, _with_trapezoids(chips), cell, slots), "core"
    )


def join_points_in_chipped_polygons(
    points: DataFrame,
    chips: DataFrame,
    key: str,
    outline: str = "geom_4326",
    cell: str = "h3",
    slots: CellSalting | None = None,
) -> DataFrame:
    """Join indexed points to the polygons that strictly contain them, using an equi-join on the cell. Adds ``core``.

    ``chips`` comes from ``tessellate_polygons``, at the points' resolution, with each polygon's ``key`` and outline.
    Points in core chips normally skip the containment test. However, cell edges are straight in a chip but curved on
    the sphere, so the few points near a cell edge, even just outside the chips, are tested against the full polygon.
    """
    candidate_cells = explode_neighbourhoods(
        chips.select(key, "cellid"), "cellid", "cellid"
    ).distinct()
    decomposed_chips = _with_trapezoids(
        chips.select(key, "cellid", "core", "chip")
    ).hint("merge")
    cells = with_inner_sides(
        candidate_cells.join(decomposed_chips, [key, "cellid"], "left").fillna(
            False, ["core"]
        ),
        "cellid",
        "_sides",
    )
    polygons = chips.where(f"{outline} IS NOT NULL").drop(
        "cellid", "core", "chip", "chip_lon", "chip_lat"
    )
    polygons = geometry_from_wkt(polygons, outline, LON_LAT, output="_whole").drop(
        outline
    )
    pairs, polygons = run_concurrently(
        points.sparkSession,
        lambda: _join_on_cell(
            points, cells.withColumnRenamed(key, "_key"), cell, slots
        ),
        lambda: broadcast_if_small(polygons),
    )
    pairs = with_columns(
        pairs, _is_at_side=f"NOT {is_in_cell_interior_sql('_sides', *LON_LAT_COLUMNS)}"
    )
    join_condition = f"_key = {quoted(key)} AND (NOT _is_at_side OR {contains_point('_whole', *LON_LAT_COLUMNS)})"
    matches = _filter_points_in_chips(pairs, "core OR _is_at_side").join(
        polygons, F.expr(join_condition)
    )
    point_columns = (name for name in points.columns if name in pairs.columns)
    return matches.select(*point_columns, *polygons.drop("_whole").columns, "core")
