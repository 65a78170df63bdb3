"""Planar geometry on plain columns: square grid cells, bounding boxes, edges and polygon index trapezoids."""

from __future__ import annotations

from collections.abc import Sequence

from landlattice.functions.geometry import POLYGONS, vertices
from landlattice.functions.sql import double, let, is_in

# Cell size ratio between consecutive grid levels.
SIZE_FACTOR = 8

# A trapezoid spans `low` <= y < `high`, strictly between a west and an east edge, both directed upward.
EDGE = ("x1", "y1", "x2", "y2")
TRAPEZOID = (
    "low",
    "high",
    *(side + name for side in ("west_", "east_") for name in EDGE),
)


def grid_index(coordinate: str, cell_size: str) -> str:
    """Return the grid row or column index of a coordinate. A cell's lower bound is inclusive."""
    return f"floor(({coordinate}) / {cell_size})"


def grid_range(low: str, high: str, cell_size: str) -> str:
    """Return the grid row or column indices covering ``low`` to ``high``, inclusive."""
    return f"sequence({grid_index(low, cell_size)}, {grid_index(high, cell_size)})"


def fit_cell_size(extent: str, min_size: float, cells_per_side: int) -> str:
    """Return the smallest grid cell size, at least ``min_size``, at which ``cells_per_side`` cells span ``extent``."""
    level = f"ceil(log({SIZE_FACTOR}D, greatest(({extent}) / {double(min_size * cells_per_side)}, 1D)))"
    return f"({double(min_size)} * pow({SIZE_FACTOR}D, {level}))"


def min_box_distance_squared(a: Sequence[str], b: Sequence[str]) -> str:
    """Return the squared minimum distance between two bounding boxes, each given as west, south, east, north."""
    gaps = [
        f"greatest({a[axis]} - {b[axis + 2]}, {b[axis]} - {a[axis + 2]}, 0D)"
        for axis in (0, 1)
    ]
    return "(" + " + ".join(f"{gap} * {gap}" for gap in gaps) + ")"


def max_box_distance_squared(a: Sequence[str], b: Sequence[str]) -> str:
    """Return the squared maximum distance between a point in box ``a`` and a point in box ``b``."""
    spans = [
        f"greatest({a[axis + 2]} - {b[axis]}, {b[axis + 2]} - {a[axis]})"
        for axis in (0, 1)
    ]
    return "(" + " + ".join(f"{span} * {span}" for span in spans) + ")"


def edge_x_at_y(y: str, pfx: str = "") -> str:
    """Interpolate the x coordinate of a non-horizontal edge at ``y``. ``pfx`` is the edge's column prefix."""
    return f"({pfx}x1 + ({y} - {pfx}y1) * ({pfx}x2 - {pfx}x1) / ({pfx}y2 - {pfx}y1))"


def edge_cross_product(x: str, y: str, pfx: str = "") -> str:
    """Return the cross product: positive if the point is left of the edge, and exactly 0 if collinear."""
    return f"(({pfx}x2 - {pfx}x1) * ({y} - {pfx}y1) - ({pfx}y2 - {pfx}y1) * ({x} - {pfx}x1))"


def is_on_edge(x: str, y: str, pfx: str = "") -> str:
    range_checks = (
        f"{v} >= least({pfx}{a}1, {pfx}{a}2) AND {v} <= greatest({pfx}{a}1, {pfx}{a}2)"
        for v, a in ((y, "y"), (x, "x"))
    )
    return f"({' AND '.join(range_checks)} AND {edge_cross_product(x, y, pfx)} = 0)"


def distance_to_edge(x: str, y: str) -> str:
    """Return the distance from a point to the edge ``x1, y1, x2, y2``; exactly 0 at its endpoints."""
    return f"""CASE
        WHEN ({x} - x1) * (x2 - x1) + ({y} - y1) * (y2 - y1) <= 0 THEN hypot({x} - x1, {y} - y1)
        WHEN ({x} - x2) * (x2 - x1) + ({y} - y2) * (y2 - y1) >= 0 THEN hypot({x} - x2, {y} - y2)
        ELSE abs({edge_cross_product(x, y)}) / hypot(x2 - x1, y2 - y1) END"""


def is_in_trapezoid(x: str, y: str, trapezoid: str) -> str:
    is_between = f"{edge_cross_product(x, y, f'{trapezoid}.west_')} < 0 AND {edge_cross_product(x, y, f'{trapezoid}.east_')} > 0"
    return f"({y} >= {trapezoid}.low AND {y} < {trapezoid}.high AND {is_between})"


def _edges_of(geom: str) -> str:
    edge = "named_struct('x1', _ring[_at - 1].x, 'y1', _ring[_at - 1].y, 'x2', _ring[_at].x, 'y2', _ring[_at].y)"
    ring_edges = f"transform(sequence(1, size(_ring) - 1), _at -> {edge})"
    return f"flatten(transform(filter(flatten({geom}.parts), _ring -> size(_ring) > 1), _ring -> {ring_edges}))"


def intersects_box(geom: str, bbox: Sequence[str]) -> str:
    """Check whether a geometry intersects a bounding box, including the boundaries of both.

    An edge intersects the box if their bounds overlap and the box's corners are not all on one side of the edge.
    """
    west, south, east, north = bbox
    is_in_box = (
        f"_v.x >= {west} AND _v.x <= {east} AND _v.y >= {south} AND _v.y <= {north}"
    )
    has_vertex = f"exists({vertices(geom)}, _v -> {is_in_box})"
    sides = ", ".join(
        edge_cross_product(x, y, "_e.") for x in (west, east) for y in (south, north)
    )
    overlaps = " AND ".join(
        f"greatest(_e.{axis}1, _e.{axis}2) >= {low} AND least(_e.{axis}1, _e.{axis}2) <= {high}"
        for axis, low, high in (("x", west, east), ("y", south, north))
    )
    crosses_box = f"exists({_edges_of(geom)}, _e -> {overlaps} AND least({sides}) <= 0 AND greatest({sides}) >= 0)"
    contains_corner = (
        f"{is_in(f'{geom}.kind', POLYGONS)} AND {contains_point(geom, west, south)}"
    )
    return f"({has_vertex} OR {crosses_box} OR {contains_corner})"


def contains_point(polygon: str, x: str, y: str) -> str:
    """Check by ray casting whether a point is strictly inside a polygon geometry, excluding its boundary and holes."""
    crosses_ray = f"(_e.y1 > _p.y) != (_e.y2 > _p.y) AND ({edge_cross_product('_p.x', '_p.y', '_e.')} > 0) = (_e.y2 > _p.y)"
    is_inside = f"""array_size(filter(_p.edges, _e -> {crosses_ray})) % 2 = 1
        AND NOT exists(_p.edges, _e -> {is_on_edge('_p.x', '_p.y', '_e.')})"""
    point_and_edges = f"named_struct('x', {x}, 'y', {y}, 'edges', {_edges_of(polygon)})"
    return let("_p", point_and_edges, f"IF(_p.x + _p.y IS NULL, NULL, {is_inside})")
