"""Geometry schema, constructors and measurement functions.

A geometry is a plain struct, so it round-trips through Parquet and is readable by JVM expressions. ``parts`` is
nested as part > ring > vertex. A point or line has one "ring" per part; a polygon has its shell first,
then its holes. ``x`` is always easting or longitude. An empty geometry has no parts.
"""

from __future__ import annotations

from landlattice.functions.sql import double

PARTS_TYPE = "array<array<array<struct<x:double,y:double>>>>"
GEOMETRY_TYPE = f"struct<kind:string,srid:int,parts:{PARTS_TYPE}>"

POINT = ("POINT",)
LINES = ("LINESTRING", "MULTILINESTRING")
POLYGONS = ("POLYGON", "MULTIPOLYGON")
ALL_KINDS = (*POINT, "MULTIPOINT", *LINES, *POLYGONS)

BOX = ("west", "south", "east", "north")
PLANE_BOX = ("min_x", "min_y", "max_x", "max_y")

MEAN_EARTH_RADIUS_M = 6371008.8


def vertex(x: str, y: str) -> str:
    return f"named_struct('x', {x}, 'y', {y})"


def geometry(kind: str, srid: str | int | None, parts: str, condition: str) -> str:
    """Build a geometry struct if ``condition`` is true, otherwise null."""
    srid_sql = "NULL" if srid is None else srid
    return f"IF({condition}, named_struct('kind', {kind}, 'srid', int({srid_sql}), 'parts', {parts}), NULL)"


def point(x: str, y: str, srid: str | int | None) -> str:
    parts = f"array(array(array({vertex(f'double({x})', f'double({y})')})))"
    return geometry("'POINT'", srid, parts, f"{x} IS NOT NULL AND {y} IS NOT NULL")


def rectangle(
    west: str, south: str, east: str, north: str, srid: str | int | None
) -> str:
    """Build a closed counter-clockwise polygon with the given bounds."""
    corners = [
        (west, south),
        (east, south),
        (east, north),
        (west, north),
        (west, south),
    ]
    ring = ", ".join(vertex(f"double({x})", f"double({y})") for x, y in corners)
    has_bounds = " AND ".join(
        f"{bound} IS NOT NULL" for bound in (west, south, east, north)
    )
    return geometry("'POLYGON'", srid, f"array(array(array({ring})))", has_bounds)


def polygons_from_parts(parts: str, srid: int) -> str:
    """Build a polygon from a single part, otherwise a multipolygon."""
    return geometry(
        f"IF(size({parts}) = 1, 'POLYGON', 'MULTIPOLYGON')",
        srid,
        parts,
        f"{parts} IS NOT NULL",
    )


def vertices(geom: str) -> str:
    """Return all vertices in stored order, including the closing vertex of each ring."""
    return f"flatten(flatten({geom}.parts))"


def first_vertex(geom: str) -> str:
    return f"try_element_at({vertices(geom)}, 1)"


def last_vertex(geom: str) -> str:
    return f"try_element_at({vertices(geom)}, -1)"


def vertex_count(geom: str) -> str:
    return f"array_size({vertices(geom)})"


def piece_count(geom: str) -> str:
    """Return the number of parts (points, lines or polygons)."""
    return f"array_size({geom}.parts)"


def ring_count(geom: str) -> str:
    return f"array_size(flatten({geom}.parts))"


def hole_count(geom: str) -> str:
    return f"({ring_count(geom)} - {piece_count(geom)})"


def bounds(geom: str, column_names: tuple[str, ...] = BOX) -> dict[str, str]:
    """Return the bounding box expressions (min x, min y, max x, max y), keyed by ``column_names``."""
    bound_exprs = [
        f"array_{agg}({vertices(geom)}.{axis})"
        for agg in ("min", "max")
        for axis in "xy"
    ]
    return dict(zip(column_names, bound_exprs))


def _sum_over_edges(ring: str, term: str) -> str:
    """Sum ``term`` over the edges of a ring or line. It is a template with endpoints ``{a}`` and ``{b}``."""
    term = term.format(a=f"{ring}[_at - 1]", b=f"{ring}[_at]")
    return f"IF(size({ring}) < 2, 0D, aggregate(sequence(1, size({ring}) - 1), 0D, (_sum, _at) -> _sum + {term}))"


def length(geom: str) -> str:
    """Return the total length of all lines or rings, in coordinate units."""
    line_length = _sum_over_edges("_line", "hypot({b}.x - {a}.x, {b}.y - {a}.y)")
    return f"aggregate(flatten({geom}.parts), 0D, (_total, _line) -> _total + {line_length})"


def spherical_length(geom: str) -> str:
    """Return the total length of all lon/lat lines or rings in metres, treating edges as great-circle arcs."""
    line_length = _sum_over_edges(
        "_line", great_circle_distance("{a}.x", "{a}.y", "{b}.x", "{b}.y")
    )
    return f"aggregate(flatten({geom}.parts), 0D, (_total, _line) -> _total + {line_length})"


def signed_area(ring: str) -> str:
    """Return a ring's area, positive if counter-clockwise. Offsetting by the first vertex preserves precision."""
    return _sum_over_edges(
        ring,
        f"(({{a}}.x - {ring}[0].x) + ({{b}}.x - {ring}[0].x)) * ({{b}}.y - {{a}}.y) * 0.5D",
    )


def area(geom: str) -> str:
    """Return the total polygon area excluding holes, regardless of ring orientation."""
    ring_areas = f"transform(_part, (_ring, _no) -> IF(_no = 0, 1D, -1D) * abs({signed_area('_ring')}))"
    return f"aggregate(flatten(transform({geom}.parts, _part -> {ring_areas})), 0D, (_total, _area) -> _total + _area)"


def great_circle_distance(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> str:
    """Return the haversine distance between two points in metres, using the mean Earth radius."""
    lat_term = f"sin(radians({lat_b} - {lat_a}) * 0.5D)"
    lon_term = f"sin(radians({lon_b} - {lon_a}) * 0.5D)"
    haversine = f"({lat_term} * {lat_term} + cos(radians({lat_a})) * cos(radians({lat_b})) * {lon_term} * {lon_term})"
    return f"({double(2 * MEAN_EARTH_RADIUS_M)} * nanvl(asin(sqrt({haversine})), pi() / 2))"


def destination(lon: str, lat: str, bearing: str, distance_m: str) -> tuple[str, str]:
    """Return the destination lon and lat along a great circle; ``bearing`` is in degrees clockwise from north."""
    arc = f"({distance_m} / {double(MEAN_EARTH_RADIUS_M)})"
    lat_rad = f"radians({lat})"
    azimuth = f"radians({bearing})"
    sin_dest_lat = (
        f"(sin({lat_rad}) * cos({arc}) + cos({lat_rad}) * sin({arc}) * cos({azimuth}))"
    )
    dlon = f"atan2(sin({azimuth}) * sin({arc}) * cos({lat_rad}), cos({arc}) - sin({lat_rad}) * {sin_dest_lat})"
    return f"({lon} + degrees({dlon}))", f"degrees(asin({sin_dest_lat}))"
