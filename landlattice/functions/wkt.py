"""Spark SQL expressions that serialize geometries to well-known text (WKT) and GeoJSON, and parse WKT points."""

from __future__ import annotations

from landlattice.functions.geometry import first_vertex, vertex, vertices

NUMBER = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"

_GEOJSON_TYPES = (
    "Point",
    "LineString",
    "Polygon",
    "MultiPoint",
    "MultiLineString",
    "MultiPolygon",
)

# Both formats are built with to_json followed by string replacements, which avoids a lambda call per vertex.
_JSON_TO_WKT = (
    ('{"x":', ""),
    (',"y":', " "),
    ("}", ""),
    ('"', ""),
    (",", ", "),
    ("[", "("),
    ("]", ")"),
)
_JSON_TO_POSITIONS = (('{"x":', "["), ('"y":', ""), ("}", "]"))


def point_ordinates(wkt: str) -> tuple[str, str]:
    """Return SQL expressions for the x and y of a WKT POINT, which evaluate to null if parsing fails."""
    coords = rf"regexp_extract({wkt}, r'(?i)^\s*+POINT\s*+\(\s*+([-+.0-9e]++\s++[-+.0-9e]++)\s*+\)\s*+\z', 1)"
    normalized = (
        rf"IF(contains({coords}, ' '), {coords}, regexp_replace({coords}, r'\s', ' '))"
    )
    x, y = (
        f"try_cast(substring_index({normalized}, ' ', {index}) AS DOUBLE)"
        for index in (1, -1)
    )
    return x, y


def point_wkt(x: str, y: str) -> str:
    return f"concat('POINT (', string({x}), ' ', string({y}), ')')"


def _vertex_json(kind: str, parts: str) -> str:
    """Serialize vertices as JSON objects, in arrays nested to the same depth as the WKT parentheses."""
    return f"""CASE WHEN {kind} IN ('POINT', 'LINESTRING') THEN to_json(flatten(flatten({parts})))
        WHEN {kind} = 'MULTIPOLYGON' THEN to_json({parts}) ELSE to_json(flatten({parts})) END"""


def _round_parts(parts: str, digits: int) -> str:
    pattern = ("0." + "#" * digits).rstrip(".")
    x, y = (
        f"regexp_replace(format_number(_v.{axis}, '{pattern}'), '^-0$', '0')"
        for axis in "xy"
    )
    return f"transform({parts}, _part -> transform(_part, _ring -> transform(_ring, _v -> {vertex(x, y)})))"


def to_wkt(geom: str, digits: int | None = None) -> str:
    """Serialize to WKT with round-trip precision, or rounded to ``digits`` without exponents or trailing zeros."""
    coords = _vertex_json(
        f"{geom}.kind",
        f"{geom}.parts" if digits is None else _round_parts(f"{geom}.parts", digits),
    )
    for old, new in _JSON_TO_WKT:
        coords = f"replace({coords}, '{old}', '{new}')"
    return f"concat({geom}.kind, ' ', IF(size({geom}.parts) = 0, 'EMPTY', {coords}))"


def geojson_type(geom: str) -> str:
    cases = " ".join(f"WHEN '{name.upper()}' THEN '{name}'" for name in _GEOJSON_TYPES)
    return f"CASE {geom}.kind {cases} END"


def to_geojson(geom: str) -> str:
    """Serialize to a GeoJSON geometry object, preserving vertex order and full precision."""
    coords = f"""CASE {geom}.kind WHEN 'POINT' THEN coalesce(to_json({first_vertex(geom)}), '[]')
        WHEN 'MULTIPOINT' THEN to_json({vertices(geom)}) ELSE {_vertex_json(f'{geom}.kind', f'{geom}.parts')} END"""
    for old, new in _JSON_TO_POSITIONS:
        coords = f"replace({coords}, '{old}', '{new}')"
    return f"""concat('{{"type":"', {geojson_type(geom)}, '","coordinates":', {coords}, '}}')"""
