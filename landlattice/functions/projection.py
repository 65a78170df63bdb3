"""Coordinate reference system (CRS) conversions, based on Snyder, "Map Projections: A Working Manual" (1987).

A conversion is a list of steps. Each step is a formula over x and y that works with either ``maths`` backend: NumPy
or SQL. Rendered as a pair of SQL templates over ``{x}`` and ``{y}``, it gives bit-identical results for plain columns
and geometry vertices. A point on a polygon's vertex therefore stays exactly on it after reprojection.

A CRS is identified by its EPSG code. If it varies by row, like the UTM zone of satellite scenes, it is given as
a SQL expression for that code.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection
from itertools import zip_longest
from typing import NamedTuple

import numpy as np

from landlattice.functions.geometry import geometry, vertex
from landlattice.functions.sql import Formula, SqlMaths, let

LON_LAT = 4326
WEB_MERCATOR = 3857
STATE_GRID = 7899
NATIONAL_GRID = 3577

# WGS84 UTM zones 1 to 60, for the northern and southern hemispheres.
UTM_NORTH = range(32601, 32661)
UTM_SOUTH = range(32701, 32761)

# The GRS80 ellipsoid. Web Mercator uses a sphere of the same radius.
SEMI_MAJOR_AXIS_M = 6378137.0
_FLATTENING = 1 / 298.257222101
_E = math.sqrt(_FLATTENING * (2 - _FLATTENING))
_N = _FLATTENING / (2 - _FLATTENING)

# Sine series coefficients, in the third flattening, that convert conformal and authalic latitude to geodetic latitude.
_FROM_CONFORMAL = (
    2 * _N - 2 / 3 * _N**2 - 2 * _N**3 + 116 / 45 * _N**4 + 26 / 45 * _N**5,
    7 / 3 * _N**2 - 8 / 5 * _N**3 - 227 / 45 * _N**4 + 2704 / 315 * _N**5,
    56 / 15 * _N**3 - 136 / 35 * _N**4 - 1262 / 105 * _N**5,
    4279 / 630 * _N**4 - 332 / 35 * _N**5,
    4174 / 315 * _N**5,
)
_FROM_AUTHALIC = (
    4 / 3 * _N + 4 / 45 * _N**2 - 16 / 35 * _N**3 - 2582 / 14175 * _N**4,
    46 / 45 * _N**2 + 152 / 945 * _N**3 - 11966 / 14175 * _N**4,
    3044 / 2835 * _N**3 + 3802 / 14175 * _N**4,
    6059 / 4725 * _N**4,
)

# The third flattening of WGS84, and UTM's central meridian scale factor, false easting and southern false northing.
_UTM_N = 1 / (2 * 298.257223563 - 1)
_UTM_SCALE = 0.9996
_UTM_EASTING = 500_000
_UTM_NORTHING = 10_000_000
_UTM_RADIUS = (
    _UTM_SCALE * SEMI_MAJOR_AXIS_M / (1 + _UTM_N) * (1 + _UTM_N**2 / 4 + _UTM_N**4 / 64)
)

# Krueger series (1912) coefficients that convert between spherical and ellipsoidal transverse Mercator coordinates.
_KRUGER_FORWARD = (
    _UTM_N / 2 - 2 / 3 * _UTM_N**2 + 5 / 16 * _UTM_N**3 + 41 / 180 * _UTM_N**4,
    13 / 48 * _UTM_N**2 - 3 / 5 * _UTM_N**3 + 557 / 1440 * _UTM_N**4,
    61 / 240 * _UTM_N**3 - 103 / 140 * _UTM_N**4,
    49561 / 161280 * _UTM_N**4,
)
_KRUGER_INVERSE = (
    -_UTM_N / 2 + 2 / 3 * _UTM_N**2 - 37 / 96 * _UTM_N**3 + _UTM_N**4 / 360,
    -(_UTM_N**2) / 48 - _UTM_N**3 / 15 + 437 / 1440 * _UTM_N**4,
    -17 / 480 * _UTM_N**3 + 37 / 840 * _UTM_N**4,
    -4397 / 161280 * _UTM_N**4,
)

Step = tuple[str, str]


class _CoordinateSystem(NamedTuple):
    to_lon_lat: list[Callable]
    from_lon_lat: list[Callable]


def _to_geodetic(coefficients: tuple[float, ...]) -> Callable:
    def step(maths, lon, aux_lat):
        first, *rest = (
            c * maths.sin(2 * k * aux_lat) for k, c in enumerate(coefficients, 1)
        )
        return lon, maths.degrees(aux_lat + sum(rest, first))

    return step


def _parallel_radius(lat: float) -> float:
    return SEMI_MAJOR_AXIS_M * math.cos(lat) / math.sqrt(1 - (_E * math.sin(lat)) ** 2)


def _isometric_latitude(maths, lat, eccentricity: float = _E):
    return maths.asinh(maths.tan(lat)) - eccentricity * maths.atanh(
        eccentricity * maths.sin(lat)
    )


def _conic(
    cone_const: float,
    origin,
    offset,
    radius_at: Callable,
    latitude_at: Callable,
    series,
) -> _CoordinateSystem:
    """Build a conic projection that maps latitude to a radius from the apex and ``origin`` (lon, lat) to ``offset``."""
    apex_x = offset[0]
    apex_y = offset[1] + radius_at(math, math.radians(origin[1]))

    def from_cartesian(maths, x, y):
        east, south = (
            (x - apex_x, apex_y - y) if cone_const > 0 else (apex_x - x, y - apex_y)
        )
        lon = origin[0] + maths.atan2(east, south) * math.degrees(1 / cone_const)
        return lon, latitude_at(maths, maths.hypot(east, south))

    def to_polar(maths, lon, lat):
        return maths.radians(lon - origin[0]) * cone_const, radius_at(
            maths, maths.radians(lat)
        )

    def to_cartesian(maths, angle, radius):
        return apex_x + radius * maths.sin(angle), apex_y - radius * maths.cos(angle)

    return _CoordinateSystem(
        [from_cartesian, _to_geodetic(series)], [to_polar, to_cartesian]
    )


def _lambert_conic(
    parallels: tuple[float, float],
    origin: tuple[float, float],
    offset: tuple[float, float],
) -> _CoordinateSystem:
    lat1, lat2 = map(math.radians, parallels)
    log_radius_ratio = math.log(_parallel_radius(lat1) / _parallel_radius(lat2))
    cone_const = log_radius_ratio / (
        _isometric_latitude(math, lat2) - _isometric_latitude(math, lat1)
    )
    scale = (
        _parallel_radius(lat1)
        * math.exp(cone_const * _isometric_latitude(math, lat1))
        / cone_const
    )

    def radius_at(maths, lat):
        return scale * maths.exp(-cone_const * _isometric_latitude(maths, lat))

    def conformal_lat_at(maths, radius):
        return math.pi / 2 - 2 * maths.atan(
            maths.pow(radius * (1 / abs(scale)), 1 / cone_const)
        )

    return _conic(
        cone_const, origin, offset, radius_at, conformal_lat_at, _FROM_CONFORMAL
    )


def _albers_conic(
    parallels: tuple[float, float],
    origin: tuple[float, float],
    offset: tuple[float, float],
) -> _CoordinateSystem:
    def authalic_term(maths, lat):
        sine = maths.sin(lat)
        return (
            SEMI_MAJOR_AXIS_M**2
            * (1 - _E**2)
            * (sine / (1 - _E**2 * sine * sine) + maths.atanh(_E * sine) / _E)
        )

    lat1, lat2 = map(math.radians, parallels)
    squared_radius_diff = _parallel_radius(lat1) ** 2 - _parallel_radius(lat2) ** 2
    cone_const = squared_radius_diff / (
        authalic_term(math, lat2) - authalic_term(math, lat1)
    )
    albers_c = _parallel_radius(lat1) ** 2 + cone_const * authalic_term(math, lat1)

    def radius_at(maths, lat):
        return (
            maths.sqrt(albers_c - cone_const * authalic_term(maths, lat)) / cone_const
        )

    def authalic_lat_at(maths, radius):
        return maths.asin(
            (albers_c / cone_const - cone_const * radius * radius)
            / authalic_term(math, math.pi / 2)
        )

    return _conic(
        cone_const, origin, offset, radius_at, authalic_lat_at, _FROM_AUTHALIC
    )


def _from_mercator(maths, x, y):
    return maths.degrees(x / SEMI_MAJOR_AXIS_M), maths.degrees(
        maths.atan(maths.sinh(y / SEMI_MAJOR_AXIS_M))
    )


def _to_mercator(maths, lon, lat):
    return SEMI_MAJOR_AXIS_M * maths.radians(lon), SEMI_MAJOR_AXIS_M * maths.asinh(
        maths.tan(maths.radians(lat))
    )


def _kruger(coefficients: tuple[float, ...]) -> Callable:
    def step(maths, east, north):
        terms = list(enumerate(coefficients, 1))
        return (
            sum(
                (
                    c * maths.cos(2 * k * north) * maths.sinh(2 * k * east)
                    for k, c in terms
                ),
                east,
            ),
            sum(
                (
                    c * maths.sin(2 * k * north) * maths.cosh(2 * k * east)
                    for k, c in terms
                ),
                north,
            ),
        )

    return step


def _utm(zone: float | Formula, is_south: float | Formula) -> _CoordinateSystem:
    """Build a UTM zone projection, accurate to well under a millimetre even 2,000 km from its central meridian."""
    meridian = 6 * zone - 183
    false_northing = _UTM_NORTHING * is_south

    def from_metres(maths, x, y):
        return (x - _UTM_EASTING) / _UTM_RADIUS, (y - false_northing) / _UTM_RADIUS

    def from_sphere(maths, east, north):
        lon = meridian + maths.degrees(maths.atan2(maths.sinh(east), maths.cos(north)))
        return lon, maths.atan2(
            maths.sin(north), maths.hypot(maths.sinh(east), maths.cos(north))
        )

    def wrap_longitude(maths, lon, conformal_lat):
        return lon - 360 * maths.rint(lon / 360), conformal_lat

    def to_conformal(maths, lon, lat):
        eccentricity = 2 * math.sqrt(_UTM_N) / (1 + _UTM_N)
        return maths.radians(lon - meridian), maths.sinh(
            _isometric_latitude(maths, maths.radians(lat), eccentricity)
        )

    def to_sphere(maths, dlon, tan_lat):
        return maths.asinh(
            maths.sin(dlon) / maths.hypot(tan_lat, maths.cos(dlon))
        ), maths.atan2(tan_lat, maths.cos(dlon))

    def to_metres(maths, east, north):
        return _UTM_EASTING + _UTM_RADIUS * east, false_northing + _UTM_RADIUS * north

    return _CoordinateSystem(
        [
            from_metres,
            _kruger(_KRUGER_INVERSE),
            from_sphere,
            wrap_longitude,
            _to_geodetic(_FROM_CONFORMAL),
        ],
        [to_conformal, to_sphere, _kruger(_KRUGER_FORWARD), to_metres],
    )


_SYSTEMS = {
    LON_LAT: _CoordinateSystem([], []),
    WEB_MERCATOR: _CoordinateSystem([_from_mercator], [_to_mercator]),
    # Projection parameters of EPSG:7899 and EPSG:3577. Their datum shifts to EPSG:4326 are assumed to be zero.
    STATE_GRID: _lambert_conic(
        parallels=(-36, -38), origin=(145, -37), offset=(2_500_000, 2_500_000)
    ),
    NATIONAL_GRID: _albers_conic(parallels=(-18, -36), origin=(132, 0), offset=(0, 0)),
}
UNZONED_SRIDS = tuple(_SYSTEMS)
KNOWN_SRIDS = (*UNZONED_SRIDS, *UTM_NORTH, *UTM_SOUTH)


def utm_srid(lon: str, lat: str) -> str:
    """Return SQL for the SRID of the regular 6-degree UTM zone containing a point."""
    return f"int(IF({lat} < 0, {UTM_SOUTH[0]}, {UTM_NORTH[0]}) + pmod(floor(({lon} + 180) / 6), 60) + 0 * {lat})"


def _system(srid: int) -> _CoordinateSystem:
    if srid not in KNOWN_SRIDS:
        raise ValueError(
            f"unknown coordinate system EPSG:{srid}; known ones are {sorted(_SYSTEMS)} and the UTM zones"
        )
    return _SYSTEMS.get(srid) or _utm(srid % 100, srid in UTM_SOUTH)


def _systems_by_condition(
    srid: str, candidates: Collection[int] = KNOWN_SRIDS
) -> dict[str, _CoordinateSystem]:
    """Return the candidate CRSs, keyed by the SQL predicate that selects each. All UTM zones share one formula."""
    is_utm = " OR ".join(
        f"{srid} BETWEEN {zones[0]} AND {zones[-1]}" for zones in (UTM_NORTH, UTM_SOUTH)
    )
    utm_crs = _utm(
        Formula(f"({srid} % 100)"), Formula(f"int({srid} >= {UTM_SOUTH[0]})")
    )
    unzoned = {
        f"{srid} = {code}": crs for code, crs in _SYSTEMS.items() if code in candidates
    }
    return unzoned | {is_utm: utm_crs} if set(candidates) - set(_SYSTEMS) else unzoned


def _conversion_formulas(source: int, target: int) -> list[Callable]:
    formulas = _system(source).to_lon_lat + _system(target).from_lon_lat
    return [] if source == target else formulas


def _as_sql(formulas: list[Callable]) -> list[Step]:
    return [
        tuple(map(str, step(SqlMaths(), Formula("{x}"), Formula("{y}"))))
        for step in formulas
    ]


def _projection_steps(
    srid: int | str, attr: str, candidates: Collection[int]
) -> list[Step]:
    """Return a CRS's SQL steps to or from lon/lat, as named by ``attr``. An unknown per-row SRID yields null."""
    if isinstance(srid, int):
        return _as_sql(getattr(_system(srid), attr))
    cases = {
        cond: _as_sql(getattr(crs, attr))
        for cond, crs in _systems_by_condition(srid, candidates).items()
    }
    return [
        tuple(
            f"(CASE {' '.join(map('WHEN {} THEN {}'.format, cases, axis))} END)"
            for axis in zip(*steps)
        )
        for steps in zip_longest(*cases.values(), fillvalue=("{x}", "{y}"))
    ]


def conversion_steps(
    source: int | str, target: int | str, candidates: Collection[int] = KNOWN_SRIDS
) -> list[Step]:
    steps = _projection_steps(source, "to_lon_lat", candidates) + _projection_steps(
        target, "from_lon_lat", candidates
    )
    return [] if source == target else steps


def convert_array(xy: np.ndarray, source: int, target: int) -> np.ndarray:
    """Reproject an array of (x, y) rows. Results match the SQL implementation except for the last bit or two."""
    for step in _conversion_formulas(source, target):
        xy = np.column_stack(step(np, *xy.T))
    return xy


def apply_steps(x: str, y: str, steps: list[Step]) -> tuple[str, str]:
    x, y = f"({x})", f"({y})"
    for x_template, y_template in steps:
        x, y = x_template.format(x=x, y=y), y_template.format(x=x, y=y)
    return x, y


def convert_xy(x: str, y: str, source: int, target: int) -> tuple[str, str]:
    """Reproject a coordinate pair from ``source`` to ``target``."""
    return apply_steps(x, y, conversion_steps(source, target))


def _unsupported_srid_error(direction: str, srid: str) -> str:
    return f"raise_error(format_string('cannot reproject {direction} srid %s', {srid}))"


def convert_parts(parts: str, source: int | str, target: int | str) -> str:
    """The parts of a geometry with every vertex moved. An unknown system is an error."""

    def transform_vertices(parts_sql: str, formulas: list[Callable]) -> str:
        ring = "_ring"
        for step in _as_sql(formulas):
            ring = f"transform({ring}, _v -> {vertex(*apply_steps('_v.x', '_v.y', [step]))})"
        return (
            f"transform({parts_sql}, _part -> transform(_part, _ring -> {ring}))"
            if formulas
            else parts_sql
        )

    def apply_projection(
        parts_sql: str, srid: int | str, attr: str, direction: str
    ) -> str:
        if isinstance(srid, int):
            return transform_vertices(parts_sql, getattr(_system(srid), attr))
        systems = _systems_by_condition(srid).items()
        cases = (
            f"WHEN {cond} THEN {transform_vertices(parts_sql, getattr(crs, attr))}"
            for cond, crs in systems
        )
        return f"CASE {' '.join(cases)} ELSE {_unsupported_srid_error(direction, srid)} END"

    if isinstance(source, int) and isinstance(target, int):
        return transform_vertices(parts, _conversion_formulas(source, target))
    lon_lat_parts = apply_projection(parts, source, "to_lon_lat", "from")
    target_parts = let(
        "_degrees",
        lon_lat_parts,
        apply_projection("_degrees", target, "from_lon_lat", "to"),
    )
    return f"IF({source} = {target}, {parts}, {target_parts})"


def convert_geometry(geom: str, target: int | str, source: int | None = None) -> str:
    """Reproject a geometry from its own SRID to ``target``. If ``source`` is given, the SRID must match it."""
    srid = f"{geom}.srid"
    parts = convert_parts(f"{geom}.parts", source or srid, target)
    validated_parts = (
        f"IF({srid} = {source}, {parts}, {_unsupported_srid_error('from', srid)})"
        if source
        else parts
    )
    return geometry(f"{geom}.kind", target, validated_parts, f"{geom} IS NOT NULL")
