"""Detect the coordinate reference system (CRS) described by a .prj file.

CRS names vary between writers and the EPSG code is often omitted, so a CRS is also matched by its parameters.
As elsewhere in this library, all datums on the GRS80 and WGS84 ellipsoids are treated as equal; they differ by about 2 m.
"""

from __future__ import annotations

import re

from landlattice.functions.projection import (
    KNOWN_SRIDS,
    LON_LAT,
    NATIONAL_GRID,
    SEMI_MAJOR_AXIS_M,
    STATE_GRID,
    UTM_NORTH,
    UTM_SOUTH,
    WEB_MERCATOR,
)
from landlattice.functions.wkt import NUMBER

# Maps alternative parameter names to the canonical names below.
_PARAMETER_ALIASES = {
    "longitude_of_center": "central_meridian",
    "latitude_of_center": "latitude_of_origin",
}
_PARAMETERS = (
    "central_meridian",
    "latitude_of_origin",
    "false_easting",
    "false_northing",
)

# Keyed by a substring of the projection name, the parameters above, the scale factor and the standard parallels.
_SRID_BY_DEFINITION = {
    ("lambert_conformal", 145, -37, 2_500_000, 2_500_000, 1, -38, -36): STATE_GRID,
    ("albers", 132, 0, 0, 0, 1, -36, -18): NATIONAL_GRID,
    ("auxiliary_sphere", 0, 0, 0, 0, 1, 0, 0): WEB_MERCATOR,
    **{
        (
            "transverse_mercator",
            6 * zone - 183,
            0,
            500_000,
            northing,
            0.9996,
            0,
            0,
        ): srid
        for northing, zones in ((0, UTM_NORTH), (10_000_000, UTM_SOUTH))
        for zone, srid in enumerate(zones, 1)
    },
}


def _parse_named_values(keyword: str, wkt: str) -> list[tuple[str, float]]:
    matches = re.findall(rf'\b{keyword}\s*\[\s*"([^"]*)"\s*,\s*({NUMBER})', wkt)
    return [
        (_PARAMETER_ALIASES.get(name, name), round(float(value), 7))
        for name, value in matches
    ]


def detect_srid(prj_text: str) -> int | None:
    """Return the EPSG code for a WKT definition, or None if it is not a supported CRS."""
    wkt = prj_text.strip("\0 \t\r\n").lower()
    epsg_match = re.search(
        r'(?:authority|id)\s*\[\s*"epsg"\s*,\s*"?(\d+)"?\s*\]\s*\]$', wkt
    )
    if epsg_match and int(epsg_match[1]) in KNOWN_SRIDS:
        return int(epsg_match[1])

    semi_major_axes, meridians, units = (
        [value for _, value in _parse_named_values(key, wkt)]
        for key in ("spheroid", "primem", "unit")
    )
    if (
        semi_major_axes != [SEMI_MAJOR_AXIS_M]
        or any(meridians)
        or "298.2572" not in wkt
    ):
        return None
    if wkt.startswith("geogcs"):
        return LON_LAT if units == [0.0174533] else None
    projection_match = re.search(
        rf'projection\s*\[\s*"[^"]*?({"|".join({key[0] for key in _SRID_BY_DEFINITION})})',
        wkt,
    )
    params = dict(_parse_named_values("parameter", wkt))
    parallels = sorted(
        params.get(f"standard_parallel_{number}", 0) for number in (1, 2)
    )
    definition = (
        *(params.get(name, 0) for name in _PARAMETERS),
        params.get("scale_factor", 1),
        *parallels,
    )
    return (
        _SRID_BY_DEFINITION.get((projection_match[1], *definition))
        if projection_match and units[-1:] == [1]
        else None
    )
