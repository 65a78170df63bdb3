"""Web Mercator tile indices, tile bounds and map service URLs."""

from __future__ import annotations

import math
import re
from urllib.parse import urlencode

from landlattice.functions.projection import SEMI_MAJOR_AXIS_M
from landlattice.functions.sql import double, text

TILE_PIXELS = 256
HALF_WORLD_M = math.pi * SEMI_MAJOR_AXIS_M


def tile_x(lon: str, zoom: int) -> str:
    return f"floor(({lon} + 180D) / 360D * {double(2**zoom)})"


def tile_y(lat: str, zoom: int) -> str:
    """Return the tile row index for a latitude. Rows are numbered from north to south."""
    return f"floor((1D - asinh(tan(radians({lat}))) / pi()) / 2D * {double(2**zoom)})"


def is_on_map(x: str, y: str, zoom: int) -> str:
    return f"{x} BETWEEN 0 AND {2**zoom - 1} AND {y} BETWEEN 0 AND {2**zoom - 1}"


def tile_position(x: str, y: str, zoom: int) -> tuple[str, str]:
    """Convert tile coordinates (north-west origin, possibly fractional) to EPSG:3857 metres."""
    half_world = double(HALF_WORLD_M)
    tile_size = double(2 * HALF_WORLD_M / 2**zoom)
    return (
        f"(({x}) * {tile_size} - {half_world})",
        f"({half_world} - ({y}) * {tile_size})",
    )


def tile_box(x: str, y: str, zoom: int) -> dict[str, str]:
    west, north = tile_position(x, y, zoom)
    tile_size = double(2 * HALF_WORLD_M / 2**zoom)
    return {
        "min_x": west,
        "min_y": f"{north} - {tile_size}",
        "max_x": f"{west} + {tile_size}",
        "max_y": north,
    }


def tile_url(template: str, zoom: str, x: str, y: str) -> str:
    """Build a tile URL by substituting ``{z}``, ``{x}`` and ``{y}`` in ``template``."""
    params = {"{z}": zoom, "{x}": x, "{y}": y}
    segments = (
        f"string({params[token]})" if token in params else text(token)
        for token in re.split("({[zxy]})", template)
    )
    return f"concat({', '.join(segments)})"


def wms_image_url(base_url: str, layer: str, bbox: list[str]) -> str:
    """Build a WMS 1.1.1 GetMap URL for one transparent tile of a layer."""
    static_params = {
        "SERVICE": "WMS",
        "VERSION": "1.1.1",
        "REQUEST": "GetMap",
        "STYLES": "",
        "SRS": "EPSG:3857",
        "WIDTH": TILE_PIXELS,
        "HEIGHT": TILE_PIXELS,
        "FORMAT": "image/png",
        "TRANSPARENT": "TRUE",
    }
    base_url = base_url.rstrip("?&")
    url_prefix = text(
        f"{base_url}{'&' if '?' in base_url else '?'}{urlencode(static_params)}&LAYERS="
    )
    bounds = ", ".join(f"format_number({bound}, '0.#########')" for bound in bbox)
    return (
        f"concat({url_prefix}, url_encode({layer}), '&BBOX=', concat_ws(',', {bounds}))"
    )
