"""Web map layers: styled GeoJSON features, tile requests and WMS image requests."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame

from landlattice.execution import with_columns, with_columns_once, aggregate_by
from landlattice.functions import webmap
from landlattice.functions.geometry import bounds
from landlattice.functions.projection import LON_LAT
from landlattice.functions.sql import text
from landlattice.functions.wkt import to_geojson
from landlattice.operators.features import union_tables


def to_geojson_features(
    df: DataFrame, style: dict | None = None, geom: str = "geom"
) -> DataFrame:
    """Replace lon/lat geometry with its bounds and a GeoJSON ``feature`` with the row's ``tooltip`` and optional style."""
    tooltip = "to_json(named_struct('tooltip', string(tooltip)), map('ignoreNullFields', 'false'))"
    properties_prefix = (
        "{"
        if style is None
        else f'{{"style":{json.dumps(style, separators=(",", ":"))},'
    )
    feature = f"""concat('{{"type":"Feature","geometry":', {to_geojson(geom)},
        ',"properties":', {text(properties_prefix)}, substring({tooltip}, 2), '}}')"""
    validated_feature = f"IF({geom}.srid <=> {LON_LAT}, {feature}, raise_error('map features need lon/lat geometry'))"
    return with_columns(df, **bounds(geom), feature=validated_feature).drop(geom)


def overlay_layers(layers: dict[str, DataFrame]) -> DataFrame:
    """Union feature layers. ``draw_order`` follows the order of ``layers``, starting at 1 for the bottom layer."""
    ordered_layers = enumerate(layers.items(), 1)
    return union_tables(
        df.selectExpr(f"{text(name)} AS layer", f"{order} AS draw_order", "*")
        for order, (name, df) in ordered_layers
    )


def build_tile_requests(
    points: DataFrame, url_template: str, min_zoom: int = 0, max_zoom: int = 20
) -> DataFrame:
    """Return the tiles containing lon/lat points at each zoom level, with their ``points`` count and ``url``.

    Points are counted once at ``max_zoom``, and those counts are rolled up to the lower zoom levels.
    """
    if not 0 <= min_zoom <= max_zoom <= 30:
        raise ValueError(f"not a zoom range: {min_zoom} to {max_zoom}")
    tiled_points = with_columns_once(
        points, _x=webmap.tile_x("lon", max_zoom), _y=webmap.tile_y("lat", max_zoom)
    )
    max_zoom_counts = aggregate_by(
        tiled_points.where(webmap.is_on_map("_x", "_y", max_zoom)),
        ["_x", "_y"],
        points="count(1)",
    )
    exploded = max_zoom_counts.selectExpr(
        "*", f"explode(sequence({min_zoom}, {max_zoom})) AS zoom"
    )
    tiles = with_columns(
        exploded,
        **{
            f"tile_{axis}": f"int(shiftright(_{axis}, {max_zoom} - zoom))"
            for axis in "xy"
        },
    )
    tile_counts = aggregate_by(
        tiles, ["zoom", "tile_x", "tile_y"], points="sum(points)"
    )
    return with_columns(
        tile_counts, url=webmap.tile_url(url_template, "zoom", "tile_x", "tile_y")
    )


def find_covering_tiles(boxes: DataFrame, zoom: int) -> DataFrame:
    """Return the distinct tiles that intersect the lon/lat bounding boxes."""

    def explode_range_sql(first: str, last: str) -> str:
        return "explode(sequence({}, {}))".format(
            *(f"int(least(greatest({n}, 0), {2**zoom - 1}))" for n in (first, last))
        )

    tile_rows = boxes.selectExpr(
        "*",
        f"{explode_range_sql(webmap.tile_y('north', zoom), webmap.tile_y('south', zoom))} AS tile_y",
    )
    tile_x_sql = explode_range_sql(
        webmap.tile_x("west", zoom), webmap.tile_x("east", zoom)
    )
    return tile_rows.selectExpr(f"{tile_x_sql} AS tile_x", "tile_y").distinct()


def build_wms_requests(
    tiles: DataFrame, zoom: int, service: str, layers: Sequence[str]
) -> DataFrame:
    """Return the EPSG:3857 bounding box and WMS URL for each tile and layer. ``layers`` is ordered bottom to top."""
    layer_structs = ", ".join(
        f"struct({text(name)} AS layer, {order} AS draw_order)"
        for order, name in enumerate(layers, 1)
    )
    box = webmap.tile_box("tile_x", "tile_y", zoom)
    layer_tiles = with_columns(
        tiles.selectExpr(f"inline(array({layer_structs}))", "tile_x", "tile_y"), **box
    )
    return with_columns(
        layer_tiles, url=webmap.wms_image_url(service, "layer", list(box))
    )
