"""Resample band tiles onto Web Mercator map tiles."""

from __future__ import annotations

from itertools import takewhile

from pyspark.sql import DataFrame

from landlattice.execution import (
    with_columns,
    with_columns_once,
    materialize_with_stats,
    aggregate_by,
    estimate_shuffle_partitions,
)
from landlattice.functions import geometry as G
from landlattice.functions.projection import (
    LON_LAT,
    WEB_MERCATOR,
    apply_steps,
    conversion_steps,
)
from landlattice.functions.webmap import TILE_PIXELS, tile_position, tile_x, tile_y
from landlattice.operators.geometry import bounds_to_polygons, reproject
from landlattice.operators.raster import TILE_BOX

_PIXEL_ZOOM_OFFSET = TILE_PIXELS.bit_length() - 1


def warp_to_map_tiles(tiles: DataFrame, srid: int, zoom: int) -> DataFrame:
    """Sample each scene at the centre of each pixel ``px, py`` of map tile ``tile_x, tile_y``, keeping ``value > 0``.

    Source tiles are shuffled to the map tiles they overlap before being exploded into pixels, with the partition
    count based on the number of pixels. Where source tiles overlap or are duplicated, the maximum value is kept.
    """
    pixel_zoom = zoom + _PIXEL_ZOOM_OFFSET
    footprints = reproject(
        bounds_to_polygons(tiles, TILE_BOX, srid), LON_LAT, from_srid=srid
    )
    bbox = G.bounds("geom")
    tile_extents = with_columns_once(
        footprints,
        first_x=tile_x(bbox["west"], pixel_zoom),
        last_x=tile_x(bbox["east"], pixel_zoom),
        first_y=tile_y(bbox["north"], pixel_zoom),
        last_y=tile_y(bbox["south"], pixel_zoom),
    )
    materialized = materialize_with_stats(
        tile_extents.drop("geom"),
        area="sum((last_x - first_x + 1D) * (last_y - first_y + 1D))",
    )
    tile_extents = materialized.df
    num_partitions = estimate_shuffle_partitions(
        tiles.sparkSession, materialized.figures["area"]
    )
    for axis in "xy":
        tile_range = (
            f"int(shiftright({bound}_{axis}, {_PIXEL_ZOOM_OFFSET}))"
            for bound in ("first", "last")
        )
        tile_extents = tile_extents.selectExpr(
            "*", f"explode(sequence({', '.join(tile_range)})) AS tile_{axis}"
        )

    tile_key = ["scene_id", "tile_x", "tile_y"]

    # The leading conversion steps transform x and y independently, so their y is computed once per pixel row.
    steps = conversion_steps(WEB_MERCATOR, srid)
    separable_steps = list(
        takewhile(lambda step: "{y}" not in step[0] and "{x}" not in step[1], steps)
    )
    pixel_centre = tile_position(
        *(f"{TILE_PIXELS}D * tile_{axis} + p{axis} + 0.5D" for axis in "xy"), pixel_zoom
    )
    column_x, row_y = apply_steps(*pixel_centre, separable_steps)
    x, y = apply_steps(column_x, "of_row", steps[len(separable_steps) :])

    def explode_pixels(df: DataFrame, axis: str) -> DataFrame:
        first, last = (
            f"int({bound}_{axis} - {TILE_PIXELS}L * tile_{axis})"
            for bound in ("first", "last")
        )
        return df.selectExpr(
            "*",
            f"explode(sequence(greatest({first}, 0), least({last}, {TILE_PIXELS - 1}))) AS p{axis}",
        )

    pixels = explode_pixels(
        with_columns_once(
            explode_pixels(tile_extents.repartition(num_partitions, *tile_key), "y"),
            of_row=row_y,
        ),
        "x",
    )
    source_pixels = with_columns_once(
        pixels, col=f"floor(({x} - x0) / dx)", row=f"floor(({y} - y0) / dy)"
    )
    in_bounds_pixels = source_pixels.where(
        "col >= 0 AND col < width AND row >= 0 AND row < height"
    )
    values = with_columns(
        in_bounds_pixels, value="get(pixels, int(row * width + col))"
    ).where("value > 0")
    return aggregate_by(values, [*tile_key, "px", "py"], value="max(value)")
