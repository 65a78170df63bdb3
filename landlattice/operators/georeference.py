"""Combine lon/lat layers with rasters whose coordinate reference system (CRS) varies by row, such as UTM scenes.

Rasters are not warped. Pixels stay on their native grid and gain lon/lat; points are reprojected to each raster's CRS.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landlattice.execution import (
    with_columns,
    broadcast_if_small,
    materialize_with_stats,
    aggregate_by,
    with_column_once,
)
from landlattice.functions.geometry import BOX
from landlattice.functions.projection import LON_LAT
from landlattice.kernels.extents import lon_lat_extents
from landlattice.operators.geometry import reproject_positions
from landlattice.operators.grid import join_points_in_boxes
from landlattice.operators.raster import TILE_BOX, TILE_FRAME_COLUMNS, raster_to_pixels

_GRID_COLUMNS = ["srid", *TILE_FRAME_COLUMNS, "dx", "dy"]

# Padding in degrees to absorb rounding error from reprojection.
_BOX_PADDING = np.array([-1, -1, 1, 1]) * 1e-10


def with_lon_lat_box(
    df: DataFrame, box: Sequence[str] = TILE_BOX, srid: str = "srid"
) -> DataFrame:
    """Add the lon/lat bounds ``west``, ``south``, ``east`` and ``north`` of a rectangle given in each row's CRS."""

    @F.arrow_udf(", ".join(f"{bound} double" for bound in BOX))
    def compute_extents(rectangles: pa.Array, srids: pa.Array) -> pa.Array:
        bounds = rectangles.flatten().to_numpy(zero_copy_only=False).reshape(-1, 4)
        boxes = (
            lon_lat_extents(bounds[:, :2], bounds[:, 2:], srids.to_numpy())
            + _BOX_PADDING
        )
        return pa.StructArray.from_arrays(boxes.T, BOX)

    with_extent = with_column_once(
        df, "_extent", compute_extents(F.expr(f"array({', '.join(box)})"), F.expr(srid))
    )
    return with_extent.select("*", "_extent.*").drop("_extent")


class TileFrames:
    """Distinct tile frames, materialized once with their lon/lat bounding boxes, and the ``srids`` they use."""

    def __init__(self, tiles: DataFrame):
        materialized = materialize_with_stats(
            with_lon_lat_box(tiles.select(*_GRID_COLUMNS).distinct()),
            srids="collect_set(srid)",
        )
        self._frames = materialized.df
        self.srids = materialized.figures["srids"]

    def count_points(
        self, tiles: DataFrame, points: DataFrame, output: str
    ) -> DataFrame:
        """Add a map from pixel index to point count, for the pixels of each tile that contain lon/lat points.

        A pixel includes its west and north edges. A point is reprojected only to the CRSs of nearby frames, and is
        joined to each frame once, however many scenes share it. Individual pixels are never shuffled.
        """
        candidates = join_points_in_boxes(points.select("lon", "lat"), self._frames)
        projected = reproject_positions(
            candidates, LON_LAT, "srid", ("lon", "lat"), ("x", "y"), self.srids
        )
        indexed = with_columns(
            projected, row="floor((y - y0) / dy)", col="floor((x - x0) / dx)"
        )
        in_bounds = indexed.where(
            "row >= 0 AND row < height AND col >= 0 AND col < width"
        )
        pixel_counts = aggregate_by(
            with_columns(in_bounds, pixel="int(row * width + col)"),
            [*_GRID_COLUMNS, "pixel"],
            points="count(1)",
        )
        count_maps = aggregate_by(
            pixel_counts,
            _GRID_COLUMNS,
            **{output: "map_from_entries(collect_list(struct(pixel, points)))"},
        )
        return tiles.join(broadcast_if_small(count_maps), _GRID_COLUMNS, "left")

    def locate_pixels(
        self,
        tiles: DataFrame,
        array_cols: Sequence[str],
        count_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Apply ``raster_to_pixels``, add each centre's ``lon`` and ``lat``, and look up counts in ``count_cols``."""
        pixel_index = "int(floor((y - y0) / dy) * width + floor((x - x0) / dx))"
        count_exprs = {
            name: f"coalesce(try_element_at({name}, {pixel_index}), 0)"
            for name in count_cols
        }
        return reproject_positions(
            with_columns(raster_to_pixels(tiles, array_cols), **count_exprs),
            "srid",
            LON_LAT,
            among=self.srids,
        )
