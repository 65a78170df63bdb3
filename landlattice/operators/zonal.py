"""Raster-vector operations: pixel-in-polygon joins, point sampling and polygon rasterization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from landlattice.execution import with_columns
from landlattice.functions.planar import edge_x_at_y
from landlattice.functions.sql import double, quoted
from landlattice.operators.grid import (
    CELL_KEY,
    CELL_SIZE_METRES,
    GridIndex,
    explode_box_cells,
)
from landlattice.operators.polygon_index import build_polygon_cells
from landlattice.operators.raster import TILE_BOX, extract_pixel

_RASTERIZED_CELLS_ACROSS = 16


def _explode_centres_inside(tile_frames: DataFrame) -> DataFrame:
    """Explode tile frames joined to a polygon index into the ``_row`` and ``_col`` of each pixel centre in the polygon.

    Uses a scanline fill with no per-pixel tests: each trapezoid gives a row range, and each row a column range.
    """

    def x_to_column(x: str) -> str:
        return f"(({x}) - x0) / dx - 0.5D"

    def y_to_row(y: str) -> str:
        return f"({y} - y0) / dy - 0.5D"

    row_ranges = with_columns(
        tile_frames.selectExpr("*", "explode(trapezoids) AS _t"),
        _first=f"greatest(ceil({y_to_row('_t.high')} - 1e-6D), 0)",
        _last=f"least(floor({y_to_row('_t.low')} + 1e-6D), height - 1)",
    )
    scanlines = row_ranges.where("_first <= _last").selectExpr(
        "*", "explode(sequence(int(_first), int(_last))) AS _row"
    )
    column_ranges = with_columns(
        with_columns(scanlines, _y="y0 + (_row + 0.5D) * dy").where(
            "_y >= _t.low AND _y < _t.high"
        ),
        _first=f"greatest(floor({x_to_column(edge_x_at_y('_y', '_t.west_'))}) + 1, ceil({x_to_column('cell_x * cell_size')}), 0)",
        _stop=f"ceil(least({x_to_column(edge_x_at_y('_y', '_t.east_'))}, {x_to_column('(cell_x + 1D) * cell_size')}, width))",
    )
    centres = column_ranges.where("_first < _stop").selectExpr(
        "*", "explode(sequence(int(_first), int(_stop) - 1)) AS _col"
    )
    return centres.drop("trapezoids", "_t", "_y", "_first", "_last", "_stop")


def join_pixels_in_polygons(
    tiles: DataFrame, index: GridIndex, array_cols: Sequence[str]
) -> DataFrame:
    """Return one row per pixel and polygon that strictly contains its centre. The join runs on tiles, not pixels."""
    joined_tiles = index.join_cells(
        explode_box_cells(index.at_cell_sizes(tiles), TILE_BOX)
    )
    return extract_pixel(
        _explode_centres_inside(joined_tiles), array_cols, "_row", "_col"
    ).drop("_row", "_col", *CELL_KEY)


def sample_pixels_at_points(
    points: DataFrame,
    tiles: DataFrame,
    array_cols: Sequence[str],
    cell_size: float = 2 * CELL_SIZE_METRES,
) -> DataFrame:
    """Return one row per ``x, y`` point and pixel that contains it. A pixel includes its west and north edges."""
    cells = explode_box_cells(
        with_columns(tiles, cell_size=double(cell_size)), TILE_BOX
    )
    col = "floor((x - x0) / dx)"
    row = "floor((y - y0) / dy)"
    is_in_tile = f"{col} >= 0 AND {col} < width AND {row} >= 0 AND {row} < height"
    matched_points = GridIndex.unmeasured(cells, cell_size).join_points(
        points, ("x", "y"), is_in_tile
    )
    return extract_pixel(matched_points, array_cols, f"int({row})", f"int({col})")


def rasterize(polygons: DataFrame, pixel_size: float, geom: str = "geom") -> DataFrame:
    """Return one row per polygon and square grid cell ``grid_x, grid_y`` whose centre is strictly inside it."""
    tile_size = _RASTERIZED_CELLS_ACROSS
    tile_frames = with_columns(
        build_polygon_cells(polygons, tile_size * pixel_size, geom),
        x0="cell_x * cell_size",
        y0="(cell_y + 1D) * cell_size",
        dx=double(pixel_size),
        dy=double(-pixel_size),
        width=str(tile_size),
        height=str(tile_size),
    )
    attribute_cols = [quoted(name) for name in polygons.columns if name != geom]
    grid_exprs = (
        f"cell_x * {tile_size} + _col AS grid_x",
        f"cell_y * {tile_size} + {tile_size - 1} - _row AS grid_y",
    )
    return _explode_centres_inside(tile_frames).selectExpr(*attribute_cols, *grid_exprs)
