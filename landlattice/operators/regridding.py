"""Raster reprojection: resample tiles in any mix of coordinate reference systems (CRS) onto one regular grid.

Each tile is shuffled as an array to the target blocks it overlaps, and only then exploded into cells. Each cell centre
is projected back into the tile's CRS, and the tile contributes weights and values for its own pixels only. Summing
these interpolates across tile borders without a halo exchange or a second shuffle. Data is range-partitioned by block
and raster, with a bounded number of cells per partition. Co-located rasters can therefore be merged before a later
shuffle, while neither a huge raster nor a location covered by many rasters causes partition skew.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from itertools import product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landlattice.execution import (
    with_columns,
    aggregate_by,
    estimate_shuffle_partitions,
    with_column_once,
)
from landlattice.functions.geometry import BOX
from landlattice.functions.projection import KNOWN_SRIDS
from landlattice.functions.sql import double, quoted
from landlattice.kernels.extents import reproject_extents
from landlattice.operators.geometry import reproject_positions
from landlattice.operators.raster import TILE_FRAME_COLUMNS, TILE_SIZE, raster_to_pixels

RESAMPLING_METHODS = ("nearest", "bilinear", "average")
CELL_COLUMNS = ["cell_x", "cell_y"]

_FRAME_COLUMNS = ["srid", "tile_row", "tile_col", *TILE_FRAME_COLUMNS, "dx", "dy"]
_BLOCK_KEY = ["block_x", "block_y"]

# A tile contributes values up to half a pixel beyond its border.
_PADDED_TILE_BOX = (
    "x0 - dx / 2",
    "y0 + (height + 0.5D) * dy",
    "x0 + (width + 0.5D) * dx",
    "y0 - dy / 2",
)

# Tolerance in cells, so that rounding error does not affect a centre that lies exactly on a border.
_EPSILON = double(1e-6)


class TargetGrid(NamedTuple):
    """A grid of square cells, sized in CRS units. Cell (0, 0) has its south-west corner at the CRS origin."""

    srid: int
    cell_size: float

    def with_middles(self, cells: DataFrame) -> DataFrame:
        return with_columns(
            cells,
            **{
                axis: f"(cell_{axis} + 0.5D) * {double(self.cell_size)}"
                for axis in "xy"
            },
        )


class RegridResult(NamedTuple):
    """The ``cells`` that have a value, and the keys, ``tile_row`` and ``tile_col`` of the ``unplaced`` tiles."""

    cells: DataFrame
    unplaced: DataFrame


def _with_target_bounds(tiles: DataFrame, target_srid: int) -> DataFrame:
    """Add ``reach``, the tile's padded bounding box in the target CRS, or null if it cannot be reprojected."""

    @F.arrow_udf(", ".join(f"{edge} double" for edge in BOX))
    def reproject_bounds(source_boxes: pa.Array, srids: pa.Array) -> pa.Array:
        edges = source_boxes.flatten().to_numpy(zero_copy_only=False).reshape(-1, 4)
        boxes, is_valid = reproject_extents(
            edges[:, :2], edges[:, 2:], srids.fill_null(0).to_numpy(), target_srid
        )
        return pa.StructArray.from_arrays(boxes.T, BOX, mask=pa.array(~is_valid))

    return with_column_once(
        tiles,
        "reach",
        reproject_bounds(F.expr(f"array({', '.join(_PADDED_TILE_BOX)})"), "srid"),
    )


def _reproject_xy(
    df: DataFrame,
    source_srid: int | str,
    target_srid: int | str,
    among: Collection[int],
) -> DataFrame:
    """Reproject ``x`` and ``y``. If the SRIDs match, they are preserved exactly, with no round trip through lon/lat."""
    reprojected = reproject_positions(
        df, source_srid, target_srid, names=("new_x", "new_y"), among=among
    )
    return with_columns(
        reprojected,
        **{
            axis: f"IF({source_srid} = {target_srid}, {axis}, new_{axis})"
            for axis in "xy"
        },
    )


def _explode_target_cells(
    tiles: DataFrame, grid: TargetGrid, among: Collection[int]
) -> DataFrame:
    """Explode each tile into the target cells it contributes to, with each centre as tile-local ``row`` and ``col``."""
    cell_size, blocks = double(grid.cell_size), tiles
    for axis, low, high in (("x", "west", "east"), ("y", "south", "north")):
        first, last = f"first_{axis}", f"last_{axis}"
        cell_bounds = {
            first: f"ceil(reach.{low} / {cell_size} - 0.5D)",
            last: f"floor(reach.{high} / {cell_size} - 0.5D)",
        }
        block_indices = f"explode(sequence(floor({first} / {TILE_SIZE}), floor({last} / {TILE_SIZE}))) AS block_{axis}"
        blocks = (
            with_columns(blocks, **cell_bounds)
            .where(f"{first} <= {last}")
            .selectExpr("*", block_indices)
        )
    num_partitions = estimate_shuffle_partitions(
        tiles.sparkSession, blocks.count() * TILE_SIZE**2
    )
    cells = blocks.drop("reach").repartitionByRange(
        num_partitions, *_BLOCK_KEY, "raster"
    )
    for axis in "yx":
        start = f"block_{axis} * {TILE_SIZE}"
        cell_range = f"sequence(greatest(first_{axis}, {start}), least(last_{axis}, {start} + {TILE_SIZE - 1}))"
        cells = cells.selectExpr("*", f"explode({cell_range}) AS cell_{axis}")
    reprojected = _reproject_xy(grid.with_middles(cells), grid.srid, "srid", among)
    with_pixel_coords = with_columns(
        reprojected, col="(x - x0) / dx", row="(y - y0) / dy"
    )
    return with_pixel_coords.where(
        "col > -0.5D AND col < width + 0.5D AND row > -0.5D AND row < height + 0.5D"
    )


def _pixel_value_sql(array: str, row: str, col: str) -> str:
    in_bounds = f"{row} >= 0 AND {row} < height AND {col} >= 0 AND {col} < width"
    return f"IF({in_bounds}, double(get({array}, int({row} * width + {col}))), NULL)"


def _centre_value_sql(array: str) -> str:
    return _pixel_value_sql(
        array, f"floor(row + {_EPSILON})", f"floor(col + {_EPSILON})"
    )


def _resample_nearest(
    tiles: DataFrame, arrays: list[str], grid: TargetGrid, among: Collection[int]
) -> DataFrame:
    return with_columns(
        _explode_target_cells(tiles, grid, among),
        **{array: _centre_value_sql(array) for array in arrays},
    )


def _resample_bilinear(
    tiles: DataFrame, arrays: list[str], grid: TargetGrid, among: Collection[int]
) -> DataFrame:
    cells = with_columns(
        _explode_target_cells(tiles, grid, among),
        row_before="floor(row - 0.5D)",
        col_before="floor(col - 0.5D)",
    )
    corners = [
        (f"(row_before + {row_offset})", f"(col_before + {col_offset})")
        for row_offset, col_offset in product((0, 1), repeat=2)
    ]
    weights = [
        f"(1 - abs(row - 0.5D - {row})) * (1 - abs(col - 0.5D - {col}))"
        for row, col in corners
    ]
    values, means = {}, {}
    for array in arrays:
        corner_values = {
            f"{array}_{i}": _pixel_value_sql(array, *corner)
            for i, corner in enumerate(corners)
        }
        weighted_sum = " + ".join(
            f"nvl({value} * {weight}, 0D)"
            for value, weight in zip(corner_values, weights)
        )
        total_weight = " + ".join(
            f"nvl2({value}, {weight}, 0D)"
            for value, weight in zip(corner_values, weights)
        )
        values |= corner_values
        means[array] = (
            f"IF(count({_centre_value_sql(array)}) > 0, try_divide(sum({weighted_sum}), sum({total_weight})), NULL)"
        )
    return aggregate_by(
        with_columns(cells, **values), ["raster", *_BLOCK_KEY, *CELL_COLUMNS], **means
    )


def _resample_average(
    tiles: DataFrame, arrays: list[str], grid: TargetGrid, among: Collection[int]
) -> DataFrame:
    reprojected = _reproject_xy(
        raster_to_pixels(tiles, arrays), "srid", grid.srid, among
    )
    cell_indices = {
        f"cell_{axis}": f"floor({axis} / {double(grid.cell_size)} + {_EPSILON})"
        for axis in "xy"
    }
    return aggregate_by(
        with_columns(reprojected, **cell_indices),
        ["raster", *CELL_COLUMNS],
        **{array: f"avg({array})" for array in arrays},
    )


def regrid(
    tiles: DataFrame,
    keys: Sequence[str],
    arrays: Sequence[str],
    grid: TargetGrid,
    method: str = "bilinear",
) -> RegridResult:
    """Resample tiles onto ``grid``, producing one row per raster and cell that has a value.

    Each row holds the ``keys``, ``CELL_COLUMNS``, the cell centre and the values. ``keys`` identify a raster.
    Tiles must be unique and have an ``srid``. Null array elements are treated as nodata.

    - 'nearest' samples the cell centre, which suits categorical data. A pixel includes its west and north edges.
    - 'bilinear' populates the same cells with the weighted mean of the four nearest pixels, ignoring nodata.
    - 'average' takes the mean of the pixels whose centres lie in the cell, for grids coarser than the rasters.

    A tile is ``unplaced`` if its CRS is unknown, or if it lies outside the target CRS or crosses a discontinuity in it,
    such as the antimeridian in lon/lat.
    """
    if method not in RESAMPLING_METHODS:
        raise ValueError(f"the methods are {', '.join(RESAMPLING_METHODS)}")
    if grid.srid not in KNOWN_SRIDS or not grid.cell_size > 0:
        raise ValueError(
            "the grid needs a known coordinate system and a positive cell size"
        )
    aliases = {f"values{i}": quoted(name) for i, name in enumerate(arrays)}
    raster_key = f"struct({', '.join(map(quoted, keys))}) AS raster"
    selected = tiles.selectExpr(
        raster_key,
        *_FRAME_COLUMNS,
        *(f"{name} AS {alias}" for alias, name in aliases.items()),
    )
    source_srids = set(selected.selectExpr("collect_set(srid)").first()[0]) & set(
        KNOWN_SRIDS
    ) or {grid.srid}
    with_bounds = _with_target_bounds(selected, grid.srid)
    resample = dict(
        zip(
            RESAMPLING_METHODS,
            (_resample_nearest, _resample_bilinear, _resample_average),
        )
    )[method]
    cells = resample(
        with_bounds.where("reach IS NOT NULL"), list(aliases), grid, source_srids
    ).dropna("all", subset=list(aliases))
    output_exprs = (f"{alias} AS {name}" for alias, name in aliases.items())
    return RegridResult(
        grid.with_middles(cells).selectExpr(
            "raster.*", *CELL_COLUMNS, "x", "y", *output_exprs
        ),
        with_bounds.where("reach IS NULL").select("raster.*", "tile_row", "tile_col"),
    )
