"""Operators for raster band tiles and pixel tables.

A tile is a row with its position in a scene, ``tile_row`` and ``tile_col``; its size, ``width`` and
``height``; its upper-left corner ``x0, y0``; its pixel size ``dx, dy``; and an array of values in
row-major order. Bands are joined at the tile level and exploded last, so that shuffles move
arrays instead of individual pixels.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import DataFrame

from landlattice.execution import (
    with_columns,
    with_columns_once,
    broadcast_if_small,
    materialize_with_stats,
    aggregate_by,
    estimate_shuffle_partitions,
)
from landlattice.functions.planar import grid_index, grid_range
from landlattice.functions.sql import double, is_in, quoted, text

TILE_SIZE = 32
TILE_KEY = ["scene_id", "tile_row", "tile_col"]
TILE_FRAME_COLUMNS = ["width", "height", "x0", "y0"]
TILE_BOX = ("x0", "y0 + height * dy", "x0 + width * dx", "y0")

# Provider band codes, and the scene classification (SCL) values that count as clear: vegetation, bare soil and water.
BAND_CODES = {"blue": "B02", "green": "B03", "red": "B04", "nir": "B08", "scl": "SCL"}
SPECTRAL_BANDS = ("blue", "green", "red", "nir")
COLOUR_BANDS = ("red", "green", "blue")
CLEAR_CLASSES = (4, 5, 6)

# Identifies a pixel centre in ``partition_pixels_by_location``. The hash comes first to make sorting cheap.
LOCATION_KEY = ["spot", "x", "y", "strip"]
_STRIP_WIDTH = 512.0

IS_COMPLETE_TILE_SQL = "array_size(pixels) <=> width * height"


def select_bands(tiles: DataFrame, bands: Iterable[str]) -> DataFrame:
    """Filter tiles to the given bands, specified by name (such as ``red``) or by band code."""
    return tiles.where(is_in("band", (BAND_CODES.get(band, band) for band in bands)))


def filter_complete_tiles(tiles: DataFrame) -> DataFrame:
    return tiles.where(IS_COMPLETE_TILE_SQL)


def deduplicate_tiles(tiles: DataFrame) -> DataFrame:
    return tiles.dropDuplicates([*TILE_KEY, "band"])


def _get_grid_columns(tiles: DataFrame) -> list[str]:
    return [
        name
        for name in (*TILE_FRAME_COLUMNS, "dx", "dy", "srid")
        if name in tiles.columns
    ]


def join_bands(
    tiles: DataFrame, bands: Sequence[str], optional: Sequence[str] = ()
) -> DataFrame:
    """Pivot bands into array columns, with one row per tile position and grid that has all ``bands``.

    A single shuffle both aligns the bands and deduplicates the tiles. Tiles on different grids are never combined,
    nor are tiles with a different ``srid`` when that column is present.
    """
    band_exprs = {
        band: f"any_value(IF(band = {text(BAND_CODES.get(band, band))}, pixels, NULL), true)"
        for band in (*bands, *optional)
    }
    keys = TILE_KEY + _get_grid_columns(tiles)
    aligned = aggregate_by(
        select_bands(tiles, band_exprs), keys, sensed_at="min(sensed_at)", **band_exprs
    )
    return aligned.where(
        " AND ".join(["true", *(f"{quoted(band)} IS NOT NULL" for band in bands)])
    )


def extract_pixel(
    tiles: DataFrame, arrays: Sequence[str], row: str, col: str
) -> DataFrame:
    """Replace each array with its value at ``row`` and ``col`` of the tile, and add ``pixel_row`` and ``pixel_col``."""
    values = {name: f"get({quoted(name)}, {row} * width + {col})" for name in arrays}
    return with_columns(
        tiles,
        pixel_row=f"{TILE_SIZE} * tile_row + {row}",
        pixel_col=f"{TILE_SIZE} * tile_col + {col}",
        **values,
    )


def raster_to_pixels(tiles: DataFrame, arrays: Sequence[str]) -> DataFrame:
    """Explode tiles to one row per pixel, with ``pixel_row``, ``pixel_col``, centre ``x, y`` and each array's value."""
    rows = tiles.selectExpr("*", "explode(sequence(0, height - 1, 1)) AS _row")
    cells = rows.selectExpr("*", "explode(sequence(0, width - 1, 1)) AS _col")
    with_centres = with_columns(
        cells, x="x0 + (_col + 0.5D) * dx", y="y0 + (_row + 0.5D) * dy"
    )
    return extract_pixel(with_centres, arrays, "_row", "_col").drop("_row", "_col")


def partition_pixels_by_location(tiles: DataFrame, arrays: Sequence[str]) -> DataFrame:
    """Explode tiles like ``raster_to_pixels``, partitioned so grouping by ``LOCATION_KEY`` needs no further shuffle.

    Use this to compare scenes. Each pixel row of a tile is shuffled as an array to the ground strips it overlaps
    and exploded afterwards, with the partition count based on the number of pixels. ``view_no`` orders the
    observations of a location by time, scene and position in the scene.
    """
    materialized = materialize_with_stats(tiles, area="sum(width * height)")
    num_partitions = estimate_shuffle_partitions(
        tiles.sparkSession, materialized.figures["area"]
    )
    x_sql = "x0 + ({} + 0.5D) * dx".format
    strip_width = double(_STRIP_WIDTH)
    rows = with_columns(materialized.df, _row="explode(sequence(0, height - 1, 1))")
    row_slices = {
        name: f"slice({quoted(name)}, _row * width + 1, width)" for name in arrays
    }
    scanlines = with_columns(
        rows,
        y="y0 + (_row + 0.5D) * dy",
        pixel_row=f"{TILE_SIZE} * tile_row + _row",
        **row_slices,
    )
    with_strips = with_columns(
        scanlines,
        _across=f"explode({grid_range(x_sql(0), x_sql('width - 1'), strip_width)})",
    )
    window_spec = "PARTITION BY strip ORDER BY sensed_at, scene_id, pixel_row, tile_col"
    partitioned = with_columns(
        with_columns(with_strips, strip="xxhash64(y, _across)").repartition(
            num_partitions, "strip"
        ),
        view_no=f"rank() OVER ({window_spec})",
    )

    cells = with_columns(
        with_columns(partitioned, _col="explode(sequence(0, width - 1, 1))"),
        x=x_sql("_col"),
    )
    values = {name: f"get({quoted(name)}, _col)" for name in arrays}
    pixels = with_columns(
        cells,
        pixel_col=f"{TILE_SIZE} * tile_col + _col",
        spot="xxhash64(x, y)",
        **values,
    )
    return pixels.where(f"{grid_index('x', strip_width)} = _across").drop(
        "_row", "_col", "_across"
    )


def stack_bands(pixels: DataFrame, bands: Sequence[str], output: str) -> DataFrame:
    """Add an array column holding each pixel's band values, in the given order."""
    return with_columns(pixels, **{output: f"array({', '.join(map(quoted, bands))})"})


def compute_scene_ranges(tiles: DataFrame, bands: Sequence[str]) -> DataFrame:
    """Compute each scene's ``low`` and ``high`` over the aligned tiles of all ``bands``, without shuffling pixels."""
    tile_ranges = join_bands(
        with_columns(tiles, pixels="array(array_min(pixels), array_max(pixels))"), bands
    )
    concat_expr = f"concat({', '.join(map(quoted, bands))})"
    return aggregate_by(
        tile_ranges,
        ["scene_id"],
        low=f"min(array_min({concat_expr}))",
        high=f"max(array_max({concat_expr}))",
    )


def normalize_bands(tiles: DataFrame, bands: Sequence[str]) -> DataFrame:
    """Min-max scale the pixels of aligned tiles to 0..1 using one range per scene. Constant scenes yield null."""
    with_ranges = join_bands(tiles, bands).join(
        broadcast_if_small(compute_scene_ranges(tiles, bands)), "scene_id"
    )
    scaled = {band: f"try_divide({quoted(band)} - low, high - low)" for band in bands}
    return with_columns(raster_to_pixels(with_ranges, bands), **scaled).drop(
        "low", "high"
    )


def with_ndvi(pixels: DataFrame, nir: str = "nir", red: str = "red") -> DataFrame:
    """Add an ``ndvi`` column, computed in floating point. It is null where both bands are 0."""
    return with_columns(
        pixels, ndvi=f"try_divide(double({nir}) - {red}, double({nir}) + {red})"
    )


def mask_pixels(pixels: DataFrame, column: str, keep_condition: str) -> DataFrame:
    """Set ``column`` to null where ``keep_condition`` is not met, without dropping rows."""
    return with_columns(
        pixels, **{column: f"IF({keep_condition}, {quoted(column)}, NULL)"}
    )


def filter_clear_pixels(pixels: DataFrame) -> DataFrame:
    """Keep pixels that are classified as clear and have red and near-infrared data."""
    return pixels.where(f"red > 0 AND nir > 0 AND scl IN {CLEAR_CLASSES}")


def build_alignment_report(tiles: DataFrame, bands: Sequence[str]) -> DataFrame:
    """Report, per tile position, whether all ``bands`` are present, complete and on the same grid."""
    counts = aggregate_by(
        select_bands(tiles, bands),
        TILE_KEY,
        bands="size(collect_set(band))",
        damaged=f"size(collect_set(IF({IS_COMPLETE_TILE_SQL}, NULL, band)))",
        grids=f"size(collect_set(struct({', '.join(f'{name} + 0D' for name in _get_grid_columns(tiles))})))",
    )
    status = f"""CASE WHEN bands < {len(bands)} THEN 'missing_band' WHEN damaged > 0 THEN 'damaged'
        WHEN grids > 1 THEN 'misaligned' ELSE 'ok' END"""
    return with_columns(counts, status=status)


def build_overviews(tiles: DataFrame, factors: Sequence[int]) -> DataFrame:
    """Compute the count and mean of positive values per band, factor and block of factor x factor pixels.

    Small blocks are pre-aggregated within each tile, without a shuffle. Larger blocks roll up those exact partial sums.
    """
    base_size = next(
        size for size in (4, 2, 1) if all(factor % size == 0 for factor in factors)
    )
    rows = tiles.selectExpr(
        "*", f"explode(sequence(0, height - 1, {base_size})) AS _row"
    )
    block_origins = with_columns(
        rows.selectExpr("*", f"explode(sequence(0, width - 1, {base_size})) AS _col"),
        _at="_row * width + _col",
    )
    values = {
        f"_value_{row}_{col}": f"coalesce(get(pixels, _at + {row} * width + {col}), 0)"
        for row, col in product(range(base_size), repeat=2)
    }

    def block_sum_sql(func_name: str) -> str:
        col_sums = (
            " + ".join(f"{func_name}(_value_{row}_{col})" for row in range(base_size))
            for col in range(base_size)
        )
        return " + ".join(
            f"IF(_col + {col} < width, {col_sum}, 0D)"
            for col, col_sum in enumerate(col_sums)
        )

    partial_sums = with_columns_once(
        with_columns(block_origins, **values),
        total=block_sum_sql("double"),
        filled=f"bigint({block_sum_sql('sign')})",
    )

    def assign_blocks(level_factors: list[int]) -> DataFrame:
        levels = partial_sums.where("filled > 0").selectExpr(
            "*",
            f"explode(CAST(array({', '.join(map(str, level_factors))}) AS ARRAY<INT>)) AS factor",
        )
        return with_columns(
            levels,
            **{
                f"block_{axis}": f"int(({TILE_SIZE} * tile_{axis} + _{axis}) DIV factor)"
                for axis in ("row", "col")
            },
        )

    block_key = ["scene_id", "band", "factor", "block_row", "block_col"]
    base_level = assign_blocks([base_size] * (base_size in factors)).selectExpr(
        *block_key, "filled AS pixels", "total / filled AS mean_value"
    )
    coarser_levels = assign_blocks(
        [factor for factor in factors if factor != base_size]
    )
    return base_level.union(
        aggregate_by(
            coarser_levels,
            block_key,
            pixels="sum(filled)",
            mean_value="sum(total) / sum(filled)",
        )
    )


def estimate_band_percentiles(
    tiles: DataFrame, quantiles: dict[str, float], rank_error: float
) -> DataFrame:
    """Compute the count, min, max and approximate quantiles of positive values per scene and band.

    Each tile is sorted and split into equal-length runs, each represented by its median. The rank
    error is at most ``rank_error`` of a tile's values, and each scene and band reduces to a histogram
    with at most one row per possible value.
    """
    sorted_tiles = with_columns_once(
        tiles.select("scene_id", "band", "pixels"),
        pixels="sort_array(array_remove(pixels, 0))",
    )
    with_run_length = with_columns(
        sorted_tiles, run=f"greatest(int(size(pixels) * {double(2 * rank_error)}), 1)"
    ).where("size(pixels) > 0")
    runs = with_run_length.selectExpr(
        "*", "explode(sequence(0, size(pixels) - 1, run)) AS start"
    )
    weighted = with_columns(
        with_columns(runs, weight="least(run, size(pixels) - start)"),
        value="pixels[start + shiftright(weight, 1)]",
    )
    band_key = ["scene_id", "band"]
    histogram = aggregate_by(
        weighted,
        [*band_key, "value"],
        weight="sum(weight)",
        least="min(pixels[0])",
        most="max(element_at(pixels, -1))",
    )
    band_window = "PARTITION BY scene_id, band"
    cdf_expr = f"sum(weight) OVER ({band_window} ORDER BY value) / sum(weight) OVER ({band_window})"
    estimates = {
        name: f"min(IF(share >= {double(quantile)}, value, NULL))"
        for name, quantile in quantiles.items()
    }
    return aggregate_by(
        with_columns(histogram, share=cdf_expr),
        band_key,
        pixels="sum(weight)",
        min_value="min(least)",
        max_value="max(most)",
        **estimates,
    )
