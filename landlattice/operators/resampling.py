"""Resample the bands of a scene to a common resolution so that they can be combined.

The bands of a scene share an origin, so a coarse cell covers ``factor`` fine pixels along each axis. Interpolation
needs cells beyond a tile's border. Each coarse tile is therefore sliced into just the cells each fine tile needs, and
the slices are assembled into one small array per fine tile. Arrays are shuffled once; individual pixels never are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from landlattice.execution import with_columns, with_columns_once, aggregate_by
from landlattice.functions.sql import double
from landlattice.operators.raster import TILE_KEY, TILE_SIZE, raster_to_pixels

_AXES = {"row": "height", "col": "width"}


def _assemble_tiles(
    fragments: DataFrame, keys: list[str], size: int, **aggregates: str
) -> DataFrame:
    """Merge each group's ``_runs``, each at offset ``at``, into one square array, ``_cells``. Gaps are zero-filled."""
    sentinel = f"struct({size * size} AS at, CAST(array() AS array<double>) AS cells)"
    runs = f"array_append(sort_array(flatten(collect_set(_runs))), {sentinel})"
    padding = "array_repeat(0D, run.at - IF(no = 0, 0, _runs[no - 1].at + size(_runs[no - 1].cells)))"
    cells = f"flatten(transform(_runs, (run, no) -> concat({padding}, run.cells)))"
    return with_columns_once(
        aggregate_by(fragments, keys, _runs=runs, **aggregates), _cells=cells
    ).drop("_runs")


def downsample_bands(tiles: DataFrame, factor: int = 2) -> DataFrame:
    """Downsample by ``factor`` into full tiles. Each cell is the unrounded mean of its positive pixels, or 0 if none."""
    if factor < 1 or TILE_SIZE % factor:
        raise ValueError(f"the factor must divide {TILE_SIZE}")
    fragment_size = TILE_SIZE // factor
    pixel_template = (
        "IF({col} < width, nvl(get(pixels, ({row}) * width + {col}), 0), 0)"
    )
    values = [
        pixel_template.format(
            row=f"{factor} * i + {row_offset}", col=f"{factor} * j + {col_offset}"
        )
        for row_offset, col_offset in product(range(factor), repeat=2)
    ]
    mean = f"(0D + {' + '.join(values)}) / greatest({' + '.join(f'sign({value})' for value in values)}, 1)"
    offset = f"(pmod(tile_row, {factor}) * {fragment_size} + i) * {TILE_SIZE} + pmod(tile_col, {factor}) * {fragment_size}"
    run = f"struct({offset} AS at, transform(sequence(0, {fragment_size - 1}), j -> {mean}) AS cells)"
    fragments = with_columns(
        tiles,
        _runs=f"transform(sequence(0, {fragment_size - 1}), i -> {run})",
        x0=f"x0 - pmod(tile_col, {factor}) * {TILE_SIZE} * dx",
        y0=f"y0 - pmod(tile_row, {factor}) * {TILE_SIZE} * dy",
        **{f"tile_{axis}": f"int(floor(tile_{axis} / {factor}))" for axis in _AXES},
        **{step: f"{step} * {factor}" for step in ("dx", "dy")},
    )
    keys = [
        name
        for name in (*TILE_KEY, "band", "sensed_at", "srid", "dx", "dy")
        if name in tiles.columns
    ]
    coarse = _assemble_tiles(
        fragments, keys, TILE_SIZE, x0="min(x0)", y0="max(y0)"
    ).withColumnRenamed("_cells", "pixels")
    return with_columns(coarse, width=str(TILE_SIZE), height=str(TILE_SIZE))


def _coarse_coordinate_sql(pixel_index: str, factor: float) -> str:
    """Return SQL for the centre of a fine row or column, in coarse cells from the centre of the first coarse cell."""
    return f"(({pixel_index} + 0.5D) / {double(factor)} - 0.5D)"


def _first_coarse_index_sql(axis: str, factor: float) -> str:
    return f"int(floor({_coarse_coordinate_sql(f'{TILE_SIZE} * tile_{axis}', factor)}))"


def _gather_coarse_windows(
    coarse: DataFrame, keys: list[str], factor: float, window_size: int
) -> DataFrame:
    """Build the square window of coarse cells covering each fine tile position, including a halo around it."""
    fragments = coarse
    for axis, size in _AXES.items():
        tile_start = f"_own_{axis}"
        window_start = _first_coarse_index_sql(axis, factor)
        padded_bounds = f"{tile_start} - {window_size}", f"{tile_start} + {size} + 1"
        fine_tile_range = ", ".join(
            f"int(floor(({cell}) * {double(factor / TILE_SIZE)}))"
            for cell in padded_bounds
        )
        fragments = with_columns(
            fragments, **{tile_start: f"{TILE_SIZE} * tile_{axis}"}
        )
        fragments = with_columns(
            fragments, **{f"tile_{axis}": f"explode(sequence({fine_tile_range}))"}
        )
        overlap = {
            f"_from_{axis}": f"greatest({window_start}, {tile_start})",
            f"_to_{axis}": f"least({window_start} + {window_size}, {tile_start} + {size})",
        }
        fragments = with_columns(fragments, **overlap).where(
            f"_from_{axis} < _to_{axis}"
        )
    offset = f"(i - {_first_coarse_index_sql('row', factor)}) * {window_size} + _from_col - {_first_coarse_index_sql('col', factor)}"
    cells = "slice(pixels, (i - _own_row) * width + _from_col - _own_col + 1, _to_col - _from_col)"
    run = f"struct({offset} AS at, CAST({cells} AS array<double>) AS cells)"
    return _assemble_tiles(
        with_columns(
            fragments, _runs=f"transform(sequence(_from_row, _to_row - 1), i -> {run})"
        ),
        keys,
        window_size,
    )


def resample_onto(
    fine: DataFrame,
    arrays: Sequence[str],
    coarse: DataFrame,
    output: str,
    factor: float = 2,
) -> DataFrame:
    """Explode the ``fine`` tiles with ``raster_to_pixels`` and bilinearly interpolate one ``coarse`` band at each pixel.

    The value is the weighted mean of the scene's four nearest cells, across tile borders and ignoring nodata (0 or
    null). It is null if all four are nodata. Duplicate coarse tiles are counted once. If both inputs have an
    ``srid`` column, it is included in the join key.
    """
    if factor < 1:
        raise ValueError(
            "the coarse band's cells must be at least as wide as the fine one's"
        )
    window_size = math.ceil((TILE_SIZE - 1) / factor) + 2
    join_keys = TILE_KEY + ["srid"] * (
        "srid" in fine.columns and "srid" in coarse.columns
    )
    pixels = raster_to_pixels(
        fine.join(
            _gather_coarse_windows(coarse, join_keys, factor, window_size).hint(
                "merge"
            ),
            join_keys,
            "left",
        ),
        arrays,
    )
    window_coords = {
        f"_{axis}": f"{_coarse_coordinate_sql(f'pixel_{axis}', factor)} - {_first_coarse_index_sql(axis, factor)}"
        for axis in _AXES
    }

    values, weights = {}, {}
    for i, (row_offset, col_offset) in enumerate(product((0, 1), repeat=2)):
        values[f"_value{i}"] = (
            f"nvl(get(_cells, (int(_row) + {row_offset}) * {window_size} + int(_col) + {col_offset}), 0D)"
        )
        weight = f"abs(_row - int(_row) - {1 - row_offset}) * abs(_col - int(_col) - {1 - col_offset})"
        weights[f"_weight{i}"] = f"IF(_value{i} = 0, 0D, {weight})"
    weighted_sum = " + ".join(map(" * ".join, zip(weights, values)))
    weighted = with_columns(
        with_columns(with_columns(pixels, **window_coords), **values), **weights
    )
    mean = f"try_divide({weighted_sum}, {' + '.join(weights)})"
    return with_columns(weighted, **{output: mean}).drop(
        "_cells", *window_coords, *values, *weights
    )
