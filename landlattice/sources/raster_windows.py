"""Windowed reads of many areas from many GeoTIFF files, decoding only the intersecting blocks (strips or tiles).

Headers are read first and joined with the areas. Each window is exploded into one row per intersecting block. Those
rows are range-partitioned and sorted by file and block, so a task decodes a block once for all the windows that
need it, and a large file or a hot block is spread across tasks.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from landlattice.execution import (
    run_concurrently,
    with_columns,
    repartition_for_compute,
    materialize,
    materialize_with_stats,
    get_shuffle_partitions,
    aggregate_by,
)
from landlattice.functions.geometry import BOX, bounds
from landlattice.functions.projection import KNOWN_SRIDS, LON_LAT
from landlattice.functions.sql import double, quoted
from landlattice.kernels import tiff
from landlattice.kernels.batches import expand_batches, counts_to_offsets, split_by_cost
from landlattice.kernels.extents import find_pixel_windows
from landlattice.operators.geometry import reproject_positions
from landlattice.operators.georeference import with_lon_lat_box
from landlattice.operators.grid import CELL_SIZE_DEGREES, join_overlapping_boxes
from landlattice.operators.joins import join_points_in_polygons
from landlattice.operators.polygon_index import index_polygons
from landlattice.sources.files import open_file
from landlattice.sources.geotiff import GRID_SCHEMA

WINDOW_COLUMNS = (
    "srid",
    "first_row",
    "first_col",
    "width",
    "height",
    "x0",
    "y0",
    "dx",
    "dy",
    "cells",
)

# Bounding box padding in degrees, so that rounding errors cannot exclude a cell whose center lies on an edge.
_MARGIN = 1e-9

_LINES_PER_BATCH = 2048


class CropResult(NamedTuple):
    """The ``windows``, the same data as bounded-size ``lines`` for areas too large for one array, and skipped files.

    A line is a scanline segment: its window's columns, plus the ``cells`` east from the file's ``row`` and ``col``.
    """

    windows: DataFrame
    lines: DataFrame
    left_out: DataFrame


class ClipResult(NamedTuple):
    """The ``cells`` inside the polygons, and the skipped files in ``left_out``."""

    cells: DataFrame
    left_out: DataFrame


def read_layouts(files: DataFrame, srids: Collection[int] = KNOWN_SRIDS) -> DataFrame:
    """Return each file's grid and block size, or a ``problem`` such as truncation. Reads no cell data."""

    def read_layout(path: str) -> tuple:
        with open_file(path) as stream:
            try:
                image = tiff.Image(stream)
                image.require_system(srids)
                image.require_all_blocks()
                return path, *image.grid, *image.block_shape, None
            except tiff.CORRUPT_FILE_ERRORS as error:
                return path, *[None] * (len(tiff.Grid._fields) + 2), str(error)

    def read_layout_batch(paths: pa.Array):
        yield range(len(paths)), *zip(*map(read_layout, paths.to_pylist()))

    layout_schema = (
        f"path string, {GRID_SCHEMA}, block_height int, block_width int, problem string"
    )
    return expand_batches(
        files.select("name", "path"), ["path"], read_layout_batch, layout_schema
    )


def _compute_windows(boxes: pa.Array, *grid: pa.Array) -> Iterator[tuple]:
    srids, *grid_columns = (column.to_numpy() for column in grid)
    sizes, origins, cell_sizes = (
        np.column_stack(grid_columns[i : i + 2]) for i in (0, 2, 4)
    )
    box_bounds = boxes.flatten().to_numpy().reshape(-1, 4)
    for chunk in split_by_cost(sizes.sum(axis=1)):
        first, last = find_pixel_windows(
            origins[chunk],
            cell_sizes[chunk],
            sizes[chunk],
            srids[chunk],
            box_bounds[chunk],
        )
        has_window = last[:, 0] >= 0
        indices = chunk.start + np.flatnonzero(has_window)
        first = first[has_window]
        last = last[has_window]
        window_origins = origins[indices] + first * cell_sizes[indices]
        yield indices, *first.T, srids[indices], *(
            last - first + 1
        ).T, *window_origins.T, *cell_sizes[indices].T


def _find_intersecting_blocks(windows: DataFrame) -> DataFrame:
    """Return one row per window and block with their overlap in file rows and columns, sorted by file and block."""
    for axis, dimension in (("row", "height"), ("col", "width")):
        start = f"first_{axis}"
        end = f"first_{axis} + {dimension}"
        block = f"block_{axis}"
        block_size = f"block_{dimension}"
        windows = with_columns(
            windows,
            **{
                block: f"explode(sequence({start} div {block_size}, ({end} - 1) div {block_size}))"
            },
        )
        overlap_expr = f"array(greatest({start}, {block} * {block_size}), least({end}, ({block} + 1) * {block_size}))"
        windows = with_columns(windows, **{f"{axis}s": overlap_expr})
    sort_columns = ("path", "block_row", "block_col", "_window")
    partitioned = windows.select(*sort_columns, "rows", "cols").repartitionByRange(
        get_shuffle_partitions(windows.sparkSession), *sort_columns
    )
    return partitioned.sortWithinPartitions(*sort_columns)


def _read_raster_lines(path: str, requests: list[dict]) -> Iterator[tuple]:
    """Yield (request index, row, column, problem, cells) per requested line. ``requests`` should be sorted by block."""
    with open_file(path) as stream:
        try:
            image = tiff.Image(stream)
            for _, block_requests in groupby(
                requests, lambda request: (request["block_row"], request["block_col"])
            ):
                spans = np.array(
                    [
                        (request["at"], *request["rows"], *request["cols"])
                        for request in block_requests
                    ]
                )
                (_, row_start, _, col_start, _), (_, _, row_stop, _, col_stop) = (
                    spans.min(axis=0),
                    spans.max(axis=0),
                )
                cells = image.read_window(
                    range(row_start, row_stop), range(col_start, col_stop)
                )
                for request_index, top, bottom, left, right in spans.tolist():
                    for row, line in enumerate(
                        cells[
                            top - row_start : bottom - row_start,
                            left - col_start : right - col_start,
                        ],
                        top,
                    ):
                        yield request_index, row, left, None, line
        except tiff.CORRUPT_FILE_ERRORS as error:
            yield requests[0]["at"], None, None, str(error), np.empty(0)


def _lines(blocks: pa.Array) -> Iterator[tuple]:
    requests = (
        request | {"at": request_index}
        for request_index, request in enumerate(blocks.to_pylist())
    )
    requests_by_file = groupby(requests, lambda request: request["path"])
    lines = (
        line
        for path, file_requests in requests_by_file
        for line in _read_raster_lines(path, list(file_requests))
    )
    while batch := list(islice(lines, _LINES_PER_BATCH)):
        *columns, cells = zip(*batch)
        values = pa.array(np.concatenate(cells), from_pandas=True)
        yield *columns, pa.ListArray.from_arrays(
            counts_to_offsets(list(map(len, cells))), values
        )


def crop_rasters(
    files: DataFrame, areas: DataFrame, srids: Collection[int] = KNOWN_SRIDS
) -> CropResult:
    """Return one window per lon/lat bounding box in ``areas`` and file with a cell center inside it, without resampling.

    A window has the area's other columns, the file's ``name`` and the ``WINDOW_COLUMNS``. It is the smallest rectangle
    of file rows and columns that covers all such cells, and ``cells`` holds its values in row-major order, with null
    for no-data. Files are skipped if they are truncated, have an SRID outside ``srids`` or a requested block is corrupt.
    """
    layouts = materialize(read_layouts(repartition_for_compute(files, "name"), srids))
    padded_areas = with_columns(
        areas,
        **{edge: f"{edge} {sign} {double(_MARGIN)}" for edge, sign in zip(BOX, "--++")},
    )
    footprints = with_lon_lat_box(layouts.where("problem IS NULL").drop("problem"))
    candidate_pairs = repartition_for_compute(
        join_overlapping_boxes(
            with_columns(padded_areas, _box=f"array({', '.join(BOX)})"), footprints
        )
    )
    window_schema = f"first_col int, first_row int, {GRID_SCHEMA}"
    pixel_windows = expand_batches(
        candidate_pairs, ["_box", *tiff.Grid._fields], _compute_windows, window_schema
    )
    windows = materialize(
        with_columns(pixel_windows, _window="monotonically_increasing_id()")
    )

    blocks = _find_intersecting_blocks(windows).selectExpr(
        "_window", "struct(path, block_row, block_col, rows, cols) AS _block"
    )
    lines = expand_batches(
        blocks,
        ["_block"],
        _lines,
        "row int, col int, problem string, cells array<double>",
    )
    lines = materialize_with_stats(lines, damaged="count(problem)")
    skipped_files = layouts.where("problem IS NOT NULL").select("name", "problem")
    if lines.figures["damaged"]:
        failures = windows.join(
            lines.df.where("problem IS NOT NULL").hint("merge"), "_window"
        )
        corrupt_files = materialize_with_stats(
            aggregate_by(failures, ["name"], problem="min(problem)")
        )
        windows = windows.join(corrupt_files.for_join(), "name", "left_anti")
        skipped_files = skipped_files.union(corrupt_files.df)

    window_cells = aggregate_by(
        lines.df,
        ["_window"],
        cells="flatten(sort_array(collect_list(struct(row, col, cells))).cells)",
    )
    columns = [
        *(quoted(name) for name in areas.columns if name not in BOX),
        "name",
        *WINDOW_COLUMNS,
    ]
    return CropResult(
        windows.join(window_cells.hint("merge"), "_window").select(*columns),
        windows.join(lines.df.hint("merge"), "_window").select(*columns, "row", "col"),
        skipped_files,
    )


def clip_rasters(
    files: DataFrame, polygons: DataFrame, srids: Collection[int] = KNOWN_SRIDS
) -> ClipResult:
    """Return one row per lon/lat polygon (``geom``) and non-null cell whose center is strictly inside it.

    A row has the polygon's other columns, the file's ``name`` and ``srid``, the ``cell_row`` and ``cell_col`` in the
    file, the center's ``lon`` and ``lat``, and the ``value``. Only blocks intersecting each polygon part's bounding box
    are read, so the distance between parts does not affect the cost. Files are skipped as in ``crop_rasters``.
    """
    attribute_columns = [quoted(name) for name in polygons.columns if name != "geom"]
    parts = polygons.selectExpr(
        f"struct({', '.join(attribute_columns)}) AS _labels",
        "geom",
        "explode(geom.parts) AS _rings",
    )
    single_part_geom = "struct(geom.kind, geom.srid, array(_rings) AS parts)"
    parts = materialize(
        with_columns(
            parts, geom=single_part_geom, _part="monotonically_increasing_id()"
        ).drop("_rings")
    )
    boxes = with_columns(parts, **bounds("geom")).selectExpr("_part AS _read_for", *BOX)
    (_, lines, skipped_files), polygon_index = run_concurrently(
        files.sparkSession,
        lambda: crop_rasters(files, boxes, srids),
        lambda: index_polygons(parts, CELL_SIZE_DEGREES),
    )
    cells = with_columns(
        lines.selectExpr("*", "posexplode(cells) AS (_at, value)").where(
            "value IS NOT NULL"
        ),
        cell_row="row",
        cell_col="col + _at",
        x="x0 + (col + _at - first_col + 0.5D) * dx",
        y="y0 + (row - first_row + 0.5D) * dy",
    )
    columns = ("name", "srid", "cell_row", "cell_col", "lon", "lat", "value")
    reprojected_cells = reproject_positions(cells, "srid", LON_LAT, among=srids).select(
        "_read_for", *columns
    )
    clipped_cells = join_points_in_polygons(
        reprojected_cells, polygon_index, test="_read_for = _part"
    )
    return ClipResult(clipped_cells.select("_labels.*", *columns), skipped_files)
