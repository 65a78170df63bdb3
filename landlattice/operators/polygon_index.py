"""A square-grid index of polygons, on which every exact polygon join and overlay is an equi-join.

The index has one row per polygon and grid cell that it touches. The row lists the polygon's
interior within that cell as disjoint trapezoids; a cell that lies wholly inside has just one. A
trapezoid's sides are the polygon's own edges, unclipped and unrounded, so a test against it gives
the same answer as one against the whole polygon.

Only the polygons pass through Python. Points, lines and pixels meet the trapezoids in generated
code, by the formulas of ``functions.planar``.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from landlattice.execution import with_columns, repartition_for_compute
from landlattice.functions.planar import SIZE_FACTOR, TRAPEZOID
from landlattice.kernels.batches import (
    FlatParts,
    expand_batches,
    expand_ranges,
    counts_to_offsets,
    run_starts,
    split_by_cost,
)
from landlattice.operators.grid import GridIndex

_TRAPEZOID_FIELDS = ", ".join(f"{name}: double" for name in TRAPEZOID)
_CELL_SCHEMA = f"cell_size double, cell_x bigint, cell_y bigint, trapezoids array<struct<{_TRAPEZOID_FIELDS}>>"
DEGREE_TRAPEZOIDS_TYPE = f"array<struct<{_TRAPEZOID_FIELDS}, degree: bigint>>"

# On a grid of a given size, a polygon is shared out in bands of rows with about this many cells.
_CELLS_PER_BAND = 16_384

# A polygon gets coarser cells if it would be too many across, which bounds its index rows. Otherwise it
# gets finer ones if a cell would hold too many of its vertices, which bounds the work per point.
_MAX_CELLS_ACROSS = 512
_MAX_VERTICES_PER_CELL = 1024

# A polygon with more edges is indexed a band of rows at a time, which bounds the working arrays.
_EDGES_AT_ONCE = 20_000

# Pairs of a wall and a slab can number the square of a jagged outline's edges, so only this many are held at once.
_CROSSINGS_AT_ONCE = 100_000

# Weighs more than any number of crossings, and is even.
_BOUNDARY_WEIGHT = 1 << 32


def index_polygons(
    polygons: DataFrame, cell_size: float, geom: str = "geom"
) -> GridIndex:
    """Build and store the index, with the polygons' other columns on every row.

    Unusually large or detailed polygons get cells of other sizes, so none has many rows and nothing is shuffled.
    """
    parts = with_columns(polygons, **{geom: f"{geom}.parts"})
    return GridIndex.store(
        expand_batches(
            parts, [geom], partial(_build_adaptive_index_rows, cell_size), _CELL_SCHEMA
        )
    )


def build_polygon_cells(
    polygons: DataFrame, cell_size: float, geom: str = "geom"
) -> DataFrame:
    """The index rows on a grid of one size, lazily.

    Each band of a polygon is shuffled with the edges that reach into it, so a huge one is indexed by many tasks.
    """
    parts = with_columns(polygons, **{geom: f"{geom}.parts"})
    band = {
        "_edges": "array<double>",
        "_first": "bigint",
        "_last": "bigint",
        "_work": "bigint",
    }
    bands = expand_batches(
        parts,
        [geom],
        partial(_split_into_bands, cell_size),
        ", ".join(map(" ".join, band.items())),
    )
    return expand_batches(
        repartition_for_compute(bands),
        list(band),
        partial(_index_bands, cell_size),
        _CELL_SCHEMA,
    )


def trapezoids_by_degree(polygons: FlatParts) -> pa.Array:
    """Small lon/lat polygons as one list of trapezoids each. A trapezoid holds within one ``degree`` of longitude."""
    count = len(polygons.row_offsets) - 1
    row, _, degree, _, lists = _build_index_rows(
        *_extract_upward_edges(polygons), np.ones(count)
    )
    fields = [*lists.values.flatten(), np.repeat(degree, np.diff(lists.offsets))]
    offsets = lists.offsets.take(np.searchsorted(row, np.arange(count + 1)))
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, [*TRAPEZOID, "degree"])
    )


def _build_index_rows(
    row: np.ndarray, edges: np.ndarray, sizes: np.ndarray, limits=(-np.inf, np.inf)
) -> tuple:
    (row, cell_x, cell_y), walls = _build_cell_segments(row, edges, sizes, limits)
    cell, fields = _trapezoids(walls, cell_x, cell_y, sizes[row])
    offsets = counts_to_offsets(np.bincount(cell, minlength=len(row)))
    trapezoids = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, TRAPEZOID)
    )
    return row, sizes[row], cell_x, cell_y, trapezoids


def _build_adaptive_index_rows(usual_size: float, parts: pa.Array):
    polygons = FlatParts.from_arrow(parts)
    if not len(polygons.xy):
        return
    starts = polygons.ring_offsets[:-1]
    vertices = np.diff(polygons.ring_offsets)
    extents = (
        np.maximum.reduceat(polygons.xy, starts)
        - np.minimum.reduceat(polygons.xy, starts)
    ).max(axis=1)
    owner = polygons.row_of(starts)
    sizes = usual_size * SIZE_FACTOR ** _compute_cell_size_steps(
        owner, extents / usual_size, vertices, len(parts)
    )
    for rows in split_by_cost(
        np.bincount(owner, vertices + (extents / sizes[owner]) ** 2, len(parts))
    ):
        for row, *columns in _build_index_rows_by_band(
            *_extract_upward_edges(FlatParts.from_arrow(parts[rows])), sizes[rows]
        ):
            yield rows.start + row, *columns


def _build_index_rows_by_band(row: np.ndarray, edges: np.ndarray, sizes: np.ndarray):
    foot, top = np.floor(edges[1::2] / sizes[row])
    cuts = np.unique(np.sort(foot)[_EDGES_AT_ONCE::_EDGES_AT_ONCE])
    for first, end in pairwise([-np.inf, *cuts, np.inf]):
        if (reaches := (top >= first) & (foot < end)).any():
            yield _build_index_rows(
                row[reaches], edges[:, reaches], sizes, (first, end - 1)
            )


def _split_into_bands(size: float, parts: pa.Array):
    row, edges = _extract_upward_edges(FlatParts.from_arrow(parts))
    if not len(row):
        return
    (west, south), east = np.full((2, len(parts)), np.inf), np.full(len(parts), -np.inf)
    np.minimum.at(west, row, edges[::2].min(axis=0))
    np.maximum.at(east, row, edges[::2].max(axis=0))
    np.minimum.at(south, row, edges[1])
    across, bottom, foot, top = np.floor(
        np.array([(east - west)[row], south[row], *edges[1::2]]) / size
    ).astype(int)
    height = np.maximum(_CELLS_PER_BAND // (across + 2), 1)

    lowest = (foot - bottom) // height
    edge, band = expand_ranges(lowest, (top - bottom) // height - lowest + 1)
    order = np.lexsort((band, row[edge]))
    edge, band = edge[order], band[order]
    starts = np.flatnonzero(run_starts(row[edge], band))
    head = edge[starts]
    offsets = np.append(starts, len(edge))
    first = bottom[head] + band[starts] * height[head]
    last = np.minimum(first + height[head] - 1, np.maximum.reduceat(top[edge], starts))
    work = np.diff(offsets) + (last - first + 1) * across[head]
    yield row[head], pa.ListArray.from_arrays(
        4 * offsets, edges[:, edge].T.ravel()
    ), first, last, work


def _index_bands(
    size: float, edges: pa.Array, first: pa.Array, last: pa.Array, work: pa.Array
):
    for rows in split_by_cost(work.to_numpy()):
        band = np.repeat(
            np.arange(rows.stop - rows.start),
            edges[rows].value_lengths().to_numpy() // 4,
        )
        limits = [ends[rows].to_numpy()[band] for ends in (first, last)]
        held = edges[rows].flatten().to_numpy().reshape(-1, 4).T
        row, *columns = _build_index_rows(
            band, held, np.full(band[-1] + 1, float(size)), limits
        )
        yield rows.start + row, *columns


def _compute_cell_size_steps(
    owner: np.ndarray, cells_across: np.ndarray, vertices: np.ndarray, polygons: int
) -> np.ndarray:
    """From figures per ring, how many sizes each polygon's cells lie above the usual one, or below if negative."""
    widest = np.full(polygons, 1e-3)
    densest = np.full(polygons, float(_MAX_VERTICES_PER_CELL))
    np.maximum.at(widest, owner, cells_across)
    np.maximum.at(densest, owner, vertices / (2 * cells_across + 1))
    for_extent = np.ceil(np.emath.logn(SIZE_FACTOR, widest / _MAX_CELLS_ACROSS))
    for_detail = np.floor(np.emath.logn(SIZE_FACTOR, _MAX_VERTICES_PER_CELL / densest))
    return np.maximum(for_extent, for_detail)


def _interpolate_x(
    edges: np.ndarray, y: np.ndarray, if_level: float = 0.0
) -> np.ndarray:
    x1, y1, x2, y2 = edges
    return x1 + (x2 - x1) * np.divide(
        y - y1, y2 - y1, out=np.full(len(y), if_level), where=y1 != y2
    )


def _extract_upward_edges(polygons: FlatParts) -> tuple[np.ndarray, np.ndarray]:
    """The row of each edge, and x1, y1, x2, y2 with y1 <= y2.

    An edge includes its foot but not its top, so each peak is added as a level edge of no length.
    """
    row, first = polygons.edges()
    a, b = polygons.xy[first], polygons.xy[first + 1]
    rises = a[:, 1] < b[:, 1]
    is_peak = rises & ~(np.roll(rises, -1) & (np.roll(first, -1) == first + 1))
    edges = np.where(rises[:, None], np.hstack([a, b]), np.hstack([b, a]))
    return np.append(row, row[is_peak]), np.vstack([edges, np.tile(b[is_peak], 2)]).T


def _find_edge_cells(
    edges: np.ndarray, size: np.ndarray, limits
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Edge number, cell_x and cell_y, within ``limits``, for every cell that an edge crosses or all but touches."""

    def spanned(low: np.ndarray, high: np.ndarray):
        low, high = np.floor([low, high]).astype(np.int64)
        return expand_ranges(low, high - low + 1)

    edge, cell_y = spanned(
        np.maximum(edges[1] / size, limits[0]), np.minimum(edges[3] / size, limits[1])
    )
    edges, size = edges[:, edge], size[edge]
    ends = [
        _interpolate_x(edges, np.clip((cell_y + up) * size, edges[1], edges[3]), up)
        / size
        for up in (0.0, 1.0)
    ]
    crossing, cell_x = spanned(np.minimum(*ends) - 1e-6, np.maximum(*ends) + 1e-6)
    return edge[crossing], cell_x, cell_y[crossing]


def _build_cell_segments(row: np.ndarray, edges: np.ndarray, sizes: np.ndarray, limits):
    """The cells that polygons touch, as row, cell_x and cell_y, and the "walls" that decide what is inside each.

    A wall is cell number, weight, x1, y1, x2, y2, with y1 < y2. A point of the cell is strictly inside
    if the weights of the walls due west of it add up to a small odd number. The walls are the edges
    near the cell, plus a few upright stand-ins for all edges farther west. A level edge becomes two
    heavy walls of the least possible height, which shut out the points on it.
    """
    edge, cell_x, cell_y = _find_edge_cells(edges, sizes[row], limits)
    order = np.lexsort((cell_x, cell_y, row[edge]))
    is_easternmost = np.roll(run_starts(edge, cell_y), -1)[order]
    row = row[edge[order]]
    edges = edges[:, edge[order]]
    cell_x = cell_x[order]
    cell_y = cell_y[order]
    end_cells = np.floor(edges / sizes[row])

    # The edges wholly west of a cell form chains. Each ends above the row of cells, below it, or at a
    # vertex of one of the cell's own edges, and only those ends decide how often a ray crosses it.
    is_new = run_starts(row, cell_y, cell_x)
    touched = np.cumsum(is_new) - 1
    leaving = np.bincount(
        touched[is_easternmost & (end_cells[3] > cell_y)], minlength=is_new.sum()
    )
    is_odd_after = np.cumsum(leaving) % 2 == 1
    run_lengths = np.where(
        is_odd_after, np.roll(cell_x[is_new], -1) - cell_x[is_new], 1
    )
    run, step = expand_ranges(np.zeros_like(run_lengths), run_lengths)
    cells = row[is_new][run], cell_x[is_new][run] + step, cell_y[is_new][run]
    cell = counts_to_offsets(run_lengths)[touched]
    size = sizes[cells[0]]
    far_west, far_east, below, above = (
        (index + away) * size for index in cells[1:] for away in (-1, 2)
    )

    def upright(
        cell: np.ndarray, weight: int, x: np.ndarray, foot: np.ndarray, top: np.ndarray
    ) -> np.ndarray:
        return np.array([cell, np.full(len(cell), weight), x, foot, x, top])

    is_level = edges[1] == edges[3]
    backed = np.flatnonzero((step > 0) | (is_odd_after ^ (leaving % 2 == 1))[run])
    walls = [
        np.vstack([cell, np.ones(len(cell)), edges])[:, ~is_level],
        upright(backed, 1, far_west[backed], below[backed], above[backed]),
        upright(np.arange(len(size)), 0, far_east, below, above),
    ]
    for end, weight, extreme in (
        (0, _BOUNDARY_WEIGHT, np.minimum),
        (2, -_BOUNDARY_WEIGHT, np.maximum),
    ):
        is_west = (end_cells[end] < cell_x) & (end_cells[end + 1] == cell_y)
        walls.append(
            upright(cell, 1, far_west[cell], below[cell], edges[end + 1])[:, is_west]
        )
        x1, y, x2, _ = edges[:, is_level]
        walls.append(
            upright(cell[is_level], weight, extreme(x1, x2), y, np.nextafter(y, np.inf))
        )
    return cells, np.hstack(walls)


def _trapezoids(
    walls: np.ndarray, cell_x: np.ndarray, cell_y: np.ndarray, size: np.ndarray
):
    """Cut each cell into level slabs at the ends of its walls, and keep the gaps between walls that are inside."""
    cell = walls[0].astype(np.int64)
    weight = walls[1].astype(np.int64)
    edges = walls[2:]
    heights = np.clip(edges[1::2], (cell_y * size)[cell], ((cell_y + 1) * size)[cell])
    levels, (foot, top) = np.unique(cell + 1j * heights, return_inverse=True)
    walls_per_slab = np.cumsum(
        np.bincount(foot, minlength=len(levels))
        - np.bincount(top, minlength=len(levels))
    )
    found = []
    for slabs in split_by_cost(walls_per_slab, _CROSSINGS_AT_ONCE) or [slice(0, 0)]:
        first, end = np.clip([foot, top], slabs.start, slabs.stop)
        wall, slab = expand_ranges(first, end - first)
        ends = (
            _interpolate_x(edges[:, wall], levels.imag[slab + up]) / size[cell[wall]]
            - cell_x[cell[wall]]
            for up in (0, 1)
        )
        found.append(
            _merge_spans(*_find_interior_spans(cell, weight, wall, slab, *ends))
        )

    owner, *sides, lowest, highest = _merge_spans(*np.hstack(found))
    fields = [levels.imag[lowest], levels.imag[highest + 1]]
    for side, away in zip(sides, (-1, 2)):
        x1, _, x2, _ = chosen = edges[:, side]
        x = np.where(side < 0, ((cell_x + away) * size)[owner], x1)
        fields += list(
            np.where((side < 0) | (x1 == x2), [x, 0 * x, x, 0 * x + 1], chosen)
        )
    return owner, fields


def _find_interior_spans(
    cell: np.ndarray,
    weight: np.ndarray,
    wall: np.ndarray,
    slab: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
):
    """Cell, west wall, east wall, lowest and highest slab of each gap that is inside. A wall beside the cell is -1.

    ``low`` and ``high`` are where each wall enters and leaves its slab, in cell widths.
    """
    # Walls that pass the cell on one side are all alike to points within it.
    is_west = np.maximum(low, high) < -1e-6
    is_east = np.minimum(low, high) > 1 + 1e-6
    order = np.argsort(
        slab + 1j * np.select([is_west, is_east], [-1e300, 1e300], low + high),
        kind="stable",
    )
    wall = wall[order]
    slab = slab[order]
    is_west = is_west[order]
    is_east = is_east[order]

    is_first = run_starts(slab)
    crossed = np.cumsum(weight[wall])
    crossed -= (crossed - weight[wall])[is_first][np.cumsum(is_first) - 1]
    is_inside = (crossed % 2 == 1) & (np.abs(crossed) < _BOUNDARY_WEIGHT // 2)
    gap = np.flatnonzero(is_inside & ~is_east & ~np.roll(is_west | is_first, -1))
    sides = np.where(is_west[gap], -1, wall[gap]), np.where(
        is_east[gap + 1], -1, wall[gap + 1]
    )
    return cell[wall[gap]], *sides, slab[gap], slab[gap]


def _merge_spans(*gaps: np.ndarray) -> np.ndarray:
    """Gaps between the same two walls in consecutive slabs are one trapezoid. They must be given from the bottom up."""
    owner, west, east, *_ = gaps
    owner, west, east, lowest, highest = ordered = np.array(gaps)[
        :, np.lexsort((west, east, owner))
    ]
    starts = run_starts(owner, west, east) | (lowest != np.roll(highest, 1) + 1)
    return np.vstack([ordered[:-1, starts], highest[np.roll(starts, -1)]])
