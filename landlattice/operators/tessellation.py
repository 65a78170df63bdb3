"""Tessellate lon/lat lines and polygons into chips, one per intersecting H3 cell.

Each chip row keeps the feature's other columns and adds ``cellid``; ``core``, true if the feature
covers the entire cell; ``chip``, the WKB of the geometry clipped to the cell; and the chip's centroid.
Edges and cell sides are treated as straight in the lon/lat plane. This approximation fails within two
cells of a pole, so geometries that extend there produce no chips; ``is_polar_sql`` identifies them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from landlattice.execution import with_columns, repartition_for_compute
from landlattice.functions.geometry import PARTS_TYPE, vertices
from landlattice.functions.projection import LON_LAT
from landlattice.functions.sql import double, quoted
from landlattice.kernels import hexagons, wkb, wkt
from landlattice.kernels.batches import (
    FlatParts,
    expand_batches,
    expand_ranges,
    counts_to_offsets,
    run_starts,
    split_by_cost,
)
from landlattice.kernels.icosahedron import check_resolution
from landlattice.kernels.rings import (
    points_in_rings,
    area_centroid,
    cross,
    clip_to_half_plane,
    nest_rings,
    orient_rings,
)

CHIP_SCHEMA = (
    "cellid bigint, core boolean, chip binary, chip_lon double, chip_lat double"
)

# Polygons wider than this many cell side lengths are split into blocks that are distributed across tasks.
_BLOCK_SIDES = 24
# Length tolerance in degrees (about 0.1 micrometres). Shorter segments are treated as rounding error.
_EPSILON = 1e-12


def tessellate_lines(
    df: DataFrame, resolution: int, geom: str = "geom", outline: str | None = None
) -> DataFrame:
    """Return one chip row per line feature and cell whose intersection has positive length. Does not shuffle.

    If ``outline`` is set, add a column of that name with the full line's WKT on every chip.
    """
    if not outline:
        return expand_batches(
            _parts(df, geom, resolution),
            [geom],
            partial(line_chips, resolution),
            CHIP_SCHEMA,
        )
    lines = _parts(with_columns(df, _kind=f"{geom}.kind"), geom, resolution)
    clip_fn = partial(_chips_with_lines, resolution)
    return expand_batches(
        lines,
        [geom, "_kind"],
        partial(_tessellate_in_slices, clip_fn),
        f"{quoted(outline)} string, {CHIP_SCHEMA}",
    )


def tessellate_polygons(
    df: DataFrame, resolution: int, geom: str = "geom", outline: str | None = None
) -> DataFrame:
    """Return one chip row per polygon feature and cell whose intersection has positive area.

    Large polygons are first split into blocks and shuffled, so a single large feature cannot cause
    task skew and each task receives only the part of a polygon that it needs.

    If ``outline`` is set, add a column of that name with the full polygon's WKT on exactly one chip.
    Repeating it on every chip would make the output quadratic in the polygon's size.
    """
    polygons = _parts(
        with_columns(df, _kind=f"{geom}.kind" if outline else "string(NULL)"),
        geom,
        resolution,
    )
    block_fields = {
        "_piece": PARTS_TYPE,
        "_block": "array<double>",
        "_outline": "string",
    }
    split_fn = partial(_blocks_with_outlines, resolution)
    clip_fn = partial(_chips_with_outlines, resolution)
    schema = ", ".join(map(" ".join, block_fields.items()))
    blocks = expand_batches(
        polygons, [geom, "_kind"], partial(_tessellate_in_slices, split_fn), schema
    )
    chips = expand_batches(
        repartition_for_compute(blocks),
        list(block_fields),
        clip_fn,
        f"{CHIP_SCHEMA}, _outline string",
    )
    return (
        chips.withColumnRenamed("_outline", outline)
        if outline
        else chips.drop("_outline")
    )


def build_border_chips(df: DataFrame, resolution: int, geom: str = "geom") -> DataFrame:
    """Return the non-core chips of ``tessellate_polygons``. Interior blocks are pruned during splitting."""
    split_fn = partial(
        _tessellate_in_slices, partial(polygon_blocks, resolution, border_only=True)
    )
    blocks = expand_batches(
        _parts(df, geom, resolution),
        [geom],
        split_fn,
        f"_piece {PARTS_TYPE}, _block array<double>",
    )
    chips = expand_batches(
        repartition_for_compute(blocks),
        ["_piece", "_block"],
        partial(polygon_chips, resolution),
        CHIP_SCHEMA,
    )
    return chips.where("NOT core")


def polar_latitude(resolution: int) -> float:
    return 90 - 2 * hexagons.side_length_range(resolution)[1]


def is_polar_sql(geom: str, resolution: int) -> str:
    """SQL for whether a shape comes too close to a pole to be tessellated."""
    latitudes = f"{vertices(geom)}.y"
    return f"greatest(array_max({latitudes}), -array_min({latitudes})) > {double(polar_latitude(resolution))}"


def _parts(df: DataFrame, geom: str, resolution: int) -> DataFrame:
    check_resolution(resolution)
    parts_expr = f"""CASE WHEN {geom}.srid != {LON_LAT} THEN raise_error('only lon/lat geometry can be tessellated')
        WHEN NOT {is_polar_sql(geom, resolution)} THEN {geom}.parts END"""
    return with_columns(df, **{geom: parts_expr})


def _tessellate_in_slices(
    cut: Callable, parts: pa.Array, *others: pa.Array
) -> Iterator[tuple]:
    """Apply ``cut`` to small slices of a batch to limit the geometry and WKT held in memory."""
    for rows in split_by_cost(np.diff(FlatParts.from_arrow(parts).vertex_offsets())):
        for local_rows, *columns in cut(
            parts[rows], *(other[rows] for other in others)
        ):
            yield np.add(local_rows, rows.start), *columns


def _outlines_to_wkt(parts: pa.Array, kinds: pa.Array) -> pa.Array:
    """Serialize geometries with a non-null kind to WKT. The task already has the vertices, so no WKT is sent to it."""
    return kinds if kinds.null_count == len(kinds) else wkt.write_parts(kinds, parts)


def _chips_with_lines(
    resolution: int, parts: pa.Array, kinds: pa.Array
) -> Iterator[tuple]:
    outlines = _outlines_to_wkt(parts, kinds)
    for rows, *columns in line_chips(resolution, parts):
        yield rows, outlines.take(rows), *columns


def _take_masked_outlines(
    outlines: pa.Array, rows: np.ndarray, mask: np.ndarray
) -> pa.Array:
    """Return each piece's outline where ``mask`` is true, else null. A plain ``take`` would allocate one per piece."""
    return pc.replace_with_mask(
        pa.nulls(len(rows), outlines.type), mask, outlines.take(rows[mask])
    )


def _blocks_with_outlines(
    resolution: int, parts: pa.Array, kinds: pa.Array
) -> Iterator[tuple]:
    """Run ``polygon_blocks`` and attach each outline to the polygon's only block, or the first that produces a chip."""
    outlines = _outlines_to_wkt(parts, kinds)
    needs_outline = outlines.is_valid().to_pylist()
    for rows, pieces, boxes in polygon_blocks(resolution, parts):
        outline_mask = np.zeros(len(rows), bool)
        for i, (row, box) in enumerate(zip(rows, boxes)):
            if needs_outline[row] and (
                np.isinf(box).all()
                or any(polygon_chips(resolution, pieces[i : i + 1], pa.array([box])))
            ):
                outline_mask[i], needs_outline[row] = True, False
        yield rows, pieces, boxes, _take_masked_outlines(
            outlines, np.array(rows), outline_mask
        )


def _chips_with_outlines(
    resolution: int, pieces: pa.Array, boxes: pa.Array, outlines: pa.Array
) -> Iterator[tuple]:
    for rows, *columns in polygon_chips(resolution, pieces, boxes):
        yield rows, *columns, _take_masked_outlines(outlines, rows, run_starts(rows))


class _ClipWindows(NamedTuple):
    """Convex, counter-clockwise clip windows for a set of cells, stored as closed rings of seven vertices.

    Each cell is one window, unless a bent side makes it concave, in which case it is split into a triangle fan.
    """

    cells: np.ndarray
    outlines: np.ndarray
    outline_offsets: np.ndarray
    offsets: np.ndarray
    rings: np.ndarray

    @classmethod
    def of(cls, cells: np.ndarray) -> _ClipWindows:
        cells = np.unique(cells)
        corners, counts = hexagons.outlines(cells)
        starts = counts_to_offsets(counts)
        closed_outlines = np.insert(corners, starts[1:], corners[starts[:-1]], axis=0)
        window_counts = np.where(counts > 6, counts, 1)
        cell, side = expand_ranges(np.zeros_like(window_counts), window_counts)
        last_vertex = np.where(counts > 6, 1, counts)[cell, None]
        rings = closed_outlines[
            (starts[cell] + cell + side)[:, None]
            + np.minimum(np.arange(7), last_vertex)
        ]
        is_fan = counts[cell] > 6
        rings[is_fan, 5], rings[is_fan, 6] = (
            hexagons.centres(cells[cell[is_fan]]),
            rings[is_fan, 0],
        )
        return cls(
            cells,
            closed_outlines,
            counts_to_offsets(counts + 1),
            counts_to_offsets(window_counts),
            rings,
        )

    def whole_chips(
        self, places: np.ndarray, shifts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the WKB and centroids of the unclipped cells at indices ``places``, translated by ``shifts``."""
        chips = np.empty(len(places), object)
        centroids = np.empty((len(places), 2))
        counts = np.diff(self.outline_offsets)[places]
        for count in np.unique(counts):
            group_idx = np.flatnonzero(counts == count)
            rings = (
                self.outlines[
                    self.outline_offsets[places[group_idx], None] + np.arange(count)
                ]
                + shifts[group_idx, None]
            )
            a = rings[:, :-1] - rings[:, :1]
            b = rings[:, 1:] - rings[:, :1]
            weights = cross(a, b)[..., None]
            centroids[group_idx] = rings[:, 0] + (weights * (a + b)).sum(axis=1) / (
                3 * weights.sum(axis=1)
            )
            chips[group_idx] = wkb.encode_fixed_size_rings(rings)
        return chips, centroids

    def rings_of(self, place: int) -> np.ndarray:
        return self.rings[self.offsets[place] : self.offsets[place + 1]]


def _antimeridian_shift(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Return the offset that moves ``source`` to the same side of the antimeridian as ``target``."""
    return np.rint((target - source) / 360) * [360, 0]


def _deduplicate_pairs(
    source_idx: np.ndarray, cells: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((cells, source_idx))
    order = order[run_starts(source_idx[order], cells[order])]
    return source_idx[order], cells[order]


def _spans(start: np.ndarray, end: np.ndarray, resolution: int, along_sides: bool):
    """Clip edges to cells. Return each segment's edge index, cell, and start and end fractions along the edge.

    Most edges lie entirely within the cell containing their midpoint. For the rest, the candidates are the
    cells of closely spaced sample points and their neighbours. With ``along_sides``, an edge that lies on a
    shared cell side is assigned to one of the two cells.
    """
    sample_counts = np.ceil(
        np.hypot(*(end - start).T) / hexagons.side_length_range(resolution)[0]
    )
    results = []
    for chunk in split_by_cost(1 + sample_counts) or [slice(0, 0)]:
        edge, *columns = _compute_spans_batch(
            start[chunk], end[chunk], resolution, along_sides
        )
        results.append([chunk.start + edge, *columns])
    return [np.concatenate(column) for column in zip(*results)]


def _compute_spans_batch(
    start: np.ndarray, end: np.ndarray, resolution: int, along_sides: bool
):
    direction = end - start
    lengths = np.hypot(*(end - start).T)
    edges = np.flatnonzero(lengths > _EPSILON)
    midpoint_spans = _clip_edges(
        start,
        direction,
        edges,
        hexagons.cells_at((start + end)[edges] / 2, resolution),
        along_sides,
    )
    is_contained = (midpoint_spans[2] == 0) & (midpoint_spans[3] == 1)

    sample_counts = np.ceil(lengths / hexagons.side_length_range(resolution)[0]).astype(
        np.int64
    )
    sample_counts[midpoint_spans[0][is_contained]] = 0
    edge, sample_idx = expand_ranges(np.zeros_like(sample_counts), sample_counts)
    sample_points = (
        start[edge]
        + direction[edge] * ((sample_idx + 0.5) / sample_counts[edge])[:, None]
    )
    sampled_cells, inverse = np.unique(
        hexagons.cells_at(sample_points, resolution), return_inverse=True
    )
    candidates = np.column_stack([sampled_cells, hexagons.neighbours(sampled_cells)])
    clipped_spans = _clip_edges(
        start,
        direction,
        *_deduplicate_pairs(np.repeat(edge, 7), candidates[inverse].ravel()),
        along_sides,
    )
    has_length = (clipped_spans[3] - clipped_spans[2]) * lengths[
        clipped_spans[0]
    ] > _EPSILON
    return [
        np.concatenate([whole[is_contained], clipped[has_length]])
        for whole, clipped in zip(midpoint_spans, clipped_spans)
    ]


def _clip_edges(
    start: np.ndarray,
    direction: np.ndarray,
    edge: np.ndarray,
    cell: np.ndarray,
    along_sides: bool,
):
    """Clip each edge to its paired cell (Cyrus and Beck, 1978). An empty intersection ends before it starts."""
    windows = _ClipWindows.of(cell)
    cell_idx = np.searchsorted(windows.cells, cell)
    pair, window = expand_ranges(
        windows.offsets[cell_idx], np.diff(windows.offsets)[cell_idx]
    )
    edge = edge[pair]
    cell = cell[pair]
    rings = windows.rings[window]
    sides = np.diff(rings, axis=1)
    origin = start[edge] + _antimeridian_shift(rings[:, 0], start[edge])
    numerator = cross(sides, origin[:, None] - rings[:, :-1])
    denominator = cross(sides, direction[edge][:, None])
    with np.errstate(divide="ignore", invalid="ignore"):
        t_intersect = -numerator / denominator
    t_enter = np.where(denominator > 0, t_intersect, 0).max(axis=1, initial=0)
    t_exit = np.where(denominator < 0, t_intersect, 1).min(axis=1, initial=1)
    side_direction = np.where(sides[..., 0] == 0, sides[..., 1], sides[..., 0])
    is_exclusive = side_direction < 0 if along_sides else side_direction != 0
    is_parallel_outside = (
        (denominator == 0) & ((numerator < 0) | (numerator == 0) & is_exclusive)
    ).any(axis=1)
    return edge, cell, t_enter, np.where(is_parallel_outside, -1, t_exit)


def _iter_chunks(
    parts: pa.Array, extra_per_row: int = 0
) -> Iterator[tuple[int, FlatParts]]:
    """Split a batch into chunks that fit in the CPU cache. Yield each chunk's first row index and geometries."""
    for rows in split_by_cost(
        np.diff(FlatParts.from_arrow(parts).vertex_offsets()) + extra_per_row
    ):
        yield rows.start, FlatParts.from_arrow(parts[rows])


def line_chips(resolution: int, parts: pa.Array) -> Iterator[tuple]:
    """Yield source row indices and chip columns for a batch of lines."""
    for first_row, lines in _iter_chunks(parts):
        row, vertex = lines.edges()
        edge, cell, t_enter, t_exit = _spans(
            lines.xy[vertex], lines.xy[vertex + 1], resolution, along_sides=True
        )
        if not len(edge):
            continue
        order = np.lexsort((t_enter, edge, cell, row[edge]))
        row, vertex, cell, t_enter, t_exit = (
            v[order] for v in (row[edge], vertex[edge], cell, t_enter, t_exit)
        )
        start = lines.xy[vertex]
        end = lines.xy[vertex + 1]
        span_start = start + t_enter[:, None] * (end - start)
        span_end = end - (1 - t_exit)[:, None] * (end - start)

        # Merge consecutive segments of a line that fall in the same cell.
        is_new_chip = run_starts(row, cell)
        is_new_part = is_new_chip | (vertex + t_enter != np.roll(vertex + t_exit, 1))
        part_starts = np.flatnonzero(is_new_part)
        chip_starts = np.flatnonzero(is_new_chip)
        xy = np.insert(span_end, part_starts, span_start[part_starts], axis=0)
        part_offsets = np.append(part_starts + np.arange(len(part_starts)), len(xy))
        chip_offsets = np.append(
            np.flatnonzero(is_new_chip[part_starts]), len(part_starts)
        )
        chips = wkb.encode_lines(xy, part_offsets, chip_offsets)

        weight = np.hypot(*(span_end - span_start).T)[:, None]
        centroid = np.add.reduceat(
            weight * (span_start + span_end) / 2, chip_starts
        ) / np.add.reduceat(weight, chip_starts)
        yield first_row + row[is_new_chip], cell[is_new_chip], np.zeros(
            len(chips), bool
        ), chips, *centroid.T


def _max_cell_extent(low: np.ndarray, high: np.ndarray, resolution: int) -> np.ndarray:
    """Return the maximum distance, in lon and lat degrees, that a cell near a bounding box extends from its centre."""
    side_length = hexagons.side_length_range(resolution)[1]
    max_abs_lat = np.minimum(
        np.maximum(-low[..., 1], high[..., 1]) + side_length, 90 - side_length
    )
    return side_length * np.stack(
        [1 / np.cos(np.radians(max_abs_lat)), np.ones_like(max_abs_lat)], axis=-1
    )


def _is_clear_of_edges(
    rings: list[np.ndarray], box: np.ndarray, resolution: int
) -> bool:
    """Return True if no edge is near the cells of a box, so they are all inside or all outside the polygon."""
    a, b = (
        np.concatenate([ring[endpoints] for ring in rings])
        for endpoints in (slice(-1), slice(1, None))
    )
    margin = _max_cell_extent(a.min(axis=0), a.max(axis=0), resolution) - _EPSILON
    return (
        ((np.maximum(a, b) <= box[0] - margin) | (np.minimum(a, b) >= box[1] + margin))
        .any(axis=1)
        .all()
    )


def polygon_blocks(
    resolution: int, parts: pa.Array, border_only: bool = False
) -> Iterator[tuple]:
    """Bisect polygons until they fit the block size. Yield source row indices, pieces, and each piece's box.

    Each piece owns the cells whose centre lies in its box, and extends far enough beyond the
    box to cover them. It is stored as a single part of oriented, unnested rings.
    """
    polygons = FlatParts.from_arrow(parts)
    unbounded_box = np.array([[-np.inf, -np.inf], [np.inf, np.inf]])
    pending = [
        (row, orient_rings(polygon), unbounded_box)
        for row, polygon in enumerate(polygons.to_lists())
        if polygon
    ]
    blocks = []
    while pending:
        row, rings, box = pending.pop()
        xy = np.concatenate(rings)
        low, high = xy.min(axis=0), xy.max(axis=0)
        cell_extent = _max_cell_extent(low, high, resolution)
        axis = ((high - low) / cell_extent).argmax()
        if high[axis] - low[axis] <= _BLOCK_SIDES * cell_extent[axis]:
            blocks.append((row, [rings], box.ravel()))
        else:
            midpoint = (low + high) / 2
            direction = np.array([[0, 1], [-1, 0]])[axis]
            for bound, sign in ((1, 1), (0, -1)):
                half_box = box.copy()
                half_box[bound, axis] = midpoint[axis]
                clipped_rings = clip_to_half_plane(
                    rings, midpoint + sign * cell_extent, sign * direction
                )
                if clipped_rings and not (
                    border_only
                    and _is_clear_of_edges(clipped_rings, half_box, resolution)
                ):
                    pending.append((row, clipped_rings, half_box))
        if len(blocks) == 1024 or (blocks and not pending):
            rows, pieces, boxes = zip(*blocks)
            yield rows, FlatParts.from_lists(pieces).to_arrow(), boxes
            blocks = []


def _find_candidate_cells(
    low: np.ndarray, high: np.ndarray, resolution: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return box indices and candidate cells, including every cell that lies entirely within a box."""
    spacing = hexagons.side_length_range(resolution)[0]
    num_cols, num_rows = np.ceil((high - low) / spacing).astype(np.int64).T
    box, sample_idx = expand_ranges(np.zeros_like(num_cols), num_cols * num_rows)
    sample_points = low[box] + spacing * np.column_stack(
        [sample_idx % num_cols[box], sample_idx // num_cols[box]]
    )
    return box, hexagons.cells_at(sample_points, resolution)


def polygon_chips(
    resolution: int, pieces: pa.Array, boxes: pa.Array
) -> Iterator[tuple]:
    """Yield source row indices and chip columns for a batch from ``polygon_blocks``.

    Only cells crossed by an edge are clipped. The rest are classified by a point-in-polygon test on their centre.
    """
    boxes = boxes.flatten().to_numpy().reshape(-1, 2, 2)
    for first_row, chunk in _iter_chunks(pieces, extra_per_row=100):
        row, vertex = chunk.edges()
        edge, border_cell, _, _ = _spans(
            chunk.xy[vertex], chunk.xy[vertex + 1], resolution, along_sides=False
        )
        border_row, border_cell = _deduplicate_pairs(row[edge], border_cell)

        starts = chunk.ring_offsets[chunk.part_offsets[:-1]]
        low = np.minimum.reduceat(chunk.xy, starts)
        high = np.maximum.reduceat(chunk.xy, starts)
        candidate_row, candidate_cell = _find_candidate_cells(low, high, resolution)
        row, cell = _deduplicate_pairs(
            np.concatenate([border_row, candidate_row]),
            np.concatenate([border_cell, candidate_cell]),
        )
        centre = hexagons.centres(cell)
        shift = _antimeridian_shift((low + high)[row] / 2, centre)
        box = boxes[first_row + row]
        centre += shift
        is_owned = ((centre >= box[:, 0]) & (centre < box[:, 1])).all(axis=1)

        rings = [piece[0] for piece in chunk.to_lists()]
        is_border, is_core = np.zeros((2, len(row)), bool)
        ranges = (
            pairwise(np.searchsorted(rows, np.arange(len(rings) + 1)))
            for rows in (row, border_row)
        )
        for piece_rings, (start, end), border_range in zip(rings, *ranges):
            is_border[
                start
                + np.searchsorted(cell[start:end], border_cell[slice(*border_range)])
            ] = True
            if len(
                non_border_idx := start
                + np.flatnonzero(is_owned[start:end] & ~is_border[start:end])
            ):
                is_core[non_border_idx] = points_in_rings(
                    centre[non_border_idx], piece_rings
                )

        keep_mask = is_core | is_border & is_owned
        row, cell, shift, is_core = (
            row[keep_mask],
            cell[keep_mask],
            shift[keep_mask],
            is_core[keep_mask],
        )
        windows = _ClipWindows.of(cell)
        chips = np.empty(len(row), object)
        centroids = np.empty((len(row), 2))
        cell_idx = np.searchsorted(windows.cells, cell)
        chips[is_core], centroids[is_core] = windows.whole_chips(
            cell_idx[is_core], shift[is_core]
        )
        for i in np.flatnonzero(~is_core):
            cell_windows = windows.rings_of(cell_idx[i]) + shift[i]
            if chip := [
                ring
                for window in cell_windows
                for ring in _clip_rings(rings[row[i]], window)
            ]:
                polygons = nest_rings(chip)
                chips[i], centroids[i] = wkb.encode(
                    wkb.kind_for("POLYGON", polygons), polygons
                ), area_centroid(chip)
        if len(chip_idx := np.flatnonzero(chips)):
            yield first_row + row[chip_idx], cell[chip_idx], is_core[chip_idx], chips[
                chip_idx
            ].tolist(), *centroids[chip_idx].T


def _clip_rings(rings: list[np.ndarray], window: np.ndarray) -> list[np.ndarray]:
    corners = window[:-1]
    sides = np.diff(window, axis=0)
    needs_clip = (
        cross(sides[:, None], np.concatenate(rings) - corners[:, None]) < 0
    ).any(axis=1)
    for corner, side in zip(corners[needs_clip], sides[needs_clip]):
        rings = clip_to_half_plane(rings, corner, side)
    return rings
