"""Dissolve overlapping polygons by group, partitioned into square tiles."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from landlattice.execution import (
    with_columns,
    repartition_for_compute,
    materialize,
    materialize_with_stats,
    aggregate_by,
)
from landlattice.functions.geometry import PARTS_TYPE, polygons_from_parts
from landlattice.kernels.batches import (
    FlatParts,
    Part,
    expand_batches,
    expand_ranges,
    counts_to_offsets,
    run_starts,
)
from landlattice.kernels.rings import (
    cycles,
    clip_to_half_plane,
    nest_rings,
    orient_rings,
    signed_area,
)

# Gaps and slivers smaller than this fraction of the tile size are treated as rounding error.
_EPSILON = 1e-11
# Merge shapes in small batches, because edge intersections grow quadratically with the number of shapes.
_SHAPE_BATCH_SIZE = 8


def dissolve(
    polygons: DataFrame,
    group_cols: list[str],
    srid: int,
    tile_size: float = 2048.0,
    shapes_per_task: int = 256,
    geom_col: str = "geom",
) -> DataFrame:
    """Union each group's polygons, returning one geometry and its ``area`` per group and tile.

    The output geometries do not overlap. Each group is partitioned by tile, and skewed tiles with
    too many shapes are first merged in salted batches.
    """
    tile_cols = [*group_cols, "cell_x", "cell_y"]
    parts = polygons.selectExpr(*group_cols, f"{geom_col}.parts AS parts")
    clipped = expand_batches(
        parts,
        ["parts"],
        partial(_clip_to_tiles, tile_size),
        f"cell_x bigint, cell_y bigint, piece {PARTS_TYPE}",
    )
    pieces = materialize(clipped.distinct())
    tile_key = f"struct({', '.join(tile_cols)})"

    def merge_pieces(df: DataFrame, keys: list[str]) -> DataFrame:
        grouped = aggregate_by(
            repartition_for_compute(df, *keys),
            keys,
            _pieces="collect_list(piece)",
            _x="cell_x",
            _y="cell_y",
        )
        return expand_batches(
            grouped,
            ["_pieces", "_x", "_y"],
            partial(_merge_tiles, tile_size),
            f"piece {PARTS_TYPE}, area double",
        )

    while True:
        salt_counts = aggregate_by(
            with_columns(pieces, _tile=tile_key),
            ["_tile"],
            _salts=f"ceil(count(1) / {shapes_per_task})",
        )
        skewed_tiles = materialize_with_stats(salt_counts.where("_salts > 1"))
        if not skewed_tiles.rows:
            return merge_pieces(pieces, tile_cols).selectExpr(
                *tile_cols,
                f"{polygons_from_parts('piece', srid)} AS {geom_col}",
                "area",
            )
        flagged = with_columns(pieces, _tile=tile_key).join(
            skewed_tiles.for_join(), "_tile", "left"
        )
        salted = with_columns(
            flagged.where("_salts IS NOT NULL"), _salt="pmod(xxhash64(piece), _salts)"
        )
        partial_unions = merge_pieces(salted, [*tile_cols, "_salt"]).select(
            *pieces.columns
        )
        pieces = materialize(
            flagged.where("_salts IS NULL")
            .select(*pieces.columns)
            .union(partial_unions)
        )


def _clip_to_tiles(size: float, parts: pa.Array):
    """Bisect polygons along tile boundaries until each piece (one part of unnested, oriented rings) lies in one tile."""
    unbounded = np.array([[-np.inf] * 2, [np.inf] * 2])
    pending = [
        (row, orient_rings(shape), unbounded)
        for row, shape in enumerate(FlatParts.from_arrow(parts).to_lists())
        if shape
    ]
    output_rows = []
    while pending:
        row, rings, tile_bounds = pending.pop()
        xy = np.concatenate(rings) / size
        min_tile, max_tile = tile_bounds = np.clip(
            np.floor([xy.min(axis=0), xy.max(axis=0)]), *tile_bounds
        )
        if (min_tile == max_tile).all():
            output_rows.append((row, *min_tile.astype(np.int64), [rings]))
        else:
            axis = (max_tile - min_tile).argmax()
            split = (min_tile + max_tile + 1) // 2
            for bound, outward in ((1, 1), (0, -1)):
                half_bounds = tile_bounds.copy()
                half_bounds[bound, axis] = split[axis] - bound
                if clipped := clip_to_half_plane(
                    rings, split * size, outward * np.array([[0, 1], [-1, 0]])[axis]
                ):
                    pending.append((row, clipped, half_bounds))
        if len(output_rows) == 1024 or (output_rows and not pending):
            *columns, pieces = zip(*output_rows)
            yield *columns, FlatParts.from_lists(pieces).to_arrow()
            output_rows = []


def _merge_tiles(size: float, groups: pa.Array, cell_x: pa.Array, cell_y: pa.Array):
    pieces = FlatParts.from_arrow(groups.flatten()).to_lists()
    offsets = counts_to_offsets(groups.value_lengths())
    merged = []
    for row, origin in enumerate(np.column_stack([cell_x, cell_y]) * size):
        shapes = [
            [ring - origin for part in piece for ring in part]
            for piece in pieces[offsets[row] : offsets[row + 1]]
        ]
        while len(shapes) > 1:
            batches = (
                sum(shapes[i : i + _SHAPE_BATCH_SIZE], [])
                for i in range(0, len(shapes), _SHAPE_BATCH_SIZE)
            )
            shapes = [
                (
                    _assemble_rings(
                        _union_edges(_extract_upward_edges(batch), size), size
                    )
                    if batch
                    else []
                )
                for batch in batches
            ]
        if shapes[0]:
            merged.append(
                (
                    row,
                    nest_rings([ring + origin for ring in shapes[0]]),
                    sum(map(signed_area, shapes[0])),
                )
            )
    if merged:
        rows, polygons, areas = zip(*merged)
        yield rows, FlatParts.from_lists(polygons).to_arrow(), areas


def _extract_upward_edges(rings: Part) -> np.ndarray:
    """Return edges as x1, y1, x2, y2 (with y1 <= y2) and a sign: 1 if the interior is to the east, otherwise -1."""
    a, b = (
        np.concatenate([ring[vertex_slice] for ring in rings])
        for vertex_slice in (slice(-1), slice(1, None))
    )
    is_downward = a[:, 1:] > b[:, 1:]
    return np.hstack(
        [
            np.where(is_downward, b, a),
            np.where(is_downward, a, b),
            np.where(is_downward, 1, -1),
        ]
    ).T


def _union_edges(edges: np.ndarray, size: float) -> np.ndarray:
    """Return the upward edges bounding the region with a positive winding number, within the tile from 0 to ``size``.

    The tile is split into horizontal slabs in which no edges cross. Within each slab the edges have a fixed
    west-to-east order, and a cumulative sum of their signs identifies those that bound the union.
    """
    tolerance = size * _EPSILON
    edges = edges[:, (edges[1] < edges[3]) & (edges[1] < size) & (edges[3] > 0)]
    x1, y1, x2, y2, sign = np.column_stack([edges, [size, 0, size, size, 0]])
    east_side = len(sign) - 1

    def interpolate_x(edge: np.ndarray, y: np.ndarray) -> np.ndarray:
        return np.clip(
            x1[edge] + (y - y1[edge]) / (y2 - y1)[edge] * (x2 - x1)[edge], 0, size
        )

    split_ys = [y1, y2]
    for side in (0, size):
        crosses_side = (x1 < side) != (x2 < side)
        split_ys.append(
            y1[crosses_side]
            + (side - x1[crosses_side])
            / (x2 - x1)[crosses_side]
            * (y2 - y1)[crosses_side]
        )
    slab_ys = np.unique(np.clip(np.concatenate(split_ys), 0, size))
    while True:
        first, stop = (np.searchsorted(slab_ys, np.clip(y, 0, size)) for y in (y1, y2))
        edge, slab = expand_ranges(first, stop - first)
        x_bottom = interpolate_x(edge, slab_ys[slab])
        x_top = interpolate_x(edge, slab_ys[slab + 1])
        order = np.lexsort(
            (
                np.where(
                    edge == east_side, np.inf, x_bottom + x_top - sign[edge] * tolerance
                ),
                slab,
            )
        )
        edge, slab, x_bottom, x_top = (
            edge[order],
            slab[order],
            x_bottom[order],
            x_top[order],
        )
        dx_bottom = np.diff(x_bottom)
        dx_top = np.diff(x_top)
        idx = np.flatnonzero(
            (np.diff(slab) == 0)
            & (np.minimum(dx_bottom, dx_top) < -tolerance)
            & (dx_bottom * dx_top < 0)
        )
        intersection_ys = slab_ys[slab[idx]] + np.diff(slab_ys)[slab[idx]] * dx_bottom[
            idx
        ] / (dx_bottom[idx] - dx_top[idx])
        refined_ys = np.union1d(slab_ys, intersection_ys)
        if len(refined_ys) == len(slab_ys):
            break
        slab_ys = refined_ys

    winding = np.cumsum(sign[edge])
    base_winding = np.append(0, winding[edge == east_side])[slab]
    transition = np.diff(
        ((winding > base_winding) & (edge != east_side)).astype(int), prepend=0
    )
    entries = np.flatnonzero(transition > 0)
    exits = np.flatnonzero(transition < 0)
    exceeds_tolerance = (x_bottom + x_top)[exits] - (x_bottom + x_top)[
        entries
    ] > tolerance
    boundary = np.concatenate([entries[exceeds_tolerance], exits[exceeds_tolerance]])

    # Merge boundary segments in consecutive slabs that come from the same edge or tile side.
    source = np.where(
        x_bottom + x_top <= tolerance,
        -1,
        np.where(x_bottom + x_top >= 2 * size - tolerance, east_side, edge),
    )
    boundary = boundary[
        np.lexsort((slab[boundary], source[boundary], transition[boundary]))
    ]
    starts = run_starts(
        transition[boundary],
        source[boundary],
        slab[boundary] - np.arange(len(boundary)),
    )
    bottom = boundary[starts]
    top = boundary[np.roll(starts, -1)]
    return np.array(
        [
            x_bottom[bottom],
            slab_ys[slab[bottom]],
            x_top[top],
            slab_ys[slab[top] + 1],
            transition[bottom],
        ]
    )


def _assemble_rings(edges: np.ndarray, size: float) -> Part:
    """Build rings from ``_union_edges`` output by pairing edge ends with edge starts at each y, from west to east."""
    lower = edges[:2].T
    upper = edges[2:4].T
    is_downward = edges[4, :, None] > 0
    start = np.where(is_downward, upper, lower)
    end = np.where(is_downward, lower, upper)
    successor = np.lexsort(start.T)[np.argsort(np.lexsort(end.T))]
    rings = []
    for cycle in cycles(successor.tolist()):
        ring = np.stack([start[cycle], end[cycle]], axis=1).reshape(-1, 2)
        ring = ring[
            np.abs(ring - np.roll(ring, 1, axis=0)).max(axis=1) > size * _EPSILON
        ]
        ring = np.concatenate([ring, ring[:1]])
        if abs(signed_area(ring)) > size * _EPSILON:
            rings.append(ring)
    return rings
