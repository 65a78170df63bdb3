"""Nearest-edge search within a single task. Point arrays have rows x, y; edge arrays have rows x1, y1, x2, y2."""

from __future__ import annotations

import numpy as np

from landlattice.kernels.batches import expand_ranges, counts_to_offsets, run_starts

# Subdivision stops once distinct positions have at most this many candidate edges on average.
_CANDIDATE_THRESHOLD = 16


def _distances(xy: np.ndarray, edges: np.ndarray) -> np.ndarray:
    x1, y1, x2, y2 = edges
    px = xy[0] - x1
    py = xy[1] - y1
    dx = x2 - x1
    dy = y2 - y1
    fraction = np.clip(
        (px * dx + py * dy) / np.maximum(dx * dx + dy * dy, np.finfo(float).tiny), 0, 1
    )
    return np.sqrt(np.square(px - fraction * dx) + np.square(py - fraction * dy))


def _quadtree_codes(xy: np.ndarray) -> np.ndarray:
    """Return Morton (Z-order) codes, where each bit pair, most significant first, selects a quadtree quadrant."""
    grid_xy = (
        (xy - xy.min(axis=1, keepdims=True)) / (np.ptp(xy, axis=1).max() or 1) * 0xFFFF
    ).astype(np.int64)
    for shift, mask in (
        (8, 0x00FF00FF),
        (4, 0x0F0F0F0F),
        (2, 0x33333333),
        (1, 0x55555555),
    ):
        grid_xy = (grid_xy | grid_xy << shift) & mask
    return grid_xy[0] << 1 | grid_xy[1]


def _nth_smallest_per_group(
    values: np.ndarray, group: np.ndarray, num_groups: int, n: int
) -> np.ndarray:
    """Return the n-th smallest value in each group, or infinity for groups with fewer than ``n`` values."""
    result = np.full(num_groups, -np.inf)
    for _ in range(n):
        is_greater = values > result[group]
        next_smallest = np.full(num_groups, np.inf)
        np.minimum.at(next_smallest, group, np.where(is_greater, values, np.inf))
        result = np.where(
            np.bincount(group[~is_greater], minlength=num_groups) < n,
            next_smallest,
            result,
        )
    return result


def find_nearest_edges(
    xy: np.ndarray, edges: np.ndarray, k: int, max_distance: float, tolerance: float
):
    """Return point indices, edge indices and distances for each point's ``k`` nearest edges within ``max_distance``.

    Ties within ``tolerance`` are included. Points are subdivided as a quadtree, and each group prunes its candidate
    edges by distance from its centre, using the triangle inequality. Each leaf group is a single distinct position.
    """
    edge = np.arange(edges.shape[1])
    if not xy.size:
        return edge[:0], edge[:0], np.empty(0)
    codes = _quadtree_codes(xy)
    order = np.lexsort((*xy, codes))
    xy, codes = xy[:, order], codes[order]
    distinct_idx = np.flatnonzero(run_starts(*xy))

    starts = distinct_idx[:1]
    edge_counts = np.array([len(edge)])
    for shift in range(30, -4, -2):
        group_sizes = np.diff(
            np.searchsorted(distinct_idx, starts), append=len(distinct_idx)
        )
        is_leaf_level = (
            shift < 0
            or edge_counts @ group_sizes <= _CANDIDATE_THRESHOLD * len(distinct_idx)
        )
        children = (
            distinct_idx
            if is_leaf_level
            else np.flatnonzero(run_starts(codes >> shift))
        )
        parent = np.searchsorted(starts, children, side="right") - 1
        starts = children
        group, candidate_idx = expand_ranges(
            counts_to_offsets(edge_counts)[parent], edge_counts[parent]
        )
        edge = edge[candidate_idx]

        low = np.minimum.reduceat(xy, starts, axis=1)
        high = np.maximum.reduceat(xy, starts, axis=1)
        radius = np.hypot(*(high - low)) / 2 * (1 + 1e-6)
        dist = _distances(
            np.repeat((low + high) / 2, edge_counts[parent], axis=1),
            edges.take(edge, axis=1),
        )
        cutoff = (
            np.minimum(
                _nth_smallest_per_group(dist, group, len(starts), k)
                + tolerance
                + radius,
                max_distance,
            )
            + radius
        )
        in_range = np.flatnonzero(dist <= cutoff[group])
        edge = edge[in_range]
        dist = dist[in_range]
        edge_counts = np.bincount(group[in_range], minlength=len(starts))
        if is_leaf_level:
            break

    repeats = np.diff(distinct_idx, append=len(order))
    point, pair = expand_ranges(
        np.repeat(counts_to_offsets(edge_counts)[:-1], repeats),
        np.repeat(edge_counts, repeats),
    )
    return order[point], edge[pair], dist[pair]
