"""Break down the uncovered area of a bounding box by the set of footprints (up to 64) overlapping each region."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from landlattice.kernels.batches import Part
from landlattice.kernels.rings import cross, orient_rings

MAX_FOOTPRINTS = 64

_PAIRS_PER_BATCH = 1 << 18
_UNIT_BOX = np.array([(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)], float)


def _batch_indices(count: int, width: int) -> list[np.ndarray]:
    return np.array_split(np.arange(count), 1 + count * width // _PAIRS_PER_BATCH)


def _edge_intersection_xs(start: np.ndarray, delta: np.ndarray) -> np.ndarray:
    """Return the x coordinates of all pairwise edge intersections."""
    xs = []
    for batch in _batch_indices(len(start), len(start)):
        offset = start - start[batch, None]
        determinant = cross(delta[batch, None], delta)
        with np.errstate(divide="ignore", invalid="ignore"):
            t, u = (
                cross(offset, delta) / determinant,
                cross(offset, delta[batch, None]) / determinant,
            )
        edge, other = np.nonzero((t >= 0) & (t <= 1) & (u >= 0) & (u <= 1))
        xs.append(start[batch[edge], 0] + t[edge, other] * delta[batch[edge], 0])
    return np.concatenate(xs)


def compute_coverage_fractions(
    bbox: np.ndarray, footprints: Sequence[list[Part]], covered: list[Part]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the area fractions of ``bbox`` outside ``covered``, and a boolean matrix of the footprints covering each.

    Uses a vertical slab decomposition, so no edges end or intersect within a slab. Sweeping up a slab's midline, each
    edge toggles its footprint's bit, and the gap to the next edge times the slab width is the exact area between them.
    """
    tagged_rings = [
        (ring, 1 << i, 0)
        for i, parts in enumerate(footprints)
        for part in parts
        for ring in part
    ]
    rings, bits, covered_flags = zip(
        *tagged_rings, *((ring, 0, 1) for ring in orient_rings(covered))
    )
    rings = [*((ring - bbox[:2]) / (bbox[2:] - bbox[:2]) for ring in rings), _UNIT_BOX]
    start, end = (
        np.concatenate([ring[ends] for ring in rings])
        for ends in (slice(-1), slice(1, None))
    )
    counts, low, high = (
        [len(ring) - 1 for ring in rings],
        np.minimum(start, end),
        np.maximum(start, end),
    )
    bit, cover = np.repeat(np.array([*bits, 0], np.uint64), counts), np.repeat(
        [*covered_flags, 0], counts
    )

    in_sweep = (np.maximum(low[:, 0], 0) < np.minimum(high[:, 0], 1)) & (low[:, 1] <= 1)
    start, delta, low, high, bit, cover = (
        column[in_sweep] for column in (start, end - start, low, high, bit, cover)
    )
    intersection_xs = _edge_intersection_xs(
        start[high[:, 1] >= 0], delta[high[:, 1] >= 0]
    )
    slab_bounds = np.unique(
        np.concatenate([low[:, 0], high[:, 0], intersection_xs]).clip(0, 1)
    )

    masks, areas = [], []
    for slabs in _batch_indices(len(slab_bounds) - 1, len(start)):
        x = (slab_bounds[slabs, None] + slab_bounds[slabs + 1, None]) / 2
        heights = (start[:, 1] + (x - start[:, 0]) * delta[:, 1] / delta[:, 0]).clip(
            0, 1
        )
        heights[(x <= low[:, 0]) | (x > high[:, 0])] = 1
        order = np.argsort(heights, axis=1)
        gap_areas = (
            np.diff(np.take_along_axis(heights, order, 1), append=1)
            * np.diff(slab_bounds)[slabs, None]
        )
        is_uncovered = (gap_areas > 0) & (
            np.cumsum((cover * np.sign(delta[:, 0]))[order], axis=1) == 0
        )
        distinct, inverse = np.unique(
            np.bitwise_xor.accumulate(bit[order], axis=1)[is_uncovered],
            return_inverse=True,
        )
        masks.append(distinct)
        areas.append(np.bincount(inverse, gap_areas[is_uncovered], len(distinct)))
    return (
        np.concatenate(areas),
        np.concatenate(masks)[:, None] >> np.arange(len(footprints), dtype=np.uint64)
        & 1
        == 1,
    )
