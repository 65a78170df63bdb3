"""Reproject extents between supported coordinate systems and find the pixel windows within lon/lat bounding boxes."""

from __future__ import annotations

import numpy as np

from landlattice.functions.projection import KNOWN_SRIDS, LON_LAT, convert_array

_WORLD = (-180, -90, 180, 90)
_SAMPLES = np.stack(np.meshgrid([0, 0.5, 1], [0, 0.5, 1]), axis=-1)


def reproject_extents(
    corners: np.ndarray, opposite_corners: np.ndarray, srids: np.ndarray, dst_srid: int
) -> tuple[np.ndarray, np.ndarray]:
    """Reproject rectangles, each given by two corners in its own SRID, to (west, south, east, north) bounding boxes.

    Straight edges become curved in ``dst_srid``, so a 3x3 grid of points is reprojected and its bounding box is padded
    by eight times the deviation estimated from their curvature. Also returns a mask of the rectangles that can be
    reprojected and do not cross a discontinuity in the target coordinate system.
    """
    samples = (
        corners[:, None, None] + _SAMPLES * (opposite_corners - corners)[:, None, None]
    )
    with np.errstate(all="ignore"):
        for srid in np.unique(srids).tolist():
            mask = srids == srid
            if srid in KNOWN_SRIDS:
                samples[mask] = convert_array(
                    samples[mask].reshape(-1, 2), srid, dst_srid
                ).reshape(-1, *_SAMPLES.shape)
            else:
                samples[mask] = np.nan
        padding = sum(
            np.abs(np.diff(samples, 2, axis=axis)).max(axis=(1, 2)) for axis in (1, 2)
        )
        low = samples.min(axis=(1, 2))
        high = samples.max(axis=(1, 2))
        return np.hstack([low - padding, high + padding]), 2 * padding.max(axis=1) < (
            high - low
        ).max(axis=1)


def lon_lat_extents(
    corners: np.ndarray, opposite_corners: np.ndarray, srids: np.ndarray
) -> np.ndarray:
    """Return lon/lat bounding boxes from ``reproject_extents``, using the world extent where reprojection fails."""
    extents, _ = reproject_extents(corners, opposite_corners, srids, LON_LAT)
    return np.where(np.isfinite(extents).all(axis=1, keepdims=True), extents, _WORLD)


def find_pixel_windows(
    origins: np.ndarray,
    pixel_sizes: np.ndarray,
    grid_sizes: np.ndarray,
    srids: np.ndarray,
    bboxes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """For each (grid, bounding box) pair, return the min and max (column, row) of the pixels centred in the box.

    The max is -1 if there are none. Grids are bisected until a block is fully inside, fully outside or unable to expand
    the window, so the cost scales with the window's perimeter rather than the grid size.
    """
    pair, first, last = (
        np.arange(len(grid_sizes)),
        np.zeros_like(grid_sizes),
        grid_sizes - 1,
    )
    min_px = grid_sizes.copy()
    max_px = np.full_like(grid_sizes, -1)
    while len(pair):
        centres = (
            origins[pair] + (pixel + 0.5) * pixel_sizes[pair] for pixel in (first, last)
        )
        extents = lon_lat_extents(*centres, srids[pair])
        bbox = bboxes[pair]
        overlaps = (
            (extents[:, :2] <= bbox[:, 2:]) & (extents[:, 2:] >= bbox[:, :2])
        ).all(axis=1)
        is_within = (
            (extents[:, :2] >= bbox[:, :2]) & (extents[:, 2:] <= bbox[:, 2:])
        ).all(axis=1)
        np.minimum.at(min_px, pair[is_within], first[is_within])
        np.maximum.at(max_px, pair[is_within], last[is_within])

        to_split = (
            overlaps
            & (first < last).any(axis=1)
            & ((first < min_px[pair]) | (last > max_px[pair])).any(axis=1)
        )
        pair, first, last = pair[to_split], first[to_split], last[to_split]
        is_split_axis = np.arange(2) == (last - first).argmax(axis=1, keepdims=True)
        mid = first + (last - first) // 2
        lower_last = np.where(is_split_axis, mid, last)
        upper_first = np.where(is_split_axis, mid + 1, first)
        pair, first, last = (
            np.tile(pair, 2),
            np.vstack([first, upper_first]),
            np.vstack([lower_last, last]),
        )
    return min_px, max_px
