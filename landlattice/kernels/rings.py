"""Array operations on closed rings: orientation, polygon assembly and half-plane clipping."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from landlattice.kernels.batches import Part, split_by_cost


def cross(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a[..., 0] * b[..., 1] - a[..., 1] * b[..., 0]


def signed_area(ring: np.ndarray) -> float:
    """Return the signed area of a ring, positive if it is counter-clockwise."""
    translated = ring - ring[:1]
    return float(cross(translated[:-1], translated[1:]).sum() / 2)


def orient_rings(polygons: list[Part]) -> list[np.ndarray]:
    """Return all rings, oriented so that the polygon interior is on the left."""
    return [
        ring if (signed_area(ring) > 0) == (i == 0) else ring[::-1]
        for polygon in polygons
        for i, ring in enumerate(polygon)
    ]


def side_of_ring(point: np.ndarray, ring: np.ndarray) -> int:
    """Return 1 if the point is inside the ring, 0 if it is on the boundary and -1 if it is outside."""
    a, b = ring[:-1] - point, ring[1:] - point
    orientation = cross(a, b)
    if ((orientation == 0) & ((a * b).sum(axis=1) <= 0)).any():
        return 0
    ends_above = b[:, 1] > 0
    return (
        1
        if np.count_nonzero(
            ((a[:, 1] > 0) != ends_above) & ((orientation > 0) == ends_above)
        )
        % 2
        else -1
    )


def points_in_rings(points: np.ndarray, rings: Sequence[np.ndarray]) -> np.ndarray:
    """Return a mask of the points inside the rings by the even-odd rule. Points must not lie on a ring."""
    a, b = (
        np.concatenate([ring[ends] for ring in rings])
        for ends in (slice(-1), slice(1, None))
    )
    crossings = np.zeros(len(points), np.int64)
    for rows in split_by_cost(np.full(len(points), len(a)), at_once=1 << 18):
        batch = points[rows]
        point, edge = np.nonzero((a[:, 1] > batch[:, 1:]) != (b[:, 1] > batch[:, 1:]))
        is_east = (cross(a[edge] - batch[point], b[edge] - batch[point]) > 0) == (
            b[edge, 1] > a[edge, 1]
        )
        crossings[rows] = np.bincount(point[is_east], minlength=len(batch))
    return crossings % 2 == 1


def nest_rings(rings: Sequence[np.ndarray], shell_turn: int = 1) -> list[Part]:
    """Assemble rings into polygons, assigning each hole to its smallest enclosing shell.

    Holes with no enclosing shell become shells. Shells wind counter-clockwise if ``shell_turn`` is 1 and
    clockwise if it is -1.
    """
    if len(rings) == 1:
        return [[rings[0]]]
    areas = np.array([signed_area(ring) * shell_turn for ring in rings])
    low, high = (
        np.array([reducer(ring, axis=0) for ring in rings])
        for reducer in (np.min, np.max)
    )
    polygons = {i: [rings[i]] for i in np.flatnonzero(areas >= 0)}
    for i in np.flatnonzero(areas < 0):
        candidates = np.flatnonzero(
            (areas >= -areas[i])
            & (low <= low[i]).all(axis=1)
            & (high >= high[i]).all(axis=1)
        )
        test_points = np.concatenate([rings[i], (rings[i][:-1] + rings[i][1:]) / 2])
        for shell in candidates[np.argsort(areas[candidates])]:
            if (
                next(
                    filter(
                        None,
                        (side_of_ring(point, rings[shell]) for point in test_points),
                    ),
                    1,
                )
                > 0
            ):
                polygons[shell].append(rings[i])
                break
        else:
            polygons[i] = [rings[i]]
    return list(polygons.values())


def cycles(successor: Sequence[int]) -> Iterator[list[int]]:
    """Yield the cycles of a permutation."""
    seen = [False] * len(successor)
    for i in range(len(successor)):
        cycle = []
        while not seen[i]:
            seen[i] = True
            cycle.append(i)
            i = successor[i]
        if cycle:
            yield cycle


def clip_to_half_plane(
    rings: list[np.ndarray], origin: np.ndarray, direction: np.ndarray
) -> list[np.ndarray]:
    """Clip rings to the half-plane left of a directed line. Rings must have their interior on the left.

    Exit and entry points alternate along the line. Connecting them in that order produces a separate
    ring for each disjoint piece, with no degenerate edges between them.
    """
    clipped, chains = [], []
    for ring in rings:
        signed_dist = cross(direction, ring - origin)
        if signed_dist.max() <= 0:
            continue
        if signed_dist.min() >= 0:
            clipped.append(ring)
            continue
        start = signed_dist.argmin()
        ring, signed_dist = (
            np.concatenate([values[start:-1], values[: start + 1]])
            for values in (ring, signed_dist)
        )
        crossing_edges = np.flatnonzero(np.diff(signed_dist > 0))
        fraction = signed_dist[crossing_edges] / (
            signed_dist[crossing_edges] - signed_dist[crossing_edges + 1]
        )
        intersections = ring[crossing_edges] + fraction[:, None] * (
            ring[crossing_edges + 1] - ring[crossing_edges]
        )
        for i in range(0, len(crossing_edges), 2):
            inside_vertices = ring[crossing_edges[i] + 1 : crossing_edges[i + 1] + 1]
            chains.append(
                np.concatenate(
                    [
                        intersections[i : i + 1],
                        inside_vertices,
                        intersections[i + 1 : i + 2],
                    ]
                )
            )
    if chains:
        entries, exits = (
            np.argsort([(chain[end] - origin) @ direction for chain in chains])
            for end in (0, -1)
        )
        for cycle in cycles(entries[np.argsort(exits)].tolist()):
            clipped.append(
                np.concatenate([chains[i] for i in cycle] + [chains[cycle[0]][:1]])
            )
    return clipped


def area_centroid(rings: Sequence[np.ndarray]) -> np.ndarray:
    """Return the centroid of the area enclosed by oriented rings."""
    origin = rings[0][0]
    a, b = (
        np.concatenate([ring[ends] for ring in rings]) - origin
        for ends in (slice(-1), slice(1, None))
    )
    weights = cross(a, b)
    return origin + (
        weights @ (a + b) / (3 * weights.sum()) if weights.sum() > 0 else a.mean(axis=0)
    )
