"""The top levels of a vantage-point tree, which partition vectors into regions and bound a query's distance to each.

The inner product is not a metric, so vectors are scaled into the unit ball and projected onto the unit sphere by
adding a coordinate. There, a larger inner product with a query is equivalent to a smaller Euclidean distance.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Allows for rounding error in distances near zero, so that exact search never misses a neighbour.
DISTANCE_TOLERANCE = 1e-6


def cosine_to_chord_distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def project_to_unit_sphere(
    vectors: np.ndarray, max_norm: float | np.ndarray
) -> np.ndarray:
    """Scale vectors and append a coordinate to give them unit norm. It is zero for queries, which use their own norm."""
    scaled = vectors / np.reshape(max_norm, (-1, 1))
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0))]
    )


class VantagePointTree(NamedTuple):
    """A tree where node i routes points within ``radius`` of its ``vantage`` point to 2i + 1, and the rest to 2i + 2.

    The leaves, numbered after the internal nodes, are the regions. ``longest`` is the maximum norm of all vectors.
    """

    longest: float
    vantage: np.ndarray
    radius: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, max_norm: float, depth: int) -> VantagePointTree:
        """Split a sample at the median distance from high-variance vantage points. The bounds hold for any vectors."""
        node_points = [project_to_unit_sphere(sample, max_norm)]
        vantage_points = []
        radii = []
        for node in range((1 << depth) - 1):
            candidates = node_points[node][:: max(len(node_points[node]) // 8, 1)]
            mid = len(node_points[node]) // 2
            distances = cosine_to_chord_distance(candidates @ node_points[node].T)
            best_idx = distances.var(axis=1).argmax()
            order = np.argsort(distances[best_idx], kind="stable")
            vantage_points.append(candidates[best_idx])
            radii.append(distances[best_idx, order[mid - 1 : mid + 1]].mean())
            node_points += np.split(node_points[node][order], [mid])
        return cls(
            max_norm,
            np.reshape(vantage_points, (-1, sample.shape[1] + 1)),
            np.array(radii),
        )

    def of_vectors(self, vectors: np.ndarray) -> np.ndarray:
        return self._descend(
            project_to_unit_sphere(vectors, self.longest), np.full(len(vectors), -1.0)
        )[1]

    def of_queries(self, queries: np.ndarray) -> np.ndarray:
        return self.within(queries, np.full(len(queries), -1.0))[1]

    def within(
        self, queries: np.ndarray, search_radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query index, region, distance lower bound) for each query's own region and all others in range."""
        return self._descend(
            project_to_unit_sphere(queries, np.linalg.norm(queries, axis=1)),
            search_radius,
        )

    def distance_of(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Convert each query's inner product score to a Euclidean distance between the projected points."""
        return cosine_to_chord_distance(
            scores / (np.linalg.norm(queries, axis=1) * self.longest)
        )

    def _descend(
        self, points: np.ndarray, search_radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row = np.arange(len(points))
        node = np.zeros(len(points), np.int64)
        lower_bound = np.zeros(len(points))
        for _ in range(len(self.radius).bit_length()):
            margin = (
                cosine_to_chord_distance(
                    np.einsum("ij,ij->i", points[row], self.vantage[node])
                )
                - self.radius[node]
            )
            sibling_bound = np.maximum(lower_bound, np.abs(margin) - DISTANCE_TOLERANCE)
            visit_sibling = sibling_bound <= search_radius[row]
            node = np.append(
                2 * node + 1 + (margin > 0),
                (2 * node + 2 - (margin > 0))[visit_sibling],
            )
            row = np.append(row, row[visit_sibling])
            lower_bound = np.append(lower_bound, sibling_bound[visit_sibling])
        return row, node - len(self.radius), lower_bound
