"""Simplify lines and rings within a given tolerance (Douglas and Peucker, 1973)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landlattice.execution import with_columns_once
from landlattice.functions.geometry import PARTS_TYPE, geometry
from landlattice.kernels.batches import (
    FlatParts,
    expand_ranges,
    counts_to_offsets,
    run_starts,
)


def simplify(df: DataFrame, tolerance: float, geom: str = "geom") -> DataFrame:
    """Drop vertices that lie within ``tolerance`` of the edge that replaces them. Requires no shuffle.

    Every line and ring keeps its endpoints, and a closed ring keeps at least four vertices.
    """

    @F.arrow_udf(PARTS_TYPE)
    def simplify_parts(parts: pa.Array) -> pa.Array:
        flat = FlatParts.from_arrow(parts)
        keep_mask = _douglas_peucker_mask(flat.xy, flat.ring_offsets, tolerance)
        return flat._replace(
            xy=flat.xy[keep_mask],
            ring_offsets=counts_to_offsets(keep_mask)[flat.ring_offsets],
        ).to_arrow()

    simplified_geom = geometry(
        f"{geom}.kind", f"{geom}.srid", "_parts", f"{geom} IS NOT NULL"
    )
    return with_columns_once(
        df.withColumn("_parts", simplify_parts(f"{geom}.parts")),
        **{geom: simplified_geom},
    ).drop("_parts")


def _douglas_peucker_mask(
    xy: np.ndarray, ring_offsets: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of vertices to keep. Each pass splits every active segment of every ring at its farthest vertex."""
    ring = np.flatnonzero(np.diff(ring_offsets))
    first = ring_offsets[ring]
    last = ring_offsets[ring + 1] - 1
    keep_mask = np.zeros(len(xy), bool)
    keep_mask[first] = keep_mask[last] = True
    vertices_needed = np.zeros(len(ring_offsets), int)
    vertices_needed[ring] = 2 * (xy[first] == xy[last]).all(axis=1)
    z = xy[:, 0] + 1j * xy[:, 1]

    while (active := last - first > 1).any():
        ring = ring[active]
        first = first[active]
        last = last[active]
        segment, vertex = expand_ranges(first + 1, last - first - 1)
        offset = z[vertex] - z[first][segment]
        chord = (z[last] - z[first])[segment]
        projection = np.divide(
            offset, chord, out=np.zeros_like(offset), where=chord != 0
        ).real
        error = np.abs(offset - np.clip(projection, 0, 1) * chord)
        max_error = np.maximum.reduceat(error, counts_to_offsets(last - first - 1)[:-1])
        max_error_indices = np.flatnonzero(~(error < max_error[segment]))
        farthest = vertex[max_error_indices[run_starts(segment[max_error_indices])]]

        # If a ring is below the minimum vertex count, split its highest-error segment regardless of the tolerance.
        error_order = np.lexsort((-max_error, ring))
        max_error_segments = error_order[run_starts(ring[error_order])]
        split = max_error > tolerance
        split[max_error_segments] |= vertices_needed[ring[max_error_segments]] > 0
        ring = ring[split]
        first = first[split]
        last = last[split]
        farthest = farthest[split]
        keep_mask[farthest] = True
        np.subtract.at(vertices_needed, ring, 1)
        ring = np.tile(ring, 2)
        first = np.concatenate([first, farthest])
        last = np.concatenate([farthest, last])
    return keep_mask
