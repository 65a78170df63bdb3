"""Clip EPSG:3857 lines and polygons to web map tiles. Geometries are not simplified."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from landlattice.execution import with_columns, repartition_for_compute
from landlattice.functions import geometry as G
from landlattice.functions.projection import WEB_MERCATOR
from landlattice.functions.sql import is_in
from landlattice.functions.webmap import HALF_WORLD_M
from landlattice.kernels.batches import (
    FlatParts,
    Part,
    expand_batches,
    expand_ranges,
    run_starts,
)
from landlattice.kernels.rings import (
    cross,
    clip_to_half_plane,
    nest_rings,
    orient_rings,
)

# Features are first split into blocks of 16 by 16 tiles and shuffled, to distribute large features across tasks.
_BLOCK_ZOOMS = 4
_PIECE_SCHEMA = (
    f"tile_x int, tile_y int, part_x double, part_y double, _parts {G.PARTS_TYPE}"
)


def clip_to_tiles(
    features: DataFrame, min_zoom: int, max_zoom: int, geom: str = "geom"
) -> DataFrame:
    """Return one row per ``zoom``, ``tile_x``, ``tile_y`` and feature with positive length or area in that tile.

    ``geom`` is replaced by the geometry clipped to the tile, and ``part_x`` and ``part_y`` hold its centroid.
    """
    if not 0 <= min_zoom <= max_zoom <= 30:
        raise ValueError(f"not a zoom range: {min_zoom} to {max_zoom}")

    def clip_at_zoom(df: DataFrame, zoom_expr: str) -> DataFrame:
        input_df = with_columns(df, _level=zoom_expr, _cuts_area="_is_area")
        return expand_batches(
            input_df,
            ["_parts", "_level", "_cuts_area"],
            _split_shapes_by_tile,
            _PIECE_SCHEMA,
        )

    parts_expr = f"IF({geom}.srid != {WEB_MERCATOR}, raise_error('map tiles need EPSG:3857 geometry'), {geom}.parts)"
    shapes = with_columns(
        features,
        _parts=parts_expr,
        _is_area=f"({is_in(f'{geom}.kind', G.POLYGONS)}) IS TRUE",
    ).drop(geom)
    shapes_by_zoom = with_columns(
        shapes, zoom=f"explode(sequence({min_zoom}, {max_zoom}))"
    )
    blocks = clip_at_zoom(shapes_by_zoom, f"greatest(zoom - {_BLOCK_ZOOMS}, 0)").select(
        *shapes_by_zoom.columns
    )
    kind_expr = "concat(IF(size(_parts) > 1, 'MULTI', ''), IF(_is_area, 'POLYGON', 'LINESTRING'))"
    tiles = with_columns(
        clip_at_zoom(repartition_for_compute(blocks), "zoom"),
        **{geom: G.geometry(kind_expr, WEB_MERCATOR, "_parts", "true")},
    )
    return tiles.drop("_parts", "_is_area")


def _split_shapes_by_tile(
    parts: pa.Array, levels: pa.Array, are_areas: pa.Array
) -> Iterator[tuple]:
    """Split shapes by tile. Most fit in one tile and skip clipping. Internal tile indices use a south-west origin."""
    shapes = FlatParts.from_arrow(parts)
    tiles_per_axis = 1 << levels.to_numpy().astype(np.int64)
    is_polygon = are_areas.to_numpy(zero_copy_only=False)
    offsets = shapes.vertex_offsets()
    rows = np.flatnonzero(np.diff(offsets))
    min_tile, max_tile = (
        np.floor(
            (ufunc.reduceat(shapes.xy, offsets[rows]) / HALF_WORLD_M + 1).clip(-1, 3)
            / 2
            * tiles_per_axis[rows, None]
        )
        for ufunc in (np.minimum, np.maximum)
    )

    def build_output_batch(
        rows: np.ndarray, tiles: np.ndarray, pieces: pa.Array
    ) -> tuple:
        sizes, centroids = _measure_shapes(
            FlatParts.from_arrow(pieces), is_polygon[rows]
        )
        valid_idx = np.flatnonzero(
            (sizes > 0)
            & ((tiles >= 0) & (tiles < tiles_per_axis[rows, None])).all(axis=1)
        )
        tile_x, tile_y = np.array(
            [tiles[:, 0], tiles_per_axis[rows] - 1 - tiles[:, 1]]
        )[:, valid_idx].astype(np.int32)
        return (
            rows[valid_idx],
            tile_x,
            tile_y,
            *centroids[valid_idx].T,
            pieces.take(valid_idx),
        )

    is_single_tile = (min_tile == max_tile).all(axis=1)
    yield build_output_batch(
        rows[is_single_tile], min_tile[is_single_tile], parts.take(rows[is_single_tile])
    )
    rows, min_tile, max_tile = (
        values[~is_single_tile] for values in (rows, min_tile, max_tile)
    )
    multi_tile_shapes = zip(
        rows, FlatParts.from_arrow(parts.take(rows)).to_lists(), min_tile, max_tile
    )
    clipped = (
        (row, *piece)
        for row, *shape in multi_tile_shapes
        for piece in _bisect_shape(*shape, tiles_per_axis[row], is_polygon[row])
    )
    while batch := list(islice(clipped, 4096)):
        source_rows, tiles, pieces = zip(*batch)
        yield build_output_batch(
            np.array(source_rows),
            np.array(tiles),
            FlatParts.from_lists(pieces).to_arrow(),
        )


def _bisect_shape(
    shape: list[Part], min_tile, max_tile, tiles_per_axis: int, is_polygon: bool
) -> Iterator[tuple[np.ndarray, list[Part]]]:
    """Yield each tile from ``min_tile`` to ``max_tile`` that a shape intersects, with the shape clipped to it."""
    pending = [
        (
            orient_rings(shape) if is_polygon else [line for (line,) in shape],
            min_tile,
            max_tile,
        )
    ]
    while pending:
        paths, min_tile, max_tile = pending.pop()
        axis = (max_tile - min_tile).argmax()
        if min_tile[axis] == max_tile[axis]:
            yield min_tile, (
                nest_rings(paths) if is_polygon else [[line] for line in paths]
            )
            continue
        mid_tile, axis_mask = (min_tile[axis] + max_tile[axis] + 1) // 2, np.arange(
            2
        ) == axis
        boundary, direction = (
            2 * mid_tile / tiles_per_axis - 1
        ) * HALF_WORLD_M, np.array([[0, 1], [-1, 0]])[axis]
        if is_polygon:
            halves = [
                clip_to_half_plane(paths, boundary * axis_mask, sign * direction)
                for sign in (1, -1)
            ]
        else:
            halves = _split_lines(paths, axis, boundary)
        ranges = (min_tile, np.where(axis_mask, mid_tile - 1, max_tile)), (
            np.where(axis_mask, mid_tile, min_tile),
            max_tile,
        )
        pending += [(half, *bounds) for half, bounds in zip(halves, ranges) if half]


def _split_lines(
    lines: list[np.ndarray], axis: int, boundary: float
) -> tuple[list, list]:
    """Split lines into the parts below ``boundary`` along ``axis`` and the parts on or above it."""
    halves = [], []
    for line in lines:
        signed_dist = line[:, axis] - boundary
        idx = np.flatnonzero(signed_dist[:-1] * signed_dist[1:] < 0)
        intersections = line[idx] + (
            signed_dist[idx] / (signed_dist[idx] - signed_dist[idx + 1])
        )[:, None] * (line[idx + 1] - line[idx])
        intersections[:, axis] = boundary
        line = np.insert(line, idx + 1, intersections, axis=0)
        is_above = np.minimum(line[:-1, axis], line[1:, axis]) >= boundary
        for start, end in pairwise(
            [*np.flatnonzero(run_starts(is_above)), len(is_above)]
        ):
            halves[int(is_above[start])].append(line[start : end + 1])
    return halves


def _measure_shapes(
    shapes: FlatParts, is_polygon: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shape's size (area for polygons, length for lines) and centroid."""
    ring, vertex = expand_ranges(
        shapes.ring_offsets[:-1], np.diff(shapes.ring_offsets) - 1
    )
    row = shapes.row_of(vertex)
    origins = shapes.xy[shapes.vertex_offsets()[:-1]]
    a = shapes.xy[vertex] - origins[row]
    b = shapes.xy[vertex + 1] - origins[row]
    ring_signs = np.sign(np.bincount(ring, cross(a, b)))[ring] * np.where(
        np.isin(ring, shapes.part_offsets), 1, -1
    )
    weights = np.where(
        is_polygon[row], ring_signs * cross(a, b) / 2, np.hypot(*(b - a).T)
    )
    local_centroids = (a + b) / np.where(is_polygon[row], 3, 2)[:, None]
    sizes, *moments = (
        np.bincount(row, weights * factor, len(is_polygon))
        for factor in (1, *local_centroids.T)
    )
    return (
        sizes,
        origins + np.transpose(moments) / np.where(sizes > 0, sizes, 1)[:, None],
    )
