"""H3 cell columns: point indexing, and cell ancestors, labels, boundaries and neighbours."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landlattice.execution import with_columns, with_column_once
from landlattice.functions.cells import cell_label, cell_parent
from landlattice.functions.geometry import GEOMETRY_TYPE
from landlattice.functions.projection import LON_LAT
from landlattice.kernels import hexagons
from landlattice.kernels.batches import geometry_array, counts_to_offsets
from landlattice.kernels.icosahedron import check_resolution

# Placeholder for null cells during batch computation: the first cell of resolution 0.
_PLACEHOLDER_CELL_ID = 0x8001FFFFFFFFFFF

# Maximum number of straight sides per cell, counting sides split where they cross icosahedron faces.
_MAX_CELL_SIDES = 10


def lonlat_to_cells(lon: pa.Array, lat: pa.Array, resolution: int) -> pa.Array:
    coordinates = np.column_stack(
        [axis.to_numpy(zero_copy_only=False) for axis in (lon, lat)]
    )
    is_invalid = ~np.isfinite(coordinates).all(axis=1)
    coordinates[is_invalid] = 0
    return pa.array(hexagons.cells_at(coordinates, resolution), mask=is_invalid)


def outlines_of_cells(cells: pa.Array) -> pa.Array:
    vertices, counts = hexagons.outlines(
        cells.fill_null(_PLACEHOLDER_CELL_ID).to_numpy()
    )
    offsets = counts_to_offsets(counts)
    rings = np.split(
        np.insert(vertices, offsets[1:], vertices[offsets[:-1]], axis=0),
        counts_to_offsets(counts + 1)[1:],
    )[:-1]
    kinds = [None if cell is None else "POLYGON" for cell in cells.to_pylist()]
    return geometry_array(kinds, [[[ring]] for ring in rings], LON_LAT)


def index_points(
    df: DataFrame,
    resolution: int,
    lon: str = "lon",
    lat: str = "lat",
    output: str = "h3",
) -> DataFrame:
    """Add the H3 cell that contains each point, without a shuffle."""
    check_resolution(resolution)

    @F.arrow_udf("bigint")
    def cell_at(lons: pa.Array, lats: pa.Array) -> pa.Array:
        return lonlat_to_cells(lons, lats, resolution)

    return with_column_once(df, output, cell_at(lon, lat))


def coarsen_cells(
    df: DataFrame, resolution: int, cell: str = "h3", output: str = "parent"
) -> DataFrame:
    """Add each cell's ancestor at a coarser resolution."""
    check_resolution(resolution)
    return with_columns(df, **{output: cell_parent(cell, resolution)})


def label_cells(df: DataFrame, cell: str = "h3", output: str = "label") -> DataFrame:
    return with_columns(df, **{output: cell_label(cell)})


def with_cell_polygons(
    df: DataFrame, cell: str = "h3", output: str = "geom"
) -> DataFrame:
    """Add each cell's boundary as a closed lon/lat polygon. Deduplicate cells before calling this."""
    return with_column_once(
        df, output, F.arrow_udf(outlines_of_cells, GEOMETRY_TYPE)(cell)
    )


def with_cell_centres(df: DataFrame, cell: str = "h3") -> DataFrame:
    """Add the ``lon`` and ``lat`` of each cell's centre."""

    @F.arrow_udf("lon double, lat double")
    def compute_centres(cells: pa.Array) -> pa.Array:
        coordinates = hexagons.centres(cells.fill_null(_PLACEHOLDER_CELL_ID).to_numpy())
        return pa.StructArray.from_arrays(
            coordinates.T, ["lon", "lat"], mask=cells.is_null()
        )

    return (
        with_column_once(df, "_centre", compute_centres(cell))
        .select("*", "_centre.*")
        .drop("_centre")
    )


def with_inner_sides(df: DataFrame, cell: str, output: str) -> DataFrame:
    """Add each cell's sides as half-planes for ``is_in_cell_interior_sql``, inset well beyond any curvature error."""

    @F.arrow_udf("array<double>")
    def compute_half_planes(cells: pa.Array) -> pa.Array:
        vertices, counts = hexagons.outlines(
            cells.fill_null(_PLACEHOLDER_CELL_ID).to_numpy()
        )
        offsets = counts_to_offsets(counts)
        next_indices = np.arange(1, len(vertices) + 1)
        next_indices[offsets[1:] - 1] = offsets[:-1]
        edge_vectors = vertices[next_indices] - vertices
        lengths = np.hypot(*edge_vectors.T)
        inward_normals = edge_vectors[:, ::-1] * [-1, 1] / lengths[:, None]
        margins = 1e-9 + np.radians(lengths) * lengths / np.cos(
            np.radians(vertices[:, 1])
        )
        half_planes = np.column_stack(
            [inward_normals, (inward_normals * vertices).sum(axis=1) + margins]
        )
        return pa.ListArray.from_arrays(3 * offsets, half_planes.ravel())

    return df.withColumn(output, compute_half_planes(cell))


def is_in_cell_interior_sql(sides: str, lon: str, lat: str) -> str:
    """Return a SQL predicate for whether a point is far enough inside a cell to ignore the curvature of its sides."""
    conditions = (
        f"(get({sides}, {offset}) * {lon} + get({sides}, {offset + 1}) * {lat} > get({sides}, {offset + 2})) IS NOT FALSE"
        for offset in range(0, 3 * _MAX_CELL_SIDES, 3)
    )
    return f"({' AND '.join(conditions)})"


def explode_neighbourhoods(
    df: DataFrame, cell: str = "h3", output: str = "neighbour"
) -> DataFrame:
    """Explode each row into its own cell and every adjacent cell."""

    @F.arrow_udf("array<bigint>")
    def compute_neighbourhoods(cells: pa.Array) -> pa.Array:
        cell_ids = cells.fill_null(_PLACEHOLDER_CELL_ID).to_numpy()
        neighbourhoods = np.column_stack([cell_ids, hexagons.neighbours(cell_ids)])
        return pa.ListArray.from_arrays(
            np.arange(0, neighbourhoods.size + 1, 7),
            neighbourhoods.ravel(),
            mask=cells.is_null(),
        )

    return df.withColumn(
        output, F.explode(F.array_distinct(compute_neighbourhoods(cell)))
    )
