"""Geometry columns: parsing, validation, reprojection, construction and export.

Each step adds columns and keeps all rows. Null or invalid input gives null output.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landlattice.execution import with_columns, with_columns_once, with_column_once
from landlattice.functions import geometry as G
from landlattice.functions.projection import (
    KNOWN_SRIDS,
    LON_LAT,
    apply_steps,
    conversion_steps,
    convert_geometry,
    convert_xy,
)
from landlattice.functions.sql import double, is_finite, quoted
from landlattice.functions.wkt import point_ordinates, to_wkt
from landlattice.kernels import wkb, wkt
from landlattice.kernels.batches import FlatParts, geometry_array, map_slices


def geometry_from_wkt(
    df: DataFrame,
    column: str,
    srid: int | None = None,
    kinds: Sequence[str] = G.ALL_KINDS,
    output: str = "geom",
) -> DataFrame:
    """Parse WKT into a geometry column. Invalid text gives null.

    Valid means well-formed, not empty, of one of ``kinds``, with finite coordinates, lines of two or
    more vertices and closed rings of four or more.
    """
    return with_column_once(df, output, make_wkt_reader(srid, kinds)(column))


def make_wkt_reader(
    srid: int | None = None, kinds: Sequence[str] = G.ALL_KINDS
) -> Callable:
    """Return an Arrow UDF that parses a WKT column into a geometry column."""

    @F.arrow_udf(G.GEOMETRY_TYPE)
    def read_wkt(texts: pa.Array) -> pa.Array:
        return map_slices(lambda chunk: wkt.read(chunk, kinds, srid)[0], texts)

    return read_wkt


def validate_wkt(
    df: DataFrame, column: str, kinds: Sequence[str] = G.ALL_KINDS
) -> DataFrame:
    """Add ``geom`` and a ``status``: 'ok', or the first of missing, empty, malformed, wrong_kind and degenerate."""

    @F.arrow_udf(f"struct<geom: {G.GEOMETRY_TYPE}, status: string>")
    def check_wkt(texts: pa.Array) -> pa.Array:
        field_names = ["geom", "status"]
        return map_slices(
            lambda chunk: pa.StructArray.from_arrays(
                wkt.read(chunk, kinds, None), field_names
            ),
            texts,
        )

    return (
        with_column_once(df, "_checked", check_wkt(column))
        .select("*", "_checked.*")
        .drop("_checked")
    )


def points_from_wkt(
    df: DataFrame,
    column: str,
    srid: int,
    to_srid: int,
    names: tuple[str, str] = ("x", "y"),
) -> DataFrame:
    """Parse POINT WKT directly into two coordinate columns in ``to_srid``.

    Point layers are the largest ones, and plain columns keep them within whole-stage codegen.
    """
    x, y = point_ordinates(column)
    is_valid = f"{is_finite('_x')} AND {is_finite('_y')}"
    parsed = with_columns(
        with_columns(df, _x=x, _y=y),
        _x=f"IF({is_valid}, _x, NULL)",
        _y=f"IF({is_valid}, _y, NULL)",
    )
    return with_columns_once(
        parsed, **dict(zip(names, convert_xy("_x", "_y", srid, to_srid)))
    ).drop("_x", "_y")


def make_wkb_reader(srid: int | None = None) -> Callable:
    """Return an Arrow UDF that decodes a WKB column into a geometry column."""

    @F.arrow_udf(G.GEOMETRY_TYPE)
    def read_wkb(data: pa.Array) -> pa.Array:
        decoded = [wkb.decode(value) for value in data.to_pylist()]
        return geometry_array(
            [kind for kind, _ in decoded], [parts for _, parts in decoded], srid
        )

    return read_wkb


def make_wkb_writer() -> Callable:
    """Return an Arrow UDF that encodes a geometry column as WKB."""

    @F.arrow_udf("binary")
    def write_wkb(geom: pa.Array) -> pa.Array:
        kinds, _, parts = geom.flatten()
        rows = zip(kinds.to_pylist(), FlatParts.from_arrow(parts).to_lists())
        return pa.array(
            [kind and wkb.encode(kind, parts) for kind, parts in rows], pa.binary()
        )

    return write_wkb


def geometry_from_wkb(
    df: DataFrame, column: str, srid: int | None = None, output: str = "geom"
) -> DataFrame:
    """Decode WKB of either byte order."""
    return with_column_once(df, output, make_wkb_reader(srid)(column))


def geometry_to_wkb(df: DataFrame, output: str, geom: str = "geom") -> DataFrame:
    return df.withColumn(output, make_wkb_writer()(geom))


def geometry_to_wkt(
    df: DataFrame, output: str, geom: str = "geom", digits: int | None = None
) -> DataFrame:
    """Export as WKT, at full precision or rounded to ``digits`` decimal places."""
    return with_columns(df, **{output: to_wkt(geom, digits)})


def assign_srid(df: DataFrame, srid: int, geom: str = "geom") -> DataFrame:
    """Set the geometry's SRID without transforming its coordinates."""
    return df.withColumn(geom, F.col(geom).withField("srid", F.lit(srid)))


def reproject(
    df: DataFrame, to_srid: int | str, geom: str = "geom", from_srid: int | None = None
) -> DataFrame:
    """Reproject each geometry from its own SRID to ``to_srid``, an integer or a column.

    An unknown SRID is an error. Passing ``from_srid`` keeps the formulas for other SRIDs out of the query plan.
    """
    return with_columns_once(df, **{geom: convert_geometry(geom, to_srid, from_srid)})


def reproject_positions(
    df: DataFrame,
    from_srid: int | str,
    to_srid: int | str,
    xy: tuple[str, str] = ("x", "y"),
    names: tuple[str, str] = ("lon", "lat"),
    among: Collection[int] = KNOWN_SRIDS,
) -> DataFrame:
    """Reproject two coordinate columns in generated code. Each SRID is an integer or a column of per-row SRIDs.

    Rows with an unknown SRID get nulls. For large inputs, limit ``among`` to the SRIDs that occur: the combined
    formulas for all SRIDs are too large for the JVM to compile, and run several times slower.
    """
    projected = with_columns(df, _x=f"double({xy[0]})", _y=f"double({xy[1]})")
    for step in conversion_steps(from_srid, to_srid, among):
        projected = with_columns(
            projected, **dict(zip(("_x", "_y"), apply_steps("_x", "_y", [step])))
        )
    return with_columns_once(projected, **dict(zip(names, ("_x", "_y")))).drop(
        "_x", "_y"
    )


def with_point_coordinates(
    df: DataFrame, geom: str = "geom", names: tuple[str, str] = ("lon", "lat")
) -> DataFrame:
    """Add the coordinates of a point, or of the first vertex of any other geometry."""
    return with_columns(
        df,
        **{name: f"{G.first_vertex(geom)}.{axis}" for name, axis in zip(names, "xy")},
    )


def points_from_lonlat(
    df: DataFrame, lon: str = "lon", lat: str = "lat", output: str = "geom"
) -> DataFrame:
    return with_columns(df, **{output: G.point(lon, lat, LON_LAT)})


def bounds_to_polygons(
    df: DataFrame,
    box: Sequence[str] = G.BOX,
    srid: str | int = LON_LAT,
    output: str = "geom",
) -> DataFrame:
    """Build closed rectangles from four bounding box columns. ``srid`` is an integer or a column."""
    return with_columns(df, **{output: G.rectangle(*box, srid)})


def buffer_points(
    df: DataFrame,
    radius_metres: float,
    segments: int = 64,
    point: str = "geom",
    output: str = "circle",
) -> DataFrame:
    """Add a geodesic buffer polygon around each lon/lat point, with vertices running clockwise from north."""
    centre = G.first_vertex(point)
    bearing = f"(_step % {segments}) * 360D / {segments}"
    vertex = G.vertex(
        *G.destination(f"{centre}.x", f"{centre}.y", bearing, double(radius_metres))
    )
    parts = f"array(array(transform(sequence(0, {segments}), _step -> {vertex})))"
    return with_columns(
        df, **{output: G.geometry("'POLYGON'", LON_LAT, parts, f"{centre} IS NOT NULL")}
    )


def explode_vertices(df: DataFrame, geom: str = "geom") -> DataFrame:
    """Return one row per vertex, with 1-based ``line_no`` and ``vertex_no`` and coordinates ``x`` and ``y``."""
    other_cols = [quoted(name) for name in df.columns if name != geom]
    lines = df.selectExpr(
        *other_cols, f"posexplode(flatten({geom}.parts)) AS (_line_at, _line)"
    )
    vertices = lines.selectExpr(
        *other_cols, "_line_at", "posexplode(_line) AS (_vertex_at, _vertex)"
    )
    return vertices.selectExpr(
        *other_cols,
        "_line_at + 1 AS line_no",
        "_vertex_at + 1 AS vertex_no",
        "_vertex.*",
    )


def explode_edges(df: DataFrame, geom: str = "geom") -> DataFrame:
    """Return one row per edge of every line or ring, with ``line_no``, ``edge_no`` and endpoints ``x1, y1, x2, y2``."""
    other_cols = [quoted(name) for name in df.columns if name != geom]
    lines = df.selectExpr(
        *other_cols, f"posexplode(flatten({geom}.parts)) AS (line_no, _line)"
    )
    endpoints_sql = ", ".join(
        f"slice(_line, {start}, greatest(size(_line) - 1, 0))" for start in (1, 2)
    )
    edges = lines.selectExpr(
        *other_cols,
        "line_no",
        f"posexplode(arrays_zip({endpoints_sql})) AS (edge_no, _ends)",
    )
    coordinates = (
        f"_ends.`{end}`.{axis} AS {axis}{end + 1}" for end in (0, 1) for axis in "xy"
    )
    return edges.selectExpr(*other_cols, "line_no", "edge_no", *coordinates)
