"""Shared helpers for reading, parsing, reprojecting and indexing the input layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landlattice.execution import (
    with_columns,
    repartition_for_compute,
    limit_geometry_batches,
)
from landlattice.functions.projection import LON_LAT, STATE_GRID
from landlattice.operators.features import filter_name_like
from landlattice.operators.geometry import geometry_from_wkt, points_from_wkt, reproject
from landlattice.operators.grid import CELL_SIZE_DEGREES, CELL_SIZE_METRES, GridIndex
from landlattice.operators.polygon_index import index_polygons
from landlattice.sources.datasets import DATASETS, read_dataset

# H3 resolutions: cells about 350 m across for points, roads and localities, and 2.5 km for flood extents.
FINE_RESOLUTION = 9
COARSE_RESOLUTION = 7

# Default filters for jobs that target a specific locality or road.
DEFAULT_LOCALITY_PATTERN = "%box hill%"
DEFAULT_ROAD_NAME = "ELGAR ROAD"

# Tolerance for treating distances as equal, and the submerged length a road must exceed to count as flooded.
DISTANCE_TIE_M = 1e-6
MIN_FLOODED_LENGTH_M = 1e-3

ADDRESS_COLUMNS = (
    "ufi",
    "pfi",
    "property_pfi",
    "ezi_address",
    "locality_name",
    "postcode",
)
ROAD_COLUMNS = (
    "ufi",
    "pfi",
    "ftype_code",
    "ezi_rdname",
    "left_loc",
    "right_loc",
    "from_ufi",
    "to_ufi",
)
XY = ("x", "y")


def with_coordinates(df: DataFrame, srid: int = LON_LAT) -> DataFrame:
    """Replace a point layer's WKT with ``lon`` and ``lat``, or ``x`` and ``y`` in metres; null if invalid."""
    coordinate_columns = ("lon", "lat") if srid == LON_LAT else XY
    return points_from_wkt(df, "geometry", STATE_GRID, srid, coordinate_columns).drop(
        "geometry"
    )


def with_geometry(df: DataFrame, layer: str, srid: int = LON_LAT) -> DataFrame:
    """Replace a layer's WKT with a parsed ``geom`` column in ``srid``; null if invalid."""
    limit_geometry_batches(df.sparkSession)
    dataset = DATASETS[layer]
    parsed_df = geometry_from_wkt(df, "geometry", dataset.srid, dataset.kinds).drop(
        "geometry"
    )
    return (
        parsed_df
        if srid == dataset.srid
        else reproject(parsed_df, srid, from_srid=dataset.srid)
    )


def read_valid_points(
    spark: SparkSession, data_dir: str, layer: str, srid: int = LON_LAT
) -> DataFrame:
    points = with_coordinates(read_dataset(spark, data_dir, layer), srid)
    return points.where(f"{points.columns[-1]} IS NOT NULL")


def read_valid_geometries(
    spark: SparkSession, data_dir: str, layer: str, srid: int = LON_LAT
) -> DataFrame:
    return with_geometry(read_dataset(spark, data_dir, layer), layer, srid).where(
        "geom IS NOT NULL"
    )


def read_matching_localities(
    spark: SparkSession, data_dir: str, pattern: str
) -> DataFrame:
    localities = filter_name_like(
        read_valid_geometries(spark, data_dir, "localities"), "locality", pattern
    )
    return localities.selectExpr("ufi AS locality_ufi", "locality", "geom")


def read_infra_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_valid_points(spark, data_dir, "road_infra").select(
        "ufi", "pfi", "ftype_code", "lon", "lat"
    )


def build_grid_index(polygons: DataFrame, srid: int = LON_LAT) -> GridIndex:
    return index_polygons(
        polygons, CELL_SIZE_DEGREES if srid == LON_LAT else CELL_SIZE_METRES
    )


def build_locality_index(spark: SparkSession, data_dir: str) -> GridIndex:
    """Index valid localities in state grid metres, with a cell size suited to raster tile joins."""
    localities = read_valid_geometries(spark, data_dir, "localities", STATE_GRID)
    return index_polygons(
        localities.select("ufi", "locality", "geom"), 2 * CELL_SIZE_METRES
    )


def build_flood_index(
    spark: SparkSession, data_dir: str, *extra_columns: str, srid: int = LON_LAT
) -> GridIndex:
    """Index valid flood extents with their ``feature_id`` and any extra columns, which should hold small values."""
    return build_grid_index(
        read_valid_geometries(spark, data_dir, "flood_extents", srid).select(
            "feature_id", *extra_columns, "geom"
        ),
        srid,
    )


def build_distinct_flood_index(
    spark: SparkSession, data_dir: str, srid: int = LON_LAT
) -> GridIndex:
    """Index deduplicated flood geometries by ``outline`` hash, for jobs that only check if a location ever flooded."""
    geometries = (
        read_dataset(spark, data_dir, "flood_extents").select("geometry").distinct()
    )
    keyed_df = repartition_for_compute(
        with_columns(geometries, outline="unhex(sha2(geometry, 256))"), "outline"
    )
    return build_grid_index(with_geometry(keyed_df, "flood_extents", srid), srid)
