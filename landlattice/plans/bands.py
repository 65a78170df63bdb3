"""Jobs for satellite bands as delivered by providers: in each scene's UTM zone and at multiple resolutions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landlattice.execution import with_columns, aggregate_by
from landlattice.functions.projection import KNOWN_SRIDS
from landlattice.operators.georeference import TileFrames
from landlattice.operators.hexgrid import index_points
from landlattice.operators.raster import (
    deduplicate_tiles,
    join_bands,
    select_bands,
    filter_complete_tiles,
    with_ndvi,
)
from landlattice.operators.regridding import CELL_COLUMNS, TargetGrid, regrid
from landlattice.operators.resampling import resample_onto
from landlattice.plans.inputs import FINE_RESOLUTION
from landlattice.sources.geotiff import ingest_band_folder
from landlattice.sources.tables import DEFAULT_NAMESPACE, Namespace

_PIXEL_KEY = ("scene_id", "pixel_row", "pixel_col")
_BANDS = ("red", "nir")


def georeference_band_folder(
    spark: SparkSession,
    folder: str,
    addresses: DataFrame,
    resolution: int = FINE_RESOLUTION,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Overwrite ``located_pixels`` with the pixels in a folder of band files that have red and near-infrared data.

    Each row has the pixel centre in the source CRS and in lon/lat, its H3 cell, its NDVI and the number of lon/lat
    ``addresses`` rows within the pixel. Files must follow the ``ingest_band_folder`` naming convention and may use any
    mix of UTM zones and other supported CRSs. Rejected files are listed in ``unlocated_band_files``.
    """
    tiles, rejected_files = ingest_band_folder(spark, folder, _BANDS, KNOWN_SRIDS)
    tile_frames = TileFrames(tiles)
    tiles_with_counts = tile_frames.count_points(
        join_bands(tiles, _BANDS), addresses, "addresses"
    )
    pixels = tile_frames.locate_pixels(tiles_with_counts, _BANDS, ["addresses"]).where(
        "red > 0 AND nir > 0"
    )
    ndvi_pixels = with_ndvi(pixels).select(
        *_PIXEL_KEY, "srid", "x", "y", "lon", "lat", "ndvi", "addresses"
    )
    indexed_pixels = index_points(ndvi_pixels, resolution).select(
        *ndvi_pixels.columns[:-2], "h3", "ndvi", "addresses"
    )
    tables = {
        "located_pixels": indexed_pixels,
        "unlocated_band_files": rejected_files.select("name", "problem"),
    }
    return Namespace(spark, namespace).overwrite_tables(tables)["located_pixels"]


def mosaic_band_folder(
    spark: SparkSession,
    folder: str,
    grid: TargetGrid,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Overwrite ``greenest_mosaic`` with a maximum-NDVI composite on ``grid`` of band files in any mix of UTM zones.

    For each cell, ``views`` counts the source pixels at its centre that have red and near-infrared data. The pixel
    with the highest NDVI is selected, with ties broken by lowest ``scene_id``. This avoids clouds, which have low NDVI.
    Values are not interpolated. Rejected files are listed in ``band_files_not_in_mosaic``, and rejected tiles in
    ``tiles_not_in_mosaic``.
    """
    tiles, rejected_files = ingest_band_folder(spark, folder, _BANDS, KNOWN_SRIDS)
    cells, rejected_tiles = regrid(
        join_bands(tiles, _BANDS), ["scene_id"], _BANDS, grid, "nearest"
    )
    observations = with_ndvi(cells.where("red > 0 AND nir > 0"))
    max_ndvi_expr = (
        "min(struct(-ndvi AS rank, scene_id, int(red) AS red, int(nir) AS nir, ndvi))"
    )
    composite = grid.with_middles(
        aggregate_by(observations, CELL_COLUMNS, views="count(1)", best=max_ndvi_expr)
    )
    tables = {
        "greenest_mosaic": composite.select(
            *CELL_COLUMNS, "x", "y", "views", "best.*"
        ).drop("rank"),
        "band_files_not_in_mosaic": rejected_files.select("name", "problem"),
        "tiles_not_in_mosaic": rejected_tiles,
    }
    return Namespace(spark, namespace).overwrite_tables(tables)["greenest_mosaic"]


def compute_multiresolution_ndvi(
    fine_red: DataFrame, coarse_nir: DataFrame, factor: float = 2
) -> DataFrame:
    """Compute NDVI per pixel of the complete red tiles, using a ``nir`` band with pixels ``factor`` times as wide.

    ``nir`` is interpolated bilinearly, without seams between tiles. ``ndvi`` is null where either band has no data,
    and is set to 0 when within rounding error of 0. Duplicate tiles are counted once.
    """
    red = deduplicate_tiles(filter_complete_tiles(fine_red)).withColumnRenamed(
        "pixels", "red"
    )
    pixels = with_ndvi(
        resample_onto(red, ["red"], filter_complete_tiles(coarse_nir), "nir", factor)
    )
    cleaned_pixels = with_columns(
        pixels,
        ndvi="CASE WHEN red = 0 THEN NULL WHEN abs(ndvi) <= 1e-9 THEN 0D ELSE ndvi END",
    )
    return cleaned_pixels.select(*_PIXEL_KEY, "x", "y", "red", "nir", "ndvi")


def compute_band_folder_ndvi(
    spark: SparkSession,
    folder: str,
    fine_band: str = "B04",
    coarse_band: str = "B8A",
    factor: float = 2,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Run ``compute_multiresolution_ndvi`` on a band folder. Corrupt files are listed in ``unreadable_band_files``."""
    tiles, rejected_files = ingest_band_folder(spark, folder, [fine_band, coarse_band])
    Namespace(spark, namespace).overwrite_table(
        "unreadable_band_files", rejected_files.select("name", "problem")
    )
    return compute_multiresolution_ndvi(
        select_bands(tiles, [fine_band]), select_bands(tiles, [coarse_band]), factor
    )
