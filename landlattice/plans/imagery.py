"""Satellite imagery jobs: composites, NDVI, water detection, land cover classification and export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from landlattice.execution import with_columns, materialize, aggregate_by
from landlattice.functions.projection import LON_LAT, STATE_GRID, convert_xy
from landlattice.operators import landcover, raster
from landlattice.operators.hexgrid import index_points
from landlattice.operators.patches import connected_patches
from landlattice.operators.raster import CLEAR_CLASSES, COLOUR_BANDS, SPECTRAL_BANDS
from landlattice.operators.warp import warp_to_map_tiles
from landlattice.operators.zonal import sample_pixels_at_points, join_pixels_in_polygons
from landlattice.plans.inputs import (
    FINE_RESOLUTION,
    XY,
    build_locality_index,
    read_valid_points,
)
from landlattice.sources.datasets import read_dataset
from landlattice.sources.geotiff import decode_tiles, export_rasters
from landlattice.sources.tables import DEFAULT_NAMESPACE, Namespace, register_view

PIXEL_KEY = ("scene_id", "pixel_row", "pixel_col")

_LOCATION_WINDOW = f"PARTITION BY {', '.join(raster.LOCATION_KEY)}"
_MASKED_NDVI_BANDS = ("red", "nir", "scl")
_ALL_BANDS = (*SPECTRAL_BANDS, "scl")


def _read_complete_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return raster.filter_complete_tiles(read_dataset(spark, data_dir, "band_tiles"))


def _read_aligned_tiles(
    spark: SparkSession, data_dir: str, bands: Sequence[str] = _MASKED_NDVI_BANDS
) -> DataFrame:
    return raster.join_bands(_read_complete_tiles(spark, data_dir), bands)


def _compute_masked_ndvi(pixels: DataFrame) -> DataFrame:
    return raster.with_ndvi(raster.filter_clear_pixels(pixels))


def _read_clear_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _compute_masked_ndvi(
        raster.partition_pixels_by_location(
            _read_aligned_tiles(spark, data_dir), _MASKED_NDVI_BANDS
        )
    )


def _read_spectral_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return raster.deduplicate_tiles(
        raster.select_bands(_read_complete_tiles(spark, data_dir), SPECTRAL_BANDS)
    )


def band_alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each tile position has all four spectral bands, complete and aligned to the same grid."""
    return raster.build_alignment_report(
        read_dataset(spark, data_dir, "band_tiles"), SPECTRAL_BANDS
    )


def true_colour_composite(
    spark: SparkSession, data_dir: str, view: str = "true_colour_stack"
) -> DataFrame:
    """Scale the RGB bands to 0..1 using one range per scene, and register ``view`` with them as an ``rgb`` array."""
    scaled = raster.normalize_bands(
        _read_complete_tiles(spark, data_dir), COLOUR_BANDS
    ).select(*PIXEL_KEY, *COLOUR_BANDS)
    register_view(
        raster.stack_bands(scaled, COLOUR_BANDS, "rgb").select(*PIXEL_KEY, "rgb"), view
    )
    return scaled


def ndvi_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NDVI for every pixel, without cloud masking."""
    bands = ("red", "nir")
    pixels = raster.raster_to_pixels(_read_aligned_tiles(spark, data_dir, bands), bands)
    return raster.with_ndvi(pixels).select(*PIXEL_KEY, *XY, "ndvi")


def mask_cloud_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each red-band pixel with its scene class, setting the value to null for cloud, shadow or nodata."""
    tiles = raster.join_bands(
        _read_complete_tiles(spark, data_dir), ["red"], optional=["scl"]
    )
    pixels = raster.raster_to_pixels(tiles, ["red", "scl"])
    return raster.mask_pixels(
        pixels, "red", f"red > 0 AND scl IN {CLEAR_CLASSES}"
    ).select(*PIXEL_KEY, *XY, "scl", "red")


def export_band_geotiffs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Export the colour bands as GeoTIFF files listed in ``geotiff_manifest``, then read back and summarise them."""
    tables = Namespace(spark, namespace)
    tiles = raster.select_bands(_read_complete_tiles(spark, data_dir), COLOUR_BANDS)
    manifest = tables.overwrite_table(
        "geotiff_manifest",
        export_rasters(tiles, output_dir or tables.folder("geotiffs"), STATE_GRID),
    )
    exported_pixels = raster.raster_to_pixels(
        decode_tiles(manifest.select("scene_id", "band", "name", "path", "length")),
        ["cells"],
    )
    return aggregate_by(
        exported_pixels,
        ["scene_id", "band"],
        pixels="count(cells)",
        total="coalesce(sum(bigint(cells)), 0)",
        mean_x="sum(cells * x) / sum(cells)",
        mean_y="sum(cells * y) / sum(cells)",
        files="count_if(pixel_row = 0 AND pixel_col = 0)",
    )


def zonal_ndvi_by_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zonal NDVI statistics over clear pixels, per locality and scene."""
    pixels = _compute_masked_ndvi(
        join_pixels_in_polygons(
            _read_aligned_tiles(spark, data_dir),
            build_locality_index(spark, data_dir),
            _MASKED_NDVI_BANDS,
        )
    )
    agg_exprs = {
        "pixels": "count(1)",
        "mean_ndvi": "avg(ndvi)",
        "min_ndvi": "min(ndvi)",
        "max_ndvi": "max(ndvi)",
    }
    return aggregate_by(pixels, ["ufi", "locality", "scene_id"], **agg_exprs)


def ndvi_at_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample NDVI at each address from every scene with a clear pixel at that location."""
    addresses = (
        read_valid_points(spark, data_dir, "addresses", STATE_GRID)
        .select("ufi", *XY)
        .distinct()
    )
    pixels = _compute_masked_ndvi(
        sample_pixels_at_points(
            addresses, _read_aligned_tiles(spark, data_dir), _MASKED_NDVI_BANDS
        )
    )
    return pixels.select(
        "ufi", "scene_id", "sensed_at", "pixel_row", "pixel_col", "ndvi"
    )


def ndvi_by_hex_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean NDVI per fine-resolution hex cell and month, for joining with indexed vector layers."""
    lon, lat = convert_xy(*XY, STATE_GRID, LON_LAT)
    tiles = with_columns(
        _read_aligned_tiles(spark, data_dir),
        month_start="trunc(date(sensed_at), 'MONTH')",
    )
    pixels = with_columns(
        _compute_masked_ndvi(raster.raster_to_pixels(tiles, _MASKED_NDVI_BANDS)),
        lon=lon,
        lat=lat,
    )
    return aggregate_by(
        index_points(pixels, FINE_RESOLUTION, output="cellid"),
        ["cellid", "month_start"],
        scenes="int(count(DISTINCT scene_id))",
        pixels="count(1)",
        mean_ndvi="avg(ndvi)",
    )


def ndvi_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the NDVI change between the first and last clear observation of each location."""
    deduplicated = aggregate_by(
        _read_clear_observations(spark, data_dir),
        [*raster.LOCATION_KEY, "sensed_at"],
        ndvi="min_by(ndvi, view_no)",
    )
    location_stats = aggregate_by(
        deduplicated,
        raster.LOCATION_KEY,
        views="int(count(1))",
        first_at="min(sensed_at)",
        last_at="max(sensed_at)",
        first_ndvi="min_by(ndvi, sensed_at)",
        last_ndvi="max_by(ndvi, sensed_at)",
    )
    return with_columns(
        location_stats.where("views > 1"), ndvi_change="last_ndvi - first_ndvi"
    ).drop("spot", "strip")


def cloud_free_mosaic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a median composite of clear observations across all scenes and compute NDVI from the band medians."""
    window_spec = f"{_LOCATION_WINDOW} ORDER BY spot"
    unbounded_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    medians = _read_clear_observations(spark, data_dir).selectExpr(
        *XY,
        f"int(count(1) {unbounded_window}) AS views",
        f"percentile(red, 0.5D) {unbounded_window} AS red",
        f"percentile(nir, 0.5D) {unbounded_window} AS nir",
        f"row_number() OVER ({window_spec}) AS place",
    )
    return raster.with_ndvi(medians.where("place = 1").drop("place"))


def band_overviews(
    spark: SparkSession, data_dir: str, factors: Sequence[int] = (4, 16, 64)
) -> DataFrame:
    """Build downsampled overviews of each spectral band for display at low zoom levels."""
    return raster.build_overviews(_read_spectral_tiles(spark, data_dir), factors)


def approx_band_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 2nd, 50th and 98th percentiles per scene and band, for a contrast stretch robust to outliers."""
    return raster.estimate_band_percentiles(
        _read_spectral_tiles(spark, data_dir),
        {"p02": 0.02, "p50": 0.5, "p98": 0.98},
        rank_error=0.0049,
    )


def warp_scenes_to_map_tiles(
    spark: SparkSession, data_dir: str, band: str = "red", zoom: int = 14
) -> DataFrame:
    """Resample one band of each scene onto web map tiles for use as a basemap overlay."""
    tiles = raster.deduplicate_tiles(
        raster.select_bands(_read_complete_tiles(spark, data_dir), [band])
    )
    return warp_to_map_tiles(tiles, STATE_GRID, zoom).withColumnRenamed("value", band)


def water_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each scene's connected components of open water: clear pixels with lower NIR than red reflectance."""
    is_water = f"nir[at] < red[at] AND nir[at] > 0 AND scl[at] IN {CLEAR_CLASSES}"
    tiles = with_columns(
        _read_aligned_tiles(spark, data_dir),
        water=f"filter(sequence(0, width * height - 1), at -> {is_water})",
    )
    return connected_patches(tiles, "water")


def _extract_spectral_pixels(tiles: DataFrame) -> DataFrame:
    return raster.filter_clear_pixels(raster.raster_to_pixels(tiles, _ALL_BANDS)).where(
        "blue > 0 AND green > 0"
    )


def land_cover_clusters(
    spark: SparkSession,
    data_dir: str,
    clusters: int = 5,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Cluster clear pixels into land cover types with k-means, writing the centroids to ``land_cover_centres``."""
    pixels = _extract_spectral_pixels(
        materialize(_read_aligned_tiles(spark, data_dir, _ALL_BANDS))
    )
    centroids = landcover.fit_kmeans(pixels, SPECTRAL_BANDS, clusters)
    Namespace(spark, namespace).overwrite_table(
        "land_cover_centres",
        landcover.build_model_table(spark, centroids, SPECTRAL_BANDS),
    )
    return landcover.classify_pixels(
        pixels, centroids, SPECTRAL_BANDS, "cluster_id"
    ).select(*PIXEL_KEY, "cluster_id")


def classify_land_cover(
    spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Train on the provider's scene classes for two thirds of the tiles, and predict them for the held-out third.

    The model is written to ``land_cover_model``, and the confusion matrix for the held-out tiles to
    ``land_cover_confusion``.
    """
    tables = Namespace(spark, namespace)
    is_held_out = "(tile_row + tile_col) % 3 = 1"
    train_tiles, test_tiles = (
        _read_aligned_tiles(spark, data_dir, _ALL_BANDS).where(predicate)
        for predicate in (f"NOT {is_held_out}", is_held_out)
    )
    model = tables.overwrite_table(
        "land_cover_model",
        landcover.compute_class_means(
            _extract_spectral_pixels(train_tiles), "scl", SPECTRAL_BANDS
        ),
    )

    # Fall back to the first class for every pixel when there is no training data.
    centroids = landcover.collect_centres(model, SPECTRAL_BANDS) or {
        CLEAR_CLASSES[0]: ()
    }
    predictions = landcover.classify_pixels(
        _extract_spectral_pixels(test_tiles), centroids, SPECTRAL_BANDS, "predicted"
    )
    predictions = predictions.selectExpr(*PIXEL_KEY, "scl AS label", "predicted")
    tables.overwrite_table(
        "land_cover_confusion",
        aggregate_by(predictions, ["label", "predicted"], pixels="count(1)"),
    )
    return predictions
