"""Satellite catalog jobs: geocode place names to bounding boxes, search for scenes, and build pixel tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landlattice.execution import (
    run_concurrently,
    with_columns,
    broadcast_if_small,
    materialize,
    materialize_with_stats,
    aggregate_by,
    estimate_shuffle_partitions,
)
from landlattice.functions.geometry import BOX
from landlattice.functions.projection import STATE_GRID
from landlattice.functions.sql import double
from landlattice.operators.features import union_tables
from landlattice.operators.geocoding import geocode
from landlattice.operators.geometry import bounds_to_polygons, geometry_to_wkt
from landlattice.operators.places import look_up_places, place_boxes
from landlattice.operators.raster import (
    BAND_CODES,
    COLOUR_BANDS,
    build_alignment_report,
    join_bands,
    raster_to_pixels,
    select_bands,
    filter_complete_tiles,
    with_ndvi,
)
from landlattice.operators.scene_cover import cover_with_scenes
from landlattice.operators.scenes import (
    SceneFilter,
    get_latest_scenes,
    get_scene_band_assets,
    join_scenes_to_places,
)
from landlattice.sources.datasets import read_dataset
from landlattice.sources.geotiff import export_rasters, ingest_bands
from landlattice.sources.stac import (
    current_scenes,
    parse_scene_items,
    get_rejected_items,
    with_footprints,
)
from landlattice.sources.tables import DEFAULT_NAMESPACE, Namespace

LOW_CLOUD_PERCENT = 10.0
DEFAULT_SEARCH = SceneFilter(
    first_day=date(2023, 1, 1), last_day=date(2023, 1, 31), max_cloud=LOW_CLOUD_PERCENT
)

_FOUR_BANDS = (*COLOUR_BANDS, "nir")

# Large scenes are written in square blocks with this many tiles per side.
_TILES_PER_SQUARE = 16


def _read_matching_scenes(
    spark: SparkSession, data_dir: str, wanted: SceneFilter
) -> DataFrame:
    return wanted.apply(
        current_scenes(parse_scene_items(read_dataset(spark, data_dir, "scene_items")))
    )


def _read_place_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    return place_boxes(read_dataset(spark, data_dir, "gazetteer"))


def load_scene_catalog(
    spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Write each catalog item's latest valid version to ``scenes``, and rejected items to ``rejected_scene_items``."""
    items = parse_scene_items(read_dataset(spark, data_dir, "scene_items"))
    items = materialize(
        with_columns(items, item_json="IF(problem IS NULL, NULL, item_json)")
    )
    scenes = geometry_to_wkt(
        bounds_to_polygons(current_scenes(items)), "footprint"
    ).drop("geom")
    written_tables = Namespace(spark, namespace).overwrite_tables(
        {"scenes": scenes, "rejected_scene_items": get_rejected_items(items)}
    )
    bands_expr = (
        "coalesce(array_join(sort_array(array_distinct(map_keys(assets))), ','), '')"
    )
    return with_columns(written_tables["scenes"], bands=bands_expr).drop(
        "assets", "footprint"
    )


def place_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city with the bounding box of its top-ranked gazetteer name match, or nulls if unmatched."""
    cities = read_dataset(spark, data_dir, "cities").select("ucl_code11", "ucl_name11")
    return look_up_places(
        cities, "ucl_name11", read_dataset(spark, data_dir, "gazetteer")
    )


def geocode_free_text(
    spark: SparkSession,
    data_dir: str,
    min_score: float = 0.5,
    search: str | None = None,
) -> DataFrame:
    """Fuzzy-match each city name, or one ``search`` string, to a gazetteer bounding box (nulls if unmatched).

    Matching tolerates differences in case, accents and word order, minor misspellings, and a trailing
    ", State, Country". To geocode your own table of queries, call ``operators.geocoding.geocode``.
    """
    if search is None:
        queries = read_dataset(spark, data_dir, "cities").select(
            "ucl_code11", "ucl_name11"
        )
    else:
        queries = spark.sql("SELECT :search AS search", {"search": search})
    return geocode(
        queries,
        queries.columns[-1],
        read_dataset(spark, data_dir, "gazetteer"),
        min_score,
    )


def search_scenes(
    spark: SparkSession, data_dir: str, wanted: SceneFilter = DEFAULT_SEARCH
) -> DataFrame:
    """For each gazetteer entry, return all intersecting scenes that match the filter."""
    scenes = _read_matching_scenes(spark, data_dir, wanted).select(
        "scene_id", "sensed_at", "cloud_cover", *BOX
    )
    return join_scenes_to_places(_read_place_boxes(spark, data_dir), scenes)


def first_scene_band_assets(
    spark: SparkSession, data_dir: str, wanted: SceneFilter = DEFAULT_SEARCH
) -> DataFrame:
    """Return the RGB and near-infrared band assets of the latest matching scene for each gazetteer entry."""
    scenes = _read_matching_scenes(spark, data_dir, wanted).select(
        "scene_id", "sensed_at", "assets", *BOX
    )
    band_codes = [BAND_CODES[band] for band in _FOUR_BANDS]
    assets = get_scene_band_assets(
        get_latest_scenes(_read_place_boxes(spark, data_dir), scenes), band_codes
    )
    return assets.select("place_id", "band", "scene_id", "sensed_at", "href")


def cover_places_with_scenes(
    spark: SparkSession, data_dir: str, wanted: SceneFilter = DEFAULT_SEARCH
) -> DataFrame:
    """Select a small set of matching scenes to cover each gazetteer bounding box, and report the uncovered fraction."""
    items = with_footprints(
        parse_scene_items(read_dataset(spark, data_dir, "scene_items"))
    )
    return cover_with_scenes(
        _read_place_boxes(spark, data_dir),
        wanted.apply(current_scenes(items, "footprint")),
    )


def scene_coverage_by_month(
    spark: SparkSession, data_dir: str, wanted: SceneFilter = SceneFilter()
) -> DataFrame:
    """Return the scene count, low-cloud scene count and least cloudy scene for each place and month."""
    age_expr = "timestampdiff(MICROSECOND, sensed_at, TIMESTAMP_NTZ '1970-01-01')"
    footprint_stats = aggregate_by(
        with_columns(
            _read_matching_scenes(spark, data_dir, wanted),
            month_start="trunc(date(sensed_at), 'MONTH')",
        ),
        ["month_start", *BOX],
        scenes="count(1)",
        low_cloud_scenes=f"count_if(cloud_cover < {double(LOW_CLOUD_PERCENT)})",
        best=f"min(struct(cloud_cover IS NULL AS is_unknown, cloud_cover, {age_expr} AS age, scene_id))",
    )
    return aggregate_by(
        join_scenes_to_places(_read_place_boxes(spark, data_dir), footprint_stats),
        ["place_id", "month_start"],
        scenes="sum(scenes)",
        low_cloud_scenes="sum(low_cloud_scenes)",
        best_scene_id="min(best).scene_id",
        best_cloud_cover="min(best).cloud_cover",
    )


def place_to_pixel_table(
    spark: SparkSession,
    data_dir: str,
    wanted: SceneFilter = DEFAULT_SEARCH,
    namespace: str | None = None,
) -> DataFrame:
    """Geocode each city, select its latest matching scene, and write those scenes' RGB pixels to ``raster_data``.

    The job fails if that table already exists, so it uses a new namespace unless ``namespace`` is given. Unknown
    places, places with no matching scene and band alignment problems are written to ``imagery_problems``.
    """
    tables = Namespace.named_or_new(spark, namespace)
    tables.require_absent("raster_data")
    cities, scenes = run_concurrently(
        spark,
        lambda: materialize(place_bounds(spark, data_dir)),
        lambda: materialize(
            _read_matching_scenes(spark, data_dir, wanted).select(
                "scene_id", "sensed_at", "assets", *BOX
            )
        ),
    )
    latest_scenes = materialize(
        get_latest_scenes(
            cities.where("place_id IS NOT NULL").select("place_id", *BOX).distinct(),
            scenes,
        )
    )

    join_keys = ["scene_id", "band", "href"]
    band_files = (
        get_scene_band_assets(
            latest_scenes, [BAND_CODES[band] for band in COLOUR_BANDS]
        )
        .select(*join_keys)
        .distinct()
    )
    # Materialize the selected tiles: the pixels and the report both use them, and they are a small part of the scan.
    selected = read_dataset(spark, data_dir, "band_tiles").join(
        broadcast_if_small(band_files), join_keys, "left_semi"
    )
    selected = materialize_with_stats(
        selected, area=f"sum(array_size(pixels)) / {len(COLOUR_BANDS)}"
    )
    tiles = selected.df
    num_partitions = estimate_shuffle_partitions(spark, selected.figures["area"])

    # Repartition by scene and block to avoid a small file per task per scene. Each task sorts all the pixels it writes.
    block_keys = (
        F.expr(f"tile_{axis} div {_TILES_PER_SQUARE}") for axis in ("row", "col")
    )
    partitioned_tiles = join_bands(
        filter_complete_tiles(tiles), COLOUR_BANDS
    ).repartition(num_partitions, "scene_id", *block_keys)
    pixels = raster_to_pixels(partitioned_tiles, COLOUR_BANDS).select(
        "scene_id", "pixel_row", "pixel_col", "x", "y", *COLOUR_BANDS
    )

    unmatched_cities = cities.join(
        latest_scenes.select("place_id").hint("merge"), "place_id", "left_anti"
    )
    invalid_tiles = build_alignment_report(tiles, COLOUR_BANDS).where("status != 'ok'")
    problems = union_tables(
        [
            unmatched_cities.selectExpr(
                "ucl_name11 AS subject",
                "IF(place_id IS NULL, 'unknown_place', 'no_scene') AS problem",
            ),
            invalid_tiles.selectExpr(
                "concat_ws('/', scene_id, tile_row, tile_col) AS subject",
                "status AS problem",
            ),
        ]
    )
    pixel_table, _ = run_concurrently(
        spark,
        lambda: tables.create_table("raster_data", pixels, partition_by=["scene_id"]),
        lambda: tables.overwrite_table("imagery_problems", problems),
    )
    return pixel_table.select(*pixels.columns)


def publish_band_pixels(
    tables: Namespace, assets: DataFrame, manifest: DataFrame | None = None
) -> DataFrame:
    """Load the RGB and near-infrared files referenced by ``assets``, and write the pixels that have all four bands.

    See ``ingest_bands`` for the arguments. Pixels are written to ``scene_pixels`` with their source files' ``srid``
    and their NDVI. Scenes with a missing asset, or a missing or unreadable file, are skipped. Those scenes, and
    tiles whose bands differ in grid or CRS, are written to ``scene_band_problems``.
    """
    tiles, unreadable_files = ingest_bands(assets, manifest)
    missing_assets = with_columns(
        assets.where("href IS NULL"), problem="'the item has no such asset'"
    )
    failures = union_tables(
        df.selectExpr("scene_id", "band AS part", "problem")
        for df in (missing_assets, unreadable_files)
    )
    failures = broadcast_if_small(failures.distinct())
    tiles = tiles.join(failures, "scene_id", "left_anti")
    misaligned_tiles = (
        build_alignment_report(tiles, _FOUR_BANDS)
        .where("grids > 1")
        .selectExpr(
            "scene_id",
            "concat_ws('/', tile_row, tile_col) AS part",
            "'the bands differ in grid or system' AS problem",
        )
    )
    pixels = raster_to_pixels(join_bands(tiles, _FOUR_BANDS), _FOUR_BANDS).where(
        f"least({', '.join(_FOUR_BANDS)}) > 0"
    )
    pixels = with_ndvi(pixels).select(
        "scene_id", "pixel_row", "pixel_col", "srid", "x", "y", *_FOUR_BANDS, "ndvi"
    )
    written_tables = tables.overwrite_tables(
        {
            "scene_pixels": pixels,
            "scene_band_problems": union_tables([failures, misaligned_tiles]),
        }
    )
    return written_tables["scene_pixels"]


def scene_search_to_band_pixels(
    spark: SparkSession,
    data_dir: str,
    wanted: SceneFilter = DEFAULT_SEARCH,
    namespace: str | None = None,
) -> DataFrame:
    """Select the latest matching scene for each gazetteer entry, and publish the pixels from its GeoTIFF band files.

    The files are first exported from ``band_tiles`` and listed in the ``band_files`` manifest. ``publish_band_pixels``
    opens only the selected scenes' files. Entries with no matching scene are written to ``places_without_scene``.
    """
    tables = Namespace.named_or_new(spark, namespace)
    tiles = select_bands(
        filter_complete_tiles(read_dataset(spark, data_dir, "band_tiles")), _FOUR_BANDS
    )
    manifest, assets = run_concurrently(
        spark,
        lambda: tables.overwrite_table(
            "band_files", export_rasters(tiles, tables.folder("bands"), STATE_GRID)
        ),
        lambda: materialize(first_scene_band_assets(spark, data_dir, wanted)),
    )
    unmatched_places = _read_place_boxes(spark, data_dir).join(
        assets.hint("merge"), "place_id", "left_anti"
    )
    pixels, _ = run_concurrently(
        spark,
        lambda: publish_band_pixels(tables, assets, manifest),
        lambda: tables.overwrite_table("places_without_scene", unmatched_places),
    )
    return pixels
