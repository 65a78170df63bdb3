"""Jobs that process thematic GeoTIFF rasters, such as elevation and rainfall."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from landlattice.execution import (
    run_concurrently,
    with_columns,
    repartition_for_compute,
    materialize,
    aggregate_by,
)
from landlattice.functions.geometry import PLANE_BOX
from landlattice.functions.projection import (
    KNOWN_SRIDS,
    LON_LAT,
    NATIONAL_GRID,
    STATE_GRID,
    UNZONED_SRIDS,
)
from landlattice.functions.sql import double, is_in, quoted, text
from landlattice.operators.geometry import (
    bounds_to_polygons,
    geometry_to_wkt,
    reproject_positions,
)
from landlattice.operators.hexgrid import index_points
from landlattice.operators.places import place_boxes
from landlattice.operators.raster import TILE_BOX, TILE_SIZE, raster_to_pixels
from landlattice.operators.regridding import CELL_COLUMNS, TargetGrid, regrid
from landlattice.operators.zonal import join_pixels_in_polygons
from landlattice.plans.inputs import (
    FINE_RESOLUTION,
    build_locality_index,
    read_valid_geometries,
)
from landlattice.sources.datasets import read_dataset
from landlattice.sources.files import list_files, save_as_files
from landlattice.sources.folders import ScratchFolder
from landlattice.sources.geotiff import ingest_rasters, read_headers
from landlattice.sources.raster_windows import clip_rasters, crop_rasters
from landlattice.sources.tables import DEFAULT_NAMESPACE, Namespace

EQUAL_WEIGHTS = MappingProxyType({"elevation": 1.0, "rainfall": 1.0, "soil_depth": 1.0})

_IS_FIRST_TILE = "tile_row = 0 AND tile_col = 0"

# A data pack has one subfolder per theme.
_THEMED_FILE_NAME_EXPR = "concat(replace(theme, '/', '%2F'), '/', file_path)"
_THEME_FROM_NAME_EXPR = "replace(substring_index(name, '/', 1), '%2F', '/')"


@contextmanager
def _raster_folder(
    spark: SparkSession, data_dir: str, name: str = "file_path"
) -> Iterator[str]:
    """Stage the ``raster_files`` dataset in a temporary folder and yield its path."""
    with ScratchFolder(spark, "rasters") as staging_dir:
        files = with_columns(read_dataset(spark, data_dir, "raster_files"), name=name)
        yield save_as_files(files, "name", "content", staging_dir.path)


def _read_raster_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_compute(
        read_dataset(spark, data_dir, "raster_files").withColumnRenamed(
            "file_path", "name"
        ),
        "name",
    )


def compute_footprints(files: DataFrame) -> DataFrame:
    """Return each file's bounds and footprint in its native CRS, or a ``problem`` if it cannot be georeferenced."""
    extents = with_columns(
        read_headers(files),
        file_path="name",
        placed="problem IS NULL",
        **dict(zip(PLANE_BOX, TILE_BOX)),
    )
    footprints = geometry_to_wkt(
        bounds_to_polygons(extents, PLANE_BOX, "srid"), "geometry"
    )
    return footprints.select(
        "file_path",
        "placed",
        "srid",
        "width",
        "height",
        *PLANE_BOX,
        "geometry",
        "problem",
    )


def raster_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the extent of each file in ``raster_files`` from its header alone."""
    with _raster_folder(spark, data_dir) as folder:
        return materialize(
            compute_footprints(list_files(spark, folder)).drop("problem")
        )


def read_geotiff_folder(
    spark: SparkSession,
    folder: str,
    tile_size: int = TILE_SIZE,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Decode a folder of GeoTIFF files into tiles, recording failures in ``unreadable_rasters``."""
    tiles, unreadable = (
        df.withColumnRenamed("name", "file_path")
        for df in ingest_rasters(list_files(spark, folder), tile_size)
    )
    Namespace(spark, namespace).overwrite_table("unreadable_rasters", unreadable)
    return tiles.drop("file_width", "file_height", "low", "high")


def read_geotiff_tiles(
    spark: SparkSession,
    data_dir: str,
    tile_size: int = TILE_SIZE,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Run ``read_geotiff_folder`` on ``raster_files``."""
    with _raster_folder(spark, data_dir) as folder:
        return read_geotiff_folder(spark, folder, tile_size, namespace)


def crop_raster_folder(
    spark: SparkSession,
    folder: str,
    areas: DataFrame,
    namespace: str = DEFAULT_NAMESPACE,
    srids: Collection[int] = KNOWN_SRIDS,
) -> DataFrame:
    """Crop a folder of GeoTIFF files to each lon/lat bounding box, reading only the intersecting blocks.

    Files that are corrupt or whose SRID is not in ``srids`` are recorded in ``rasters_not_cropped``.
    """
    windows, _, rejects = crop_rasters(list_files(spark, folder), areas, srids)
    Namespace(spark, namespace).overwrite_table(
        "rasters_not_cropped", rejects.toDF("file_path", "problem")
    )
    return windows.withColumnRenamed("name", "file_path")


def crop_rasters_to_places(
    spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Run ``crop_raster_folder`` on ``raster_files`` using the gazetteer's bounding boxes."""
    places = place_boxes(read_dataset(spark, data_dir, "gazetteer"))
    with _raster_folder(spark, data_dir) as folder:
        return crop_raster_folder(spark, folder, places, namespace, UNZONED_SRIDS)


def clip_raster_folder(
    spark: SparkSession,
    folder: str,
    polygons: DataFrame,
    namespace: str = DEFAULT_NAMESPACE,
    srids: Collection[int] = KNOWN_SRIDS,
) -> DataFrame:
    """Return the cells of a folder of GeoTIFF files inside each lon/lat polygon, reading only the blocks around it.

    Files that are corrupt or whose SRID is not in ``srids`` are recorded in ``rasters_not_clipped``.
    """
    cells, rejects = clip_rasters(list_files(spark, folder), polygons, srids)
    Namespace(spark, namespace).overwrite_table(
        "rasters_not_clipped", rejects.toDF("file_path", "problem")
    )
    return cells.withColumnRenamed("name", "file_path")


def clip_rasters_to_floods(
    spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Run ``clip_raster_folder`` on ``raster_files`` using the flood extent polygons."""
    floods = read_valid_geometries(spark, data_dir, "flood_extents").select(
        "feature_id", "geom"
    )
    with _raster_folder(spark, data_dir) as folder:
        return clip_raster_folder(spark, folder, floods, namespace, UNZONED_SRIDS)


def regrid_raster_folder(
    spark: SparkSession,
    folder: str,
    grid: TargetGrid,
    method: str = "bilinear",
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Resample GeoTIFF files (one subfolder per theme) onto a common grid and write ``regridded_themes``.

    Themes can then be compared cell by cell, regardless of source CRS and resolution. Where several ``files`` of a
    theme overlap, ``value`` is their mean. Files that are corrupt, have an unknown CRS or cannot be fully mapped
    onto the grid are recorded in ``rasters_not_regridded``.
    """
    tiles, unreadable = ingest_rasters(list_files(spark, folder), srids=KNOWN_SRIDS)
    cells, unmapped_tiles = regrid(tiles, ["name"], ["cells"], grid, method)
    merged = aggregate_by(
        with_columns(cells, theme=_THEME_FROM_NAME_EXPR),
        ["theme", *CELL_COLUMNS],
        files="count(1)",
        value="avg(cells)",
    )
    regrid_errors = aggregate_by(
        unmapped_tiles,
        ["name"],
        problem="count(1) || ' tiles have no place on the grid'",
    )
    output_dfs = {
        "regridded_themes": grid.with_middles(merged).select(
            "theme", *CELL_COLUMNS, "x", "y", "files", "value"
        ),
        "rasters_not_regridded": unreadable.select("name", "problem").union(
            regrid_errors
        ),
    }
    return Namespace(spark, namespace).overwrite_tables(output_dfs)["regridded_themes"]


def regrid_data_pack(
    spark: SparkSession,
    data_dir: str,
    srid: int = NATIONAL_GRID,
    cell_size: float = 100.0,
    method: str = "bilinear",
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Run ``regrid_raster_folder`` on ``raster_files``, using equal-area cells of one hectare by default."""
    with _raster_folder(spark, data_dir, _THEMED_FILE_NAME_EXPR) as folder:
        return regrid_raster_folder(
            spark, folder, TargetGrid(srid, cell_size), method, namespace
        )


def raster_folder_to_hex_grid(
    spark: SparkSession,
    folder: str,
    resolution: int = FINE_RESOLUTION,
    namespace: str = DEFAULT_NAMESPACE,
    srids: Collection[int] = KNOWN_SRIDS,
) -> DataFrame:
    """Aggregate GeoTIFF files (one subfolder per theme) by hex cell and theme, and write ``hex_grid_themes``.

    Each raster cell is counted once, in the hex cell containing its centre, regardless of source CRS.
    Files that are corrupt or whose SRID is not in ``srids`` are recorded in ``rasters_off_the_grid``.
    """
    tables = Namespace(spark, namespace)
    tiles, unreadable = ingest_rasters(list_files(spark, folder), srids=srids)
    samples = raster_to_pixels(tiles, ["cells"]).where("cells IS NOT NULL")
    reprojected = reproject_positions(
        samples, "srid", LON_LAT, among=tiles.selectExpr("collect_set(srid)").first()[0]
    )
    points = reprojected.selectExpr("name", "cells AS value", "lon", "lat")
    stats_by_file = aggregate_by(
        index_points(points, resolution, output="cellid").where("cellid IS NOT NULL"),
        ["cellid", "name"],
        samples="count(1)",
        low="min(value)",
        high="max(value)",
        total="sum(value)",
    )
    stats_by_theme = aggregate_by(
        with_columns(stats_by_file, theme=_THEME_FROM_NAME_EXPR),
        ["cellid", "theme"],
        files="count(1)",
        samples="sum(samples)",
        min_value="min(low)",
        max_value="max(high)",
        mean_value="sum(total) / sum(samples)",
    )
    return tables.overwrite_tables(
        {"hex_grid_themes": stats_by_theme, "rasters_off_the_grid": unreadable}
    )["hex_grid_themes"]


def data_pack_to_hex_grid(
    spark: SparkSession,
    data_dir: str,
    resolution: int = FINE_RESOLUTION,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Run ``raster_folder_to_hex_grid`` on ``raster_files``."""
    with _raster_folder(spark, data_dir, _THEMED_FILE_NAME_EXPR) as folder:
        return raster_folder_to_hex_grid(
            spark, folder, resolution, namespace, UNZONED_SRIDS
        )


def zonal_grid_stats(
    spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Compute zonal statistics per locality and theme. Skipped files are recorded in ``rasters_left_out``."""
    (tiles, unreadable), zones = run_concurrently(
        spark,
        lambda: ingest_rasters(_read_raster_files(spark, data_dir), srids=[STATE_GRID]),
        lambda: build_locality_index(spark, data_dir),
    )
    Namespace(spark, namespace).overwrite_table("rasters_left_out", unreadable)
    cells = join_pixels_in_polygons(
        tiles.withColumnRenamed("cells", "value"), zones, ["value"]
    )
    return aggregate_by(
        cells.where("value IS NOT NULL"),
        ["ufi", "locality", "theme"],
        cells="count(1)",
        min_value="min(value)",
        max_value="max(value)",
        mean_value="sum(value * dx * dy) / sum(dx * dy)",
    )


def combine_grid_layers(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str, float] = EQUAL_WEIGHTS,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Min-max scale each theme in ``weights`` to 0..1 across all its files and compute each cell's weighted mean.

    Sheets whose files are missing, unreadable or on different grids are recorded in ``unmatched_sheets``.
    """
    tiles, unreadable = ingest_rasters(
        _read_raster_files(spark, data_dir).where(is_in("theme", weights))
    )
    grid_columns = ["srid", "file_width", "file_height", "x0", "y0", "dx", "dy"]
    file_grids = tiles.where(_IS_FIRST_TILE).selectExpr(
        "sheet", f"struct({', '.join(grid_columns)}) AS grid"
    )
    sheets = aggregate_by(
        file_grids.unionByName(unreadable.select("sheet"), allowMissingColumns=True),
        ["sheet"],
        problem=f"""CASE WHEN count(grid) < {len(weights)} THEN 'a file is missing or unreadable'
            WHEN min(grid) != max(grid) THEN 'the files are on different grids' END""",
    )
    ranges = aggregate_by(tiles, ["theme"], low="min(low)", high="max(high)").where(
        "low < high"
    )
    ranges, _ = run_concurrently(
        spark,
        ranges.collect,
        lambda: Namespace(spark, namespace).overwrite_table(
            "unmatched_sheets", sheets.where("problem IS NOT NULL")
        ),
    )

    pivot_exprs = {
        theme: f"any_value(IF(theme = {text(theme)}, cells, NULL), true)"
        for theme in weights
    }
    tile_key = ["sheet", "tile_row", "tile_col", "width", "height", *grid_columns]
    aligned = aggregate_by(tiles, tile_key, **pivot_exprs).dropna(subset=list(weights))
    scale_exprs = {
        theme: f"({quoted(theme)} - {double(low)}) / {double(high - low)}"
        for theme, low, high in ranges
    }
    scaled = with_columns(
        raster_to_pixels(aligned, list(weights)),
        **{theme: scale_exprs.get(theme, "double(NULL)") for theme in weights},
    )
    weighted_sum_expr = " + ".join(
        f"{double(weight)} * {quoted(theme)}" for theme, weight in weights.items()
    )
    score_expr = f"({weighted_sum_expr}) / {double(sum(weights.values()))} AS score"
    return scaled.selectExpr(
        "sheet",
        "pixel_row AS cell_row",
        "pixel_col AS cell_col",
        *map(quoted, weights),
        score_expr,
    )
