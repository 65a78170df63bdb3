"""Tests that pixel-level aggregations and sorts scale their partition count with the input and keep the same output."""

import json
from datetime import datetime
from itertools import product

import numpy as np
import pytest

from landlattice.operators.regridding import TargetGrid, regrid
from landlattice.plans import imagery
from landlattice.plans.scenes import place_to_pixel_table
from tests import samples
from tests.compare import assert_same_rows
from tests.test_regridding import TILE_SCHEMA, make_geotransform, split_into_tiles


@pytest.fixture
def small_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.landlattice.rowsPerTask", 4096)
    return session


def count_rows_per_partition(df) -> list[int]:
    return [
        row["count"]
        for row in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]


def test_regrid_colocates_overlapping_rasters_in_bounded_partitions(spark, small_tasks):
    values = np.arange(49.0).reshape(7, 7)
    tiles = [
        tile
        for name in "abcd"
        for tile in split_into_tiles(name, values, 32755, make_geotransform(32755, 200))
    ]
    expected_df, actual_df = (
        regrid(
            samples.make_df(session, tiles, TILE_SCHEMA),
            ["raster"],
            ["row"],
            TargetGrid(32755, 10),
        ).cells
        for session in (spark, small_tasks)
    )
    assert max(count_rows_per_partition(actual_df)) <= 2 * 4096
    assert (
        actual_df.selectExpr("cell_x", "cell_y", "spark_partition_id()")
        .distinct()
        .count()
        <= 2 * 140**2
    )
    assert_same_rows(actual_df, expected_df)


def band_tiles(num_scenes: int, tile_cols: range) -> list[dict]:
    """Scenes of one place on successive days, each a row of tiles. They are made up for the tests."""
    return [
        {
            "scene_id": f"s{day}",
            "band": band,
            "href": f"s{day}/{band}",
            "sensed_at": datetime(2023, 1, 1 + day),
        }
        | {
            "tile_row": 0,
            "tile_col": col,
            "width": 32,
            "height": 32,
            "dx": 10.0,
            "dy": -10.0,
        }
        | {
            "x0": 2_500_000.0 + 320 * col,
            "y0": 2_500_000.0,
            "pixels": [4 + day * (band == "B08")] * 1024,
        }
        for day, band, col in product(
            range(num_scenes), ("B02", "B03", "B04", "B08", "SCL"), tile_cols
        )
    ]


def test_ndvi_change_bounds_partition_size(spark, small_tasks, tmp_path):
    input_dir = samples.write_datasets(tmp_path, band_tiles=band_tiles(2, range(32)))
    actual_df = imagery.ndvi_change(small_tasks, input_dir)
    counts = count_rows_per_partition(actual_df)
    assert sum(counts) == 32 * 1024 and max(counts) <= 4096
    assert_same_rows(actual_df, imagery.ndvi_change(spark, input_dir))


def test_large_scene_is_written_by_multiple_tasks(small_tasks, tmp_path):
    item = {"id": "s0", "collection": "sentinel-2-l2a", "bbox": [144, -38, 146, -36]}
    item["properties"] = {"datetime": "2023-01-01T00:00:00Z", "eo:cloud_cover": 0}
    item["assets"] = {band: {"href": f"s0/{band}"} for band in ("B02", "B03", "B04")}
    input_dir = samples.write_datasets(
        tmp_path,
        cities=[{"ucl_code11": 1, "ucl_name11": "Town"}],
        gazetteer=[
            {
                "place_id": 1,
                "place_name": "Town",
                "boundingbox": ["-37.1", "-37", "145", "145.1"],
            }
        ],
        scene_items=[
            {
                "harvest_id": 1,
                "harvested_at": datetime(2023, 2, 1),
                "item_json": json.dumps(item),
            }
        ],
        band_tiles=band_tiles(1, range(0, 512, 8)),
    )
    pixels_df = place_to_pixel_table(small_tasks, input_dir)
    assert pixels_df.count() == pixels_df.distinct().count() == 64 * 1024
    assert len(pixels_df.inputFiles()) > 8


def test_map_tile_warp_scales_partition_count(spark, small_tasks, tmp_path):
    input_dir = samples.write_datasets(
        tmp_path, band_tiles=band_tiles(4, range(0, 64, 8))
    )
    actual_df = imagery.warp_scenes_to_map_tiles(small_tasks, input_dir)
    assert len(count_rows_per_partition(actual_df)) > 8
    assert_same_rows(actual_df, imagery.warp_scenes_to_map_tiles(spark, input_dir))
