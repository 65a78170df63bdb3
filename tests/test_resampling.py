"""Tests for tiled bilinear resampling, compared with a NumPy reference that operates on full arrays."""

import numpy as np
import pytest

from landlattice.operators.resampling import downsample_bands, resample_onto
from landlattice.plans.bands import compute_band_folder_ndvi
from tests import samples
from tests.compare import assert_same_rows, get_physical_plan, collect_rows

SCHEMA = """scene_id string, band string, tile_row int, tile_col int, width int, height int,
    x0 double, y0 double, dx double, dy double, pixels array<int>"""


def make_tiles_df(spark, cells, pixel_size=10, missing=(), scene="made up"):
    rows = []
    for row, col in set(
        np.ndindex(*(-(-length // 32) for length in cells.shape))
    ) - set(missing):
        tile = cells[32 * row :, 32 * col :][:32, :32]
        tile_metadata = (
            *tile.shape[::-1],
            32 * pixel_size * col,
            -32 * pixel_size * row,
            pixel_size,
            -pixel_size,
        )
        rows.append((scene, "B", row, col, *tile_metadata, tile.ravel().tolist()))
    return samples.make_df(spark, rows, SCHEMA)


def reference_upsample(coarse, shape, factor):
    row_weights, col_weights = (
        np.maximum(
            0,
            1
            - abs(
                (np.arange(fine_length)[:, None] + 0.5) / factor
                - 0.5
                - np.arange(coarse_length)
            ),
        )
        for fine_length, coarse_length in zip(shape, coarse.shape)
    )
    weighted_sums = row_weights @ coarse @ col_weights.T
    weights = row_weights @ (coarse > 0) @ col_weights.T
    return [
        (
            *index,
            float(weighted_sums[index] / weights[index]) if weights[index] else None,
        )
        for index in np.ndindex(shape)
    ]


@pytest.mark.parametrize("factor", [1, 2, 3, 6])
def test_resamples_across_tile_boundaries_without_seams(spark, factor):
    shape = (110, 205)
    rng = np.random.default_rng(factor)
    coarse = rng.integers(1, 9000, [-(-length // factor) for length in shape])
    coarse[rng.random(coarse.shape) < 0.3] = 0
    coarse_df = make_tiles_df(spark, coarse, 10 * factor, missing=[(1, 0)])
    coarse[32:64, :32] = 0
    source_df = coarse_df.union(coarse_df).union(
        make_tiles_df(spark, coarse + 1, scene="another")
    )
    result_df = resample_onto(
        make_tiles_df(spark, np.ones(shape, int)),
        ["pixels"],
        source_df,
        "value",
        factor,
    )
    assert_same_rows(
        result_df.select("pixel_row", "pixel_col", "value"),
        reference_upsample(coarse, shape, factor),
    )
    assert get_physical_plan(result_df).count(
        "Exchange"
    ) == 2 and "Python" not in get_physical_plan(result_df)


def test_round_trip_preserves_constant_band_exactly(spark):
    fine_df = make_tiles_df(spark, np.full((70, 67), 1237))
    assert collect_rows(
        resample_onto(fine_df, ["pixels"], downsample_bands(fine_df), "value")
        .select("value")
        .distinct()
    ) == [(1237,)]


@pytest.mark.parametrize("factor", [2, 4])
def test_downsampling_computes_block_means_and_geotransforms(spark, factor):
    fine = np.random.default_rng(0).integers(0, 4, (131, 77))
    result_df = downsample_bands(make_tiles_df(spark, fine, missing=[(0, 0)]), factor)
    fine[:32, :32] = 0
    blocks = np.pad(fine, ((0, 125), (0, 51))).reshape(
        256 // factor, factor, -1, factor
    )
    means = blocks.sum(axis=(1, 3)) / np.maximum((blocks > 0).sum(axis=(1, 3)), 1)
    expected = [
        (
            row,
            col,
            320.0 * factor * col,
            -320.0 * factor * row,
            10.0 * factor,
            means[32 * row :, 32 * col :][:32, :32].ravel().tolist(),
        )
        for row, col in np.ndindex(
            *(-(-length // (32 * factor)) for length in fine.shape)
        )
    ]
    assert_same_rows(
        result_df.select("tile_row", "tile_col", "x0", "y0", "dx", "pixels"), expected
    )


def test_combines_mixed_resolution_bands_only_with_matching_crs(
    spark, tables, tmp_path
):
    rng = np.random.default_rng(0)
    red = rng.integers(0, 9, (70, 40), "u2")
    nir = rng.integers(0, 9, (35, 20), "u2")
    files = {
        f"{scene}/B04.tif": samples.build_geotiff(red, srid=32755)
        for scene in ("same", "mixed")
    }
    files |= {
        f"{scene}/B8A.tif": samples.build_geotiff(nir, srid=srid)
        for scene, srid in (("same", 32755), ("mixed", 32754))
    }
    result_df = compute_band_folder_ndvi(
        spark, samples.write_files(tmp_path, files), namespace=tables.name
    )
    expected = [
        (
            row,
            col,
            (
                float((value - red[row, col]) / (value + red[row, col]))
                if value and red[row, col]
                else None
            ),
        )
        for row, col, value in reference_upsample(nir.astype(int), red.shape, 2)
    ]
    assert_same_rows(
        result_df.where("scene_id = 'same'").select("pixel_row", "pixel_col", "ndvi"),
        expected,
    )
    assert collect_rows(
        result_df.where("scene_id = 'mixed'").select("nir").distinct()
    ) == [(None,)]
