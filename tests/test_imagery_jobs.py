"""Tests for imagery jobs with no exact SQL equivalent: export, water bodies, percentiles and land cover."""

import numpy as np
import pytest

from landlattice.kernels import hexagons
from landlattice.plans import imagery
from landlattice.plans.sql import shared
from landlattice.sources.files import list_files
from tests import brute
from tests.compare import assert_same_rows, collect_rows, run_sql

BANDS = ["blue", "green", "red", "nir"]
PIXEL_COLUMNS = list(imagery.PIXEL_KEY)


@pytest.fixture(scope="module")
def clear(data_dir):
    return run_sql(data_dir, shared.CLEAR_PIXELS).to_pandas()


@pytest.fixture(scope="module")
def pixels(data_dir):
    return run_sql(data_dir, shared.pixels()).to_pandas()


def test_exported_geotiffs_contain_each_pixel_once(
    spark, data_dir, tables, tmp_path, pixels
):
    expected = []
    for key, band in pixels[pixels.band.isin(["B04", "B03", "B02"])].groupby(
        ["scene_id", "band"]
    ):
        total = int(band.value.sum())
        means = (
            float(np.average(band[axis], weights=band.value)) if total else None
            for axis in "xy"
        )
        expected.append((*key, int((band.value > 0).sum()), total, *means))
    for _ in range(2):
        result = collect_rows(
            imagery.export_band_geotiffs(spark, data_dir, str(tmp_path), tables.name)
        )
        assert_same_rows([row[:-1] for row in result], expected, 1e-5)
        assert sum(path.is_file() for path in tmp_path.rglob("*")) == sum(
            row[-1] for row in result
        )
    assert_same_rows(
        tables.scan_table("geotiff_manifest").select("name"),
        list_files(spark, str(tmp_path)).select("name"),
    )


def test_ndvi_by_hex_cell(spark, data_dir, clear):
    cells = hexagons.cells_at(brute.to_lon_lat(clear[["x", "y"]].to_numpy()), 9)
    expected = [
        (
            int(cell),
            month.start_time.date(),
            group.scene_id.nunique(),
            len(group),
            float(group.ndvi.mean()),
        )
        for (cell, month), group in clear.groupby(
            [cells, clear.sensed_at.dt.to_period("M")]
        )
    ]
    assert_same_rows(imagery.ndvi_by_hex_cell(spark, data_dir), expected)


def find_water_bodies(water_pixels: set[tuple]) -> list[tuple]:
    offsets = ((0, 0), (0, 1), (1, 0))
    edges = [
        ((scene, row, col), (scene, row + dy, col + dx))
        for scene, row, col in water_pixels
        for dy, dx in offsets
    ]
    pixels_by_root = {}
    for pixel, root in brute.find_connected_components(
        edge for edge in edges if edge[1] in water_pixels
    ).items():
        pixels_by_root.setdefault(root, []).append(pixel[1:])
    return [
        (
            *root,
            len(body),
            max(body)[0],
            min(col for _, col in body),
            max(col for _, col in body),
        )
        for root, body in pixels_by_root.items()
    ]


def test_water_bodies(spark, data_dir, clear):
    water_pixels = set(
        clear[clear.nir < clear.red][PIXEL_COLUMNS].itertuples(index=False, name=None)
    )
    assert_same_rows(
        imagery.water_bodies(spark, data_dir), find_water_bodies(water_pixels)
    )


def test_approx_percentiles_are_within_rank_error(spark, data_dir, pixels):
    result = {
        row[:2]: row[2:]
        for row in collect_rows(imagery.approx_band_percentiles(spark, data_dir))
    }
    for key, values in (
        pixels[(pixels.value > 0) & (pixels.band != "SCL")]
        .groupby(["scene_id", "band"])
        .value
    ):
        count, minimum, maximum, *estimates = result.pop(key)
        assert (count, minimum, maximum) == (
            len(values),
            values.min(),
            values.max(),
        ) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.02, 0.5, 0.98), estimates):
            assert (values == estimate).any()
            assert (values < estimate).mean() <= quantile + 0.005 and (
                values <= estimate
            ).mean() >= quantile - 0.005
    assert not result


def sum_squared_errors(features: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        features[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in np.unique(labels)
    )


def nearest(features: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (np.square(centres).sum(axis=1) - 2 * features @ centres.T).argmin(axis=1)


def test_land_cover_clusters_are_compact_and_deterministic(
    spark, data_dir, tables, clear
):
    def compute_kmeans_sse(seed):
        labels = nearest(
            features, features[np.random.default_rng(seed).choice(len(features), 5)]
        )
        for _ in range(40):
            labels = nearest(
                features,
                np.array(
                    [
                        features[labels == label].mean(axis=0)
                        for label in np.unique(labels)
                    ]
                ),
            )
        return sum_squared_errors(features, labels)

    result = imagery.land_cover_clusters(
        spark, data_dir, namespace=tables.name
    ).toArrow()
    labelled = clear[(clear.blue > 0) & (clear.green > 0)].merge(
        result.to_pandas(), "outer", PIXEL_COLUMNS, validate="1:1"
    )
    features = labelled[BANDS].to_numpy(float)
    assert sum_squared_errors(features, labelled.cluster_id.to_numpy()) <= 1.05 * min(
        map(compute_kmeans_sse, range(10))
    )
    centres = np.array(
        collect_rows(
            tables.scan_table("land_cover_centres").orderBy("class_id").select(*BANDS)
        )
    )
    assert np.array_equal(nearest(features, centres), labelled.cluster_id)
    assert_same_rows(imagery.land_cover_clusters(spark, data_dir), result)


def test_held_out_accuracy(spark, data_dir, tables, clear):
    valid_pixels = clear[(clear.blue > 0) & (clear.green > 0)]
    is_held_out = (valid_pixels.tile_row + valid_pixels.tile_col) % 3 == 1
    class_means = valid_pixels[~is_held_out].groupby("scl")[BANDS].mean()
    result = (
        imagery.classify_land_cover(spark, data_dir, tables.name).toArrow().to_pandas()
    )
    test_set = valid_pixels[is_held_out].merge(
        result, "outer", PIXEL_COLUMNS, validate="1:1"
    )
    baseline = class_means.index[
        nearest(test_set[BANDS].to_numpy(float), class_means.to_numpy())
    ]
    assert (test_set.label == test_set.scl).all()
    assert (test_set.predicted == test_set.label).mean() >= (
        baseline == test_set.label
    ).mean() - 0.001
    confusion = [
        (*map(int, key), count)
        for key, count in test_set.groupby(["label", "predicted"]).size().items()
    ]
    assert_same_rows(tables.scan_table("land_cover_confusion"), confusion)
