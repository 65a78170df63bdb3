"""Tests for windowed raster reads: results match full-file reads, and I/O is limited to the blocks needed."""

import io

import numpy as np
import pytest

from landlattice.plans import grids
from landlattice.sources import raster_windows
from landlattice.sources.files import list_files, resolve_filesystem
from tests import brute, samples
from tests.compare import assert_same_rows, collect_rows
from tests.test_file_jobs import rasters, read_tiff

TO_LON_LAT = {
    7899: brute.to_lon_lat,
    4326: np.asarray,
    3857: brute.from_mercator,
    3577: brute.from_national_grid,
    32755: lambda xy: brute.from_utm(xy, 32755),
}
RASTER_ORIGIN = (250_000, 5_800_000)


def compute_reference_crops(name, raster, boxes):
    (width, height), (x0, y0, dx, dy) = raster["size"], raster["frame"]
    cell_indices = np.indices((height, width)).reshape(2, -1).T
    centres = TO_LON_LAT[raster["srid"]](
        (x0, y0) + (cell_indices[:, ::-1] + 0.5) * (dx, dy)
    )
    for area_id, *box in boxes:
        if len(
            matches := cell_indices[
                ((centres + 1e-9 >= box[:2]) & (centres - 1e-9 <= box[2:])).all(axis=1)
            ]
        ):
            (top, left), (bottom, right) = (
                matches.min(axis=0).tolist(),
                matches.max(axis=0).tolist(),
            )
            window = raster["cells"][top : bottom + 1, left : right + 1]
            values = np.where(np.isnan(window), None, window).ravel().tolist()
            yield area_id, name, raster["srid"], top, left, *window.shape[
                ::-1
            ], x0 + left * dx, y0 + top * dy, dx, dy, values


def make_boxes_around_cells(*cells):
    """Return a numbered bounding box centred on each (row, column, half-width in degrees) of the synthetic rasters."""
    centres = brute.from_utm(
        RASTER_ORIGIN + (np.array(cells)[:, 1::-1] + 0.5) * (10, -10), 32755
    )
    return [
        (area_id, *(centre - cell[2]).tolist(), *(centre + cell[2]).tolist())
        for area_id, (centre, cell) in enumerate(zip(centres, cells))
    ]


def crop(spark, tmp_path, files, boxes):
    areas_df = samples.make_df(
        spark, boxes, "area int, west double, south double, east double, north double"
    )
    return raster_windows.crop_rasters(
        list_files(spark, samples.write_files(tmp_path, files)), areas_df
    )


def test_crop_job_matches_full_file_reads(spark, data_dir, tables):
    boxes = [
        (place["place_id"], *place["box"]) for place in brute.load_place_boxes(data_dir)
    ]
    supported = {
        raster["file_path"]: raster
        for raster in rasters(data_dir, "cells")
        if raster["srid"] in TO_LON_LAT
    }
    expected = [
        row
        for name, raster in supported.items()
        for row in compute_reference_crops(name, raster, boxes)
    ]
    assert_same_rows(
        grids.crop_rasters_to_places(spark, data_dir, tables.name), expected
    )
    rejected_paths = {
        row.file_path
        for row in tables.scan_table("rasters_not_cropped").collect()
        if row.problem
    }
    assert expected and rejected_paths == {
        raster["file_path"] for raster in rasters(data_dir)
    } - set(supported)


def test_windows_span_blocks_in_strip_and_tile_layouts(spark, tmp_path):
    cells = np.random.default_rng(0).integers(0, 50, (90, 70), "i2")
    options = {"srid": 32755, "corner": RASTER_ORIGIN, "no_data": 7}
    valid_files = {
        "strips": samples.build_geotiff(cells, **options),
        "one strip": samples.build_geotiff(cells, ">", (90, None), **options),
        "tiles": samples.build_geotiff(
            cells, block=(16, 32), deflate=True, predictor=2, **options
        ),
    }
    # These files are deliberately corrupted for the test.
    invalid_files = {
        "cut": valid_files["strips"][:-1],
        "garbled": valid_files["tiles"][:4100]
        + bytes(50)
        + valid_files["tiles"][4150:],
    }
    invalid_files |= {
        "elsewhere": samples.build_geotiff(cells, srid=27700),
        "empty": b"",
    }
    boxes = [
        *make_boxes_around_cells(
            (15, 31, 0),
            (15.5, 31.5, 1e-6),
            (16, 32, 0.001),
            (-3, 72, 0.002),
            (900, 0, 0.001),
        ),
        (9, -180, -90, 180, 90),
    ]
    windows_df, scanlines_df, rejected_df = crop(
        spark, tmp_path, valid_files | invalid_files, boxes
    )
    expected = [
        row
        for name, content in valid_files.items()
        for row in compute_reference_crops(name, read_tiff(content), boxes)
    ]
    assert_same_rows(windows_df, expected)
    assert_same_rows(rejected_df.select("name"), zip(invalid_files))
    assert {row[0] for row in expected} == {0, 2, 3, 9}
    for row, col, values in collect_rows(scanlines_df.select("row", "col", "cells")):
        assert [7 if value is None else value for value in values] == cells[
            row, col : col + len(values)
        ].tolist()


@pytest.mark.parametrize(
    "block, touched", [((32, 32), 2 * 32 * 32), ((8, None), 2 * 8 * 512)]
)
def test_reads_only_intersecting_blocks_once_per_task(
    spark, tmp_path, monkeypatch, block, touched
):
    content = samples.build_geotiff(
        np.ones((512, 512), "u1"), block=block, srid=32755, corner=RASTER_ORIGIN
    )
    cell_bytes_read = spark.sparkContext.accumulator(0)

    class ByteCountingFile(io.FileIO):
        def read(self, size):
            cell_bytes_read.add(size * (self.tell() >= 4096))
            return super().read(size)

    monkeypatch.setattr(
        raster_windows,
        "open_file",
        lambda path: ByteCountingFile(resolve_filesystem(path)[1]),
    )
    windows_df, _, _ = crop(
        spark,
        tmp_path,
        {"large": content},
        make_boxes_around_cells(*[(44, 48, 2e-4), (404, 400, 2e-4)] * 100),
    )
    assert (
        windows_df.count() == 200
        and 0 < cell_bytes_read.value <= 3 * touched < len(content) / 10
    )
