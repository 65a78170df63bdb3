"""Compare raster clipping with a brute-force point-in-polygon test of every cell in every file."""

import io

import numpy as np

from landlattice.functions.projection import convert_array
from landlattice.plans.grids import clip_rasters_to_floods
from landlattice.sources import raster_windows
from landlattice.sources.files import list_files, resolve_filesystem
from tests import brute, samples
from tests.compare import assert_same_rows
from tests.test_file_jobs import rasters, read_tiff
from tests.test_raster_windows import RASTER_ORIGIN, TO_LON_LAT


def compute_reference_clips(name, raster, polygons, to_lon_lat=None):
    (x0, y0, dx, dy), cells = raster["frame"], np.argwhere(~np.isnan(raster["cells"]))
    centres = (to_lon_lat or TO_LON_LAT[raster["srid"]])(
        (x0, y0) + (cells[:, ::-1] + 0.5) * (dx, dy)
    )
    for key, rings in polygons:
        for i in brute.find_points_in_polygon(centres, rings):
            row, col = cells[i].tolist()
            yield key, name, raster["srid"], row, col, *centres[i].tolist(), float(
                raster["cells"][row, col]
            )


def test_clip_rasters_to_floods_matches_brute_force(spark, data_dir, tables):
    floods = [
        (flood["feature_id"], flood["rings"])
        for flood in brute.usable(data_dir, "flood_extents", lon_lat=True)
    ]
    supported_rasters = {
        raster["file_path"]: raster
        for raster in rasters(data_dir, "cells")
        if raster["srid"] in TO_LON_LAT
    }
    expected = [
        row
        for name, raster in supported_rasters.items()
        for row in compute_reference_clips(name, raster, floods)
    ]
    assert_same_rows(clip_rasters_to_floods(spark, data_dir, tables.name), expected)
    assert expected and tables.scan_table("rasters_not_clipped").count() == len(
        rasters(data_dir)
    ) - len(supported_rasters)


def test_clip_rasters_handles_holes_duplicates_and_distant_parts(
    spark, tmp_path, monkeypatch, either_join
):
    rng = np.random.default_rng(0)
    cells = rng.integers(0, 9, (512, 512), "u1")
    content = samples.build_geotiff(
        cells, block=(32, 32), srid=32755, corner=RASTER_ORIGIN, no_data=7
    )

    def make_ring(east, south, radius):
        return brute.from_utm(
            samples.make_star(rng, np.add(RASTER_ORIGIN, (east, -south)), radius, 9),
            32755,
        )

    parts = [
        [make_ring(480, 480, 150), make_ring(480, 480, 60)],
        [make_ring(480, 480, 20)],
        [make_ring(5000, 5100, 100)],
    ]
    polygon_df = samples.shapes(
        spark, [samples.to_multipolygon_wkt(*parts), None], srid=4326
    )
    cell_bytes_read = spark.sparkContext.accumulator(0)

    class ByteCountingFile(io.FileIO):
        def read(self, count):
            cell_bytes_read.add(count * (self.tell() >= 4096))
            return super().read(count)

    monkeypatch.setattr(
        raster_windows,
        "open_file",
        lambda path: ByteCountingFile(resolve_filesystem(path)[1]),
    )
    files_df = list_files(spark, samples.write_files(tmp_path, {"large": content}))
    duplicate_polygons = [(0, sum(parts, []))] * 2
    expected = list(
        compute_reference_clips(
            "large",
            read_tiff(content),
            duplicate_polygons,
            lambda xy: convert_array(xy, 32755, 4326),
        )
    )
    assert_same_rows(
        raster_windows.clip_rasters(
            files_df, polygon_df.union(polygon_df), [32755]
        ).cells,
        expected,
    )
    assert len(expected) > 500 and 0 < cell_bytes_read.value < len(content) / 20
