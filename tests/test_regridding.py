"""Tests for regridding tiles from multiple CRSs onto one grid, compared with resampling each raster as one array."""

from collections import defaultdict

import numpy as np
import pytest

from landlattice.functions.projection import convert_array
from landlattice.operators.regridding import RESAMPLING_METHODS, TargetGrid, regrid
from landlattice.plans.bands import mosaic_band_folder
from landlattice.plans.grids import regrid_data_pack
from tests import samples
from tests.compare import assert_same_rows, get_physical_plan
from tests.test_file_jobs import rasters

TILE_SCHEMA = (
    "raster string, srid int, tile_row int, tile_col int, width int, height int, "
    "x0 double, y0 double, dx double, dy double, row array<double>"
)


def reference_resample(cells, srid, geotransform, grid, method) -> dict:
    """Resample a full array (NaN for nodata) and return the value of each populated target grid cell."""
    origin = np.array(geotransform[:2])
    pixel_size = np.array(geotransform[2:])
    cell_size = grid.cell_size
    if method == "average":
        valid_indices = np.argwhere(~np.isnan(cells))
        values_by_cell = defaultdict(list)
        centres = convert_array(
            origin + (valid_indices[:, ::-1] + 0.5) * pixel_size, srid, grid.srid
        )
        for cell, value in zip(
            np.floor(centres / cell_size + 1e-6).astype(int).tolist(),
            cells[~np.isnan(cells)],
        ):
            values_by_cell[tuple(cell)].append(value)
        return {cell: float(np.mean(values)) for cell, values in values_by_cell.items()}

    corners = np.indices(np.add(cells.shape[::-1], 1)).reshape(2, -1).T
    corner_cells = (
        convert_array(origin + corners * pixel_size, srid, grid.srid) // cell_size
    ).astype(int)
    target_cells = (
        corner_cells.min(axis=0)
        + np.indices(np.ptp(corner_cells, axis=0) + 1).reshape(2, -1).T
    )
    pixel_coords = (
        (convert_array((target_cells + 0.5) * cell_size, grid.srid, srid) - origin)
        / pixel_size
    )[:, ::-1]
    padded, pixel_coords = (
        np.pad(cells, 2, constant_values=np.nan),
        pixel_coords.clip(-1, np.add(cells.shape, 1)) + 2,
    )
    values = padded[tuple((pixel_coords + 1e-6).astype(int).T)]
    target_cells, pixel_coords, values = (
        column[~np.isnan(values)] for column in (target_cells, pixel_coords, values)
    )
    if method == "bilinear":
        neighbour_indices = (pixel_coords - 0.5).astype(int) + np.array(
            [[[0, 0]], [[0, 1]], [[1, 0]], [[1, 1]]]
        )
        neighbours = padded[neighbour_indices[..., 0], neighbour_indices[..., 1]]
        weights = (1 - np.abs(pixel_coords - 0.5 - neighbour_indices)).prod(
            axis=2
        ) * ~np.isnan(neighbours)
        values = np.nansum(neighbours * weights, axis=0) / weights.sum(axis=0)
    return dict(zip(map(tuple, target_cells.tolist()), values.tolist()))


def with_cell_centre(cell, grid) -> tuple:
    return *cell, *((index + 0.5) * grid.cell_size for index in cell)


def split_into_tiles(name, cells, srid, geotransform, tile_size=7):
    x0, y0, dx, dy = geotransform
    for row, col in np.ndindex(*(-(-length // tile_size) for length in cells.shape)):
        tile = cells[row * tile_size :, col * tile_size :][:tile_size, :tile_size]
        values = np.where(np.isnan(tile), None, tile).ravel().tolist()
        yield name, srid, row, col, *tile.shape[
            ::-1
        ], x0 + col * tile_size * dx, y0 + row * tile_size * dy, dx, dy, values


def make_geotransform(srid: int, pixel_size: float) -> tuple:
    """Return a geotransform (x0, y0, dx, dy) with its origin at the boundary between two UTM zones."""
    return (
        *(
            convert_array(np.array([[144.0, -37.0]]), 4326, srid)[0]
            // pixel_size
            * pixel_size
        ).tolist(),
        pixel_size,
        -pixel_size,
    )


@pytest.mark.parametrize("method", RESAMPLING_METHODS)
@pytest.mark.parametrize(
    "grid",
    [TargetGrid(32755, 20), TargetGrid(4326, 0.00013)],
    ids=["metres", "degrees"],
)
def test_regrids_mixed_crs_tiles_without_seams(spark, grid, method):
    # In the target grid's UTM zone, every target cell centre falls exactly on a source pixel corner.
    rng, tiles, expected = np.random.default_rng(0), [], []
    for name, srid, pixel_size in (
        ("a", 32754, 10),
        ("b", 32755, 10),
        ("c", 4326, 0.0003),
        (None, 3577, 45),
    ):
        cells = np.where(
            rng.random((23, 30)) < 0.15, np.nan, rng.normal(0, 100, (23, 30))
        )
        tiles += split_into_tiles(
            name, cells, srid, make_geotransform(srid, pixel_size)
        )
        values = reference_resample(
            cells, srid, make_geotransform(srid, pixel_size), grid, method
        )
        expected += [
            (name, *with_cell_centre(cell, grid), value)
            for cell, value in values.items()
        ]
    result_df = regrid(
        samples.make_df(spark, tiles, TILE_SCHEMA), ["raster"], ["row"], grid, method
    ).cells
    assert get_physical_plan(result_df).count("Exchange") == 1
    assert_same_rows(result_df, expected, 1e-5)
    assert {row[0] for row in expected} == {"a", "b", "c", None}


def test_reports_tiles_that_cannot_be_reprojected(spark):
    georeferences = {
        "placed": (4326, 10.0, 1.0, 1.0),
        "across the antimeridian": (32660, 700_000.0, 10_000.0, 200_000.0),
        "outside its own system": (3577, 1e9, 1e9, 10.0),
        "unknown system": (27700, 0.0, 0.0, 10.0),
        "no system": (None, 0.0, 0.0, 10.0),
    }
    tiles = [
        (name, srid, 0, 0, 1, 1, x, y, pixel_size, -pixel_size, [7.0])
        for name, (srid, x, y, pixel_size) in georeferences.items()
    ]
    cells_df, rejected_df = regrid(
        samples.make_df(spark, tiles, TILE_SCHEMA),
        ["raster"],
        ["row"],
        TargetGrid(4326, 1),
    )
    assert_same_rows(cells_df, [("placed", 10, 0, 10.5, 0.5, 7.0)])
    assert_same_rows(rejected_df, [(name, 0, 0) for name in list(georeferences)[1:]])


@pytest.mark.parametrize(
    "grid, method",
    [((27700, 1), "nearest"), ((4326, 0), "nearest"), ((4326, 1), "cubic")],
)
def test_rejects_invalid_grid_or_method(spark, grid, method):
    with pytest.raises(ValueError):
        regrid(
            samples.make_df(spark, [], TILE_SCHEMA),
            ["raster"],
            ["row"],
            TargetGrid(*grid),
            method,
        )


def test_regrid_data_pack_matches_full_file_resampling(spark, data_dir, tables):
    grid = TargetGrid(3577, 100)
    grouped_values = defaultdict(list)
    supported = [
        raster
        for raster in rasters(data_dir, "cells")
        if raster["srid"] in (7899, 4326, 3857, 3577)
    ]
    for raster in supported:
        for cell, value in reference_resample(
            raster["cells"], raster["srid"], raster["frame"], grid, "bilinear"
        ).items():
            grouped_values[raster["theme"], cell].append(value)
    expected = [
        (theme, *with_cell_centre(cell, grid), len(values), sum(values) / len(values))
        for (theme, cell), values in grouped_values.items()
    ]
    assert_same_rows(
        regrid_data_pack(spark, data_dir, namespace=tables.name), expected, 1e-4
    )
    assert expected and tables.scan_table("rasters_not_regridded").count() == len(
        rasters(data_dir)
    ) - len(supported)


def test_mosaics_scenes_from_two_utm_zones(spark, tables, tmp_path):
    # The synthetic scenes use few distinct pixel values to produce NDVI ties.
    rng = np.random.default_rng(1)
    grid = TargetGrid(7899, 10)
    files = {}
    observations_by_cell = defaultdict(list)
    for scene, srid in (("a", 32754), ("b", 32755), ("c", 32755)):
        geotransform, bands = make_geotransform(srid, 10), dict(
            zip(("B04", "B08"), rng.integers(0, 4, (2, 40, 35), "u2"))
        )
        for band, cells in bands.items():
            files[f"{scene}/{band}.tif"] = samples.build_geotiff(
                cells, srid=srid, corner=geotransform[:2]
            )
        red_by_cell, nir_by_cell = (
            reference_resample(cells.astype(float), srid, geotransform, grid, "nearest")
            for cells in bands.values()
        )
        for cell, red in red_by_cell.items():
            if red and (nir := nir_by_cell[cell]):
                observations_by_cell[cell].append(
                    (scene, int(red), int(nir), (nir - red) / (nir + red))
                )
    folder = samples.write_files(
        tmp_path, files | {"cut/B04.tif": files["a/B04.tif"][:-9]}
    )

    expected = [
        (
            *with_cell_centre(cell, grid),
            len(observations),
            *max(observations, key=lambda obs: obs[-1]),
        )
        for cell, observations in observations_by_cell.items()
    ]
    assert_same_rows(mosaic_band_folder(spark, folder, grid, tables.name), expected)
    assert {row[4] for row in expected} == {1, 2, 3}
    assert_same_rows(
        tables.scan_table("band_files_not_in_mosaic").select("name"), [("cut/B04.tif",)]
    )
