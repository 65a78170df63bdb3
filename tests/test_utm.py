"""Tests for UTM support in every reprojection API and for ingesting band files from multiple zones."""

import numpy as np
import pytest

from landlattice.functions.projection import UTM_NORTH, UTM_SOUTH, convert_array
from landlattice.kernels import hexagons
from landlattice.kernels.extents import lon_lat_extents
from landlattice.operators.geometry import (
    with_point_coordinates,
    points_from_lonlat,
    reproject,
    reproject_positions,
)
from landlattice.plans.bands import georeference_band_folder
from landlattice.sources.geotiff import ingest_bands
from landlattice.sql_functions import register_functions
from tests import brute, samples
from tests.compare import assert_same_rows, get_physical_plan, collect_rows

# Tolerance of 0.1 mm, in metres and in degrees.
METRES, DEGREES = 1e-4, 1e-9


@pytest.fixture(scope="module")
def positions():
    """Return (n, srid, lon, lat, x, y) points for all 120 zones, up to two zone widths from the central meridian."""
    rng, rows = np.random.default_rng(0), []
    for srid in (*UTM_NORTH, *UTM_SOUTH):
        lon = (6 * (srid % 100) - 3 + rng.uniform(-12, 12, 4)) % 360 - 180
        lon_lat = np.column_stack(
            [lon, rng.uniform(0, 80, 4) * (1 if srid in UTM_NORTH else -1)]
        )
        rows += [
            (srid, *row)
            for row in np.hstack([lon_lat, brute.to_utm(lon_lat, srid)]).tolist()
        ]
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def table(spark, rows):
    return samples.make_df(
        spark, rows, "n int, srid int, lon double, lat double, x double, y double"
    )


def test_projection_matches_survey_control_point():
    # Flinders Peak, the reference example for the Australian map grid.
    peak = np.array([[144 + 25 / 60 + 29.5244 / 3600, -(37 + 57 / 60 + 3.7203 / 3600)]])
    assert convert_array(peak, 4326, 32755)[0] == pytest.approx(
        (273_741.297, 5_796_489.777), abs=2e-3
    )


def test_column_reprojection_uses_per_row_srid_without_python_udfs(spark, positions):
    df = table(spark, positions).repartition(2)
    utm_df = reproject_positions(
        df.drop("x", "y"), 4326, "srid", ("lon", "lat"), ("x", "y")
    )
    round_trip_df = reproject_positions(utm_df.drop("lon", "lat"), "srid", 4326)
    assert_same_rows(utm_df, positions, METRES)
    assert_same_rows(
        round_trip_df.select("n", "lon", "lat"), df.select("n", "lon", "lat"), DEGREES
    )
    assert "Python" not in get_physical_plan(round_trip_df)


def test_reprojection_handles_mixed_and_unknown_srids(spark):
    coords_by_srid = {
        srid: convert_array(np.array([[144.5, -37.5]]), 4326, srid)[0]
        for srid in (4326, 3857, 7899, 3577, 32754)
    }
    rows = [(srid, *xy) for srid, xy in coords_by_srid.items()] + [
        (srid, 1, 2) for srid in (None, 27700, 32661)
    ]
    actual_df = reproject_positions(
        samples.make_df(spark, rows, "srid int, x double, y double"), "srid", 4326
    )
    assert_same_rows(
        actual_df.select("lon", "lat"),
        [(144.5, -37.5)] * 5 + [(None, None)] * 3,
        DEGREES,
    )


def test_geometry_reprojection_uses_per_row_srid(spark, positions):
    utm_df = reproject(points_from_lonlat(table(spark, positions)), "srid")
    assert_same_rows(
        with_point_coordinates(utm_df, names=("x", "y")).drop("geom"), positions, METRES
    )
    assert_same_rows(
        with_point_coordinates(reproject(utm_df, 4326)).drop("geom"), positions, DEGREES
    )


@pytest.mark.parametrize(
    "call", ["st_reproject({}, {}, {})", "st_transform(st_setsrid({}, {}), {})"]
)
def test_sql_functions_round_trip_through_utm(spark, positions, call):
    session = spark.newSession()
    register_functions(session)
    utm_df = table(session, positions).selectExpr(
        "*", call.format("st_point(lon, lat)", 4326, "srid") + " AS there"
    )
    actual_df = utm_df.selectExpr("*", call.format("there", "srid", 4326) + " AS back")
    assert_same_rows(
        actual_df.selectExpr("n", "srid", "lon", "lat", "st_x(there)", "st_y(there)"),
        positions,
        METRES,
    )
    assert_same_rows(
        actual_df.selectExpr("n", "srid", "st_x(back)", "st_y(back)", "x", "y"),
        positions,
        DEGREES,
    )
    assert session.sql(
        "SELECT st_utmsrid(144, -37), st_utmsrid(180, 0), st_utmsrid(0, NULL)"
    ).first() == (32755, 32601, None)


@pytest.mark.parametrize(
    "srid, corner",
    [(32633, (0, 8e6)), (32760, (7e5, 5e6)), (7899, (2e6, 2e6)), (3577, (-3e5, -3e6))],
)
def test_lon_lat_extent_contains_projected_rectangle(srid, corner):
    (extent,) = lon_lat_extents(
        np.array([corner]), np.array([corner]) + 8e5, np.array([srid])
    )
    lon_lat = convert_array(
        corner + np.mgrid[0:8e5:101j, 0:8e5:101j].reshape(2, -1).T, srid, 4326
    )
    assert (lon_lat >= extent[:2]).all() and (lon_lat <= extent[2:]).all()


def test_joins_pixels_from_multiple_zones_to_addresses(
    spark, tables, tmp_path, either_join
):
    # The scenes and addresses are synthetic. The first two scenes cover the same area.
    rng, files, addresses, expected = np.random.default_rng(1), {}, [], []
    sites = {32754: (144.0, -37.0), 32755: (144.0, -37.0), 32601: (179.999, 60.0)}
    for site in sites.values():
        jittered_points = (site + rng.uniform(-0.006, 0.006, (400, 2))).tolist()
        addresses += 2 * [
            ((lon + 180) % 360 - 180, lat) for lon, lat in jittered_points
        ]
    for srid, site in sites.items():
        corner, (red, nir) = brute.to_utm(np.array([site]), srid)[
            0
        ] // 10 * 10, rng.integers(0, 9, (2, 40, 35), "u2")
        files |= {
            f"{srid}/{b}.tif": samples.build_geotiff(v, srid=srid, corner=[*corner])
            for b, v in (("B04", red), ("B08", nir))
        }
        nearby_addresses = np.array(
            [address for address in addresses if abs(address[1] - site[1]) < 1]
        )
        address_pixels = (
            (brute.to_utm(nearby_addresses, srid) - corner) // (10, -10)
        ).tolist()
        valid_pixels = np.argwhere(red * nir > 0)
        centres = corner + (valid_pixels[:, ::-1] + 0.5) * (10, -10)
        lon_lat = brute.from_utm(centres, srid)
        lon_lat[:, 0] = (lon_lat[:, 0] + 180) % 360 - 180
        for (row, col), xy, point, h3_cell in zip(
            *(
                v.tolist()
                for v in (valid_pixels, centres, lon_lat, hexagons.cells_at(lon_lat, 9))
            )
        ):
            ndvi = (int(nir[row, col]) - int(red[row, col])) / int(
                nir[row, col] + red[row, col]
            )
            expected.append(
                (
                    str(srid),
                    row,
                    col,
                    srid,
                    *xy,
                    *point,
                    h3_cell,
                    ndvi,
                    address_pixels.count([col, row]),
                )
            )
    bad_files = {
        "far/B04.tif": samples.build_geotiff(red, srid=27700),
        "cut/B08.tif": files["32754/B08.tif"][:-9],
    }
    input_dir = samples.write_files(
        tmp_path, files | bad_files | {"32754/B02.tif": b"not opened"}
    )

    actual_df = georeference_band_folder(
        spark,
        input_dir,
        samples.make_df(spark, addresses, "lon double, lat double"),
        9,
        tables.name,
    )
    assert_same_rows(actual_df, expected, DEGREES)
    assert {row[0] for row in expected if row[-1]} == set(map(str, sites))
    assert_same_rows(
        tables.scan_table("unlocated_band_files").select("name"), zip(bad_files)
    )


def test_ingest_reports_fractional_pixels_and_invalid_hrefs(spark, tmp_path):
    rasters = {"fractions": [[0.12, 0.5], [0.9, 0.33]], "whole": [[1, 2], [np.nan, 4]]}
    samples.write_files(
        tmp_path,
        {
            name: samples.build_geotiff(np.array(values, "f4"))
            for name, values in rasters.items()
        },
    )
    hrefs = [
        *(f"{tmp_path}/{name}" for name in rasters),
        "unheard-of://host/band.tif",
        "/" + "x" * 5000,
    ]
    assets_df = samples.make_df(
        spark,
        [("s", href, href, None) for href in hrefs],
        "scene_id string, band string, href string, sensed_at date",
    )
    tiles_df, unreadable_df = ingest_bands(assets_df)
    assert collect_rows(tiles_df.select("href", "pixels")) == [
        (hrefs.pop(1), [1, 2, 0, 4])
    ]
    assert_same_rows(unreadable_df.select("href"), zip(hrefs))
