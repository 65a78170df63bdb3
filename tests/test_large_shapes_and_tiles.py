"""Tests for geometries split across tasks: state-sized polygons and features clipped to web map tiles."""

import json
import math
from collections import Counter
from itertools import product

import numpy as np
import pytest

from landlattice.functions.projection import convert_array, convert_xy
from landlattice.operators.tessellation import tessellate_polygons
from landlattice.operators.vector_tiles import clip_to_tiles
from landlattice.plans.maps import publish_vector_map_tiles
from landlattice.sources.datasets import DATASETS
from landlattice.sources.geojson import read_tile
from tests import brute
from tests.compare import assert_same_rows
from tests.samples import (
    make_df,
    line_text,
    to_multipolygon_wkt,
    shapes,
    make_square,
    make_star,
)

MERCATOR_HALF_EXTENT = math.pi * 6378137


def test_multi_block_polygon_emits_outline_once(spark):
    rng = np.random.default_rng(1)
    wkts = [
        to_multipolygon_wkt([make_star(rng, (145, -37), radius, 5)])
        for radius in (1e-5, 0.01, 0.05, 0.06, 0.1)
    ]
    chips_df = tessellate_polygons(
        shapes(spark, wkts, srid=4326), 9, outline="text"
    ).where("text IS NOT NULL")
    assert_same_rows(chips_df.select("id", "text"), enumerate(wkts))


def test_australian_albers_reprojection_in_sql_and_numpy(spark):
    xy = np.random.default_rng(2).uniform((-2e6, -5e6), (2e6, -1e6), (50, 2))
    lon_lat = brute.from_national_grid(xy)
    reprojected_df = make_df(spark, xy.tolist(), "x double, y double").selectExpr(
        *convert_xy("x", "y", 3577, 4326)
    )
    assert_same_rows(reprojected_df, lon_lat.tolist(), 1e-10)
    assert np.allclose(convert_array(lon_lat, 4326, 3577), xy, rtol=0, atol=1e-5)


def compute_tile_centroids(parts, is_polygon: bool, zoom: int):
    tile_size, (west, south, east, north) = (
        2 * MERCATOR_HALF_EXTENT / 2**zoom,
        brute.bounds(sum(parts, [])),
    )
    columns, rows = (
        range(max(int(low // tile_size), 0), min(int(high // tile_size) + 1, 2**zoom))
        for low, high in (
            (west + MERCATOR_HALF_EXTENT, east + MERCATOR_HALF_EXTENT),
            (MERCATOR_HALF_EXTENT - north, MERCATOR_HALF_EXTENT - south),
        )
    )
    for x, y in product(columns, rows):
        tile_ring = make_square(
            x * tile_size - MERCATOR_HALF_EXTENT,
            MERCATOR_HALF_EXTENT - (y + 1) * tile_size,
            tile_size,
        )
        if is_polygon:
            clipped = [
                [brute.clip_to_convex(ring, tile_ring) for ring in part]
                for part in parts
            ]
            measure, *moments = brute.compute_moments(clipped)
        else:
            lengths, midpoints, (inside,) = brute.split_lines_by_polygons(
                sum(parts, []), [[tile_ring]]
            )
            measure = lengths[inside].sum()
            moments = lengths[inside] @ midpoints[inside]
        if measure > 1e-12 * tile_size ** (1 + is_polygon):
            yield x, y, *(np.array(moments) / measure).tolist()


def test_clip_to_tiles_at_web_mercator_bounds(spark):
    polygon = [
        [
            make_square(
                -1.2 * MERCATOR_HALF_EXTENT,
                -0.3 * MERCATOR_HALF_EXTENT,
                1.5 * MERCATOR_HALF_EXTENT,
            ),
            make_square(
                -0.8 * MERCATOR_HALF_EXTENT,
                0.1 * MERCATOR_HALF_EXTENT,
                0.6 * MERCATOR_HALF_EXTENT,
            ),
        ]
    ]
    line = [
        [np.array([(-3, -0.9), (0.1, 0.2), (0.2, 5)]) * MERCATOR_HALF_EXTENT],
        [np.array([(0.3, 0.3), (0.31, 0.3)]) * MERCATOR_HALF_EXTENT],
    ]
    wkts = [
        to_multipolygon_wkt(*polygon),
        line_text(*sum(line, [])),
        "LINESTRING (0 1, 0 9)",
        "LINESTRING (1 1, 1 1)",
        None,
    ]
    expected = [
        (0, zoom, *tile_centroid)
        for zoom in range(6)
        for tile_centroid in compute_tile_centroids(polygon, True, zoom)
    ]
    expected += [
        (1, zoom, *tile_centroid)
        for zoom in range(6)
        for tile_centroid in compute_tile_centroids(line, False, zoom)
    ]
    expected += [(2, z, 2**z // 2, (2**z - 1) // 2, 0.0, 5.0) for z in range(6)]
    assert_same_rows(
        clip_to_tiles(shapes(spark, wkts, srid=3857), 0, 5).drop("geom"), expected, 1e-4
    )


def test_published_tiles_cover_every_feature_exactly(spark, data_dir, tmp_path):
    rows = publish_vector_map_tiles(spark, data_dir, output_dir=str(tmp_path)).collect()
    measure_totals = Counter()
    for row in rows:
        feature = json.loads(row.feature)
        geom_type, coordinates = (
            feature["geometry"]["type"],
            feature["geometry"]["coordinates"],
        )
        members = coordinates if "Multi" in geom_type else [coordinates]
        parts = [
            list(map(brute.to_mercator, member if "Polygon" in geom_type else [member]))
            for member in members
        ]
        measure = (
            brute.compute_area(parts)
            if "Polygon" in geom_type
            else brute.length(sum(parts, []))
        )
        measure_totals[row.layer, row.source_id, row.zoom] += measure
        assert feature["properties"]["tooltip"] == row.tooltip
        assert "Line" in geom_type or all(
            ring[0] == ring[-1] for member in members for ring in member
        )

    expected = []
    for layer, tooltip_col in {
        "roads": "ezi_rdname",
        "localities": "locality",
        "flood_extents": "flood_obs_",
    }.items():
        for source, zoom in product(
            brute.usable(data_dir, layer, lon_lat=True), range(10, 14)
        ):
            key, parts = source[DATASETS[layer].key], [
                list(map(brute.to_mercator, part)) for part in source["parts"]
            ]
            source_measure = (
                brute.length(sum(parts, []))
                if layer == "roads"
                else brute.compute_area(parts)
            )
            assert measure_totals[layer, key, zoom] == pytest.approx(
                source_measure, rel=1e-6
            )
            tile_centroids = compute_tile_centroids(parts, layer != "roads", zoom)
            expected += [
                (zoom, x, y, layer, key, source[tooltip_col], *centroid)
                for x, y, *centroid in tile_centroids
            ]
    assert_same_rows([row[:-1] for row in rows], expected, 1e-4)

    tiles_dir = str(tmp_path / "vector_tiles")
    tile_df = read_tile(spark, tiles_dir, *rows[0][:3])
    assert_same_rows(
        tile_df, [(row.layer, row.feature) for row in rows if row[:3] == rows[0][:3]]
    )
    assert (
        len(tile_df.inputFiles()) == 1
        and read_tile(spark, tiles_dir, 12, 0, 0).isEmpty()
    )
