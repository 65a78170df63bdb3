"""Compare the H3 indexing and map jobs with brute-force reference results."""

import json
import math
from collections import Counter
from urllib.parse import parse_qsl, urlsplit

import numpy as np
import pytest

from landlattice.kernels import hexagons, wkb
from landlattice.plans import indexing, maps, roads
from tests import brute
from tests.compare import assert_same_rows, collect_rows


def load_with_h3_index(data_dir, layer, resolution=9, distinct=False):
    rows = brute.usable(data_dir, layer, lon_lat=True, distinct=distinct)
    return [
        row | {"h3": cell}
        for row, cell in zip(
            rows, hexagons.cells_at(brute.get_coordinates(rows), resolution).tolist()
        )
    ]


def load_box_hill_localities(data_dir):
    return [
        row
        for row in brute.usable(data_dir, "localities", lon_lat=True)
        if "box hill" in (row["locality"] or "").lower()
    ]


def join_points_to_polygons(points, polygons):
    xy = brute.get_coordinates(points)
    return [
        (points[i], polygon)
        for polygon in polygons
        for i in brute.find_points_in_polygon(xy, polygon["rings"])
    ]


def find_points_along_elgar_road(data_dir):
    points = load_with_h3_index(data_dir, "road_infra")
    elgar_roads = [
        row
        for row in brute.usable(data_dir, "roads", lon_lat=True)
        if row["ezi_rdname"] == "ELGAR ROAD"
    ]
    cells_per_road = [
        brute.compute_line_chips(road["rings"], 9) for road in elgar_roads
    ]
    return [
        (road, point)
        for road, cells in zip(elgar_roads, cells_per_road)
        for point in points
        if point["h3"] in cells
    ]


@pytest.mark.parametrize(
    "job, layer, table",
    [
        (indexing.build_silver_address, "addresses", "silver_address"),
        (indexing.build_silver_road_infra, "road_infra", "silver_road_infra"),
    ],
)
def test_silver_point_tables_preserve_all_rows(
    spark, data_dir, tables, job, layer, table
):
    job(spark, data_dir, tables.name)
    result = job(spark, data_dir, tables.name)
    location_by_ufi = {
        row["ufi"]: (*row["at"].tolist(), row["h3"])
        for row in load_with_h3_index(data_dir, layer)
    }
    attributes = result.columns[:-3]
    expected = [
        (*map(row.get, attributes), *location_by_ufi.get(row["ufi"], [None] * 3))
        for row in brute.table(data_dir, layer)
    ]
    assert_same_rows(result, expected, 1e-10)
    for wkt, lon, lat in collect_rows(
        tables.scan_table(table).select("geom_4326", "lon", "lat")
    ):
        assert (
            wkt is None
            if lon is None
            else brute.parse_wkt(wkt)[2][0][0].tolist() == [[lon, lat]]
        )


def test_road_chips_cover_each_road(spark, data_dir, tables):
    chips = collect_rows(indexing.build_silver_road(spark, data_dir, tables.name))
    actual = [
        (*row[:4], brute.length(sum(wkb.decode(row[4])[1], [])), *row[5:])
        for row in chips
    ]
    expected = [
        (road["ufi"], road["ezi_rdname"], cell, False, *measures)
        for road in brute.usable(data_dir, "roads", lon_lat=True)
        for cell, measures in brute.compute_line_chips(road["rings"], 9).items()
    ]
    assert_same_rows(actual, expected, 1e-8)
    assert {"pfi", "left_loc", "to_ufi", "geom_4326"} < set(
        tables.scan_table("silver_road").columns
    )


def assert_polygon_chips(chips_df, polygons, resolution):
    chips = collect_rows(chips_df)
    attributes = chips_df.columns[:-5]
    actual = [
        (*row[:-3], brute.compute_area(wkb.decode(row[-3])[1]) * 1e3, *row[-2:])
        for row in chips
    ]
    expected = [
        (*map(polygon.get, attributes), cell, is_core, area * 1e3, lon, lat)
        for polygon in polygons
        for cell, (is_core, area, lon, lat) in brute.compute_polygon_chips(
            polygon["parts"], resolution
        ).items()
    ]
    assert_same_rows(actual, expected, 1e-9)


def test_locality_chips(spark, data_dir, tables):
    assert_polygon_chips(
        indexing.build_named_locality_chips(spark, data_dir, namespace=tables.name),
        load_box_hill_localities(data_dir),
        9,
    )
    boundaries = collect_rows(
        tables.scan_table("box_hill_polygons")
        .where("geom_4326 IS NOT NULL")
        .select("pfi", "geom_4326")
    )
    assert_same_rows(
        [(pfi, brute.compute_area(brute.parse_wkt(wkt)[2])) for pfi, wkt in boundaries],
        [
            (row["pfi"], brute.compute_area(row["parts"]))
            for row in load_box_hill_localities(data_dir)
        ],
        1e-12,
    )


def test_flood_chips(spark, data_dir):
    assert_polygon_chips(
        indexing.build_silver_flooding(spark, data_dir),
        brute.usable(data_dir, "flood_extents", lon_lat=True),
        7,
    )


def test_infra_along_named_road(spark, data_dir):
    expected = [
        (
            road["ufi"],
            road["ftype_code"],
            road["left_loc"],
            point["ufi"],
            point["ftype_code"],
            *point["at"].tolist(),
            point["h3"],
        )
        for road, point in find_points_along_elgar_road(data_dir)
    ]
    assert_same_rows(roads.infra_along_named_road(spark, data_dir), expected)


def test_infra_in_locality_chips_matches_point_in_polygon_join(spark, data_dir):
    expected = [
        (point["ufi"], point["h3"], polygon["ufi"])
        for point, polygon in join_points_to_polygons(
            load_with_h3_index(data_dir, "road_infra"),
            load_box_hill_localities(data_dir),
        )
    ]
    assert_same_rows(
        roads.infra_in_locality_chips(spark, data_dir).select(
            "ufi", "h3", "locality_ufi"
        ),
        expected,
    )


def test_occupied_cell_outlines(spark, data_dir):
    counts = Counter(
        point["h3"]
        for point in load_with_h3_index(data_dir, "road_infra", distinct=True)
    )
    result = collect_rows(maps.occupied_cell_outlines(spark, data_dir))
    expected = [
        (f"{cell:x}", count, *brute.bounds([brute.get_cell_boundary(cell)]))
        for cell, count in counts.items()
    ]
    assert_same_rows([row[:2] + row[3:] for row in result], expected)
    assert all(
        np.array_equal(
            brute.parse_wkt(row[2])[2][0][0], brute.get_cell_boundary(int(row[0], 16))
        )
        for row in result
    )


def validate_and_strip_geojson(features_df, colours=None):
    """Assert that each GeoJSON feature matches its row, then return the rows without the GeoJSON column."""
    nesting_depths = {
        "Point": 1,
        "LineString": 2,
        "MultiLineString": 3,
        "Polygon": 3,
        "MultiPolygon": 4,
    }
    rows = features_df.collect()
    for row in rows:
        feature = json.loads(row.feature)
        positions = [feature["geometry"]["coordinates"]]
        for _ in range(nesting_depths[feature["geometry"]["type"]] - 1):
            positions = [member for group in positions for member in group]
        assert (feature["type"], feature["properties"]["tooltip"]) == (
            "Feature",
            row.tooltip,
        )
        assert brute.bounds([np.array(positions)]) == (
            row.west,
            row.south,
            row.east,
            row.north,
        )
        assert (
            not colours or feature["properties"]["style"]["color"] == colours[row.layer]
        )
    return [row[:-1] for row in rows]


def build_containment_layers(pairs, key, polygon_label, point_label, cell_label):
    cells = {(point["h3"], (polygon | point)[cell_label]) for point, polygon in pairs}
    matched_polygons = sorted(
        {polygon[key]: polygon for _, polygon in pairs}.items(), reverse=True
    )
    unique_polygons = {
        (np.concatenate(polygon["rings"]).tobytes(), polygon[polygon_label]): polygon
        for _, polygon in matched_polygons
    }
    return [
        *(
            ("cells", 1, cell, label, *brute.bounds([brute.get_cell_boundary(cell)]))
            for cell, label in cells
        ),
        *(
            (
                "polygons",
                2,
                shape[key],
                shape[polygon_label],
                *brute.bounds(shape["rings"]),
            )
            for shape in unique_polygons.values()
        ),
        *{
            (
                "points",
                3,
                point["ufi"],
                point[point_label],
                *brute.bounds(point["rings"]),
            )
            for point, _ in pairs
        },
    ]


COLOURS = {"cells": "orange", "polygons": "blue", "points": "red", "lines": "green"}


def test_locality_map_overwrites_output_directory(spark, data_dir, tmp_path):
    map_dir = tmp_path / "locality_infra_map"
    (map_dir / "layer=earlier").mkdir(parents=True)
    result = maps.locality_infra_map(spark, data_dir, output_dir=str(tmp_path))
    pairs = join_points_to_polygons(
        load_with_h3_index(data_dir, "road_infra"), load_box_hill_localities(data_dir)
    )
    assert_same_rows(
        validate_and_strip_geojson(result, COLOURS),
        build_containment_layers(pairs, "ufi", "locality", "ftype_code", "ftype_code"),
    )
    assert {path.name for path in map_dir.glob("layer=*")} == {
        "layer=cells",
        "layer=polygons",
        "layer=points",
    }


def test_flood_map(spark, data_dir):
    pairs = join_points_to_polygons(
        load_with_h3_index(data_dir, "addresses"),
        brute.usable(data_dir, "flood_extents", lon_lat=True),
    )
    expected = build_containment_layers(
        pairs, "feature_id", "flood_obs_", "ezi_address", "flood_obs_"
    )
    assert_same_rows(
        validate_and_strip_geojson(maps.flood_map(spark, data_dir), COLOURS), expected
    )


def test_named_road_map(spark, data_dir):
    pairs = find_points_along_elgar_road(data_dir)
    expected = {
        ("lines", 1, road["ufi"], road["left_loc"], *brute.bounds(road["rings"]))
        for road, _ in pairs
    }
    expected |= {
        ("points", 2, point["ufi"], point["ftype_code"], *brute.bounds(point["rings"]))
        for _, point in pairs
    }
    assert_same_rows(
        validate_and_strip_geojson(maps.named_road_map(spark, data_dir), COLOURS),
        expected,
    )


def test_road_and_infra_layers(spark, data_dir):
    geojson_types = {
        "POINT": "Point",
        "LINESTRING": "LineString",
        "MULTILINESTRING": "MultiLineString",
    }
    expected = [
        (
            layer,
            row["ufi"],
            row[label],
            geojson_types[row["kind"]],
            *brute.bounds(row["rings"]),
        )
        for layer, label in (("roads", "ezi_rdname"), ("road_infra", "ftype_code"))
        for row in brute.usable(data_dir, layer, lon_lat=True, distinct=True)
    ]
    assert_same_rows(
        validate_and_strip_geojson(maps.road_and_infra_map_layers(spark, data_dir)),
        expected,
    )
    for view, layer in (
        ("bronze_road_4326", "roads"),
        ("bronze_road_infra_4326", "road_infra"),
    ):
        assert spark.sql(f"SELECT count(geom_4326) FROM {view}").first()[0] == len(
            brute.usable(data_dir, layer)
        )


def test_overlay_image_requests(spark, data_dir):
    def lon_lat_to_tile(lon, lat):
        return math.floor((lon + 180) / 360 * 8192), math.floor(
            (1 - math.asinh(math.tan(math.radians(lat))) / math.pi) * 4096
        )

    tiles = set()
    for flood in brute.usable(data_dir, "flood_extents", lon_lat=True):
        west, south, east, north = brute.bounds(flood["rings"])
        (left, top), (right, bottom) = lon_lat_to_tile(west, north), lon_lat_to_tile(
            east, south
        )
        tiles |= {
            (x, y) for x in range(left, right + 1) for y in range(top, bottom + 1)
        }
    half_extent = math.pi * 6378137
    size = half_extent / 4096
    expected = [
        (
            layer,
            order,
            x,
            y,
            x * size - half_extent,
            half_extent - (y + 1) * size,
            (x + 1) * size - half_extent,
            half_extent - y * size,
        )
        for x, y in tiles
        for order, layer in enumerate(maps.IMAGE_LAYERS, 1)
    ]
    result = collect_rows(maps.overlay_image_requests(spark, data_dir))
    assert_same_rows([row[:-1] for row in result], expected)
    for row in result:
        params = dict(parse_qsl(urlsplit(row[-1]).query))
        assert (params["LAYERS"], params["SRS"], params["VERSION"]) == (
            row[0],
            "EPSG:3857",
            "1.1.1",
        )
        assert [float(bound) for bound in params["BBOX"].split(",")] == pytest.approx(
            row[4:8], abs=1e-6
        )
