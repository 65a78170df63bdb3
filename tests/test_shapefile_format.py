"""Tests for the shapefile data source, CRS detection and feature extraction by area."""

import pickle
import struct
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.types import StructType

from landlattice.operators.joins import join_shapes_in_boxes
from landlattice.plans import deliveries
from landlattice.sources.files import list_files
from landlattice.sources.prj import detect_srid
from landlattice.sources.shapefile import Shapefiles
from landlattice.sources.shapefile_format import (
    ShapefileFormat,
    register_shapefile_format,
    store_headers,
)
from tests import brute, samples
from tests.compare import assert_same_rows, collect_rows
from tests.test_file_jobs import LABEL_FIELDS, archives, read_active_records

BOX_SCHEMA = "area int, west double, south double, east double, north double"
GEOGRAPHIC_CRS_WKT = (
    'GEOGCS["G",DATUM["D",SPHEROID["GRS_1980",6378137.0,298.257222101]],'
    'PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925199433]]'
)


def make_projected_crs_wkt(projection, unit=1.0, **parameters):
    parameters_wkt = "".join(
        f'PARAMETER["{name}",{value}],' for name, value in parameters.items()
    )
    return f'PROJCS["Any name",{GEOGRAPHIC_CRS_WKT},PROJECTION["{projection}"],{parameters_wkt}UNIT["Unit",{unit}]]'


UTM_ZONE_55_PARAMS = {
    "False_Easting": 5e5,
    "False_Northing": 1e7,
    "Central_Meridian": 147.0,
    "Scale_Factor": 0.9996,
}
VICGRID_PARAMS = {
    "False_Easting": 25e5,
    "False_Northing": 25e5,
    "Central_Meridian": 145,
    "Latitude_Of_Origin": -37,
}


def build_point_shapefile(stem, points, bounds):
    records = [
        (False, struct.pack("<i2d", 1, *xy), str(index))
        for index, xy in enumerate(points)
    ]
    return samples.build_shapefile(stem, [("UFI", "N", 9, 0)], records, bounds=bounds)


@pytest.fixture(scope="module")
def load(spark):
    session = spark.newSession()
    register_shapefile_format(session)
    return (
        lambda folder, **options: session.read.format("shapefile")
        .options(**options)
        .load(folder)
    )


@pytest.mark.parametrize(
    "description, srid",
    [
        (GEOGRAPHIC_CRS_WKT, 4326),
        (make_projected_crs_wkt("Transverse_Mercator", **UTM_ZONE_55_PARAMS), 32755),
        (
            make_projected_crs_wkt(
                "Lambert_Conformal_Conic",
                Standard_Parallel_1=-36,
                Standard_Parallel_2=-38,
                **VICGRID_PARAMS,
            ),
            7899,
        ),
        (
            make_projected_crs_wkt(
                "Albers_Conic_Equal_Area",
                longitude_of_center=132,
                standard_parallel_1=-18,
                standard_parallel_2=-36,
            ),
            3577,
        ),
        (make_projected_crs_wkt("Mercator_Auxiliary_Sphere"), 3857),
        (
            'PROJCRS["Any name", BASEGEOGCRS["G", ID["EPSG",4326]], ID["EPSG",32601]]\r\n',
            32601,
        ),
        (
            make_projected_crs_wkt(
                "Transverse_Mercator", unit=0.3048, **UTM_ZONE_55_PARAMS
            ),
            None,
        ),
        (
            make_projected_crs_wkt(
                "Lambert_Conformal_Conic",
                Standard_Parallel_1=-30,
                Standard_Parallel_2=-38,
                **VICGRID_PARAMS,
            ),
            None,
        ),
        (
            make_projected_crs_wkt("Transverse_Mercator", **UTM_ZONE_55_PARAMS).replace(
                "6378137.0,298.257222101", "6378160.0,298.25"
            ),
            None,
        ),
        (make_projected_crs_wkt("Mercator"), None),
        ("no description", None),
    ],
)
def test_detects_srid_from_epsg_code_or_projection_parameters(description, srid):
    assert detect_srid(description) == srid


@pytest.mark.parametrize("layer", LABEL_FIELDS)
def test_data_source_matches_file_table_reader(spark, load, data_dir, tmp_path, layer):
    indexed_archives = enumerate(archives(data_dir).values())
    files = {
        f"{index}/{name}": content
        for index, members in indexed_archives
        for name, content in members.items()
        if name.startswith(f"layers/{layer}.")
    }
    folder = samples.write_files(
        tmp_path,
        files
        | {f"lone/{layer}.shp": b""}
        | build_point_shapefile("other", [(0, 0)], (0,) * 4),
    )
    result_df = load(folder, layer=layer, splitBytes=2000)
    reference_reader = Shapefiles(list_files(spark, folder))
    assert_same_rows(
        result_df.drop("file", "min_x", "min_y", "max_x", "max_y"),
        reference_reader.read(layer, 7899),
        0,
    )
    assert_same_rows(load(folder, problems=True), reference_reader.incomplete)
    boxes = [
        brute.bounds(rings) if rings else [None] * 4
        for *_, rings in read_active_records(data_dir, layer)
    ]
    assert_same_rows(result_df.select("min_x", "min_y", "max_x", "max_y"), boxes, 0)


def test_data_source_job_matches_file_table_job(spark, data_dir, tables):
    session = spark.newSession()
    box = brute.load_place_boxes(data_dir)[0]["box"]
    result_df = deliveries.scan_delivered_shapefiles(session, data_dir).drop("srid")
    assert_same_rows(
        result_df,
        deliveries.read_shapefile_features(spark, data_dir, tables.name).select(
            *result_df.columns
        ),
        0,
    )
    expected = [
        (path, record_no)
        for path, record_no, _, rings in read_active_records(data_dir, "roads")
        if rings
        and brute.boxes_intersect(box, brute.bounds(list(map(brute.to_lon_lat, rings))))
    ]
    filtered_df = deliveries.scan_delivered_shapefiles(
        session, data_dir, "roads", ",".join(map(str, box))
    )
    assert_same_rows(filtered_df.select("archive_path", "record_no"), expected)


def test_prunes_files_by_header_bounds(spark, load, tmp_path):
    # The header of "far" deliberately contradicts its record, which appears in the results if the file is not pruned.
    inside_point = (2_500_000, 2_500_000)
    outside_point = (2_509_000, 2_500_000)
    files = build_point_shapefile(
        "near", [inside_point, outside_point], inside_point + outside_point
    ) | build_point_shapefile("unstated", [inside_point], (0,) * 4)
    folder = samples.write_files(
        tmp_path,
        files
        | build_point_shapefile("far", [inside_point], (2_600_000, 2_500_000) * 2),
    )
    expected = [("near", 1), ("unstated", 1)]
    bbox_predicate = "max_x >= 2499000 AND min_x <= 2501000"
    assert_same_rows(
        load(folder, pushFilters=True)
        .where(bbox_predicate)
        .select("file", "record_no"),
        expected,
    )
    assert_same_rows(
        load(folder, bbox="144.99,-37.01,145.01,-36.99").select("file", "record_no"),
        expected,
    )
    assert [
        load(folder, pushFilters=True).where(predicate).count()
        for predicate in ("file IN ('far', '')", "min_x > 1e9")
    ] == [1, 0]
    reused_df = load(folder)
    assert (reused_df.where(bbox_predicate).count(), reused_df.count()) == (3, 4)

    pruned_reader = Shapefiles(list_files(spark, folder)).meeting(
        samples.make_df(spark, [(0, 144.99, -37.01, 145.01, -36.99)], BOX_SCHEMA), 7899
    )
    assert [
        pruned_reader.read(layer, 7899).count() for layer in ("near", "unstated", "far")
    ] == [2, 1, 0]


def test_partitions_large_file_by_record_range(load, tmp_path):
    result_df = load(
        samples.write_files(
            tmp_path, build_point_shapefile("many", [(1, 2)] * 20_000, (1, 2, 1, 2))
        ),
        splitBytes=500_000,
    )
    assert_same_rows(
        result_df.selectExpr(
            "record_no - UFI", "geom.srid", "spark_partition_id()"
        ).distinct(),
        [(1, 7899, 0), (1, 7899, 1)],
    )
    assert result_df.select("record_no").distinct().count() == 20_000


def test_pickled_reader_excludes_file_listing(tmp_path):
    for index in range(300):
        folder = samples.write_files(
            tmp_path, build_point_shapefile(f"{index}/points", [(1, 2)], (1, 2, 1, 2))
        )
    source = ShapefileFormat({"path": folder})
    reader = source.reader(StructType())
    assert len(pickle.dumps((source, reader))) < 5000
    assert sum(len(partition.value) for partition in reader.partitions()) == 300


def test_stored_headers_return_same_rows_without_listing_files(spark, load, tmp_path):
    inside_point = (2_500_000, 2_500_000)
    outside_point = (2_600_000, 2_500_000)
    files = build_point_shapefile(
        "a/points", [inside_point] * 300, inside_point * 2
    ) | build_point_shapefile("b/points", [outside_point], outside_point * 2)
    folder = samples.write_files(
        tmp_path,
        files
        | build_point_shapefile("other", [inside_point], inside_point * 2)
        | {"points.shp": bytes(9000)},
    )
    headers = store_headers(list_files(spark, folder), "p*", split_bytes=4000)
    missing_path = f"{folder}/missing"
    for options, expected_count in (
        ({}, 301),
        ({"bbox": "144.99,-37.01,145.01,-36.99"}, 300),
        ({"problems": True}, 1),
    ):
        actual = collect_rows(load(missing_path, headers=headers, **options))
        assert_same_rows(actual, load(folder, layer="p*", **options), 0)
        assert len(actual) == expected_count


def intersects_box(rings, is_polygon, box):
    """Return whether an edge intersects the box (exact Liang-Barsky clipping) or the polygon contains the box."""
    for a, b in (
        edge for ring in rings for edge in pairwise([ring[0].tolist(), *ring.tolist()])
    ):
        if brute.boxes_intersect((*map(min, a, b), *map(max, a, b)), box):
            intervals = [
                sorted(
                    (Fraction(box[index]) - Fraction(a[axis]))
                    / (Fraction(b[axis]) - Fraction(a[axis]))
                    for index in (axis, axis + 2)
                )
                for axis in (0, 1)
                if a[axis] != b[axis]
            ]
            if max([0, *(low for low, _ in intervals)]) <= min(
                [1, *(high for _, high in intervals)]
            ):
                return True
    return (
        is_polygon and len(brute.find_points_in_polygon(np.array([box[:2]]), rings)) > 0
    )


def test_spatial_join_excludes_bbox_only_overlaps(spark, either_join):
    polygon_with_hole = samples.to_multipolygon_wkt(
        [samples.make_square(0, 0, 10), samples.make_square(2, 2, 6)]
    )
    shapes_df = samples.shapes(
        spark,
        [polygon_with_hole, "LINESTRING (0 0, 10 10)", "POINT (3 5)", "POINT EMPTY"],
    )
    boxes = [
        (0.5, 4, 1, 5),
        (3, 5, 4, 6),
        (2, 5, 3, 6),
        (4, 3, 6, 4),
        (0, 0, 10, 10),
        (4.5, 4, 4.6, 6),
        (11, 11, 12, 12),
    ]
    result_df = join_shapes_in_boxes(
        shapes_df,
        samples.make_df(
            spark, [(area_id, *box) for area_id, box in enumerate(boxes)], BOX_SCHEMA
        ),
    )
    intersecting = [(0, 0), (0, 2), (1, 3), (1, 5)]
    contained = [(2, 1), (2, 2), (0, 4), (1, 4), (2, 4)]
    assert_same_rows(
        result_df.select("id", "area", "contained"),
        [(*pair, pair in contained) for pair in intersecting + contained],
    )


def test_extract_by_area_matches_brute_force(spark, data_dir, tables):
    expected = []
    for layer in LABEL_FIELDS:
        for path, record_no, attributes, rings in read_active_records(data_dir, layer):
            rings = list(map(brute.to_lon_lat, rings))
            for place in brute.load_place_boxes(data_dir) if rings else ():
                box = place["box"]
                shape_bounds = brute.bounds(rings)
                if brute.boxes_intersect(shape_bounds, box) and intersects_box(
                    rings, layer in ("localities", "flood_extents"), box
                ):
                    is_contained = shape_bounds == (
                        *map(max, shape_bounds[:2], box[:2]),
                        *map(min, shape_bounds[2:], box[2:]),
                    )
                    ufi = attributes.get("UFI") and int(attributes["UFI"])
                    expected.append(
                        (
                            place["place_id"],
                            path,
                            layer,
                            record_no,
                            ufi,
                            is_contained,
                            *shape_bounds,
                        )
                    )
    actual = collect_rows(
        deliveries.extract_deliveries_by_area(spark, data_dir, tables.name)
    )
    assert_same_rows(
        [
            (*row[:-1], *brute.bounds(sum(brute.parse_wkt(row[-1])[2], [])))
            for row in actual
        ],
        expected,
    )
    assert {row[5] for row in expected} == {True, False} and tables.has_table(
        "delivery_problems"
    )
