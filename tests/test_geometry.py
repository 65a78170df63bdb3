"""Tests for geometry WKT/WKB conversion, validation and reprojection. All malformed inputs are synthetic."""

import json
import struct

import duckdb
import numpy as np
import pytest

from landlattice.execution import with_columns
from landlattice.functions import geometry as G
from landlattice.functions.projection import convert_xy
from landlattice.functions.sql import parse_strict_date
from landlattice.functions.webmap import tile_box
from landlattice.functions.wkt import to_geojson
from landlattice.kernels import wkb
from landlattice.kernels.batches import FlatParts
from landlattice.operators import geometry as ops
from landlattice.operators.layers import to_geojson_features
from landlattice.operators.simplify import simplify
from tests import brute
from tests.compare import collect_rows
from tests.samples import make_df, line_text, shapes

WKT_SAMPLES = [
    "POINT (1 2)",
    "MULTIPOINT ((1 2), (3 4))",
    "LINESTRING (0 0, 1.5 -2)",
    "MULTILINESTRING ((0 0, 1 1), (2 2, 3 3, 4 5))",
    "MULTILINESTRING ((0 0, 1 1))",
    "POLYGON ((0 0, 9 0, 9 9, 0 0), (5 1, 7 1, 7 3, 5 1))",
    "MULTIPOLYGON (((0 0, 9 0, 9 9, 0 0), (5 1, 7 1, 7 3, 5 1)), ((20 20, 21 20, 21 21, 20 20)))",
]

WKT_BY_STATUS = {
    "ok": [
        "point(1 2)",
        " POINT\n(\t+1.e2\t-.5E-1 ) ",
        "Polygon( (0 0 ,1 0,1 1, 0.0 0e0 ) )",
        "LINESTRING(1 1,1 1)",
    ],
    "missing": [None],
    "empty": ["POINT EMPTY", " multipolygon  empty ", "GEOMETRYCOLLECTION EMPTY"],
    "malformed": [
        *(
            "",
            " ",
            "None",
            "POINT",
            "POINT ()",
            "POINT (1",
            "POINT (1 2",
            "POINT (1 2) x",
            "POINT (1 2 3)",
            "POINT Z (1 2 3)",
        ),
        *(
            "POINT (NaN NaN)",
            "POINT (1e999 0)",
            "POINT (1d 2)",
            "POINT (1 2, 3 4)",
            "POINT (1-2 3)",
            "POINTEMPTY",
            "PÖINT (1 2)",
        ),
        *(
            "LINESTRING (1 2, 3 4,)",
            "POLYGON (0 0, 1 0, 1 1, 0 0)",
            "MULTIPOLYGON ((0 0, 1 0, 1 1, 0 0))",
        ),
    ],
    "wrong_kind": [
        "MULTIPOINT (1 2, 3 4)",
        "GEOMETRYCOLLECTION (POINT (1 2), LINESTRING (1 2, 3 4))",
    ],
    "degenerate": [
        "LINESTRING (1 2)",
        "POLYGON ((0 0, 1 0, 0 0))",
        "POLYGON ((0 0, 1 0, 1 1, 0 0), (0 0, 1 0, 1 1, 0 1))",
    ],
}


@pytest.fixture(scope="module")
def odd_texts(spark):
    return make_df(
        spark,
        [(status, wkt) for status, wkts in WKT_BY_STATUS.items() for wkt in wkts],
        "wanted string, text string",
    )


def test_validate_wkt_assigns_expected_status(odd_texts):
    validated_df = ops.validate_wkt(odd_texts, "text", G.POINT + G.LINES + G.POLYGONS)
    assert (
        collect_rows(
            validated_df.where(
                "status != wanted OR (geom IS NULL) = (status = 'ok')"
            ).select("text", "status")
        )
        == []
    )


def test_point_parser_matches_generic_wkt_parser(odd_texts):
    generic_df = ops.with_point_coordinates(
        ops.geometry_from_wkt(odd_texts, "text", kinds=G.POINT)
    )
    combined_df = ops.points_from_wkt(generic_df, "text", 4326, 4326)
    assert collect_rows(combined_df.select("x", "y")) == collect_rows(
        combined_df.select("lon", "lat")
    )
    assert collect_rows(combined_df.select("x", "y").dropna()) == [(1, 2), (100, -0.05)]


def test_wkt_and_wkb_round_trip(spark):
    encoded_df = ops.geometry_to_wkb(shapes(spark, [*WKT_SAMPLES, None]), "bytes").drop(
        "geom"
    )
    decoded_df = ops.geometry_to_wkt(
        ops.geometry_from_wkb(encoded_df, "bytes"), "text", digits=6
    )
    *rows, null_row = collect_rows(
        decoded_df.selectExpr("text", "bytes", to_geojson("geom"))
    )
    assert [row[0] for row in rows] == WKT_SAMPLES and null_row == (None, None, None)
    for _, wkb_bytes, geojson in rows:
        assert json.loads(geojson) == json.loads(
            duckdb.execute(
                "SELECT st_asgeojson(st_geomfromwkb(?))", [wkb_bytes]
            ).fetchone()[0]
        )


def test_wkb_decode_edge_cases():
    point = struct.pack(">BI2d", 0, 1, 1.0, 2.0)
    assert wkb.decode(struct.pack("<BII", 1, 4, 1) + point)[1][0][0].tolist() == [
        [1, 2]
    ]
    assert wkb.decode(struct.pack("<BI2d", 1, 1, np.nan, np.nan)) == ("POINT", [])
    assert wkb.decode(struct.pack("<BII", 1, 6, 0)) == ("MULTIPOLYGON", [])
    invalid = [
        None,
        b"",
        point[:-1],
        point + b"\0",
        b"\7" + point[1:],
        struct.pack("<BII", 1, 6, 1) + point,
        struct.pack("<BII", 1, 2, 2**32 - 1),
    ]
    assert {wkb.decode(wkb_bytes)[0] for wkb_bytes in invalid} == {None}


def test_rounded_wkt_uses_plain_decimal_notation(spark):
    rounded_df = ops.geometry_to_wkt(
        shapes(spark, ["LINESTRING (-1e-9 1e10, 0.1234567 100.0000004)"]),
        "text",
        digits=6,
    )
    assert rounded_df.first().text == "LINESTRING (0 10000000000, 0.123457 100)"


def test_reprojection_is_accurate_and_consistent_for_points_and_lines(spark):
    xy = np.vstack(
        [
            (2_500_000, 2_500_000),
            (0, 0),
            np.random.default_rng(0).uniform(2e6, 3e6, (200, 2)),
        ]
    )
    line_df = ops.assign_srid(shapes(spark, [line_text(xy)]), 7899)
    line_coords = np.array(
        collect_rows(
            ops.explode_vertices(ops.reproject(line_df, 4326)).select("x", "y")
        )
    )
    point_coords = np.array(
        collect_rows(
            ops.explode_vertices(line_df)
            .selectExpr(*convert_xy("x", "y", 7899, 4326))
            .toDF("lon", "lat")
        )
    )
    assert np.array_equal(line_coords, point_coords) and np.allclose(
        line_coords, brute.to_lon_lat(xy), 0, 1e-11
    )
    assert line_coords[0] == pytest.approx([145, -37], abs=1e-12)
    round_trip_df = ops.explode_vertices(
        ops.reproject(ops.reproject(line_df, 3857), 7899)
    ).select("x", "y")
    assert np.allclose(collect_rows(round_trip_df), xy, 0, 1e-6)


def test_rejects_unsupported_srids(spark):
    with pytest.raises(ValueError, match="EPSG:27700"):
        ops.reproject(shapes(spark, WKT_SAMPLES, srid=4326), 27700)
    with pytest.raises(Exception, match="cannot reproject from srid 27700"):
        ops.reproject(shapes(spark, WKT_SAMPLES, srid=27700), 4326).collect()
    with pytest.raises(Exception, match="need lon/lat"):
        to_geojson_features(
            with_columns(shapes(spark, WKT_SAMPLES, srid=7899), tooltip="''")
        ).collect()


def test_area_and_part_hole_vertex_counts(spark):
    measures_df = shapes(spark, WKT_SAMPLES[-1:]).selectExpr(
        *(f("geom") for f in (G.area, G.piece_count, G.hole_count, G.vertex_count))
    )
    assert tuple(measures_df.first()) == (40.5 - 2 + 0.5, 2, 1, 12)


def test_simplify_keeps_at_least_four_vertices_per_ring(spark):
    wkts = [
        "POLYGON ((0 0, 1 0, 2 0, 2 1, 1 2, 0 0))",
        "POLYGON ((0 0, 0 0, 0 0, 0 0))",
        "LINESTRING (0 0, 1 1, 2 0)",
        None,
    ]
    assert collect_rows(
        simplify(shapes(spark, wkts), 100).selectExpr(G.vertex_count("geom"))
    ) == [(4,), (4,), (2,), (None,)]


def test_parse_strict_date_accepts_only_valid_iso_dates(spark):
    inputs = [
        "2022-10-14",
        "2022-11-31",
        "14/10/2022",
        "2022-1-4",
        " 2022-10-14",
        "2022-10-14\n",
        "2022-10-14T01",
        None,
    ]
    dates_df = make_df(spark, zip(inputs), "text string").selectExpr(
        f"string({parse_strict_date('text')})"
    )
    assert [date for (date,) in collect_rows(dates_df)] == inputs[:1] + [None] * 7


def test_tile_box_matches_known_bounds(spark):
    bbox = spark.sql(
        f"SELECT {', '.join(tile_box('7390', '5006', 13).values())}"
    ).first()
    assert list(bbox) == pytest.approx(
        [16114148.554968, -4456584.497139, 16119040.524778, -4451692.527329], abs=1e-5
    )


def test_batch_line_encoding_matches_per_row_encoding():
    rng = np.random.default_rng(3)
    rows = [
        [[rng.normal(size=(size, 2))] for size in rng.integers(2, 9, count)]
        for count in (1, 3, 2, 1, 1, 5)
    ]
    flat = FlatParts.from_lists(rows)
    encoded = wkb.encode_lines(flat.xy, flat.ring_offsets, flat.row_offsets)
    assert encoded.to_pylist() == [
        wkb.encode(wkb.kind_for("LINESTRING", row), row) for row in rows
    ]
