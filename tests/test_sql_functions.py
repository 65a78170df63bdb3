"""Test that hand-written spatial SQL queries return the same results as the jobs."""

from collections import defaultdict

import numpy as np
import pytest

from landlattice.kernels import wkb
from landlattice.plans import indexing, roads
from landlattice.sources.datasets import read_dataset
from landlattice.sources.tables import Namespace
from landlattice.sql_functions import register_functions
from tests.compare import assert_same_rows, collect_rows

LON_LAT_WKT_EXPR = (
    "st_astext(st_transform(st_setsrid(st_geomfromwkt(geometry), 7899), 4326))"
)
RING = "(0.0 0.0, 1.5 0.0, 1.0 -1.0, 0.0 0.0)"
WKT_SAMPLES = [
    f"LINESTRING {RING}",
    f"MULTILINESTRING ({RING})",
    f"POLYGON ({RING}, {RING})",
    f"MULTIPOLYGON (({RING}))",
]


@pytest.fixture(scope="module")
def notebook(spark, data_dir):
    session = spark.newSession()
    register_functions(session)
    tables = Namespace.named_or_new(session, None)
    session.catalog.setCurrentDatabase(tables.name)
    for layer in ("addresses", "flood_extents", "localities", "road_infra", "roads"):
        tables.overwrite_table(
            layer,
            read_dataset(session, data_dir, layer).selectExpr(
                "*", f"{LON_LAT_WKT_EXPR} AS shape"
            ),
        )
    return session


def test_scalar_functions(notebook):
    expected = {
        "st_astext(st_geomfromwkb(st_asbinary(st_point(1, 2))))": "POINT (1.0 2.0)",
        **{f"st_astext(st_geomfromwkt('{wkt}'))": wkt for wkt in WKT_SAMPLES},
        "st_srid(st_transform(st_setsrid(st_point(1, 2), 4326), 3857))": 3857,
        "st_area(st_makeenvelope(0, 0, 2, 3))": 6,
        "st_length(st_geomfromtext('LINESTRING (0 0, 3 4)'))": 5,
        "st_contains(st_makeenvelope(0, 0, 2, 2), st_point(1, 1))": True,
        "st_contains(st_makeenvelope(0, 0, 2, 2), st_point(2, 1))": False,
        "st_contains(st_geomfromwkt('None'), st_point(1, 1))": None,
        "h3_h3tostring(h3_toparent(h3_longlatash3(-122.0553238, 37.3615593, 7), 5))": "85283473fffffff",
        "st_npoints(h3_boundary(h3_pointash3('POINT (145 -37)', 9)))": 7,
        "h3_tessellateaswkb('None', 9)": None,
    }
    assert list(notebook.sql(f"SELECT {', '.join(expected)}").first()) == list(
        expected.values()
    )


def test_points_in_named_localities_with_and_without_chips(spark, notebook, data_dir):
    expected = (
        roads.infra_in_named_localities(spark, data_dir)
        .select("ufi", "locality_ufi")
        .toArrow()
    )
    polygon_join_sql = """SELECT p.ufi AS point, l.ufi FROM road_infra p JOIN localities l
        ON st_contains(st_geomfromtext(l.shape), st_geomfromtext(p.shape)) WHERE locality ILIKE '%box hill%'"""
    chip_join_sql = """SELECT p.ufi AS point, l.ufi FROM road_infra p
        JOIN (SELECT ufi, inline(h3_tessellateaswkb(shape, 9)) FROM localities WHERE locality ILIKE '%box hill%') l
        ON cellid = h3_pointash3(shape, 9) WHERE core OR st_contains(st_geomfromwkb(chip), st_geomfromwkt(shape))"""
    assert_same_rows(notebook.sql(polygon_join_sql), expected)
    assert_same_rows(notebook.sql(chip_join_sql), expected)


def test_points_along_road_query_matches_job(spark, notebook, data_dir):
    join_sql = """SELECT r.ufi AS road, p.ufi FROM road_infra p
        JOIN (SELECT ufi, inline(h3_tessellateaswkb(shape, 9)) FROM roads
            WHERE ezi_rdname = 'ELGAR ROAD' AND shape LIKE '%LINESTRING%') r
        ON cellid = h3_pointash3(shape, 9)"""
    assert_same_rows(
        notebook.sql(join_sql),
        roads.infra_along_named_road(spark, data_dir).select("road_ufi", "infra_ufi"),
    )


def test_road_density_nested_query_matches_silver_table(spark, data_dir, tables):
    def compute_length_metres(chip: bytes) -> float:
        lines = (np.radians(line).T for (line,) in wkb.decode(chip)[1])
        unit_vectors = (
            np.array(
                [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
            )
            for lon, lat in lines
        )
        return float(
            sum(
                2 * 6371008.8 * np.arcsin(np.linalg.norm(np.diff(u), axis=0) / 2).sum()
                for u in unit_vectors
            )
        )

    result_df = roads.road_density_in_sql(spark.newSession(), data_dir, tables.name)
    indexing.build_silver_road(spark, data_dir, tables.name)
    sql_rows, silver_rows = (
        [
            (*row[:-1], compute_length_metres(row[-1]))
            for row in collect_rows(
                chips_df.select("cellid", "ftype_code", "ufi", "core", "chip")
            )
        ]
        for chips_df in map(tables.scan_table, ("road_chips", "silver_road"))
    )
    assert_same_rows(sql_rows, silver_rows, 1e-5)
    lengths_by_key = defaultdict(list)
    for cell, feature_type, _, _, length in silver_rows:
        lengths_by_key[cell, f"{cell:x}", feature_type].append(length)
    expected = [
        (*key, len(lengths), sum(lengths))
        for key, lengths in lengths_by_key.items()
        if sum(lengths) >= 1
    ]
    assert_same_rows(result_df, expected, 1e-5)
