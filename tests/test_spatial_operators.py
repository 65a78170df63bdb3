"""Test spatial joins and overlays on edge-case geometries against brute-force results.

Many geometries have small integer coordinates so that points fall exactly on vertices, edges
and index cell boundaries.
"""

from collections import Counter

import numpy as np
import pytest

from landlattice.execution import with_columns, aggregate_by
from landlattice.functions.planar import contains_point
from landlattice.operators import joins
from landlattice.operators.dissolve import dissolve
from landlattice.operators.geometry import geometry_to_wkt
from landlattice.operators.grid import (
    join_overlapping_boxes,
    join_points_in_boxes,
    aggregate_points_in_boxes,
)
from landlattice.operators.nearest import (
    SearchConfig,
    join_nearest_line,
    join_nearest_points,
)
from landlattice.operators.polygon_index import index_polygons
from landlattice.operators.zonal import rasterize
from tests import brute
from tests.compare import assert_same_rows, collect_rows
from tests.samples import (
    make_df,
    line_text,
    to_multipolygon_wkt,
    shapes,
    make_square,
    make_star,
)

XY_COLUMNS = ("x", "y")


def make_edge_case_polygons(seed: int, count: int = 12):
    rng = np.random.default_rng(seed)
    polygons = [
        [[make_square(-8, -8, 16), make_square(-4, -4, 8)], [make_square(-2, -2, 4)]],
        [
            [
                np.array([(0, -12), (12, 0), (0, 12), (-12, 0), (0, -12)], float),
                np.array([(0, 4), (3, 1), (-3, 1), (0, 4)], float),
            ]
        ],
        [[make_square(8, -8, 16).repeat(2, axis=0)]],
        [[make_square(0, 0, 3)], [make_square(3, 3, 2)]],
    ]
    for centre in rng.integers(-10, 10, (count, 2)):
        polygons.append(
            [
                [
                    make_star(rng, centre, 18, 9).round(),
                    make_star(rng, centre, 5, 4).round(),
                ]
            ]
        )
    return polygons + polygons[:2]


def layer(spark, polygons, id_col="id"):
    return shapes(spark, [to_multipolygon_wkt(*parts) for parts in polygons], id_col)


def make_points_df(spark, xy, id_col="point"):
    return make_df(
        spark,
        [(point_id, *coords) for point_id, coords in enumerate(xy.tolist())],
        f"{id_col} bigint, x double, y double",
    )


@pytest.mark.parametrize("cell_size", [1.0, 4.0, 64.0])
def test_point_in_polygon_join_excludes_boundary_points(spark, cell_size):
    polygons = make_edge_case_polygons(1)
    xy = np.mgrid[-26:26:0.5, -26:26:0.5].reshape(2, -1).T
    pairs_df = joins.join_points_in_polygons(
        make_points_df(spark, xy),
        index_polygons(layer(spark, polygons), cell_size),
        XY_COLUMNS,
    )
    expected = [
        (point_id, polygon_id)
        for polygon_id, parts in enumerate(polygons)
        for point_id in brute.find_points_in_polygon(xy, sum(parts, [])).tolist()
    ]
    assert_same_rows(pairs_df.select("point", "id"), expected)


def test_boundary_join_and_contains_point_match_brute_force(spark):
    polygons = make_edge_case_polygons(2, count=2)
    xy = np.mgrid[-14:14:1.0, -14:14:1.0].reshape(2, -1).T
    points_df = make_points_df(spark, xy)
    polygons_df = layer(spark, polygons)
    rings = dict(enumerate(sum(parts, []) for parts in polygons))
    on_boundary = [
        (point_id, polygon_id)
        for polygon_id in rings
        for point_id in np.flatnonzero(
            brute.compute_distances(xy, rings[polygon_id]) < 1e-12
        ).tolist()
    ]
    assert_same_rows(
        joins.join_points_on_rings(points_df, polygons_df, 4.0, XY_COLUMNS)
        .select("point", "id")
        .distinct(),
        on_boundary,
    )
    inside = [
        (point_id, polygon_id)
        for polygon_id in rings
        for point_id in brute.find_points_in_polygon(xy, rings[polygon_id]).tolist()
    ]
    assert_same_rows(
        points_df.join(polygons_df)
        .where(contains_point("geom", *XY_COLUMNS))
        .select("point", "id"),
        inside,
    )


def test_index_uses_coarser_cells_for_large_polygons(spark, either_join):
    rng = np.random.default_rng(3)
    polygons = [[[make_star(rng, (0, 0), radius, 30)]] for radius in (10, 3e3, 1e7)]
    xy = np.vstack(
        [rng.normal(0, scale, (200, 2)) for scale in (10, 3e3, 1e7)] + [(1e300, -1e300)]
    )
    index = index_polygons(layer(spark, polygons), 4.0)
    points_df = make_points_df(spark, xy)
    assert len(index.cell_sizes) == 3
    expected = [
        (point_id, polygon_id)
        for polygon_id, parts in enumerate(polygons)
        for point_id in brute.find_points_in_polygon(xy, parts[0]).tolist()
    ]
    assert_same_rows(
        joins.join_points_in_polygons(
            points_df.union(points_df), index, XY_COLUMNS
        ).select("point", "id"),
        2 * expected,
    )
    expected_counts = Counter(point_id for point_id, _ in expected)
    match_counts_df = aggregate_by(
        joins.left_join_points_in_polygons(points_df, index, XY_COLUMNS),
        ["point"],
        found="count(id)",
    )
    assert_same_rows(
        match_counts_df,
        [(point_id, expected_counts[point_id]) for point_id in range(len(xy))],
    )


def test_index_uses_finer_cells_for_polygons_with_many_vertices(spark):
    rng = np.random.default_rng(3)
    angles = np.linspace(0, 2 * np.pi, 9000)[[*range(8999), 0]]
    ring = (
        np.column_stack([np.cos(angles), np.sin(angles)])
        * (3 + np.sin(300 * angles) / 10)[:, None]
    )
    xy = np.vstack([rng.uniform(-4, 4, (2000, 2)), ring[::50]])
    index = index_polygons(layer(spark, [[[ring]]]), 4.0)
    assert index.cell_sizes == [0.5]
    pairs_df = joins.join_points_in_polygons(
        make_points_df(spark, xy), index, XY_COLUMNS
    )
    assert_same_rows(
        pairs_df.select("point"), zip(brute.find_points_in_polygon(xy, [ring]).tolist())
    )


def test_rasterize_excludes_cell_centres_on_boundaries(spark):
    polygons = make_edge_case_polygons(4)
    cells = np.mgrid[-20:20, -20:20].reshape(2, -1).T
    expected = [
        (polygon_id, *cell)
        for polygon_id, parts in enumerate(polygons)
        for cell in cells[
            brute.find_points_in_polygon(2.0 * cells + 1, sum(parts, []))
        ].tolist()
    ]
    assert_same_rows(rasterize(layer(spark, polygons), 2.0), expected)


@pytest.mark.parametrize("tile_size, shapes_per_task", [(8.0, 256), (64.0, 4)])
def test_dissolve_matches_brute_force_union(spark, tile_size, shapes_per_task):
    polygons = make_edge_case_polygons(7, 40)
    polygons_df = with_columns(
        layer(spark, polygons), name="IF(id < 4 OR id > 42, NULL, id % 2)"
    )
    dissolved = collect_rows(
        geometry_to_wkt(
            dissolve(polygons_df, ["name"], 7899, tile_size, shapes_per_task), "text"
        ).select("name", "text", "area")
    )
    sample_points = np.random.default_rng(0).uniform(-30, 30, (3000, 2))
    for name, members in {
        None: polygons[:4] + polygons[43:],
        0: polygons[4:43:2],
        1: polygons[5:43:2],
    }.items():
        members = [sum(parts, []) for parts in members]
        parts = [
            part
            for group, wkt, _ in dissolved
            if group == name
            for part in brute.parse_wkt(wkt)[2]
        ]
        assert sum(
            area for group, _, area in dissolved if group == name
        ) == pytest.approx(brute.compute_covered_area(members, 1))
        assert brute.compute_area(parts) == pytest.approx(
            brute.compute_covered_area(members, 1)
        )
        covered_ids = np.unique(
            np.concatenate(
                [
                    brute.find_points_in_polygon(sample_points, rings)
                    for rings in members
                ]
            )
        )
        assert np.array_equal(
            np.sort(
                np.concatenate(
                    [
                        brute.find_points_in_polygon(sample_points, part)
                        for part in parts
                    ]
                )
            ),
            covered_ids,
        )


def test_box_joins_handle_mixed_box_sizes(spark):
    rng = np.random.default_rng(9)
    corners = rng.integers(-8, 8, (2, 120, 2)) / 16
    left, right = np.dstack(
        [corners, corners + rng.choice([0, 1 / 16, 1 / 8, 2, 150], (2, 120, 2))]
    ).tolist()
    box_dfs = [
        make_df(
            spark,
            [(box_id, *box) for box_id, box in enumerate(boxes)],
            f"{id_col} int, west double, south double, east double, north double",
        )
        for id_col, boxes in (("i", left), ("j", right))
    ]
    expected = [
        (i, j)
        for i, a in enumerate(left)
        for j, b in enumerate(right)
        if brute.boxes_intersect(a, b)
    ]
    assert_same_rows(join_overlapping_boxes(*box_dfs), expected)
    points_df = box_dfs[0].selectExpr("i", "west AS lon", "south AS lat")
    expected = [
        (i, j)
        for i, a in enumerate(left)
        for j, b in enumerate(right)
        if brute.boxes_intersect(2 * a[:2], b)
    ]
    assert_same_rows(
        join_points_in_boxes(points_df, box_dfs[1]).select("i", "j"), expected
    )


def test_aggregate_points_in_boxes_matches_brute_force(spark, either_join):
    rng = np.random.default_rng(4)
    xy = np.vstack(
        [
            rng.integers(-300, 300, (1500, 2)) / 1024,
            rng.normal(0, 0.004, (1500, 2)),
            [[0, 0]] * 50,
        ]
    )
    corners = rng.integers(-200, 10, (80, 2)) / 1024
    boxes = np.hstack(
        [corners, corners + rng.choice([0, 1 / 512, 1 / 32, 0.2, 3, 100], (80, 2))]
    ).tolist()
    boxes += [boxes[0], [0.0, 0.0, 0.0, 0.0], [-0.01, -0.01, 0.01, 0.01]]
    point_ids_by_box = {
        tuple(box): np.flatnonzero(
            ((xy >= box[:2]) & (xy <= box[2:])).all(axis=1)
        ).tolist()
        for box in boxes
    }
    points_df = make_df(
        spark,
        [(point_id, *coords) for point_id, coords in enumerate(xy.tolist())],
        "id int, lon double, lat double",
    )
    result_df = aggregate_points_in_boxes(
        points_df.selectExpr("*", "1 AS points", "id AS last"),
        make_df(
            spark,
            list(map(tuple, boxes)),
            "west double, south double, east double, north double",
        ),
        points="sum",
        id="min",
        last="max",
    )
    assert_same_rows(
        result_df,
        [
            (*box, len(ids), ids[0], ids[-1])
            for box, ids in point_ids_by_box.items()
            if ids
        ],
    )


def make_skewed_points(seed: int, count: int) -> np.ndarray:
    """Generate points at three scales, with a third of the total at a single hotspot, plus two distant outliers."""
    rng = np.random.default_rng(seed)
    scattered_xy = rng.normal(
        0, rng.choice([3, 100, 3000], (count, 1)), (count, 2)
    ).round()
    return np.vstack(
        [scattered_xy, np.tile((7.0, 7.0), (count // 2, 1)), (-4e6, 2e6), (9e12, 0)]
    )


@pytest.mark.parametrize(
    "rows_per_shard, targets", [(50_000, 100), (40, 100), (50_000, 0)]
)
def test_nearest_points_join_matches_brute_force(spark, rows_per_shard, targets):
    xy = make_skewed_points(1, 200)
    target_xy = make_skewed_points(2, targets)
    distances = np.sqrt(np.square(xy[:, None] - target_xy).sum(axis=2))
    expected = [
        (point_id, target_id, float(distances[point_id, target_id]), rank)
        for point_id in range(len(xy))
        for rank, target_id in enumerate(
            np.argsort(distances[point_id], kind="stable")[:3].tolist(), 1
        )
    ]
    config = SearchConfig("target", 3, block_size=128.0, rows_per_shard=rows_per_shard)
    assert_same_rows(
        join_nearest_points(
            make_points_df(spark, xy),
            make_points_df(spark, target_xy, "target"),
            config,
        ).drop(*XY_COLUMNS),
        expected,
    )


@pytest.mark.parametrize(
    "rows_per_shard, limit", [(50_000, 300.0), (25, 300.0), (50_000, np.inf)]
)
def test_nearest_line_join_matches_brute_force(spark, rows_per_shard, limit):
    xy = make_skewed_points(3, 200)[:-1]
    lines = 2 * list(make_skewed_points(4, 90)[:90].reshape(-1, 3, 2))
    distances = np.array([brute.compute_distances(xy, [line]) for line in lines]).T
    expected = [
        (
            (point_id, int((row <= row.min() + 1e-6).argmax()), float(row.min()))
            if row.min() <= limit
            else (point_id, None, None)
        )
        for point_id, row in enumerate(distances)
    ]
    config = SearchConfig(
        "id",
        max_distance=limit,
        tie=1e-6,
        block_size=128.0,
        rows_per_shard=rows_per_shard,
    )
    assert_same_rows(
        join_nearest_line(
            make_points_df(spark, xy), shapes(spark, map(line_text, lines)), config
        ).drop(*XY_COLUMNS),
        expected,
    )


def test_nearest_line_join_keeps_points_when_no_target_exists(spark):
    result_df = join_nearest_line(
        make_points_df(spark, make_skewed_points(5, 0)),
        shapes(spark, [None]),
        SearchConfig("id"),
    )
    assert_same_rows(result_df.drop(*XY_COLUMNS), [(0, None, None), (1, None, None)])
