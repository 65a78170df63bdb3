"""Test compact covers against a reference that fully tessellates polygons and merges complete sets of siblings."""

from collections import Counter

import numpy as np
import pytest

from landlattice.kernels import hexagons
from landlattice.operators.compaction import compact_cells, cover_polygons, expand_cells
from landlattice.operators.joins import join_contains
from landlattice.operators.tessellation import tessellate_polygons
from landlattice.plans import covers
from landlattice.plans.inputs import read_valid_geometries
from tests import brute
from tests.compare import assert_same_rows, collect_rows
from tests.samples import make_df, to_multipolygon_wkt, shapes, make_square, make_star
from tests.test_grid_jobs import join_points_to_polygons, load_with_h3_index

# The resolution 0 pentagon off the coast of Norway.
PENTAGON_CELL = 0x8009FFFFFFFFFFF


def compute_reference_covers(polygons_df, key, resolution):
    """Return the expected compact covers as a set of (key, cell ID, resolution, core flag) tuples."""
    rows = set(
        collect_rows(
            tessellate_polygons(polygons_df, resolution).selectExpr(
                key, "cellid", str(resolution), "core"
            )
        )
    )
    for level in range(resolution, 0, -1):
        parents = {
            row: (row[0], brute.parent(row[1], level - 1))
            for row in rows
            if row[2:] == (level, True)
        }
        child_counts = Counter(parents.values())
        complete_parents = {
            parent
            for parent, count in child_counts.items()
            if count > len(set(hexagons.neighbours(np.array(parent[1:]))[0]))
        }
        rows = {
            (
                (*parents[row], level - 1, True)
                if parents.get(row) in complete_parents
                else row
            )
            for row in rows
        }
    return rows


def make_edge_case_polygons(resolution):
    rng = np.random.default_rng(resolution)
    side_length = hexagons.side_length_range(resolution)[1]
    cell = int(hexagons.cells_at(np.array([[10.0, 10.0]]), resolution)[0])
    ring_around_pentagon = make_star(
        rng,
        hexagons.centres(np.array([PENTAGON_CELL]))[0],
        min(40 * side_length, 15),
        9,
    )
    return [
        to_multipolygon_wkt(
            [
                make_star(rng, (145, -20), 60 * side_length, 40),
                make_star(rng, (145, -20), 9 * side_length, 7),
            ]
        ),
        to_multipolygon_wkt(
            [
                make_square(0, 0, 70 * side_length),
                make_square(30 * side_length, 30 * side_length, side_length / 50),
            ],
            [make_square(-9 * side_length, 0, side_length / 9)],
        ),
        to_multipolygon_wkt([ring_around_pentagon]),
        to_multipolygon_wkt(
            [make_square(180 - 20 * side_length, -20, 40 * side_length)]
        ),
        to_multipolygon_wkt([brute.get_cell_boundary(cell)]),
    ]


@pytest.mark.parametrize("resolution", [3, 9])
def test_cover_matches_compacted_tessellation(spark, resolution):
    polygons_df = shapes(spark, make_edge_case_polygons(resolution), srid=4326)
    cover_df = cover_polygons(polygons_df, "id", resolution).cache()
    expected = compute_reference_covers(polygons_df, "id", resolution)
    assert_same_rows(cover_df.drop("chip", "geom_4326"), expected)
    assert len({row[2] for row in expected}) >= 3
    assert_same_rows(
        cover_df.where("geom_4326 IS NOT NULL").select("id"), zip(range(5))
    )
    tessellation_df = tessellate_polygons(polygons_df, resolution).select(
        "id", "cellid", "core"
    )
    assert_same_rows(
        expand_cells(cover_df, resolution).select(*tessellation_df.columns),
        tessellation_df,
    )
    assert_same_rows(
        compact_cells(tessellation_df.where("core"), "id"),
        [row[:2] for row in expected if row[3]],
    )


def test_row_count_scales_with_perimeter(spark):
    squares_df = shapes(
        spark,
        [to_multipolygon_wkt([make_square(141, -38, size)]) for size in (1, 4)],
        srid=4326,
    )
    cover_df = cover_polygons(squares_df, "id", 8).selectExpr(
        "id", "1 AS rows", "pow(7, 8 - resolution) AS cells"
    )
    (_, small_row_count, small_cell_count), (_, large_row_count, large_cell_count) = (
        sorted(collect_rows(cover_df.groupBy("id").sum("rows", "cells")))
    )
    assert (
        large_row_count < 4.6 * small_row_count
        and large_cell_count > 14 * small_cell_count
        and large_cell_count > 25 * large_row_count
    )


def test_cover_join_is_exact_on_cell_edges_and_vertices(spark, tables, either_join):
    rng = np.random.default_rng(0)
    cell_rings = [
        brute.get_cell_boundary(cell)
        for cell in np.unique(
            hexagons.cells_at(rng.normal((145, -37), 0.01, (300, 2)), 9)
        )
    ]
    polygon_rings = [make_star(rng, (145, -37), 0.025, 11), *cell_rings[:3]]
    boundary_points = np.vstack(
        [
            polygon_rings[0],
            *(
                ring[:-1] + fraction * np.diff(ring, axis=0)
                for ring in cell_rings
                for fraction in (0, 0.5)
            ),
        ]
    )
    coords = np.vstack(
        [
            *(boundary_points + offset for offset in (0, 2e-9, -2e-9)),
            rng.normal((145, -37), 0.01, (999, 2)),
        ]
    )
    points_df = make_df(
        spark,
        [(i, *xy) for i, xy in enumerate(coords.tolist())] * 2,
        "n int, lon double, lat double",
    )
    polygons_df = shapes(
        spark,
        [to_multipolygon_wkt([ring]) for ring in polygon_rings],
        "feature_id",
        4326,
    )
    covers.write_polygon_cover(tables, "made_up", polygons_df)
    result_df = covers.join_points_to_stored_cover(tables, "made_up", points_df)
    assert_same_rows(
        result_df.select("n", "feature_id"),
        join_contains(points_df, polygons_df).select("n", "feature_id"),
    )


@pytest.mark.parametrize(
    "layer, key, resolution",
    [("flood_extents", "feature_id", 9), ("localities", "ufi", 10)],
)
def test_compact_flood_cover_counts_addresses_by_ancestor_cell(
    spark, data_dir, tables, layer, key, resolution
):
    pairs = join_points_to_polygons(
        load_with_h3_index(data_dir, "addresses", resolution, distinct=True),
        brute.usable(data_dir, layer, lon_lat=True),
    )
    counts = Counter(
        (polygon[key], brute.parent(point["h3"], level))
        for point, polygon in pairs
        for level in range(resolution + 1)
    )
    expected = [
        (*row, counts[row[:2]])
        for row in compute_reference_covers(
            read_valid_geometries(spark, data_dir, layer), key, resolution
        )
    ]
    assert_same_rows(
        covers.compact_flood_cover(spark, data_dir, layer, resolution, tables.name),
        expected,
    )
    assert sum(row[-1] for row in expected) == len(pairs) > 0
