"""Tests for the H3 grid: published cell IDs, global invariants and tessellation into chips."""

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landlattice.kernels import hexagons, wkb
from landlattice.operators.hexgrid import (
    with_cell_polygons,
    coarsen_cells,
    explode_neighbourhoods,
    index_points,
    label_cells,
)
from landlattice.operators.tessellation import tessellate_lines, tessellate_polygons
from tests import brute
from tests.compare import collect_rows
from tests.samples import (
    make_df,
    line_text,
    to_multipolygon_wkt,
    shapes,
    make_square,
    make_star,
)

# Latitude, longitude, resolution and cell ID of well-known H3 examples. The cell at (0, 0) descends from a pentagon.
KNOWN_CELLS = [
    (37.3615593, -122.0553238, 7, "87283472bffffff"),
    (37.7752702151959, -122.418307270836, 9, "8928308280fffff"),
    (40.689167, -74.044444, 10, "8a2a1072b59ffff"),
    (48.8584, 2.2945, 9, "891fb46741bffff"),
    (-33.8688, 151.2093, 8, "88be0e35cbfffff"),
    (0.0, 0.0, 15, "8f754e64992d6d8"),
    (90.0, 0.0, 5, "85032623fffffff"),
]


@pytest.mark.parametrize("lat, lon, resolution, label", KNOWN_CELLS)
def test_known_cell_ids(lat, lon, resolution, label):
    assert hexagons.cells_at(np.array([[lon, lat]]), resolution).tolist() == [
        int(label, 16)
    ]


def test_known_cell_boundary():
    vertices, _ = hexagons.outlines(np.array([0x85283473FFFFFFF]))
    for expected in (
        (-121.91508032705622, 37.271355866731895),
        (-122.09042892904395, 37.33755608435298),
    ):
        assert np.abs(vertices - expected).max(axis=1).min() < 1e-12


@settings(deadline=None, database=None, derandomize=True)
@given(st.floats(-180, 180), st.floats(-75, 75), st.integers(6, 15))
def test_cell_contains_indexed_point(lon, lat, resolution):
    ring = brute.get_cell_boundary(
        hexagons.cells_at(np.array([[lon, lat]]), resolution)[0]
    )
    point = np.array([[lon + 360 * round((ring[0, 0] - lon) / 360), lat]])
    assert (
        len(brute.find_points_in_polygon(point, [ring]))
        or brute.compute_distances(point, [ring])[0]
        < 0.01 * hexagons.side_length_range(resolution)[0]
    )


def test_cell_operators_propagate_nulls(spark):
    points_df = make_df(
        spark,
        [(-122.418307270836, 37.7752702151959), (None, 1.0), (float("nan"), 1.0)],
        "lon double, lat double",
    )
    cells_df = index_points(points_df, 9)
    labelled_df = with_cell_polygons(
        label_cells(coarsen_cells(cells_df, 7), "parent")
    ).select("label", "geom.kind")
    assert collect_rows(labelled_df) == [
        ("872830828ffffff", "POLYGON"),
        (None, None),
        (None, None),
    ]
    assert explode_neighbourhoods(cells_df).count() == 7
    with pytest.raises(Exception, match="finer than its cell"):
        coarsen_cells(cells_df, 10).collect()
    with pytest.raises(ValueError):
        index_points(points_df, 16)


# A typical location, a pentagon's centre, a point on an edge of the icosahedron, and the antimeridian.
PLACES = [
    (145.1, -37.8),
    *hexagons.centres(np.array([0x8009FFFFFFFFFFF, 0x80A3FFFFFFFFFFF])).tolist(),
    (180.0, -17.0),
]


def group_chips_by_feature(chips_df):
    chips_by_feature = defaultdict(dict)
    for feature_id, cell, is_core, chip, _, _ in collect_rows(chips_df):
        assert cell not in chips_by_feature[feature_id]
        chips_by_feature[feature_id][cell] = is_core, wkb.decode(chip)[1]
    return chips_by_feature


@pytest.mark.parametrize("resolution", [8, 9])
def test_polygon_chips_cover_polygon_without_overlap(spark, resolution):
    rng = np.random.default_rng(resolution)
    polygons = []
    for centre in PLACES:
        polygons.append(
            [
                [make_star(rng, centre, 0.06, 60), make_star(rng, centre, 0.008, 9)],
                [make_star(rng, centre, 0.002, 7)],
            ]
        )
        polygons.append([[make_star(rng, centre, 1e-4, 5)]])
        polygons.append(
            [
                [
                    make_square(*np.subtract(centre, 0.02), 0.04),
                    make_square(*centre, 1e-5),
                ]
            ]
        )
    chips_by_feature = group_chips_by_feature(
        tessellate_polygons(
            shapes(
                spark,
                [to_multipolygon_wkt(*parts) for parts in polygons] + [None],
                srid=4326,
            ),
            resolution,
        )
    )
    assert len(chips_by_feature) == len(polygons)
    for feature_id, parts in enumerate(polygons):
        assert sum(
            brute.compute_area(chip)
            for _, chip in chips_by_feature[feature_id].values()
        ) == pytest.approx(brute.compute_area(parts), rel=1e-8)
        sample_points = rng.uniform(
            *np.reshape(brute.bounds(parts[0]), (2, 2)), (500, 2)
        )
        contained_indices = [
            brute.find_points_in_polygon(sample_points, part)
            for _, chip in chips_by_feature[feature_id].values()
            for part in chip
        ]
        assert np.array_equal(
            np.sort(np.concatenate(contained_indices)),
            brute.find_points_in_polygon(sample_points, sum(parts, [])),
        )
        for cell, (is_core, chip) in chips_by_feature[feature_id].items():
            assert is_core == (
                brute.compute_area(chip)
                > (1 - 1e-9) * brute.compute_area([[brute.get_cell_boundary(cell)]])
            )


def test_cell_boundary_tessellates_to_single_core_chip(spark):
    cell = 0x89BE635630FFFFF
    chips_df = tessellate_polygons(
        shapes(
            spark, [to_multipolygon_wkt([brute.get_cell_boundary(cell)])], srid=4326
        ),
        9,
    )
    assert collect_rows(chips_df.select("cellid", "core")) == [(cell, True)]


def test_line_chips_preserve_total_length(spark):
    rng = np.random.default_rng(3)
    lines = [
        [rng.normal(centre, stddev, (12, 2)) for _ in range(2)]
        for centre in PLACES
        for stddev in (1e-4, 0.003, 0.1)
    ]
    lines += [
        [brute.get_cell_boundary(0x89BE635630FFFFF)],
        [np.array([PLACES[0], PLACES[0], np.add(PLACES[0], 0.01)])],
    ]
    chips_by_feature = group_chips_by_feature(
        tessellate_lines(
            shapes(spark, [line_text(*line) for line in lines], srid=4326), 9
        )
    )
    for feature_id, line in enumerate(lines):
        assert sum(
            brute.length(sum(chip, []))
            for _, chip in chips_by_feature[feature_id].values()
        ) == pytest.approx(brute.length(line), rel=1e-9)


def test_tessellation_rejects_projected_coordinates(spark):
    with pytest.raises(Exception, match="only lon/lat"):
        tessellate_lines(
            shapes(spark, ["LINESTRING (0 0, 1 1)"], srid=7899), 9
        ).collect()
