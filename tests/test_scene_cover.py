"""Tests for selecting scenes to cover places, compared with a naive greedy set cover that recomputes every union."""

import json
from datetime import datetime

import numpy as np
import pytest

from landlattice.operators.geometry import geometry_from_wkt
from landlattice.operators.scene_cover import cover_with_scenes
from landlattice.operators.scenes import SceneFilter
from landlattice.plans import scenes
from tests import brute
from tests.compare import assert_same_rows, collect_rows
from tests.samples import make_df, to_multipolygon_wkt, make_square, make_star


def make_box_ring(west, south, east, north):
    return np.array(
        [(west, south), (east, south), (east, north), (west, north), (west, south)],
        float,
    )


def reference_greedy_cover(place_id, box, candidates):
    """Yield a greedy cover of the box from (scene_id, sensed_at, rings) candidates.

    Coverage is computed by inclusion-exclusion: area(box) + area(scenes) - area(union of scenes and box).
    """
    unit_square, selected, coverage = [make_box_ring(0, 0, 1, 1)], [], 0
    ordered = sorted(
        sorted(candidates, key=lambda scene: scene[0]),
        key=lambda scene: scene[1],
        reverse=True,
    )
    bbox_matches = [
        scene for scene in ordered if brute.boxes_intersect(box, brute.bounds(scene[2]))
    ]
    footprints = [
        [(ring - box[:2]) / np.subtract(box[2:], box[:2]) for ring in rings]
        for _, _, rings in bbox_matches
    ]
    while bbox_matches:
        unions = ([*selected, footprint] for footprint in footprints)
        gains = [
            1
            + brute.compute_covered_area(union, 1)
            - brute.compute_covered_area([*union, unit_square], 1)
            - coverage
            for union in unions
        ]
        if max(gains) <= 1e-6:
            break
        best_index = next(
            index for index, gain in enumerate(gains) if gain >= max(gains) - 1e-9
        )
        selected, coverage = [*selected, footprints[best_index]], coverage + gains[
            best_index
        ]
        yield place_id, len(selected), *bbox_matches[best_index][:2], gains[
            best_index
        ], (1 - coverage if coverage <= 1 - 1e-6 else 0.0)
    if not selected:
        yield place_id, 0, None, None, None, 1.0


@pytest.fixture(scope="module")
def made_up_case():
    rng, candidates = np.random.default_rng(0), []
    for index in range(14):
        centre = rng.uniform(0, 4, 2)
        rings = [make_star(rng, centre, 1.6, 6), make_star(rng, centre, 0.4, 3)][
            : 1 + index % 2
        ]
        candidates.append((f"star {index}", datetime(2023, 1, 1 + index % 3), rings))
    candidates += [
        (f"all {n}", datetime(2023, 1, 1 + n % 4), [make_square(19 - n, 19, 3 + n)])
        for n in range(9)
    ]
    candidates += [
        (
            f"tile {n}",
            datetime(2023, 1, 1 + n // 4),
            [make_square(30 + n % 2, n // 2 % 2, 1)],
        )
        for n in range(7)
    ]
    boxes = [
        (0, 0, 4, 4),
        (1, 1, 1.5, 3),
        (20, 20, 21, 21),
        (30, 0, 32, 2),
        (32, 0, 33, 1),
        (50, 50, 51, 51),
    ]
    return (
        boxes,
        candidates,
        [
            row
            for place_id, box in enumerate(boxes)
            for row in reference_greedy_cover(place_id, box, candidates)
        ],
    )


@pytest.mark.parametrize("shortlist", [3, 64])
def test_selection_matches_greedy_reference_regardless_of_shortlist_size(
    spark, made_up_case, shortlist
):
    boxes, candidates, expected = made_up_case
    place_rows = [
        (place_id, *box) for place_id, box in enumerate([*boxes, (1, 1, 1, 2)])
    ]
    places_df = make_df(
        spark,
        place_rows,
        "place_id bigint, west double, south double, east double, north double",
    )
    scene_rows = [
        (scene_id, sensed_at, to_multipolygon_wkt(rings))
        for scene_id, sensed_at, rings in candidates
    ]
    scenes_df = geometry_from_wkt(
        make_df(
            spark, scene_rows, "scene_id string, sensed_at timestamp_ntz, wkt string"
        ),
        "wkt",
        output="footprint",
    )
    assert_same_rows(
        cover_with_scenes(places_df, scenes_df, shortlist), expected, 1e-10
    )
    assert max(row[1] for row in expected) > 6


def test_footprint_uses_valid_geometry_or_falls_back_to_bbox(spark):
    triangle = [[0, 0], [0, 1], [1, 0], [0, 0]]
    cases = [
        ({"type": "Polygon", "coordinates": [triangle]}, 0.5),
        (
            {
                "type": "MultiPolygon",
                "coordinates": [[[[*vertex, 9] for vertex in triangle[::-1]]]],
            },
            0.5,
        ),
        (
            {
                "type": "Polygon",
                "coordinates": [
                    make_square(0, 0, 1).tolist(),
                    make_square(0.25, 0.25, 0.5).tolist(),
                ],
            },
            0.75,
        ),
        *(
            ({"type": "Polygon", "coordinates": rings}, 1)
            for rings in (
                [],
                [triangle[1:]],
                [triangle[:3] + [[1, 1]]],
                [triangle, None],
            )
        ),
        *(
            (
                {
                    "type": "Polygon",
                    "coordinates": [[[0, 0], invalid_vertex, [1, 0], [0, 0]]],
                },
                1,
            )
            for invalid_vertex in ([0], [0, None], [0, "1"])
        ),
        *(
            (geometry, 1)
            for geometry in (
                None,
                "text",
                {"type": "MultiLineString", "coordinates": [triangle]},
            )
        ),
    ]
    items = [
        {
            "id": "made up",
            "collection": str(index),
            "bbox": [0, 0, 1, 1],
            "geometry": geometry,
            "properties": {"datetime": "2023-01-01T00:00:00Z"},
        }
        for index, (geometry, _) in enumerate(cases)
    ]
    parsed_df = scenes.with_footprints(
        scenes.parse_scene_items(
            make_df(spark, zip(map(json.dumps, items)), "item_json string")
        )
    )
    areas = {
        int(row.collection): brute.compute_area(
            [list(map(np.array, part)) for part in row.footprint.parts]
        )
        for row in parsed_df.collect()
    }
    assert areas == {
        index: expected_area for index, (_, expected_area) in enumerate(cases)
    }


@pytest.mark.parametrize("wanted", [scenes.DEFAULT_SEARCH, SceneFilter()])
def test_cover_job_matches_greedy_reference(spark, data_dir, tables, wanted):
    json_by_harvest_id = {
        row["harvest_id"]: row["item_json"]
        for row in brute.table(data_dir, "scene_items")
    }
    candidates = []
    catalog_df = wanted.apply(scenes.load_scene_catalog(spark, data_dir, tables.name))
    for scene_id, sensed_at, harvest_id in collect_rows(
        catalog_df.select("scene_id", "sensed_at", "harvest_id")
    ):
        item = json.loads(json_by_harvest_id[harvest_id])
        rings = (item.get("geometry") or {}).get("coordinates") or [
            make_box_ring(*item["bbox"])
        ]
        candidates.append(
            (scene_id, sensed_at, [np.array(ring, float) for ring in rings])
        )
    places = [
        place
        for place in brute.load_place_boxes(data_dir)
        if np.less(place["box"][:2], place["box"][2:]).all()
    ]
    expected = [
        row
        for place in places
        for row in reference_greedy_cover(place["place_id"], place["box"], candidates)
    ]
    assert_same_rows(
        scenes.cover_places_with_scenes(spark, data_dir, wanted), expected, 1e-9
    )
    assert {0, 1} <= {row[1] for row in expected}
