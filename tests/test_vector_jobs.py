"""Tests comparing the overlay, network, clustering and layer quality jobs with brute-force references."""

import struct
from collections import Counter

import duckdb
import numpy as np
import pytest

from landlattice.plans import quality, roads
from landlattice.sources.datasets import DATASETS
from tests import brute
from tests.compare import assert_same_rows, collect_rows


def load_with_candidate_floods(data_dir, layer):
    flood_bboxes = [
        (flood, brute.bounds(flood["rings"]))
        for flood in brute.usable(data_dir, "flood_extents")
    ]
    for row in brute.usable(data_dir, layer):
        feature_bbox = brute.bounds(row["rings"])
        yield row, [
            flood
            for flood, bbox in flood_bboxes
            if brute.boxes_intersect(feature_bbox, bbox)
        ]


@pytest.fixture(scope="module")
def wet_roads(data_dir):
    """Return (road, flooded length, flood count) for each road whose bounding box intersects a flood's."""
    results = []
    for road, candidates in load_with_candidate_floods(data_dir, "roads"):
        if candidates:
            lengths, _, inside = brute.split_lines_by_polygons(
                road["rings"], [flood["rings"] for flood in candidates]
            )
            results.append(
                (
                    road,
                    float(lengths[inside.any(axis=0)].sum()),
                    int((inside @ lengths > 0.001).sum()),
                )
            )
    return results


def filter_roads_with_endpoints(rows):
    return [road for road in rows if None not in (road["from_ufi"], road["to_ufi"])]


def test_road_network_components(spark, data_dir):
    edges = [
        (road["from_ufi"], road["to_ufi"])
        for road in filter_roads_with_endpoints(brute.table(data_dir, "roads"))
    ]
    components = brute.find_connected_components(edges)
    node_counts = Counter(components.values())
    edge_counts = Counter(components[start] for start, _ in edges)
    expected = [
        (node, label, node_counts[label], edge_counts[label])
        for node, label in components.items()
    ]
    assert_same_rows(roads.road_network_components(spark, data_dir), expected)


def test_road_distance_to_highway(spark, data_dir):
    edges = [
        (
            road["from_ufi"],
            road["to_ufi"],
            brute.length(road["rings"]),
            road["ftype_code"] == "highway",
        )
        for road in filter_roads_with_endpoints(brute.usable(data_dir, "roads"))
    ]
    assert_same_rows(
        roads.road_distance_to_highway(spark, data_dir),
        brute.compute_shortest_distances(edges).items(),
    )


def test_nodes_cut_off_by_floods(spark, data_dir, wet_roads):
    def get_connectivity(open_roads):
        components = brute.find_connected_components(
            (road["from_ufi"], road["to_ufi"]) for road in open_roads
        )
        highway_components = {
            components[road["to_ufi"]]
            for road in open_roads
            if road["ftype_code"] == "highway"
        }
        return components, {
            node for node in components if components[node] in highway_components
        }

    network = filter_roads_with_endpoints(brute.usable(data_dir, "roads"))
    closed_ids = {road["ufi"] for road, _, count in wet_roads if count}
    (nodes, reachable_before), (components_after, reachable_after) = get_connectivity(
        network
    ), get_connectivity([road for road in network if road["ufi"] not in closed_ids])
    statuses = (
        dict.fromkeys(nodes, "never_connected")
        | dict.fromkeys(reachable_before, "cut_off")
        | dict.fromkeys(reachable_after, "connected")
    )
    expected = [
        (node, status, components_after.get(node, node))
        for node, status in statuses.items()
    ]
    assert_same_rows(roads.nodes_cut_off_by_floods(spark, data_dir), expected)


def test_validation_and_quarantine(spark, data_dir, tables):
    expected, expected_quarantine = set(), set()
    for layer in (*quality.RAW_LAYERS, "cities"):
        for row in brute.table(data_dir, layer):
            status, geom_type, parts = brute.parse_wkt(
                row["geometry"], DATASETS[layer].kinds
            )
            rings = sum(parts or [], [])
            feature = (layer, row[DATASETS[layer].key], status)
            counts = (
                (len(parts), len(rings) - len(parts), sum(map(len, rings)))
                if parts
                else [None] * 3
            )
            expected.add((*feature, geom_type, *counts))
            if status != "ok":
                expected_quarantine.add((*feature, row["geometry"]))
    assert_same_rows(
        quality.validate_layer_geometry(spark, data_dir, tables.name), expected
    )
    assert_same_rows(tables.scan_table("geometry_quarantine"), expected_quarantine)


def test_locality_search_registers_matches_as_view(spark, data_dir):
    quality.search_localities_by_name(spark, data_dir, view="found")
    vertices = {
        row["ufi"]: np.concatenate(row["rings"])
        for row in brute.usable(data_dir, "localities", lon_lat=True)
    }
    matches = [
        row
        for row in brute.table(data_dir, "localities")
        if "box hill" in (row["locality"] or "").lower()
    ]
    actual = collect_rows(spark.table("found"))
    assert_same_rows(
        [row[:3] for row in actual],
        [(row["ufi"], row["pfi"], row["locality"]) for row in matches],
    )
    for ufi, _, _, wkt, *metrics in actual:
        if ufi in vertices:
            assert np.allclose(
                np.concatenate(sum(brute.parse_wkt(wkt)[2], [])),
                vertices[ufi],
                0,
                1e-10,
            )
            assert metrics == pytest.approx(
                [len(vertices[ufi]), *brute.bounds([vertices[ufi]])], abs=1e-10
            )
        else:
            assert {wkt, *metrics} == {None}


def test_wkb_to_wkt_matches_duckdb(spark, data_dir):
    def decode_with_duckdb(outline):
        try:
            (wkt,) = duckdb.execute(
                "SELECT st_astext(st_geomfromwkb(?::BLOB))", [outline]
            ).fetchone()
        except duckdb.Error:
            wkt = None
        if wkt is None or struct.unpack_from("B", outline)[0] > 1:
            return None, None, None
        geom_type = wkt.split()[0]
        if wkt.endswith("EMPTY"):
            return geom_type, 0, wkt
        if geom_type == "MULTIPOINT":
            wkt = wkt.replace("(", "((").replace(", ", "), (") + ")"
        rounded_wkt = brute.NUMBER_PATTERN.sub(
            lambda match: f"{float(match[0]):.6f}".rstrip("0").rstrip("."), wkt
        )
        return geom_type, wkt.count(",") + 1, rounded_wkt

    expected = [
        (row["place_id"], *decode_with_duckdb(row["outline"]))
        for row in brute.table(data_dir, "gazetteer")
    ]
    assert_same_rows(quality.wkb_outlines_to_wkt(spark, data_dir), expected)


def test_samples_match_population_distribution(spark, data_dir):
    actual = collect_rows(quality.sample_features_for_map(spark, data_dir))
    for layer in ("roads", "road_infra", "addresses"):
        population = {
            row["ufi"]: (row["ufi"], *row["at"].tolist())
            for row in brute.usable(data_dir, layer, lon_lat=True)
        }
        sample = [row[1:] for row in actual if row[0] == layer]
        assert len(set(sample)) == len(sample) == min(len(population), 5000)
        assert_same_rows(sample, [population[row[0]] for row in sample])
        for sample_values, all_values in zip(
            np.sort(sample, axis=0).T, np.sort(list(population.values()), axis=0).T
        ):
            cdfs = (
                np.searchsorted(values, all_values + 1e-9) / len(values)
                for values in (sample_values, all_values)
            )
            assert np.abs(np.subtract(*cdfs)).max() <= 0.03
