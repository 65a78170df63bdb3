"""Tests for connected components, shortest paths, DBSCAN and raster patches, with low limits to force many tasks."""

import numpy as np
import pytest

from landlattice.operators.clustering import cluster_by_density
from landlattice.operators.graph import connected_components, distances_to_sources
from landlattice.operators.patches import connected_patches
from tests import brute
from tests.compare import assert_same_rows
from tests.samples import make_df
from tests.test_imagery_jobs import find_water_bodies


def make_street_grid(rng, grid_size: int, edge_probability: float) -> np.ndarray:
    nodes = np.arange(grid_size * grid_size).reshape(grid_size, grid_size)
    edges = np.vstack(
        [
            np.column_stack([grid[:-1].ravel(), grid[1:].ravel()])
            for grid in (nodes, nodes.T)
        ]
    )
    return edges[rng.random(len(edges)) < edge_probability]


@pytest.mark.parametrize("links_per_task", [1_000_000, 1500])
def test_connected_components_with_long_paths_and_hubs(spark, links_per_task):
    rng = np.random.default_rng(1)
    path = np.arange(2000, 3000)
    spokes = np.arange(3001, 4000)
    edges = np.vstack(
        [
            make_street_grid(rng, 30, 0.55),
            np.column_stack([path[:-1], path[1:]]),
            np.column_stack([0 * spokes + 3000, spokes]),
        ]
    )
    edges = (rng.permutation(4000) - 2000)[edges].tolist() + [
        [9000, 9000],
        [9001, 9002],
        [9002, 9001],
    ]
    components = connected_components(
        make_df(spark, edges, "a bigint, b bigint"), links_per_task
    )
    assert_same_rows(components.df, brute.find_connected_components(edges).items())


@pytest.mark.parametrize("links_per_task", [1_000_000, 150])
def test_shortest_paths(spark, links_per_task):
    rng = np.random.default_rng(2)
    pairs = make_street_grid(rng, 22, 0.75).tolist() + [[0, 1], [5, 5], [900, 901]]
    edges = [
        (a, b, float(rng.choice([0, 1, 2.5, 40])), i % 400 == 0)
        for i, (a, b) in enumerate(pairs)
    ]
    edges_df = make_df(
        spark,
        [(*edge, edge[0]) for edge in edges],
        "a bigint, b bigint, cost double, is_source boolean, place bigint",
    )
    assert_same_rows(
        distances_to_sources(edges_df, links_per_task),
        brute.compute_shortest_distances(edges).items(),
    )


def test_source_node_applies_to_every_partition_containing_it(spark):
    edges = [(0, spoke, 1.0, spoke == 1, spoke) for spoke in range(1, 40)]
    edges_df = make_df(
        spark, edges, "a bigint, b bigint, cost double, is_source boolean, place bigint"
    )
    assert_same_rows(
        distances_to_sources(edges_df, 10),
        [(node, float(node > 1)) for node in range(40)],
    )


def test_density_clustering_matches_dbscan_on_dense_data(spark, either_join):
    rng = np.random.default_rng(3)
    line_offsets = np.linspace(0, 1, 150)[:, None] * (30, 12)
    unit_normal = np.array([-12, 30]) / np.hypot(12, 30)
    xy = np.vstack(
        [
            rng.uniform(0, 900, (700, 2)),
            rng.normal(450, 40, (1200, 2)),
            np.tile((2000.0, 0.0), (30, 1)),
            # Two pairs of dense parallel lines just over eps apart. One point near the middle connects the second pair.
            *(
                start + line_offsets + side * 50.2 * unit_normal
                for start in (3000, 5000)
                for side in (0, 1)
            ),
            5000 + line_offsets[70] + 0.3 * unit_normal,
        ]
    )
    keys = rng.permutation(len(xy)).tolist()
    points_df = make_df(
        spark,
        [(key, *coords) for key, coords in zip(keys, xy.tolist())],
        "key bigint, x double, y double",
    )
    assert_same_rows(
        cluster_by_density(points_df, "key", 50, 10), brute.run_dbscan(keys, xy, 50, 10)
    )


def test_patches_merge_across_tile_boundaries(spark):
    mask = np.random.default_rng(4).random((2, 90, 100)) < 0.6
    mask[0, 32:64, 32:64] = False
    windows = {
        key: mask[key[0], 32 * key[1] :, 32 * key[2] :][:32, :32]
        for key in np.ndindex(2, 3, 4)
    }
    rows = [
        (*key, window.shape[1], np.flatnonzero(window).tolist())
        for key, window in windows.items()
    ]
    tiles_df = make_df(
        spark,
        rows,
        "scene_id int, tile_row int, tile_col int, width int, members array<int>",
    )
    assert_same_rows(
        connected_patches(tiles_df, "members"),
        find_water_bodies(set(map(tuple, np.argwhere(mask).tolist()))),
    )
