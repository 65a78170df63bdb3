"""Compare shingle sets within candidate blocks, using tasks of bounded size.

A block that fits in a task is shuffled there once, and tiny blocks share a task. A larger block is split into
overlapping tiles, which connects most of a near-duplicate cluster at linear cost. Only the sets left outside the
block's largest component then need to be compared with all other members.

In column names, a ``meeting`` is a comparison group, a ``host`` is a member of its block's largest component by weight,
and a ``guest`` is any other member.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from landlattice.execution import (
    MaterializedFrame,
    with_columns,
    repartition_for_compute,
    materialize,
    materialize_with_stats,
    prepare_shuffle_join_side,
    aggregate_by,
)
from landlattice.kernels.batches import (
    expand_ranges,
    counts_to_offsets,
    rank_in_runs,
    run_starts,
    split_by_cost,
)
from landlattice.kernels.components import lowest_linked
from landlattice.llm.words import Words, build_shingle_sets
from landlattice.operators.graph import connected_components

# Target shingles per task. Each set counts as at least ``_LEAST_WEIGHT``, which also bounds the sets per task.
_TASK_WEIGHT, _LEAST_WEIGHT = 1 << 20, 128

# Blocks smaller than this fraction of a task are combined into bundles of about that size.
_BUNDLE_FRACTION = 1 / 16

# One in this many members of a large block is also assigned to a second tile, to connect the tiles.
_NUM_BRIDGES = 8

# Posting list entries scanned per batch. Lists with over a twelfth of a task's sets become dense matrix columns.
_ENTRIES_AT_ONCE, _DENSE_SHARE = 1 << 19, 1 / 12

_MEMBER_COLUMNS = ["block", "node", "weight", "block_weight"]


class Similarity(NamedTuple):
    """Two texts match if their sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``."""

    width: int
    threshold: Fraction

    def shingles(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts, lower=True)
        return build_shingle_sets(words.hashes(), words.offsets, self.width)

    def links(
        self, texts: pa.ChunkedArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the earlier row, later row and intersection size of each similar pair, batched by later row."""
        shingles, offsets = self.shingles(texts)
        sizes, (num, den) = np.diff(offsets), self.threshold.as_integer_ratio()
        for rows, overlap in _count_shared_shingles(shingles, offsets):
            is_similar = overlap * (num + den) >= num * np.add.outer(
                sizes[rows], sizes[: rows.stop]
            )
            later, earlier = np.nonzero(np.tril(is_similar, rows.start - 1))
            yield earlier, rows.start + later, overlap[later, earlier]


def _count_shared_shingles(
    shingles: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield slices of sets and their intersection sizes with every earlier set, using an inverted index."""
    num_sets = len(offsets) - 1
    order = np.argsort(shingles, kind="stable")
    set_ids = np.repeat(np.arange(num_sets, dtype=np.int32), np.diff(offsets))
    is_run_start = run_starts(shingles[order])
    postings = set_ids[order]
    lengths = np.diff(np.flatnonzero(is_run_start), append=len(order))
    is_dense = np.repeat(lengths > max(num_sets * _DENSE_SHARE, 2), lengths)
    matrix = np.zeros((num_sets, np.count_nonzero(is_run_start & is_dense)), np.float32)
    matrix[postings[is_dense], np.cumsum(is_run_start[is_dense]) - 1] = 1

    positions, num_preceding = np.empty((2, len(order)), np.int32)
    positions[order], num_preceding[order] = (
        np.arange(len(order)),
        rank_in_runs(is_run_start) * ~is_dense,
    )
    for rows in split_by_cost(
        np.diff(counts_to_offsets(num_preceding)[offsets]) + num_sets, _ENTRIES_AT_ONCE
    ):
        batch = slice(*offsets[[rows.start, rows.stop]])
        overlap = (matrix[rows] @ matrix[: rows.stop].T).astype(np.int64)
        entry_idx, posting_idx = expand_ranges(
            positions[batch] - num_preceding[batch], num_preceding[batch]
        )
        sparse_overlap = np.bincount(
            (set_ids[batch][entry_idx] - rows.start) * rows.stop
            + postings[posting_idx],
            minlength=overlap.size,
        )
        yield rows, overlap + sparse_overlap.reshape(overlap.shape)


def _find_spanning_edges(similarity: Similarity, rows: pa.Table) -> pa.Table:
    """Return each matched node ``a``, the root ``b`` of its component within these rows, and its ``degree``."""
    nodes = rows["node"].to_numpy()
    root = np.arange(len(rows))
    degree = np.zeros(len(rows), np.int64)
    for a, b, _ in similarity.links(rows["text"]):
        roots_differ = root[a] != root[b]
        root = lowest_linked(len(root), root[a[roots_differ]], root[b[roots_differ]])[
            root
        ]
        degree += np.bincount(np.append(a, b), minlength=len(rows))
    return pa.table({"a": nodes, "b": nodes[root], "degree": degree}).filter(degree > 0)


def _find_similar_pairs(
    similarity: Similarity, rows: pa.Table
) -> Iterator[pa.RecordBatch]:
    nodes = rows["node"].to_numpy()
    for a, b, overlap in similarity.links(rows["text"]):
        yield pa.record_batch(
            [*np.sort([nodes[a], nodes[b]], axis=0), overlap], ["a", "b", "n_common"]
        )


def merge_blocks(members: DataFrame) -> MaterializedFrame:
    """Merge heavily overlapping blocks and compute their weights, given ``block``, ``node``, ``size`` rows.

    A near-duplicate cluster appears in several blocks. Each set votes for its lowest block ID, and a block merges into
    its top choice if that has at least a third of its votes. As a result, a text is rarely sent to multiple blocks.
    """
    with_min_block = materialize(
        with_columns(members, lowest="min(block) OVER (PARTITION BY node)")
    )
    votes = aggregate_by(with_min_block, ["block", "lowest"], votes="count(1)")
    target_block = (
        "IF(3 * max(votes) >= sum(votes), max(struct(votes, lowest)).lowest, block)"
    )
    remapped_df = with_min_block.join(
        prepare_shuffle_join_side(aggregate_by(votes, ["block"], merged=target_block)),
        "block",
    )
    merged_df = remapped_df.selectExpr(
        "merged AS block", "node", f"greatest(size, {_LEAST_WEIGHT}) AS weight"
    ).distinct()
    weighted_df = merged_df.join(
        prepare_shuffle_join_side(
            aggregate_by(merged_df, ["block"], block_weight="sum(weight)")
        ),
        "block",
    )
    tiny_weight = f"coalesce(sum(IF(block_weight < {_TASK_WEIGHT * _BUNDLE_FRACTION}, weight, 0)), 0)"
    return materialize_with_stats(
        weighted_df,
        tiny_weight=tiny_weight,
        has_large=f"max(block_weight > {_TASK_WEIGHT})",
    )


def _assign_small_blocks(members: MaterializedFrame) -> DataFrame:
    """Assign each ``node`` of a block that fits in one task to a single comparison group."""
    bundle_weight = _TASK_WEIGHT * _BUNDLE_FRACTION
    bundle_id = f"pmod(xxhash64(block), {int(members.figures['tiny_weight'] // bundle_weight) + 1}L)"
    group_ids = (
        f"array(IF(block_weight < {bundle_weight}, {bundle_id}, block)) AS meetings"
    )
    return members.df.where(f"block_weight <= {_TASK_WEIGHT}").selectExpr(
        "node", group_ids
    )


def _assign_overlapping_tiles(
    members: DataFrame, seed: int, is_hub: str = "false"
) -> DataFrame:
    """Assign each ``node`` to the comparison groups of one or two random tiles of its block, or all tiles for a hub."""
    first_tile, second_tile = (
        f"pmod(xxhash64(node, {seed}, {salt}), tiles)" for salt in (1, 2)
    )
    node_tiles = f"""CASE WHEN {is_hub} THEN sequence(0L, tiles - 1)
        WHEN pmod(xxhash64(node, {seed}), {_NUM_BRIDGES}) = 0 THEN array({first_tile}, {second_tile}) ELSE array({first_tile}) END"""
    tiled_df = with_columns(
        members, tiles=f"ceil(block_weight * {1 + 1 / _NUM_BRIDGES}D / {_TASK_WEIGHT})"
    )
    return tiled_df.selectExpr(
        "node", f"transform({node_tiles}, tile -> xxhash64(block, tile)) AS meetings"
    )


def _assign_tile_pairs(members: DataFrame) -> DataFrame:
    """Assign each ``node`` to groups that pair its tile with the block's other tiles, skipping host-host pairs."""
    tile_weight = _TASK_WEIGHT // 2
    tile_counts = {
        "guests": f"ceil(guest_weight / {tile_weight})",
        "hosts": f"ceil((block_weight - guest_weight) / {tile_weight})",
    }
    tiled_df = with_columns(members, **tile_counts)
    assigned_df = with_columns(
        tiled_df,
        tile="IF(is_host, guests + pmod(xxhash64(node), hosts), pmod(xxhash64(node), guests))",
    )
    other_tiles = "array_remove(sequence(0L, guests + IF(is_host, 0, hosts) - 1), tile)"
    group_ids = f"transform({other_tiles}, other -> xxhash64(block, least(tile, other), greatest(tile, other)))"
    return assigned_df.selectExpr("node", f"{group_ids} AS meetings")


def _convene(seats: DataFrame, texts: DataFrame) -> GroupedData:
    """Join the group assignments in ``seats`` to each node's text, and group the rows by comparison group."""
    groups_by_node = aggregate_by(
        seats, ["node"], meetings="array_distinct(flatten(collect_list(meetings)))"
    )
    exploded_df = groups_by_node.join(texts.hint("merge"), "node").selectExpr(
        "node", "text", "explode(meetings) AS meeting"
    )
    return repartition_for_compute(exploded_df, "meeting").groupBy("meeting")


def _find_unresolved_blocks(
    members: DataFrame, components: DataFrame
) -> MaterializedFrame:
    """Return members of blocks that still span multiple components. ``is_host`` flags the largest one by weight."""
    labelled_df = members.select(*_MEMBER_COLUMNS).join(
        components.hint("merge"), "node", "left"
    )
    labelled_df = with_columns(labelled_df, component="coalesce(component, node)")
    component_weights = aggregate_by(
        labelled_df, ["block", "component"], weight="sum(weight)"
    )
    largest_components = prepare_shuffle_join_side(
        aggregate_by(
            component_weights, ["block"], host="max(struct(weight, component))"
        )
    )
    flagged_df = labelled_df.join(largest_components, "block").selectExpr(
        *_MEMBER_COLUMNS,
        "component = host.component AS is_host",
        "block_weight - host.weight AS guest_weight",
    )
    return materialize_with_stats(
        flagged_df.where("guest_weight > 0"),
        sent="sum(weight)",
        work="sum(double(weight) * guest_weight)",
    )


def cluster_blocks(
    members: MaterializedFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the ``component`` of each matched ``node``, given the output of ``merge_blocks`` and the node texts."""

    def compute_edges(seats: DataFrame) -> DataFrame:
        groups = _convene(seats, texts)
        schema = "a bigint, b bigint, degree bigint"
        return materialize(
            groups.applyInArrow(
                lambda rows: _find_spanning_edges(similarity, rows), schema
            )
        )

    large_blocks = members.df.where(f"block_weight > {_TASK_WEIGHT}")
    prev_cost = math.inf
    edges = compute_edges(
        _assign_small_blocks(members).union(_assign_overlapping_tiles(large_blocks, 0))
    )
    for seed in count(1):
        components = connected_components(edges).df
        if (
            not members.figures["has_large"]
            or not (
                unresolved := _find_unresolved_blocks(large_blocks, components)
            ).rows
        ):
            return components
        large_blocks = unresolved.df
        cost = unresolved.figures["work"]
        if cost <= _TASK_WEIGHT * unresolved.figures["sent"] or cost > 0.8 * prev_cost:
            return connected_components(
                edges.union(compute_edges(_assign_tile_pairs(large_blocks)))
            ).df
        # Many sets remain unresolved. They may all match only one original, which would be the highest-degree node.
        degrees = large_blocks.join(
            edges.selectExpr("a AS node", "degree").hint("merge"), "node"
        )
        hubs = prepare_shuffle_join_side(
            aggregate_by(degrees, ["block"], hub="max(struct(degree, node)).node")
        )
        assignments = _assign_overlapping_tiles(
            large_blocks.join(hubs, "block", "left"), seed, "node = hub"
        )
        edges = edges.union(compute_edges(assignments))
        prev_cost = cost


def list_similar_pairs(
    members: MaterializedFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the distinct similar node pairs within blocks as ``a``, ``b`` and ``n_common``, with ``a < b``."""

    def compare_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _find_similar_pairs(similarity, pa.Table.from_batches(batches))

    large_blocks = with_columns(
        members.df.where(f"block_weight > {_TASK_WEIGHT}"),
        is_host="false",
        guest_weight="block_weight",
    )
    groups = _convene(
        _assign_small_blocks(members).union(_assign_tile_pairs(large_blocks)), texts
    )
    return groups.applyInArrow(
        compare_group, "a bigint, b bigint, n_common bigint"
    ).distinct()
