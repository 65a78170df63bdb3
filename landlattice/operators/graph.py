"""Connected components and shortest paths for graphs whose paths span many thousands of edges.

One shuffle per hop is impractical on such graphs. Instead each task fully solves a bounded partition of
the edges, and Spark reconciles the boundary nodes shared between partitions. Every iteration is
checkpointed, so a lost executor costs one iteration at most. Edges are undirected, with endpoints ``a`` and ``b``.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from landlattice.execution import (
    MaterializedFrame,
    with_columns,
    broadcast_if_small,
    materialize,
    materialize_with_stats,
    get_parallelism,
    aggregate_by,
)
from landlattice.kernels.batches import expand_ranges, counts_to_offsets
from landlattice.kernels.components import lowest_linked

EDGES_PER_TASK = 500_000

# Iterations alternate between these edge orientations, following Kiveris et al., "Connected Components in MapReduce
# and Beyond" (2014). The first never adds edges, and the second halves long paths.
_CANONICAL_EDGE_SQL = "inline(array(struct(greatest(a, b) AS a, least(a, b) AS b)))"
_BIDIRECTIONAL_EDGES_SQL = "inline(array(struct(a, b), struct(b AS a, a AS b)))"

_SUBGRAPH_SCHEMA = "nodes array<bigint>, offsets array<bigint>, heads array<bigint>, costs array<double>"
_RELAXATION_SCHEMA = (
    "share int, distances array<double>, node array<bigint>, distance array<double>"
)


def _choose_num_partitions(edges: MaterializedFrame, edges_per_task: int) -> int:
    """Choose enough partitions for ``edges_per_task``: at least two, and up to one per core if each has enough work."""
    parallelism = min(
        get_parallelism(edges.df.sparkSession), 5 * edges.rows // edges_per_task
    )
    return max(math.ceil(edges.rows / edges_per_task), parallelism, 2)


def _index_nodes(edges: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted, distinct node ids, and each edge's two endpoints as indices into them."""
    node_ids, endpoints = np.unique(
        np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]),
        return_inverse=True,
    )
    return node_ids, *np.split(endpoints, 2)


def _find_local_components(batches):
    if batch_list := list(batches):
        node_ids, a, b = _index_nodes(pa.Table.from_batches(batch_list))
        yield pa.RecordBatch.from_arrays(
            [node_ids, node_ids[lowest_linked(len(node_ids), a, b)]],
            ["node", "component"],
        )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> MaterializedFrame:
    """Return one row per ``node`` with its ``component``, the lowest node id reachable from it.

    Each iteration contracts every partition-local component to its lowest node. Where partitions assign
    a node different roots, those roots are linked to form the edges of the next, much smaller iteration.
    """
    root_mappings = []
    remaining = materialize_with_stats(edges.select("a", "b"))
    while not root_mappings or remaining.rows > edges_per_task:
        oriented = remaining.df.selectExpr(
            _BIDIRECTIONAL_EDGES_SQL if len(root_mappings) % 2 else _CANONICAL_EDGE_SQL
        )
        partitioned = oriented.repartitionByRange(
            _choose_num_partitions(remaining, edges_per_task), "a", "b"
        )
        local_components = partitioned.mapInArrow(
            _find_local_components, "node bigint, component bigint"
        )
        node_roots = materialize(
            aggregate_by(
                local_components, ["node"], roots="sort_array(collect_set(component))"
            )
        )
        root_mappings.append(node_roots.selectExpr("node", "roots[0] AS root"))
        root_edges = node_roots.where("size(roots) > 1").selectExpr(
            "roots[0] AS a", "explode(roots) AS b"
        )
        remaining = materialize_with_stats(root_edges.where("a != b").distinct())

    # coalesce(1) is safe: the remaining edges have been counted and fit in a single task.
    labels = materialize_with_stats(
        remaining.df.coalesce(1).mapInArrow(
            _find_local_components, "node bigint, component bigint"
        )
    )
    for roots in reversed(root_mappings):
        joined = roots.join(
            labels.for_join().withColumnRenamed("node", "root"), "root", "left"
        )
        labels = materialize_with_stats(
            joined.selectExpr("node", "coalesce(component, root) AS component")
        )
    return labels


def _pack_single_row(**arrays: np.ndarray) -> dict[str, pa.Array]:
    return {
        name: pa.ListArray.from_arrays([0, len(array)], array)
        for name, array in arrays.items()
    }


def _pack_subgraph(batches):
    """Pack a partition's edges into one row, as a weighted adjacency list in compressed sparse row (CSR) format."""
    if batch_list := list(batches):
        edges = pa.Table.from_batches(batch_list)
        node_ids, a, b = _index_nodes(edges)
        tails = np.concatenate([a, b])
        order = np.argsort(tails, kind="stable")
        yield pa.record_batch(
            _pack_single_row(
                nodes=node_ids,
                offsets=counts_to_offsets(np.bincount(tails)),
                heads=np.concatenate([b, a])[order],
                costs=np.tile(edges["cost"].to_numpy(), 2)[order],
            )
        )


def _relax_edges(batches):
    """Apply incoming candidate distances to each subgraph and relax its edges, frontier by frontier, to convergence."""
    for subgraph in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        nodes, offsets, heads, costs, boundary, previous_distances = (
            subgraph[name].flatten().to_numpy()
            for name in ("nodes", "offsets", "heads", "costs", "border", "distances")
        )
        targets, candidate_distances = (
            field.to_numpy() for field in subgraph["offers"].flatten().flatten()
        )
        distances = previous_distances.copy()
        seeded_distances = previous_distances.copy()
        np.minimum.at(seeded_distances, targets, candidate_distances)
        while (is_shorter := candidate_distances < distances[targets]).any():
            np.minimum.at(
                distances, targets[is_shorter], candidate_distances[is_shorter]
            )
            frontier = np.unique(targets[is_shorter])
            tail_indices, edge_indices = expand_ranges(
                offsets[frontier], offsets[frontier + 1] - offsets[frontier]
            )
            targets = heads[edge_indices]
            candidate_distances = (
                distances[frontier][tail_indices] + costs[edge_indices]
            )
        improved = boundary[distances[boundary] < seeded_distances[boundary]]
        row = _pack_single_row(
            distances=distances, node=nodes[improved], distance=distances[improved]
        )
        yield pa.record_batch({"share": subgraph["share"]} | row)


def distances_to_sources(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` with its shortest ``distance`` to an ``is_source`` edge's endpoint, or null if unreachable.

    Edges have a ``cost`` and a sort key, ``place``, that keeps nearby edges together. The number of iterations is about
    the number of partitions that a shortest path crosses. Distances persist between iterations, and each iteration
    propagates only from the boundary nodes whose distance another partition has improved.
    """
    materialized = materialize_with_stats(
        edges.select("a", "b", "cost", "is_source", "place")
    )
    num_partitions = _choose_num_partitions(materialized, edges_per_task)
    partitioned = materialized.df.repartitionByRange(
        num_partitions, "place", "a", "b"
    ).select("a", "b", "cost")
    subgraphs = materialize(
        with_columns(
            partitioned.mapInArrow(_pack_subgraph, _SUBGRAPH_SCHEMA),
            share="spark_partition_id()",
        )
    )
    subgraph_nodes = subgraphs.selectExpr("share", "posexplode(nodes) AS (at, node)")
    boundary_nodes = materialize_with_stats(
        with_columns(subgraph_nodes, _shares="count(1) OVER (PARTITION BY node)").where(
            "_shares > 1"
        )
    )
    boundaries = aggregate_by(boundary_nodes.df, ["share"], border="collect_list(at)")
    graphs = with_columns(
        subgraphs.join(broadcast_if_small(boundaries), "share", "left"),
        border="coalesce(border, array())",
    )

    state = subgraphs.selectExpr(
        "share", "array_repeat(double('Infinity'), size(nodes)) AS distances"
    )
    sources = (
        materialized.df.where("is_source")
        .selectExpr("explode(array(a, b)) AS node")
        .distinct()
    )
    seeds = with_columns(
        subgraph_nodes.join(sources.hint("merge"), "node"), distance="0D"
    )
    messages = materialize_with_stats(
        aggregate_by(seeds, ["share"], offers="collect_list(struct(at, distance))")
    )
    while messages.rows:
        # One id per partition is small enough to broadcast for any graph.
        active_ids = messages.df.select("share").hint("broadcast")
        active = state.join(messages.for_join(), "share").join(
            graphs.join(active_ids, "share").hint("merge"), "share"
        )
        inactive = state.join(active_ids, "share", "left_anti")
        relaxed = materialize(
            active.mapInArrow(_relax_edges, _RELAXATION_SCHEMA).unionByName(
                inactive, allowMissingColumns=True
            )
        )
        state = relaxed.select("share", "distances")
        updates = relaxed.selectExpr(
            "share AS sender", "inline(arrays_zip(node, distance))"
        )
        best_updates = aggregate_by(
            updates, ["node"], best="min(struct(distance, sender))"
        ).join(boundary_nodes.for_join(), "node")
        outgoing = best_updates.where("share != best.sender")
        messages = materialize_with_stats(
            aggregate_by(
                outgoing, ["share"], offers="collect_list(struct(at, best.distance))"
            )
        )

    explode_sql = "inline(arrays_zip(nodes, distances)) AS (node, found)"
    node_distances = subgraphs.join(state.hint("merge"), "share").selectExpr(
        explode_sql
    )
    return aggregate_by(
        node_distances, ["node"], distance="nullif(min(found), double('Infinity'))"
    )
