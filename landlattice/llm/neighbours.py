"""Maximum inner product search with one vantage-point tree per shard, based on Yianilos (1993).

Top-level vantage points partition the vectors into regions, and each region is hash-partitioned into shards of bounded
size. A query searches its home region first, and then only the regions that could improve on those results.

A region or subtree is pruned when ``relaxation`` times its triangle-inequality bound exceeds the distance to the worst
current neighbour. A relaxation of 1 gives an exact search. The recall loss at larger values depends on the data: 4
loses almost nothing on vectors that span 64 dimensions, but misses most neighbours in 8. The relaxation is therefore
calibrated by default.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landlattice.execution import (
    MaterializedFrame,
    with_columns,
    repartition_for_compute,
    broadcast_if_small,
    materialize,
    materialize_with_stats,
    aggregate_by,
)
from landlattice.functions.sql import is_finite
from landlattice.kernels.batches import (
    expand_batches,
    expand_ranges,
    counts_to_offsets,
    rank_in_runs,
    run_starts,
)
from landlattice.llm.corpus import read_table
from landlattice.llm.regions import (
    DISTANCE_TOLERANCE,
    VantagePointTree,
    cosine_to_chord_distance,
    project_to_unit_sphere,
)
from landlattice.llm.words import mix64
from landlattice.operators.features import first_per_group

_RELAXATIONS = (1.1, 1.25, 1.5, 2, 3, 4, 5, 6, 8, 12, 16, 24)

_TREES_SCHEMA = (
    "dims int, region bigint, shard bigint, points array<double>, ids array<bigint>, id_offsets array<bigint>, "
    "vantage array<bigint>, nearest array<double>, furthest array<double>"
)
_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)

# Minimum number of sampled vectors per region.
_SAMPLED_PER_REGION = 16


class Calibration(NamedTuple):
    """Settings for tuning the relaxation: target recall against brute force, and maximum sampled queries per task."""

    recall: float = 0.97
    queries: int = 128


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


class _VantagePointTree(NamedTuple):
    """A balanced tree over deduplicated vectors, each stored with its ids in ascending order.

    Node i has children 2i + 1 and 2i + 2, which hold the inner and outer halves of its slice of ``points``.
    ``nearest`` and ``furthest`` are a node's minimum and maximum distances from its parent's ``vantage`` point.
    """

    points: np.ndarray
    ids: np.ndarray
    id_offsets: np.ndarray
    vantage: np.ndarray
    nearest: np.ndarray
    furthest: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int
    ) -> _VantagePointTree:
        points, inverse = np.unique(vectors, axis=0, return_inverse=True)
        projected = project_to_unit_sphere(points, np.linalg.norm(points, axis=1).max())
        num_internal = (1 << ((len(points) - 1) // leaf_size).bit_length()) - 1
        order = np.arange(len(points))
        node_ranges = [(0, len(points))]
        vantage, (nearest, furthest) = np.empty(num_internal, np.int64), np.zeros(
            (2, 2 * num_internal + 1)
        )
        for node in range(num_internal):
            start, end = node_ranges[node]
            members = order[start:end]
            half = (end - start) // 2
            candidates = members[:: max(len(members) // 8, 1)]
            distances = cosine_to_chord_distance(
                projected[candidates] @ projected[members].T
            )
            pivot = distances.var(axis=1).argmax()
            vantage[node], by_distance = candidates[pivot], np.argsort(
                distances[pivot], kind="stable"
            )
            nearest[2 * node + 1 : 2 * node + 3] = distances[
                pivot, by_distance[[0, half]]
            ]
            furthest[2 * node + 1 : 2 * node + 3] = distances[
                pivot, by_distance[[half - 1, -1]]
            ]
            order[start:end] = members[by_distance]
            node_ranges += [(start, start + half), (start + half, end)]
        position = np.argsort(order)
        ids = ids[np.lexsort((ids, position[inverse]))]
        return cls(
            points[order],
            ids,
            counts_to_offsets(np.bincount(position[inverse])),
            position[vantage],
            nearest,
            furthest,
        )

    def search(
        self, queries: np.ndarray, floors: np.ndarray, k: int, relaxation: float
    ) -> np.ndarray:
        """Return the indices of the top ``k`` points found for each query, padded with -1.

        ``floors`` holds each query's minimum score. Queries traverse the tree as a batch, nearer child first.
        """
        scale = (
            np.linalg.norm(queries, axis=1) * np.linalg.norm(self.points, axis=1).max()
        )
        top_scores = np.full((len(queries), k), -np.inf)
        top_points = np.zeros((len(queries), k), np.int64)

        def scan_leaf(start: int, end: int, active: np.ndarray) -> None:
            scores = queries[active] @ self.points[start:end].T
            row, column = np.nonzero(
                scores >= np.maximum(top_scores[active, -1], floors[active])[:, None]
            )
            improved = active[row[run_starts(row)]]
            query_idx = np.append(np.repeat(improved, k), active[row])
            merged_scores = np.append(top_scores[improved], scores[row, column])
            merged_points = np.append(top_points[improved], start + column)
            order = np.lexsort(
                (self.ids[self.id_offsets[merged_points]], -merged_scores, query_idx)
            )
            top_idx = order[rank_in_runs(run_starts(query_idx[order])) < k].reshape(
                -1, k
            )
            top_scores[improved], top_points[improved] = (
                merged_scores[top_idx],
                merged_points[top_idx],
            )

        def visit(node: int, start: int, end: int, active: np.ndarray) -> None:
            if node >= len(self.vantage):
                return scan_leaf(start, end, active)
            inner = 2 * node + 1
            outer = 2 * node + 2
            middle = (start + end) // 2
            distance = cosine_to_chord_distance(
                queries[active] @ self.points[self.vantage[node]] / scale[active]
            )
            is_inside = 2 * distance <= self.furthest[inner] + self.nearest[outer]
            for child, query_mask in (
                (inner, is_inside),
                (outer, True),
                (inner, ~is_inside),
            ):
                bound = (
                    np.maximum(
                        self.nearest[child] - distance, distance - self.furthest[child]
                    )
                    - DISTANCE_TOLERANCE
                )
                threshold = np.maximum(top_scores[active, -1], floors[active])
                should_visit = query_mask & (
                    relaxation * bound
                    <= cosine_to_chord_distance(threshold / scale[active])
                )
                if should_visit.any():
                    visit(
                        child,
                        *((start, middle) if child == inner else (middle, end)),
                        active[should_visit],
                    )

        visit(0, 0, len(self.points), np.arange(len(queries)))
        return np.where(np.isfinite(top_scores), top_points, -1)

    def calibrate(
        self, sample: np.ndarray, floors: np.ndarray, k: int, target_recall: float
    ) -> float:
        """Return the largest relaxation that meets ``target_recall`` against brute force on sampled queries, else 1."""
        scores = sample @ self.points.T
        is_neighbour = (
            scores
            >= np.maximum(np.partition(scores, -k, axis=1)[:, -k], floors)[:, None]
        )
        min_hits = target_recall * np.minimum(is_neighbour.sum(axis=1), k).sum()

        def is_below_target(relaxation: float) -> bool:
            results = self.search(sample, floors, k, relaxation)
            return (
                not min_hits
                or np.take_along_axis(is_neighbour, results, 1)[results >= 0].sum()
                < min_hits
            )

        return (1, *_RELAXATIONS)[bisect_left(_RELAXATIONS, True, key=is_below_target)]


def _build_shard(leaf_size: int, rows: pa.Table) -> pa.Table:
    tree = _VantagePointTree.build(
        rows["vec_id"].to_numpy(), _to_matrix(rows["vector"]), leaf_size
    )
    arrays = {
        name: pa.ListArray.from_arrays([0, array.size], array.ravel())
        for name, array in tree._asdict().items()
    }
    return pa.table(
        {name: rows[name][:1] for name in ("dims", "region", "shard")} | arrays
    )


def _search_shard(
    k: int, relaxation: float | Calibration, trees: pa.Table, block: pa.Table
) -> pa.Table:
    if not len(trees) or not len(block):
        return _RESULT_SCHEMA.empty_table()
    query_ids = block["vec_id"].to_numpy()
    queries = _to_matrix(block["vector"])
    points, *other_fields = (
        trees[name][0].values.to_numpy() for name in _VantagePointTree._fields
    )
    tree = _VantagePointTree(points.reshape(-1, queries.shape[1]), *other_fields)
    num_candidates = min(k + 1, len(tree.points))
    # Lower each score threshold by the matrix product's possible rounding error so that ties are still found.
    tolerance = (
        1e-12
        * np.linalg.norm(queries, axis=1)
        * np.linalg.norm(tree.points, axis=1).max()
    )
    floors = block["floor"].to_numpy() - tolerance
    if isinstance(relaxation, Calibration):
        sample_idx = np.argsort(mix64(query_ids.view(np.uint64)))[: relaxation.queries]
        relaxation = tree.calibrate(
            queries[sample_idx], floors[sample_idx], num_candidates, relaxation.recall
        )
    hits = tree.search(queries, floors, num_candidates, relaxation)
    # Sum in index order so identical vectors score identically in every shard; a matrix product does not ensure this.
    scores = np.column_stack(
        [
            np.cumsum(queries * tree.points[column], axis=1)[:, -1].copy()
            for column in hits.T
        ]
    )
    id_counts = np.minimum(np.diff(tree.id_offsets)[hits], k + 1) * (hits >= 0)
    hit_idx, id_idx = expand_ranges(tree.id_offsets[hits].ravel(), id_counts.ravel())
    columns = (
        query_ids[hit_idx // hits.shape[1]],
        tree.ids[id_idx],
        scores.ravel()[hit_idx],
    )
    order = np.lexsort((columns[1], -columns[2], columns[0]))
    order = order[columns[0][order] != columns[1][order]]
    top_idx = order[rank_in_runs(run_starts(columns[0][order])) < k]
    return pa.table([column[top_idx] for column in columns], schema=_RESULT_SCHEMA)


def _exact_top_k_scores(
    queries: np.ndarray, k: int, shards: pa.Array
) -> Iterator[tuple]:
    """Yield the ``k`` largest inner products for each query in each shard, computed by brute force."""
    for row, points in enumerate(shards):
        scores = np.sort(
            queries @ points.values.to_numpy().reshape(-1, queries.shape[1]).T, axis=1
        )[:, -k:]
        yield np.full(scores.size, row), np.repeat(
            np.arange(len(queries)), scores.shape[1]
        ), scores.ravel()


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return candidates.selectExpr("query_id", rank, "vec_id", "score").where(
        f"rank <= {k}"
    )


def _prepare_vectors(vectors: DataFrame) -> MaterializedFrame:
    df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    squared_norm = (
        "aggregate(vector, 0D, (sum, x) -> sum + x * x, sum -> nullif(sum, 0D))"
    )
    deduped = aggregate_by(
        df.where(f"vec_id IS NOT NULL AND {is_finite(squared_norm)}"),
        ["vec_id"],
        vector="max(vector)",
    )
    return materialize_with_stats(
        with_columns(deduped, dims="size(vector)"), longest=f"sqrt(max({squared_norm}))"
    )


def _fit_regions(
    vectors: MaterializedFrame, shard_bytes: int, sample_size: int
) -> dict[int, VantagePointTree]:
    """Fit regions of roughly one shard each, for every dimensionality that is frequent in a hash-based sample."""
    sample = vectors.df.orderBy(F.xxhash64("vec_id")).limit(sample_size).toArrow()
    regions = {}
    for dims in sample["dims"].unique().to_pylist():
        matrix = _to_matrix(sample.filter(pc.field("dims") == dims)["vector"])
        num_shards = math.ceil(
            8 * matrix.size * vectors.rows / len(sample) / shard_bytes
        )
        if (
            levels := min(
                (num_shards - 1).bit_length(),
                (len(matrix) // _SAMPLED_PER_REGION).bit_length() - 1,
            )
        ) > 0:
            regions[dims] = VantagePointTree.fit(
                matrix, vectors.figures["longest"], levels
            )
    return regions


def _route_to_regions(
    df: DataFrame,
    regions: dict[int, VantagePointTree],
    route: Callable,
    home: bool = True,
) -> DataFrame:
    """Replicate each row for every ``region`` that ``route`` assigns to it.

    Rows whose dimensionality has no fitted regions go to region 0 if ``home`` is true, and are dropped otherwise.
    """

    def route_batch(
        dims: pa.Array, vectors: pa.Array, floors: pa.Array
    ) -> Iterator[tuple]:
        for num_dims in dims.unique().to_pylist():
            indices = np.flatnonzero(dims.to_numpy() == num_dims)
            for chunk in (
                np.array_split(indices, 1 + len(indices) // 256)
                if num_dims in regions
                else ()
            ):
                row, region = route(
                    regions[num_dims],
                    _to_matrix(vectors.take(chunk)),
                    floors.to_numpy()[chunk],
                )
                yield chunk[row], region
            if home and num_dims not in regions:
                yield indices, np.zeros_like(indices)

    inputs = with_columns(
        df,
        _dims="dims",
        _vector="vector",
        _floor="floor" if "floor" in df.columns else "0D",
    )
    return expand_batches(
        inputs, ["_dims", "_vector", "_floor"], route_batch, "region bigint"
    )


def _other_regions(
    relaxation: float,
    regions: VantagePointTree,
    queries: np.ndarray,
    floors: np.ndarray,
) -> tuple:
    row, region, _ = regions.within(
        queries, regions.distance_of(queries, floors) / relaxation
    )
    is_other = region != regions.of_queries(queries)[row]
    return row[is_other], region[is_other]


def _shares(
    df: DataFrame, name: str, size_bytes: int
) -> tuple[DataFrame, MaterializedFrame]:
    """Hash each region's rows by id into buckets of bounded size. Return the rows and the bucket count per region."""
    counts = aggregate_by(
        df, ["dims", "region"], **{f"{name}s": f"ceil(8 * sum(dims) / {size_bytes})"}
    )
    counts = materialize_with_stats(counts, total=f"coalesce(sum({name}s), 0)")
    bucketed = with_columns(
        df.join(counts.for_join(), ["dims", "region"]),
        **{name: f"pmod(xxhash64(vec_id), {name}s)"},
    )
    return bucketed.drop(f"{name}s"), counts


class VantageIndex(NamedTuple):
    """A sharded vector index: one row per tree, ``regions`` keyed by dimensionality, and shard counts per region."""

    trees: DataFrame
    regions: dict[int, VantagePointTree]
    shard_counts: MaterializedFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        shard_bytes: int = 8 << 20,
        leaf_size: int = 128,
        sample_size: int = 16_384,
    ) -> VantageIndex:
        """Index every valid ``embedding`` by ``vec_id``, fitting the regions on at most ``sample_size`` vectors.

        Each region is sharded by id hash, so clusters and duplicate vectors do not cause skew. Rows are dropped if the
        id is null, or the vector is null, empty, zero, or has a null or non-finite component. Rows are deduplicated by
        id, keeping the lexicographically greatest vector. Other columns are ignored.
        """
        if leaf_size < 2:
            raise ValueError("leaf_size must be at least 2")
        valid = _prepare_vectors(vectors)
        regions = _fit_regions(valid, shard_bytes, sample_size)
        routed = _route_to_regions(
            valid.df,
            regions,
            lambda tree, matrix, _: (slice(None), tree.of_vectors(matrix)),
        )
        sharded, shard_counts = _shares(routed, "shard", shard_bytes)
        groups = repartition_for_compute(sharded, "dims", "region", "shard").groupBy(
            "dims", "region", "shard"
        )
        trees = groups.applyInArrow(
            lambda rows: _build_shard(leaf_size, rows), _TREES_SCHEMA
        )
        return cls(materialize(trees), regions, shard_counts)

    @property
    def shards(self) -> int:
        return self.shard_counts.figures["total"]

    def search(
        self,
        queries: DataFrame,
        k: int,
        relaxation: float | Calibration = Calibration(),
        block_bytes: int = 64 << 20,
    ) -> DataFrame:
        """Return each query's top ``k`` inner product matches: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

        Queries use the same schema as the indexed rows. In each of the two passes a tree is shuffled once, plus once
        for every additional ``block_bytes`` of queries routed to it. A query never matches its own id or a vector of
        different dimensionality, and returns fewer than ``k`` rows if there are too few candidates. Ties are broken by
        ascending id. Invalid queries, empty input or an empty index produce no rows.
        """
        if k < 1 or (not isinstance(relaxation, Calibration) and relaxation < 1):
            raise ValueError("k and relaxation must be at least 1")
        valid = _prepare_vectors(queries).df
        search_regions = partial(self._visit, k, relaxation, block_bytes)
        unbounded = with_columns(valid, floor="double('-inf')")
        home_hits = search_regions(
            _route_to_regions(
                unbounded,
                self.regions,
                lambda tree, matrix, _: (slice(None), tree.of_queries(matrix)),
            )
        )
        if not self.regions:
            return home_hits

        home_hits = materialize(home_hits)
        floors = home_hits.where(f"rank = {k}").selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        bounded = with_columns(
            valid.join(broadcast_if_small(floors), "vec_id", "left"),
            floor="coalesce(floor, double('-inf'))",
        )
        factor = (
            self._calibrate(bounded, k, relaxation)
            if isinstance(relaxation, Calibration)
            else relaxation
        )
        other_hits = search_regions(
            _route_to_regions(
                bounded, self.regions, partial(_other_regions, factor), home=False
            )
        )
        return _rank_top_k(home_hits.unionByName(other_hits), k)

    def _visit(
        self,
        k: int,
        relaxation: float | Calibration,
        block_bytes: int,
        routed_queries: DataFrame,
    ) -> DataFrame:
        """Search all shards of each query's ``region``."""
        bucketed, block_counts = _shares(
            materialize(routed_queries), "block", block_bytes
        )
        keys = ["dims", "region", "shard", "block"]
        search = partial(_search_shard, k, relaxation)
        cogroup_inputs = (
            with_columns(
                self.trees.join(block_counts.for_join(), keys[:2]),
                block="explode(sequence(0L, blocks - 1))",
            ),
            with_columns(
                bucketed.join(self.shard_counts.for_join(), keys[:2]),
                shard="explode(sequence(0L, shards - 1))",
            ),
        )
        trees, queries = (
            repartition_for_compute(df, *keys).groupBy(*keys) for df in cogroup_inputs
        )
        schema = "query_id bigint, vec_id bigint, score double"
        return _rank_top_k(
            trees.cogroup(queries).applyInArrow(
                lambda tree, block: search(tree, block), schema
            ),
            k,
        )

    def _calibrate(self, bounded: DataFrame, k: int, calibration: Calibration) -> float:
        """Return the largest region pruning factor within half the allowed recall loss on a sample of queries."""
        sample = (
            bounded.orderBy(F.xxhash64("vec_id")).limit(calibration.queries).toArrow()
        )
        factors = []
        for dims in self.regions.keys() & sample["dims"].to_pylist():
            subset = sample.filter(pc.field("dims") == dims)
            regions = self.regions[dims]
            queries = _to_matrix(subset["vector"])
            trees = self.trees.where(f"dims = {dims}").select("region", "points")
            scored = expand_batches(
                trees,
                ["points"],
                partial(_exact_top_k_scores, queries, k),
                "query bigint, score double",
            )
            query, region, bounds = regions.within(
                queries, np.full(len(queries), np.inf)
            )
            ratios = regions.distance_of(queries, subset["floor"].to_numpy())[
                query
            ] / np.maximum(bounds, DISTANCE_TOLERANCE**2)
            max_factors = dict(
                zip(zip(query, region), np.where(bounds > 0, ratios, np.inf))
            )
            neighbours = first_per_group(scored, ["query"], "score DESC", k).collect()
            factors += [max_factors[row.query, row.region] for row in neighbours]
        factor = np.quantile(
            factors or [1], (1 - calibration.recall) / 2, method="lower"
        )
        return float(factor.clip(1, _RELAXATIONS[-1]))

    def recall(
        self,
        queries: DataFrame,
        k: int,
        relaxation: float | Calibration = Calibration(),
    ) -> float:
        """Return recall@k of the approximate search against the exact search, for tuning ``relaxation``."""
        approximate = with_columns(
            self.search(queries, k, relaxation).select("query_id", "vec_id"),
            is_found="1",
        )
        joined = self.search(queries, k, 1).join(
            approximate.hint("merge"), ["query_id", "vec_id"], "left"
        )
        return joined.selectExpr("coalesce(avg(coalesce(is_found, 0)), 1)").first()[0]


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return VantageIndex.build(embeddings).search(
        embeddings.where("vec_id % 20 = 0"), k=20
    )
