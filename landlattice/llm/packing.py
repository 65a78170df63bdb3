"""Pack documents into training sequences with an island-model grouping genetic algorithm.

Document pieces are randomly partitioned into pools of bounded size. Each pool is evolved on several islands, one
Spark group each, and after every epoch a shuffle migrates each island's best packing to the next island in a ring.
Genes are whole bins, following Falkenauer, "A Hybrid Grouping Genetic Algorithm for Bin Packing" (1996).
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from landlattice.execution import (
    with_columns,
    repartition_for_compute,
    materialize,
    materialize_with_stats,
    aggregate_by,
)
from landlattice.llm.batching import limit_batches
from landlattice.llm.corpus import nest_row, read_table, unnest_row, with_row_keys
from landlattice.llm.tokens import tokenize_pieces, get_tokenizer_path
from landlattice.sources.folders import ScratchFolder

_PACKINGS_SCHEMA = "pool bigint, island int, lengths array<int>, bins array<int>, n_bins int, fitness double"
_UNPLACED = -1


class EvolutionConfig(NamedTuple):
    """Genetic algorithm settings. An island stops early once it reaches the pool's lower bound on the bin count."""

    pool_pieces: int = 8192
    islands: int = 4
    epochs: int = 3
    population: int = 4
    children_per_epoch: int = 40
    seed: int = 0

    def pools(self, num_pieces: int) -> int:
        return max(math.ceil(num_pieces / self.pool_pieces), 1)


class Pool(NamedTuple):
    """A bin packing instance. A packing is an array of each piece's bin id, with ids consecutive from 0."""

    lengths: np.ndarray
    capacity: int

    @property
    def fewest_bins(self) -> int:
        return max(
            math.ceil(self.lengths.sum() / self.capacity),
            np.count_nonzero(2 * self.lengths > self.capacity),
        )

    def fills(self, bins: np.ndarray) -> np.ndarray:
        return np.bincount(bins, self.lengths) / self.capacity

    def cost(self, bins: np.ndarray) -> tuple[int, float]:
        """Return a sort key favouring fewer bins, then uneven fill, since a nearly empty bin is easiest to remove."""
        fill_ratios = self.fills(bins)
        return len(fill_ratios), -float(np.mean(fill_ratios**2))

    def best_fit(
        self, bins: np.ndarray, jitter: float, rng: np.random.Generator
    ) -> np.ndarray:
        """Assign unplaced pieces by best-fit decreasing, perturbing each sort key by a fraction up to ``jitter``."""
        is_placed = bins != _UNPLACED
        loads = np.bincount(bins[is_placed], self.lengths[is_placed]).astype(np.int64)
        packing = np.full(len(bins), _UNPLACED, np.int32)
        packing[is_placed] = (np.cumsum(loads > 0) - 1)[bins[is_placed]]
        slacks = (self.capacity - loads[loads > 0]).tolist()
        open_bins = sorted(
            (slack, bin_id) for bin_id, slack in enumerate(slacks) if slack
        )
        num_bins = len(slacks)
        unplaced = np.flatnonzero(~is_placed)
        priority = self.lengths[unplaced] * rng.uniform(1 - jitter, 1, len(unplaced))
        unplaced = unplaced[np.argsort(-priority, kind="stable")]
        for piece, length in zip(unplaced.tolist(), self.lengths[unplaced].tolist()):
            if (idx := bisect_left(open_bins, (length, 0))) < len(open_bins):
                slack, bin_id = open_bins.pop(idx)
            else:
                slack, bin_id, num_bins = self.capacity, num_bins, num_bins + 1
            packing[piece] = bin_id
            if slack > length:
                insort(open_bins, (slack - length, bin_id))
        return packing

    def founder(self, jitter: float, rng: np.random.Generator) -> np.ndarray:
        return self.best_fit(np.full(len(self.lengths), _UNPLACED), jitter, rng)

    def child(
        self, recipient: np.ndarray, donor: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Cross over two packings, and mutate by repacking the recipient's emptiest bin and a few underfilled ones."""
        fill_ratios = self.fills(donor)
        injected = rng.choice(
            np.flatnonzero(fill_ratios >= np.median(fill_ratios)), rng.integers(1, 9)
        )
        slacks = 1 + 1e-9 - self.fills(recipient)
        removed = np.append(
            rng.choice(len(slacks), 3, p=slacks / slacks.sum()), slacks.argmax()
        )
        return self.best_fit(
            inject_bins(recipient, donor, injected, removed), rng.random(), rng
        )


def inject_bins(
    recipient: np.ndarray, donor: np.ndarray, injected: np.ndarray, removed: np.ndarray
) -> np.ndarray:
    """Insert the donor's ``injected`` bins, and empty the recipient's bins that overlap them or are in ``removed``."""
    is_injected = np.isin(donor, injected, kind="table")
    is_displaced = np.isin(
        recipient, np.append(recipient[is_injected], removed), kind="table"
    )
    return np.where(
        is_injected,
        donor + len(recipient),
        np.where(is_displaced, _UNPLACED, recipient),
    )


def _run_epoch(
    capacity: int, evolution: EvolutionConfig, epoch: int, rows: pa.Table
) -> pa.Table:
    """Evolve one island and return its population, plus a copy of its best packing to migrate to the next island."""
    pool_id = rows["pool"][0].as_py()
    island = rows["island"][0].as_py()
    pool = Pool(
        rows["lengths"].drop_null()[0].values.to_numpy().astype(np.int64), capacity
    )
    rng = np.random.default_rng([evolution.seed, pool_id, island, epoch])
    initial_packings = [
        bins.values.to_numpy() for bins in rows["bins"].drop_null()
    ] or [pool.founder(0, rng)]
    population = {
        pool.cost(bins): bins
        for bins in sorted(initial_packings, key=np.ndarray.tobytes)
    }

    for _ in range(evolution.children_per_epoch):
        ranking = sorted(population)
        if ranking[0][0] <= pool.fewest_bins:
            break
        if len(ranking) < evolution.population:
            candidate = pool.founder(rng.uniform(0.05, 1), rng)
        else:
            recipient, donor = (
                population[ranking[i]]
                for i in sorted(rng.integers(len(ranking), size=2))
            )
            candidate = pool.child(recipient, donor, rng)
        population[pool.cost(candidate)] = candidate
        population = {
            cost: population[cost]
            for cost in sorted(population)[: evolution.population]
        }

    costs = [min(population), *sorted(population)]
    return pa.table(
        {
            "pool": pa.array([pool_id] * len(costs), pa.int64()),
            "island": pa.array(
                [(island + 1) % evolution.islands] + [island] * len(population),
                pa.int32(),
            ),
            "lengths": pa.array(
                [pool.lengths if i == 1 else None for i in range(len(costs))],
                pa.list_(pa.int32()),
            ),
            "bins": pa.array(
                [population[cost] for cost in costs], pa.list_(pa.int32())
            ),
            "n_bins": pa.array([num_bins for num_bins, _ in costs], pa.int32()),
            "fitness": [-fill_cost for _, fill_cost in costs],
        }
    )


def pack_pieces(
    pieces: DataFrame, max_tokens: int, evolution: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and a ``length`` of 1 to ``max_tokens``.

    A sequence holds at most ``max_tokens``, with its pieces contiguous from offset 0. Only lengths are sent to the
    islands. Every island starts from best-fit decreasing and retains its best packing, so no pool is packed worse than
    that baseline.
    """
    source = materialize_with_stats(
        with_columns(nest_row(pieces), number="monotonically_increasing_id()"),
        misfits=f"count_if(NOT coalesce(row.length BETWEEN 1 AND {max_tokens}, false))",
    )
    if source.figures["misfits"]:
        raise ValueError(f"every length must be from 1 to {max_tokens}")
    metadata = with_row_keys(
        source.df.select("number", "row.doc_id", "row.piece", "row.length"),
        ["doc_id", "piece"],
    )
    pooled = _dealt(metadata, source.rows, evolution).select(
        "pool", "ticket", "row.number", "row.length"
    )
    offset = "sum(bigint(length)) OVER (PARTITION BY sequence_id ORDER BY ticket, number) - length AS offset"
    assignments = _with_sequences(pooled, max_tokens, evolution).selectExpr(
        "number", "sequence_id", offset
    )
    return unnest_row(
        source.df.join(assignments.hint("merge"), "number"),
        sequence_id="sequence_id",
        offset="offset",
    )


def _dealt(pieces: DataFrame, num_pieces: int, evolution: EvolutionConfig) -> DataFrame:
    return with_columns(pieces, pool=f"pmod(ticket, {evolution.pools(num_pieces)}L)")


def _with_sequences(
    pieces: DataFrame, max_tokens: int, evolution: EvolutionConfig
) -> DataFrame:
    """Add ``sequence_id`` to narrow rows whose columns start with ``pool`` and ``ticket`` and include ``length``."""
    pools = aggregate_by(
        pieces,
        ["pool"],
        members=f"sort_array(collect_list(struct({', '.join(pieces.columns[1:])})))",
    )
    packings = pools.selectExpr(
        "pool",
        f"explode(sequence(0, {evolution.islands - 1})) AS island",
        "CAST(members.length AS array<int>) AS lengths",
        "CAST(NULL AS array<int>) AS bins",
    )
    for epoch in range(evolution.epochs):
        packings = _apply_per_island(
            packings, partial(_run_epoch, max_tokens, evolution, epoch)
        )
    best = aggregate_by(
        packings, ["pool"], bins="min(struct(n_bins, -fitness, bins)).bins"
    )
    assigned = pools.join(best.hint("merge"), "pool").selectExpr(
        "pool", "inline(arrays_zip(members, bins))"
    )
    return assigned.selectExpr(
        "pool", "members.*", "shiftleft(pool, 32) + bins AS sequence_id"
    )


def _apply_per_island(packings: DataFrame, run_epoch) -> DataFrame:
    islands = repartition_for_compute(packings, "pool", "island").groupBy(
        "pool", "island"
    )
    return islands.applyInArrow(lambda rows: run_epoch(rows), _PACKINGS_SCHEMA)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int,
    end_id: int,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Tokenize and bin-pack documents, returning one row per sequence: ``sequence_id``, ``token_ids``, ``pieces``.

    ``token_ids`` holds little-endian unsigned 32-bit ids, and ``pieces`` lists the ``offset``, ``length``, ``doc_id``
    and ``piece`` of each piece in the sequence. Only documents longer than ``max_tokens`` are split.

    A null or empty text is encoded as just ``end_id``. Duplicate rows and rows with a null id are packed like any
    others. Tie-breaking is seeded, so reruns produce the same sequences. Other columns are ignored. Empty input
    produces no rows.
    """
    tokenized = ScratchFolder(docs.sparkSession, "pieces").store(
        tokenize_pieces(docs, tokenizer_file, max_tokens, end_id)
    )
    num_pieces = tokenized.count()
    pieces = _dealt(
        with_row_keys(tokenized, ["doc_id", "piece"]), num_pieces, evolution
    )
    assignments = _with_sequences(
        pieces.select("pool", "ticket", "row.length"), max_tokens, evolution
    ).drop("length")

    # A sequence never spans pools, so token ids are shuffled only once, by pool, to co-locate them with assignments.
    combined = with_columns(
        pieces.unionByName(materialize(assignments), allowMissingColumns=True),
        pool="int(pool)",
    )
    partitioned = combined.repartitionById(
        evolution.pools(num_pieces), combined["pool"]
    )
    sequence_id = "lag(sequence_id) OVER (PARTITION BY pool, ticket ORDER BY sequence_id NULLS LAST)"
    assigned = (
        with_columns(partitioned, sequence_id=sequence_id)
        .where("row IS NOT NULL")
        .select("*", "row.*")
        .drop("row")
    )
    packed = with_columns(
        assigned,
        offset="sum(length) OVER (PARTITION BY pool, sequence_id ORDER BY ticket) - length",
    )
    sorted_pieces = "sort_array(collect_list(struct(struct(offset, length, doc_id, piece) AS place, token_ids)))"
    return aggregate_by(packed, ["pool", "sequence_id"], held=sorted_pieces).selectExpr(
        "sequence_id",
        "aggregate(held.token_ids, X'', (a, b) -> concat(a, b)) AS token_ids",
        "held.place AS pieces",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences, and return each piece's assignment and token id checksum."""
    limit_batches(spark)
    return packing_plan(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
    )


def packing_plan(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = 4096, end_id: int = 1
) -> DataFrame:
    """Return the per-piece assignments of ``pack_documents``, with an ``ids_crc32`` checksum instead of token ids."""
    pieces = with_columns(
        tokenize_pieces(docs, tokenizer_file, max_tokens, end_id),
        ids_crc32="crc32(token_ids)",
    )
    return pack_pieces(pieces.drop("token_ids"), max_tokens)
