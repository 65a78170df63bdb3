"""Interpolated modified Kneser-Ney n-gram model, following Chen and Goodman (1998).

Each text is tokenized into a start token, its words with A-Z lowercased, and an end token. For each order, from
highest to lowest, Spark aggregates six statistics per n-gram and stores them as sorted hash arrays: the raw count; the
adjusted count, which below the highest order is the number of distinct preceding tokens; and, for the n-gram as a
context, the sum of its successors' adjusted counts and how many of those counts are 1, 2, and 3 or more.

Distinct neighbors are counted without joining n-grams. Each occurrence of a longer n-gram contributes 1 / count,
looked up in the next higher order, so its occurrences sum to one. Every statistic is then a plain sum keyed by the
n-gram's own hash, which tasks pre-aggregate, so frequent words and contexts cannot cause skew.
"""

from __future__ import annotations

import json
import math
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from landlattice.execution import get_shuffle_partitions
from landlattice.kernels.batches import expand_ranges, counts_to_offsets
from landlattice.llm.batching import BATCH_BYTES, split_batches_by_size, limit_batches
from landlattice.llm.corpus import (
    fold,
    select_id_and_text,
    read_table,
    short_lived_shuffles,
)
from landlattice.llm.exchange import (
    MESSAGE_SCHEMA,
    MessageRouter,
    distinct_keys,
    get_receiver,
)
from landlattice.llm.hash_arrays import HashArrays
from landlattice.llm.words import Words, combine_hashes
from landlattice.sources.files import open_file, qualify_path, write_file
from landlattice.sources.folders import ScratchFolder

# Sentinel hashes for the start and end tokens, which cannot be written as words in the input.
_START, _END = 1, 2

# Discounts for counts of 1, 2, and 3 or more, used when the corpus is too small to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_SHARD_SUMS = ["tokens", "types", "adjusted", "n1", "n2", "n3", "n4"]
_SCORES = {
    "doc_id": "bigint",
    "n_tokens": "bigint",
    "n_known": "bigint",
    "base_score": "double",
    "score": "double",
}


class _Tokens(NamedTuple):
    """Flattened tokens of a batch: hashes, positions within each text (``place``, 0 is the start) and text offsets."""

    hashes: np.ndarray
    place: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Tokens:
        words = Words.of(texts, lower=True)
        offsets = counts_to_offsets(words.counts + 2)
        positions = expand_ranges(np.zeros(len(texts), np.int64), words.counts + 2)[
            1
        ].astype(np.int32)
        hashes = np.where(positions == 0, np.uint64(_START), np.uint64(_END))
        hashes[(positions > 0) & (np.roll(positions, -1) > 0)] = words.hashes()
        return cls(hashes, positions, offsets)

    def grams(
        self, order: int, table: HashArrays
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the n-gram end indices, their sorted distinct table keys, and each n-gram's index into those keys."""
        hashes = self.hashes
        for _ in range(order - 1):
            hashes = combine_hashes(np.roll(hashes, 1), self.hashes)
        end_idx = np.flatnonzero(self.place >= order - 1)
        return end_idx, *distinct_keys(table.keys_of(hashes[end_idx]))

    def figures(self, order: int, table: HashArrays) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``stats[column, row]`` and the row of the n-gram ending at each token (row 0 if there is none)."""
        end_idx, keys, key_idx = self.grams(order, table)
        (stats, key_rows), rows = table.look_up(keys), np.zeros(
            len(self.place), np.int64
        )
        rows[end_idx] = key_rows[key_idx]
        return stats, rows


def _adjusted_counts(stats: np.ndarray) -> np.ndarray:
    """Return the adjusted counts. At the highest order these are the raw counts, the only statistic stored."""
    return stats[min(1, len(stats) - 1)]


class _NgramLevel(NamedTuple):
    """The n-gram table for one order and its totals, keyed by ``_SHARD_SUMS``."""

    table: HashArrays
    sums: dict[str, int]

    @property
    def discounts(self) -> np.ndarray:
        """Discounts for adjusted counts of 0, 1, 2, and 3 or more."""
        n = [self.sums[f"n{count}"] for count in (1, 2, 3, 4)]
        if all(n):
            estimates = [
                k - (k + 1) * n[0] / (n[0] + 2 * n[1]) * n[k] / n[k - 1]
                for k in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return np.array([0, *estimates])
        return np.array([0, *_FALLBACK_DISCOUNTS])

    def discounted(self, adjusted_counts: np.ndarray) -> np.ndarray:
        return adjusted_counts - self.discounts[np.minimum(adjusted_counts, 3)]


class KneserNeyModel(NamedTuple):
    """A trained model: array locations and totals for each order, unigrams first. Small enough to send to tasks."""

    levels: list[_NgramLevel]

    @property
    def train_tokens(self) -> int:
        return self.levels[0].sums["tokens"]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KneserNeyModel:
        """Load the latest model that ``train_kneser_ney`` finished writing to ``folder``."""
        folder = qualify_path(spark, folder)
        with open_file(f"{folder}/model.json") as stream:
            metadata = json.load(stream)
        levels = []
        for name, *table_args, shard_ids, sums in metadata:
            levels.append(
                _NgramLevel(
                    HashArrays(f"{folder}/{name}", *table_args, frozenset(shard_ids)),
                    sums,
                )
            )
            levels[-1].table.distribute(spark)
        return cls(levels)

    def _describe(self, folder: str) -> None:
        metadata = [
            (
                table.name,
                table.shard_bits,
                table.width,
                table.is_compact,
                sorted(table.stored),
                sums,
            )
            for table, sums in self.levels
        ]
        write_file(f"{folder}/model.json", [json.dumps(metadata).encode()])

    def _probabilities(self, tokens: _Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's training count and its probability given the preceding tokens."""
        unigrams = self.levels[0]
        sums = self.levels[0].sums
        stats, rows = tokens.figures(1, unigrams.table)
        discount_mass = unigrams.discounts[1:] @ [
            sums["n1"],
            sums["n2"],
            sums["types"] - sums["n1"] - sums["n2"],
        ]
        smoothed_counts = unigrams.discounted(stats[1]) + discount_mass / (
            sums["types"] + 1
        )
        counts = stats[0][rows]
        probability = (
            (smoothed_counts / sums["adjusted"])[rows]
            if sums["adjusted"]
            else np.ones(len(rows))
        )

        for order, level in enumerate(self.levels[1:], 2):
            context_rows = np.roll(rows, 1)
            context_totals = np.maximum(stats[2], 1)
            backoff = np.where(
                stats[2] > 0, level.discounts[1:] @ stats[3:] / context_totals, 1
            )
            stats, rows = tokens.figures(order, level.table)
            discounted_counts = level.discounted(_adjusted_counts(stats))
            probability = (
                discounted_counts[rows] / context_totals[context_rows]
                + backoff[context_rows] * probability
            )
        return counts, probability

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` per input row.

        ``score`` is the log10 probability of the whole text, including the end token. ``base_score`` is the same under
        an add-one smoothed unigram model. ``n_known`` counts the tokens seen in training; all others map to a single
        unknown token. A null or blank text is scored as just the end token. Long texts are not truncated. Duplicate
        rows and rows with null IDs are preserved. Other columns are ignored. Empty input returns no rows.
        """
        base_total = self.train_tokens + self.levels[0].sums["types"] + 1

        def score_batches(batches):
            for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
                tokens = _Tokens.of(batch["text"])
                counts, probability = self._probabilities(tokens)
                terms = (
                    1,
                    counts.clip(0, 1),
                    np.log10((counts + 1) / base_total),
                    np.log10(probability),
                )
                sums = [
                    np.add.reduceat(
                        np.where(tokens.place > 0, term, 0), tokens.offsets[:-1]
                    )
                    for term in terms
                ]
                yield pa.record_batch([batch["doc_id"], *sums], list(_SCORES))

        scores = select_id_and_text(docs).mapInArrow(
            score_batches, ", ".join(map(" ".join, _SCORES.items()))
        )
        return scores.selectExpr("*", "pow(10, -score / n_tokens) AS perplexity")


def _count_contributions(
    tokens: _Tokens, order: int, above: _NgramLevel
) -> Iterator[np.ndarray]:
    """For the n-gram ending at each token, yield contributions to its adjusted count and four context statistics."""
    stats, rows = tokens.figures(order + 1, above.table)
    inverse_counts = 1 / np.maximum(stats[0], 1)
    adjusted_counts = _adjusted_counts(stats)
    next_rows = np.roll(rows, -1)
    # An n-gram that begins with the start token has no preceding token, so each occurrence contributes one.
    yield inverse_counts[rows] * (tokens.place > 0)
    for weight in (
        adjusted_counts,
        adjusted_counts == 1,
        adjusted_counts == 2,
        adjusted_counts > 2,
    ):
        yield (inverse_counts * weight)[next_rows]


def _count_ngrams(
    order: int,
    above: _NgramLevel | None,
    table: HashArrays,
    post: MessageRouter,
    batches,
):
    for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
        tokens = _Tokens.of(batch["text"])
        end_idx, keys, key_idx = tokens.grams(order, table)
        columns = [
            keys,
            np.bincount(key_idx, tokens.place[end_idx] > 0).astype(np.uint32),
        ]
        for contribution in _count_contributions(tokens, order, above) if above else ():
            columns.append(
                np.bincount(key_idx, contribution[end_idx]).astype(np.float32)
            )
        # No reply is expected, so any sender ID works as long as it is deterministic across task retries.
        yield from post.write(
            zlib.crc32(keys) % table.ranges.count, table.ranges.numbers(keys), columns
        ).to_batches()


def _store_shard(
    table: HashArrays, post: MessageRouter, messages: pa.Table
) -> pa.Table:
    (hashes, *columns), _ = post.read(messages)
    keys, key_idx = distinct_keys(hashes)
    stats = np.array(
        [np.bincount(key_idx, column).round().astype(np.int64) for column in columns]
    )
    shard_id = get_receiver(messages)
    table.write(shard_id, keys, stats)
    adjusted_counts = _adjusted_counts(stats)
    counts_of_counts = np.bincount(adjusted_counts.clip(0, 5), minlength=5)[1:5]
    sums = (
        stats[0].sum(),
        np.count_nonzero(stats[0]),
        adjusted_counts.sum(),
        *counts_of_counts,
    )
    return pa.table(
        {"shard": [shard_id]}
        | {name: [int(value)] for name, value in zip(_SHARD_SUMS, sums)}
    )


def _train_level(
    texts: DataFrame,
    order: int,
    above: _NgramLevel | None,
    folder: str,
    shard_bits: int,
) -> _NgramLevel:
    name = f"{order}-grams-{uuid.uuid4().hex[:12]}"
    table = HashArrays(
        f"{folder}/{name}", shard_bits, width=6 if above else 1, is_compact=order > 1
    )
    router = MessageRouter(
        table.ranges.count, np.uint32, *[np.float32] * (table.width - 1)
    )
    counts = router.deliver(
        texts.mapInArrow(
            partial(_count_ngrams, order, above, table, router), MESSAGE_SCHEMA
        )
    )
    schema = ", ".join(f"{name} bigint" for name in ["shard", *_SHARD_SUMS])
    shard_stats = counts.applyInArrow(
        lambda messages: _store_shard(table, router, messages), schema
    )
    shard_ids, *sums = shard_stats.selectExpr(
        "collect_list(shard)", *(f"nvl(sum({name}), 0)" for name in _SHARD_SUMS)
    ).first()
    table.stored = frozenset(shard_ids)
    table.distribute(texts.sparkSession)
    return _NgramLevel(table, dict(zip(_SHARD_SUMS, sums)))


def train_kneser_ney(
    docs: DataFrame,
    order: int = 3,
    folder: str | None = None,
    shard_text_bytes: int = 16 << 20,
) -> KneserNeyModel:
    """Train a model on all n-grams up to ``order``, without pruning, and save it to ``folder``.

    The folder must be accessible to all executors and defaults to a scratch folder for this process. Each order
    gets at least one shard file per ``shard_text_bytes`` of training text, which bounds the size of each write task.

    A null or blank text contributes only an end token. Duplicate rows are all counted, long texts are not truncated,
    and columns other than ``text`` are ignored. Empty input produces a model that gives every token probability one.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    spark = docs.sparkSession
    texts = docs.selectExpr("coalesce(string(text), '') AS text")
    folder = qualify_path(spark, folder or ScratchFolder(spark, "language-model").path)
    total_bytes = texts.selectExpr("sum(octet_length(text) + 16L)").first()[0] or 0
    shard_bits = math.ceil(
        math.log2(max(total_bytes / shard_text_bytes, get_shuffle_partitions(spark)))
    )
    levels = []
    for level_order in range(order, 0, -1):
        levels.insert(
            0,
            _train_level(
                texts, level_order, levels[0] if levels else None, folder, shard_bits
            ),
        )
    model = KneserNeyModel(levels)
    model._describe(folder)
    return model


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = fold(7) == 2
    limit_batches(spark)
    with short_lived_shuffles(spark):
        model = train_kneser_ney(docs.where(~is_held_out), order=3)
    scores = model.score(docs).withColumn("held_out", is_held_out)
    train_tokens_expr = f"{model.train_tokens}L AS train_tokens"
    return scores.selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens_expr,
        "base_score",
        "score",
        "perplexity",
    )
