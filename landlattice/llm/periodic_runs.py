"""Detect and collapse periodic runs of words (tandem repeats), such as those from degenerate text generation.

Each task builds one suffix array per batch of documents. Every run ends in exactly one branching square of its
period, which is found from the suffix array. Left-rotating that square as far as possible gives the run's start, and
squares that cover the same span are merged into one run with the smallest period. No shuffle is required.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landlattice.execution import with_column_once
from landlattice.kernels.batches import run_starts
from landlattice.llm.batching import limit_batches, batched_text_udf
from landlattice.llm.corpus import nest_row, read_table, unnest_row
from landlattice.llm.suffix_arrays import SuffixArray
from landlattice.llm.words import Words

_RUN_FIELDS = ["start", "length", "period"]
_RESULT_TYPE = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def _encode_words(words: Words) -> np.ndarray:
    """Encode words as ids scoped to each text, with a unique sentinel after each text so matches cannot span texts."""
    word_ids = np.insert(
        words.strings().dictionary_encode().indices.to_numpy() + 1, words.offsets[1:], 0
    )
    return np.repeat(np.arange(len(words.counts)), words.counts + 1) << 32 | word_ids


def _find_runs(
    symbols: np.ndarray, min_words: int, min_repeats: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, length and period of every run that meets both thresholds, sorted by start and then period."""
    suffixes = SuffixArray.of(symbols)
    square_start, period = suffixes.branching_squares()
    rotations = suffixes.equal_before(square_start, square_start + period)
    start = square_start - rotations
    length = rotations + 2 * period
    span_order = np.lexsort((period, length, start))
    unique_idx = span_order[run_starts(start[span_order], length[span_order])]
    valid_idx = unique_idx[
        length[unique_idx] >= np.maximum(min_words, min_repeats * period[unique_idx])
    ]
    valid_idx = valid_idx[np.lexsort((period[valid_idx], start[valid_idx]))]
    return start[valid_idx], length[valid_idx], period[valid_idx]


def _describe(min_words: int, min_repeats: float, texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    start, length, period = _find_runs(_encode_words(words), min_words, min_repeats)
    text_offsets = words.offsets + np.arange(len(texts) + 1)
    text_idx = np.searchsorted(text_offsets, start, side="right") - 1
    runs = pa.StructArray.from_arrays(
        [start - text_offsets[text_idx], length, period], _RUN_FIELDS
    )
    runs_by_text = pa.ListArray.from_arrays(
        np.searchsorted(start, text_offsets).astype(np.int32), runs
    )

    start_counts, end_counts = (
        np.bincount(start - text_idx + offset, minlength=len(words.starts) + 1)
        for offset in (period, length)
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    return pa.StructArray.from_arrays(
        [runs_by_text, words.joined(keep_mask)], ["runs", "collapsed"]
    )


def _with_runs(docs: DataFrame, min_words: int, min_repeats: float) -> DataFrame:
    if min_repeats < 2:
        raise ValueError("min_repeats must be at least 2")
    find_runs_udf = batched_text_udf(
        partial(_describe, min_words, min_repeats), _RESULT_TYPE
    )
    return with_column_once(
        nest_row(docs), "found", find_runs_udf(F.expr("string(row.text)"))
    )


def find_periodic_runs(
    docs: DataFrame, min_words: int = 12, min_repeats: float = 2
) -> DataFrame:
    """Add ``periodic_runs`` and ``collapsed_text`` columns to ``docs``, computed from each row's ``text``.

    A run is a maximal span of words that repeats with a minimal ``period``. It is reported if its ``length`` is at
    least ``min_words`` and covers at least ``min_repeats`` periods. Runs may overlap or nest, and are sorted by 0-based
    ``start`` and then by period. The collapsed text drops every word that falls after the first period of any run, and
    joins the rest with single spaces. Words are compared exactly.

    A null or blank text has no runs and an empty collapsed text. Long texts are searched without chunking, using
    O(n log n) memory in the worst case. Rows are processed independently, so duplicate rows and null ids pass through.
    Existing columns with either output name are overwritten. Empty input produces no rows.
    """
    annotated = _with_runs(docs, min_words, min_repeats)
    return unnest_row(
        annotated, periodic_runs="found.runs", collapsed_text="found.collapsed"
    )


def collapse_periodic_runs(
    docs: DataFrame, min_words: int = 12, min_repeats: float = 2
) -> DataFrame:
    """Replace ``text`` with its collapsed form in rows that contain a run. Other texts keep their whitespace."""
    annotated = _with_runs(docs, min_words, min_repeats)
    text = F.expr("IF(size(found.runs) > 0, found.collapsed, row.text)")
    return unnest_row(
        annotated.withColumn("row", annotated["row"].withField("text", text))
    )


def repetitive_documents(
    spark: SparkSession, data_dir: str, min_words: int = 12
) -> DataFrame:
    """Return each document's periodic runs and its text with every run collapsed to a single period."""
    limit_batches(spark)
    return find_periodic_runs(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), min_words
    ).drop("text")
