"""Passage-level deduplication with a count-min sketch prefilter.

1. Each document group counts its word windows in a count-min sketch, and the sketches are summed. Counters saturate
   at two. The sketch width scales with the corpus size, so the merged sketch stays partitioned across tasks and each
   group receives only its own counters.
2. The sketch never underestimates, so a window with an estimated count of one is unique. Only the remaining candidates
   are grouped exactly, by a 128-bit fingerprint, to find the first document containing each.
3. Each group removes the windows that occur in an earlier document.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from landlattice.kernels.batches import expand_ranges, counts_to_offsets, run_starts
from landlattice.llm.corpus import select_id_and_text, read_table, with_row_keys
from landlattice.llm.exchange import GROUP_BYTES, Columns, KeyLookup, TextGroups
from landlattice.llm.words import (
    Words,
    combine_hashes,
    mix64,
    lookup_indices,
    rolling_hashes,
)

_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, kept_text string, "
    "removed_spans array<struct<first_word bigint, n_words bigint>>"
)
_MAX_DOC_ID = np.iinfo(np.int64).max


class _Windows(NamedTuple):
    """The text index, start word and fingerprint (``key``, ``check``) of every window in a group."""

    words: Words
    text: np.ndarray
    start: np.ndarray
    key: np.ndarray
    check: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, width: int) -> _Windows:
        words = Words.of(rows["text"])
        text_idx, start = expand_ranges(
            words.offsets[:-1], np.maximum(words.counts - width + 1, 0)
        )
        half_hashes = rolling_hashes(words.hashes(), width - width // 2)
        first_half = half_hashes[start]
        return cls(
            words,
            text_idx,
            start,
            combine_hashes(first_half, half_hashes[start + width // 2]),
            first_half,
        )


class _CountMinSketch(NamedTuple):
    """Count-min sketch dimensions: ``depth`` rows of ``width`` counters, indexed in row-major order."""

    depth: int
    width: int

    def cells(self, keys: np.ndarray, row: int) -> np.ndarray:
        return mix64(keys + np.uint64(row)) % np.uint64(self.width) + np.uint64(
            row * self.width
        )


def _get_doc_ids(rows: pa.Table) -> np.ndarray:
    return rows["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()


def _group_by_fingerprint(
    key: np.ndarray, check: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices that group equal fingerprints, and the start offset of each group."""
    order = np.argsort(key)
    if np.any(run_starts(check[order]) > run_starts(key[order])):
        order = np.lexsort((check, key))
    return order, np.flatnonzero(run_starts(key[order], check[order]))


def _compute_sketch_indices(
    width: int, sketch: _CountMinSketch, rows: pa.Table
) -> np.ndarray:
    keys = _Windows.of(rows, width).key
    return np.concatenate([sketch.cells(keys, row) for row in range(sketch.depth)])


def _find_duplicate_candidates(
    width: int,
    sketch: _CountMinSketch,
    rows: pa.Table,
    repeated: np.ndarray,
    _totals: np.ndarray,
) -> Columns:
    """Return each distinct window the sketch flags as repeated, with one position and its minimum document id."""
    windows = _Windows.of(rows, width)
    candidates = np.arange(len(windows.key))
    for row in range(sketch.depth):
        candidates = candidates[
            lookup_indices(sketch.cells(windows.key[candidates], row), repeated) >= 0
        ]
    order, offsets = _group_by_fingerprint(
        windows.key[candidates], windows.check[candidates]
    )
    doc_ids = _get_doc_ids(rows)[windows.text[candidates[order]]]
    idx = candidates[order[offsets]]
    min_ids = np.minimum.reduceat(doc_ids, offsets)
    return (
        windows.key[idx],
        windows.check[idx],
        min_ids,
        np.maximum.reduceat(doc_ids, offsets) > min_ids,
        idx.astype(np.uint32),
    )


def _find_first_occurrences(*suspects: np.ndarray) -> Columns:
    """Find the minimum document id per fingerprint and return it to groups that have the window in a later document."""
    key, check, doc_ids, has_later, window_idx = suspects
    order, offsets = _group_by_fingerprint(key, check)
    min_ids = np.empty_like(doc_ids)
    min_ids[order] = np.repeat(
        np.minimum.reduceat(doc_ids[order], offsets),
        np.diff(offsets, append=len(doc_ids)),
    )
    return has_later | (doc_ids > min_ids), window_idx.astype(np.uint64), min_ids


def _remove_duplicate_spans(
    width: int, rows: pa.Table, at: np.ndarray, first: np.ndarray
) -> pa.Table:
    words, text_idx, start, key, check = _Windows.of(rows, width)
    min_ids = np.full(len(key), _MAX_DOC_ID)
    min_ids[at] = first
    matched = np.flatnonzero(lookup_indices(key, key[at]) >= 0)
    order, offsets = _group_by_fingerprint(key[matched], check[matched])
    matched = matched[order]
    min_ids[matched] = np.repeat(
        np.minimum.reduceat(min_ids[matched], offsets),
        np.diff(offsets, append=len(order)),
    )
    duplicates = np.flatnonzero(_get_doc_ids(rows)[text_idx] > min_ids)

    text_idx = text_idx[duplicates]
    start = start[duplicates]
    is_span_start = run_starts(text_idx) | (np.diff(start, prepend=0) > width)
    span_text = text_idx[is_span_start]
    span_start = start[is_span_start]
    span_lengths = start[np.roll(is_span_start, -1)] + width - span_start
    keep_mask = np.ones(len(words.starts), bool)
    keep_mask[expand_ranges(span_start, span_lengths)[1]] = False
    spans = pa.StructArray.from_arrays(
        [span_start - words.offsets[span_text], span_lengths], ["first_word", "n_words"]
    )
    span_offsets = np.searchsorted(span_text, np.arange(len(rows) + 1))
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_words": words.counts,
            "n_removed": np.diff(counts_to_offsets(span_lengths)[span_offsets]),
            "kept_text": words.joined(keep_mask),
            "removed_spans": pa.ListArray.from_arrays(
                span_offsets.astype(np.int32), spans
            ),
        }
    )


def remove_repeated_passages(
    docs_df: DataFrame,
    window_words: int = 50,
    sketch_depth: int = 2,
    counters_per_byte: float = 2.0,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Remove every window of ``window_words`` words that also occurs in a document with a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (the remaining words, joined by
    single spaces) and ``removed_spans`` (zero-based ``first_word``, and ``n_words``). Windows are matched against the
    original input, without normalizing words. Each sketch row has ``counters_per_byte`` counters per byte of the
    corpus; the sketch dimensions affect only the cost, not the result.

    Null or blank texts have no words, and texts shorter than a window are kept in full. A long text is never split
    across tasks. Rows with the same id are not deduplicated against each other, and null ids sort last.
    Other columns are ignored, and an empty input returns no rows.
    """
    if min(window_words, sketch_depth) < 1:
        raise ValueError("window_words and sketch_depth must be at least 1")
    keyed_df = with_row_keys(select_id_and_text(docs_df), ["doc_id"]).select(
        "ticket", "row.*"
    )
    total_bytes = keyed_df.selectExpr("sum(octet_length(text) + 16L)").first()[0] or 0
    groups = TextGroups(keyed_df, total_bytes, group_bytes)
    sketch = _CountMinSketch(sketch_depth, int(total_bytes * counters_per_byte) + 1)

    compute_indices, find_candidates = (
        partial(fn, window_words, sketch)
        for fn in (_compute_sketch_indices, _find_duplicate_candidates)
    )
    repeated_cells = groups.repeated_cells(
        compute_indices, sketch.depth * sketch.width, ceiling=2
    )
    lookup = KeyLookup(
        find_candidates,
        [np.uint64, np.int64, np.bool_, np.uint32],
        _find_first_occurrences,
        [np.int64],
    )
    first_occurrences = groups.consult(lookup, repeated_cells)
    return groups.apply(
        partial(_remove_duplicate_spans, window_words),
        _RESULT_SCHEMA,
        first_occurrences,
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word passages and return each document's word count, removed count and remaining-text hash."""
    deduped_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window_words=50
    )
    return deduped_df.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, CASE WHEN place + 49 <= n_words THEN md5(string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)) END AS passage
    FROM words
), judged AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS is_repeat FROM windows
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS is_removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
