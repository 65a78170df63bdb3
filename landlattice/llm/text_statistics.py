"""Document-level text statistics for quality filtering in any language with whitespace-delimited words."""

from __future__ import annotations

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from landlattice.kernels.batches import counts_to_offsets, rank_in_runs
from landlattice.llm.batching import batched_text_udf
from landlattice.llm.words import Words, combine_hashes, build_shingle_sets

# Byte classes, each reported as a fraction of the text's non-whitespace bytes.
_BYTE_CLASSES = {
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "punctuation_share": b".,;:?'\"()-",
    "exclamation_share": b"!",
    "symbol_share": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii_share": bytes(range(128, 256)),
}

STATISTICS = (
    "words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "doubled_word_share",
    "repeated_word_share",
    "repeated_bigram_share",
    "repeated_fivegram_share",
    "words_per_line",
    "repeated_line_share",
    "finished_line_share",
    "byte_entropy",
    *_BYTE_CLASSES,
)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _segment_means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return _safe_ratio(np.diff(counts_to_offsets(values)[offsets]), np.diff(offsets))


def _repeated_ngram_ratio(
    hashes: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> np.ndarray:
    ngram_counts = np.maximum(np.diff(offsets) - ngram_size + 1, np.diff(offsets) > 0)
    return _safe_ratio(
        ngram_counts - np.diff(build_shingle_sets(hashes, offsets, ngram_size)[1]),
        ngram_counts,
    )


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    offsets = words.offsets
    is_text_start = np.bincount(offsets)[:-1] > 0
    after_newline_idx = np.searchsorted(
        words.starts, np.flatnonzero(words.data == ord("\n"))
    )
    is_line_start = is_text_start | (
        np.bincount(after_newline_idx, minlength=len(hashes) + 1)[:-1] > 0
    )
    line_hashes = np.add.reduceat(
        combine_hashes(rank_in_runs(is_line_start).view(np.uint64), hashes),
        np.flatnonzero(is_line_start),
    )
    line_offsets = counts_to_offsets(is_line_start)[offsets]
    last_bytes = words.data[words.ends[np.roll(is_line_start, -1)] - 1]

    byte_counts = np.array(
        [
            np.bincount(words.data[start:end], minlength=256)
            for start, end in pairwise(words.bounds.tolist())
        ]
    )
    byte_counts[:, list(string.whitespace.encode())] = 0
    byte_freqs = _safe_ratio(byte_counts, byte_counts.sum(axis=1, keepdims=True))
    stats = {
        "words": words.counts.astype(float),
        "mean_word_bytes": _segment_means(lengths, offsets),
        "short_word_share": _segment_means(lengths <= 3, offsets),
        "long_word_share": _segment_means(lengths > 20, offsets),
        "doubled_word_share": _segment_means(
            (hashes == np.roll(hashes, 1)) & ~is_text_start, offsets
        ),
        "repeated_word_share": _repeated_ngram_ratio(hashes, offsets, 1),
        "repeated_bigram_share": _repeated_ngram_ratio(hashes, offsets, 2),
        "repeated_fivegram_share": _repeated_ngram_ratio(hashes, offsets, 5),
        "words_per_line": _safe_ratio(words.counts, np.diff(line_offsets)),
        "repeated_line_share": _repeated_ngram_ratio(line_hashes, line_offsets, 1),
        "finished_line_share": _segment_means(
            np.isin(last_bytes, list(b'.!?"')), line_offsets
        ),
        "byte_entropy": -(byte_freqs * np.log2(byte_freqs + (byte_freqs == 0))).sum(
            axis=1
        ),
    } | {
        name: byte_freqs[:, list(byte_values)].sum(axis=1)
        for name, byte_values in _BYTE_CLASSES.items()
    }
    return pa.StructArray.from_arrays([stats[name] for name in STATISTICS], STATISTICS)


def text_statistics(text: Column) -> Column:
    """Return a struct column of the ``STATISTICS`` as doubles. All fields are zero for null or blank text."""
    schema = ", ".join(f"{name} double" for name in STATISTICS)
    return batched_text_udf(_compute_statistics, schema, 2 << 20)(text.cast("string"))
