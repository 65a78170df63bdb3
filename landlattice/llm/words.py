"""Word tokenization and n-gram hashing for batches of texts, using flat NumPy arrays.

A word is a run of bytes other than ASCII whitespace (0x09 to 0x0D and 0x20). A null text has no words.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landlattice.kernels.batches import expand_ranges, counts_to_offsets, run_starts

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values + _GOLDEN
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine each pair of hashes into one order-sensitive hash."""
    return mix64(left * _GOLDEN + right)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` values by doubling: each step combines two shorter, possibly overlapping windows."""
    current_width = 1
    while step := min(current_width, width - current_width):
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_width = current_width + step
    return hashes


def lookup_indices(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is absent."""
    return pc.index_in(values, pa.array(value_set)).fill_null(-1).to_numpy()


class Words(NamedTuple):
    """Tokenized texts. Word i is ``data[starts[i]:ends[i]]``; text t starts at word ``offsets[t]`` and byte ``bounds[t]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
        """Tokenize texts, optionally lowercasing A-Z. Each text is padded with eight spaces to make 64-bit reads safe."""
        texts = (
            texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        ).fill_null("")
        empty, padding = (pa.scalar(text, texts.type) for text in ("", " " * 8))
        padded = pc.binary_join_element_wise(texts, empty, padding)
        # Lowercase after padding, because PyArrow 23 lowercases sliced large_string arrays incorrectly.
        padded = pc.ascii_lower(padded) if lower else padded
        bounds = counts_to_offsets(pc.binary_length(padded).to_numpy())
        data = np.frombuffer(padded.buffers()[2] or b"", np.uint8, bounds[-1])
        starts, ends = (
            np.flatnonzero(np.diff((data != 32) & (data - 9 > 4), prepend=False))
            .reshape(-1, 2)
            .T.copy()
        )
        return cls(data, starts, ends, np.searchsorted(starts, bounds), bounds)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte blocks."""
        blocks = np.ndarray(max(len(self.data) - 7, 0), "<u8", self.data, strides=1)
        lengths = self.ends - self.starts
        hashes = mix64(
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_idx, block_idx = expand_ranges(np.ones_like(tail_counts), tail_counts)
        block_starts = self.starts[long_words][word_idx] + 8 * block_idx
        tail_blocks = (
            blocks[block_starts]
            & _LOW_BYTE_MASKS[
                np.minimum(self.ends[long_words][word_idx] - block_starts, 8)
            ]
        )
        hashes[long_words] += np.add.reduceat(
            combine_hashes(block_idx.view(np.uint64), mix64(tail_blocks)),
            counts_to_offsets(tail_counts)[:-1],
        )
        return hashes

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """Join each text's words selected by ``keep_mask`` with single spaces."""
        strings = self.strings().filter(keep_mask)
        word_lists = pa.LargeListArray.from_arrays(
            counts_to_offsets(keep_mask)[self.offsets], strings
        )
        return pc.binary_join(word_lists, pa.scalar(" ", pa.large_string())).cast(
            pa.string()
        )

    def strings(self) -> pa.Array:
        word_bytes = self.data[(self.data != 32) & (self.data - 9 > 4)]
        buffers = (
            pa.py_buffer(counts_to_offsets(self.ends - self.starts)),
            pa.py_buffer(word_bytes),
        )
        return pa.LargeStringArray.from_buffers(len(self.starts), *buffers)


def build_shingle_sets(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, and per-text offsets into them.

    A text with fewer than ``width`` words yields a single shingle of all its words. A text without words yields none.
    """
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    text_idx, shingle_starts = expand_ranges(offsets[:-1], shingle_counts)
    shingles = rolling_hashes(np.pad(hashes, (0, width)), width)[shingle_starts]
    bounds = counts_to_offsets(shingle_counts)
    for short_idx in np.flatnonzero((word_counts > 0) & (word_counts < width)):
        text_hash = rolling_hashes(
            hashes[offsets[short_idx] : offsets[short_idx + 1]], word_counts[short_idx]
        )
        shingles[bounds[short_idx]] = combine_hashes(
            text_hash, np.uint64(word_counts[short_idx])
        )[0]
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = run_starts(text_idx, shingles)
    return shingles[is_first_occurrence], counts_to_offsets(is_first_occurrence)[bounds]
