"""An enhanced suffix array over the words in one task, used to find squares (tandem repeats).

Uses the algorithm of Stoye and Gusfield (2002) on the LCP intervals of Abouelhoda, Kurtz and Ohlebusch (2004).
An interval is just a pair of array bounds, so no suffix tree is built and the checks are vectorized across intervals.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from landlattice.kernels.batches import expand_ranges, run_starts, split_by_cost

_SUFFIX_BATCH_SIZE = 1 << 18


class SuffixArray(NamedTuple):
    """Suffixes in sorted ``order``. Two have equal ``ranks[k]`` if and only if their first 2^k symbols match."""

    order: np.ndarray
    ranks: list[np.ndarray]

    @classmethod
    def of(cls, symbols: np.ndarray) -> SuffixArray:
        """Build the array by prefix doubling, re-sorting only tied suffixes. The last symbol must be unique."""
        order = np.argsort(symbols)
        positions = np.arange(len(symbols))
        keys = symbols[order]
        rank = np.empty(len(symbols), np.int32)
        ranks = []
        while len(positions):
            is_run_start = run_starts(keys)
            rank[order[positions]] = np.maximum.accumulate(positions * is_run_start)
            positions = positions[~(is_run_start & np.append(is_run_start[1:], True))]
            tied = order[positions]
            keys = rank[tied].astype(np.int64) << 32 | rank[tied + (1 << len(ranks))]
            key_order = np.argsort(keys)
            order[positions], keys = tied[key_order], keys[key_order]
            ranks.append(rank.copy())
        return cls(order, ranks)

    @property
    def inverse(self) -> np.ndarray:
        """The inverse suffix array: the index of each suffix in ``order``."""
        return self.ranks[-1]

    def equal_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length of the suffixes at ``a`` and ``b``. The positions must differ."""
        match_len = np.zeros(len(a), np.int64)
        for level, rank in reversed(list(enumerate(self.ranks[:-1]))):
            match_len += (rank[a + match_len] == rank[b + match_len]) * (1 << level)
        return match_len

    def equal_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the length of the longest match ending just before ``a`` and ``b``. Requires ``a < b``."""
        match_len = np.zeros(len(a), np.int64)
        for level, rank in reversed(list(enumerate(self.ranks[:-1]))):
            lookback = match_len + (1 << level)
            is_equal = rank.take(a - lookback, mode="clip") == rank.take(
                b - lookback, mode="clip"
            )
            match_len = np.where(is_equal & (lookback <= a), lookback, match_len)
        return match_len

    def common_prefixes(self) -> np.ndarray:
        """Return the LCP array: each sorted suffix's common prefix length with its predecessor, plus a trailing 0."""
        lcp = np.zeros(len(self.order) + 1, np.int32)
        idx = np.flatnonzero(~run_starts(self.ranks[0][self.order]))
        lcp[idx] = self.equal_after(self.order[idx - 1], self.order[idx])
        return lcp

    def branching_squares(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and half-length of each branching square (one that cannot be rotated right).

        One starts at i if and only if suffixes i and i + depth are in different children of an interval of that
        depth. Only the smaller side of each branch is scanned, so each suffix is checked at most log n times.
        """
        batches = [
            (np.empty(0, np.int64),) * 2,
            *self._tandems(_LcpBranches.of(self.common_prefixes())),
        ]
        starts, depths = map(np.concatenate, zip(*batches))
        return starts, depths

    def _tandems(
        self, branches: _LcpBranches
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        depths, first, middle, end = branches
        is_left_smaller = middle - first <= end - middle
        scan_start = np.where(is_left_smaller, first, middle)
        scan_len = np.minimum(middle - first, end - middle)
        low = np.where(is_left_smaller, middle, first)
        high = np.where(is_left_smaller, end, middle)
        for batch in split_by_cost(scan_len, _SUFFIX_BATCH_SIZE):
            branch, idx = expand_ranges(scan_start[batch], scan_len[batch])
            suffix = self.order[idx]
            depth = depths[batch][branch]
            bounds = (low[batch][branch], high[batch][branch])
            for candidate in (suffix + depth, suffix - depth):
                candidate_rank = self.inverse.take(candidate, mode="clip")
                is_square = (
                    (candidate_rank >= bounds[0])
                    & (candidate_rank < bounds[1])
                    & (candidate >= 0)
                )
                yield np.minimum(suffix, candidate)[is_square], depth[is_square]


class _LcpBranches(NamedTuple):
    """LCP interval branches at ``depth``: a child ``[first, middle)`` and its right siblings ``[middle, end)``."""

    depth: np.ndarray
    first: np.ndarray
    middle: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, lcp: np.ndarray) -> _LcpBranches:
        """Find branch bounds with a range-minimum sparse table. Each positive LCP entry separates two children."""
        sparse_table = [lcp]
        while sparse_table[-1].any():
            span = 1 << len(sparse_table) - 1
            sparse_table.append(
                np.pad(
                    np.minimum(sparse_table[-1][:-span], sparse_table[-1][span:]),
                    (0, span),
                )
            )
        middle = np.flatnonzero(lcp)
        depth = lcp[middle]
        first = middle - 1
        end = middle + 1
        for level, range_min in reversed(list(enumerate(sparse_table[:-1]))):
            span = 1 << level
            first -= (range_min.take(first - span + 1, mode="clip") > depth) * span
            end += (range_min[end] >= depth) * span
        return cls(depth, first, middle, end)
