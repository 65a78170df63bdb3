"""A read-only lookup table from hashes to count vectors, stored as sorted arrays in memory-mapped files.

The leading bits of a hash select its shard, a single Arrow file that stores either the next 48 bits or all remaining
bits. Count vectors have low cardinality, so they are dictionary-encoded per shard. Workers on the same machine share
the mapped pages, and the OS evicts them as needed.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from landlattice.llm.exchange import KeyRanges
from landlattice.llm.words import combine_hashes
from landlattice.sources.files import resolve_filesystem, write_file

# Well below the Linux per-process limit on memory mappings.
_MAX_OPEN_SHARDS = 8192


@dataclass
class HashArrays:
    """A lookup table in ``folder`` with 2 ** ``shard_bits`` shards and ``width`` counts per key.

    ``stored`` holds the ids of the shards that have a file. With ``is_compact``, only 48 bits per hash are stored,
    giving a false positive rate below 1e-8 for a shard of two million keys.
    """

    folder: str
    shard_bits: int
    width: int
    is_compact: bool = False
    stored: frozenset[int] = frozenset()
    _open: dict[int, list[np.ndarray]] = field(
        default_factory=dict, init=False, repr=False
    )

    @property
    def name(self) -> str:
        return self.folder.rpartition("/")[2]

    @property
    def ranges(self) -> KeyRanges:
        return KeyRanges(1 << self.shard_bits)

    def keys_of(self, hashes: np.ndarray) -> np.ndarray:
        """Convert 64-bit hashes to lookup keys by clearing the low bits that are not stored."""
        dropped_bits = max(16 - self.shard_bits, 0) if self.is_compact else 0
        return hashes >> dropped_bits << dropped_bits

    def write(self, shard: int, sorted_keys: np.ndarray, counts: np.ndarray) -> None:
        """Write one shard from ``counts[column, key]``. The write is atomic, so the task is safe to retry."""
        row_hashes = np.zeros(len(sorted_keys), np.uint64)
        for column in counts:
            row_hashes = combine_hashes(row_hashes, column.view(np.uint64))
        codes = pa.array(row_hashes).dictionary_encode().indices.to_numpy()
        row_by_code = np.empty(codes.max() + 1, np.int64)
        row_by_code[codes] = np.arange(len(codes))
        arrays = (
            *self._halves(sorted_keys),
            codes.astype(np.min_scalar_type(len(row_by_code))),
            counts.T[row_by_code].ravel(),
        )
        list_arrays = [
            pa.LargeListArray.from_arrays([0, len(array)], array) for array in arrays
        ]
        batch = pa.record_batch(list_arrays, ["high", "low", "codes", "counts"])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write(batch)
        write_file(f"{self.folder}/{shard:06d}.arrow", [sink.getvalue()])

    def distribute(self, spark: SparkSession) -> None:
        """Copy the table to the executors, unless it is on a mounted filesystem and can be memory-mapped in place."""
        if self.stored and not self._is_mounted:
            spark.sparkContext.addFile(self.folder, recursive=True)

    def look_up(self, sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a ``counts[column, row]`` array and each key's row index. Missing keys map to the all-zero row 0.

        Because the keys are sorted, each file is read once, sequentially.
        """
        chunks = [np.zeros(self.width, np.int64)]
        row_idx = np.zeros(len(sorted_keys), np.int64)
        num_rows = 1
        for shard, (start, end) in enumerate(pairwise(self.ranges.cuts(sorted_keys))):
            if start < end and shard in self.stored:
                (highs, lows, codes, counts), (query_high, query_low) = self._map(
                    shard
                ), self._halves(sorted_keys[start:end])
                idx = np.searchsorted(highs[:-1], query_high)
                while (
                    should_advance := (highs[idx] == query_high)
                    & (lows[idx] < query_low)
                    & (idx < len(highs) - 1)
                ).any():
                    idx += should_advance
                hits = np.flatnonzero(
                    (highs[idx] == query_high) & (lows[idx] == query_low)
                )
                is_code_used = np.bincount(codes[idx[hits]]) > 0
                row_idx[start + hits] = (num_rows - 1 + np.cumsum(is_code_used))[
                    codes[idx[hits]]
                ]
                chunks.append(
                    counts.reshape(-1, self.width)[np.flatnonzero(is_code_used)]
                )
                num_rows += len(chunks[-1])
        return np.vstack(chunks).T, row_idx

    @property
    def _is_mounted(self) -> bool:
        return self.folder.startswith("file:")

    def _halves(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        suffix = keys << self.shard_bits
        low = (
            (suffix >> 16).astype(np.uint16)
            if self.is_compact
            else suffix.astype(np.uint32)
        )
        return (suffix >> 32).astype(np.uint32), low

    def _map(self, shard: int) -> list[np.ndarray]:
        if shard not in self._open:
            if len(self._open) == _MAX_OPEN_SHARDS:
                self._open.popitem()
            local_dir = (
                resolve_filesystem(self.folder)[1]
                if self._is_mounted
                else SparkFiles.get(self.name)
            )
            with pa.memory_map(f"{local_dir}/{shard:06d}.arrow") as mapped_file:
                columns = pa.ipc.open_file(mapped_file).get_batch(0).columns
                self._open[shard] = [column.values.to_numpy() for column in columns]
        return self._open[shard]
