"""Find all pairs of 64-bit fingerprints within a Hamming radius, following Manku, Jain and Das Sarma (2007).

The bits are split into blocks. Two fingerprints within the radius differ in at most that many blocks, so there is one
table per combination of the remaining blocks, which form its prefix and shuffle key. A pair is emitted only from the
table keyed on its first matching blocks, so it is found exactly once.

Fingerprints are compared within tasks, one bounded-size bucket at a time. Oversized buckets are never truncated: their
remaining bits are recursively split into more tables until every bucket is within the size limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from landlattice.execution import (
    with_columns,
    repartition_for_compute,
    materialize,
    materialize_with_stats,
    aggregate_by,
)
from landlattice.kernels.batches import expand_batches
from landlattice.kernels.components import lowest_linked
from landlattice.operators.graph import connected_components

BITS = 64

_LINKS_AT_ONCE = 1 << 20


class BlockTables(NamedTuple):
    """Hamming search settings. ``radius`` determines the matches; more ``blocks`` give more tables, smaller buckets."""

    radius: int = 3
    blocks: int = 6
    bucket_size: int = 4096

    def first_tables(self) -> str:
        """Build SQL for the initial tables: the prefix mask ``lead`` and the blocks ``skipped`` before its last one."""
        if not 0 <= self.radius < self.blocks <= BITS:
            raise ValueError(
                f"the radius must be at least 0 and below the number of blocks, which is at most {BITS}"
            )
        bounds = pairwise(BITS * i // self.blocks for i in range(self.blocks + 1))
        block_masks = [(1 << high) - (1 << low) for low, high in bounds]
        tables = []
        for prefix in combinations(block_masks, self.blocks - self.radius):
            skipped = ", ".join(
                _long_literal(mask)
                for mask in block_masks
                if mask < prefix[-1] and mask not in prefix
            )
            tables.append(
                f"struct({_long_literal(sum(prefix))} AS lead, CAST(array({skipped}) AS array<bigint>) AS skipped)"
            )
        return f"array({', '.join(tables)})"

    def further_blocks(self) -> str:
        """Build SQL that assigns the bits outside ``lead`` round-robin to ``radius + 1`` block masks."""
        remaining_bits = (
            f"filter(sequence(0, {BITS - 1}), bit -> getbit(lead, bit) = 0)"
        )
        block_bits = (
            f"filter({remaining_bits}, (bit, at) -> at % {self.radius + 1} = part)"
        )
        block_mask = (
            f"aggregate({block_bits}, 0L, (mask, bit) -> mask | shiftleft(1L, bit))"
        )
        return f"transform(sequence(0, {self.radius}), part -> {block_mask})"


def _long_literal(mask: int) -> str:
    return f"{mask - (mask >> BITS - 1 << BITS)}L"


def _count_by_fingerprint(fingerprints: DataFrame) -> DataFrame:
    counts = aggregate_by(
        fingerprints.where("fingerprint IS NOT NULL"),
        ["fingerprint"],
        copies="count(1)",
    )
    return materialize(repartition_for_compute(counts))


def _buckets(distinct: DataFrame, tables: BlockTables) -> DataFrame:
    """Return the ``members`` and ``skipped`` blocks of each bucket with at least two fingerprints."""
    max_size = max(tables.bucket_size, 1 << tables.radius)
    bucket_expr = "xxhash64(lead, skipped, fingerprint & lead)"
    entries = distinct.selectExpr("*", f"inline({tables.first_tables()})")
    final_entries = []
    while True:
        entries = with_columns(entries, bucket=bucket_expr)
        counts = aggregate_by(entries, ["bucket"], members="count(1)").where(
            "members > 1"
        )
        bucket_sizes = materialize_with_stats(
            counts, crowded=f"count_if(members > {max_size})"
        )
        entries = entries.join(bucket_sizes.for_join(), "bucket")
        final_entries.append(entries.where(f"members <= {max_size}"))
        if not bucket_sizes.figures["crowded"]:
            break
        oversized = materialize(
            with_columns(
                entries.where(f"members > {max_size}"), blocks=tables.further_blocks()
            )
        )
        entries = oversized.selectExpr(
            "*", "posexplode(blocks) AS (at, block)"
        ).selectExpr(
            "fingerprint",
            "copies",
            "lead | block AS lead",
            "concat(skipped, slice(blocks, 1, at)) AS skipped",
        )
    members_expr = "collect_list(struct(fingerprint, copies))"
    repartitioned = repartition_for_compute(
        reduce(DataFrame.unionByName, final_entries), "bucket"
    )
    return aggregate_by(
        repartitioned, ["bucket", "skipped"], members=members_expr
    ).drop("bucket")


def _find_pairs_within_radius(
    radius: int, members: pa.ListArray, skipped: pa.ListArray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the matching pairs in a batch of buckets as bounded-size chunks of indices into the flattened members.

    Pairs that agree on a ``skipped`` block are excluded because another table emits them.
    """
    fingerprints = members.flatten().field("fingerprint").to_numpy()
    bucket_idx = members.value_parent_indices().to_numpy()
    fingerprints = fingerprints.view(np.uint64)
    bucket_ends = np.searchsorted(bucket_idx, bucket_idx, side="right")
    skipped_counts = skipped.value_lengths().to_numpy()
    skipped_masks = np.full((len(skipped_counts), skipped_counts.max()), -1, np.int64)
    skipped_masks[np.arange(skipped_counts.max()) < skipped_counts[:, None]] = (
        skipped.flatten().to_numpy()
    )

    active = np.arange(len(bucket_idx))
    offset = 1
    pair_buffer = []
    num_buffered = 0
    while len(active := active[active + offset < bucket_ends[active]]):
        diff_bits = fingerprints[active] ^ fingerprints[active + offset]
        matches = np.flatnonzero(np.bitwise_count(diff_bits) <= radius)
        left_idx = active[
            matches[
                (
                    diff_bits[matches, None].view(np.int64)
                    & skipped_masks[bucket_idx[active[matches]]]
                ).all(axis=1)
            ]
        ]
        pair_buffer.append([left_idx, left_idx + offset])
        offset = offset + 1
        num_buffered = num_buffered + len(left_idx)
        if num_buffered >= _LINKS_AT_ONCE:
            yield np.hstack(pair_buffer)
            pair_buffer, num_buffered = [], 0
    if num_buffered:
        yield np.hstack(pair_buffer)


def _list_links(
    radius: int, members: pa.ListArray, skipped: pa.ListArray
) -> Iterator[tuple]:
    fingerprints = members.flatten().field("fingerprint").to_numpy()
    bucket_idx = members.value_parent_indices().to_numpy()
    for a, b in _find_pairs_within_radius(radius, members, skipped):
        yield bucket_idx[a], *np.sort([fingerprints[a], fingerprints[b]], axis=0)


def _aggregate_links(
    radius: int, members: pa.ListArray, skipped: pa.ListArray
) -> Iterator[tuple]:
    """Emit one row per linked member, with its local component root and the sum of its neighbors' ``copies``."""
    fingerprints, copies = (field.to_numpy() for field in members.flatten().flatten())
    roots = np.arange(len(copies))
    neighbor_counts = np.zeros(len(copies), np.int64)
    for a, b in _find_pairs_within_radius(radius, members, skipped):
        roots = lowest_linked(len(roots), roots[a], roots[b])[roots]
        np.add.at(neighbor_counts, np.append(a, b), copies[np.append(b, a)])
    idx = np.flatnonzero(neighbor_counts)
    yield members.value_parent_indices().to_numpy()[idx], fingerprints[
        idx
    ], fingerprints[roots[idx]], neighbor_counts[idx]


def hamming_pairs(
    fingerprints: DataFrame, tables: BlockTables = BlockTables()
) -> DataFrame:
    """Return each pair of distinct ``fingerprint`` values within the radius once, as ``a`` < ``b`` with ``distance``.

    Fingerprints are deduplicated and nulls are dropped. Other columns are ignored. Empty input returns no rows.
    """
    buckets = _buckets(_count_by_fingerprint(fingerprints), tables)
    compare = partial(_list_links, tables.radius)
    pairs = expand_batches(
        buckets, ["members", "skipped"], compare, "a bigint, b bigint"
    )
    return with_columns(pairs, distance="bit_count(a ^ b)")


def hamming_components(
    fingerprints: DataFrame, tables: BlockTables = BlockTables()
) -> DataFrame:
    """Label each distinct ``fingerprint`` with its ``component``, the minimum value reachable via ``hamming_pairs``.

    ``n_links`` is the number of rows within the radius, excluding the row itself. Pairs are aggregated within each
    task, so the row count of a dense cluster grows with its members rather than its pairs.
    """
    distinct = _count_by_fingerprint(fingerprints)
    compare = partial(_aggregate_links, tables.radius)
    schema = "a bigint, b bigint, partners bigint"
    local_links = materialize(
        expand_batches(
            _buckets(distinct, tables), ["members", "skipped"], compare, schema
        )
    )
    components = connected_components(
        local_links.where("a != b").select("a", "b").distinct()
    ).df
    neighbor_counts = aggregate_by(
        local_links.withColumnRenamed("a", "node"), ["node"], partners="sum(partners)"
    )
    linked = neighbor_counts.join(components.hint("merge"), "node").withColumnRenamed(
        "node", "fingerprint"
    )
    return distinct.join(linked.hint("merge"), "fingerprint", "left").selectExpr(
        "fingerprint",
        "coalesce(component, fingerprint) AS component",
        "copies - 1 + coalesce(partners, 0) AS n_links",
    )
