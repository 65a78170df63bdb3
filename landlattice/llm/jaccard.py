"""Exact, size-aware Jaccard similarity join on word shingles.

Implements the size-aware join of Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees"
(2018). With shingles sorted by ascending frequency, two similar sets have their first two common shingles within
short prefixes of both. Small sets enumerate the two-element subsets of their prefixes and are compared only if they
share a subset. Large sets have too many subsets, so they scan the posting lists of their prefix shingles instead. The
size boundary between small and large sets is chosen to minimize the estimated total cost.

In both cases, a posting is kept only if the set's remaining shingles could still reach the required overlap with
another set in the list. A posting list may contain a huge cluster of near-duplicates, so its candidate pairs are
never materialized as rows. Lists with the same minimum node ID form a block, whose sets are compared within tasks.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landlattice.execution import (
    MaterializedFrame,
    with_columns,
    broadcast_if_small,
    materialize,
    materialize_with_stats,
    prepare_shuffle_join_side,
    aggregate_by,
)
from landlattice.kernels.batches import counts_to_offsets, rank_in_runs, run_starts
from landlattice.llm.batching import limit_batches
from landlattice.llm.corpus import read_table, short_lived_shuffles, with_row_keys
from landlattice.llm.exchange import GROUP_BYTES, TextGroups
from landlattice.llm.set_blocks import (
    Similarity,
    cluster_blocks,
    list_similar_pairs,
    merge_blocks,
)
from landlattice.llm.words import lookup_indices

_SETS_SCHEMA = "node bigint, size bigint, skipped bigint, prefix array<bigint>, list_entries double, subset_entries double"
_POSTING_COLUMNS = ["list", "node", "size", "reach", "scans"]

# Approximate cost of one posting (a row that is shuffled twice), measured in posting list entries scanned.
_POSTING_COST = 500


def _compute_prefixes(
    similarity: Similarity,
    cells: int,
    rows: pa.Table,
    repeated: np.ndarray,
    totals: np.ndarray,
) -> pa.Table:
    """Compute each set's prefix of rarest shingles. Unique shingles sort first and are only counted in ``skipped``.

    ``list_entries`` and ``subset_entries`` estimate the entries scanned if the set is treated as large or small,
    respectively. Shingles of similar frequency usually come from one passage and occur in the same sets, so the
    posting list of their subset is assumed to be as long as their own.
    """
    shingles, offsets = similarity.shingles(rows["text"])
    sizes, (num, den) = np.diff(offsets), similarity.threshold.as_integer_ratio()
    prefix_lengths = np.minimum(sizes, sizes + (-sizes * num // den) + 2)
    cell_idx = lookup_indices(shingles % np.uint64(cells), repeated)
    skipped = np.diff(counts_to_offsets(cell_idx < 0)[offsets])

    row_idx = np.repeat(np.arange(len(rows)), sizes)
    shared_idx = np.flatnonzero((cell_idx >= 0) & (skipped < prefix_lengths)[row_idx])
    shared_idx = shared_idx[
        np.argsort(
            row_idx[shared_idx] << 32 | totals[cell_idx[shared_idx]], kind="stable"
        )
    ]
    prefix_idx = shared_idx[
        rank_in_runs(run_starts(row_idx[shared_idx]))
        < (prefix_lengths - skipped)[row_idx[shared_idx]]
    ]
    prefix_offsets = np.searchsorted(row_idx[prefix_idx], np.arange(len(rows) + 1))
    other_counts = totals[cell_idx[prefix_idx]] - 1
    rank_in_freq_bucket = rank_in_runs(
        run_starts(row_idx[prefix_idx], np.frexp(other_counts)[1])
    )
    return pa.table(
        {
            "node": rows["ticket"],
            "size": sizes,
            "skipped": skipped,
            "prefix": pa.ListArray.from_arrays(
                prefix_offsets.astype(np.int32), shingles[prefix_idx].view(np.int64)
            ),
            "list_entries": np.diff(
                counts_to_offsets(other_counts)[prefix_offsets]
            ).astype(float),
            "subset_entries": np.diff(
                counts_to_offsets(other_counts * rank_in_freq_bucket)[prefix_offsets]
            ).astype(float),
        }
    )


def choose_size_boundary(sets: DataFrame) -> int:
    """Return the minimum size of a large set, chosen to minimize the cost of postings and posting list scans.

    Costs are aggregated into logarithmic size buckets, four per doubling, so at most 256 rows are collected.
    """
    bucketed = with_columns(
        sets.where("size(prefix) > 0"),
        size_class="floor(4 * log2(size))",
        shared="double(size(prefix))",
    )
    costs = aggregate_by(
        bucketed,
        ["size_class"],
        end="max(size) + 1",
        as_small=f"sum({_POSTING_COST} * shared * (shared - 1) / 2 + subset_entries)",
        as_large=f"sum({_POSTING_COST} * shared + list_entries)",
    )
    buckets = sorted(costs.collect())
    cost_deltas = np.cumsum([0, *(row.as_small - row.as_large for row in buckets)])
    return [0, *(row.end for row in buckets)][np.argmin(cost_deltas)]


def _build_postings(sets: DataFrame, threshold: Fraction, boundary: int) -> DataFrame:
    """Build each set's postings. ``reach`` is the largest set size it can still match with its remaining shingles.

    Two sets in a posting list are paired only if at least one has ``scans`` set. A small set appears in a
    single-shingle list only so that large sets can find it, unless it is small enough to match on one common shingle.
    """
    num = threshold.numerator
    den = threshold.denominator

    def max_match_size_sql(overlap: str) -> str:
        return f"({overlap}) * {num + den} div {num} - size"

    exploded = sets.selectExpr(
        "node", "size", "skipped", "prefix", "posexplode(prefix) AS (at, shingle)"
    )
    shingle_postings = with_columns(
        exploded,
        list="shingle",
        reach=max_match_size_sql("size - skipped - at"),
        scans=f"size >= {boundary} OR size * {num} <= {den}",
    ).where(f"scans OR reach >= {boundary}")
    subsets = exploded.where(f"size < {boundary}").selectExpr(
        "*", "explode(slice(prefix, 1, at)) AS earlier"
    )
    subset_postings = with_columns(
        subsets,
        list="xxhash64(earlier, shingle)",
        reach=max_match_size_sql("size - skipped - at + 1"),
        scans="true",
    )
    postings = shingle_postings.select(*_POSTING_COLUMNS).unionByName(
        subset_postings.select(*_POSTING_COLUMNS)
    )
    return postings.where(f"reach * {den} >= size * {num}")


def _candidates(postings: DataFrame) -> DataFrame:
    """Return the sets that could have a match in one of their posting lists, with that list's ``block``."""
    bound_aggs = {"block": "min(node)", "most": "max(reach)", "least": "min(size)"}
    list_stats = aggregate_by(
        postings, ["list"], is_shared="count(1) > 1 AND max(scans)", **bound_aggs
    )
    joined = postings.join(
        prepare_shuffle_join_side(list_stats.where("is_shared AND most >= least")),
        "list",
    )
    return (
        joined.where("reach >= least AND size <= most")
        .select("block", "node", "size")
        .distinct()
    )


class _PrefixIndex(NamedTuple):
    """Row-to-node mapping, per-node shingle sets, candidate blocks and their texts. Identical texts share a node."""

    members: DataFrame
    sets: DataFrame
    blocks: MaterializedFrame
    texts: DataFrame
    similarity: Similarity


def _build_prefix_index(
    rows: DataFrame,
    width: int,
    threshold: float,
    boundary: int | None,
    group_bytes: int,
) -> _PrefixIndex:
    """Build the prefix index for rows keyed by ``ticket``. Only row keys are broadcast, to avoid moving the texts."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be at least 1, and threshold above 0 and at most 1"
        )
    similarity = Similarity(width, Fraction(threshold).limit_denominator(1_000_000))
    texts = rows.selectExpr("ticket", "string(row.text) AS text")
    digests = rows.selectExpr(
        "ticket",
        "bigint(row.doc_id) AS doc_id",
        r"IF(row.text RLIKE r'[^\x20\x09-\x0D]', unhex(sha2(row.text, 256)), NULL) AS digest",
        "coalesce(octet_length(row.text), 0) + 16L AS size_bytes",
    )
    # Deduplicate identical texts into a single node before shingling.
    materialized = materialize_with_stats(
        digests, text_bytes="coalesce(sum(size_bytes), 0)"
    )
    digest_counts = aggregate_by(
        materialized.df.where("digest IS NOT NULL"),
        ["digest"],
        node="min(ticket)",
        copies="count(1)",
    )
    joined = materialized.df.join(
        prepare_shuffle_join_side(digest_counts.where("copies > 1")), "digest", "left"
    )
    members = materialize(
        joined.selectExpr("ticket", "doc_id", "coalesce(node, ticket) AS node")
    )
    distinct_texts = texts.join(
        broadcast_if_small(members.where("ticket != node").select("ticket")),
        "ticket",
        "left_anti",
    )

    # Counter collisions overestimate shingle frequencies, which only affects the sort order.
    cells = 16 * materialized.figures["text_bytes"] + 1
    groups = TextGroups(distinct_texts, materialized.figures["text_bytes"], group_bytes)
    repeated_cells = groups.repeated_cells(
        lambda group: similarity.shingles(group["text"])[0] % np.uint64(cells), cells
    )
    sets = materialize(
        groups.apply(
            partial(_compute_prefixes, similarity, cells), _SETS_SCHEMA, repeated_cells
        )
    )
    postings = _build_postings(
        sets,
        similarity.threshold,
        choose_size_boundary(sets) if boundary is None else boundary,
    )
    blocks = merge_blocks(_candidates(postings))
    texts = texts.toDF("node", "text").join(
        broadcast_if_small(blocks.df.select("node")), "node", "left_semi"
    )
    return _PrefixIndex(members, sets, blocks, materialize(texts), similarity)


def _find_components(
    rows: DataFrame,
    width: int,
    threshold: float,
    boundary: int | None,
    group_bytes: int,
) -> DataFrame:
    """Return each keyed row's ``ticket``, ``doc_id``, shingle set ``size`` and connected ``component`` label."""
    members, sets, *candidate_args = _build_prefix_index(
        rows, width, threshold, boundary, group_bytes
    )
    nodes = sets.select("node", "size").join(
        cluster_blocks(*candidate_args).hint("merge"), "node", "left"
    )
    joined = members.join(prepare_shuffle_join_side(nodes), "node")
    return materialize(
        joined.selectExpr(
            "ticket", "doc_id", "size", "coalesce(component, node) AS component"
        )
    )


def _with_representatives(members: DataFrame) -> DataFrame:
    """Add each multi-row component's representative, the row with the lowest ID, as ``first``."""
    representative_expr = "min(struct(doc_id IS NULL AS is_unnamed, doc_id, ticket))"
    representatives = aggregate_by(
        members, ["component"], first=representative_expr, members="count(1)"
    ).where("members > 1")
    return members.join(prepare_shuffle_join_side(representatives), "component", "left")


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    boundary: int | None = None,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Find the connected components of documents linked by a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the lowest ID in the component) and
    ``component_size``. A document's set is its distinct shingles of ``shingle_words`` words, with A-Z lowercased.
    ``boundary`` overrides the cost-based size boundary and does not affect the result.

    A text shorter than ``shingle_words`` yields one shingle. Null or blank texts have no shingles and never match.
    Long texts are not truncated, and the threshold is inclusive. Repeated rows are treated as exact duplicates.
    ``component_id`` is null only if every ID in the component is null. Other columns are ignored. Empty input
    returns no rows.
    """
    rows = with_row_keys(docs.select("doc_id", "text"), ["doc_id"])
    return _with_representatives(
        _find_components(rows, shingle_words, threshold, boundary, group_bytes)
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(first.doc_id, doc_id) AS component_id",
        "coalesce(members, 1) AS component_size",
    )


class JaccardJoin(NamedTuple):
    """All similar pairs in a corpus. Identical texts share a ``text_id`` and are not expanded into pairs.

    ``members`` has one row per input row: ``doc_id``, ``text_id``, ``n_shingles`` and ``n_links``, the number of other
    rows it matches, including exact duplicates. ``links`` has one row per pair of distinct, similar texts: their lowest
    IDs ``doc_a`` and ``doc_b`` in ascending order, ``text_a``, ``text_b``, ``n_common`` and ``similarity``.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    boundary: int | None = None,
    group_bytes: int = GROUP_BYTES,
) -> JaccardJoin:
    """Find all pairs of similar texts. Arguments and edge cases are the same as for ``jaccard_components``.

    A cluster of n distinct near-duplicates has up to n * (n - 1) / 2 pairs. They are computed in tiles of bounded
    size, but ``jaccard_components`` is much cheaper when only the components are needed.
    """
    rows = with_row_keys(docs.select("doc_id", "text"), ["doc_id"])
    members, sets, *candidate_args = _build_prefix_index(
        rows, shingle_words, threshold, boundary, group_bytes
    )
    node_counts = aggregate_by(
        members, ["node"], doc_id="min(doc_id)", copies="count(1)"
    )
    nodes = materialize(
        node_counts.join(sets.select("node", "size").hint("merge"), "node")
    )
    pairs = list_similar_pairs(*candidate_args)
    for side in "ab":
        endpoints = nodes.selectExpr(
            f"node AS {side}", f"struct(doc_id, node, size, copies) AS end_{side}"
        )
        pairs = pairs.join(endpoints.hint("merge"), side)
    pairs = materialize(
        pairs.selectExpr(
            "least(end_a, end_b) AS a", "greatest(end_a, end_b) AS b", "n_common"
        )
    )
    links = pairs.selectExpr(
        *(f"{side}.doc_id AS doc_{side}" for side in "ab"),
        *(f"{side}.node AS text_{side}" for side in "ab"),
        "n_common",
        "n_common / (a.size + b.size - n_common) AS similarity",
    )

    directed_edges = pairs.selectExpr(
        "inline(array(struct(a.node, b.copies), struct(b.node, a.copies)))"
    )
    neighbor_counts = aggregate_by(directed_edges, ["node"], partners="sum(copies)")
    node_stats = nodes.join(neighbor_counts.hint("merge"), "node", "left").selectExpr(
        "node", "size AS n_shingles", "copies - 1 + coalesce(partners, 0) AS n_links"
    )
    member_stats = members.join(node_stats.hint("merge"), "node")
    return JaccardJoin(
        member_stats.selectExpr("doc_id", "node AS text_id", "n_shingles", "n_links"),
        links,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate to one row per ``jaccard_components`` component, keeping the lowest ID and all columns."""
    rows = with_row_keys(docs, ["doc_id"])
    members = _with_representatives(
        _find_components(rows, shingle_words, threshold, None, GROUP_BYTES)
    )
    duplicate_keys = members.where(F.col("ticket") != F.col("first.ticket")).select(
        "ticket"
    )
    return rows.join(broadcast_if_small(duplicate_keys), "ticket", "left_anti").select(
        "row.*"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 3-word shingle count and near-duplicate component at a Jaccard threshold of 0.9."""
    limit_batches(spark)
    with short_lived_shuffles(spark):
        return jaccard_components(
            read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
        )


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', unnest(words[:greatest(len(words) - 2, 1)]),
        unnest(words[2:greatest(len(words) - 1, 2)]), unnest(words[3:])) AS shingle
    FROM split
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.doc_id AS a, b.doc_id AS b FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id, count(*) AS component_size
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id
"""
