"""Document-level SimHash fingerprints (Charikar, 2002) and near-duplicate clustering.

Each distinct term adds its weight at the bit positions set in its hash and subtracts it at the others. A fingerprint
bit is set if its sum is positive. Fingerprints take eight bytes per document and depend only on the text, so they can
be compared across runs and corpora.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landlattice.execution import (
    broadcast_if_small,
    materialize,
    prepare_shuffle_join_side,
    aggregate_by,
)
from landlattice.kernels.batches import run_starts
from landlattice.llm.batching import limit_batches, batched_text_udf
from landlattice.llm.corpus import nest_row, read_table, unnest_row
from landlattice.llm.hamming import BITS, BlockTables, hamming_components
from landlattice.llm.words import Words, mix64

# The low three bits of a term's key encode its length, capped at eight bytes.
_LENGTH_BITS = 3

# Lookup table from a byte value to the sign (+1 or -1) of each of its bits.
_SIGNS = 2.0 * (np.arange(256)[:, None] >> np.arange(8) & 1) - 1


def weighted_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and weight of each distinct word in each text, after ASCII lowercasing.

    A word that occurs n times has weight 1 + floor(log2(n)), multiplied by its byte length capped at eight. Both
    factors down-weight short, frequent words, which would otherwise make all texts in a language look similar.
    """
    words = Words.of(texts, lower=True)
    lengths = np.minimum(words.ends - words.starts, 1 << _LENGTH_BITS).astype(np.uint64)
    keys = mix64(words.hashes()) << _LENGTH_BITS | lengths - 1
    for start, end in pairwise(words.offsets.tolist()):
        keys[start:end].sort()
    text_idx = np.repeat(np.arange(len(texts)), words.counts)
    term_starts = np.flatnonzero(run_starts(text_idx, keys))
    _, sublinear_tf = np.frexp(np.diff(term_starts, append=len(keys)))
    return (
        text_idx[term_starts],
        mix64(keys[term_starts]),
        sublinear_tf * (keys[term_starts] % (1 << _LENGTH_BITS) + 1.0),
    )


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    """Compute each text's SimHash. Pre-aggregating weights by hash byte value takes 8 passes instead of 64."""
    text_idx, hashes, weights = weighted_terms(texts)
    bit_sums = [
        np.bincount(256 * text_idx + byte, weights, 256 * len(texts)).reshape(-1, 256)
        @ _SIGNS
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(np.hstack(bit_sums) > 0, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def simhash(text: Column) -> Column:
    """Return the 64-bit SimHash of the full text, or 0 if it is null or blank. Bits with a zero sum are unset."""
    return batched_text_udf(_compute_fingerprints, "bigint")(text.cast("string"))


def simhash_similarity(a: Column, b: Column) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts, about 0.5 if they share no words."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column with the ``simhash`` of ``text``, without a shuffle.

    Long texts are not truncated. Rows are processed independently, so duplicate rows and null ids are preserved. An
    existing ``fingerprint`` column is replaced. Empty input returns no rows.
    """
    return unnest_row(
        nest_row(docs).withColumn("fingerprint", simhash(F.col("row.text"))),
        fingerprint="fingerprint",
    )


def group_by_fingerprint(
    fingerprinted: DataFrame, tables: BlockTables = BlockTables()
) -> DataFrame:
    """Cluster rows into connected components, linking ``fingerprint`` values within the Hamming radius of ``tables``.

    Adds or replaces ``component_id``, the component's minimum ``doc_id``, and ``n_links``, the number of other rows
    within the radius. Rows are materialized and shuffled, so drop the text column first.

    Duplicate rows link to each other, as do all texts with no words. The radius is inclusive. Null fingerprints never
    match, and ``component_id`` is null only if all ids in the component are null. Empty input returns no rows.
    """
    rows = materialize(
        nest_row(fingerprinted).selectExpr(
            "row", "bigint(row.fingerprint) AS fingerprint"
        )
    )
    min_doc_ids = aggregate_by(rows, ["fingerprint"], first="min(row.doc_id)").hint(
        "merge"
    )
    components = materialize(
        hamming_components(rows, tables)
        .join(min_doc_ids, "fingerprint")
        .where("n_links > 0")
    )
    labeled = components.join(
        broadcast_if_small(
            aggregate_by(components, ["component"], component_id="min(first)")
        ),
        "component",
    )
    clustered = rows.join(prepare_shuffle_join_side(labeled), "fingerprint", "left")
    return unnest_row(
        clustered,
        component_id="coalesce(component_id, row.doc_id)",
        n_links="coalesce(n_links, 0)",
    )


def document_fingerprints(
    spark: SparkSession, data_dir: str, radius: int = 3
) -> DataFrame:
    """Return each document's fingerprint, component id and number of near-duplicates within ``radius`` bits."""
    limit_batches(spark)
    fingerprinted = fingerprint_documents(
        read_table(spark, data_dir, "documents")
    ).select("doc_id", "fingerprint")
    return group_by_fingerprint(fingerprinted, BlockTables(radius, blocks=radius + 3))
