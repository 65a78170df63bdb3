import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from landlattice.llm import hamming
from landlattice.llm.fingerprints import (
    document_fingerprints,
    fingerprint_documents,
    group_by_fingerprint,
    simhash_similarity,
)
from landlattice.llm.hamming import BlockTables, hamming_pairs
from landlattice.llm.words import Words, mix64
from tests.brute import find_connected_components
from tests.llm.texts import (
    collect_multiset,
    make_documents_df,
    apply_random_edits,
    make_edge_case_documents,
    generate_words,
    split_words,
)
from tests.samples import make_df


def signed(bits):
    return bits - (bits >> 63 << 64)


def brute_force_fingerprint(text):
    """Compute a weighted SimHash bit by bit, reusing only the library's hash function."""
    counts = Counter(split_words(text, lower=True))
    bit_weights = [0] * 64
    lengths = np.array([min(len(word.encode()), 8) for word in counts], np.uint64)
    hashes = mix64(
        mix64(Words.of(pa.array(list(counts), pa.string())).hashes()) << 3 | lengths - 1
    )
    for count, length, word_hash in zip(
        counts.values(), lengths.tolist(), hashes.tolist(), strict=True
    ):
        for bit in range(64):
            bit_weights[bit] += (
                count.bit_length() * length * (1 if word_hash >> bit & 1 else -1)
            )
    return signed(sum(1 << bit for bit in range(64) if bit_weights[bit] > 0))


def compute_hamming_distances(fingerprints):
    values = np.array(fingerprints, np.int64).view(np.uint64)
    return np.bitwise_count(values[:, None] ^ values)


def brute_force_groups(rows, radius):
    """Return each row with the minimum ID in its connected component and its neighbour count."""
    adjacency = (
        compute_hamming_distances([fingerprint for _, fingerprint in rows]) <= radius
    )
    labels = find_connected_components(np.argwhere(adjacency).tolist())
    member_ids = [
        [rows[j][0] for j in labels if labels[j] == labels[i]] for i in range(len(rows))
    ]
    min_ids = [
        min((doc_id for doc_id in group if doc_id is not None), default=None)
        for group in member_ids
    ]
    return Counter(
        (*row, min_id, int(neighbour_mask.sum()) - 1)
        for row, min_id, neighbour_mask in zip(rows, min_ids, adjacency)
    )


def make_skewed_fingerprints():
    """Generate small clusters, one cluster varying in only a few bits, and many values sharing their low 32 bits."""
    rng = random.Random(0)

    def make_cluster(centre, bits, max_flips, count):
        return [
            centre
            ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, max_flips)))
            for _ in range(count)
        ]

    values = [
        value
        for _ in range(40)
        for value in make_cluster(rng.getrandbits(64), range(64), 4, 6)
    ]
    values += make_cluster(rng.getrandbits(64), range(3, 64, 5), 6, 400) + make_cluster(
        0, range(32, 64), 9, 300
    )
    return list(map(signed, [*values, 2**63, 2**64 - 1, 2**63 - 1]))


def test_fingerprints_match_reference_weighted_simhash(spark):
    rows = make_edge_case_documents() + [
        (1, "tied vote"),
        (2, "echo " * 1000 + "Echo once"),
    ]
    docs_df = make_documents_df(spark, rows)
    fingerprints_df = fingerprint_documents(
        docs_df.selectExpr("*", "'old' AS fingerprint")
    )
    assert collect_multiset(fingerprints_df) == Counter(
        {
            (*row, brute_force_fingerprint(row[1])): count
            for row, count in collect_multiset(docs_df).items()
        }
    )
    assert brute_force_fingerprint(None) == 0


def test_similarity_decreases_with_edit_count(spark):
    rows = [
        (edits, " ".join(apply_random_edits(generate_words(300, seed), edits, seed)))
        for seed in range(20)
        for edits in (0, 3, 90, 300)
    ]
    docs_df = make_df(
        spark,
        [(i // 4, *row) for i, row in enumerate(rows)],
        "seed int, edits int, text string",
    )
    fingerprints_df = fingerprint_documents(docs_df)
    pairs_df = fingerprints_df.join(
        fingerprints_df.where("edits = 0").selectExpr(
            "seed", "fingerprint AS original"
        ),
        "seed",
    )
    means = dict(
        pairs_df.groupBy("edits")
        .agg(F.avg(simhash_similarity(F.col("fingerprint"), F.col("original"))))
        .collect()
    )
    assert means[0] == 1 > means[3] > 0.9 > means[90] > 0.6 > means[300] > 0.4


@pytest.mark.parametrize(
    "tables",
    [BlockTables(), BlockTables(3, 4, 40), BlockTables(5, 7, 150), BlockTables(0, 1)],
)
def test_finds_each_pair_within_radius_exactly_once(spark, tables):
    values = make_skewed_fingerprints()
    fingerprints_df = make_df(spark, zip([*values, None]), "fingerprint bigint")
    distinct_values = sorted(set(values))
    distances = compute_hamming_distances(distinct_values)
    pairs = np.argwhere(np.triu(distances <= tables.radius, 1))
    assert collect_multiset(hamming_pairs(fingerprints_df, tables)) == Counter(
        (distinct_values[a], distinct_values[b], distances[a, b]) for a, b in pairs
    )


def test_buckets_respect_size_limit_under_skew(spark):
    counts_df = hamming._count_by_fingerprint(
        make_df(spark, zip(make_skewed_fingerprints()), "fingerprint bigint")
    )
    max_size_dfs = (
        hamming._buckets(counts_df, BlockTables(3, 4, size)).selectExpr(
            "max(size(members))"
        )
        for size in (40, 999)
    )
    assert next(max_size_dfs).first()[0] <= 40 < next(max_size_dfs).first()[0]


def test_groups_and_link_counts_match_brute_force(spark, either_join, monkeypatch):
    monkeypatch.setattr(hamming, "_LINKS_AT_ONCE", 500)
    rows = list(enumerate(make_skewed_fingerprints())) + [
        (None, 0),
        (None, 0xABCDEF0123),
        *[(7000, 0x123456789AB)] * 3,
    ]
    fingerprints_df = make_df(
        spark, [*rows, (-1, None), (-2, None)], "doc_id bigint, fingerprint bigint"
    )
    grouped_df = group_by_fingerprint(
        fingerprints_df.selectExpr("*", "1 AS n_links", "2 AS first"),
        BlockTables(bucket_size=100),
    )
    assert collect_multiset(grouped_df.drop("first")) == brute_force_groups(
        rows, 3
    ) + Counter([(-1, None, -1, 0), (-2, None, -2, 0)])


def test_handles_empty_input_and_rejects_invalid_radius(spark):
    empty_df = fingerprint_documents(make_documents_df(spark, []))
    assert (
        group_by_fingerprint(empty_df).count() == hamming_pairs(empty_df).count() == 0
    )
    with pytest.raises(ValueError, match="radius"):
        hamming_pairs(empty_df, BlockTables(radius=6))


def test_job_groups_match_brute_force(spark, corpus_dir, corpus_sql):
    rows = [
        (doc_id, brute_force_fingerprint(text))
        for doc_id, text in corpus_sql("SELECT doc_id, text FROM documents")
    ]
    assert collect_multiset(
        document_fingerprints(spark, corpus_dir)
    ) == brute_force_groups(rows, 3)
