import hashlib
from collections import Counter

import pytest

from landlattice.llm.manifest import (
    Frontier,
    Manifest,
    TreeShape,
    document_manifest,
    root_from_proof,
)
from landlattice.llm.ordering import with_positions
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    collect_multiset,
    make_edge_case_documents,
)
from tests.samples import make_df

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def sha256_hex(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(leaves, arity):
    """Build a Merkle tree level by level and return its root and each leaf's inclusion proof."""
    level, positions, proofs = leaves, range(len(leaves)), [[] for _ in leaves]
    while len(level) > 1:
        for proof, i in zip(proofs, positions):
            start = i - i % arity
            proof.append(
                ("".join(level[start:i]), "".join(level[i + 1 : start + arity]))
            )
        level, positions = [
            sha256_hex(*level[i : i + arity]) for i in range(0, len(level), arity)
        ], [i // arity for i in positions]
    return level[0], proofs


def brute_force_entries(rows, arity=8):
    """Return the ID, language, position, leaf hash, subroot, root and inclusion proof for each row."""
    languages = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], leaf_of(row))
    )
    groups = [[row for row in sorted_rows if row[2] == lang] for lang in languages]
    trees = [build_merkle_tree(list(map(leaf_of, group)), arity) for group in groups]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees], arity)
    return [
        (
            row[0],
            row[2],
            i,
            leaf_of(row),
            subroot,
            root,
            tuple(proofs[i] + subroot_proof),
        )
        for group, (subroot, proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for i, row in enumerate(group)
    ]


def collect_entries(df):
    return Counter((*row[:6], tuple(map(tuple, row.witness))) for row in df.collect())


def make_corpus():
    """Generate language groups with sizes near powers of 8, plus edge-case rows."""
    sizes = {
        None: 9,
        "": 1,
        "Z": 2,
        "a": 7,
        "b": 8,
        "c": 64,
        "d": 65,
        "é": 513,
        "～": 1,
        "😀": 3,
    }
    rows = [
        (5 - 3 * i, "web", lang, i, f"téxt {i}")
        for lang, size in sizes.items()
        for i in range(size)
    ]
    return (
        rows
        + [
            (doc_id, None, "odd", None, text)
            for doc_id, text in make_edge_case_documents()
        ]
        + [rows[0]] * 40
    )


def table(spark, rows):
    conflicting_columns = (
        f"1 AS `{name}`"
        for name in (*CONFLICTING_COLUMNS, "key", "digest", "position", "witness")
    )
    return (
        make_df(spark, rows, SCHEMA)
        .selectExpr("*", *conflicting_columns)
        .repartition(3)
    )


@pytest.mark.parametrize("arity", [2, 3, 8])
def test_incremental_proofs_match_full_tree(arity):
    for count in range(1, 75):
        leaves = [sha256_hex(str(i)) for i in range(count)]
        proofs = [[] for _ in range(count)]
        frontier = Frontier(arity, TreeShape(arity, 9).levels_over(count))
        for leaf, proof in zip(leaves, proofs):
            frontier.append(leaf, [proof])
        assert (frontier.close(), proofs) == build_merkle_tree(leaves, arity)


def test_proof_grows_as_sibling_subtrees_complete():
    frontier, proof, lengths = Frontier(2, 3), [], []
    for i in range(8):
        frontier.append(sha256_hex(str(i)), [] if i else [proof])
        lengths.append(len(proof))
    assert lengths == [0, 1, 1, 2, 2, 2, 2, 3]


@pytest.mark.parametrize("shape", [TreeShape(), TreeShape(8, 1), TreeShape(2, 4)])
def test_entries_match_brute_force_for_any_block_size(spark, shape):
    manifest = Manifest(table(spark, make_corpus()), shape=shape)
    expected = brute_force_entries(make_corpus(), shape.arity)
    assert (
        collect_entries(manifest.entries) == Counter(expected)
        and manifest.root == expected[0][5]
    )
    subroots_df = manifest.subroots.selectExpr(
        "lang", "subroot", root_from_proof("subroot", "witness"), "n_rows"
    )
    assert {row[:3]: row.n_rows for row in subroots_df.collect()} == Counter(
        (row[1], *row[4:6]) for row in expected
    )


def test_verification_detects_modified_missing_and_added_rows(spark, either_join):
    # The changes are synthetic test data.
    unchanged = [(i, "web", "en", 4, "Text") for i in range(5, 30)] + [
        (None, None, None, None, None),
        (1, "a", "en", 1, "x"),
    ]
    before = [
        (0, "web", "en", 4, "Text"),
        (1, "a", "en", 1, "y"),
        (2, "ab", "c", 0, ""),
        (3, "web", "en", 0, None),
    ]
    after = [
        (0, "web", "en", 4, "text"),
        (1, "a", "en", 1, "z"),
        (2, "a", "bc", 0, ""),
        (3, "web", "en", 0, ""),
    ]
    removed = (4, "web", "en", 4, "gone")
    added = (99, "web", "en", 3, "new")
    manifest = Manifest(table(spark, [*unchanged * 2, *before, removed]))
    modified_df = table(spark, [*unchanged * 2, *after, added])
    verification_df = manifest.verify(modified_df).selectExpr(
        "leaf", "verified", "folded_root = root"
    )
    outcomes = [
        (unchanged * 2, True, True),
        (before, False, False),
        ([removed], False, None),
    ]
    assert collect_multiset(verification_df) == Counter(
        (leaf_of(row), *outcome) for rows, *outcome in outcomes for row in rows
    )
    assert collect_multiset(manifest.strangers(modified_df)) == collect_multiset(
        table(spark, [*after, added])
    )


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_input(spark):
    row = (1, "web", "en", 1, "x")
    single_row_manifest = Manifest(table(spark, [row]))
    empty_manifest = Manifest(table(spark, []))
    assert collect_entries(single_row_manifest.entries) == Counter(
        [(1, "en", 0, *[leaf_of(row)] * 3, ())]
    )
    assert (
        empty_manifest.root is None
        and empty_manifest.entries.count()
        == empty_manifest.verify(table(spark, [row])).count()
        == 0
    )


def test_positions_are_contiguous_across_range_partitions(spark):
    numbered_df = with_positions(
        spark.range(5000).selectExpr("nullif(least(id, 2), 0) AS hot", "-id AS id"),
        "hot",
        "id",
    )
    assert [row.id for row in numbered_df.orderBy("position").collect()] == [
        0,
        -1,
        *range(-4999, -1),
    ]
    assert collect_multiset(numbered_df.select("position")) == Counter(zip(range(5000)))
    assert (
        max(collect_multiset(numbered_df.selectExpr("spark_partition_id()")).values())
        < 2000
    )


def test_job_matches_brute_force(spark, corpus_dir, corpus_sql):
    rows = corpus_sql("SELECT doc_id, source, lang, n_chars, text FROM documents")
    assert collect_entries(document_manifest(spark, corpus_dir)) == Counter(
        brute_force_entries(rows)
    )
