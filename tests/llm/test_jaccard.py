import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from landlattice.llm import jaccard, set_blocks
from landlattice.llm.jaccard import (
    NEAR_DUPLICATE_GROUPS_SQL,
    choose_size_boundary,
    drop_near_duplicates,
    jaccard_components,
    jaccard_join,
    near_duplicate_groups,
)
from tests.brute import find_connected_components
from tests.llm.texts import (
    collect_multiset,
    make_documents_df,
    apply_random_edits,
    make_edge_case_documents,
    generate_words,
    get_shingles,
    split_words,
)


def brute_force_groups(rows, width, threshold):
    """Return each row's shingle count and the near-duplicate groups as lists of row indices."""
    shingle_sets = [
        get_shingles(split_words(text, lower=True), width) for _, text in rows
    ]
    labels, min_similarity = list(range(len(rows))), Fraction(str(threshold))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap
            and labels[a] != labels[b]
            and overlap
            >= min_similarity * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    return list(map(len, shingle_sets)), [
        [i for i in range(len(rows)) if labels[i] == group] for group in set(labels)
    ]


def brute_force_components(rows, width, threshold):
    sizes, groups = brute_force_groups(rows, width, threshold)
    min_ids = [
        min((rows[i][0] for i in group if rows[i][0] is not None), default=None)
        for group in groups
    ]
    return Counter(
        (rows[i][0], sizes[i], min_id, len(group))
        for group, min_id in zip(groups, min_ids)
        for i in group
    )


def make_near_duplicates():
    """Generate near-duplicates of varied length above and below the thresholds, a sliding-window chain, and short texts."""
    bases = [generate_words(length, length) for length in (12, 25, 40, 41, 44, 90, 300)]
    texts = [
        apply_random_edits(base, edits, len(base) + edits)
        for base in bases
        for edits in range(5)
    ]
    texts += [base[:-n_trimmed] for base in bases for n_trimmed in (1, 2, 4, 9)]
    texts += [generate_words(200, 1)[start : start + 120] for start in range(0, 80, 5)]
    texts += [generate_words(2 + seed % 9, seed, vocabulary=5) for seed in range(120)]
    return list(enumerate(map(" ".join, texts))) + make_edge_case_documents()


@pytest.mark.parametrize(
    "width, threshold, boundary",
    [(3, 0.9, None), (5, 0.8, 38), (2, 0.3, 4), (1, 1.0, 0)],
)
def test_components_match_brute_force_for_any_size_boundary(
    spark, width, threshold, boundary
):
    components_df = jaccard_components(
        make_documents_df(spark, make_near_duplicates()),
        width,
        threshold,
        boundary,
        group_bytes=20_000,
    )
    assert collect_multiset(components_df) == brute_force_components(
        make_near_duplicates(), width, threshold
    )


@pytest.fixture
def traffic(monkeypatch):
    """Count the postings generated and the texts shuffled for comparison."""
    counts = Counter()
    original_candidates = jaccard._candidates
    original_convene = set_blocks._convene

    def count_postings(postings_df):
        counts["postings"] += postings_df.count()
        return original_candidates(postings_df)

    def count_texts(assignments_df, texts_df):
        counts["texts"] += assignments_df.selectExpr("sum(size(meetings))").first()[0]
        return original_convene(assignments_df, texts_df)

    monkeypatch.setattr(jaccard, "_candidates", count_postings)
    monkeypatch.setattr(set_blocks, "_convene", count_texts)
    return counts


def test_large_near_duplicate_cluster_avoids_all_pairs_shuffle(
    spark, monkeypatch, traffic
):
    base = generate_words(150, 5)
    rows = [
        (i, " ".join(apply_random_edits(base, 1 + i % 3, i) + generate_words(i % 4, i)))
        for i in range(900)
    ]
    monkeypatch.setattr(set_blocks, "_TASK_WEIGHT", 128 * 150)
    assert collect_multiset(
        jaccard_components(make_documents_df(spark, rows), 3, 0.9)
    ) == brute_force_components(rows, 3, 0.9)
    assert traffic["texts"] < 10 * len(rows)


def test_copies_similar_only_to_original_form_one_component(
    spark, monkeypatch, traffic
):
    base = generate_words(100, 6)
    rows = [
        (i, " ".join(base + [f"own{i}x{j}" for j in range(20 * (i > 0))]))
        for i in range(1500)
    ]
    monkeypatch.setattr(set_blocks, "_TASK_WEIGHT", 64 * 128)
    assert collect_multiset(
        jaccard_components(make_documents_df(spark, rows)).select("component_id")
    ) == {(0,): len(rows)}
    assert traffic["texts"] < 2.5 * len(rows)


def test_shuffle_volume_is_linear_for_templated_documents(spark, traffic):
    template = generate_words(200, 7)
    rng = random.Random(0)
    shuffle_counts = []
    for count in (800, 4000):
        choices = np.array(
            [[rng.randrange(4) for _ in range(20)] for _ in range(count)]
        )
        texts = (
            [
                word + str(doc_choices[i // 10]) * (i % 10 == 5)
                for i, word in enumerate(template)
            ]
            for doc_choices in choices
        )
        deduplicated_df = drop_near_duplicates(
            make_documents_df(spark, list(enumerate(map(" ".join, texts))))
        )
        # Each differing choice changes 5 of 196 shingles, so up to 4 differences still meet the 0.8 threshold.
        edges = [
            (i, j)
            for i in range(count)
            for j in np.flatnonzero((choices != choices[i]).sum(1) <= 4)
        ]
        assert {
            row.doc_id for row in deduplicated_df.select("doc_id").collect()
        } == set(find_connected_components(edges).values())
        shuffle_counts.append(traffic.copy())
        traffic.clear()
    assert (
        all(
            shuffle_counts[1][metric] < 6 * shuffle_counts[0][metric]
            for metric in ("postings", "texts")
        )
        and shuffle_counts[1]["texts"] < 2 * 4000
    )


def brute_force_join(rows, width, threshold):
    """Return the expected members and links of ``jaccard_join``, excluding text IDs."""
    text_counts = Counter(text for _, text in rows)
    min_similarity = Fraction(str(threshold))
    shingle_sets = {
        text: get_shingles(split_words(text, lower=True), width) for text in text_counts
    }
    min_ids = {
        text: min(
            (
                doc_id
                for doc_id, doc_text in rows
                if doc_text == text and doc_id is not None
            ),
            default=None,
        )
        for text in text_counts
    }
    match_counts = Counter(
        {text: count - 1 for text, count in text_counts.items() if shingle_sets[text]}
    )
    links = Counter()
    for a, b in combinations(text_counts, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= min_similarity * (
            union_size := len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            match_counts.update({a: text_counts[b], b: text_counts[a]})
            links[
                (*sorted([min_ids[a], min_ids[b]]), overlap, overlap / union_size)
            ] += 1
    return (
        Counter(
            (doc_id, len(shingle_sets[text]), match_counts[text])
            for doc_id, text in rows
        ),
        links,
    )


@pytest.mark.parametrize("width, threshold, boundary", [(5, 0.8, None), (2, 0.3, 30)])
def test_join_returns_each_link_once_across_tiles(
    spark, monkeypatch, width, threshold, boundary
):
    rows = make_near_duplicates() + [
        (
            1000 + i,
            " ".join(apply_random_edits(generate_words(150, 5), 1 + i % 3, i % 70)),
        )
        for i in range(100)
    ]
    monkeypatch.setattr(set_blocks, "_TASK_WEIGHT", 32 * 150)
    members_df, links_df = jaccard_join(
        make_documents_df(spark, rows), width, threshold, boundary
    )
    assert (
        collect_multiset(members_df.drop("text_id")),
        collect_multiset(links_df.drop("text_a", "text_b")),
    ) == brute_force_join(rows, width, threshold)
    endpoints = collect_multiset(links_df.select("doc_a", "text_a")) + collect_multiset(
        links_df.select("doc_b", "text_b")
    )
    assert set(endpoints) <= set(
        collect_multiset(members_df.select("doc_id", "text_id"))
    )


def test_size_boundary_is_chosen_by_cost(spark):
    def compute_boundary(list_length, subset_length=0):
        prefix_lengths = {size: size // 10 for size in (50, 200, 1000, 5000)}
        set_stats = [
            (size, [0] * n, 1.0 * n * list_length, n * (n - 1) / 2 * subset_length)
            for size, n in prefix_lengths.items()
        ]
        return choose_size_boundary(
            spark.createDataFrame(
                set_stats, ["size", "prefix", "list_entries", "subset_entries"]
            )
        )

    assert [compute_boundary(length) for length in (1, 10_000, 500_000)] == [
        0,
        201,
        5001,
    ]
    assert compute_boundary(500_000, subset_length=500_000) == 0


def test_deduplication_keeps_one_row_per_group(spark):
    rows = make_edge_case_documents()
    docs_df = make_documents_df(spark, make_edge_case_documents())
    deduplicated_df = drop_near_duplicates(docs_df)
    groups = ([rows[i] for i in group] for group in brute_force_groups(rows, 5, 0.8)[1])
    assert collect_multiset(deduplicated_df.select("doc_id", "text")) == Counter(
        min(g, key=lambda r: (r[0] is None, r[0])) for g in groups
    )
    assert deduplicated_df.columns == docs_df.columns


def test_handles_empty_input(spark):
    assert jaccard_components(make_documents_df(spark, [])).count() == 0
    assert [
        result_df.count() for result_df in jaccard_join(make_documents_df(spark, []))
    ] == [0, 0]


def test_job_matches_reference_sql(spark, corpus_dir, corpus_sql):
    assert collect_multiset(near_duplicate_groups(spark, corpus_dir)) == Counter(
        corpus_sql(NEAR_DUPLICATE_GROUPS_SQL)
    )
