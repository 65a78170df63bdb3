import math
from collections import Counter
from itertools import groupby

import pytest

from landlattice.llm.substrings import (
    REPEATED_PASSAGES_SQL,
    remove_repeated_passages,
    repeated_passages,
)
from tests.llm.texts import (
    collect_multiset,
    make_documents_df,
    make_edge_case_documents,
    generate_words,
    split_words,
)


def brute_force_deduplicate(rows, width):
    ranked_docs = [
        (math.inf if doc_id is None else doc_id, split_words(text))
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, words in sorted(ranked_docs):
        for i in range(len(words) - width + 1):
            min_rank_by_window.setdefault(tuple(words[i : i + width]), rank)
    for (doc_id, _), (rank, words) in zip(rows, ranked_docs):
        duplicate_starts = [
            i
            for i in range(len(words) - width + 1)
            if min_rank_by_window[tuple(words[i : i + width])] < rank
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        spans = (
            list(span)
            for is_removed, span in groupby(
                range(len(words)), removed_positions.__contains__
            )
            if is_removed
        )
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), deduplicated_text, tuple(
            (span[0], len(span)) for span in spans
        )


def make_corpus():
    passage = generate_words(80, 1)
    other_passage = generate_words(50, 2)
    texts = [
        generate_words(seed % 7, seed)
        + passage[: 45 + seed]
        + generate_words(20, -seed)
        for seed in range(3, 40)
    ]
    texts += [
        other_passage * 3,
        other_passage + passage,
        passage + ["gap"] + other_passage,
        [word.upper() for word in passage],
    ]
    texts += [["echo"] * count for count in (500, 49, 50, 300)]
    return list(enumerate(map("\n ".join, texts))) + make_edge_case_documents()


@pytest.mark.parametrize(
    "width, depth, counters", [(50, 2, 2.0), (50, 1, 1e-4), (7, 3, 0.1), (1, 2, 2.0)]
)
def test_result_is_exact_for_any_sketch_size(spark, width, depth, counters):
    result = remove_repeated_passages(
        make_documents_df(spark, make_corpus()),
        width,
        depth,
        counters,
        group_bytes=20_000,
    )
    actual = Counter(
        (*row[:4], tuple(map(tuple, row.removed_spans))) for row in result.collect()
    )
    assert actual == Counter(brute_force_deduplicate(make_corpus(), width))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_removes_nothing_from_empty_or_short_input(spark, rows):
    assert [
        row.n_removed
        for row in remove_repeated_passages(make_documents_df(spark, rows)).collect()
    ] == [0] * len(rows)


def test_job_matches_reference_sql(spark, corpus_dir, corpus_sql):
    assert collect_multiset(repeated_passages(spark, corpus_dir)) == Counter(
        corpus_sql(REPEATED_PASSAGES_SQL)
    )
