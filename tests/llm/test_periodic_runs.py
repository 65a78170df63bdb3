"""All texts, with their loops, are made up for the tests."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landlattice.llm import periodic_runs, suffix_arrays
from landlattice.llm.periodic_runs import (
    collapse_periodic_runs,
    find_periodic_runs,
    repetitive_documents,
)
from landlattice.llm.suffix_arrays import SuffixArray
from tests.llm.texts import (
    collect_multiset,
    make_documents_df,
    make_edge_case_documents,
    get_physical_plan,
    generate_words,
    split_words,
)


def brute_force_runs(words, min_words=12, min_repeats=2):
    """Find periodic runs by comparing the words with themselves at every shift. Each run gets its smallest period."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        edges = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        for start, end in edges.reshape(-1, 2)[
            edges[1::2] - edges[::2] >= period
        ].tolist():
            periods.setdefault((start, end + period - start), period)
    runs = [(*span, period) for span, period in periods.items()]
    return sorted(
        (run for run in runs if run[1] >= max(min_words, min_repeats * run[2])),
        key=lambda run: run[::2],
    )


def brute_force_collapse(words, runs):
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_positions)


def make_fibonacci_word(length):
    previous, current = ["a"], ["a", "b"]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


def make_periodic_texts():
    phrase = generate_words(7, 1)
    word_lists = [
        ["again"] * 11,
        ["again"] * 12,
        ["again"] * 5000,
        generate_words(20, 2) + phrase * 3 + phrase[:4] + generate_words(20, 3),
        (["la"] * 13 + phrase) * 4,
        phrase * 2 + phrase[2:] * 3,
        (generate_words(900, 4) * 2)[:-1],
        generate_words(900, 4) * 2,
        ["Case", "case"] * 7,
        make_fibonacci_word(3000),
    ]
    return [" \n".join(words) for words in word_lists]


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    symbols = [*symbols, 0]
    suffix_array = SuffixArray.of(np.array(symbols))
    order = sorted(range(len(symbols)), key=lambda i: symbols[i:])
    lcp = [
        [x == y for x, y in zip(symbols[a:], symbols[b:])].index(False)
        for a, b in zip(order, order[1:])
    ]
    assert suffix_array.order.tolist() == order and suffix_array.inverse[
        order
    ].tolist() == list(range(len(symbols)))
    assert suffix_array.common_prefixes().tolist() == [0, *lcp, 0]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from("aabc"), max_size=50), min_size=1, max_size=5),
    st.integers(0, 8),
    st.sampled_from([2, 2.5, 3]),
)
def test_batched_runs_match_brute_force_and_never_span_texts(
    texts, min_words, min_repeats
):
    result = periodic_runs._describe(
        min_words, min_repeats, pa.array(map(" ".join, texts), pa.string())
    )
    for words, row in zip(texts, result.to_pylist(), strict=True):
        runs = brute_force_runs(words, min_words, min_repeats)
        assert [tuple(run.values()) for run in row["runs"]] == runs and row[
            "collapsed"
        ] == brute_force_collapse(words, runs)


@pytest.mark.parametrize(
    "words",
    [["a"] * 8192, make_fibonacci_word(8192), generate_words(8192, 0, vocabulary=3)],
)
def test_smaller_side_search_is_bounded_by_n_log_n(words):
    symbols = np.append(np.unique(words, return_inverse=True)[1], -1)
    _, start, middle, end = suffix_arrays._LcpBranches.of(
        SuffixArray.of(symbols).common_prefixes()
    )
    assert np.minimum(middle - start, end - middle).sum() <= 8192 * 13 / 2


def test_finds_periodic_runs_and_handles_edge_cases(spark):
    docs = make_documents_df(
        spark, list(enumerate(make_periodic_texts())) + make_edge_case_documents()
    )
    result = find_periodic_runs(
        docs.selectExpr("*", "1 AS periodic_runs", "2 AS Collapsed_Text")
    )
    rows = result.collect()
    assert result.columns == [*docs.columns, "periodic_runs", "collapsed_text"]
    assert Counter(row[:-2] for row in rows) == collect_multiset(docs)
    for row in rows:
        runs = brute_force_runs(words := split_words(row.text))
        assert list(
            map(tuple, row.periodic_runs)
        ) == runs and row.collapsed_text == brute_force_collapse(words, runs)
    assert sum(bool(row.periodic_runs) for row in rows) == 8


def test_collapse_leaves_non_periodic_texts_unchanged(spark):
    docs, expected = (
        make_documents_df(spark, [(1, text), *make_edge_case_documents()])
        for text in ("so\t" + "on and " * 9, "so on and")
    )
    assert collect_multiset(collapse_periodic_runs(docs)) == collect_multiset(expected)


def test_handles_empty_input_and_rejects_invalid_min_repeats(spark):
    assert find_periodic_runs(make_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="min_repeats"):
        find_periodic_runs(make_documents_df(spark, []), min_repeats=1.5)


def test_job_matches_brute_force_without_shuffle(spark, corpus_dir, corpus_sql):
    result = repetitive_documents(spark, corpus_dir)
    assert "Exchange" not in get_physical_plan(result)
    expected = {
        doc_id: brute_force_runs(split_words(text))
        for doc_id, text in corpus_sql("SELECT doc_id, text FROM documents")
    }
    assert {
        row.doc_id: list(map(tuple, row.periodic_runs)) for row in result.collect()
    } == expected
    assert any(expected.values())
