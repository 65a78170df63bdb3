import math
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from landlattice.llm.decontamination import (
    benchmark_contamination,
    drop_contaminated,
    find_benchmark_items,
)
from landlattice.llm.simhash import (
    compute_window_fingerprints,
    with_probes,
    word_features_sql,
)
from tests.llm.texts import (
    assert_native_plan,
    collect_multiset,
    make_documents_df,
    apply_random_edits,
    make_edge_case_documents,
    generate_words,
)


def normalize_and_tokenize(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles(words):
    return set(zip(words, words[1:], words[2:]))


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id bigint, text string").selectExpr(
        "*", "1 AS words", "2 AS item"
    )


def brute_force_max_similarities(texts, items):
    """Return the maximum passage similarity for each (text, item) pair that scores at least 0.5."""
    item_frequencies = Counter(shingle for item in items for shingle in shingles(item))
    max_similarities = {}

    def total_weight(shingle_set):
        return math.fsum(
            1 / math.sqrt(item_frequencies[shingle] or 1) for shingle in shingle_set
        )

    for (doc_id, text), (item_id, item) in product(enumerate(texts), enumerate(items)):
        if 3 * total_weight(
            (item_shingles := shingles(item)) & shingles(text)
        ) > total_weight(item_shingles):
            spans = product(range(len(text)), range(3, len(item) + 1))
            passages = (
                shingles(text[start : start + length])
                for start, length in spans
                if start + length <= len(text)
            )
            max_similarities[doc_id, item_id] = max(
                total_weight(passage & item_shingles)
                / total_weight(passage | item_shingles)
                for passage in passages
            )
    return {
        pair: similarity
        for pair, similarity in max_similarities.items()
        if round(similarity, 12) >= 0.5
    }


def collect_matches(spark, texts, items, **options):
    doc_rows, item_rows = (
        list(enumerate(map(" ".join, word_lists))) for word_lists in (texts, items)
    )
    result_df = find_benchmark_items(
        make_documents_df(spark, doc_rows),
        make_benchmark_df(spark, item_rows),
        **options,
    )
    assert_native_plan(result_df)
    return {
        (row.doc_id, match.item_id): match[1:]
        for row in result_df.collect()
        for match in row.benchmark_matches
    }


def test_window_fingerprints_match_bitwise_majority_across_chunks(spark, capsys):
    shapes = [(1, 3), (2, 6), (4, 5), (8, 4), (16, 6)]
    texts_df = spark.createDataFrame(
        [(n, generate_words(n, n)) for n in (0, 2, 13, 97, 4200)],
        "n int, words array<string>",
    )
    texts_df = texts_df.selectExpr("n", f"{word_features_sql('words')} AS features")
    expected = Counter()
    for n, hashes in texts_df.collect():
        bits = np.array(hashes, np.int64).reshape(-1, 1) >> np.arange(64) & 1
        for length, count in shapes:
            for start in range(0, len(hashes) - length * count + 1, length):
                is_set = (
                    2 * bits[start : start + length * count].sum(axis=0) + bits[start]
                    > length * count
                )
                expected[
                    n, length * count, start, int(is_set @ (1 << np.arange(64)))
                ] += 1
    windows_df = compute_window_fingerprints(texts_df, ["n"], shapes)
    assert_native_plan(windows_df)
    assert collect_multiset(windows_df) == expected
    # The JVM does not JIT-compile methods larger than 8,000 bytes.
    with_probes(windows_df, 4).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 6500
    )


@pytest.mark.parametrize("blocks, radius", [(6, 11), (4, 7), (4, 3), (3, 5)])
def test_index_has_no_false_negatives_within_radius(spark, blocks, radius):
    rng = random.Random(0)
    flip_masks = [
        int((1 << np.array(rng.sample(range(64), radius))).sum()) for _ in range(1500)
    ]
    rows = [(i, rng.getrandbits(63), mask) for i, mask in enumerate(flip_masks)]
    pairs_df = spark.createDataFrame(rows, ["at", "a", "b"])
    probes_df = with_probes(
        pairs_df.selectExpr("at", "12 AS window_words", "a AS fingerprint"),
        blocks,
        radius,
    )
    index_df = with_probes(
        pairs_df.selectExpr("at", "12 AS window_words", "a ^ b AS fingerprint"), blocks
    )
    assert probes_df.join(index_df, ["at", "probe"]).select(
        "at"
    ).distinct().count() == len(flip_masks)


def test_finds_exact_copies_at_any_offset(spark, either_join):
    instruction = generate_words(6, 0)
    items = {
        n: instruction * (n > 20) + generate_words(n, n)
        for n in (8, 9, 14, 15, 22, 30, 31, 47, 62, 63, 111, 260)
    }
    rows, expected = make_edge_case_documents(), set()
    for item_id, words in items.items():
        for offset in (*range(17), 2040):
            rows.append(
                (
                    len(rows),
                    " ".join(
                        [
                            *generate_words(offset, -1000),
                            ",\n".join(words).upper(),
                            *generate_words(offset % 2, 7),
                        ]
                    ),
                )
            )
            expected.add((rows[-1][0], item_id, offset, len(words), 1.0))
        rows += [
            (len(rows), " ".join(words[::-1])),
            (len(rows) + 1, " ".join(instruction + generate_words(50, 500 + item_id))),
        ]
    expected |= {
        (9004, None, 0, 1, 1.0),
        (9005, None, 0, 1, 1.0),
        (9006, 3, 0, 2, 1.0),
        (-5, 3, 0, 2, 1.0),
    }
    item_rows = [(item_id, " ".join(words)) for item_id, words in items.items()]
    docs_df = make_documents_df(spark, rows)
    edge_case_items = [
        item_rows[0],
        (1, None),
        (2, ""),
        (3, "two words"),
        (None, "one"),
    ]
    result_df = find_benchmark_items(
        docs_df.selectExpr("*", "1 AS benchmark_matches"),
        make_benchmark_df(spark, item_rows + edge_case_items),
    )
    assert_native_plan(result_df)
    results = result_df.collect()
    assert Counter(row[:-1] for row in results) == collect_multiset(docs_df)
    assert sorted(
        (row.doc_id, *match) for row in results for match in row.benchmark_matches
    ) == sorted(expected)


def test_edited_copies_have_exact_weighted_jaccard_similarity(spark):
    items = [generate_words(5, 0) + generate_words(20 + i, 100 + i) for i in range(40)]
    texts = [
        generate_words(i, -i)
        + apply_random_edits(items[i % 40], 1 + i // 40, i)
        + generate_words(9, i)
        for i in range(80)
    ]
    rows = list(enumerate(map(" ".join, texts)))
    result_df = find_benchmark_items(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, list(enumerate(map(" ".join, items)))),
    )
    item_frequencies = Counter(shingle for item in items for shingle in shingles(item))

    def total_weight(shingle_set):
        return sum(
            1 / math.sqrt(item_frequencies[shingle] or 1) for shingle in shingle_set
        )

    matches = [
        (row, match) for row in result_df.collect() for match in row.benchmark_matches
    ]
    for row, (item_id, start, length, similarity) in matches:
        passage_shingles = shingles(
            normalize_and_tokenize(row.text)[start : start + length]
        )
        item_shingles = shingles(items[item_id])
        assert item_id == row.doc_id % 40 and similarity == pytest.approx(
            total_weight(passage_shingles & item_shingles)
            / total_weight(passage_shingles | item_shingles)
        )
    assert len(matches) >= 0.85 * len(rows)


def test_edited_copy_detection_matches_brute_force(spark):
    # The items and their corrupted copies are synthetic test data.
    items = [
        generate_words(5, 0) * (n % 5 == 4)
        + generate_words(n - 5 * (n % 5 == 4), 200 + n)
        for n in range(15, 60)
    ]
    items += [generate_words(40, 1, vocabulary=6), generate_words(7, 2) * 4]
    copies = [
        apply_random_edits(item, edits, i + 100 * edits)
        for i, item in enumerate(items)
        for edits in (1, 2, 3)
    ]
    copies += [
        copy
        for item in items[::3]
        for copy in (item[:7] + item[8:], [*item[:7], "put", "in", *item[7:]])
    ]
    texts = [
        generate_words(i % 37, -1000 - i) + copy + generate_words(i % 4, 2000 + i)
        for i, copy in enumerate(copies)
    ]
    exhaustive_scores = {
        pair: similarity
        for pair, (_, _, similarity) in collect_matches(
            spark, texts, items, exhaustive=True
        ).items()
    }
    expected = brute_force_max_similarities(texts, items)
    assert len(exhaustive_scores) == len(expected) > 100
    assert exhaustive_scores == pytest.approx(expected)
    simhash_scores = {
        pair: similarity
        for pair, (_, _, similarity) in collect_matches(spark, texts, items).items()
    }
    assert simhash_scores.items() <= exhaustive_scores.items() and len(
        simhash_scores
    ) >= 0.9 * len(exhaustive_scores)


def test_finds_excerpts_covering_at_least_half_an_item_in_any_context(spark):
    min_words_by_length = {15: 9, 30: 16, 59: 31}
    items = [[f"item{n}word{i}" for i in range(n)] for n in min_words_by_length]
    texts = []
    expected = {}
    for (item_id, item), doc_offset, item_offset in product(
        enumerate(items), (0, 50), (0, 3)
    ):
        for length in range(3, len(item) - item_offset + 1):
            if length >= min_words_by_length[len(item)]:
                expected[len(texts), item_id] = (
                    doc_offset,
                    length,
                    pytest.approx((length - 2) / (len(item) - 2)),
                )
            texts.append(
                generate_words(doc_offset, 1)
                + item[item_offset : item_offset + length]
                + generate_words(70, 2)
            )
    actual = collect_matches(spark, texts, items, exhaustive=True)
    assert len(actual) == len(expected)
    assert actual == expected


def test_short_items_are_scored_like_long_items(spark, either_join):
    # The questions are synthetic test data.
    short_item = "Which river runs through the old town?".split()
    unspaced_item = ["小明有三个苹果，他吃了一个，还剩几个？"]
    items = [short_item, unspaced_item, generate_words(20, 3), ["?!"]]
    texts = [
        short_item,
        ["so", *map(str.upper, short_item), *short_item],
        ["问题：", *unspaced_item, *items[2]],
        [*short_item[:-1], "city"],
    ]
    texts.append(short_item[::-1])
    assert collect_matches(spark, texts, items) == {
        (0, 0): (0, 7, 1.0),
        (1, 0): (1, 7, 1.0),
        (2, 1): (1, 3, 1.0),
        (2, 2): (4, 20, 1.0),
        (3, 0): (0, 6, 0.8),
    }


def test_drop_contaminated_filters_per_row_and_handles_empty_input(spark):
    docs_df = make_documents_df(spark, make_edge_case_documents())
    leaked_text = " ".join(generate_words(70, 901))
    clean_df = drop_contaminated(
        docs_df, make_benchmark_df(spark, [(None, leaked_text)])
    )
    assert collect_multiset(clean_df) == Counter(
        {
            row: count
            for row, count in collect_multiset(docs_df).items()
            if row[1] != leaked_text
        }
    )
    assert collect_multiset(
        drop_contaminated(docs_df, make_benchmark_df(spark, []))
    ) == collect_multiset(docs_df)
    assert (
        find_benchmark_items(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, leaked_text)])
        ).count()
        == 0
    )


def test_job_matches_substring_search(spark, corpus_dir, corpus_sql):
    items, docs = (
        [
            (row_id, f" {' '.join(normalize_and_tokenize(text))} ")
            for row_id, text, *_ in corpus_sql(f"FROM {table} ORDER BY 1")
        ]
        for table in ("benchmark", "documents")
    )
    expected = [
        (doc_id, [item_id for item_id, item in items if item in text])
        for doc_id, text in docs
    ]
    rows = sorted(benchmark_contamination(spark, corpus_dir).collect())
    assert [(row.doc_id, row.item_ids) for row in rows] == expected and sum(
        row.contaminated for row in rows
    ) > 10
