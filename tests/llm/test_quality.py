import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from landlattice.llm.corpus import read_table
from landlattice.llm.quality import (
    drop_low_quality,
    fit_quality_rules,
    quality_scores,
    score_quality,
)
from landlattice.llm.rules import fit_rule_ensemble, fit_lasso_logistic
from landlattice.llm.text_statistics import text_statistics
from tests.llm.texts import (
    collect_multiset,
    make_documents_df,
    make_edge_case_documents,
    get_physical_plan,
    generate_words,
)


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def test_statistics_match_known_values(spark):
    rows = [(0, None), (1, "Ab ab ab.\nAb ab ab.\n\n#1 #1"), (2, " \n"), (3, "#1")]
    stats_df = (
        make_documents_df(spark, rows, 1)
        .orderBy("doc_id")
        .select(text_statistics(F.col("text")))
    )
    null_stats, text_stats, blank_stats, word_stats = (
        row[0] for row in stats_df.collect()
    )
    assert set(null_stats) == set(blank_stats) == {0} and (
        word_stats.words,
        word_stats.doubled_word_share,
    ) == (1, 0)
    expected = {
        "words": 8,
        "mean_word_bytes": 18 / 8,
        "doubled_word_share": 1 / 8,
        "repeated_word_share": 4 / 8,
        "repeated_bigram_share": 2 / 7,
        "words_per_line": 8 / 3,
        "repeated_line_share": 1 / 3,
        "finished_line_share": 2 / 3,
        "upper_case_share": 2 / 18,
        "symbol_share": 2 / 18,
    }
    assert {name: text_stats[name] for name in expected} == pytest.approx(expected)


def test_word_length_fivegram_and_byte_statistics_match_known_values(spark):
    words = [*"aa bb 12 é! (x) aa bb 12 é! (x)".split(), "w" * 21]
    stats = (
        make_documents_df(spark, [(0, " ".join(words))])
        .select(text_statistics(F.col("text")))
        .first()[0]
    )
    byte_frequencies = (
        np.unique(list("".join(words).encode()), return_counts=True)[1] / 45
    )
    expected = {
        "short_word_share": 10 / 11,
        "long_word_share": 1 / 11,
        "repeated_fivegram_share": 1 / 7,
        "byte_entropy": -(byte_frequencies * np.log2(byte_frequencies)).sum(),
        "digit_share": 4 / 45,
        "punctuation_share": 4 / 45,
        "exclamation_share": 2 / 45,
        "non_ascii_share": 4 / 45,
    }
    assert {name: stats[name] for name in expected} == pytest.approx(expected)


def test_scores_match_row_by_row_rule_evaluation(spark, corpus_dir):
    docs = read_table(spark, corpus_dir, "documents")
    # Flip 10% of the labels so that the model needs more than one rule.
    labels = read_table(spark, corpus_dir, "labels").selectExpr(
        "doc_id", "quality ^ int(doc_id % 10 = 0) AS quality"
    )
    model = fit_quality_rules(docs, labels)
    assert len(model.weights) > 1
    for score, features in (
        score_quality(docs, model)
        .select("score", text_statistics(F.col("text")))
        .collect()
    ):
        matched_rules = (
            rule
            for rule in model.weights
            if all(
                (features[i] > threshold) == is_above for i, is_above, threshold in rule
            )
        )
        assert score == pytest.approx(
            1
            / (
                1
                + np.exp(-model.intercept - sum(map(model.weights.get, matched_rules)))
            )
        )


def test_lasso_solution_is_optimal_and_sparse():
    rng = np.random.default_rng(0)
    design = np.column_stack([np.ones(3000), rng.random((3000, 30)) < 0.4])
    labels = (
        rng.random(3000) < 1 / (1 + np.exp(1 - 3 * design[:, 1] + 2 * design[:, 2]))
    ).astype(float)
    penalties = np.append(0, np.full(30, 0.02))
    weights = fit_lasso_logistic(design, labels, np.ones(3000), penalties)
    gradient = (1 / (1 + np.exp(-design @ weights)) - labels) @ design / 3000
    assert np.flatnonzero(weights).tolist() == [0, 1, 2]
    assert np.allclose(
        gradient[:3], -(penalties * np.sign(weights))[:3], atol=1e-5
    ) and all(abs(gradient[3:]) <= 0.02)


def test_compiled_rules_learn_a_conjunction(spark):
    features = np.random.default_rng(1).random((4000, 4))
    labels = (features[:, 0] > 0.3) & (features[:, 1] <= 0.6) | (features[:, 2] > 0.9)
    model = fit_rule_ensemble(features[:3000], labels[:3000].astype(float))
    held_out = spark.createDataFrame(
        pa.table(dict(zip("abcd", features[3000:].T)) | {"label": labels[3000:]})
    )
    assert (
        held_out.where(f"({model.to_sql(list('abcd'))} > 0.5) = label").count() >= 990
    )
    assert len(model.weights) < 30 and max(map(len, model.weights)) > 1


def test_handles_edge_case_documents_and_labels(spark):
    clean_rows = [(i, " ".join(generate_words(40 + i, i)) + ".") for i in range(100)]
    low_quality_rows = [
        (100 + i, "$$$ ".join(generate_words(40 + i, i))) for i in range(40)
    ]
    docs = make_documents_df(
        spark, clean_rows + low_quality_rows + make_edge_case_documents()
    ).selectExpr("*", "'old' AS score")
    labels = [(doc_id, int(doc_id < 100)) for doc_id in range(0, 140, 2)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (777, 0),
        (9100, 1),
    ]
    model = fit_quality_rules(docs, make_labelled_df(spark, labels), max_examples=60)
    scored = score_quality(docs, model)
    text_scores = {(row.text or "", row.score) for row in scored.collect()}
    assert collect_multiset(scored.drop("score")) == collect_multiset(
        docs.drop("score")
    )
    assert len(text_scores) == len(dict(text_scores)) and all(
        0 <= score <= 1 for _, score in text_scores
    )

    filtered = drop_low_quality(docs, model)
    assert (
        filtered.columns == docs.columns
        and get_physical_plan(filtered).count("ArrowEvalPython") == 1
    )
    assert {
        row.doc_id
        for row in filtered.where(
            "doc_id BETWEEN 0 AND 999 AND score = 'old'"
        ).collect()
    } == set(range(100))


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_falls_back_to_prior_with_too_few_labels(spark, labels, score):
    docs = make_documents_df(spark, [(1, "a"), (2, None)])
    model = fit_quality_rules(docs, make_labelled_df(spark, labels))
    assert [row.score for row in score_quality(docs, model).collect()] == pytest.approx(
        [score] * 2
    )
    assert score_quality(make_documents_df(spark, []), model).count() == 0


def test_job_is_accurate_on_held_out_labels(spark, corpus_dir, corpus_sql):
    rows, labels = quality_scores(spark, corpus_dir).collect(), dict(
        corpus_sql("SELECT doc_id, quality FROM labels")
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) > 0.95
