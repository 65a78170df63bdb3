import math
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark import SparkFiles

from landlattice.llm.hash_arrays import HashArrays
from landlattice.llm.language_model import (
    KneserNeyModel,
    language_model_scores,
    train_kneser_ney,
)
from tests.compare import assert_same_rows
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_documents,
    generate_words,
    split_words,
)

START, END = ("start",), ("end",)


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order, self.counts = order, Counter()
        for tokens in map(self.tokens, texts):
            for n in range(1, order + 1):
                self.counts.update(
                    tokens[end - n : end] for end in range(max(n, 2), len(tokens) + 1)
                )
        self.adjusted = Counter(ngram[1:] for ngram in self.counts if len(ngram) > 1)
        self.adjusted.update(
            {
                ngram: n
                for ngram, n in self.counts.items()
                if len(ngram) == order or ngram[0] == START
            }
        )
        self.discounts = {n: self.estimate(n) for n in range(1, order + 1)}
        self.totals = Counter()
        self.spare = defaultdict(float)
        for ngram, count in self.adjusted.items():
            self.totals[ngram[:-1]] += count
            self.spare[ngram[:-1]] += self.discounts[len(ngram)][min(count, 3)]
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.size = sum(unigram_counts)
        self.vocabulary = len(unigram_counts)

    @staticmethod
    def tokens(text):
        return START, *split_words(text, lower=True), END

    def estimate(self, length):
        n = Counter(
            count for ngram, count in self.adjusted.items() if len(ngram) == length
        )
        if all(n[k] for k in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            discounts = (
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            )
            if min(discounts) > 0:
                return 0, *discounts
        return 0, 0.5, 1, 1.5

    def probability(self, ngram):
        if not ngram:
            return 1 / (self.vocabulary + 1)
        lower_order_prob = self.probability(ngram[1:])
        count = self.adjusted[ngram]
        total = self.totals[ngram[:-1]]
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            (discounted_count + self.spare[ngram[:-1]] * lower_order_prob) / total
            if total
            else lower_order_prob
        )

    def row(self, text):
        tokens = self.tokens(text)
        counts = [self.counts[token,] for token in tokens[1:]]
        base_score = sum(
            math.log10((count + 1) / (self.size + self.vocabulary + 1))
            for count in counts
        )
        ngrams = (
            tokens[max(end - self.order, 0) : end] for end in range(2, len(tokens) + 1)
        )
        return (
            len(counts),
            sum(map(bool, counts)),
            base_score,
            sum(math.log10(self.probability(ngram)) for ngram in ngrams),
        )


def assert_scores(scored_rows, input_rows, reference_model):
    actual = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score, row.score)
        for row in scored_rows
    ]
    assert_same_rows(
        actual, [(doc_id, *reference_model.row(text)) for doc_id, text in input_rows]
    )


@pytest.mark.parametrize("order", [2, 3, 5])
def test_scores_match_reference_model(spark, order, tmp_path):
    train_rows = [
        (i, " ".join(generate_words(i, i, vocabulary=40))) for i in range(120)
    ] + make_edge_case_documents()
    eval_rows = train_rows + [
        (500 + i, " ".join(generate_words(i, -i, vocabulary=60)) + " unseen")
        for i in range(30)
    ]
    train_kneser_ney(
        make_documents_df(spark, train_rows),
        order,
        str(tmp_path),
        shard_text_bytes=40_000,
    )
    scored_rows = (
        KneserNeyModel.load(spark, str(tmp_path))
        .score(make_documents_df(spark, eval_rows))
        .collect()
    )
    assert_scores(
        scored_rows,
        eval_rows,
        ReferenceKneserNeyModel([text for _, text in train_rows], order),
    )


def test_model_on_unmounted_storage_is_copied_to_executors(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(HashArrays, "_is_mounted", False)
    rows = [(i, " ".join(generate_words(i, i, vocabulary=40))) for i in range(60)]
    model = train_kneser_ney(make_documents_df(spark, rows), 3, str(tmp_path))
    assert_scores(
        model.score(make_documents_df(spark, rows)).collect(),
        rows,
        ReferenceKneserNeyModel([text for _, text in rows], 3),
    )
    for table, _ in model.levels:
        assert {
            int(path.stem) for path in Path(SparkFiles.get(table.name)).glob("*.arrow")
        } == table.stored


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKneserNeyModel(
        [" ".join(generate_words(i, i, vocabulary=30)) for i in range(60)], 3
    )
    tokens = [ngram[0] for ngram in model.counts if len(ngram) == 1] + ["unseen"]
    for context in [
        (START,),
        (START, "wb"),
        ("wb", "wc"),
        ("unseen", "wb"),
        ("wb", "unseen"),
    ]:
        assert sum(
            model.probability((*context, token)) for token in tokens
        ) == pytest.approx(1)


@pytest.mark.parametrize("training", [[], [(1, None)]])
def test_handles_empty_or_null_training_data(spark, training):
    model = train_kneser_ney(make_documents_df(spark, training))
    rows = [(1, "some words"), (2, None)]
    assert_scores(
        model.score(make_documents_df(spark, rows)).collect(),
        rows,
        ReferenceKneserNeyModel([t for _, t in training], 3),
    )
    assert model.score(make_documents_df(spark, [])).count() == 0


def test_job_outperforms_unigram_baseline_on_held_out_documents(
    spark, corpus_dir, corpus_sql
):
    rows = corpus_sql("SELECT doc_id, text FROM documents")
    scored_rows = language_model_scores(spark, corpus_dir).collect()
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference_model = ReferenceKneserNeyModel(
        [text for doc_id, text in rows if doc_id not in held_out_ids], 3
    )
    assert_scores(scored_rows, rows, reference_model)
    assert all(
        row.held_out == (row.doc_id in held_out_ids)
        and row.train_tokens == reference_model.size
        for row in scored_rows
    )
    assert sum(row.score - row.base_score for row in scored_rows if row.held_out) > 0
