"""The corpus, with its junk and its personal data, is made up for the tests."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from landlattice.llm import decontamination
from landlattice.llm.corpus import SCHEMAS
from landlattice.llm.tokens import get_tokenizer_path
from tests.llm.texts import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_documents,
    generate_words,
)

pytestmark = pytest.mark.filterwarnings("ignore:.*pseudonyms")

ITEM = " ".join(generate_words(30, 77))
ADDRESS = "someone.12@example.com"
MISTYPED_CARD = "4111111111111112"
CLEAN_DOCS = [(i, " ".join(generate_words(150 + i, i))) for i in range(40)]
LOW_QUALITY_DOCS = [
    (100 + i, "$$$ ".join(generate_words(150 + i, 100 + i))) for i in range(20)
]
INJECTED_DOCS = [
    (200, CLEAN_DOCS[0][1]),
    (201, " ".join(apply_random_edits(generate_words(151, 1), 2, 0))),
    (202, " ".join([*generate_words(70, 202), ITEM, *generate_words(70, 203)])),
    (204, " ".join([*generate_words(170, 204), ADDRESS, MISTYPED_CARD])),
]


def write_tables(spark, data_dir, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def assert_sequences_match_docs(sequences, docs):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    expected = Counter()
    actual = Counter()
    for row in docs.collect():
        token_ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (row.doc_id, start // 4096, *token_ids[start : start + 4096])
            for start in range(0, len(token_ids), 4096)
        )
    for row in sequences.collect():
        token_ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert len(token_ids) == sum(piece.length for piece in row.pieces) <= 4096
        actual.update(
            (doc_id, piece, *token_ids[offset : offset + length])
            for offset, length, doc_id, piece in row.pieces
        )
    assert actual == expected


def test_each_stage_produces_expected_output_and_handles_edge_cases(spark, tmp_path):
    labels = [
        (doc_id, int(doc_id < 100), 0) for doc_id, _ in CLEAN_DOCS + LOW_QUALITY_DOCS
    ]
    data_dir = write_tables(spark, tmp_path, labels=labels, benchmark=[(1, ITEM)])
    docs = make_documents_df(
        spark,
        CLEAN_DOCS + LOW_QUALITY_DOCS + INJECTED_DOCS + make_edge_case_documents(),
    ).selectExpr("*", "bigint(NULL) AS n_chars")
    columns = docs.columns
    doc_ids = Counter(row.doc_id for row in docs.collect())
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        retained_ids = Counter(row.doc_id for row in docs.collect())
        assert docs.columns == columns
        dropped_by_stage[name], doc_ids = doc_ids - retained_ids, retained_ids
    assert dropped_by_stage == {
        "quality": Counter([*range(100, 120), 9009]),
        "near_duplicates": Counter([200, 201, 9005, 9006, 9100, 9100, None]),
        "decontamination": Counter([202]),
        "pii": Counter(),
    }
    rows = docs.collect()
    assert set(CLEAN_DOCS) < {(row.doc_id, row.text) for row in rows}
    assert not any(
        value in (row.text or "") for row in rows for value in (ADDRESS, MISTYPED_CARD)
    )
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in rows
    )
    sequences = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert (
        Counter(
            row.doc_id
            for row in sequences.selectExpr("inline(pieces)")
            .where("piece = 0")
            .collect()
        )
        == doc_ids
    )
    assert_sequences_match_docs(sequences, docs)


@pytest.mark.parametrize(
    "rows, kept", [([], []), (CLEAN_DOCS[:2] + INJECTED_DOCS, [0, 1, 204])]
)
def test_pipeline_end_to_end(spark, tmp_path, rows, kept):
    docs = [(*row, None, None, None) for row in rows]
    data_dir = write_tables(
        spark, tmp_path, documents=docs, labels=[], benchmark=[(1, ITEM)]
    )
    sequences = corpus_pipeline.run(spark, data_dir, output_dir=f"{data_dir}/out")
    assert (
        sorted(doc_id for row in sequences.collect() for doc_id in row.doc_ids) == kept
    )
    assert_sequences_match_docs(
        *(spark.read.parquet(f"{data_dir}/out/{stage}") for stage in ("packing", "pii"))
    )


def test_benchmark_items_are_matched_by_simhash_windows(spark, tmp_path, monkeypatch):
    def get_retained_ids():
        return sorted(
            row.doc_id
            for row in corpus_pipeline.decontaminate(spark, docs, data_dir).collect()
        )

    data_dir = write_tables(spark, tmp_path, benchmark=[(1, ITEM)])
    docs = make_documents_df(spark, INJECTED_DOCS)
    assert get_retained_ids() == [200, 201, 204]
    no_matches = spark.createDataFrame([], "item bigint, size int, start int")
    monkeypatch.setattr(
        decontamination,
        "_regions_by_simhash",
        lambda texts, *_: texts.select("ticket").join(no_matches),
    )
    assert get_retained_ids() == [200, 201, 202, 204]
