import math
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from landlattice.llm.packing import (
    EvolutionConfig,
    Pool,
    _run_epoch,
    inject_bins,
    pack_documents,
    pack_pieces,
    packed_sequences,
)
from landlattice.llm.tokens import _Encoder, get_tokenizer_path
from tests.llm.texts import make_documents_df, make_edge_case_documents, generate_words

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"


def brute_force_chunks(rows, vocabulary, max_length):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(vocabulary))
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        yield from (
            (
                doc_id,
                start // max_length,
                token_ids[start : start + max_length].tobytes(),
            )
            for start in range(0, len(token_ids), max_length)
        )


def count_sequences(rows, max_length):
    """Return the number of sequences, asserting that each is contiguous and within ``max_length``."""
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= max_length
    return len(end_offsets)


def make_triplet_lengths(n_bins):
    """Generate length triplets that exactly fill bins of 1,000, a case best-fit decreasing packs suboptimally."""
    rng = np.random.default_rng(0)
    large = rng.integers(380, 490, n_bins)
    small = rng.integers(250, (1000 - large) // 2)
    return np.concatenate([large, small, 1000 - large - small])


@pytest.fixture(scope="module")
def both_tokenizers():
    path = get_tokenizer_path(WORD_BPE)
    return _Encoder(Path(path).read_text()), Tokenizer.from_file(path)


FRAGMENTS = [*"aZ7 \n\x0b\x1c\x85\xa0~.'ΣİΏ中😀\x00", "'s", "word", "<|endoftext|>"]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(both_tokenizers, texts):
    encoder, tokenizer = both_tokenizers
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_encodes_unicode_characters_before_punctuation(both_tokenizers):
    encoder, tokenizer = both_tokenizers
    text = " ".join(f"A{chr(code_point)}." for code_point in range(0x2200))
    assert encoder.encode(pa.array([text])).to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids
    ]


def test_full_cache_does_not_change_token_ids(both_tokenizers, monkeypatch):
    encoder, tokenizer = both_tokenizers
    monkeypatch.setattr("landlattice.llm.tokens._CACHE_BYTES", 100)
    for text in (" ".join(generate_words(300, seed)) for seed in range(30)):
        assert encoder.encode(pa.array([text])).to_pylist() == [
            tokenizer.encode(text, add_special_tokens=False).ids
        ]


@pytest.mark.parametrize("vocabulary", [WORD_BPE, BYTE_BPE])
def test_sequences_contain_each_document_chunk_exactly_once(spark, vocabulary):
    config = EvolutionConfig(pool_pieces=100)
    actual = Counter()
    sequences_df = pack_documents(
        make_documents_df(spark, make_edge_case_documents()),
        get_tokenizer_path(vocabulary),
        256,
        1,
        config,
    )
    for row in sequences_df.collect():
        assert (
            len(row.token_ids)
            == 4 * sum(chunk.length for chunk in row.pieces)
            <= 4 * 256
        )
        actual.update(
            (
                chunk.doc_id,
                chunk.piece,
                bytes(row.token_ids[4 * chunk.offset :][: 4 * chunk.length]),
            )
            for chunk in row.pieces
        )
    assert actual == Counter(
        brute_force_chunks(make_edge_case_documents(), vocabulary, 256)
    )


def test_crossover_preserves_injected_bins():
    pool = Pool(make_triplet_lengths(30), 1000)
    rng = np.random.default_rng(1)
    parent_a = pool.founder(0, rng)
    parent_b = pool.founder(1, rng)
    child = pool.best_fit(
        inject_bins(parent_a, parent_b, np.array([0, 5]), np.array([], int)), 0, rng
    )
    assert all(
        len(set(child[parent_b == injected_bin])) == 1 for injected_bin in (0, 5)
    )
    assert 0 < pool.fills(child).min() and pool.fills(child).max() <= 1


def test_best_packing_migrates_to_next_island():
    initial_state = pa.table(
        {
            "pool": [0],
            "island": [3],
            "lengths": [make_triplet_lengths(20)],
            "bins": pa.nulls(1, pa.list_(pa.int32())),
        }
    )
    migrant, *population = _run_epoch(
        1000, EvolutionConfig(), 0, initial_state
    ).to_pylist()
    assert migrant["island"] == 0 and {row["island"] for row in population} == {3}
    assert (
        migrant["bins"]
        == min(population, key=lambda row: (row["n_bins"], -row["fitness"]))["bins"]
    )


def test_evolution_outperforms_best_fit_decreasing_and_is_deterministic(spark):
    lengths = make_triplet_lengths(40)
    chunks_df = spark.createDataFrame(
        pa.table({"doc_id": range(120), "piece": [0] * 120, "length": lengths})
    )
    packed_dfs = [
        pack_pieces(
            chunks_df.repartition(n_partitions),
            1000,
            EvolutionConfig(children_per_epoch=300),
        )
        for n_partitions in (1, 3)
    ]
    first_result, second_result = (
        sorted(packed_df.collect()) for packed_df in packed_dfs
    )
    greedy_bin_count = (
        Pool(lengths, 1000).founder(0, np.random.default_rng(0)).max() + 1
    )
    assert (
        first_result == second_result
        and count_sequences(first_result, 1000) <= 42 < greedy_bin_count
    )


def test_handles_empty_input_and_rejects_oversized_chunk(spark):
    assert (
        pack_documents(
            make_documents_df(spark, []), get_tokenizer_path(WORD_BPE), 64, 1
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="every length"):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 65 AS length"), 64)


def test_job_packing_is_near_optimal(spark, corpus_dir, corpus_sql):
    rows = packed_sequences(spark, corpus_dir).collect()
    expected_chunks = brute_force_chunks(
        corpus_sql("SELECT doc_id, text FROM documents"), WORD_BPE, 4096
    )
    assert sorted(row[:5] for row in rows) == sorted(
        (doc_id, i, 4096 * i, len(token_bytes) // 4, zlib.crc32(token_bytes))
        for doc_id, i, token_bytes in expected_chunks
    )
    assert (
        count_sequences(rows, 4096)
        <= math.ceil(sum(row.length for row in rows) / 4096) + 1
    )
