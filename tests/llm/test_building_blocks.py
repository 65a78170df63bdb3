from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landlattice.llm.batching import split_batches_by_size
from landlattice.llm.corpus import with_row_keys
from landlattice.llm.exchange import KeyRanges, read_messages, write_messages
from landlattice.llm.hash_arrays import HashArrays
from landlattice.llm.words import Words, build_shingle_sets
from tests.llm.texts import (
    collect_multiset,
    make_documents_df,
    get_shingles,
    split_words,
)

TEXT_LISTS_STRATEGY = st.lists(
    st.none() | st.text("aAb \n\x0b\x00é😀", max_size=40), max_size=8
)


@settings(deadline=None)
@given(TEXT_LISTS_STRATEGY, st.booleans())
def test_tokenizes_and_hashes_words(texts, lowercase):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:], lowercase)
    expected = [split_words(text, lowercase) for text in texts]
    expected_words = [word for tokens in expected for word in tokens]
    assert (
        words.strings().to_pylist() == expected_words
        and words.counts.tolist() == list(map(len, expected))
    )
    assert (
        len(set(zip(expected_words, words.hashes())))
        == len(set(expected_words))
        == len(set(words.hashes()))
    )


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
def test_tokenizes_batch_slices_at_large_offsets(kind):
    texts = [f"Text {i} " * (i % 9) for i in range(5000)]
    batches = split_batches_by_size(
        [pa.record_batch([pa.array(texts, kind)], ["text"])], "text", 50_000
    )
    words = [
        word
        for batch in batches
        for word in Words.of(batch["text"], lower=True).strings().to_pylist()
    ]
    assert words == "".join(texts).lower().split()


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * i + "b" + "a" * (40 - i) for i in range(41)] + [
        "a" * length for length in range(1, 42)
    ]
    assert len(set(Words.of(pa.array(variants)).hashes())) == len(variants)


@settings(deadline=None)
@given(TEXT_LISTS_STRATEGY, st.integers(1, 6))
def test_hashed_shingle_sets_preserve_intersection_sizes(texts, shingle_size):
    words = Words.of(pa.array(texts, pa.string()))
    hashes, offsets = build_shingle_sets(words.hashes(), words.offsets, shingle_size)
    actual = [set(hashes[start:end]) for start, end in zip(offsets, offsets[1:])]
    expected = [get_shingles(split_words(text), shingle_size) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]
    assert np.diff(offsets).tolist() == list(map(len, expected))


@settings(deadline=None)
@given(TEXT_LISTS_STRATEGY)
def test_split_batches_by_size_preserves_rows(texts):
    batches = split_batches_by_size(
        [pa.record_batch([pa.array(texts, pa.string())], ["text"])], "text", 16
    )
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1), unique=True), st.integers(1, 9))
def test_messages_round_trip(key_values, num_partitions):
    keys = np.array(sorted(key_values), np.uint64)
    columns = [keys, keys.astype(np.float32), keys % 2 == 0]
    decoded = read_messages(
        write_messages(0, KeyRanges(num_partitions).cuts(keys), columns),
        np.float32,
        np.bool_,
    )
    assert all(map(np.array_equal, decoded, columns))


@pytest.mark.parametrize("is_compact", [False, True])
def test_hash_arrays_lookup_matches_only_stored_keys(tmp_path, is_compact):
    table = HashArrays(f"file:{tmp_path}", 2, 2, is_compact)
    rng = np.random.default_rng(0)
    shared_prefix_hashes = rng.integers(0, 2**64, (500, 1), np.uint64) ^ rng.integers(
        0, 2**28, (500, 6), np.uint64
    )
    keys = np.unique(table.keys_of(shared_prefix_hashes))
    counts = np.arange(2 * len(keys)).reshape(2, -1) % 700
    shard_offsets = table.ranges.cuts(keys)
    expected = np.zeros_like(counts)
    for shard in (0, 2, 3):
        stored_slice = slice(shard_offsets[shard], shard_offsets[shard + 1], 2)
        table.write(shard, keys[stored_slice], counts[:, stored_slice].copy())
        expected[:, stored_slice] = counts[:, stored_slice]
    table.stored = frozenset({0, 2, 3})
    values, row_indices = table.look_up(keys)
    assert np.array_equal(values[:, row_indices], expected)


def test_row_keys_spread_hot_key_and_are_independent_of_partitioning(spark):
    rows = (
        [(7, "same")] * 3000
        + [(None, None)] * 50
        + [(7, None), (0, "")]
        + [(doc_id, "x") for doc_id in range(10, 200)]
    )
    single_partition_df, multi_partition_df = (
        with_row_keys(make_documents_df(spark, rows, num_partitions), ["doc_id"])
        for num_partitions in (1, 5)
    )
    keyed_rows = collect_multiset(
        single_partition_df.select("ticket", "row.doc_id", "row.text")
    )
    assert keyed_rows == collect_multiset(
        multi_partition_df.select("ticket", "row.doc_id", "row.text")
    )
    assert Counter(row[1:] for row in keyed_rows) == Counter(rows) and len(
        {row[0] for row in keyed_rows}
    ) == len(rows)
    assert max(Counter(row[0] % 8 for row in keyed_rows).values()) < 1.2 * len(rows) / 8
