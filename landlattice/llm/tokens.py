"""Tokenize documents and split them into pieces that fit in a training sequence."""

from __future__ import annotations

import os
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from landlattice.kernels.batches import expand_ranges, counts_to_offsets
from landlattice.llm.batching import split_batches_by_size
from landlattice.llm.corpus import select_id_and_text

_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
)
_BATCH_BYTES = 4 << 20
_CACHE_BYTES = 6 << 20
_UNITS_PER_CALL = 256

# Latin, Greek and Cyrillic letters that remain letters after normalization and lowercasing (excludes the dotted I).
_PLAIN_LETTERS = "^[A-Za-zÀ-ÖØ-öø-įı-ɏΑ-ΡΣ-ώЀ-џ]+$"

# Compatibility check: the ``_Encoder`` fast path encodes this text differently if the tokenizer is unsupported.
_PROBE_TEXT = " Two  PLAIN\twörds,\r\nit's 42\v\f(sure)!? End.\n"


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: the TOKENIZER_DIR environment variable)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


class _Encoder:
    """Encode texts as lists of token ids.

    Tokenizers that ignore whitespace and case, and end a token after each run of letters, use a fast path: each word
    is split into two units, its letters and its trailing punctuation, and token ids are cached per unit.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocab = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocab.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._units = pa.array([], pa.string())
        self._unit_ids = self._one_by_one(self._units)
        probe = pa.array([_PROBE_TEXT])
        self._has_units = bool(suffix) and self._by_unit(probe).equals(
            self._one_by_one(probe)
        )

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        return self._by_unit(texts) if self._has_units else self._one_by_one(texts)

    def _by_unit(self, texts: pa.Array) -> pa.LargeListArray:
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        words = encoded.dictionary.cast(pa.string())
        stripped = pc.ascii_rtrim(words, string.punctuation)
        is_plain = pc.match_substring_regex(stripped, _PLAIN_LETTERS)
        words = pc.if_else(is_plain, pc.ascii_lower(words), words)
        lengths, prefix_lengths = (
            pc.binary_length(part).to_numpy()
            for part in (words, pc.if_else(is_plain, stripped, words))
        )
        offsets = counts_to_offsets(
            np.column_stack([prefix_lengths, lengths - prefix_lengths]).ravel()
        ).astype(np.int32)
        unit_ids = self._cached(
            pa.StringArray.from_buffers(
                2 * len(words), pa.py_buffer(offsets), words.buffers()[2]
            )
        )
        word_ids = pa.LargeListArray.from_arrays(
            unit_ids.offsets.to_numpy()[::2], unit_ids.values
        ).take(encoded.indices)
        return pa.LargeListArray.from_arrays(
            word_ids.offsets.take(word_lists.offsets), word_ids.values
        )

    def _cached(self, units: pa.Array) -> pa.LargeListArray:
        if self._units.nbytes > _CACHE_BYTES:
            # Evict the newest entries, since the units seen first tend to be the most frequent.
            num_retained = len(self._units) * 7 // 8
            self._units, self._unit_ids = (
                self._units[:num_retained],
                self._unit_ids[:num_retained],
            )
        encoded = units.dictionary_encode()
        # Build the hash table on the batch's units, which are the smaller side.
        batch_idx = (
            pc.index_in(self._units, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_idx = np.full(len(encoded.dictionary), -1)
        cache_idx[batch_idx[batch_idx >= 0]] = np.flatnonzero(batch_idx >= 0)

        misses = np.flatnonzero(cache_idx < 0)
        is_plain = pc.match_substring_regex(
            encoded.dictionary.take(misses), _PLAIN_LETTERS
        ).to_numpy(zero_copy_only=False)
        cache_idx[np.append(misses[is_plain], misses[~is_plain])] = len(
            self._units
        ) + np.arange(len(misses))
        plain_units = encoded.dictionary.take(misses[is_plain])
        other_units = encoded.dictionary.take(misses[~is_plain])
        id_batches = (
            self._in_one_call(plain_units[i : i + _UNITS_PER_CALL])
            for i in range(0, len(plain_units), _UNITS_PER_CALL)
        )
        self._units = pa.concat_arrays([self._units, plain_units, other_units])
        self._unit_ids = pa.concat_arrays(
            [self._unit_ids, *id_batches, self._one_by_one(other_units)]
        )
        return self._unit_ids.take(cache_idx[encoded.indices])

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _one_by_one(self, texts: pa.Array) -> pa.LargeListArray:
        id_lists = list(map(self._ids, texts.to_pylist()))
        ids = np.fromiter(chain.from_iterable(id_lists), np.uint32)
        return pa.LargeListArray.from_arrays(
            counts_to_offsets(list(map(len, id_lists))), ids
        )

    def _in_one_call(self, units: pa.Array) -> pa.LargeListArray:
        """Encode letter-only units in one tokenizer call and split the result on end-of-word tokens.

        Every unit has at least one such token. If any has more, fall back to encoding the units individually.
        """
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(units)], units), " ")[
            0
        ].as_py()
        ids = np.array(self._ids(joined), np.uint32)
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(word_ends) != len(units):
            return self._one_by_one(units)
        return pa.LargeListArray.from_arrays(np.append(0, word_ends), ids)


def _get_worker_encoder(broadcast_value: dict) -> _Encoder:
    """Get or create the encoder, storing it in the broadcast value so workers reuse it and its cache across tasks."""
    if "encoder" not in broadcast_value:
        broadcast_value["encoder"] = _Encoder(broadcast_value["definition"])
    return broadcast_value["encoder"]


def tokenize_pieces(
    docs_df: DataFrame, tokenizer_file: str, max_tokens: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into pieces of ``max_tokens``; only the last may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``, and ``token_ids``
    as little-endian unsigned 32-bit integers. ``tokenizer_file`` is a ``tokenizers`` JSON file on the driver's local
    filesystem. A null or empty text produces only ``eos_id``.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_broadcast = docs_df.sparkSession.sparkContext.broadcast(
            {"definition": file.read()}
        )

    def tokenize_partition(batches):
        encoder = _get_worker_encoder(tokenizer_broadcast.value)
        for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
            encoded = encoder.encode(batch["text"])
            offsets = encoded.offsets.to_numpy()
            ids = np.insert(encoded.values.to_numpy(), offsets[1:], eos_id).astype(
                "<u4"
            )
            counts = np.diff(offsets) + 1
            doc_idx, piece = expand_ranges(
                np.zeros_like(counts), -(-counts // max_tokens)
            )
            lengths = np.minimum(counts[doc_idx] - piece * max_tokens, max_tokens)
            buffers = [
                None,
                pa.py_buffer(4 * counts_to_offsets(lengths)),
                pa.py_buffer(ids),
            ]
            token_ids = pa.Array.from_buffers(
                pa.large_binary(), len(doc_idx), buffers
            ).cast(pa.binary())
            columns = [
                batch["doc_id"].take(doc_idx),
                piece.astype(np.int32),
                piece * max_tokens,
                lengths,
                token_ids,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "token_ids"]
            )

    texts_df = select_id_and_text(docs_df).selectExpr(
        "doc_id", "make_valid_utf8(text) AS text"
    )
    return texts_df.mapInArrow(tokenize_partition, _PIECE_SCHEMA)
