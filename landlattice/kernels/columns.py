"""Vectorized decoding of record-oriented binary files into typed Arrow columns."""

from __future__ import annotations

from contextlib import suppress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landlattice.functions.wkt import NUMBER
from landlattice.kernels.batches import counts_to_offsets

_PATTERNS = {pa.int64(): r"^[-+]?\d{1,18}$", pa.float64(): f"^{NUMBER}$"}


def read_values_at(data: np.ndarray, offsets: np.ndarray, dtype: str) -> np.ndarray:
    """Read values of ``dtype``, such as "<f8", at the given byte offsets, which may be unaligned."""
    return np.ndarray(
        max(len(data) - np.dtype(dtype).itemsize + 1, 0), dtype, data, strides=1
    )[offsets]


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split a byte buffer into an Arrow binary array with the given value lengths."""
    buffers = [None, pa.py_buffer(counts_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def decode_strings(data: np.ndarray, lengths: np.ndarray, encoding: str) -> pa.Array:
    """Split a byte buffer with ``to_binary_array`` and decode the values as strings.

    Unless the data is already valid UTF-8, each distinct value is decoded once, with invalid bytes replaced.
    """
    values = to_binary_array(data, lengths)
    if encoding == "utf-8" or (
        not encoding.startswith("utf") and data.max(initial=0) < 128
    ):
        with suppress(pa.ArrowInvalid):
            return values.cast(pa.string())
    dict_encoded = values.dictionary_encode()
    distinct = [
        value.decode(encoding, "replace")
        for value in dict_encoded.dictionary.to_pylist()
    ]
    return pa.array(distinct, pa.string()).take(dict_encoded.indices)


def null_unless(is_valid: np.ndarray | pa.Array, values: pa.Array) -> pa.Array:
    return pc.if_else(is_valid, values, None)


def cast_or_null(values: pa.Array, dtype: pa.DataType) -> pa.Array:
    """Cast strings or numbers to string, int64 or float64, returning null for values that cannot be converted.

    IDs are often stored as floats, so integral values are formatted without a fractional part.
    """
    if values.type == dtype:
        return values
    if pa.types.is_string(values.type):
        trimmed = pc.utf8_trim_whitespace(values)
        return null_unless(
            pc.match_substring_regex(trimmed, _PATTERNS[dtype]),
            pc.utf8_ltrim(trimmed, "+"),
        ).cast(dtype)
    if pa.types.is_floating(values.type) and dtype != pa.float64():
        is_integral = pc.and_(
            pc.equal(values, pc.trunc(values)), pc.less(pc.abs(values), 2.0**63)
        )
        integers = null_unless(is_integral, values).cast(pa.int64()).cast(dtype)
        return (
            integers
            if dtype == pa.int64()
            else pc.coalesce(integers, values.cast(dtype))
        )
    is_numeric = pa.types.is_integer(values.type) or pa.types.is_floating(values.type)
    can_stringify = dtype == pa.string() and not pa.types.is_binary(values.type)
    return (
        values.cast(dtype, safe=False)
        if is_numeric or can_stringify
        else pa.nulls(len(values), dtype)
    )
