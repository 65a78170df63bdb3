"""Sliding-window SimHash and multi-index hashing for Hamming search, implemented as Spark SQL expressions.

Bit b of a fingerprint is the majority of bit b over the window's features (Charikar, 2002). The 64 vote counters are
bit-sliced: each long is one bit plane of all the counters, so a few bitwise operations add them in parallel. Votes are
pre-aggregated into cells of 2, 4, 8 and 16 words. A window spans three to six cells, so all windows cost about the same.

Ties are broken by the window's first feature. Resolving them to 0 would give repetitive texts fingerprints with few
set bits, at a small Hamming distance from those of unrelated windows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, count, pairwise

from pyspark.sql import DataFrame

from landlattice.execution import with_columns

FINGERPRINT_BITS = 64
FEWEST_CELLS, MOST_CELLS, LONGEST_CELL = 3, 6, 16

_SHORT_WORD_BYTES = 4

# Each window's vote counts are biased so that they carry into this bit if and only if they are a majority.
_MAJORITY_BIT = 6

# Long texts are fingerprinted in overlapping chunks to bound array sizes. Must be a multiple of every cell length.
_CHUNK_WORDS = 2048


def word_features_sql(words_col: str) -> str:
    """Return a SQL expression that hashes every word except the last.

    A short word is hashed together with the next word. Short words are the most frequent, and their repeated votes
    would otherwise make the fingerprints of unrelated windows similar.
    """
    feature_sql = f"IF(octet_length(word) > {_SHORT_WORD_BYTES}, xxhash64(word), xxhash64(word, {words_col}[at + 1]))"
    return f"transform(slice({words_col}, 1, greatest(size({words_col}) - 1, 0)), (word, at) -> {feature_sql})"


def _with_cell_votes(chunks_df: DataFrame, num_bits: int) -> DataFrame:
    """Add ``cells1``, ``cells2``, ``cells4``, etc.: per-cell vote counts of ``hashes`` in ``num_bits`` bit planes."""

    def build_cell(sums: list[str]) -> str:
        padded = sums + ["0L"] * (num_bits - len(sums))
        return f"struct({', '.join(f'coalesce({sql}, 0L) AS digit{bit}' for bit, sql in enumerate(padded))})"

    df, source, fields = (
        with_columns(chunks_df, cells1=f"transform(hashes, a -> {build_cell(['a'])})"),
        "hashes",
        [""],
    )
    for level in range(1, num_bits):
        sums, carry = [f"a{fields[0]} ^ b{fields[0]}"], f"(a{fields[0]} & b{fields[0]})"
        for a, b in ((f"a{field}", f"b{field}") for field in fields[1:]):
            sums.append(f"{a} ^ {b} ^ {carry}")
            carry = f"(({a} & {b}) | ({carry} & ({a} ^ {b})))"
        evens, odds = (
            f"filter({source}, (value, at) -> at & 1 = {parity})" for parity in (0, 1)
        )
        source, fields = f"cells{1 << level}", [
            f".digit{bit}" for bit in range(level + 1)
        ]
        df = with_columns(
            df,
            **{
                source: f"zip_with({evens}, {odds}, (a, b) -> {build_cell([*sums, carry])})"
            },
        )
    return df


def _with_majority_bit(
    df: DataFrame, terms: list[list[str]], output_col: str
) -> DataFrame:
    """Sum bit-sliced numbers with carry-save adders. ``terms[d]`` lists the columns with weight 2 ** d."""
    temp_names = (f"_bits{i}" for i in count())
    while any(len(pending) > 1 for pending in terms):
        layer, results = {}, [[] for _ in range(len(terms) + 1)]
        for bit, pending in enumerate(terms):
            # Use a half adder only when no carry from a lower bit is still pending.
            while len(pending) > 2 or (len(pending) == 2 and not layer):
                a, b, c = (pending.pop() if pending else "0L" for _ in range(3))
                for target, sql in (
                    (bit, f"({a} ^ {b}) ^ {c}"),
                    (bit + 1, f"({a} & {b}) | (({a} | {b}) & {c})"),
                ):
                    results[target].append(name := next(temp_names))
                    layer[name] = sql
        df, terms = with_columns(df, **layer), [
            pending + new_terms for pending, new_terms in zip(terms, results)
        ]
    return df.withColumnRenamed(terms[-1][0], output_col)


def _shape(cell_length: int, num_cells: int, max_cells: int) -> str:
    """Return a SQL struct of a window shape's parameters, so one branch-free expression handles every shape."""
    bias = (1 << _MAJORITY_BIT) - 1 - cell_length * num_cells // 2
    fields = {
        "length": cell_length,
        "count": num_cells,
        "window_words": cell_length * num_cells,
        "cells": f"cells{cell_length}",
    }
    fields["can_tie"] = f"{cell_length * num_cells % 2 - 1}L"
    fields |= {f"bias{bit}": f"{-(bias >> bit & 1)}L" for bit in range(_MAJORITY_BIT)}
    for part in range(FEWEST_CELLS, max_cells):
        fields |= {
            f"step{part}": min(part, num_cells - 1),
            f"mask{part}": f"{-(part < num_cells)}L",
        }
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
    )


def compute_window_fingerprints(
    texts_df: DataFrame, keys: list[str], shapes: Sequence[tuple[int, int]]
) -> DataFrame:
    """Return ``keys``, ``window_words``, ``first_word`` and ``fingerprint`` for each window over ``features``.

    Each shape is (cell length, cell count), where the length is a power of two. A window starts at every cell.
    """
    chunk_sql = (
        f"slice(features, start + 1, {_CHUNK_WORDS + MOST_CELLS * LONGEST_CELL})"
    )
    chunks_sql = (
        f"transform(sequence(0, size(features), {_CHUNK_WORDS}), start -> {chunk_sql})"
    )
    num_bits = max(shapes)[0].bit_length()
    max_cells = max(num_cells for _, num_cells in shapes)
    df = _with_cell_votes(
        texts_df.selectExpr(*keys, f"posexplode({chunks_sql}) AS (chunk, hashes)"),
        num_bits,
    )
    shapes_sql = ", ".join(_shape(*shape, max_cells) for shape in shapes)
    df = df.selectExpr(*keys, "chunk", "hashes", f"inline(array({shapes_sql}))")
    last_start = (
        f"int(least(size(hashes) div length - count, {_CHUNK_WORDS} div length - 1))"
    )
    df = df.selectExpr(
        "*", f"explode(IF({last_start} >= 0, sequence(0, {last_start}), array())) AS at"
    )

    # Cells are never null, but coalescing marks them non-nullable, so codegen skips a null check per operation.
    zero_cell = f"struct({', '.join(f'0L AS digit{bit}' for bit in range(num_bits))})"
    parts = {}
    votes = {"casting_vote": "coalesce(hashes[at * length], 0L) & can_tie"}
    for part in range(max_cells):
        step, mask = (
            (part, "") if part < FEWEST_CELLS else (f"step{part}", f" & mask{part}")
        )
        parts[f"part{part}"] = f"coalesce(cells[at + {step}], {zero_cell})"
        votes |= {
            f"votes{bit}_{part}": f"part{part}.digit{bit}{mask}"
            for bit in range(num_bits)
        }
    terms = [[f"bias{bit}"] for bit in range(_MAJORITY_BIT)] + [[]]
    terms[0].append("casting_vote")
    for bit in range(num_bits):
        terms[bit] += [f"votes{bit}_{part}" for part in range(max_cells)]
    df = _with_majority_bit(
        with_columns(with_columns(df, **parts), **votes), terms, "fingerprint"
    )
    return df.selectExpr(
        *keys,
        "window_words",
        f"chunk * {_CHUNK_WORDS} + at * length AS first_word",
        "fingerprint",
    )


def with_probes(windows_df: DataFrame, num_blocks: int, radius: int = 0) -> DataFrame:
    """Explode windows to one row per ``probe``: a fingerprint block with up to ``radius // num_blocks`` bits flipped.

    Fingerprints within Hamming distance ``radius`` differ by at most that many bits in at least one block. Joining
    these probes to the unflipped probes of other windows of the same size therefore has no false negatives (Norouzi,
    Punjani and Fleet, 2012). Probe keys stay in a narrow range so Spark uses an array lookup instead of a hash table.
    """
    probes, flip_masks = [], []
    for block, (low, high) in enumerate(
        pairwise(FINGERPRINT_BITS * i // num_blocks for i in range(num_blocks + 1))
    ):
        value = f"shiftright(fingerprint, {low}) & {(1 << high - low) - 1}L"
        probes.append(
            f"shiftleft(window_words div 2 * {num_blocks} + {block}, {-(-FINGERPRINT_BITS // num_blocks)}) | ({value})"
        )
        bit_subsets = (
            bits
            for k in range(radius // num_blocks + 1)
            for bits in combinations(range(high - low), k)
        )
        flip_masks.append(
            f"array({', '.join(f'{sum(1 << bit for bit in bits)}L' for bits in bit_subsets)})"
        )
    if radius < num_blocks:
        return windows_df.selectExpr(
            "*", f"explode(array({', '.join(probes)})) AS probe"
        )
    flipped_sql = ", ".join(
        f"transform({masks}, mask -> ({probe}) ^ mask)"
        for probe, masks in zip(probes, flip_masks)
    )
    return windows_df.selectExpr("*", f"explode(concat({flipped_sql})) AS probe")
