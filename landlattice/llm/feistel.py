"""Keyed permutations of numbers and strings as Spark SQL expressions.

Uses Feistel networks with arbitrarily sized halves, following Black and Rogaway, "Ciphers with Arbitrary Finite
Domains" (2002), with keyed SHA-2 as the round function. Each permutes its exact domain, so no cycle walking is needed.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from landlattice.functions.sql import let

_ROUNDS = 10

# Each character's shift consumes four of a digest's 128 hex digits.
_SHIFTS_PER_DIGEST = 32

# Substitution alphabets: each character maps to one in the same range.
LETTERS = ("0-9", "a-z", "A-Z", "à-ö", "À-Ö", "ø-þ", "Ø-Þ", "а-я", "А-Я")
HEX_SAFE = ("0-9", "a-f", "g-z", "A-F", "G-Z")

# Other characters in these Unicode categories are substituted within the same category and code point block.
_CATEGORIES = ("Ll", "Lu", "Lt", "Lm", "Lo", "M", "Nd", "Nl", "No")
_BLOCK_POINTS = 128


def _alphabet(ranges: tuple[str, ...]) -> str:
    """Build SQL for the substitution alphabet of ``_c``, which is null for characters that are left unchanged."""
    range_cases = (
        f"WHEN _c BETWEEN '{first}' AND '{last}' THEN '{''.join(map(chr, range(ord(first), ord(last) + 1)))}'"
        for first, _, last in ranges
    )
    code_points = (
        f"sequence(ascii(_c) & -{_BLOCK_POINTS}, ascii(_c) | {_BLOCK_POINTS - 1})"
    )
    block_chars = f"decode(unhex(array_join(transform({code_points}, _point -> lpad(hex(_point), 8, '0')), '')), 'UTF-32')"
    category_cases = " ".join(
        rf"WHEN _c RLIKE r'\p{{{name}}}' THEN '{name}'" for name in _CATEGORIES
    )
    category_chars = rf"regexp_replace({block_chars}, concat(r'\P{{', CASE {category_cases} END, '}}|[{''.join(ranges)}]'), '')"
    return rf"CASE {' '.join(range_cases)} WHEN _c RLIKE r'[\p{{L}}\p{{M}}\p{{N}}]' THEN {category_chars} END"


class FeistelCipher(NamedTuple):
    """A family of keyed permutations, inverted if ``is_inverse`` is set. The ``tweak`` SQL expression selects one."""

    key: str
    is_inverse: bool = False

    @classmethod
    def from_secret(cls, secret: str, is_inverse: bool = False) -> FeistelCipher:
        if not secret:
            raise ValueError("the secret must not be empty")
        return cls(hashlib.sha256(secret.encode()).hexdigest(), is_inverse)

    def number(
        self, value: str, high_modulus: str | int, low_modulus: str | int, tweak: str
    ) -> str:
        """Build SQL that permutes the integers in ``[0, high_modulus * low_modulus)``."""

        def shift_half(half: str, other_half: str, modulus: str | int) -> str:
            shift = f"bigint(conv(left({self._digest(tweak, other_half, 256)}, 15), 16, 10))"
            return f"pmod({half} {self._sign} {shift}, {modulus})"

        halves = (
            f"array(bigint({value}) div {low_modulus}, bigint({value}) % {low_modulus})"
        )
        round_exprs = shift_half("_h[0]", "_h[1]", high_modulus), shift_half(
            "_h[1]", "_h[0]", low_modulus
        )
        return self._rounds(
            f"CAST({halves} AS array<bigint>)",
            *round_exprs,
            f"_h[0] * {low_modulus} + _h[1]",
        )

    def digits(self, digits: str, tweak: str) -> str:
        """Build SQL that permutes strings of 2 to 18 digits, preserving their length."""
        high_modulus, low_modulus = (
            f"bigint(pow(10, (length(_d) + {extra}) div 2))" for extra in (0, 1)
        )
        permuted = self.number(
            "_d", high_modulus, low_modulus, f"concat({tweak}, '/', length(_d))"
        )
        return let("_d", digits, f"lpad(string({permuted}), length(_d), '0')")

    def characters(
        self, value: str, tweak: str, alphabets: tuple[str, ...] = LETTERS
    ) -> str:
        """Build SQL that permutes strings of any length and script.

        Letters and digits are substituted within their alphabet. Characters without an alphabet are unchanged.
        """

        def shift_half(half: str, other_half: str) -> str:
            digest = f"_shifts[int(_at div {_SHIFTS_PER_DIGEST})]"
            shift = f"int(conv(substr({digest}, 4 * (_at % {_SHIFTS_PER_DIGEST}) + 1, 4), 16, 10))"
            shifted = f"substr(_abc, pmod(instr(_abc, _c) - 1 {self._sign} {shift}, length(_abc)) + 1, 1)"
            char_expr = let("_abc", _alphabet(alphabets), f"coalesce({shifted}, _c)")
            shifted_half = f"array_join(transform(split({half}, ''), (_c, _at) -> {char_expr}), '')"
            return let(
                "_shifts",
                self._digests(tweak, f"lower({other_half})", f"length({half})"),
                shifted_half,
            )

        halves = f"array(left({value}, length({value}) div 2), substr({value}, length({value}) div 2 + 1))"
        round_exprs = shift_half("_h[0]", "_h[1]"), shift_half("_h[1]", "_h[0]")
        return self._rounds(
            f"CAST({halves} AS array<string>)", *round_exprs, "concat(_h[0], _h[1])"
        )

    @property
    def _sign(self) -> str:
        return "-" if self.is_inverse else "+"

    def _digest(self, tweak: str, half: str, bits: int) -> str:
        return f"sha2(concat_ws('|', '{self.key}', {tweak}, string(_round), string({half})), {bits})"

    def _digests(self, tweak: str, half: str, num_shifts: str) -> str:
        """Build SQL for enough digests to cover ``num_shifts``: the digest of ``half``, extended in counter mode."""
        counter_digest = (
            f"sha2(concat_ws('|', '{self.key}', _first, string(_count)), 512)"
        )
        counters = f"sequence(0, ({num_shifts} - 1) div {_SHIFTS_PER_DIGEST})"
        digests = (
            f"transform({counters}, _count -> IF(_count = 0, _first, {counter_digest}))"
        )
        return let("_first", self._digest(tweak, half, 512), digests)

    def _rounds(self, halves: str, new_left: str, new_right: str, finish: str) -> str:
        """Build SQL for the Feistel rounds, which alternately update each half using a hash of the other."""
        rounds = (
            f"sequence({_ROUNDS - 1}, 0)"
            if self.is_inverse
            else f"sequence(0, {_ROUNDS - 1})"
        )
        round_expr = (
            f"IF(_round % 2 = 0, array({new_left}, _h[1]), array(_h[0], {new_right}))"
        )
        return f"aggregate({rounds}, {halves}, (_h, _round) -> {round_expr}, _h -> {finish})"
