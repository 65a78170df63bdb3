"""Helpers for building SQL identifiers, literals and expressions."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from functools import partialmethod


def quoted(name: str) -> str:
    """Quote a column or table name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float) -> str:
    """Return a double literal. Without the ``D`` suffix, Spark would parse it as a decimal."""
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def text(value: str) -> str:
    """Return an escaped string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in(expression: str, values: Iterable[str]) -> str:
    """Check whether a string expression equals one of ``values``."""
    return f"{expression} IN ({', '.join(map(text, values))})"


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def is_finite(number: str) -> str:
    """Check that a number is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return f"(abs({number}) < double('Infinity'))"


def parse_strict_date(date_str: str) -> str:
    """Parse a valid calendar date in exactly yyyy-MM-dd format. Any other input yields null."""
    return rf"IF({date_str} RLIKE r'^(?!0000)\d{{4}}-\d\d-\d\d\z', try_cast({date_str} AS DATE), NULL)"


def normalize_name(name: str) -> str:
    """Trim and lowercase a place name for comparison."""
    return f"lower(trim({name}))"


class Formula:
    """A double-typed SQL expression that supports Python arithmetic operators with numbers and other formulas."""

    def __init__(self, value: str | float | Formula):
        self._sql = str(value) if isinstance(value, (str, Formula)) else double(value)

    def __str__(self) -> str:
        return self._sql

    def _combine(
        self, operator: str, is_reflected: bool, other: float | Formula
    ) -> Formula:
        left, right = (Formula(other), self) if is_reflected else (self, Formula(other))
        return Formula(f"({left} {operator} {right})")

    __add__, __radd__ = partialmethod(_combine, "+", False), partialmethod(
        _combine, "+", True
    )
    __sub__, __rsub__ = partialmethod(_combine, "-", False), partialmethod(
        _combine, "-", True
    )
    __mul__, __rmul__ = partialmethod(_combine, "*", False), partialmethod(
        _combine, "*", True
    )
    __truediv__, __rtruediv__ = partialmethod(_combine, "/", False), partialmethod(
        _combine, "/", True
    )


class SqlMaths:
    """A SQL backend that replaces ``math`` or NumPy: each function builds a call to the same-named SQL function."""

    def __getattr__(self, name: str) -> Callable[..., Formula]:
        return lambda *args: Formula(
            f"{name}({', '.join(str(Formula(value)) for value in args)})"
        )
