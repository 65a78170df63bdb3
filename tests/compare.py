"""Helpers for comparing results as multisets of rows."""

from __future__ import annotations

import math

import duckdb
import pyarrow as pa

from landlattice.sources.datasets import DATASETS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in DATASETS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_rows(result) -> list[tuple]:
    """Collect a Spark DataFrame, an Arrow table or an iterable of rows into a list of tuples."""
    table = result.toArrow() if hasattr(result, "toArrow") else result
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _order(row: tuple) -> tuple:
    exact_key = tuple(repr(value) for value in row if not isinstance(value, float))
    return exact_key, tuple(
        round(value, 5) for value in row if isinstance(value, float)
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-7) -> None:
    """Assert that both results have the same rows in any order, with floats equal to within ``tolerance``."""

    def values_match(a, b) -> bool:
        return (
            math.isclose(a, b, rel_tol=1e-13, abs_tol=tolerance)
            if type(a) is type(b) is float
            else a == b
        )

    actual, expected = (
        sorted(collect_rows(result), key=_order) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), (actual_row, expected_row, len(actual), len(expected))
    assert len(actual) == len(expected), (
        actual[len(expected) :][:3],
        expected[len(actual) :][:3],
    )
