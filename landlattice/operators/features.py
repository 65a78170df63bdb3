"""Common feature table operations: name filters, previews, sampling, column profiling and unions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landlattice.functions.sql import quoted, text


def filter_equals(df: DataFrame, column: str, value: str) -> DataFrame:
    """Filter rows by exact match, including case and whitespace."""
    return df.where(f"{quoted(column)} = {text(value)}")


def filter_name_like(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Filter rows by a case-insensitive LIKE pattern, such as ``%box hill%``."""
    return df.where(f"{quoted(column)} ILIKE {text(pattern)}")


def preview(df: DataFrame, num_rows: int, order_by: Sequence[str]) -> DataFrame:
    """Return the first ``num_rows`` rows in sort order, numbered in ``row_no``. Each task keeps only its local top N."""
    order_sql = ", ".join(map(quoted, order_by))
    return (
        df.orderBy(*order_by)
        .limit(num_rows)
        .selectExpr(f"row_number() OVER (ORDER BY {order_sql}) AS row_no", "*")
    )


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_sql: str, num_rows: int = 1
) -> DataFrame:
    """Return the top N rows per group by ``order_sql``. Spark applies the limit before the shuffle, so large groups are safe."""
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(map(quoted, keys))} ORDER BY {order_sql}) AS _place"
    return df.selectExpr("*", rank_expr).where(f"_place <= {num_rows}").drop("_place")


def sample_features(df: DataFrame, num_rows: int, key: str, seed: int = 0) -> DataFrame:
    """Sample uniformly without replacement. The result depends only on the keys and seed, not on row order or partitioning."""
    return df.orderBy(F.xxhash64(F.lit(seed), key), key).limit(num_rows)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column, with the table's ``row_count`` and the column's non-null count in ``filled``."""
    profile_exprs = (
        f"struct({text(name)} AS column_name, count(1) AS row_count, count({quoted(name)}) AS filled)"
        for name in df.columns
    )
    return df.selectExpr(f"array({', '.join(profile_exprs)}) AS profile").selectExpr(
        "inline(profile)"
    )


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop columns that contain only nulls. Finding them requires one full table scan."""
    return df.drop(
        *(row.column_name for row in profile_columns(df).where("filled = 0").collect())
    )


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, tables)


def union_tables_with_source(
    tables: dict[str, DataFrame], source_col: str = "layer"
) -> DataFrame:
    """Apply ``union_tables``, adding a leading column with each row's source table name."""
    return union_tables(
        df.selectExpr(f"{text(name)} AS {quoted(source_col)}", "*")
        for name, df in tables.items()
    )
