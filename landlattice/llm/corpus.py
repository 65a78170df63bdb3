"""Corpus table schemas and DataFrame helpers shared by the text operators.

Operators scan their input more than once, so it must be deterministic, such as a persisted table.
IDs are integers and may be duplicated or null: every row is treated as a separate document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landlattice.execution import materialize_with_stats, aggregate_by
from landlattice.functions.sql import quoted

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the corpus table ``<name>.parquet`` from ``data_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def fold(n_folds: int) -> Column:
    """Return the zero-based fold of ``doc_id`` for holdout splits. Reproducible in any tool that has CRC-32."""
    return F.expr(f"crc32(coalesce(string(doc_id), '')) % {n_folds}")


def nest_row(df: DataFrame) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with an operator's intermediate columns."""
    return df.selectExpr("struct(*) AS row")


def unnest_row(df: DataFrame, **added: str) -> DataFrame:
    """Flatten the ``row`` struct and append the ``added`` SQL expressions, replacing columns of the same name."""
    row_cols = [
        f"row.{quoted(name)}"
        for name in df.schema["row"].dataType.names
        if name.lower() not in added
    ]
    return df.selectExpr(
        *row_cols, *(f"{expr} AS {quoted(name)}" for name, expr in added.items())
    )


def with_row_keys(df: DataFrame, key_cols: Sequence[str], seed: int = 0) -> DataFrame:
    """Nest the columns in ``row`` and add the surrogate key ``ticket``, a seeded 64-bit hash stable across retries.

    The surrogate key is the hash of ``key_cols``. Only rows with duplicate keys are grouped by content and rehashed
    with a copy index, so the result is evenly distributed even if a third of the table shares one key.
    """
    key_sql = ", ".join(
        f"row.{quoted(name)}, row.{quoted(name)} IS NULL" for name in key_cols
    )
    rows = nest_row(df).selectExpr("row", f"xxhash64({seed}L, {key_sql}) AS ticket")
    dup_keys = materialize_with_stats(
        aggregate_by(rows, ["ticket"], copies="count(1)")
        .where("copies > 1")
        .select("ticket")
    )
    if not dup_keys.rows:
        return rows
    unique_rows = rows.join(dup_keys.for_join(), "ticket", "left_anti")
    dup_counts = aggregate_by(
        rows.join(dup_keys.for_join(), "ticket", "left_semi"),
        ["row"],
        copies="count(1)",
    )
    chunks = dup_counts.selectExpr(
        "*", "explode(sequence(0L, copies - 1, 1024L)) AS head"
    ).repartition("row", "head")
    dup_rows = chunks.selectExpr(
        "row", "explode(sequence(head, least(head + 1024, copies) - 1)) AS copy"
    )
    return unique_rows.unionByName(
        dup_rows.selectExpr("row", f"xxhash64({seed}L, to_json(row), copy) AS ticket")
    )


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action, for passes that persist all of their output.

    The setting affects everything running in the session, so use this in jobs, not in operators.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
