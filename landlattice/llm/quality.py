"""A quality classifier built from interpretable rules over text statistics, evaluated as a Spark column expression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landlattice.execution import aggregate_by
from landlattice.llm.batching import limit_batches
from landlattice.llm.corpus import fold, read_table
from landlattice.llm.rules import RuleEnsemble, fit_rule_ensemble
from landlattice.llm.text_statistics import STATISTICS, text_statistics

MIN_QUALITY_SCORE = 0.3
_NUM_FOLDS = 5


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, **options
) -> RuleEnsemble:
    """Fit rules that predict ``labels.quality`` (0 or 1) from text, on a hash sample of up to ``max_examples`` rows.

    ``options`` are passed to ``fit_rule_ensemble``. Labels with a null ID, null quality or no matching document are
    ignored, and multiple labels for a document are averaged. Duplicate rows in ``docs`` count once. With a single
    class the model is a smoothed prior, and with no labels it predicts 0.5.
    """
    valid_labels = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
    targets = aggregate_by(
        valid_labels, ["doc_id"], label="avg(int(quality > 0))"
    ).orderBy(F.xxhash64("doc_id"))
    labelled_df = docs.select("doc_id", "text").join(
        targets.limit(max_examples).hint("broadcast"), "doc_id"
    )
    examples = labelled_df.select(
        "doc_id", "label", text_statistics(F.col("text")).alias("figures")
    ).distinct()
    sampled_df = examples.orderBy(F.xxhash64("doc_id", "figures")).limit(max_examples)
    sample = sampled_df.select("label", "figures.*").toArrow()
    features = np.column_stack([sample[name].to_numpy() for name in STATISTICS])
    return fit_rule_ensemble(features, sample["label"].to_numpy(), **options)


def score_quality(
    docs: DataFrame, model: RuleEnsemble, score_column: str = "score"
) -> DataFrame:
    """Add ``score_column``, the probability that the quality label is 1, predicted from the text alone.

    Null text is scored as empty, long texts are not truncated, and identical texts get identical scores. An existing
    column with that name is overwritten. Empty input returns no rows.
    """
    stats_df = docs.withColumn(score_column, text_statistics(F.col("text")))
    return stats_df.withColumn(
        score_column,
        F.expr(model.to_sql([f"`{score_column}`.{name}" for name in STATISTICS])),
    )


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged."""
    score_column = (
        max(docs.columns, key=len).replace("`", "_").replace(".", "_") + "_score"
    )
    scored_df = score_quality(docs, model, score_column)
    # Exploding a one-element array blocks predicate pushdown, which would duplicate the statistics expression.
    return (
        scored_df.withColumn(score_column, F.explode(F.array(score_column)))
        .where(F.col(score_column) >= min_score)
        .drop(score_column)
    )


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels, excluding the holdout fold (one fifth of the documents)."""
    return read_table(spark, data_dir, "labels").where(fold(_NUM_FOLDS) != 0)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, using rules trained on four fifths of the labels."""
    limit_batches(spark)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored_df = score_quality(
        docs, fit_quality_rules(docs, load_training_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", (fold(_NUM_FOLDS) == 0).alias("held_out"), "score", predicted
    )
