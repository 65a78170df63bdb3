"""Build training sequences from raw documents: filter, deduplicate, decontaminate, pseudonymize and pack.

Each stage takes (spark, docs, sf_dir), where ``docs`` is the full output of the previous stage and ``sf_dir`` is
the directory of the corpus tables. Every stage except the last preserves the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landlattice.llm.batching import limit_batches
from landlattice.llm.corpus import read_table, short_lived_shuffles
from landlattice.llm.decontamination import drop_contaminated
from landlattice.llm.jaccard import drop_near_duplicates
from landlattice.llm.packing import pack_documents
from landlattice.llm.pii import pseudonymize, get_session_secret
from landlattice.llm.quality import (
    drop_low_quality,
    fit_quality_rules,
    load_training_labels,
)
from landlattice.llm.tokens import get_tokenizer_path
from landlattice.sources.folders import ScratchFolder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit quality rules on the labelled documents and drop rows that fail them. Without labels, keep all rows.

    Null text is treated as empty, long text is not truncated, and duplicate rows are kept or dropped together.
    """
    limit_batches(spark)
    return drop_low_quality(
        docs, fit_quality_rules(docs, load_training_labels(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% Jaccard similarity of 5-word shingles and keep the lowest-id row of each cluster.

    Long texts are compared without truncation. All rows with null or blank text are kept.
    """
    with short_lived_shuffles(spark):
        return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item anywhere in their text, however long. Null and empty texts are kept.

    Candidates come from windowed SimHash with Hamming blocking and are verified by weighted Jaccard similarity.
    Recall is 100% for exact copies and over 90% for copies with up to three changed words.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII in the full text, including mistyped card numbers, and update ``n_chars``. Nulls stay null."""
    masked_df = pseudonymize(
        docs, get_session_secret(spark), kinds_column=None, mistyped_cards=True
    )
    return masked_df.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences of at most 4,096 tokens: ``sequence_id``, ``token_ids``, ``pieces``, ``doc_ids``.

    Null or empty text produces one token. Long text is split into chunks without dropping any tokens.
    """
    limit_batches(spark)
    sequences_df = pack_documents(
        docs, get_tokenizer_path("word_bpe_49k.json"), max_tokens=4096, end_id=1
    )
    return sequences_df.withColumn("doc_ids", F.col("pieces.doc_id"))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("pii", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Empty input yields no rows; extra columns are preserved until the last stage.

    Each stage's output is written to Parquet so that it survives executor loss. With ``output_dir``, all outputs are
    kept in new subdirectories named after the stages: ``pii`` holds the cleaned texts and ``packing`` the sequences.
    Otherwise they are written to the shared folder, and each is deleted once the next has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = None
    for name, stage in STAGES:
        scratch = None if output_dir else ScratchFolder(spark, "stage")
        stage_path = f"{output_dir or scratch.path}/{name}"
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(stage_path)
        docs = spark.read.schema(result_df.schema).parquet(stage_path)
        if previous_scratch:
            previous_scratch.remove_if_own()
        previous_scratch = scratch
    return docs
