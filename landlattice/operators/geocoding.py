"""Geocode free-text place names by fuzzy matching against a gazetteer, using trigram Jaccard similarity.

Queries and gazetteer entries are both deduplicated by trigram set. Two names can reach a similarity threshold only if
they share one of their rarest trigrams, so only those are indexed (prefix filtering; Xiao, Wang, Lin and Yu, 2008).
Higher thresholds give shorter prefixes, so exact matches come first and the threshold is lowered for unmatched names.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landlattice.execution import (
    run_concurrently,
    with_columns,
    with_columns_once,
    repartition_for_compute,
    broadcast_if_small,
    materialize,
    materialize_with_stats,
    aggregate_by,
)
from landlattice.functions.geometry import BOX
from landlattice.functions.sql import double, quoted
from landlattice.operators.features import first_per_group, union_tables
from landlattice.operators.places import place_boxes

MATCH_COLUMNS = ("place_id", "place_name", "score", *BOX)

_IMPORTANCE_ORDER = "importance DESC NULLS LAST, place_id"

# A name with a single typo usually reaches this score.
_CLOSE_MATCH_SCORE = 0.65


def _primary_name_sql(column: str) -> str:
    return f"substring_index({quoted(column)}, ',', 1)"


def with_trigrams(df: DataFrame, column: str) -> DataFrame:
    """Add the sorted, distinct ``trigrams`` of a name up to its first comma, and their concatenation as ``wording``.

    The name is NFKD-normalized, stripped of combining marks and lowercased. Each word (a run of letters and digits) is
    padded with two leading spaces and one trailing space.
    """

    @F.arrow_udf("string")
    def normalize_nfkd(names: pa.Array) -> pa.Array:
        return pc.utf8_normalize(names, "NFKD")

    words_sql = r"regexp_extract_all(lower(regexp_replace(trigrams, r'\p{M}', '')), r'[\p{L}\p{Nd}]+', 0)"
    word_trigrams_sql = (
        "regexp_extract_all(concat('  ', word, ' '), r'(?=([\\p{L}\\p{Nd} ]{3}))')"
    )
    trigrams_sql = f"sort_array(array_distinct(flatten(transform({words_sql}, word -> {word_trigrams_sql}))))"
    tokenized = with_columns_once(
        df.withColumn("trigrams", normalize_nfkd(F.expr(_primary_name_sql(column)))),
        trigrams=trigrams_sql,
    )
    return with_columns(tokenized, wording="array_join(trigrams, '')")


def _rank_trigrams_by_frequency(names: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Return one row per ``name`` and trigram, with the trigram count (``size``) and frequency rank (``rest``).

    A name's most frequent trigram has rank 1.
    """
    exploded = names.selectExpr(
        "name", "size(trigrams) AS size", "explode(trigrams) AS trigram"
    )
    rank_sql = "size + 1 - row_number() OVER (PARTITION BY name ORDER BY holders, trigram) AS rest"
    return materialize(
        exploded.join(frequencies, "trigram", "left").selectExpr(
            "name", "size", "trigram", rank_sql
        )
    )


def _candidates(
    query_postings: DataFrame, entry_postings: DataFrame, threshold: float
) -> DataFrame:
    """Return the distinct (``name``, ``entry``) pairs that pass the prefix and positional filters for ``threshold``."""
    threshold_sql = double(threshold - 1e-9)
    query_postings, entry_postings = (
        postings.where(f"rest >= {threshold_sql} * size")
        for postings in (query_postings, entry_postings)
    )
    pairs = repartition_for_compute(query_postings, "name").join(
        broadcast_if_small(entry_postings.toDF("entry", "_size", "trigram", "_rest")),
        "trigram",
    )
    positional_filter = f"least(rest, _rest) * (1 + {threshold_sql}) >= {threshold_sql} * (size + _size)"
    return pairs.where(positional_filter).select("name", "entry").distinct()


def _find_best_matches(
    names: DataFrame, entries: DataFrame, min_score: float
) -> DataFrame:
    """Return the best entry for each ``name`` that has a match. Both inputs must be deduplicated by trigram set."""
    exact_matches = entries.join(names.hint("merge"), "name", "left_semi")
    matches = [with_columns(exact_matches, score="1D").select("name", *MATCH_COLUMNS)]
    unmatched = materialize_with_stats(
        names.join(entries.hint("merge"), "name", "left_anti")
    )
    if not unmatched.rows or min_score == 1:
        return matches[0]

    entry_trigrams = entries.selectExpr("explode(trigrams) AS trigram")
    frequencies = broadcast_if_small(
        aggregate_by(entry_trigrams, ["trigram"], holders="count(1)")
    )
    query_postings, entry_postings = (
        _rank_trigrams_by_frequency(side, frequencies)
        for side in (unmatched.df, entries)
    )
    entry_lookup = broadcast_if_small(
        entries.withColumnsRenamed({"name": "entry", "trigrams": "_trigrams"})
    )
    for threshold in sorted(
        {max(_CLOSE_MATCH_SCORE, min_score), min_score}, reverse=True
    ):
        pairs = (
            _candidates(query_postings, entry_postings, threshold)
            .join(unmatched.df.hint("merge"), "name")
            .join(entry_lookup, "entry")
        )
        overlaps = with_columns_once(
            pairs, shared="size(array_intersect(trigrams, _trigrams))"
        )
        scored = with_columns(
            overlaps, score="shared / (size(trigrams) + size(_trigrams) - shared)"
        )
        best_matches = first_per_group(
            scored.where(f"score >= {double(threshold)}"),
            ["name"],
            f"score DESC, {_IMPORTANCE_ORDER}",
        )
        matches.append(materialize(best_matches.select("name", *MATCH_COLUMNS)))
        query_postings = query_postings.join(
            matches[-1].hint("merge"), "name", "left_anti"
        )
    return union_tables(matches)


def geocode(
    searches: DataFrame, column: str, gazetteer: DataFrame, min_score: float = 0.5
) -> DataFrame:
    """Add the ``MATCH_COLUMNS`` of the gazetteer entry whose name best matches ``column``, or nulls if none matches.

    The ``score`` is the Jaccard similarity of the two trigram sets from ``with_trigrams``, so case, accents, word
    order and a trailing ", State, Country" are ignored. Entries with a valid bounding box that reach ``min_score``
    are ranked by highest score, then highest importance, then lowest id. Text that contains no words never
    matches.
    """
    if not 0 < min_score <= 1:
        raise ValueError("min_score must be above 0 and at most 1")

    def with_name_key(df: DataFrame, text_column: str) -> DataFrame:
        tokenized = with_trigrams(df, text_column).where("wording != ''")
        return with_columns(tokenized, name="unhex(md5(wording))").drop("wording")

    queries = with_columns(searches, _text=_primary_name_sql(column))
    places = with_name_key(
        place_boxes(gazetteer, "place_name", "importance"), "place_name"
    )
    distinct_queries, entries = run_concurrently(
        searches.sparkSession,
        lambda: materialize(with_name_key(queries.select("_text").distinct(), "_text")),
        lambda: materialize(first_per_group(places, ["name"], _IMPORTANCE_ORDER)),
    )
    matches = _find_best_matches(
        distinct_queries.select("name", "trigrams").distinct(), entries, min_score
    )
    matches_by_text = distinct_queries.join(matches.hint("merge"), "name").select(
        "_text", *MATCH_COLUMNS
    )
    return (
        queries.drop(*MATCH_COLUMNS)
        .join(broadcast_if_small(matches_by_text), "_text", "left")
        .drop("_text")
    )
