"""Detect benchmark contamination in a corpus using only DataFrame operations.

The window size depends on the item's length: from a few predefined shapes, each item uses the longest that fits inside
a copy of it at any offset. Corpus windows are SimHashed and probed against a multi-index of the item windows as they
are generated, which avoids shuffling them and finds every window within the Hamming radius. All passages around each
hit are then scored exactly, using weighted Jaccard similarity over shingles.

A Hamming radius cannot guarantee recall at a given similarity, so heavily edited copies may be missed. The exhaustive
search probes an inverted index of the item shingles instead. A passage with similarity t contains at least a fraction
t of its item's weight, so this search scores every region whose hits could reach that weight.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from landlattice.execution import (
    MaterializedFrame,
    get_broadcast_limit,
    with_columns,
    with_columns_once,
    broadcast_if_small,
    materialize,
    materialize_with_stats,
    aggregate_by,
)
from landlattice.functions.sql import double
from landlattice.llm.corpus import read_table, unnest_row, with_row_keys
from landlattice.llm.simhash import (
    FINGERPRINT_BITS,
    FEWEST_CELLS,
    LONGEST_CELL,
    compute_window_fingerprints,
    with_probes,
    word_features_sql,
)

_MATCHES = (
    "array<struct<item_id bigint, first_word int, n_words int, similarity double>>"
)
_REGION = ["ticket", "item", "size", "start"]
_MIN_SLICE_BYTES = 1 << 18

# Shorter items have too few features for a discriminative SimHash, so they always use the exhaustive search.
_MIN_VOTING_WORDS = 14

# Each distinct cell count adds a fingerprint at every corpus position, so only two are used.
_CELL_COUNTS = (FEWEST_CELLS, 5)

# Prevents floating-point error in sums from excluding a passage that is exactly at the threshold.
_TOLERANCE = 1e-9


def _words(text: str) -> str:
    return rf"regexp_extract_all(lower(coalesce(string({text}), '')), r'[\p{{L}}\p{{N}}\p{{M}}]+', 0)"


def _shingles(words: str, width: int) -> str:
    starts = f"sequence(1, greatest(size({words}) - {width - 1}, 1))"
    return (
        f"transform({starts}, start -> array_join(slice({words}, start, {width}), ' '))"
    )


def _runs(texts: DataFrame, width: int | str) -> DataFrame:
    """Explode ``words`` into one row per n-gram of ``width`` words, with its offset ``at`` and hash ``probe``."""
    offsets = f"IF(size(words) >= {width}, sequence(0, size(words) - {width}), array())"
    return with_columns(
        texts.selectExpr("*", f"explode({offsets}) AS at"),
        probe=f"xxhash64(slice(words, at + 1, {width}))",
    )


def _tokenize_benchmark(benchmark: DataFrame) -> DataFrame:
    """Tokenize and deduplicate items, returning their ``words``, hash key ``item`` and word count ``size``."""
    tokenized = benchmark.selectExpr(
        "bigint(item_id) AS item_id", f"{_words('text')} AS words"
    ).distinct()
    return with_columns(tokenized, item="xxhash64(item_id, words)", size="size(words)")


def _build_shingle_index(held: DataFrame, threshold: float) -> MaterializedFrame:
    """Index the weighted item shingles in ``held``. ``needed`` is the minimum total hit weight to match the item.

    Shingles common to many items, followed by short ones, would produce too many hits. They are pruned from the index
    and assumed to be present, up to half of the weight required for a match.
    """
    ranked = with_columns(
        held,
        least_shared=f"{double(threshold - _TOLERANCE)} * sum(weight) OVER (PARTITION BY item)",
        so_far="sum(weight) OVER (PARTITION BY item ORDER BY weight, octet_length(shingle), shingle)",
    )
    min_weight = (
        "least_shared - min(so_far - weight) OVER (PARTITION BY item) AS needed"
    )
    retained = ranked.where("so_far > least_shared / 2")
    return materialize_with_stats(
        retained.selectExpr(
            "xxhash64(split(shingle, ' ')) AS probe",
            "item",
            "size",
            "weight",
            min_weight,
        )
    )


def _search_index_slices(
    index: MaterializedFrame, key: str, search: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run ``search`` against the broadcast index. An index over the broadcast limit is sliced, one pass per slice."""
    slice_bytes = 0.8 * max(
        get_broadcast_limit(index.df.sparkSession), _MIN_SLICE_BYTES
    )
    n_slices = 1 if index.is_small else math.ceil(index.size_bytes / slice_bytes)
    slices = (
        index.df.where(f"pmod({key}, {n_slices}) = {i}").hint("broadcast")
        for i in range(n_slices)
    )
    return reduce(
        DataFrame.union, (materialize(search(index_slice)) for index_slice in slices)
    )


def _assign_hits_to_regions(hits: DataFrame) -> DataFrame:
    """Emit each hit with the ``start`` of each of the (at most two) regions containing its word offset ``at``.

    Regions span ``2 * size`` words with a stride of ``size``, so each contains all passages starting in its first half.
    """
    return hits.selectExpr(
        "*", "explode(array(at - at % size, at - at % size - size)) AS start"
    ).where("start >= 0")


def _find_candidate_regions(
    texts: DataFrame, index: MaterializedFrame, shingle_words: int
) -> DataFrame:
    """Return all regions whose total shingle hit weight is high enough for a match."""
    ngrams = _runs(texts, shingle_words).select("ticket", "at", "probe")

    def search(index_slice: DataFrame) -> DataFrame:
        regions = aggregate_by(
            _assign_hits_to_regions(ngrams.join(index_slice, "probe")),
            _REGION,
            is_enough="sum(weight) >= min(needed)",
        )
        return regions.where("is_enough").select(*_REGION)

    return _search_index_slices(index, "item", search)


def _regions_by_simhash(
    texts: DataFrame, items: DataFrame, radius: int, blocks: int
) -> DataFrame:
    """Return the regions around corpus windows whose SimHash is within Hamming ``radius`` of an item window.

    Items are fingerprinted at every offset, so one item window aligns with a corpus window wherever a copy starts.
    """
    cell_length = f"array_max(filter(array(1, 2, 4, 8, {LONGEST_CELL}), n -> n * {FEWEST_CELLS + 1} <= size))"
    cell_count = f"array_max(filter(array{_CELL_COUNTS}, n -> n < size div length))"
    items_with_shape = with_columns(
        with_columns(items, length=cell_length), count=cell_count
    )
    shapes = sorted(
        map(tuple, items_with_shape.select("length", "count").distinct().collect())
    )
    shifted = with_columns(
        items_with_shape,
        features=word_features_sql("words"),
        shift="explode(sequence(0, size - 1 - length * count))",
    )
    sliced = with_columns(
        shifted,
        span="length * count",
        features="slice(features, shift + 1, length * count)",
    )
    item_windows = compute_window_fingerprints(
        sliced, ["item", "size", "span"], shapes
    ).where("window_words = span")
    item_windows = materialize_with_stats(
        item_windows.select("item", "size", "window_words", "fingerprint").distinct()
    )
    # Narrow rows sorted by probe key improve memory locality in the broadcast table, which halves lookup time.
    probes = with_probes(item_windows.df, blocks, radius).selectExpr(
        "probe", "fingerprint AS wanted"
    )
    index = materialize_with_stats(
        probes.repartition("probe").distinct().sortWithinPartitions("probe")
    )

    corpus_features = with_columns(texts, features=word_features_sql("words"))
    corpus_windows = with_probes(
        compute_window_fingerprints(corpus_features, ["ticket"], shapes), blocks
    )

    def search(index_slice: DataFrame) -> DataFrame:
        neighbours = corpus_windows.join(index_slice, "probe").where(
            f"bit_count(fingerprint ^ wanted) <= {radius}"
        )
        return neighbours.selectExpr(
            "ticket",
            "int(first_word + window_words div 2) AS at",
            "wanted AS fingerprint",
        )

    hits = _search_index_slices(index, "wanted", search).join(
        item_windows.for_join(), "fingerprint"
    )
    return _assign_hits_to_regions(hits).select(*_REGION).distinct()


def _best_passages_sql(shingle_words: int) -> str:
    """Build SQL for the best passage at each start offset in a region's first half, from its per-shingle ``steps``.

    Each shingle counts once per passage: only when its ``previous`` occurrence is before the passage start. Trimming
    an unmatched shingle from either end or adding a shared one never lowers the score. The best passage therefore
    either starts at the beginning of a run of shared shingles, or has the item's full length and ends in a shared one.
    """
    added_weight = "IF(step.previous < head, step.weight, 0D)"
    score = f"(sums.shared + {added_weight}) / sums.total"
    merge_sql = f"""IF(step.is_shared,
        struct(sums.shared + {added_weight} AS shared, sums.total AS total, greatest(sums.best, {score}) AS best,
            IF({score} >= sums.best, step.at, sums.tail) AS tail),
        struct(sums.shared AS shared, sums.total + {added_weight} AS total, sums.best AS best, sums.tail AS tail))"""
    finish_sql = f"""struct(start + head AS first_word, sums.tail - head + {shingle_words} AS n_words,
        round(sums.best, 12) AS similarity)"""
    best_sql = f"""aggregate(slice(steps, head + 1, size - {shingle_words - 1}),
        struct(0D AS shared, item_weight AS total, 0D AS best, head AS tail),
        (sums, step) -> {merge_sql}, sums -> {finish_sql})"""
    is_candidate = f"""steps[head].is_shared AND (get(steps, head - 1).is_shared IS NOT TRUE
        OR get(steps, head + size - {shingle_words}).is_shared IS TRUE)"""
    return f"transform(filter(sequence(0, least(size, size(steps)) - 1), head -> {is_candidate}), head -> {best_sql})"


def _find_similar_passages(
    rows: DataFrame,
    items: MaterializedFrame,
    threshold: float,
    shingle_words: int,
    radius: int,
    blocks: int,
) -> DataFrame:
    """Find passages whose weighted Jaccard ``similarity`` to an ``item`` meets the threshold, including the best."""
    item_shingles = items.df.selectExpr(
        "item",
        "size",
        "votes",
        "xxhash64(words) AS wording",
        "explode(shingles) AS shingle",
    )
    weights = broadcast_if_small(
        aggregate_by(
            item_shingles, ["shingle"], weight="1 / sqrt(count(DISTINCT wording))"
        )
    )
    item_shingles = item_shingles.join(weights, "shingle")
    item_weights = aggregate_by(item_shingles, ["item"], item_weight="sum(weight)")
    item_lookup = broadcast_if_small(
        items.df.select("item", "item_id", "shingles").join(item_weights, "item")
    )

    texts = rows.selectExpr("ticket", f"{_words('row.text')} AS words")
    strategies = {
        True: lambda: _regions_by_simhash(
            texts, items.df.where("votes"), radius, blocks
        ),
        False: lambda: _find_candidate_regions(
            texts,
            _build_shingle_index(item_shingles.where("NOT votes"), threshold),
            shingle_words,
        ),
    }
    candidates = reduce(
        DataFrame.union,
        (strategies[use_simhash]() for use_simhash in items.figures["searches"]),
    )
    doc_regions = broadcast_if_small(
        aggregate_by(
            candidates, ["ticket"], places="collect_list(struct(item, size, start))"
        )
    )
    candidate_docs = with_columns_once(
        rows.select("ticket", "row.text").join(doc_regions, "ticket"),
        words=_words("text"),
    )
    region_sql = "struct(place.item, place.size, place.start, slice(words, place.start + 1, 2 * place.size))"
    explode_regions_sql = f"inline(transform(places, place -> {region_sql})) AS (item, size, start, region)"
    regions = candidate_docs.selectExpr("ticket", explode_regions_sql).join(
        item_lookup, "item"
    )

    keys = ["ticket", "item", "item_id", "item_weight", "size", "start"]
    exploded = regions.selectExpr(
        *keys,
        "shingles",
        f"posexplode({_shingles('region', shingle_words)}) AS (at, shingle)",
    )
    flagged = exploded.selectExpr(
        *keys, "at", "shingle", "array_contains(shingles, shingle) AS is_shared"
    )
    weighted = with_columns(
        flagged.join(weights, "shingle", "left").repartition("ticket", "item", "start"),
        weight="coalesce(weight, 1D)",
        previous="lag(at, 1, -1) OVER (PARTITION BY ticket, item, start, shingle ORDER BY at)",
    )
    steps = aggregate_by(
        weighted,
        keys,
        steps="sort_array(collect_list(struct(at, previous, is_shared, weight)))",
    )
    passages = steps.selectExpr(
        "ticket", "item", "item_id", f"inline({_best_passages_sql(shingle_words)})"
    )
    return passages.where(f"similarity >= {double(threshold)}")


def _find_exact_passages(rows: DataFrame, items: MaterializedFrame) -> DataFrame:
    """Find passages that match an ``item`` word for word. Returns the same schema as ``_find_similar_passages``."""
    texts = rows.selectExpr("ticket", f"{_words('row.text')} AS words")
    with_sizes = texts.selectExpr(
        "*",
        f"explode(array({', '.join(map(str, sorted(items.figures['sizes'])))})) AS n_words",
    )
    item_lookup = broadcast_if_small(
        items.df.selectExpr(
            "xxhash64(words) AS probe", "words AS run", "item", "item_id"
        )
    )
    ngrams = _runs(with_sizes, "n_words").selectExpr(
        "ticket", "at", "probe", "slice(words, at + 1, n_words) AS run"
    )
    return ngrams.join(item_lookup, ["probe", "run"]).selectExpr(
        "ticket",
        "item",
        "item_id",
        "at AS first_word",
        "size(run) AS n_words",
        "1D AS similarity",
    )


def _with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.5,
    shingle_words: int = 3,
    radius: int = 11,
    blocks: int = 6,
    exhaustive: bool = False,
) -> DataFrame:
    """Return each document as a ``row`` struct with its benchmark ``matches``, which is null if there are none."""
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words at least 1"
        )
    if radius < 0 or not 2 <= blocks <= FINGERPRINT_BITS:
        raise ValueError(
            f"radius must be at least 0, and blocks from 2 to {FINGERPRINT_BITS}"
        )
    rows = with_row_keys(docs, ["doc_id"])
    items = _tokenize_benchmark(benchmark)
    shingled = with_columns(
        items.where(f"size >= {shingle_words}"),
        shingles=f"array_distinct({_shingles('words', shingle_words)})",
        votes=f"size >= {_MIN_VOTING_WORDS} AND NOT {exhaustive}",
    )
    long_items = materialize_with_stats(shingled, searches="collect_set(votes)")
    short_items = materialize_with_stats(
        items.where(f"size > 0 AND size < {shingle_words}"), sizes="collect_set(size)"
    )
    results = (
        [
            _find_similar_passages(
                rows, long_items, threshold, shingle_words, radius, blocks
            )
        ]
        if long_items.rows
        else []
    )
    results += [_find_exact_passages(rows, short_items)] if short_items.rows else []
    if not results:
        return with_columns(rows, matches=f"CAST(NULL AS {_MATCHES})")
    passages = reduce(DataFrame.unionByName, results)

    match_sql = "struct(item_id, first_word, n_words, similarity)"
    best = aggregate_by(
        passages,
        ["ticket", "item"],
        match=f"max_by({match_sql}, struct(similarity, -first_word))",
    )
    matches = aggregate_by(best, ["ticket"], matches="sort_array(collect_list(match))")
    return rows.join(broadcast_if_small(matches), "ticket", "left")


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Add a ``benchmark_matches`` column to ``docs`` with the best-matching passage for each benchmark item found.

    Each match has the ``item_id``, the passage's zero-based ``first_word`` and ``n_words``, and its ``similarity``.
    Text is tokenized into lowercase alphanumeric words, so matching ignores case, punctuation and spacing. Options:

    - ``threshold`` (default 0.5): minimum weighted Jaccard similarity over shingles of ``shingle_words`` (default 3)
      words. A shingle that occurs in n items has weight 1 / sqrt(n), which downweights shared instructions.
    - ``radius`` (default 11): maximum Hamming distance between 64-bit fingerprints. Complete, unedited copies are
      found at any radius, and the default finds over 90% of copies with up to three changed words.
    - ``blocks`` (default 6): number of blocks in the multi-index. Affects only performance.
    - ``exhaustive`` (default False): report an item if any passage no longer than it meets the threshold, regardless
      of edits. A verbatim quote must then contain that fraction of the item's shingle weight, whatever its context:
      with equal weights, half of the words plus one, e.g. 31 of 59. Items under 14 words always use this search.

    Items shorter than a shingle are matched as exact word sequences, so an item consisting of one common word matches
    every text that contains it. Null items and items with no words match nothing.

    Null and empty texts have no matches, and long texts are not truncated. Ties go to the earliest passage.
    Items are deduplicated; duplicate documents and null IDs get no special handling. An existing ``benchmark_matches``
    column is replaced. An empty benchmark matches nothing, and an empty corpus returns no rows.
    """
    return unnest_row(
        _with_matches(docs, benchmark, **options),
        benchmark_matches="coalesce(matches, array())",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop documents in which ``find_benchmark_items`` finds a match, leaving the other rows unchanged."""
    return (
        _with_matches(docs, benchmark, **options)
        .where("matches IS NULL")
        .select("row.*")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched benchmark items and maximum similarity."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_benchmark_items(
        docs, read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "size(benchmark_matches) > 0 AS contaminated",
        "size(benchmark_matches) AS n_items",
        "benchmark_matches.item_id AS item_ids",
        "coalesce(array_max(benchmark_matches.similarity), 0D) AS similarity",
    )
