import math

import numpy as np
import pytest

from landlattice.llm.neighbours import VantageIndex, nearest_vectors


def table(spark, rows):
    vectors_df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    return vectors_df.selectExpr("*", "1 AS shard", "2 AS vector", "3 AS score")


def brute_force_knn(vectors: dict, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    for query_id in query_ids:
        scores = np.cumsum(matrix * vectors[query_id], axis=1)[:, -1]
        top_indices = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        yield from (
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_indices, 1)
        )


@pytest.mark.parametrize("dims", [3, 24])
def test_unrelaxed_search_is_exact_with_ties_duplicates_and_varied_norms(spark, dims):
    rng = np.random.default_rng(dims)
    matrix = rng.normal(size=(900, dims)) * rng.lognormal(0, 0.5, (900, 1))
    matrix[::3], matrix[1::6] = 3, rng.integers(1, 4, (150, dims))
    vectors = dict(enumerate(matrix.tolist()))
    invalid_vectors = [None, [], [0.0] * dims, [9.0] * (dims + 1)]
    invalid_vectors += [
        [invalid_value] + [1.0] * (dims - 1)
        for invalid_value in (None, math.nan, math.inf)
    ]
    vectors_df = table(
        spark,
        [
            *vectors.items(),
            *zip(range(1000, 2000, 10), invalid_vectors),
            (None, [50.0] * dims),
            (10, vectors[10]),
        ],
    )
    index = VantageIndex.build(vectors_df, shard_bytes=1000 * dims, leaf_size=4)
    actual = index.search(
        vectors_df.where("vec_id % 10 = 0"), 7, relaxation=1, block_bytes=6000
    ).collect()
    assert index.shards > 1 and sorted(actual) == list(
        brute_force_knn(vectors, range(0, 900, 10), 7)
    )


def test_calibration_preserves_recall_lost_with_high_relaxation(spark):
    vectors_df = table(
        spark, list(enumerate(np.random.default_rng(0).normal(size=(4000, 8)).tolist()))
    )
    index = VantageIndex.build(vectors_df, leaf_size=32)
    queries_df = vectors_df.where("vec_id % 10 = 0")
    assert (
        index.recall(queries_df, 10, relaxation=6) < 0.7
        and 0.93 < index.recall(queries_df, 10) < 1
    )


def test_queries_visit_few_shards_as_index_grows(spark, monkeypatch):
    visit_counts = []
    original_visit = VantageIndex._visit
    monkeypatch.setattr(
        VantageIndex,
        "_visit",
        lambda *args: visit_counts.append(args[-1].count()) or original_visit(*args),
    )
    for count in (2000, 10_000):
        matrix = np.random.default_rng(0).normal(size=(count, 4))
        vectors = dict(
            enumerate((matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).tolist())
        )
        vectors_df = table(spark, list(vectors.items()))
        index = VantageIndex.build(vectors_df, shard_bytes=8000, leaf_size=16)
        actual = {
            (row.query_id, row.vec_id)
            for row in index.search(vectors_df.where("vec_id < 200"), 10).collect()
        }
        assert (
            len(
                actual
                & {
                    (query_id, vec_id)
                    for query_id, _, vec_id, _ in brute_force_knn(
                        vectors, range(200), 10
                    )
                }
            )
            > 0.9 * 2000
        )
    assert (
        index.shards >= 40
        and sum(visit_counts[2:]) < 2 * sum(visit_counts[:2]) < 4 * 200
    )


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    vectors_df = table(spark, [(1, [1.0, 0.0]), (2, [-2.0, 0.0])])
    empty_df = table(spark, [])
    index = VantageIndex.build(vectors_df)
    assert sorted(index.search(vectors_df, 20).collect()) == [
        (1, 1, 2, -2.0),
        (2, 1, 1, -2.0),
    ]
    assert (
        index.search(empty_df, 20).count()
        == VantageIndex.build(empty_df).search(vectors_df, 20).count()
        == 0
    )


def test_job_recall_is_at_least_90_percent(spark, corpus_dir, corpus_sql):
    vectors = dict(corpus_sql("SELECT vec_id, embedding FROM embeddings"))
    neighbours_df = nearest_vectors(spark, corpus_dir)
    expected = {
        (q, v, score)
        for q, _, v, score in brute_force_knn(
            vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
        )
    }
    actual = {(row.query_id, row.vec_id, row.score) for row in neighbours_df.collect()}
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )
