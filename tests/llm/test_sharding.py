import zlib

import pyarrow.parquet as pq

from landlattice.llm.sharding import (
    document_shards,
    fisher_yates_sql,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.texts import (
    assert_native_plan,
    collect_multiset,
    make_documents_df,
    make_edge_case_documents,
)


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard) and sum(
        map(len, slots_by_shard)
    ) == len(rows)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


def test_fisher_yates_sql_matches_in_place_shuffle(spark):
    swap_indices_sql = (
        "transform(sequence(0, n - 1), t -> pmod(xxhash64(id, t), t + 1))"
    )
    sizes = spark.range(300).selectExpr(
        "id", "int(IF(id = 0, 20000, 1 + id % 70)) AS n"
    )
    for swap_indices, actual in sizes.selectExpr(
        swap_indices_sql, fisher_yates_sql("n", "id")
    ).collect():
        expected = list(range(len(swap_indices)))
        for i, j in enumerate(swap_indices):
            expected[i], expected[j] = expected[j], expected[i]
        assert actual == expected


def test_permutations_are_uniformly_distributed(spark):
    counts = (
        spark.range(24_000)
        .selectExpr(f"{fisher_yates_sql('4', 'id')} AS items")
        .groupBy("items")
        .count()
        .collect()
    )
    assert (
        len(counts) == 24
        and sum((row["count"] - 1000) ** 2 / 1000 for row in counts) < 50
    )


def test_written_shards_contain_each_row_exactly_once(spark, tmp_path, either_join):
    docs = make_documents_df(
        spark, make_edge_case_documents() + [(i % 3 and i, "text") for i in range(600)]
    )
    docs = docs.selectExpr("*", "'old' AS slot", "map(1, text) AS lookup")
    written = write_shards(docs, str(tmp_path / "shards"), 7, bucket_bytes=20_000)
    assert collect_multiset(
        written.drop("shard", "slot", "lookup")
    ) == collect_multiset(docs.drop("slot", "lookup"))
    assert_balanced_and_contiguous(written.collect(), 7)
    slots_by_file = [
        pq.read_table(path, columns=["slot"])["slot"].to_pylist()
        for path in tmp_path.glob("shards/*/*.parquet")
    ]
    assert len(slots_by_file) > 7 and all(
        slots == sorted(slots) for slots in slots_by_file
    )


def test_order_depends_on_seed_not_partitioning(spark):
    def get_shuffled_ids(num_partitions, seed):
        docs = make_documents_df(
            spark, [(i, "text") for i in range(400)], num_partitions
        )
        shuffled = shuffle_into_shards(docs, 4, seed=seed, bucket_bytes=10_000)
        assert_native_plan(shuffled)
        return [
            row.doc_id
            for row in sorted(shuffled.collect(), key=lambda row: (row.shard, row.slot))
        ]

    baseline = get_shuffled_ids(1, seed=1)
    assert baseline == get_shuffled_ids(5, seed=1) != get_shuffled_ids(1, seed=2)
    assert 160 < sum(a < b for a, b in zip(baseline, baseline[1:])) < 240


def test_handles_fewer_rows_than_shards_and_empty_input(spark, tmp_path):
    assert_balanced_and_contiguous(
        shuffle_into_shards(
            make_documents_df(spark, [(1, "a"), (2, None)]), 8
        ).collect(),
        8,
    )
    assert (
        write_shards(make_documents_df(spark, []), str(tmp_path / "shards"), 8).count()
        == 0
    )


def test_job_lists_all_documents(spark, corpus_dir, corpus_sql):
    rows = document_shards(spark, corpus_dir).collect()
    texts = corpus_sql("SELECT doc_id, encode(text) FROM documents ORDER BY 1")
    assert sorted(row[:4] for row in rows) == [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows") for doc_id, text in texts
    ]
    assert_balanced_and_contiguous(rows, 8)
