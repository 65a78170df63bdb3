"""Tests for incremental jobs under out-of-order input, duplicates and restarts."""

import json
import re
from collections import defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from landlattice.operators.scenes import SceneFilter
from landlattice.plans import edits
from landlattice.plans.inputs import build_flood_index
from landlattice.sources.datasets import DATASETS, read_dataset
from landlattice.sources.files import resolve_filesystem
from landlattice.streaming import edits as edit_streams
from landlattice.streaming import feeds, floods, imagery, sql
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.samples import make_df
from tests.test_grid_jobs import load_with_h3_index


def compute_expected_daily_counts(data_dir):
    groups = defaultdict(list)
    for edit in load_with_h3_index(data_dir, "address_edits", 7, distinct=True):
        is_late = edit["received_at"] - edit["edited_at"] > timedelta(hours=24)
        groups[edit["edited_at"].date(), edit["h3"]].append(
            (1, edit["edit_kind"] == "insert", is_late)
        )
    return [(*key, *map(sum, zip(*flags))) for key, flags in groups.items()]


@pytest.mark.parametrize(
    "job, statement",
    [
        (floods.stream_flood_alerts, sql.FLOOD_ALERTS),
        (floods.stream_flood_observations, sql.FLOOD_OBSERVATIONS),
        (imagery.stream_latest_scene, sql.LATEST_SCENE),
        (imagery.stream_ndvi_tiles, sql.NDVI_TILES),
        (edit_streams.stream_daily_edits_by_cell, None),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_recovers_from_failure_before_last_commit(
    spark, data_dir, tables, job, statement
):
    expected = (
        run_sql(data_dir, statement)
        if statement
        else compute_expected_daily_counts(data_dir)
    )
    assert_same_rows(job(spark, data_dir, namespace=tables.name), expected)

    # Delete the last commit log entry so that its batch is replayed even though the output is already written.
    (commits_dir,) = Path(resolve_filesystem(tables.folder(""))[1]).glob(
        "*_checkpoint/commits"
    )
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    assert last_batch_id > 0
    for path in [
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f".{last_batch_id}.crc"),
    ]:
        path.unlink()
    # Simulate a new process, which starts with an empty catalog.
    for table in spark.catalog.listTables(tables.name):
        if not table.isTemporary:
            spark.sql(f"DROP TABLE {tables.identifier(table.name)}")
    assert_same_rows(job(spark, data_dir, namespace=tables.name), expected)
    assert (commits_dir / str(last_batch_id)).exists()


def test_scene_lookup_prunes_catalog_files(spark, tables):
    catalog = imagery.SceneCatalog(tables)
    scene_filter = SceneFilter(["optical"])
    scenes = [
        (f"{x}/{y}", x, y, x + 1.0, y + 1.0)
        for x in range(120, 170, 5)
        for y in range(-60, -10, 5)
    ]
    bbox_ddl = "west double, south double, east double, north double"
    versions_df = make_df(
        spark, [*scenes, ("world", -180, -90, 180, 90)], f"scene_id string, {bbox_ddl}"
    ).selectExpr(
        "*",
        "1L harvest_id",
        "'optical' collection",
        "localtimestamp() sensed_at",
        "0D cloud_cover",
    )
    catalog.place(versions_df, scene_filter)
    nearby_df = catalog.wanted_near(
        make_df(spark, [(146, -34, 146.1, -33.9)], bbox_ddl)
    )
    assert {"145/-35", "world"} <= {
        row.scene_id for row in nearby_df.collect()
    } and nearby_df.count() <= 5
    assert len(nearby_df.inputFiles()) <= 5


def test_unpaired_tiles_are_buffered_without_python_udfs(
    spark, tables, tmp_path, capsys
):
    def run_batch(*new_tiles):
        tile_metadata = (datetime(2023, 1, 1), 1, 1, 0.0, 0.0, 10.0, -10.0)
        rows = [
            ("scene", band, 0, col, "", *tile_metadata, [value])
            for band, col, value in new_tiles
        ]
        make_df(spark, rows, DATASETS["band_tiles"].schema).write.parquet(
            str(tmp_path), "append"
        )
        writer = imagery.ndvi_tile_writer(
            feeds.read_input_stream(spark, str(tmp_path), "band_tiles", 10), tables
        )
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        query.explain()
        return sorted(
            collect_rows(
                spark.read.parquet(tables.folder("ndvi_tiles")).select(
                    "tile_col", "ndvi"
                )
            )
        )

    assert run_batch(("B08", 0, 3), ("B04", 1, 1)) == []
    assert run_batch(("B08", 1, 1), ("B08", 0, 3)) == [(1, [0])]
    assert run_batch(("B04", 0, 1), ("B04", 1, 1), ("B08", 1, 1)) == [
        (0, [0.5]),
        (1, [0]),
    ]
    buffered_df = spark.read.parquet(tables.folder("waiting_tiles")).select(
        "band", "tile_col", "batch"
    )
    assert_same_rows(buffered_df, [("B08", 0, 0), ("B04", 1, 0)])
    imagery.pair_bands(spark.read.parquet(str(tmp_path))).explain()
    plans = capsys.readouterr().out
    assert "Deduplicate" in plans and not re.search(
        "EvalPython|InPandas|InArrow", plans
    )


def test_flood_exposure_refresh_is_idempotent(spark, data_dir, tables):
    first_run = collect_rows(edits.refresh_flood_exposure(spark, data_dir, tables.name))
    assert {"entered", "left"} < {row[2] for row in first_run}
    assert_same_rows(
        edits.refresh_flood_exposure(spark, data_dir, tables.name), first_run
    )


def test_late_edits_do_not_overwrite_newer_state(spark, tables):
    def merge_edits(*changes):
        rows = [
            (
                edit_id,
                pfi,
                kind,
                datetime(2023, 1, day),
                datetime(2023, 3, 1),
                None,
                label,
                None,
                None,
                None,
            )
            for edit_id, pfi, kind, day, label in changes
        ]
        register.merge(make_df(spark, rows, DATASETS["address_edits"].schema))

    register = edits.AddressRegister(tables)
    register.start_from(
        make_df(
            spark,
            [(n, n, None, "start", None, None, None) for n in range(1, 5)],
            DATASETS["addresses"].schema,
        )
    )
    merge_edits(
        (10, 1, "delete", 5, None),
        (11, 2, "update", 5, "newer"),
        (12, 3, "delete", 5, None),
    )
    for _ in range(2):
        merge_edits(
            (13, 1, "update", 4, "late"),
            (9, 2, "update", 5, "tied"),
            (14, 3, "update", 5, "again"),
            (15, 7, "update", 1, None),
        )
    assert_same_rows(
        register.read().select("pfi", "ezi_address"),
        [(2, "newer"), (3, "again"), (4, "start"), (7, None)],
    )


def test_duplicate_and_stale_edits_do_not_change_exposure(spark, data_dir, tables):
    expected = collect_rows(
        edits.refresh_flood_exposure(spark, data_dir, tables.name)
        .where("outcome != 'left'")
        .drop("outcome")
    )
    exposure = edits.FloodExposure(tables, build_flood_index(spark, data_dir))
    assert_same_rows(exposure.pairs(), expected)
    edits_df = read_dataset(spark, data_dir, "address_edits")
    exposure.apply(edits_df)
    exposure.apply(edits_df.subtract(edits.get_latest_edits(edits_df)))
    assert_same_rows(exposure.pairs(), expected)
