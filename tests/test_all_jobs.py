"""Tests common to all jobs: handling empty tables and running from the command line."""

from datetime import date

import pytest

from landlattice.__main__ import main
from landlattice.jobs import JOBS
from landlattice.operators.scenes import SceneFilter
from tests.compare import assert_same_rows
from tests.samples import write_datasets


@pytest.fixture(scope="module")
def results(run_jobs, selected_jobs, tmp_path_factory):
    return run_jobs(selected_jobs, write_datasets(tmp_path_factory.mktemp("empty")))


def test_cli_runs_job_and_writes_output(spark, tmp_path):
    input_dir = write_datasets(
        tmp_path, gazetteer=[{"place_id": 1, "lat": -37.0, "lon": 145.0}]
    )
    main(
        [
            "place_radius_circles",
            input_dir,
            "--segments",
            "8",
            "--save-to",
            str(tmp_path / "out"),
        ],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 9


def test_cli_applies_scene_filter_options(spark, data_dir, tmp_path):
    options = [
        "--collections",
        "other",
        "sentinel-2-l2a",
        "--first-day",
        "2022-10-05",
        "--last-day",
        "2023-02-20",
    ]
    main(
        [
            "search_scenes",
            data_dir,
            *options,
            "--max-cloud",
            "95",
            "--save-to",
            str(tmp_path / "out"),
        ],
        spark,
    )
    search_job = JOBS["search_scenes"]
    result_df = spark.read.parquet(str(tmp_path / "out"))
    scene_filter = SceneFilter(
        ["other", "sentinel-2-l2a"], date(2022, 10, 5), date(2023, 2, 20), 95
    )
    assert_same_rows(result_df, search_job(spark, data_dir, scene_filter))
    assert result_df.where("cloud_cover > 10 AND month(sensed_at) != 1").count() > 0


def test_reads_inputs_from_hadoop_filesystem(spark, data_dir):
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.store.link./data", f"file://{data_dir}")
    job = JOBS["base_map_tile_requests"]
    assert (
        job(session, "viewfs://store/data").count() == job(spark, data_dir).count() > 0
    )
