"""Tests for the physical plan properties that determine whether the jobs scale."""

import re
from types import SimpleNamespace

import pytest

from landlattice.execution import BROADCAST_LIMIT_SETTING, materialize_with_stats
from landlattice.operators.joins import join_points_in_polygons
from landlattice.plans import imagery
from landlattice.plans.inputs import build_flood_index, with_coordinates
from landlattice.session import get_shared_folder
from landlattice.sources.datasets import read_dataset
from tests.compare import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.M)


def test_point_in_polygon_uses_single_equi_join_without_python_udfs(
    spark, data_dir, plan_of, either_join
):
    points_df = with_coordinates(read_dataset(spark, data_dir, "addresses"))
    plan = plan_of(
        join_points_in_polygons(points_df, build_flood_index(spark, data_dir)).select(
            "ufi", "feature_id"
        )
    )
    joins = [
        name
        for name in parse_plan_operators(plan)
        if re.search("Join|Cartesian|Python|Arrow", name)
    ]
    assert joins == [
        {"broadcast": "BroadcastHashJoin", "shuffled": "SortMergeJoin"}[either_join]
    ]
    assert (
        parse_plan_operators(plan).count("Exchange")
        == {"broadcast": 0, "shuffled": 2}[either_join]
    )
    assert "ReadSchema: struct<ufi:bigint,geometry:string>" in plan
    assert "lambdafunction" not in plan and plan.count("ATAN2") == 1


@pytest.mark.parametrize("limit", [30_000, 1000])
def test_points_without_candidate_polygons_are_filtered_before_shuffle(
    spark, data_dir, plan_of, limit
):
    def join_addresses_to_floods(session):
        points_df = with_coordinates(read_dataset(session, data_dir, "addresses"))
        return join_points_in_polygons(points_df, build_flood_index(session, data_dir))

    limited_session = spark.newSession()
    limited_session.conf.set(BROADCAST_LIMIT_SETTING, limit)
    joined_df = join_addresses_to_floods(limited_session)
    operators = parse_plan_operators(plan_of(joined_df))
    assert (
        operators.index("BroadcastHashJoin")
        < operators.index("Exchange")
        < operators.index("SortMergeJoin")
    )
    assert_same_rows(joined_df, join_addresses_to_floods(spark))


def test_band_filter_is_pushed_down_and_tiles_shuffle_once_before_explode(
    spark, data_dir, plan_of
):
    plan = plan_of(imagery.ndvi_pixels(spark, data_dir))
    operators = parse_plan_operators(plan)
    assert "In(band, [B04,B08])" in plan
    assert operators.count("Exchange") == 1 and operators.index(
        "Exchange"
    ) < operators.index("Generate")


def test_materialized_size_includes_nested_values(spark):
    nested_df = spark.range(10).selectExpr(
        "array_repeat(struct(repeat('x', 1000) AS text), 100) AS long",
        "map(id, id) AS short",
    )
    assert 1_000_000 < materialize_with_stats(nested_df).size_bytes < 1_100_000


def test_shared_folder_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_folder(spark)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
