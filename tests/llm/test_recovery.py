"""Jobs must recompute identical results after executor loss."""

import os

import pytest

import corpus_pipeline
from landlattice.llm.__main__ import JOBS

pytestmark = pytest.mark.filterwarnings("ignore:.*pseudonyms")


def simulate_executor_loss(spark):
    """Unregister all shuffle outputs and remove cached blocks, as Spark does when an executor is lost."""
    spark_env = spark.sparkContext._jsc.sc().env()
    block_manager = spark_env.blockManager()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(
        block_manager.blockManagerId().executorId()
    )
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        block_manager.master().removeRdd(rdd_id, True)


def test_simulated_executor_loss_forces_shuffle_recomputation(spark):
    timestamps = (
        spark.range(4)
        .selectExpr("reflect('java.lang.System', 'nanoTime')")
        .repartition(2)
    )
    before = sorted(timestamps.collect())
    assert sorted(timestamps.collect()) == before
    simulate_executor_loss(spark)
    assert sorted(timestamps.collect()) != before


@pytest.mark.parametrize("job", [*JOBS.values(), corpus_pipeline.run])
def test_result_is_unchanged_after_executor_loss(spark, job):
    result = job(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    before = sorted(result.collect())
    simulate_executor_loss(spark)
    assert before and sorted(result.collect()) == before
