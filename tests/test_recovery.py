"""Tests that losing an executor's shuffle files and cached blocks does not change results."""

import pytest

from tests.brute_force import best_routes, similar_pairs
from tests.build import frame, set_catalog, sets_frame
from tests.compare import assert_rows
from weftline.operators.similarity.joins import similarity_join
from weftline.sources import scratch


@pytest.fixture
def losses(spark, monkeypatch):
    """Simulate executor loss before each intermediate write and record the evicted RDD IDs."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    original_scratch_folder = scratch.scratch_folder
    evicted_rdd_ids = []

    def scratch_folder_with_executor_loss(*args):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        evicted_rdd_ids.append(list(java_context.getPersistentRDDs().keySet()))
        for rdd_id in evicted_rdd_ids[-1]:
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return original_scratch_folder(*args)

    monkeypatch.setattr(scratch, "scratch_folder", scratch_folder_with_executor_loss)
    return evicted_rdd_ids


def test_similarity_join_recovers_from_intermediate_tables(spark, hot, losses):
    catalog = set_catalog(seed=5)
    assert_rows(
        similarity_join(sets_frame(spark, catalog), 0.5), similar_pairs(catalog, 0.5)
    )
    assert len(losses) > 2
