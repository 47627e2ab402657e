"""Partition sizing for stages that produce far more rows than they read.

Adaptive query execution (AQE) sizes tasks by input bytes, which underestimates the work when a join
or generator multiplies the rows. In those cases the operator supplies the expected row count.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from weftline.settings import TASK_ROWS, bind_to_session, create_child_session

SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def partitions_for(spark: SparkSession, n_rows: int) -> int:
    """Return the minimum partition count that keeps each partition within ``TASK_ROWS``.

    Counts above 1 are rounded up to a multiple of the number of cores.
    """
    cores = spark.sparkContext.defaultParallelism
    min_partitions = math.ceil(n_rows / TASK_ROWS.of(spark))
    return cores * math.ceil(min_partitions / cores) if min_partitions > 1 else 1


def with_shuffle_sizing(df: DataFrame, n_rows: int) -> DataFrame:
    """Return ``df`` with all upstream and downstream shuffles sized for ``n_rows``.

    A job that needs more than one partition runs in a child session and cleans up its shuffle files
    on completion. Results written with ``materialize`` are bound to the caller's session again.
    """
    partitions = partitions_for(df.sparkSession, n_rows)
    if partitions == 1:
        return df
    settings = {
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        **SHUFFLE_CLEANUP_SETTINGS,
    }
    return bind_to_session(create_child_session(df.sparkSession, settings), df)
