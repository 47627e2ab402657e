"""Replay a stored table through a streaming job, for backfills or comparison with batch results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftline.sources.files import Files
from weftline.sources.scratch import scratch_folder
from weftline.streaming.base import StreamJob, read_stream


def replay_as_stream(
    df: DataFrame,
    job_factory: Callable[[SparkSession, str], StreamJob],
    num_chunks: int = 2,
) -> DataFrame:
    """Stream all rows of ``df``, unchanged and in arbitrary order, and return the job's result.

    Rows are randomly split into up to ``num_chunks`` chunks. For each chunk, a new job instance
    resumes from the checkpoint, processes the available data and stops, like a scheduled run.
    """
    spark = df.sparkSession
    fs = Files(spark)
    staging_dir = scratch_folder(spark, "deliveries")
    state_dir = scratch_folder(spark, "stream")
    pending_path = f"{staging_dir.path}/pending"
    input_path = f"{staging_dir.path}/inbox"
    chunk_id = F.floor(F.rand(seed=1) * num_chunks)
    df.withColumn("delivery", chunk_id).write.partitionBy("delivery").parquet(
        pending_path
    )

    for name in fs.names_in(pending_path):
        if name.startswith("delivery="):
            fs.rename(
                f"{pending_path}/{name}", f"{input_path}/{name.replace('=', '-')}"
            )
            job_factory(spark, state_dir.path).catch_up(
                read_stream(spark, input_path, df.schema)
            )
    staging_dir.remove()
    return job_factory(spark, state_dir.path).result()
