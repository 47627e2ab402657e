"""Shared base for streaming jobs: storage path, checkpointing and exactly-once output."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from weftline.settings import overridden
from weftline.sources.scratch import scratch_scope

MAX_BYTES_PER_BATCH = 64 * 2**30


def read_stream(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Stream Parquet files recursively from ``path`` in size-limited micro-batches."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
        .parquet(path)
    )


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and result tables under ``path``.

    After a stop or a crash, a new job on the same path resumes from the checkpoint. Spark may
    replay the last micro-batch, so ``store`` must either be idempotent or track batch IDs and skip
    those already committed. Stateful queries must not skip a batch, because executing it is what
    updates Spark's state store.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def settings(self) -> dict[str, str]:
        """Return the Spark config overrides to apply when starting the query."""
        return {}

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run as part of the streaming query plan."""
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream to the result tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the cumulative result of all processed batches."""

    def start(self, stream: DataFrame, **trigger_options: str | bool) -> StreamingQuery:
        """Start the query in the background.

        ``trigger_options`` are passed to ``DataStreamWriter.trigger``.
        """
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .foreachBatch(self._store_and_tidy)
        )
        with overridden(self.spark, self.settings()):
            return (
                writer.trigger(**trigger_options) if trigger_options else writer
            ).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop the query."""
        query = self.start(stream, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _store_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.store(batch_df, batch_id)
