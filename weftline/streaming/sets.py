"""Streaming jobs for set records and their change events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftline.functions.sets import as_set
from weftline.incremental.catalog import PAIR_SCHEMA, SetCatalog
from weftline.incremental.set_index import SetIndex
from weftline.sources.versioned import VersionedTable
from weftline.streaming.base import StreamJob


class SetUpsertStream(StreamJob):
    """Applies a stream of changes to a ``SetCatalog`` initialized from ``initial_records``."""

    def __init__(
        self, spark: SparkSession, path: str, initial_records: DataFrame | None = None
    ):
        super().__init__(spark, path)
        self.catalog = SetCatalog(spark, f"{path}/catalog")
        if initial_records is not None:
            self.catalog.create(initial_records)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.catalog.apply(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.catalog.read()


class SimilarityJoinStream(StreamJob):
    """Appends each similar pair of ``(set_id, elements)`` records once both have arrived.

    IDs must be unique across the stream. Each batch is matched against a ``SetIndex`` of earlier
    batches and then added to it, so per-batch cost grows very little as history accumulates.
    """

    def __init__(self, spark: SparkSession, path: str, threshold: float):
        super().__init__(spark, path)
        self._index = SetIndex(spark, f"{path}/index", threshold)
        self._pairs = VersionedTable(spark, f"{path}/pairs", PAIR_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            F.col("set_id").alias("id"), as_set("elements").alias("elements")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the batch's similar pairs, then add its records to the index.

        Pairs are committed first so a replayed batch is never matched against its indexed copy.
        """
        new_records = self._index.prepare(batch_df)
        if not self._pairs.head().includes(batch_id):
            self._pairs.append(self._index.pairs_with(new_records), batch_id)
        self._index.add(new_records, batch_id)

    def result(self) -> DataFrame:
        return self._pairs.read()
