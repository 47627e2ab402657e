"""Streaming jobs for link observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weftline.sources.versioned import UpsertTable, VersionedTable
from weftline.streaming.base import StreamJob


def _get_earliest_links(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("src", "dst").agg(F.min("seen_at").alias("seen_at"))


class NewInlinksStream(StreamJob):
    """Tracks each link's first-seen timestamp from a stream of ``(src, dst, seen_at)`` rows.

    Rows with nulls are dropped. A late-arriving row with an earlier timestamp backdates its link.
    Each batch upserts only the links it contains.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = "src long, dst long, seen_at timestamp_ntz"
        table = VersionedTable(spark, f"{path}/first_seen", schema)
        self.first_seen = UpsertTable(table, _get_earliest_links)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select("src", "dst", "seen_at").dropna()

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.first_seen.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return daily new and cumulative inlink counts as ``(node, seen_on, n_new, n_total)``."""
        cumulative_window = Window.partitionBy("node").orderBy("seen_on")
        return (
            self.first_seen.read()
            .groupBy(F.col("dst").alias("node"), F.to_date("seen_at").alias("seen_on"))
            .agg(F.count("*").alias("n_new"))
            .withColumn("n_total", F.sum("n_new").over(cumulative_window))
        )
