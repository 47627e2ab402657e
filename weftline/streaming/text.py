"""Streaming jobs for lines of text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftline.operators.text import avg_word_length, rank_terms, term_line_counts
from weftline.sources.versioned import VersionedTable
from weftline.streaming.base import StreamJob


class AvgWordLengthStream(StreamJob):
    """Maintains ``(letter, n_words, avg_len)`` aggregates over a stream with a ``text`` column.

    The state is one sum and one count per letter.
    """

    output_mode = "complete"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._table = VersionedTable(
            spark, f"{path}/averages", "letter string, n_words long, avg_len double"
        )

    def settings(self) -> dict[str, str]:
        """Limit the number of shuffle partitions.

        Each partition checkpoints a state store per batch, and there are only 26 grouping keys.
        """
        return {"spark.sql.shuffle.partitions": "4"}

    def transform(self, stream: DataFrame) -> DataFrame:
        return avg_word_length(stream)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.replace(batch_df)

    def result(self) -> DataFrame:
        return self._table.read()


class DailyTopTermsStream(StreamJob):
    """Maintains the daily top ``k`` terms by line count over ``(line_id, text, written_at)`` rows.

    Rows with a null ``written_at`` are dropped and the rest are deduplicated by ``line_id``. There
    is no watermark, so arbitrarily late rows still count. The deduplication and aggregation state
    is kept on disk in RocksDB.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str, k: int = 10):
        super().__init__(spark, path)
        self._k = k
        self._table = VersionedTable(
            spark,
            f"{path}/rankings",
            "written_on date, place int, term string, n_lines long",
        )

    def settings(self) -> dict[str, str]:
        return {
            "spark.sql.streaming.stateStore.providerClass": (
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
            ),
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        }

    def transform(self, stream: DataFrame) -> DataFrame:
        valid_df = stream.where(F.col("written_at").isNotNull())
        lines = valid_df.select(
            "line_id", "text", F.to_date("written_at").alias("written_on")
        )
        return term_line_counts(lines.dropDuplicates(["line_id"]), ["written_on"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the updated term counts into the stored daily rankings.

        Counts never decrease, so a day's new top ``k`` can only come from its previous top ``k``
        and the terms updated in this batch.
        """
        batch_top_terms = rank_terms(batch_df, ["written_on"], self._k)
        candidates = (
            batch_top_terms.unionByName(self.result())
            .groupBy("written_on", "term")
            .agg(F.max("n_lines").alias("n_lines"))
        )
        self._table.replace(rank_terms(candidates, ["written_on"], self._k))

    def result(self) -> DataFrame:
        return self._table.read()
