"""An incrementally updated vocabulary with per-term line counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftline.operators.text import explode_line_terms
from weftline.sources.versioned import UpsertTable, VersionedTable


def _aggregate_term_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("term").agg(
        F.sum("n_lines").alias("n_lines"),
        F.min("first_on").alias("first_on"),
        F.max("last_on").alias("last_on"),
    )


class Vocabulary:
    """Tracks how many lines contain each term, and the first and last date it was written."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "term string, n_lines long, first_on date, last_on date"
        self._table = UpsertTable(
            VersionedTable(spark, path, schema), _aggregate_term_counts
        )

    def add(self, lines: DataFrame, load: str) -> None:
        """Upsert term counts from ``(text, written_at)`` rows, writing only this load's terms."""
        day = F.to_date("written_at")
        stat_cols = [
            F.lit(1).alias("n_lines"),
            day.alias("first_on"),
            day.alias("last_on"),
        ]
        self._table.upsert(explode_line_terms(lines, stat_cols), load)

    def read(self) -> DataFrame:
        return self._table.read()
