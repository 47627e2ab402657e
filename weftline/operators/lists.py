"""Sorted lists per key, such as adjacency lists and posting lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftline.operators.skew import HotKeys


def _collect_sorted_lists(df: DataFrame, key: str, value: str) -> DataFrame:
    return df.groupBy(key).agg(F.sort_array(F.collect_list(value)).alias("items"))


def _collect_range_segments(
    df: DataFrame, key: str, value: str, n_segments: int
) -> DataFrame:
    """Range-partition long lists into segments that are collected and sorted in parallel."""
    repeated_values = F.array_repeat(value, F.col("repeats").cast("int"))
    return (
        df.groupBy(key, value)
        .agg(F.count(value).alias("repeats"))
        .repartitionByRange(n_segments, key, value)
        .withColumn("segment", F.spark_partition_id())
        .groupBy(key, "segment")
        .agg(F.sort_array(F.flatten(F.collect_list(repeated_values))).alias("items"))
    )


def collect_list_segments(df: DataFrame, key: str, value: str) -> DataFrame:
    """Collect each key's values, sorted ascending with duplicates, as ``(key, segment, items)``.

    Most keys have one row. A hot key has several, which form its list when concatenated in
    ``segment`` order. No task holds a hot key's entire list, so this scales to lists of any length.
    """
    hot_keys = HotKeys.find(df, key)
    short_lists = _collect_sorted_lists(hot_keys.other_rows(df, key), key, value)
    segments = short_lists.select(key, F.lit(0).alias("segment"), "items")
    if not hot_keys:
        return segments
    return segments.unionByName(
        _collect_range_segments(
            hot_keys.hot_rows(df, key), key, value, hot_keys.n_slices
        )
    )


def collect_sorted_lists(df: DataFrame, key: str, value: str) -> DataFrame:
    """Collect each key's values, sorted ascending with duplicates, as one ``(key, items)`` row.

    A hot key's list is built in segments, which the final task only concatenates. The complete list
    must fit in a Spark row (2 GB); for larger lists, use ``collect_list_segments``.
    """
    hot_keys = HotKeys.find(df, key)
    short_lists = _collect_sorted_lists(hot_keys.other_rows(df, key), key, value)
    if not hot_keys:
        return short_lists
    segments = _collect_range_segments(
        hot_keys.hot_rows(df, key), key, value, hot_keys.n_slices
    )
    ordered = F.sort_array(F.collect_list(F.struct("segment", "items")))
    return short_lists.unionByName(
        segments.groupBy(key).agg(F.flatten(ordered["items"]).alias("items"))
    )
