"""Reverse adjacency lists maintained incrementally across loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftline.operators.graph.edges import non_null_links
from weftline.operators.lists import collect_list_segments, collect_sorted_lists
from weftline.sources.versioned import VersionedTable


class InlinkLists:
    """The sources of each node's incoming links, in ascending order and including duplicates.

    Each load writes only its own lists, which are merged on read. The list of a high-degree node
    is range-partitioned and sorted in parallel, both on write and on read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, "dst long, items array<long>")

    def add(self, links: DataFrame, load_id: str) -> None:
        """Append ``(src, dst)`` rows without reading or rewriting earlier loads."""
        if not self._table.head().includes(load_id):
            self._table.append(
                collect_list_segments(non_null_links(links), "dst", "src"), load_id
            )

    def segments(self) -> DataFrame:
        """Return ``(node, segment, neighbors)``, splitting long lists across several rows."""
        return collect_list_segments(self._links(), "dst", "src").toDF(
            "node", "segment", "neighbors"
        )

    def read(self) -> DataFrame:
        """Return ``(node, n_links, neighbors)``. Each full list must fit in a single row."""
        lists = collect_sorted_lists(self._links(), "dst", "src")
        n_links = F.size("items").cast("long")
        return lists.select("dst", n_links, "items").toDF(
            "node", "n_links", "neighbors"
        )

    def _links(self) -> DataFrame:
        return self._table.read().select("dst", F.explode("items").alias("src"))
