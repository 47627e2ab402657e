"""Edge table utilities: cleaning, adjacency lists and non-iterative statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftline.functions.numbers import is_finite
from weftline.operators.lists import collect_sorted_lists


def has_both_endpoints() -> Column:
    return F.col("src").isNotNull() & F.col("dst").isNotNull()


def is_valid_edge() -> Column:
    """Return a predicate for weighted edges with non-null endpoints and a finite weight."""
    return has_both_endpoints() & is_finite("weight")


def non_null_links(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst)`` for edges with non-null endpoints, keeping duplicates."""
    return edges.where(has_both_endpoints()).select("src", "dst")


def undirected_links(edges: DataFrame) -> DataFrame:
    """Return one row with ``src < dst`` per pair of distinct nodes linked in either direction."""
    endpoints = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias(
        "dst"
    )
    return edges.where(F.col("src") != F.col("dst")).select(*endpoints).distinct()


def cheapest_edges(edges: DataFrame) -> DataFrame:
    """Return the minimum-weight valid edge for each node pair as ``(src, dst, weight)``."""
    return (
        edges.where(is_valid_edge())
        .groupBy("src", "dst")
        .agg(F.min("weight").alias("weight"))
    )


def reversed_edges(edges: DataFrame) -> DataFrame:
    return edges.withColumns({"src": F.col("dst"), "dst": F.col("src")})


def symmetric_links(edges: DataFrame) -> DataFrame:
    """Return distinct ``(src, dst)`` pairs in both directions for edges with non-null endpoints."""
    both_directions = F.stack(F.lit(2), "src", "dst", "dst", "src").alias("src", "dst")
    return non_null_links(edges).select(both_directions).distinct()


def explode_endpoints(edges: DataFrame) -> DataFrame:
    """Explode each edge into one row per endpoint ``node``; ``outgoing`` is true for the source."""
    src_endpoint = F.struct(F.col("src").alias("node"), F.lit(True).alias("outgoing"))
    dst_endpoint = F.struct(F.col("dst").alias("node"), F.lit(False).alias("outgoing"))
    return edges.select("*", F.inline(F.array(src_endpoint, dst_endpoint)))


def reverse_adjacency(edges: DataFrame) -> DataFrame:
    """Return ``(node, neighbors)``: the sorted sources of incoming edges, keeping duplicates."""
    return collect_sorted_lists(non_null_links(edges), "dst", "src").toDF(
        "node", "neighbors"
    )


def weighted_adjacency(edges: DataFrame) -> DataFrame:
    """Return ``(node, out_edges)``: the valid outgoing edges as sorted ``(dst, weight)`` structs."""
    entries = edges.where(is_valid_edge()).select(
        "src", F.struct("dst", "weight").alias("edge")
    )
    return collect_sorted_lists(entries, "src", "edge").toDF("node", "out_edges")


def node_degrees(edges: DataFrame) -> DataFrame:
    """Count each node's incoming and outgoing links, and its distinct neighbors in each direction."""
    link_counts = (
        non_null_links(edges).groupBy("src", "dst").agg(F.count("*").alias("repeats"))
    )
    outgoing = F.col("outgoing")
    return (
        explode_endpoints(link_counts)
        .groupBy("node")
        .agg(
            F.sum(F.when(outgoing, 0).otherwise(F.col("repeats"))).alias("in_links"),
            F.sum(F.when(outgoing, F.col("repeats")).otherwise(0)).alias("out_links"),
            F.count_if(~outgoing).alias("in_neighbors"),
            F.count_if(outgoing).alias("out_neighbors"),
        )
    )


def mutual_links(edges: DataFrame) -> DataFrame:
    """Return pairs ``node1 < node2`` that link to each other, with link counts per direction."""
    src, dst = F.col("src"), F.col("dst")
    return (
        edges.where(src != dst)
        .groupBy(F.least(src, dst).alias("node1"), F.greatest(src, dst).alias("node2"))
        .agg(
            F.count_if(src < dst).alias("n_forward"),
            F.count_if(src > dst).alias("n_backward"),
        )
        .where((F.col("n_forward") > 0) & (F.col("n_backward") > 0))
    )
