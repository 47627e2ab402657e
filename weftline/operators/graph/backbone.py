"""Minimum spanning forest using Boruvka's algorithm."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftline.operators.graph.components import weak_components, weak_component_labels
from weftline.operators.graph.edges import is_valid_edge
from weftline.operators.graph.layout import Graph
from weftline.operators.skew import skew_join
from weftline.sources.scratch import materialize


def minimum_spanning_forest(edges: DataFrame) -> DataFrame:
    """Return ``(node1, node2, weight, component)`` for each edge of the minimum spanning forest.

    Direction is ignored, and self-loops and invalid edges are skipped. Ties in weight are broken by
    the endpoints, with ``node1 < node2``. A component is identified by its smallest node ID.

    Each round selects every node's minimum edge and contracts the nodes these edges connect. This
    at least halves the node count, so the number of rounds is at most logarithmic.
    """
    src, dst = F.col("src"), F.col("dst")
    valid_edges = edges.where(is_valid_edge() & (src != dst))
    endpoints = F.least(src, dst).alias("node1"), F.greatest(src, dst).alias("node2")
    graph = _build_min_edge_graph(
        valid_edges.select(src, dst, F.struct("weight", *endpoints).alias("road"))
    )

    forest = valid_edges.select("weight", *endpoints).limit(0)
    while graph.n_edges:
        min_edges = materialize(
            graph.edges.select(F.explode(F.array(src, dst)).alias("node"), "*")
            .groupBy("node")
            .agg(F.min(F.struct("road", src, dst)).alias("first"))
            .select("first.*")
        ).frame
        forest = forest.unionByName(min_edges.select("road.*"))
        contracted = graph.with_end_values(weak_component_labels(min_edges)).select(
            "src_label", "dst_label", "road"
        )
        previous_graph = graph
        graph = _build_min_edge_graph(contracted.toDF("src", "dst", "road"))
        previous_graph.discard()

    components = weak_components(valid_edges).select(
        F.col("node").alias("node1"), "component"
    )
    labeled_forest = skew_join(forest.distinct(), components, "node1", by=["node2"])
    return labeled_forest.select("node1", "node2", "weight", "component")


def _build_min_edge_graph(edges: DataFrame) -> Graph:
    """Build a graph that keeps only the minimum edge (``road``) per pair of distinct nodes."""
    src, dst = F.col("src"), F.col("dst")
    pair = F.least(src, dst).alias("src"), F.greatest(src, dst).alias("dst")
    return Graph(
        edges.where(src != dst).groupBy(*pair).agg(F.min("road").alias("road"))
    )
