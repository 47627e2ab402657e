"""Bridges and articulation points without a depth-first search (Tarjan and Vishkin, 1985).

The algorithm works on any spanning forest. Its Euler tour maps each subtree to an interval, and a
subtree is connected only through its parent edge if no other edge leaves that interval. Each phase
takes a logarithmic number of jobs, regardless of the length of the graph's chains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftline.operators.graph.components import random_priority, weak_component_labels
from weftline.operators.graph.edges import is_valid_edge, symmetric_links
from weftline.operators.graph.layout import Graph
from weftline.operators.graph.search import Label, Search
from weftline.operators.graph.trees import (
    build_euler_tour,
    fold_paths,
    fold_subtrees,
    in_subtree,
    topmost,
)
from weftline.operators.skew import skew_join
from weftline.sources.scratch import materialize

# Number of search steps before each tree of the spanning forest is contracted into a single node.
STEPS_PER_LEVEL = 16


def failure_points(edges: DataFrame) -> DataFrame:
    """Return ``(kind, node1, node2, component, n_parts, n_cut_off)`` per bridge or articulation point.

    Direction and weight are ignored, parallel edges count as one, and self-loops and invalid edges
    are skipped. ``kind`` is ``road`` for a bridge, with its endpoints in ascending order, or
    ``node`` for an articulation point, with that node in both columns. ``component`` is the smallest
    node in the connected component. Removal splits the component into ``n_parts`` parts, with
    ``n_cut_off`` nodes outside a single largest part; a removed node belongs to no part.
    """
    graph = Graph(
        symmetric_links(edges.where(is_valid_edge() & (F.col("src") != F.col("dst"))))
    )
    forest = _build_rooted_forest(graph, level=0).withColumn("root", F.col("node"))
    tour = build_euler_tour(forest, root=topmost)
    is_tree_edge = F.equal_null("dst", "src_parent") | F.equal_null("src", "dst_parent")
    non_tree_edges = materialize(
        graph.with_end_values(tour.drop("root")).where(~is_tree_edge)
    ).frame

    neighbor_bounds = non_tree_edges.groupBy("src").agg(
        F.min("dst_enter"), F.max("dst_enter")
    )
    node_bounds = {"low": F.least("low", "enter"), "high": F.greatest("high", "enter")}
    nodes = tour.join(
        neighbor_bounds.toDF("node", "low", "high"), "node", "left"
    ).withColumns(node_bounds)
    nodes = nodes.withColumn("least", F.col("node"))
    nodes = fold_subtrees(nodes, low=F.min, high=F.max, least=F.min)

    candidates = materialize(
        _find_bridges(nodes).unionByName(
            _find_articulation_points(graph, nodes, non_tree_edges)
        )
    ).frame
    components = nodes.where(F.col("parent").isNull()).select("root", "least", "size")
    n_remaining = F.col("size") - (F.col("kind") == "node").cast("long")
    n_above = n_remaining - F.col("n_below")
    return (
        skew_join(candidates, components, "root", by=["node1", "node2"])
        .select(
            *("kind", "node1", "node2"),
            F.col("least").alias("component"),
            (F.col("n_parts_below") + (n_above > 0).cast("long")).alias("n_parts"),
            (n_remaining - F.greatest(n_above, "largest_below")).alias("n_cut_off"),
        )
        .where(F.col("n_parts") > 1)
    )


def _find_bridges(nodes: DataFrame) -> DataFrame:
    """Return the tree edges that are the only edge leaving their subtree."""
    is_bridge = in_subtree("low", "enter", "size") & in_subtree("high", "enter", "size")
    return nodes.where(F.col("parent").isNotNull() & is_bridge).select(
        F.lit("road").alias("kind"),
        F.least("node", "parent").alias("node1"),
        F.greatest("node", "parent").alias("node2"),
        "root",
        F.lit(1).cast("long").alias("n_parts_below"),
        F.col("size").alias("n_below"),
        F.col("size").alias("largest_below"),
    )


def _find_articulation_points(
    graph: Graph, nodes: DataFrame, non_tree_edges: DataFrame
) -> DataFrame:
    """Return the nodes that are the topmost node of a *block* (biconnected component).

    Each node represents the edge to its parent. Two nodes share a block if a non-tree edge joins
    them and neither is an ancestor of the other, or if one is a child whose subtree has an edge
    bypassing the other. Removing a node creates one part for each block rooted at it.
    """
    parents = nodes.select("node", "enter", "size").toDF("parent", "top", "extent")
    within_parent_subtree = in_subtree("low", "top", "extent") & in_subtree(
        "high", "top", "extent"
    )
    bypasses = graph.hubs.join(nodes, parents, "parent", by=["node"]).where(
        ~within_parent_subtree
    )
    cross_edges = non_tree_edges.where(
        F.col("src_enter") + F.col("src_size") <= F.col("dst_enter")
    )
    blocks = weak_component_labels(
        cross_edges.select("src", "dst").union(bypasses.select("node", "parent"))
    )

    size = F.col("head.size")
    return (
        nodes.where(F.col("parent").isNotNull())
        .join(blocks, "node", "left")
        .groupBy(F.coalesce("label", "node").alias("block"), "parent", "root")
        .agg(F.min("enter").alias("enter"), F.sum("size").alias("size"))
        .groupBy("block", "root")
        .agg(F.min(F.struct("enter", "parent", "size")).alias("head"))
        .groupBy(F.col("head.parent").alias("node1"), "root")
        .agg(
            F.count("*").alias("n_parts_below"),
            F.sum(size).alias("n_below"),
            F.max(size).alias("largest_below"),
        )
        .withColumns({"kind": F.lit("node"), "node2": F.col("node1")})
    )


def _build_rooted_forest(graph: Graph, level: int) -> DataFrame:
    """Return a spanning forest of a symmetric graph as ``(node, parent)``, one tree per component.

    A node's parent is the neighbor that propagated the lowest priority value (``lot``) to it. If a
    component still has several trees, each is contracted into a node of a smaller graph, whose own
    spanning forest determines how to connect them.
    """
    null_parent = F.lit(None).cast("long").alias("parent")
    seeds = graph.nodes.select(
        "node", _degree_priority(graph, level).alias("lot"), null_parent
    )
    min_priority_label = Label(
        rank={"lot": F.col("lot")}, carried={"parent": F.col("node")}
    )
    with graph.walk() as walk:
        search = Search(walk, seeds, min_priority_label)
        while not search.settled and search.steps < STEPS_PER_LEVEL:
            search.advance()
    trees = search.labels().select("node", "parent")
    if search.settled:
        return trees

    trees = fold_paths(trees.withColumn("root", F.col("node")), root=topmost)
    contracted = Graph(
        graph.with_end_values(trees.drop("parent"))
        .where(F.col("src_root") != F.col("dst_root"))
        .groupBy("src_root", "dst_root")
        .agg(F.min(F.struct("src", "dst")))
        .toDF("src", "dst", "road")
    )
    contracted_forest = _build_rooted_forest(contracted, level + 1).toDF("src", "dst")
    connecting_edges = contracted.edges.join(contracted_forest, ["src", "dst"])
    return _reroot_and_attach(
        trees.drop("root"), connecting_edges.select("road.*").toDF("node", "hook")
    )


def _degree_priority(graph: Graph, level: int) -> Column:
    """Return random priorities in which the highest-degree node has the lowest value.

    That node is likely to be central, so its tree is shallow, which saves search steps and pointer
    jumps in every fold. XOR with a constant introduces no ties.
    """
    (hub_priority,) = graph.nodes.agg(
        F.max_by(random_priority(level), F.struct("out_degree", "node"))
    ).first()
    return random_priority(level).bitwiseXOR(F.lit((hub_priority or 0) ^ -(2**63)))


def _reroot_and_attach(trees: DataFrame, hooks: DataFrame) -> DataFrame:
    """Make ``hook`` the parent of each ``node`` in ``hooks``, reversing its path to the old root."""
    is_on_reversed_path = F.col("turns")
    hook = F.col("hook")
    marked = trees.join(hooks, "node", "left").withColumn("turns", hook.isNotNull())
    marked = fold_subtrees(marked, turns=F.max)
    return (
        marked.where(~is_on_reversed_path)
        .select("node", "parent")
        .union(
            marked.where(is_on_reversed_path & F.col("parent").isNotNull()).select(
                "parent", "node"
            )
        )
        .union(marked.where(hook.isNotNull()).select("node", hook))
    )
