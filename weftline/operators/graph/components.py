"""Connected components.

Results are ``(node, component, component_size)`` for every node that appears in an edge. A component
is identified by its smallest node ID.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftline.operators.graph.edges import reversed_edges, symmetric_links
from weftline.operators.graph.layout import (
    Graph,
    explode_directions,
    pivot_directions,
    sized_links,
)
from weftline.operators.graph.search import Label, Search
from weftline.operators.skew import HotKeys, skew_join
from weftline.settings import ITERATIONS_BEFORE_SHORTCUTTING
from weftline.sources.scratch import materialize

# A high-diameter graph is reduced again if the last reduction kept at most this fraction of its nodes.
CONTRACTION_THRESHOLD = 0.75


def labels_to_components(labels: DataFrame) -> DataFrame:
    """Convert ``(node, label)`` rows to a component table. ``labels`` is read twice."""
    components = materialize(
        labels.groupBy("label").agg(
            F.min("node").alias("component"), F.count("*").alias("component_size")
        ),
        largest=F.max("component_size"),
    )
    hot_labels = HotKeys.from_counts(components, "label", "component_size")
    return hot_labels.join(labels, components.frame, "label", by=["node"]).drop("label")


def compose_labels(labels: DataFrame, label_mapping: DataFrame) -> DataFrame:
    """Remap ``(node, label)`` rows using a second such table whose nodes are the first's labels."""
    label_mapping = label_mapping.select(
        F.col("node").alias("label"), F.col("label").alias("merged")
    )
    joined = skew_join(labels, label_mapping, "label", "left", by=["node"])
    return materialize(
        joined.select("node", F.coalesce("merged", "label").alias("label"))
    ).frame


def random_priority(attempt: int) -> Column:
    """Return a pseudo-random node priority. Hashing one 64-bit value is injective, so none tie."""
    return F.xxhash64(F.lit(attempt), F.col("node").cast("long"))


def weak_component_labels(edges: DataFrame) -> DataFrame:
    """Return ``(node, label)``, where the label is a representative node of the weak component.

    Each node is labeled with the node that has the lowest priority value within a few hops. Nodes
    that share a label are then contracted, and the smaller graph is labeled recursively. Priorities
    are random, so each level shrinks the graph by a constant factor, and even a long chain needs
    only a few levels.
    """
    return _label_and_contract(Graph(symmetric_links(edges)), level=0)


def _label_and_contract(graph: Graph, level: int) -> DataFrame:
    seeds = graph.nodes.select(
        "node", random_priority(level).alias("lot"), F.col("node").alias("label")
    )
    min_priority_label = Label(
        rank={"lot": F.col("lot")}, carried={"label": F.col("label")}
    )
    with graph.walk() as walk:
        search = Search(walk, seeds, min_priority_label)
        search.advance()
    labels = search.labels().select("node", "label")
    if search.settled:
        graph.discard()
        return labels
    relabeled_edges = (
        graph.with_end_values(labels)
        .select("src_label", "dst_label")
        .toDF("src", "dst")
    )
    contracted = Graph(relabeled_edges.where(F.col("src") != F.col("dst")).distinct())
    graph.discard()
    if not contracted.n_edges:
        return labels
    return compose_labels(
        graph.sized(labels), _label_and_contract(contracted, level + 1)
    )


def weak_components(edges: DataFrame, n_edges: int | None = None) -> DataFrame:
    """Compute the weakly connected components, ignoring edge direction.

    Tasks are sized by the edge count. Passing it as ``n_edges`` saves a pass over the edges.
    """
    return labels_to_components(weak_component_labels(sized_links(edges, n_edges)))


def _fill_missing_labels(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``(node, label)`` for all ``nodes``, defaulting a missing label to the node's own ID."""
    labeled = nodes.join(labels, "node", "left")
    return materialize(
        labeled.select("node", F.coalesce("label", "node").alias("label"))
    ).frame


class _GraphReduction:
    """Reduces a graph to a ``smaller`` one from which its strong components can be recovered.

    Mutually linked nodes are contracted. Sources and sinks cannot be on a cycle and are removed.
    A *chain* of nodes with in-degree and out-degree 1 is replaced by an edge between its endpoints.
    """

    def __init__(self, graph: Graph):
        not_self_loop = F.col("src") != F.col("dst")
        links = sized_links(graph.edges, graph.n_edges).where(not_self_loop)
        mutual_links = links.join(reversed_edges(links), ["src", "dst"], "left_semi")
        self._groups = _fill_missing_labels(
            graph.sized(graph.nodes), weak_component_labels(mutual_links)
        )
        relabeled_edges = graph.with_end_values(self._groups).select(
            "src_label", "dst_label"
        )
        contracted = Graph(
            relabeled_edges.toDF("src", "dst").where(not_self_loop).distinct()
        )

        node_flags = contracted.nodes.select(
            "node",
            ((F.col("in_degree") == 1) & (F.col("out_degree") == 1)).alias("chained"),
            (F.least("in_degree", "out_degree") > 0).alias("passable"),
        )
        edges = materialize(contracted.with_end_values(node_flags)).frame
        src_chained = F.col("src_chained")
        dst_chained = F.col("dst_chained")
        chains = _fill_missing_labels(
            node_flags.where("chained"),
            weak_component_labels(edges.where(src_chained & dst_chained)),
        )
        self._chains = chains.toDF("node", "chain")

        columns = ["src", "src_passable", "dst", "dst_passable"]
        chain_heads = edges.where(~src_chained & dst_chained).select(
            F.col("dst").alias("node"), *columns[:2]
        )
        chain_tails = edges.where(src_chained & ~dst_chained).select(
            F.col("src").alias("node"), *columns[2:]
        )
        self._shortcuts = materialize(
            self._chains.join(chain_heads, "node", "left")
            .join(chain_tails, "node", "left")
            .groupBy("chain")
            .agg(*(F.max(name).alias(name) for name in columns))
        ).frame
        reduced_edges = (
            edges.where(~src_chained & ~dst_chained)
            .select(*columns)
            .union(self._shortcuts.drop("chain"))
        )
        reduced_edges = reduced_edges.where(
            F.col("src_passable") & F.col("dst_passable") & not_self_loop
        )
        self.smaller = Graph(reduced_edges.select("src", "dst").distinct())
        contracted.discard()

    def labels(self, reduced_labels: DataFrame) -> DataFrame:
        """Map the labels of the reduced graph back to ``(node, label)`` rows for the original.

        A chain belongs to the component that contains both its endpoints. A chain without endpoints
        is an isolated cycle.
        """
        shortcuts = self._shortcuts
        for end in ("src", "dst"):
            endpoint_labels = reduced_labels.toDF(end, f"{end}_label")
            shortcuts = skew_join(shortcuts, endpoint_labels, end, "left", by=["chain"])
        src_label, dst_label = (
            F.coalesce(f"{end}_label", end, "chain") for end in ("src", "dst")
        )
        cyclic_chains = shortcuts.where(src_label == dst_label).select(
            "chain", src_label.alias("label")
        )
        members = skew_join(
            self._chains, materialize(cyclic_chains).frame, "chain", by=["node"]
        )
        return compose_labels(
            self._groups, reduced_labels.union(members.select("node", "label"))
        )


def _find_pivots(graph: Graph, attempt: int, max_steps: float) -> DataFrame | None:
    """Find each node's pivots: its top-ranked ancestor (``above``) and descendant (``below``).

    High-degree nodes rank first, since they are the most likely to be in a large component.
    Returns None if the search does not converge within ``max_steps``.
    """
    min_degree = F.least("in_degree", "out_degree")
    seeds = graph.nodes.select(
        "node",
        (-F.ceil(F.log2(min_degree + 1))).alias("tier"),
        random_priority(attempt).alias("lot"),
        F.col("node").alias("leader"),
    )
    label = Label(
        rank={"tier": F.col("tier"), "lot": F.col("lot")},
        carried={"leader": F.col("leader")},
    )
    with graph.walk(two_way=True) as walk:
        search = Search(walk, explode_directions(seeds), label)
        while not search.settled and search.steps < max_steps:
            search.advance(max_steps - search.steps)
    if not search.settled:
        return None
    return materialize(
        pivot_directions(graph.sized(search.labels()), "leader", "above", "below")
    ).frame


def _strong_component_labels(
    input_graph: Graph, attempts: Iterator[int], *, reduced: bool = False
) -> DataFrame:
    """Return ``(node, label)``, labeling by a node of the same component. Singletons may be omitted.

    A node whose two pivots are the same node is in that node's component. All nodes of a component
    share both pivots, so edges between nodes with different pivots are removed, and the remaining
    subgraphs are searched again in parallel until no edges are left.
    """
    is_resolved = F.col("above") == F.col("below")
    is_unresolved_edge = (
        (F.col("src_above") == F.col("dst_above"))
        & (F.col("src_below") == F.col("dst_below"))
        & (F.col("src_above") != F.col("src_below"))
        & (F.col("src") != F.col("dst"))
    )
    graph = input_graph
    labels = input_graph.nodes.select("node", F.col("node").alias("label")).limit(0)
    steps_before_reduction = ITERATIONS_BEFORE_SHORTCUTTING.of(labels.sparkSession)
    while graph.n_edges:
        max_steps = (
            math.inf if reduced and graph is input_graph else steps_before_reduction
        )
        pivots = _find_pivots(graph, next(attempts), max_steps)
        if pivots is None:
            return labels.union(_labels_by_reduction(graph, attempts))
        labels = labels.union(pivots.where(is_resolved).select("node", "above"))
        previous_graph = graph
        graph = Graph(
            graph.with_end_values(pivots).where(is_unresolved_edge).select("src", "dst")
        )
        if previous_graph is not input_graph:
            previous_graph.discard()
    return labels


def _labels_by_reduction(graph: Graph, attempts: Iterator[int]) -> DataFrame:
    reduction = _GraphReduction(graph)
    reduced_graph = reduction.smaller
    if 0 < reduced_graph.n_nodes <= CONTRACTION_THRESHOLD * graph.n_nodes:
        return reduction.labels(_labels_by_reduction(reduced_graph, attempts))
    return reduction.labels(
        _strong_component_labels(reduced_graph, attempts, reduced=True)
    )


def strong_components(edges: DataFrame) -> DataFrame:
    """Compute the strongly connected components: groups of mutually reachable nodes.

    If the graph turns out to have a high diameter, its chains, isolated cycles and trees are removed
    first, in a number of jobs that is logarithmic in their size.
    """
    graph = Graph(sized_links(edges).distinct())
    return labels_to_components(
        _fill_missing_labels(
            graph.sized(graph.nodes), _strong_component_labels(graph, count())
        )
    )
