"""Second-shortest routes and the most critical edge for each node.

The shortest routes from one source form a tree. Closing the tree edge into a node affects only that
node's subtree, which is one interval of an Euler tour. One search per edge, restricted to its
interval, therefore finds every *detour* (replacement path). All edges of a chain between junctions
have the same detours, so only the first is closed. The searches run together, with one fixed-size
label per node and ancestor chain. The second-shortest route must avoid some edge of the shortest,
so it is the node's best detour. Only that detour is reconstructed into a full route.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftline.operators.graph.costs import Network
from weftline.operators.graph.edges import symmetric_links
from weftline.operators.graph.layout import Graph
from weftline.operators.graph.predecessors import (
    RouteSearch,
    with_branch_labels,
    branching_label,
    route_tree,
)
from weftline.operators.graph.trees import (
    build_euler_tour,
    in_subtree,
    reconstruct_routes,
)
from weftline.settings import HOT_KEY_THRESHOLD
from weftline.sources.scratch import MaterializedTable, materialize

# A closure's ID is the Euler tour index of the closed edge's destination, which is never the source.
_NO_CLOSURE = 0


def alternative_routes(edges: DataFrame, source: int | None) -> DataFrame:
    """Return one row per other ``node`` reachable from ``source``, with its minimum cost ``dist``.

    ``alt_route`` is the second-best simple path, ranked as in ``shortest_paths``, and ``alt_dist``
    is its cost; both are null if there is none. ``worst_src`` and ``worst_dst`` identify the edge of
    the best route whose closure increases the cost most, to ``worst_dist``. That cost is null if the
    closure disconnects the node, which ranks as the worst case. Ties go to the earliest edge.
    """
    network = Network(edges)
    costs = network.costs
    tour = build_euler_tour(route_tree(network, source))
    closures = _closures(tour, _find_closure_candidates(network, tour))
    search = _search_detours(network, tour, closures)
    detours = materialize(search.labels()).frame

    dist = F.col("dist")
    severity = F.struct(dist.isNull(), dist, -F.col("closed"), "worst_src", "worst_dst")
    worst_closures = (
        closures.frame.join(detours, ["node", "closed"], "left")
        .groupBy("node")
        .agg(F.min("least").alias("least"), F.max(severity).alias("worst"))
    )
    sort_key = F.struct(*search.route_order, "closed")
    best_detours = detours.groupBy("node").agg(F.min_by("closed", sort_key))
    routes = _build_detour_routes(tour, detours, best_detours.toDF("node", "closed"))
    return worst_closures.join(routes, "node", "left").select(
        "node",
        costs.rounded(F.col("least")).alias("dist"),
        costs.rounded(dist).alias("alt_dist"),
        F.col("route").alias("alt_route"),
        "worst.worst_src",
        "worst.worst_dst",
        costs.rounded(F.col("worst.dist")).alias("worst_dist"),
    )


def _find_closure_candidates(network: Network, tour: DataFrame) -> DataFrame:
    """Return tour rows whose ``parent`` is the source or does not have exactly two neighbors."""
    tree_edges = tour.where(F.col("parent").isNotNull())
    neighbors = symmetric_links(network.edges.where(F.col("src") != F.col("dst")))
    chain_nodes = (
        neighbors.groupBy(F.col("src").alias("node")).count().where(F.col("count") == 2)
    )
    chain_nodes = chain_nodes.join(tree_edges, "node", "left_semi").select(
        F.col("node").alias("parent")
    )
    return network.hubs.join(
        tree_edges, chain_nodes, "parent", "left_anti", by=["node"]
    )


def _closures(tour: DataFrame, roads: DataFrame) -> MaterializedTable:
    """Pair each edge in ``roads`` with every ``node`` below it, splitting long intervals across tasks."""
    start = F.col("start")
    stride = HOT_KEY_THRESHOLD.of(tour.sparkSession)
    interval_end = F.col("closed") + F.col("n_affected") - 1
    return materialize(
        roads.select("parent", "node", "enter", "size")
        .toDF("worst_src", "worst_dst", "closed", "n_affected")
        .withColumn(
            "start", F.explode(F.sequence("closed", interval_end, F.lit(stride)))
        )
        .repartition("closed", "start")
        .withColumn(
            "enter",
            F.explode(F.sequence(start, F.least(start + stride - 1, interval_end))),
        )
        .join(tour.select("enter", "node", F.col("dist").alias("least")), "enter")
        .drop("enter", "start")
    )


def _search_detours(
    network: Network, tour: DataFrame, closures: MaterializedTable
) -> RouteSearch:
    """Return the completed search for the best route to each ``node`` avoiding the ``closed`` edge.

    A detour enters the affected subtree through another edge, from a node whose own route is
    unaffected, and then stays within the subtree.
    """
    label = replace(
        branching_label(network.costs),
        carried={"n_affected": F.col("n_affected")},
        worthwhile=in_subtree("dst_enter", "closed", "n_affected"),
    )
    graph = Graph(
        network.with_end_values(tour).drop("src_parent", "dst_dist", "dst_hops")
    )
    non_tree_edges = graph.edges.where(F.col("src") != F.col("dst_parent"))
    entry_edges = with_branch_labels(tour, non_tree_edges, network.costs)
    seeds = materialize(
        graph.hubs.join(entry_edges, closures.frame, "node", by=["src"])
        .where(~in_subtree("src_enter", "closed", "n_affected"))
        .groupBy("node", "closed", "n_affected")
        .agg(F.min(F.struct(*label.rank, "parent")).alias("best"))
        .select("node", "closed", "n_affected", "best.*")
    )
    graph.edges = graph.edges.select("src", "dst", "weight", "dst_enter")
    with graph.walk(searches=1 + closures.rows // max(graph.n_nodes, 1)) as walk:
        search = RouteSearch(walk, seeds.frame, label, by=["closed"])
        search.finish()
    return search


def _build_detour_routes(
    tour: DataFrame, detours: DataFrame, selected: DataFrame
) -> DataFrame:
    """Return ``(node, dist, route)`` for the ``selected`` detours, each of which branches off the tree."""

    def composite_key(closure_id: Column, node_col: str) -> Column:
        key = F.struct(F.col(node_col).alias("node"), closure_id.alias("closed"))
        return F.when(F.col(node_col).isNotNull(), key).alias(node_col)

    closed = F.coalesce("closed", F.lit(_NO_CLOSURE))
    is_entry_node = F.col("hops") + F.col("branch.height") == 1
    forest = (
        detours.join(
            selected.withColumn("chosen", F.lit(True)), ["node", "closed"], "left"
        )
        .unionByName(tour, allowMissingColumns=True)
        .select(
            composite_key(closed, "node"),
            composite_key(
                F.when(is_entry_node, _NO_CLOSURE).otherwise(closed), "parent"
            ),
            *("dist", "hops", "chosen"),
        )
    )
    routes = reconstruct_routes(
        forest, stop="node.node", wanted=F.col("chosen").isNotNull()
    )
    return routes.select("node.node", "dist", "route")
