"""Shortest paths between given pairs of nodes, without building a route for every node."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftline.operators.graph.costs import Network, seed_routes
from weftline.operators.graph.predecessors import route_trees
from weftline.operators.graph.trees import reconstruct_routes
from weftline.sources.scratch import materialize


def routes_between(edges: DataFrame, trips: DataFrame) -> DataFrame:
    """Return ``(origin, node, dist, hops, route)`` per distinct ``(origin, node)`` in ``trips``.

    Routes are chosen as in ``shortest_paths``, and trips with no route are omitted. A negative
    cycle reachable from any origin raises ``NegativeCycleError``, regardless of the destinations.
    The searches run together and produce one shortest-path tree per origin, from which only the
    requested routes are reconstructed.
    """
    network = Network(edges)
    trips = materialize(trips.select("origin", "node").distinct()).frame
    origins = materialize(trips.select(F.col("origin").alias("node")).distinct())
    seeds = seed_routes(origins.frame, network.costs.zero())
    labels = route_trees(network, seeds, by=["origin"], searches=origins.rows)

    def build_node_key(node_col: str) -> Column:
        key = F.struct("origin", F.col(node_col).alias("node"))
        return F.when(F.col(node_col).isNotNull(), key).alias(node_col)

    flagged = labels.join(
        trips.withColumn("end", F.lit(True)), ["node", "origin"], "left"
    )
    forest = flagged.select(
        build_node_key("node"), build_node_key("parent"), "dist", "hops", "end"
    )
    routes = reconstruct_routes(
        forest, stop="node.node", wanted=F.col("end").isNotNull()
    )
    network.discard()
    return network.rounded(routes).select("node.*", "dist", "hops", "route")
