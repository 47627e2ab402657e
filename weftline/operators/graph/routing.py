"""Route planning reports built on shortest paths.

``depots`` has one row per depot in a ``node`` column. A depot's distance to itself is zero, even if
it has no edges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftline.functions.numbers import integer_divide
from weftline.functions.text import array_to_string
from weftline.operators.graph.paths import (
    including_nodes,
    nearest_origin,
    paths_from_each,
)
from weftline.operators.graph.trees import subtree_sizes
from weftline.operators.graph.trips import routes_between
from weftline.operators.ranking import global_rank
from weftline.operators.skew import HotKeys, skew_join


def nearest_depot(edges: DataFrame, depots: DataFrame) -> DataFrame:
    """Return ``(node, depot, dist)`` for the depot with the shortest path to each node."""
    nearest = nearest_origin(including_nodes(edges, depots), depots)
    return nearest.withColumnRenamed("origin", "depot")


def distance_matrix(edges: DataFrame, depots: DataFrame) -> DataFrame:
    """Return ``(from_depot, to_depot, dist, hops)`` per ordered pair, with nulls if unreachable."""
    indexed_depots = global_rank(depots.select("node"), ["node"], "number")
    n_depots = indexed_depots.count()
    pair_id = F.col("id")
    pairs = depots.sparkSession.range(n_depots**2).select(
        integer_divide(pair_id, F.lit(n_depots)).alias("row"),
        (pair_id % n_depots).alias("column"),
    )
    pairs = pairs.join(indexed_depots.toDF("from_depot", "row"), "row")
    pairs = pairs.join(indexed_depots.toDF("to_depot", "column"), "column").drop(
        "row", "column"
    )
    distances = paths_from_each(including_nodes(edges, depots), depots, ends=depots)
    distances = distances.withColumnsRenamed(
        {"origin": "from_depot", "node": "to_depot"}
    )
    return pairs.join(distances, ["from_depot", "to_depot"], "left")


def service_areas(
    edges: DataFrame, depots: DataFrame, budgets: Sequence[float]
) -> DataFrame:
    """Return ``(depot, budget, n_nodes, avg_dist)`` for the nodes within each distance budget."""
    return (
        paths_from_each(including_nodes(edges, depots), depots)
        .withColumn("budget", F.explode(F.lit(sorted(set(budgets)))))
        .where(F.col("dist") <= F.col("budget"))
        .groupBy(F.col("origin").alias("depot"), "budget")
        .agg(F.count("*").alias("n_nodes"), F.avg("dist").alias("avg_dist"))
    )


def requested_routes(edges: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``(request_id, dist, hops, route)`` from each request's ``depot`` to its ``pickup``.

    Runs one search per distinct depot, regardless of how many requests share it. The values are
    null if either node is missing from the graph or no route connects them.
    """
    trips = requests.select("request_id", "depot", "pickup").toDF(
        "request_id", "origin", "node"
    )
    routes = routes_between(edges, trips)
    routed_trips = skew_join(
        trips, routes, ["node", "origin"], "left", by=["request_id"]
    )
    return routed_trips.select("request_id", "dist", "hops", "route")


def landmark_estimates(
    edges: DataFrame, depots: DataFrame, requests: DataFrame
) -> DataFrame:
    """Estimate the distance from ``pickup`` to ``dropoff`` via the best depot.

    Returns ``(request_id, estimate, via_depot)``. The estimate is an upper bound on the true cost,
    and takes two searches per depot instead of one per pickup. It is null if no depot has both a
    path from the pickup and a path to the dropoff.
    """
    trips = requests.select("request_id", "pickup", "dropoff").dropna()
    stops = trips.select(F.explode(F.array("pickup", "dropoff")).alias("node"))
    legs = paths_from_each(
        including_nodes(edges, depots), depots, ends=stops, two_way=True
    )
    is_backward = F.col("backward")
    inbound = legs.where(is_backward).select("node", "origin", "dist")
    outbound = legs.where(~is_backward).select("node", "origin", "dist")

    to_depot = skew_join(
        trips,
        inbound.toDF("pickup", "via_depot", "inbound"),
        "pickup",
        by=["request_id"],
    )
    complete_trips = HotKeys.find(trips, "dropoff").join(
        to_depot,
        outbound.toDF("dropoff", "via_depot", "outbound"),
        ["dropoff", "via_depot"],
        by=["request_id"],
    )
    candidate = F.struct(
        (F.col("inbound") + F.col("outbound")).alias("estimate"), "via_depot"
    )
    best = complete_trips.groupBy("request_id").agg(F.min(candidate).alias("best"))
    return requests.join(best, "request_id", "left").select("request_id", "best.*")


def format_routes(routes: DataFrame) -> DataFrame:
    """Return ``(node, dist, route)`` for reachable nodes, with routes formatted as ``a->b->c``."""
    reachable = routes.where(F.col("dist").isNotNull())
    return reachable.select(
        "node", "dist", array_to_string("route", "->").alias("route")
    )


def edge_load(routes: DataFrame) -> DataFrame:
    """Count the ``route`` arrays that traverse each edge, as ``(src, dst, n_routes)``."""
    n_hops = F.size("route") - 1
    route_edges = F.arrays_zip(F.slice("route", 1, n_hops), F.slice("route", 2, n_hops))
    return (
        routes.select(F.inline(route_edges).alias("src", "dst"))
        .groupBy("src", "dst")
        .agg(F.count("*").alias("n_routes"))
    )


def tree_edge_load(tree: DataFrame) -> DataFrame:
    """Compute ``edge_load`` for all routes of a ``(node, parent)`` tree without building them."""
    subtrees = subtree_sizes(tree.select("node", "parent")).where(
        F.col("parent").isNotNull()
    )
    return subtrees.select("parent", "node", "size").toDF("src", "dst", "n_routes")
