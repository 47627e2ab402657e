"""Metrics for unweighted link graphs. Duplicate links are counted once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftline.functions.numbers import integer_divide, single_bit
from weftline.operators.graph.chains import Shortcuts
from weftline.operators.graph.costs import Network, distance_label
from weftline.operators.graph.edges import non_null_links, undirected_links
from weftline.operators.graph.layout import Graph, explode_directions, pivot_directions
from weftline.operators.graph.search import Label, Search
from weftline.settings import ITERATIONS_BEFORE_SHORTCUTTING
from weftline.sources.scratch import materialize

# Limits on the hub sketches that ``approx_reach_counts`` embeds in its query plan.
MAX_HUBS = 256
MAX_HUB_BYTES = 2**20


def hop_distances(edges: DataFrame, start: int | None = None) -> DataFrame:
    """Return ``(node, hops_from, hops_to)``: each node's minimum hop count from and to ``start``.

    A count is null if no route exists. ``start`` defaults to the smallest node. Deep searches
    traverse each chain of pages, such as a long paginated archive, in a single step.
    """
    graph = Graph(non_null_links(edges).distinct())
    is_start = F.col("node") == F.lit(graph.first_node if start is None else start)
    seeds = graph.nodes.where(is_start).select("node", F.lit(0).alias("hops"))
    max_steps = ITERATIONS_BEFORE_SHORTCUTTING.of(edges.sparkSession)
    with graph.walk(two_way=True) as walk:
        search = Search(
            walk, explode_directions(seeds), Label({"hops": F.col("hops") + 1})
        )
        while not search.settled and search.steps < max_steps:
            search.advance(max_steps - search.steps)
        reached = (
            search.labels()
            if search.settled
            else _finish_with_shortcuts(search, graph, seeds)
        )
    with_unreached = reached.unionByName(
        graph.nodes.select("node"), allowMissingColumns=True
    )
    return pivot_directions(
        with_unreached, "hops", forward="hops_from", backward="hops_to"
    )


def _finish_with_shortcuts(search: Search, graph: Graph, seeds: DataFrame) -> DataFrame:
    network = Network(graph.edges.withColumn("weight", F.lit(1.0)))
    shortcuts = Shortcuts(network, seeds)
    if not shortcuts.save_steps():
        return search.finish()
    reached = search.labels().withColumn("dist", F.col("hops").cast("double"))
    reached = reached.withColumn("dist", network.costs.of("dist"))
    return shortcuts.settle(reached, distance_label(network.costs))


def pagerank(
    edges: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return ``(node, score)`` after a fixed number of iterations from uniform scores.

    Scores sum to 1. Dangling nodes (those with no outgoing links) distribute their score across all
    nodes. Their total is collected while an iteration is written, so each iteration is one job.
    """
    graph = Graph(non_null_links(edges).distinct())
    n_nodes = max(graph.n_nodes, 1)
    stay = F.col("stay")
    out_degree = F.col("out_degree")
    score = F.col("score")
    incoming_score = F.sum(F.when(stay, 0.0).otherwise(score / out_degree))
    node_out_degree = F.max(F.when(stay, out_degree)).alias("out_degree")
    dangling_mass_agg = F.coalesce(F.sum(F.when(out_degree == 0, score)), F.lit(0.0))

    scores = graph.nodes.select("node", "out_degree", F.lit(1 / n_nodes).alias("score"))
    dangling_mass = graph.n_dead_ends / n_nodes
    previous = None
    with graph.walk() as walk:
        for _ in range(iterations):
            base_score = (1 - damping + damping * dangling_mass) / n_nodes
            current = materialize(
                walk.follow(scores)
                .groupBy(F.col("dst").alias("node"))
                .agg(
                    node_out_degree,
                    (base_score + damping * incoming_score).alias("score"),
                ),
                stranded=dangling_mass_agg,
            )
            if previous:
                previous.discard()
            scores, dangling_mass, previous = (
                current.frame,
                current.metrics["stranded"],
                current,
            )
    return scores.select("node", "score")


def approx_reach_counts(
    edges: DataFrame, max_hops: int, precision: int = 10
) -> DataFrame:
    """Return ``(node, n_reached)``: the estimated node count within ``max_hops``, including itself.

    Each node merges the HyperLogLog sketches of the nodes it links to, once per hop, so
    neighborhoods are never enumerated (Boldi, Rosa and Vigna, "HyperANF", 2011). The standard error
    is ``1.04 / sqrt(2 ** precision)``, or 3% by default.

    A *hub* has a full-size sketch that would be shuffled through much of the graph. It is propagated
    as a single bit instead, and its sketch is merged in once per node at the end.
    """
    if max_hops < 1:
        raise ValueError(f"max_hops must be at least 1, not {max_hops}")
    graph = Graph(non_null_links(edges).distinct())
    transitions = graph.edges.unionByName(
        graph.nodes.select("node", "node").toDF("src", "dst")
    )
    hubs = _find_hubs(graph, precision)
    is_hub = F.col("src").isin(hubs)
    neighbor_sketch = F.hll_sketch_agg("dst", precision).alias("sketch")
    hub_sketches = dict(
        transitions.where(is_hub).groupBy("src").agg(neighbor_sketch).collect()
    )
    hubs_by_mask = {
        f"portals{offset}": hubs[offset : offset + 64]
        for offset in range(0, len(hubs), 64)
    }

    initial_transitions = transitions.where(~is_hub | (F.col("src") == F.col("dst")))
    sketches = initial_transitions.groupBy("src").agg(neighbor_sketch)
    for mask_col, members in hubs_by_mask.items():
        position = F.array_position(F.lit(members), F.col("src"))
        sketches = sketches.withColumn(
            mask_col, F.when(position > 0, single_bit(position - 1)).otherwise(0)
        )
    merge_aggs = [
        F.hll_union_agg("sketch").alias("sketch"),
        *(F.bit_or(c).alias(c) for c in hubs_by_mask),
    ]
    for _ in range(max_hops - 1):
        propagated = graph.hubs.join(
            transitions, sketches.withColumnRenamed("src", "dst"), "dst", by=["src"]
        )
        sketches = propagated.groupBy("src").agg(*merge_aggs)

    sketch = F.col("sketch")
    for mask_col, members in hubs_by_mask.items():
        sketch = _union_selected_sketches(
            sketch, [hub_sketches[hub] for hub in members], F.col(mask_col)
        )
    return sketches.select("src", F.hll_sketch_estimate(sketch)).toDF(
        "node", "n_reached"
    )


def _find_hubs(graph: Graph, precision: int) -> list[int]:
    """Return the top nodes by in-degree among those whose outgoing links need a full-size sketch."""
    max_hubs = min(MAX_HUBS, MAX_HUB_BYTES // 2**precision)
    candidates = graph.nodes.where(F.col("out_degree") > 2**precision // 8)
    return [
        row.node
        for row in candidates.orderBy(F.desc("in_degree"), "node").take(max_hubs)
    ]


def _union_selected_sketches(
    sketch: Column, others: list[bytes], bitmask: Column
) -> Column:
    """Union ``sketch`` with each of up to 64 ``others`` whose bit is set in ``bitmask``."""
    selected = F.filter(
        F.array(*map(F.lit, others)), lambda _, bit: F.getbit(bitmask, bit) == 1
    )
    return F.aggregate(selected, sketch, lambda acc, other: F.hll_union(acc, other))


def neighbor_overlap(edges: DataFrame) -> DataFrame:
    """Return ``(node1, node2, n_shared, similarity)`` for each linked pair, ignoring direction.

    ``n_shared`` counts common neighbors, and ``similarity`` is the Jaccard similarity of the two
    neighborhoods. Each link is oriented toward its higher-degree endpoint. A node then has at most
    ``sqrt(2 * links)`` out-neighbors, with hubs having the fewest, and each triangle is found once
    by intersecting two adjacency lists.
    """
    graph = Graph(undirected_links(edges))
    degrees = graph.nodes.select(
        "node", (F.col("in_degree") + F.col("out_degree")).alias("degree")
    )
    src, dst = F.col("src"), F.col("dst")
    is_src_lower = F.col("src_degree") <= F.col("dst_degree")
    oriented_links = materialize(
        graph.with_end_values(degrees).select(
            F.when(is_src_lower, src).otherwise(dst).alias("low"),
            F.when(is_src_lower, dst).otherwise(src).alias("high"),
            (F.col("src_degree") + F.col("dst_degree")).alias("degrees"),
        )
    ).frame

    adjacency = materialize(
        oriented_links.groupBy("low").agg(F.collect_list("high").alias("above_low"))
    ).frame
    triangles = graph.hubs.join(
        adjacency.withColumn("high", F.explode("above_low")),
        adjacency.toDF("high", "above_high"),
        "high",
        by=["low"],
    ).select(
        "low",
        "high",
        F.explode(F.array_intersect("above_low", "above_high")).alias("top"),
    )
    triangle_edges = triangles.select(
        F.stack(F.lit(3), "low", "high", "low", "top", "high", "top").alias(
            "low", "high"
        )
    )

    n_shared = F.count_if(F.col("degrees").isNull())
    return (
        oriented_links.unionByName(triangle_edges, allowMissingColumns=True)
        .groupBy(
            F.least("low", "high").alias("node1"),
            F.greatest("low", "high").alias("node2"),
        )
        .agg(
            n_shared.alias("n_shared"),
            (n_shared / (F.max("degrees") - n_shared)).alias("similarity"),
        )
    )


def clustering_coefficients(edges: DataFrame) -> DataFrame:
    """Return ``(node, n_neighbors, n_triangles, coefficient)`` for each node that has a neighbor.

    The coefficient is the fraction of the node's neighbor pairs that are linked, ignoring direction.
    It is null for a node with a single neighbor.
    """
    n_neighbors = F.count("*")
    closed_wedges = F.sum("n_shared")
    return (
        neighbor_overlap(edges)
        .select(F.explode(F.array("node1", "node2")).alias("node"), "n_shared")
        .groupBy("node")
        .agg(
            n_neighbors.alias("n_neighbors"),
            integer_divide(closed_wedges, F.lit(2)).alias("n_triangles"),
            F.try_divide(closed_wedges, n_neighbors * (n_neighbors - 1.0)).alias(
                "coefficient"
            ),
        )
    )
