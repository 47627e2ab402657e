"""K-core decomposition by local estimates (Montresor, De Pellegrini and Miorandi, 2013).

A node's estimate starts at its degree and is lowered to the largest k such that k neighbors have
estimates of at least k, until convergence. The algorithm has three phases:

1. Initially most estimates decrease, so all of them are sent over all edges.
2. Each node then caches a histogram (*tally*) of its neighbors' estimates. Only nodes whose estimate
   has since decreased send deltas, and only the neighbors they dropped below are recomputed.
3. Once the only decreases are from 2 to 1, all that remains is to prune the trees attached to the
   graph. Each chain is removed as a whole, so tree depth has little effect on the cost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weftline.operators.graph.components import weak_component_labels
from weftline.operators.graph.edges import symmetric_links
from weftline.operators.graph.layout import Graph, TransitionTable
from weftline.operators.skew import skew_join
from weftline.settings import ITERATIONS_PER_JOB
from weftline.sources.scratch import MaterializedTable, materialize


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return ``(node, n_neighbors, core)`` for every node.

    ``core`` is the largest k for which the node is in a subgraph of minimum degree k. Direction,
    duplicate edges and self-loops are ignored, and edges with a null endpoint are skipped.
    """
    graph = Graph(symmetric_links(edges))
    n_neighbors = F.count_if(F.col("src") != F.col("dst")).alias("n_neighbors")
    degrees = materialize(
        graph.edges.groupBy(F.col("src").alias("node")).agg(n_neighbors)
    ).frame
    with graph.walk() as walk:
        estimates, max_lowered = _update_all_estimates(
            walk, degrees.toDF("node", "core")
        )
        while max_lowered > 2:
            estimates, max_lowered = _update_estimates_incrementally(
                walk, estimates, budget=graph.n_edges
            )

    cores = estimates.frame.select("node", "core")
    core = F.col("core")
    if max_lowered:
        cores = cores.join(_find_two_core_nodes(graph, cores), "node", "left")
        core = F.when((core == 2) & F.col("off_trees").isNull(), 1).otherwise(core)
    graph.discard()
    return degrees.join(cores, "node").select(
        *degrees.columns, core.cast("int").alias("core")
    )


def _update_all_estimates(
    walk: TransitionTable, estimates: DataFrame
) -> tuple[MaterializedTable, int]:
    """Run one job of iterations over all edges.

    Returns the new estimates and the highest estimate that the last iteration lowered.
    """
    highest_first = Window.partitionBy("node").orderBy(F.desc("core"))
    cumulative_votes = F.sum("votes").over(
        highest_first.rowsBetween(Window.unboundedPreceding, 0)
    )
    for _ in range(ITERATIONS_PER_JOB.of(estimates.sparkSession)):
        estimates = (
            _send_to_neighbors(walk, estimates, "core")
            .withColumn("core", F.least("core", cumulative_votes))
            .groupBy("node")
            .agg(F.max("earlier").alias("earlier"), F.max("core").alias("core"))
        )
    checkpoint = materialize(estimates, fell_from=_max_lowered_estimate())
    return checkpoint, checkpoint.metrics["fell_from"]


def _update_estimates_incrementally(
    walk: TransitionTable, estimates: MaterializedTable, budget: int
) -> tuple[MaterializedTable, int]:
    """Like ``_update_all_estimates``, but compute the tallies once and then send only deltas.

    Deltas accumulate, so this returns once they have been sent over ``budget`` edges in total.
    """
    tallies = _tallies(_send_to_neighbors(walk, estimates.frame, "core"), core=1)
    tallies = tallies.withColumnsRenamed({"earlier": "counted_as", "tally": "counted"})
    tallies = walk.cache(tallies.sortWithinPartitions("node"))
    upper_bounds = tallies.select("node", F.col("counted_as").alias("ceiling")).hint(
        "merge"
    )
    state_cols = "node", "n_votes", "counted_as"
    has_decreased = F.col("core") < F.col("counted_as")
    previous_estimate = F.coalesce("earlier", "counted_as").alias("earlier")

    changed = tallies.select(*state_cols, _h_index(F.col("counted"))).where(
        has_decreased
    )
    checkpoint = None
    n_steps = ITERATIONS_PER_JOB.of(tallies.sparkSession)
    while checkpoint is None or (checkpoint.metrics["fell_from"] > 2 and budget > 0):
        for _ in range(n_steps):
            messages = _send_to_neighbors(walk, changed, "core", "counted_as").join(
                upper_bounds, "node"
            )
            # A neighbor whose estimate is still at least the node's own cannot change its h-index.
            messages = messages.where(F.col("core") < F.col("ceiling"))
            deltas = _tallies(messages, core=1, counted_as=-1).drop("n_votes")
            affected = deltas.join(tallies.hint("merge"), "node")
            changed = affected.select(
                *state_cols, previous_estimate, _h_index(F.concat("counted", "tally"))
            )
            changed = changed.where(has_decreased)
        previous_checkpoint = checkpoint
        checkpoint = materialize(
            changed, fell_from=_max_lowered_estimate(), n_votes=F.sum("n_votes")
        )
        if previous_checkpoint:
            previous_checkpoint.discard()
        changed = checkpoint.frame
        budget -= n_steps * (checkpoint.metrics["n_votes"] or 0)

    combined = estimates.frame.select("node", "core").union(
        changed.select("node", "core")
    )
    updated_estimates = materialize(
        combined.groupBy("node").agg(F.min("core").alias("core"))
    )
    tallies.unpersist()
    estimates.discard()
    checkpoint.discard()
    return updated_estimates, checkpoint.metrics["fell_from"]


def _send_to_neighbors(
    walk: TransitionTable, senders: DataFrame, *value_cols: str
) -> DataFrame:
    """Return messages from ``senders`` as ``(node, *value_cols, votes, earlier)``, keyed by receiver.

    Each sender also receives a zero-vote row with its own ``core`` in ``earlier``. If the graph has
    hubs, messages with equal values are pre-aggregated so that the hubs receive few rows.
    """
    votes = (F.col("node") != F.col("dst")).cast("long").alias("votes")
    own_estimate = F.when(F.col("stay"), F.col("core")).alias("earlier")
    messages = (
        walk.follow(senders)
        .select("dst", *value_cols, votes, own_estimate)
        .withColumnRenamed("dst", "node")
    )
    if walk.hubs:
        aggregates = F.sum("votes").alias("votes"), F.max("earlier").alias("earlier")
        messages = walk.gather(messages, *value_cols).agg(*aggregates)
    return messages.repartition(walk.n_partitions, "node")


def _tallies(delivered: DataFrame, **votes: int) -> DataFrame:
    """Aggregate the ``delivered`` messages into ``(node, tally, n_votes, earlier)`` per receiver.

    ``votes`` maps each column name to the number of votes a sender adds for that column's value.
    """
    weighted_votes = [
        F.struct(F.col(name).alias("level"), (weight * F.col("votes")).alias("votes"))
        for name, weight in votes.items()
    ]
    entry = F.struct((-F.col("level")).alias("depth"), "votes")
    previous_estimate = F.max("earlier").alias("earlier")
    return (
        delivered.select("node", "earlier", F.inline(F.array(*weighted_votes)))
        .groupBy("node", "level")
        .agg(F.sum("votes").alias("votes"), previous_estimate)
        .groupBy("node")
        .agg(
            F.collect_list(entry).alias("tally"),
            F.sum("votes").alias("n_votes"),
            previous_estimate,
        )
    )


def _h_index(tally: Column) -> Column:
    """Return the h-index as ``core``: the largest k with at least k votes for levels of k or more.

    Entries sort by descending level, with retractions (negative votes) first within a level.
    """

    def accumulate(acc: Column, entry: Column) -> Column:
        votes = acc["votes"] + entry["votes"]
        best = F.greatest(acc["best"], F.least(-entry["depth"], votes))
        return F.struct(votes.alias("votes"), best.alias("best"))

    initial = F.struct(F.lit(0), F.lit(0)).cast("struct<votes: long, best: long>")
    return F.aggregate(F.sort_array(tally), initial, accumulate)["best"].alias("core")


def _max_lowered_estimate() -> Column:
    return F.zeroifnull(
        F.max(F.when(F.col("core") < F.col("earlier"), F.col("earlier")))
    )


def _find_two_core_nodes(graph: Graph, estimates: DataFrame) -> DataFrame:
    """Return ``(node, off_trees)`` for nodes with estimate 2 that are on a cycle or between cycles.

    Each round removes every chain that ends in a leaf, which at least halves the number of leaves.
    """
    src = F.col("src")
    dst = F.col("dst")
    n_links = F.col("n_links")
    is_candidate = (src != dst) & (F.col("src_core") == 2) & (F.col("dst_core") >= 2)
    links = materialize(
        graph.with_end_values(estimates).where(is_candidate).select(src, dst)
    )
    neighborhood = F.array(src, F.min(dst), F.max(dst)).alias("beside")
    while True:
        nodes = links.frame.groupBy(src).agg(
            F.count("*").alias("n_links"), neighborhood
        )
        chain_nodes = materialize(
            nodes.where(n_links <= 2), n_tips=F.count_if(n_links == 1)
        )
        if not chain_nodes.metrics["n_tips"]:
            return nodes.select(src.alias("node"), F.lit(True).alias("off_trees"))

        chains = chain_nodes.frame.select(src, F.explode("beside").alias("dst"))
        members = chain_nodes.frame.select(src.alias("dst"))
        chains = weak_component_labels(
            graph.hubs.join(chains, members, "dst", "left_semi", by=["src"])
        )
        leaves = chain_nodes.frame.where(n_links == 1).select(src.alias("node"))
        dangling_chains = chains.join(leaves, "node").select("label")
        pruned_nodes = skew_join(
            chains, dangling_chains, "label", "left_semi", by=["node"]
        ).select("node")
        remaining = graph.hubs.join(
            links.frame, pruned_nodes.toDF("src"), "src", "left_anti", by=["dst"]
        )
        remaining = materialize(
            graph.hubs.join(
                remaining, pruned_nodes.toDF("dst"), "dst", "left_anti", by=["src"]
            )
        )
        links.discard()
        chain_nodes.discard()
        links = remaining
