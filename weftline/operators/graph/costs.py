"""Bellman-Ford as a ``Search``: its labels, its seeds, and how it notices negative cycles."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftline.errors import NegativeCycleError
from weftline.functions.exact import FixedPoint, digit_counts
from weftline.operators.graph.edges import cheapest_edges
from weftline.operators.graph.layout import Graph
from weftline.operators.graph.search import Label, Search

CYCLE_DETECTION_COLUMNS = ("looped", "anchor", "anchor_dist")

# A search that has not converged after this many steps per node must have hit a negative cycle.
MAX_STEPS_PER_NODE = 4

# Upper bound on route length, since ``hops`` is a 32-bit integer.
_MAX_HOPS = 2**31


class Network(Graph):
    """A graph of the minimum-weight valid edges, with ``weight`` in fixed-point format ``costs``.

    Sums are exact, so rounding cannot make a zero-weight cycle look negative or hide a negative one.
    ``known`` optionally provides a ``dist`` column of earlier results that searches will start from.
    """

    def __init__(self, edges: DataFrame, known: DataFrame | None = None):
        string_weight_edges = cheapest_edges(edges).withColumn(
            "weight", F.col("weight").cast("string")
        )
        super().__init__(string_weight_edges, **digit_counts("weight"))
        digits = [(self.metrics["before"], self.metrics["after"])]
        if known is not None:
            digits.append(known.agg(*digit_counts("dist").values()).first())
        self.costs = FixedPoint.fitting(
            *map(max, zip(*digits, strict=True)), n_terms=_MAX_HOPS
        )
        self.edges = self.edges.withColumn("weight", self.costs.of("weight"))

    def start_at(self, source: int | None) -> DataFrame:
        """Return the seed for a search from ``source``, or no rows if it is not in the graph."""
        source_node = self.nodes.select("node").where(F.col("node") == F.lit(source))
        return seed_routes(source_node, self.costs.zero())

    def rounded(self, labels: DataFrame) -> DataFrame:
        """Return the labels with ``dist`` rounded to the nearest double."""
        return labels.withColumn("dist", self.costs.rounded(F.col("dist")))


def distance_label(costs: FixedPoint) -> Label:
    """Build the label for a search that computes ``dist`` and ``hops``.

    Routes are found in order of hop count and the earlier one wins a tie, so ``hops`` is the
    minimum edge count among the shortest routes.

    To detect negative cycles early without storing the route, a label records its node after
    1, 2, 4, 8, ... edges (Brent's cycle detection). It may revisit that ``anchor`` only at a lower
    cost, and is then flagged as ``looped``. A negative cycle must contain a negative edge, so the
    first anchor is set after traversing one. Until then the columns are null and add little overhead.
    """
    dst, hops = F.col("dst"), F.col("hops") + 1
    dist = costs.add(F.col("dist"), F.col("weight"))
    anchor = F.col("anchor")
    anchor_dist = F.col("anchor_dist")
    is_negative_edge = F.col("weight") < costs.zero()
    revisits_anchor = dst.eqNullSafe(anchor)
    updates_anchor = F.when(anchor.isNull(), is_negative_edge).otherwise(
        F.bit_count(hops) == 1
    )
    return Label(
        rank={"dist": dist},
        carried={
            "hops": hops,
            "looped": F.col("looped") | revisits_anchor,
            "anchor": F.when(updates_anchor, dst).otherwise(anchor),
            "anchor_dist": F.when(updates_anchor, dist).otherwise(anchor_dist),
        },
        worthwhile=~revisits_anchor | (dist < anchor_dist),
    )


def tie_broken_label(costs: FixedPoint, **tie_break: Column) -> Label:
    """Extend ``distance_label`` with a tie-breaker for routes of equal cost and hop count."""
    base_label = distance_label(costs)
    carried = dict(base_label.carried)
    rank = {**base_label.rank, "hops": carried.pop("hops")}
    return replace(base_label, rank=rank, tie_breaks=tie_break, carried=carried)


def route_label(costs: FixedPoint) -> Label:
    """Build a label that stores the full ``route``, for short searches with a limit on ``hops``.

    Hop-limited shortest routes do not form a tree, so predecessors cannot represent them.
    """
    return tie_broken_label(costs, route=F.array_append("route", F.col("dst")))


def with_cycle_detection(labels: DataFrame) -> DataFrame:
    """Add the columns that ``distance_label`` uses to detect cycles."""
    null_node, null_dist = (
        F.lit(None).cast(labels.schema[name].dataType) for name in ("node", "dist")
    )
    return labels.withColumns(
        {"looped": F.lit(False), "anchor": null_node, "anchor_dist": null_dist}
    )


def seed_routes(nodes: DataFrame, zero: Column) -> DataFrame:
    """Build seeds for any label in this module: a zero-cost route from each node to itself."""
    node = F.col("node")
    labels = nodes.withColumns(
        {
            "dist": zero,
            "hops": F.lit(0),
            "route": F.array(node),
            "previous": F.lit(None).cast("long"),
            "origin": node,
        }
    )
    return with_cycle_detection(labels)


def relax(search: Search, graph: Graph, until_step: float = math.inf) -> None:
    """Advance a shortest-path search until it converges or has taken ``until_step`` steps."""
    min_looped_node = F.min(F.when(F.col("looped"), F.col("node")))
    while not search.settled and search.steps < until_step:
        improved = search.advance(until_step - search.steps, looped_at=min_looped_node)
        looped_at = improved.metrics["looped_at"]
        if looped_at is not None:
            raise NegativeCycleError(
                f"routes to node {looped_at} run through a negative cycle"
            )
        if not search.settled and search.steps > MAX_STEPS_PER_NODE * graph.n_nodes:
            raise NegativeCycleError(f"distances still fall after {search.steps} steps")


def settle(
    graph: Graph,
    seeds: DataFrame,
    label: Label,
    *,
    by: Sequence[str] = (),
    searches: int = 1,
    ends: DataFrame | None = None,
) -> DataFrame:
    """Run ``searches`` shortest-path searches, keyed by ``by``, and return their final labels."""
    with graph.walk(two_way="backward" in seeds.columns, searches=searches) as walk:
        search = Search(walk, seeds, label, by)
        relax(search, graph)
    return search.labels(ends).drop(*CYCLE_DETECTION_COLUMNS)
