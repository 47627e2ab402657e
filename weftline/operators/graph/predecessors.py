"""Shortest-path searches with fixed-size labels that store a predecessor instead of the route.

Ties between routes of equal cost and hop count go to the lexicographically smaller node sequence.
Tied routes reach their destination in the same step, so only routes within one frontier need to be
compared. These are sorted and numbered before each job. During the job, a label carries that number
and the few nodes visited since. ``trees.reconstruct_routes`` rebuilds the best routes afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weftline.functions.exact import FixedPoint
from weftline.operators.graph.chains import relax_or_contract
from weftline.operators.graph.costs import Network, distance_label, tie_broken_label
from weftline.operators.graph.layout import TransitionTable
from weftline.operators.graph.search import Label, Search
from weftline.operators.graph.ties import numbered, with_parents
from weftline.operators.graph.trees import with_sibling_offsets
from weftline.settings import ITERATIONS_PER_JOB
from weftline.sources.scratch import MaterializedTable

# Columns of a shortest-path tree. ``parent`` is null for the source.
TREE_COLUMNS = ("node", "parent", "dist", "hops")


class RouteSearch(Search):
    """A ``Search`` that breaks rank ties by route and records each node's ``parent``.

    Labels of equal rank must have taken the same number of steps. The seeds' ``order``, which
    defaults to node order, must match the order of their routes. ``route_order`` lists the columns
    used to compare labels at the same node, including labels from different searches.
    """

    def __init__(
        self,
        walk: TransitionTable,
        seeds: DataFrame,
        label: Label,
        by: Sequence[str] = (),
    ):
        n_ancestors = ITERATIONS_PER_JOB.of(seeds.sparkSession) - 1
        ancestor_cols = [
            *(f"ancestor{offset}" for offset in range(n_ancestors, 1, -1)),
            "parent",
        ]
        shifted = dict(
            zip(ancestor_cols, map(F.col, [*ancestor_cols[1:], "node"]), strict=True)
        )
        label = replace(label, tie_breaks={"order": F.col("order"), **shifted})
        self.route_order = [*label.rank, *label.tie_breaks]

        defaults = {"order": F.col("node"), **dict.fromkeys(ancestor_cols, F.lit(None))}
        missing_cols = {
            name: defaults[name].cast("long")
            for name in defaults
            if name not in seeds.columns
        }
        super().__init__(walk, seeds.withColumns(missing_cols), label, by)

    def advance(
        self, max_steps: float = math.inf, **metrics: Column
    ) -> MaterializedTable:
        improved = super().advance(max_steps, **metrics)
        self.frontier = self._renumbered(self.frontier, improved.metrics["n_fresh"])
        return improved

    def progress(self) -> DataFrame:
        """Return a ``state`` that can be resumed with only ``order`` and ``parent`` as tie-breakers."""
        return self.state().where(~F.col("fresh")).unionByName(self.frontier)

    def trees(self) -> DataFrame:
        """Return the rank and ``parent`` of all ``labels``. Seeds must start at the same step.

        Ties are then resolved within a single job, so the log is merged without its wide columns.
        """
        best = F.min(F.struct(*self._label.rank, "parent")).alias("best")
        logged_labels = self._read(self._older + self._recent)
        return (
            logged_labels.groupBy(*self._keys).agg(best).select(*self._keys, "best.*")
        )

    def _renumbered(self, frontier: DataFrame, n_rows: int) -> DataFrame:
        """Recompute ``order``, giving identical routes from different searches the same number."""
        route_cols = [*self._label.tie_breaks, "node"]
        order = (
            F.min("serial").over(Window.partitionBy(*route_cols))
            if self._by
            else F.col("serial")
        )
        frontier = numbered(frontier, route_cols, n_rows, self._walk)
        return frontier.withColumn("order", order).drop("serial")


def route_trees(
    network: Network, seeds: DataFrame, *, by: Sequence[str] = (), searches: int = 1
) -> DataFrame:
    """Return the shortest-path trees of ``searches`` searches keyed by ``by``, with exact costs.

    The result has ``TREE_COLUMNS`` and the ``by`` columns. Deep searches compute only costs, using
    shortcuts, and then derive the parents with ``ties.with_parents``.
    """
    with network.walk(searches=searches) as walk:
        search = RouteSearch(walk, seeds, tie_broken_label(network.costs), by)
        shortcuts = relax_or_contract(search, network, seeds)
    labels = search.trees()
    if shortcuts is not None:
        labels = shortcuts.settle(
            labels, distance_label(network.costs), by=by, searches=searches
        )
        labels = with_parents(network, labels, by)
    return labels.select(*TREE_COLUMNS, *by)


def route_tree(network: Network, source: int | None) -> DataFrame:
    """Return the shortest-path tree from a single ``source``. See ``route_trees``."""
    return route_trees(network, network.start_at(source))


def branching_label(costs: FixedPoint) -> Label:
    """Build the label for routes that follow a known tree and then leave it at a ``branch``.

    Routes with different branches are ordered by branch. Routes with the same branch leave the tree
    at the same node, so they advance in lockstep, as ``RouteSearch`` requires.
    """
    base_label = tie_broken_label(costs)
    return replace(base_label, rank={**base_label.rank, "branch": F.col("branch")})


def tree_branch_key(enter: str = "enter") -> Column:
    """Return the ``branch`` of the route that follows the tree to the node at tour index ``enter``."""
    return F.struct(F.col(enter).alias("place"), F.lit(1).alias("height"))


def with_branch_labels(
    tour: DataFrame, exit_edges: DataFrame, costs: FixedPoint
) -> DataFrame:
    """Add ``node``, ``parent`` and the ``branching_label`` rank columns to edges that leave a tree.

    ``tour`` is the tree's ``build_euler_tour`` result. ``exit_edges`` is read twice and must have
    the tour columns for its ``src``. A branch sorts just before the next node the tour would enter,
    and deeper branches sort first among those at the same position.
    """
    children = tour.where(F.col("parent").isNotNull()).select("node", "parent", "size")
    virtual_leaves = exit_edges.withColumns(
        {"node": F.col("dst"), "parent": F.col("src"), "size": F.lit(0)}
    )
    with_offsets = with_sibling_offsets(
        virtual_leaves.unionByName(children, allowMissingColumns=True)
    )
    tour_position = F.col("src_enter") + 1 + F.col("earlier")
    rank = {
        "dist": costs.add(F.col("src_dist"), F.col("weight")),
        "hops": F.col("src_hops") + 1,
        "branch": F.struct(
            tour_position.alias("place"), (-F.col("src_hops")).alias("height")
        ),
    }
    return (
        with_offsets.where(F.col("size") == 0).withColumns(rank).drop("size", "earlier")
    )
