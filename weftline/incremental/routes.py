"""Persisted shortest paths: a resumable search and an incrementally refreshed route table.

Both store one fixed-size row per node, which points to the node's predecessor on its route.
"""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftline.errors import OutputExistsError, WeftlineError
from weftline.functions.exact import FixedPoint
from weftline.operators.graph.chains import Shortcuts, relax_or_contract
from weftline.operators.graph.costs import (
    Network,
    distance_label,
    seed_routes,
    relax,
    tie_broken_label,
    with_cycle_detection,
)
from weftline.operators.graph.edges import cheapest_edges, explode_endpoints
from weftline.operators.graph.layout import Graph
from weftline.operators.graph.predecessors import (
    TREE_COLUMNS,
    RouteSearch,
    with_branch_labels,
    branching_label,
    tree_branch_key,
    route_tree,
)
from weftline.operators.graph.search import Search
from weftline.operators.graph.ties import with_parents
from weftline.operators.graph.trees import build_euler_tour, reconstruct_routes
from weftline.operators.ranking import latest_per_key
from weftline.operators.skew import skew_join
from weftline.settings import ITERATIONS_BEFORE_SHORTCUTTING
from weftline.sources.scratch import materialize, scratch_scope
from weftline.sources.versioned import UpsertTable, VersionedTable

# Distances are stored as exact decimal strings so later runs can add to them without rounding.
TREE_SCHEMA = "node long, parent long, dist string, hops int"
_SEARCH_STATE_FIELDS = "looped boolean, anchor long, anchor_dist string, fresh boolean"
PROGRESS_SCHEMA = f"{TREE_SCHEMA}, order long, {_SEARCH_STATE_FIELDS}"
JUNCTIONS_SCHEMA = (
    f"node long, dist string, length int, hops int, {_SEARCH_STATE_FIELDS}"
)
_DISTANCE_COLUMNS = ("dist", "anchor_dist")


def _with_routes(tree: DataFrame) -> DataFrame:
    routes = reconstruct_routes(tree.select(*TREE_COLUMNS))
    return routes.select("node", F.col("dist").cast("double"), "hops", "route")


@dataclass(frozen=True)
class _Checkpointer:
    """Checkpoints search state to ``table`` at intervals of ``every`` iterations."""

    table: VersionedTable
    costs: FixedPoint
    every: int

    def load(self) -> DataFrame:
        return self.table.read().withColumns(
            {name: self.costs.of(name) for name in _DISTANCE_COLUMNS}
        )

    def save(self, labels: DataFrame) -> None:
        serialized = {name: self.costs.text(F.col(name)) for name in _DISTANCE_COLUMNS}
        self.table.replace(labels.withColumns(serialized))

    def advance(self, search: Search, graph: Graph, until_step: float) -> None:
        while not search.settled and search.steps < until_step:
            relax(search, graph, min(search.steps + self.every, until_step))
            self.save(search.progress())


class ResumableSearch:
    """A ``shortest_paths`` search that checkpoints its graph and state to a directory.

    Any later process can resume from that directory alone. An incomplete checkpoint is ignored,
    and an old checkpoint is deleted only after a newer one is complete.

    A search that becomes deep, counting iterations across all runs, switches to a contracted graph
    of shortcut edges. From then on it checkpoints only the junction costs, and writes the full
    shortest-path tree once they converge.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._edges = VersionedTable(
            spark, f"{path}/edges", "src long, dst long, weight double"
        )
        self._progress = VersionedTable(spark, f"{path}/progress", PROGRESS_SCHEMA)
        self._junctions = VersionedTable(spark, f"{path}/junctions", JUNCTIONS_SCHEMA)

    def has_begun(self) -> bool:
        return self._progress.exists()

    def is_finished(self) -> bool:
        return (
            self.has_begun() and self._progress.read().where(F.col("fresh")).isEmpty()
        )

    def begin(self, edges: DataFrame, source: int | None) -> None:
        """Persist the graph and the initial search state."""
        if self.has_begun():
            raise OutputExistsError(f"{self._progress.path} already holds a search")
        self._edges.replace(cheapest_edges(edges))
        source_df = (
            explode_endpoints(self._edges.read())
            .where(F.col("node") == F.lit(source))
            .select("node")
        )
        initial_state = {"parent": F.lit(None), "order": F.lit(0), "fresh": F.lit(True)}
        self._progress.replace(
            seed_routes(source_df.distinct(), F.lit("0")).withColumns(initial_state)
        )

    def run(self, max_steps: float = math.inf, steps_per_save: int = 8) -> None:
        """Resume from the last checkpoint until convergence or ``max_steps`` more iterations."""
        if not self.has_begun():
            raise WeftlineError(f"{self._progress.path} holds no search")
        if steps_per_save < 1:
            raise ValueError(f"steps_per_save must be at least 1, not {steps_per_save}")
        (depth,) = self._progress.read().where("fresh").agg(F.max("hops")).first()
        if depth is None:
            return
        is_contracted = self._junctions.exists()
        steps_until_contraction = (
            0
            if is_contracted
            else ITERATIONS_BEFORE_SHORTCUTTING.of(self._spark) - depth
        )
        with scratch_scope(self._spark):
            graph = Network(self._edges.read())
            checkpointer = _Checkpointer(self._progress, graph.costs, steps_per_save)
            with graph.walk() as walk:
                search = RouteSearch(
                    walk, checkpointer.load(), tie_broken_label(graph.costs)
                )
                checkpointer.advance(
                    search, graph, min(steps_until_contraction, max_steps)
                )
                if search.settled or search.steps >= max_steps:
                    return
                # A negative cycle that overwrote the source still has a node on the frontier.
                start_nodes = checkpointer.load().where(
                    F.col("parent").isNull() | F.col("fresh")
                )
                shortcuts = Shortcuts(graph, start_nodes)
                if not (is_contracted or shortcuts.save_steps()):
                    checkpointer.advance(search, graph, max_steps)
                    return
            self._cross(graph, shortcuts, checkpointer, max_steps - search.steps)

    def routes(self) -> DataFrame:
        """Return ``(node, dist, hops, route)``, identical to an uninterrupted search's result."""
        if not self.is_finished():
            raise WeftlineError(f"the search in {self._progress.path} is not finished")
        return _with_routes(self._progress.read())

    def _cross(
        self,
        graph: Network,
        shortcuts: Shortcuts,
        tree_checkpointer: _Checkpointer,
        max_steps: float,
    ) -> None:
        """Continue on the contracted graph. The tree checkpoint is updated only on convergence."""
        contracted = shortcuts.crossing(distance_label(graph.costs))
        junction_checkpointer = _Checkpointer(
            self._junctions, graph.costs, tree_checkpointer.every
        )
        seeds = (
            junction_checkpointer.load()
            if self._junctions.exists()
            else contracted.seeds(tree_checkpointer.load())
        )
        with contracted.graph.walk() as walk:
            search = Search(walk, seeds, contracted.label)
            junction_checkpointer.advance(search, contracted.graph, max_steps)
        if search.settled:
            routes = with_cycle_detection(
                with_parents(graph, contracted.labels(search.labels()))
            )
            tree_checkpointer.save(
                routes.withColumns({"order": F.lit(0), "fresh": F.lit(False)})
            )


class RouteTable:
    """Single-source shortest paths, refreshed incrementally when the graph changes."""

    def __init__(self, spark: SparkSession, path: str, source: int | None):
        self._spark = spark
        self._source = source
        table = VersionedTable(spark, path, f"{TREE_SCHEMA}, version long")
        self._rows = UpsertTable(
            table, partial(latest_per_key, key="node", version=["version"])
        )

    def refresh(self, edges: DataFrame) -> None:
        """Update the table to match ``shortest_paths(edges, source)``.

        Subtrees below changed or deleted edges are invalidated. The search is seeded only from
        edges that enter those subtrees or improve a stored route. It iterates as far as the changes
        propagate, switching to shortcut edges if that takes many iterations. Only changed rows are
        written, plus a tombstone for each node that is no longer reachable.
        """
        with scratch_scope(self._spark):
            root = F.max(F.when(F.col("parent").isNull(), F.col("node")))
            stored_tree = materialize(self._tree(), root=root)
            graph = Network(
                edges, known=stored_tree.frame if stored_tree.rows else None
            )
            has_same_source = (
                stored_tree.rows and stored_tree.metrics["root"] == self._source
            )
            if has_same_source and not graph.start_at(self._source).isEmpty():
                tour = _validate_euler_tour(
                    graph, stored_tree.frame.withColumn("dist", graph.costs.of("dist"))
                )
                recomputed, invalidated = _recompute_routes(graph, tour), tour.where(
                    ~F.col("intact")
                )
            else:
                recomputed, invalidated = (
                    route_tree(graph, self._source),
                    stored_tree.frame,
                )
            changes = recomputed.join(invalidated.select("node"), "node", "full")
            changes = changes.withColumn("dist", graph.costs.text(F.col("dist")))
            self._rows.upsert(
                changes.withColumn("version", F.lit(self._rows.table.head().version))
            )

    def distances(self) -> DataFrame:
        """Return ``(node, dist)`` for each reachable node."""
        return self._tree().select("node", F.col("dist").cast("double"))

    def read(self) -> DataFrame:
        """Return ``(node, dist, hops, route)``. Reconstructing routes triggers a few Spark jobs."""
        return _with_routes(self._tree())

    def _tree(self) -> DataFrame:
        return self._rows.read().where(F.col("dist").isNotNull()).drop("version")


def _validate_euler_tour(graph: Network, tree: DataFrame) -> DataFrame:
    """Build the tree's Euler tour, marking a node ``intact`` if no edge on its route changed."""
    parent_dists = tree.select("node", "dist").toDF("src", "dist_before")
    tree_edges = (
        tree.where(F.col("parent").isNotNull())
        .select("parent", "node")
        .toDF("src", "dst")
    )
    recomputed_dists = (
        skew_join(tree_edges, parent_dists, "src", by=["dst"])
        .join(graph.edges, ["src", "dst"])
        .select("dst", graph.costs.add(F.col("dist_before"), F.col("weight")))
        .toDF("node", "arrival")
    )
    is_intact = F.col("parent").isNull() | F.col("arrival").eqNullSafe(F.col("dist"))
    validated = tree.join(recomputed_dists, "node", "left").select(
        *TREE_COLUMNS, is_intact.alias("intact")
    )
    return build_euler_tour(validated, intact=operator.and_)


def _recompute_routes(graph: Network, tour: DataFrame) -> DataFrame:
    """Return ``TREE_COLUMNS`` rows for nodes whose best route is not an intact stored route."""
    label = branching_label(graph.costs)
    intact = tour.where("intact").select(
        *TREE_COLUMNS, "enter", tree_branch_key().alias("branch")
    )
    src_labels = intact.select("node", "dist", "hops", "enter")
    src_labels = src_labels.toDF("src", "src_dist", "src_hops", "src_enter")
    dst_labels = intact.select("node", "parent", F.struct(*label.rank)).toDF(
        "dst", "dst_parent", "known"
    )

    stored_rank = F.col("known")
    may_improve = (
        graph.costs.add(F.col("src_dist"), F.col("weight")) <= stored_rank["dist"]
    )
    seed_edges = graph.hubs.join(graph.edges, src_labels, "src", by=["dst"])
    seed_edges = graph.hubs.join(seed_edges, dst_labels, "dst", "left", by=["src"])
    seed_edges = seed_edges.where(
        ~F.col("src").eqNullSafe(F.col("dst_parent"))
        & (stored_rank.isNull() | may_improve)
    )
    seeds = (
        with_branch_labels(tour, materialize(seed_edges).frame, graph.costs)
        .where(stored_rank.isNull() | (F.struct(*label.rank) < stored_rank))
        .groupBy("node")
        .agg(F.min(F.struct(*label.rank, "parent")).alias("best"))
        .select("node", "best.*", F.lit(True).alias("fresh"))
        .unionByName(intact.drop("enter").withColumn("fresh", F.lit(False)))
    )
    with graph.walk() as walk:
        search = RouteSearch(walk, with_cycle_detection(seeds), label)
        shortcuts = relax_or_contract(
            search, graph, intact.where(F.col("parent").isNull())
        )
    if shortcuts is None:
        return search.labels().where(F.col("branch.height") <= 0).select(*TREE_COLUMNS)
    final_labels = shortcuts.settle(search.labels(), distance_label(graph.costs))
    return (
        with_parents(graph, final_labels)
        .select(*TREE_COLUMNS)
        .subtract(intact.select(*TREE_COLUMNS))
    )
