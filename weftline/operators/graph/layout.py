"""Graph storage and partitioning for iterative traversal algorithms."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from weftline.operators.graph.edges import (
    non_null_links,
    explode_endpoints,
    reversed_edges,
)
from weftline.operators.sizing import partitions_for, with_shuffle_sizing
from weftline.operators.skew import HotKeys
from weftline.settings import TASK_ROWS, bind_to_session, create_child_session
from weftline.sources.scratch import materialize

# A walk uses every core unless partitions would fall below this size. It uses more partitions than
# cores if they would otherwise exceed ``TASK_ROWS``.
MIN_ROWS_PER_PARTITION = 20_000

# Salting hubs adds a shuffle to every step, so allow a node up to this multiple of ``TASK_ROWS``.
MAX_TASKS_PER_NODE = 3

# Partitions are this much larger when summing large values, so that map-side aggregation removes
# more data before each shuffle.
SUMMING_FACTOR = 8

WALK_SETTINGS = {
    # Every step must be co-partitioned with the cached edges, so AQE has nothing to optimize.
    "spark.sql.adaptive.enabled": "false",
    # Rows that are partitioned by node can be joined on node and origin without another shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Lets all steps share their generated code, so that it is compiled once.
    "spark.sql.codegen.useIdInClassName": "false",
}


def parallelism_for(spark: SparkSession, rows: int) -> int:
    return max(
        2, min(spark.sparkContext.defaultParallelism, rows // MIN_ROWS_PER_PARTITION)
    )


def _max_unsliced_degree(spark: SparkSession, n_edges: int) -> int:
    """Return the maximum degree a node can have before its edges are salted."""
    return min(
        n_edges // parallelism_for(spark, n_edges),
        MAX_TASKS_PER_NODE * TASK_ROWS.of(spark),
    )


def sized_links(edges: DataFrame, n_edges: int | None = None) -> DataFrame:
    """Return ``non_null_links`` with shuffles sized to hold every link in both directions.

    Triggers a count unless ``n_edges`` is given.
    """
    links = non_null_links(edges)
    return with_shuffle_sizing(
        links, 2 * (links.count() if n_edges is None else n_edges)
    )


def explode_directions(rows: DataFrame) -> DataFrame:
    """Duplicate each row, once with ``backward`` false and once with it true."""
    return rows.withColumn("backward", F.explode(F.array(F.lit(False), F.lit(True))))


def pivot_directions(
    rows: DataFrame, value_col: str, forward: str, backward: str
) -> DataFrame:
    """Invert ``explode_directions``: one row per node, with ``value_col`` pivoted by direction."""
    is_backward = F.col("backward")
    return rows.groupBy("node").agg(
        F.max(F.when(~is_backward, F.col(value_col))).alias(forward),
        F.max(F.when(is_backward, F.col(value_col))).alias(backward),
    )


@dataclass(frozen=True)
class TransitionTable:
    """A graph's transitions, cached, partitioned and sorted by their source ``node``.

    In addition to its edges, every node has a self-loop with ``stay`` true. This lets a step keep a
    node's own value while reading the previous step only once, so the query plan grows linearly.
    """

    moves: DataFrame
    position: list[str]
    n_partitions: int
    hubs: HotKeys
    cleanup: ExitStack

    def follow(self, rows: DataFrame) -> DataFrame:
        """Join each row to its node's transitions, adding ``dst``, ``stay`` and the edge columns."""
        join_keys = self.position + self.hubs.slice_key
        return self.moves.hint("merge").join(self.hubs.copy(rows, "node"), join_keys)

    def gather(self, rows: DataFrame, *by: str) -> GroupedData:
        """Group rows by ``node`` and any additional ``by`` columns.

        Shuffling on the additional columns would spread a node's groups across partitions and force
        another shuffle in the next ``follow``. Rows are therefore partitioned by node alone, unless
        the graph has hubs that need to be spread out.
        """
        rows = bind_to_session(self.moves.sparkSession, rows)
        if by and not self.hubs:
            rows = rows.repartition(self.n_partitions, *self.position)
        return rows.groupBy(*self.position, *by)

    def cache(self, rows: DataFrame) -> DataFrame:
        """Persist ``rows``, preserving their partitioning, until the walk ends."""
        self.cleanup.callback(rows.unpersist)
        return rows.persist()


class Graph:
    """Edges and ``nodes`` (node, out_degree, in_degree), both materialized to shared storage.

    ``hubs`` holds the highest-degree nodes, if any has more edges than one partition should hold.
    ``metrics`` are aggregates over the edges, collected while the edges are written.
    """

    def __init__(self, edges: DataFrame, **metrics: Column):
        self._edges = materialize(edges, **metrics)
        self.metrics = self._edges.metrics
        self.edges = self._edges.frame
        outgoing = F.col("outgoing")
        self._nodes = materialize(
            explode_endpoints(with_shuffle_sizing(self.edges, self._edges.rows))
            .groupBy("node")
            .agg(
                F.count_if(outgoing).alias("out_degree"),
                F.count_if(~outgoing).alias("in_degree"),
                F.count("*").alias("degree"),
            ),
            largest=F.max("degree"),
            first_node=F.min("node"),
            n_dead_ends=F.count_if(F.col("out_degree") == 0),
        )
        self.nodes = self._nodes.frame.drop("degree")
        self.n_nodes: int = self._nodes.rows
        self.n_edges: int = self._edges.rows
        self.n_dead_ends: int = self._nodes.metrics["n_dead_ends"]
        self.first_node: int | None = self._nodes.metrics["first_node"]
        hub_threshold = _max_unsliced_degree(edges.sparkSession, self.n_edges)
        self.hubs = HotKeys.from_counts(
            self._nodes, "node", "degree", tolerated=hub_threshold
        )

    def discard(self) -> None:
        """Delete the edge and node tables. Call only when nothing will read them again."""
        self._edges.discard()
        self._nodes.discard()

    def sized(self, rows: DataFrame) -> DataFrame:
        """Size the shuffles of ``rows`` to bound task size, assuming a few rows per node."""
        return with_shuffle_sizing(rows, 4 * self.n_nodes)

    def with_end_values(self, node_values: DataFrame) -> DataFrame:
        """Join a per-node table to the edges, adding each column ``x`` as ``src_x`` and ``dst_x``."""
        edges = with_shuffle_sizing(self.edges, 2 * self.n_edges)
        for endpoint, other_endpoint in (("src", "dst"), ("dst", "src")):
            names = [
                endpoint if name == "node" else f"{endpoint}_{name}"
                for name in node_values.columns
            ]
            edges = self.hubs.join(
                edges, node_values.toDF(*names), endpoint, by=[other_endpoint]
            )
        return edges

    @contextmanager
    def walk(
        self, *, two_way: bool = False, searches: int = 1, summing: bool = False
    ) -> Iterator[TransitionTable]:
        """Partition and cache the edges once, so steps in the block shuffle only per-node values.

        With ``two_way``, rows need a ``backward`` column, and rows where it is true traverse edges
        in reverse. ``searches`` is the expected number of rows per node. A hub's edges are salted
        across several partitions. Cached blocks lost with an executor are recomputed from shared
        storage. Set ``summing`` for steps that sum long vectors per node.

        Steps are planned in a child session with ``WALK_SETTINGS`` and a suitable number of shuffle
        partitions. Tables they ``materialize`` are bound to the caller's session.
        """
        spark = self.edges.sparkSession
        n_rows = (self.n_edges + self.n_nodes) * searches * (2 if two_way else 1)
        effective_rows = n_rows // SUMMING_FACTOR if summing else n_rows
        n_partitions = max(
            parallelism_for(spark, n_rows), partitions_for(spark, effective_rows)
        )
        node_keys = ["node", "backward"] if two_way else ["node"]
        partition_keys = node_keys + self.hubs.slice_key
        settings = {**WALK_SETTINGS, "spark.sql.shuffle.partitions": n_partitions}
        with ExitStack() as cleanup:
            transitions = bind_to_session(
                create_child_session(spark, settings), self._moves(two_way)
            )
            transitions = self.hubs.spread(transitions, "node", by=["dst"])
            transitions = (
                transitions.repartition(n_partitions, *partition_keys)
                .sortWithinPartitions(*partition_keys)
                .persist()
            )
            cleanup.callback(transitions.unpersist)
            if partitions_for(spark, self.n_edges) > 1:
                # Populate the cache in a separate job so the first step's tasks don't also sort.
                transitions.count()
            yield TransitionTable(
                transitions, node_keys, n_partitions, self.hubs, cleanup
            )

    def _moves(self, two_way: bool) -> DataFrame:
        self_loops = self.nodes.select(
            F.col("node").alias("src"),
            F.col("node").alias("dst"),
            F.lit(True).alias("stay"),
        )
        transitions = self.edges.withColumn("stay", F.lit(False))
        transitions = transitions.unionByName(self_loops, allowMissingColumns=True)
        if two_way:
            backward_transitions = reversed_edges(transitions).withColumn(
                "backward", F.lit(True)
            )
            transitions = transitions.withColumn("backward", F.lit(False)).unionByName(
                backward_transitions
            )
        return transitions.withColumnRenamed("src", "node")
