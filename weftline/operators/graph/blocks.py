"""An undirected graph partitioned into blocks, each of which caches its neighbors' labels.

A walk sends every label over every edge in each step. When nodes need all their neighbors' labels
but few of those change, it is cheaper to co-locate replicas with the edges and send only changes.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weftline.operators.graph.edges import reversed_edges
from weftline.operators.graph.layout import WALK_SETTINGS, parallelism_for
from weftline.operators.sizing import partitions_for, with_shuffle_sizing
from weftline.operators.skew import HotKeys
from weftline.settings import bind_to_session, create_child_session
from weftline.sources.scratch import MaterializedTable, materialize

# Each update extends the lineage of the replicas, so they are fully rebuilt after this many updates.
MAX_UPDATES = 16

# Both sides of each join are already co-partitioned by block, so a broadcast could only hurt.
BLOCK_SETTINGS = {**WALK_SETTINGS, "spark.sql.autoBroadcastJoinThreshold": -1}


@dataclass(frozen=True)
class ReplicatedLabels:
    """Cached ``(block, src, label)`` rows with the label of each endpoint of a block's edges."""

    rows: DataFrame
    n_updates: int = 0

    def release(self) -> None:
        self.rows.unpersist()


class EdgeBlocks:
    """The weighted ``pairs`` with ``src <= dst``, shuffled once and cached until ``cleanup`` exits.

    ``edges`` has a row from ``src`` to ``node`` for both directions of each pair, plus a self-loop
    per node with ``stay`` set to true and the node's ``strength``. Edges are partitioned by ``node``.
    A ``hub`` has too many edges for one block, so its edges are partitioned by ``src`` instead and
    all carry its strength. Each block is one partition, so grouping within it needs no shuffle.
    """

    def __init__(self, pairs: MaterializedTable, cleanup: ExitStack):
        spark = pairs.frame.sparkSession
        reversed_pairs = reversed_edges(pairs.frame.where(F.col("src") != F.col("dst")))
        edges = pairs.frame.unionByName(reversed_pairs).withColumnRenamed("dst", "node")
        nodes = materialize(
            with_shuffle_sizing(edges, 2 * pairs.rows)
            .groupBy("node")
            .agg(F.sum("weight").alias("strength"), F.count("*").alias("degree")),
            total=F.zeroifnull(F.sum("strength")),
            largest=F.max("degree"),
        )
        cleanup.callback(nodes.discard)
        self.cleanup = cleanup
        self.total_strength: int = nodes.metrics["total"]
        self.nodes = nodes.frame.drop("degree")

        n_rows = 2 * pairs.rows + nodes.rows
        self._n_blocks = max(
            parallelism_for(spark, n_rows), partitions_for(spark, n_rows)
        )
        settings = {**BLOCK_SETTINGS, "spark.sql.shuffle.partitions": self._n_blocks}
        self._session = create_child_session(spark, settings)
        self._is_large = partitions_for(spark, n_rows) > 1
        rows_per_block = n_rows // self._n_blocks
        hub_nodes = replace(
            nodes, frame=nodes.frame.where(F.col("degree") > rows_per_block)
        )
        self.hubs = HotKeys.from_counts(
            hub_nodes, "node", "degree", tolerated=rows_per_block
        )

        partitioned_edges = self.deal(self._placed(edges, self.nodes), "block")
        self.edges = self._cache(partitioned_edges.sortWithinPartitions("block", "src"))
        endpoints = self.edges.select(
            "block", F.explode(F.array("src", "node")).alias("src")
        )
        self._touched = endpoints.distinct()
        self._readers = self._cache(
            self._touched.repartition("src").sortWithinPartitions("src")
        )

    def block_of(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self._n_blocks)).cast("int")

    def deal(self, df: DataFrame, block_col: str) -> DataFrame:
        """Repartition ``df`` by the block ID in ``block_col``."""
        return bind_to_session(self._session, df).repartitionById(
            self._n_blocks, block_col
        )

    def own_labels(self) -> ReplicatedLabels:
        """Return the initial replicas, in which each node is labeled with its own ID."""
        return self._copies(self._touched.withColumn("label", F.col("src")))

    def updated(
        self, replicas: ReplicatedLabels, changes: DataFrame
    ) -> ReplicatedLabels:
        """Return new replicas with the ``(node, label)`` changes applied.

        ``changes`` must remain readable until ``cleanup`` exits.
        """
        label = F.coalesce("changed", "label").alias("label")
        if replicas.n_updates >= MAX_UPDATES:
            snapshot = materialize(self.labels(replicas))
            self.cleanup.callback(snapshot.discard)
            joined = bind_to_session(self._session, snapshot.frame)
            joined = joined.join(changes.toDF("node", "changed"), "node", "left")
            return self._copies(self._sent(joined.select("node", label)))
        updates = self._sent(changes).withColumnRenamed("label", "changed")
        joined = replicas.rows.join(updates.hint("merge"), ["block", "src"], "left")
        return self._copies(
            joined.select("block", "src", label), replicas.n_updates + 1
        )

    def labels(self, replicas: ReplicatedLabels) -> DataFrame:
        """Return one ``(node, label)`` row per node."""
        primary_replicas = replicas.rows.where(F.col("block") == self.block_of("src"))
        return primary_replicas.select(F.col("src").alias("node"), "label")

    def labeled_edges(self, replicas: ReplicatedLabels) -> DataFrame:
        """Return ``edges`` joined with the ``label`` of each edge's ``src``."""
        return self.edges.join(replicas.rows.hint("merge"), ["block", "src"])

    def merged_pairs(self, replicas: ReplicatedLabels) -> DataFrame:
        """Return the weighted pairs of the graph after contracting nodes that share a label."""
        dst_labels = replicas.rows.toDF("block", "node", "dst").hint("shuffle_hash")
        return (
            self.labeled_edges(replicas)
            .join(dst_labels, ["block", "node"])
            .where(~F.col("stay") & (F.col("label") <= F.col("dst")))
            .groupBy(F.col("label").alias("src"), "dst")
            .agg(F.sum("weight").alias("weight"))
        )

    def _placed(self, edges: DataFrame, nodes: DataFrame) -> DataFrame:
        edges = edges.withColumn("stay", F.lit(False))
        self_loops = nodes.withColumns({"src": F.col("node"), "stay": F.lit(True)})

        def assign_blocks(links: DataFrame, loops: DataFrame, hub: bool) -> DataFrame:
            block_cols = {
                "hub": F.lit(hub),
                "block": self.block_of("src" if hub else "node"),
            }
            return links.unionByName(loops, allowMissingColumns=True).withColumns(
                block_cols
            )

        hot_rows = self.hubs.hot_rows
        other_rows = self.hubs.other_rows
        non_hub_edges = assign_blocks(
            other_rows(edges, "node"), other_rows(self_loops, "node"), hub=False
        )
        if not self.hubs:
            return non_hub_edges
        hub_edges = self.hubs.join(
            hot_rows(edges, "node"), hot_rows(nodes, "node"), "node", by=["src"]
        )
        # Materialize to keep these joins out of every query plan that reads the edges.
        materialized = materialize(
            assign_blocks(hub_edges, hot_rows(self_loops, "node"), hub=True)
        )
        self.cleanup.callback(materialized.discard)
        return non_hub_edges.unionByName(materialized.frame)

    def _sent(self, labels: DataFrame) -> DataFrame:
        routed = self._readers.join(labels.toDF("src", "label").hint("merge"), "src")
        return self.deal(routed.select("block", "src", "label"), "block")

    def _copies(self, df: DataFrame, n_updates: int = 0) -> ReplicatedLabels:
        return ReplicatedLabels(
            self._cache(df.sortWithinPartitions("block", "src")), n_updates
        )

    def _cache(self, df: DataFrame) -> DataFrame:
        self.cleanup.callback(lambda: df.is_cached and df.unpersist())
        df.persist()
        if self._is_large:
            # Populate the cache in its own job, so no task holds sort buffers for several tables.
            df.count()
        return df


def sum_by_label(
    blocks: EdgeBlocks, df: DataFrame, amount: Column, cleanup: ExitStack
) -> tuple[DataFrame, DataFrame]:
    """Sum ``amount`` by ``label``, returning each ``total`` per ``block`` and per ``owner``.

    The first result has a label's total in every block that contains the label; the second has it
    once, in the label's owner block.

    ``df`` must already be partitioned by block. Each block sends each owner one list of labels with
    partial sums and receives only the totals, in the same order. Even a label shared by all rows
    therefore costs its owner only one value per block.
    """

    def collect_sorted_by_label(value_col: str) -> Column:
        return F.sort_array(F.collect_list(F.struct("label", value_col))).alias(
            "entries"
        )

    requests = (
        df.groupBy("block", "label")
        .agg(F.sum(amount).alias("amount"))
        .groupBy("block", blocks.block_of("label").alias("owner"))
        .agg(collect_sorted_by_label("amount"))
        .select("block", "owner", "entries.label", "entries.amount")
    )
    cleanup.callback(requests.persist().unpersist)
    requests_by_owner = blocks.deal(requests, "owner")
    if blocks.hubs:
        cleanup.callback(requests_by_owner.persist().unpersist)
    partial_sums = requests_by_owner.select(
        "block", "owner", F.inline(F.arrays_zip("label", "amount"))
    )
    responses = (
        partial_sums.withColumn(
            "total", F.sum("amount").over(Window.partitionBy("owner", "label"))
        )
        .groupBy("owner", "block")
        .agg(collect_sorted_by_label("total"))
        .select("block", "owner", "entries.total")
    )
    block_totals = requests.join(
        blocks.deal(responses, "block").hint("merge"), ["block", "owner"]
    )
    return (
        block_totals.select("block", F.inline(F.arrays_zip("label", "total"))),
        partial_sums.groupBy("owner", "label").agg(F.sum("amount").alias("total")),
    )
