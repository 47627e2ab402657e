"""Connected components maintained incrementally across loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftline.operators.graph.components import (
    compose_labels,
    labels_to_components,
    weak_components,
)
from weftline.operators.graph.layout import Graph, sized_links
from weftline.operators.skew import skew_join
from weftline.sources.scratch import materialize, scratch_scope
from weftline.sources.versioned import UpsertTable, VersionedTable


def _get_latest_labels(rows: DataFrame) -> DataFrame:
    """Return the latest label per key. Labels only decrease, so the minimum is the latest."""
    return rows.groupBy("node", "is_forward").agg(F.min("label").alias("label"))


class Components:
    """Weakly connected components of all links loaded so far. The links are not stored.

    Each node is written once, with its component's label at insertion time. When components merge,
    only *forwarding pointers* from the old labels to the new one are written, always compressed to
    a single hop. A load that relabels a giant component therefore does not rewrite its members.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        table = VersionedTable(spark, path, "node long, is_forward boolean, label long")
        self._rows = UpsertTable(table, _get_latest_labels)

    def add(self, links: DataFrame, load_id: str) -> None:
        """Merge in ``(src, dst)`` rows, searching only a graph of the affected components."""
        if self._rows.table.head().includes(load_id):
            return
        with scratch_scope(self._spark):
            graph = Graph(sized_links(links).distinct())
            initial_labels, redirects = self._stored()
            endpoints = materialize(
                graph.nodes.select("node").join(initial_labels, "node", "left")
            ).frame
            current_labels = compose_labels(
                endpoints.withColumn("label", F.coalesce("label", "node")), redirects
            )
            component_edges = graph.with_end_values(current_labels).select(
                "src_label", "dst_label"
            )
            merged = weak_components(component_edges.toDF("src", "dst"), graph.n_edges)
            merged = materialize(merged.select("node", "component")).frame

            new_nodes = endpoints.where(F.col("label").isNull())
            new_node_labels = merged.join(new_nodes, "node", "semi")
            relabeled = merged.join(new_nodes, "node", "anti").where(
                "node != component"
            )
            relabeled = relabeled.toDF("label", "component")
            updated_redirects = skew_join(
                redirects, relabeled, "label", by=["node"]
            ).drop("label")
            rows = relabeled.union(updated_redirects).withColumn(
                "is_forward", F.lit(True)
            )
            rows = rows.union(new_node_labels.withColumn("is_forward", F.lit(False)))
            self._rows.upsert(rows.toDF("node", "label", "is_forward"), load_id)

    def read(self) -> DataFrame:
        """Return ``(node, component, component_size)``, matching ``weak_components``."""
        return labels_to_components(compose_labels(*self._stored()))

    def _stored(self) -> tuple[DataFrame, DataFrame]:
        """Return the initial node labels and the forwarding pointers, both as ``(node, label)``."""
        rows = self._rows.table.read()
        is_forward = F.col("is_forward")
        initial_labels = rows.where(~is_forward)
        redirects = _get_latest_labels(rows.where(is_forward))
        return initial_labels.drop("is_forward"), redirects.drop("is_forward")
