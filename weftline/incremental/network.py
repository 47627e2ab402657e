"""A weighted graph maintained incrementally from an edge change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftline.incremental import CHANGE_ORDER
from weftline.operators.graph.edges import is_valid_edge
from weftline.operators.ranking import latest_per_key
from weftline.operators.skew import skew_join
from weftline.sources.versioned import UpsertTable, VersionedTable

EDGE = ("edge_id", "src", "dst", "weight")

STATUS_LIVE = "live"
STATUS_QUARANTINED = "quarantined"
STATUS_REMOVED = "removed"


def _get_latest_edges(rows: DataFrame) -> DataFrame:
    """Return the latest change for each edge id, or all its initial rows if it never changed."""
    is_initial = F.col("change_id").isNull()
    latest_changes = latest_per_key(rows.where(~is_initial), "edge_id", CHANGE_ORDER)
    changed_ids = latest_changes.select("edge_id")
    unchanged = skew_join(
        rows.where(is_initial), changed_ids, "edge_id", "left_anti", by=EDGE
    )
    return unchanged.unionByName(latest_changes)


class RoadNetwork:
    """Edges keyed by ``edge_id``, each live, quarantined (missing endpoint or weight) or removed.

    Each row records the change that wrote it and deletes are kept as tombstones, so a late-arriving
    change never overwrites a newer one, even if it comes in a later feed.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "edge_id string, src long, dst long, weight double, status string, "
            "changed_at timestamp_ntz, change_id long"
        )
        self._table = UpsertTable(
            VersionedTable(spark, path, schema), _get_latest_edges
        )

    def create(self, edges: DataFrame) -> None:
        """Write the initial edges, dropping exact duplicates. No-op if already initialized."""
        rows = edges.select(*EDGE).distinct().withColumn("removed", F.lit(False))
        rows = rows.withColumns({name: F.lit(None) for name in CHANGE_ORDER})
        self._table.table.append(self._with_status(rows), load="initial edges")

    def merge(self, changes: DataFrame) -> None:
        """Upsert changes in one atomic commit. An edge id's latest change replaces all its rows.

        Only the changes are written. They are merged on read until the table is next compacted.
        """
        self._table.upsert(self._with_status(changes))

    def edges(self) -> DataFrame:
        return self._table.read().where(F.col("status") == STATUS_LIVE).select(*EDGE)

    def quarantine(self) -> DataFrame:
        """Return the quarantined rows, each with the change that wrote it, if any."""
        return (
            self._table.read()
            .where(F.col("status") == STATUS_QUARANTINED)
            .drop("status")
        )

    @staticmethod
    def _with_status(rows: DataFrame) -> DataFrame:
        status = (
            F.when(F.col("removed"), STATUS_REMOVED)
            .when(is_valid_edge(), STATUS_LIVE)
            .otherwise(STATUS_QUARANTINED)
        )
        return rows.select(*EDGE, status.alias("status"), *CHANGE_ORDER)
