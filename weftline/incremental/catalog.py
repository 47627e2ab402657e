"""A catalog of sets and its similar pairs, maintained incrementally from a change feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftline.functions.sets import as_set
from weftline.incremental import CHANGE_ORDER
from weftline.incremental.set_index import SetBatch, PrefixIndex
from weftline.operators.ranking import latest_per_key
from weftline.operators.similarity.joins import join_with_partners, similarity_join
from weftline.sources.bucketed import BucketedTable
from weftline.sources.scratch import materialize, scratch_scope
from weftline.sources.versioned import LoadId, UpsertTable, VersionedTable

PAIR_SCHEMA = "id1 long, id2 long, similarity double"


class SetCatalog:
    """A table of normalized, sorted sets keyed by ``set_id``.

    Each row records the change that wrote it and deletes are kept as tombstones, so a late-arriving
    change never overwrites a newer one or restores a deleted record. A ``bucketed`` catalog is more
    expensive to write, but supports key lookups without a full scan.
    """

    def __init__(self, spark: SparkSession, path: str, *, bucketed: bool = False):
        schema = (
            "set_id long, elements array<string>, removed boolean, "
            "changed_at timestamp_ntz, change_id long"
        )
        deduplicate = partial(latest_per_key, key="set_id", version=CHANGE_ORDER)
        table = VersionedTable(spark, path, schema)
        # An existing catalog keeps its layout, regardless of the bucketed flag.
        if table.head().layouts or (bucketed and not table.exists()):
            table = BucketedTable(spark, path, schema, "set_id", deduplicate)
        self._table = UpsertTable(table, deduplicate)

    def create(self, records: DataFrame) -> None:
        """Write the initial ``(set_id, elements)`` rows. No-op if already initialized."""
        cdc_defaults = {
            "removed": F.lit(False),
            **{name: F.lit(None) for name in CHANGE_ORDER},
        }
        self.apply(records.withColumns(cdc_defaults), load="initial records")

    def apply(self, changes: DataFrame, load: LoadId | None = None) -> None:
        """Apply the inserts, updates and deletes in a change feed."""
        self._table.upsert(
            changes.withColumn("elements", F.sort_array(as_set("elements"))), load
        )

    def read(self) -> DataFrame:
        """Return ``(set_id, elements, change_id)``. Unchanged records have a null ``change_id``."""
        return (
            self._table.read()
            .where(~F.col("removed"))
            .select("set_id", "elements", "change_id")
        )

    def sets(self, ids: DataFrame | None = None) -> DataFrame:
        """Return the current ``(id, elements)`` of all records, or only of those in ``ids``."""
        base_table = self._table.table
        # Each part of a bucketed table has one row per record, so a single part needs no merge.
        if ids is None and len(base_table.head().layouts) == 1:
            rows = base_table.read()
        else:
            rows = self._table.read(None if ids is None else ids.toDF("set_id"))
        return rows.where(~F.col("removed")).select(
            F.col("set_id").alias("id"), "elements"
        )


def _apply_tombstones(rows: DataFrame) -> DataFrame:
    """Drop pairs older than a tombstone for either record. Tombstones have a null ``id2``."""
    is_tombstone = F.col("id2").isNull()
    tombstones = latest_per_key(rows.where(is_tombstone), "id1", ["version"])
    pairs = rows.where(~is_tombstone)
    invalidated = tombstones.select("id1", "version").toDF("changed_id", "changed_in")
    for id_col in ("id1", "id2"):
        is_stale = (F.col(id_col) == F.col("changed_id")) & (
            F.col("version") < F.col("changed_in")
        )
        pairs = pairs.join(invalidated, is_stale, "left_anti")
    return pairs.unionByName(tombstones)


class SimilarPairs:
    """A catalog and its Jaccard self-join. Updates rewrite only the affected pairs."""

    def __init__(self, spark: SparkSession, path: str, threshold: float):
        self.catalog = SetCatalog(spark, f"{path}/catalog", bucketed=True)
        self._index = PrefixIndex(spark, f"{path}/index", threshold)
        self._spark = spark
        self._threshold = threshold
        table = VersionedTable(spark, f"{path}/pairs", f"{PAIR_SCHEMA}, version long")
        self._pairs = UpsertTable(table, _apply_tombstones)

    def create(self, records: DataFrame) -> None:
        """Write the initial records and their pairs. No-op if already initialized."""
        self.catalog.create(records)
        if self._pairs.table.exists():
            return
        with scratch_scope(self._spark):
            batch = self._file_all_sets()
            pairs = similarity_join(
                batch.sets, self._threshold, vocabulary=batch.vocabulary
            )
            self._pairs.table.append(pairs.withColumn("version", F.lit(0)))

    def apply(self, changes: DataFrame) -> None:
        """Merge a change feed into the catalog and recompute the pairs of every record in it.

        Candidates come from a persisted index, so a small feed reads only a few buckets of the
        index and the catalog. If a run fails between table commits, reapplying the same feed
        completes the update.
        """
        with scratch_scope(self._spark):
            self.catalog.apply(changes)
            if not self._index.exists():
                self._file_all_sets()
            changed_ids = materialize(
                changes.select(F.col("set_id").alias("id")).distinct()
            ).frame
            changed_batch = self._index.prepare(self.catalog.sets(changed_ids))
            candidate_ids = materialize(
                self._index.met_by(changed_batch).join(changed_ids, "id", "left_anti")
            ).frame
            candidate_sets = materialize(self.catalog.sets(candidate_ids)).frame
            new_pairs = join_with_partners(
                changed_batch.sets, candidate_sets, self._threshold
            )
            self._index.add(changed_batch)
            rows = new_pairs.unionByName(
                changed_ids.toDF("id1"), allowMissingColumns=True
            )
            self._pairs.upsert(
                rows.withColumn("version", F.lit(self._pairs.table.head().version))
            )

    def read(self) -> DataFrame:
        return self._pairs.read().where(F.col("id2").isNotNull()).drop("version")

    def _file_all_sets(self) -> SetBatch:
        """Bootstrap the index from the full catalog."""
        batch = self._index.prepare(self.catalog.sets())
        self._index.add(batch, "whole catalog")
        return batch
