"""A persisted prefix index for matching new sets without scanning the existing ones."""

from __future__ import annotations

from dataclasses import dataclass
from operator import methodcaller

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftline.operators.similarity.encoding import count_elements
from weftline.operators.similarity.joins import join_with_partners
from weftline.operators.similarity.stages import (
    explode_memberships,
    order_by_rarity,
    build_prefix_index,
)
from weftline.sources.bucketed import BucketedTable
from weftline.sources.scratch import MaterializedTable, materialize
from weftline.sources.versioned import LoadId


@dataclass(frozen=True)
class SetBatch:
    """A materialized batch of new ``sets``, their index-ordered ``prefixes`` and element counts."""

    sets: DataFrame
    prefixes: DataFrame
    vocabulary: MaterializedTable


class PrefixIndex:
    """An inverted index from prefix elements to set ids for a Jaccard ``threshold``.

    The first load's element counts permanently fix the element order; any order finds all pairs.
    The order and the index entries are bucketed tables, so a load reads only the buckets of its own
    elements. An id may be reindexed when its set changes. Its stale entries remain and can produce
    false-positive candidates, but never false negatives.
    """

    def __init__(self, spark: SparkSession, path: str, threshold: float):
        self._threshold = threshold
        self._order = BucketedTable(
            spark, f"{path}/order", "element string, freq long", "element"
        )
        self._entries = BucketedTable(
            spark,
            f"{path}/prefix",
            "element string, id long",
            "element",
            methodcaller("distinct"),
        )

    def exists(self) -> bool:
        return self._entries.exists()

    def prepare(self, sets: DataFrame) -> SetBatch:
        """Compute the prefixes of ``(id, elements)`` rows once, for both matching and indexing."""
        sets = materialize(sets.select("id", "elements")).frame
        vocabulary = count_elements(explode_memberships(sets), min_freq=1)
        self._order.append(vocabulary.frame.where(F.col("freq") > 1), "first load")
        ordered = order_by_rarity(
            sets, self._order.lookup(vocabulary.frame), vocabulary
        )
        return SetBatch(
            sets,
            materialize(build_prefix_index(ordered, self._threshold)).frame,
            vocabulary,
        )

    def met_by(self, batch: SetBatch) -> DataFrame:
        """Return each indexed ``id`` that shares a prefix element with any set in the batch."""
        return self._entries.lookup(batch.prefixes).select("id").distinct()

    def add(self, batch: SetBatch, load: LoadId | None = None) -> None:
        """Index the batch. Retrying a ``load`` is idempotent and completes an interrupted write."""
        self._entries.append(batch.prefixes, load)


class SetIndex(PrefixIndex):
    """A ``PrefixIndex`` that also stores the sets, bucketed by id. Add each id only once."""

    def __init__(self, spark: SparkSession, path: str, threshold: float):
        super().__init__(spark, path, threshold)
        self._sets = BucketedTable(
            spark, f"{path}/sets", "id long, elements array<string>", "id"
        )

    def partners_of(self, batch: SetBatch) -> DataFrame:
        """Return ``(id, elements)`` for stored sets that share a prefix element with the batch."""
        return self._sets.lookup(materialize(self.met_by(batch)).frame)

    def pairs_with(self, batch: SetBatch) -> DataFrame:
        """Return ``(id1, id2, similarity)`` for the new pairs that adding the batch would form."""
        candidates = materialize(self.partners_of(batch)).frame
        return join_with_partners(batch.sets, candidates, self._threshold)

    def add(self, batch: SetBatch, load: LoadId | None = None) -> None:
        super().add(batch, load)
        self._sets.append(batch.sets, load)
