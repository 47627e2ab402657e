"""Group exact duplicate records so that each distinct value is compared only once."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftline.functions.ids import tiered_id, count_to_tier
from weftline.operators.skew import HotKeys
from weftline.sources.scratch import materialize


class DuplicateGroups:
    """Groups ``records`` by all columns except ``id``. The input is scanned twice.

    ``groups`` has those columns plus ``group``, ``first_id`` and ``n_copies``. Group ids increase
    with the order of magnitude of ``n_copies``.
    """

    def __init__(self, records: DataFrame):
        self._content = [name for name in records.columns if name != "id"]
        self._records = records.withColumn("digest", F.xxhash64(*self._content))
        self._groups = materialize(
            self._records.groupBy("digest", *self._content)
            .agg(F.min("id").alias("first_id"), F.count("*").alias("n_copies"))
            .withColumn("group", tiered_id(count_to_tier("n_copies"))),
            largest=F.max("n_copies"),
        )
        self.groups = self._groups.frame

    def assignments(self) -> DataFrame:
        """Return each record's ``id`` with the columns of its group.

        The digest is only used to detect hot keys. The join key includes all content columns, so a
        hash collision cannot assign a record to the wrong group.
        """
        is_singleton = F.col("n_copies") == 1
        duplicates = HotKeys.from_counts(self._groups, "digest", "n_copies").join(
            self._records,
            self.groups.where(~is_singleton),
            ["digest", *self._content],
            by=["id"],
        )
        return (
            self.groups.where(is_singleton)
            .withColumn("id", F.col("first_id"))
            .unionByName(duplicates)
        )

    @cached_property
    def members(self) -> DataFrame:
        """The ``(group, id)`` mapping for every record."""
        return materialize(self.assignments().select("group", "id")).frame

    @cached_property
    def _large_groups(self) -> HotKeys:
        return HotKeys.from_counts(self._groups, "group", "n_copies", tiled=True)

    def per_member(
        self, df: DataFrame, group: str = "group", member: str = "id"
    ) -> DataFrame:
        """Expand each row to one per record in its ``group``, with the record id in ``member``."""
        return self._large_groups.join(
            self.members.toDF(group, member), df, group, by=[member]
        )

    def expand(self, group_pairs: DataFrame) -> DataFrame:
        """Expand each ``group1 <= group2`` row to all unordered record pairs ``(id1, id2)``.

        The group with fewer duplicates is expanded first, so a key can only be skewed in the second
        join if its group is large.
        """
        pairs = self.per_member(
            self.per_member(group_pairs, "group1", "id1"), "group2", "id2"
        )
        return pairs.where(
            (F.col("group1") != F.col("group2")) | (F.col("id1") < F.col("id2"))
        )


def group_identical_sets(sets: DataFrame) -> DataFrame:
    """Return ``(id, keeper_id, n_copies)`` for each non-empty set.

    ``keeper_id`` is the smallest id among identical sets.
    """
    records = sets.where(F.size("elements") > 0).select(
        "id", F.sort_array("elements").alias("set")
    )
    assigned = DuplicateGroups(records).assignments()
    return assigned.select("id", F.col("first_id").alias("keeper_id"), "n_copies")
