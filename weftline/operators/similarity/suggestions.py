"""Element recommendations for each set, based on the contents of similar sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftline.operators.lists import collect_sorted_lists
from weftline.operators.skew import skew_join
from weftline.sources.scratch import materialize


def suggest_elements(memberships: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return ``(id, partners, suggestions)`` for each set that appears in an ``(id1, id2)`` pair.

    ``suggestions`` lists the elements found in any partner but not in the set itself, and may be
    empty. Both lists are sorted ascending and never truncated. ``memberships`` may contain
    duplicates and nulls.
    """
    existing = memberships.select("id", "element").dropna().distinct()
    symmetric_pairs = F.stack(F.lit(2), "id1", "id2", "id2", "id1").alias(
        "id", "partner"
    )
    partners = materialize(pairs.select(symmetric_pairs)).frame
    candidates = skew_join(
        partners, existing.toDF("partner", "element"), "partner", by=["id"]
    )
    missing = (
        candidates.select("id", "element")
        .distinct()
        .join(existing, ["id", "element"], "left_anti")
    )
    suggestions = collect_sorted_lists(materialize(missing).frame, "id", "element")
    return (
        collect_sorted_lists(partners, "id", "partner")
        .toDF("id", "partners")
        .join(suggestions, "id", "left")
        .select("id", "partners", F.coalesce("items", F.array()).alias("suggestions"))
    )
