"""The stages of a prefix-filtered join, exposed as standalone operators for inspection and reuse.

``order_by_rarity``, ``build_prefix_index``, ``candidate_pairs`` and ``score_pairs`` compose into an
exact Jaccard join. The joins in ``weftline.operators.similarity.joins`` return the same pairs more
efficiently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftline.functions.numbers import is_finite
from weftline.functions.sets import prevent_filter_pushdown
from weftline.operators.lists import collect_sorted_lists
from weftline.operators.ranking import global_rank
from weftline.operators.similarity.copies import DuplicateGroups
from weftline.operators.similarity.measures import Jaccard
from weftline.operators.skew import HotKeys, skew_join
from weftline.sources.scratch import MaterializedTable, materialize


def suffix_columns(names: Sequence[str], side: int) -> list[Column]:
    """Alias columns for one side of a self-join: ``id`` becomes ``id1`` or ``id2``."""
    return [F.col(name).alias(f"{name}{side}") for name in names]


def explode_memberships(sets: DataFrame) -> DataFrame:
    """Explode ``elements`` into one row per ``element``."""
    return sets.withColumn("element", F.explode("elements")).drop("elements")


def merge_partial_sets(partial_sets: DataFrame) -> DataFrame:
    """Merge ``(id, elements)`` rows by id into ``(id, elements, n_parts)``, sorting elements."""
    hot_keys = HotKeys.find(partial_sets, "id")
    n_parts = F.count("*").alias("n_parts")
    union = F.sort_array(F.array_distinct(F.flatten(F.collect_list("elements"))))
    merged = (
        hot_keys.other_rows(partial_sets, "id")
        .groupBy("id")
        .agg(union.alias("elements"), n_parts)
    )
    if not hot_keys:
        return merged

    hot_rows = hot_keys.hot_rows(partial_sets, "id")
    memberships = materialize(explode_memberships(hot_rows).distinct()).frame
    empty_array = F.array().cast(partial_sets.schema["elements"].dataType)
    return merged.unionByName(
        hot_rows.groupBy("id")
        .agg(n_parts)
        .join(collect_sorted_lists(memberships, "id", "element"), "id", "left")
        .select("id", F.coalesce("items", empty_array).alias("elements"), "n_parts")
    )


def element_frequencies(memberships: DataFrame) -> DataFrame:
    """Return ``(element, freq)``, the number of records containing each element."""
    return memberships.groupBy("element").agg(F.count("*").alias("freq"))


def frequency_ranks(frequencies: DataFrame) -> DataFrame:
    """Add a zero-based ``element_rank`` by ascending frequency, breaking ties by element."""
    return global_rank(frequencies, ["freq", "element"], "element_rank")


def order_by_rarity(
    sets: DataFrame,
    frequencies: DataFrame | None = None,
    element_counts: MaterializedTable | None = None,
) -> DataFrame:
    """Sort the elements of each set in ``frequency_ranks`` order.

    If given, ``frequencies`` overrides the frequencies in ``sets``; missing elements sort first.
    ``element_counts`` optionally supplies the precomputed frequencies of ``sets``, with their
    maximum as the ``largest`` metric.
    """
    sets = sets.select("id", "elements")
    memberships = explode_memberships(sets)
    element_counts = element_counts or materialize(
        element_frequencies(memberships), largest=F.max("freq")
    )
    frequencies = element_counts.frame if frequencies is None else frequencies
    hot_keys = HotKeys.from_counts(element_counts, "element", "freq")
    rarest_first = F.sort_array(F.collect_list(F.struct("freq", "element")))
    ordered = (
        hot_keys.join(memberships, frequencies, "element", "left", by=["id"])
        # The join spreads each set across partitions. Repartition before aggregating, because
        # single-element partial lists are larger to shuffle than plain rows.
        .repartition("id")
        .groupBy("id")
        .agg(rarest_first["element"].alias("elements"))
    )
    return ordered.unionByName(sets.where(F.size("elements") == 0))


def build_prefix_index(ordered_sets: DataFrame, threshold: float) -> DataFrame:
    """Return ``(element, id, size)`` for each element in each set's prefix.

    The prefix is the first ``size - ceil(threshold * size) + 1`` elements. If all sets use the same
    ordering, any two with a Jaccard similarity of at least ``threshold`` share a prefix element
    (Chaudhuri, Ganti and Kaushik, 2006).
    """
    size = F.col("size")
    return (
        ordered_sets.withColumn("size", F.size("elements"))
        .select("id", "size", F.posexplode("elements").alias("position", "element"))
        .where(Jaccard(threshold).could_match_any(size - F.col("position"), size))
        .select("element", "id", "size")
    )


def candidate_pairs(prefix_index: DataFrame, threshold: float) -> DataFrame:
    """Return pairs ``id1 < id2`` that share a prefix element and pass the size filter.

    Records with the same prefix and size are deduplicated before the join and expanded afterwards.
    """
    prefix = F.sort_array(F.collect_list("element")).alias("prefix")
    duplicates = DuplicateGroups(
        materialize(prefix_index.groupBy("id", "size").agg(prefix)).frame
    )
    left, right = (
        duplicates.groups.select(
            F.explode("prefix").alias("key"), *suffix_columns(["group", "size"], side)
        )
        for side in (1, 2)
    )
    size1, size2 = F.col("size1"), F.col("size2")
    group_pairs = (
        skew_join(left, right, "key", by=["group1"], tiled=True)
        .where(F.col("group1") <= F.col("group2"))
        .where(Jaccard(threshold).accepts(F.least(size1, size2), size1, size2))
        .select("group1", "group2")
        .distinct()
    )
    return duplicates.expand(group_pairs).select(*smaller_id_first())


def smaller_id_first() -> list[Column]:
    """Return ``id1`` and ``id2`` in ascending order. Both must be non-null."""
    return [F.least("id1", "id2").alias("id1"), F.greatest("id1", "id2").alias("id2")]


def compare_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``size1``, ``size2``, ``overlap`` and the Jaccard ``similarity`` to ``(id1, id2)`` rows.

    Pairs with an unknown id are dropped, and two empty sets have a similarity of 0.
    """
    pairs = materialize(pairs).frame
    hot_keys = HotKeys.find(
        pairs.select(F.explode(F.array("id1", "id2")).alias("id")), "id"
    )
    sets = sets.select("id", "elements")
    joined = hot_keys.join(pairs, sets.toDF("id1", "elements1"), "id1", by=["id2"])
    joined = hot_keys.join(joined, sets.toDF("id2", "elements2"), "id2", by=["id1"])
    score = Jaccard.score(F.col("overlap"), F.col("size1"), F.col("size2"))
    return joined.select(
        *pairs.columns,
        F.size("elements1").alias("size1"),
        F.size("elements2").alias("size2"),
        prevent_filter_pushdown(
            F.size(F.array_intersect("elements1", "elements2"))
        ).alias("overlap"),
    ).withColumn("similarity", F.coalesce(score, F.lit(0.0)))


def score_pairs(candidates: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Return ``(id1, id2, overlap, similarity)`` for candidates that meet the Jaccard threshold.

    Candidates may be duplicated or in either order. Each pair is scored once, with ``id1 < id2``.
    """
    non_self_pairs = candidates.where(F.col("id1") != F.col("id2"))
    return (
        compare_pairs(non_self_pairs.select(*smaller_id_first()).distinct(), sets)
        .where(
            Jaccard(threshold).accepts(F.col("overlap"), F.col("size1"), F.col("size2"))
        )
        .select("id1", "id2", "overlap", "similarity")
    )


def dedup_pairs(pairs: DataFrame, value_col: str) -> DataFrame:
    """Deduplicate unordered pairs as ``id1 <= id2``, keeping the highest finite ``value_col``."""
    is_valid = (
        F.col("id1").isNotNull() & F.col("id2").isNotNull() & is_finite(value_col)
    )
    return (
        pairs.where(is_valid)
        .groupBy(*smaller_id_first())
        .agg(F.max(value_col).alias(value_col))
    )
