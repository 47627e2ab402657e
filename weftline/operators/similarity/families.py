"""Count similar pairs within families (clusters of near duplicates) without enumerating them.

A family's *core* is the tokens found in a majority of its members, and a member's *edits* are its
symmetric difference from the core. The overlap of two members is the core size minus the tokens
each is missing, which is a lower bound, plus exactly one per shared edit. Pairs are therefore
counted by that bound, in buckets of members with the same size and number of missing tokens. Only
shared edits need extra work: common edits are counted by inclusion-exclusion, and rare edits
produce few enough pairs to enumerate.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftline.operators.similarity.measures import SimilarityMeasure
from weftline.operators.similarity.stages import suffix_columns
from weftline.operators.skew import HotKeys, skew_join
from weftline.sources.scratch import materialize

# An edit is rare if at most this many members have it.
RARE_EDIT = 32

# A member is counted once per subset of its common edits. Sets with more common edits than this
# are excluded from the family and matched pairwise.
MAX_COMMON_EDITS = 7


def near_members(groups: DataFrame) -> DataFrame:
    """Return the encoded ``groups`` that are close to their ``family`` core, with their edits."""
    family_sizes = materialize(
        groups.groupBy("family").agg(F.count("*").alias("n_groups")),
        largest=F.max("n_groups"),
    )
    hot_families = HotKeys.from_counts(family_sizes, "family", "n_groups")
    by_token = groups.select("family", F.explode("tokens").alias("token")).groupBy(
        "family", "token"
    )
    cores = (
        hot_families.join(by_token.count(), family_sizes.frame, "family", by=["token"])
        .where(2 * F.col("count") > F.col("n_groups"))
        .groupBy("family")
        .agg(F.collect_list("token").alias("core"))
    )
    missing = F.array_except("core", "tokens")
    added = F.array_except("tokens", "core")
    edits = materialize(
        hot_families.join(groups, cores, "family", by=["group"]).select(
            *("group", "family", "n_copies", "size"),
            F.size("core").alias("core_size"),
            F.size(missing).alias("n_missing"),
            F.concat(missing, added).alias("edits"),
        )
    ).frame
    edits = edits.withColumn("edit", F.explode_outer("edits")).drop("edits")

    count, edit = F.col("count"), F.col("edit")
    edit_counts = materialize(
        edits.groupBy("edit", "family").count(), largest=F.max(count)
    )
    return materialize(
        HotKeys.from_counts(edit_counts, "edit", "count")
        .join(edits, edit_counts.frame, ["edit", "family"], "left", by=["group"])
        .groupBy(*edits.drop("edit").columns)
        .agg(
            F.sort_array(F.collect_list(F.when(count > RARE_EDIT, edit))).alias(
                "common"
            ),
            F.collect_list(F.when(count.between(2, RARE_EDIT), edit)).alias("rare"),
        )
        .where(F.size("common") <= MAX_COMMON_EDITS)
    ).frame


def count_partners(members: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    """Return ``(group, n_copies, similarity, n_partners)`` for the ``near_members`` of each family.

    ``n_partners`` is a partial count and may be negative. Summed per group and similarity, it gives
    the number of records in the family's other groups that match with that similarity.
    """
    score_args = F.col("overlap"), F.col("size1"), F.col("size2")
    return (
        _count_by_common_edits(members)
        .union(_count_corrections(members))
        .where(measure.accepts(*score_args))
        .select("group1", "n_copies1", measure.score(*score_args), "n_partners")
        .toDF("group", "n_copies", "similarity", "n_partners")
    )


def _select_partner_counts(
    pairs: DataFrame, n_shared: Column, n_partners: Column
) -> DataFrame:
    base_overlap = F.col("core_size1") - F.col("n_missing1") - F.col("n_missing2")
    return pairs.select(
        *("group1", "n_copies1", "size1", "size2"),
        (base_overlap + n_shared).alias("overlap"),
        n_partners.alias("n_partners"),
    )


def _count_by_common_edits(members: DataFrame) -> DataFrame:
    """Count each member's matches, including itself, ignoring shared rare edits.

    A pair that shares ``s`` edits joins on ``C(s, j)`` subsets of size ``j``. Binomial inversion
    recovers the match counts per ``s`` from the join counts per ``j``.
    """
    subsets = F.aggregate(
        "common",
        F.array(F.array()).cast("array<array<long>>"),
        lambda acc, edit: F.concat(
            acc, F.transform(acc, lambda s: F.array_append(s, edit))
        ),
    )
    join_keys = ["digest", "family", "subset"]
    exploded = members.withColumn("subset", F.explode(subsets))
    exploded = exploded.withColumn("digest", F.xxhash64("family", "subset"))
    bucket_cols = suffix_columns(["size", "n_missing"], 2)
    buckets = exploded.groupBy(*join_keys, *bucket_cols).agg(
        F.sum("n_copies").alias("n")
    )
    exploded = exploded.select(
        *join_keys,
        *suffix_columns(["group", "n_copies", "size", "core_size", "n_missing"], 1),
    )

    subset_sizes = range(MAX_COMMON_EDITS + 1)
    coefficients = F.lit(
        [
            [(-1) ** (j + s) * math.comb(j, s) for s in range(j + 1)]
            for j in subset_sizes
        ]
    )
    joined = skew_join(exploded, buckets, join_keys, by=["group1"])
    joined = joined.select(
        "*", F.posexplode(coefficients[F.size("subset")]).alias("n_shared", "factor")
    )
    return _select_partner_counts(
        joined, F.col("n_shared"), F.col("factor") * F.col("n")
    )


def _count_corrections(members: DataFrame) -> DataFrame:
    """Return corrections that remove self-matches and raise the overlap of pairs sharing rare edits."""
    left, right = (
        members.select(suffix_columns(members.columns, side)) for side in (1, 2)
    )
    rare_edits = members.select("family", F.explode("rare").alias("edit"), "group")
    pairs = (
        rare_edits.toDF("family", "edit", "group1")
        .join(rare_edits.toDF("family", "edit", "group2"), ["family", "edit"])
        .where(F.col("group1") != F.col("group2"))
        .groupBy("group1", "group2")
        .agg(F.count("*").alias("n_rare"))
        .union(members.select("group", "group", F.lit(None)))
        .join(left, "group1")
        .join(right, "group2")
        .withColumn("n_more", F.explode(F.array_compact(F.array(F.lit(0), "n_rare"))))
    )
    n_more = F.col("n_more")
    n_copies = F.col("n_copies2")
    n_shared = F.size(F.array_intersect("common1", "common2")) + n_more
    return _select_partner_counts(
        pairs, n_shared, F.when(n_more == 0, -n_copies).otherwise(n_copies)
    )
