"""Summaries of a similarity join whose output is no larger than the input.

These operate on links between duplicate groups and never enumerate record pairs, so their cost
stays linear even if a third of all records are duplicates of one set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftline.functions.numbers import integer_divide
from weftline.operators.graph.components import (
    labels_to_components,
    weak_component_labels,
)
from weftline.operators.ranking import top_per_group
from weftline.operators.similarity.families import count_partners
from weftline.operators.similarity.joins import match_sets
from weftline.operators.similarity.matching import Matcher, Matches
from weftline.operators.similarity.measures import Jaccard
from weftline.operators.skew import skew_join
from weftline.sources.scratch import materialize


def _symmetrize_links(links: DataFrame) -> DataFrame:
    """Emit each link in both directions as ``group`` and ``partner``. Self-links appear once."""
    is_self_link = F.col("group1") == F.col("group2")
    directions = [
        F.struct(
            F.col(f"group{side}").alias("group"),
            F.col(f"probe{side}").alias("probe"),
            F.col(f"n_copies{side}").alias("n_copies"),
            F.col(f"group{other_side}").alias("partner"),
            (F.col(f"n_copies{other_side}") - is_self_link.cast("int")).alias(
                "n_partners"
            ),
        )
        for side, other_side in ((1, 2), (2, 1))
    ]
    directed_links = F.when(is_self_link, F.array(directions[0])).otherwise(
        F.array(*directions)
    )
    return links.select("similarity", F.inline(directed_links))


def _build_shortlists(matches: Matches, k: int) -> DataFrame:
    """Return ``(id, shortlist)`` with each probe's ``k`` most similar records, possibly itself.

    Entries are ``(similarity, id)``, ordered by descending similarity, then by id. All members of a
    group share one list, and only the ``k`` smallest ids of another group can qualify for it.
    """
    top_members = top_per_group(matches.copies.members, ["group"], ["id"], k).select(
        "group", "id"
    )
    links = materialize(_symmetrize_links(matches.links).where("probe")).frame
    candidates = skew_join(
        links, top_members.toDF("partner", "id"), "partner", by=["group"]
    )
    shortlists = (
        top_per_group(candidates, ["group"], [F.desc("similarity"), "id"], k)
        .groupBy("group")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "similarity", "id"))).alias(
                "shortlist"
            )
        )
    )
    return matches.copies.per_member(shortlists).select("id", "shortlist")


def _shortlist_without(id_col: str) -> Column:
    return F.filter("shortlist", lambda entry: ~entry["id"].eqNullSafe(F.col(id_col)))


def top_neighbors(sets: DataFrame, threshold: float, k: int) -> DataFrame:
    """Return ``(id, place, neighbor_id, similarity)`` for each record's ``k`` nearest neighbors."""
    matches = match_sets(sets, Matcher(Jaccard(threshold), shortlist=k + 1))
    return (
        _build_shortlists(matches, k + 1)
        .select(
            "id",
            F.posexplode(F.slice(_shortlist_without("id"), 1, k)).alias(
                "index", "entry"
            ),
        )
        .select("id", F.col("index") + 1, "entry.id", "entry.similarity")
        .toDF("id", "place", "neighbor_id", "similarity")
    )


def best_matches(
    incoming: DataFrame, catalog: DataFrame, threshold: float
) -> DataFrame:
    """Return ``(id, match_id, similarity)`` for each incoming set's most similar catalog record.

    Unmatched sets get nulls. ``incoming`` has a nullable ``own_id`` column identifying a catalog
    record to exclude from its matches. Ties are broken by smallest id.
    """
    matches = match_sets(
        incoming, Matcher(Jaccard(threshold), across=True, shortlist=2), catalog
    )
    return (
        incoming.join(_build_shortlists(matches, 2), "id", "left")
        .select("id", F.get(_shortlist_without("own_id"), 0).alias("best"))
        .select("id", F.col("best.id").alias("match_id"), "best.similarity")
    )


def threshold_sweep(sets: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Return ``(threshold_pct, n_pairs, n_records)``, the join cardinality at each threshold.

    A single join at the lowest threshold is reused for all of them. Pairs within a large family of
    near-duplicates are counted without being enumerated.
    """
    percents = sorted(set(percents))
    measure = Jaccard(percents[0] / 100)
    matches = match_sets(sets, Matcher(measure, counting=True))
    partner_counts = _symmetrize_links(matches.links).select(
        "group", "n_copies", "similarity", "n_partners"
    )
    if matches.near_members is not None:
        partner_counts = partner_counts.unionByName(
            count_partners(matches.near_members, measure)
        )
    n_copies = F.col("n_copies")

    def sum_partners(percent: int) -> Column:
        qualifying_count = F.when(
            F.col("similarity") >= percent / 100, F.col("n_partners")
        )
        return F.sum(qualifying_count).alias(f"partners_{percent}")

    def aggregate_totals(percent: int) -> Column:
        n_partners = F.col(f"partners_{percent}")
        return F.struct(
            F.lit(percent).alias("threshold_pct"),
            integer_divide(F.zeroifnull(F.sum(n_copies * n_partners)), F.lit(2)).alias(
                "n_pairs"
            ),
            F.zeroifnull(F.sum(F.when(n_partners > 0, n_copies))).alias("n_records"),
        )

    return (
        partner_counts.groupBy("group", "n_copies")
        .agg(*map(sum_partners, percents))
        .agg(F.array(*map(aggregate_totals, percents)).alias("sweep"))
        .select(F.inline("sweep"))
    )


def cluster_similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Return ``(id, cluster_id, cluster_size)`` from the connected components of similar pairs.

    ``cluster_id`` is the smallest id in the cluster. Unmatched records form singleton clusters.
    """
    matches = match_sets(sets, Matcher(Jaccard(threshold), spanning=True))
    group_labels = weak_component_labels(
        matches.links.select("group1", "group2").toDF("src", "dst")
    )
    labels = matches.copies.per_member(
        group_labels.toDF("group", "label"), member="node"
    )
    components = labels_to_components(materialize(labels.select("node", "label")).frame)
    return sets.join(components.withColumnRenamed("node", "id"), "id", "left").select(
        "id",
        F.coalesce("component", "id").alias("cluster_id"),
        F.coalesce("component_size", F.lit(1)).alias("cluster_size"),
    )
