"""Find similar pairs among groups of identically encoded sets, using prefix filtering.

The overlap of two sets is bounded by either set's suffix from their first common token (Xiao, Wang,
Lin and Yu, 2008). Each set is therefore indexed only by its prefix: its rarest tokens, whose
suffixes are large enough to match. Candidates come from an equi-join of these narrow index entries,
and token arrays are fetched only for candidates that pass all filters. Results stay at group level
until record pairs are requested.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftline.functions.sets import prevent_filter_pushdown, difference_lower_bound
from weftline.operators.graph.components import weak_component_labels
from weftline.operators.ranking import top_per_group
from weftline.operators.similarity.copies import DuplicateGroups
from weftline.operators.similarity.encoding import UNWEIGHTED, Weights
from weftline.operators.similarity.families import near_members
from weftline.operators.similarity.measures import SimilarityMeasure
from weftline.operators.similarity.pigeonholes import pigeonhole_candidates
from weftline.operators.similarity.stages import suffix_columns
from weftline.operators.skew import HotKeys, skew_join
from weftline.settings import TILE_ROWS
from weftline.sources.scratch import MaterializedTable, materialize

# Group-level columns carried by each index entry.
SUMMARY_COLUMNS = ("group", "probe", "size", "shareable", "signature", "margin")

# Large sets often share one rare token by chance. Their prefix is extended by a *margin* of extra
# tokens, and a similar pair must then share more than that many prefix tokens (Wang, Li and Feng,
# 2012). The margin is this fraction of the set's minimum required overlap.
MARGIN_SHARE = 1 / 16

# The cost of an array intersection is proportional to the larger array. If the size ratio of a
# matching pair can fall below this value, the smaller set's tokens are looked up by a join instead.
MIN_ARRAY_SIZE_RATIO = 1 / 10

# A token is hot if its entry count exceeds this fraction of a tile. Hot tokens are searched for
# families (clusters of near duplicates).
HOT_TOKEN_SHARE = 1 / 4


@dataclass(frozen=True)
class Matches:
    """Group-level result of a similarity join.

    ``links`` has one row per unordered pair of similar groups, ``group1 <= group2``, with their
    ``size``, ``n_copies`` and ``probe`` (each suffixed 1 and 2), ``overlap`` and ``similarity``. A
    group whose members are similar to each other is linked to itself. If ``near_members`` is set,
    links between those in the same family are omitted; ``families.count_partners`` counts them.
    """

    copies: DuplicateGroups
    links: DataFrame
    near_members: DataFrame | None = None

    def record_pairs(self) -> DataFrame:
        return self.copies.expand(self.links)


@dataclass(frozen=True)
class Matcher:
    """Matches encoded sets. Each pair has at least one ``probe`` set, or exactly one if ``across``.

    If ``depth`` names a column, each set is indexed by about that many tokens, and links between two
    sets without duplicates can be missed. With ``spanning``, links may be omitted between groups
    that are transitively connected. With ``shortlist``, a link may be omitted if, for either set,
    that many records rank above the other by similarity, with ties going to the smaller id. With
    ``counting``, near-duplicate families are separated out to be counted. With ``pigeonholes``,
    prefix filtering is not used, so tokens need not be sorted rarest first.
    """

    measure: SimilarityMeasure
    weights: Weights = UNWEIGHTED
    across: bool = False
    depth: str | None = None
    spanning: bool = False
    shortlist: int | None = None
    counting: bool = False
    pigeonholes: bool = False

    def match(self, encoded: DataFrame) -> Matches:
        size = F.col("size")
        shareable = F.col("shareable")
        records = materialize(encoded).frame
        duplicates = DuplicateGroups(
            records.where(self.measure.could_match_any(shareable, size))
        )
        entries = self._entries(duplicates.groups)
        members = None
        if self.pigeonholes:
            candidates = pigeonhole_candidates(duplicates.groups, self.measure)
        elif self.counting:
            candidates, members = self._uncounted_candidates(entries, duplicates.groups)
        elif self.spanning:
            candidates = self._spanning_candidates(entries, duplicates.groups)
        elif self.shortlist:
            candidates = self._shortlist_candidates(entries, duplicates.groups)
        else:
            candidates = self._candidates(self._meetings(entries, entries))
        if not self.across:
            duplicated_probes = duplicates.groups.where(
                F.col("probe") & (F.col("n_copies") > 1)
            )
            candidates = candidates.union(duplicated_probes.select("group", "group"))
        return Matches(duplicates, self._verify(candidates, duplicates.groups), members)

    def _entries(self, groups: DataFrame) -> DataFrame:
        """Build the prefix index: ``SUMMARY_COLUMNS``, ``token`` and its suffix weight ``rest``."""
        size, position = F.col("size"), F.col("position")
        margin = (
            F.lit(0)
            if self.depth
            else F.floor(size * self.measure.threshold * MARGIN_SHARE)
        )
        entries = (
            groups.withColumn("margin", margin)
            .select("*", F.posexplode("tokens").alias("position", "token"))
            .drop("tokens")
            .withColumn("rest", self.weights.from_here_on())
            .where(self.measure.could_match_any(F.col("rest") + F.col("margin"), size))
        )
        if self.depth:
            duplicate_tokens = entries.where(F.col("n_copies") > 1).select("token")
            extra_entries = entries.where(position >= F.col(self.depth)).join(
                duplicate_tokens, "token", "semi"
            )
            entries = entries.where(position < F.col(self.depth)).unionByName(
                extra_entries
            )
        return entries.select(*SUMMARY_COLUMNS, "token", "rest")

    def _meetings(
        self, smaller: DataFrame, larger: DataFrame, skewed_side: int = 2
    ) -> DataFrame:
        """Join index entries on ``token``, tiling each hot token across many tasks.

        Side 1 is treated as the smaller set of each pair, so it needs a shorter prefix than side 2.
        """
        overlap_bound = F.col("rest") + F.col("margin")
        smaller = smaller.where(
            self.measure.could_match_larger(overlap_bound, F.col("size"))
        )
        left = smaller.select("token", *suffix_columns([*SUMMARY_COLUMNS, "rest"], 1))
        right = larger.select("token", *suffix_columns([*SUMMARY_COLUMNS, "rest"], 2))
        sides = (left, right) if skewed_side == 1 else (right, left)
        return skew_join(*sides, "token", by=[f"group{skewed_side}"], tiled=True)

    def _meetings_except(self, entries: DataFrame, is_flagged: Column) -> DataFrame:
        """Like ``_meetings``, but skip pairs where ``is_flagged`` is true for both entries."""
        is_flagged = is_flagged.eqNullSafe(True)
        flagged = entries.where(is_flagged)
        unflagged = entries.where(~is_flagged)
        return self._meetings(unflagged, entries).unionByName(
            self._meetings(flagged, unflagged, 1)
        )

    def _families(
        self, entries: DataFrame, groups: DataFrame, hot_tokens: MaterializedTable
    ) -> tuple[DataFrame, DataFrame]:
        """Cluster near duplicates, returning ``(group, family)`` labels and the connecting edges.

        Groups that share a hot token are compared only with that token's representative group.
        """
        hot_keys = HotKeys.from_counts(hot_tokens, "token", "n")
        edges = hot_keys.join(entries, hot_tokens.frame, "token", by=["group"]).where(
            "group != leader"
        )
        edges = edges.select("leader", "group").distinct().toDF("group1", "group2")
        edges = materialize(
            self._verify(edges, groups).select("group1", "group2")
        ).frame
        return (
            weak_component_labels(edges.toDF("src", "dst")).toDF("group", "family"),
            edges,
        )

    def _meetings_across(
        self, entries: DataFrame, families: DataFrame, hot_tokens: MaterializedTable
    ) -> DataFrame:
        """Like ``_meetings``, but skip pairs within each token's largest family."""
        entries = materialize(entries.join(families, "group", "left")).frame
        largest = entries.dropna(subset="family").groupBy("token", "family").count()
        largest = largest.groupBy("token").agg(
            F.max(F.struct("count", "family")).alias("largest")
        )
        hot_keys = HotKeys.from_counts(hot_tokens, "token", "n")
        entries = materialize(
            hot_keys.join(entries, largest, "token", "left", by=["group"])
        ).frame
        return self._meetings_except(
            entries, F.col("family") == F.col("largest.family")
        )

    def _spanning_candidates(self, entries: DataFrame, groups: DataFrame) -> DataFrame:
        """Like ``_candidates``, but linear rather than quadratic in near-duplicate family size."""
        hot_tokens = _find_hot_tokens(entries)
        if not hot_tokens.rows:
            return self._candidates(self._meetings(entries, entries))
        families, edges = self._families(entries, groups, hot_tokens)
        entry_pairs = self._meetings_across(entries, families, hot_tokens)
        return self._candidates(entry_pairs).union(edges).distinct()

    def _uncounted_candidates(
        self, entries: DataFrame, groups: DataFrame
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return candidates, excluding pairs of same-family ``near_members``, and those members."""
        hot_tokens = _find_hot_tokens(entries)
        if not hot_tokens.rows:
            return self._candidates(self._meetings(entries, entries)), None
        families, _ = self._families(entries, groups, hot_tokens)
        members = near_members(materialize(groups.join(families, "group")).frame)
        families = members.select("group", "family")
        pairs = self._candidates(self._meetings_across(entries, families, hot_tokens))
        for side in (1, 2):
            side_families = families.select(suffix_columns(families.columns, side))
            pairs = pairs.join(side_families, f"group{side}", "left")
        is_same_family = (F.col("family1") == F.col("family2")).eqNullSafe(True)
        return pairs.where(~is_same_family).select("group1", "group2"), members

    def _shortlist_candidates(self, entries: DataFrame, groups: DataFrame) -> DataFrame:
        """Like ``_candidates``, but prune near-duplicate pairs that cannot rank in either top k.

        Sets with the same size and suffix are equally similar to any set whose first common token
        starts that suffix, so only those with the smallest ids can be selected. For a hot token, the
        rest (marked ``behind``) need not be joined to each other, so no margin can be applied to them.
        """
        hot_tokens = _find_hot_tokens(entries)
        if not hot_tokens.rows:
            return self._candidates(self._meetings(entries, entries))
        hot_keys = HotKeys.from_counts(hot_tokens, "token", "n")
        hot_entries = hot_keys.join(
            entries, hot_tokens.frame, "token", "left_semi", by=["group"]
        )
        hot_entries = materialize(hot_entries.select("group", "token")).frame
        suffix = F.filter("tokens", lambda token: token >= F.col("token"))
        suffixes = hot_entries.join(groups, "group").withColumn("tail", suffix)
        top_entries = top_per_group(
            suffixes, ["tail", "size", "probe"], ["first_id"], self.shortlist
        )
        outranked = (
            hot_entries.join(top_entries, ["group", "token"], "left_anti")
            .groupBy("group")
            .agg(F.collect_list("token").alias("behind"))
        )
        margin = F.when(F.col("behind").isNull(), F.col("margin")).otherwise(0)
        entries = entries.join(outranked, "group", "left").withColumns(
            {"margin": margin, "behind": F.array_contains("behind", F.col("token"))}
        )
        return self._candidates(
            self._meetings_except(materialize(entries).frame, F.col("behind"))
        )

    def _candidates(self, entry_pairs: DataFrame) -> DataFrame:
        """Return distinct ``(group1, group2)`` pairs that share enough prefix tokens to be candidates.

        The signature filter removes most false positives among small sets.
        """
        size1 = F.col("size1")
        size2 = F.col("size2")
        margin = F.col("margin1")
        probe1, probe2 = F.col("probe1"), F.col("probe2")
        signature1 = F.col("signature1")
        signature2 = F.col("signature2")
        is_ordered = (size1 < size2) | (
            (size1 == size2) & (F.col("group1") < F.col("group2"))
        )
        max_overlap = F.least(
            F.least("rest1", "rest2") + margin,
            F.col("shareable1") - difference_lower_bound(signature1, signature2),
            F.col("shareable2") - difference_lower_bound(signature2, signature1),
        )
        return (
            entry_pairs.where(is_ordered)
            .where(probe1 != probe2 if self.across else probe1 | probe2)
            .where(self.measure.accepts(max_overlap, size1, size2))
            .groupBy("group1", "group2", margin)
            .agg(F.sum(self.weights.of(F.col("token"))).alias("met"))
            .where(F.col("met") > margin)
            .select("group1", "group2")
        )

    def _verify(self, candidates: DataFrame, groups: DataFrame) -> DataFrame:
        """Verify candidates by exact score. Uses plain shuffle joins, which Spark splits if skewed."""
        if self.measure.size_ratio >= MIN_ARRAY_SIZE_RATIO:
            overlap = self.weights.total(F.array_intersect("tokens1", "tokens2"))
            pairs = _join_group_columns(candidates, groups).withColumn(
                "overlap", prevent_filter_pushdown(overlap)
            )
        else:
            pairs = _join_group_columns(
                self._look_up_overlaps(candidates, groups), groups
            )
        score_args = F.col("overlap"), F.col("size1"), F.col("size2")
        return (
            pairs.drop("tokens1", "tokens2")
            .where(self.measure.accepts(*score_args))
            .withColumn("similarity", self.measure.score(*score_args))
        )

    def _look_up_overlaps(self, candidates: DataFrame, groups: DataFrame) -> DataFrame:
        group_tokens = groups.select(
            F.col("group").alias("group2"), F.explode("tokens").alias("token")
        )
        return (
            candidates.join(
                groups.select(F.col("group").alias("group1"), "tokens"), "group1"
            )
            .select("group1", "group2", F.explode("tokens").alias("token"))
            .join(group_tokens, ["group2", "token"], "left_semi")
            .groupBy("group1", "group2")
            .agg(F.sum(self.weights.of(F.col("token"))).alias("overlap"))
        )


def _find_hot_tokens(entries: DataFrame) -> MaterializedTable:
    """Return ``(token, leader, n)`` per hot token; ``leader`` is an arbitrary representative group."""
    return materialize(
        entries.groupBy("token")
        .agg(
            F.min_by("group", F.xxhash64("group")).alias("leader"),
            F.count("*").alias("n"),
        )
        .where(F.col("n") > HOT_TOKEN_SHARE * TILE_ROWS.of(entries.sparkSession)),
        largest=F.max("n"),
    )


def _join_group_columns(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Order each pair so that ``group1 <= group2``, and join in both groups' columns."""
    pairs = pairs.withColumns(
        {
            "group1": F.least("group1", "group2"),
            "group2": F.greatest("group1", "group2"),
        }
    )
    group_cols = ["group", "probe", "n_copies", "size", "tokens"]
    for side in (1, 2):
        pairs = pairs.join(
            groups.select(suffix_columns(group_cols, side)), f"group{side}"
        )
    return pairs
