"""Encode sets as sorted token arrays for the matcher.

An encoded set has the following columns:

- ``id`` and ``probe``, passed through from the input;
- ``size``, the total weight of its elements;
- ``tokens``, the elements that may also occur in another set, sorted in a global order;
- ``shareable``, the total weight of the tokens;
- ``signature``, a 64-bit bitmap signature of the tokens.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weftline.functions.ids import (
    MAX_TIER,
    get_id_tier,
    graded_hash,
    tiered_id,
    count_to_tier,
)
from weftline.functions.numbers import bit_length, integer_divide
from weftline.functions.sets import bit_signature
from weftline.operators.skew import HotKeys
from weftline.sources.scratch import MaterializedTable, materialize

# Sizes of the nested top-N lists of frequent elements that ``encode_by_hash`` inlines in the query plan.
POPULARITY_TIERS = (10_000, 1_000, 100, 10)
MIN_POPULAR_FREQ = 200


class Weights:
    """Element weighting scheme. This base class gives every element a weight of 1."""

    def grade(self, freq: Column) -> Column:
        """Return the sort tier of an element found in ``freq`` records; rarer elements sort first."""
        return count_to_tier(freq)

    def of(self, token: Column) -> Column:
        return F.lit(1)

    def of_unique_element(self) -> int:
        return 1

    def total(self, tokens: Column) -> Column:
        return F.size(tokens).cast("long")

    def from_here_on(self) -> Column:
        """Return the suffix weight of each exploded token in a ``group``, including that token."""
        return F.col("shareable") - F.col("position")


@dataclass(frozen=True)
class IdfWeights(Weights):
    """Weights an element found in ``freq`` of ``n_sets`` sets as ``1 + floor(log2(n_sets / freq))``.

    The weight is encoded in the token's tier, so no lookup is needed.
    """

    n_sets: int

    def grade(self, freq: Column) -> Column:
        return MAX_TIER - bit_length(integer_divide(F.lit(self.n_sets), freq))

    def of(self, token: Column) -> Column:
        return MAX_TIER - get_id_tier(token)

    def of_unique_element(self) -> int:
        return self.n_sets.bit_length()

    def total(self, tokens: Column) -> Column:
        zero = F.lit(0).cast("long")
        return F.aggregate(tokens, zero, lambda acc, token: acc + self.of(token))

    def from_here_on(self) -> Column:
        suffix_window = Window.partitionBy("group").orderBy(F.desc("position"))
        return F.sum(self.of(F.col("token"))).over(suffix_window)


UNWEIGHTED = Weights()


def encode_in_natural_order(sets: DataFrame) -> DataFrame:
    """Encode ``(id, probe, elements)`` rows using the sorted elements as tokens, without a shuffle."""
    size = UNWEIGHTED.total(F.col("elements"))
    return sets.select(
        "id",
        "probe",
        size.alias("size"),
        F.sort_array("elements").alias("tokens"),
        size.alias("shareable"),
        bit_signature("elements").alias("signature"),
    )


def count_elements(
    memberships: DataFrame, weights: Weights = UNWEIGHTED, min_freq: int = 2
) -> MaterializedTable:
    """Return ``(element, freq, token)`` for elements that occur in at least ``min_freq`` rows."""
    return materialize(
        memberships.groupBy("element")
        .agg(F.count("*").alias("freq"))
        .where(F.col("freq") >= min_freq)
        .withColumn("token", tiered_id(weights.grade(F.col("freq")))),
        largest=F.max("freq"),
    )


def encode_by_rarity(
    memberships: DataFrame,
    weights: Weights = UNWEIGHTED,
    vocabulary: MaterializedTable | None = None,
) -> DataFrame:
    """Encode ``(id, probe, element)`` rows with integer tokens that sort rarest first.

    Elements unique to one record count towards its size but get no token. Records that differ only
    in such elements therefore have the same encoding and are compared once. Unweighted input may
    contain duplicate rows. Pass ``vocabulary`` to reuse a precomputed ``count_elements`` result.
    """
    vocabulary = vocabulary or count_elements(memberships, weights)
    token_lookup = vocabulary.frame.where(F.col("freq") > 1).drop("freq")
    token_weight = weights.total(F.col("tokens"))
    return (
        HotKeys.from_counts(vocabulary, "element", "freq")
        .join(memberships, token_lookup, "element", "left", by=["id"])
        .groupBy("id", "probe")
        .agg(
            F.sort_array(F.collect_set("token")).alias("tokens"),
            F.count_if(F.col("token").isNull()).alias("n_unique"),
        )
        .select(
            "id",
            "probe",
            (token_weight + F.col("n_unique") * weights.of_unique_element()).alias(
                "size"
            ),
            "tokens",
            token_weight.alias("shareable"),
            bit_signature("tokens").alias("signature"),
        )
    )


def encode_by_hash(sets: DataFrame) -> DataFrame:
    """Encode ``(id, probe, elements)`` rows with hashes as tokens, avoiding a vocabulary join.

    Tier 0 tokens sort first, in random order. The most frequent elements are collected into a short
    list and sort last: the top 10 after the rest of the top 100, and so on.
    """
    top_elements = (
        sets.select(F.explode("elements").alias("element"))
        .groupBy(F.xxhash64("element").alias("hashed"))
        .count()
        .where(F.col("count") >= MIN_POPULAR_FREQ)
        .orderBy(F.desc("count"), "hashed")
        .take(POPULARITY_TIERS[0])
    )
    # One SQL literal per tier is much faster to build than thousands of column literals.
    tiers = [
        ", ".join(f"{row['hashed']}L" for row in top_elements[:length])
        for length in POPULARITY_TIERS
    ]
    tier_sql = (
        " + ".join(f"int(hashed IN ({tier}))" for tier in tiers)
        if top_elements
        else "0"
    )
    hashed = sets.withColumn(
        "hashes", F.transform("elements", lambda element: F.xxhash64(element))
    )
    tokens = F.zip_with(
        F.expr(f"transform(hashes, hashed -> {tier_sql})"), "hashes", graded_hash
    )
    return encode_in_natural_order(hashed.withColumn("elements", tokens))
