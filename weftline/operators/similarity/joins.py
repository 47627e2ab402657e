"""Joins that return pairs of similar records. Empty sets never match."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftline.functions.ids import get_id_tier
from weftline.operators.similarity.counting import join_by_counting
from weftline.operators.similarity.encoding import (
    IdfWeights,
    encode_by_hash,
    encode_by_rarity,
    encode_in_natural_order,
)
from weftline.operators.similarity.matching import Matcher, Matches
from weftline.operators.similarity.measures import Containment, Jaccard
from weftline.operators.similarity.pigeonholes import MIN_THRESHOLD
from weftline.operators.similarity.stages import (
    explode_memberships,
    order_by_rarity,
    build_prefix_index,
    smaller_id_first,
)
from weftline.operators.skew import HotKeys
from weftline.settings import HOT_KEY_THRESHOLD
from weftline.sources.scratch import MaterializedTable, materialize

# Element orderings. Both produce the same pairs. Natural order skips the frequency-counting pass;
# it handles a single frequent element, but is slow when many elements are frequent.
BY_FREQUENCY = "frequency"
NATURAL = "natural"
ORDERS = (BY_FREQUENCY, NATURAL)


def _with_probe_flag(sets: DataFrame, probe: bool = True) -> DataFrame:
    return sets.select("id", "elements", F.lit(probe).alias("probe"))


def _to_record_pairs(matches: Matches) -> DataFrame:
    return matches.record_pairs().select(*smaller_id_first(), "overlap", "similarity")


def _validate_order(order: str) -> None:
    if order not in ORDERS:
        raise ValueError(f"order must be one of {ORDERS}, not {order!r}")


def match_sets(
    sets: DataFrame,
    matcher: Matcher,
    other_sets: DataFrame | None = None,
    vocabulary: MaterializedTable | None = None,
) -> Matches:
    """Match ``sets`` as probes along with ``other_sets``, which are not matched with each other."""
    records = _with_probe_flag(sets)
    if other_sets is not None:
        records = records.unionByName(_with_probe_flag(other_sets, probe=False))
    return matcher.match(
        encode_by_rarity(explode_memberships(records), matcher.weights, vocabulary)
    )


def _match_in_natural_order(sets: DataFrame, measure: Jaccard) -> Matches:
    matcher = Matcher(measure, pigeonholes=measure.threshold >= MIN_THRESHOLD)
    return matcher.match(encode_in_natural_order(_with_probe_flag(sets)))


def similarity_join(
    sets: DataFrame,
    threshold: float,
    order: str = BY_FREQUENCY,
    vocabulary: MaterializedTable | None = None,
) -> DataFrame:
    """Return ``(id1, id2, similarity)`` for each pair ``id1 < id2`` that meets a Jaccard threshold.

    Pass ``vocabulary`` to reuse a precomputed ``count_elements`` result for the sets.
    """
    _validate_order(order)
    measure = Jaccard(threshold)
    if order == NATURAL:
        return _to_record_pairs(_match_in_natural_order(sets, measure)).drop("overlap")
    return _to_record_pairs(
        match_sets(sets, Matcher(measure), vocabulary=vocabulary)
    ).drop("overlap")


def membership_join(
    memberships: DataFrame, measure: Jaccard, order: str = BY_FREQUENCY
) -> DataFrame:
    """Return ``(id1, id2, overlap, similarity)`` for similar sets given as ``(id, element)`` rows.

    Duplicate rows and nulls are dropped. Sets may be of any size: those too large for an array stay
    exploded, and are joined by counting overlaps with the few sets large enough to match them.
    """
    _validate_order(order)
    deduplicated = materialize(
        memberships.select("id", "element").dropna().distinct()
    ).frame
    array_limit = HOT_KEY_THRESHOLD.of(deduplicated.sparkSession)
    size = F.col("size")
    sizes = deduplicated.groupBy("id").agg(F.count("*").alias("size"))
    if sizes.where(size > array_limit).isEmpty():
        return _join_as_arrays(deduplicated, measure, order)

    min_match_size = math.floor(measure.size_ratio * array_limit)
    large_sets = materialize(sizes.where(size >= min_match_size), largest=F.max("size"))
    hot_ids = HotKeys.from_counts(large_sets, "id", "size")
    with_size = materialize(
        hot_ids.join(deduplicated, large_sets.frame, "id", "left", by=["element"])
    ).frame
    pairs = _join_as_arrays(
        with_size.where(size.isNull() | (size <= array_limit)), measure, order
    )
    if large_sets.rows < 2:
        return pairs
    large_pairs = join_by_counting(
        with_size.where(size.isNotNull()).drop("size"), measure
    )
    oversized_pairs = large_pairs.where(F.greatest("size1", "size2") > array_limit)
    return pairs.unionByName(oversized_pairs.select(*pairs.columns))


def _join_as_arrays(memberships: DataFrame, measure: Jaccard, order: str) -> DataFrame:
    if order == NATURAL:
        sets = memberships.groupBy("id").agg(
            F.collect_list("element").alias("elements")
        )
        return _to_record_pairs(_match_in_natural_order(sets, measure))
    encoded = encode_by_rarity(
        memberships.select("id", "element", F.lit(True).alias("probe"))
    )
    return _to_record_pairs(Matcher(measure).match(encoded))


def partial_sets_join(
    partial_sets: DataFrame,
    measure: Jaccard,
    order: str = BY_FREQUENCY,
    vocabulary: MaterializedTable | None = None,
) -> DataFrame:
    """Like ``membership_join``, for stored ``(id, elements)`` rows; rows sharing an id form one set.

    Unless a set is too large for an array, the partial sets are merged during encoding.
    """
    _validate_order(order)
    sizes = partial_sets.groupBy("id").agg(F.sum(F.size("elements")).alias("size"))
    oversized = sizes.where(
        F.col("size") > HOT_KEY_THRESHOLD.of(partial_sets.sparkSession)
    )
    if order == NATURAL or not oversized.isEmpty():
        return membership_join(explode_memberships(partial_sets), measure, order)
    encoded = encode_by_rarity(
        explode_memberships(_with_probe_flag(partial_sets)), vocabulary=vocabulary
    )
    return _to_record_pairs(Matcher(measure).match(encoded))


def find_candidate_partners(
    new_sets: DataFrame, old_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the ids of old sets that contain a prefix element of a new set, as any match must."""
    prefix_elements = materialize(
        build_prefix_index(order_by_rarity(new_sets), threshold)
        .select("element")
        .distinct()
    ).frame
    return (
        explode_memberships(old_sets)
        .join(prefix_elements, "element", "left_semi")
        .select("id")
    )


def join_with_partners(
    new_sets: DataFrame, candidate_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return ``(id1, id2, similarity)`` for new sets that match each other or ``candidate_sets``."""
    return _to_record_pairs(
        match_sets(new_sets, Matcher(Jaccard(threshold)), candidate_sets)
    ).drop("overlap")


def incremental_similarity_join(
    new_sets: DataFrame, old_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the additional ``similarity_join`` rows from adding ``new_sets`` to ``old_sets``.

    The inputs must have disjoint ids. The old sets are scanned, and only candidates enter the join.
    """
    candidate_ids = find_candidate_partners(new_sets, old_sets, threshold)
    candidate_sets = materialize(old_sets.join(candidate_ids, "id", "left_semi")).frame
    return join_with_partners(new_sets, candidate_sets, threshold)


def containment_join(sets: DataFrame, threshold: float) -> DataFrame:
    """Return ``(inner_id, outer_id, containment)`` for ordered pairs that meet ``threshold``.

    ``containment`` is the fraction of the inner set that is also in the outer set.
    """
    directions = [
        F.struct(
            F.col(f"id{inner}").alias("inner_id"),
            F.col(f"id{outer}").alias("outer_id"),
            (F.col("overlap") / F.col(f"size{inner}")).alias("containment"),
        )
        for inner, outer in ((1, 2), (2, 1))
    ]
    pairs = match_sets(sets, Matcher(Containment(threshold))).record_pairs()
    return pairs.select(F.inline(F.array(*directions))).where(
        F.col("containment") >= threshold
    )


def rarity_weighted_join(sets: DataFrame, threshold: float) -> DataFrame:
    """Like ``similarity_join``, with IDF weights: halving an element's frequency adds 1 to its weight."""
    measure = Jaccard(threshold)
    weights = IdfWeights(n_sets=sets.where(F.size("elements") > 0).count())
    return _to_record_pairs(match_sets(sets, Matcher(measure, weights))).drop("overlap")


def approx_similarity_join(
    sets: DataFrame, threshold: float, miss_rate: float = 0.01
) -> DataFrame:
    """Approximate ``similarity_join`` without shuffling the exploded elements.

    Elements are compared by 56-bit hashes, and each set is indexed by only its few smallest (a
    bottom-k MinHash sketch). These form a random sample, so a few are enough to find an element
    shared with a similar set: a pair is missed with probability at most ``miss_rate``. Frequent
    elements would skew their buckets and are excluded from the sample; a set that could match on
    those alone is indexed as in the exact join. Pairs involving a set with duplicates are never
    missed, so each miss loses only one pair.
    """
    if not 0 < miss_rate < 1:
        raise ValueError(f"miss_rate must be above 0 and below 1, not {miss_rate}")
    matcher = Matcher(Jaccard(threshold), depth="depth")
    size = F.col("size")
    n_infrequent = F.size(F.filter("tokens", lambda token: get_id_tier(token) == 0))
    sample_miss_prob = F.try_divide((1 - threshold) * size, n_infrequent)
    n_samples = F.when(
        sample_miss_prob < 1, F.ceil(math.log(miss_rate / 2) / F.ln(sample_miss_prob))
    )
    encoded = encode_by_hash(_with_probe_flag(sets)).withColumn(
        "depth", F.least(n_samples, size).cast("int")
    )
    return _to_record_pairs(matcher.match(encoded)).drop("overlap")
