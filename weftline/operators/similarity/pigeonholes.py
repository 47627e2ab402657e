"""Pigeonhole-based candidate generation for Jaccard joins without element frequencies.

All elements are hashed into *buckets*. If the required overlap of two sets exceeds the number of
buckets, they must share two elements in the same bucket. Each set is therefore indexed by the
element pairs within each bucket, which yields roughly as many keys as it has elements. Unlike a
prefix in natural order, such a join key is selective as long as either of its elements is rare:
an element that occurs in every set does not generate candidates on its own.

The bucket count is derived from the overlap required for a pair of set sizes. It is rounded down
to a power of two, its *level*, so that indexing a set at a few levels covers all possible matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftline.functions.numbers import bit_length
from weftline.functions.sets import difference_lower_bound
from weftline.operators.similarity.measures import SimilarityMeasure
from weftline.operators.similarity.stages import suffix_columns
from weftline.operators.skew import skew_join
from weftline.sources.scratch import materialize

# Below this threshold, buckets are so large that prefix filtering is cheaper than indexing pairs.
MIN_THRESHOLD = 0.25

_HASH_BITS = 62

# Floating-point tolerance applied to bounds derived from the threshold.
_EPSILON = 1e-6

_SUMMARY_COLUMNS = ("group", "probe", "size", "signature")


def pigeonhole_candidates(groups: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    """Return distinct ``(group1, group2)`` candidates covering all similar encoded sets."""
    size1, size2 = F.col("size1"), F.col("size2")
    signature1 = F.col("signature1")
    signature2 = F.col("signature2")
    max_overlap = F.least(
        size1 - difference_lower_bound(signature1, signature2),
        size2 - difference_lower_bound(signature2, signature1),
    )
    return (
        find_key_collisions(groups, measure)
        .where(
            (size1 < size2) | ((size1 == size2) & (F.col("group1") < F.col("group2")))
        )
        .where(
            (F.col("probe1") | F.col("probe2"))
            & measure.accepts(max_overlap, size1, size2)
        )
        .select("group1", "group2")
        .distinct()
    )


def find_key_collisions(groups: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    """Return one row per key shared by two sets, treating side 1 as the smaller set."""
    size, level = F.col("size"), F.col("level")
    min_size = F.ceil(size * measure.threshold - _EPSILON)
    max_size = F.floor(size / measure.threshold + _EPSILON)
    levels = F.sequence(
        _partition_level(measure, size + min_size),
        _partition_level(measure, size + max_size),
    )
    hashes = F.transform(
        "tokens", lambda token: F.xxhash64(token).bitwiseAND(2**_HASH_BITS - 1)
    )
    hashed = groups.select(*_SUMMARY_COLUMNS, F.sort_array(hashes).alias("hashes"))
    entries = materialize(_entries(hashed.withColumn("level", F.explode(levels)))).frame

    same_size_level = _partition_level(measure, 2 * size)
    smaller = entries.where(level >= same_size_level).select(
        "key", *suffix_columns(_SUMMARY_COLUMNS, 1)
    )
    larger = entries.where(level <= same_size_level).select(
        "key", *suffix_columns(_SUMMARY_COLUMNS, 2)
    )
    return skew_join(larger, smaller, "key", by=["group2"], tiled=True)


def _partition_level(measure: SimilarityMeasure, size_sum: Column) -> Column:
    """Return the level (``2 ** (level - 1)`` buckets), or 0 if an overlap of 1 may suffice."""
    min_overlap = F.ceil(
        size_sum * (measure.threshold / (1 + measure.threshold)) - _EPSILON
    )
    return F.when(min_overlap > 1, bit_length(min_overlap - 1)).otherwise(0)


def _entries(sets: DataFrame) -> DataFrame:
    """Return one index row per ``key``, bucketing the sorted ``hashes`` by their leading bits."""
    hashes, level, bounds, bucket = map(F.col, ("hashes", "level", "bounds", "part"))

    def bucket_id_at(pos: Column) -> Column:
        return F.call_function("shiftright", F.get(hashes, pos), _HASH_BITS + 1 - level)

    positions = F.sequence(F.lit(0), F.size(hashes))
    boundaries = F.filter(
        positions, lambda pos: ~bucket_id_at(pos).eqNullSafe(bucket_id_at(pos - 1))
    )
    hash_runs = F.transform(
        F.slice(bounds, 2, F.size(bounds)),
        lambda end, i: F.slice(hashes, bounds[i] + 1, end - bounds[i]),
    )
    self_pairs = F.transform(hashes, lambda value: F.array(value, value))
    buckets = F.when(level == 0, self_pairs).otherwise(hash_runs)
    return (
        sets.withColumn("bounds", boundaries)
        .select(*_SUMMARY_COLUMNS, level, F.explode(buckets).alias("part"))
        .select("*", F.posexplode(bucket).alias("place", "one"))
        .withColumn("other", F.explode(F.slice(bucket, 1, F.col("place"))))
        .select(
            *_SUMMARY_COLUMNS, level, F.xxhash64(level, "one", "other").alias("key")
        )
    )
