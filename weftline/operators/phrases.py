"""Closed frequent phrase mining: recurring phrases of any length not subsumed by a longer one.

Phrases are extended to the right from every term, and their maximum length at least doubles with
each pass. Infrequent phrases are pruned. So are phrases that are always preceded by the same term,
since they and all their extensions are subsumed by a longer phrase. A long repeated passage is thus
soon extended from its first term only, at a cost linear in its length. Phrases are identified by
their hashes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftline.functions.text import terms
from weftline.operators.sizing import with_shuffle_sizing
from weftline.operators.skew import HotKeys, skew_join
from weftline.sources.scratch import materialize

_PHRASE_KEY = ["hash1", "hash2"]
_SIDES = ("before", "after")

# During aggregation, one phrase occurrence uses as much memory as this many narrow rows.
_OCCURRENCE_WIDTH = 4


def recurring_phrases(lines: DataFrame, min_lines: int = 5) -> DataFrame:
    """Find the phrases of two or more terms that occur in at least ``min_lines`` lines.

    Returns ``(phrase, n_terms, n_lines)``. A phrase is omitted if a longer one that contains it
    occurs in the same number of lines. Every row of ``lines`` counts, including duplicates, but
    only once per phrase regardless of how often it repeats that phrase.
    """
    # Deduplicate lines so each is processed once, keeping the duplicate count as a weight.
    unique_lines = materialize(
        lines.groupBy(terms("text").alias("terms"))
        .agg(F.count("*").alias("weight"))
        .where(F.size("terms") > 1)
        .withColumn("codes", F.transform("terms", lambda term: F.xxhash64(term)))
        .withColumn("line", F.monotonically_increasing_id()),
        n_starts=F.sum(F.size("terms") - 1),
    )
    starts = unique_lines.frame.withColumn(
        "starts", F.sequence(F.lit(1), F.size("codes") - 1)
    )
    n_starts = n_active = unique_lines.metrics["n_starts"] or 1

    # Each pass may generate as many occurrences as the first, so the length grows faster when few
    # phrases remain active.
    length, candidates, n_retained = 1, [], 0
    while n_active:
        max_length = min(length + max(length, n_starts // n_active), 2**30)
        can_extend = (F.col("n_terms") == max_length) & F.col("after").isNotNull()
        occurrences = _uses(
            with_shuffle_sizing(starts, _OCCURRENCE_WIDTH * n_starts),
            length + 1,
            max_length,
        )
        frequent = _filter_candidate_phrases(occurrences, min_lines)
        retained = materialize(
            frequent.where(can_extend | F.col("after_varies")),
            n_open=F.count_if(can_extend),
        )
        candidates.append(retained.frame.where("after_varies"))
        active_starts = (
            retained.frame.where(can_extend)
            .groupBy("line")
            .agg(F.collect_list("start"))
        )
        starts = unique_lines.frame.join(active_starts.toDF("line", "starts"), "line")
        length = max_length
        n_active = retained.metrics["n_open"]
        n_retained = n_retained + retained.rows

    occurrences = with_shuffle_sizing(
        reduce(DataFrame.union, candidates), _OCCURRENCE_WIDTH * n_retained
    )
    closed_phrases = materialize(_filter_closed_phrases(occurrences)).frame
    phrase = F.array_join(
        F.slice("terms", F.col("start"), F.col("n_terms")), " "
    ).alias("phrase")
    with_terms = skew_join(closed_phrases, unique_lines.frame, "line", by=_PHRASE_KEY)
    return with_terms.select(phrase, "n_terms", "n_lines")


def _uses(lines: DataFrame, shortest: int, longest: int) -> DataFrame:
    """Return one row per phrase occurrence at each line's ``starts``, with any adjacent terms."""
    start, n_terms = F.col("start"), F.col("n_terms")
    lengths = F.sequence(
        F.lit(shortest), F.least(F.size("codes") - start + 1, F.lit(longest))
    )
    hashes = F.slice("codes", start, n_terms)
    return (
        lines.select("line", "weight", "codes", "starts")
        .repartition("line")
        .withColumn("start", F.explode("starts"))
        .withColumn("n_terms", F.explode(lengths))
        .select(
            *(
                F.xxhash64(F.lit(seed), hashes).alias(name)
                for seed, name in enumerate(_PHRASE_KEY)
            ),
            *("line", "weight", start, n_terms),
            F.get("codes", start - 2).alias("before"),
            F.get("codes", start + n_terms - 1).alias("after"),
        )
    )


def _filter_candidate_phrases(occurrences: DataFrame, min_lines: int) -> DataFrame:
    """Keep occurrences of frequent phrases whose preceding term varies, adding ``n_lines``."""

    def neighbor_varies(side: str) -> Column:
        """Test whether the adjacent term varies. Each line boundary counts as a distinct term."""
        at_line_boundary = F.sum(f"n_{side}") < F.sum("n_uses")
        return at_line_boundary | (F.min(f"least_{side}") < F.max(f"most_{side}"))

    agg_fns = {"n": F.count, "least": F.min, "most": F.max}
    side_aggs = [
        fn(side).alias(f"{name}_{side}")
        for side in _SIDES
        for name, fn in agg_fns.items()
    ]
    phrase_stats = materialize(
        occurrences.groupBy("line", "weight", *_PHRASE_KEY)
        .agg(F.count("*").alias("n_uses"), *side_aggs)
        .groupBy(*_PHRASE_KEY)
        .agg(
            F.sum("weight").alias("n_lines"),
            F.sum("n_uses").alias("all_uses"),
            *(neighbor_varies(side).alias(f"{side}_varies") for side in _SIDES),
        )
        .where((F.col("n_lines") >= min_lines) & F.col("before_varies")),
        largest=F.max("all_uses"),
    )
    hot_keys = HotKeys.from_counts(phrase_stats, _PHRASE_KEY[0], "all_uses")
    candidates = phrase_stats.frame.select(*_PHRASE_KEY, "n_lines", "after_varies")
    return hot_keys.join(occurrences, candidates, _PHRASE_KEY, by=["line", "start"])


def _filter_closed_phrases(occurrences: DataFrame) -> DataFrame:
    """Return one occurrence of each phrase that has no one-term extension in all of its lines."""
    neighbors = F.posexplode(F.array(*_SIDES)).alias("side", "term")
    subsumed = (
        occurrences.select(*_PHRASE_KEY, "n_lines", "line", "weight", neighbors)
        .dropna(subset="term")
        .distinct()
        .groupBy(*_PHRASE_KEY, "n_lines", "side", "term")
        .agg(F.sum("weight").alias("n_extended"))
        .where(F.col("n_extended") == F.col("n_lines"))
    )
    by_phrase = occurrences.groupBy(*_PHRASE_KEY, "n_terms", "n_lines")
    examples = by_phrase.agg(F.min(F.struct("line", "start")).alias("use"))
    return (
        examples.join(subsumed, _PHRASE_KEY, "left_anti")
        .select("*", "use.*")
        .drop("use")
    )
