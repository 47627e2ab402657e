"""Collocation extraction: find phrases whose parts co-occur far more often than they occur apart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftline.functions.numbers import integer_divide
from weftline.llm.corpus import join_stored, store
from weftline.llm.stripes import count_stripes, extend_prefixes, summarize_prefixes
from weftline.operators.ranking import global_rank
from weftline.sources.scratch import MaterializedTable

# The score of a phrase whose parts only ever occur together.
MAX_SCORE = 1_000_000

# Placeholder for a null language.
UNDETERMINED_LANGUAGE = "und"


def find_collocations(
    documents: DataFrame,
    language: Column | str = "lang",
    *,
    max_words: int = 3,
    min_count: int = 10,
    fragment_percent: int = 50,
) -> DataFrame:
    """Return ``(lang, phrase, count, first_count, rest_count, n_words, score)`` per collocation.

    Texts are split on ``stripes.PHRASE_DELIMITERS``, and A-Z are lowercased. A candidate is an
    n-gram of 2 to ``max_words`` words that occurs at least ``min_count`` times, including overlaps,
    among the ``n_words`` words of one language. Each split into a prefix and a suffix scores
    exactly ``MAX_SCORE * count ** 2 // (first_count * rest_count)``. The lowest-scoring split is
    used, with ties going to the earliest. Fragments are dropped: a candidate is a fragment if a
    longer candidate contains it and has at least ``fragment_percent`` percent of its count.

    Input rows are not deduplicated. Null or empty texts and all other columns are ignored, and an
    empty input produces an empty result.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("max_words must be at least 2, and min_count at least 1")
    texts = documents.select(
        F.coalesce(language, F.lit(UNDETERMINED_LANGUAGE)), "text"
    ).toDF("lang", "text")
    vocabulary, *ngram_levels = count_stripes(texts, max_words, min_count)
    stripes = reduce(DataFrame.union, ngram_levels)
    prefixes = summarize_prefixes(stripes).where(F.col("total") >= min_count)
    prefixes = store(prefixes.withColumnRenamed("prefix", "part"))

    scored = _find_weakest_splits(
        _drop_fragments(stripes, prefixes.frame, fragment_percent), prefixes
    )
    word_totals = store(
        summarize_prefixes(vocabulary).select("lang", F.col("total").alias("n_words"))
    )
    return join_stored(store(scored).frame, word_totals, "lang", by=["phrase"]).select(
        "lang", "phrase", "count", "first_count", "rest_count", "n_words", "score"
    )


def top_collocations(collocations: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` per language by score, count and phrase, with a 1-based ``rank``.

    Rows are numbered by one global range sort, so a skewed language is spread over many tasks.
    """
    sort_keys = ["lang", F.desc("score"), F.desc("count"), "phrase"]
    numbered = global_rank(collocations, sort_keys, "_number")
    language_offsets = store(
        numbered.groupBy("lang").agg(F.min("_number").alias("_first"))
    )
    rank = (F.col("_number") - F.col("_first") + 1).alias("rank")
    ranked = join_stored(numbered, language_offsets, "lang", by=["_number"])
    return ranked.select("lang", rank, *collocations.drop("lang").columns).where(
        F.col("rank") <= k
    )


def _drop_fragments(
    stripes: DataFrame, prefixes: DataFrame, fragment_percent: int
) -> DataFrame:
    """Return the candidates that are not fragments of a longer candidate.

    Only one-word extensions need checking, since the most frequent longer phrase is one of them.
    The highest count for an appended word is the maximum of the phrase's own stripe; for a
    prepended word, it is the maximum over the entries that have the phrase as a suffix.
    """
    candidates = extend_prefixes(stripes)
    phrase = F.col("phrase")
    suffixes = candidates.select(
        "lang", F.substr(phrase, F.instr(phrase, " ") + 1), "count"
    )
    max_extension_counts = (
        prefixes.select("lang", F.col("part").alias("phrase"), "most")
        .union(suffixes)
        .groupBy("lang", "phrase")
        .agg(F.max("most").alias("most"))
    )
    is_standalone = F.col("most").isNull() | (
        100 * F.col("most") < fragment_percent * F.col("count")
    )
    filtered = (
        candidates.join(max_extension_counts, ["lang", "phrase"], "left")
        .where(is_standalone)
        .drop("most")
    )
    return store(filtered).frame


def _find_weakest_splits(phrases: DataFrame, prefixes: MaterializedTable) -> DataFrame:
    n_words = F.size(F.split("phrase", " "))
    split_index = F.col("cut")
    splits = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), n_words - 1)))
    for name, n_part_words in (
        ("first_count", split_index),
        ("rest_count", split_index - n_words),
    ):
        part = F.call_function(
            "substring_index", F.col("phrase"), F.lit(" "), n_part_words
        )
        splits = join_stored(
            splits.withColumn("part", part), prefixes, ["part", "lang"], by=["phrase"]
        )
        splits = splits.withColumnRenamed("total", name).drop("part", "most")

    count, first_count, rest_count = (
        F.col(name).cast("decimal(38,0)")
        for name in ("count", "first_count", "rest_count")
    )
    score = integer_divide(count * count * MAX_SCORE, first_count * rest_count).alias(
        "score"
    )
    weakest_split = F.min(
        F.struct(score, split_index, "first_count", "rest_count")
    ).alias("weakest")
    return (
        splits.groupBy(*phrases.columns)
        .agg(weakest_split)
        .select(*phrases.columns, "weakest.*")
    )
