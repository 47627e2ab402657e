"""Corpus statistics. ``lines`` is any DataFrame with a ``text`` column; every row is counted."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weftline.functions.numbers import integer_divide
from weftline.functions.text import cased_words, distinct_terms, terms, utf16_length
from weftline.operators.lists import collect_sorted_lists
from weftline.operators.ranking import top_k_rows, top_per_group
from weftline.operators.skew import HotKeys
from weftline.sources.scratch import materialize

WORDS = "words"
TERMS = "terms"
_TOKENIZERS = {WORDS: cased_words, TERMS: terms}

# Frequent-item sketches are merged in two levels; this is the fan-in of the first level.
SKETCHES_PER_MERGE = 512


def word_table(lines: DataFrame, dialect: str = WORDS) -> DataFrame:
    """Tokenize ``text`` into one row per word, with its 1-based position in the line, ``word_no``.

    ``dialect`` selects the tokenizer, ``WORDS`` or ``TERMS``.
    """
    if dialect not in _TOKENIZERS:
        raise ValueError(
            f"dialect must be one of {sorted(_TOKENIZERS)}, not {dialect!r}"
        )
    other_cols = [name for name in lines.columns if name != "text"]
    tokens = F.posexplode(_TOKENIZERS[dialect]("text")).alias("word_no", "word")
    normalized_cols = {"word_no": F.col("word_no") + 1, "word": F.lower("word")}
    return lines.select(*other_cols, tokens).withColumns(normalized_cols)


def build_position_index(lines: DataFrame, line_id_col: str) -> DataFrame:
    """Return one row per ``term`` and line, with the line's columns and the term's ``positions``.

    Rows are deduplicated on ``line_id_col``, which is the only step that shuffles.
    """
    other_cols = [name for name in lines.columns if name != "text"]
    return (
        word_table(lines.dropDuplicates([line_id_col]), TERMS)
        .groupBy(F.col("word").alias("term"), *other_cols)
        .agg(F.sort_array(F.collect_list("word_no")).alias("positions"))
    )


def term_sets(lines: DataFrame) -> DataFrame:
    """Replace ``text`` with ``terms``, the line's distinct terms in order of first occurrence."""
    return lines.withColumn("terms", distinct_terms("text")).drop("text")


def explode_line_terms(
    lines: DataFrame, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Return one ``(*keep, term)`` row per distinct term in each line."""
    return lines.select(*keep, F.explode(distinct_terms("text")).alias("term"))


def count_document_terms(lines: DataFrame, doc_id_col: str) -> DataFrame:
    """Return ``(doc_id_col, term, n_uses)``, the frequency of each term in each document."""
    occurrences = lines.select(doc_id_col, F.explode(terms("text")).alias("term"))
    return occurrences.groupBy(doc_id_col, "term").agg(F.count("*").alias("n_uses"))


def _word_length_totals(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    return (
        word_table(lines.select(*by, "text"))
        .groupBy(*by, F.substring("word", 1, 1).alias("letter"))
        .agg(
            F.count("*").alias("n_words"),
            F.sum(utf16_length("word")).alias("total_len"),
        )
        .withColumn("avg_len", F.col("total_len") / F.col("n_words"))
    )


def avg_word_length(lines: DataFrame) -> DataFrame:
    """Return ``(letter, n_words, avg_len)`` per initial letter. Supports streaming input."""
    return _word_length_totals(lines, []).drop("total_len")


def word_length_by_group(lines: DataFrame, group: str) -> DataFrame:
    """Compute ``avg_word_length`` per ``group``, along with each letter's ``corpus_avg_len``."""
    letter_window = Window.partitionBy("letter")
    corpus_avg = F.sum("total_len").over(letter_window) / F.sum("n_words").over(
        letter_window
    )
    return (
        _word_length_totals(lines, [group])
        .withColumn("corpus_avg_len", corpus_avg)
        .drop("total_len")
    )


def term_line_counts(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*by, term, n_lines)``, the number of lines that contain each term."""
    return (
        explode_line_terms(lines, by)
        .groupBy(*by, "term")
        .agg(F.count("*").alias("n_lines"))
    )


def term_ranking_order() -> list[Column]:
    """Return the sort order for all term rankings: descending line count, then term."""
    return [F.desc("n_lines"), F.asc("term")]


def top_terms(lines: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` terms by line count, in order. The result is empty if ``k <= 0``."""
    return top_k_rows(term_line_counts(lines), term_ranking_order(), k)


def rank_terms(counts: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """Return ``(*by, place, term, n_lines)`` for each group's top ``k`` ``term_line_counts``."""
    ranked = top_per_group(counts, by, term_ranking_order(), k)
    return ranked.select(*by, "place", "term", "n_lines")


def build_inverted_index(lines: DataFrame, doc_id_col: str) -> DataFrame:
    """Return ``(term, n_documents, documents)`` with each term's sorted list of document ids."""
    postings = materialize(explode_line_terms(lines, [doc_id_col]).distinct()).frame
    return collect_sorted_lists(postings, "term", doc_id_col).select(
        "term",
        F.size("items").cast("long").alias("n_documents"),
        F.col("items").alias("documents"),
    )


def compute_term_weights(
    lines: DataFrame, doc_id_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return ``count_document_terms`` joined with the vocabulary, and the vocabulary itself.

    The vocabulary has ``term``, the surrogate key ``term_id``, the document frequency ``n_holders``
    and the inverse document frequency (IDF) ``rarity``. The IDF is ``ln(N / n_holders)``, where N
    is the number of documents with at least one term.
    """
    term_counts = materialize(count_document_terms(lines, doc_id_col)).frame
    n_documents = term_counts.select(doc_id_col).distinct().count()
    vocabulary = materialize(
        term_counts.groupBy("term")
        .agg(F.count("*").alias("n_holders"))
        .withColumn("rarity", F.ln(n_documents / F.col("n_holders")))
        .withColumn("term_id", F.monotonically_increasing_id()),
        largest=F.max("n_holders"),
    )
    hot_keys = HotKeys.from_counts(vocabulary, "term", "n_holders")
    return (
        hot_keys.join(term_counts, vocabulary.frame, "term", by=[doc_id_col]),
        vocabulary.frame,
    )


def extract_keywords(lines: DataFrame, doc_id_col: str, k: int) -> DataFrame:
    """Return ``(doc_id_col, place, term, score)`` for each document's top ``k`` terms by TF-IDF.

    The score is the term's count in the document times its IDF (see ``compute_term_weights``).
    Ties are broken by term, ascending.
    """
    term_weights, _ = compute_term_weights(lines, doc_id_col)
    scored = term_weights.withColumn("score", F.col("n_uses") * F.col("rarity"))
    keywords = top_per_group(scored, [doc_id_col], [F.desc("score"), "term"], k)
    return keywords.select(doc_id_col, "place", "term", "score")


def approx_vocabulary_size(
    lines: DataFrame, by: Sequence[str], precision: int = 14
) -> DataFrame:
    """Return ``(*by, n_terms)``, a HyperLogLog estimate of the distinct terms per group.

    Only the sketches, of ``2 ** precision`` buckets each, are shuffled. The standard error is
    ``1.04 / sqrt(2 ** precision)``, or 0.8% by default.
    """
    occurrences = lines.select(*by, F.explode(terms("text")).alias("term"))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("term", precision))
    return occurrences.groupBy(*by).agg(estimate.alias("n_terms"))


def approx_heavy_hitters(lines: DataFrame, share: float) -> DataFrame:
    """Return ``(term, n_lines)`` for terms that account for at least ``share`` of all line counts.

    Every such term is reported, terms below ``share / 2`` never are, and the count error is at most
    ``share / 4`` of the total. Each task keeps a fixed-size frequent-items sketch, with an error
    below ``3.5 / sketch_size`` of the total, so the vocabulary is never shuffled.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, not {share}")
    sketch_size = F.lit(math.ceil(3.5 / (share / 4)))
    merge_aggs = [
        F.call_function("approx_top_k_combine", F.col("sketch"), sketch_size).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    ]
    most_frequent = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(2 / share))
    )
    return (
        explode_line_terms(lines.withColumn("task", F.spark_partition_id()), ["task"])
        .groupBy("task")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("term"), sketch_size
            ).alias("sketch"),
            F.count("*").alias("total"),
        )
        .groupBy(integer_divide(F.col("task"), F.lit(SKETCHES_PER_MERGE)))
        .agg(*merge_aggs)
        # Group by a constant: a global aggregate would fail to combine sketches on empty input.
        .groupBy(F.lit(True))
        .agg(*merge_aggs)
        .select("total", F.inline(most_frequent).alias("term", "n_lines"))
        .where(F.col("n_lines") >= 0.75 * share * F.col("total"))
        .drop("total")
    )
