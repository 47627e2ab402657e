"""A persisted BM25 index with exact top-k retrieval (Robertson and Zaragoza, 2009).

Common terms have long posting lists and contribute little to any score. As in MaxScore (Turtle and
Flood, 1995), a query therefore generates candidates only from the essential terms, which can put a
document in its top k, and looks up the remaining terms for just those candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weftline.operators.ranking import top_per_group
from weftline.operators.skew import HotKeys, skew_join
from weftline.operators.text import count_document_terms, explode_line_terms
from weftline.sources.bucketed import BucketedTable
from weftline.sources.scratch import materialize, scratch_scope

# Term frequency saturation (k1) and document length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75

# Size of each term's champion list (highest-weight postings), used to estimate the top-k threshold.
N_CHAMPIONS = 32

# Scores that are equal when rounded to this many decimal places are tied.
SCORE_DECIMALS = 6


class SearchIndex:
    """An inverted index of the BM25 ``weight`` per term and document, bucketed by term."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        schema = "term string, document long, weight double, champion boolean"
        self._postings = BucketedTable(spark, path, schema, key="term")

    def exists(self) -> bool:
        return self._postings.exists()

    def build(self, lines: DataFrame, doc_id_col: str) -> None:
        """Index the ``text`` of all lines by the integer id in ``doc_id_col``, in one commit."""
        with scratch_scope(self._spark):
            lines = lines.select(F.col(doc_id_col).alias("document"), "text")
            postings = materialize(_compute_term_weights(lines)).frame
            order_by = [F.desc("weight"), "document"]
            champions = top_per_group(postings, ["term"], order_by, N_CHAMPIONS)
            ranked_postings = postings.join(
                champions.drop("weight"), ["term", "document"], "left"
            )
            self._postings.replace(
                ranked_postings.withColumn("champion", F.col("place").isNotNull())
            )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` documents per ``(query, text)`` as ``(query, place, document, score)``.

        A score is the sum of the weights of the query's distinct terms, and ties go to the smaller
        document id. Only documents that contain a query term are returned. Rows that share a
        ``query`` id form one query, and rows with a null id are dropped.
        """
        query_terms = materialize(
            explode_line_terms(queries.dropna(subset="query"), ["query"]).distinct()
        ).frame
        postings = materialize(self._postings.lookup(query_terms)).frame
        terms = materialize(
            _mark_essential_terms(query_terms, postings.where("champion"), k)
        ).frame

        score = F.sum("weight").alias("weight")
        candidates = materialize(
            skew_join(
                postings, terms.where("essential"), "term", by=["document"], tiled=True
            )
            .groupBy("query", "document", "needed")
            .agg(score)
            .where(F.col("weight") >= F.col("needed"))
            .drop("needed")
        ).frame
        nonessential_terms = terms.where(~F.col("essential"))
        lookup_keys = skew_join(
            candidates.drop("weight"), nonessential_terms, "query", by=["document"]
        )
        nonessential_weights = lookup_keys.join(postings, ["document", "term"]).select(
            *candidates.columns
        )
        scores = (
            candidates.union(nonessential_weights)
            .groupBy("query", "document")
            .agg(score)
        )
        order_by = [F.round("weight", SCORE_DECIMALS).desc(), "document"]
        top_k = top_per_group(scores, ["query"], order_by, k)
        return top_k.select(
            "query", "place", "document", F.col("weight").alias("score")
        )


def _compute_term_weights(lines: DataFrame) -> DataFrame:
    """Compute BM25 weights as ``(term, document, weight)`` rows."""
    term_freqs = materialize(count_document_terms(lines, "document")).frame
    doc_lengths = materialize(
        term_freqs.groupBy("document").agg(F.sum("n_uses").alias("length")),
        largest=F.max("length"),
        mean=F.avg("length"),
    )
    doc_freqs = materialize(
        term_freqs.groupBy("term").agg(F.count("*").alias("n_holders")),
        largest=F.max("n_holders"),
    )
    hot_documents = HotKeys.from_counts(doc_lengths, "document", "length")
    hot_terms = HotKeys.from_counts(doc_freqs, "term", "n_holders")
    term_freqs = hot_documents.join(
        term_freqs, doc_lengths.frame, "document", by=["term"]
    )
    term_freqs = hot_terms.join(term_freqs, doc_freqs.frame, "term", by=["document"])

    term_freq = F.col("n_uses")
    doc_freq = F.col("n_holders")
    idf = F.log1p((doc_lengths.rows - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = 1 - BM25_B + BM25_B * F.col("length") / doc_lengths.metrics["mean"]
    weight = idf * (BM25_K1 + 1) * term_freq / (term_freq + BM25_K1 * length_norm)
    return term_freqs.select("term", "document", weight.alias("weight"))


def _mark_essential_terms(
    query_terms: DataFrame, champions: DataFrame, k: int
) -> DataFrame:
    """Flag each query's essential terms, returning ``(query, term, essential, needed)``.

    The champion lists give a lower bound on the ``k``-th best score. The lowest-weight terms whose
    maximum weights sum to less than this threshold are non-essential. ``needed`` is the minimum
    score that a top-k document must get from the essential terms.
    """
    champion_hits = materialize(
        skew_join(query_terms, champions, "term", by=["query"])
    ).frame
    partial_scores = champion_hits.groupBy("query", "document").agg(
        F.sum("weight").alias("floor")
    )
    kth_scores = top_per_group(partial_scores, ["query"], [F.desc("floor")], k).where(
        F.col("place") == k
    )

    query_window = Window.partitionBy("query")
    max_weight = F.col("most")
    threshold = F.zeroifnull("floor") - 2 * 10**-SCORE_DECIMALS
    max_nonessential_score = F.zeroifnull(
        F.sum(F.when(~F.col("essential"), max_weight)).over(query_window)
    )
    return (
        champion_hits.groupBy("query", "term")
        .agg(F.max("weight").alias("most"))
        .join(kth_scores, "query", "left")
        .withColumn(
            "essential",
            F.sum(max_weight).over(query_window.orderBy(max_weight, "term"))
            >= threshold,
        )
        .select(
            "query",
            "term",
            "essential",
            (threshold - max_nonessential_score).alias("needed"),
        )
    )
