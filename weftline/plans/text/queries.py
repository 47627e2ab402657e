"""Batch, incremental and streaming queries for corpus word and term statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftline.incremental.search_index import SearchIndex
from weftline.incremental.vocabulary import Vocabulary
from weftline.jobs import text as jobs
from weftline.operators import phrases, text
from weftline.operators.learning.classify import predict_labels
from weftline.operators.learning.topics import extract_topics
from weftline.operators.similarity.joins import membership_join
from weftline.operators.similarity.measures import Jaccard
from weftline.plans.inputs import split_loads_by_day, new_output_path, run_on_text_files
from weftline.sources.scratch import materialize
from weftline.sources.tables import read_table
from weftline.streaming.replay import replay_as_stream
from weftline.streaming.text import AvgWordLengthStream, DailyTopTermsStream

UNFILED = "unfiled"


def _read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_lines")


def _deduplicate_lines(corpus: DataFrame, *columns: str) -> DataFrame:
    """Drop duplicate lines. Rows sharing a ``line_id`` are identical, so ``distinct`` suffices."""
    return corpus.select("line_id", "text", *columns).distinct()


def word_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the corpus into one row per word, with its line, article and position."""
    words = text.word_table(
        _deduplicate_lines(_read_corpus(spark, data_dir), "article_id")
    )
    return words.select("line_id", "word_no", "article_id", "word")


def line_term_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each line's distinct terms for counting or matching."""
    return text.term_sets(_deduplicate_lines(_read_corpus(spark, data_dir)))


def term_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that contain each term in the vocabulary."""
    return text.term_line_counts(_read_corpus(spark, data_dir))


def word_length_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean word length per genre and initial letter, alongside the corpus-wide mean."""
    lines = _deduplicate_lines(_read_corpus(spark, data_dir), "genre").fillna(
        UNFILED, "genre"
    )
    return text.word_length_by_group(lines, "genre")


def top_terms_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's top 20 terms by line count."""
    lines = _deduplicate_lines(_read_corpus(spark, data_dir), "genre").fillna(
        UNFILED, "genre"
    )
    return text.rank_terms(text.term_line_counts(lines, ["genre"]), ["genre"], k=20)


def term_article_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index from each term to the sorted ids of the articles that contain it."""
    index = text.build_inverted_index(_read_corpus(spark, data_dir), "article_id")
    return index.toDF("term", "n_articles", "article_ids")


def term_position_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a positional index of term occurrences by line, for phrase and proximity search."""
    lines = _read_corpus(spark, data_dir).select("line_id", "article_id", "text")
    return text.build_position_index(lines, "line_id")


def search_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the ten most relevant articles for each benchmark text from a stored index."""
    index = SearchIndex(spark, new_output_path(spark))
    index.build(
        _deduplicate_lines(_read_corpus(spark, data_dir), "article_id"), "article_id"
    )
    queries = read_table(spark, data_dir, "benchmark").withColumnRenamed(
        "item_id", "query"
    )
    return index.search(queries, k=10).toDF("item_id", "place", "article_id", "score")


def recurring_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phrases of any length in five or more lines, unless a longer phrase subsumes them."""
    return phrases.recurring_phrases(
        _deduplicate_lines(_read_corpus(spark, data_dir)), min_lines=5
    )


def article_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's top five terms by TF-IDF."""
    return text.extract_keywords(
        _deduplicate_lines(_read_corpus(spark, data_dir), "article_id"),
        "article_id",
        k=5,
    )


def similar_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate article pairs, whose term sets have Jaccard similarity >= 0.8."""
    terms = text.explode_line_terms(_read_corpus(spark, data_dir), ["article_id"]).toDF(
        "id", "element"
    )
    return membership_join(terms, Jaccard(0.8)).drop("overlap")


def merge_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a stored vocabulary from three incremental loads, split on day boundaries."""
    vocabulary = Vocabulary(spark, new_output_path(spark))
    for load_id, load_df in split_loads_by_day(
        _read_corpus(spark, data_dir), "written_at", n_loads=3
    ):
        vocabulary.add(_deduplicate_lines(load_df, "written_at"), load_id)
    return vocabulary.read()


def stream_avg_word_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the corpus as a stream and return the mean word length per initial letter."""
    return replay_as_stream(
        _read_corpus(spark, data_dir).select("text"), AvgWordLengthStream
    )


def stream_daily_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten terms after streaming the corpus with late and duplicate rows."""
    lines = _read_corpus(spark, data_dir).select("line_id", "text", "written_at")
    return replay_as_stream(lines, DailyTopTermsStream)


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct terms per genre and day."""
    lines = (
        _read_corpus(spark, data_dir)
        .fillna(UNFILED, "genre")
        .dropna(subset="written_at")
    )
    dated_lines = lines.withColumn("written_on", F.to_date("written_at"))
    return text.approx_vocabulary_size(dated_lines, ["genre", "written_on"])


def approx_heavy_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts for the heavy hitters: terms with at least 0.1% of all line counts."""
    return text.approx_heavy_hitters(_read_corpus(spark, data_dir), share=1 / 1000)


def classify_article_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the genre of all unlabeled articles and a fifth of the labeled ones.

    Labeled articles whose id is a multiple of 5 are held out of training so that their
    predictions can be used to measure accuracy.
    """
    corpus = _read_corpus(spark, data_dir).withColumnRenamed("article_id", "id")
    training_genre = F.when(F.col("id") % 5 != 0, F.min("genre"))
    articles = corpus.groupBy("id").agg(training_genre.alias("label"))
    predictions = predict_labels(text.explode_line_terms(corpus, ["id"]), articles)
    return predictions.toDF("article_id", "predicted_genre")


def article_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ten topics from the articles, each described by its ten most probable terms."""
    lines = _deduplicate_lines(_read_corpus(spark, data_dir), "article_id")
    return extract_topics(lines, "article_id", n_topics=10)
