"""Set similarity queries: joins, their individual stages, and analyses of the matched pairs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftline.functions.sets import as_set
from weftline.incremental.catalog import SimilarPairs
from weftline.jobs.loading import load_sets
from weftline.operators.learning.pairs import (
    predict_match_probabilities,
    tune_threshold,
)
from weftline.operators.similarity import joins, stages, summaries
from weftline.operators.similarity.copies import group_identical_sets
from weftline.operators.similarity.measures import Jaccard
from weftline.operators.similarity.suggestions import suggest_elements
from weftline.plans.inputs import new_output_path, run_on_text_files
from weftline.sources.scratch import materialize
from weftline.sources.tables import read_table
from weftline.streaming.replay import replay_as_stream
from weftline.streaming.sets import SetUpsertStream, SimilarityJoinStream

N_FILES = 4


def _sets(spark: SparkSession, data_dir: str) -> DataFrame:
    records = read_table(spark, data_dir, "set_records")
    return records.select(
        F.col("set_id").alias("id"), as_set("elements").alias("elements")
    )


def _read_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    line_items = read_table(spark, data_dir, "lineitem")
    return line_items.select("l_orderkey", "l_partkey").toDF("id", "element")


def _read_pair_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pair_reports")


def load_set_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw set file into a table with one cleaned record per id."""
    return load_sets(read_table(spark, data_dir, "set_lines"), new_output_path(spark))


def element_frequency_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records containing each element and rank the elements by ascending frequency."""
    memberships = stages.explode_memberships(_sets(spark, data_dir))
    return stages.frequency_ranks(stages.element_frequencies(memberships))


def sets_rarest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort each set's elements by ascending global frequency."""
    return stages.order_by_rarity(_sets(spark, data_dir)).toDF("set_id", "elements")


def set_prefix_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a prefix index in which sets with similarity >= 0.8 always share an element."""
    index = stages.build_prefix_index(
        stages.order_by_rarity(_sets(spark, data_dir)), 0.8
    )
    return index.toDF("element", "set_id", "set_size")


def set_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate candidate pairs for a threshold of 0.8, with no false negatives."""
    index = stages.build_prefix_index(
        stages.order_by_rarity(_sets(spark, data_dir)), 0.8
    )
    return stages.candidate_pairs(index, 0.8)


def score_reported_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported pairs with exact Jaccard similarity >= 0.2."""
    candidates = _read_pair_reports(spark, data_dir).select("id1", "id2")
    scored_pairs = stages.score_pairs(candidates, _sets(spark, data_dir), 0.2)
    return scored_pairs.withColumnRenamed("overlap", "n_shared")


def similar_set_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of catalog records with Jaccard similarity >= 0.5."""
    return joins.similarity_join(_sets(spark, data_dir), 0.5)


def best_catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each incoming set in the change feed to its most similar other record, if >= 0.5."""
    changes = read_table(spark, data_dir, "set_changes").where(~F.col("removed"))
    incoming_sets = changes.select("change_id", "set_id", as_set("elements")).distinct()
    incoming_sets = materialize(incoming_sets.toDF("id", "own_id", "elements")).frame
    matches = summaries.best_matches(incoming_sets, _sets(spark, data_dir), 0.5)
    return matches.withColumnRenamed("id", "change_id")


def top_similar_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each record's three nearest neighbors with similarity >= 0.5."""
    neighbors = summaries.top_neighbors(_sets(spark, data_dir), 0.5, k=3)
    return neighbors.withColumnRenamed("id", "set_id")


def similarity_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs and records the join would return at thresholds from 50% to 100%."""
    return summaries.threshold_sweep(_sets(spark, data_dir), range(50, 101, 10))


def identical_set_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicate sets and return each record's canonical record and group size."""
    return group_identical_sets(_sets(spark, data_dir)).withColumnRenamed(
        "id", "set_id"
    )


def set_containment_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that are at least 90% contained in another, regardless of its size."""
    return joins.containment_join(_sets(spark, data_dir), 0.9)


def rarity_weighted_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs with weighted similarity >= 0.6, where rarer elements have higher weights."""
    return joins.rarity_weighted_join(_sets(spark, data_dir), 0.6)


def similar_set_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign canonical ids by connected component over the pairs with similarity >= 0.5."""
    return summaries.cluster_similar_sets(
        _sets(spark, data_dir), 0.5
    ).withColumnRenamed("id", "set_id")


def similar_order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of orders whose sets of parts have Jaccard similarity >= 0.5."""
    return joins.membership_join(_read_baskets(spark, data_dir), Jaccard(0.5)).drop(
        "overlap"
    )


def suggest_basket_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each order, list the orders with similarity >= 0.5 and the other parts they contain.

    Part frequencies are roughly uniform, so the join uses natural ordering and skips the
    frequency-counting pass.
    """
    baskets = _read_baskets(spark, data_dir)
    pairs = joins.membership_join(baskets, Jaccard(0.5), joins.NATURAL)
    return suggest_elements(baskets, pairs).toDF(
        "order_key", "similar_orders", "suggested_parts"
    )


def approx_similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearly all pairs with similarity >= 0.5 using MinHash and exact verification."""
    return joins.approx_similarity_join(_sets(spark, data_dir), 0.5)


def tune_similarity_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate thresholds from 5% to 100% against the labels of the reported pairs."""
    return tune_threshold(
        _read_pair_reports(spark, data_dir), _sets(spark, data_dir), range(5, 101, 5)
    )


def learn_pair_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict match probabilities for all unlabeled pairs and a fifth of the labeled ones.

    Pairs whose larger id is a multiple of 5 are held out of training so that their predictions
    can be used to evaluate the model.
    """
    is_holdout = F.col("id2") % 5 == 0
    return predict_match_probabilities(
        _read_pair_reports(spark, data_dir), _sets(spark, data_dir), is_holdout
    )


def refresh_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored pairs with similarity >= 0.5 before and after applying the change feed."""
    pairs = SimilarPairs(spark, new_output_path(spark), threshold=0.5)
    pairs.create(read_table(spark, data_dir, "set_records"))
    before = pairs.read().withColumnRenamed("similarity", "old_similarity")
    pairs.apply(read_table(spark, data_dir, "set_changes"))
    after = pairs.read().withColumnRenamed("similarity", "new_similarity")
    return before.join(after, ["id1", "id2"], "full")


def stream_set_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog after streaming its changes, including late and duplicate events."""
    job_factory = partial(
        SetUpsertStream, initial_records=read_table(spark, data_dir, "set_records")
    )
    return replay_as_stream(read_table(spark, data_dir, "set_changes"), job_factory)


def stream_similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the records as a stream and return the emitted pairs with similarity >= 0.8."""
    job_factory = partial(SimilarityJoinStream, threshold=0.8)
    return replay_as_stream(read_table(spark, data_dir, "set_records"), job_factory)
