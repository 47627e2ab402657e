"""Supervised record matching from labeled pairs.

``reports`` has ``id1`` and ``id2`` in either order, an external matcher's ``score``, and the label
``is_match``. Any of them may be null, and a pair may be reported multiple times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftline.functions.numbers import is_finite
from weftline.operators.learning.logistic import LogisticModel
from weftline.operators.similarity.stages import compare_pairs, smaller_id_first
from weftline.sources.scratch import materialize

# Ranks by similarity alone. Used until the training data has both positive and negative labels.
DEFAULT_MATCHER = LogisticModel(
    intercept=-3.0,
    weights={
        "similarity": 6.0,
        "containment": 0.0,
        "log_overlap": 0.0,
        "confidence": 0.0,
    },
)


def build_labeled_pairs(reports: DataFrame, sets: DataFrame) -> DataFrame:
    """Return one ``compare_pairs`` row per reported pair of distinct records found in ``sets``.

    ``is_match`` is true if any report labels the pair a match, and null if the pair is unlabeled.
    ``score`` is the highest finite score reported.
    """
    pairs = (
        reports.where(F.col("id1") != F.col("id2"))
        .groupBy(*smaller_id_first())
        .agg(
            F.max("is_match").alias("is_match"),
            F.max(F.when(is_finite("score"), F.col("score"))).alias("score"),
        )
    )
    return compare_pairs(pairs, sets)


def tune_threshold(
    reports: DataFrame, sets: DataFrame, threshold_pcts: Sequence[int]
) -> DataFrame:
    """Evaluate each similarity threshold against the labeled pairs.

    Returns ``(threshold_pct, tp, fp, fn, f1, is_best)``. ``is_best`` marks the highest F1 score,
    with ties going to the highest threshold.
    """
    is_match = F.col("is_match")

    def evaluate_threshold(threshold_pct: int) -> Column:
        predicted_match = F.col("similarity") >= threshold_pct / 100
        tp = F.count_if(predicted_match & is_match)
        fp = F.count_if(predicted_match & ~is_match)
        fn = F.count_if(is_match) - tp
        return F.struct(
            F.when(tp > 0, 2 * tp / (2 * tp + fp + fn)).otherwise(0.0).alias("f1"),
            F.lit(threshold_pct).alias("threshold_pct"),
            tp.alias("tp"),
            fp.alias("fp"),
            fn.alias("fn"),
        )

    return (
        build_labeled_pairs(reports.where(is_match.isNotNull()), sets)
        .agg(
            F.array(*map(evaluate_threshold, sorted(set(threshold_pcts)))).alias(
                "outcomes"
            )
        )
        .select(
            F.array_max("outcomes")["threshold_pct"].alias("best"), F.inline("outcomes")
        )
        .withColumn("is_best", F.col("threshold_pct") == F.col("best"))
        .select("threshold_pct", "tp", "fp", "fn", "f1", "is_best")
    )


def predict_match_probabilities(
    reports: DataFrame, sets: DataFrame, held_out: Column
) -> DataFrame:
    """Return ``(id1, id2, probability)`` of a true match for each pair not used in training.

    Trains a logistic regression model on the overlap and reported score of the labeled pairs. Pairs
    for which ``held_out`` is true are excluded from training and scored with the unlabeled pairs,
    so the model can be evaluated.
    """
    overlap = F.col("overlap")
    clamped_score = F.greatest(
        F.lit(0.0), F.least(F.lit(1.0), F.coalesce("score", F.lit(0.5)))
    )
    features = materialize(
        build_labeled_pairs(reports, sets).withColumns(
            {
                "containment": overlap
                / F.greatest(F.least("size1", "size2"), F.lit(1)),
                "log_overlap": F.log1p(overlap),
                "confidence": clamped_score,
                "trains": F.col("is_match").isNotNull() & ~held_out,
            }
        )
    ).frame
    model = DEFAULT_MATCHER.refit(features.where(F.col("trains")), "is_match")
    probability = model.probability().alias("probability")
    return features.where(~F.col("trains")).select("id1", "id2", probability)
