"""Naive Bayes document classification, with the model stored as a table.

The model has one row per term and class. It grows with the vocabulary, so it is joined rather than
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weftline.operators.ranking import top_per_group
from weftline.operators.skew import skew_join
from weftline.sources.scratch import materialize


def predict_labels(
    terms: DataFrame, documents: DataFrame, smoothing: float = 0.1
) -> DataFrame:
    """Predict ``(id, label)`` for each row of ``documents`` (id, label) whose label is null.

    Trains a multinomial model on the labeled documents' ``terms`` (id, term), counting each term
    once per document. A document gets the most likely class that it shares a term with, or the
    majority class if there is none. The label stays null only if no document is labeled.
    """
    label = F.col("label")
    documents = materialize(documents.select("id", "label")).frame
    terms = materialize(terms.select("id", "term").distinct()).frame
    document_terms = materialize(skew_join(terms, documents, "id", by=["term"])).frame

    # ``share`` sums to 1 over a term's classes, so summing it over the model counts distinct terms.
    model = materialize(
        document_terms.where(label.isNotNull())
        .groupBy("term", "label")
        .agg(F.count("*").alias("n_holders"))
        .withColumn("share", 1 / F.count("*").over(Window.partitionBy("term"))),
        n_terms=F.round(F.sum("share")),
    )
    class_stats = materialize(
        documents.where(label.isNotNull())
        .groupBy("label")
        .agg(F.count("*").alias("n_documents"))
        .join(
            model.frame.groupBy("label").agg(F.sum("n_holders").alias("n_uses")),
            "label",
            "left",
        )
    ).frame

    # Each in-vocabulary term adds the log-likelihood of an unseen term, plus a bonus if it occurs
    # in the class. Bonuses are summed as decimals so that row order cannot affect ties.
    unlabeled_terms = document_terms.where(label.isNull()).drop("label")
    term_penalty = F.ln(F.col("n_uses") / smoothing + F.lit(model.metrics["n_terms"]))
    n_known_terms = F.round(F.sum("share").over(Window.partitionBy("id")))
    scores = (
        skew_join(unlabeled_terms, model.frame, "term", by=["id"])
        .groupBy("id", "label")
        .agg(
            F.sum(F.log1p(F.col("n_holders") / smoothing).cast("decimal(8,5)")).alias(
                "bonus"
            ),
            F.sum("share").alias("share"),
        )
        .join(class_stats, "label")
        .withColumn(
            "score", F.ln("n_documents") + F.col("bonus") - n_known_terms * term_penalty
        )
    )
    predictions = top_per_group(scores, ["id"], [F.desc("score"), "label"], 1)
    majority_class = class_stats.orderBy(F.desc("n_documents"), "label").first()
    fallback_label = F.lit(majority_class["label"] if majority_class else None)
    return (
        documents.where(label.isNull())
        .select("id")
        .join(predictions, "id", "left")
        .select("id", F.coalesce(label, fallback_label).alias("label"))
    )
