"""Classifies documents by combining text evidence with hierarchical empirical Bayes site priors.

Documents vary around their path's rate, paths around their host's rate, and hosts around the
global rate. The three variances are estimated from grouped sums over all documents (the
hierarchical credibility model of Jewell, 1975). A site with few documents is shrunk towards its
parent level, and if there is no variance between sites, all are shrunk to the global rate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftline.llm.batches import map_text_chunks
from weftline.llm.classifier import Classifier
from weftline.llm.corpus import DOC_KEY, Corpus, to_doc_id, join_stored, store
from weftline.sources.scratch import MaterializedTable

# Site rates are clipped this far from 0 and 1, so strong text evidence can always override them.
PRIOR_MARGIN = 0.01

# Lower bound on the within-path variance, so that no single document determines its site's rate.
MIN_NOISE = 1e-4


def classify_with_sites(
    documents: DataFrame, classifier: Classifier, host: Column | str, path: Column | str
) -> DataFrame:
    """Return ``(doc_id, digest, probability, evidence, host_rate, path_rate)`` for each row.

    ``host_rate`` and ``path_rate`` are the leave-one-out posterior rates of the label at the
    document's site. The log-odds of ``probability`` are the log-odds of ``path_rate`` plus the
    text's ``evidence``. Null hosts form their own group, as do null paths within a host. Null text
    is treated as empty, and duplicate rows are each counted.
    """
    corpus = Corpus(
        documents, host=F.xxhash64(host), path=F.xxhash64(F.xxhash64(host), path)
    )
    evidence = map_text_chunks(
        lambda texts: {"evidence": classifier.evidence(texts)}, "evidence double"
    )
    text_prob = _sigmoid(F.col("evidence") + classifier.prior_log_odds)
    scored = store(
        corpus.rows.select(*DOC_KEY, "host", "path", evidence).withColumn(
            "chance", text_prob
        )
    )

    prior = F.least(
        F.greatest("path_rate", F.lit(PRIOR_MARGIN)), F.lit(1 - PRIOR_MARGIN)
    )
    probability = _sigmoid(F.ln(prior / (1 - prior)) + F.col("evidence")).alias(
        "probability"
    )
    rates_df = with_site_rates(scored.frame)
    return rates_df.select(
        to_doc_id(), "digest", probability, "evidence", "host_rate", "path_rate"
    )


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Return a URL's host and first path segment. Both are null if the URL is malformed."""
    path = F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)
    return F.lower(F.try_parse_url(url, F.lit("HOST"))), path


def with_site_rates(df: DataFrame) -> DataFrame:
    """Add ``host_rate`` and ``path_rate`` to ``(*DOC_KEY, host, path, chance)`` rows.

    The input is scanned twice, and ``path`` values must not be shared between hosts.
    """
    n = F.col("n")
    total = F.col("total")
    text_prob = F.col("chance")
    path_stats = store(
        df.groupBy("host", "path").agg(
            F.count("*").cast("double").alias("n"),
            F.sum(text_prob).alias("total"),
            (F.var_pop(text_prob) * F.count("*")).alias("scatter"),
        ),
        noise=F.try_divide(F.sum("scatter"), F.sum(n - 1)),
    )
    path_model = _PathVariance.estimate(path_stats)
    weight = F.col("weight")
    weighted_sum = F.col("weighted")
    host_stats = store(
        path_stats.frame.groupBy("host").agg(
            F.sum(path_model.precise(n, n)).alias("weight"),
            F.sum(path_model.precise(total, n)).alias("weighted"),
        ),
        global_rate=F.try_divide(F.sum(weighted_sum), F.sum(weight)),
        variance=F.try_divide(
            _between_group_sum_of_squares(weighted_sum, weight) - (F.count("*") - 1),
            _variance_coefficient(weight),
        ),
    )
    global_rate = host_stats.metrics["global_rate"] or 0.0
    host_variance = (
        max(host_stats.metrics["variance"] or 0.0, 0.0) if host_stats.rows > 1 else 0.0
    )

    n_others, others_total = n - 1, total - text_prob
    weight += path_model.precise(n_others, n_others) - path_model.precise(n, n)
    weighted_sum += path_model.precise(others_total, n_others) - path_model.precise(
        total, n
    )
    host_rate = F.col("host_rate")
    weighted_residual = path_model.precise(
        others_total - n_others * host_rate, n_others
    )
    df = join_stored(df, path_stats, ["path", "host"], by=DOC_KEY)
    return (
        join_stored(df, host_stats, "host", by=DOC_KEY)
        .withColumn(
            "host_rate",
            (global_rate + host_variance * weighted_sum) / (1 + host_variance * weight),
        )
        .withColumn("path_rate", host_rate + path_model.variance * weighted_residual)
    )


@dataclass(frozen=True)
class _PathVariance:
    """Variance components: between a host's paths (``variance``) and within a path (``noise``)."""

    variance: float
    noise: float

    @classmethod
    def estimate(cls, path_stats: MaterializedTable) -> _PathVariance:
        """Estimate the between-path variance in excess of noise, using the method of moments."""
        noise = max(path_stats.metrics["noise"] or 0.0, MIN_NOISE)
        n = F.col("n")
        excess = _between_group_sum_of_squares(F.col("total"), n) - noise * (
            F.count("*") - 1
        )
        (variance,) = (
            path_stats.frame.groupBy("host")
            .agg(excess.alias("excess"), _variance_coefficient(n).alias("leverage"))
            .agg(F.try_divide(F.sum("excess"), F.sum("leverage")))
            .first()
        )
        return cls(max(variance or 0.0, 0.0), noise)

    def precise(self, total: Column, n: Column) -> Column:
        """Weight the path mean ``total / n`` by its precision as an estimate of the host mean."""
        return total / (n * self.variance + self.noise)


def _between_group_sum_of_squares(total: Column, weight: Column) -> Column:
    """Aggregate the weighted squared deviations of ``total / weight`` from the grand mean."""
    return F.sum(total * total / weight) - F.sum(total) ** 2 / F.sum(weight)


def _variance_coefficient(weight: Column) -> Column:
    """Aggregate the coefficient of the true variance in ``_between_group_sum_of_squares``."""
    return F.sum(weight) - F.sum(weight * weight) / F.sum(weight)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
