import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text
from weftline.llm.classifier import train_classifier
from weftline.llm.queries import document_quality, read_table
from weftline.llm.site_priors import (
    classify_with_sites,
    parse_host_and_path,
    with_site_rates,
)


def moment_estimates(rows):
    """Estimate the global rate and host, path and document variances by the method of moments."""
    hosts = defaultdict(lambda: defaultdict(list))
    for host, path, prob in rows:
        hosts[host][path].append(prob)
    hosts = [list(paths.values()) for paths in hosts.values()]
    paths = [path for host in hosts for path in host]
    doc_var = sum(np.var(path) * len(path) for path in paths) / (len(rows) - len(paths))

    def compute_variance_terms(means, weights, noise_var):
        sum_squares = np.dot(weights, (means - np.average(means, weights=weights)) ** 2)
        return (
            sum_squares - noise_var * (len(means) - 1),
            weights.sum() - weights @ weights / weights.sum(),
        )

    means = [np.array([np.mean(path) for path in host]) for host in hosts]
    sizes = [np.array([len(path) for path in host]) for host in hosts]
    within_host = np.sum(
        [
            compute_variance_terms(*host, doc_var)
            for host in zip(means, sizes, strict=True)
        ],
        axis=0,
    )
    path_var = within_host[0] / within_host[1]
    precisions = [1 / (path_var + doc_var / size) for size in sizes]
    rates = np.array(
        [np.average(m, weights=p) for m, p in zip(means, precisions, strict=True)]
    )
    weights = np.array([precision.sum() for precision in precisions])
    host_var = np.divide(*compute_variance_terms(rates, weights, 1))
    return np.average(rates, weights=weights), host_var, path_var, doc_var


def test_site_rates_match_leave_one_out_gaussian_posterior(spark):
    rng = np.random.default_rng(5)
    rows = []
    for host in range(8):
        host_rate = rng.normal(0.5, 0.2)
        for path in range(3 * host, 3 * host + rng.integers(1, 4)):
            probs = rng.normal(
                rng.normal(host_rate, 0.1), 0.05, size=rng.integers(1, 6)
            )
            rows += [(host, path, prob) for prob in probs.tolist()]
    global_rate, host_var, path_var, doc_var = moment_estimates(rows)
    assert min(host_var, path_var) > 0

    hosts, paths, probs = np.array(rows).T
    host_cov = host_var * (hosts[:, None] == hosts)
    path_cov = host_cov + path_var * (paths[:, None] == paths)
    expected = []
    for doc in range(len(rows)):
        others = np.arange(len(rows)) != doc
        covariance = path_cov[others][:, others] + doc_var * np.eye(len(rows) - 1)
        coefficients = np.linalg.solve(covariance, probs[others] - global_rate)
        expected.append(
            (
                doc,
                *(
                    global_rate + cov[doc, others] @ coefficients
                    for cov in (host_cov, path_cov)
                ),
            )
        )

    keyed_rows = [(doc, 0, *row) for doc, row in enumerate(rows)]
    df = spark.createDataFrame(keyed_rows, ["doc", "digest", "host", "path", "chance"])
    assert_rows(with_site_rates(df).select("doc", "host_rate", "path_rate"), expected)


def test_tied_labels_count_as_positive(spark):
    corpus = documents(spark, [(1, "judged twice", "a")])
    labels = spark.createDataFrame([(1, 0), (1, 1)], "doc_id long, label int")
    assert train_classifier(corpus, labels).prior_log_odds > 0


def test_site_rates_have_lower_mse_than_raw_and_global_means(spark, either_plan):
    rng = np.random.default_rng(11)
    rows, true_rates, raw_means = [], {}, {}
    for host in range(60):
        host_rate = rng.normal(0.5, 0.12)
        for path in range(4 * host, 4 * host + 4):
            true_rates[path] = rng.normal(host_rate, 0.08)
            outcomes = (
                rng.random(1_000 if path == 0 else rng.integers(2, 12))
                < true_rates[path]
            )
            rows += [
                (n, 0, host, path, float(outcome)) for n, outcome in enumerate(outcomes)
            ]
            raw_means[path] = outcomes[1:].mean()
    rows += [(0, 0, 99, 999, 1.0)]
    df = spark.createDataFrame(rows, ["doc", "digest", "host", "path", "chance"])
    estimates = {
        row.path: row for row in with_site_rates(df).where("doc = 0").collect()
    }

    def compute_mse(estimator):
        return np.mean(
            [(estimator(path) - rate) ** 2 for path, rate in true_rates.items()]
        )

    baseline_mse = min(compute_mse(raw_means.get), compute_mse(lambda _: 0.5))
    assert compute_mse(lambda path: estimates[path].path_rate) < 0.75 * baseline_mse
    assert estimates[0].path_rate == pytest.approx(raw_means[0], abs=0.02)
    assert (
        estimates[999].path_rate
        == estimates[999].host_rate
        == pytest.approx(0.5, abs=0.05)
    )


def test_same_text_scores_higher_on_higher_quality_site(spark):
    rng = random.Random(12)

    def make_text(is_good):
        return (
            random_text(rng, 40)
            if is_good
            else random_text(rng, 40).replace(" ", " $$$ ")
        )

    true_labels = [(n % 10 != 0) == (n < 100) for n in range(200)]
    rows = [
        (n, make_text(is_good), "good" if n < 100 else "bad")
        for n, is_good in enumerate(true_labels)
    ]
    ambiguous_text = f"{make_text(True)} {make_text(False)}"
    rows += [
        (300, ambiguous_text, "good"),
        (301, ambiguous_text, "new"),
        (302, ambiguous_text, "bad"),
        *EDGE_CASE_ROWS,
    ]
    rows += [(303, random_text(rng, 150_000), "good")]
    label_rows = [
        *enumerate(true_labels),
        (1, True),
        (None, True),
        (9001, None),
        (9002, False),
        (777, True),
    ]
    corpus = documents(spark, rows)
    labels = spark.createDataFrame(label_rows, "doc_id long, label boolean")
    classifier = train_classifier(corpus, labels, max_examples=150)
    result = classify_with_sites(
        corpus, classifier, "source", F.lit(None).cast("string")
    ).collect()
    probs = {row.doc_id: row.probability for row in result}
    assert len(result) == len(rows) and all(0 <= row.probability <= 1 for row in result)
    assert probs[300] > probs[301] > probs[302]
    assert [probs[n] > 0.5 for n in range(200)] == true_labels


def test_predicts_held_out_labels(spark, medium_dir, tmp_path):
    labels = read_table(spark, medium_dir, "labels")
    read_table(spark, medium_dir).write.parquet(f"{tmp_path}/documents.parquet")
    labels.where("doc_id % 3 != 0").write.parquet(f"{tmp_path}/labels.parquet")
    predictions = {
        row.doc_id: row for row in document_quality(spark, str(tmp_path)).collect()
    }
    held_out = labels.where("doc_id % 3 = 0").collect()
    assert (
        np.mean([predictions[row.doc_id].kept == row.quality for row in held_out])
        > 0.96
    )
    assert (
        np.mean([predictions[row.doc_id].toxic == row.toxic for row in held_out]) > 0.93
    )


def test_no_labels_give_neutral_score_and_empty_input_gives_empty_output(spark):
    empty_df = documents(spark, [])
    single_row_df = documents(spark, [(1, "alone", "a")])
    classifier = train_classifier(
        empty_df, spark.createDataFrame([], "doc_id long, label int")
    )
    assert classify_with_sites(empty_df, classifier, "source", "source").isEmpty()
    result = classify_with_sites(single_row_df, classifier, "source", "source")
    assert_rows(result.select("probability", "evidence"), [(0.5, 0.0)])


def test_parses_host_and_path_from_urls(spark):
    urls = spark.createDataFrame(
        [("https://A.example/en/x/1?q",), ("a b",), (None,)], "url string"
    )
    assert_rows(
        urls.select(*parse_host_and_path("url")),
        [("a.example", "en"), (None, None), (None, None)],
    )
