"""A small document classifier: logistic regression on text statistics and hashed word features.

Words are hashed into ``N_BUCKETS`` buckets. Each bucket is scored by the log-odds of the label
among the training texts that contain it. A text's features include its mean, min and max score.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftline.llm.arrays import build_list_array, find_runs, flatten_list_array
from weftline.llm.batches import Columns, map_batches, map_text_chunks, iter_text_chunks
from weftline.llm.corpus import DOC_KEY, Corpus, join_stored, store
from weftline.llm.text_figures import count_bytes, compute_text_stats
from weftline.llm.words import Words

N_BUCKETS = 2**18

# Additive smoothing: the pseudo-count of texts that shrinks a bucket's score toward the base rate.
PRIOR_TEXTS = 2

# L2 regularization strength, applied to the weights of the standardized features.
RIDGE = 1.0

_CHARACTER_CLASSES = (string.ascii_uppercase, string.digits, string.punctuation)


@dataclass(frozen=True)
class _FeatureExtractor:
    """Extracts text features. ``holders[label, bucket]`` is the training document frequency."""

    holders: np.ndarray
    base_rate: float

    def features(
        self, texts: Sequence[bytes], train_labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return one feature row per text.

        For training texts, pass ``train_labels`` to exclude each from the counts (leave-one-out).
        """
        words = Words([text.lower() for text in texts])
        text_indices, buckets = _distinct_buckets(words)
        counts = self.holders[:, buckets]
        if train_labels is not None:
            counts[train_labels[text_indices], np.arange(len(text_indices))] -= 1
        rate = self.base_rate
        scores = np.log(
            (counts[1] / rate + PRIOR_TEXTS) / (counts[0] / (1 - rate) + PRIOR_TEXTS)
        )

        starts, sizes = find_runs(text_indices)
        word_features = np.zeros((4, len(texts)))
        word_features[:, text_indices[starts]] = [
            sizes / words.counts[text_indices[starts]],
            np.add.reduceat(scores, starts) / sizes,
            np.minimum.reduceat(scores, starts),
            np.maximum.reduceat(scores, starts),
        ]
        stats = compute_text_stats(texts, words)
        n_words = stats["n_words"] + 1
        n_chars = stats["word_chars"] + 1
        return np.column_stack(
            [
                *word_features,
                np.log(n_words),
                np.log(n_chars / n_words),
                stats["n_repeat_words"] / n_words,
                stats["n_dup_lines"] / (count_bytes(texts, b"\n") + 1),
                stats["n_symbols"] / n_chars,
                *(
                    count_bytes(texts, chars.encode()) / n_chars
                    for chars in _CHARACTER_CLASSES
                ),
            ]
        )


@dataclass(frozen=True)
class Classifier:
    """A fitted classifier whose size is fixed by ``N_BUCKETS``. The last weight is the intercept.

    If ``weights`` is None, the model is untrained and ``evidence`` is zero for every text.
    """

    describer: _FeatureExtractor
    weights: np.ndarray | None = None

    @property
    def prior_log_odds(self) -> float:
        return math.log(self.describer.base_rate / (1 - self.describer.base_rate))

    def evidence(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's log-likelihood ratio: its predicted minus the prior log-odds."""
        if self.weights is None:
            return np.zeros(len(texts))
        log_odds = self.describer.features(texts) @ self.weights[:-1] + self.weights[-1]
        return log_odds - self.prior_log_odds


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "label",
    max_examples: int = 20_000,
) -> Classifier:
    """Train a classifier on the 0/1 or boolean ``label`` column of ``labels``, keyed by ``doc_id``.

    Training uses at most ``max_examples`` labeled documents, sampled by a hash of the id; only
    their features are collected to the driver. Labels with a null id or value are skipped, and
    multiple labels for a document are resolved by majority vote, with ties going to 1. If the
    sample is missing either class, the classifier learns only the base rate.
    """
    majority_label = F.round(F.avg((F.col(label).cast("double") > 0).cast("int"))).cast(
        "int"
    )
    sample = store(
        labels.groupBy(F.col("doc_id").cast("long").alias("doc"))
        .agg(majority_label.alias("label"))
        .dropna()
        .orderBy(F.xxhash64("doc"))
        .limit(max_examples),
        n_positive=F.zeroifnull(F.sum("label")),
    )
    examples = join_stored(Corpus(documents).texts, sample, "doc")
    cell_counts = map_batches(
        examples, _count_document_frequencies, "cell long, n_texts long"
    )
    cell_counts = (
        cell_counts.groupBy("cell").agg(F.sum("n_texts").alias("n_texts")).toArrow()
    )
    doc_freqs = np.zeros((2, N_BUCKETS), dtype=np.int32)
    doc_freqs.flat[np.asarray(cell_counts["cell"])] = np.asarray(cell_counts["n_texts"])
    extractor = _FeatureExtractor(
        doc_freqs, (sample.metrics["n_positive"] + 1) / (sample.rows + 2)
    )

    def extract_features(texts: Sequence[bytes], train_labels: pa.Array) -> Columns:
        features = extractor.features(texts, np.asarray(train_labels))
        return {
            "features": build_list_array(
                features.ravel(), np.full(len(texts), features.shape[1])
            )
        }

    features_col = map_text_chunks(extract_features, "features array<double>", "label")
    train_data = (
        examples.select(*DOC_KEY, "label", features_col)
        .orderBy(*DOC_KEY)
        .limit(max_examples)
    )
    train_data = train_data.toArrow()
    sample.discard()
    targets = np.asarray(train_data["label"])
    if len(set(targets)) < 2:
        return Classifier(extractor)
    features = flatten_list_array(train_data["features"])[0].reshape(len(targets), -1)
    return Classifier(extractor, _fit_logistic(features, targets))


def _distinct_buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, word bucket) pairs as two parallel arrays."""
    pairs = np.sort(
        words.owners * N_BUCKETS + (words.hashes % N_BUCKETS).astype(np.int64)
    )
    return np.divmod(pairs[find_runs(pairs)[0]], N_BUCKETS)


def _count_document_frequencies(batch: pa.RecordBatch) -> Iterator[Columns]:
    labels = np.asarray(batch["label"])
    counts = np.zeros(2 * N_BUCKETS, dtype=np.int64)
    for row_slice, texts in iter_text_chunks(batch["text"]):
        text_indices, buckets = _distinct_buckets(
            Words([text.lower() for text in texts])
        )
        np.add.at(counts, labels[row_slice][text_indices] * N_BUCKETS + buckets, 1)
    cells = np.flatnonzero(counts)
    yield {"cell": cells, "n_texts": counts[cells]}


def _fit_logistic(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit L2-regularized logistic regression by Newton's method with backtracking line search."""
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 1e-3)
    design = np.column_stack([(features - mean) / std, np.ones(len(targets))])

    def loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        penalty = RIDGE * weights @ weights / 2
        return np.sum(np.logaddexp(0, log_odds) - targets * log_odds) + penalty

    weights, step = np.zeros(design.shape[1]), np.ones(design.shape[1])
    while np.abs(step).max() > 1e-8:
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = design.T * (probs * (1 - probs)) @ design + RIDGE * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, design.T @ (targets - probs) - RIDGE * weights)
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
    coefficients = weights[:-1] / std
    return np.append(coefficients, weights[-1] - coefficients @ mean)
