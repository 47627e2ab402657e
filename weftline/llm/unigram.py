"""A smoothed unigram model, used as the baseline for language model scores."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftline.llm.corpus import store
from weftline.llm.lookup import CountEntries, Scorer, count_keys, score_texts
from weftline.llm.words import Words

# Key of the end-of-text token appended to every text.
_END_TOKEN = 0


def _iter_token_keys(texts: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    words = Words([text.lower() for text in texts])
    keys = np.append(words.hashes.view(np.int64), np.full(len(texts), _END_TOKEN))
    yield keys, np.append(words.owners, np.arange(len(texts)))


def score_with_baseline(
    documents: DataFrame, training: DataFrame, smoothing: float = 0.1
) -> DataFrame:
    """Return ``(doc_id, digest, n_tokens, n_known, train_tokens, base_score)`` for each row.

    A text's tokens are its ASCII-lowercased words plus an end-of-text token, so a null or empty
    text has one token. ``base_score`` sums ``log10((c + smoothing) / (N + smoothing * (V + 1)))``
    over the tokens, where c is the token's count in ``training``, N is the total number of training
    tokens, and V is the vocabulary size.
    """
    return score_texts(documents, make_baseline_scorer(training, smoothing))


def make_baseline_scorer(training: DataFrame, smoothing: float = 0.1) -> Scorer:
    """Build the scorer that ``score_texts`` uses to produce the ``score_with_baseline`` columns."""
    vocabulary = store(
        count_keys(training, _iter_token_keys), n_tokens=F.zeroifnull(F.sum("count"))
    )
    n_tokens = vocabulary.metrics["n_tokens"]
    denominator = n_tokens + smoothing * (vocabulary.rows + 1)

    def score_tokens(entries: CountEntries, keys: np.ndarray) -> list[np.ndarray]:
        (counts,) = entries.get(keys, "count")
        return [
            np.ones(len(keys)),
            counts > 0,
            np.log10((counts + smoothing) / denominator),
        ]

    value_names = ["n_tokens", "n_known", "base_score"]
    output_columns = [
        F.col("n_tokens").cast("long"),
        F.col("n_known").cast("long"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        "base_score",
    ]
    return Scorer(
        vocabulary.frame, _iter_token_keys, score_tokens, value_names, output_columns
    )
