"""Scores texts using prediction by partial matching (Cleary and Witten, 1984; Moffat, 1990).

Each byte is predicted from the longest context seen in training. If the byte never followed that
context, the model applies an *escape* probability and backs off to a context one byte shorter,
*excluding* the symbols already ruled out. The escape count is the number of distinct symbols in the
context (method C). In lower-order contexts, a symbol is counted once per distinct longer context it
occurs in (update exclusion), so the model does not depend on the order of the texts.

Texts are normalized by lowercasing A-Z, joining words with single spaces and appending an end
marker. The trie is a table with one row per node, where each node is a byte string:

- ``key``: a leading 1 followed by the bytes, as an integer, so that ``key >> 8`` is the parent;
- ``count``: the count of the last byte in the context of the preceding bytes;
- ``total`` and ``n_symbols``: the sum of the child counts and the number of children;
- ``excluded``: the total count of the children's symbols in the next shorter context.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftline.functions.numbers import bit_length
from weftline.llm.arrays import sizes_to_offsets
from weftline.llm.corpus import store
from weftline.llm.lookup import (
    KEY_EXTRACTION_BYTES,
    CountEntries,
    Scorer,
    count_keys,
    score_texts,
)

# Maximum number of context bytes that fit in a key alongside the predicted byte.
MAX_ORDER = 6

# These bytes never occur in UTF-8. _START pads the context before a text and is never predicted.
_START, _END = b"\xfe", b"\xff"
_N_SYMBOLS = 255
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _START + _END,
    string.ascii_lowercase.encode() + b"??",
)


@dataclass(frozen=True)
class PpmModel:
    """A trained PPM trie with contexts of up to ``order`` bytes. Any writer can save ``trie``."""

    trie: DataFrame
    order: int

    def scorer(self) -> Scorer:
        """Return a scorer for ``score_texts`` that produces the columns of ``score_with_ppm``."""
        bits_per_byte = -F.col("score") * math.log2(10) / F.col("n_bytes")
        return Scorer(
            self.trie,
            partial(_iter_ngram_keys, self.order),
            partial(_score_ngrams, self.order),
            names=["n_bytes", "score"],
            results=[
                F.col("n_bytes").cast("long"),
                "score",
                bits_per_byte.alias("bits_per_byte"),
            ],
            needed=partial(_backoff_node_keys, self.order),
        )


def train_ppm(documents: DataFrame, order: int = 4) -> PpmModel:
    """Train a PPM model on every byte of ``text``. Empty input gives a uniform distribution."""
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 1 and {MAX_ORDER}, not {order}")
    key = F.col("key")
    max_order_counts = store(count_keys(documents, partial(_iter_ngram_keys, order)))
    suffixes = F.explode(
        F.array(*(_suffix_keys(key, length) for length in range(2, order + 2)))
    )
    lower_order_counts = max_order_counts.frame.select(suffixes.alias("key")).distinct()
    lower_order_counts = lower_order_counts.groupBy(
        _drop_first_byte(key).alias("key")
    ).count()
    counts = store(max_order_counts.frame.unionByName(lower_order_counts))

    backoff_counts = counts.frame.toDF("shorter", "count_below")
    contexts = (
        counts.frame.withColumn("shorter", _drop_first_byte(key))
        .join(backoff_counts, "shorter", "left")
        .groupBy(F.shiftright(key, 8).alias("key"))
        .agg(
            F.sum("count").alias("total"),
            F.count("*").alias("n_symbols"),
            F.sum("count_below").alias("excluded"),
        )
    )
    trie = store(counts.frame.join(contexts, "key", "full").fillna(0))
    max_order_counts.discard()
    counts.discard()
    return PpmModel(trie.frame, order)


def score_with_ppm(documents: DataFrame, model: PpmModel) -> DataFrame:
    """Return ``(doc_id, digest, n_bytes, score, bits_per_byte)`` for each row.

    ``score`` is the log10 probability of the text, and ``bits_per_byte`` is its code length divided
    by ``n_bytes``. ``n_bytes`` includes the end marker, so it is 1 for a null or empty text.
    """
    return score_texts(documents, model.scorer())


def _suffix_keys(keys: Column | np.ndarray, length: int) -> Column | np.ndarray:
    """Return the key of each node's last ``length`` bytes. Nodes must be at least that long."""
    return keys % 256**length + 256**length


def _drop_first_byte(key: Column) -> Column:
    sentinel_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), bit_length(key) - 9
    )
    return key % sentinel_bit + sentinel_bit


def _iter_ngram_keys(
    order: int, texts: Sequence[bytes]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of the highest-order n-gram key and the text index for each predicted byte."""
    padded_texts = [
        _START * order + b" ".join(text.translate(_NORMALIZATION_TABLE).split()) + _END
        for text in texts
    ]
    offsets = sizes_to_offsets([len(text) for text in padded_texts])
    byte_windows = np.ndarray(
        offsets[-1], ">i8", b"".join([bytes(7), *padded_texts]), strides=(1,)
    )
    sentinel_bit = 256 ** (order + 1)
    for start in range(0, len(byte_windows), 2 * KEY_EXTRACTION_BYTES):
        keys = (
            byte_windows[start : start + 2 * KEY_EXTRACTION_BYTES] & (sentinel_bit - 1)
            | sentinel_bit
        )
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(offsets.clip(start, start + len(keys)))
        )
        is_predicted = keys & 0xFF != _START[0]
        yield keys[is_predicted], text_indices[is_predicted]


def _backoff_node_keys(order: int, grams: np.ndarray) -> np.ndarray:
    """Return the keys of all trie nodes that ``_score_ngrams`` may look up."""
    nodes = np.concatenate(
        [pd.unique(_suffix_keys(grams, length + 1)) for length in range(order + 1)]
    )
    return pd.unique(np.append(nodes, nodes >> 8))


def _score_ngrams(
    order: int, trie: CountEntries, grams: np.ndarray
) -> list[np.ndarray]:
    """Return, per n-gram, a byte count of 1 and the conditional log10 probability of its last byte.

    Every symbol of a context also occurs in its shorter contexts, so after multiple escapes only
    the symbols of the most recently escaped context need to be excluded.
    """
    probabilities = np.ones(len(grams))
    pending = np.arange(len(grams))
    prev_excluded = np.zeros(len(grams), dtype=np.int64)
    for length in range(order, -1, -1):
        nodes = _suffix_keys(grams[pending], length + 1)
        (count,) = trie.get(nodes, "count")
        total, n_symbols, excluded = trie.get(
            nodes >> 8, "total", "n_symbols", "excluded"
        )
        has_context, is_escape = total > 0, count == 0
        step_probability = (
            np.where(is_escape, n_symbols, count)[has_context]
            / (total - prev_excluded + n_symbols)[has_context]
        )
        probabilities[pending[has_context]] *= step_probability
        pending = pending[is_escape]
        prev_excluded = excluded[is_escape]
    probabilities[pending] /= _N_SYMBOLS - n_symbols[is_escape]
    return [np.ones(len(grams)), np.log10(probabilities)]
