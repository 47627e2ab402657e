"""Per-document text statistics for quality filtering."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftline.llm.arrays import spans_to_mask, mix64
from weftline.llm.batches import Columns, map_text_chunks
from weftline.llm.corpus import Corpus
from weftline.llm.words import WHITE_SPACE, Words

TEXT_STAT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Characters that are rare in prose and common in markup, menus and spam.
SYMBOLS = b"#*$%&|<>"

# A phrase of this many words counts as repeated if it occurs more than once in the same text.
PHRASE_WORDS = 8

# Whitespace and UTF-8 continuation bytes.
_UNCOUNTED_BYTES = WHITE_SPACE.encode() + bytes(range(0x80, 0xC0))


def with_text_stats(documents: DataFrame) -> DataFrame:
    """Add the ``TEXT_STAT_COLUMNS`` without a shuffle. All are 0 for null or empty text.

    ``word_chars`` counts the code points in words, and ``n_symbols`` counts the ``SYMBOLS``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words``
    counts the words in all occurrences of repeated phrases, including the first.
    """
    corpus = Corpus(documents)
    schema = ", ".join(f"{name} long" for name in TEXT_STAT_COLUMNS)
    stats_df = corpus.rows.select(
        "*",
        map_text_chunks(lambda texts: compute_text_stats(texts, Words(texts)), schema),
    )
    return corpus.restore(stats_df, **{name: F.col(name) for name in TEXT_STAT_COLUMNS})


def is_short_or_repetitive(min_words: int = 20, max_repeat_percent: int = 30) -> Column:
    """Return a predicate for short or repetitive texts, using the ``with_text_stats`` columns."""
    n_words = F.col("n_words")
    return (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )


def count_bytes(texts: Sequence[bytes], target_bytes: bytes) -> np.ndarray:
    """Count the bytes of each text that are in ``target_bytes``."""
    return np.array(
        [len(text) - len(text.translate(None, target_bytes)) for text in texts]
    )


def compute_text_stats(texts: Sequence[bytes], words: Words) -> Columns:
    """Compute the ``TEXT_STAT_COLUMNS`` for a batch of texts."""
    return {
        "n_words": words.counts,
        "word_chars": np.array(
            [len(text.translate(None, _UNCOUNTED_BYTES)) for text in texts]
        ),
        "n_symbols": count_bytes(texts, SYMBOLS),
        "n_dup_lines": np.array([_count_duplicate_lines(text) for text in texts]),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = np.flatnonzero(words.room >= PHRASE_WORDS)
    phrase_keys = words.windows(PHRASE_WORDS)[starts] + mix64(words.owners[starts])
    starts = starts[pd.Index(phrase_keys).duplicated(keep=False)]
    return words.total(spans_to_mask(len(words), starts, starts + PHRASE_WORDS)).astype(
        np.int64
    )
