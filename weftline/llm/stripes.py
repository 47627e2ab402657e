"""Counts n-grams with the stripes pattern (Lin and Dyer, 2010): a next-word count map per prefix.

Each task pre-aggregates a few megabytes of text into stripes, which are then summed element-wise
per prefix. A merged stripe holds the prefix's frequent *extensions*. Its values sum to the prefix's
own count, because segment ends and all rare words are counted under ``OTHER_WORDS_KEY``.

There is one pass per prefix length. Each pass uses the previous one to prune most infrequent
phrases before the shuffle, and to find hot prefixes whose stripes must be sliced to avoid skew.
Stripes are shuffled as strings such as ``cat:3 dog``, which are far smaller than maps.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftline.llm.arrays import (
    factorize,
    build_list_array,
    positions_within_groups,
    find_runs,
    mix64,
)
from weftline.llm.batches import Columns, map_batches, pieces, iter_text_chunks
from weftline.llm.corpus import store
from weftline.llm.words import Words
from weftline.operators.skew import MAX_HOT_KEYS, MAX_SLICES
from weftline.settings import HOT_KEY_THRESHOLD

# Characters that end a text segment. Phrases never span a delimiter.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

# Catch-all stripe key for everything that is not a frequent next word.
OTHER_WORDS_KEY = ""

# Bytes of text that a task pre-aggregates into one set of stripes.
TEXT_BYTES = 2**22

# Target number of corpus words per merge task.
WORDS_PER_MERGE = 2**21

# Maximum Bloom filter size. A saturated filter only causes more rare phrases to be counted.
MAX_FILTER_BITS = 2**28

# Minimum number of slices for the empty prefix, whose stripe holds a language's entire vocabulary.
VOCABULARY_SLICES = 1024

_NORMALIZATION_TABLE = bytes.maketrans(
    PHRASE_DELIMITERS, b"\n" * len(PHRASE_DELIMITERS)
).lower()
_STRIPE_KEY = ["lang", "prefix", "slice"]


@dataclass(frozen=True)
class _PrefixFilter:
    """A bounded-size summary of the ``length``-word prefixes, sent to every task.

    ``bits`` is a Bloom filter of the frequent prefixes. The stripe of ``hot[i]`` is split into
    ``n_slices[i]`` slices, and every other stripe into ``n_slices[-1]``.
    """

    length: int
    bits: np.ndarray
    hot: pd.Index
    n_slices: np.ndarray

    def may_be_frequent(self, keys: np.ndarray) -> np.ndarray:
        return (self.bits[(keys >> 6) & (len(self.bits) - 1)] >> (keys & 63)) & 1 == 1

    def slices_of(self, keys: np.ndarray) -> np.ndarray:
        return self.n_slices[self.hot.get_indexer(keys)]


def count_stripes(texts: DataFrame, max_words: int, min_count: int) -> list[DataFrame]:
    """Count ``(lang, text)`` rows into ``(lang, prefix, counts)`` stripes.

    Returns one DataFrame per prefix length, from 0 to ``max_words - 1`` words. A hot prefix spans
    several rows, whose only common key is ``OTHER_WORDS_KEY``. Every phrase that occurs at least
    ``min_count`` times has an entry and a complete stripe; rarer phrases may have no stripe.
    """
    spark = texts.sparkSession
    texts = texts.select("lang", F.xxhash64("lang").alias("salt"), "text")
    n_slices = max(
        VOCABULARY_SLICES, 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    prefix_filter = _PrefixFilter(
        0, np.array([-1]), pd.Index([], dtype="int64"), np.array([n_slices])
    )
    schema = "lang string, prefix string, slice int, counts string"

    stripes_by_length = []
    repartition_args = _STRIPE_KEY
    for length in range(max_words):
        if stripes_by_length:
            prefix_filter = _build_prefix_filter(
                extend_prefixes(stripes_by_length[-1]), length
            )
        partial_stripes = map_batches(
            texts, partial(_build_batch_stripes, prefix_filter), schema
        )
        stripes_by_length.append(
            store(
                _merge_stripes(
                    partial_stripes.repartition(*repartition_args), min_count
                )
            ).frame
        )
        if not length:
            (n_words,) = (
                summarize_prefixes(stripes_by_length[0])
                .agg(F.zeroifnull(F.sum("total")))
                .first()
            )
            n_partitions = max(
                spark.sparkContext.defaultParallelism, n_words // WORDS_PER_MERGE
            )
            repartition_args = [n_partitions, *_STRIPE_KEY]
    return stripes_by_length


def extend_prefixes(stripes: DataFrame) -> DataFrame:
    """Return ``(lang, phrase, count)`` for the frequent one-word extensions of each prefix."""
    entries = _entries(stripes).where(F.col("word") != OTHER_WORDS_KEY)
    phrase = F.concat_ws(" ", F.nullif("prefix", F.lit("")), "word")
    return entries.select("lang", phrase.alias("phrase"), "count")


def summarize_prefixes(stripes: DataFrame) -> DataFrame:
    """Return ``(lang, prefix, total, most)``: the counts of each prefix and its top extension."""
    extension_count = F.when(F.col("word") != OTHER_WORDS_KEY, F.col("count"))
    grouped = _entries(stripes).groupBy("lang", "prefix")
    return grouped.agg(
        F.sum("count").alias("total"), F.max(extension_count).alias("most")
    )


def _entries(stripes: DataFrame) -> DataFrame:
    return stripes.select("*", F.explode("counts").alias("word", "count")).drop(
        "counts"
    )


def _merge_stripes(stripes: DataFrame, min_count: int) -> DataFrame:
    """Sum stripes that are already partitioned by ``_STRIPE_KEY``, without another shuffle."""
    count = F.sum("count").alias("count")
    word_or_other = F.when(F.col("count") >= min_count, F.col("word")).otherwise(
        OTHER_WORDS_KEY
    )
    entry = F.col("entry")
    explicit_count = F.when(
        entry.contains(":"), F.substring_index(entry, ":", -1).cast("int")
    )
    return (
        stripes.select(*_STRIPE_KEY, F.explode(F.split("counts", " ")).alias("entry"))
        .withColumns(
            {
                "word": F.substring_index(entry, ":", 1),
                "count": explicit_count.otherwise(1),
            }
        )
        .groupBy(*_STRIPE_KEY, "word")
        .agg(count)
        .groupBy(*_STRIPE_KEY, word_or_other.alias("word"))
        .agg(count)
        .groupBy(*_STRIPE_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("word", "count"))).alias(
                "counts"
            )
        )
        .drop("slice")
    )


def _keys(phrase_hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Combine each phrase's ``Words.windows`` hash and language salt into a single key."""
    return mix64(phrase_hashes.view(np.int64) + salts).view(np.int64)


def _build_prefix_filter(phrases: DataFrame, length: int) -> _PrefixFilter:
    def hash_phrases(batch: pa.RecordBatch) -> Iterator[Columns]:
        for rows, texts in iter_text_chunks(batch["phrase"]):
            keys = _keys(
                Words(texts).windows(length)[::length], np.asarray(batch["salt"][rows])
            )
            yield {"key": keys, "count": batch["count"][rows]}

    salted = phrases.select("phrase", "count", F.xxhash64("lang").alias("salt"))
    key_counts = store(map_batches(salted, hash_phrases, "key long, count long"))
    bits = np.zeros(
        min(2 ** (key_counts.rows // 2).bit_length(), MAX_FILTER_BITS // 64),
        dtype=np.int64,
    )
    key = F.col("key")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key.bitwiseAND(63).cast("int")
    )
    cell_index = F.shiftright(key, 6).bitwiseAND(len(bits) - 1).alias("cell")
    cells = (
        key_counts.frame.groupBy(cell_index)
        .agg(F.bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    bits[np.asarray(cells["cell"])] = cells["bits"]

    threshold = HOT_KEY_THRESHOLD.of(phrases.sparkSession)
    hot_keys = (
        key_counts.frame.where(F.col("count") > threshold)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = dict(hot_keys.collect())
    key_counts.discard()
    n_slices = [min(count // threshold + 1, MAX_SLICES) for count in hot_keys.values()]
    return _PrefixFilter(
        length, bits, pd.Index(list(hot_keys), dtype="int64"), np.array([*n_slices, 1])
    )


def _build_batch_stripes(
    prefixes: _PrefixFilter, batch: pa.RecordBatch
) -> Iterator[Columns]:
    lang_ids = np.asarray(batch["lang"].dictionary_encode().indices)
    text_sizes = np.asarray(pc.binary_length(batch["text"]).fill_null(0))
    order = np.argsort(lang_ids, kind="stable")
    for rows in np.split(order, find_runs(lang_ids[order])[0][1:]):
        for chunk in pieces(text_sizes[rows], TEXT_BYTES):
            texts = (
                batch["text"]
                .take(rows[chunk])
                .drop_null()
                .cast(pa.binary())
                .to_pylist()
            )
            stripes = _build_language_stripes(
                texts, np.int64(batch["salt"][rows[0]].as_py()), prefixes
            )
            yield {
                "lang": pa.repeat(batch["lang"][rows[0]], len(stripes["slice"])),
                **stripes,
            }


def _build_language_stripes(
    texts: Sequence[bytes], salt: np.int64, prefixes: _PrefixFilter
) -> Columns:
    """Build ``(prefix, slice, counts)`` stripes from a chunk of texts in a single language."""
    buffer = b"\n".join(texts).translate(_NORMALIZATION_TABLE)
    length = prefixes.length
    words = Words([buffer])
    segment_ends = np.flatnonzero(np.frombuffer(buffer, np.uint8) == ord("\n"))
    segment_sizes = np.diff(
        np.searchsorted(words.starts, segment_ends), prepend=0, append=len(words)
    )
    n_remaining = np.repeat(segment_sizes, segment_sizes) - positions_within_groups(
        segment_sizes
    )

    # Apriori pruning: an n-gram can be frequent only if both of its (n-1)-grams are frequent.
    keys = _keys(
        words.windows(length) if length else np.zeros(len(words), np.uint64), salt
    )
    is_prefix = (n_remaining >= length) & prefixes.may_be_frequent(keys)
    starts = np.flatnonzero(is_prefix)
    is_extendable = (n_remaining[starts] > length) & np.roll(is_prefix, -1)[starts]
    next_positions = np.where(is_extendable, starts + length, len(words))
    next_keys = np.append(words.hashes.view(np.int64), 0)[next_positions]

    entry_ids, unique_keys = factorize(keys[starts] + next_keys)
    counts, representatives = np.bincount(entry_ids), np.empty(
        len(unique_keys), dtype=np.int64
    )
    representatives[entry_ids] = np.arange(len(entry_ids))
    slice_ids = next_keys[representatives] % prefixes.slices_of(
        keys[starts[representatives]]
    )
    stripe_keys = keys[starts[representatives]] + slice_ids
    order = np.argsort(stripe_keys)
    stripe_starts, n_entries = find_runs(stripe_keys[order])
    representatives = representatives[order]

    # String ``2 * i`` is word ``i`` of the buffer; string ``2 * len(words)`` is ``OTHER_WORDS_KEY``.
    offsets = np.append(np.column_stack([words.starts, words.stops]), [len(buffer)] * 2)
    strings = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(buffer)
    )
    prefix_words = [
        strings.take(2 * (starts[representatives[stripe_starts]] + i))
        for i in range(length)
    ]
    return {
        "prefix": (
            pc.binary_join_element_wise(*prefix_words, " ")
            if length
            else [""] * len(stripe_starts)
        ),
        "slice": slice_ids[order[stripe_starts]],
        "counts": _serialize_stripes(
            strings.take(2 * next_positions[representatives]), counts[order], n_entries
        ),
    }


def _serialize_stripes(
    words: pa.Array, counts: np.ndarray, n_entries: np.ndarray
) -> pa.Array:
    """Serialize each consecutive group of entries to a string. Words contain no spaces or colons."""
    explicit_counts = pa.array(counts, mask=counts == 1).cast(pa.string())
    suffixes = pc.binary_join_element_wise("", explicit_counts, ":").fill_null("")
    return pc.binary_join(
        build_list_array(pc.binary_join_element_wise(words, suffixes, ""), n_entries),
        " ",
    )
