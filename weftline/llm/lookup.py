"""Counts keys extracted from texts, and scores texts against a lookup table of those keys.

A language model is a table with a ``key`` column. It grows with its corpus, so it is never
broadcast. Instead, the texts are hash-partitioned into blocks, and each block's distinct keys are
joined to the table to fetch only the entries it needs. A key that occurs in every text is thus
looked up once per block and does not become a hot key. Multiple models share the same blocks, so
the texts are shuffled only once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from weftline.llm.arrays import factorize
from weftline.llm.batches import (
    Columns,
    map_batches,
    map_cogroups,
    map_groups,
    iter_text_chunks,
)
from weftline.llm.corpus import DOC_KEY, Corpus, to_doc_id, join_stored, store
from weftline.operators.skew import HotKeys
from weftline.settings import HOT_KEY_THRESHOLD, Setting

# Average number of bytes of text per block.
BLOCK_BYTES = Setting("spark.weftline.textBlockBytes", 16 * 2**20)

# Approximate chunk size for key extraction. Values are computed once per distinct key in a chunk.
KEY_EXTRACTION_BYTES = 2**20

# Extracts keys from texts. Yields pairs of arrays: the keys, and the index of each key's text.
KeyExtractor = Callable[[Sequence[bytes]], Iterable[tuple[np.ndarray, np.ndarray]]]


class CountEntries:
    """Rows of a count table, indexed by ``key``. Missing keys have counts of 0."""

    def __init__(self, table: pa.Table):
        self._keys = pd.Index(np.asarray(table["key"]))
        names = table.drop_columns("key").column_names
        self._counts = {name: np.append(table[name], 0) for name in names}

    def get(self, keys: np.ndarray, *names: str) -> list[np.ndarray]:
        row_indices = self._keys.get_indexer(keys)
        return [self._counts[name][row_indices] for name in names]


# Computes the values for an array of distinct keys. The values are then summed per text.
ValueFunction = Callable[[CountEntries, np.ndarray], Sequence[np.ndarray]]


def _count_batch_keys(texts: pa.Array | pa.ChunkedArray, cut: KeyExtractor) -> Columns:
    key_arrays, counts = [], []
    for _, chunk in iter_text_chunks(texts, KEY_EXTRACTION_BYTES):
        for keys, _ in cut(chunk):
            codes, distinct = factorize(keys)
            key_arrays.append(distinct)
            counts.append(np.bincount(codes))
    codes, distinct = factorize(np.concatenate(key_arrays))
    return {
        "key": distinct,
        "count": np.bincount(codes, np.concatenate(counts)).astype(np.int64),
    }


def count_keys(documents: DataFrame, cut: KeyExtractor) -> DataFrame:
    """Return ``(key, count)`` over all texts, pre-aggregating each batch before the shuffle."""
    partial_counts = map_batches(
        documents.select("text"),
        lambda batch: [_count_batch_keys(batch[0], cut)],
        "key long, count long",
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class Scorer:
    """A model's lookup ``table`` and the functions that score a text against it.

    ``cut`` extracts keys from the text and ``value`` computes their values. These are summed into
    the columns listed in ``names``, from which ``results`` are derived. ``needed`` maps extracted
    keys to the keys that ``value`` may look up, and defaults to the extracted keys themselves.
    """

    table: DataFrame
    cut: KeyExtractor
    value: ValueFunction
    names: Sequence[str]
    results: Sequence[Column | str]
    needed: Callable[[np.ndarray], np.ndarray] = np.asarray

    def deliveries(self, blocks: GroupedData) -> DataFrame:
        """Return the lookup table rows required by each ``block``."""
        extract_keys = self.cut
        required_keys = self.needed

        def collect_lookup_keys(block: pa.Table) -> Columns:
            keys = required_keys(_count_batch_keys(block["text"], extract_keys)["key"])
            return {"block": np.full(len(keys), block["block"][0].as_py()), "key": keys}

        return map_groups(blocks, collect_lookup_keys, "block int, key long").join(
            self.table, "key"
        )


def _sums(
    cut: KeyExtractor,
    value: ValueFunction,
    names: Sequence[str],
    texts: pa.ChunkedArray,
    entries: CountEntries,
) -> Columns:
    sums = np.zeros((len(names), len(texts)))
    for chunk_slice, chunk in iter_text_chunks(texts, KEY_EXTRACTION_BYTES):
        for keys, text_indices in cut(chunk):
            codes, distinct = factorize(keys)
            for total, values in zip(sums, value(entries, distinct), strict=True):
                total[chunk_slice] += np.bincount(
                    text_indices, values[codes], minlength=len(chunk)
                )
    return dict(zip(names, sums, strict=True))


def score_texts(documents: DataFrame, *scorers: Scorer) -> DataFrame:
    """Return ``doc_id``, ``digest`` and the results of all ``scorers`` for each row.

    Identical rows hash to the same block. To avoid skew, a row with enough duplicates to fill a
    block is scored once and the result is joined back.
    """
    sum_fields = [f"{name} double" for scorer in scorers for name in scorer.names]
    schema = ", ".join([*(f"{name} long" for name in DOC_KEY), *sum_fields])
    models = [
        (partial(_sums, s.cut, s.value, s.names), s.table.columns) for s in scorers
    ]

    def score_block(rows: pa.Table, entries: pa.Table) -> Columns:
        columns = {name: rows[name] for name in DOC_KEY}
        for model_id, (compute_sums, fields) in enumerate(models):
            model_mask = pc.equal(entries["model"], model_id)
            columns |= compute_sums(
                rows["text"], CountEntries(entries.select(fields).filter(model_mask))
            )
        return columns

    spark = documents.sparkSession
    texts = Corpus(documents).texts.withColumn("lot", F.xxhash64(*DOC_KEY))
    n_bytes, hot_keys = _measure_size_and_skew(texts)
    min_blocks = min(
        spark.sparkContext.defaultParallelism, n_bytes // KEY_EXTRACTION_BYTES
    )
    n_blocks = max(n_bytes // BLOCK_BYTES.of(spark) + 1, min_blocks)

    def group_by_block(rows: DataFrame) -> GroupedData:
        return rows.repartitionById(n_blocks, "block").groupBy("block")

    def score_rows(rows: DataFrame) -> DataFrame:
        block = F.pmod("lot", F.lit(n_blocks)).cast("int").alias("block")
        blocks = group_by_block(rows.select(*DOC_KEY, "text", block))
        model_entries = [
            scorer.deliveries(blocks).withColumn("model", F.lit(model_id))
            for model_id, scorer in enumerate(scorers)
        ]
        entries = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), model_entries
        )
        return map_cogroups(blocks, group_by_block(entries), score_block, schema)

    scored = score_rows(hot_keys.other_rows(texts, "lot"))
    if hot_keys:
        hot_rows = hot_keys.hot_rows(texts, "lot")
        hot_scores = join_stored(
            hot_rows.select(*DOC_KEY), store(score_rows(hot_rows.distinct())), DOC_KEY
        )
        scored = scored.unionByName(hot_scores)
    return scored.select(
        to_doc_id(), "digest", *(result for s in scorers for result in s.results)
    )


def _measure_size_and_skew(texts: DataFrame) -> tuple[int, HotKeys]:
    """Return the total bytes and the row hashes (``lot``) whose duplicates alone exceed a block."""
    spark = texts.sparkSession
    row_bytes = F.zeroifnull(F.octet_length("text")).cast("long") + 32
    rows_per_byte = HOT_KEY_THRESHOLD.of(spark) / BLOCK_BYTES.of(spark)
    load = (F.sum(row_bytes) - F.max(row_bytes)) * rows_per_byte
    key_stats = store(
        texts.groupBy("lot").agg(F.sum(row_bytes).alias("size"), load.alias("load")),
        total=F.zeroifnull(F.sum("size")),
        largest=F.max("load"),
    )
    hot_keys = HotKeys.from_counts(key_stats, "lot", "load")
    key_stats.discard()
    return key_stats.metrics["total"], hot_keys
