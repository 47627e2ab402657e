"""Mixes sources to target weights by upsampling and downsampling their documents.

A source's sampling *rate* is its target divided by its size in words. Each of its documents is
emitted ``floor(rate)`` times, plus once more if the document's hash falls below the fractional part
of the rate. The plan is stored as a table, so it scales to any number of sources.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftline.llm.corpus import DOC_KEY, Corpus, to_doc_id, join_stored, store
from weftline.llm.lines import count_words, index_range
from weftline.operators.ranking import global_rank
from weftline.sources.scratch import MaterializedTable

# Adds a ``weight`` column to a table of ``(source, source_size)``.
WeightFunction = Callable[[DataFrame], DataFrame]

# For sampling, each document is hashed to an integer in [0, _N_HASH_BUCKETS).
_N_HASH_BUCKETS = 2**53


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign ``weights`` by source name, using ``default`` for unlisted sources."""
    weight = F.coalesce(
        *(
            F.when(F.col("source").eqNullSafe(name), value)
            for name, value in weights.items()
        ),
        F.lit(default),
    )
    return lambda sources: sources.withColumn("weight", weight)


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to the sources in ascending order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = global_rank(sources, [F.asc_nulls_last("source")], "rank")
        weight_index = (F.col("rank") % len(weights)).cast("int")
        return ranked.withColumn("weight", F.lit(list(weights))[weight_index])

    return assign_weights


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan. ``sources`` holds each source's ``source_size``, ``target`` and ``rate``."""

    corpus: Corpus
    sizes: MaterializedTable
    sources: MaterializedTable
    seed: int

    def ledger(self) -> DataFrame:
        """Return ``(doc_id, size, source_size, target, taken, source, rate, n_copies)`` per row."""
        rows = self._with_copies(self.sizes.frame.drop("source"))
        sampled_words = (F.col("size") * F.col("n_copies")).alias("taken")
        return rows.select(
            to_doc_id(),
            "size",
            "source_size",
            "target",
            sampled_words,
            "source",
            "rate",
            "n_copies",
        )

    def documents(self) -> DataFrame:
        """Return the mixed dataset, with one row per sampled copy, numbered from 0 in ``copy``."""
        rows = self._with_copies(self.corpus.rows.drop("source"))
        rows = rows.withColumn("copy", F.explode(index_range(F.col("n_copies"))))
        return self.corpus.restore(rows, copy=F.col("copy"))

    def _with_copies(self, rows: DataFrame) -> DataFrame:
        rows = join_stored(rows, self.sources, "source_key", by=DOC_KEY)
        rate = F.col("rate")
        doc_hash = F.xxhash64(*DOC_KEY, F.lit(self.seed).cast("long"))
        has_extra_copy = (
            F.pmod(doc_hash, F.lit(_N_HASH_BUCKETS))
            < (rate - F.floor(rate)) * _N_HASH_BUCKETS
        )
        return rows.withColumn(
            "n_copies", F.floor(rate).cast("int") + has_extra_copy.cast("int")
        )


def plan_mix(
    documents: DataFrame,
    weight_func: WeightFunction,
    *,
    source: Column | str = "source",
    budget: float = 1.0,
    max_rate: float = 3.0,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``budget`` times the corpus word count across sources in proportion to weight.

    Each target is capped at ``max_rate`` times the source's size. The excess is redistributed to
    the other sources, or dropped if all are capped. Non-positive weights give a target of 0.

    Each document's extra copy is sampled independently, from a hash of its ID, its text and the
    ``seed``. A source therefore meets its target in expectation, and more closely the more
    documents it has. Results are deterministic regardless of partitioning.

    Rows with a null source are grouped as one source. Every row is counted, and duplicate rows get
    the same number of copies. A null or empty text has size 0, and a source containing only such
    texts has rate 0.
    """
    if budget < 0 or not 0 < max_rate < math.inf:
        raise ValueError(
            "budget must not be negative, and max_rate must be positive and finite"
        )
    corpus = Corpus(documents, source=source, source_key=F.xxhash64(source))
    size = count_words("text").alias("size")
    sizes = store(
        corpus.rows.select(*DOC_KEY, "source", "source_key", size),
        total=F.zeroifnull(F.sum("size")),
    )
    sources = weight_func(
        sizes.frame.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets = _allocate_targets(sources, budget * sizes.metrics["total"], max_rate)
    return MixPlan(corpus, sizes, targets, seed)


def _allocate_targets(
    sources: DataFrame, n_words: float, max_rate: float
) -> MaterializedTable:
    """Allocate by water-filling: raise the words per unit weight until no new source is capped."""
    size = F.col("source_size")
    weight = F.col("weight")
    clamped_weight = F.greatest(F.nanvl(weight.cast("double"), F.lit(0.0)), F.lit(0.0))
    sources = store(
        sources.select("source", "source_size", clamped_weight.alias("weight"))
    ).frame
    capacity = max_rate * size

    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= capacity)
        n_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            break
        words_per_weight = (n_words - (capped_words or 0)) / uncapped_weight
        prev_n_capped = n_capped

    target = (
        F.when(is_capped, capacity).otherwise(weight * words_per_weight).cast("double")
    )
    rate = F.when(size == 0, 0.0).when(is_capped, max_rate).otherwise(target / size)
    return store(
        sources.withColumns(
            {"source_key": F.xxhash64("source"), "target": target, "rate": rate}
        )
    )
