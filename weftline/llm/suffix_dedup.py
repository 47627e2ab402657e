"""Deduplicates passages with a sparse suffix array (Grabowski and Raniszewski, 2015).

1. A suffix is sampled if it starts at a *minimizer*: the ``seed_words``-word phrase with the
   smallest hash in some window of ``min_words`` words. Identical windows sample the same suffix.
2. The sampled suffixes are sorted globally: by the hash of that phrase (``head``), by the hash of
   their first ``min_words`` words (``tail``), and then in corpus order. The sort is
   range-partitioned, so even a passage that occurs in every document is spread over many tasks.
3. Adjacent suffixes are compared, and each match is extended left and right on the actual words.
4. When three or more suffixes share a head (``crowded``), two that match further to the left may
   not be adjacent. Their windows that no match covers fall back to an exact duplicate check.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftline.llm.arrays import (
    spans_to_mask,
    build_list_array,
    sizes_to_offsets,
    find_runs,
    find_true_spans,
    flatten_list_array,
)
from weftline.llm.batches import Columns, map_batches, map_text_chunks, iter_text_chunks
from weftline.llm.corpus import (
    DOC_KEY,
    Corpus,
    join_stored,
    find_duplicate_windows,
    store,
)
from weftline.llm.words import Words

# Matches between two texts are extended together, in segments of at most this many words.
SEGMENT_WORDS = 1024

_SUFFIX_SCHEMA = "head long, tail int, doc long, digest long, position int"
_NEIGHBOR_SCHEMA = (
    "doc long, digest long, position int, crowded boolean, "
    "source_doc long, source_digest long, shift int"
)
_SOURCE_COLUMNS = ["source_doc", "source_digest", "shift"]
_SPANS_TYPE = "array<struct<start int, stop int>>"


def remove_repeated_passages(
    documents: DataFrame, min_words: int = 50, seed_words: int = 20
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that also start earlier in corpus order.

    Returns every row, with its deduplicated ``text`` and these additional columns:

    - ``removed``: the ``(start, stop)`` of each removed span, as 0-based input word offsets;
    - ``n_removed_words``: the total length of those spans;
    - ``n_repeated_words``: the word count of all repeated passages, including first occurrences.

    Words are compared exactly, ignoring the whitespace between them. The earlier occurrence may be
    in the same text and may overlap the later one. A full duplicate is left with no words. Null
    texts and texts shorter than ``min_words`` words are unchanged. ``seed_words`` does not affect
    the result: lower values make the array sparser, and higher values reduce spurious matches.
    """
    if not 1 <= seed_words <= min_words:
        raise ValueError(
            f"seed_words must be between 1 and min_words, not {seed_words}"
        )
    corpus = Corpus(documents)
    sampler = _SuffixSampler(min_words, seed_words)
    suffixes = store(map_batches(corpus.texts, sampler.suffixes, _SUFFIX_SCHEMA))
    sorted_suffixes = suffixes.frame.orderBy("head", "tail", *DOC_KEY, "position")
    neighbors = store(
        map_batches(sorted_suffixes, _compare_neighbors, _NEIGHBOR_SCHEMA)
    )
    suffixes.discard()
    extended = store(_extend_matches(corpus.texts, neighbors.frame, sampler))
    neighbors.discard()
    spans = store(_group_spans_by_document(_combine_matches(extended.frame, min_words)))
    extended.discard()

    schema = f"rest string, removed {_SPANS_TYPE}, n_removed_words long, n_repeated_words long"
    df = join_stored(corpus.rows, spans, DOC_KEY, "left")
    df = df.select(
        "*",
        map_text_chunks(_remove_duplicate_spans, schema, "starts", "stops", "later"),
    )
    stat_columns = {
        name: F.col(name) for name in ("removed", "n_removed_words", "n_repeated_words")
    }
    return corpus.restore(df, text=F.coalesce("rest", "text"), **stat_columns)


@dataclass(frozen=True)
class _SuffixSampler:
    """Samples suffixes and extends matches, with ``min_words`` windows and ``seed_words`` heads."""

    min_words: int
    seed_words: int

    def minimizers(
        self, words: Words, head_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of each window and of its minimizer. Ties go to the leftmost."""
        width = self.min_words - self.seed_words + 1
        rolling_min = head_hashes >> 32 << 32 | np.arange(len(words), dtype=np.uint64)
        covered_width = 1
        while covered_width < width:
            step = min(covered_width, width - covered_width)
            rolling_min[:-step] = np.minimum(rolling_min[:-step], rolling_min[step:])
            covered_width += step
        window_starts = np.flatnonzero(words.room >= self.min_words)
        return window_starts, (rolling_min[window_starts] & 0xFFFFFFFF).astype(np.int64)

    def suffixes(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        for rows, texts in iter_text_chunks(batch["text"]):
            words = Words(texts)
            head_hashes = words.windows(self.seed_words)
            _, suffix_starts = self.minimizers(words, head_hashes)
            suffix_starts = suffix_starts[find_runs(suffix_starts)[0]]
            text_indices = words.owners[suffix_starts]
            yield {
                "head": head_hashes[suffix_starts].view(np.int64),
                "tail": words.windows(self.min_words)[suffix_starts].astype(np.int32),
                "position": words.counts[text_indices] - words.room[suffix_starts],
                **{name: batch[name][rows].take(text_indices) for name in DOC_KEY},
            }

    def extend(
        self, texts: Sequence[bytes], segments: pa.Array, crowded: pa.Array
    ) -> Columns:
        """Return each text's ``matches`` with the source excerpts, and its unresolved windows."""
        words = Words(texts)
        offsets = sizes_to_offsets(words.counts)
        is_covered = np.zeros(len(words), dtype=bool)
        matches = []
        for text, offset, text_segments in zip(
            texts, offsets, segments.to_pylist(), strict=False
        ):
            matches.append(list(self._matches(text, text_segments)))
            for match in matches[-1]:
                is_covered[
                    offset
                    + match["start"] : offset
                    + match["stop"]
                    - self.min_words
                    + 1
                ] = 1

        positions, text_indices = flatten_list_array(crowded)
        is_crowded = np.zeros(len(words), dtype=bool)
        is_crowded[offsets[text_indices] + positions] = True
        window_starts, suffix_starts = self.minimizers(
            words, words.windows(self.seed_words)
        )
        window_starts = window_starts[
            is_crowded[suffix_starts] & ~is_covered[window_starts]
        ]
        n_windows = np.bincount(words.owners[window_starts], minlength=len(texts))
        return {
            "matches": matches,
            "starts": build_list_array(
                window_starts - offsets[words.owners[window_starts]], n_windows
            ),
            "windows": build_list_array(
                words.windows(self.min_words)[window_starts].view(np.int64), n_windows
            ),
        }

    def _matches(self, text: bytes, segments: list[dict]) -> Iterator[dict]:
        """Yield each run of at least ``min_words`` words where ``text`` equals an aligned excerpt."""
        text_words = np.array(text.split() if segments else [], dtype=object)
        for segment in segments:
            start = segment["start"]
            excerpt_words = np.array(
                segment["excerpt"].split()[: len(text_words) - start], dtype=object
            )
            is_equal = text_words[start : start + len(excerpt_words)] == excerpt_words
            source = {name: segment[name] for name in _SOURCE_COLUMNS}
            for left, right in zip(*find_true_spans(is_equal), strict=True):
                if right - left >= self.min_words:
                    yield {"start": start + left, "stop": start + right, **source}


def _compare_neighbors(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Yield the sorted suffixes that have an earlier neighbor to extend from, or are ``crowded``.

    That neighbor is the suffix's source, and ``shift`` is the suffix's word position minus the
    source's. Crowded suffixes are only worth extending if their tails also match. The first and
    last head of a batch may continue in another batch, so they are always marked as crowded.
    """
    head, tail, doc, digest, position = (np.asarray(column) for column in batch.columns)
    _, run_lengths = find_runs(head)
    is_crowded = (
        np.repeat(run_lengths > 2, run_lengths) | (head == head[0]) | (head == head[-1])
    )
    pair_starts = np.flatnonzero(
        (head[:-1] == head[1:]) & ((tail[:-1] == tail[1:]) | ~is_crowded[1:])
    )

    corpus_rank = np.argsort(np.lexsort((position, digest, doc)))
    first_is_earlier = corpus_rank[pair_starts] < corpus_rank[pair_starts + 1]
    sources = np.arange(len(head))
    sources[pair_starts + first_is_earlier] = pair_starts + ~first_is_earlier
    no_source = (
        (doc[sources] == doc)
        & (digest[sources] == digest)
        & (position[sources] == position)
    )

    rows = np.flatnonzero(is_crowded | ~no_source)
    sources = sources[rows]
    no_source = no_source[rows]
    yield {
        "doc": doc[rows],
        "digest": digest[rows],
        "position": position[rows],
        "crowded": is_crowded[rows],
        "source_doc": pa.array(doc[sources], mask=no_source),
        "source_digest": pa.array(digest[sources], mask=no_source),
        "shift": pa.array(position[rows] - position[sources], mask=no_source),
    }


def _extract_excerpts(
    texts: Sequence[bytes], starts: pa.Array, stops: pa.Array
) -> Columns:
    excerpts = []
    for text, span_starts, span_stops in zip(
        texts, starts.to_pylist(), stops.to_pylist(), strict=True
    ):
        words = text.split()
        excerpts.append(
            [
                b" ".join(words[a:b])
                for a, b in zip(span_starts, span_stops, strict=True)
            ]
        )
    return {"excerpts": excerpts}


def _extend_matches(
    texts: DataFrame, neighbors: DataFrame, sampler: _SuffixSampler
) -> DataFrame:
    """Join each text with excerpts of its sources and apply ``_SuffixSampler.extend``.

    A suffix has two neighbors, so the data aggregated per text is proportional to its length.
    """
    position = F.col("position")
    shift = F.col("shift")
    earliest_start = F.min(position) - (sampler.min_words - sampler.seed_words)
    excerpt_requests = (
        neighbors.where(shift.isNotNull())
        .groupBy(*DOC_KEY, *_SOURCE_COLUMNS, F.floor(position / SEGMENT_WORDS))
        .agg(
            F.greatest(earliest_start, shift, F.lit(0)).alias("start"),
            (F.max(position) + sampler.min_words).alias("stop"),
        )
        .groupBy(F.col("source_doc"), F.col("source_digest"))
        .agg(
            F.collect_list(F.struct(*DOC_KEY, *_SOURCE_COLUMNS, "start", "stop")).alias(
                "wanted"
            )
        )
        .toDF(*DOC_KEY, "wanted")
        .withColumn(
            "starts", F.transform("wanted", lambda span: span["start"] - span["shift"])
        )
        .withColumn(
            "stops", F.transform("wanted", lambda span: span["stop"] - span["shift"])
        )
    )
    segments = (
        texts.join(excerpt_requests, DOC_KEY)
        .select(
            "wanted",
            map_text_chunks(
                _extract_excerpts, "excerpts array<binary>", "starts", "stops"
            ),
        )
        .select(F.inline(F.arrays_zip("wanted", "excerpts")))
        .select("wanted.*", F.col("excerpts").alias("excerpt"))
        .select(
            *DOC_KEY, F.struct(*_SOURCE_COLUMNS, "start", "excerpt").alias("stretch")
        )
    )
    crowded = neighbors.where("crowded").select(*DOC_KEY, "position")
    candidates = (
        segments.unionByName(crowded, allowMissingColumns=True)
        .groupBy(*DOC_KEY)
        .agg(
            F.collect_list("stretch").alias("stretches"),
            F.collect_set(position).alias("crowded"),
        )
    )
    schema = (
        "matches array<struct<start int, stop int, source_doc long, source_digest long, shift int>>"
        ", starts array<int>, windows array<long>"
    )
    extended = map_text_chunks(sampler.extend, schema, "stretches", "crowded")
    return texts.join(candidates, DOC_KEY).select(*DOC_KEY, extended)


def _combine_matches(extended: DataFrame, min_words: int) -> DataFrame:
    """Union the extended and exact-check matches as ``(*DOC_KEY, start, stop, *_SOURCE_COLUMNS)``."""
    unresolved_windows = F.inline(F.arrays_zip("starts", "windows")).alias(
        "start", "window"
    )
    start = F.col("start")
    fallback_matches = find_duplicate_windows(
        extended.select(*DOC_KEY, unresolved_windows)
    ).select(
        *DOC_KEY,
        start,
        start + min_words,
        "first.doc",
        "first.digest",
        start - F.col("first.start"),
    )
    return extended.select(*DOC_KEY, F.inline("matches")).union(fallback_matches)


def _group_spans_by_document(matches: DataFrame) -> DataFrame:
    """Group both sides of each match by document, as ``(*DOC_KEY, starts, stops, later)``.

    ``later`` is true for the later occurrence and false for its source.
    """
    start = F.col("start")
    stop = F.col("stop")
    shift = F.col("shift")
    both_sides = F.stack(
        F.lit(2),
        *("doc", "digest", start, stop, F.lit(True)),
        *("source_doc", "source_digest", start - shift, stop - shift, F.lit(False)),
    )
    return (
        matches.select(both_sides.alias(*DOC_KEY, "start", "stop", "later"))
        .groupBy(*DOC_KEY)
        .agg(F.collect_set(F.struct("start", "stop", "later")).alias("spans"))
        .select(*DOC_KEY, "spans.start", "spans.stop", "spans.later")
        .toDF(*DOC_KEY, "starts", "stops", "later")
    )


def _remove_duplicate_spans(
    texts: Sequence[bytes], starts: pa.Array, stops: pa.Array, later: pa.Array
) -> Columns:
    """Remove the ``later`` spans and their trailing whitespace. ``rest`` is null if unchanged."""
    deduped_texts = [None] * len(texts)
    removed = [[] for _ in texts]
    n_removed, n_repeated = np.zeros((2, len(texts)), dtype=np.int64)
    for row in np.flatnonzero(starts.is_valid()):
        text = texts[row]
        words = Words([text])
        span_starts, span_stops, is_later = (
            np.asarray(column[row].values) for column in (starts, stops, later)
        )
        is_removed = spans_to_mask(
            len(words), span_starts[is_later], span_stops[is_later]
        )
        removed_spans = np.column_stack(find_true_spans(is_removed))
        byte_offsets = [
            0,
            *np.append(words.starts, len(text))[removed_spans.ravel()],
            len(text),
        ]
        remaining_text = b"".join(
            text[a:b]
            for a, b in zip(byte_offsets[::2], byte_offsets[1::2], strict=True)
        )
        deduped_texts[row] = (
            remaining_text.decode(errors="replace") if len(removed_spans) else None
        )
        removed[row] = [
            {"start": start, "stop": stop} for start, stop in removed_spans.tolist()
        ]
        n_removed[row], n_repeated[row] = (
            is_removed.sum(),
            spans_to_mask(len(words), span_starts, span_stops).sum(),
        )
    return {
        "rest": deduped_texts,
        "removed": removed,
        "n_removed_words": n_removed,
        "n_repeated_words": n_repeated,
    }
