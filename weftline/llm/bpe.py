"""Byte-level BPE encoding and decoding, run as DuckDB queries inside each Spark partition.

Each text is pre-tokenized into words, and each word starts as one row per byte. A recursive query
joins these rows with the merge table and merges each word's leftmost lowest-ranked pair until no
merge applies. Words are deduplicated per batch, so each is encoded only once. Decoding is an
ordered aggregation. There is no shuffle, and each database is scoped to a single task.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftline.llm.arrays import (
    build_list_array,
    sizes_to_offsets,
    positions_within_groups,
    flatten_list_array,
)
from weftline.llm.batches import Columns, computed_columns, pieces, iter_text_chunks
from weftline.llm.corpus import Corpus

# Pre-tokenization pattern: splits a text into words that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes of text whose distinct words are encoded together. Larger is faster but uses more memory.
BATCH_BYTES = 11 * 2**20

# The query rewrites a word once per merge, which is quadratic in its length. Long words are thus
# encoded in overlapping windows of this size, which ``_Codec._spliced`` recombines exactly.
WINDOW_BYTES = 256

_DATABASE_SETTINGS = {"threads": "1", "temp_directory": "", "memory_limit": "256MiB"}

# Each token row holds its position in the word and the next token's id. A merge drops the left row
# of the best pair and replaces the right row with the merged token, whose id is the pair's rank.
MERGE_PAIRS_SQL = """
WITH RECURSIVE tokens(word, place, id, next_id, final) AS (
    SELECT word, place, id, next_id, false FROM word_bytes
    UNION ALL (
        WITH least AS (
            SELECT word, min((rank::BIGINT << 32) + place) AS pair
            FROM tokens JOIN merges ON id = left_id AND next_id = right_id
            GROUP BY word
        ), best AS (
            SELECT word, (pair >> 32)::INTEGER AS rank, (pair & 4294967295)::INTEGER AS gone
            FROM least
        )
        SELECT
            word,
            CASE WHEN place > gone THEN place - 1 ELSE place END,
            CASE WHEN place = gone + 1 THEN rank ELSE id END,
            CASE WHEN place = gone - 1 THEN rank ELSE next_id END,
            rank IS NULL
        FROM tokens LEFT JOIN best USING (word)
        WHERE NOT final AND place IS DISTINCT FROM gone
    )
)
SELECT word, id FROM tokens WHERE final ORDER BY word, place
"""

# Tokens may not be valid UTF-8, so they are concatenated as hex strings. EFBFBD is U+FFFD.
DECODE_TOKENS_SQL = """
SELECT text, unhex(string_agg(coalesce(hex, 'EFBFBD'), '' ORDER BY place)) AS decoded
FROM text_tokens LEFT JOIN spellings USING (id)
GROUP BY text
"""


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for a byte-level BPE: the bytes of each token id and all merge rules."""

    byte_ids: np.ndarray
    spellings: pa.Table
    merges: pa.Table

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> Vocabulary:
        """Build from token ranks, which also serve as ids. All 256 single bytes must be tokens."""
        if any(bytes([code]) not in ranks for code in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        merges = [
            (ranks[token[:split_at]], ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        columns = np.array(merges, dtype=np.int32).reshape(-1, 3).T
        ids = pa.array(ranks.values(), pa.int32())
        return cls(
            np.array([ranks[bytes([code])] for code in range(256)], dtype=np.int32),
            pa.table({"id": ids, "hex": [token.hex() for token in ranks]}),
            pa.table(list(columns), names=["left_id", "right_id", "rank"]),
        )

    @classmethod
    def load(
        cls, name: str = "byte_bpe_50k.tiktoken", folder: str | None = None
    ) -> Vocabulary:
        """Read a file of ``base64-token rank`` lines. ``folder`` defaults to ``$TOKENIZER_DIR``."""
        with open(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb"
        ) as file:
            entries = [line.split() for line in file if line.strip()]
        return cls.of({base64.b64decode(token): int(rank) for token, rank in entries})


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``ids``, the token ids of each row's text. A null or empty text gives an empty list.

    There are no special tokens. Invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def compute(codec: _Codec, texts: pa.Array) -> Iterator[Columns]:
        return ({"ids": ids} for ids in codec.encode(texts))

    return _apply_codec(
        documents, vocabulary, F.make_valid_utf8("text"), compute, ids="array<int>"
    )


def decode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the bytes decoded from each row's ``ids``.

    A null or empty list decodes to empty bytes, and a null or unknown id decodes to U+FFFD.
    """

    def compute(codec: _Codec, ids: pa.Array) -> Iterator[Columns]:
        sizes = np.asarray(pc.list_value_length(ids).fill_null(0))
        return (
            {"decoded": codec.decode(ids[row_slice])} for row_slice in pieces(sizes)
        )

    return _apply_codec(documents, vocabulary, F.col("ids"), compute, decoded="binary")


def encode_and_decode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run ``encode`` and ``decode`` in one pass, so tokens can be written with a round-trip check.

    Adds ``n_tokens``, ``packed_ids`` (little-endian unsigned 32-bit integers) and ``decoded``.
    """

    def compute(codec: _Codec, texts: pa.Array) -> Iterator[Columns]:
        for ids in codec.encode(texts):
            packed = [np.asarray(row.values).astype("<u4").tobytes() for row in ids]
            n_tokens = pc.list_value_length(ids)
            yield {
                "n_tokens": n_tokens,
                "packed_ids": packed,
                "decoded": codec.decode(ids),
            }

    output_types = {"n_tokens": "long", "packed_ids": "binary", "decoded": "binary"}
    return _apply_codec(
        documents, vocabulary, F.make_valid_utf8("text"), compute, **output_types
    )


def _apply_codec(
    documents: DataFrame,
    vocabulary: Vocabulary,
    given: Column,
    compute: Callable[[_Codec, pa.Array], Iterator[Columns]],
    **output_types: str,
) -> DataFrame:
    def run(batches: Iterator[pa.StructArray]) -> Iterator[Columns]:
        with closing(_Codec(vocabulary)) as codec:
            for batch in batches:
                yield from compute(codec, batch.field(0))

    corpus = Corpus(documents, keyed=False, given=given)
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in output_types.items()
    )
    result_df = corpus.rows.select("*", computed_columns(run, schema, F.col("given")))
    return corpus.restore(result_df, **{name: F.col(name) for name in output_types})


def _phrases(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts into phrases, returning the phrases and the phrase count of each text.

    Texts are split before each space adjacent to a visible ASCII character. ``SPLIT_PATTERN`` never
    matches across such a boundary, so it only needs to run on the distinct phrases.
    """
    buffer = b"".join(texts)
    text_offsets = sizes_to_offsets([len(text) for text in texts])
    codes = np.frombuffer(buffer + b" ", np.uint8)
    is_visible = (codes > 0x20) & (codes < 0x7F)
    follows_visible = np.roll(is_visible, 1)
    is_visible[text_offsets] = False
    is_start = (codes == 0x20) & (follows_visible | np.roll(is_visible, -1))
    is_start[text_offsets] = True
    offsets = np.flatnonzero(is_start).astype(np.int32)
    phrases = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(buffer)
    )
    return phrases, np.diff(np.searchsorted(offsets, text_offsets))


def _concat_lists(
    lists: pa.ListArray, indices: pa.Array, sizes: np.ndarray
) -> pa.ListArray:
    """Concatenate the lists at ``indices``, in consecutive groups of the given ``sizes``."""
    selected = lists.take(indices)
    return pa.ListArray.from_arrays(
        selected.offsets.take(sizes_to_offsets(sizes)), selected.values
    )


def _factorize_strings(arrays: list[pa.Array]) -> tuple[pa.Array, pa.ChunkedArray]:
    """Dictionary-encode string arrays, returning the distinct strings and each string's index."""
    encoded = pa.chunked_array(arrays, pa.string()).dictionary_encode().chunks
    pa.default_memory_pool().release_unused()
    indices = pa.chunked_array([chunk.indices for chunk in encoded], pa.int32())
    return encoded[-1].dictionary if encoded else pa.array([], pa.string()), indices


def _window_starts(word: bytes) -> range:
    """Return the start offsets of windows with 50% overlap. Almost all words fit in one window."""
    return range(0, max(len(word) - WINDOW_BYTES // 2, 1), WINDOW_BYTES // 2)


class _Codec:
    """A per-task BPE codec backed by an in-memory DuckDB database of the vocabulary tables."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._database = duckdb.connect(config=_DATABASE_SETTINGS)
        for name in ("merges", "spellings"):
            self._database.register("given", getattr(vocabulary, name))
            self._database.execute(f"CREATE TABLE {name} AS FROM given")

    def close(self) -> None:
        self._database.close()

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token ids of the texts, one chunk at a time."""
        for row_slice in pieces(
            np.asarray(pc.binary_length(texts).fill_null(0)), BATCH_BYTES
        ):
            yield from self._encode_batch(texts[row_slice])
            pa.default_memory_pool().release_unused()

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        """Decode each list of token ids to bytes. Very long lists are decoded in chunks."""
        tokens, (_, text_indices) = pc.list_flatten(ids), flatten_list_array(ids)
        rows = pa.table(
            {"text": text_indices, "place": np.arange(len(text_indices)), "id": tokens}
        )
        parts = [[] for _ in range(len(ids))]
        for row_slice in pieces(np.ones(len(rows), dtype=int)):
            for row in self._query(
                DECODE_TOKENS_SQL, "text_tokens", rows[row_slice]
            ).to_pylist():
                parts[row["text"]].append(row["decoded"])
        return [b"".join(text_parts) for text_parts in parts]

    def _query(self, statement: str, name: str, rows: pa.Table) -> pa.Table:
        self._database.register(name, rows)
        return self._database.sql(statement).to_arrow_table()

    def _encode_batch(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        parts, counts = zip(
            *(_phrases(chunk) for _, chunk in iter_text_chunks(texts)), strict=True
        )
        phrases, indices = _factorize_strings(list(parts))
        del parts
        ids = self._encode_phrases(phrases)
        for sizes in counts:
            yield _concat_lists(ids, indices[: sizes.sum()].combine_chunks(), sizes)
            indices = indices[sizes.sum() :]

    def _encode_phrases(self, phrases: pa.Array) -> pa.ListArray:
        parts, sizes = [], []
        for row_slice in pieces(np.asarray(pc.binary_length(phrases))):
            word_lists = [
                self._split(phrase) for phrase in phrases[row_slice].to_numpy(False)
            ]
            parts.append(pa.array(word_lists, pa.list_(pa.string())).values)
            sizes += map(len, word_lists)
        words, indices = _factorize_strings(parts)
        ids = [self._encode_words(chunk) for _, chunk in iter_text_chunks(words)]
        ids = pa.chunked_array(ids, pa.list_(pa.int32())).combine_chunks()
        return _concat_lists(ids, indices.combine_chunks(), np.array(sizes))

    def _encode_words(self, words: Sequence[bytes]) -> pa.ListArray:
        if max(map(len, words)) <= WINDOW_BYTES:
            return self._contract(words)
        windows = [
            word[i : i + WINDOW_BYTES] for word in words for i in _window_starts(word)
        ]
        windows = list(dict.fromkeys(windows))
        cache = dict(zip(windows, self._contract(windows).to_pylist(), strict=True))
        ids = [cache.get(word) or self._spliced(word, cache) for word in words]
        return pa.array(ids, pa.list_(pa.int32()))

    def _contract(self, words: Sequence[bytes]) -> pa.ListArray:
        lengths = np.array([len(word) for word in words])
        ids = self._vocabulary.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        next_ids = np.roll(ids, -1)
        next_ids[sizes_to_offsets(lengths)[1:] - 1] = -1
        word_indices = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        positions = positions_within_groups(lengths).astype(np.int32)
        rows = pa.table(
            {"word": word_indices, "place": positions, "id": ids, "next_id": next_ids}
        )
        tokens = self._query(MERGE_PAIRS_SQL, "word_bytes", rows)
        return build_list_array(np.asarray(tokens["id"]), np.bincount(tokens["word"]))

    def _spliced(self, word: bytes, known: dict[bytes, list[int]]) -> list[int]:
        """Encode a long word by splicing the window encodings cached in ``known`` at shared tokens.

        A token sequence is a word's encoding if and only if every adjacent pair is the encoding of
        its own bytes. This holds within a window, and therefore across a token shared by two
        windows. A window with no shared token is re-encoded from an earlier offset, falling back to
        the start of the word if necessary.
        """

        def encode_window(start: int, stop: int) -> list[tuple[int, int]]:
            window = word[start:stop]
            if window not in known:
                (known[window],) = self._contract([window]).to_pylist()
            starts = accumulate(
                map(self._token_bytes.get, known[window][:-1]), initial=start
            )
            return list(zip(starts, known[window], strict=True))

        tokens = encode_window(0, WINDOW_BYTES)
        for start in _window_starts(word)[1:]:
            next_tokens = encode_window(start, start + WINDOW_BYTES)
            lookback = max(len(tokens) - bisect_left(tokens, (start,)), 1)
            while (
                not (shared := set(tokens[-lookback:]).intersection(next_tokens))
                and next_tokens[0][0] > 0
            ):
                next_tokens = encode_window(
                    tokens[-lookback:][0][0], start + WINDOW_BYTES
                )
                lookback *= 2
            splice_at = min(shared, default=(0,))
            tokens[bisect_left(tokens, splice_at) :] = next_tokens[
                bisect_left(next_tokens, splice_at) :
            ]
        return [token for _, token in tokens]

    @cached_property
    def _token_bytes(self) -> dict[int, int]:
        return dict(
            self._database.sql("SELECT id, length(hex) // 2 FROM spellings").fetchall()
        )
