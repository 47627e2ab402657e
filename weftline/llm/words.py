"""Vectorized word tokenization and hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from weftline.llm.arrays import (
    sizes_to_offsets,
    positions_within_groups,
    mix64,
    find_true_spans,
)

# The characters that separate words.
WHITE_SPACE = " \t\n\x0b\x0c\r"

# Odd base of the polynomial rolling hash; its powers weight the words of a window by position.
_RADIX = 0x9E3779B97F4A7C15


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, dtype=np.uint64))


class Words:
    """The words of a batch of UTF-8 ``texts``, indexed consecutively across the batch.

    ``counts`` holds the number of words in each text. The per-word arrays hold the index of the
    word's text (``owners``), its byte span in that text (``starts``, ``stops``), its hash
    (``hashes``), and the number of words remaining in the text, including itself (``room``).
    """

    def __init__(self, texts: Sequence[bytes]):
        buffer = b" ".join([*texts, b" " * 8])
        codes = np.frombuffer(buffer, np.uint8)
        starts, stops = find_true_spans(
            (codes != 0x20) & ((codes < 0x09) | (codes > 0x0D))
        )
        text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
        word_offsets = np.searchsorted(starts, text_starts)

        self.counts = np.diff(word_offsets)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        self.room = word_offsets[1:][self.owners] - np.arange(len(starts))
        self.starts = starts - text_starts[self.owners]
        self.stops = self.starts + (stops - starts)
        self.hashes = _hash_spans(buffer, starts, stops - starts)

    def __len__(self) -> int:
        return len(self.hashes)

    def windows(self, length: int) -> np.ndarray:
        """Hash the ``length``-word window starting at each word, truncated at the end of its text."""
        count = len(self)
        prefix_sums = np.zeros(count + 1, dtype=np.uint64)
        np.cumsum(self.hashes * _powers(_RADIX, count), out=prefix_sums[1:])
        ends = np.arange(count) + np.minimum(self.room, length)
        return mix64(
            (prefix_sums[ends] - prefix_sums[:-1])
            * _powers(pow(_RADIX, -1, 2**64), count)
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each text."""
        return np.bincount(self.owners, weights=values, minlength=len(self.counts))


def _hash_spans(buffer: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each span in 8-byte chunks. ``buffer`` needs 8 bytes of padding after the last span."""
    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
    masks = np.array([256**size - 1 for size in range(9)], dtype=np.uint64)
    hashes = mix64(
        uint64_view[starts] & masks[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)

    long_spans = np.flatnonzero(lengths > 8)
    n_chunks = (lengths[long_spans] - 1) // 8
    spans = np.repeat(long_spans, n_chunks)
    offsets = 8 * (positions_within_groups(n_chunks) + 1)
    chunks = (
        uint64_view[starts[spans] + offsets]
        & masks[np.minimum(lengths[spans] - offsets, 8)]
    )
    chunks = mix64(mix64(chunks) + offsets.astype(np.uint64))
    hashes[long_spans] += np.add.reduceat(chunks, sizes_to_offsets(n_chunks)[:-1])
    return mix64(hashes)
