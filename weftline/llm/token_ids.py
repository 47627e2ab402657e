"""Encodes text to token ids with ``tokenizers``, encoding each distinct phrase once per batch."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from weftline.llm.arrays import sizes_to_offsets
from weftline.llm.batches import pieces, iter_text_chunks

# Bytes of text whose phrases are deduplicated together. Larger values trade memory for speed.
BATCH_BYTES = 2**25

# Bytes of phrases per tokenizer call, kept small because the returned encodings are large.
_ENCODE_CALL_BYTES = 2**16

# Maximum number of phrases concatenated into one tokenizer input.
_JOINED_PHRASES = 64


def load_tokenizer(
    name: str = "byte_bpe_50k.json", folder: str | None = None
) -> Tokenizer:
    """Load a tokenizer from a file. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return Tokenizer.from_file(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    )


def _mark_phrase_starts(byte_values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of positions where byte-level pre-tokenization splits regardless of context.

    These are a space or newline next to a visible character of the same text, a visible character
    after a newline, and a comma or period after a letter. Only ASCII and two-byte Latin and
    Cyrillic letters are recognized; other scripts just produce longer phrases.
    """
    is_lead_byte = ((byte_values >= 0xC3) & (byte_values <= 0xC9)) | (
        (byte_values | 1) == 0xD1
    )
    # Exclude the multiplication and division signs, which fall within the Latin letter range.
    is_lead_byte &= (byte_values != 0xC3) | ((np.roll(byte_values, -1) | 0x20) != 0xB7)
    is_letter = (
        ((byte_values | 0x20) >= ord("a")) & ((byte_values | 0x20) <= ord("z"))
        | is_lead_byte
        | np.roll(is_lead_byte, 1)
    )
    is_visible = ((byte_values > 0x20) & (byte_values < 0x7F)) | is_letter
    is_newline = byte_values == ord("\n")
    is_whitespace = is_newline | (byte_values == ord(" "))
    is_start = (np.roll(is_visible, 1) & is_whitespace) | (
        np.roll(is_newline, 1) & is_visible
    )
    is_start |= np.roll(is_letter, 1) & (
        (byte_values == ord(",")) | (byte_values == ord("."))
    )
    is_visible[offsets] = False
    return is_start | (is_whitespace & np.roll(is_visible, -1))


def _split_buffer(buffer: bytes, offsets: np.ndarray) -> pa.Array:
    """Split ``buffer`` into the strings between consecutive ``offsets``."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(buffer)
    )


class Encoder:
    """A per-task tokenizer that adds no special tokens and encodes any in the input as plain text."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        vocabulary = self._tokenizer.get_vocab()
        self._splits_by_bytes = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and vocabulary.keys() >= set(pre_tokenizer.alphabet())
            and all(
                token.special
                for token in self._tokenizer.get_added_tokens_decoder().values()
            )
        )
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the concatenated token ids and per-text token counts for each chunk of texts."""
        for rows in pieces(
            np.asarray(pc.binary_length(texts).fill_null(0)), BATCH_BYTES
        ):
            yield from self._encode_batch(texts[rows])

    def _encode_batch(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        phrase_chunks, phrase_counts = zip(
            *(self._phrases(chunk) for _, chunk in iter_text_chunks(texts)), strict=True
        )
        phrases = pa.chunked_array(phrase_chunks).dictionary_encode().combine_chunks()
        del phrase_chunks
        pa.default_memory_pool().release_unused()
        encode = self._encode_joined if self._splits_by_bytes else self._encode_each
        ids = encode(phrases.dictionary)
        phrase_indices = phrases.indices
        for n_phrases in phrase_counts:
            chunk_ids = ids.take(phrase_indices[: n_phrases.sum()])
            phrase_indices = phrase_indices[n_phrases.sum() :]
            offsets = sizes_to_offsets(np.asarray(chunk_ids.value_lengths()))[
                sizes_to_offsets(n_phrases)
            ]
            yield np.asarray(chunk_ids.flatten()), np.diff(offsets)

    def _phrases(self, texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Split texts into phrases, and return them with the number of phrases per text.

        Texts are left whole unless the tokenizer uses plain byte-level pre-tokenization.
        """
        buffer = b"".join([*texts, b" "])
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        byte_values = np.frombuffer(buffer, np.uint8)
        is_start = (
            _mark_phrase_starts(byte_values, text_offsets) & self._splits_by_bytes
        )
        is_start[text_offsets] = True
        phrase_offsets = np.flatnonzero(is_start)
        return _split_buffer(buffer, phrase_offsets), np.diff(
            np.searchsorted(phrase_offsets, text_offsets)
        )

    def _encode_joined(self, phrases: pa.Array) -> pa.ListArray:
        """Like ``_encode_each``, but concatenate phrases where no token can span the boundary.

        Most of the tokenizer's cost is per input. Phrase boundaries are recovered from the tokens'
        byte lengths.
        """
        phrase_list = pa.ListArray.from_arrays(
            [0, len(phrases)], phrases.cast(pa.binary())
        )
        buffer = pc.binary_join(phrase_list, b"")[0].as_py() + b" "
        phrase_offsets = sizes_to_offsets(np.asarray(pc.binary_length(phrases)))
        can_join = _mark_phrase_starts(np.frombuffer(buffer, np.uint8), phrase_offsets)[
            phrase_offsets
        ]
        can_join &= np.frombuffer(buffer, np.uint8)[phrase_offsets] == ord(" ")
        can_join[::_JOINED_PHRASES] = can_join[-1] = False
        ids = self._encode_each(
            _split_buffer(buffer, phrase_offsets[~can_join])
        ).flatten()
        token_offsets = sizes_to_offsets(self._token_bytes[ids])
        return pa.ListArray.from_arrays(
            np.searchsorted(token_offsets, phrase_offsets).astype(np.int32), ids
        )

    def _encode_each(self, phrases: pa.Array) -> pa.ListArray:
        list_type, chunks = pa.list_(pa.int32()), []
        for rows in pieces(np.asarray(pc.binary_length(phrases)), _ENCODE_CALL_BYTES):
            texts = phrases[rows].to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            chunks.append(pa.array([encoding.ids for encoding in encodings], list_type))
        return pa.chunked_array(chunks, list_type).combine_chunks()
