"""Packs documents into training sequences, in the order of a space-filling curve.

Each text is tokenized once and gets a Hilbert key from its tokens. Keys and lengths alone are
range-sorted, and their running total tells every document where it starts in one long stream of
tokens. That stream is cut into sequences, so only the very last sequence can need padding, and the
documents of a sequence are neighbors on the curve.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from weftline.llm.arrays import sizes_to_offsets, positions_within_groups
from weftline.llm.batches import (
    Columns,
    computed_columns,
    map_batches,
    iter_text_chunks,
)
from weftline.llm.corpus import DOC_KEY, Corpus, to_doc_id, join_stored, store
from weftline.llm.hilbert import HilbertCurve
from weftline.llm.token_ids import Encoder
from weftline.operators.ranking import running_total
from weftline.sources.files import Files
from weftline.sources.scratch import MaterializedTable

# Results hold ids as little-endian unsigned 32-bit integers.
_TOKEN_ID_DTYPE = np.dtype("<u4")

_SEGMENT_SCHEMA = (
    "doc long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "packed_ids binary"
)


@dataclass(frozen=True)
class PackedDataset:
    """The ``tokens`` of each row, as ``stored_as`` numbers, and the ``places`` they go to."""

    tokens: MaterializedTable
    places: MaterializedTable
    stored_as: np.dtype
    sequence_length: int

    def pieces(self) -> DataFrame:
        """``(doc_id, start, length, doc_tokens, sequence_id, offset, packed_ids)`` for each piece.

        A piece is the ``length`` ids of a document from ``start`` on, and lies at ``offset`` in its
        sequence. ``packed_ids`` holds them as little-endian unsigned 32-bit integers.
        """
        placed = join_stored(
            self.tokens.frame.select("row", "doc", "ids"), self.places, "row"
        )
        cut = map_batches(
            placed,
            partial(
                _split_at_sequence_boundaries, self.stored_as, self.sequence_length
            ),
            _SEGMENT_SCHEMA,
        )
        return cut.select(to_doc_id(), *cut.columns[1:])

    def sequences(self, padding_id: int = 0) -> DataFrame:
        """``(sequence_id, n_tokens, doc_ids, offsets, packed_ids)``, as a trainer reads them.

        ``offsets`` tells where each of the ``doc_ids`` begins. A sequence is padded to full length,
        unless its number of tokens is a power of two.
        """
        return self._assembled(self.pieces(), padding_id)

    def write_shards(
        self,
        path: str,
        shard_sequences: int = 2**16,
        *,
        seed: int = 0,
        padding_id: int = 0,
    ) -> int:
        """Write the ``sequences`` in training order, one file per shard. Returns how many shards.

        Neighbors on the curve should share a sequence, but not a batch. So the sequences are dealt
        to the shards in turn, and shuffled within each by ``seed``. Every shard is then a sample of
        the whole curve, with at most ``shard_sequences`` rows and at most one more than another.
        The tokens cross the network once for all of this. An existing ``path`` is refused.
        """
        if shard_sequences < 1:
            raise ValueError(
                f"shard_sequences must be at least 1, not {shard_sequences}"
            )
        Files(self.tokens.frame.sparkSession).require_absent(path)
        (n_tokens,) = self.tokens.frame.agg(F.zeroifnull(F.sum("n_tokens"))).first()
        n_shards = -(-n_tokens // (self.sequence_length * shard_sequences))
        n_tasks = max(n_shards, 1)
        dealt = self.pieces().withColumn(
            "shard", (F.col("sequence_id") % n_tasks).cast("int")
        )
        shards = self._assembled(
            dealt.repartitionById(n_tasks, "shard"), padding_id, "shard"
        )
        shuffled = shards.sortWithinPartitions(
            "shard", F.xxhash64(F.lit(seed), "sequence_id")
        )
        shuffled.write.partitionBy("shard").parquet(path)
        return n_shards

    def _assembled(self, pieces: DataFrame, padding_id: int, *by: str) -> DataFrame:
        parts = F.col("parts")
        n_tokens = F.col("n_tokens")
        ids = F.aggregate(
            parts["packed_ids"], F.lit(b""), lambda done, part: F.concat(done, part)
        )
        length = F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(
            self.sequence_length
        )
        padding = F.lit(np.array(padding_id, _TOKEN_ID_DTYPE).tobytes())
        in_order = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "packed_ids"))
        )
        return (
            pieces.groupBy(*by, "sequence_id")
            .agg(F.sum("length").alias("n_tokens"), in_order.alias("parts"))
            .select(
                *by,
                "sequence_id",
                n_tokens,
                parts["doc_id"].alias("doc_ids"),
                parts["offset"].alias("offsets"),
                F.rpad(
                    ids, (length * _TOKEN_ID_DTYPE.itemsize).cast("int"), padding
                ).alias("packed_ids"),
            )
        )


def pack_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    sequence_length: int = 1024,
    *,
    end_id: int = 0,
    curve: HilbertCurve = HilbertCurve(),
) -> PackedDataset:
    """Lay out each row's token ids, followed by ``end_id``, in sequences numbered from 0.

    Rows with one key on the curve, such as copies, follow in corpus order, so reruns agree. Every
    row is packed, a repeated one as often as it comes. A null or empty text is just ``end_id``, and
    a long one goes on over as many sequences as it needs. Bytes that are not valid UTF-8 are read
    as U+FFFD. Columns other than ``doc_id`` and ``text`` are ignored, and no rows give no sequence.
    """
    if sequence_length < 1 or not 0 <= end_id < 2**31:
        raise ValueError("sequence_length must be positive, and end_id a 31-bit number")
    stored_as = (
        np.dtype("<u2")
        if max(end_id, *tokenizer.get_vocab().values()) < 2**16
        else _TOKEN_ID_DTYPE
    )
    definition = tokenizer.to_str()

    def tokenize(batches: Iterator[pa.StructArray]) -> Iterator[Columns]:
        encoder = Encoder(definition)
        for batch in batches:
            for ids, sizes in encoder.encode(batch.field(0)):
                ended = np.insert(ids, sizes_to_offsets(sizes)[1:], end_id).astype(
                    stored_as
                )
                yield {
                    "key": curve.keys(ids, sizes),
                    "n_tokens": sizes + 1,
                    "ids": _as_binary(ended, sizes + 1),
                }

    encoded = computed_columns(
        tokenize, "key long, n_tokens long, ids binary", F.make_valid_utf8("text")
    )
    rows = Corpus(documents).texts.select(*DOC_KEY, encoded)
    tokens = store(rows.withColumn("row", F.monotonically_increasing_id()))
    places = running_total(
        tokens.frame.drop("ids"), ["key", *DOC_KEY, "row"], "n_tokens", "place"
    )
    return PackedDataset(
        tokens, store(places.select("row", "place")), stored_as, sequence_length
    )


def _as_binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The bytes of consecutive groups of ``values``, without copying them."""
    bounds = (sizes_to_offsets(sizes) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def _split_at_sequence_boundaries(
    stored_as: np.dtype, sequence_length: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Cut documents, which know their ``place`` in the stream, wherever a sequence ends."""
    for rows, stored in iter_text_chunks(batch["ids"]):
        sizes = np.array([len(ids) // stored_as.itemsize for ids in stored])
        places = np.asarray(batch["place"][rows])
        n_pieces = (
            (places + sizes - 1) // sequence_length - places // sequence_length + 1
        )
        owners = np.repeat(np.arange(len(sizes)), n_pieces)
        places, sizes = places[owners], sizes[owners]

        sequences = places // sequence_length + positions_within_groups(n_pieces)
        starts = np.maximum(places, sequences * sequence_length)
        lengths = np.minimum(places + sizes, (sequences + 1) * sequence_length) - starts
        ids = np.frombuffer(b"".join(stored), stored_as).astype(_TOKEN_ID_DTYPE)
        yield {
            "doc": batch["doc"][rows].take(owners),
            "start": starts - places,
            "length": lengths,
            "doc_tokens": sizes,
            "sequence_id": sequences,
            "offset": starts % sequence_length,
            "packed_ids": _as_binary(ids, lengths),
        }
