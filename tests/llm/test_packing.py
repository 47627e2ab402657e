import random
import struct
import zlib
from collections import defaultdict
from itertools import chain, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text
from weftline.llm.hilbert import HilbertCurve, hilbert_keys
from weftline.llm.packing import pack_documents
from weftline.llm.queries import packed_sequences, read_table
from weftline.llm.token_ids import Encoder, load_tokenizer


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


def encode_text(tokenizer, text):
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize(("n_dimensions", "n_bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(n_dimensions, n_bits):
    cells = np.array(list(product(range(2**n_bits), repeat=n_dimensions)))
    keys = hilbert_keys(cells, n_bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_hilbert_order_clusters_documents_by_topic():
    rng = np.random.default_rng(3)
    topics = rng.integers(20, size=1000)
    tokens = 50 * topics[:, None] + rng.integers(50, size=(1000, 300))
    ordered_topics = topics[
        np.argsort(HilbertCurve().keys(tokens.ravel(), np.full(1000, 300)))
    ]
    assert np.mean(ordered_topics[1:] == ordered_topics[:-1]) > 0.8


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    reference_tokenizer = load_tokenizer(request.param)
    return reference_tokenizer, Encoder(reference_tokenizer.to_str())


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.text("  \n\t\x1c\x85\xa0'stlLa1.,é×÷ж日😀") | st.none(),
        min_size=1,
        max_size=20,
    )
)
def test_phrase_encoding_matches_full_text_encoding(encoders, texts):
    reference_tokenizer, phrase_encoder = encoders
    ((ids, sizes),) = phrase_encoder.encode(pa.array(texts, pa.string()))
    expected = [encode_text(reference_tokenizer, text) for text in texts]
    assert (ids.tolist(), sizes.tolist()) == (
        list(chain(*expected)),
        list(map(len, expected)),
    )


def test_sequences_concatenate_documents_in_hilbert_order(
    spark, either_plan, tokenizer
):
    rng = random.Random(4)
    rows = [(n, random_text(rng, rng.randrange(60), 300), "a") for n in range(60)]
    rows += [(n, "a text with many copies", "b") for n in range(100, 150)]
    rows += [
        (200, random_text(rng, 30_000), "a"),
        (201, "<|endoftext|>", "a"),
        *EDGE_CASE_ROWS,
    ]
    corpus = documents(spark, rows)

    def sort_key(row):
        ids = np.array(encode_text(tokenizer, row.text), dtype=int)
        return (
            HilbertCurve().keys(ids, np.array([len(ids)]))[0],
            row.doc_id is None,
            row.doc_id,
            row[2],
        )

    sorted_rows = sorted(
        corpus.selectExpr("doc_id", "text", "xxhash64(text)").collect(), key=sort_key
    )
    token_stream = [
        (row_index, row.doc_id, token)
        for row_index, row in enumerate(sorted_rows)
        for token in [*encode_text(tokenizer, row.text), 0]
    ]
    expected = []
    for start in range(0, len(token_stream), 100):
        row_indices, doc_ids, ids = zip(*token_stream[start : start + 100], strict=True)
        offsets = [
            i
            for i, pair in enumerate(pairwise([None, *row_indices]))
            if pair[0] != pair[1]
        ]
        padding = [] if len(ids).bit_count() == 1 else [7] * (100 - len(ids))
        segment_doc_ids = [doc_ids[i] for i in offsets]
        expected.append(
            (
                start // 100,
                len(ids),
                segment_doc_ids,
                offsets,
                pack_token_ids([*ids, *padding]),
            )
        )
    assert_rows(
        pack_documents(corpus, tokenizer, 100).sequences(padding_id=7), expected
    )


@pytest.mark.parametrize(("text", "n_padded"), [("a b c", 0), ("a b c d", 11)])
def test_pads_sequence_unless_length_is_power_of_two(spark, tokenizer, text, n_padded):
    packing = pack_documents(
        documents(spark, [(1, text, "a")]), tokenizer, 16, end_id=70_000
    )
    (sequence,) = packing.sequences().collect()
    assert sequence.packed_ids == pack_token_ids(
        [*encode_text(tokenizer, text), 70_000, *[0] * n_padded]
    )


def test_shards_contain_every_sequence_once_in_seeded_order(
    spark, tokenizer, tmp_path, plans
):
    rng = random.Random(6)
    rows = [(n, random_text(rng, 40), "a") for n in range(30)] + EDGE_CASE_ROWS
    packing = pack_documents(documents(spark, rows), tokenizer, 32)

    def write_and_read_ids(name, seed):
        n_shards = packing.write_shards(f"{tmp_path}/{name}", 25, seed=seed)
        files = sorted((tmp_path / name).glob("shard=*/*.parquet"))
        assert len(files) == n_shards > 1
        return [
            pq.ParquetFile(file).read()["sequence_id"].to_pylist() for file in files
        ]

    plans.clear()
    ids_by_shard = write_and_read_ids("first", 0)
    assert plans[0].count("Exchange") - plans[0].count("BroadcastExchange") == 1
    assert (
        ids_by_shard == write_and_read_ids("again", 0) != write_and_read_ids("other", 1)
    )
    assert max(map(len, ids_by_shard)) <= min(25, min(map(len, ids_by_shard)) + 1)
    assert all(ids != sorted(ids) for ids in ids_by_shard)
    written_df = spark.read.parquet(f"{tmp_path}/first").drop("shard")
    assert_rows(written_df, packing.sequences().collect())


def test_empty_table(spark, tokenizer, tmp_path):
    packing = pack_documents(documents(spark, []), tokenizer)
    assert packing.sequences().isEmpty()
    assert packing.write_shards(f"{tmp_path}/shards") == 0


def test_sample_documents_are_split_without_gaps_or_overlaps(
    spark, small_dir, tokenizer
):
    segments = sorted(
        packed_sequences(spark, small_dir).collect(), key=lambda segment: segment[5:7]
    )
    rows = read_table(spark, small_dir).collect()
    ids_by_doc = {row.doc_id: encode_text(tokenizer, row.text) for row in rows}
    n_consumed, global_offset = defaultdict(int), 0
    for segment in segments:
        token_ids = [*ids_by_doc[segment.doc_id], 0]
        assert (segment.start, segment.doc_tokens) == (
            n_consumed[segment.doc_id],
            len(token_ids),
        )
        assert segment.ids_crc32 == zlib.crc32(
            pack_token_ids(token_ids[segment.start :][: segment.length])
        )
        assert (segment.sequence_id, segment.offset) == divmod(global_offset, 1024)
        assert 0 < segment.length <= 1024 - segment.offset
        n_consumed[segment.doc_id] += segment.length
        global_offset += segment.length
    assert n_consumed == {doc_id: len(ids) + 1 for doc_id, ids in ids_by_doc.items()}
