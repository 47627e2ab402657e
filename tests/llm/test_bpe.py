import base64
import hashlib
import os
import random
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_unchanged,
    documents,
    random_text,
)
from weftline.llm import bpe
from weftline.llm.queries import read_table, token_digests


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


@pytest.fixture(scope="module")
def codec(vocabulary):
    return bpe._Codec(vocabulary)


@pytest.fixture(scope="module")
def expected_ids():
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb"
    ) as file:
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)
        }
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


EDGE_CASE_CHARS = st.sampled_from("  \n\t\x1c\x85\xa0\u3000'stlLa1.é日😀")
EDGE_CASE_TEXT = st.text(EDGE_CASE_CHARS | st.characters(max_codepoint=0x7FF))


@settings(max_examples=25, deadline=None)
@given(st.lists(EDGE_CASE_TEXT | st.none(), min_size=1, max_size=40))
def test_encoding_matches_tiktoken_for_arbitrary_text(codec, expected_ids, texts):
    (ids,) = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert codec.decode(ids) == [(text or "").encode() for text in texts]


@pytest.mark.parametrize("window", [4, 16, 1024])
def test_window_size_does_not_affect_tokens(codec, expected_ids, monkeypatch, window):
    monkeypatch.setattr(bpe, "WINDOW_BYTES", window)
    texts = ["b" + "a" * 300, "ha" * 150, "=" * 333, "!" + "-" * 130, "日本語" * 9]
    texts.append(random_text(random.Random(8), 20).replace(" ", ""))
    (ids,) = codec.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(expected_ids, texts))


def test_round_trip_with_edge_cases_merge_ties_and_long_inputs(
    spark, vocabulary, expected_ids
):
    rng = random.Random(7)
    window_bytes = bpe.WINDOW_BYTES
    texts = [
        "a" * length for length in (5, 7, window_bytes, window_bytes + 1, 50_000)
    ] + ["<|endoftext|>"]
    texts += [
        " " * 999,
        random_text(rng, 2_000).replace(" ", ""),
        random_text(rng, 300_000, 999),
    ]
    rows = [(n, text, "a") for n, text in enumerate(texts)] + EDGE_CASE_ROWS
    result = bpe.decode(
        bpe.encode(documents(spark, rows), vocabulary), vocabulary
    ).collect()
    assert len(result) == len(rows)
    assert all(row.ids == expected_ids(row.text) for row in result)
    assert all(row.decoded == (row.text or "").encode() for row in result)
    assert_extra_columns_unchanged(result)


def test_unknown_ids_and_empty_tables(spark, vocabulary):
    ids_df = spark.createDataFrame(
        [([64, 99_999, None, 65],), (None,), ([],)], "ids array<int>"
    )
    decoded = [row.decoded for row in bpe.decode(ids_df, vocabulary).collect()]
    assert decoded == ["a\ufffd\ufffdb".encode(), b"", b""]
    assert bpe.encode_and_decode(documents(spark, []), vocabulary).isEmpty()
    with pytest.raises(ValueError):
        bpe.Vocabulary.of({b"a": 0})


def test_token_digests_match_tiktoken_on_sample_documents(
    spark, small_dir, expected_ids
):
    expected = []
    for doc_id, text in read_table(spark, small_dir).select("doc_id", "text").collect():
        ids = expected_ids(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        digests = (hashlib.sha256(payload).hexdigest() for payload in payloads)
        expected.append((doc_id, len(ids), *digests))
    assert_rows(token_digests(spark, small_dir), expected)
