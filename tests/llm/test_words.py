from hypothesis import given
from hypothesis import strategies as st

from weftline.llm.batches import pieces
from weftline.llm.words import Words

TEXTS = st.lists(
    st.text("aab\0é \n\x0b\x1c", max_size=40).map(str.encode), min_size=1, max_size=6
)


def assert_hashes_match_values(hashes, values):
    pairs = set(zip(hashes.tolist(), values, strict=True))
    assert len(pairs) == len(set(values)) == len(set(hashes))


@given(TEXTS)
def test_words_are_tokenized_and_hashed_by_content(texts):
    words = Words(texts)
    spans = zip(words.owners, words.starts, words.stops, strict=True)
    tokens = [texts[text_index][start:stop] for text_index, start, stop in spans]
    assert tokens == [word for text in texts for word in text.split()]
    assert_hashes_match_values(words.hashes, tokens)


@given(TEXTS, st.integers(1, 4))
def test_windows_are_hashed_by_content_and_stop_at_text_boundaries(texts, length):
    tokenized_texts = [text.split() for text in texts]
    windows = [
        tuple(words[i : i + length])
        for words in tokenized_texts
        for i in range(len(words))
    ]
    assert_hashes_match_values(Words(texts).windows(length), windows)


def test_long_word_hashes_depend_on_every_byte_and_on_chunk_order():
    words = [b"x" * i + b"y" + b"x" * (40 - i) for i in range(41)]
    assert_hashes_match_values(Words(words).hashes, words)


def test_batch_slices_cover_all_rows_and_split_after_oversized_row():
    assert list(pieces([4, 4, 50, 0, 1], limit=10)) == [slice(0, 3), slice(3, 5)]
    assert list(pieces([], limit=10)) == []
