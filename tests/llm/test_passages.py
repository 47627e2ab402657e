import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_unchanged,
    documents,
    collect_in_corpus_order,
    random_text,
    split_words,
)
from weftline.llm.queries import passage_dedup, read_table
from weftline.llm.suffix_dedup import remove_repeated_passages


def assert_equals_brute_force(corpus, rows, window_size):
    """Assert that ``rows`` match a brute-force scan of every window of ``window_size`` words."""
    words_by_doc = {key: split_words(key[1]) for key in collect_in_corpus_order(corpus)}
    windows_by_doc = {
        key: [
            hash(tuple(words[i : i + window_size]))
            for i in range(len(words) - window_size + 1)
        ]
        for key, words in words_by_doc.items()
    }
    counts = Counter(
        window for windows in windows_by_doc.values() for window in windows
    )
    seen, expected = set(), {}
    for key, words in words_by_doc.items():
        removed, repeated = set(), set()
        for i, window in enumerate(windows_by_doc[key]):
            removed.update(range(i, i + window_size) if window in seen else ())
            repeated.update(range(i, i + window_size) if counts[window] > 1 else ())
            seen.add(window)
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed
        )
        expected[key] = (
            key[0],
            remaining_words,
            frozenset(removed),
            len(removed),
            len(repeated),
        )

    def normalize_row(row):
        removed = frozenset(
            i for start, stop in row.removed for i in range(start, stop)
        )
        remaining_words = tuple(split_words(row.text))
        return (
            row.doc_id,
            remaining_words,
            removed,
            row.n_removed_words,
            row.n_repeated_words,
        )

    input_keys = corpus.select("doc_id", "text").collect()
    assert Counter(map(normalize_row, rows)) == Counter(
        expected[tuple(key)] for key in input_keys
    )


def test_removes_dense_overlapping_duplicates(spark, either_plan):
    rng = random.Random(2)
    shared_text = random_text(rng, 12)
    long_text = random_text(rng, 2_500)
    rows = [(n, random_text(rng, rng.randrange(70), n_kinds=2), "a") for n in range(25)]
    rows += [
        (n, f"{random_text(rng, n % 7)}\n{shared_text}  {random_text(rng, n % 5)}", "a")
        for n in range(25, 70)
    ]
    rows += [
        (70, long_text, "a"),
        (71, f"new {long_text}", "a"),
        (71, f"new {long_text}", "b"),
    ]
    rows += [
        (None, shared_text, "a"),
        (72, "echo " * 40, "a"),
        (73, random_text(rng, 30), "a"),
        *EDGE_CASE_ROWS,
    ]
    corpus = documents(spark, [*rows, rows[-len(EDGE_CASE_ROWS) - 1]])
    result = remove_repeated_passages(corpus, min_words=11, seed_words=4).collect()
    assert_equals_brute_force(corpus, result, 11)
    assert_extra_columns_unchanged(result)
    unchanged = [(row.doc_id, row.text) for row in result if not row.removed]
    assert all((n, text) in unchanged for n, text, _ in EDGE_CASE_ROWS)


def test_fifty_word_threshold_applies_at_end_of_very_long_text(spark):
    rng = random.Random(3)
    passage_50 = random_text(rng, 50)
    passage_49 = random_text(rng, 49)
    filler = random_text(rng, 200_000)
    rows = [
        (1, f"{passage_50} x {passage_49}", "a"),
        (2, f"{filler}\n{passage_49} y {passage_50}\nend", "a"),
    ]
    result = remove_repeated_passages(documents(spark, rows)).select("doc_id", "text")
    assert dict(result.collect()) == {1: rows[0][1], 2: f"{filler}\n{passage_49} y end"}


def test_sample_documents(spark, small_dir):
    rows = passage_dedup(spark, small_dir).collect()
    assert any(row.removed for row in rows)
    assert_equals_brute_force(read_table(spark, small_dir), rows, 50)


def test_empty_table_and_invalid_arguments(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        remove_repeated_passages(documents(spark, []), min_words=5, seed_words=6)
