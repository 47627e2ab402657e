import random
import re
from collections import Counter

import duckdb
import pytest

from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, folded_words, random_text
from weftline.llm import collocations, stripes
from weftline.llm.collocations import top_collocations, find_collocations
from weftline.llm.corpus import store
from weftline.llm.queries import phrase_collocations
from weftline.plans.statements import get_reference_sql


def reference_collocations(rows, max_words, min_count):
    counts, n_words = Counter(), Counter()
    for _, text, lang in rows:
        for words in map(folded_words, re.split(r"[.,;:!?\x0a-\x0d]", text or "")):
            n_words[lang or "und"] += len(words)
            for size in range(1, max_words + 1):
                starts = range(len(words) - size + 1)
                counts.update(
                    (lang or "und", *words[start : start + size]) for start in starts
                )
    candidates = {
        key: n for key, n in counts.items() if len(key) > 2 and n >= min_count
    }
    for (lang, *words), count in candidates.items():
        phrase = " ".join(words)
        if not any(
            other_lang == lang
            and other_words != words
            and f" {phrase} " in f" {' '.join(other_words)} "
            for (other_lang, *other_words), n in candidates.items()
            if 2 * n >= count
        ):
            split_counts = [
                (counts[(lang, *words[:split])], counts[(lang, *words[split:])])
                for split in range(1, len(words))
            ]
            scores = [
                10**6 * count**2 // (n_prefix * n_suffix)
                for n_prefix, n_suffix in split_counts
            ]
            yield lang, phrase, count, *split_counts[
                scores.index(min(scores))
            ], n_words[lang], min(scores)


def make_synthetic_rows():
    rng = random.Random(12)
    fragments = [
        "New  York",
        "new york\tCity",
        "ÉCOLE",
        "école",
        "a",
        "a",
        "of",
        "the",
        "end.",
        ",\r",
    ]
    texts = [
        " ".join(rng.choices([*fragments, random_text(rng, 1)], k=30))
        for _ in range(60)
    ]
    rows = [
        (n, text, rng.choice(["a", "a", "und", None])) for n, text in enumerate(texts)
    ]
    rows += [
        (100, "ha " * 50_000 + "at its very end " * 4, "b"),
        (101, "...", "wordless"),
    ]
    return rows + EDGE_CASE_ROWS * 2


@pytest.mark.parametrize("max_words", [2, 4])
def test_collocations_match_brute_force(spark, max_words):
    rows = make_synthetic_rows()
    result = find_collocations(
        documents(spark, rows), "source", max_words=max_words, min_count=4
    )
    assert_rows(result, reference_collocations(rows, max_words, 4))


def test_sliced_stripes_and_saturated_filter_preserve_ranking(
    spark, large, monkeypatch
):
    monkeypatch.setattr(stripes, "MAX_FILTER_BITS", 64)
    monkeypatch.setattr(stripes, "TEXT_BYTES", 500)
    rows = make_synthetic_rows()
    rank_by_lang = Counter()
    expected = []
    for row in sorted(
        reference_collocations(rows, 3, 4), key=lambda row: (-row[6], -row[2], row[1])
    ):
        rank_by_lang[row[0]] += 1
        expected += [(row[0], rank_by_lang[row[0]], *row[1:])] * (
            rank_by_lang[row[0]] <= 25
        )
    result = find_collocations(documents(spark, rows), "source", min_count=4)
    assert_rows(top_collocations(result, 25), expected)


def test_scores_are_exact_beyond_64_bits(spark):
    count = 10**15
    phrases = spark.createDataFrame([("en", "a b", count)], ["lang", "phrase", "count"])
    totals = [("en", "a", count + 1, None), ("en", "b", count, None)]
    totals = store(
        spark.createDataFrame(totals, "lang string, part string, total long, most long")
    )
    assert collocations._find_weakest_splits(phrases, totals).first().score == 999_999


def test_empty_table(spark):
    assert find_collocations(documents(spark, []), "source").isEmpty()


def test_matches_reference_sql_on_sample_documents(spark, small_dir):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{small_dir}/documents.parquet'")
    expected = connection.sql(get_reference_sql(phrase_collocations))
    result = phrase_collocations(spark, small_dir)
    assert result.columns == list(expected.columns) and expected.fetchall()
    assert_rows(result, expected.fetchall())
