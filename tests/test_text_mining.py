"""Test search, spelling variants and recurring phrases against brute force. All texts are synthetic."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.build import single_column_frame, frame
from tests.compare import assert_rows
from weftline.incremental import search_index
from weftline.incremental.search_index import SearchIndex
from weftline.operators import phrases
from weftline.settings import TASK_ROWS, overridden

LINE_SCHEMA = "article long, text string"
QUERY_SCHEMA = "query long, text string"
VOCABULARY_SCHEMA = "term string, n_lines long"


def skewed_text(rng, n_terms):
    return " ".join(f"t{int(rng.paretovariate(0.6))}" for _ in range(n_terms))


def reference_top_articles(lines, queries, k):
    articles = {}
    for article, text in lines:
        for term in brute_force.terms(text):
            articles.setdefault(article, Counter())[term] += 1
    doc_freq = Counter(term for counts in articles.values() for term in counts)
    avg_doc_length = sum(counts.total() for counts in articles.values()) / len(articles)

    def bm25_score(term, counts):
        idf = math.log(
            1 + (len(articles) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
        )
        length_norm = 1.2 * (0.25 + 0.75 * counts.total() / avg_doc_length)
        return idf * 2.2 * counts[term] / (counts[term] + length_norm)

    for query, text in queries:
        scores = [
            (article, sum(bm25_score(term, counts) for term in matched_terms))
            for article, counts in articles.items()
            if (matched_terms := counts.keys() & brute_force.terms(text))
        ]
        scores.sort(key=lambda entry: (-round(entry[1], 6), entry[0]))
        yield from (
            (query, rank, *entry) for rank, entry in enumerate(scores[:k], start=1)
        )


def test_pruned_search_matches_exhaustive_bm25_scoring(
    spark, hot, tmp_path, monkeypatch
):
    monkeypatch.setattr(search_index, "N_CHAMPIONS", 4)
    rng = random.Random(1)
    lines = [(rng.randrange(150), skewed_text(rng, 9)) for _ in range(400)]
    lines += [(article, "Reprint, t1") for article in range(200, 220)] + [
        (300, None),
        (301, "42"),
    ]
    queries = [(query, skewed_text(rng, rng.randrange(1, 9))) for query in range(60)]
    queries += [(70, "REPRINT reprint t1"), (71, "unknown"), (72, None)]
    SearchIndex(spark, str(tmp_path)).build(frame(spark, LINE_SCHEMA, lines), "article")
    result_df = SearchIndex(spark, str(tmp_path)).search(
        frame(spark, QUERY_SCHEMA, queries), 3
    )
    assert_rows(result_df, reference_top_articles(lines, queries, 3))


def test_recurring_phrases_match_brute_force_ngram_enumeration(spark, hot):
    rng = random.Random(3)
    passage = [f"w{n}" for n in range(30)]
    texts = [skewed_text(rng, rng.randrange(12)) for _ in range(150)]
    texts += [
        " ".join(passage[rng.randrange(9) : rng.randrange(22, 31)]) for _ in range(9)
    ]
    texts += (
        ["Stock line, 42 times!"] * 9
        + ["ha " * n for n in range(8, 14)]
        + [None, "", "x"]
    )
    texts += [f"in a row, u{n} a row" for n in range(3)]
    result_df = phrases.recurring_phrases(
        single_column_frame(spark, "text string", texts), min_lines=3
    )
    assert_rows(result_df, brute_force.recurring_phrases(texts, 3))


def test_long_repeated_line_takes_few_passes_and_linear_work(spark, monkeypatch):
    original_uses = phrases._uses
    occurrence_counts = []

    def uses_spy(*args):
        occurrence_counts.append(original_uses(*args).count())
        return original_uses(*args)

    monkeypatch.setattr(phrases, "_uses", uses_spy)
    line = " ".join(f"w{n}" for n in range(4000))
    texts = [f"first{n} {line} last{n}" for n in range(5)]
    assert_rows(
        phrases.recurring_phrases(single_column_frame(spark, "text string", texts)),
        [(line, 4000, 5)],
    )
    assert len(occurrence_counts) <= 3 and sum(occurrence_counts) < 3 * 5 * 4000


def test_partitions_are_sized_by_phrase_occurrences_not_line_count(spark, monkeypatch):
    original_uses, partition_sizes = phrases._uses, []

    def uses_spy(*args):
        partition_ids = original_uses(*args).select(F.spark_partition_id()).collect()
        partition_sizes.extend(Counter(partition_ids).values())
        return original_uses(*args)

    monkeypatch.setattr(phrases, "_uses", uses_spy)
    texts = [f"first{n} second{n} third{n} good day" for n in range(200)]
    with overridden(spark, {TASK_ROWS.key: 400}):
        result_df = phrases.recurring_phrases(
            single_column_frame(spark, "text string", texts)
        )
    assert_rows(result_df, [("good day", 2, 200)])
    assert max(partition_sizes) <= 400
