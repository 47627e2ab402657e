import math
import random
from collections import Counter, defaultdict

import pytest

from tests import brute_force
from tests.build import single_column_frame, frame
from tests.compare import assert_rows
from weftline.operators import text

SCHEMA = "doc long, text string"
LINES = [
    (1, "Apple apple, ant!"),
    (1, "bee-Bear (ant) 9lives"),
    (2, ""),
    (2, None),
    (3, "cat\\dog c++ éclair café a🙂"),
    (4, "ant_bee"),
    (4, "ant_bee"),
]


@pytest.fixture
def lines(spark):
    return frame(spark, SCHEMA, LINES)


def long_tailed_corpus(n_lines):
    rng = random.Random(1)
    return [
        (index % 3, " ".join(f"w{int(rng.paretovariate(0.15))}" for _ in range(20)))
        for index in range(n_lines)
    ] + [(7, None), (7, "123")]


def test_word_positions_are_consecutive(lines):
    expected = [
        (doc, position, word)
        for doc, line in LINES
        for position, word in enumerate(brute_force.words(line), start=1)
    ]
    assert_rows(text.word_table(lines), expected)


def test_avg_word_length_counts_every_occurrence(lines):
    expected = [("a", 7, 25 / 7), ("b", 4, 13 / 4), ("c", 3, 10 / 3), ("d", 1, 3.0)]
    assert_rows(text.avg_word_length(lines), expected)


def test_word_length_by_group_includes_corpus_average(lines):
    by_doc_df = text.word_length_by_group(lines, "doc").where("letter = 'b'")
    assert_rows(by_doc_df, [(1, "b", 2, 3.5, 3.25), (4, "b", 2, 3.0, 3.25)])


@pytest.mark.parametrize("k", [-1, 0, 3, 99])
def test_top_terms_counts_lines_and_breaks_ties_by_term(lines, k):
    counts = Counter(term for _, line in LINES for term in set(brute_force.terms(line)))
    expected = sorted(counts.items(), key=lambda item: (-item[1], item[0]))[: max(k, 0)]
    assert text.top_terms(lines, k).collect() == expected


def test_terms_are_ranked_within_each_group(lines):
    ranked_df = text.rank_terms(text.term_line_counts(lines, ["doc"]), ["doc"], k=1)
    assert_rows(ranked_df, [(1, 1, "ant", 2), (3, 1, "a🙂", 1), (4, 1, "ant", 2)])


@pytest.fixture
def skewed_lines():
    return LINES + [(doc, f"the the w{doc % 4} W{doc}") for doc in range(30, 5, -1)]


def test_inverted_index_lists_each_document_once(spark, either_way, skewed_lines):
    postings = defaultdict(set)
    for doc, line in skewed_lines:
        for term in brute_force.terms(line):
            postings[term].add(doc)
    expected = [(term, len(docs), sorted(docs)) for term, docs in postings.items()]
    assert_rows(
        text.build_inverted_index(frame(spark, SCHEMA, skewed_lines), "doc"), expected
    )


def test_keywords_are_ranked_by_tf_idf(spark, either_way, skewed_lines):
    term_freq = Counter(
        (doc, term) for doc, line in skewed_lines for term in brute_force.terms(line)
    )
    doc_freq = Counter(term for _, term in term_freq)
    docs = {doc for doc, _ in term_freq}
    scores = defaultdict(list)
    for (doc, term), count in term_freq.items():
        scores[doc].append((-count * math.log(len(docs) / doc_freq[term]), term))
    expected = [
        (doc, rank, term, -score)
        for doc in docs
        for rank, (score, term) in enumerate(sorted(scores[doc])[:2], start=1)
    ]
    assert_rows(
        text.extract_keywords(frame(spark, SCHEMA, skewed_lines), "doc", k=2), expected
    )


def test_vocabulary_estimates_are_within_five_percent(spark):
    corpus = long_tailed_corpus(9000)
    vocabularies = defaultdict(set)
    for doc, line in corpus:
        vocabularies[doc].update(brute_force.terms(line))
    estimates = dict(
        text.approx_vocabulary_size(frame(spark, SCHEMA, corpus), ["doc"]).collect()
    )
    expected = {doc: len(terms) for doc, terms in vocabularies.items() if terms}
    assert estimates == pytest.approx(expected, rel=0.05)


def test_heavy_hitters_stay_within_error_bounds_when_sketch_overflows(
    spark, monkeypatch
):
    monkeypatch.setattr(text, "SKETCHES_PER_MERGE", 2)
    corpus = long_tailed_corpus(5000)
    counts = Counter(
        term for _, line in corpus for term in set(brute_force.terms(line))
    )
    threshold = sum(counts.values()) / 100
    lines_df = frame(spark, SCHEMA, corpus).repartition(5)
    estimates = dict(text.approx_heavy_hitters(lines_df, share=1 / 100).collect())
    assert len(counts) > 10_000
    assert (
        estimates.keys()
        >= {term for term, count in counts.items() if count >= threshold}
        != set()
    )
    assert all(counts[term] >= threshold / 2 for term in estimates)
    assert all(
        abs(count - counts[term]) <= threshold / 4 for term, count in estimates.items()
    )


@pytest.mark.parametrize("texts", [[], [None, "123"]])
def test_corpus_without_terms_has_no_heavy_hitters(spark, texts):
    assert (
        text.approx_heavy_hitters(
            single_column_frame(spark, "text string", texts), 0.001
        ).collect()
        == []
    )
