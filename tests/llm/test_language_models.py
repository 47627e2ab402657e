import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, folded_words, random_text
from weftline.llm import lookup, ppm
from weftline.llm.lookup import CountEntries
from weftline.llm.queries import language_model_scores, read_table
from weftline.llm.unigram import make_baseline_scorer, score_with_baseline

START, END = 254, 255


def symbols_in_context(text, order):
    padded = (*[START] * order, *" ".join(folded_words(text)).encode(), END)
    for pos in range(order, len(padded)):
        yield padded[pos], [
            padded[pos - length : pos] for length in range(order, -1, -1)
        ]


def train_reference_model(texts, order):
    trie = defaultdict(Counter)
    for text in texts:
        for symbol, contexts in symbols_in_context(text, order):
            for context in contexts:
                trie[context][symbol] += 1
                if trie[context][symbol] > 1:
                    break
    return trie


def score_with_reference_model(trie, text, order):
    score = 0.0
    for symbol, contexts in symbols_in_context(text, order):
        excluded = set()
        for counts in filter(None, map(trie.get, contexts)):
            total = len(counts) + sum(
                n for other, n in counts.items() if other not in excluded
            )
            score += math.log10((counts[symbol] or len(counts)) / total)
            if counts[symbol]:
                break
            excluded.update(counts)
        else:
            score -= math.log10(255 - len(excluded))
    return score


def baseline(train_texts, text):
    counts = Counter(
        token
        for train_text in train_texts
        for token in [*folded_words(train_text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    token_counts = [counts[token] for token in [*folded_words(text), None]]
    score = sum(math.log10((count + 0.1) / smoothed_total) for count in token_counts)
    return len(token_counts), sum(map(bool, token_counts)), counts.total(), score


def test_scores_match_sequential_reference_models(spark, either_plan):
    rng = random.Random(1)
    rows = [
        (n, random_text(rng, rng.randrange(60), 300).title(), "a") for n in range(40)
    ] + EDGE_CASE_ROWS
    train_rows = rows[:25] + EDGE_CASE_ROWS[:3] + EDGE_CASE_ROWS[6:8]
    corpus_df = documents(spark, rows)
    train_df = documents(spark, train_rows)
    texts = [text for _, text, _ in train_rows]

    trie = train_reference_model(texts, order=3)
    scores = ppm.score_with_ppm(corpus_df, ppm.train_ppm(train_df, order=3)).select(
        "doc_id", "score"
    )
    assert_rows(
        scores, [(n, score_with_reference_model(trie, text, 3)) for n, text, _ in rows]
    )
    expected = [(n, *baseline(texts, text)) for n, text, _ in rows]
    assert_rows(score_with_baseline(corpus_df, train_df).drop("digest"), expected)


def test_scores_with_two_models_in_a_single_pass(spark, either_plan):
    rng = random.Random(2)
    rows = (
        [(n, random_text(rng, 50, 300), "a") for n in range(30)]
        + EDGE_CASE_ROWS
        + [(7, "again", "a")] * 200
    )
    train_df = documents(spark, rows[:20])
    texts = [text for _, text, _ in rows[:20]]
    model = ppm.train_ppm(train_df)
    scores = lookup.score_texts(
        documents(spark, rows), make_baseline_scorer(train_df), model.scorer()
    )

    trie = train_reference_model(texts, model.order)
    expected = [
        (n, *baseline(texts, text), score_with_reference_model(trie, text, model.order))
        for n, text, _ in rows
    ]
    assert_rows(scores.drop("digest", "n_bytes", "bits_per_byte"), expected)


def test_duplicate_rows_do_not_skew_block_sizes(spark, large, monkeypatch):
    block_sizes = []
    original_map_groups = lookup.map_groups

    def recording_map_groups(blocks, *args):
        block_sizes.extend(row["count"] for row in blocks.count().collect())
        return original_map_groups(blocks, *args)

    monkeypatch.setattr(lookup, "map_groups", recording_map_groups)
    rows = (
        [(None, "the very same row", "a")] * 300
        + [(7, None, "a")] * 300
        + EDGE_CASE_ROWS
    )
    scores = score_with_baseline(
        documents(spark, rows), documents(spark, EDGE_CASE_ROWS)
    )
    texts = [text for _, text, _ in EDGE_CASE_ROWS]
    assert_rows(
        scores.drop("digest"), [(n, *baseline(texts, text)) for n, text, _ in rows]
    )
    assert sum(block_sizes) == len(EDGE_CASE_ROWS) + 2


def test_probabilities_sum_to_one_and_long_texts_are_not_truncated(spark):
    model = ppm.train_ppm(
        documents(spark, [(1, "abracadabra alakazam", "a")]), ppm.MAX_ORDER
    )
    trie = CountEntries(model.trie.toArrow())
    for context in (b"abraca", b"zzzzra", b"qqqqqq", bytes([START] * 6)):
        ngrams = int.from_bytes(b"\1" + context + b"\0", "big") + np.array(
            [*range(START), END]
        )
        assert (
            10 ** ppm._score_ngrams(model.order, trie, ngrams)[1]
        ).sum() == pytest.approx(1)

    rows = [(n, "abra " * n, "a") for n in (10, 20, 500_010)]
    short, longer, longest = sorted(
        ppm.score_with_ppm(documents(spark, rows), model).collect()
    )
    assert longest.score - short.score == pytest.approx(
        50_000 * (longer.score - short.score)
    )


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [(1, "ab", "a")])
    model = ppm.train_ppm(empty_df)
    assert_rows(
        ppm.score_with_ppm(single_doc_df, model).select("score"),
        [(-3 * math.log10(255),)],
    )
    assert (
        ppm.score_with_ppm(empty_df, model).isEmpty()
        and score_with_baseline(empty_df, empty_df).isEmpty()
    )


def test_held_out_documents_compress_well(spark, small_dir):
    texts = dict(read_table(spark, small_dir).select("doc_id", "text").collect())
    held_out_ids = {n for n in texts if zlib.crc32(str(n).encode()) % 10 == 0}
    train_texts = [text for n, text in texts.items() if n not in held_out_ids]
    rows = language_model_scores(spark, small_dir).collect()
    held_out_rows = [row for row in rows if row.held_out]
    assert len(rows) == len(texts)
    expected = [(n, True, *baseline(train_texts, texts[n])) for n in held_out_ids]
    assert_rows([row[:6] for row in held_out_rows], expected)
    assert np.mean([row.bits_per_byte for row in held_out_rows]) < 3
