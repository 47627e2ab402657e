"""Tests for topic extraction with terms that occur in only one document. All texts are synthetic."""

import math

import numpy as np
import pytest

from tests.build import frame
from weftline.operators.learning import topics


def test_single_document_terms_are_merged_for_fitting_and_keep_individual_weights(
    spark, monkeypatch
):
    original_graph, entry_counts = topics.Graph, []
    monkeypatch.setattr(
        topics,
        "Graph",
        lambda df: entry_counts.append(df.count()) or original_graph(df),
    )
    texts = [
        "sea ant ant bee cod",
        "sea dog eel",
        "sea sea",
        "sea",
        "sea",
        "fox gnu hen",
    ]
    lines_df = frame(spark, "doc long, text string", enumerate(texts))
    topic_rows = topics.extract_topics(
        lines_df, "doc", n_topics=1, tolerance=1e-4
    ).collect()
    assert entry_counts == [8]

    tokenized_docs = [text.split() for text in texts]
    terms = sorted({term for words in tokenized_docs for term in words})
    idf = {
        term: math.log(
            len(tokenized_docs) / sum(term in words for words in tokenized_docs)
        )
        for term in terms
    }
    tfidf = np.array(
        [
            [
                (1 + math.log(n)) * idf[term] if (n := words.count(term)) else 0
                for term in terms
            ]
            for words in tokenized_docs
        ]
    )
    top_singular_vector = np.linalg.svd(
        tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True)
    )[2][0]
    weights = {row.term: row.weight for row in topic_rows}
    assert [weights[term] for term in terms] == pytest.approx(
        abs(top_singular_vector), abs=0.005
    )
    assert weights["ant"] == pytest.approx((1 + math.log(2)) * weights["bee"])
    assert math.hypot(*weights.values()) == pytest.approx(1)
