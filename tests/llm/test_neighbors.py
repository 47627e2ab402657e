import math
from dataclasses import replace

import numpy as np
import pytest

from tests.compare import assert_rows
from weftline.llm import graph_search, nn_descent
from weftline.llm.graph_search import nearest_neighbors
from weftline.llm.neighbor_lists import BLOCK_VALUES
from weftline.llm.nn_descent import build_graph
from weftline.llm.queries import nearest_embeddings, read_table
from weftline.llm.recall import measure_recall
from weftline.settings import HOT_KEY_THRESHOLD, overridden


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(2)
    return df.selectExpr("*", "1 AS node", "2 AS owner", "3 AS vector", "4 AS score")


def brute_force(rows, queries, k):
    """Yield each query's exact top-k ``(query_id, rank, vec_id, score)``, excluding its own ID."""
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -neg_score


def recall(result, expected):
    actual_scores = {(row.query_id, row.vec_id): row.score for row in result.collect()}
    expected_scores = {
        (query_id, vec_id): score for query_id, _, vec_id, score in expected
    }
    hits = actual_scores.keys() & expected_scores.keys()
    assert len(actual_scores) == len(expected_scores)
    assert all(
        actual_scores[hit] == pytest.approx(expected_scores[hit]) for hit in hits
    )
    return len(hits) / len(expected_scores)


def test_recall_for_unseen_queries_across_blocks_clusters_and_duplicates(spark):
    rng = np.random.default_rng(16)
    centers = 3 * rng.normal(size=(30, 12))
    points = (
        centers[rng.integers(30, size=1_240)] + rng.normal(size=(1_240, 12))
    ).tolist()
    rows = list(enumerate(points[:1_200] + points[:1] * 600))
    queries = list(enumerate([*points[1_200:], points[0]], start=5_000))
    with overridden(spark, {BLOCK_VALUES.key: 15_000, HOT_KEY_THRESHOLD.key: 20}):
        graph = build_graph(make_vectors_df(spark, rows), degree=16)
        result = nearest_neighbors(
            graph, make_vectors_df(spark, queries), k=10, beam_width=32
        )
        assert graph.blocks.count == 4 and graph.members.count() == len(rows)
        assert recall(result, brute_force(rows, queries, 10)) >= 0.95


def test_vectors_are_shuffled_to_few_blocks_and_only_for_changed_neighborhoods(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    centers = 10 * rng.normal(size=(20, 12))
    points = (centers[rng.integers(20, size=800)] + rng.normal(size=(800, 12))).tolist()
    visit_counts = []
    original_visits = nn_descent._visits

    def spy_visits(neighborhoods):
        visit_counts.append(original_visits(neighborhoods).count())
        return original_visits(neighborhoods)

    monkeypatch.setattr(nn_descent, "_visits", spy_visits)
    with overridden(spark, {BLOCK_VALUES.key: 2_400}):
        graph = build_graph(
            make_vectors_df(spark, list(enumerate(points))), degree=8, tolerance=0
        )
    assert graph.blocks.count == 8
    assert visit_counts[3] < 2.5 * len(points) and visit_counts[-1] < len(points)


def test_low_recall_widens_beam_or_falls_back_to_exact_search(spark, monkeypatch):
    rows = [(n, [n + 1.0, 1.0]) for n in range(100)]
    queries = [(500, [1.0, 0.0]), (501, [-1.0, 0.0])]
    graph = build_graph(make_vectors_df(spark, rows), degree=2, tolerance=1)
    edgeless_graph = replace(graph, links=graph.links.limit(0))
    result = nearest_neighbors(
        edgeless_graph, make_vectors_df(spark, queries), k=10, beam_width=16
    )
    assert_rows(result, brute_force(rows, queries, 10))

    neighbor_lists = [
        (0, [1.0, 0.0], [100.0, 98.0, 5.0]),
        (1, [0.0, 1.0], [1.0, 1.0, 1.0]),
        (2, [1.0], []),
    ]
    neighbor_lists = spark.createDataFrame(
        neighbor_lists, "owner long, vector array<double>, scores array<double>"
    )
    assert measure_recall(graph, neighbor_lists, k=3, n_probes=5) == pytest.approx(
        5 / 9
    )

    monkeypatch.setattr(graph_search, "MAX_BEAM_WIDTH", 16)
    queries.append((502, [0.0, 1.0]))
    multi_block_graph = replace(edgeless_graph, blocks=replace(graph.blocks, count=3))
    with overridden(spark, {BLOCK_VALUES.key: 50}):
        result = nearest_neighbors(
            multi_block_graph, make_vectors_df(spark, queries), k=10, beam_width=16
        )
    assert_rows(result, brute_force(rows, queries, 10))


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    valid_rows = [
        (7, [1.0, 0.0]),
        (3, [1.0, 0.0]),
        (5, [1.0, 2.0]),
        (-1, [-2.0, 1.0]),
        (9, [1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    df = make_vectors_df(
        spark,
        [
            *valid_rows,
            valid_rows[0],
            (None, [5.0, 5.0]),
            *enumerate(invalid_vectors, start=20),
        ],
    )
    result = nearest_neighbors(build_graph(df), df, k=20, skip_own_id=True)
    assert_rows(result, brute_force(valid_rows, valid_rows, 20))


def test_empty_graph_returns_no_neighbors(spark):
    graph = build_graph(make_vectors_df(spark, []))
    for queries in ([], [(1, [1.0])]):
        assert nearest_neighbors(graph, make_vectors_df(spark, queries), k=3).isEmpty()


def test_sample_embeddings(spark, small_dir):
    rows = (
        read_table(spark, small_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = brute_force(rows, [row for row in rows if row.vec_id % 20 == 0], 20)
    assert recall(nearest_embeddings(spark, small_dir), expected) >= 0.95
