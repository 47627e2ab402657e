"""Randomized tests that batch hundreds of small cases: disjoint graphs and sets over a small universe."""

import math
import random
from collections import Counter
from itertools import chain

import pytest

from tests import brute_force
from tests.build import EDGE_SCHEMA, WEIGHTED_EDGE_SCHEMA, frame, sets_frame
from tests.compare import assert_rows
from weftline.incremental.components import Components
from weftline.incremental.routes import RouteTable
from weftline.operators.graph.backbone import minimum_spanning_forest
from weftline.operators.graph.components import strong_components
from weftline.operators.graph.cores import core_numbers
from weftline.operators.graph.detours import alternative_routes
from weftline.operators.graph.routing import edge_load
from weftline.operators.similarity import joins


@pytest.fixture
def rng():
    return random.Random(1)


def make_disjoint_graphs(rng, n_graphs, weights):
    """Return edge lists of node-disjoint random graphs. Node IDs of graph i start at 10 * (i + 1)."""
    graphs = []
    for first_node in range(10, 10 * n_graphs + 10, 10):
        nodes = range(first_node, first_node + rng.randrange(2, 9))
        endpoints = [
            (rng.choice(nodes), rng.choice(nodes)) for _ in range(2 * len(nodes))
        ]
        graphs.append([(src, dst, rng.choice(weights)) for src, dst in endpoints])
    return graphs


def test_strong_components(spark, rng):
    graphs = [
        [edge[:2] for edge in edges] for edges in make_disjoint_graphs(rng, 400, [0])
    ]
    expected = chain(*map(brute_force.strong_components, graphs))
    assert_rows(strong_components(frame(spark, EDGE_SCHEMA, chain(*graphs))), expected)


def test_alternative_routes(spark, either_way, rng):
    network, expected = [(0, None, 1.0)], []
    for graph in make_disjoint_graphs(rng, 200, [0.0, 1.0, 1.0, 2.5]):
        edges = [(src, dst, weight + dst % 3 - src % 3) for src, dst, weight in graph]
        edges += [(0, src, 1.0) for src, _, _ in graph[: rng.randrange(1, 3)]]
        edges.append((graph[-1][1], 0, 9.0))
        network += edges
        expected += brute_force.alternative_routes(edges, 0)
    assert_rows(
        alternative_routes(frame(spark, WEIGHTED_EDGE_SCHEMA, network), 0), expected
    )


def test_minimum_spanning_forest_and_core_numbers(spark, hot, rng):
    edges = [
        *chain(*make_disjoint_graphs(rng, 100, [-1.0, 0.0, 1.0, math.nan])),
        (None, 1, 1.0),
    ]
    edges += [(5, node, 1.0) for node in range(10, 900, 2)] + [(7, 7, 0.0)]
    assert_rows(
        minimum_spanning_forest(frame(spark, WEIGHTED_EDGE_SCHEMA, edges)),
        brute_force.spanning_forest(edges),
    )
    links = [edge[:2] for edge in edges] + [
        (node, node + 1) for node in range(2000, 2020)
    ]
    assert_rows(
        core_numbers(frame(spark, EDGE_SCHEMA, links)), brute_force.core_numbers(links)
    )


def test_incremental_components(spark, hot, rng, tmp_path):
    links = [edge[:2] for edge in chain(*make_disjoint_graphs(rng, 200, [0]))]
    links = [*rng.sample(links, len(links) // 2), (None, 3), (4, 4)]
    for batch_id in (0, 1, 1, 2, 3):
        Components(spark, str(tmp_path)).add(
            frame(spark, EDGE_SCHEMA, links[batch_id::4]), f"load {batch_id}"
        )
    assert_rows(
        Components(spark, str(tmp_path)).read(), brute_force.weak_components(links)
    )


def test_route_table_refresh(spark, rng, tmp_path):
    graphs = make_disjoint_graphs(rng, 300, [0.0, 1.0, 1.0])
    table = RouteTable(spark, str(tmp_path), source=0)
    for _ in range(2):
        network, expected = [], {}
        for index, graph in enumerate(graphs):
            edges = [(0, 10 * index + 10, 1.0), (0, 10 * index + 11, 1.0)]
            for src, dst, weight in rng.sample(graph, len(graph) - 1):
                potential_diff = dst % 3 - src % 3
                edges.append(
                    (src, dst, weight + potential_diff + rng.choice([0, 0, 0, 1]))
                )
            network += edges
            expected |= brute_force.best_routes(edges, 0)
        table.refresh(frame(spark, WEIGHTED_EDGE_SCHEMA, network))
        assert_rows(table.read(), [(node, *best) for node, best in expected.items()])


@pytest.fixture
def crowded_sets(rng):
    """Return sets of varying sizes with no rare elements, to exercise the candidate filters."""
    weights = [1 / (1 + rank) for rank in range(150)]
    samples = [
        rng.choices(range(150), weights, k=rng.choice([2, 6, 30, 400]))
        for _ in range(300)
    ]
    return {
        key: {f"e{element}" for element in sample} for key, sample in enumerate(samples)
    }


@pytest.mark.parametrize("threshold", [0.05, 1 / 3, 0.6])
def test_similarity_join(spark, crowded_sets, threshold):
    result_df = joins.similarity_join(sets_frame(spark, crowded_sets), threshold)
    assert_rows(result_df, brute_force.similar_pairs(crowded_sets, threshold))


def test_rarity_weighted_join(spark, crowded_sets):
    freq = Counter(chain(*crowded_sets.values()))
    weights = {
        element: 1 + math.floor(math.log2(300 / count))
        for element, count in freq.items()
    }
    expected = brute_force.similar_pairs(
        crowded_sets, 0.5, lambda elements: sum(map(weights.get, elements))
    )
    assert_rows(
        joins.rarity_weighted_join(sets_frame(spark, crowded_sets), 0.5), expected
    )
