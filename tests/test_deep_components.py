"""Tests for strongly connected components on graphs too deep to traverse one hop at a time."""

import random
from itertools import pairwise

import pytest

from tests import brute_force
from tests.build import EDGE_SCHEMA, frame, link_graph
from tests.compare import assert_rows
from weftline.operators.graph.components import strong_components
from weftline.settings import ITERATIONS_BEFORE_SHORTCUTTING, overridden


@pytest.fixture(autouse=True)
def impatient(spark):
    with overridden(spark, {ITERATIONS_BEFORE_SHORTCUTTING.key: 2}):
        yield


def make_chain_and_cycle_graphs(n_graphs):
    """Return small disjoint graphs of intersecting chains and cycles, with some bidirectional edges."""
    rng, edges = random.Random(3), []
    for first_node in range(1000, 1000 + 20 * n_graphs, 20):
        for _ in range(rng.randrange(1, 5)):
            nodes = rng.sample(range(first_node, first_node + 14), rng.randrange(2, 8))
            chain = list(pairwise(nodes + nodes[:1] * rng.randrange(2)))
            edges += chain + [(dst, src) for src, dst in chain if rng.random() < 0.15]
    return edges


def test_graph_reductions_preserve_components(spark, hot):
    edges = make_chain_and_cycle_graphs(60) + link_graph(2)
    result_df = strong_components(frame(spark, EDGE_SCHEMA, edges))
    assert_rows(result_df, brute_force.strong_components(edges))


def test_long_cycles_and_chains_converge_in_few_iterations(spark, steps):
    cycle = list(pairwise([*range(1500), 0]))
    outgoing_chain = list(pairwise([7, *range(2000, 3000)]))
    bidirectional_chain = [
        edge for a, b in pairwise(range(2999, 4000)) for edge in ((a, b), (b, a))
    ]
    expected = [(node, 0, 1500) for node in range(1500)]
    expected += [(node, node, 1) for node in range(2000, 2999)]
    expected += [(node, 2999, 1001) for node in range(2999, 4000)]
    assert_rows(
        strong_components(
            frame(spark, EDGE_SCHEMA, cycle + outgoing_chain + bidirectional_chain)
        ),
        expected,
    )
    assert sum(steps) < 60
