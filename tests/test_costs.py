"""Tests for the state stored in shortest-path search labels."""

import pytest

from tests.build import WEIGHTED_EDGE_SCHEMA, frame
from tests.compare import assert_rows
from weftline.errors import NegativeCycleError
from weftline.operators.graph.costs import Network, relax, tie_broken_label
from weftline.operators.graph.predecessors import RouteSearch

ROADS = [(0, 1, 1.0), (1, 2, 1.0), (2, 3, -1.0), (3, 4, 1.0), (4, 5, 1.0), (0, 5, 9.0)]


def run_search_to_completion(spark, edges):
    network = Network(frame(spark, WEIGHTED_EDGE_SCHEMA, edges))
    with network.walk() as traversal:
        search = RouteSearch(
            traversal, network.start_at(0), tie_broken_label(network.costs)
        )
        relax(search, network)
    return search


def test_only_routes_with_a_negative_edge_have_an_anchor(spark):
    search = run_search_to_completion(spark, ROADS)
    assert_rows(
        search.labels().dropna(subset="anchor").select("node"), [(3,), (4,), (5,)]
    )
    expected_parents = [(0, None), *((node, node - 1) for node in range(1, 6))]
    assert_rows(search.trees().select("node", "parent"), expected_parents)


def test_detects_negative_cycle_with_one_negative_edge_in_few_iterations(spark, steps):
    with pytest.raises(NegativeCycleError, match="run through"):
        run_search_to_completion(spark, [*ROADS, (3, 6, 0.25), (6, 2, 0.25)])
    assert sum(steps) <= 8
