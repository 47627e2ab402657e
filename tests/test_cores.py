import random
from itertools import combinations, pairwise

import pytest

from tests import brute_force
from tests.build import EDGE_SCHEMA, frame, link_graph
from tests.compare import assert_rows
from weftline.operators.graph import cores


def ladder_graph(start, n_rungs):
    """Return a ladder graph whose inner nodes have degree 3 and drop to core number 2 one rung at a time."""
    rungs = [(start + 2 * rung, start + 2 * rung + 1) for rung in range(n_rungs)]
    return rungs + [(node, node + 2) for node in range(start, start + 2 * n_rungs - 2)]


@pytest.fixture
def written(monkeypatch):
    """Record the metrics of each table that the operator materializes directly."""
    recorded_metrics = []
    original_materialize = cores.materialize

    def materialize_spy(df, **metrics):
        materialized = original_materialize(df, **metrics)
        recorded_metrics.append(materialized.metrics)
        return materialized

    monkeypatch.setattr(cores, "materialize", materialize_spy)
    return recorded_metrics


def assert_cores(spark, edges):
    assert_rows(
        cores.core_numbers(frame(spark, EDGE_SCHEMA, edges)),
        brute_force.core_numbers(edges),
    )


def test_late_iterations_send_messages_only_from_updated_nodes(
    spark, either_way, written
):
    cliques = [range(start, start + 6) for start in range(2_000, 5_000, 6)]
    edges = [edge for clique in cliques for edge in combinations(clique, 2)]
    edges += [(0, clique[0]) for clique in cliques]
    assert_cores(spark, [*edges, *ladder_graph(1_000, 24), *link_graph(seed=2)])
    message_counts = [metrics["n_votes"] for metrics in written if "n_votes" in metrics]
    assert len(message_counts) >= 2 and max(message_counts) < len(edges) / 20


def test_long_chains_are_peeled_at_once_unless_they_connect_two_cycles(spark, written):
    rng = random.Random(5)
    bridge = [*combinations(range(5), 2), *pairwise(range(4, 1_000)), (999, 990)]
    tail = [(500, 2_000), *pairwise(range(2_000, 7_000))]
    branches = [
        edge
        for start in range(10_000, 10_300, 30)
        for edge in pairwise([rng.randrange(2_000, 7_000), *range(start, start + 30)])
    ]
    isolated_path = [*pairwise(range(20_000, 20_500)), (20_250, 20_250)]
    assert_cores(spark, bridge + tail + branches + isolated_path)
    assert len(written) < 12


def test_no_valid_edges_returns_no_rows(spark):
    assert_cores(spark, [(None, 1)])


def test_lowered_estimate_recounts_only_neighbors_with_higher_estimates(
    spark, monkeypatch
):
    original_tallies, corrections = cores._tallies, []

    def tallies_spy(*args, **kwargs):
        if "counted_as" in kwargs and not corrections:
            corrections.extend(
                original_tallies(*args, **kwargs).select("node").collect()
            )
        return original_tallies(*args, **kwargs)

    monkeypatch.setattr(cores, "_tallies", tallies_spy)
    leaf_edges = [
        (node, 1_000 + 10 * node + leaf) for node in range(32) for leaf in range(5)
    ]
    assert_cores(spark, [*ladder_graph(0, 16), *leaf_edges])
    assert corrections and all(row.node < 1_000 for row in corrections)
