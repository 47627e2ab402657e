"""Tests that compare searches using shortcut edges against brute-force results."""

import random
from itertools import pairwise

import pytest

from tests import brute_force
from tests.build import WEIGHTED_EDGE_SCHEMA, bidirectional_path, frame
from tests.compare import assert_rows
from weftline.operators.graph import detours
from weftline.operators.graph.links import hop_distances


def make_roads_with_tied_routes(seed):
    """Return edges from node 0 that branch and rejoin, so tied routes pass through different junctions.

    Some edges are one-way, some have negative weights, and some pairs form a zero-weight cycle.
    """
    rng = random.Random(seed)
    node_ids = iter(rng.sample([*range(-40, 0), *range(1, 200)], 150))
    depth = {0: 0} | {next(node_ids): level for level in range(1, 13)}
    unweighted_edges = list(pairwise(depth))
    for _ in range(22):
        start, end = sorted(rng.sample(list(depth), 2), key=depth.get)
        inner_nodes = {
            next(node_ids): level for level in range(depth[start] + 1, depth[end])
        }
        depth |= inner_nodes
        unweighted_edges += pairwise([start, *inner_nodes, end])
    potential = {node: rng.randrange(3) for node in depth}
    edges = [(a, b, 0.5 + potential[b] - potential[a]) for a, b in unweighted_edges]
    back_edges = [
        (b, a, rng.choice([0, 1]) - w) for a, b, w in edges if depth[b] > depth[a]
    ]
    return [
        *edges,
        *rng.sample(back_edges, len(back_edges) * 5 // 6),
        (0, 0, 0.0),
        (0, None, 1.0),
    ]


def reverse_weighted_edges(edges):
    return [(dst, src, weight) for src, dst, weight in edges]


def test_alternative_routes_exclude_one_edge_per_chain(spark, monkeypatch):
    """Check a cycle through the source, with a one-way bypass, a dead end and a self-loop."""
    original_closures = detours._closures
    recorded_closures = []

    def closures_spy(*args):
        recorded_closures.append(original_closures(*args))
        return recorded_closures[-1]

    monkeypatch.setattr(detours, "_closures", closures_spy)
    edges = (
        bidirectional_path([*range(20), 0])
        + bidirectional_path([4, *range(100, 112)])
        + [(2, 2, 1.0)]
    )
    edges += [(a, b, 1.0) for a, b in pairwise([4, -1, -2, -3, 8])]
    result_df = detours.alternative_routes(frame(spark, WEIGHTED_EDGE_SCHEMA, edges), 0)
    assert_rows(result_df, brute_force.alternative_routes(edges, 0))
    assert recorded_closures[0].rows < 2 * len(brute_force.get_nodes(edges))
