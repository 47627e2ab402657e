import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from tests import brute_force
from tests.brute_force import (
    reverse_edges,
    bfs_distances,
    get_nodes,
    build_adjacency,
    valid_edges,
)
from tests.build import EDGE_SCHEMA, frame, link_graph
from tests.compare import assert_rows
from weftline.operators.graph import components, edges, links
from weftline.operators.graph.layout import Graph

LINKS = link_graph(seed=1)
NODES = get_nodes(LINKS)
TARGETS = build_adjacency(LINKS)
SOURCES = build_adjacency(reverse_edges(LINKS))


@pytest.fixture
def graph(spark):
    return frame(spark, EDGE_SCHEMA, LINKS)


def test_graph_fixture_has_a_hub(hot, graph):
    assert Graph(edges.non_null_links(graph).distinct()).hubs


def test_reverse_adjacency_keeps_duplicates_and_self_loops(either_way, graph):
    sorted_edges = sorted(valid_edges(LINKS))
    expected = [
        (node, [src for src, dst in sorted_edges if dst == node])
        for node in {b for _, b in sorted_edges}
    ]
    assert_rows(edges.reverse_adjacency(graph), expected)


def test_degrees_count_links_and_distinct_neighbors(graph):
    out_degree, in_degree = (
        Counter(endpoints) for endpoints in zip(*valid_edges(LINKS), strict=True)
    )
    expected = [
        (n, in_degree[n], out_degree[n], len(SOURCES[n]), len(TARGETS[n]))
        for n in NODES
    ]
    assert_rows(edges.node_degrees(graph), expected)


def test_mutual_links_count_each_direction(spark):
    rows = [(2, 1), (1, 2), (2, 1), (1, 3), (4, 4), (4, 4), (None, 5), (5, None)]
    assert_rows(edges.mutual_links(frame(spark, EDGE_SCHEMA, rows)), [(1, 2, 1, 2)])


def test_hop_distances_match_bfs_in_both_directions(either_way, graph):
    outbound = bfs_distances(TARGETS, 7)
    inbound = bfs_distances(SOURCES, 7)
    expected = [(node, outbound.get(node), inbound.get(node)) for node in NODES]
    assert_rows(links.hop_distances(graph, start=7), expected)


def test_pagerank_redistributes_dangling_node_scores(either_way, graph):
    scores = dict.fromkeys(NODES, 1 / len(NODES))
    for _ in range(3):
        dangling_share = sum(scores[node] for node in NODES if not TARGETS[node]) / len(
            NODES
        )
        scores = {
            node: 0.15 / len(NODES)
            + 0.85
            * (
                dangling_share
                + sum(scores[src] / len(TARGETS[src]) for src in SOURCES[node])
            )
            for node in NODES
        }
    assert_rows(links.pagerank(graph, iterations=3), scores.items())


def test_neighbor_overlap_matches_set_intersection(either_way, graph):
    neighbors = {node: (TARGETS[node] | SOURCES[node]) - {node} for node in NODES}
    expected = [
        (
            a,
            b,
            len(neighbors[a] & neighbors[b]),
            len(neighbors[a] & neighbors[b]) / len(neighbors[a] | neighbors[b]),
        )
        for a, b in combinations(sorted(NODES), 2)
        if b in neighbors[a]
    ]
    assert any(n_common for _, _, n_common, _ in expected)
    assert_rows(links.neighbor_overlap(graph), expected)


def test_clustering_coefficient_is_fraction_of_linked_neighbor_pairs(spark):
    rows = [(1, 2), (2, 1), (2, 3), (3, 1), (1, 4), (1, 1), (5, 5), (None, 1)]
    expected = [(1, 3, 1, 1 / 3), (2, 2, 1, 1.0), (3, 2, 1, 1.0), (4, 1, 0, None)]
    assert_rows(
        links.clustering_coefficients(frame(spark, EDGE_SCHEMA, rows)), expected
    )


def test_approx_reach_counts_stay_within_tolerance_for_large_neighborhoods(
    spark, either_way
):
    rows = [*LINKS, *((0, leaf) for leaf in range(1000, 4000))]
    adjacency = build_adjacency(rows)
    expected = {
        node: sum(hops <= 3 for hops in bfs_distances(adjacency, node).values())
        for node in get_nodes(rows)
    }
    estimates = dict(
        links.approx_reach_counts(frame(spark, EDGE_SCHEMA, rows), max_hops=3).collect()
    )
    assert estimates == pytest.approx(expected, rel=0.1)


def test_weak_components_match_brute_force(either_way, graph):
    assert_rows(components.weak_components(graph), brute_force.weak_components(LINKS))


def test_long_chain_is_one_weak_component(spark):
    chain_df = frame(spark, EDGE_SCHEMA, pairwise(range(3000)))
    assert_rows(
        components.weak_components(chain_df), [(node, 0, 3000) for node in range(3000)]
    )


def test_strong_components_match_brute_force(either_way, graph):
    assert_rows(
        components.strong_components(graph), brute_force.strong_components(LINKS)
    )


def test_cycles_linked_in_one_direction_are_separate_strong_components(spark):
    rows = [
        (3 * cycle + offset, 3 * cycle + (offset + 1) % 3)
        for cycle in range(5)
        for offset in range(3)
    ]
    rows += pairwise(range(0, 15, 3))
    result_df = components.strong_components(frame(spark, EDGE_SCHEMA, rows))
    assert_rows(result_df, [(node, node // 3 * 3, 3) for node in range(15)])
