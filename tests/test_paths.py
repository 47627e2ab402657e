import math
from collections import Counter
from itertools import pairwise, product

import pytest

from tests.brute_force import best_routes, reverse_edges, get_nodes, valid_edges
from tests.build import (
    LARGE_ID,
    WEIGHTED_EDGE_SCHEMA,
    single_column_frame,
    frame,
    road_network,
)
from tests.compare import assert_rows
from weftline.operators.graph import routing, search
from weftline.operators.graph.edges import cheapest_edges, weighted_adjacency
from weftline.operators.graph.layout import Graph
from weftline.operators.graph.trips import routes_between

ROADS = road_network(seed=1)
MISSING_NODE = 5555
DEPOTS = [0, 3, LARGE_ID, 900, MISSING_NODE]
ROUTES_BY_DEPOT = {depot: best_routes(ROADS, depot) for depot in DEPOTS}


@pytest.fixture
def roads(spark):
    return frame(spark, WEIGHTED_EDGE_SCHEMA, ROADS)


@pytest.fixture
def depots(spark):
    return single_column_frame(spark, "node long", DEPOTS)


def make_cycle(nodes, total_weight):
    edges = list(pairwise([*nodes, nodes[0]]))
    weights = [1.0] * (len(edges) - 1) + [float(total_weight - len(edges) + 1)]
    return [(*edge, weight) for edge, weight in zip(edges, weights, strict=True)]


def test_road_network_fixture_has_hub(hot, roads):
    assert Graph(cheapest_edges(roads)).hubs


def test_weighted_adjacency_keeps_parallel_edges(either_way, roads):
    edges = sorted(valid_edges(ROADS))
    src_nodes = {src for src, _, _ in edges}
    expected = [
        (node, [edge[1:] for edge in edges if edge[0] == node]) for node in src_nodes
    ]
    assert_rows(weighted_adjacency(roads), expected)


def test_assigns_nearest_depot_to_each_node(roads, depots):
    expected = []
    for node in set().union(*ROUTES_BY_DEPOT.values()):
        dist, depot = min(
            (ROUTES_BY_DEPOT[depot][node][0], depot)
            for depot in DEPOTS
            if node in ROUTES_BY_DEPOT[depot]
        )
        expected.append((node, depot, dist))
    assert_rows(routing.nearest_depot(roads, depots), expected)


def test_distance_matrix_includes_all_ordered_pairs(either_way, roads, depots):
    expected = [
        (a, b, *ROUTES_BY_DEPOT[a].get(b, [None] * 3)[:2])
        for a, b in product(DEPOTS, DEPOTS)
    ]
    assert_rows(routing.distance_matrix(roads, depots), expected)


def test_service_area_budget_is_inclusive(roads, depots):
    expected = []
    for depot, budget in product(DEPOTS, [1, 7]):
        distances = [
            dist for dist, _, _ in ROUTES_BY_DEPOT[depot].values() if dist <= budget
        ]
        expected.append(
            (depot, budget, len(distances), sum(distances) / len(distances))
        )
    assert_rows(routing.service_areas(roads, depots, [1, 7]), expected)


def test_requested_routes_returns_route_or_nulls_per_request(spark, hot, roads):
    trips = [
        *product([0, 3, MISSING_NODE, None], [3, 7, 901, MISSING_NODE, None]),
        *[(0, 7)] * 20,
    ]
    requests = [(request_id, *trip) for request_id, trip in enumerate(trips)]
    routes_by_trip = {
        (depot, node): best
        for depot in (0, 3)
        for node, best in ROUTES_BY_DEPOT[depot].items()
    }
    expected = [
        (request_id, *routes_by_trip.get(trip, [None] * 3))
        for request_id, trip in enumerate(trips)
    ]
    requests_df = frame(spark, "request_id long, depot long, pickup long", requests)
    assert_rows(routing.requested_routes(roads, requests_df), expected)


def test_routes_between_matches_brute_force_on_grid_with_ties(spark):
    node_ids = {(x, y): (7 * (5 * x + y)) % 25 for x, y in product(range(5), repeat=2)}
    adjacent_pairs = [
        (a, b) for a, b in product(node_ids, repeat=2) if math.dist(a, b) == 1
    ]
    edges = [
        (node_ids[a], node_ids[b], 0.0 if a[0] == b[0] == 2 else 1.0)
        for a, b in adjacent_pairs
    ]
    trips = [(origin, node) for origin in (0, 9) for node in (0, 3, 18, 22)]
    expected = [
        (origin, node, *best_routes(edges, origin)[node]) for origin, node in trips
    ]
    trips_df = frame(
        spark, "origin long, node long", [*trips, trips[0], (0, None), (None, 0)]
    )
    assert_rows(
        routes_between(frame(spark, WEIGHTED_EDGE_SCHEMA, edges), trips_df), expected
    )


def test_landmark_estimates_use_depot_with_shortest_total_distance(
    spark, hot, roads, depots
):
    nodes = [0, 5, 7, 11, 230, 901, MISSING_NODE, 6666, None]
    requests = [
        (request_id, *trip) for request_id, trip in enumerate(product(nodes, nodes))
    ]
    routes_to_depot = {
        depot: best_routes(reverse_edges(ROADS), depot) for depot in DEPOTS
    }
    expected = []
    for request_id, pickup, dropoff in requests:
        candidates = [
            (
                routes_to_depot[depot][pickup][0] + ROUTES_BY_DEPOT[depot][dropoff][0],
                depot,
            )
            for depot in DEPOTS
            if pickup in routes_to_depot[depot] and dropoff in ROUTES_BY_DEPOT[depot]
        ]
        expected.append((request_id, *min(candidates, default=(None, None))))
    requests_df = frame(spark, "request_id long, pickup long, dropoff long", requests)
    assert_rows(routing.landmark_estimates(roads, depots, requests_df), expected)


def test_edge_load_counts_routes_per_edge(spark):
    routes = [list(route) for _, _, route in ROUTES_BY_DEPOT[3].values()]
    edge_counts = Counter(edge for route in routes for edge in pairwise(route))
    loads_df = routing.edge_load(
        single_column_frame(spark, "route array<long>", routes)
    )
    assert_rows(loads_df, [(*edge, count) for edge, count in edge_counts.items()])
