"""Test pointer doubling and the graph operators built on it against simple recursive references."""

import operator
import random
import re

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.build import (
    LARGE_ID,
    WEIGHTED_EDGE_SCHEMA,
    bidirectional_path,
    frame,
    road_network,
    sparse_networks,
)
from tests.compare import assert_rows
from weftline.incremental.routes import RouteTable
from weftline.operators.graph import failures, trees

FOREST_SCHEMA = "node long, parent long, hops int"


def random_routes():
    """Return the root-to-node paths of a random forest with many roots, a hub and a long branch."""
    rng = random.Random(2)
    node_ids = iter(rng.sample(range(-50, 500), 120))
    routes = [(next(node_ids),) for _ in range(30)]
    routes += [(*routes[0], next(node_ids)) for _ in range(40)]
    for index, node_id in enumerate(node_ids):
        routes.append(
            (*(routes[-1] if index < 5 else rng.choice(routes[:74])), node_id)
        )
    return sorted(routes)


def make_forest_df(spark, routes):
    return frame(
        spark,
        FOREST_SCHEMA,
        [(path[-1], (None, *path)[-2], len(path) - 1) for path in routes],
    )


def test_euler_tour_numbers_nodes_in_preorder(spark, either_way):
    routes = random_routes()
    expected = [
        (
            path[-1],
            path[0],
            position,
            sum(other[: len(path)] == path for other in routes),
        )
        for position, path in enumerate(routes)
    ]
    forest_df = make_forest_df(spark, routes).withColumn("root", F.col("node"))
    tour_df = trees.build_euler_tour(forest_df, root=trees.topmost)
    assert_rows(tour_df.select("node", "root", "enter", "size"), expected)


def test_fold_paths_returns_null_for_cycles_and_treats_orphans_as_roots(spark):
    rows = [(1, 2, 1), (2, 3, 1), (3, 1, 1), (4, 1, 1), (5, 99, 1), (6, 5, 1)]
    folded_df = trees.fold_paths(frame(spark, FOREST_SCHEMA, rows), hops=operator.add)
    assert_rows(
        folded_df.drop("parent"),
        [*((node, None) for node in range(1, 5)), (5, 1), (6, 2)],
    )


def test_reconstructing_single_route_in_deep_tree_takes_near_linear_work(
    spark, monkeypatch
):
    original_stored = trees._stored
    total_route_lengths = []

    def stored_spy(df, replacing):
        table = original_stored(df, replacing)
        total_route_lengths.append(table.frame.agg(F.sum(F.size("route"))).first()[0])
        return table

    monkeypatch.setattr(trees, "_stored", stored_spy)
    chain_df = spark.range(3000).selectExpr(
        "id AS node", "nullif(id - 1, -1) AS parent", "id AS hops"
    )
    (row,) = trees.reconstruct_routes(chain_df, wanted=F.col("node") == 2998).collect()
    assert row.route == list(range(2999))
    assert len(total_route_lengths) <= 5 and max(total_route_lengths) < 2 * 3000


def test_pointer_jump_reads_only_target_levels(spark, hot, monkeypatch):
    original_jumped, target_counts = trees._jumped, []

    def jumped_spy(table, df, targets_df, *args):
        target_counts.append(targets_df.count())
        return original_jumped(table, df, targets_df, *args)

    monkeypatch.setattr(trees, "_jumped", jumped_spy)
    chain_df = spark.range(16).selectExpr(
        "id AS node", "nullif(id - 1, -1) AS parent", "id AS hops"
    )
    routes_df = trees.reconstruct_routes(chain_df).select("node", "route")
    assert_rows(routes_df, [(node, list(range(node + 1))) for node in range(16)])
    assert target_counts == [8, 4, 2, 1]


def test_incremental_refresh_takes_far_fewer_steps_than_full_search(
    spark, steps, tmp_path
):
    edges = bidirectional_path(range(20))
    table = RouteTable(spark, str(tmp_path), source=0)
    table.refresh(frame(spark, WEIGHTED_EDGE_SCHEMA, edges))
    n_full_search_steps = sum(steps)
    edges += [(16, -1, 1.0), (-1, 18, 1.0)]
    table.refresh(frame(spark, WEIGHTED_EDGE_SCHEMA, edges))
    assert sum(steps) - n_full_search_steps <= n_full_search_steps / 5
    assert_rows(
        table.read(),
        [(n, *best) for n, best in brute_force.best_routes(edges, 0).items()],
    )


def test_failure_points_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(failures, "STEPS_PER_LEVEL", 4)
    cycle_edges = [(LARGE_ID + n, LARGE_ID + n + 3, 1.0) for n in range(0, 140, 7)]
    edges = [
        *sparse_networks(80),
        *bidirectional_path(range(LARGE_ID, LARGE_ID + 150)),
        *cycle_edges,
        *road_network(6),
    ]
    result_df = failures.failure_points(frame(spark, WEIGHTED_EDGE_SCHEMA, edges))
    assert_rows(result_df, brute_force.failure_points(edges))
