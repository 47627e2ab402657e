"""Tests that graph traversals use enough partitions to keep tasks small, regardless of core count."""

import pytest
from pyspark.sql import functions as F

from tests.build import EDGE_SCHEMA, WEIGHTED_EDGE_SCHEMA, single_column_frame, frame
from tests.compare import assert_rows
from weftline.operators.graph import components, layout, routing
from weftline.operators.graph.search import Search
from weftline.settings import TASK_ROWS, overridden

ROWS_PER_TASK = 50


@pytest.fixture
def partitions(spark, monkeypatch):
    """Lower the rows-per-task setting and record the partition count of each search."""
    original_init = Search.__init__
    partition_counts = []

    def init_spy(search, walk, *args):
        partition_counts.append(walk.n_partitions)
        original_init(search, walk, *args)

    monkeypatch.setattr(Search, "__init__", init_spy)
    with overridden(spark, {TASK_ROWS.key: ROWS_PER_TASK}):
        yield partition_counts


@pytest.fixture
def written(spark, monkeypatch):
    """Lower the rows-per-task setting and record how many rows each task writes to graph tables."""
    original_materialize = layout.materialize
    row_counts = []

    def materialize_spy(df, **metrics):
        table = original_materialize(df, **metrics)
        files_df = table.frame.select(F.input_file_name().alias("file"))
        row_counts.extend(
            row["count"] for row in files_df.groupBy("file").count().collect()
        )
        return table

    monkeypatch.setattr(layout, "materialize", materialize_spy)
    with overridden(
        spark, {TASK_ROWS.key: ROWS_PER_TASK, "spark.sql.shuffle.partitions": 1}
    ):
        yield row_counts


def bidirectional_pairs(n_nodes):
    return [(node, node ^ 1) for node in range(n_nodes)]


def test_partition_count_scales_with_landmark_searches(spark, partitions):
    roads_df = frame(
        spark, WEIGHTED_EDGE_SCHEMA, [(*link, 1.5) for link in bidirectional_pairs(40)]
    )
    requests_df = frame(
        spark, "request_id long, pickup long, dropoff long", [(1, 3, 3), (2, 1, 3)]
    )
    result_df = routing.landmark_estimates(
        roads_df, single_column_frame(spark, "node long", [0, 2]), requests_df
    )
    assert_rows(result_df, [(1, 3.0, 2), (2, None, None)])
    assert partitions[0] >= 4 * 80 / ROWS_PER_TASK


def test_strong_components_partition_count_scales_with_edges(spark, partitions):
    result_df = components.strong_components(
        frame(spark, EDGE_SCHEMA, bidirectional_pairs(200))
    )
    assert_rows(result_df, [(node, node & ~1, 2) for node in range(200)])
    assert partitions[0] >= 2 * 400 / ROWS_PER_TASK


def test_weak_components_partition_count_scales_with_edges(spark, partitions):
    result_df = components.weak_components(
        frame(spark, EDGE_SCHEMA, bidirectional_pairs(200))
    )
    assert_rows(result_df, [(node, node & ~1, 2) for node in range(200)])
    assert partitions[0] >= 400 / ROWS_PER_TASK


def test_strong_components_intermediate_writes_have_bounded_task_size(spark, written):
    result_df = components.strong_components(
        frame(spark, EDGE_SCHEMA, 2 * bidirectional_pairs(300))
    )
    assert_rows(result_df, [(node, node & ~1, 2) for node in range(300)])
    assert max(written) <= 2 * ROWS_PER_TASK


def test_joining_endpoint_values_to_edges_has_bounded_task_size(spark, written):
    graph = layout.Graph(
        frame(spark, EDGE_SCHEMA, bidirectional_pairs(300)).repartition(8)
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_graph = layout.Graph(
            graph.with_end_values(graph.nodes.drop("in_degree"))
        )
    result_df = joined_graph.edges.select(
        "src", "dst", "src_out_degree", "dst_out_degree"
    )
    assert_rows(result_df, [(*link, 1, 1) for link in bidirectional_pairs(300)])
    assert max(written) <= 2 * ROWS_PER_TASK


def test_weak_components_intermediate_writes_have_bounded_task_size(spark, written):
    result_df = components.weak_components(
        frame(spark, EDGE_SCHEMA, bidirectional_pairs(300))
    )
    assert_rows(result_df, [(node, node & ~1, 2) for node in range(300)])
    assert max(written) <= 2 * ROWS_PER_TASK
