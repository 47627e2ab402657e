"""Tests for the spanning forests used to find single points of failure."""

from itertools import pairwise

from tests.build import EDGE_SCHEMA, frame
from tests.compare import assert_rows
from weftline.operators.graph import failures
from weftline.operators.graph.edges import symmetric_links
from weftline.operators.graph.layout import Graph


def test_builds_tree_from_highest_degree_node_in_one_traversal(spark, steps):
    branches = [[7, *range(start, start + 14)] for start in range(100, 2_100, 100)]
    edges = [edge for branch in branches for edge in pairwise(branch)]
    forest_df = failures._build_rooted_forest(
        Graph(symmetric_links(frame(spark, EDGE_SCHEMA, edges))), level=0
    )
    assert_rows(forest_df, [(7, None), *((node, parent) for parent, node in edges)])
    assert sum(steps) <= failures.STEPS_PER_LEVEL
