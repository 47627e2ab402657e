"""Reporting jobs for edge lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftline.functions.text import array_to_string
from weftline.jobs.intake import records_of
from weftline.operators.graph import paths
from weftline.operators.graph.chains import shortcut_edges
from weftline.operators.graph.edges import reverse_adjacency
from weftline.operators.graph.failures import failure_points
from weftline.operators.graph.routing import format_routes
from weftline.operators.lists import collect_list_segments
from weftline.sources.lines import parse_edges, parse_weighted_edges
from weftline.sources.reports import write_sorted
from weftline.sources.scratch import scratch_scope


def reverse_graph(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    strict: bool = False,
    split_lists: bool = False,
) -> None:
    """Write the reverse adjacency list (each node's in-neighbors) of a tab-separated edge list.

    The output is ``node<TAB>n1,n2,...`` lines, with nodes and neighbors in numeric order. A line
    is limited to 2 GB; with ``split_lists``, long lists are split across multiple lines.
    """
    with records_of(spark, input_path, parse_edges, output_path, strict) as edges:
        if split_lists:
            adjacency = collect_list_segments(edges, "dst", "src").toDF(
                "node", "segment", "neighbors"
            )
        else:
            adjacency = reverse_adjacency(edges)
        sort_cols = adjacency.drop("neighbors").columns
        write_sorted(
            adjacency,
            output_path,
            ["node", array_to_string("neighbors", ",")],
            sort_cols,
        )


def shortest_paths(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    source: int,
    *,
    strict: bool = False,
    many_files: bool = False,
) -> None:
    """Write the shortest path from ``source`` to every reachable node.

    The input is ``edge_id src dst weight`` lines, and the output is one file of
    ``node<TAB>distance<TAB>source->...->node`` lines in numeric node order. With ``many_files``,
    the part files are left unmerged, and rows are globally sorted across them.
    """
    with records_of(
        spark, input_path, parse_weighted_edges, output_path, strict
    ) as edges:
        report = format_routes(paths.shortest_paths(edges, source))
        write_sorted(
            report, output_path, report.columns, ["node"], single_file=not many_files
        )


def simplify_roads(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    keep: Sequence[int] = (),
    *,
    strict: bool = False,
) -> None:
    """Write a contracted network that preserves distances between junctions and ``keep`` nodes.

    The input is ``edge_id src dst weight`` lines. The output is a Parquet table with one weighted
    shortcut edge per chain between two junctions, along with the route it replaces.
    """
    keep_nodes = spark.range(1).select(
        F.explode(F.lit(list(keep)).cast("array<long>")).alias("node")
    )
    with records_of(
        spark, input_path, parse_weighted_edges, output_path, strict
    ) as edges:
        store_shortcuts(edges, keep_nodes, output_path)


def store_shortcuts(edges: DataFrame, keep_nodes: DataFrame, output_path: str) -> None:
    """Like ``simplify_roads``, but take the edges and the nodes to keep as DataFrames."""
    with scratch_scope(edges.sparkSession):
        shortcut_edges(edges, keep_nodes).write.parquet(output_path)


def audit_roads(
    spark: SparkSession, input_path: str, output_path: str, *, strict: bool = False
) -> None:
    """Write a Parquet table of a road network's bridges and articulation points.

    The input is ``edge_id src dst weight`` lines.
    """
    with records_of(
        spark, input_path, parse_weighted_edges, output_path, strict
    ) as edges:
        failure_points(edges).write.parquet(output_path)
