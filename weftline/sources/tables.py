"""Schemas and a reader for the Parquet input tables of the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "corpus_lines": (
        "line_id long, article_id long, genre string, text string, written_at timestamp_ntz"
    ),
    "link_lines": "line_id long, line string",
    "road_lines": "line_id long, line string",
    "set_lines": "line_id long, line string",
    "link_edges": "src long, dst long, seen_at timestamp_ntz",
    "road_edges": "edge_id string, src long, dst long, weight double",
    "road_changes": (
        "change_id long, edge_id string, removed boolean, src long, dst long, weight double, "
        "changed_at timestamp_ntz"
    ),
    "depots": "node_id long, depot_name string",
    "route_requests": "request_id long, depot long, pickup long, dropoff long",
    "set_records": "set_id long, elements array<string>",
    "set_changes": (
        "change_id long, set_id long, removed boolean, elements array<string>, "
        "changed_at timestamp_ntz"
    ),
    "pair_reports": "id1 long, id2 long, score double, is_match boolean",
    "benchmark": "item_id long, text string",
    "lineitem": "l_orderkey long, l_partkey long",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
