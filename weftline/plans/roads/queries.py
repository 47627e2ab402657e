"""Road network routing queries. Single-source queries start at the depot with the smallest id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftline.incremental.network import RoadNetwork
from weftline.incremental.routes import ResumableSearch, RouteTable
from weftline.jobs import graph as jobs
from weftline.jobs.loading import load_roads
from weftline.operators.graph import backbone, detours, edges, failures, routing
from weftline.plans.inputs import new_output_path, run_on_text_files
from weftline.sources.tables import read_table


def _read_road_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "road_edges")


def _read_depots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "depots").select(F.col("node_id").alias("node"))


def _get_main_depot(spark: SparkSession, data_dir: str) -> int | None:
    return _read_depots(spark, data_dir).agg(F.min("node")).first()[0]


def shortest_paths_resumed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest paths by interrupting a search and resuming it from its checkpoint."""
    path = new_output_path(spark)
    interrupted_search = ResumableSearch(spark, path)
    roads = _read_road_edges(spark, data_dir)
    source = _get_main_depot(spark, data_dir)
    interrupted_search.begin(roads, source)
    # One iteration leaves the search unfinished, unless the source has no valid outgoing edges.
    is_outgoing = (F.col("src") == F.lit(source)) & (F.col("src") != F.col("dst"))
    if not roads.where(is_outgoing & edges.is_valid_edge()).isEmpty():
        interrupted_search.run(max_steps=1)

    resumed_search = ResumableSearch(spark, path)
    resumed_search.run()
    return resumed_search.routes()


def load_road_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw weighted edge list into a table and return each line's load status."""
    return load_roads(read_table(spark, data_dir, "road_lines"), new_output_path(spark))


def weighted_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sorted adjacency list of each node's outgoing edges and their weights."""
    return edges.weighted_adjacency(_read_road_edges(spark, data_dir))


def nearest_depot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the depot with the shortest path to each node."""
    return routing.nearest_depot(
        _read_road_edges(spark, data_dir), _read_depots(spark, data_dir)
    )


def depot_distance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path distance between every ordered pair of depots."""
    return routing.distance_matrix(
        _read_road_edges(spark, data_dir), _read_depots(spark, data_dir)
    )


def depot_service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of the network each depot can reach within each of four cost budgets."""
    budgets = [15, 30, 60, 120]
    return routing.service_areas(
        _read_road_edges(spark, data_dir), _read_depots(spark, data_dir), budgets
    )


def requested_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest path from each request's depot to its pickup."""
    requests = read_table(spark, data_dir, "route_requests")
    return routing.requested_routes(_read_road_edges(spark, data_dir), requests)


def landmark_trip_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an upper bound on each trip's cost from its shortest path through a depot."""
    requests = read_table(spark, data_dir, "route_requests")
    return routing.landmark_estimates(
        _read_road_edges(spark, data_dir), _read_depots(spark, data_dir), requests
    )


def alternative_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each node's second-shortest path from the main depot and its worst-case road closure."""
    return detours.alternative_routes(
        _read_road_edges(spark, data_dir), _get_main_depot(spark, data_dir)
    )


def road_backbone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum spanning forest of the road network."""
    return backbone.minimum_spanning_forest(_read_road_edges(spark, data_dir))


def simplify_road_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return one shortcut edge per chain between junctions. Depots count as junctions."""
    output_path = new_output_path(spark)
    jobs.store_shortcuts(
        _read_road_edges(spark, data_dir), _read_depots(spark, data_dir), output_path
    )
    return spark.read.parquet(output_path)


def road_failure_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bridges and articulation points, and how much of the network each one disconnects."""
    return failures.failure_points(_read_road_edges(spark, data_dir))


def merge_road_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed's inserts, updates and deletes into the stored road network."""
    network = RoadNetwork(spark, new_output_path(spark))
    network.create(_read_road_edges(spark, data_dir))
    network.merge(read_table(spark, data_dir, "road_changes"))
    return network.edges()


def refresh_shortest_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored distances from the main depot before and after the road changes."""
    route_table = RouteTable(
        spark, new_output_path(spark), _get_main_depot(spark, data_dir)
    )
    route_table.refresh(_read_road_edges(spark, data_dir))
    before = route_table.distances().toDF("node", "old_dist")
    route_table.refresh(merge_road_changes(spark, data_dir))
    after = route_table.distances().toDF("node", "new_dist")
    return before.join(after, "node", "full")
