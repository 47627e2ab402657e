"""Link graph queries: adjacency, connectivity and centrality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftline.incremental.components import Components
from weftline.incremental.inlinks import InlinkLists
from weftline.jobs.graph import reverse_graph
from weftline.jobs.loading import load_links
from weftline.operators.graph import components, edges, links
from weftline.operators.graph.cores import core_numbers
from weftline.operators.similarity.joins import membership_join
from weftline.operators.similarity.measures import Jaccard
from weftline.plans.inputs import split_loads_by_day, new_output_path, run_on_text_files
from weftline.sources.tables import read_table
from weftline.streaming.links import NewInlinksStream
from weftline.streaming.replay import replay_as_stream


def _read_link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "link_edges")


def load_link_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw edge list into a table and report the outcome of each line."""
    return load_links(read_table(spark, data_dir, "link_lines"), new_output_path(spark))


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each node's incoming links, outgoing links and distinct neighbors."""
    return edges.node_degrees(_read_link_edges(spark, data_dir))


def mutual_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of nodes that link to each other."""
    return edges.mutual_links(_read_link_edges(spark, data_dir))


def similar_nodes_by_inlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find related pages whose inlink sets have Jaccard similarity >= 0.5 and overlap >= 2."""
    inlinks = (
        _read_link_edges(spark, data_dir).select("dst", "src").toDF("id", "element")
    )
    pairs = membership_join(inlinks, Jaccard(0.5, min_overlap=2))
    return pairs.toDF("node1", "node2", "n_shared", "similarity")


def link_neighbor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the common neighbors of each link's endpoints, to separate strong ties from bridges."""
    return links.neighbor_overlap(_read_link_edges(spark, data_dir))


def link_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute local clustering coefficients, which distinguish hubs from community members."""
    return links.clustering_coefficients(_read_link_edges(spark, data_dir))


def link_hop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's shortest hop distance from and to the node with the smallest id."""
    return links.hop_distances(_read_link_edges(spark, data_dir))


def link_weak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components of the graph."""
    return components.weak_components(_read_link_edges(spark, data_dir))


def link_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components of the graph."""
    return components.strong_components(_read_link_edges(spark, data_dir))


def link_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's k-core number, along with its neighbor count."""
    return core_numbers(_read_link_edges(spark, data_dir))


def link_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's PageRank over ten iterations."""
    return links.pagerank(_read_link_edges(spark, data_dir), iterations=10)


def approx_reach_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of nodes within three hops of each node."""
    return links.approx_reach_counts(_read_link_edges(spark, data_dir), max_hops=3)


def merge_reverse_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored reverse adjacency lists after merging links in three incremental loads."""
    store = InlinkLists(spark, new_output_path(spark))
    for load_name, load_df in split_loads_by_day(
        _read_link_edges(spark, data_dir), "seen_at", n_loads=3
    ):
        store.add(load_df, load_name)
    return store.read()


def refresh_link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored components before 4 March 2024 and after three loads of the later links."""
    link_events = _read_link_edges(spark, data_dir)
    is_incremental = (
        F.col("seen_at") >= F.lit("2024-03-04").cast("timestamp_ntz")
    ).eqNullSafe(True)
    store = Components(spark, new_output_path(spark))
    store.add(link_events.where(~is_incremental), "old graph")
    before = store.read().select("node", F.col("component").alias("old_component"))
    for load_name, load_df in split_loads_by_day(
        link_events.where(is_incremental), "seen_at", n_loads=3
    ):
        store.add(load_df, load_name)
    after = store.read().toDF("node", "new_component", "new_size")
    return before.join(after, "node", "right")


def stream_new_inlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all link events as a stream and count each node's new and total inlinks per day."""
    return replay_as_stream(_read_link_edges(spark, data_dir), NewInlinksStream)
