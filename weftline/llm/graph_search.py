"""Greedy beam search over a ``NeighborGraph``, batched across a table of queries.

Each query keeps a beam of the nearest nodes found so far. Each iteration follows the edges of the
nodes newly added to the beam and routes the query to the blocks containing their target nodes. The
search converges when no beam gains a node. Each task loads at most one block of the graph.

Recall at a fixed beam width drops as the graph grows, so it is measured against brute-force search
on a sample of the queries, and the beam is widened until recall reaches the target.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftline.functions.numbers import integer_divide
from weftline.llm.arrays import build_list_array, find_runs, flatten_list_array
from weftline.llm.batches import Columns, map_batches, map_cogroups, pieces
from weftline.llm.corpus import store
from weftline.llm.lines import index_range
from weftline.llm.neighbor_lists import (
    CANDIDATES_SCHEMA,
    BlockLayout,
    to_candidates,
    plan_blocks,
    init_neighbor_lists,
    admission_threshold,
    merge_candidates,
    select_valid_vectors,
)
from weftline.llm.nn_descent import NeighborGraph
from weftline.llm.recall import measure_recall
from weftline.operators.ranking import global_rank, top_per_group
from weftline.operators.skew import HotKeys, skew_join
from weftline.settings import HOT_KEY_THRESHOLD
from weftline.sources.scratch import MaterializedTable

# Initial number of evenly spaced entry nodes. It doubles whenever the beam width doubles.
ENTRY_NODES = 64

# Queries that would need a wider beam than this fall back to brute-force search over all blocks.
MAX_BEAM_WIDTH = 2**14

# When estimating block load, this many requested nodes or vector components count as one row.
_VALUES_PER_ROW = 64


def nearest_neighbors(
    graph: NeighborGraph,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    *,
    beam_width: int = 192,
    min_recall: float = 0.92,
    n_probes: int = 256,
    skip_own_id: bool = False,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's approximate ``k`` nearest rows.

    ``score`` is the exact inner product in double precision, ``rank`` is 1-based, and ties go to
    the smaller id. ``skip_own_id`` excludes the row with the query's own id. If a query's vector is
    in the graph, that node is used as an additional entry point.

    Recall over distinct vectors is measured on a sample of ``n_probes`` queries. While it is below
    ``min_recall``, the beam width is doubled and the search resumes from the current beams. If the
    width would exceed ``MAX_BEAM_WIDTH``, the graph no longer helps and exact search is used.

    Queries are validated like the input of ``build_graph``, and invalid ones produce no rows. If
    the graph has fewer than ``k`` rows, all are returned. Queries with the same id share one result.
    """
    if min(k, beam_width, n_probes) < 1 or not 0 <= min_recall <= 1:
        raise ValueError(
            "k, beam_width and n_probes must be positive, and min_recall from 0 to 1"
        )
    query_table = select_valid_vectors(queries, id_column, vector_column)
    query_table = store(global_rank(query_table, ["id", "digest"], "owner"))

    width = max(beam_width, k + 1)
    n_entries = ENTRY_NODES
    beams = _beam_search(graph, query_table, width, n_entries)
    while n_entries < graph.n_nodes:
        if measure_recall(graph, beams.frame, k + skip_own_id, n_probes) >= min_recall:
            break
        if 2 * width > MAX_BEAM_WIDTH:
            beams.discard()
            beams = _exact_search(graph, query_table, k + 1)
            break
        width, n_entries = 2 * width, 2 * n_entries
        previous_beams = beams
        beams = _beam_search(graph, query_table, width, n_entries, beams)
        previous_beams.discard()

    results = beams.frame.join(
        query_table.frame.select("owner", F.col("id").alias("query_id")), "owner"
    )
    return _select_top_k(results, graph, k, skip_own_id)


def _beam_search(
    graph: NeighborGraph,
    query_table: MaterializedTable,
    width: int,
    n_entries: int,
    initial_beams: MaterializedTable | None = None,
) -> MaterializedTable:
    """Search until convergence and return the beams as neighbor lists of up to ``width`` nodes.

    If given, ``initial_beams`` from a narrower search are used as a warm start. Their nodes are
    expanded again, since previously rejected neighbors may fit in the wider beam.
    """
    blocks = plan_blocks(query_table, graph.blocks.width, 3 * width)
    n_nodes = F.lit(graph.n_nodes).cast("long")
    entry_count = F.lit(n_entries)
    spaced_nodes = F.transform(
        index_range(entry_count),
        lambda index: integer_divide(index * n_nodes, entry_count),
    )
    entry_nodes = F.filter(F.array_distinct(spaced_nodes), lambda node: node < n_nodes)
    query_nodes = skew_join(
        query_table.frame, graph.nodes.drop("vector"), "digest", "left", by=["owner"]
    )
    next_nodes = query_nodes.select(
        "owner", F.array_compact(F.array_append(entry_nodes, F.col("node")))
    )

    beams = init_neighbor_lists(query_table.frame)
    beam_table = None
    if initial_beams:
        beams = initial_beams.frame
        expanded = _expand_neighbors(initial_beams, F.col("neighbors"), graph)
        next_nodes = _merge_links(next_nodes.union(expanded).toDF("owner", "links"))
    new_nodes = F.filter("neighbors", lambda _, index: F.col("fresh")[index])
    while beam_table is None or beam_table.metrics["n_fresh"]:
        requests = _build_score_requests(
            beams, next_nodes.toDF("owner", "ahead"), graph.blocks, width
        )
        requests = store(
            requests, largest=_max_block_load(graph.blocks, query_table.rows)
        )
        candidates = _score_requests(requests, graph, width)
        previous_table = beam_table
        beam_table = merge_candidates(beams, candidates, blocks, width)
        for table in filter(None, (requests, previous_table)):
            table.discard()
        beams = beam_table.frame
        if beam_table.metrics["n_fresh"]:
            next_nodes = _expand_neighbors(beam_table, new_nodes, graph)
    return beam_table


def _exact_search(
    graph: NeighborGraph, query_table: MaterializedTable, width: int
) -> MaterializedTable:
    """Compute exact beams by brute force, cogrouping each query block with each graph block."""
    blocks = graph.blocks
    query_blocks = plan_blocks(query_table, graph.blocks.width, 3 * width)

    def select_top_candidates(held: pa.Table, queries: pa.Table) -> Columns:
        held, results = held.sort_by("node"), []
        node_vectors = blocks.matrix(held["vector"]).astype(np.float64)
        for chunk in pieces(np.full(len(queries), len(held))):
            scores = blocks.matrix(queries["vector"][chunk]) @ node_vectors.T
            top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :width]
            results.append(
                (
                    np.asarray(held["node"])[top_indices],
                    np.take_along_axis(scores, top_indices, 1),
                )
            )
        nodes, scores = map(np.concatenate, zip(*results, strict=True))
        rows = np.arange(len(queries)).repeat(nodes.shape[1])
        return to_candidates(
            np.asarray(queries["owner"]), rows, nodes.ravel(), scores.ravel(), width
        )

    block_ids, query_block_ids = (
        F.explode(index_range(F.lit(layout.count))) for layout in (blocks, query_blocks)
    )
    nodes = graph.nodes.select(
        "node", "vector", blocks.of("node"), query_block_ids.alias("share")
    )
    queries = query_table.frame.select("owner", "vector", block_ids.alias("block"))
    queries = queries.withColumn("share", query_blocks.of("owner"))
    group_keys = ["block", "share"]
    candidates = map_cogroups(
        nodes.groupBy(*group_keys),
        queries.groupBy(*group_keys),
        select_top_candidates,
        CANDIDATES_SCHEMA,
    )
    return merge_candidates(
        init_neighbor_lists(query_table.frame), candidates, query_blocks, width
    )


def _expand_neighbors(
    beams: MaterializedTable, nodes: Column, graph: NeighborGraph
) -> DataFrame:
    """Return ``(owner, ahead)``: the graph neighbors of the selected ``nodes`` of each beam.

    A node appears at most once per beam, so hot key detection is skipped unless the number of
    beams exceeds the hot key threshold.
    """
    frontier = beams.frame.select("owner", F.explode(nodes).alias("node"))
    may_be_skewed = beams.rows > HOT_KEY_THRESHOLD.of(frontier.sparkSession)
    hot_nodes = HotKeys.find(frontier, "node") if may_be_skewed else HotKeys()
    return _merge_links(hot_nodes.join(frontier, graph.links, "node", by=["owner"]))


def _merge_links(links: DataFrame) -> DataFrame:
    return links.groupBy("owner").agg(F.flatten(F.collect_list("links")))


def _build_score_requests(
    beams: DataFrame, next_nodes: DataFrame, blocks: BlockLayout, width: int
) -> DataFrame:
    """Return ``(block, owner, vector, bar, nodes)``: the nodes to score per query and block."""

    def split_by_block(batch: pa.RecordBatch) -> Iterator[Columns]:
        for chunk in pieces(np.asarray(pc.list_value_length(batch["nodes"]))):
            nodes, rows = flatten_list_array(batch["nodes"][chunk])
            request_keys = rows * blocks.count + nodes % blocks.count
            order = np.argsort(request_keys, kind="stable")
            starts, sizes = find_runs(request_keys[order])
            rows, block_ids = np.divmod(request_keys[order[starts]], blocks.count)
            query_columns = {
                name: batch[name][chunk].take(rows)
                for name in ("owner", "vector", "bar")
            }
            yield {
                "block": block_ids,
                "nodes": build_list_array(nodes[order], sizes),
                **query_columns,
            }

    nodes_to_score = F.array_except("ahead", "neighbors").alias("nodes")
    vector_type = beams.schema["vector"].dataType.simpleString()
    return map_batches(
        beams.join(next_nodes, "owner").select(
            "owner", "vector", admission_threshold(width), nodes_to_score
        ),
        split_by_block,
        f"block int, owner long, vector {vector_type}, bar double, nodes array<long>",
    )


def _request_load(blocks: BlockLayout) -> Column:
    return (F.size("nodes") + blocks.width) / _VALUES_PER_ROW


def _max_block_load(blocks: BlockLayout, n_queries: int) -> Column:
    """Aggregate an upper bound on any block's load, given at most one request per query and block."""
    return F.least(
        F.sum(_request_load(blocks)), n_queries * F.max(_request_load(blocks))
    )


def _score_requests(
    requests: MaterializedTable, graph: NeighborGraph, width: int
) -> DataFrame:
    """Score ``requests`` and return the candidates. Hot blocks are salted to spread their load."""
    blocks = graph.blocks
    block_loads = requests.frame.groupBy("block").agg(
        F.sum(_request_load(blocks)).alias("load")
    )
    hot_blocks = HotKeys.from_counts(
        replace(requests, frame=block_loads), "block", "load"
    )
    group_keys = ["block", *hot_blocks.slice_key]
    return map_cogroups(
        hot_blocks.copy(
            graph.nodes.select("node", "vector", blocks.of("node")), "block"
        ).groupBy(*group_keys),
        hot_blocks.spread(requests.frame, "block", by=["owner"]).groupBy(*group_keys),
        partial(_inner_products, blocks, width),
        CANDIDATES_SCHEMA,
    )


def _inner_products(
    blocks: BlockLayout, width: int, held: pa.Table, requests: pa.Table
) -> Columns:
    node_vectors = blocks.matrix(held.sort_by("node")["vector"]).astype(np.float64)
    query_vectors = blocks.matrix(requests["vector"]).astype(np.float64)
    nodes, rows = flatten_list_array(requests["nodes"])
    scores = np.empty(len(nodes))
    for chunk in pieces(np.full(len(nodes), 16 * blocks.width)):
        pairs = query_vectors[rows[chunk]], node_vectors[nodes[chunk] // blocks.count]
        scores[chunk] = np.einsum("ij,ij->i", *pairs)
    admitted = scores >= np.asarray(requests["bar"])[rows]
    return to_candidates(
        np.asarray(requests["owner"]),
        rows[admitted],
        nodes[admitted],
        scores[admitted],
        width,
    )


def _select_top_k(
    beams: DataFrame, graph: NeighborGraph, k: int, skip_own_id: bool
) -> DataFrame:
    """Return the top ``k`` rows per query.

    Only the top ``k + 1`` nodes per beam and the ``k + 1`` smallest ids per node can qualify.
    """
    top_neighbors = F.slice(F.arrays_zip("neighbors", "scores"), 1, k + 1)
    nodes = beams.select("query_id", F.inline(top_neighbors).alias("node", "score"))
    smallest_ids = top_per_group(graph.members, ["node"], ["id"], k + 1).select(
        "node", "id"
    )
    matches = skew_join(nodes, smallest_ids, "node", by=["query_id"])
    if skip_own_id:
        matches = matches.where(F.col("id") != F.col("query_id"))
    matches = matches.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    ranked = top_per_group(matches, ["query_id"], [F.desc("score"), "id"], k)
    ranked = ranked.withColumnsRenamed({"place": "rank", "id": "vec_id"})
    return ranked.select("query_id", "rank", "vec_id", "score")
