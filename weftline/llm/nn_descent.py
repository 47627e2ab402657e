"""Builds a nearest-neighbor graph by NN-descent (Dong, Charikar and Li, 2011).

A neighbor of a neighbor is likely to be a neighbor. In each iteration, a join gathers the vectors
of every node's *neighborhood* (the ``circle`` column): its neighbors and its nearest reverse
neighbors. The members of a neighborhood are compared pairwise, and a second join merges the results
into their neighbor lists. Neighborhood size is capped, so hub nodes cause no skew. Similarity is
the inner product.

Three optimizations reduce shuffle volume. Vectors are quantized to one byte per component. The
neighborhoods of nodes with similar directions share a block, so each vector is sent to few blocks.
Neighborhoods without new members are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftline.functions.numbers import integer_divide
from weftline.llm.arrays import positions_within_groups, find_runs, flatten_list_array
from weftline.llm.batches import Columns, map_batches, map_groups
from weftline.llm.corpus import join_stored, store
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
from weftline.operators.ranking import global_rank, top_per_group

# Number of random neighborhoods per node used to initialize the neighbor lists.
RANDOM_NEIGHBORHOODS = 3

# Number of initial random neighbors that each node keeps as links to connect separate clusters.
SHORTCUTS = 4

# Approximate number of pairs compared per batch in the local join.
_PAIRS_PER_BATCH = 2**18

# Number of random hyperplanes in the LSH signature that nodes are sorted by.
_N_HYPERPLANES = 48

_MEMBERS_TYPE = "array<struct<member: long, fresh: boolean>>"


@dataclass(frozen=True)
class NeighborGraph:
    """A nearest-neighbor index over all valid rows.

    Identical vectors share a node, and nodes are numbered in order of their minimum id.
    ``members`` is ``(id, node)``, ``nodes`` is ``(node, vector, digest)``, and ``links`` is
    ``(node, links)``. All three are read from shared storage.
    """

    members: DataFrame
    nodes: DataFrame
    links: DataFrame
    n_nodes: int
    blocks: BlockLayout


def build_graph(
    rows: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    *,
    degree: int = 32,
    tolerance: float = 0.05,
) -> NeighborGraph:
    """Find the approximate ``degree`` nearest neighbors of every distinct vector.

    Stops when an iteration replaces at most a ``tolerance`` fraction of all neighbor list entries.
    Rows with a null id are skipped, as are vectors that are null, empty or zero, or that contain a
    null or non-finite component. Shorter vectors are zero-padded. Duplicate rows count once, and
    other columns are ignored. The result is deterministic.
    """
    if degree < 1 or tolerance < 0:
        raise ValueError("degree must be positive, and tolerance must not be negative")
    vectors = select_valid_vectors(rows, id_column, vector_column)
    distinct_vectors = vectors.groupBy("digest").agg(
        *(F.min(c).alias(c) for c in ("id", "vector"))
    )
    nodes = store(
        global_rank(distinct_vectors, ["id", "digest"], "node").drop("id"),
        width=F.max(F.size("vector")),
    )
    node_ids = store(nodes.frame.drop("vector"))
    members = join_stored(vectors, node_ids, "digest", by=["id"])
    members = store(members.select("id", "node").distinct())
    node_ids.discard()
    blocks = plan_blocks(nodes, nodes.metrics["width"] or 0, 3 * degree)

    def run_iteration(neighbor_lists: DataFrame, circles: DataFrame, per_circle: int):
        candidates = _compare_within_neighborhoods(
            circles, neighbor_lists, blocks, degree, per_circle
        )
        return merge_candidates(neighbor_lists, candidates, blocks, degree)

    empty_lists = init_neighbor_lists(
        _quantize_vectors(nodes.frame, nodes.rows, blocks)
    )
    initial_lists = neighbor_lists = run_iteration(
        empty_lists,
        _random_neighborhoods(empty_lists, nodes.rows, 2 * degree, blocks),
        degree,
    )
    while neighbor_lists.metrics["n_fresh"] > tolerance * degree * nodes.rows:
        previous_lists = neighbor_lists
        changed = _build_neighborhoods(neighbor_lists.frame, degree).where(
            F.array_contains("members.fresh", True)
        )
        memberships = changed.select("circle", "block", F.inline("members"))
        neighbor_lists = run_iteration(
            neighbor_lists.frame, memberships, math.ceil(degree / 4)
        )
        if previous_lists is not initial_lists:
            previous_lists.discard()

    shortcuts = initial_lists.frame.select("owner", F.slice("neighbors", 1, SHORTCUTS))
    links = _build_neighborhoods(neighbor_lists.frame, degree).join(
        shortcuts.toDF("circle", "shortcuts"), "circle"
    )
    links = links.select("circle", F.array_union("members.member", "shortcuts"))
    links = store(links.toDF("node", "links"))
    initial_lists.discard()
    neighbor_lists.discard()
    return NeighborGraph(members.frame, nodes.frame, links.frame, nodes.rows, blocks)


def _quantize_vectors(nodes: DataFrame, n_nodes: int, blocks: BlockLayout) -> DataFrame:
    """Return ``(owner, vector)``, where ``vector`` holds int8 ``codes``, ``scale`` and ``block``.

    ``scale * codes`` approximates the original vector. Blocks are equal-sized ranges of the nodes
    sorted by their random hyperplane signature.
    """

    def quantize_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        matrix = blocks.matrix(batch["vector"]).astype(np.float64)
        max_abs = np.abs(matrix).max(axis=1)
        codes = np.rint(matrix / max_abs[:, None] * 127)
        hyperplanes = np.random.RandomState(0).randint(
            -99, 100, size=(blocks.width, _N_HYPERPLANES)
        )
        yield {
            "owner": batch["node"],
            "codes": [row.tobytes() for row in codes.astype(np.int8)],
            "scale": max_abs / 127,
            "sides": (codes @ hyperplanes > 0) @ (1 << np.arange(_N_HYPERPLANES)),
        }

    quantized = map_batches(
        nodes, quantize_batch, "owner long, codes binary, scale double, sides long"
    )
    block = (
        integer_divide(F.col("place"), F.lit(n_nodes // blocks.count + 1))
        .cast("int")
        .alias("block")
    )
    ranked = global_rank(quantized, ["sides", "owner"], "place")
    return ranked.select("owner", F.struct("codes", "scale", block).alias("vector"))


def _random_neighborhoods(
    neighbor_lists: DataFrame, n_nodes: int, size: int, blocks: BlockLayout
) -> DataFrame:
    n_neighborhoods = max(math.ceil(n_nodes / size), 1)
    neighborhood_ids = [
        F.pmod(F.xxhash64("owner", F.lit(seed)), F.lit(n_neighborhoods))
        + seed * n_neighborhoods
        for seed in range(RANDOM_NEIGHBORHOODS)
    ]
    memberships = neighbor_lists.select(
        F.explode(F.array(*neighborhood_ids)), "owner", F.lit(True)
    )
    return memberships.toDF("circle", "member", "fresh").withColumn(
        "block", blocks.of("circle")
    )


def _build_neighborhoods(neighbor_lists: DataFrame, degree: int) -> DataFrame:
    """Return ``(circle, block, members)``: each node's neighbors and nearest reverse neighbors."""
    edges = neighbor_lists.select(
        "owner", F.inline(F.arrays_zip("neighbors", "scores", "fresh"))
    )
    top_incoming_edges = top_per_group(
        edges, ["neighbors"], [F.desc("scores"), "owner"], degree
    )
    reverse_neighbors = top_incoming_edges.groupBy("neighbors").agg(
        F.collect_list(F.struct("owner", "fresh"))
    )
    reverse_members = F.coalesce(
        F.col("listers").cast(_MEMBERS_TYPE), F.array().cast(_MEMBERS_TYPE)
    )
    members = F.concat(
        F.arrays_zip("neighbors", "fresh").cast(_MEMBERS_TYPE), reverse_members
    )
    joined = neighbor_lists.join(
        reverse_neighbors.toDF("owner", "listers"), "owner", "left"
    )
    return joined.select("owner", "vector.block", members).toDF(
        "circle", "block", "members"
    )


def _visits(circles: DataFrame) -> DataFrame:
    """Group neighborhood memberships by node and block, returning ``(owner, block, seats)``."""
    memberships = F.collect_list(
        2 * F.col("circle") + (~F.col("fresh")).cast("int")
    ).alias("seats")
    members = circles.withColumnRenamed("member", "owner").repartition("owner")
    return members.groupBy("owner", "block").agg(memberships)


def _compare_within_neighborhoods(
    circles: DataFrame,
    neighbor_lists: DataFrame,
    blocks: BlockLayout,
    degree: int,
    per_circle: int,
) -> DataFrame:
    """Generate neighbor candidates from ``(circle, block, member, fresh)`` rows.

    Each quantized vector is shuffled once to each block that needs it.
    """
    quantized = neighbor_lists.select(
        "owner", "vector.codes", "vector.scale", admission_threshold(degree)
    )
    visits = _visits(circles).join(quantized, "owner")
    compare = partial(_local_join, degree, per_circle)
    return map_groups(blocks.deal(visits, "block"), compare, CANDIDATES_SCHEMA)


def _build_member_matrix(visits: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each neighborhood's member row indices, padded with -1, and a mask of new members.

    Each value in ``seats`` encodes a membership as twice the neighborhood id, plus 1 if the member
    was already compared in that neighborhood.
    """
    memberships, rows = flatten_list_array(visits["seats"])
    memberships = np.sort(
        (memberships >> 1) * 2 * len(visits) + 2 * rows + (memberships & 1)
    )
    memberships = memberships[find_runs(memberships >> 1)[0]]
    neighborhood_ids, rows = np.divmod(memberships >> 1, len(visits))
    _, sizes = find_runs(neighborhood_ids)
    indices = np.repeat(np.arange(len(sizes)), sizes), positions_within_groups(sizes)
    members = np.full((len(sizes), sizes.max()), -1)
    is_new = np.zeros(members.shape, dtype=bool)
    members[indices], is_new[indices] = rows, memberships & 1 == 0
    return members, is_new


def _local_join(degree: int, per_circle: int, visits: pa.Table) -> Columns:
    """Compare the members of each neighborhood pairwise and return neighbor candidates.

    Each member gets its top ``per_circle`` candidates per neighborhood, among those that meet its
    admission threshold.
    """
    visits = visits.sort_by("owner")
    owners, thresholds, scales = (
        np.asarray(visits[name]) for name in ("owner", "bar", "scale")
    )
    codes = np.frombuffer(b"".join(np.asarray(visits["codes"])), np.int8).reshape(
        len(visits), -1
    )
    members, is_new = _build_member_matrix(visits)
    max_members = members.shape[1]
    batch_size = max(_PAIRS_PER_BATCH // max_members**2, 1)
    candidates = []
    for start in range(0, len(members), batch_size):
        rows = members[start : start + batch_size]
        batch_is_new = is_new[start : start + batch_size]
        vectors = codes[rows].astype(np.float64)
        batch_scales = scales[rows]
        scores = vectors @ vectors.transpose(0, 2, 1)
        scores *= batch_scales[:, :, None]
        scores *= batch_scales[:, None, :]
        is_candidate = (scores >= thresholds[rows][:, :, None]) & (
            batch_is_new[:, :, None] | batch_is_new[:, None, :]
        )
        is_candidate &= (
            (rows[:, :, None] >= 0)
            & (rows[:, None, :] >= 0)
            & ~np.eye(max_members, dtype=bool)
        )

        over_limit = np.nonzero(is_candidate.sum(axis=2) > per_circle)
        if len(over_limit[0]):
            masked_scores = np.where(
                is_candidate[over_limit], scores[over_limit], -np.inf
            )
            pruned = np.argpartition(masked_scores, -per_circle, axis=1)[
                :, :-per_circle
            ]
            is_candidate[over_limit[0][:, None], over_limit[1][:, None], pruned] = False
        neighborhood, src, dst = np.nonzero(is_candidate)
        candidates.append(
            (
                rows[neighborhood, src],
                owners[rows[neighborhood, dst]],
                scores[is_candidate],
            )
        )
    return to_candidates(
        owners, *map(np.concatenate, zip(*candidates, strict=True)), degree
    )
