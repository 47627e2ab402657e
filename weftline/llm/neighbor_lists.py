"""Top-k neighbor lists, updated iteratively by both graph construction and graph search.

A neighbor list table has ``owner``, its ``vector``, and three arrays sorted nearest first:
``neighbors``, their ``scores``, and ``fresh``, which flags entries added by the latest update.
*Candidate* tables have the same ``owner``, ``neighbors`` and ``scores`` columns, with any number of
rows per owner. Owners are numbered from 0 and assigned to blocks round-robin, so blocks are evenly
sized.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from weftline.functions.numbers import is_finite
from weftline.llm.arrays import (
    build_list_array,
    positions_within_groups,
    find_runs,
    flatten_list_array,
)
from weftline.llm.batches import Columns, map_cogroups
from weftline.llm.corpus import store
from weftline.settings import Setting
from weftline.sources.scratch import MaterializedTable

# Maximum number of vector components or neighbor list values per block. To keep all cores busy,
# blocks may be as small as MIN_BLOCK_VALUES.
BLOCK_VALUES = Setting("spark.weftline.vectorBlockValues", 2**19)
MIN_BLOCK_VALUES = 2**16

CANDIDATES_SCHEMA = "owner long, neighbors array<long>, scores array<double>"


@dataclass(frozen=True)
class BlockLayout:
    """A partitioning of owners into ``count`` blocks, with vectors read at dimension ``width``."""

    count: int
    width: int

    def of(self, owner: Column | str) -> Column:
        return F.pmod(owner, F.lit(self.count)).cast("int").alias("block")

    def deal(self, df: DataFrame, owner: Column | str = "owner") -> GroupedData:
        """Repartition and group ``df`` by the owner's block, with one block per task."""
        with_block = df.withColumn("block", self.of(owner))
        return with_block.repartitionById(self.count, "block").groupBy("block")

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return the vectors as matrix rows, truncated or zero-padded to ``width``."""
        values, rows = flatten_list_array(vectors)
        sizes = np.bincount(rows, minlength=len(vectors))
        if (sizes == self.width).all():
            return values.reshape(len(vectors), self.width)
        matrix = np.zeros(
            (len(vectors), max(self.width, sizes.max())), dtype=values.dtype
        )
        matrix[rows, positions_within_groups(sizes)] = values
        return matrix[:, : self.width]


def plan_blocks(
    owners: MaterializedTable, width: int, values_per_list: int
) -> BlockLayout:
    """Choose the number of blocks from the owner count, vector dimension and neighbor list size."""
    spark = owners.frame.sparkSession
    n_values = owners.rows * max(width, values_per_list)
    target_parallelism = min(
        2 * spark.sparkContext.defaultParallelism, n_values // MIN_BLOCK_VALUES
    )
    return BlockLayout(
        max(math.ceil(n_values / BLOCK_VALUES.of(spark)), target_parallelism, 1), width
    )


def select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return ``(id, vector, digest)`` for rows with a non-null id and a finite, nonzero vector."""
    df = df.select(F.col(id_column).cast("long"), vector_column).toDF("id", "vector")
    is_valid = F.forall("vector", is_finite) & F.exists(
        "vector", lambda value: value != 0
    )
    return df.where(F.col("id").isNotNull() & is_valid).withColumn(
        "digest", F.xxhash64("vector")
    )


def init_neighbor_lists(owners: DataFrame) -> DataFrame:
    element_types = {"neighbors": "long", "scores": "double", "fresh": "boolean"}
    empty_arrays = [
        F.array().cast(f"array<{dtype}>").alias(name)
        for name, dtype in element_types.items()
    ]
    return owners.select("owner", "vector", *empty_arrays)


def admission_threshold(k: int) -> Column:
    """Return the minimum score a candidate needs to enter a top-``k`` neighbor list."""
    return F.coalesce(F.get("scores", k - 1), F.lit(-math.inf)).alias("bar")


def top_k_indices(
    rows: np.ndarray, nodes: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each row's top ``k`` distinct nodes, by row and then descending score.

    Ties go to the smaller node id. If a node is repeated in a row, its first occurrence is used.
    """
    pair_keys = rows * (nodes.max(initial=0) + 1) + nodes
    order = np.argsort(pair_keys, kind="stable")
    order = order[find_runs(pair_keys[order])[0]]
    order = order[
        np.argsort(rows[order] - 1j * np.nan_to_num(scores[order]), kind="stable")
    ]
    return order[positions_within_groups(find_runs(rows[order])[1]) < k]


def to_candidates(
    owners: np.ndarray, rows: np.ndarray, nodes: np.ndarray, scores: np.ndarray, k: int
) -> Columns:
    """Return each row's top ``k`` nodes in ``CANDIDATES_SCHEMA``. ``rows`` indexes ``owners``."""
    top_indices = top_k_indices(rows, nodes, scores, k)
    starts, sizes = find_runs(rows[top_indices])
    return {
        "owner": owners[rows[top_indices[starts]]],
        "neighbors": build_list_array(nodes[top_indices], sizes),
        "scores": build_list_array(scores[top_indices], sizes),
    }


def merge_candidates(
    neighbor_lists: DataFrame, candidates: DataFrame, blocks: BlockLayout, k: int
) -> MaterializedTable:
    """Merge the candidates into the top-``k`` neighbor lists and materialize the result.

    The ``n_fresh`` metric counts the newly added neighbors.
    """

    def merge_block(current: pa.Table, incoming: pa.Table) -> Columns:
        current = current.sort_by("owner")
        old_nodes, old_rows = flatten_list_array(current["neighbors"])
        new_nodes, incoming_rows = flatten_list_array(incoming["neighbors"])
        rows = np.append(
            old_rows,
            np.searchsorted(current["owner"], incoming["owner"])[incoming_rows],
        )
        nodes = np.append(old_nodes, new_nodes)
        scores = np.append(
            flatten_list_array(current["scores"])[0],
            flatten_list_array(incoming["scores"])[0],
        )
        top_indices = top_k_indices(rows, nodes, scores, k)
        sizes = np.bincount(rows[top_indices], minlength=len(current))
        return {
            "owner": current["owner"],
            "vector": current["vector"],
            "neighbors": build_list_array(nodes[top_indices], sizes),
            "scores": build_list_array(scores[top_indices], sizes),
            "fresh": build_list_array(top_indices >= len(old_nodes), sizes),
        }

    vector_type = neighbor_lists.schema["vector"].dataType.simpleString()
    schema = f"{CANDIDATES_SCHEMA}, vector {vector_type}, fresh array<boolean>"
    merged = map_cogroups(
        blocks.deal(neighbor_lists), blocks.deal(candidates), merge_block, schema
    )
    return store(
        merged, n_fresh=F.zeroifnull(F.sum(F.size(F.array_remove("fresh", False))))
    )
