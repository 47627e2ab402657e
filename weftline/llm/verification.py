"""Exact Jaccard verification of candidate groups of shingle sets, without materializing pairs.

``members`` has one row per distinct set: ``set``, ``n_copies``, ``shingles``, and the ``groups`` in
which it is a candidate. Each pair is evaluated in the shared group with the lowest ID. The sets of a
group are compared by matrix multiplication, and tasks emit only link counts and a spanning forest.

An oversized group is split into slices, and each pair of slices forms a tile for one task. Two exact
bounds avoid quadratic cost for the common kinds of oversized group:

- Pages generated from one template overlap heavily, but each has too many unique shingles to be
  similar to any other. They are pruned from the group.
- Near-duplicates that are close enough to the group's common core are all similar to each other,
  by the triangle inequality. They form a *clique*, whose links are counted without comparing pairs.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftline.llm.arrays import factorize, flatten_list_array
from weftline.llm.batches import Columns, map_groups
from weftline.llm.corpus import join_stored, store
from weftline.operators.ranking import top_per_group
from weftline.settings import Setting
from weftline.sources.scratch import MaterializedTable

# Target slice size in sets and in shingles; whichever limit is reached first applies.
SLICE_SETS = Setting("spark.weftline.sliceSets", 256)
SLICE_SHINGLES = 2**19

# Number of sets sampled per oversized group. The group's core is the shingles found in a majority
# of them. The choice of core does not affect the resulting links.
CORE_SAMPLE = 9

# Incidence matrices are multiplied in chunks of about this many cells.
_MAX_MATRIX_CELLS = 2**22


def verify_groups(members: DataFrame, threshold: float) -> DataFrame:
    """Return ``(set, n_links, peer)``. A set may have several rows; unlinked sets have none.

    A set's ``n_links`` values sum to the number of copies of all other candidates similar to it. The
    edges from ``set`` to ``peer`` have the same connected components as the similarity graph.
    """
    group = F.col("group")
    earlier_groups = F.filter("groups", lambda other: other < group).alias("earlier")
    entries = members.withColumn("group", F.explode("groups"))
    entries = entries.select("group", "set", "n_copies", "shingles", earlier_groups)
    slice_counts = entries.groupBy("group").agg(_slice_count(entries))
    oversized_groups = store(slice_counts.where(F.col("n_slices") > 1).select("group"))
    tiles = join_stored(entries, oversized_groups, "group", "left_anti").withColumns(
        {"clique": F.col("set"), "slice": F.lit(0), "row": F.lit(0), "column": F.lit(0)}
    )
    clique_links = members.select("set", "n_copies", "set").limit(0)
    if oversized_groups.rows:
        oversized_entries = join_stored(entries, oversized_groups, "group", by=["set"])
        cliques = _find_cliques(oversized_entries, threshold)
        # Sets in the same clique may also share a small group; avoid double-counting their links.
        tiles = join_stored(tiles.drop("clique"), cliques, ["set", "n_copies"], "left")
        tiles = tiles.withColumn("clique", F.coalesce("clique", "set"))
        tiles = tiles.unionByName(
            _assign_tiles(
                join_stored(oversized_entries.drop("n_copies"), cliques, "set")
            )
        )
        clique_links = _count_clique_links(cliques.frame)
    compare = partial(_compare_tile, threshold)
    schema = "set long, n_links long, peer long"
    return map_groups(tiles.groupBy("group", "row", "column"), compare, schema).union(
        clique_links
    )


def _slice_count(entries: DataFrame) -> Column:
    by_sets = F.count("*") / SLICE_SETS.of(entries.sparkSession)
    by_shingles = F.least(F.sum(F.size("shingles")) / SLICE_SHINGLES, F.count("*"))
    return F.ceil(F.greatest(by_sets, by_shingles)).cast("int").alias("n_slices")


def _find_cliques(entries: DataFrame, threshold: float) -> MaterializedTable:
    """Return ``(set, n_copies, clique)`` for the sets that can have a link in an oversized group.

    Two sets are similar if their symmetric difference is at most ``(1 - t) / (1 + t)`` of their
    combined size, so each clique member may differ from the core by that fraction of its own size.
    All other sets form singleton cliques.
    """
    size = F.size("shingles")
    unmatchable_sets = (
        entries.dropDuplicates(["set"])
        .select("set", size.alias("size"), F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.count("*").alias("n_sets"),
            F.min("set").alias("set"),
            F.min("size").alias("size"),
        )
        .where(F.col("n_sets") == 1)
        .groupBy("set", "size")
        .count()
        .where((F.col("size") - F.col("count")) / F.col("size") < threshold)
    )
    samples = top_per_group(entries, ["group"], ["set"], CORE_SAMPLE).select(
        "group", "shingles"
    )
    cores = store(
        map_groups(
            samples.groupBy("group"), _majority_shingles, "group long, core array<long>"
        )
    )
    distance = size + F.size("core") - 2 * F.size(F.array_intersect("shingles", "core"))
    clique_id = F.when(
        distance * (1 + threshold) < size * (1 - threshold), F.xxhash64("group")
    )
    return store(
        join_stored(entries, cores, "group", by=["set"])
        .groupBy("set", "n_copies")
        .agg(
            F.coalesce(
                F.min_by(clique_id, F.when(clique_id.isNotNull(), F.col("group"))),
                "set",
            )
        )
        .toDF("set", "n_copies", "clique")
        .join(unmatchable_sets, "set", "left_anti")
    )


def _majority_shingles(sample: pa.Table) -> Columns:
    shingles, counts = np.unique(
        flatten_list_array(sample["shingles"])[0], return_counts=True
    )
    return {"group": sample["group"][:1], "core": [shingles[2 * counts > len(sample)]]}


def _count_clique_links(cliques: DataFrame) -> DataFrame:
    totals = store(
        cliques.groupBy("clique").agg(
            F.sum("n_copies").alias("total"), F.min("set").alias("peer")
        )
    )
    n_links = (F.col("total") - F.col("n_copies")).alias("n_links")
    links = join_stored(cliques, totals, "clique", by=["set"]).select(
        "set", n_links, "peer"
    )
    return links.where(F.col("n_links") > 0)


def _assign_tiles(entries: DataFrame) -> DataFrame:
    """Assign each entry a ``slice`` and replicate it to each of its tiles (``row <= column``).

    A group's largest clique gets the negative slice IDs, and no tile pairs two negative slices.
    """
    n_slices = _slice_count(entries)
    main_cliques = store(
        entries.groupBy("group", "clique")
        .agg(F.count("*").alias("n_sets"), n_slices)
        .groupBy("group")
        .agg(F.max(F.struct("n_sets", "clique", "n_slices")).alias("main"))
        .select("group", "main.clique", "main.n_slices")
        .toDF("group", "main_clique", "n_main_slices")
    )
    entries = join_stored(entries, main_cliques, "group", by=["set"])
    in_main = F.col("clique") == F.col("main_clique")
    other_slice_counts = store(entries.where(~in_main).groupBy("group").agg(n_slices))

    n_main = F.col("n_main_slices")
    n_other = F.col("n_slices")
    set_hash = F.hash("set")
    slice_id = F.when(in_main, F.pmod(set_hash, n_main) - n_main).otherwise(
        F.pmod(set_hash, n_other)
    )
    partner_slices = F.sequence(F.when(in_main, 0).otherwise(-n_main), n_other - 1)
    return (
        join_stored(entries, other_slice_counts, "group", by=["set"])
        .withColumn("slice", slice_id)
        .withColumn("partner", F.explode(partner_slices))
        .withColumns(
            {
                "row": F.least("slice", "partner"),
                "column": F.greatest("slice", "partner"),
            }
        )
        .drop("main_clique", "n_main_slices", "n_slices", "partner")
    )


def _pairwise_overlaps(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection size of each pair of distinct rows, and the size of each row's set."""
    values, rows = flatten_list_array(lists)
    sizes = np.bincount(rows, minlength=len(lists))
    codes, _ = factorize(values)
    is_shared = np.bincount(codes) > 1
    rows = rows[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]

    overlaps = np.zeros((len(lists), len(lists)), dtype=np.int64)
    width = max(min(_MAX_MATRIX_CELLS // len(lists), is_shared.sum()), 1)
    for start in range(0, is_shared.sum(), width):
        in_chunk = (columns >= start) & (columns < start + width)
        incidence = np.zeros((len(lists), width), dtype=np.float32)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps, sizes


def _compare_tile(threshold: float, tile: pa.Table) -> Columns:
    sets, n_copies, cliques, slices = (
        np.asarray(tile[name]) for name in ("set", "n_copies", "clique", "slice")
    )
    overlaps, sizes = _pairwise_overlaps(tile["shingles"])
    links = overlaps / (sizes[:, None] + sizes - overlaps) >= threshold
    links &= cliques[:, None] != cliques
    if tile["row"][0] != tile["column"][0]:
        links &= slices[:, None] != slices
    if links.any():
        links &= _pairwise_overlaps(tile["earlier"])[0] == 0

    peers, previous_peers = sets, None
    while not np.array_equal(peers, previous_peers):
        peers, previous_peers = (
            np.where(links, peers, peers[:, None]).min(axis=1),
            peers,
        )
    has_link = links.any(axis=1)
    return {
        "set": sets[has_link],
        "n_links": (links @ n_copies)[has_link],
        "peer": peers[has_link],
    }
