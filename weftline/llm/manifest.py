"""A Merkle manifest: a root hash that commits to a dataset, and an inclusion proof for every row.

Each source has one tree with its rows as leaves, and the roots of these trees (*subroots*) are the
leaves of a top-level tree. Each level is built with a pivot: conditional aggregates spread a
parent's children over one column per *slot*. The parent hashes the concatenation of these columns,
and a child's siblings are all columns but its own. Group size is bounded by the fanout, regardless
of source size.

Hashes are SHA-256 in lowercase hexadecimal, and parents hash that text rather than the raw bytes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftline.functions.numbers import integer_divide
from weftline.llm.corpus import join_stored, store
from weftline.operators.ranking import global_rank

# Document columns included in the leaf hash.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_PROOF_TYPE = "array<struct<before: string, after: string>>"


def _hash(*parts: Column | str) -> Column:
    return F.sha2(F.concat_ws("", *parts), 256)


def leaf_hash(fields: Sequence[Column | str] = FIELDS) -> Column:
    """Hash a row, encoding each field as ``<byte length>:<text>``, or as ``-`` if it is null."""
    texts = [
        (F.col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    encoded = [
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    ]
    return _hash(*(F.coalesce(field, F.lit("-")) for field in encoded))


def compute_root_from_proof(leaf: Column, proof: Column | str = "proof") -> Column:
    """Compute the root from a leaf and its proof. It matches the manifest only if both are valid."""
    return F.aggregate(
        proof, leaf, lambda acc, step: _hash(step["before"], acc, step["after"])
    )


def proof_hash(proof: Column | str = "proof") -> Column:
    """Return a checksum of all sibling hashes in a proof, level by level and from left to right."""
    return _hash(
        F.transform(proof, lambda step: F.concat(step["before"], step["after"]))
    )


class _MerkleForest:
    """Merkle trees built over ``(tree, index, width, hash)`` leaves.

    ``widest`` is the leaf count of the largest tree. ``index`` is a node's zero-based position
    within its level of a tree, and ``width`` is that level's size. Each level is a table, and a
    tree's root is at the level where its width is 1.
    """

    def __init__(self, leaves: DataFrame, widest: int, fanout: int):
        self._slots = [f"slot{slot}" for slot in range(fanout)]
        self._own_slot = F.col("index") % fanout
        self._parent = integer_divide(F.col("index"), F.lit(fanout))
        self._levels = [leaves]
        while fanout ** (len(self._levels) - 1) < widest:
            self._levels.append(store(self._parents_of(self._levels[-1])).frame)

    def tops(self) -> DataFrame:
        """Return ``(tree, hash)`` for the root of each tree."""
        roots = (
            level.where(F.col("width") == 1).select("tree", "hash")
            for level in self._levels
        )
        return reduce(DataFrame.union, roots)

    def proven_leaves(self, root_proofs: DataFrame) -> DataFrame:
        """Join the leaves to ``root_proofs`` on ``tree`` and prepend their own steps to ``proof``.

        Proofs are built top-down, so steps shared by many leaves are shuffled only once.
        """
        inherited_cols = root_proofs.drop("tree").columns
        with_proofs = self._levels[-1].join(root_proofs, "tree")
        for level in reversed(self._levels[:-1]):
            child_hashes = F.struct(*self._slots).alias("run")
            parents = with_proofs.select(
                "tree", F.col("index").alias("parent"), child_hashes, *inherited_cols
            )
            non_roots = (
                level.where(F.col("width") > 1)
                .withColumn("parent", self._parent)
                .join(parents.hint("merge"), ["tree", "parent"])
                .withColumn(
                    "proof", F.concat(F.array(self._siblings(F.col("run"))), "proof")
                )
                .drop("parent", "run")
            )
            with_proofs = (
                level.where(F.col("width") == 1)
                .join(root_proofs, "tree")
                .unionByName(non_roots)
            )
        return with_proofs

    def _parents_of(self, nodes: DataFrame) -> DataFrame:
        width = integer_divide(F.col("width") - 1, F.lit(len(self._slots))) + 1
        children = [
            F.max(F.when(self._own_slot == slot, F.col("hash"))).alias(name)
            for slot, name in enumerate(self._slots)
        ]
        return (
            nodes.where(F.col("width") > 1)
            .groupBy("tree", self._parent.alias("index"), width.alias("width"))
            .agg(*children)
            .withColumn("hash", _hash(*self._slots))
        )

    def _siblings(self, child_hashes: Column) -> Column:
        slots = list(enumerate(self._slots))
        before = (
            F.when(self._own_slot > slot, child_hashes[name]) for slot, name in slots
        )
        after = (
            F.when(self._own_slot < slot, child_hashes[name]) for slot, name in slots
        )
        return F.struct(
            F.concat_ws("", *before).alias("before"),
            F.concat_ws("", *after).alias("after"),
        )


@dataclass(frozen=True)
class Manifest:
    """A dataset's Merkle trees, in shared storage. ``root`` is None if the dataset is empty."""

    root: str | None
    _rows: _MerkleForest
    _sources: _MerkleForest

    def sources(self) -> DataFrame:
        """Return each source's inclusion proof as ``(source, n_rows, subroot, root, proof)``."""
        return self._proven_sources().select(
            "source", "n_rows", "subroot", "root", "proof"
        )

    def entries(self) -> DataFrame:
        """Return ``(doc_id, source, index, leaf, subroot, root, proof, notes)`` for every row.

        ``proof`` has one step per level from the leaf up, holding the sibling hashes ``before``
        and ``after`` the node. Use ``compute_root_from_proof`` to verify a row against the root.
        """
        source_proofs = self._proven_sources().select(
            F.col("index").alias("tree"), "source", "subroot", "root", "proof"
        )
        leaves = self._rows.proven_leaves(source_proofs).withColumnRenamed(
            "hash", "leaf"
        )
        return leaves.select(
            "doc_id", "source", "index", "leaf", "subroot", "root", "proof", "notes"
        )

    def _proven_sources(self) -> DataFrame:
        root = (
            self._sources.tops()
            .toDF("tree", "root")
            .withColumn("proof", F.array().cast(_PROOF_TYPE))
        )
        return store(
            self._sources.proven_leaves(root).withColumnRenamed("hash", "subroot")
        ).frame


def build_manifest(
    documents: DataFrame,
    fields: Sequence[Column | str] = FIELDS,
    *,
    fanout: int = 16,
    notes: Mapping[str, Column] | None = None,
) -> Manifest:
    """Hash the ``fields`` of every row in a single pass over the texts and build the Merkle trees.

    Sources are sorted in byte order (nulls first), and their rows by ``doc_id`` (nulls last) and
    then leaf hash. Every row is a leaf, including duplicates. Null and empty fields hash
    differently. A tree with a single leaf or subroot uses it as the root, whereas a trailing group
    of one node is hashed like any other group.

    Other columns are ignored. ``notes`` defines unhashed metadata to store with each row's entry.
    """
    if fanout < 2:
        raise ValueError(f"the fanout must be at least 2, not {fanout}")
    notes_col = (
        F.struct(*(note.alias(name) for name, note in notes.items()))
        if notes
        else F.lit(None)
    )
    rows = documents.select("doc_id", "source", leaf_hash(fields), notes_col)
    rows = store(rows.toDF("doc_id", "source", "hash", "notes"))
    ranked = global_rank(
        rows.frame, ["source", F.asc_nulls_last("doc_id"), "hash"], "rank"
    )
    rows.discard()

    # Wrap the source in an array to get a null-safe join key: [null] equals [null].
    ranked = ranked.withColumn("group", F.array("source")).drop("source")
    sources = ranked.groupBy("group").agg(
        F.min("rank").alias("first"), F.count("*").alias("width")
    )
    sources = store(
        global_rank(sources, ["first"], "tree"), widest=F.zeroifnull(F.max("width"))
    )
    leaves = join_stored(ranked, sources, "group", by=["rank"])
    leaves = leaves.withColumn("index", F.col("rank") - F.col("first"))
    row_trees = _MerkleForest(
        leaves.drop("group", "rank", "first"), sources.metrics["widest"], fanout
    )

    subroots = sources.frame.join(row_trees.tops(), "tree").select(
        F.lit(0).alias("tree"),
        F.col("tree").alias("index"),
        F.lit(sources.rows).cast("long").alias("width"),
        "hash",
        F.col("group")[0].alias("source"),
        F.col("width").alias("n_rows"),
    )
    source_tree = _MerkleForest(store(subroots).frame, sources.rows, fanout)
    return Manifest(
        next((root.hash for root in source_tree.tops().collect()), None),
        row_trees,
        source_tree,
    )
