"""Verify a received copy of a dataset against its manifest, trusting only the Merkle root.

An inclusion proof shows that a row belongs to the dataset, but not that the copy is complete. Each
proof also gives the row's slot and the slot count at every level, so together they prove that too.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftline.functions.numbers import integer_divide
from weftline.llm.corpus import store
from weftline.llm.manifest import FIELDS, compute_root_from_proof, leaf_hash

_HASH_LENGTH = 64


@dataclass(frozen=True)
class AuditResult:
    """The result of auditing a copy against its manifest.

    ``findings`` has ``(doc_id, finding, n_missing, n_unlisted)`` for each mismatched id.
    A finding is ``missing``, ``unlisted`` or, if the id has rows of both kinds, ``altered``.
    ``n_gaps`` counts the subtrees of the dataset that have no verified manifest entry.
    """

    findings: DataFrame
    n_findings: int
    n_gaps: int

    @property
    def passed(self) -> bool:
        """Whether the copy contains exactly the rows that the root commits to."""
        return not self.n_findings and not self.n_gaps


def audit_copy(
    documents: DataFrame,
    entries: DataFrame,
    root: str | None,
    fields: Sequence[Column | str] = FIELDS,
) -> AuditResult:
    """Reconcile ``documents`` with the ``Manifest.entries`` whose proofs verify against ``root``.

    Each table is read once, and only hashes are shuffled. A duplicate row must occur exactly as
    often as in the original; duplicating its manifest entry does not allow an extra copy. Rows with
    a null ``doc_id`` share one finding. Other columns are ignored, and only an empty copy matches a
    ``root`` of None.
    """
    verified = store(_verify_entries(entries, root)).frame
    actual = documents.select("doc_id", leaf_hash(fields), F.lit(1))
    expected = verified.select("doc_id", "leaf", F.lit(-1).alias("surplus"))
    surplus, n_missing, n_unlisted = map(F.col, ("surplus", "n_missing", "n_unlisted"))
    finding = F.when(n_unlisted == 0, "missing").when(n_missing == 0, "unlisted")
    findings = store(
        expected.union(actual)
        .groupBy("leaf")
        # Proofs do not cover an entry's doc_id, so prefer the id of a document with the same leaf.
        .agg(
            F.max_by("doc_id", surplus).alias("doc_id"), F.sum(surplus).alias("surplus")
        )
        .where(surplus != 0)
        .groupBy("doc_id")
        .agg(
            F.sum(F.greatest(-surplus, F.lit(0))).alias("n_missing"),
            F.sum(F.greatest(surplus, F.lit(0))).alias("n_unlisted"),
        )
        .select(
            "doc_id",
            finding.otherwise("altered").alias("finding"),
            n_missing,
            n_unlisted,
        )
    )
    n_gaps = int(root is not None) if verified.isEmpty() else _count_gaps(verified)
    return AuditResult(findings.frame, findings.rows, n_gaps)


def _verify_entries(entries: DataFrame, root: str | None) -> DataFrame:
    """Return ``(place, leaf, doc_id)`` for entries with valid proofs, one row per tree position.

    ``place`` holds the ``slot`` and sibling group ``width`` at each level, from leaf to root.
    """

    def has_valid_siblings(step: Column) -> Column:
        # Leaf preimages always contain a colon or a dash, so rejecting both prevents document text
        # from being passed off as an internal node.
        siblings = F.concat(step["before"], step["after"])
        is_aligned = F.octet_length(step["before"]) % _HASH_LENGTH == 0
        return is_aligned & ~siblings.contains(":") & ~siblings.contains("-")

    def get_position(step: Column) -> Column:
        lengths = F.octet_length(step["before"]), F.octet_length(step["after"])
        n_before, n_after = (
            integer_divide(length, F.lit(_HASH_LENGTH)) for length in lengths
        )
        return F.struct(n_before.alias("slot"), (n_before + 1 + n_after).alias("width"))

    matches_root = compute_root_from_proof(F.col("leaf")) == F.lit(root)
    verified = entries.where(F.forall("proof", has_valid_siblings) & matches_root)
    positions = verified.select(
        F.transform("proof", get_position).alias("place"), "leaf", "doc_id"
    )
    return positions.groupBy("place", "leaf").agg(F.min("doc_id").alias("doc_id"))


def _count_gaps(verified: DataFrame) -> int:
    """Count the child slots that no proof covers, among nodes on at least one proof path."""
    positions = verified.select("place", F.posexplode("place").alias("level", "seat"))
    parent_path = F.slice(F.col("place.slot"), F.col("level") + 2, F.size("place"))
    n_uncovered = F.max("seat.width") - F.size(F.collect_set("seat.slot"))
    gaps_per_node = positions.groupBy(parent_path).agg(n_uncovered.alias("n_vacant"))
    return gaps_per_node.agg(F.zeroifnull(F.sum("n_vacant"))).first()[0]
