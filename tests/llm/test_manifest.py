import hashlib
import zlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from weftline.llm.manifest import FIELDS, build_manifest, compute_root_from_proof
from weftline.llm.queries import verify_manifest_proofs, read_table

COLUMNS = ["doc_id", "text", "source"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(fields):
    return digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields)
    )


def build_merkle_tree(nodes, fanout):
    """Return the Merkle root and each leaf's proof as (left, right) sibling hashes per level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    groups = [nodes[start : start + fanout] for start in range(0, len(nodes), fanout)]
    root, parent_proofs = build_merkle_tree(
        [digest(*group) for group in groups], fanout
    )
    return root, [
        [("".join(group[:i]), "".join(group[i + 1 :])), *parent_proof]
        for group, parent_proof in zip(groups, parent_proofs, strict=True)
        for i in range(len(group))
    ]


def build_manifest_entries(leaves, fanout):
    """Build (doc_id, source, index, leaf, subroot, root, proof) from (doc_id, source, leaf) rows."""
    leaves = sorted(
        leaves, key=lambda row: (row[1] is not None, row[1], row[0] is None, row)
    )
    source_groups = [list(rows) for _, rows in groupby(leaves, key=lambda row: row[1])]
    trees = [
        build_merkle_tree([leaf for _, _, leaf in rows], fanout)
        for rows in source_groups
    ]
    root, source_proofs = build_merkle_tree([subroot for subroot, _ in trees], fanout)
    return [
        (doc_id, source, index, leaf, subroot, root, leaf_proofs[index] + source_proof)
        for rows, (subroot, leaf_proofs), source_proof in zip(
            source_groups, trees, source_proofs, strict=True
        )
        for index, (doc_id, source, leaf) in enumerate(rows)
    ]


def assert_manifest_matches_reference(spark, rows, fanout):
    corpus = documents(spark, rows).withColumns(
        dict.fromkeys(["hash", "tree", "rank"], F.lit(1))
    )
    manifest = build_manifest(corpus, COLUMNS, fanout=fanout)
    expected = build_manifest_entries(
        [(row[0], row[2], reference_leaf_hash(row)) for row in rows], fanout
    )
    entries = (
        manifest.entries()
        .drop("notes")
        .withColumn("folded", compute_root_from_proof(F.col("leaf")))
    )
    assert_rows(entries, [(*entry, manifest.root) for entry in expected])
    return manifest


def test_matches_reference_for_varied_tree_heights_and_edge_case_rows(
    spark, either_plan
):
    sizes = {"hot": 82, "full": 9, "lone": 1, "": 2, "é": 4, "😀": 3, "￿": 1}
    rows = [
        (-7 * n, f"text {n}", source)
        for source, size in sizes.items()
        for n in range(size)
    ]
    manifest = assert_manifest_matches_reference(
        spark, [*rows, (1, "long " * 500_000, "Z"), *EDGE_CASE_ROWS], 3
    )
    sources = (
        manifest.sources()
        .withColumn("folded", compute_root_from_proof(F.col("subroot")))
        .collect()
    )
    assert {row.source: row.n_rows for row in sources}.items() >= sizes.items()
    assert {row.folded for row in sources} == {manifest.root}


def test_single_leaf_is_root(spark):
    assert assert_manifest_matches_reference(
        spark, EDGE_CASE_ROWS[:1], 16
    ).root == reference_leaf_hash(EDGE_CASE_ROWS[0])


def test_empty_table_has_no_root(spark):
    manifest = build_manifest(documents(spark, []), COLUMNS)
    assert manifest.root is None and manifest.entries().isEmpty()
    with pytest.raises(ValueError):
        build_manifest(documents(spark, []), COLUMNS, fanout=1)


def test_only_modified_rows_fail_proof_verification(spark, medium_dir):
    def is_modified(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    original_df = read_table(spark, medium_dir).select(*FIELDS)
    rows = {row.doc_id: row for row in original_df.collect()}
    expected = []
    for doc_id, _, _, leaf, subroot, root, proof in build_manifest_entries(
        [(row.doc_id, row.source, reference_leaf_hash(row)) for row in rows.values()],
        16,
    ):
        node_hash = (
            reference_leaf_hash([*rows[doc_id][:4], None])
            if is_modified(doc_id)
            else leaf
        )
        for left, right in proof:
            node_hash = digest(left, node_hash, right)
        siblings_hash = digest(*map("".join, proof))
        expected.append(
            (
                doc_id,
                leaf,
                subroot,
                root,
                siblings_hash,
                node_hash,
                not is_modified(doc_id),
            )
        )

    # Simulate data loss by setting these texts to null.
    text = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 != 0, F.col("text"))
    assert_rows(
        verify_manifest_proofs(original_df.withColumn("received", text), "received"),
        expected,
    )
