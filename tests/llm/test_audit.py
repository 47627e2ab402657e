"""Tests for auditing a dataset copy against its manifest. All data corruption is synthetic."""

import pytest

from tests.build import frame
from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.llm.test_manifest import COLUMNS, build_manifest_entries, reference_leaf_hash
from weftline.llm import cli
from weftline.llm.audit import audit_copy
from weftline.llm.queries import read_table

ENTRY_SCHEMA = (
    "doc_id long, leaf string, proof array<struct<before: string, after: string>>"
)
ROWS = [
    *((n, f"text {n}", "hot") for n in range(30)),
    (30, "long " * 200_000, "lone"),
    *EDGE_CASE_ROWS,
]


def build_reference_manifest(rows):
    """Return the (doc_id, leaf, proof) manifest entries and the Merkle root."""
    entries = build_manifest_entries(
        [(row[0], row[2], reference_leaf_hash(row)) for row in rows], 3
    )
    return [
        (doc_id, leaf, proof) for doc_id, _, _, leaf, _, _, proof in entries
    ], entries[0][5]


def run_audit(spark, rows, entries, root):
    return audit_copy(
        documents(spark, rows), frame(spark, ENTRY_SCHEMA, entries), root, COLUMNS
    )


@pytest.mark.parametrize("rows", [ROWS, ROWS[:1]], ids=["odd rows", "one row"])
def test_identical_copy_passes_regardless_of_row_order(spark, rows):
    assert run_audit(spark, rows[::-1], *build_reference_manifest(rows)).passed


def test_reports_altered_missing_and_unlisted_rows(spark):
    entries, root = build_reference_manifest(ROWS)
    copy_rows = [
        (0, "edited", "hot"),
        *ROWS[2:],
        ROWS[2],
        (77, "new", "hot"),
        (None, "", None),
    ]
    copy_rows.remove((9006, "a row that comes twice", "b"))
    result = run_audit(spark, copy_rows, entries * 2, root)
    expected = [(0, "altered", 1, 1), (1, "missing", 1, 0), (9006, "missing", 1, 0)]
    assert_rows(
        result.findings, expected + [(n, "unlisted", 0, 1) for n in (2, 77, None)]
    )
    assert (result.n_gaps, result.passed) == (0, False)


def test_rows_removed_from_both_copy_and_manifest_are_reported_as_gaps(spark):
    entries, root = build_reference_manifest(ROWS)
    removed_ids = {4, *range(9, 18), 30}
    copy_rows, entries = (
        [row for row in rows if row[0] not in removed_ids] for rows in (ROWS, entries)
    )
    result = run_audit(spark, copy_rows, entries, root)
    assert (result.n_findings, result.n_gaps, result.passed) == (0, 3, False)


def test_rejects_forged_entry_even_if_a_document_contains_its_leaf_hash(spark):
    forged_row = (2, "forged", "a")
    leaf = reference_leaf_hash(forged_row)
    proof_prefix = "1:1121:" + "x" * 57
    row_with_hash = (1, "x" * 57 + leaf, "a")
    entries, root = build_reference_manifest([row_with_hash])
    entries += [
        (2, leaf, [(proof_prefix, "1:a")]),
        (2, leaf, []),
        (2, leaf, None),
        (None, None, []),
    ]
    assert_rows(
        run_audit(spark, [row_with_hash, forged_row], entries, root).findings,
        [(2, "unlisted", 0, 1)],
    )


def test_empty_copy_matches_only_empty_dataset(spark):
    assert run_audit(spark, [], [], None).passed
    assert run_audit(spark, [], [], build_reference_manifest(ROWS)[1]).n_gaps == 1


def test_audit_command_fails_on_mismatched_copy(spark, small_dir, tmp_path):
    manifest_path = f"{tmp_path}/manifest"
    assert cli.main(["dataset-manifest", small_dir, manifest_path]) == 0
    doc_id, root = spark.read.parquet(manifest_path).select("doc_id", "root").first()
    assert (
        cli.main(["audit-copy", small_dir, f"{tmp_path}/none", manifest_path, root])
        == 0
    )

    copy_df = read_table(spark, small_dir).where(f"doc_id != {doc_id}")
    copy_df.write.parquet(f"{tmp_path}/copy/documents.parquet")
    assert (
        cli.main(
            ["audit-copy", f"{tmp_path}/copy", f"{tmp_path}/found", manifest_path, root]
        )
        == 1
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/found"), [(doc_id, "missing", 1, 0)])
