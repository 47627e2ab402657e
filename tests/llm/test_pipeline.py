import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_unchanged,
    documents,
    random_text,
)
from tests.llm.test_mixing import expected_copy_count, compute_sizes_and_targets
from weftline.llm.batches import map_batches
from weftline.llm.corpus import ARROW_BATCH_BYTES, store
from weftline.settings import overridden


def expected_mix_counts(rows):
    sizes, targets = compute_sizes_and_targets(rows)
    return Counter(
        doc_id
        for doc_id, text, source in rows
        for _ in range(
            expected_copy_count(doc_id, text, targets[source] / sizes[source])
        )
    )


def test_each_stage_transforms_previous_stage_output(spark):
    rng = random.Random(17)
    texts = ["\n".join(random_text(rng, 30) for _ in range(4)) for _ in range(40)]
    texts[30:35] = [
        "too short",
        "again and " * 50,
        texts[0],
        f"{texts[33]}\n{texts[1]}",
        texts[2].replace("\n", " ") + " edited",
    ]
    rows = [
        (n, f"Home | Page {n}\n{text}", "ab"[n % 2]) for n, text in enumerate(texts)
    ]
    docs = documents(spark, rows + EDGE_CASE_ROWS).selectExpr(
        "*", "0L AS n_chars", "'own' AS kept"
    )
    columns, results = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = store(stage(spark, docs, "")).frame
        results.append(docs.collect())

    cleaned, exact_deduped, near_deduped, mixed, tokenized = results
    expected_texts = {n: text for n, text in enumerate(texts) if n not in (30, 31)}
    assert {row.doc_id: row.text for row in cleaned} == expected_texts
    expected_texts[33] = expected_texts[33].removesuffix(f"\n{texts[1]}")
    assert {row.doc_id: row.text for row in exact_deduped} == {
        n: expected_texts[n] for n in expected_texts.keys() - {32}
    }
    assert {row.doc_id for row in near_deduped} == expected_texts.keys() - {32, 34}
    assert Counter(row.doc_id for row in mixed) == expected_mix_counts(
        [row[:3] for row in near_deduped]
    )
    assert all(row.n_chars == len(row.text) and row.kept == "own" for row in mixed)
    assert_extra_columns_unchanged(mixed)
    assert Counter(row.doc_id for row in tokenized) == Counter(
        row.doc_id for row in mixed
    )
    assert all(
        row.lossless and len(row.packed_ids) == 4 * row.n_tokens for row in tokenized
    )


def test_keeps_one_intact_document_per_near_duplicate_cluster(spark):
    rng, rows, originals = random.Random(18), [], []
    for cluster_size in (2, 3, 4, 5, 1_000):
        lines = [random_text(rng, 40) for _ in range(10)]
        for i in range(cluster_size):
            edited_lines = [*lines]
            edited_lines[i % 10] += f" {random_text(rng, 1)}"
            rows.append(
                (len(rows), "\n".join([*edited_lines, random_text(rng, 3)]), "a")
            )
        originals.append(rows[-cluster_size])
    docs = documents(spark, rows)
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = store(stage(spark, docs, "")).frame
    assert sorted(row[:3] for row in docs.collect()) == originals


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_every_stage_handles_edge_case_rows_and_very_long_text(spark, name, stage):
    rng = random.Random(19)
    rows = [
        (1, "\n".join(random_text(rng, 50, 999) for _ in range(2_000)), "b"),
        *EDGE_CASE_ROWS,
    ]
    expected = {
        "quality_rules": Counter([1]),
        "near_duplicates": Counter(doc_id for doc_id, _, _ in set(rows)),
        "mix_sources": expected_mix_counts(rows),
    }.get(name, Counter(doc_id for doc_id, _, _ in rows))
    result = stage(spark, documents(spark, rows), "").collect()
    assert Counter(row.doc_id for row in result) == expected
    long_doc = next(row for row in result if row.doc_id == 1)
    assert long_doc.lossless if name == "tokenize" else long_doc.text == rows[0][1]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_tokenizer_input_respects_arrow_batch_byte_limit(spark, monkeypatch):
    original_encode = corpus_pipeline.encode_and_decode
    captured_dfs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "encode_and_decode",
        lambda *args: captured_dfs.append(args[0]) or original_encode(*args),
    )
    docs = spark.range(0, 200, 1, 1).selectExpr(
        "id AS doc_id", "repeat('word ', 400) AS text", "'web' AS source"
    )
    with overridden(spark, {ARROW_BATCH_BYTES.key: 20_000}):
        assert (
            corpus_pipeline.tokenize(spark, docs, "").where("lossless").count() == 200
        )
    batches = map_batches(
        captured_dfs[0], lambda batch: [{"n_rows": [batch.num_rows]}], "n_rows long"
    )
    assert max(row.n_rows for row in batches.collect()) <= 11
