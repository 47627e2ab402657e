import random

import pytest

import corpus_pipeline
from tests.llm.corpora import documents, random_text
from weftline.errors import OutputExistsError
from weftline.llm import cli
from weftline.llm.runs import run_stages


@pytest.fixture
def data_dir(spark, tmp_path):
    """Write a documents table with six distinct texts, a duplicate of the first and a null."""
    rng = random.Random(5)
    texts = ["\n".join(random_text(rng, 30) for _ in range(3)) for _ in range(6)]
    rows = [(doc_id, text, "a") for doc_id, text in enumerate([*texts, texts[0], None])]
    documents(spark, rows).write.parquet(f"{tmp_path}/tables/documents.parquet")
    return f"{tmp_path}/tables"


def make_filter_stage(condition):
    return lambda spark, docs, data_dir: docs.where(condition)


def test_failed_run_resumes_after_last_completed_stage(spark, data_dir, tmp_path):
    run_dir = f"{tmp_path}/run"
    failing_stage = make_filter_stage("assert_true(doc_id < 4, 'stopped') IS NULL")
    with pytest.raises(Exception, match="stopped"):
        run_stages(
            spark,
            [("late", make_filter_stage("doc_id > 1")), ("even", failing_stage)],
            data_dir,
            run_dir,
        )

    stages = [("late", failing_stage), ("even", make_filter_stage("doc_id % 2 = 0"))]
    late_result, even_result = run_stages(spark, stages, data_dir, run_dir)
    assert (late_result.n_rows, even_result.n_rows, even_result.input_path) == (
        6,
        3,
        late_result.output_path,
    )
    assert {
        row.doc_id for row in spark.read.parquet(even_result.output_path).collect()
    } == {2, 4, 6}
    with pytest.raises(OutputExistsError, match="was made from"):
        run_stages(spark, stages, f"{tmp_path}/other", run_dir)


def test_pipeline_command_reports_row_count_per_stage(
    spark, data_dir, tmp_path, capsys
):
    assert corpus_pipeline.main([data_dir, f"{tmp_path}/run"]) == 0
    report = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _, _ in report] == [
        name for name, _ in corpus_pipeline.STAGES
    ]
    assert [int(n_rows) for _, n_rows, _ in report] == [7, 6, 6, 6, 6]
    assert spark.read.parquet(report[-1][2]).where("lossless").count() == 6


def test_operator_command_writes_output_and_fails_if_path_exists(
    spark, data_dir, tmp_path
):
    argv = ["line-dedup", data_dir, f"{tmp_path}/out"]
    assert cli.main(argv) == 0
    removed_counts = dict(
        spark.read.parquet(argv[-1]).select("doc_id", "n_removed_lines").collect()
    )
    assert removed_counts == {doc_id: 3 * (doc_id == 6) for doc_id in range(8)}
    assert cli.main(argv) == 1


def test_shard_command_writes_full_sequences(spark, data_dir, tmp_path):
    options = ["--sequence-length", "64", "--shard-sequences", "5"]
    assert cli.main(["training-shards", data_dir, f"{tmp_path}/out", *options]) == 0
    *full_rows, last_row = (
        spark.read.parquet(f"{tmp_path}/out").orderBy("sequence_id").collect()
    )
    assert {len(row.packed_ids) for row in full_rows} == {4 * 64}
    assert last_row.sequence_id == len(full_rows)
    assert max(row.shard for row in [*full_rows, last_row]) == len(full_rows) // 5
