import re
from contextlib import closing
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.build import single_column_frame, frame
from tests.compare import assert_rows
from weftline.errors import ConcurrentWriteError, WeftlineError
from weftline.settings import ROWS_PER_BUCKET, HOT_KEY_THRESHOLD, overridden
from weftline.sources import versioned
from weftline.sources.bucketed import BucketedTable
from weftline.sources.files import Files
from weftline.sources.scratch import materialize, scratch_scope, shared_root
from weftline.sources.versioned import Commit, UpsertTable, VersionedTable


def make_numbers_df(spark, *values):
    return single_column_frame(spark, "n long", values)


class ConcatFileSystem:
    """Fake file system that implements ``concat`` and delegates other calls to the local one."""

    def __init__(self, local_fs):
        self._local = local_fs

    def __getattr__(self, name):
        return getattr(self._local, name)

    def concat(self, target, parts):
        target_path, *sources = (
            Path(hadoop_path.toUri().getPath()) for hadoop_path in (target, *parts)
        )
        assert all(
            source.parent == target_path.parent and source.stat().st_size
            for source in sources
        )
        with closing(self._local.create(target, True)) as stream:
            stream.write(bytearray().join(source.read_bytes() for source in sources))


@pytest.fixture
def storage_with_concat(monkeypatch):
    original_locate = Files._locate

    def locate_with_concat(client, path):
        fs, hadoop_path = original_locate(client, path)
        return ConcatFileSystem(fs), hadoop_path

    monkeypatch.setattr(Files, "_locate", locate_with_concat)
    monkeypatch.setattr(Files, "can_concat", lambda *_: True)


def test_bucketed_table_keeps_few_parts_and_prunes_buckets_on_lookup(spark, tmp_path):
    def open_table():
        return BucketedTable(spark, str(tmp_path), "key long, n long", "key")

    assert open_table().lookup(make_numbers_df(spark, 1).toDF("key")).isEmpty()
    with overridden(spark, {ROWS_PER_BUCKET.key: 20}):
        for batch_id, n_rows in [(0, 200), (1, 30), (1, 30), (2, 30), (3, 0)]:
            open_table().append(
                spark.range(n_rows).selectExpr("id % 7 AS key", "id AS n"), batch_id
            )
    assert [layout["n_buckets"] for layout in open_table().head().layouts.values()] == [
        16,
        4,
        1,
    ]
    assert (
        open_table().read().count()
        == open_table().lookup(spark.range(99).toDF("key")).count()
        == 260
    )
    result_df = open_table().lookup(spark.range(1).selectExpr("3 AS key"))
    assert_rows(
        result_df,
        [(3, n) for n in (*range(3, 200, 7), *range(3, 30, 7), *range(3, 30, 7))],
    )
    assert len(result_df.inputFiles()) == 2


def test_intermediate_tables_use_shared_root_and_are_deleted_on_scope_exit(spark):
    outer = materialize(make_numbers_df(spark, 1))
    with scratch_scope(spark):
        inner = materialize(make_numbers_df(spark, 2, 5), total=F.sum("n"))
        assert inner.folder.path.startswith(shared_root(spark))
        assert (inner.rows, inner.metrics["total"]) == (2, 7)
    assert not Files(spark).exists(inner.folder.path)
    assert outer.frame.collect() == [(1,)]


def test_shared_root_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_root(make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(WeftlineError, match="spark.checkpoint.dir"):
        shared_root(make_cluster_session({}))


def test_overridden_settings_are_restored_after_exception(spark):
    with pytest.raises(ValueError, match="at least 1"):
        with overridden(
            spark, {HOT_KEY_THRESHOLD.key: 0, "spark.sql.shuffle.partitions": 3}
        ):
            HOT_KEY_THRESHOLD.of(spark)
    assert HOT_KEY_THRESHOLD.of(spark) == HOT_KEY_THRESHOLD.default
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_append_is_idempotent_per_batch_id_across_runs(spark, tmp_path):
    def open_table():
        return VersionedTable(spark, str(tmp_path), "n long")

    assert not open_table().exists() and open_table().read().collect() == []
    for value, batch_id in [
        (1, "monday"),
        (2, "monday"),
        (3, 0),
        (4, 1),
        (5, 1),
        (6, None),
    ]:
        open_table().append(make_numbers_df(spark, value), batch_id)
    assert_rows(open_table().read(), [(1,), (3,), (4,), (6,)])


def test_appends_beyond_max_parts_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_PARTS", 2)
    table = VersionedTable(spark, str(tmp_path), "n long")
    for batch_id in (0, 1, 2, 2):
        table.append(make_numbers_df(spark, batch_id), batch_id)
    assert len(table.head().parts) == 1
    assert_rows(table.read(), [(0,), (1,), (2,)])


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "n long")
    table.replace(make_numbers_df(spark, 1))
    with pytest.raises(Exception, match="executor lost"):
        table.replace(
            table.read().select(F.raise_error("executor lost").alias("n")), "retry"
        )
    assert table.read().collect() == [(1,)]
    table.replace(make_numbers_df(spark, 2), "retry")
    assert table.read().collect() == [(2,)]


def test_cleanup_deletes_only_superseded_parts_from_current_run(spark, tmp_path):
    previous_run_table = VersionedTable(spark, str(tmp_path), "n long")
    previous_run_table.replace(make_numbers_df(spark, 0))
    parts = previous_run_table.head().parts
    table = VersionedTable(spark, str(tmp_path), "n long")
    for value in (1, 2, 3):
        table.replace(make_numbers_df(spark, value))
        parts += table.head().parts
    assert [(tmp_path / part).exists() for part in parts] == [True, False, True, True]
    assert {Path(path).name for path in table.unused_folders()} == {parts[0], parts[2]}


def test_stale_writer_raises_concurrent_write_error(spark, tmp_path, monkeypatch):
    first_writer, stale_writer = (
        VersionedTable(spark, str(tmp_path), "n long") for _ in range(2)
    )
    monkeypatch.setattr(stale_writer, "head", Commit)
    first_writer.replace(make_numbers_df(spark, 1))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.replace(make_numbers_df(spark, 2))
    assert first_writer.read().collect() == [(1,)]


def test_upserts_merge_consistently_before_and_after_compaction(spark, tmp_path):
    schema = "key string, n long"
    table = UpsertTable(
        VersionedTable(spark, str(tmp_path), schema),
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
        max_parts=2,
    )
    for batch_id, n_parts in enumerate([1, 2, 1, 2]):
        table.upsert(frame(spark, schema, [("a", 1), ("a", 1), ("b", 1)]), batch_id)
        assert len(table.table.head().parts) == n_parts
        assert_rows(table.read(), [("a", 2 * batch_id + 2), ("b", batch_id + 1)])
