"""Streaming tests. Each job restarts before every micro-batch and replays one already stored batch."""

from datetime import date, datetime
from functools import partial

import pytest

from tests.brute_force import similar_pairs
from tests.build import frame, set_catalog
from tests.compare import assert_rows
from weftline.sources.tables import SCHEMAS
from weftline.streaming.base import read_stream
from weftline.streaming.links import NewInlinksStream
from weftline.streaming.sets import SetUpsertStream, SimilarityJoinStream
from weftline.streaming.text import AvgWordLengthStream, DailyTopTermsStream


def march_timestamp(day):
    return datetime(2024, 3, day, 23, 59)


@pytest.fixture
def feed(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    state_dir = str(tmp_path / "state")

    def crash_before_checkpoint(job, schema):
        original_store = job.store

        def store_and_crash(batch_df, batch_id):
            original_store(batch_df, batch_id)
            raise RuntimeError("crash before the checkpoint")

        job.store = store_and_crash
        with pytest.raises(Exception, match="crash before the checkpoint"):
            job.catch_up(read_stream(spark, input_dir, schema))

    def run_batches(job_factory, schema, *batches):
        for index, rows in enumerate(batches):
            frame(spark, schema, rows).coalesce(1).write.mode("append").parquet(
                input_dir
            )
            if index == 1:
                crash_before_checkpoint(job_factory(spark, state_dir), schema)
            job_factory(spark, state_dir).catch_up(
                read_stream(spark, input_dir, schema)
            )
        return job_factory(spark, state_dir).result()

    return run_batches


def test_avg_word_length_counts_each_row_exactly_once(feed):
    result_df = feed(
        AvgWordLengthStream,
        "text string",
        [("ant a🙂",), (None,)],
        [("ant Bear",)] * 2,
        [("9",)],
    )
    assert_rows(result_df, [("a", 4, 3.0), ("b", 2, 4.0)])


def test_late_arriving_line_updates_daily_ranking(feed):
    result_df = feed(
        partial(DailyTopTermsStream, k=1),
        "line_id long, text string, written_at timestamp_ntz",
        [
            (1, "ant bee", march_timestamp(1)),
            (2, "ant", march_timestamp(1)),
            (3, "cat", march_timestamp(30)),
        ],
        [
            (4, "bee", march_timestamp(1)),
            (2, "ant", march_timestamp(1)),
            (5, "ant ant", None),
        ],
        [(6, "bee Bee", march_timestamp(1)), (6, "bee Bee", march_timestamp(1))],
    )
    assert_rows(
        result_df, [(date(2024, 3, 1), 1, "bee", 3), (date(2024, 3, 30), 1, "cat", 1)]
    )


def test_late_arriving_event_backdates_link_first_seen_date(feed):
    result_df = feed(
        NewInlinksStream,
        SCHEMAS["link_edges"],
        [
            (1, 9, march_timestamp(5)),
            (2, 9, march_timestamp(7)),
            (None, 9, march_timestamp(1)),
            (3, 9, None),
        ],
        [(9, 9, march_timestamp(7)), (2, 9, march_timestamp(8))],
        [(1, 9, march_timestamp(2))],
    )
    assert_rows(result_df, [(9, date(2024, 3, 2), 1, 1), (9, date(2024, 3, 7), 2, 3)])


def test_stale_change_does_not_overwrite_update_or_undo_delete(spark, feed):
    records = [(1, ["b", "a", "", "a"]), (2, ["x"]), (3, ["y"]), (4, None)]
    result_df = feed(
        partial(
            SetUpsertStream,
            initial_records=frame(spark, SCHEMAS["set_records"], records),
        ),
        SCHEMAS["set_changes"],
        [
            (10, 2, True, None, march_timestamp(5)),
            (12, 3, False, ["new"], march_timestamp(5)),
        ],
        [
            (20, 2, False, ["old"], march_timestamp(4)),
            (11, 3, False, ["old"], march_timestamp(5)),
        ],
        [
            (30, 5, True, None, march_timestamp(1)),
            (31, 5, False, ["z", None], march_timestamp(2)),
        ],
    )
    assert_rows(
        result_df,
        [(1, ["a", "b"], None), (3, ["new"], 12), (4, [], None), (5, ["z"], 31)],
    )


def test_each_similar_pair_is_emitted_exactly_once(feed):
    catalog = set_catalog(seed=4)
    records = [(key, [*elements, None, ""]) for key, elements in catalog.items()]
    result_df = feed(
        partial(SimilarityJoinStream, threshold=0.6),
        SCHEMAS["set_records"],
        *(records[start::3] for start in range(3)),
    )
    assert_rows(result_df, similar_pairs(catalog, 0.6))
