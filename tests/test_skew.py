import random
from itertools import chain

import pytest
from pyspark.sql import functions as F

from tests.build import single_column_frame, frame
from tests.compare import assert_rows, to_sorted_rows
from weftline.operators import skew
from weftline.operators.lists import collect_list_segments, collect_sorted_lists
from weftline.operators.ranking import global_rank, latest_per_key
from weftline.operators.skew import SLICE_COLUMN, HotKeys, skew_join
from weftline.settings import overridden


@pytest.fixture
def lopsided(spark):
    keys = ["hot"] * 60 + ["warm"] * 10 + [None] * 20 + ["a", "b", "b"]
    return frame(
        spark, "key string, value int", [(key, i) for i, key in enumerate(keys)]
    )


@pytest.mark.parametrize("tiled", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, hot, lopsided, how, tiled):
    right_df = frame(
        spark, "key string, extra int", [("hot", 1), ("hot", 2), ("a", 3), (None, 4)]
    )
    joined_df = skew_join(lopsided, right_df, "key", how, by=["value"], tiled=tiled)
    assert_rows(joined_df, lopsided.join(right_df, "key", how))


def test_keys_beyond_max_hot_keys_are_still_joined(spark, hot, lopsided, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    right_df = single_column_frame(spark, "key string", ["hot", "warm"])
    assert skew_join(lopsided, right_df, "key", by=["value"]).count() == 70


def test_hot_keys_are_salted_into_small_slices(hot, lopsided):
    salted_df = HotKeys.find(lopsided, "key").spread(lopsided, "key", by=["value"])
    assert (
        salted_df.groupBy("key", SLICE_COLUMN).count().agg(F.max("count")).first()[0]
        <= 12
    )


def test_no_hot_keys_below_threshold(lopsided):
    assert not HotKeys.find(lopsided, "key")


def test_collected_lists_are_complete_and_sorted(spark, either_way):
    values = [*random.Random(1).choices(range(-20, 20), k=80), *[7] * 30]
    df = frame(
        spark,
        "key int, value long",
        [(1, value) for value in values] + [(2, 9), (2, 3)],
    )
    assert_rows(
        collect_sorted_lists(df, "key", "value"), [(1, sorted(values)), (2, [3, 9])]
    )


def test_hot_key_list_is_split_into_short_consecutive_segments(spark, hot):
    df = frame(
        spark, "key int, value long", [(1, value * 37 % 100) for value in range(100)]
    )
    segments = [
        items
        for _, _, items in to_sorted_rows(collect_list_segments(df, "key", "value"))
    ]
    assert list(chain(*segments)) == list(range(100))
    assert max(map(len, segments)) <= 12


@pytest.mark.parametrize("n_rows", [0, 3, 500])
def test_global_rank_has_no_gaps_across_partitions(spark, n_rows):
    values = random.Random(1).sample(range(10_000), n_rows)
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = global_rank(
            single_column_frame(spark, "n long", values), [F.desc("n")], "rank"
        )
    assert_rows(
        ranked_df, [(n, rank) for rank, n in enumerate(sorted(values, reverse=True))]
    )


def test_latest_per_key_treats_null_version_as_oldest(spark):
    rows = [("z", 1, None, None), ("y", 1, 5, 1), ("x", 1, 5, 2), ("w", 1, 4, 9)]
    rows.append((None, 2, None, None))
    df = frame(spark, "value string, key int, day int, serial int", rows)
    assert_rows(latest_per_key(df, "key", ["day", "serial"]), [rows[2], rows[4]])
