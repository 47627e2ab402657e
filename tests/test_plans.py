"""Tests for physical plan properties that determine whether queries scale on a cluster."""

import re

import pytest

from tests.compare import assert_scalable, get_physical_plan
from weftline.operators.text import top_terms
from weftline.plans.catalog import QUERIES


def test_assert_scalable_rejects_single_partition_sort(spark):
    with pytest.raises(AssertionError):
        assert_scalable(
            [
                get_physical_plan(
                    spark.range(9).repartition(1).sortWithinPartitions("id")
                )
            ]
        )


def test_top_terms_sorts_in_parallel_for_large_k(spark, plans):
    lines_df = spark.range(3).selectExpr("repeat('a', id + 1) || ' b' AS text")
    terms_df = top_terms(lines_df, 10**9)
    assert [row.term for row in terms_df.collect()] == ["b", "a", "aa", "aaa"]
    assert_scalable([*plans, get_physical_plan(terms_df)])
    assert "TakeOrdered" not in get_physical_plan(terms_df)


@pytest.mark.parametrize(
    ("name", "read_schema"),
    [("term_line_counts", "text:string"), ("mutual_links", "src:bigint,dst:bigint")],
)
def test_counts_prune_columns_and_partially_aggregate_before_single_shuffle(
    spark, small_dir, name, read_schema
):
    plan = get_physical_plan(QUERIES[name](spark, small_dir))
    assert f"ReadSchema: struct<{read_schema}>" in plan
    assert plan.count("Exchange") == 1 and "partial_count" in plan.split("Exchange")[1]


def test_filters_are_pushed_down_to_scan(spark, small_dir):
    plan = get_physical_plan(QUERIES["node_degrees"](spark, small_dir))
    assert "PushedFilters: [IsNotNull(src), IsNotNull(dst)]" in plan


def test_ranking_applies_window_group_limit_before_shuffle(spark, small_dir):
    plan = get_physical_plan(QUERIES["top_terms_per_genre"](spark, small_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
