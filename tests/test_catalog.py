"""Tests that a stored catalog avoids unnecessary shuffles."""

from tests.brute_force import similar_pairs
from tests.build import sets_frame
from tests.compare import assert_rows, get_physical_plan
from weftline.incremental.catalog import SimilarPairs
from weftline.operators.similarity import encoding


def test_new_catalog_skips_redundant_merge_and_element_count(
    spark, tmp_path, monkeypatch
):
    original_count = encoding.count_elements
    count_calls = []
    monkeypatch.setattr(
        encoding,
        "count_elements",
        lambda *args: count_calls.append(args) or original_count(*args),
    )
    sets = {1: set("abcx"), 2: set("abcy"), 3: set("cd"), 4: set("z")}
    pairs = SimilarPairs(spark, str(tmp_path), threshold=0.5)
    pairs.create(sets_frame(spark, sets).toDF("set_id", "elements"))
    assert_rows(pairs.read(), similar_pairs(sets, 0.5))
    assert not count_calls
    assert "Exchange" not in get_physical_plan(pairs.catalog.sets())
