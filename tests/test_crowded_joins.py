"""Tests that similarity joins stay exact and scale linearly on inputs that make naive joins quadratic."""

import random

import pytest

from tests.brute_force import similar_pairs
from tests.build import sets_frame
from tests.compare import assert_rows
from weftline.incremental.set_index import SetIndex
from weftline.operators.similarity import families, joins, pigeonholes, summaries
from weftline.operators.similarity.encoding import encode_in_natural_order
from weftline.operators.similarity.matching import Matcher
from weftline.operators.similarity.measures import Jaccard
from weftline.settings import ROWS_PER_BUCKET, TILE_ROWS, overridden


def make_near_duplicate_sets(n_sets):
    """Return variants of a base set that each drop two elements and add a common and a rare one."""
    rng = random.Random(n_sets)
    base_elements = [f"c{n}" for n in range(30)]
    return {
        set_id: {
            *rng.sample(base_elements, 28),
            f"common{rng.randrange(9)}",
            f"rare{set_id // 3}",
        }
        for set_id in range(n_sets)
    }


def test_threshold_sweep_on_near_duplicates_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(families, "RARE_EDIT", 12)
    monkeypatch.setattr(families, "MAX_COMMON_EDITS", 4)
    rng, catalog = random.Random(4), make_near_duplicate_sets(200)
    pool = [f"c{n}" for n in range(20, 38)]
    catalog |= {
        set_id: set(rng.sample(pool, rng.randrange(8, 19)))
        for set_id in range(200, 320)
    }
    catalog |= {set_id: catalog[set_id % 7] for set_id in range(400, 430)}
    catalog |= {
        set_id: catalog[set_id % 5] | {f"own{set_id}"} for set_id in range(500, 520)
    }
    pairs, expected = similar_pairs(catalog, 0.3), []
    for percent in range(30, 101, 2):
        matching_pairs = [pair[:2] for pair in pairs if pair[2] >= percent / 100]
        expected.append(
            (percent, len(matching_pairs), len(set().union(*matching_pairs)))
        )
    with overridden(spark, {TILE_ROWS.key: 100}):
        sweep_df = summaries.threshold_sweep(
            sets_frame(spark, catalog), range(30, 101, 2)
        )
        assert_rows(sweep_df, expected)


def test_threshold_sweep_scales_linearly_with_near_duplicate_count(spark, monkeypatch):
    original_meetings = Matcher._meetings
    rows_by_size = {}

    def count_candidates(*args):
        candidates_df = original_meetings(*args)
        rows_by_size[size] += candidates_df.count()
        return candidates_df

    monkeypatch.setattr(Matcher, "_meetings", count_candidates)
    for size in (2_000, 4_000):
        rows_by_size[size] = 0
        sets_df = sets_frame(spark, make_near_duplicate_sets(size))
        matches = joins.match_sets(sets_df, Matcher(Jaccard(0.5), counting=True))
        rows_by_size[size] += families.count_partners(
            matches.near_members, Jaccard(0.5)
        ).count()
    assert rows_by_size[4_000] < 2.2 * rows_by_size[2_000] < 200_000


@pytest.mark.parametrize("threshold", [0.28, 0.5, 0.8])
def test_pigeonhole_filter_finds_all_pairs_across_set_sizes(spark, threshold):
    rng, catalog = random.Random(5), {}
    for cluster in range(150):
        pool = [
            f"e{cluster % 50}x{n}" for n in range(rng.choice([2, 3, 5, 9, 25, 70]))
        ] + ["all"]
        for set_id in range(5 * cluster, 5 * cluster + 5):
            catalog[set_id] = set(rng.sample(pool, rng.randint(1, len(pool))))
    result_df = joins.similarity_join(
        sets_frame(spark, catalog), threshold, joins.NATURAL
    )
    assert_rows(result_df, similar_pairs(catalog, threshold))


def test_element_shared_by_all_sets_causes_no_key_collisions(spark):
    unique_elements_sql = "transform(sequence(0, int(id % 9)), n -> id || 'x' || n)"
    sets_df = spark.range(20_000).selectExpr(
        "id", "true", f"array_append({unique_elements_sql}, '0')"
    )
    groups_df = encode_in_natural_order(
        sets_df.toDF("id", "probe", "elements")
    ).withColumnRenamed("id", "group")
    collisions_df = pigeonholes.find_key_collisions(groups_df, Jaccard(0.5))
    assert collisions_df.where("group1 != group2").isEmpty()


def test_small_batch_prunes_buckets_of_large_index(spark, tmp_path):
    sets_df = spark.range(3_000).selectExpr(
        "id", "array('all', 'a' || id, 'b' || id) AS elements"
    )
    with overridden(spark, {ROWS_PER_BUCKET.key: 200}):
        index = SetIndex(spark, str(tmp_path), 0.7)
        index.add(index.prepare(sets_df), "first")
    candidates_df = index.partners_of(
        index.prepare(sets_frame(spark, {-1: ["all", "a7", "b7", "new"]}))
    )
    assert_rows(candidates_df, [(7, ["all", "a7", "b7"])])
    assert len(list(tmp_path.glob("sets/*/bucket=*"))) == 16
    assert sum("/sets/" in file for file in candidates_df.inputFiles()) == 1
