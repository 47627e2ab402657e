import random
from datetime import date, datetime
from os.path import dirname

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from tests.brute_force import best_routes, similar_pairs, valid_edges
from tests.build import (
    EDGE_SCHEMA,
    WEIGHTED_EDGE_SCHEMA,
    frame,
    link_graph,
    road_network,
    set_catalog,
)
from tests.compare import assert_rows
from weftline.errors import OutputExistsError, WeftlineError
from weftline.incremental.catalog import SetCatalog, SimilarPairs
from weftline.incremental.components import Components
from weftline.incremental.inlinks import InlinkLists
from weftline.incremental.network import EDGE, RoadNetwork
from weftline.incremental.routes import ResumableSearch, RouteTable
from weftline.incremental.vocabulary import Vocabulary
from weftline.plans.inputs import split_loads_by_day
from weftline.settings import ROWS_PER_BUCKET, overridden
from weftline.sources.tables import SCHEMAS


def march_timestamp(day):
    return datetime(2024, 3, day, 23, 59)


def expected_routes(source, edges):
    return [(node, *route) for node, route in best_routes(edges, source).items()]


@pytest.mark.parametrize("days", [[], [None], [5, 5, None], [1, 2, 3, 4, 9, 14, None]])
def test_split_loads_contain_every_row_exactly_once(spark, days):
    rows = [(index, day and march_timestamp(day)) for index, day in enumerate(days)]
    loads = dict(
        split_loads_by_day(frame(spark, "id int, at timestamp_ntz", rows), "at", 3)
    )
    assert len(loads) == 3
    assert_rows([row for load_df in loads.values() for row in load_df.collect()], rows)


def test_vocabulary_add_is_idempotent(spark, tmp_path):
    loads = {
        "late": [("ant Ant bee", march_timestamp(9))],
        "undated": [("ant cat", None), (None, None)],
        "empty": [],
        "early": [("ant", march_timestamp(2))],
    }
    for load_id in [*loads, "late"]:
        lines_df = frame(spark, "text string, written_at timestamp_ntz", loads[load_id])
        Vocabulary(spark, str(tmp_path)).add(lines_df, load_id)
    march_2 = date(2024, 3, 2)
    march_9 = date(2024, 3, 9)
    expected = [
        ("ant", 3, march_2, march_9),
        ("bee", 1, march_9, march_9),
        ("cat", 1, None, None),
    ]
    assert_rows(Vocabulary(spark, str(tmp_path)).read(), expected)


def test_incremental_inlink_lists_match_full_recompute(spark, either_way, tmp_path):
    edges = link_graph(seed=2) + [(7, 0)] * 15
    for load_id in (0, 1, 1, 2, 0):
        InlinkLists(spark, str(tmp_path)).add(
            frame(spark, EDGE_SCHEMA, edges[load_id::3]), f"load {load_id}"
        )
    sorted_edges = sorted(valid_edges(edges))
    sources_by_node = {
        node: [src for src, dst in sorted_edges if dst == node]
        for _, node in sorted_edges
    }
    expected = [
        (node, len(sources), sources) for node, sources in sources_by_node.items()
    ]
    assert_rows(InlinkLists(spark, str(tmp_path)).read(), expected)


def test_merge_keeps_latest_change_per_edge_across_batches(spark, either_way, tmp_path):
    unchanged_edges = [("kept", 1, node, 1.0) for node in range(10)]
    edges = [
        *unchanged_edges,
        *unchanged_edges,
        ("gone", 2, 3, 1.0),
        ("spoilt", 3, 4, 1.0),
        ("broken", None, 4, 1.0),
    ]
    edges += [("edited", 4, node, 1.0) for node in range(10)]
    changes = [
        (1, "edited", False, 4, 5, 7.0, march_timestamp(5)),
        (2, "edited", False, 4, 5, 8.0, march_timestamp(5)),
        (3, "gone", True, None, None, None, march_timestamp(5)),
        (4, "spoilt", False, 3, 4, None, march_timestamp(5)),
        (5, "new", False, 9, 9, -1.0, march_timestamp(5)),
        (6, "unknown", True, None, None, None, march_timestamp(5)),
    ]
    late_changes = [
        (7, "gone", False, 0, 0, 0.0, march_timestamp(4)),
        (8, "spoilt", False, 0, 0, 0.0, march_timestamp(4)),
    ]

    network = RoadNetwork(spark, str(tmp_path))
    for batch in (changes + changes, late_changes, changes):
        network.create(frame(spark, SCHEMAS["road_edges"], edges))
        network.merge(frame(spark, SCHEMAS["road_changes"], batch))
        assert_rows(
            network.edges(),
            [*unchanged_edges, ("edited", 4, 5, 8.0), ("new", 9, 9, -1.0)],
        )
    assert_rows(network.quarantine().select("edge_id"), [("broken",), ("spoilt",)])


def test_interrupted_search_resumes_from_last_complete_checkpoint(spark, tmp_path):
    edges = road_network(seed=2)
    first_run = ResumableSearch(spark, str(tmp_path))
    first_run.begin(frame(spark, WEIGHTED_EDGE_SCHEMA, edges), 0)
    first_run.run(max_steps=1)
    with pytest.raises(WeftlineError, match="not finished"):
        first_run.routes()

    # Simulate the partial files left by an interrupted checkpoint write.
    (tmp_path / "progress" / "part-torn").mkdir()
    (tmp_path / "progress" / "part-torn" / "part-0.parquet").write_bytes(b"PAR1")
    (tmp_path / "progress" / "commits" / "000000000003.json.torn.draft").write_text(
        '{"vers'
    )

    second_run = ResumableSearch(spark, str(tmp_path))
    with pytest.raises(OutputExistsError):
        second_run.begin(frame(spark, WEIGHTED_EDGE_SCHEMA, []), 0)
    second_run.run(steps_per_save=2)
    assert_rows(second_run.routes(), expected_routes(0, edges))


def test_refreshed_routes_match_full_recompute(spark, either_way, tmp_path):
    rng = random.Random(1)
    base_edges = valid_edges(road_network(seed=3))
    costlier_edges = [
        (a, b, weight + rng.choice([0, 0, 2]))
        for a, b, weight in base_edges
        if rng.random() < 0.8
    ]
    for edges in (base_edges, costlier_edges, [*base_edges, (5, 900, 1.0)]):
        table = RouteTable(spark, str(tmp_path), source=0)
        table.refresh(frame(spark, WEIGHTED_EDGE_SCHEMA, edges))
        assert_rows(table.read(), expected_routes(0, edges))


def test_removing_last_source_edge_clears_all_routes(spark, tmp_path):
    table = RouteTable(spark, str(tmp_path), source=0)
    table.refresh(frame(spark, WEIGHTED_EDGE_SCHEMA, [(0, 1, 1.0), (1, 2, 1.0)]))
    table.refresh(frame(spark, WEIGHTED_EDGE_SCHEMA, [(1, 2, 1.0)]))
    assert table.read().collect() == []


def test_refreshed_pairs_match_full_recompute(spark, tmp_path):
    catalog = set_catalog(seed=3)
    pairs = SimilarPairs(spark, str(tmp_path), 0.5)
    pairs.create(
        frame(spark, SCHEMAS["set_records"], [(k, list(v)) for k, v in catalog.items()])
    )

    (deleted_id, updated_id, _), *_, (emptied_id, template_id, _) = similar_pairs(
        catalog, 0.5
    )
    changes = [
        (1, deleted_id, True, None, march_timestamp(2)),
        (2, deleted_id, False, list(catalog[deleted_id]), march_timestamp(1)),
        (3, updated_id, False, [*catalog[template_id], None, ""], march_timestamp(2)),
        (4, emptied_id, False, None, march_timestamp(2)),
        (5, 7000, False, ["brand", "new"], march_timestamp(2)),
        (6, 7001, False, ["new", "brand", "new"], march_timestamp(2)),
    ]
    catalog |= {updated_id: catalog[template_id], emptied_id: set()}
    catalog |= {7000: {"brand", "new"}, 7001: {"brand", "new"}}
    del catalog[deleted_id]
    for _ in range(2):
        pairs.apply(frame(spark, SCHEMAS["set_changes"], changes))
        assert_rows(pairs.read(), similar_pairs(catalog, 0.5))


def test_finds_pairs_across_change_batches_with_bucket_pruning(
    spark, tmp_path, monkeypatch
):
    records_df = spark.range(3_000).selectExpr(
        "id", "array('all', 'a' || id, 'b' || id)"
    )
    with overridden(spark, {ROWS_PER_BUCKET.key: 200}):
        SimilarPairs(spark, str(tmp_path), 0.7).create(
            records_df.toDF("set_id", "elements")
        )
    buckets = {str(path) for path in tmp_path.rglob("bucket=*")}
    original_parquet = DataFrameReader.parquet
    scanned_buckets = set()

    def parquet_spy(reader, *paths):
        scanned_buckets.update(
            bucket for bucket in buckets if {bucket, dirname(bucket)} & set(paths)
        )
        return original_parquet(reader, *paths)

    monkeypatch.setattr(DataFrameReader, "parquet", parquet_spy)
    new_elements = ["a7", "b7", "x"]
    old_elements = ["all", "a5", "b5"]
    for batch in (
        [(5, ["all", *new_elements])],
        [(-1, new_elements), (-2, old_elements)],
    ):
        pairs = SimilarPairs(spark, str(tmp_path), 0.7)
        changes = [
            (set_id, set_id, False, elements, march_timestamp(1))
            for set_id, elements in batch
        ]
        pairs.apply(frame(spark, SCHEMAS["set_changes"], changes))
    assert_rows(pairs.read(), [(5, 7, 0.75), (-1, 5, 0.75)])
    assert 0 < len(scanned_buckets) < len(buckets) / 3


def test_bucketed_catalog_drops_superseded_rows_and_preserves_layout(spark, tmp_path):
    for day in (2, 3, 1):
        catalog = SetCatalog(spark, str(tmp_path), bucketed=day == 2)
        catalog.apply(
            frame(
                spark,
                SCHEMAS["set_changes"],
                [(day, 8, False, ["a"], march_timestamp(day))],
            )
        )
    assert_rows(catalog.read(), [(8, ["a"], 3)])
    assert spark.read.parquet(*catalog.read().inputFiles()).count() == 1


def test_small_changes_write_few_rows(spark, tmp_path):
    def count_stored_rows():
        return sum(
            pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
        )

    inlinks = InlinkLists(spark, f"{tmp_path}/inlinks")
    components = Components(spark, f"{tmp_path}/components")
    network = RoadNetwork(spark, f"{tmp_path}/network")
    routes = RouteTable(spark, f"{tmp_path}/routes", source=1)
    pairs = SimilarPairs(spark, f"{tmp_path}/pairs", 0.5)
    tree_df = (
        spark.range(2, 500).selectExpr("string(id)", "id DIV 2", "id", "1D").toDF(*EDGE)
    )
    network.create(tree_df)
    routes.refresh(tree_df)
    pairs.create(tree_df.selectExpr("dst AS set_id", "array(string(src)) AS elements"))
    for table in (inlinks, components):
        table.add(tree_df, "first")
    files_before = set(tmp_path.rglob("*.parquet"))
    n_rows_before = count_stored_rows()

    network.merge(
        frame(
            spark,
            SCHEMAS["road_changes"],
            [(1, "499", False, 1, 499, 1.0, march_timestamp(1))],
        )
    )
    routes.refresh(network.edges())
    pairs.apply(
        frame(spark, SCHEMAS["set_changes"], [(1, 2, False, ["9"], march_timestamp(1))])
    )
    for table in (inlinks, components):
        table.add(frame(spark, EDGE_SCHEMA, [(0, 7)]), "second")
    assert (
        files_before <= set(tmp_path.rglob("*.parquet"))
        and count_stored_rows() - n_rows_before < 15
    )
    assert_rows(routes.read().where("node = 499"), [(499, 1.0, 1, [1, 499])])
    assert_rows(components.read().drop("node").distinct(), [(0, 500)])
