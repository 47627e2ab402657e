"""End-to-end CLI tests from text input to text output. Malformed input lines are synthetic."""

from pathlib import Path

import pytest

from tests.brute_force import similar_pairs
from tests.build import (
    frame,
    set_catalog,
    write_text_file,
    read_output_files,
    read_output_lines,
)
from tests.compare import assert_rows
from weftline.cli import main
from weftline.jobs.loading import load_links
from weftline.settings import overridden
from weftline.sources import scratch

TEXT = [
    "Apple apple, ant!",
    "bee-Bear (ant) 9lives",
    "",
    "cat\\dog c++ éclair café",
    "ant_bee",
]
LINKS = ["0\t1", "10\t1", "2\t1", "2\t1\textra", "1\t10", "2\t2", "", "5", "x\t1"]
ROADS = ["0 0 1 10.0", "1 0 2 5.0", "2 2 1 3.0", "3 1 3 1.0", "4 2 3 4.0", "5 3 10 2.0"]
ROADS += ["6 3 10 7.0", "7 7 0 1.0", "8 3 0 1.0", "9 0 10 NaN"]
SETS = [
    "1 a b c",
    "2 c b a a",
    "3 a b d",
    "10 a b c",
    "010 d e",
    "4 x y",
    "5 y",
    "6",
    "#7 y",
]
PAIRS = [
    "(1,2)\t1.0",
    "(1,3)\t0.5",
    "(1,10)\t0.6",
    "(2,3)\t0.5",
    "(2,10)\t0.6",
    "(3,10)\t0.6",
]
PAIRS += ["(4,5)\t0.5"]


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def run(spark, tmp_path, output, monkeypatch):
    """Provide a helper that runs a command on input lines, checks scratch cleanup and returns the exit code."""
    scratch_dir = tmp_path / "shared"
    scratch_dir.mkdir()
    monkeypatch.setattr(scratch, "shared_root", lambda spark: str(scratch_dir))

    def run_command(command, lines, *args):
        exit_code = main([command, write_text_file(tmp_path, lines), output, *args])
        assert list(scratch_dir.iterdir()) == []
        return exit_code

    return run_command


def read_quarantined_lines(spark, output):
    return spark.read.parquet(f"{output}-quarantine").select("line")


def test_avg_word_length_writes_one_sorted_file(run, output):
    assert run("avg-word-length", TEXT) == 0
    assert read_output_files(output) == [
        ["a\t3.8", "b\t3.3333333333333335", "c\t3.3333333333333335", "d\t3.0"]
    ]


@pytest.mark.parametrize(
    ("k", "expected"),
    [("4", ["ant\t3", "bee\t2", "apple\t1", "bear\t1"]), ("0", []), ("-1", [])],
)
def test_top_terms_are_written_in_order(run, output, k, expected):
    assert run("top-terms", TEXT, k) == 0
    assert Path(output).is_dir() and read_output_lines(output) == expected


def test_reverse_graph_sorts_numerically_across_files(spark, run, output):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert run("reverse-graph", LINKS) == 0
    assert len(read_output_files(output)) > 1
    assert read_output_lines(output) == ["1\t0,2,2,10", "2\t2", "10\t1"]
    assert_rows(read_quarantined_lines(spark, output), [("5",), ("x\t1",)])


def test_split_lists_writes_long_adjacency_list_on_multiple_lines(hot, run, output):
    assert (
        run("reverse-graph", [f"{node}\t0" for node in range(40)], "--split-lists") == 0
    )
    nodes, chunks = zip(
        *(line.split("\t") for line in read_output_lines(output)), strict=True
    )
    assert len(nodes) > 1 and set(nodes) == {"0"}
    assert ",".join(chunks) == ",".join(map(str, range(40)))


def test_strict_mode_fails_before_writing(run, output, capsys):
    assert run("reverse-graph", LINKS, "--strict") == 1
    assert "2 malformed lines" in capsys.readouterr().err
    assert not Path(output).exists()


def test_shortest_paths_writes_one_file_sorted_by_node(run, output):
    assert run("shortest-paths", ROADS, "0") == 0
    assert read_output_files(output) == [
        [
            "0\t0.0\t0",
            "1\t8.0\t0->2->1",
            "2\t5.0\t0->2",
            "3\t9.0\t0->2->3",
            "10\t11.0\t0->2->3->10",
        ]
    ]


def test_negative_cycle_fails_the_job(run, output, capsys):
    assert run("shortest-paths", [*ROADS, "x 3 0 -10"], "0") == 1
    assert "negative cycle" in capsys.readouterr().err
    assert not Path(output).exists()


@pytest.mark.parametrize("order", ["frequency", "natural"])
def test_similarity_join_threshold_is_inclusive(spark, run, output, order):
    assert run("similarity-join", SETS, "0.5", "1", "--order", order) == 0
    assert read_output_files(output) == [PAIRS]
    assert_rows(read_quarantined_lines(spark, output), [("#7 y",)])


def test_pair_files_are_sorted_and_partitioned_by_first_id(run, output):
    catalog = set_catalog(seed=2)
    lines = [" ".join([str(set_id), *elements]) for set_id, elements in catalog.items()]
    assert run("similarity-join", lines, "0.5", "3") == 0

    expected = {
        f"({a},{b})\t{similarity}": (a, b)
        for a, b, similarity in similar_pairs(catalog, 0.5)
    }
    assert sorted(read_output_lines(output)) == sorted(expected)
    pairs_per_file = [
        [expected[line] for line in lines] for lines in read_output_files(output)
    ]
    assert 1 < len(pairs_per_file) <= 3 and all(
        pairs == sorted(pairs) for pairs in pairs_per_file
    )
    first_ids = [{a for a, _ in pairs} for pairs in pairs_per_file]
    assert sum(map(len, first_ids)) == len(set().union(*first_ids))


def test_ranked_join_also_writes_element_counts_and_order(run, output):
    assert run("ranked-similarity-join", SETS, "0.5", "1", "file:///") == 0
    assert read_output_lines(output) == PAIRS
    expected_counts = ["a\t4", "b\t4", "c\t3", "d\t2", "e\t1", "x\t1", "y\t2"]
    assert sorted(read_output_lines(f"{output}-counts")) == expected_counts
    assert read_output_lines(f"{output}-order") == ["e", "x", "d", "y", "c", "a", "b"]


def test_dedup_pairs_is_idempotent(run, output):
    assert (
        run("dedup-pairs", ["(10,9)\t0.5", "(9,10)\t0.25", "(2,2)\t0.00001"], "1") == 0
    )
    assert main(["dedup-pairs", output, f"{output}-again", "1"]) == 0
    assert read_output_lines(output) == ["(2,2)\t1.0E-5", "(9,10)\t0.5"]
    assert read_output_lines(f"{output}-again") == read_output_lines(output)


@pytest.mark.parametrize(
    ("command", "lines", "table"),
    [
        ("load-links", ["1\t2", "1\t2", "", "oops"], [(1, 2), (1, 2)]),
        ("load-roads", ["e 1 2 -3", "", "oops"], [("e", 1, 2, -3.0)]),
        (
            "load-sets",
            ["7 b", "07 a b", "8", "", "oops"],
            [(7, ["a", "b"], 2), (8, [], 1)],
        ),
    ],
)
def test_loaders_write_typed_table_and_quarantine_malformed_lines(
    spark, run, output, command, lines, table
):
    assert run(command, lines) == 0
    assert_rows(spark.read.parquet(output), table)
    assert_rows(read_quarantined_lines(spark, output), [("oops",)])


def test_load_links_reports_status_per_line_and_preserves_quarantined_ids(
    spark, output
):
    lines_df = frame(
        spark, "line_id long, line string", [(1, "4\t5"), (2, " 4 5 "), (3, None)]
    )
    expected = [(1, "ok", 4, 5), (2, "malformed", None, None), (3, "blank", None, None)]
    assert_rows(load_links(lines_df, output), expected)
    assert_rows(spark.read.parquet(f"{output}-quarantine"), [(2, " 4 5 ")])


@pytest.mark.parametrize(
    "command",
    [
        "avg-word-length",
        "top-terms 1",
        "reverse-graph",
        "shortest-paths 0",
        "similarity-join 0.5 1",
        "ranked-similarity-join 0.5 1",
        "dedup-pairs 1",
        "load-links",
        "query node_degrees",
    ],
)
def test_existing_output_path_is_rejected_and_not_overwritten(
    run, output, command, capsys
):
    Path(output).mkdir()
    existing_file = Path(write_text_file(output, ["kept"]))
    name, *args = command.split()
    assert run(name, [], *args) == 1
    assert "already exists" in capsys.readouterr().err
    assert list(Path(output).iterdir()) == [existing_file]


@pytest.mark.parametrize(
    "arguments", [("1.1", "1"), ("-0.1", "1"), ("0.5", "0"), ("half", "1")]
)
def test_invalid_arguments_fail_without_output(run, output, arguments):
    assert run("similarity-join", SETS, *arguments) == 1
    assert not Path(output).exists()


def test_missing_input_fails(spark, tmp_path, output):
    assert main(["avg-word-length", str(tmp_path / "missing"), output]) == 1


def test_builtin_query_writes_parquet(spark, small_dir, output):
    assert main(["query", small_dir, output, "mutual_links"]) == 0
    assert spark.read.parquet(output).count() > 0
