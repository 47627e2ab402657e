"""Command-line interface for the text, graph and set jobs."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import SparkSession

from weftline.commands import run_command
from weftline.jobs import graph, loading, similarity, text
from weftline.operators.similarity.joins import BY_FREQUENCY, ORDERS
from weftline.plans.catalog import QUERIES
from weftline.sources.files import Files
from weftline.sources.lines import read_lines
from weftline.sources.scratch import scratch_scope


def run_query(
    spark: SparkSession, input_path: str, output_path: str, name: str
) -> None:
    """Run a predefined query over a directory of tables and write its result as Parquet."""
    Files(spark).require_absent(output_path)
    with scratch_scope(spark):
        QUERIES[name](spark, input_path).write.parquet(output_path)


def _make_file_job(loader: Callable) -> Callable:
    @wraps(loader)
    def job(
        spark: SparkSession, input_path: str, output_path: str, strict: bool
    ) -> None:
        with scratch_scope(spark):
            loader(read_lines(spark, input_path), output_path, strict=strict)

    return job


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="weftline", description="Text, graph and set jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, job: Callable) -> argparse.ArgumentParser:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("input_path", help="a file or folder")
        subparser.add_argument("output_path", help="a folder that does not exist yet")
        if "strict" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--strict", action="store_true", help="fail on malformed lines"
            )
        return subparser

    add_command("avg-word-length", text.avg_word_length)
    add_command("top-terms", text.top_terms).add_argument(
        "k", type=int, help="the number of terms"
    )
    add_command("reverse-graph", graph.reverse_graph).add_argument(
        "--split-lists",
        action="store_true",
        help="continue very long lists on further lines",
    )

    paths_parser = add_command("shortest-paths", graph.shortest_paths)
    paths_parser.add_argument(
        "source", type=int, help="the node that routes start from"
    )
    paths_parser.add_argument(
        "--many-files", action="store_true", help="leave the report in its parts"
    )
    add_command("simplify-roads", graph.simplify_roads).add_argument(
        "keep",
        type=int,
        nargs="*",
        help="nodes that must not be merged into a shortcut",
    )
    add_command("audit-roads", graph.audit_roads)

    join_parser = add_command("similarity-join", similarity.similarity_join)
    ranked_parser = add_command(
        "ranked-similarity-join", similarity.ranked_similarity_join
    )
    dedup_parser = add_command("dedup-pairs", similarity.dedup_pairs)
    for subparser in (join_parser, ranked_parser):
        subparser.add_argument(
            "threshold", type=float, help="the least similarity, from 0 to 1"
        )
    for subparser in (join_parser, ranked_parser, dedup_parser):
        subparser.add_argument("n_files", type=int, help="the most output files")
    join_parser.add_argument(
        "--order", choices=ORDERS, default=BY_FREQUENCY, help="element order"
    )
    ranked_parser.add_argument(
        "file_system", nargs="?", help="URI of the file system with the paths"
    )

    add_command("load-links", _make_file_job(loading.load_links))
    add_command("load-roads", _make_file_job(loading.load_roads))
    add_command("load-sets", _make_file_job(loading.load_sets))
    add_command("query", run_query).add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code."""
    return run_command(_build_parser(), argv)
