"""Load raw lines into typed Parquet tables.

``lines`` must have a ``line`` column. Any other columns, such as a line id or a file name, are
quarantined along with each malformed line so that it can be traced to its source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from weftline.jobs.intake import Parser, taking_in
from weftline.operators.similarity.stages import merge_partial_sets
from weftline.sources.lines import parse_edges, parse_sets, parse_weighted_edges


def _load(
    lines: DataFrame, parser: Parser, output_path: str, strict: bool
) -> DataFrame:
    with taking_in(lines, parser, output_path, strict) as ingestion:
        ingestion.records().write.parquet(output_path)
    return ingestion.ledger.drop("line")


def load_links(
    lines: DataFrame, output_path: str, *, strict: bool = False
) -> DataFrame:
    """Load a tab-separated edge list as a ``(src, dst)`` table.

    Returns one row per input line, with its parse ``status`` and parsed fields.
    """
    return _load(lines, parse_edges, output_path, strict)


def load_roads(
    lines: DataFrame, output_path: str, *, strict: bool = False
) -> DataFrame:
    """Load a weighted edge list as an ``(edge_id, src, dst, weight)`` table.

    Returns one row per input line, with its parse ``status`` and parsed fields.
    """
    return _load(lines, parse_weighted_edges, output_path, strict)


def load_sets(lines: DataFrame, output_path: str, *, strict: bool = False) -> DataFrame:
    """Load a file of sets as a ``(set_id, elements, n_lines)`` table with one row per id.

    Returns the written table.
    """
    with taking_in(lines, parse_sets, output_path, strict) as ingestion:
        records = merge_partial_sets(
            ingestion.records().withColumnRenamed("set_id", "id")
        )
        records = records.toDF("set_id", "elements", "n_lines")
        records.write.parquet(output_path)
    return lines.sparkSession.read.schema(records.schema).parquet(output_path)
