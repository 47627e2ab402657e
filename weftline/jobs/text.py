"""Reporting jobs for free text, with one record per line."""

from __future__ import annotations

from pyspark.sql import SparkSession

from weftline.operators import text
from weftline.sources.files import Files
from weftline.sources.lines import read_text
from weftline.sources.reports import write_lines


def avg_word_length(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Write the mean word length for each initial letter.

    The output is one file of ``letter<TAB>average`` lines, sorted by letter.
    """
    Files(spark).require_absent(output_path)
    averages = text.avg_word_length(read_text(spark, input_path))
    sorted_averages = averages.coalesce(1).sortWithinPartitions("letter")
    write_lines(sorted_averages, output_path, ["letter", "avg_len"])


def top_terms(spark: SparkSession, input_path: str, output_path: str, k: int) -> None:
    """Write the k terms that occur in the most lines.

    The output is ``term<TAB>count`` lines, sorted by count descending, with ties broken by term.
    """
    Files(spark).require_absent(output_path)
    write_lines(
        text.top_terms(read_text(spark, input_path), k),
        output_path,
        ["term", "n_lines"],
    )
