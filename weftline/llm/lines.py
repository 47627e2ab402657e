"""Column expressions for working with newline-delimited text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from weftline.llm.words import WHITE_SPACE


def split_lines(text: Column | str) -> Column:
    return F.split(text, "\n")


def trimmed(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITE_SPACE))


def count_words(text: Column | str) -> Column:
    return F.zeroifnull(F.regexp_count(text, F.lit(f"[^{WHITE_SPACE}]+"))).cast("long")


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count - 1``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def evaluate_once(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def join_lines_except(lines: Column, excluded_indices: Column) -> Column:
    """Join ``lines`` with newlines, skipping those at the zero-based ``excluded_indices``."""
    kept_indices = F.array_except(index_range(F.size(lines)), excluded_indices)
    return F.array_join(F.transform(kept_indices, lambda i: lines[i]), "\n")
