"""Helpers for comparing results regardless of row order, with a floating-point tolerance."""

import math
import re

import duckdb

from weftline.settings import overridden
from weftline.sources.tables import SCHEMAS


def plain(value):
    """Convert Spark or DuckDB rows, structs and arrays to nested tuples."""
    if isinstance(value, dict):
        return plain(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(plain(item) for item in value)
    return value


def _order(value):
    if isinstance(value, tuple):
        return (1, [_order(item) for item in value])
    return (0, 0) if value is None else (1, value)


def _is_close(left, right):
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-15)
    return left == right


def to_sorted_rows(rows):
    """Return the rows of a DataFrame or iterable as a sorted list of tuples."""
    return sorted(
        map(plain, rows.collect() if hasattr(rows, "collect") else rows), key=_order
    )


def assert_rows(actual, expected):
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def get_physical_plan(df):
    """Return the DataFrame's physical plan with automatic broadcast joins disabled."""
    with overridden(df.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        return df.select("*")._jdf.queryExecution().executedPlan().toString()


def assert_scalable(plans):
    """Assert no Python UDFs, cross joins or single-partition sorts; only hot keys are broadcast."""
    for plan in plans:
        assert not re.search(r"Python|Pandas|CartesianProduct|NestedLoop", plan)
        assert all(
            "_hot_key" in join for join in re.findall(r"BroadcastHashJoin.*", plan)
        )
        assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view over each table."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection
