"""Run vectorized functions on a Spark task's rows in bounded chunks.

Each function returns a mapping of column names to arrays or lists, which is cast to a schema here.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weftline.llm.arrays import sizes_to_offsets, find_runs

Columns = Mapping[str, Any]

# Approximate bytes of text per chunk, small enough to keep the arrays in the CPU cache.
CHUNK_BYTES = 2**19


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _table(columns: Columns, schema: pa.Schema) -> pa.Table:
    return pa.table({name: columns[name] for name in schema.names}, schema=schema)


def pieces(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split rows into consecutive slices of total size within ``limit``, excluding the last row."""
    starts, _ = find_runs(sizes_to_offsets(sizes)[:-1] // limit)
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def iter_text_chunks(
    texts: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield the row slice and UTF-8 texts of each chunk. Nulls are treated as empty texts."""
    for row_slice in pieces(np.asarray(pc.binary_length(texts).fill_null(0)), limit):
        yield row_slice, np.asarray(
            texts[row_slice].cast(pa.large_binary()).fill_null(b"")
        ).tolist()


def computed_columns(
    compute: Callable[[Iterator[pa.StructArray]], Iterable[Columns]],
    schema: str,
    *inputs: Column,
) -> Column:
    """Wrap ``compute`` in an Arrow UDF and return its output columns for use in ``select``.

    ``compute`` must yield one output row per input row of the partition, in order. Only ``inputs``
    are sent to the Python worker, and downstream filters do not make Spark re-evaluate the UDF.
    """
    arrow_schema = _arrow_schema(schema)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in compute(batches):
            yield from _table(columns, arrow_schema).to_struct_array().chunks

    return F.inline(F.array(F.arrow_udf(run, schema)(F.struct(*inputs))))


def map_text_chunks(
    compute: Callable[..., Columns], schema: str, *extra_cols: str
) -> Column:
    """Apply ``compute(texts, *extra_cols)`` to each chunk of ``text`` via ``computed_columns``."""

    def run(batches):
        for batch in batches:
            texts, *columns = batch.flatten()
            for row_slice, chunk in iter_text_chunks(texts):
                yield compute(chunk, *(column[row_slice] for column in columns))

    return computed_columns(run, schema, *map(F.col, ["text", *extra_cols]))


def map_batches(
    df: DataFrame, compute: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``compute`` to each Arrow record batch of ``df`` and return the rows it yields."""
    arrow_schema = _arrow_schema(schema)

    def run(batches):
        for batch in batches:
            for columns in compute(batch):
                yield from _table(columns, arrow_schema).to_batches()

    return df.mapInArrow(run, schema)


def map_groups(
    groups: GroupedData, compute: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``compute`` to each group. The caller is responsible for bounding the group size."""
    arrow_schema = _arrow_schema(schema)
    return groups.applyInArrow(
        lambda group: _table(compute(group), arrow_schema), schema
    )


def map_cogroups(
    left: GroupedData,
    right: GroupedData,
    compute: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but for two tables cogrouped by key."""
    arrow_schema = _arrow_schema(schema)
    return left.cogroup(right).applyInArrow(
        lambda a, b: _table(compute(a, b), arrow_schema), schema
    )
