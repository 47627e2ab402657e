"""Helpers for document tables, and for materializing and joining intermediate tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from weftline.operators.skew import skew_join
from weftline.settings import Setting, clone_session, bind_to_session, overridden
from weftline.sources.scratch import MaterializedTable, materialize

# A materialized table is broadcast only if its measured size is within this threshold.
BROADCAST_BYTES = Setting("spark.weftline.broadcastBytes", 32 * 2**20)

# The Arrow batch size limit set by ``limit_arrow_batch_size``. A single large row can exceed it.
ARROW_BATCH_BYTES = Setting("spark.weftline.arrowBatchBytes", 3 * 2**20)

# The internal columns that identify a document. They are never null, and sort in corpus order.
DOC_KEY = ["doc", "digest"]

# Sentinel for a null ``doc_id`` in the ``doc`` column.
MAX_DOC_ID = 2**63 - 1

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Corpus:
    """Documents whose input columns are aliased to avoid name collisions with internal columns.

    ``rows`` contains ``DOC_KEY`` if ``keyed``, the ``derived`` columns, ``text``, and all other
    input columns under generated aliases.
    """

    def __init__(
        self, documents: DataFrame, *, keyed: bool = True, **derived: Column | str
    ):
        self._places = [
            (name, "text" if name.lower() == "text" else f"_given{index}")
            for index, name in enumerate(documents.columns)
        ]
        if keyed:
            doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID))
            derived = {"doc": doc, "digest": F.xxhash64("text"), **derived}
        column_names = [*derived, *(alias for _, alias in self._places)]
        self.rows = documents.select(*derived.values(), "*").toDF(*column_names)

    @property
    def texts(self) -> DataFrame:
        return self.rows.select(*DOC_KEY, "text")

    def restore(self, rows: DataFrame, **results: Column) -> DataFrame:
        """Restore the input columns of ``rows``; ``results`` replace them by name or are appended."""
        input_columns = [
            results.get(name.lower(), F.col(alias)).alias(name)
            for name, alias in self._places
        ]
        input_names = {name.lower() for name, _ in self._places}
        new_columns = [
            result.alias(name)
            for name, result in results.items()
            if name not in input_names
        ]
        return rows.select(*input_columns, *new_columns)


def limit_arrow_batch_size(documents: DataFrame) -> DataFrame:
    """Bind ``documents`` to a session that limits Arrow batch size for them and derived results.

    Spark's default batches of 10,000 documents take tens of megabytes, with several copies in
    off-heap buffers and Python workers. Both retain that memory, so it accumulates across jobs.
    """
    spark = documents.sparkSession
    arrow_conf = {
        "spark.sql.execution.arrow.maxBytesPerBatch": ARROW_BATCH_BYTES.of(spark)
    }
    return bind_to_session(clone_session(spark, arrow_conf), documents)


def to_doc_id(doc: Column | str = "doc") -> Column:
    """Convert the ``doc`` column back to ``doc_id``, mapping the sentinel to null."""
    return F.nullif(doc, F.lit(MAX_DOC_ID)).alias("doc_id")


def _estimate_field_bytes(field: StructField) -> Column:
    """Estimate a field's size per row. Supports scalars, and arrays and structs of numbers."""
    data_type = field.dataType
    column = F.col(f"`{field.name.replace('`', '``')}`")
    if isinstance(data_type, StringType | BinaryType):
        return 8 + F.zeroifnull(F.octet_length(column)).cast("long")
    if isinstance(data_type, ArrayType):
        slots = (
            len(data_type.elementType) + 2
            if isinstance(data_type.elementType, StructType)
            else 1
        )
        return 24 + 8 * slots * F.zeroifnull(F.array_size(column)).cast("long")
    return F.lit(8)


def store(df: DataFrame, **metrics: Column) -> MaterializedTable:
    """Materialize ``df``, record its size as the ``bytes`` metric, and clean up shuffle files."""
    total_bytes = F.zeroifnull(
        F.sum(sum(map(_estimate_field_bytes, df.schema), F.lit(8)))
    )
    with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, bytes=total_bytes, **metrics)


def join_stored(
    rows: DataFrame,
    table: MaterializedTable,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    by: Sequence[str] = (),
) -> DataFrame:
    """Join a table from ``store``, using a broadcast join if it is small and a shuffle otherwise.

    Pass ``by`` if ``rows`` may have hot join keys; it names salting columns that vary within a key.
    """
    if table.metrics["bytes"] <= BROADCAST_BYTES.of(rows.sparkSession):
        return rows.join(F.broadcast(table.frame), on, how)
    if by:
        return skew_join(rows, table.frame, on, how, by=by)
    return rows.join(table.frame, on, how)


def find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Return the ``(*DOC_KEY, start, window)`` rows whose ``window`` occurs earlier in the corpus.

    The added ``first`` column holds the ``DOC_KEY`` and ``start`` of the first occurrence.
    ``windows`` is scanned more than once.
    """
    position = F.struct(*DOC_KEY, "start")
    first_occurrences = store(
        windows.groupBy("window")
        .agg(F.min(position).alias("first"), F.count("*").alias("n_places"))
        .where(F.col("n_places") > 1)
        .select("window", "first.*")
        .toDF("window", "first_doc", "first_digest", "first_start")
    )
    first_position = F.struct(
        *(F.col(f"first_{name}").alias(name) for name in [*DOC_KEY, "start"])
    )
    joined = join_stored(windows, first_occurrences, "window", by=[*DOC_KEY, "start"])
    return joined.where(position > first_position).select(
        *windows.columns, first_position.alias("first")
    )
