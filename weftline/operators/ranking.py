"""Ranking operators that avoid moving a whole group or table into a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weftline.sources.scratch import materialize

# Number of low bits in which ``monotonically_increasing_id`` stores a row's position in its partition.
_POSITION_BITS = 33

# Top-k queries up to this limit use a per-task heap; larger ones sort all rows.
MAX_HEAP_ROWS = 10_000


def top_per_group(
    rows: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based row number in ``place``.

    Spark pushes a small limit below the shuffle, so a hot group shuffles at most ``k`` rows per
    input partition. For a larger limit, each group is first limited within each partition.
    """

    def limit_per_key(df: DataFrame, *keys: str) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return df.withColumn("place", row_number).where(F.col("place") <= k)

    if k > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = rows.withColumn("_part", F.spark_partition_id())
        rows = limit_per_key(with_partition_id, *group_cols, "_part").drop("_part")
    return limit_per_key(rows, *group_cols)


def _partition_offset(partition_id: Column, sizes: Mapping[int, int]) -> Column:
    """Return the sum of the ``sizes`` of all preceding partitions."""
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    # One SQL literal is much faster to build than a column literal per partition.
    return F.get(
        F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), partition_id
    )


def global_rank(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a consecutive, 0-based row number across all rows, sorted by ``order_by``.

    Rows are range-partitioned, sorted and numbered within each partition. Only the partition sizes
    are collected to the driver, to compute each partition's offset.
    """
    sorted_df = materialize(
        rows.orderBy(*order_by).withColumn("_serial", F.monotonically_increasing_id())
    ).frame
    partition_id = F.shiftright("_serial", _POSITION_BITS).cast("int")
    position = F.col("_serial").bitwiseAND((1 << _POSITION_BITS) - 1)

    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    return sorted_df.withColumn(
        output_col, _partition_offset(partition_id, sizes) + position
    ).drop("_serial")


def running_total(
    rows: DataFrame, order_by: Sequence[Column | str], value_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of the integer ``value_col``, excluding the current row.

    As in ``global_rank``, each range partition is summed separately and only its total is collected.
    """
    partitioned = rows.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    materialized = materialize(partitioned).frame
    range_id = F.col("_range")
    totals = dict(materialized.groupBy(range_id).agg(F.sum(value_col)).collect())
    window = Window.partitionBy(range_id).orderBy(*order_by)
    local_sum = F.zeroifnull(
        F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    return (
        materialized.repartitionById(max(totals, default=0) + 2, range_id)
        .withColumn(output_col, _partition_offset(range_id, totals) + local_sum)
        .drop("_range")
    )


def top_k_rows(rows: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows sorted by ``order_by``. A large result stays distributed."""
    if k <= MAX_HEAP_ROWS:
        return rows.orderBy(*order_by).limit(max(k, 0))
    ranked = global_rank(rows, order_by, "_rank")
    return ranked.where(F.col("_rank") < float(k)).orderBy("_rank").drop("_rank")


def latest_per_key(rows: DataFrame, key: str, version: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``version`` for each key; a null version counts as oldest.

    Uses an aggregate rather than a window, so a hot key is partially aggregated before the shuffle.
    """
    value_cols = [name for name in rows.columns if name != key and name not in version]
    latest = rows.groupBy(key).agg(
        F.max(F.struct(*version, *value_cols)).alias("newest")
    )
    return latest.select(key, "newest.*").select(*rows.columns)
