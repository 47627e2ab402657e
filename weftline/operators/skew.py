"""Salted joins for skewed data, where a few hot keys account for much of the input.

Adaptive query execution (AQE) splits a skewed join only if both inputs come directly from a
shuffle, and it measures input bytes, so it misses joins whose *output* is skewed. This module
detects hot keys from exact counts and salts them: their rows are distributed across slices, one per
salt value, and the matching rows on the other side are replicated to every slice. Without hot keys,
every method falls back to the unsalted operation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftline.settings import HOT_KEY_THRESHOLD, TILE_ROWS
from weftline.sources.scratch import MaterializedTable

# Caps the size of the broadcast hot key table. A key outside the top 10,000 accounts for less than
# 1/10,000 of the rows and is joined without salting.
MAX_HOT_KEYS = 10_000
MAX_SLICES = 100_000

SLICE_COLUMN = "_slice"
_HOT_KEY_COLUMN = "_hot_key"
_N_SLICES_COLUMN = "_n_slices"


@dataclass(frozen=True)
class HotKeys:
    """Key values with too many rows for a single task. Falsy if there are none.

    ``tiled`` marks a many-to-many join. It uses the lower ``TILE_ROWS`` limit and a fixed number
    of partitions, since AQE would otherwise coalesce slices that are small in bytes.
    """

    table: DataFrame | None = None
    n_slices: int = 0
    tiled: bool = False

    def __bool__(self) -> bool:
        return self.table is not None

    @classmethod
    def find(cls, rows: DataFrame, key: str, *, tiled: bool = False) -> HotKeys:
        """Detect hot keys by counting rows per ``key``, in one pass with map-side aggregation."""
        return cls._select(
            rows.groupBy(key).agg(F.count("*").alias("_rows")), key, "_rows", tiled
        )

    @classmethod
    def from_counts(
        cls,
        counts: MaterializedTable,
        key: str,
        count: str,
        *,
        tiled: bool = False,
        tolerated: int = 0,
    ) -> HotKeys:
        """Detect hot keys from materialized counts whose maximum is the ``largest`` metric.

        If the maximum is within the limit or ``tolerated``, no key is hot and no Spark job runs.
        """
        if (counts.metrics["largest"] or 0) <= max(
            tolerated, cls._limit(counts.frame, tiled)
        ):
            return cls()
        return cls._select(counts.frame, key, count, tiled)

    @staticmethod
    def _limit(frame: DataFrame, tiled: bool) -> int:
        return (TILE_ROWS if tiled else HOT_KEY_THRESHOLD).of(frame.sparkSession)

    @classmethod
    def _select(cls, counts: DataFrame, key: str, count: str, tiled: bool) -> HotKeys:
        limit = cls._limit(counts, tiled)
        top_keys = (
            counts.where(F.col(count) > limit)
            .groupBy(F.col(key).alias(_HOT_KEY_COLUMN))
            .agg(
                F.least(F.ceil(F.sum(count) / limit), F.lit(MAX_SLICES)).alias(
                    _N_SLICES_COLUMN
                )
            )
            .orderBy(F.desc(_N_SLICES_COLUMN))
            .limit(MAX_HOT_KEYS)
        )
        # Collect once so that both sides of a join are salted using an identical table.
        arrow_table = top_keys.toArrow()
        if not arrow_table.num_rows:
            return cls()
        table = counts.sparkSession.createDataFrame(arrow_table, top_keys.schema)
        return cls(
            table,
            min(sum(arrow_table[_N_SLICES_COLUMN].to_pylist()), MAX_SLICES),
            tiled,
        )

    @property
    def slice_key(self) -> list[str]:
        """The salt column that ``spread`` and ``copy`` add as an extra join key, if any."""
        return [SLICE_COLUMN] if self else []

    def _look_up(self, rows: DataFrame, key: str, how: str) -> DataFrame:
        return rows.join(
            F.broadcast(self.table), F.col(key).eqNullSafe(F.col(_HOT_KEY_COLUMN)), how
        )

    def hot_rows(self, rows: DataFrame, key: str) -> DataFrame:
        return (
            self._look_up(rows, key, "left_semi") if self else rows.where(F.lit(False))
        )

    def other_rows(self, rows: DataFrame, key: str) -> DataFrame:
        return self._look_up(rows, key, "left_anti") if self else rows

    def spread(self, rows: DataFrame, key: str, by: Sequence[str]) -> DataFrame:
        """Assign each row a salt for its key. Hashing ``by`` keeps it deterministic on retry."""
        if not self:
            return rows
        salt = F.coalesce(F.pmod(F.xxhash64(*by), F.col(_N_SLICES_COLUMN)), F.lit(0))
        return self._look_up(rows, key, "left").select(
            *rows.columns, salt.alias(SLICE_COLUMN)
        )

    def copy(self, rows: DataFrame, key: str) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        if not self:
            return rows
        salts = F.explode(
            F.sequence(F.lit(0), F.coalesce(F.col(_N_SLICES_COLUMN) - 1, F.lit(0)))
        )
        return self._look_up(rows, key, "left").select(
            *rows.columns, salts.alias(SLICE_COLUMN)
        )

    def join(
        self,
        rows: DataFrame,
        other: DataFrame,
        on: str | Sequence[str],
        how: str = "inner",
        *,
        by: Sequence[str],
    ) -> DataFrame:
        """Run a salted ``rows.join(other, on, how)``, where ``rows`` is the skewed side.

        Supports inner, left, semi and anti joins. The first column of ``on`` is the skewed key.
        ``by`` names the columns hashed for the salt, which should vary among rows with one key.
        """
        keys = [on] if isinstance(on, str) else list(on)
        rows = self.spread(rows, keys[0], by)
        other = self.copy(other, keys[0])
        keys += self.slice_key
        if self.tiled:
            spark = rows.sparkSession
            shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
            partitions = max(
                shuffle_partitions, 4 * spark.sparkContext.defaultParallelism
            )
            rows = rows.repartition(partitions, *keys).hint("merge")
            other = other.repartition(partitions, *keys)
        return rows.join(other, keys, how).drop(SLICE_COLUMN)


def skew_join(
    rows: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    by: Sequence[str],
    tiled: bool = False,
) -> DataFrame:
    """Detect hot keys in ``rows`` and run a salted join.

    ``rows`` is evaluated twice, so it should be cheap to compute.
    """
    key = on if isinstance(on, str) else on[0]
    return HotKeys.find(rows, key, tiled=tiled).join(rows, other, on, how, by=by)
