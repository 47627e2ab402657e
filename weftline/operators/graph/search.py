"""Iterative edge relaxation: nodes propagate labels along edges and keep the minimum they receive.

Shortest paths, hop counts and connected components all use this algorithm with different labels.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from weftline.operators.graph.layout import TransitionTable
from weftline.settings import ITERATIONS_PER_JOB
from weftline.sources.scratch import MaterializedTable, materialize

# The log of label updates is compacted when it has more entries than this.
MAX_LOG_ENTRIES = 8

# Logged ranks are cached, co-partitioned with the edges, once there are this many, and again
# whenever the log has grown by half. Below that, shuffling them once per job is cheaper than an
# extra join per step.
MIN_CACHED_RANKS = 500_000


@dataclass(frozen=True)
class Label:
    """The columns of a label, each mapped to an expression for its value after traversing an edge.

    Labels are compared by their ``rank`` columns in order, then by their ``tie_breaks``, which may
    be large and require a rank that changes along every edge. ``carried`` columns are propagated as
    payload. If ``worthwhile`` is given, a label traverses only the edges that satisfy it.
    """

    rank: Mapping[str, Column]
    tie_breaks: Mapping[str, Column] = field(default_factory=dict)
    carried: Mapping[str, Column] = field(default_factory=dict)
    worthwhile: Column | None = None

    def makes_move(self) -> Column:
        """Return a filter that retains every label at its node and also propagates fresh ones."""
        propagates = (
            F.col("fresh")
            if self.worthwhile is None
            else F.col("fresh") & self.worthwhile
        )
        return F.col("stay") | propagates

    def after_move(self) -> list[Column]:
        stay = F.col("stay")
        exprs = {**self.rank, **self.tie_breaks, **self.carried}
        return [
            (~stay).alias("fresh"),
            *(
                F.when(stay, F.col(name)).otherwise(expr).alias(name)
                for name, expr in exprs.items()
            ),
        ]

    def least(self) -> Column:
        """Return the aggregate for a node's minimum label. Ties go to the older, non-fresh one."""
        if self.tie_breaks or len(self.rank) > 1:
            return F.min(F.struct(*self.rank, *self.tie_breaks, "fresh", *self.carried))
        # Spark uses hash aggregation for plain numbers, whereas a struct requires a sort.
        (rank,) = self.rank
        old_rank = F.when(~F.col("fresh"), F.col(rank))
        improves = ~F.min(rank).eqNullSafe(F.min(old_rank))
        payload_cols = [
            F.when(improves, F.min_by(name, rank))
            .otherwise(F.min_by(name, old_rank))
            .alias(name)
            for name in self.carried
        ]
        return F.struct(F.min(rank).alias(rank), improves.alias("fresh"), *payload_cols)

    def rank_value(self) -> Column:
        return F.struct(*self.rank) if len(self.rank) > 1 else F.col(*self.rank)

    def cannot_beat(self, known_rank: Column) -> Column:
        rank = self.rank_value()
        return rank > known_rank if self.tie_breaks else rank >= known_rank


class Search:
    """The state of an iterative relaxation, starting from ``seeds`` of nodes and initial labels.

    Only *fresh* labels, those that improved in the last step, are propagated. Each Spark job runs
    several steps and logs the labels that improve on earlier results. Settled labels are never
    rewritten, and later jobs read only their ranks. A large search caches those ranks,
    co-partitioned with the edges, so the many small jobs near convergence do not reshuffle them.

    ``by`` names the seed columns that identify independent searches. Seeds that are not in the
    graph are dropped. Seeds with a ``fresh`` column, as returned by ``state``, resume a search.
    """

    def __init__(
        self,
        transitions: TransitionTable,
        seeds: DataFrame,
        label: Label,
        by: Sequence[str] = (),
    ):
        self.steps = 0
        self.settled = False
        self._spark = seeds.sparkSession
        self._walk = transitions
        self._label = label
        self._by = by
        self._keys = [*transitions.position, *by]

        self._makes_move = label.makes_move()
        self._after_move = [
            F.col("dst").alias("node"),
            *self._keys[1:],
            *label.after_move(),
        ]
        self._least = label.least().alias("best")
        self._is_beaten = [F.col(key) == F.col(f"known_{key}") for key in self._keys]
        self._is_beaten.append(label.cannot_beat(F.col("known_rank")))

        resumed = "fresh" in seeds.columns
        self.frontier = (
            seeds.where("fresh") if resumed else seeds.withColumn("fresh", F.lit(True))
        )
        # The log is ``_older + _recent``, and ``_cached_ranks`` covers the older part.
        self._older: list[MaterializedTable] = []
        self._recent: list[MaterializedTable] = [materialize(seeds)] if resumed else []
        self._cached_ranks: DataFrame | None = None

    def advance(
        self, max_steps: float = math.inf, **metrics: Column
    ) -> MaterializedTable:
        """Run one job and return the labels it improved, with ``metrics`` computed over them."""
        self._tidy_log()
        n_steps = int(min(ITERATIONS_PER_JOB.of(self._spark), max_steps))
        labels = self.frontier
        for _ in range(n_steps):
            messages = (
                self._walk.follow(labels)
                .where(self._makes_move)
                .select(*self._after_move)
            )
            labels = self._best_of(self._walk.gather(messages, *self._by))
            if self._older:
                labels = self._unless_beaten(labels, self._cached_ranks)
        if self._recent:
            labels = self._unless_beaten(labels, self._ranks(self._recent))
        improved = materialize(labels, n_fresh=F.count_if("fresh"), **metrics)

        self._recent.append(improved)
        self.frontier = improved.frame.where("fresh")
        self.settled = improved.metrics["n_fresh"] == 0
        self.steps += n_steps
        return improved

    def finish(self) -> DataFrame:
        """Run until convergence and return the final labels."""
        while not self.settled:
            self.advance()
        return self.labels()

    def state(self, ends: DataFrame | None = None) -> DataFrame:
        """Return the best label of every node reached so far, with its ``fresh`` flag.

        If ``ends`` is given, the log is filtered to its ``node`` values before being merged.
        """
        *earlier_entries, latest_entry = self._older + self._recent
        log_df = latest_entry.frame
        if earlier_entries:
            log_df = log_df.unionByName(
                self._read(earlier_entries).withColumn("fresh", F.lit(False))
            )
        if ends is not None:
            log_df = log_df.join(ends.select("node").distinct(), "node", "left_semi")
        return self._best_of(log_df.groupBy(*self._keys)) if earlier_entries else log_df

    def progress(self) -> DataFrame:
        """Return seeds from which another search can resume this one."""
        return self.state()

    def labels(self, ends: DataFrame | None = None) -> DataFrame:
        return self.state(ends).drop("fresh")

    def _best_of(self, grouped_labels: GroupedData) -> DataFrame:
        return grouped_labels.agg(self._least).select(*self._keys, "best.*")

    def _read(self, entries: Sequence[MaterializedTable]) -> DataFrame:
        paths = [entry.folder.path for entry in entries]
        return self._spark.read.schema(entries[0].frame.schema).parquet(*paths)

    def _ranks(self, entries: Sequence[MaterializedTable]) -> DataFrame:
        return self._read(entries).select(
            *self._keys, self._label.rank_value().alias("rank")
        )

    def _unless_beaten(self, labels: DataFrame, ranks: DataFrame) -> DataFrame:
        known_ranks = ranks.toDF(*(f"known_{name}" for name in ranks.columns))
        return labels.join(known_ranks.hint("merge"), self._is_beaten, "left_anti")

    def _tidy_log(self) -> None:
        n_older = sum(entry.rows for entry in self._older)
        n_recent = sum(entry.rows for entry in self._recent)
        is_fragmented = len(self._recent) > MAX_LOG_ENTRIES
        if n_recent > MIN_CACHED_RANKS and (is_fragmented or n_recent > n_older / 2):
            self._older, self._recent = self._older + self._recent, []
            if self._cached_ranks is not None:
                self._cached_ranks.unpersist()
            grouped_ranks = self._walk.gather(self._ranks(self._older), *self._by)
            self._cached_ranks = self._walk.cache(
                grouped_ranks.agg(F.min("rank").alias("rank")).sortWithinPartitions(
                    *self._keys
                )
            )
        elif is_fragmented:
            # Exclude the latest entry from compaction, since the frontier reads from it.
            *entries_to_compact, latest_entry = self._recent
            best_labels = self._best_of(
                self._read(entries_to_compact).groupBy(*self._keys)
            )
            self._recent = [materialize(best_labels), latest_entry]
            for entry in entries_to_compact:
                entry.discard()
