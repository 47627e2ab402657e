"""Performance tuning settings, read from the Spark session. None of them affects results."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Setting:
    """A positive integer setting, configurable with ``--conf`` or ``spark.conf.set``."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1, not {value}")
        return value


# Keys with more rows than this are treated as skewed and split into chunks of about this size.
HOT_KEY_THRESHOLD = Setting("spark.weftline.hotKeyRows", 50_000)

# The equivalent threshold for many-to-many joins, where work is quadratic in a key's row count.
TILE_ROWS = Setting("spark.weftline.tileRows", 1_000)

# Target number of narrow rows per sort or aggregation task, used when the row count is known.
TASK_ROWS = Setting("spark.weftline.taskRows", 2_000_000)

# Hops that a graph search runs in one Spark job before checkpointing.
ITERATIONS_PER_JOB = Setting("spark.weftline.stepsPerJob", 4)

# Iterations after which a search contracts the graph's chains and continues on shortcut edges.
ITERATIONS_BEFORE_SHORTCUTTING = Setting("spark.weftline.stepsBeforeShortcuts", 40)

# Target rows per bucket of a stored index, roughly the amount a single-key lookup reads.
ROWS_PER_BUCKET = Setting("spark.weftline.bucketRows", 200_000)

# Lines per sort task when writing a clustered report.
RUN_ROWS = Setting("spark.weftline.runRows", 2_000_000)

DEFAULT_SESSION_CONF = {
    "spark.ui.enabled": "false",
    # Iterative jobs rerun the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_parent_sessions: WeakKeyDictionary[SparkSession, SparkSession] = WeakKeyDictionary()


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a session builder with the recommended defaults. Any other session also works."""
    return SparkSession.builder.appName(app_name).config(map=DEFAULT_SESSION_CONF)


@contextmanager
def overridden(spark: SparkSession, values: Mapping[str, str | int]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def clone_session(spark: SparkSession, values: Mapping[str, str | int]) -> SparkSession:
    """Create a session with the same config plus the ``values`` overrides, leaving ``spark`` as is."""
    cloned_session = spark.newSession()
    # Disable artifact isolation, which would force all generated code to be recompiled.
    target_conf = {
        **spark.conf.getAll,
        "spark.sql.artifact.isolation.enabled": "false",
        **values,
    }
    for key, value in target_conf.items() - cloned_session.conf.getAll.items():
        cloned_session.conf.set(key, str(value))
    return cloned_session


def create_child_session(
    spark: SparkSession, values: Mapping[str, str | int]
) -> SparkSession:
    """Like ``clone_session``, but materialized tables are read back in the caller's session."""
    child_session = clone_session(spark, values)
    _parent_sessions[child_session] = get_parent_session(spark)
    return child_session


def get_parent_session(spark: SparkSession) -> SparkSession:
    """Return the root parent of a session from ``create_child_session``, otherwise ``spark``."""
    return _parent_sessions.get(spark, spark)


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind ``df`` to ``spark``, relying on a union inheriting the session of its left side."""
    if df.sparkSession is spark:
        return df
    return spark.range(0).limit(0).select().unionByName(df, allowMissingColumns=True)
