"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a result truncates its lineage, lets it survive executor loss, gives the optimizer
accurate size statistics, and collects metrics for the next step without another pass over the data.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from weftline.errors import WeftlineError
from weftline.settings import get_parent_session
from weftline.sources.files import Files, ManagedDirectory

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope_dir: ContextVar[ManagedDirectory | None] = ContextVar(
    "scope_folder", default=None
)
_application_dirs: dict[str, ManagedDirectory] = {}


def shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Local mode falls back to the warehouse."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and not spark.sparkContext.master.startswith("local"):
        raise WeftlineError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return root or spark.conf.get("spark.sql.warehouse.dir")


def _get_application_dir(spark: SparkSession) -> ManagedDirectory:
    root = shared_root(spark)
    key = f"{spark.sparkContext.applicationId} {root}"
    if key not in _application_dirs:
        _application_dirs[key] = Files(spark).new_folder(root, "weftline")
        _application_dirs[key].remove_at_exit()
    return _application_dirs[key]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block when it exits.

    DataFrames built in the block may read those tables, so write or collect them inside it.
    Outside any scope, intermediate tables are retained until the application exits.
    """
    directory = Files(spark).new_folder(shared_root(spark), "weftline")
    token = _scope_dir.set(directory)
    try:
        yield
    finally:
        _scope_dir.reset(token)
        directory.remove()


def scratch_folder(spark: SparkSession, label: str) -> ManagedDirectory:
    """Allocate a unique directory path in the innermost active scope."""
    parent = _scope_dir.get() or _get_application_dir(spark)
    return Files(spark).new_folder(parent.path, label)


@dataclass(frozen=True)
class MaterializedTable:
    """An intermediate table and the metrics collected while writing it."""

    frame: DataFrame
    metrics: Mapping[str, Any]
    folder: ManagedDirectory

    @property
    def rows(self) -> int:
        return self.metrics["rows"]

    def discard(self) -> None:
        self.folder.remove()


def materialize(frame: DataFrame, **metrics: Column) -> MaterializedTable:
    """Write ``frame`` to shared storage, computing the named aggregates in the same job."""
    spark = get_parent_session(frame.sparkSession)
    directory = scratch_folder(spark, "table")
    observation = Observation()
    metric_exprs = [
        metric.alias(name) for name, metric in {"rows": F.count("*"), **metrics}.items()
    ]
    frame.observe(observation, *metric_exprs).write.parquet(directory.path)
    return MaterializedTable(
        spark.read.schema(frame.schema).parquet(directory.path),
        observation.get,
        directory,
    )
