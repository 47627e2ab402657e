"""Runs pipeline stages with durable checkpoints, so that a run can resume after a restart.

Each stage writes to a uniquely named directory and is committed by publishing a ``<name>.json``
manifest next to it. An interrupted run loses at most one stage and never reads partial output.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from weftline.errors import OutputExistsError
from weftline.sources.files import Files
from weftline.sources.scratch import scratch_scope

# Takes the session, the input documents and the input data directory; returns the output documents.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


@dataclass(frozen=True)
class FinishedStage:
    """A completed stage's input and output Parquet paths and its output row count."""

    name: str
    input_path: str
    output_path: str
    n_rows: int


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    run_dir: str,
) -> list[FinishedStage]:
    """Apply the ``stages`` to ``<data_dir>/documents.parquet``, skipping those that are finished.

    Raises ``OutputExistsError`` if ``run_dir`` holds a stage that was made from another input path.
    """
    data_dir = data_dir.rstrip("/")
    fs = Files(spark)
    input_path = f"{data_dir}/documents.parquet"
    finished_stages = []
    for name, stage in stages:
        manifest_path = f"{run_dir}/{name}.json"
        if not fs.exists(manifest_path):
            output_path = fs.new_folder(run_dir, name).path
            with scratch_scope(spark):
                stage(spark, spark.read.parquet(input_path), data_dir).write.parquet(
                    output_path
                )
            result = FinishedStage(
                name, input_path, output_path, spark.read.parquet(output_path).count()
            )
            fs.publish_text(manifest_path, json.dumps(asdict(result)))
        result = FinishedStage(**json.loads(fs.read_text(manifest_path)))
        if result.input_path != input_path:
            raise OutputExistsError(
                f"{manifest_path} was made from {result.input_path}, not {input_path}"
            )
        finished_stages.append(result)
        input_path = result.output_path
    return finished_stages
