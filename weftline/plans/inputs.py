"""Input adapters that pass tables to jobs expecting text files or incremental loads."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weftline.sources.reports import write_lines
from weftline.sources.scratch import scratch_folder, scratch_scope


def new_output_path(spark: SparkSession) -> str:
    """Return an unused path in shared scratch space whose parent can also hold side outputs."""
    return f"{scratch_folder(spark, 'job').path}/output"


def run_on_text_files(job: Callable, lines: DataFrame, **job_kwargs) -> str:
    """Run a file-to-file job on a single-column table and return its output path.

    The table is staged as text files while the job runs, with nulls written as empty lines.
    """
    spark = lines.sparkSession
    output_path = new_output_path(spark)
    with scratch_scope(spark):
        input_path = scratch_folder(spark, "text").path
        write_lines(lines, input_path, lines.columns)
        job(spark, input_path, output_path, **job_kwargs)
    return output_path


def split_loads_by_day(
    df: DataFrame, timestamp_col: str, n_loads: int
) -> Iterator[tuple[str, DataFrame]]:
    """Split ``df`` into named loads of consecutive whole days. Null timestamps go in the first."""
    timestamp = F.col(timestamp_col)
    day = F.unix_date(F.to_date(timestamp))
    first_day, last_day = (
        bound or 0 for bound in df.agg(F.min(day), F.max(day)).first()
    )

    def get_start_date(load_index: int) -> Column:
        return F.date_from_unix_date(
            F.lit(first_day + (last_day - first_day + 1) * load_index // n_loads)
        )

    for load_index in range(n_loads):
        in_load = (timestamp >= get_start_date(load_index)) & (
            timestamp < get_start_date(load_index + 1)
        )
        yield f"load {load_index + 1}", df.where(
            in_load | timestamp.isNull() if load_index == 0 else in_load
        )
