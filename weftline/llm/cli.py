"""The command line of the training-data operators."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from weftline.commands import run_command
from weftline.errors import WeftlineError
from weftline.llm import queries
from weftline.llm.audit import audit_copy
from weftline.llm.packing import pack_documents
from weftline.llm.token_ids import load_tokenizer
from weftline.sources.files import Files
from weftline.sources.scratch import scratch_scope

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: Sequence[Query] = (
    queries.quality_rules,
    queries.document_quality,
    queries.language_model_scores,
    queries.license_notices,
    queries.line_dedup,
    queries.passage_dedup,
    queries.near_duplicate_classes,
    queries.nearest_embeddings,
    queries.source_mix,
    queries.token_digests,
    queries.packed_sequences,
    queries.dataset_manifest,
    queries.phrase_collocations,
)


def write_query(
    spark: SparkSession, input_path: str, output_path: str, query: Query
) -> None:
    """Write a query's result as Parquet, and leave no intermediate tables behind."""
    Files(spark).require_absent(output_path)
    with scratch_scope(spark):
        query(spark, input_path).write.parquet(output_path)


def write_training_shards(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    sequence_length: int,
    shard_sequences: int,
    seed: int,
) -> None:
    """Pack the documents, and write the sequences' token ids as shuffled shards of equal size."""
    Files(spark).require_absent(output_path)
    documents = queries.read_table(spark, input_path)
    with scratch_scope(spark):
        packing = pack_documents(documents, load_tokenizer(), sequence_length)
        packing.write_shards(output_path, shard_sequences, seed=seed)


def write_audit(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    manifest_path: str,
    root: str,
) -> None:
    """Check that a copy of the documents is whole and unchanged, and write what differs."""
    Files(spark).require_absent(output_path)
    documents = queries.read_table(spark, input_path)
    entries = spark.read.parquet(manifest_path)
    with scratch_scope(spark):
        audit = audit_copy(documents, entries, root)
        audit.findings.write.parquet(output_path)
    if not audit.passed:
        raise WeftlineError(
            f"ids that differ: {audit.n_findings}; gaps in the manifest: {audit.n_gaps}"
        )


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one operator with production parameters over a folder of tables."""
    parser = argparse.ArgumentParser(prog="weftline.llm", description=main.__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        name: str, described: Callable, **defaults: Callable
    ) -> argparse.ArgumentParser:
        about = inspect.getdoc(described).replace("``", "")
        sub = commands.add_parser(name, help=about.splitlines()[0], description=about)
        sub.set_defaults(**defaults)
        sub.add_argument("input_path", help="a folder of Parquet tables")
        sub.add_argument("output_path", help="a folder that does not exist yet")
        return sub

    for query in QUERIES:
        command(query.__name__.replace("_", "-"), query, job=write_query, query=query)
    shards = command(
        "training-shards", write_training_shards, job=write_training_shards
    )
    shards.add_argument(
        "--sequence-length", type=int, default=1024, help="tokens per sequence"
    )
    shards.add_argument(
        "--shard-sequences", type=int, default=2**16, help="most rows of a shard"
    )
    shards.add_argument(
        "--seed", type=int, default=0, help="decides the order within each shard"
    )
    audit = command("audit-copy", write_audit, job=write_audit)
    audit.add_argument("manifest_path", help="the result of dataset-manifest")
    audit.add_argument("root", help="the dataset's hash, from a source that you trust")
    return run_command(parser, arguments)
