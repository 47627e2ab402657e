"""Pipeline from raw documents to token ids: clean, deduplicate, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve their input columns. Null and empty texts are filtered out by the
first stage and pass through the others; empty input produces empty output. No stage truncates long
texts. Duplicate rows are treated identically until the third stage deduplicates them, and ties
between documents are broken by the smallest id.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftline.commands import run_command
from weftline.llm.bpe import Vocabulary, encode_and_decode
from weftline.llm.corpus import Corpus, limit_arrow_batch_size, store
from weftline.llm.line_dedup import remove_repeated_lines
from weftline.llm.line_frequency import LineRules
from weftline.llm.lines import count_words
from weftline.llm.mixing import round_robin_weights, plan_mix
from weftline.llm.near_duplicates import drop_near_duplicates
from weftline.llm.queries import SOURCE_WEIGHTS, judged_by_rules, read_table
from weftline.llm.runs import run_stages


def _to_corpus(docs: DataFrame) -> Corpus:
    """Wrap the documents in a Corpus so that operator output cannot overwrite input columns."""
    return Corpus(docs, keyed=False, doc_id="doc_id", source="source")


def _restore_with_updated_text(
    docs: DataFrame, corpus: Corpus, rows: DataFrame
) -> DataFrame:
    length_columns = {}
    if "n_chars" in docs.columns:
        length_columns["n_chars"] = F.length("text").cast(
            docs.schema["n_chars"].dataType
        )
    return corpus.restore(rows, **length_columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop short, repetitive or heavily stripped documents."""
    corpus = _to_corpus(limit_arrow_batch_size(docs))
    return _restore_with_updated_text(
        docs, corpus, judged_by_rules(corpus.rows).where("kept")
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate spans of 3+ lines or 50+ words; drop documents that lose too much text."""
    corpus = _to_corpus(docs)
    deduped_df = remove_repeated_lines(
        corpus.rows.withColumn("n_words", count_words("text"))
    )
    is_depleted = LineRules().is_depleted(count_words("text"), F.col("n_words"))
    should_keep = (F.col("n_removed_lines") == 0) | ~is_depleted
    return _restore_with_updated_text(docs, corpus, deduped_df.where(should_keep))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(limit_arrow_batch_size(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the target weight of each source."""
    corpus = _to_corpus(docs)
    return corpus.restore(
        plan_mix(corpus.rows, round_robin_weights(SOURCE_WEIGHTS)).documents()
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as 32-bit token ids and flag whether the round trip is lossless."""
    lossless = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encode_and_decode(limit_arrow_batch_size(docs), Vocabulary.load()).select(
        "doc_id", "source", "n_tokens", "packed_ids", lossless.alias("lossless")
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", dedup_lines),
    ("near_duplicates", dedup_documents),
    ("mix_sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``<sf_dir>/documents.parquet``, writing each result to shared storage."""
    docs = read_table(spark, sf_dir)
    previous_output = None
    for _, stage in STAGES:
        output = store(stage(spark, docs, sf_dir))
        if previous_output:
            previous_output.discard()
        docs, previous_output = output.frame, output
    return docs


def prepare_corpus(spark: SparkSession, data_dir: str, run_dir: str) -> None:
    """Write each stage's output under ``run_dir`` and print its name, row count and path."""
    for stage in run_stages(spark, STAGES, data_dir, run_dir):
        print(stage.name, stage.n_rows, stage.output_path, sep="\t")


def main(arguments: Sequence[str] | None = None) -> int:
    """Clean, deduplicate, mix and tokenize a corpus. Rerun to resume after an interruption."""
    parser = argparse.ArgumentParser(prog="corpus_pipeline", description=main.__doc__)
    parser.set_defaults(job=prepare_corpus)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("run_dir", help="a folder for the results of the stages")
    return run_command(parser, arguments)


if __name__ == "__main__":
    sys.exit(main())
