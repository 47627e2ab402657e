"""Queries that run the operators with production parameters on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftline.llm.bpe import Vocabulary, encode_and_decode
from weftline.llm.classifier import train_classifier
from weftline.llm.collocations import top_collocations, find_collocations
from weftline.llm.graph_search import nearest_neighbors
from weftline.llm.licenses import scan_licenses
from weftline.llm.line_dedup import remove_repeated_lines
from weftline.llm.line_frequency import find_boilerplate
from weftline.llm.lookup import score_texts
from weftline.llm.manifest import (
    FIELDS,
    build_manifest,
    compute_root_from_proof,
    leaf_hash,
    proof_hash,
)
from weftline.llm.mixing import round_robin_weights, plan_mix
from weftline.llm.near_duplicates import jaccard_classes
from weftline.llm.nn_descent import build_graph
from weftline.llm.packing import pack_documents
from weftline.llm.ppm import train_ppm
from weftline.llm.site_priors import classify_with_sites
from weftline.llm.suffix_dedup import remove_repeated_passages
from weftline.llm.text_figures import (
    TEXT_STAT_COLUMNS,
    is_short_or_repetitive,
    with_text_stats,
)
from weftline.llm.token_ids import load_tokenizer
from weftline.llm.unigram import make_baseline_scorer

# Mixing weights, assigned to sources round-robin.
SOURCE_WEIGHTS = (1, 2, 3)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _join_scores(scores: DataFrame, other_scores: DataFrame) -> DataFrame:
    """Deduplicate ``other_scores`` and join it to ``scores`` on null-safe doc_id and digest."""
    other_scores = other_scores.dropDuplicates(["doc_id", "digest"])
    other_scores = other_scores.withColumnsRenamed(
        {"doc_id": "same_id", "digest": "same_digest"}
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("same_id")) & (
        F.col("digest") == F.col("same_digest")
    )
    return scores.join(other_scores, join_condition)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under a PPM model and a unigram baseline.

    Both models are trained on 90% of the documents. The rest are flagged ``held_out`` for
    evaluation.
    """
    documents = read_table(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 10).eqNullSafe(0)
    train_df = documents.where(~is_held_out)
    return score_texts(
        documents, make_baseline_scorer(train_df), train_ppm(train_df).scorer()
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        *(
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
            "bits_per_byte",
        ),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality and toxicity probabilities from its text and site.

    ``source`` is used as the host and ``lang`` as the path. ``kept`` depends only on quality.
    """
    documents = read_table(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    quality, toxicity = (
        classify_with_sites(
            documents, train_classifier(documents, labels, label), "source", "lang"
        )
        for label in ("quality", "toxic")
    )
    toxicity = toxicity.select(
        "doc_id", "digest", F.col("probability").alias("toxicity")
    )
    return _join_scores(quality, toxicity).select(
        "doc_id",
        (F.col("probability") >= 0.5).alias("kept"),
        F.col("probability").alias("quality"),
        *("evidence", "host_rate", "path_rate", "toxicity"),
        (F.col("toxicity") > 0.5).alias("toxic"),
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages of 50 or more words, and report what was removed."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir), min_words=50)
    return deduplicated.select(
        "doc_id", "n_removed_words", "n_repeated_words", "removed", "text"
    )


def judged_by_rules(documents: DataFrame) -> DataFrame:
    """Strip per-source boilerplate, and also reject texts that were short or repetitive before."""
    stripped = find_boilerplate(documents, host="source").strip(
        with_text_stats(documents)
    )
    fails_base_rules = is_short_or_repetitive()
    return stripped.withColumns(
        {"base_failed": fails_base_rules, "kept": F.col("kept") & ~fails_base_rules}
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, removed boilerplate counts and filter result."""
    return judged_by_rules(read_table(spark, data_dir)).select(
        "doc_id",
        *TEXT_STAT_COLUMNS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's BPE token count and checksums of its token ids and decoded text."""
    return encode_and_decode(read_table(spark, data_dir), Vocabulary.load()).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with the position and text of each notice."""
    return scan_licenses(read_table(spark, data_dir)).select(
        "doc_id", "licenses", "notices"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mix, with at most three epochs."""
    return plan_mix(
        read_table(spark, data_dir), round_robin_weights(SOURCE_WEIGHTS)
    ).ledger()


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines that span at least 3 lines or 50 words."""
    deduplicated = remove_repeated_lines(
        read_table(spark, data_dir), min_lines=3, min_words=50
    )
    return deduplicated.select("doc_id", "n_removed_lines", "text")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbors by inner product for every 20th vector, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.where(F.col("vec_id") % 20 == 0)
    return nearest_neighbors(build_graph(embeddings), queries, k=20, skip_own_id=True)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class and link count at Jaccard >= 0.8 on five-word shingles."""
    return jaccard_classes(read_table(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in 1024-token training sequences."""
    segments = pack_documents(
        read_table(spark, data_dir), load_tokenizer(), 1024
    ).pieces()
    checksum = F.crc32("packed_ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dataset's Merkle root and an inclusion proof for each document."""
    return build_manifest(read_table(spark, data_dir)).entries().drop("notes")


def verify_manifest_proofs(
    documents: DataFrame, received_text_column: str
) -> DataFrame:
    """Return each document's hashes and whether its inclusion proof verifies the received text."""
    received_leaf = leaf_hash(
        [received_text_column if name == "text" else name for name in FIELDS]
    )
    return (
        build_manifest(documents, notes={"received": received_leaf})
        .entries()
        .select(
            *("doc_id", "leaf", "subroot", "root"),
            proof_hash().alias("proof_sha256"),
            compute_root_from_proof(F.col("notes.received")).alias("folded_root"),
        )
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2000 two- or three-word collocations per language.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the left and right parts of its
    weakest split, and ``n`` is the total word count.
    """
    top_phrases = top_collocations(find_collocations(read_table(spark, data_dir)), 2000)
    return top_phrases.toDF("lang", "rank", "phrase", "a", "l", "r", "n", "score")
