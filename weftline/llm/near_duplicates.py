"""N-gram Jaccard similarity self-join of a corpus, with results per document instead of per pair.

Documents with identical shingle sets are treated as exact duplicates and processed as one set. An
LSH forest generates candidate groups (``lsh_forest``), each link is verified against the full
shingle sets (``verification``), and the connected components form the near-duplicate classes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftline.llm.arrays import build_list_array
from weftline.llm.batches import Columns, map_text_chunks
from weftline.llm.corpus import DOC_KEY, Corpus, to_doc_id, join_stored, store
from weftline.llm.lsh_forest import LshForest, shingle_sets
from weftline.llm.verification import verify_groups
from weftline.operators.graph.components import weak_component_labels
from weftline.sources.scratch import MaterializedTable


def jaccard_classes(documents: DataFrame, forest: LshForest = LshForest()) -> DataFrame:
    """Return ``(doc_id, class_id, class_size, n_links)`` for each row.

    Two rows are linked if the Jaccard similarity of their shingle sets is at least the forest's
    threshold. ``n_links`` counts the other rows linked to a row, including exact duplicates and
    repeated rows. There are no false positives; see ``LshForest`` for the false negative rate.
    Each connected component is a class, identified by its smallest id. Null texts and texts
    without words have no links.
    """
    classes = _assign_document_classes(Corpus(documents), forest)
    class_id = to_doc_id("first_doc").alias("class_id")
    return classes.select(to_doc_id(), class_id, "class_size", "n_links")


def drop_near_duplicates(
    documents: DataFrame, forest: LshForest = LshForest()
) -> DataFrame:
    """Keep only the first row, in corpus order, of each class found by ``jaccard_classes``."""
    corpus = Corpus(documents)
    is_first = (F.col("doc") == F.col("first_doc")) & (
        F.col("digest") == F.col("first_digest")
    )
    duplicate_flags = _assign_document_classes(corpus, forest).where(
        F.col("class_size") > 1
    )
    duplicate_flags = duplicate_flags.groupBy(
        *DOC_KEY, is_first.alias("is_first")
    ).count()
    duplicate_flags = store(duplicate_flags, most=F.max("count"))

    rows = join_stored(corpus.rows, duplicate_flags, DOC_KEY, "left")
    rows = rows.where(F.coalesce("is_first", F.lit(True)))
    if (duplicate_flags.metrics["most"] or 0) > 1:
        has_duplicate_key = F.zeroifnull("count") > 1
        rows = rows.where(~has_duplicate_key).union(
            rows.where(has_duplicate_key).dropDuplicates(DOC_KEY)
        )
    return corpus.restore(rows)


def _assign_document_classes(corpus: Corpus, forest: LshForest) -> DataFrame:
    """Return ``(*DOC_KEY, first_doc, first_digest, class_size, n_links)`` for each row."""
    sketch_columns = map_text_chunks(forest.sketch, "set long, signature binary")
    sketches = store(corpus.rows.select(*DOC_KEY, sketch_columns))
    rows = store(sketches.frame.drop("signature")).frame
    distinct_sets = store(
        sketches.frame.where(F.col("set").isNotNull())
        .groupBy("set")
        .agg(
            F.count("*").alias("n_copies"),
            F.min(F.struct(*DOC_KEY, "signature")).alias("first"),
        )
        .select("set", "n_copies", "first.*")
    )
    sketches.discard()
    candidates = _candidates(corpus, distinct_sets.frame, forest)
    links = store(verify_groups(candidates.frame, forest.threshold))
    candidates.discard()
    classes = _assign_set_classes(distinct_sets.frame, links.frame)
    distinct_sets.discard()
    links.discard()

    return join_stored(rows, classes, "set", "left", by=DOC_KEY).select(
        *DOC_KEY,
        F.coalesce("first_doc", "doc").alias("first_doc"),
        F.coalesce("first_digest", "digest").alias("first_digest"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.zeroifnull("n_links").alias("n_links"),
    )


def _candidates(
    corpus: Corpus, sets: DataFrame, forest: LshForest
) -> MaterializedTable:
    """Build the candidate table for ``verify_groups``. Only the candidates' texts are re-read.

    Near duplicates collide in many trees, so all nodes with the same minimum set id are merged into
    one group. A set's shingles are then shuffled about once rather than once per tree.
    """
    nodes = store(forest.nodes(sets))
    node_groups = store(
        nodes.frame.groupBy("node")
        .agg(F.min("set").alias("group"), F.count("*").alias("n_sets"))
        .where(F.col("n_sets") > 1)
    )
    candidate_sets = store(
        join_stored(nodes.frame, node_groups, "node", by=["set"])
        .groupBy("set")
        .agg(F.collect_set("group").alias("groups"))
        .join(sets.drop("signature"), "set")
    )

    def compute_shingles(texts: Sequence[bytes]) -> Columns:
        values, sizes = shingle_sets(texts, forest.shingle_words)
        return {"shingles": build_list_array(values.view(np.int64), sizes)}

    candidates = store(
        join_stored(corpus.texts, candidate_sets, DOC_KEY)
        .dropDuplicates(DOC_KEY)
        .select(
            "set",
            "n_copies",
            "groups",
            map_text_chunks(compute_shingles, "shingles array<long>"),
        )
    )
    for table in (nodes, node_groups, candidate_sets):
        table.discard()
    return candidates


def _assign_set_classes(sets: DataFrame, links: DataFrame) -> MaterializedTable:
    """Return ``(set, first_doc, first_digest, class_size, n_links)`` for each set with a link.

    Each set is labeled with its minimum peer. Only the few sets with multiple peers add edges
    between labels, so the connected components step never processes the members of a large cluster.
    """
    min_peer = F.array_min("peers")
    set_links = links.groupBy("set").agg(
        F.sum("n_links").alias("n_links"), F.collect_set("peer").alias("peers")
    )
    label_edges = set_links.select(
        min_peer.alias("src"), F.explode("peers").alias("dst")
    )
    label_edges = store(label_edges.where(F.col("src") != F.col("dst")).distinct())
    set_links = set_links.select("set", "n_links", min_peer.alias("label"))
    if label_edges.rows:
        components = store(
            weak_component_labels(label_edges.frame).toDF("label", "merged")
        )
        set_links = join_stored(set_links, components, "label", "left", by=["set"])
        set_links = set_links.select(
            "set", "n_links", F.coalesce("merged", "label").alias("label")
        )
    linked_sets = store(
        sets.drop("signature")
        .join(set_links, "set", "left")
        .withColumn("n_links", F.zeroifnull("n_links") + F.col("n_copies") - 1)
        .withColumn("label", F.coalesce("label", "set"))
        .where(F.col("n_links") > 0)
    )
    classes = store(
        linked_sets.frame.groupBy("label")
        .agg(
            F.min(F.struct(*DOC_KEY)).alias("first"),
            F.sum("n_copies").alias("class_size"),
        )
        .select("label", "first.*", "class_size")
        .toDF("label", "first_doc", "first_digest", "class_size")
    )
    set_classes = join_stored(linked_sets.frame, classes, "label", by=["set"])
    return store(
        set_classes.select("set", "first_doc", "first_digest", "class_size", "n_links")
    )
