"""Quality rules based on cross-document line frequency.

A line shared by many documents from one host is treated as boilerplate, such as a menu, footer or
banner. These lines are removed, and documents with little remaining content are rejected. Only
line hashes are shuffled, not the lines themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftline.llm.corpus import DOC_KEY, Corpus, join_stored, store
from weftline.llm.lines import join_lines_except, split_lines, evaluate_once
from weftline.sources.scratch import MaterializedTable


@dataclass(frozen=True)
class LineRules:
    """Thresholds for detecting boilerplate lines and rejecting documents.

    A line is boilerplate if it appears in more than ``max_documents`` documents of a host,
    regardless of host size. Lines of up to ``max_short_words`` words recur by chance on large
    hosts, so they must also appear in more than ``max_share`` of the host's documents. A document
    is depleted, and so rejected, if it retains fewer than ``min_words`` words or less than
    ``min_kept_share`` of its original words.

    Near-duplicates also share lines and would otherwise all be rejected. The first document to
    contain a set of frequent lines therefore keeps them if they form its *body*: more than half of
    its words, and either at least ``body_words`` words, or at least ``min_body_words`` words and
    ``body_share`` of the total.
    """

    max_documents: int = 3
    max_share: float = 0.002
    min_words: int = 20
    min_kept_share: float = 0.5
    max_short_words: int = 2
    body_words: int = 50
    min_body_words: int = 20
    body_share: float = 0.8

    def is_depleted(self, n_remaining: Column, n_words: Column) -> Column:
        return n_remaining < F.greatest(
            F.lit(self.min_words), self.min_kept_share * n_words
        )

    def is_body(self, n_shared: Column, n_words: Column) -> Column:
        share_threshold = F.greatest(
            F.lit(self.min_body_words), self.body_share * n_words
        )
        return (2 * n_shared > n_words) & (
            n_shared >= F.least(F.lit(self.body_words), share_threshold)
        )


@dataclass(frozen=True)
class Boilerplate:
    """The result of ``find_boilerplate``: the lines to remove from each affected document."""

    tallies: MaterializedTable
    host: Column | str
    rules: LineRules

    def strip(self, documents: DataFrame) -> DataFrame:
        """Remove boilerplate lines and flag the documents that pass the quality rules.

        ``documents`` must be the same documents that were passed to ``find_boilerplate``. Every
        row is returned, with ``n_removed_lines``, ``n_removed_words`` and ``kept``. A null text
        stays null; like an empty text, it has no words and so counts as depleted.
        """
        corpus = Corpus(documents, host=F.xxhash64(self.host))
        rules = self.rules
        line_numbers = F.col("removed.number")
        n_words = F.col("n_text_words")
        n_removed_lines = F.zeroifnull(F.array_size(line_numbers)).cast("long")
        n_removed_words = F.zeroifnull(_array_sum(F.col("removed.n_words")))
        cleaned = evaluate_once(
            split_lines("text"), lambda lines: join_lines_except(lines, line_numbers)
        )
        return corpus.restore(
            join_stored(corpus.rows, self.tallies, [*DOC_KEY, "host"], "left"),
            text=F.when(n_removed_lines > 0, cleaned).otherwise(F.col("text")),
            n_removed_lines=n_removed_lines,
            n_removed_words=n_removed_words,
            kept=F.coalesce(
                ~rules.is_depleted(n_words - n_removed_words, n_words), F.lit(True)
            ),
        )


def find_boilerplate(
    documents: DataFrame, host: Column | str = "source", rules: LineRules = LineRules()
) -> Boilerplate:
    """Find the lines whose per-host document frequency exceeds the thresholds in ``rules``.

    Lines are normalized before comparison: lowercased, with numbers replaced by 0 and whitespace
    collapsed. Blank lines are kept. Document frequency counts distinct texts, so a page that is
    only mirrored many times is not boilerplate and is left to deduplication. Rows with a null host
    are grouped as one host.
    """
    corpus = Corpus(documents, host=F.xxhash64(host))
    lines = store(_hash_lines(corpus.rows))
    frequent_lines = _find_frequent_lines(lines.frame, rules)

    is_first = (F.col("doc") == F.col("first_doc")).alias("is_first")
    entry = F.when(is_first.isNotNull(), F.struct("number", "n_words", is_first))
    first_seen = F.filter("frequent", lambda line: line["is_first"])
    is_original = rules.is_body(
        _array_sum(first_seen["n_words"]), F.col("n_text_words")
    )
    removed = F.when(is_original, F.array_except("frequent", first_seen)).otherwise(
        F.col("frequent")
    )
    doc_stats = store(
        join_stored(lines.frame, frequent_lines, "line", "left", by=DOC_KEY)
        .groupBy(*DOC_KEY, "host")
        .agg(
            F.collect_set(entry).alias("frequent"),
            F.max("n_text_words").alias("n_text_words"),
        )
        .select(*DOC_KEY, "host", "n_text_words", removed.alias("removed"))
        .where((F.size("removed") > 0) | (F.col("n_text_words") < rules.min_words))
    )
    lines.discard()
    return Boilerplate(doc_stats, host, rules)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _normalize_text(text: Column) -> Column:
    collapsed = F.regexp_replace(F.lower(text), r"[ \t\x0B\f\r]{2,}|[\t\x0B\f\r]", " ")
    return F.regexp_replace(collapsed, "[0-9]+", "0")


def _hash_lines(rows: DataFrame) -> DataFrame:
    """Return ``(*DOC_KEY, host, n_text_words, number, line, n_words)`` for each line.

    ``line`` is the hash of the host and the normalized line, or null if the line is blank.
    """

    def line_stats(line: Column) -> Column:
        n_spaces = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" ")))
        return F.struct(
            F.when(line != "", F.xxhash64("host", line)).alias("line"),
            F.when(line != "", n_spaces + 1).otherwise(0).alias("n_words"),
        )

    lines = split_lines(_normalize_text(F.coalesce("text", F.lit(""))))
    lines = F.transform(F.transform(lines, lambda line: F.trim(line)), line_stats)
    doc_stats = evaluate_once(
        lines, lambda stats: F.array(F.struct(_array_sum(stats["n_words"]), stats))
    )
    return (
        rows.select(
            *DOC_KEY, "host", F.inline(doc_stats).alias("n_text_words", "lines")
        )
        .select(
            *DOC_KEY,
            "host",
            "n_text_words",
            F.posexplode("lines").alias("number", "entry"),
        )
        .select(*DOC_KEY, "host", "n_text_words", "number", "entry.*")
    )


def _find_frequent_lines(lines: DataFrame, rules: LineRules) -> MaterializedTable:
    """Return ``(line, first_doc)`` for the lines that exceed the frequency thresholds.

    Distinct counts shuffle on the counted column first, which avoids skew from a hot host or line.
    """
    n_texts = F.col("n_texts")
    is_short = F.col("n_words") <= rules.max_short_words
    host_counts = store(
        lines.where(F.col("number") == 0)
        .groupBy("host")
        .agg(F.count_distinct("digest").alias("n_host_texts"))
    )
    candidates = store(
        lines.where(F.col("line").isNotNull())
        .groupBy("host", "line", "n_words")
        .agg(
            F.count_distinct("digest").alias("n_texts"), F.min("doc").alias("first_doc")
        )
        .where(n_texts > rules.max_documents)
    )
    return store(
        join_stored(candidates.frame, host_counts, "host", by=["line"])
        .where(~is_short | (n_texts > rules.max_share * F.col("n_host_texts")))
        .select("line", "first_doc")
    )
