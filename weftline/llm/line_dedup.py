"""Deletes repeated runs of lines by winnowing (Schleimer, Wilkerson and Aiken, 2003).

In every window of ``min_lines`` line hashes, the least is a *fingerprint*. Equal windows choose the
same line, so every repeated run is sure to share a fingerprint with its earlier occurrence. Each
position of a fingerprint is joined with the first one, never with all the others, and the match is
extended both ways. A run that is too short for a window but has ``min_words`` words is a
fingerprint as a whole. Built-in functions do all of the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftline.llm.corpus import (
    DOC_KEY,
    Corpus,
    join_stored,
    find_duplicate_windows,
    store,
)
from weftline.llm.lines import (
    index_range,
    join_lines_except,
    split_lines,
    evaluate_once,
    trimmed,
)
from weftline.llm.words import WHITE_SPACE

_POSITION_KEY = [*DOC_KEY, "position"]


def remove_repeated_lines(
    documents: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Delete every long run of whole lines that also starts earlier in corpus order.

    A run is long if it has at least ``min_lines`` lines or at least ``min_words`` words.
    Every row is returned, with its shortened ``text`` and ``n_removed_lines``. The earlier run may
    be in the same text, and may overlap the later. A full copy is left with an empty text.

    Lines are compared without the white space around them. Blank lines neither count nor break a
    run, and go only if they lie inside a deleted window. Null texts stay as they are.
    """
    if min_lines < 1:
        raise ValueError(f"min_lines must be at least 1, not {min_lines}")
    if min_words < 1:
        raise ValueError(f"min_words must be at least 1, not {min_words}")
    corpus = Corpus(documents)
    prints = store(_compute_fingerprints(corpus.texts, min_lines))
    matches = store(_extend_matches(prints.frame))
    prints.discard()
    wordy = store(_word_count_windows(corpus.texts, min_lines, min_words))
    repeats = store(
        _repeated_windows(matches.frame, min_lines)
        .withColumn("length", F.lit(min_lines))
        .union(find_duplicate_windows(wordy.frame).select(*DOC_KEY, "start", "length"))
        .groupBy(*DOC_KEY)
        .agg(F.collect_set(F.struct("start", "length")).alias("runs"))
        .select(
            *DOC_KEY,
            F.col("runs.start").alias("starts"),
            F.col("runs.length").alias("lengths"),
        )
    )
    matches.discard()
    wordy.discard()

    def shortened(lines: Column) -> Column:
        def result(gone: Column) -> Column:
            return F.struct(
                join_lines_except(lines, gone).alias("rest"), F.size(gone).alias("n")
            )

        return evaluate_once(
            _line_numbers(lines, F.col("starts"), F.col("lengths")), result
        )

    outcome = F.when(
        F.col("starts").isNotNull(), evaluate_once(split_lines("text"), shortened)
    )
    rows = join_stored(corpus.rows, repeats, DOC_KEY, "left").withColumn(
        "outcome", outcome
    )
    return corpus.restore(
        rows,
        text=F.coalesce("outcome.rest", "text"),
        n_removed_lines=F.zeroifnull("outcome.n").cast("long"),
    )


def _non_blank_lines() -> Column:
    return F.array_remove(F.transform(split_lines("text"), trimmed), "")


def _compute_fingerprints(texts: DataFrame, min_lines: int) -> DataFrame:
    """``(*KEY, position, fingerprint, before, after)``; positions count the lines with a word.

    ``before`` and ``after`` hold the hashes of the lines that share a window with the fingerprint,
    nearest first.
    """

    def chosen(hashes: Column) -> Column:
        def least_of_window(start: Column) -> Column:
            window = F.slice(hashes, start + 1, min_lines)
            return start + F.array_position(window, F.array_min(window)).cast("int") - 1

        def described(position: Column) -> Column:
            n_before = F.least(position, F.lit(min_lines - 1))
            return F.struct(
                position.alias("position"),
                hashes[position].alias("fingerprint"),
                F.reverse(F.slice(hashes, position - n_before + 1, n_before)).alias(
                    "before"
                ),
                F.slice(hashes, position + 2, min_lines - 1).alias("after"),
            )

        starts = index_range(F.size(hashes) - min_lines + 1)
        return F.transform(
            F.array_distinct(F.transform(starts, least_of_window)), described
        )

    hashes = F.transform(_non_blank_lines(), lambda line: F.xxhash64(line))
    return texts.select(*DOC_KEY, F.inline(evaluate_once(hashes, chosen)))


def _word_count_windows(texts: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """``(*KEY, start, length, window)`` for the runs with too few lines but with enough words."""

    def measured(line: Column) -> Column:
        # Words beyond ``min_words`` cannot change the outcome, so they are not counted.
        n_words = F.size(F.split(line, f"[{WHITE_SPACE}]+", min_words))
        return F.struct(F.xxhash64(line).alias("hash"), n_words.alias("n_words"))

    def windows(lines: Column) -> Column:
        def of_length(length: Column) -> Column:
            def is_wordy(start: Column) -> Column:
                counts = F.slice(lines, start + 1, length)["n_words"]
                return (
                    F.aggregate(counts, F.lit(0), lambda total, n: total + n)
                    >= min_words
                )

            def described(start: Column) -> Column:
                window = F.xxhash64(F.slice(lines, start + 1, length)["hash"]).alias(
                    "window"
                )
                return F.struct(start.alias("start"), length.alias("length"), window)

            return F.transform(
                F.filter(index_range(F.size(lines) - length + 1), is_wordy), described
            )

        return F.flatten(
            F.transform(index_range(F.lit(min_lines - 1)), lambda n: of_length(n + 1))
        )

    return texts.select(
        *DOC_KEY,
        F.inline(evaluate_once(F.transform(_non_blank_lines(), measured), windows)),
    )


def _extend_matches(prints: DataFrame) -> DataFrame:
    """The rows of repeated fingerprints, and for how many lines each agrees with the first.

    ``left`` and ``right`` are null for the first itself.
    """
    context = [*_POSITION_KEY, "before", "after"]
    firsts = store(
        prints.groupBy("fingerprint")
        .agg(F.count("*").alias("n_places"), F.min(F.struct(*context)).alias("first"))
        .where(F.col("n_places") > 1)
        .select("fingerprint", "n_places", "first.*")
        .withColumnsRenamed({name: f"first_{name}" for name in context})
    )
    is_later = F.array(*_POSITION_KEY) != F.array(
        *(f"first_{name}" for name in _POSITION_KEY)
    )

    def agreement(side: str) -> Column:
        same = F.zip_with(
            side, f"first_{side}", lambda own, other: own.eqNullSafe(other)
        )
        return F.when(
            is_later, F.array_position(F.array_append(same, False), False) - 1
        )

    return join_stored(prints, firsts, "fingerprint", by=_POSITION_KEY).select(
        *prints.columns,
        "n_places",
        agreement("before").alias("left"),
        agreement("after").alias("right"),
    )


def _repeated_windows(matches: DataFrame, min_lines: int) -> DataFrame:
    """``(*KEY, start)`` for every window that repeats an earlier one.

    Most lie within an extended match. But two later positions of a fingerprint can agree with each
    other where neither agrees with the first, so the windows left over are checked exactly.
    """
    n_before = F.size("before")
    n_after = F.size("after")
    reach = F.col("reach")
    around = F.concat(F.reverse("before"), F.array("fingerprint"), "after")
    windows = matches.withColumn(
        "reach", F.explode(F.sequence(min_lines - 1 - n_after, n_before))
    )
    windows = windows.withColumns(
        {
            "start": F.col("position") - reach,
            "window": F.xxhash64(F.slice(around, n_before - reach + 1, min_lines)),
        }
    )
    matched = (reach <= F.col("left")) & (min_lines - 1 - reach <= F.col("right"))
    left_over = windows.where(~matched.eqNullSafe(True) & (F.col("n_places") > 2))
    hidden = find_duplicate_windows(left_over.select(*DOC_KEY, "start", "window"))
    return (
        windows.where(matched)
        .select(*DOC_KEY, "start")
        .union(hidden.select(*DOC_KEY, "start"))
    )


def _line_numbers(lines: Column, starts: Column, lengths: Column) -> Column:
    """The distinct numbers, among all ``lines``, of those that the windows at ``starts`` span."""

    def spanned(filled: Column) -> Column:
        def span(start: Column, length: Column) -> Column:
            return F.sequence(filled[start], filled[start + length - 1])

        return F.array_distinct(F.flatten(F.zip_with(starts, lengths, span)))

    return evaluate_once(
        F.filter(index_range(F.size(lines)), lambda at: trimmed(lines[at]) != ""),
        spanned,
    )
