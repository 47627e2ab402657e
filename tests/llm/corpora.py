"""Small test corpora. All texts are synthetic."""

import re

from pyspark.sql import functions as F

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "doc",
    "digest",
    "host",
    "set",
    "starts",
    "size",
    "rate",
    "count",
    "_given0",
    "a.b",
]

# (doc_id, text, source) rows with nulls, blanks, non-ASCII text, a duplicate id and a duplicate row.
EDGE_CASE_ROWS = [
    (9001, None, "a"),
    (9002, "", "a"),
    (9003, " \t\r\n\x0b\x0c\n", None),
    (9004, "ÉCOLE straße 日本語 😀 \x00\x1c nul", None),
    (9005, "one id with two texts", "b"),
    (9005, "and this is the other", "b"),
    (9006, "a row that comes twice", "b"),
    (9006, "a row that comes twice", "b"),
    (None, "no id at all", "a"),
    (None, None, None),
    (-5, "a negative id", "a"),
]


def documents(spark, rows):
    """Create a three-partition ``(doc_id, text, source)`` DataFrame plus ``CONFLICTING_COLUMNS``."""
    df = spark.createDataFrame(
        rows, "doc_id long, text string, source string"
    ).coalesce(3)
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_extra_columns_unchanged(rows):
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def collect_in_corpus_order(df):
    """Collect distinct ``(doc_id, text)`` pairs, ordered by id (nulls last) and then text hash."""
    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    return list(
        map(tuple, df.select("doc_id", "text").distinct().orderBy(*sort_keys).collect())
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def folded_words(text):
    return [word.encode().lower().decode() for word in split_words(text)]


def random_text(rng, n_words, n_kinds=100_000):
    """Generate ``n_words`` random alphabetic words from a vocabulary of size ``n_kinds``."""
    digits_to_letters = str.maketrans("0123456789", "aeioubdklm")
    return " ".join(
        str(rng.randrange(n_kinds)).translate(digits_to_letters) for _ in range(n_words)
    )
