import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_unchanged,
    documents,
    random_text,
    split_words,
)
from weftline.llm.line_frequency import LineRules, find_boilerplate
from weftline.llm.queries import judged_by_rules, quality_rules, read_table
from weftline.llm.text_figures import TEXT_STAT_COLUMNS, with_text_stats


def reference_text_stats(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_strip_boilerplate(rows, rules):
    """Yield the expected ``(doc_id, text, n_removed_lines, n_removed_words, kept)`` rows in pure Python."""

    def normalize(line):
        return re.sub("[0-9]+", "0", " ".join(split_words(line.lower())))

    texts_by_host = defaultdict(set)
    texts_by_line = defaultdict(set)
    first_doc_ids = {}
    for doc_id, text, host in sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        texts_by_host[host].add(text)
        for line in filter(None, map(normalize, (text or "").split("\n"))):
            texts_by_line[host, line].add(text)
            first_doc_ids.setdefault((host, line), doc_id)

    def get_threshold(host, line):
        share = (
            rules.max_share if len(split_words(line)) <= rules.max_short_words else 0
        )
        return max(rules.max_documents, share * len(texts_by_host[host]))

    for doc_id, text, host in rows:
        lines = (text or "").split("\n")
        boilerplate = [
            line
            for line in lines
            if len(texts_by_line[host, normalize(line)]) > get_threshold(host, line)
        ]
        first_seen = [
            line
            for line in boilerplate
            if first_doc_ids[host, normalize(line)] == doc_id
        ]
        n_before = len(split_words(text))
        n_first_seen = len(split_words(" ".join(first_seen)))
        is_body = n_first_seen > n_before / 2 and (
            n_first_seen >= 50 or n_first_seen >= max(20, 0.8 * n_before)
        )
        remaining = [
            line
            for line in lines
            if line not in boilerplate or (is_body and line in first_seen)
        ]
        n_after = len(split_words(" ".join(remaining)))
        is_kept = n_after >= max(rules.min_words, rules.min_kept_share * n_before)
        yield doc_id, text and "\n".join(remaining), len(lines) - len(
            remaining
        ), n_before - n_after, is_kept


def test_strips_boilerplate_per_host_and_rejects_documents_left_too_short(
    spark, either_plan
):
    rng = random.Random(5)
    menu = "Home  About\tContact page {}"
    duplicate_text = random_text(rng, 30)
    rare_line = random_text(rng, 6)
    rows = [
        (n, f"{menu.format(n)}\n\n{random_text(rng, n % 12)}", "hot") for n in range(60)
    ]
    rows += [(n, f"{random_text(rng, 9)}\n{rare_line}", "hot") for n in range(60, 64)]
    rows += [
        (n, f"{random_text(rng, 9)}\n {rare_line.upper()}\r\n{rare_line}", None)
        for n in range(64, 68)
    ]
    rows += [(n, duplicate_text, "hot") for n in range(70, 100)]
    rows += [
        (100, f"{menu.format(1)}\n{random_text(rng, 9)}", "quiet"),
        rows[11],
        *EDGE_CASE_ROWS,
    ]
    rows += [(n, f"{random_text(rng, 9)}\nThank you", "hot") for n in range(101, 105)]
    rows += [(n, f"{random_text(rng, 9)}\nThank you", None) for n in range(105, 109)]
    rules = LineRules(max_documents=3, max_share=0.1, min_words=3)
    corpus_df = documents(spark, rows)
    result = find_boilerplate(corpus_df, rules=rules).strip(corpus_df).collect()
    assert_rows(
        [(*row[:2], *row[-3:]) for row in result],
        reference_strip_boilerplate(rows, rules),
    )
    assert_extra_columns_unchanged(result)
    assert {row.doc_id for row in result if row.n_removed_lines} == {
        *range(68),
        *range(105, 109),
    }


def test_strips_template_regardless_of_host_size(spark):
    # The pages and their footers are synthetic test data.
    template = random_text(random.Random(7), 40)
    id_col = F.col("id")
    unique_body = F.repeat(
        F.concat(F.translate(id_col, "0123456789", "abcdefghij"), F.lit(" ")), 20
    )
    footer = (
        F.when(id_col < 50, template)
        .when(id_col < 54, "All rights reserved")
        .when(id_col < 57, "Only three pages have this line")
        .when(id_col < 107, "Thank you")
        .when(id_col < 308, "Log in")
    )
    corpus_df = spark.range(100_000).select(
        id_col.alias("doc_id"),
        F.concat_ws("\n", unique_body, footer).alias("text"),
        F.lit("hot").alias("source"),
    )
    changed_df = (
        find_boilerplate(corpus_df)
        .strip(corpus_df)
        .where("n_removed_lines > 0 OR NOT kept")
    )
    expected = [(n, 40, False) for n in range(50)] + [
        (n, 3, True) for n in range(50, 54)
    ]
    expected += [(n, 2, True) for n in range(107, 308)]
    assert_rows(changed_df.select("doc_id", "n_removed_words", "kept"), expected)


def test_text_stats_handle_edge_cases_and_very_long_texts(spark):
    rng = random.Random(6)
    phrase = random_text(rng, 9)
    rows = [
        (1, f"{phrase} {random_text(rng, 150_000)} <b>{phrase}", "a"),
        (2, phrase, "a"),
        *EDGE_CASE_ROWS,
    ]
    rows += [(3, "ha " * 9, "a"), (4, "a|b\n\n \n \na|b\na|b ", "a")]
    result_df = with_text_stats(documents(spark, rows)).select(
        "doc_id", *TEXT_STAT_COLUMNS
    )
    assert_rows(
        result_df, [(doc_id, *reference_text_stats(text)) for doc_id, text, _ in rows]
    )


def test_quality_rules_match_reference_on_sample_documents(spark, medium_dir):
    rows = read_table(spark, medium_dir).select("doc_id", "text", "source").collect()
    expected = []
    for row, (_, _, n_lines, n_words, is_kept) in zip(
        rows, reference_strip_boilerplate(rows, LineRules()), strict=True
    ):
        stats = reference_text_stats(row.text)
        failed = stats[0] < 20 or 100 * stats[4] > 30 * stats[0]
        expected.append(
            (row.doc_id, *stats, failed, is_kept and not failed, n_lines, n_words)
        )
    assert_rows(quality_rules(spark, medium_dir), expected)


def test_empty_input_returns_no_rows(spark):
    assert judged_by_rules(documents(spark, [])).isEmpty()
