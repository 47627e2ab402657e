import random

import pytest

from tests.compare import assert_rows, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_unchanged,
    documents,
    collect_in_corpus_order,
    random_text,
)
from weftline.llm.line_dedup import remove_repeated_lines
from weftline.llm.queries import line_dedup, read_table


def brute_force(corpus, min_lines, min_words=50):
    """Return expected ``(doc_id, n_removed_lines, text)`` rows by tracking every line window seen."""
    seen, results = set(), {}
    for doc_id, text in collect_in_corpus_order(corpus):
        lines = (text or "").split("\n")
        stripped = [line.encode().strip() for line in lines]
        non_blank, removed = [i for i, line in enumerate(stripped) if line], set()
        for length in range(1, min_lines + 1):
            for indices in zip(
                *(non_blank[offset:] for offset in range(length)), strict=False
            ):
                window = tuple(stripped[i] for i in indices)
                if length == min_lines or len(b" ".join(window).split()) >= min_words:
                    removed.update(
                        range(indices[0], indices[-1] + 1) if window in seen else ()
                    )
                    seen.add(window)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results[doc_id, text] = doc_id, len(removed), deduped_text if removed else text
    return [results[tuple(key)] for key in corpus.select("doc_id", "text").collect()]


@pytest.mark.parametrize("min_lines", [1, 4])
def test_removes_duplicate_line_windows_after_first_occurrence(
    spark, either_plan, min_lines
):
    rng = random.Random(4)
    line_choices = ["a", "b", "c", " c\r", "d", "é", "", " \t"]
    rows = [
        (n, "\n".join(rng.choices(line_choices, k=rng.randrange(16))), "a")
        for n in range(90)
    ]
    rows += [(90, "x\n" * 9, "a"), rows[50], (None, rows[60][1], "b"), *EDGE_CASE_ROWS]
    corpus = documents(spark, rows)
    result = remove_repeated_lines(corpus, min_lines).collect()
    actual = [(row.doc_id, row.n_removed_lines, row.text) for row in result]
    assert_rows(actual, brute_force(corpus, min_lines))
    assert_extra_columns_unchanged(result)


def test_removes_one_or_two_duplicate_lines_with_at_least_fifty_words(
    spark, either_plan
):
    rng = random.Random(8)
    line_50, line_49, line_25a, line_25b, line_24 = (
        random_text(rng, n_words) for n_words in (50, 49, 25, 25, 24)
    )
    line_50 = line_50.replace(" ", "\t")
    line_49 = line_49.replace(" ", " \t ")
    unchanged = [
        line_50,
        line_49,
        line_49,
        f"{line_25a}\n{line_25b}",
        f"{line_25a}\n{line_24}",
        f"{line_25a}\n{line_24}",
    ]
    cases = [(text, 0, text) for text in unchanged] + [
        (line_50, 1, ""),
        (f"above\n {line_50}\r\nbelow", 1, "above\nbelow"),
        (f"{line_50}\nbelow\nnew", 2, "new"),
        (f"{line_25a}\n\n{line_25b}\nend", 3, "end"),
        (f"{line_49} more\nbetween\n{line_49} more", 1, f"{line_49} more\nbetween"),
    ]
    corpus = documents(spark, [(n, text, "a") for n, (text, _, _) in enumerate(cases)])
    result = remove_repeated_lines(corpus).select("doc_id", "n_removed_lines", "text")
    assert_rows(result, [(n, *expected) for n, (_, *expected) in enumerate(cases)])


def test_removes_very_long_duplicate_entirely(spark):
    text = "\n".join(f"line {number}" for number in range(60_000))
    result = remove_repeated_lines(
        documents(spark, [(1, text, "a"), (2, f"{text}\nnew", "a")])
    )
    assert_rows(result.select("doc_id", "text"), [(1, text), (2, "new")])


def test_sample_documents_match_brute_force_without_python_udfs(
    spark, small_dir, plans
):
    result = line_dedup(spark, small_dir)
    assert plans
    assert not any(
        "Python" in plan or "Arrow" in plan
        for plan in [*plans, get_physical_plan(result)]
    )
    assert_rows(result, brute_force(read_table(spark, small_dir), 3))


def test_empty_table(spark):
    assert remove_repeated_lines(documents(spark, [])).isEmpty()
