import random
import re

import pytest

from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_unchanged,
    documents,
    random_text,
)
from weftline.llm.license_templates import CUE_WORDS, GRANTS, TEMPLATES
from weftline.llm.licenses import LicenseScanner, scan_licenses
from weftline.llm.queries import license_notices, read_table

CC_NOTICE_PREFIX = "This work is licensed under a Creative Commons"


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner(TEMPLATES, CUE_WORDS, min_reduction=0.5, max_difference=0.1)


def test_each_template_matches_its_own_license_at_any_offset(scanner):
    rng = random.Random(8)
    for license, template in TEMPLATES * 3:
        prefix = random_text(rng, rng.randrange(200))
        suffix = random_text(rng, rng.randrange(20))
        text = f"{prefix}\n{template.upper()}\n{suffix}"
        (notice,) = scanner.scan(text)
        assert (notice.license, notice.missing, notice.added) == (license, [], [])
        assert text[notice.start : notice.stop] == template.upper().strip().rstrip(".")


# These notices are synthetic test data.
@pytest.mark.parametrize(
    ("text", "licenses"),
    [
        (
            "Available under the MIT licence. All rights reserved",
            ["MIT", "All-Rights-Reserved"],
        ),
        ("under CC BY 4.0, and again under CC BY 4.0", ["CC-BY-4.0", "CC-BY-4.0"]),
        ("This code is not released under the MIT License.", []),
        ("Like it or not. Under the MIT License.", ["MIT"]),
        ("Licensed under the Apache License, Version 1.1.", []),
        ("I lost my license, and all my rights under the law are reserved.", []),
        (GRANTS["MIT"].replace("is hereby", "is not hereby"), []),
        (GRANTS["GPL-3.0"].replace("version 3", "version 1"), []),
        (GRANTS["BSD-2-Clause"].replace("met: ", "met:\n * 1. "), ["BSD-2-Clause"]),
        (
            f"{CC_NOTICE_PREFIX} Attribution-NonCommercial-ShareAlike 4.0 International",
            ["CC-BY-NC-SA-4.0"],
        ),
        (
            f"{CC_NOTICE_PREFIX} Attribution-NonCommercial-NoDerivatives 4.0 License.",
            ["CC-BY-NC-ND-4.0"],
        ),
        (
            f"{CC_NOTICE_PREFIX} Attribution Non-Commercial No Derivs 2.5 License.",
            ["CC-BY-NC-ND-2.5"],
        ),
        (
            "Available under the Creative Commons Attribution-ShareAlike 4.0",
            ["CC-BY-SA-4.0"],
        ),
        (
            "Released under the GPLv3. Licensed under CC BY-SA 3.0",
            ["GPL-3.0", "CC-BY-SA-3.0"],
        ),
        ("SPDX-License-Identifier: MIT OR apache-2.0\nand more", ["MIT", "Apache-2.0"]),
        ("/* SPDX-License-Identifier: MIT-0 */", ["MIT-0"]),
        (
            "SPDX-License-Identifier: (GPL-2.0+ WITH Some-note) AND ISC.",
            ["GPL-2.0+", "ISC"],
        ),
        ("Add an SPDX license identifier or two.", []),
    ],
)
def test_validates_candidate_matches_against_notice_text(scanner, text, licenses):
    assert [notice.license for notice in scanner.scan(text)] == licenses


def test_reports_missing_and_added_words_for_fuzzy_match(scanner):
    edited_text = (
        GRANTS["MIT"].replace("any person", "any good soul").replace("merge,", "")
    )
    (notice,) = scanner.scan(edited_text)
    assert (notice.missing, notice.added) == (["person", "merge"], ["good", "soul"])
    assert 0.8 < notice.reduction < 1


def test_handles_edge_case_rows_long_texts_and_custom_templates(spark):
    templates = [("Own", "Permission to read this aloud is given.")]
    rows = [
        (1, f"{random_text(random.Random(9), 200_000)} {templates[0][1]}", "a"),
        *EDGE_CASE_ROWS,
    ]
    result = scan_licenses(documents(spark, rows), templates).collect()
    expected = [(doc_id, ["Own"] if doc_id == 1 else []) for doc_id, _, _ in rows]
    assert_rows([(row.doc_id, row.licenses) for row in result], expected)
    assert_extra_columns_unchanged(result)
    assert scan_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), [("Own", "Read this aloud.")])


def find_licenses_by_alignment(text):
    """Find licenses by aligning every template with the full text. Negations are not handled."""

    def tokenize(passage):
        normalized = re.sub(r"\bv(?=[.\d])", "version ", passage.lower())
        return re.findall(r"\b(?!an?\b|the\b)[^\W\d_]+|\d+(?:\.\d+)*", normalized)

    words, matches = tokenize(text), []
    vocabulary = set(words)
    for license, template in (
        (license, tokenize(template_text)) for license, template_text in TEMPLATES
    ):
        if sum(word not in vocabulary for word in template) > len(template) / 10:
            continue
        row = [(0, start) for start in range(len(words) + 1)]
        for template_word in template:
            prev_row, row = row, [(row[0][0] + 1, 0)]
            for i, word in enumerate(words):
                options = [
                    (prev_row[i], word != template_word),
                    (prev_row[i + 1], 1),
                    (row[-1], 1),
                ]
                row.append(
                    min((n_edits + cost, start) for (n_edits, start), cost in options)
                )
        for stop, (n_edits, start) in enumerate(row):
            if n_edits <= len(template) / 10:
                matches.append(
                    (3 * n_edits - len(template), license, set(range(start, stop)))
                )
    licenses = set(re.findall(r"SPDX-License-Identifier: (\S*\w)", text))
    matched_positions = set()
    for _, license, span in sorted(matches):
        if matched_positions.isdisjoint(span):
            licenses.add(license)
            matched_positions |= span
    return sorted(licenses)


def test_scan_matches_brute_force_alignment(spark, small_dir, scanner):
    rows = read_table(spark, small_dir).select("doc_id", "text").collect()
    expected = [(doc_id, find_licenses_by_alignment(text)) for doc_id, text in rows]
    assert any(licenses for _, licenses in expected)
    assert_rows(license_notices(spark, small_dir).drop("notices"), expected)

    rng = random.Random(10)
    for _, template in TEMPLATES[: len(GRANTS)] + TEMPLATES[len(GRANTS) :: 5]:
        text = f"{random_text(rng, 30)} {template.replace('obtaining', 'getting')} {random_text(rng, 9)}"
        assert [
            notice.license for notice in scanner.scan(text)
        ] == find_licenses_by_alignment(text)
