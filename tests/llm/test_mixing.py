import math
import random
import struct
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_unchanged,
    documents,
    random_text,
    split_words,
)
from weftline.llm.mixing import round_robin_weights, named_weights, plan_mix
from weftline.llm.queries import read_table, source_mix


def compute_sizes_and_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sources)}
    capped_targets = {}
    while True:
        scale = (sizes.total() - sum(capped_targets.values())) / sum(weights.values())
        over_cap = [
            source for source in weights if weights[source] * scale > 3 * sizes[source]
        ]
        if not over_cap:
            return sizes, capped_targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 3.0 * sizes[source]
            del weights[source]


def expected_copy_count(doc_id, text, rate):
    """Round ``rate`` stochastically, using the hash of the ID, text and seed 0 as the random draw."""
    text_hash = 42 if text is None else xxh64_intdigest(text.encode(), 42)
    sample_hash = 42
    for value in (2**63 - 1 if doc_id is None else doc_id, text_hash, 0):
        sample_hash = xxh64_intdigest(struct.pack("<Q", value % 2**64), sample_hash)
    return math.floor(rate) + (sample_hash % 2**53 / 2**53 < rate % 1)


def assert_matches_targets(plan_rows, rows):
    sizes, targets = compute_sizes_and_targets(rows)
    expected = []
    residuals = Counter(targets)
    variances = Counter()
    for doc_id, text, source in rows:
        size = len(split_words(text))
        rate = targets[source] / max(sizes[source], 1)
        n_sampled_words = size * expected_copy_count(doc_id, text, rate)
        expected.append((doc_id, size, sizes[source], targets[source], n_sampled_words))
        residuals[source] -= n_sampled_words
        variances[source] += size**2 * (rate % 1) * (1 - rate % 1)
    assert_rows([row[:5] for row in plan_rows], expected)
    assert all(
        math.floor(row.rate) <= row.n_copies <= math.ceil(row.rate) <= 3
        for row in plan_rows
    )
    assert all(
        abs(residuals[source]) <= 4 * math.sqrt(variances[source]) for source in targets
    )


def test_long_tail_of_small_sources_is_sampled_at_target_rate(spark):
    rows = [(n, "one two three", f"source {n}") for n in range(900)]
    mix = plan_mix(documents(spark, rows), round_robin_weights([1]), budget=1 / 3)
    assert mix.documents().count() == pytest.approx(300, abs=45)


def test_redistributes_excess_budget_and_samples_deterministically(spark, either_plan):
    rng = random.Random(10)
    counts = {"Z": 600, "a": 150, "c": 50, "d": 2, "é": 200}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, random_text(rng, rng.randrange(1, 20)), source)
        for n, source in enumerate(sources)
    ]
    rows += [(5000, "", "wordless"), *EDGE_CASE_ROWS]
    mix = plan_mix(documents(spark, rows), round_robin_weights([1, 2, 3]))
    plan_rows = mix.ledger().collect()
    assert_matches_targets(plan_rows, rows)

    rerun_rows = (
        plan_mix(documents(spark, rows[::-1]), round_robin_weights([1, 2, 3]))
        .documents()
        .collect()
    )
    expected_copies = [
        (row.doc_id, copy) for row in plan_rows for copy in range(row.n_copies)
    ]
    assert_rows([(row.doc_id, row.copy) for row in rerun_rows], expected_copies)
    assert_extra_columns_unchanged(rerun_rows)


def test_caps_oversized_budget_at_max_rate_and_skips_unlisted_sources(spark):
    rows = [(1, "x " * 300_000, "a"), (2, "x y", None), (3, "x", "unlisted")]
    mix = plan_mix(
        documents(spark, rows), named_weights({"a": 1, None: 1}), budget=9, max_rate=2
    )
    assert_rows(mix.ledger().select("doc_id", "taken"), [(1, 600_000), (2, 4), (3, 0)])


def test_sample_documents(spark, medium_dir):
    rows = read_table(spark, medium_dir).select("doc_id", "text", "source").collect()
    assert_matches_targets(source_mix(spark, medium_dir).collect(), rows)


def test_empty_table(spark):
    mix = plan_mix(documents(spark, []), round_robin_weights([1]))
    assert mix.ledger().isEmpty() and mix.documents().isEmpty()
