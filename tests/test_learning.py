import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tests.brute_force import area_under_curve, get_nodes
from tests.build import frame, sets_frame
from tests.compare import assert_rows, to_sorted_rows
from weftline.operators.learning.classify import predict_labels
from weftline.operators.learning.pairs import (
    predict_match_probabilities,
    tune_threshold,
)
from weftline.operators.learning.topics import extract_topics
from weftline.sources.tables import SCHEMAS

SUBJECTS = ["sea", "farm", "city"]


def make_synthetic_documents(n_documents):
    """Yield ``(id, subject, terms)``, where most terms are subject-specific and some occur in every document."""
    rng = random.Random(1)
    for doc_id in range(n_documents):
        subject = SUBJECTS[doc_id % 3]
        subject_terms = [f"{subject}{rng.randrange(40)}" for _ in range(12)]
        yield doc_id, subject, [
            *subject_terms,
            f"{rng.choice(SUBJECTS)}{rng.randrange(40)}",
            "the",
            "and",
        ]


def test_predicts_subject_of_unlabeled_documents(spark, either_way):
    documents = list(make_synthetic_documents(91))
    terms = [
        (doc_id, term) for doc_id, _, doc_terms in documents for term in doc_terms
    ] + [(500, "unseen")]
    labels = [
        (doc_id, subject if doc_id < 61 else None) for doc_id, subject, _ in documents
    ]
    predictions_df = predict_labels(
        frame(spark, "id long, term string", terms),
        frame(spark, "id long, label string", [*labels, (500, None), (501, None)]),
    )
    expected = [(doc_id, subject) for doc_id, subject, _ in documents[61:]]
    assert_rows(predictions_df, [*expected, (500, "sea"), (501, "sea")])


def test_prediction_is_null_without_training_labels(spark):
    terms_df = frame(spark, "id long, term string", [(1, "a")])
    documents_df = frame(spark, "id long, label string", [(1, None)])
    assert_rows(predict_labels(terms_df, documents_df), [(1, None)])


def test_extracts_one_topic_per_subject(spark):
    lines = [
        (doc_id, " ".join(terms)) for doc_id, _, terms in make_synthetic_documents(300)
    ] + [(900, None)]
    topics_df = extract_topics(
        frame(spark, "doc long, text string", lines), "doc", n_topics=3, n_terms=5
    )
    subjects_by_topic = defaultdict(set)
    for topic, _, term, weight in topics_df.collect():
        subjects_by_topic[topic].add(term.rstrip("0123456789"))
        assert 0 < weight < 1
    assert sorted(map(sorted, subjects_by_topic.values())) == [
        ["city"],
        ["farm"],
        ["sea"],
    ]


def test_topics_include_documents_with_no_shared_terms(spark):
    lines_df = frame(spark, "doc long, text string", [(1, "ant bee"), (2, "cat dog")])
    topic_terms = {
        row.term for row in extract_topics(lines_df, "doc", n_topics=10).collect()
    }
    assert topic_terms == {"ant", "bee", "cat", "dog"}


def test_tuning_selects_highest_threshold_with_best_f1(spark):
    sets_df = sets_frame(spark, {1: "abcd", 2: "abc", 3: "ab", 4: "a", 5: "", 6: ""})
    reports = [
        (1, 2, None, True),
        (2, 1, 0.1, False),
        (1, 3, 0.2, True),
        (1, 4, 0.9, False),
    ]
    reports += [
        (5, 6, 0.5, True),
        (1, 1, 1.0, True),
        (1, 99, 1.0, True),
        (2, 3, 1.0, None),
    ]
    metrics_df = tune_threshold(
        frame(spark, SCHEMAS["pair_reports"], reports), sets_df, [25, 30, 50, 80]
    )
    assert_rows(
        metrics_df,
        [
            (25, 2, 1, 1, 2 / 3, False),
            (30, 2, 0, 1, 0.8, False),
            (50, 2, 0, 1, 0.8, True),
            (80, 0, 0, 3, 0.0, False),
        ],
    )


def test_matcher_ranks_held_out_pairs_without_label_leakage(spark):
    rng = random.Random(1)
    sets, reports = {}, []
    for pair_index in range(200):
        is_match = pair_index % 3 == 0
        shift = rng.randrange(0, 5) if is_match else rng.randrange(4, 10)
        sets[2 * pair_index] = [f"e{index}" for index in range(10)]
        sets[2 * pair_index + 1] = [f"e{index + shift}" for index in range(10)]
        score = rng.choice([None, math.nan, rng.random()])
        reports.append((2 * pair_index + 1, 2 * pair_index, score, is_match))

    def score_pairs(rows):
        reports_df = frame(spark, SCHEMAS["pair_reports"], rows)
        return to_sorted_rows(
            predict_match_probabilities(
                reports_df, sets_frame(spark, sets), F.col("id1") >= 300
            )
        )

    predictions = score_pairs(reports)
    assert len(predictions) == 50
    assert (
        area_under_curve(
            [(probability, id1 % 3 == 0) for id1, _, probability in predictions]
        )
        > 0.9
    )
    flipped_reports = [(*report[:3], not report[3]) for report in reports[150:]]
    assert score_pairs(reports[:150] + flipped_reports) == predictions
    assert all(0 < probability < 1 for _, _, probability in score_pairs(reports[150:]))


def overlapping_directories():
    """Return edges from four large directories to pages of varying in-degree, and from readers to some of them."""
    rng = random.Random(7)
    directories = range(700, 704)
    pages = range(1_000, 1_200)
    edges = [
        (directory, page)
        for directory in directories
        for page in rng.sample(pages, rng.randrange(60, 90))
    ]
    for reader in range(800, 840):
        targets = rng.sample(directories, rng.randint(1, 4)) + rng.sample(
            pages, rng.randrange(3)
        )
        edges += [(reader, page) for page in targets]
    return [*edges, (1_000, 800), (700, 801)]
