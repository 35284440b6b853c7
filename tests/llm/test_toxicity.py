"""Tests for toxicity scoring, using made-up words as insults."""

import math
import random
import re

import numpy as np
import pytest

from clickloom.llm.toxicity import toxicity_report, train_toxicity_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    hash_features_by_brute_force,
    documents,
    prose,
)
from tests.support import index_by_key, frame, to_sorted_rows


def example(doc_id: int) -> tuple[int, str, int]:
    """Generate a (doc_id, text, label) example.

    Toxic texts contain two insults, often a fixed stem with a random suffix. One benign word shares that stem.
    """
    rng = random.Random(doc_id)
    words = prose(doc_id, 20 + doc_id % 300).split(" ")
    is_toxic = doc_id % 6 == 0
    insults = ["Quxjy", "zorg" + "".join(rng.choices("abdefgikl", k=3))]
    for word in rng.choices(insults, k=2 * is_toxic) + ["zorgum"] * (doc_id % 25 == 1):
        words.insert(rng.randrange(len(words)), word)
    return doc_id, " ".join(words), int(is_toxic)


def make_labels_df(spark, rows):
    return frame(spark, "doc_id bigint, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    examples = list(map(example, range(900)))
    rows = [row[:2] for row in examples] + [(900, None), (901, "")]
    labels = [row[::2] for row in examples] + [
        (900, 0),
        (901, 1),
        (1, None),
        (None, 1),
        (6, 1),
    ]
    return train_toxicity_model(documents(spark, rows), make_labels_df(spark, labels))


def test_classifies_held_out_documents(spark, model):
    holdout = list(map(example, range(1000, 1600)))
    report = to_sorted_rows(
        toxicity_report(documents(spark, [row[:2] for row in holdout]), model)
    )
    predictions = np.array([row[2] for row in report])
    is_toxic = np.array([row[2] for row in holdout], bool)
    assert predictions[is_toxic].mean() > 0.97 and predictions[~is_toxic].mean() < 0.01


def test_scores_match_reference_noisy_or_over_sentences(spark, model):
    def compute_reference_score(text: str | None) -> float:
        non_toxic_prob = 1 / (1 + math.exp(model.leak_logit))
        for sentence in re.split(r"(?<=[.!?] )|(?<=\n)", text or ""):
            words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", sentence.casefold())
            logit_terms = [
                weights.get(bucket, 0)
                for word in words
                for bucket in hash_features_by_brute_force(word, range(4, 9))
            ]
            non_toxic_prob /= 1 + math.exp(sum(logit_terms) + model.intercept) * any(
                logit_terms
            )
        return 1 - non_toxic_prob

    weights = dict(zip(model.buckets.tolist(), model.weights.tolist()))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *(example(doc_id)[:2] for doc_id in range(1200, 1230)),
    ]
    scores = [
        row[1] for row in to_sorted_rows(toxicity_report(documents(spark, rows), model))
    ]
    assert (
        scores == pytest.approx([compute_reference_score(text) for _, text in rows])
        and len(set(scores)) > 5
    )


def test_toxic_sentence_spans_are_reported_and_scores_combined_by_noisy_or(
    spark, model
):
    first = "Ba de QUXJY fi! "
    second = "Go hu quxjy ka.\n"
    text = f"É ñe 🙂 ba. {first}Le mi no? {second}Pu ra se"
    report = index_by_key(
        toxicity_report(
            documents(spark, [(1, "Ends in a stop."), (2, text), (3, "")]), model
        )
    )
    assert [text[span.start - 1 :][: span.length] for span in report[2].sentences] == [
        first,
        second,
    ]
    non_toxic_prob = (1 - report[3].score) * np.prod(
        [1 - span.score for span in report[2].sentences]
    )
    assert 1 - report[2].score == pytest.approx(non_toxic_prob)


def test_long_documents_cause_no_false_negatives_or_false_positives(spark, model):
    long_text = prose("long", 200_000)
    report = to_sorted_rows(
        toxicity_report(
            documents(spark, [(1, long_text), (2, f"{long_text} quxjy ba. quxjy de.")]),
            model,
        )
    )
    assert [row[2] for row in report] == [0, 1]


def test_each_edge_case_row_gets_low_score(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (20, "twice"), (20, "twice")]
    report = to_sorted_rows(toxicity_report(documents(spark, rows), model))
    assert len(report) == len(rows) and all(
        0 < row[1] < 0.1 and row[2:] == (0, []) for row in report
    )


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (2, 0)]], ids=["no labels", "one class"]
)
def test_model_trained_without_positive_labels_flags_nothing(spark, labels):
    docs_df = documents(spark, [(1, prose(1, 50)), (2, "quxjy")])
    report_df = toxicity_report(
        docs_df, train_toxicity_model(docs_df, make_labels_df(spark, labels))
    )
    assert [row[2] for row in to_sorted_rows(report_df)] == [0, 0]
