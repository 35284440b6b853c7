import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from clickloom.llm.arrays import rolling_hashes
from clickloom.llm.fitting import SampleLimit, sample_labelled_texts
from clickloom.llm.ngrams import hashes_to_buckets
from clickloom.llm.quality import filter_by_quality, quality_report, train_quality_model
from clickloom.llm.texts import Texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    hash_features_by_brute_force,
    documents,
    sort_rows,
    prose,
)
from tests.support import frame, to_sorted_rows

# Corruptions of synthetic text that the heuristic rules do not detect.
TEXT_CORRUPTIONS = [
    lambda text: text.replace(" ", "### "),
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(word for word in text.split()[:15] for _ in range(5)),
]


def measure_by_brute_force(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    num_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * num_repeated > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def example(doc_id: int) -> tuple[int, str, int]:
    text = prose(doc_id, 25 + doc_id % 200)
    is_clean = doc_id % 5 > 0
    return (
        doc_id,
        text if is_clean else TEXT_CORRUPTIONS[doc_id % 4](text),
        int(is_clean),
    )


def make_labels_df(spark, rows):
    return frame(spark, "doc_id bigint, quality int", rows)


@pytest.fixture(scope="module")
def model(spark):
    examples = list(map(example, range(400)))
    labels_df = make_labels_df(
        spark, [row[::2] for row in examples] * 2 + [(1, None), (None, 0), (9999, 0)]
    )
    return train_quality_model(
        documents(spark, [row[:2] for row in examples]), labels_df
    )


def test_scores_match_brute_force_sum_of_feature_weights(spark, model):
    def compute_score(text: str | None) -> float:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        buckets = [
            bucket
            for word in words
            for bucket in hash_features_by_brute_force(word, (1, 2, 3))
        ]
        for bigram in pairwise(words):
            buckets.append(
                hashes_to_buckets(rolling_hashes(Texts.of(list(bigram)).hashes(), 2))[0]
                * (bigram[0] != bigram[1])
            )
        logit = (
            sum(weights.get(bucket, 0) for bucket in buckets) / max(len(words), 1)
            + model.intercept
        )
        return (1 + np.tanh(logit / 2)) / 2

    weights = dict(zip(model.buckets.tolist(), model.weights.tolist()))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *(example(doc_id)[:2] for doc_id in range(1000, 1020)),
    ]
    scores = [
        row[-1] for row in to_sorted_rows(quality_report(documents(spark, rows), model))
    ]
    assert (
        scores == pytest.approx([compute_score(text) for _, text in rows])
        and len(set(scores)) > 20
    )


def test_metrics_and_rules_match_brute_force(spark, model):
    phrase = "a b c d e f g h i"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, prose(0, 19)),
        (21, prose(0, 20)),
        (22, f"{phrase} {' '.join(map(str, range(42)))} {phrase}"),
        (23, f"{phrase} {' '.join(map(str, range(41)))} {phrase}"),
        *[(24, phrase)] * 2,
        (25, "same\nsame\r\nsame\n \n \n\nSame\nsame #*$%&|<>@"),
        (None, prose("long", 100_000)),
    ]
    report = to_sorted_rows(quality_report(documents(spark, rows), model))
    assert [row[:7] for row in report] == sort_rows(
        measure_by_brute_force(*row) for row in rows
    )
    assert [row[6] for row in report if row[0] in (20, 21, 22, 23)] == [
        True,
        False,
        False,
        True,
    ]
    assert all(
        0 <= score <= 1 and kept == (not failed and score >= 0.5)
        for *_, failed, kept, score in report
    )
    assert report[0][7], "length is no fault"


def test_filter_keeps_only_clean_held_out_documents_and_preserves_columns(spark, model):
    held_out = list(map(example, range(1000, 1300)))
    docs_df = documents(spark, [row[:2] for row in held_out] + [(0, None)])
    filtered_df = filter_by_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert [row[0] for row in to_sorted_rows(filtered_df)] == [
        doc_id for doc_id, _, is_clean in held_out if is_clean
    ]


def test_scores_are_calibrated_to_noisy_labels(spark):
    rng = random.Random(0)
    examples = list(map(example, range(1500)))
    noisy_labels_df = make_labels_df(
        spark,
        [
            (doc_id, int(rng.random() < 0.2 + 0.6 * is_clean))
            for doc_id, _, is_clean in examples
        ],
    )
    model = train_quality_model(
        documents(spark, [row[:2] for row in examples]),
        noisy_labels_df,
        SampleLimit(500, 10**7),
    )
    held_out = list(map(example, range(2000, 2400)))
    report_df = quality_report(documents(spark, [row[:2] for row in held_out]), model)
    scores = np.array([row[-1] for row in to_sorted_rows(report_df)])
    is_clean = np.array([row[2] for row in held_out], bool)
    assert scores.mean() == pytest.approx(0.68, abs=0.05)
    assert (
        scores[is_clean].mean() == pytest.approx(0.8, abs=0.1)
        and scores[~is_clean].mean() < scores[is_clean].mean() - 0.15
    )


def test_sample_is_bounded_and_reweighted_to_label_distribution(spark):
    docs_df = documents(
        spark,
        [(doc_id, f"{doc_id:010d}") for doc_id in range(100)] + [(100, "x" * 999)],
    )
    labels_df = frame(
        spark,
        "doc_id bigint, label int",
        [(doc_id, int(doc_id >= 4)) for doc_id in range(101)],
    )
    sample = sample_labelled_texts(
        docs_df, labels_df, SampleLimit(rows=50, text_bytes=100)
    )
    assert np.bincount(sample.labels).tolist() == [4, 10]
    assert np.average(sample.labels, weights=sample.weights) == pytest.approx(97 / 101)


@pytest.mark.parametrize("labels", [[], [(1, 0)]], ids=["no labels", "one class"])
def test_falls_back_to_rules_without_both_classes(spark, labels):
    docs_df = documents(spark, [(1, prose(1, 50)), (2, "short")])
    report_df = quality_report(
        docs_df, train_quality_model(docs_df, make_labels_df(spark, labels))
    )
    assert to_sorted_rows(report_df.select("doc_id", "kept")) == [(1, True), (2, False)]
