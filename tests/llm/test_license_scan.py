import random
import re

import pytest

from clickloom.distributed.joins import BROADCAST_SETTING
from clickloom.llm.license_scan import scan_licenses
from clickloom.llm.license_templates import (
    NOTICES,
    TEMPLATE_SCHEMA,
    create_default_templates,
)
from clickloom.session import configured
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    get_executed_plan,
    prose,
)
from tests.support import index_by_key, frame, to_sorted_rows


def words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_phrases_by_brute_force(rows: list[tuple], phrases: list[str]) -> list[tuple]:
    def find_matches(doc_words: list[str]) -> list[tuple]:
        return sorted(
            (start, len(phrase_words), phrase, "label", 1.0)
            for phrase, phrase_words in {
                phrase: words(phrase) for phrase in phrases
            }.items()
            for start in range(len(doc_words))
            if phrase_words
            and doc_words[start : start + len(phrase_words)] == phrase_words
        )

    return sort_rows(
        (doc_id, len(words(text)), find_matches(words(text))) for doc_id, text in rows
    )


def notices_in(row) -> list[tuple]:
    return [
        (finding.label, finding.start, finding.length)
        for finding in row.findings
        if finding.template.endswith("notice")
    ]


@pytest.mark.parametrize(
    "broadcast_limit", ["100000000", "0"], ids=["broadcast", "shuffled"]
)
def test_finds_every_occurrence_of_exact_templates(spark, broadcast_limit):
    long_phrase = " ".join(f"w{i % 70}" for i in range(150))
    phrases = [
        "MIT License",
        "MIT License",
        "a b a",
        "a a",
        "one",
        "a b a b a b a b a",
        long_phrase,
        "?!",
        None,
    ]
    rng = random.Random(0)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((20 + i, " ".join(rng.choices("ab", k=10 * i))) for i in range(30)),
        *[
            (
                60,
                "mit_license, MIT\nLICENSE mit licenses submit license mit é license mit",
            )
        ]
        * 3,
        (60, "another text of the same id, under the mit license"),
        (None, "mit license"),
        (61, f"{long_phrase} {long_phrase.replace('w69', 'w0', 1)} {long_phrase[:-3]}"),
        (62, f"{prose('long', 50_000)} {'mit license ' * 3000}"),
    ]
    templates_df = frame(
        spark, TEMPLATE_SCHEMA, [(phrase, "label", phrase, None) for phrase in phrases]
    )
    with configured(spark, {BROADCAST_SETTING: broadcast_limit}):
        scan_df = scan_licenses(
            documents(spark, rows),
            templates_df.selectExpr("*", "0 AS doc_id", "0 AS size"),
        )
        assert to_sorted_rows(scan_df) == find_phrases_by_brute_force(rows, phrases)
    assert not re.search("Python|Arrow", get_executed_plan(scan_df))


def test_distinguishes_notices_of_similar_licenses(spark):
    rows = list(
        enumerate(
            f"{prose(label, 40)}\n{text}\n{prose(text, 9)}"
            for label, text in NOTICES.items()
        )
    )
    all_notices = " ".join([*NOTICES.values()] * 2)
    results = index_by_key(
        scan_licenses(
            documents(spark, [*rows, (99, all_notices)]),
            create_default_templates(spark),
        )
    )
    for doc_id, (label, text) in enumerate(NOTICES.items()):
        assert notices_in(results[doc_id]) == [(label, 40, len(words(text)))]
        assert {finding.score for finding in results[doc_id].findings} == {1}
    assert [notice[0] for notice in notices_in(results[99])] == [*NOTICES] * 2


def test_fuzzy_matching_requires_diagonal_merging_and_rejects_fragments(spark):
    original = words(NOTICES["mit"])
    reworded = [
        *original[:20],
        "and",
        "its",
        "manuals",
        *original[20:45],
        *original[47:70],
        "changed",
        *original[71:],
    ]
    shuffled = [
        word
        for start in range(len(original) // 12 * 12, -1, -12)
        for word in original[start : start + 12]
    ]
    texts = [reworded, original[5:], original[: len(original) // 2], shuffled]
    docs_df = documents(spark, enumerate(map(" ".join, texts)))

    results = index_by_key(scan_licenses(docs_df, create_default_templates(spark)))
    assert list(map(notices_in, map(results.get, range(4)))) == [
        [("mit", 0, len(text))] for text in texts[:2]
    ] + [[], []]
    assert results[0].findings[0].score == pytest.approx(
        (len(original) - 3) / len(reworded)
    )
    assert (
        index_by_key(
            scan_licenses(docs_df, create_default_templates(spark), max_drift=0)
        )[0].findings
        == []
    )


def test_returns_no_findings_without_templates(spark):
    scan_df = scan_licenses(
        documents(spark, [(1, "mit license")]), frame(spark, TEMPLATE_SCHEMA, [])
    )
    assert to_sorted_rows(scan_df) == [(1, 2, [])]
