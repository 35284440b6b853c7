import re

import pytest
from pyspark.sql import DataFrameWriter

from clickloom.distributed.joins import BROADCAST_SETTING
from clickloom.llm.decontamination import contamination_report, drop_contaminated
from clickloom.session import configured
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    get_executed_plan,
    prose,
)
from tests.support import frame, to_sorted_rows

QUESTION = (
    "Which of the nine red boats left the harbour first, and why did its crew return?"
)
BENCHMARK = [
    (1, QUESTION),
    (1, QUESTION),
    (10, f"Intro. {QUESTION[:60]}"),
    (2, "Zeta"),
    (3, "quick É fox"),
    (4, "two words"),
    (5, "again " * 12),
    (6, None),
    (7, "?!"),
    (None, "an item that has no id at all"),
    *((100 + i, prose(f"item {i}", 40)) for i in range(6)),
]
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, f"{prose(1, 30)} {QUESTION.upper().replace(' ', '_-')} {prose(2, 30)}"),
    (21, " ".join(QUESTION.split()[:9])),
    (22, " ".join(QUESTION.split()[3:13])),
    (23, " ".join(reversed(QUESTION.split()))),
    (24, "zeta zetas ZETA: two, words; quick é fox and quick É fox"),
    *[(25, f"{QUESTION} {QUESTION}")] * 2,
    (25, "a clean text of the same id"),
    (None, "an item that has no id at all"),
    (None, "a clean text without an id"),
    (26, f"{prose('long', 50_000)} {prose('item 3', 40)}"),
]


def report_by_brute_force(rows: list[tuple], benchmark: list[tuple]) -> list[tuple]:
    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    ngram_index = {}
    for item_id, text in benchmark:
        for start in range(max(len(tokenize(text)) - 9, 1)):
            ngram_index.setdefault(
                tuple(tokenize(text)[start : start + 10]), set()
            ).add(item_id)
    report = []
    for doc_id, text in rows:
        tokens = tokenize(text)
        matched_positions = set()
        item_ids = set()
        for size in set(map(len, ngram_index)) - {0}:
            for start in range(len(tokens) - size + 1):
                if tuple(tokens[start : start + size]) in ngram_index:
                    matched_positions |= set(range(start, start + size))
                    item_ids |= ngram_index[tuple(tokens[start : start + size])]
        report.append(
            (
                doc_id,
                len(tokens),
                len(matched_positions),
                sorted(item_ids - {None}),
                bool(matched_positions),
            )
        )
    return sort_rows(report)


def make_benchmark_df(spark, items: list[tuple]):
    return frame(spark, "item_id bigint, text string", items).selectExpr(
        "*", "0 AS doc_id", "0 AS words"
    )


@pytest.mark.parametrize(
    "broadcast_limit", ["100000000", "0"], ids=["broadcast", "shuffled"]
)
def test_report_matches_brute_force(spark, broadcast_limit):
    expected = report_by_brute_force(ROWS, BENCHMARK)
    known_overlaps = [row[2:4] for row in expected if row[0] in (20, 21, 22, 24)]
    assert known_overlaps == [(16, [1, 10]), (0, []), (10, [1]), (7, [2, 3, 4])]
    with configured(spark, {BROADCAST_SETTING: broadcast_limit}):
        report_df = contamination_report(
            documents(spark, ROWS), make_benchmark_df(spark, BENCHMARK)
        )
        assert to_sorted_rows(report_df) == expected
    assert not re.search("Python|Arrow", get_executed_plan(report_df))


def test_benchmark_too_large_to_broadcast_adds_no_corpus_scans(
    spark, tmp_path, monkeypatch
):
    def count_corpus_scans(broadcast_limit: str) -> int:
        plans.clear()
        with configured(spark, {BROADCAST_SETTING: broadcast_limit}):
            report_df = contamination_report(corpus_df, make_benchmark_df(spark, items))
            plans.append(get_executed_plan(report_df))
            assert to_sorted_rows(report_df) == report_by_brute_force(ROWS, items)
        return sum(
            len(re.findall(r"FileScan parquet \[[^]]*body", plan)) for plan in plans
        )

    frame(spark, "doc_id bigint, body string", ROWS).write.parquet(
        str(tmp_path / "corpus")
    )
    corpus_df = spark.read.parquet(str(tmp_path / "corpus")).withColumnRenamed(
        "body", "text"
    )
    items = [*BENCHMARK, *((1000 + i, prose(f"more {i}", 100)) for i in range(200))]
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer: DataFrameWriter, *args, **options) -> None:
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    assert count_corpus_scans("0") == count_corpus_scans("100000000") == 3


def test_only_contaminated_rows_are_dropped(spark):
    docs_df = documents(spark, ROWS)
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, BENCHMARK))
    assert clean_df.columns == docs_df.columns
    assert to_sorted_rows(clean_df.select("doc_id", "text")) == sort_rows(
        row for row in ROWS if not report_by_brute_force([row], BENCHMARK)[0][-1]
    )


def test_empty_benchmark_reports_no_contamination(spark):
    report_df = contamination_report(
        documents(spark, ROWS[:12]), make_benchmark_df(spark, [])
    )
    assert to_sorted_rows(report_df) == report_by_brute_force(ROWS[:12], [])
