"""The ready-made queries and the pipeline, on the sample corpus, on planted cases and on an empty corpus."""

import hashlib
import inspect
import zlib
from functools import partial

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from clickloom.llm import queries, queries_sql
from clickloom.llm.secret_scan import MASK
from clickloom.llm.tables import SCHEMAS, read_table, checkpoint_rows
from clickloom.llm.vocabulary import tokenizer_file
from tests.llm.support import EDGE_CASE_TEXTS, prose, write_corpus
from tests.support import assert_same_table, data_dir, to_sorted_rows, run_concurrently

QUERIES = [
    query
    for query in filter(inspect.isfunction, vars(queries).values())
    if inspect.getmodule(query) is queries
]


def read_sample_rows(scale: str, name: str) -> list[dict]:
    return sorted(
        pq.read_table(f"{data_dir(scale)}/{name}.parquet").to_pylist(),
        key=lambda row: row["doc_id"],
    )


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def run_sql(statement: str, folder: str) -> pa.Table:
    with duckdb.connect() as database:
        for name in SCHEMAS:
            database.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return pa.table(database.sql(statement))


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.near_duplicates,
        queries.phrase_collocations,
    ],
)
def test_query_matches_its_sql(spark, query):
    folder = data_dir("sf0.01")
    expected = run_sql(getattr(queries_sql, query.__name__.upper()), folder)
    assert len(expected)
    assert_same_table(query(spark, folder), expected)


def test_the_base_licences_are_where_sql_finds_them(spark):
    folder = data_dir("sf0.01")
    found = checkpoint_rows(queries.license_findings(spark, folder))
    expected = run_sql(queries_sql.BASE_LICENSE_PLACES, folder)
    assert_same_table(found.select(expected.column_names), expected)
    for row in found.collect():
        assert {*row.base_labels.split(",")} <= {
            "",
            *row.labels.split(","),
        } and row.score == bool(row.labels)


def test_token_digests_are_those_of_the_library(spark):
    by_bytes = Tokenizer.from_file(tokenizer_file(queries.BYTE_TOKENIZER))
    by_words = Tokenizer.from_file(tokenizer_file(queries.WORD_TOKENIZER))
    stored, round_trips, start = [], [], 0
    for row in read_sample_rows("sf0.001", "documents"):
        ids = np.array(
            [*by_bytes.encode(row["text"], add_special_tokens=False).ids, 2], "<u4"
        )
        stored.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
        ids = by_words.encode(row["text"], add_special_tokens=False).ids
        decoded = by_words.decode(ids, skip_special_tokens=False).encode()
        round_trips.append(
            (
                row["doc_id"],
                len(ids),
                sha256(np.array(ids, "<u4").tobytes()),
                sha256(decoded),
            )
        )
    assert (
        to_sorted_rows(queries.seekable_token_files(spark, data_dir("sf0.001")))
        == stored
    )
    assert (
        to_sorted_rows(queries.bpe_round_trip(spark, data_dir("sf0.001")))
        == round_trips
    )


def test_held_out_labels_do_not_reach_the_toxicity_scores_but_are_predicted_by_them(
    spark, tmp_path
):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows("sf0.01", "labels")
    }
    held_out = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    flipped = write_corpus(
        tmp_path,
        documents=[
            tuple(row.values()) for row in read_sample_rows("sf0.01", "documents")
        ],
        labels=[
            (doc_id, None, toxic ^ (doc_id in held_out))
            for doc_id, toxic in labels.items()
        ],
    )
    scores = to_sorted_rows(queries.toxicity_scores(spark, data_dir("sf0.01")))
    assert to_sorted_rows(queries.toxicity_scores(spark, flipped)) == scores
    judged = {
        doc_id: predicted
        for doc_id, is_held_out, _, predicted, _ in scores
        if is_held_out and doc_id in labels
    }
    assert (
        judged.keys() == held_out
        and np.mean([judged[doc_id] == labels[doc_id] for doc_id in judged]) > 0.93
    )


def test_every_query_and_the_pipeline_take_an_empty_corpus(spark, tmp_path):
    def count(query) -> int:
        return query(spark, folder).count()

    folder = write_corpus(tmp_path)
    counts = run_concurrently(
        {
            query.__name__: partial(count, query)
            for query in [corpus_pipeline.run, *QUERIES]
        }
    )
    assert len(counts) == 14 and not any(future.result() for future in counts.values())


def test_the_pipeline_reuses_its_result_until_any_input_table_changes(
    spark, tmp_path, monkeypatch
):
    def files_of_result() -> list[str]:
        return corpus_pipeline.run(
            spark, str(tmp_path), str(tmp_path / "output")
        ).inputFiles()

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("unchanged", lambda spark, docs, folder: docs)]
    )
    write_corpus(tmp_path, documents=[(1, "text", None, None, 4)])
    first = files_of_result()
    assert files_of_result() == first
    pq.write_table(
        pa.table({"item_id": [1], "text": ["an item"]}), tmp_path / "benchmark.parquet"
    )
    assert files_of_result() != first


def test_each_stage_removes_its_own_cases_and_nothing_else(spark, tmp_path):
    # The token is made up.
    token = sha256(b"made up")[:40]
    item = prose("item", 30)
    texts = {
        doc_id: prose(doc_id, 80).replace(" ", " " if doc_id < 30 else "### ")
        for doc_id in range(40)
    }
    texts |= {40 + number: text for number, text in enumerate(EDGE_CASE_TEXTS)}
    texts |= {60: texts[1], 61: f"{texts[2]} more", 62: f"{prose(62, 50)} {item}"}
    texts |= {63: f'{prose(63, 60_000)} token = "{token}"'}
    folder = write_corpus(
        tmp_path,
        documents=[
            (doc_id, texts[doc_id], None, None, len(texts[doc_id] or ""))
            for doc_id in [*texts, 3]
        ],
        labels=[(doc_id, int(doc_id < 30), None) for doc_id in range(40)],
        benchmark=[(1, item)],
    )
    docs = read_table(spark, folder, "documents").selectExpr(
        "*", "1 AS kept", "2 AS words", "3 AS document"
    )
    columns, survivors = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = checkpoint_rows(stage(spark, docs, folder))
        assert docs.dtypes == columns
        survivors.append([row[0] for row in to_sorted_rows(docs)])
    assert survivors == [
        sorted([*range(30), 3, 60, 61, 62, 63]),
        [*range(30), 62, 63],
        *[[*range(30), 63]] * 2,
    ]

    texts[63] = texts[63].replace(token, MASK)
    assert all(
        (row.text, row.n_chars) == (texts[row.doc_id], len(row.text))
        for row in docs.collect()
    )
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.WORD_TOKENIZER))
    expected = [
        (doc_id, tokenizer.encode(texts[doc_id], add_special_tokens=False).ids)
        for doc_id in survivors[-1]
    ]
    assert (
        to_sorted_rows(
            corpus_pipeline.encode(spark, docs, folder).select("doc_id", "ids")
        )
        == expected
    )
