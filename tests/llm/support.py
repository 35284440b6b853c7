"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clickloom.llm.arrays import mixed, rolling_hashes
from clickloom.llm.ngrams import hashes_to_buckets
from clickloom.llm.tables import SCHEMAS
from clickloom.llm.texts import Texts
from tests.support import make_arrow_table, frame

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu é ñe ßa".split()

# Column names that the operators use internally.
CLASHING_COLUMNS = """
    bytes candidates cell class document fingerprint gaps hash item_id kept label length matches path position score
    shingle size start text_key window words
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "One",
    "a\x00b \x1c c\x7f d  e\u0085 f　\n g",
    "İSTANBUL ΟΔΟΣ Straße é ́x 🙂🙂 中文没有空格的句子 ไทย",
    "it's  they'll\n\n\n'tis 12,345.6 <|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>  ",
    "x" * 3000,
    "again " * 400,
]


def prose(seed: object, n_words: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for word in words
    ).strip()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of `doc_id` and `text`, plus extra columns that must not affect results."""
    extra_columns = {name: lit(name) for name in [*CLASHING_COLUMNS, "odd.name here"]}
    return (
        frame(spark, "doc_id bigint, text string", rows)
        .withColumns(extra_columns)
        .coalesce(3)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in the same order as `to_sorted_rows`, with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_corpus(output_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables to a directory as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        columns = dict(column.split() for column in schema.split(","))
        pq.write_table(
            make_arrow_table(columns, tables.get(name, ())),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def hash_features_by_brute_force(word: str, ngram_sizes: Iterable[int]) -> list[int]:
    """Return the feature buckets of a word and its character n-grams, hashing each one separately."""
    padded = f" {word} "
    ngrams = [
        padded[start : start + size]
        for size in ngram_sizes
        for start in range(len(padded) - size + 1)
    ]
    hashes = [
        rolling_hashes(mixed(np.array(list(map(ord, ngram)))), len(ngram))
        for ngram in ngrams
        if ngram != " "
    ]
    return hashes_to_buckets(
        np.concatenate([Texts.of([word]).hashes(), *hashes])
    ).tolist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
