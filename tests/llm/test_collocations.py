import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from clickloom.distributed.joins import BROADCAST_SETTING
from clickloom.llm.collocations import (
    SCORE_EXPR,
    mine_collocations,
    get_top_collocations,
)
from clickloom.llm.phrase_counts import PartitionSizing, count_phrases
from clickloom.llm.transducers import Phrases, Transducer, Windows, compose, union
from clickloom.session import configured
from tests.llm.support import EDGE_CASE_TEXTS, prose
from tests.support import frame, to_sorted_rows

KEYS = st.lists(
    st.lists(
        st.sampled_from([b"", b"a", b"ab", b"b", b"\xff"]), min_size=1, max_size=4
    ),
    max_size=40,
)


def counted(keys: list[list[bytes]], min_length: int = 1) -> Phrases:
    halves = keys[: len(keys) // 2], keys[len(keys) // 2 :]
    return Phrases.counted(
        [Windows.of(pa.array(half, pa.list_(pa.binary()))) for half in halves],
        min_length,
    )


def prefixes(keys: list[list[bytes]], min_length: int = 1) -> Counter:
    return Counter(
        tuple(key[:end]) for key in keys for end in range(min_length, len(key) + 1)
    )


def entries(phrases: Phrases) -> list[tuple]:
    return list(
        zip(map(tuple, phrases.to_arrow().to_pylist()), phrases.counts.tolist())
    )


def mine_by_brute_force(
    rows: list[tuple], min_count: int, subsumption_percent: int = 100
) -> list[tuple]:
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            totals[lang] += len(words)
            counts.update(
                (lang, words[i : i + size])
                for size in range(1, 6)
                for i in range(len(words) - size + 1)
            )
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), count in candidates.items()
        for end in range(len(words) + 1)
        for start in range(end)
        if end - start < len(words)
        and 100 * count >= subsumption_percent * counts[lang, words[start:end]]
    }
    collocations = []
    for lang, words in candidates.keys() - subsumed:
        count, total = counts[lang, words], totals[lang]
        split_counts = [
            (counts[lang, words[:split]], counts[lang, words[split:]])
            for split in range(1, len(words))
        ]
        head, tail = min(
            split_counts, key=lambda pair: 1000 * count * total // (pair[0] * pair[1])
        )
        collocations.append(
            (
                lang,
                " ".join(words),
                count,
                head,
                tail,
                total,
                1000 * count * total // (head * tail),
            )
        )
    return sorted(collocations)


def corpus(spark, rows: list[tuple]):
    conflicting_columns = {
        name: lit(name)
        for name in ("key", "count", "length", "range", "a", "n", "odd.name here")
    }
    return (
        frame(spark, "lang string, text string", rows)
        .withColumns(conflicting_columns)
        .repartition(5)
    )


@settings(max_examples=150, deadline=None, database=None)
@given(keys=KEYS, shortest=st.integers(1, 3), block=st.sampled_from([1, 3, 100]))
def test_transducer_round_trips_and_is_minimal_for_any_block_size(
    keys, shortest, block
):
    expected = prefixes(keys, shortest)
    transducer = Transducer.from_bytes(
        Transducer.of(counted(keys, shortest), block).to_bytes()
    )
    assert entries(transducer.phrases()) == sorted(expected.items())

    def get_weighted_suffixes(prefix: tuple) -> frozenset:
        extensions = (
            (key, count)
            for key, count in expected.items()
            if key[: len(prefix)] == prefix and key != prefix
        )
        return frozenset((key[len(prefix) :], count) for key, count in extensions)

    assert transducer.start + 1 == len(
        set(map(get_weighted_suffixes, [(), *prefixes(list(expected))]))
    )


@settings(max_examples=100, deadline=None, database=None)
@given(
    shards=st.lists(KEYS, min_size=1, max_size=4),
    wanted=KEYS,
    min_count=st.integers(1, 3),
)
def test_union_sums_weights_and_composition_looks_them_up(shards, wanted, min_count):
    frequent = {
        key: count
        for key, count in prefixes(sum(shards, []), 2).items()
        if count >= min_count
    }
    merged = union([Transducer.of(counted(keys, 2)) for keys in shards], min_count)
    assert entries(merged) == sorted(frequent.items())
    matches = compose(Transducer.of(counted(wanted)), Transducer.of(merged))
    assert entries(matches) == sorted(
        (key, frequent[key]) for key in prefixes(wanted) if key in frequent
    )


@pytest.mark.parametrize(
    ("sizing", "percent"),
    [
        (PartitionSizing(), 100),
        (PartitionSizing(shard_bytes=1, range_phrases=3000, fan_out=3), 60),
    ],
    ids=["one range", "rounds of unions"],
)
def test_collocations_match_brute_force(spark, sizing, percent):
    rng = random.Random(0)
    vocabulary = [
        "New",
        "york",
        "É",
        "é",
        "of\t",
        "the,",
        "a.b",
        "x-y",
        "\x00",
        "🙂",
        "\uffff",
    ]
    languages = ["en", "de", None, "und", "", "of the"]
    rows = [
        *(
            (lang, text)
            for text in EDGE_CASE_TEXTS
            for lang in ("en", None, None, "und", "und")
        ),
        *(
            (rng.choice(languages), " ".join(rng.choices(vocabulary, k=size)))
            for size in range(150)
        ),
        *[("fr", "one two three four five six seven; two three")] * 5,
        ("en", prose("long", 10_000)),
    ]
    expected = mine_by_brute_force(rows, 4, percent)
    assert {len(row[1].split(" ")) for row in expected} == {2, 3, 4, 5}
    with configured(spark, {BROADCAST_SETTING: "0"}):
        collocations_df = mine_collocations(
            corpus(spark, rows), min_count=4, absorbing_percent=percent, sizing=sizing
        )
    assert to_sorted_rows(collocations_df) == expected

    ranks, expected_top = Counter(), []
    for lang, *row in sorted(
        expected, key=lambda row: (row[0], -row[-1], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        expected_top += [(lang, ranks[lang], *row)] * (ranks[lang] <= 30)
    assert to_sorted_rows(get_top_collocations(collocations_df, 30)) == expected_top


def test_range_partitioning_splits_phrases_with_skewed_bigram_prefix(spark):
    rows = [("en", f"of the w{i}") for i in range(6000)]
    counts = count_phrases(
        corpus(spark, rows),
        max_words=3,
        min_count=1,
        sizing=PartitionSizing(range_phrases=2000),
    )
    sizes = [
        len(Transducer.from_bytes(row.transducer).phrases().counts)
        for row in counts.transducers.collect()
    ]
    assert sum(sizes) == 3 * 6000 + 4 and max(sizes) <= 2000


def test_scores_are_exact_beyond_64_bits(spark):
    rows = [
        (10**15 + 1, 10**16 + step, 10**16 - 3, 10**17 + 7) for step in range(5)
    ] + [(3**30, 3**30, 3**31, 3**32)]
    scored_df = frame(spark, "a bigint, l bigint, r bigint, n bigint", rows).selectExpr(
        "*", SCORE_EXPR
    )
    assert to_sorted_rows(scored_df) == sorted(
        (a, head, tail, n, 1000 * a * n // (head * tail)) for a, head, tail, n in rows
    )


def test_corpus_without_words_has_no_collocations(spark):
    assert mine_collocations(corpus(spark, [("en", None), (None, " .,")])).isEmpty()
