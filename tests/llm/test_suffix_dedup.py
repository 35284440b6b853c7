import os
import random
import re
import tracemalloc
from unittest.mock import patch

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm import external, suffix_dedup
from clickloom.llm.external import Workspace
from clickloom.llm.induced_sort import sort_suffixes
from clickloom.llm.suffix_dedup import (
    PartitionSizing,
    remove_duplicate_substrings,
    find_duplicate_starts,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, sort_rows, prose

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from(b"ab\x00\xff"), max_size=60).map(bytes)
TEXTS = st.builds(bytes.__mul__, SMALL_ALPHABET_BYTES, st.integers(1, 4)) | st.binary(
    max_size=200
)


def remove_by_brute_force(rows: list[tuple], min_length: int) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        text_hash = int.from_bytes(xxhash.xxh64_digest(row[1], seed=42), signed=True)
        return row[0] is not None, row[0], text_hash

    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=sort_key):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if text[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = b"\x01" * min_length
            seen.add(text[start : start + min_length])
        spans = [
            (match.start(), len(match[0]))
            for match in re.finditer(b"\x01+", duplicate_mask)
        ]
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results[doc_id, text] = (
            doc_id,
            len(text),
            sum(duplicate_mask),
            spans,
            deduplicated,
        )
    return sort_rows(results[row] for row in rows)


def run_suffix_dedup(spark, rows: list[tuple], *options) -> list[tuple]:
    result = remove_duplicate_substrings(documents(spark, rows), *options).collect()
    return sort_rows(
        (*row[:3], list(map(tuple, row.spans)), bytes(row.kept)) for row in result
    )


@settings(max_examples=80, deadline=None, database=None)
@given(
    text=TEXTS, limit=st.sampled_from([1, 6, 100]), capacity=st.sampled_from([9, 999])
)
def test_suffix_and_lcp_arrays_match_naive_sort_in_memory_and_on_disk(
    text, limit, capacity
):
    suffix_array, lcp_array = sort_suffixes(
        np.frombuffer(text, np.uint8), limit, Workspace(capacity)
    )
    suffixes = sorted(text[start:] for start in range(len(text)))
    assert [text[start:] for start in suffix_array] == suffixes
    assert lcp_array.tolist() == [
        len(os.path.commonprefix(pair)[:limit])
        for pair in zip([b"", *suffixes], suffixes)
    ]


def test_sorts_repeated_byte_run_exceeding_gap_round_limit():
    text = b"a" * 300 + b"b" + b"a" * 200
    suffix_array, _ = sort_suffixes(
        np.frombuffer(text, np.uint8), 100, Workspace(10_000)
    )
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_peak_memory_is_bounded_when_shard_exceeds_workspace():
    data = np.random.default_rng(0).integers(97, 105, 400_000, np.uint8)
    data[300_000:300_150] = data[1000:1150]
    eligible = np.arange(len(data)) <= len(data) - 100
    tracemalloc.start()
    is_duplicate = find_duplicate_starts(data, eligible, 100, Workspace(capacity=8192))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (
        set(range(300_000, 300_051))
        <= set(np.flatnonzero(is_duplicate))
        <= set(range(299_990, 300_061))
    )
    assert peak_bytes < 6 * len(
        data
    ), "less than the suffix and prefix arrays alone would take"


def test_injected_duplicates_and_edge_cases_match_brute_force(spark):
    passage = prose("passage", 120)
    line = prose("line", 40).encode("ascii", "ignore").decode()
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *(
            (10 + i, f"{prose(i, 30)} {passage[i * 9 :]} {prose(-i, 9)}")
            for i in range(20)
        ),
        *(
            (40 + size, f"{chr(size)}{line[:size]}{chr(size)}")
            for size in (99, 100, 101, 102)
        ),
        *((200 + i, prose("copied", 200)) for i in range(30)),
        *[(300, prose("a repeated row", 100) + passage)] * 3,
        (300, passage[::-1] + passage),
        (None, passage[:150]),
        (400, prose("halves", 60)[:70]),
        (401, prose("halves", 60)[70:]),
        (402, prose("halves", 60)),
        (500, prose("long", 30_000) + passage + prose("long", 3000)),
    ]
    expected = remove_by_brute_force(rows, 100)
    assert (
        sum(row[2] > 0 for row in expected) > 50
        and sum(row[2] == 0 for row in expected) > 10
    )
    assert run_suffix_dedup(spark, rows) == expected


@pytest.mark.parametrize(
    "anchor_fragments", [10**6, 6], ids=["in shards", "with hot anchors"]
)
def test_result_is_independent_of_partitioning(spark, anchor_fragments):
    rng = random.Random(0)
    rows = [
        (rng.randrange(50), "".join(rng.choices("abé", k=rng.randrange(120))))
        for _ in range(60)
    ]
    sizing = PartitionSizing(
        2000,
        block_fragments=50,
        shard_bytes=6000,
        memory_items=500,
        anchor_fragments=anchor_fragments,
    )
    assert run_suffix_dedup(
        spark, rows + rows[:9], 11, sizing
    ) == remove_by_brute_force(rows + rows[:9], 11)


def test_shard_queues_spill_to_disk_with_default_sizing(spark, monkeypatch):
    segment_loads = spark.sparkContext.accumulator(0)

    def search_shard_spy(*args):
        """Count segment loads. This runs on a worker, where the driver's monkeypatch does not apply."""
        original_load = external.SuffixQueue._load_next_segment
        with patch.object(
            external.SuffixQueue,
            "_load_next_segment",
            lambda queue: segment_loads.add(1) or original_load(queue),
        ):
            yield from suffix_dedup._search_shard(*args)

    text = prose("original", 40_000)
    rows = [
        (1, text),
        (2, "#".join(text[start : start + 110] for start in range(0, len(text), 110))),
    ]
    monkeypatch.setattr(suffix_dedup, "_search_shard", search_shard_spy)
    assert run_suffix_dedup(spark, rows) == remove_by_brute_force(rows, 100)
    assert (
        segment_loads.value > 0
        and PartitionSizing().shard_bytes >= 10 * PartitionSizing().memory_items
    )


def test_empty_input_returns_no_rows(spark):
    assert run_suffix_dedup(spark, []) == []
