from bisect import bisect_left, bisect_right
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clickloom.distributed.joins import BROADCAST_SETTING
from clickloom.llm.pair_counts import AggregationTree
from clickloom.llm.perfect_hash import PerfectHash
from clickloom.llm.queries import BYTE_TOKENIZER, PIECE_TOKENIZER
from clickloom.llm.texts import Texts
from clickloom.llm.token_alignment import (
    align_documents,
    count_links,
    broadcast_tokenizers,
)
from clickloom.llm.tokenizer_pair import TokenizerPair
from clickloom.llm.vocabulary import tokenizer_file
from clickloom.session import configured
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    get_executed_plan,
    prose,
)
from tests.support import to_sorted_rows

TEXT_FRAGMENTS = [
    *"ab Z\n\t\r.,;:!?'1é中🙂▁\x00\x85\xa0)",
    "  ",
    "'s",
    " the",
    "ing",
    "<s>",
    "<0x41>",
    "<|endoftext|>",
    ";\r",
]


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor, dict[str, int]]:
    byte_tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))
    byte_tokenizer.encode_special_tokens = True
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 32
    ]
    char_to_byte = {
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte): byte
        for byte in range(256)
    }
    return (
        byte_tokenizer,
        SentencePieceProcessor(model_file=tokenizer_file(PIECE_TOKENIZER)),
        char_to_byte,
    )


def align_by_brute_force(text: str | None) -> tuple[int, int, list[str], list[tuple]]:
    """Align the whole text and return both token counts, the alignment groups and the token links."""
    byte_tokenizer, piece_tokenizer, char_to_byte = libraries()
    a_ids = byte_tokenizer.encode(f" {text}", add_special_tokens=False).ids
    b_ids = piece_tokenizer.encode(text or "")
    a_bytes = [
        bytes(map(char_to_byte.get, byte_tokenizer.id_to_token(token_id)))
        for token_id in a_ids
    ]
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if piece_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, map(piece_tokenizer.id_to_piece, b_ids))
    ]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return 0, 0, [], []
    a_ends, b_ends = (
        list(accumulate(map(len, tokens))) for tokens in (a_bytes, b_bytes)
    )

    def get_overlapping_ids(
        ids: list[int], ends: list[int], start: int, end: int
    ) -> list[int]:
        return ids[bisect_right(ends, start) : bisect_left(ends, end) + 1]

    groups = [
        "|".join(
            ",".join(map(str, get_overlapping_ids(*side, *span)))
            for side in ((a_ids, a_ends), (b_ids, b_ends))
        )
        for span in pairwise([0, *sorted({*a_ends} & {*b_ends})])
    ]
    links = [
        (a, b)
        for a, span in zip(a_ids, pairwise([0, *a_ends]))
        for b in get_overlapping_ids(b_ids, b_ends, *span)
    ]
    return len(a_ids), len(b_ids), groups, links


@pytest.fixture(scope="module")
def pair():
    tokenizer_json, model_proto = (
        Path(tokenizer_file(name)).read_bytes()
        for name in (BYTE_TOKENIZER, PIECE_TOKENIZER)
    )
    return TokenizerPair(tokenizer_json.decode(), model_proto)


@pytest.fixture(scope="module")
def tokenizers(spark):
    return broadcast_tokenizers(
        spark, tokenizer_file(BYTE_TOKENIZER), tokenizer_file(PIECE_TOKENIZER)
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 7, 100, 50_000])
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(size):
    keys = np.random.default_rng(size).permutation(size) * (2**32 + 3)
    perfect_hash = PerfectHash.of(np.concatenate([keys, keys[:5]]))
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert np.array_equal(PerfectHash.of(keys[::-1]).keys, perfect_hash.keys)
    with pytest.raises(KeyError):
        perfect_hash.slots(np.append(keys, 1))


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
        | st.text(max_size=20),
        max_size=5,
    )
)
def test_per_word_alignment_matches_whole_text_alignment(pair, texts):
    alignment = pair.align(Texts.of(texts))
    actual = list(zip(*alignment.sizes(), pair.groups(alignment).to_pylist()))
    expected = map(align_by_brute_force, texts)
    assert actual == [
        (*sizes, len(groups), len(links), ";".join(groups).encode())
        for *sizes, groups, links in expected
    ]


@pytest.mark.parametrize(
    ("tree", "broadcast_limit"),
    [(AggregationTree(), "100000000"), (AggregationTree(shards=3, fan_in=2), "0")],
    ids=["broadcast", "a deep tree, looked up in shards"],
)
def test_link_counts_and_alignment_scores_match_brute_force(
    spark, tokenizers, tree, broadcast_limit
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((20 + i, prose(i, 5 * i)) for i in range(30)),
        *[(60, "a repeated row")] * 3,
        (None, " no id "),
        (61, "a mark ▁ that one side reads as a space"),
        (62, prose("long", 30_000)),
    ]
    alignments = [(doc_id, *align_by_brute_force(text)) for doc_id, text in rows]
    counts = Counter(link for *_, links in alignments for link in links)
    max_count_by_token = {b: count for (_, b), count in reversed(counts.most_common())}
    expected = [
        (
            *sizes,
            len(groups),
            len(links),
            sum(counts[link] == max_count_by_token[link[1]] for link in links),
        )
        + (sum(map(counts.get, links)), ";".join(groups))
        for *sizes, groups, links in alignments
    ]

    docs_df = documents(spark, rows)
    link_counts = count_links(docs_df.repartition(7), tokenizers, tree)
    assert to_sorted_rows(link_counts.rows()) == sorted(
        (*link, count) for link, count in counts.items()
    )
    with configured(spark, {BROADCAST_SETTING: broadcast_limit}):
        scored_df = align_documents(docs_df, tokenizers, link_counts)
    assert ("Exchange" in get_executed_plan(scored_df)) == (broadcast_limit == "0")
    assert to_sorted_rows(scored_df) == sort_rows(expected)


def test_texts_without_tokens_need_no_counts_and_unknown_pairs_raise(spark, tokenizers):
    blank_df = documents(spark, [(1, None), (2, "▁")])
    link_counts = count_links(blank_df, tokenizers)
    assert to_sorted_rows(align_documents(blank_df, tokenizers, link_counts)) == [
        (doc_id, *[0] * 6, "") for doc_id in (1, 2)
    ]
    with pytest.raises(Exception, match="KeyError"):
        align_documents(
            documents(spark, [(3, "unseen")]), tokenizers, link_counts
        ).collect()
