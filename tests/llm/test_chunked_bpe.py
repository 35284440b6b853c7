import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE

from clickloom.llm import vocabulary
from clickloom.llm.chunked_bpe import ChunkEncoder, decode_documents, encode_documents
from clickloom.llm.texts import Texts
from clickloom.llm.vocabulary import Vocabulary, unpack_ids, tokenizer_file
from clickloom.session import configured
from tests.llm.support import EDGE_CASE_TEXTS, documents, sort_rows, prose
from tests.support import frame, to_sorted_rows

TEXT_FRAGMENTS = [
    *" \n\t 　.,!'<>|́éΣ中🙂07",
    "  ",
    "the",
    "'s",
    "'ll",
    "ING",
    "<|endoftext|>",
    "<|startoftext|>",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def pair(request):
    path = tokenizer_file(request.param)
    return Vocabulary(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(path)


def encode_with_reference_tokenizer(
    tokenizer: Tokenizer, texts: list
) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=60, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=80).map("".join) | st.text(),
        max_size=4,
    )
)
def test_encode_and_decode_match_reference_tokenizer_with_small_chunks(pair, texts):
    vocab, tokenizer = pair
    packed, _ = ChunkEncoder(vocab, chunk_bytes=4).encode(Texts.of(texts))
    expected = encode_with_reference_tokenizer(tokenizer, texts)
    assert unpack_ids(packed).to_pylist() == expected
    assert vocab.decode(packed).to_pylist() == [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in expected
    ]


def test_shared_passage_reuses_cached_chunks_at_any_offset(pair):
    vocab, tokenizer = pair
    passage = prose("shared", 4000)
    encoder = ChunkEncoder(vocab)
    texts = [f"{prose(i, 7 * i)} {passage}" for i in range(4)]
    _, first_reused_bytes = encoder.encode(Texts.of(texts[:2]))
    packed, second_reused_bytes = encoder.encode(Texts.of(texts[2:]))
    assert first_reused_bytes[0] < 100 and min(
        first_reused_bytes[1], *second_reused_bytes
    ) > 0.85 * len(passage.encode())
    assert unpack_ids(packed).to_pylist() == encode_with_reference_tokenizer(
        tokenizer, texts[2:]
    )


def test_full_caches_do_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(vocabulary, "_MEMO_SLOTS", 64)
    monkeypatch.setattr(vocabulary, "_MEMO_IDS", 300)
    path = tokenizer_file("word_bpe_49k.json")
    encoder = ChunkEncoder(
        Vocabulary(Path(path).read_text(encoding="utf-8")),
        chunk_bytes=32,
        cache_bytes=1000,
    )
    texts = [prose(i % 3, 100) for i in range(9)]
    encoded = [
        unpack_ids(encoder.encode(Texts.of([text]))[0])[0].as_py() for text in texts
    ]
    assert encoded == encode_with_reference_tokenizer(Tokenizer.from_file(path), texts)


def test_windows_widen_when_merges_cross_word_boundaries():
    merges = [
        ("a", " "),
        ("a ", "a "),
        ("a a ", "a a "),
        (" ", "b"),
        ("b", "a "),
        ("a", "b"),
    ]
    tokens = ["a", "b", " ", *map("".join, merges)]
    tokenizer = Tokenizer(
        BPE({token: token_id for token_id, token in enumerate(tokens)}, merges)
    )
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b", "b ", "a"], [12, 1, 1, 1], k=300))
        for _ in range(10)
    ]
    encoder = ChunkEncoder(Vocabulary(tokenizer.to_str()), chunk_bytes=16)
    assert unpack_ids(
        encoder.encode(Texts.of(texts))[0]
    ).to_pylist() == encode_with_reference_tokenizer(tokenizer, texts)
    assert encoder.widenings > 0


@pytest.mark.parametrize("gather", [True, False])
def test_edge_case_rows_round_trip_on_spark(spark, gather):
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, prose(1, 500))] * 3,
        (None, "no id"),
        (21, prose("long", 60_000)),
    ]
    token_ids = encode_with_reference_tokenizer(tokenizer, [text for _, text in rows])
    texts = [tokenizer.decode(ids, skip_special_tokens=False) for ids in token_ids]
    expected = zip(
        [doc_id for doc_id, _ in rows], map(len, token_ids), token_ids, texts
    )

    encoded_df = encode_documents(
        documents(spark, rows), path, decoded=True, gather=gather
    )
    assert to_sorted_rows(encoded_df.drop("reused_bytes")) == sort_rows(expected)
    assert encode_documents(documents(spark, []), path, gather=gather).count() == 0


def test_colocates_duplicates_and_spreads_hot_keys_across_partitions(spark):
    text_expr = "IF(id % 2 = 0, 'the text of half of all rows', 'one of four copies of text ' || id % 2000)"
    docs_df = spark.range(8000, numPartitions=8).selectExpr(
        "id AS doc_id", f"{text_expr} AS text"
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, shuffle_conf):
        encoded_df = encode_documents(docs_df, tokenizer_file("word_bpe_49k.json"))
        partition_by_doc = dict(
            encoded_df.selectExpr("doc_id", "spark_partition_id()").collect()
        )
    assert len({partition_by_doc[doc_id] for doc_id in range(0, 8000, 2)}) > 3
    assert all(
        partition_by_doc[doc_id] == partition_by_doc[doc_id % 2000]
        for doc_id in range(1, 8000, 2)
    )


def test_decodes_stored_ids_and_maps_null_to_empty_text(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    docs_df = frame(spark, "doc_id int, text string", [(1, "Grüße 🙂"), (2, "x")])
    encoded_df = encode_documents(docs_df, path, gather=False)
    stored_df = encoded_df.selectExpr("doc_id", "IF(doc_id = 1, ids, NULL) AS ids")
    assert to_sorted_rows(decode_documents(stored_df, path)) == [
        (1, "Grüße 🙂"),
        (2, ""),
    ]
