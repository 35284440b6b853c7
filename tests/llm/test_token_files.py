import io
from pathlib import Path

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from clickloom.llm.seekable import CorruptTokenFile, TokenFileReader, TokenFileWriter
from clickloom.llm.token_files import (
    TokenFileLayout,
    read_token_files,
    write_token_files,
)
from clickloom.llm.vocabulary import tokenizer_file
from tests.llm.support import EDGE_CASE_TEXTS, documents, sort_rows, prose

END = 2
ROWS = [
    *((50 - i, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    *((-i, prose(i, 10 * i)) for i in range(30)),
    *[(99, "a repeated row")] * 3,
    (99, "another text of that id"),
    (None, "no id"),
    (2**62, prose("long", 40_000)),
]


class CountingStream(io.BytesIO):
    bytes_read = 0

    def read(self, size: int) -> bytes:
        self.bytes_read += size
        return super().read(size)


def build_token_file(token_ids_per_doc: list[np.ndarray], id_bytes: int = 4) -> bytes:
    stream = io.BytesIO()
    writer = TokenFileWriter(stream, id_bytes, frame_bytes=4000)
    for doc_id, token_ids in enumerate(token_ids_per_doc):
        writer.add(doc_id, token_ids)
    writer.finish()
    return stream.getvalue()


@pytest.fixture(scope="module")
def random_ids():
    return list(np.random.default_rng(0).integers(0, 200_000, (200, 300)))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = f"{tmp_path_factory.mktemp('tokens')}/a corpus"
    layout = TokenFileLayout(frame_bytes=500, file_tokens=5000, file_documents=6)
    write_token_files(
        documents(spark, ROWS),
        corpus_dir,
        tokenizer_file("byte_bpe_50k.json"),
        END,
        layout,
    )
    return corpus_dir


def test_round_trip_returns_all_documents_in_order_with_reference_token_ids(
    spark, folder
):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, END])
        for doc_id, text in ROWS
    ]
    actual = sorted(
        read_token_files(spark, folder).collect(), key=lambda row: row.start
    )

    assert sort_rows((row.doc_id, row.ids) for row in actual) == sort_rows(expected)
    assert [row.doc_id for row in actual] == [
        doc_id for doc_id, _ in sort_rows(expected)
    ]
    assert [row.start + row.n_tokens for row in actual] == np.cumsum(
        [len(row.ids) for row in actual]
    ).tolist()
    assert [row.file for row in actual] == sorted(row.file for row in actual) and len(
        {row.file for row in actual}
    ) > 7


def test_read_by_doc_id_skips_unrelated_and_orphaned_files(spark, folder):
    rows_by_id = {
        row.doc_id: row
        for row in read_token_files(spark, folder, packed=True).collect()
    }
    Path(folder, "tokens-000000-0000-lost.zst").write_bytes(
        b"half of a file from a lost task"
    )
    unrelated_file = Path(folder, rows_by_id[2**62].file)
    original_bytes = unrelated_file.read_bytes()
    unrelated_file.write_bytes(b"")
    try:
        selected_rows = read_token_files(
            spark, folder, doc_ids=[-7, -7, 0, -1234], packed=True
        ).collect()
    finally:
        unrelated_file.write_bytes(original_bytes)
    assert sorted(selected_rows) == [rows_by_id[-7], rows_by_id[0]]


def test_overwrite_is_rejected_and_empty_corpus_returns_no_rows(
    spark, folder, tmp_path
):
    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), folder, tokenizer_path, END)
    write_token_files(documents(spark, []), str(tmp_path), tokenizer_path, END)
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_unsupported_filesystem_scheme_fails_fast(spark):
    unsupported_uri = "https://files.invalid/tokens"
    with pytest.raises(ValueError, match="supported schemes"):
        write_token_files(
            documents(spark, ROWS),
            unsupported_uri,
            tokenizer_file("byte_bpe_50k.json"),
            END,
        )
    with pytest.raises(ValueError, match="supported schemes"):
        read_token_files(spark, unsupported_uri)


def test_single_document_lookup_reads_only_one_frame(random_ids):
    stream = CountingStream(build_token_file(random_ids))
    reader = TokenFileReader(stream)
    index_bytes = stream.bytes_read
    assert [ids.tolist() for ids in reader.read(np.array([121]))] == [
        random_ids[121].tolist()
    ]
    assert (
        index_bytes < 4000
        and stream.bytes_read - index_bytes < len(stream.getvalue()) / 40
    )


def test_standard_zstd_decoder_returns_raw_token_ids(random_ids):
    with zstandard.ZstdDecompressor().stream_reader(
        build_token_file(random_ids), read_across_frames=True
    ) as reader:
        assert reader.read() == np.concatenate(random_ids).astype("<u4").tobytes()


def test_corruption_is_detected_and_isolated_to_affected_frame(random_ids):
    # The files are corrupted on purpose.
    content = bytearray(build_token_file(random_ids))
    content[100] ^= 1
    reader = TokenFileReader(io.BytesIO(content))
    with pytest.raises(CorruptTokenFile, match="frame 0"):
        list(reader.read(np.array([0])))
    assert next(reader.read(np.array([199]))).tolist() == random_ids[199].tolist()

    content[-1000] ^= 1
    for corrupted in (content, content[:-1], content[500:], b""):
        with pytest.raises(CorruptTokenFile):
            TokenFileReader(io.BytesIO(corrupted))
