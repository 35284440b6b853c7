"""Store a tokenized corpus as seekable Zstandard files with random access to individual documents.

A corpus directory holds the token files (see `seekable`) and a Parquet `manifest` that lists them in order. Each task
attempt writes to unique file names, and Spark commits the manifest last, so orphaned files from failed or speculative
tasks are never read.

Readers need true seek support, so tasks open the files through Arrow rather than Hadoop. The directory must therefore
use one of the `SCHEMES`, and object store credentials must be set in the executors' environment. Credentials in the
session's Hadoop configuration apply only to the manifest.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom.distributed.files import FileSystem
from clickloom.distributed.ordering import add_running_totals
from clickloom.llm.arrays import lengths_to_offsets, find_run_offsets
from clickloom.llm.seekable import TokenFileReader, TokenFileWriter
from clickloom.llm.tables import checkpoint_rows
from clickloom.llm.tasks import (
    BATCH_BYTES,
    map_partitions,
    split_batches,
    with_text_bytes,
)
from clickloom.llm.texts import Texts
from clickloom.llm.vocabulary import (
    ID_TYPE,
    Vocabulary,
    unpack_ids,
    load_vocabulary,
    broadcast_tokenizer,
)

# File system schemes supported by both Hadoop and Arrow.
SCHEMES = ("file", "hdfs", "viewfs", "s3", "s3a", "gs", "abfs", "abfss")

_FILE_SCHEMA = "task int, sequence int, file string, min_doc_id long, max_doc_id long, n_documents long, n_tokens long"


@dataclass(frozen=True)
class TokenFileLayout:
    """Rollover thresholds. A frame or file is closed after the document that brings it to one of these sizes."""

    frame_bytes: int = 64 * 1024
    file_tokens: int = 128 * 1024**2
    file_documents: int = 500_000


def write_token_files(
    documents: DataFrame,
    corpus_dir: str,
    tokenizer_file: str,
    eos_id: int,
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Encode each text with `tokenizer_file`, append `eos_id`, and write the token ids in ascending `doc_id` order.

    Every row is written as a document, including duplicates. Null ids sort first, and rows with the same id are ordered
    by text hash. A null or empty text is stored as just `eos_id`, a very long text produces an oversized frame, and
    empty input produces an empty manifest. Other columns are ignored. `corpus_dir` must not already contain a corpus.
    """
    spark = documents.sparkSession
    uri = _resolve_uri(spark, corpus_dir)
    if FileSystem(spark, corpus_dir).exists(f"{corpus_dir}/manifest"):
        raise FileExistsError(f"{corpus_dir} already holds token files")
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_file)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        vocabulary = load_vocabulary(tokenizer_broadcast.value)
        id_bytes = 2 if max(vocabulary.largest_id, eos_id) < 2**16 else 4
        fs, path = pyarrow.fs.FileSystem.from_uri(uri)
        partition_id = TaskContext.get().partitionId()
        encoded = _encode_documents(batches, vocabulary, eos_id)
        for sequence, first_document in zip(count(), encoded):
            file_name = f"tokens-{partition_id:06d}-{sequence:04d}-{uuid4().hex}.zst"
            fs.create_dir(path)
            with fs.open_output_stream(
                f"{path}/{file_name}", compression=None
            ) as stream:
                writer = TokenFileWriter(stream, id_bytes, layout.frame_bytes)
                file_stats = _write_documents(
                    writer, chain([first_document], encoded), layout
                )
            yield [
                [value] for value in (partition_id, sequence, file_name, *file_stats)
            ]

    # The source partition id acts as a salt, so a heavily duplicated row can span multiple range partitions.
    keyed = with_text_bytes(documents).selectExpr(
        "*", "xxhash64(text) AS tie", "spark_partition_id() AS origin"
    )
    ordered = keyed.repartitionByRange("doc_id", "tie", "origin").sortWithinPartitions(
        "doc_id", "tie"
    )
    written_files = checkpoint_rows(
        map_partitions(ordered, write_partition, _FILE_SCHEMA)
    )
    manifest, _ = add_running_totals(
        written_files, ["task", "sequence"], {"token_end": "n_tokens"}
    )
    manifest_columns = [
        "file",
        "min_doc_id",
        "max_doc_id",
        "n_documents",
        "n_tokens",
        "token_end - n_tokens AS start",
    ]
    manifest.selectExpr(*manifest_columns).write.parquet(f"{corpus_dir}/manifest")


def read_token_files(
    spark: SparkSession,
    corpus_dir: str,
    doc_ids: list[int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read the stored documents as `doc_id`, `start` (token offset in the corpus), `n_tokens`, `ids` and `file`.

    If `doc_ids` is given, only the files and frames containing them are read, and unknown ids are skipped. `ids` is an
    array or, if `packed` is set, the bytes of little-endian unsigned 32-bit integers. A corrupt frame fails the read.
    """
    uri = _resolve_uri(spark, corpus_dir)
    requested_ids = None if doc_ids is None else np.unique(np.array(doc_ids, np.int64))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        fs, path = pyarrow.fs.FileSystem.from_uri(uri)
        for manifest_entry in chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            if requested_ids is None or _may_contain_ids(manifest_entry, requested_ids):
                with fs.open_input_file(f"{path}/{manifest_entry['file']}") as stream:
                    yield from _read_file(
                        TokenFileReader(stream), manifest_entry, requested_ids, packed
                    )

    manifest = spark.read.parquet(f"{corpus_dir}/manifest")
    partitioned = manifest.repartitionByRange(max(manifest.count(), 1), col("start"))
    ids_type = "binary" if packed else "array<int>"
    return map_partitions(
        partitioned,
        read_partition,
        f"doc_id long, start long, n_tokens long, ids {ids_type}, file string",
    )


def _resolve_uri(spark: SparkSession, corpus_dir: str) -> str:
    """Return `corpus_dir` as a qualified URI, so Arrow and Spark resolve a bare path to the same file system."""
    qualified = FileSystem(spark, corpus_dir).qualified(corpus_dir)
    if qualified.partition(":")[0] not in SCHEMES:
        raise ValueError(
            f"token files cannot lie at {qualified}; the supported schemes are {', '.join(SCHEMES)}"
        )
    return quote(qualified.replace("s3a://", "s3://", 1), safe=":/@")


def _encode_documents(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, eos_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in split_batches(batches, "text"):
        packed = vocabulary.encode(Texts.of(batch["text"]))
        ends = packed.offsets[1:] // ID_TYPE.itemsize
        token_ids = np.insert(packed.data.view(ID_TYPE), ends, eos_id)
        yield from zip(
            batch["doc_id"].to_pylist(),
            np.split(token_ids, ends + np.arange(1, len(ends) + 1)),
        )


def _write_documents(
    writer: TokenFileWriter,
    encoded: Iterator[tuple[int | None, np.ndarray]],
    layout: TokenFileLayout,
) -> tuple:
    min_doc_id = max_doc_id = None
    for n_documents, (max_doc_id, token_ids) in enumerate(encoded, start=1):
        min_doc_id = max_doc_id if min_doc_id is None else min_doc_id
        writer.add(max_doc_id, token_ids)
        if (
            writer.n_tokens >= layout.file_tokens
            or n_documents >= layout.file_documents
        ):
            break
    writer.finish()
    return min_doc_id, max_doc_id, n_documents, writer.n_tokens


def _may_contain_ids(manifest_entry: dict, requested_ids: np.ndarray) -> bool:
    min_doc_id = manifest_entry["min_doc_id"]
    max_doc_id = manifest_entry["max_doc_id"]
    return min_doc_id is not None and requested_ids.searchsorted(
        min_doc_id
    ) < requested_ids.searchsorted(max_doc_id, side="right")


def _read_file(
    reader: TokenFileReader,
    manifest_entry: dict,
    requested_ids: np.ndarray | None,
    packed: bool,
) -> Iterator[list]:
    doc_indices = np.arange(len(reader.documents))
    if requested_ids is not None:
        doc_indices = doc_indices[
            reader.documents["has_id"]
            & np.isin(reader.documents["doc_id"], requested_ids)
        ]
    bounds = find_run_offsets(
        reader.document_starts[doc_indices] * ID_TYPE.itemsize // BATCH_BYTES
    )
    for start, end in zip(bounds[:-1], bounds[1:]):
        batch_indices = doc_indices[start:end]
        entries = reader.documents[batch_indices]
        flat_ids = np.concatenate(list(reader.read(batch_indices)), dtype=ID_TYPE)
        token_ids = Texts(
            flat_ids.view(np.uint8),
            lengths_to_offsets(entries["n_tokens"]) * ID_TYPE.itemsize,
        )
        yield [
            pa.array(entries["doc_id"].copy(), mask=~entries["has_id"]),
            manifest_entry["start"] + reader.document_starts[batch_indices],
            entries["n_tokens"].astype(np.int64),
            token_ids.to_arrow() if packed else unpack_ids(token_ids),
            [manifest_entry["file"]] * len(batch_indices),
        ]
