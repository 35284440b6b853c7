"""BPE encoding that caches the token ids of passages shared between documents.

Texts are split by content-defined chunking with a rolling hash, so a shared passage produces the same chunks at any
offset. Each task encodes a chunk on first use and caches the result. Chunk boundaries can fall inside words, which
makes the adjacent ids incorrect, so the text around each boundary is re-encoded in a window that expands until its
ids match those of both neighbouring chunks exactly.
"""

from collections import OrderedDict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, spark_partition_id, when

from clickloom.llm.arrays import mixed, lengths_to_offsets, segment_sums, rolling_hashes
from clickloom.llm.tasks import map_partitions, split_batches, with_text_bytes
from clickloom.llm.texts import Texts, is_char_start
from clickloom.llm.vocabulary import (
    ID_TYPE,
    Vocabulary,
    unpack_ids,
    load_vocabulary,
    is_word_start,
    broadcast_tokenizer,
)

CHUNK_BYTES = 512
CACHE_BYTES = 24 * 1024**2

_HASH_WINDOW_BYTES = 16
_BYTE_HASHES = mixed(np.arange(256)).astype(np.uint32)
_CACHE_ENTRY_BYTES = 200
# Words on each side of a chunk boundary: the split word, plus one to check that the tokens match.
_INITIAL_CONTEXT_SIZE = 2
# A hot key is a similarity key shared by roughly 1,000 or more documents.
_SKEW_SAMPLE_FRACTION = 0.01
_HOT_KEY_MIN_SAMPLES = 10
_MAX_HOT_KEYS = 1000


def encode_documents(
    documents: DataFrame,
    tokenizer: str,
    packed: bool = False,
    decoded: bool = False,
    gather: bool = True,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Tokenize each document and return `doc_id`, `n_tokens`, `reused_bytes` (bytes served from cache) and `ids`.

    The ids match the tokenizer file's output without special tokens, truncation or padding. They are returned as an
    array or, with `packed`, as binary little-endian unsigned 32-bit integers. With `decoded`, a final `decoded` column
    holds the text decoded from the ids.

    With `gather`, documents are first repartitioned and sorted by their minimum chunk hash. This co-locates duplicates
    and near-duplicates, while very large groups are still spread over several tasks. Otherwise there is no shuffle,
    and chunks are reused only within an input partition. The ids are the same either way.

    Null and empty texts produce no ids. Each text is encoded by a single task, using memory proportional to its
    length. Rows with a null or duplicate `doc_id` are preserved, other columns are ignored, and empty input returns
    no rows.
    """
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer)
    df = with_text_bytes(documents)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        vocabulary = load_vocabulary(tokenizer_broadcast.value)
        encoder = ChunkEncoder(vocabulary, chunk_bytes)
        for batch in split_batches(batches, "text"):
            ids, reused_bytes = encoder.encode(Texts.of(batch["text"]))
            n_tokens = np.diff(ids.offsets) // ID_TYPE.itemsize
            columns = [
                batch["doc_id"],
                n_tokens,
                reused_bytes,
                ids.to_arrow() if packed else unpack_ids(ids),
            ]
            yield [*columns, vocabulary.decode(ids)] if decoded else columns

    schema = f"doc_id long, n_tokens long, reused_bytes long, ids {'binary' if packed else 'array<int>'}"
    schema += ", decoded string" if decoded else ""
    return map_partitions(
        _repartition_by_similarity(df, chunk_bytes) if gather else df, encode, schema
    )


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Decode each `ids` array, including special tokens, and return `doc_id` and `text`. Null decodes to empty text."""
    tokenizer_broadcast = broadcast_tokenizer(encoded.sparkSession, tokenizer)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        vocabulary = load_vocabulary(tokenizer_broadcast.value)
        for batch in batches:
            flat_ids = batch["ids"].flatten().to_numpy().astype(ID_TYPE)
            offsets = (
                lengths_to_offsets(batch["ids"].value_lengths().fill_null(0).to_numpy())
                * ID_TYPE.itemsize
            )
            yield [
                batch["doc_id"],
                vocabulary.decode(Texts(flat_ids.view(np.uint8), offsets)),
            ]

    return map_partitions(
        encoded.selectExpr("bigint(doc_id) AS doc_id", "ids"),
        decode,
        "doc_id long, text string",
    )


def content_defined_chunks(
    texts: Texts, word_bounds: np.ndarray, chunk_bytes: int
) -> tuple[Texts, np.ndarray]:
    """Split texts into chunks of about `chunk_bytes` and return the chunks and each text's chunk offsets.

    Characters are never split, and each word is split at most once.
    """
    hashes = rolling_hashes(_BYTE_HASHES[texts.data[:-1]], _HASH_WINDOW_BYTES)
    splits = np.flatnonzero(hashes < (2**32 - 1) // chunk_bytes) + _HASH_WINDOW_BYTES
    text_starts = texts.offsets[
        np.searchsorted(texts.offsets, splits, side="right") - 1
    ]
    splits = splits[
        is_char_start(texts.data[splits]) & (splits - text_starts >= _HASH_WINDOW_BYTES)
    ]
    _, first_in_word = np.unique(
        np.searchsorted(word_bounds, splits, side="right"), return_index=True
    )
    split_mask = np.zeros(len(texts.data), bool)
    split_mask[splits[first_in_word]] = True
    return texts.cut(split_mask)


class _BoundaryWindow(NamedTuple):
    """Packed token ids for the text before, after and across a chunk boundary."""

    before: bytes
    after: bytes
    across: bytes
    opens_text: bool
    closes_chunk: bool

    def agrees(self, left: bytearray, right: bytes) -> bool:
        """Return whether `across` can replace the end of `left` and the start of `right`.

        A token sequence is a valid BPE encoding if and only if every adjacent pair is. If the window's outermost
        tokens are unchanged, every pair in the result comes from a valid encoding.
        """
        id_size = ID_TYPE.itemsize
        left_matches = self.opens_text or (
            self.before and self.across[:id_size] == self.before[:id_size]
        )
        right_matches = self.closes_chunk or (
            self.after and self.across[-id_size:] == self.after[-id_size:]
        )
        return (
            bool(left_matches and right_matches)
            and left.endswith(self.before)
            and right.startswith(self.after)
        )


class ChunkEncoder:
    """Encodes batches of texts using an LRU cache of chunks and their token ids, limited to `cache_bytes`."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        chunk_bytes: int = CHUNK_BYTES,
        cache_bytes: int = CACHE_BYTES,
    ) -> None:
        self.widenings = 0
        self._vocabulary = vocabulary
        self._chunk_bytes = chunk_bytes
        self._free_bytes = cache_bytes
        self._cache: OrderedDict[bytes, bytes] = OrderedDict()

    def encode(self, texts: Texts) -> tuple[Texts, np.ndarray]:
        """Return each text's packed token ids and the number of its bytes served from the chunk cache."""
        word_bounds = _find_word_bounds(texts)
        chunks, chunk_offsets = content_defined_chunks(
            texts, word_bounds, self._chunk_bytes
        )
        chunk_ids, is_reused = self._encode_chunks(chunks.to_list())
        continuation_indices = np.setdiff1d(np.arange(len(chunks)), chunk_offsets)
        initial_windows = iter(
            self._windows(
                texts, chunks, word_bounds, continuation_indices, _INITIAL_CONTEXT_SIZE
            )
        )

        encoded = []
        for start, end in zip(chunk_offsets[:-1].tolist(), chunk_offsets[1:].tolist()):
            ids = bytearray(chunk_ids[start] if start < end else b"")
            for chunk_index in range(start + 1, end):
                window = next(initial_windows)
                context_size = _INITIAL_CONTEXT_SIZE
                while not window.agrees(ids, chunk_ids[chunk_index]):
                    self.widenings += 1
                    context_size *= 2
                    [window] = self._windows(
                        texts,
                        chunks,
                        word_bounds,
                        np.array([chunk_index]),
                        context_size,
                    )
                ids[len(ids) - len(window.before) :] = (
                    window.across + chunk_ids[chunk_index][len(window.after) :]
                )
            encoded.append(bytes(ids))
        return Texts.of(encoded), segment_sums(
            np.diff(chunks.offsets) * is_reused, chunk_offsets
        )

    def _encode_chunks(self, chunks: list[bytes]) -> tuple[list[bytes], np.ndarray]:
        cache_misses: dict[bytes, int] = {}
        for index, chunk in enumerate(chunks):
            if chunk in self._cache:
                self._cache.move_to_end(chunk)
            else:
                cache_misses.setdefault(chunk, index)
        for chunk, ids in zip(
            cache_misses,
            self._vocabulary.encode(Texts.of(list(cache_misses))).to_list(),
        ):
            self._cache[chunk] = ids
            self._free_bytes -= len(chunk) + len(ids) + _CACHE_ENTRY_BYTES
        chunk_ids = [self._cache[chunk] for chunk in chunks]
        while self._free_bytes < 0:
            chunk, ids = self._cache.popitem(last=False)
            self._free_bytes += len(chunk) + len(ids) + _CACHE_ENTRY_BYTES
        is_reused = np.ones(len(chunks), bool)
        is_reused[list(cache_misses.values())] = False
        return chunk_ids, is_reused

    def _windows(
        self,
        texts: Texts,
        chunks: Texts,
        word_bounds: np.ndarray,
        chunk_indices: np.ndarray,
        context_size: int,
    ) -> list[_BoundaryWindow]:
        """Encode a window of `context_size` words on each side of the boundary before each chunk in `chunk_indices`."""
        boundaries = chunks.offsets[chunk_indices]
        chunk_ends = chunks.offsets[chunk_indices + 1]
        text_starts = texts.offsets[
            np.searchsorted(texts.offsets, boundaries, side="right") - 1
        ]
        starts = word_bounds.take(
            np.searchsorted(word_bounds, boundaries) - context_size, mode="clip"
        )
        ends = word_bounds.take(
            np.searchsorted(word_bounds, boundaries, side="right") + context_size - 1,
            mode="clip",
        )
        starts = np.maximum(starts, text_starts)
        ends = np.minimum(ends, chunk_ends)
        content = texts.data.data
        spans = zip(
            np.concatenate([starts, boundaries, starts]).tolist(),
            np.concatenate([boundaries, ends, ends]).tolist(),
        )
        ids = self._vocabulary.encode(
            Texts.of([bytes(content[start:end]) for start, end in spans])
        ).to_list()
        n = len(boundaries)
        edge_flags = (starts == text_starts).tolist(), (ends == chunk_ends).tolist()
        return list(
            map(_BoundaryWindow, ids[:n], ids[n : 2 * n], ids[2 * n :], *edge_flags)
        )


def _find_word_bounds(texts: Texts) -> np.ndarray:
    words, _ = texts.cut(is_word_start(texts.data))
    return words.offsets


def _repartition_by_similarity(df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Repartition by similarity key, salting hot keys by input partition. Spark splits any other skewed partitions."""
    hot_keys = _find_hot_keys(
        _with_similarity_key(df.sample(_SKEW_SAMPLE_FRACTION, seed=0), chunk_bytes)
    )
    salt = when(col("likeness").isin(hot_keys), spark_partition_id())
    rebalanced = (
        _with_similarity_key(df, chunk_bytes)
        .withColumn("salt", salt)
        .hint("rebalance", "likeness", "salt")
    )
    return rebalanced.sortWithinPartitions("likeness").select("doc_id", "text")


def _find_hot_keys(sample: DataFrame) -> list[int]:
    """Return the most frequent similarity keys in the sample. They affect only partitioning, never the token ids."""
    counts = (
        sample.groupBy("likeness").count().filter(col("count") >= _HOT_KEY_MIN_SAMPLES)
    )
    return [
        row.likeness
        for row in counts.orderBy(desc("count"), "likeness").take(_MAX_HOT_KEYS)
    ]


def _with_similarity_key(df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Add a `likeness` column with the minimum chunk hash, which duplicates and most near-duplicates share."""

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in split_batches(batches, "text"):
            texts = Texts.of(batch["text"])
            chunks, offsets = content_defined_chunks(
                texts, _find_word_bounds(texts), chunk_bytes
            )
            hashes = [
                xxhash.xxh3_64_intdigest(chunk) >> 1 for chunk in chunks.to_list()
            ]
            yield [
                *batch.columns,
                [
                    min(hashes[start:end], default=0)
                    for start, end in zip(offsets, offsets[1:])
                ],
            ]

    return map_partitions(df, compute_keys, "doc_id long, text binary, likeness long")
