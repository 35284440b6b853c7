"""Exact substring deduplication using suffix arrays.

A single suffix array over the whole corpus cannot be split across tasks. Instead, the corpus is split into overlapping
fragments such that identical substrings fall in fragments with the same anchor (see `fragments`), and the fragments
are sharded by anchor:

1. Prefilter the fragments by hash. Exact copies skip the suffix sort, which keeps heavily duplicated text out of the
   shards. Text whose anchors occur nowhere else skips it too. Only hashes are shuffled.
2. Concatenate each shard's remaining fragments in corpus order and sort their suffixes with external induced sorting.
   In a run of suffixes with a long common prefix, all but the earliest are duplicates. A shard is many times larger
   than the sorter's workspace, so its queues and arrays spill to disk.
3. Join the duplicate spans back to their documents and remove them.

To handle skew, the fragments of an anchor that is too frequent for one shard are re-split with longer anchors until
they spread across shards.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickloom.distributed.joins import union_by_name, join_lookup, broadcast_if_small
from clickloom.functions.columns import aggregate, project
from clickloom.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    offsets_to_segment_ids,
    ranges,
    find_run_offsets,
    segment_sums,
)
from clickloom.llm.external import Workspace
from clickloom.llm.fragments import (
    COPY,
    DOCUMENT_DTYPE,
    FRAGMENT_DTYPE,
    LONE,
    extract_fragments,
    deduplicate_fragments,
)
from clickloom.llm.induced_sort import select, sort_suffixes
from clickloom.llm.tables import TEXT_KEY, checkpoint_rows
from clickloom.llm.tasks import map_partitions, split_batches, with_text_bytes
from clickloom.llm.texts import Texts

MIN_REPEAT_BYTES = 100

_KEYS = ["doc_id", "text_key"]
_SPAN = [*_KEYS, "start", "length"]
_SPAN_SCHEMA = "doc_id long, text_key long, start int, length int"
_RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, spans array<struct<start int, length int>>, kept binary"
_PLACE = np.dtype([*DOCUMENT_DTYPE.descr, ("start", "<i4"), ("length", "<i4")])


@dataclass(frozen=True)
class PartitionSizing:
    """Partition sizes and memory limits. These do not affect the result.

    Each prefilter task handles the fragments of about `sift_bytes` of text, after a map-side pass over blocks of
    `block_fragments`. Each shard holds about `shard_bytes`, and its sorter keeps arrays of at most `memory_items` in
    memory. An anchor with more than `anchor_fragments` distinct fragments is too large for one shard and is replaced
    by longer anchors.
    """

    sift_bytes: int = 8 * 1024**2
    block_fragments: int = 400_000
    shard_bytes: int = 2 * 1024**2
    memory_items: int = 192 * 1024
    anchor_fragments: int = 50_000


def remove_duplicate_substrings(
    documents: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    sizing: PartitionSizing = PartitionSizing(),
) -> DataFrame:
    """Remove substrings of at least `min_bytes` bytes that occur earlier in the corpus.

    Returns one row per input row: `doc_id`, `n_bytes`, `n_removed`, the removed `spans` (zero-based `start`, `length`)
    and the `kept` bytes.

    A UTF-8 byte is removed if it falls in a substring of `min_bytes` bytes that also starts earlier, either in a
    document with a smaller id or in the same document. Matches may overlap but never cross document boundaries, and
    are evaluated against the original input. A removal may split a character, so `kept` is binary.

    Null text is treated as empty, and very long texts are searched in full. Rows with the same id and text count as
    one document and all get the same result. Null ids sort first, and different texts with the same id are ordered by
    hash. Other columns are ignored, and empty input returns no rows.
    """
    if not 1 <= min_bytes <= 1_000:
        raise ValueError("min_bytes must be from 1 to 1,000")
    texts = with_text_bytes(documents, f"{TEXT_KEY} AS text_key")
    fragments = checkpoint_rows(_prefilter_fragments(texts, min_bytes, sizing))
    spans = fragments.filter("is_copy").select(*_SPAN)
    spans = spans.union(
        _find_duplicate_spans(fragments.filter("NOT is_copy"), texts, min_bytes, sizing)
    )
    spans_by_document = aggregate(
        spans, _KEYS, {"spans": "collect_list(struct(start, length))"}
    )
    return map_partitions(
        join_lookup(texts, spans_by_document, _KEYS), _remove_spans, _RESULT_SCHEMA
    )


def find_duplicate_starts(
    data: np.ndarray, eligible: np.ndarray, length: int, workspace: Workspace
) -> np.ndarray:
    """Return a mask of the `eligible` positions whose `length`-byte substring also starts at an earlier eligible one."""
    positions, lcp = select(sort_suffixes(data, length, workspace), eligible, workspace)
    is_duplicate = workspace.zeros(len(data), bool)
    is_duplicate[:] = eligible
    carry = positions[:0]
    for block in workspace.blocks(len(positions)):
        starts_run = np.concatenate([np.ones(len(carry), bool), lcp[block] < length])
        earliest = np.minimum.reduceat(
            np.concatenate([carry, positions[block]]), np.flatnonzero(starts_run)
        )
        is_duplicate[earliest[:-1]], carry = False, earliest[-1:]
    is_duplicate[carry] = False
    return is_duplicate


def _prefilter_fragments(
    texts: DataFrame, window: int, sizing: PartitionSizing
) -> DataFrame:
    """Return the span and `anchor` of each fragment that is an exact copy (`is_copy`) or a suffix search candidate."""
    n_buckets = _compute_total(texts, "octet_length(text)") // sizing.sift_bytes + 1

    def bucket_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        chunks_by_batch = (
            extract_fragments(
                Texts.of(batch["text"]),
                _documents(batch),
                window,
                _next_anchor_length(0, window),
            )
            for batch in batches
        )
        fragment_chunks = (chunk for chunks in chunks_by_batch for chunk in chunks)
        for block in _iter_blocks(fragment_chunks, sizing.block_fragments):
            # Only one representative per anchor and block is compared across blocks. The rest are already classified
            # and can go to any bucket.
            representatives = deduplicate_fragments(block)
            buckets = np.arange(len(block)) * n_buckets // len(block)
            buckets[representatives] = block["anchor"][representatives] % n_buckets
            order = np.argsort(buckets << 32 | np.arange(len(block)))
            bounds = find_run_offsets(buckets[order])
            payloads = Texts(
                block.take(order).view(np.uint8), bounds * FRAGMENT_DTYPE.itemsize
            )
            yield [buckets[order[bounds[:-1]]], payloads.to_arrow()]

    def deduplicate_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        payloads = [Texts.of(batch["parcel"]).data for batch in batches]
        block = np.concatenate([np.zeros(0, np.uint8), *payloads]).view(FRAGMENT_DTYPE)
        deduplicate_fragments(block)
        block = block[block["kind"] != LONE]
        is_copy = block["kind"] == COPY
        anchors = pa.array(block["anchor"].astype(np.int64), mask=is_copy)
        yield [*_span_columns(block, block["start"], block["length"]), anchors, is_copy]

    bucketed = map_partitions(
        texts, bucket_fragments, "bucket int, parcel binary"
    ).repartitionById(n_buckets, "bucket")
    return map_partitions(
        bucketed, deduplicate_bucket, f"{_SPAN_SCHEMA}, anchor long, is_copy boolean"
    )


def _find_duplicate_spans(
    candidates: DataFrame, texts: DataFrame, window: int, sizing: PartitionSizing
) -> DataFrame:
    """Return the spans covered by windows that occur earlier among the candidate fragments."""
    candidate_spans = aggregate(
        candidates, _KEYS, {"wanted": "collect_set(struct(start, length, anchor))"}
    )
    slice_expr = "transform(wanted, f -> struct(f.start, f.length, f.anchor, substring(text, f.start + 1, f.length) AS bytes))"
    fragments = checkpoint_rows(
        join_lookup(texts, candidate_spans, _KEYS, "inner").selectExpr(
            *_KEYS, f"inline({slice_expr})"
        )
    )
    fragments = _split_hot_anchors(
        project(fragments, ["*"], {"is_copy": "false"}), window, sizing
    )
    originals = fragments.filter("NOT is_copy")

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return _search_shard(batches, window, Workspace(sizing.memory_items))

    shards = originals.repartition(
        _compute_total(originals, "length") // sizing.shard_bytes + 1, "anchor"
    )
    spans = map_partitions(
        shards.sortWithinPartitions(*_KEYS, "start"), search_partition, _SPAN_SCHEMA
    )
    return checkpoint_rows(spans.union(fragments.filter("is_copy").select(*_SPAN)))


def _split_hot_anchors(
    fragments: DataFrame, window: int, sizing: PartitionSizing
) -> DataFrame:
    """Reduce skew by re-splitting the fragments of hot anchors with longer anchors, covering the same windows.

    This terminates because an anchor as long as the window has only one non-copy fragment.
    """
    unskewed_dfs = []
    anchor_bytes = _next_anchor_length(0, window)
    while anchor_bytes < window:
        hot_keys = aggregate(
            fragments,
            ["anchor", "is_copy"],
            {"is_hot": f"count(*) > {sizing.anchor_fragments}"},
        )
        hot_keys = broadcast_if_small(
            hot_keys.filter("is_hot AND NOT is_copy").drop("is_hot")
        )
        if hot_keys.isEmpty():
            break
        unskewed_dfs.append(fragments.join(hot_keys, hot_keys.columns, "left_anti"))
        anchor_bytes = _next_anchor_length(anchor_bytes, window)
        fragments = checkpoint_rows(
            _resplit_fragments(
                fragments.join(hot_keys, hot_keys.columns, "left_semi"),
                window,
                anchor_bytes,
            )
        )
    return union_by_name([fragments, *unskewed_dfs])


def _next_anchor_length(anchor_bytes: int, window: int) -> int:
    return (anchor_bytes + window + 1) // 2


def _resplit_fragments(
    fragments: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Split fragments using longer anchors, marking all but the earliest of identical subfragments as copies."""

    def split_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            texts = Texts.of(batch["bytes"])
            row_keys = np.zeros(len(batch), DOCUMENT_DTYPE)
            row_keys["doc_id"] = np.arange(len(batch))
            for chunk in extract_fragments(texts, row_keys, window, anchor_bytes):
                row_indices = chunk["doc_id"].copy()
                lengths = chunk["length"].astype(np.int64)
                content = Texts(
                    texts.data[
                        ranges(texts.offsets[row_indices] + chunk["start"], lengths)
                    ],
                    lengths_to_offsets(lengths),
                )
                span = _span_columns(
                    _documents(batch)[row_indices],
                    batch["start"].to_numpy()[row_indices] + chunk["start"],
                    lengths,
                )
                yield [*span, chunk["anchor"].astype(np.int64), content.to_arrow()]

    subfragments = checkpoint_rows(
        map_partitions(
            fragments, split_fragments, f"{_SPAN_SCHEMA}, anchor long, bytes binary"
        )
    )
    sort_key = "struct(doc_id, text_key, start)"
    with_earliest = join_lookup(
        subfragments,
        aggregate(subfragments, ["bytes"], {"earliest": f"min({sort_key})"}),
        ["bytes"],
    )
    return project(
        with_earliest, subfragments.columns, {"is_copy": f"{sort_key} > earliest"}
    ).distinct()


def _search_shard(
    batches: Iterator[pa.RecordBatch], window: int, workspace: Workspace
) -> Iterator[list]:
    """Yield the duplicate spans in a shard. Its fragments must arrive in corpus order."""
    with workspace.growing(np.uint8) as data_buffer, workspace.growing(
        _PLACE
    ) as location_buffer:
        last_location = np.zeros(0, _PLACE)
        for batch in batches:
            locations = _documents(batch, _PLACE)
            locations["start"], locations["length"] = batch["start"], batch["length"]
            # Duplicate input rows emit the same fragments again. Drop those so a fragment cannot match itself.
            is_new = is_run_start(np.concatenate([last_location, locations]))[
                len(last_location) :
            ]
            data_buffer.append(Texts.of(batch["bytes"].filter(is_new)).data)
            location_buffer.append(locations[is_new])
            last_location = locations[-1:]
        data, locations = data_buffer.finish(), location_buffer.finish()

    offsets = workspace.zeros(len(locations) + 1, np.int64)
    eligible = workspace.zeros(len(data), bool)
    eligible[:] = True
    for block in workspace.blocks(len(locations)):
        ends = offsets[block.start + 1 : block.stop + 1] = offsets[
            block.start
        ] + np.cumsum(locations["length"][block])
        for distance in range(1, window):
            eligible[ends - distance] = False

    is_duplicate = find_duplicate_starts(data, eligible, window, workspace)
    for block in workspace.blocks(len(data)):
        starts = np.flatnonzero(is_duplicate[block]) + block.start
        fragment_indices = np.searchsorted(offsets, starts, side="right") - 1
        bounds = find_run_offsets(starts - np.arange(len(starts)), fragment_indices)
        starts = starts[bounds[:-1]]
        fragment_indices = fragment_indices[bounds[:-1]]
        matches = locations[fragment_indices]
        yield _span_columns(
            matches,
            matches["start"] + starts - offsets[fragment_indices],
            np.diff(bounds) + window - 1,
        )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in split_batches(batches, "text"):
        texts = Texts.of(batch["text"])
        spans = batch["spans"].flatten()
        text_indices = offsets_to_segment_ids(
            lengths_to_offsets(batch["spans"].value_lengths().fill_null(0).to_numpy())
        )
        starts = texts.offsets[text_indices] + spans.field("start").to_numpy()
        starts, ends, text_indices = _merge_spans(
            starts, starts + spans.field("length").to_numpy(), text_indices
        )

        span_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        n_bytes = np.diff(texts.offsets)
        n_removed = segment_sums(ends - starts, span_offsets)
        run_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(texts.data)
        )
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        merged = pa.record_batch(
            {"start": starts - texts.offsets[text_indices], "length": ends - starts}
        ).to_struct_array()
        deduplicated = Texts(
            texts.data[keep_mask], lengths_to_offsets(n_bytes - n_removed)
        )
        span_lists = pa.LargeListArray.from_arrays(span_offsets, merged)
        yield [batch["doc_id"], n_bytes, n_removed, span_lists, deduplicated.to_arrow()]


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each text. Sorting starts and ends separately preserves coverage."""
    starts, ends = np.sort(starts), np.sort(ends)
    bounds = find_run_offsets(np.cumsum(starts > np.roll(ends, 1)), text_indices)
    return starts[bounds[:-1]], ends[bounds[1:] - 1], text_indices[bounds[:-1]]


def _compute_total(rows: DataFrame, value_expr: str) -> int:
    return rows.selectExpr(f"coalesce(sum({value_expr}), 0)").first()[0]


def _documents(batch: pa.RecordBatch, dtype: np.dtype = DOCUMENT_DTYPE) -> np.ndarray:
    documents = np.zeros(len(batch), dtype)
    documents["has_id"], documents["doc_id"] = batch["doc_id"].is_valid(), batch[
        "doc_id"
    ].fill_null(0)
    documents["text_key"] = batch["text_key"]
    return documents


def _span_columns(
    documents: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> list:
    doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
    return [
        doc_ids,
        documents["text_key"].copy(),
        starts.astype(np.int32),
        lengths.astype(np.int32),
    ]


def _iter_blocks(chunks: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk.tobytes()
        if len(buffer) >= size * FRAGMENT_DTYPE.itemsize:
            yield np.frombuffer(buffer, FRAGMENT_DTYPE)
            buffer = bytearray()
    if buffer:
        yield np.frombuffer(buffer, FRAGMENT_DTYPE)
