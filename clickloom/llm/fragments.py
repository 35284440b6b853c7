"""Split texts into overlapping fragments so duplicate substrings can be grouped without materializing each one.

A *window* is a substring of the minimum duplicate length. Its *anchor* is its minimizer: the substring, at least half
as long, with the smallest hash, so identical windows have identical anchors. Adjacent windows usually share an anchor,
and a *fragment* is the text spanned by a run of such windows. Every window belongs to exactly one fragment.

Fragments are represented by hashes, and `deduplicate_fragments` classifies them into three kinds:
    COPY: has the same bytes as an earlier fragment, so all its windows are duplicates.
    CONTESTED: shares its anchor with a different fragment, so some of its windows may be duplicates.
    LONE: no different fragment with the same anchor has been seen so far.
"""

from collections.abc import Iterator

import numpy as np

from clickloom.llm.arrays import (
    mixed,
    is_run_start,
    offsets_to_segment_ids,
    find_run_offsets,
    rolling_hashes,
)
from clickloom.llm.texts import Texts

LONE, CONTESTED, COPY = range(3)

# Documents are ordered by these fields. Fragments are ordered by document, then by start offset.
DOCUMENT_DTYPE = np.dtype([("has_id", "?"), ("doc_id", "<i8"), ("text_key", "<i8")])
FRAGMENT_DTYPE = np.dtype(
    [
        *DOCUMENT_DTYPE.descr,
        ("start", "<i4"),
        ("length", "<i2"),
        ("kind", "u1"),
        ("anchor", "<u8"),
        ("content", "<u8"),
    ]
)

_BYTE_HASHES = mixed(np.arange(256))
_WINDOWS_PER_BATCH = 2**15
_POSITION_MASK = 2**20 - 1


def extract_fragments(
    texts: Texts, documents: np.ndarray, window_bytes: int, anchor_bytes: int
) -> Iterator[np.ndarray]:
    """Yield fragments in batches of a few thousand. `documents` holds one `DOCUMENT_DTYPE` record per text."""
    for base in range(0, len(texts.data) - window_bytes + 1, _WINDOWS_PER_BATCH):
        data = texts.data[base : base + _WINDOWS_PER_BATCH + window_bytes - 1]
        hashes = rolling_hashes(_BYTE_HASHES.take(data), anchor_bytes)
        anchors = _sliding_argmin(hashes, window_bytes - anchor_bytes + 1)

        # Also split runs where windows start or stop crossing a text boundary.
        is_start = is_run_start(anchors)
        first, last = np.searchsorted(texts.offsets, [base, base + len(data)])
        boundaries = np.concatenate(
            [
                texts.offsets[first:last] - base - shift
                for shift in (0, window_bytes - 1)
            ]
        )
        is_start[boundaries[(boundaries >= 0) & (boundaries < len(is_start))]] = True
        starts = np.flatnonzero(is_start)
        ends = np.append(starts[1:], len(is_start)) + window_bytes - 1
        text_indices = np.searchsorted(texts.offsets, base + starts, side="right") - 1
        within_text = base + ends <= texts.offsets[text_indices + 1]
        starts = starts[within_text]
        ends = ends[within_text]
        text_indices = text_indices[within_text]

        fragments = np.zeros(len(starts), FRAGMENT_DTYPE)
        for field in DOCUMENT_DTYPE.names:
            fragments[field] = documents[field][text_indices]
        fragments["start"], fragments["length"] = (
            base + starts - texts.offsets[text_indices],
            ends - starts,
        )
        fragments["anchor"], content_hashes = mixed(hashes[anchors[starts]]), mixed(
            ends - starts
        )
        # A fragment is at most three anchors long.
        for offset in (0, anchor_bytes, 2 * anchor_bytes):
            content_hashes = mixed(
                content_hashes
                + hashes[np.minimum(starts + offset, ends - anchor_bytes)]
            )
        fragments["content"] = content_hashes
        yield fragments


def deduplicate_fragments(fragments: np.ndarray) -> np.ndarray:
    """Compare fragments and update their `kind` in place. Return the index of one non-COPY fragment per anchor."""
    candidate_indices = np.flatnonzero(fragments["kind"] != COPY)
    anchors = fragments["anchor"][candidate_indices]
    order = np.argsort(anchors)
    run_offsets = find_run_offsets(anchors[order])
    shares_anchor = np.repeat(np.diff(run_offsets) > 1, np.diff(run_offsets))
    unique_indices, shared_indices = (
        candidate_indices[order[~shares_anchor]],
        candidate_indices[order[shares_anchor]],
    )

    keys = [
        fragments[field][shared_indices]
        for field in ("anchor", "content", *DOCUMENT_DTYPE.names, "start")
    ]
    order = np.lexsort(keys[::-1])
    shared_indices, (anchors, content_hashes, *location_keys) = shared_indices[order], (
        key[order] for key in keys
    )
    run_offsets = find_run_offsets(anchors)
    is_new_content = is_run_start(anchors, content_hashes)
    has_conflict = (is_new_content & ~is_run_start(anchors)) | (
        fragments["kind"][shared_indices] == CONTESTED
    )
    anchor_has_conflict = np.logical_or.reduceat(has_conflict, run_offsets[:-1])[
        offsets_to_segment_ids(run_offsets)
    ]
    # Duplicate input rows produce fragments at the same locations, which do not count as copies of each other.
    location_ids = np.cumsum(is_new_content | is_run_start(*location_keys))
    is_original = location_ids == np.maximum.accumulate(location_ids * is_new_content)
    fragments["kind"][shared_indices] = np.where(
        is_original, np.where(anchor_has_conflict, CONTESTED, LONE), COPY
    )
    return np.concatenate([unique_indices, shared_indices[run_offsets[:-1]]])


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window of `width` hashes, comparing only the high bits."""
    keys = hashes.view(np.int64) & ~_POSITION_MASK | np.arange(len(hashes))
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        keys = np.minimum(keys[:-step], keys[step:])
        current_width = current_width + step
    return keys & _POSITION_MASK
