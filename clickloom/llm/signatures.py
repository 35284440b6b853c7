"""Shingle sets, MinHash signatures, and an inverted-index similarity join over a bounded group of documents."""

import math
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from clickloom.llm.arrays import (
    mixed,
    lengths_to_offsets,
    is_run_start,
    offsets_to_segment_ids,
    ranges,
    find_run_offsets,
    segment_sums,
    rolling_hashes,
)
from clickloom.llm.texts import Texts, Words

# The low bits of a signature value store its coordinate, so the value alone can key a posting list.
COORDINATE_MASK = 255

_SHINGLE_BATCH_SIZE = 2**15
_LOOKUP_BATCH_SIZE = 24


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are near duplicates if the Jaccard similarity of their word shingle sets is at least `min_percent`.

    Signatures have `coordinates` values. A pair is verified if enough of these collide, with the cutoff chosen so that
    a pair exactly at the similarity threshold has a false negative rate of at most `miss_rate`.
    """

    shingle_words: int = 5
    min_percent: int = 75
    coordinates: int = 96
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            0 < self.min_percent <= 100
            and 0 < self.coordinates <= COORDINATE_MASK + 1
            and self.shingle_words > 0
        ):
            raise ValueError(f"out of range: {self}")

    @cached_property
    def min_collisions(self) -> int:
        n = self.coordinates
        p = self.min_percent / 100
        miss_probability = 0.0
        for collisions in range(n):
            miss_probability += (
                math.comb(n, collisions) * p**collisions * (1 - p) ** (n - collisions)
            )
            if miss_probability > self.miss_rate:
                return max(collisions, 1)
        return n


class ShingleSets(NamedTuple):
    """Flattened shingle sets, where set i consists of the distinct values `members[offsets[i]:offsets[i + 1]]`."""

    members: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, shingle_words: int) -> Self:
        """Build each text's sorted 64-bit shingle hashes. A non-empty text shorter than a shingle counts as one."""
        words = Words.of(texts.ascii_lower())
        word_hashes = words.vocabulary.hashes()[words.codes]
        shingle_hashes = rolling_hashes(word_hashes, shingle_words)
        hashes_per_text = [
            (
                shingle_hashes[start : end - shingle_words + 1]
                if end - start >= shingle_words
                else rolling_hashes(word_hashes[start:end], max(end - start, 1))
            )
            for start, end in zip(
                words.offsets[:-1].tolist(), words.offsets[1:].tolist()
            )
        ]
        members = mixed(np.concatenate([word_hashes[:0], *hashes_per_text]))
        offsets = lengths_to_offsets(list(map(len, hashes_per_text)))
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            members[start:end].sort()
        distinct_mask = is_run_start(members, offsets_to_segment_ids(offsets))
        return cls(
            members[distinct_mask],
            lengths_to_offsets(segment_sums(distinct_mask, offsets)),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def part(self, set_slice: slice) -> Self:
        """Return a contiguous slice of the sets."""
        offsets = self.offsets[set_slice.start : set_slice.stop + 1]
        return type(self)(self.members[offsets[0] : offsets[-1]], offsets - offsets[0])

    def signatures(self, n_coordinates: int) -> np.ndarray:
        """Compute each set's MinHash under `n_coordinates` permutations, tagging each value with its coordinate."""
        multipliers = mixed(np.arange(n_coordinates)) | 1
        min_hashes = np.zeros((n_coordinates, len(self.sizes)), np.uint64)
        non_empty = np.flatnonzero(self.sizes)
        batch_offsets = find_run_offsets(self.offsets[non_empty] // _SHINGLE_BATCH_SIZE)
        for batch_start, batch_end in zip(batch_offsets[:-1], batch_offsets[1:]):
            batch = non_empty[batch_start:batch_end]
            starts = self.offsets[batch] - self.offsets[batch[0]]
            members = self.members[self.offsets[batch[0]] : self.offsets[batch[-1] + 1]]
            min_hashes[:, batch] = [
                np.minimum.reduceat(members * multiplier, starts)
                for multiplier in multipliers
            ]
        return min_hashes.T.astype(
            np.int64
        ) << COORDINATE_MASK.bit_length() | np.arange(n_coordinates)


def merge_duplicate_clusters(
    signatures: np.ndarray,
    prefix_mask: np.ndarray,
    shingle_sets: ShingleSets,
    cluster_ids: np.ndarray,
    config: SimilarityConfig,
) -> np.ndarray:
    """Return `cluster_ids` after merging the clusters of all near duplicates. A merged cluster keeps its smallest id.

    For each document, merge the posting lists of the coordinates in `prefix_mask` to count its collisions with each
    earlier document. Documents already in the same cluster are skipped, so a group of n near duplicates needs about
    n verifications rather than n squared. Documents with too many unshared shingles to reach the similarity
    threshold are also skipped.
    """
    index = _InvertedIndex(signatures)
    overlaps = _IntersectionCounter(shingle_sets)
    cluster_ids = cluster_ids.copy()
    sizes = shingle_sets.sizes
    max_match_sizes = (
        overlaps.shared_sizes() * (100 + config.min_percent) // config.min_percent
        - sizes
    )
    for probe in range(1, len(signatures)):
        passes_size_filter = (sizes[:probe] <= max_match_sizes[probe]) & (
            sizes[probe] <= max_match_sizes[:probe]
        )
        is_eligible = passes_size_filter & (cluster_ids[:probe] != cluster_ids[probe])
        if not is_eligible.any():
            continue
        collisions = index.merge(probe, prefix_mask[probe])
        prefix_matches = np.flatnonzero(is_eligible & (collisions > 0))
        candidates = index.skip_merge(
            probe,
            ~prefix_mask[probe],
            prefix_matches,
            collisions[prefix_matches],
            config.min_collisions,
        )
        batch_size = 1
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 8 * batch_size
            intersection_sizes = overlaps.between(probe, batch)
            duplicates = batch[
                100 * intersection_sizes
                >= config.min_percent
                * (sizes[probe] + sizes[batch] - intersection_sizes)
            ]
            min_id, *other_ids = sorted({cluster_ids[probe], *cluster_ids[duplicates]})
            for cluster_id in other_ids:
                cluster_ids[cluster_ids == cluster_id] = min_id
            candidates = candidates[cluster_ids[candidates] != min_id]
    return cluster_ids


class _InvertedIndex:
    """Maps each coordinate-value pair to a sorted posting list of the documents that contain it."""

    def __init__(self, signatures: np.ndarray) -> None:
        self._by_coordinate = np.ascontiguousarray(signatures.T)
        order = np.argsort(signatures.ravel(), kind="stable")
        run_offsets = find_run_offsets(signatures.ravel()[order])
        self._posted = order // signatures.shape[1]
        self._list_starts, self._own_places = np.empty((2, *signatures.shape), np.int64)
        self._list_starts.ravel()[order] = np.repeat(
            run_offsets[:-1], np.diff(run_offsets)
        )
        self._own_places.ravel()[order] = np.arange(len(order))

    def merge(self, probe: int, coordinate_mask: np.ndarray) -> np.ndarray:
        """Count the collisions between `probe` and each earlier document on the coordinates in `coordinate_mask`."""
        starts = self._list_starts[probe, coordinate_mask]
        return np.bincount(
            self._posted[
                ranges(starts, self._own_places[probe, coordinate_mask] - starts)
            ],
            minlength=probe,
        )

    def skip_merge(
        self,
        probe: int,
        coordinate_mask: np.ndarray,
        candidates: np.ndarray,
        collisions: np.ndarray,
        min_collisions: int,
    ) -> np.ndarray:
        """Add collisions on `coordinate_mask` and return `candidates` reaching `min_collisions`, highest count first.

        Looks up candidates instead of scanning posting lists, and prunes each once it cannot reach the minimum.
        """
        remaining = np.flatnonzero(coordinate_mask)
        while True:
            is_viable = collisions + len(remaining) >= min_collisions
            candidates = candidates[is_viable]
            collisions = collisions[is_viable]
            if not len(remaining) or not len(candidates):
                return candidates[np.argsort(-collisions, kind="stable")]
            values = self._by_coordinate[remaining[:_LOOKUP_BATCH_SIZE]]
            remaining = remaining[_LOOKUP_BATCH_SIZE:]
            collisions = collisions + (
                values.take(candidates, axis=1) == values[:, probe, None]
            ).sum(axis=0)


class _IntersectionCounter:
    """Computes exact intersection sizes. Shingles are dictionary-encoded so a set can be stored as a boolean mask."""

    def __init__(self, shingle_sets: ShingleSets) -> None:
        self._sets = shingle_sets
        self._numbers = (
            pa.array(shingle_sets.members).dictionary_encode().indices.to_numpy()
        )
        self._flags = np.zeros(len(self._numbers), bool)

    def shared_sizes(self) -> np.ndarray:
        """Count the members of each set that also occur in another set."""
        return segment_sums(
            (np.bincount(self._numbers) > 1)[self._numbers], self._sets.offsets
        )

    def between(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        offsets, codes = self._sets.offsets, self._numbers
        probe_codes = codes[offsets[probe] : offsets[probe + 1]]
        sizes = offsets[candidates + 1] - offsets[candidates]
        self._flags[probe_codes] = True
        intersection_sizes = segment_sums(
            self._flags.take(codes[ranges(offsets[candidates], sizes)]),
            lengths_to_offsets(sizes),
        )
        self._flags[probe_codes] = False
        return intersection_sizes
