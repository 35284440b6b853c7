"""Minimal perfect hashing of integer keys using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Keys are hashed into small buckets. In descending order of size, each bucket is assigned the first seed that maps all of
its keys to free slots, and singleton buckets take the remaining slots. So n keys fill exactly the slots 0 to n - 1.
"""

from collections.abc import Sequence
from itertools import count
from typing import NamedTuple, Self

import numpy as np

from clickloom.llm.arrays import mixed, lengths_to_offsets

KEYS_PER_BUCKET = 2


class PerfectHash(NamedTuple):
    """One minimal perfect hash function per key shard, stored in concatenated arrays.

    `keys` holds the key of each slot. `seeds` holds each bucket's seed or, for a singleton bucket, the bitwise
    complement of its slot.
    """

    keys: np.ndarray
    seeds: np.ndarray
    key_offsets: np.ndarray
    seed_offsets: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> Self:
        """Build the hash function for one shard. Deterministic: the same set of keys always gets the same slots."""
        keys = np.unique(keys)
        hashes = mixed(keys)
        seeds = np.zeros(len(keys) // KEYS_PER_BUCKET + 1, np.int32)
        buckets = _hash_to_range(hashes, len(seeds))
        order = np.argsort(buckets, kind="stable")
        sizes = np.bincount(buckets, minlength=len(seeds))
        starts = lengths_to_offsets(sizes)
        slot_to_key = np.full(len(keys), -1)

        for size in range(sizes.max(), 1, -1):
            pending = np.flatnonzero(sizes == size)
            seeds[pending] = _find_bucket_seeds(
                order[starts[pending, None] + np.arange(size)], hashes, slot_to_key
            )
        singletons = np.flatnonzero(sizes == 1)
        free_slots = np.flatnonzero(slot_to_key < 0)
        seeds[singletons], slot_to_key[free_slots] = (
            ~free_slots,
            order[starts[singletons]],
        )
        return cls.joined([keys[slot_to_key]], [seeds])

    @classmethod
    def joined(cls, keys: Sequence[np.ndarray], seeds: Sequence[np.ndarray]) -> Self:
        """Concatenate the `keys` and `seeds` of per-shard hash functions."""
        offsets = (
            lengths_to_offsets(list(map(len, arrays))) for arrays in (keys, seeds)
        )
        return cls(np.concatenate(keys), np.concatenate(seeds), *offsets)

    def slots(
        self, keys: np.ndarray, shard_indices: np.ndarray | int = 0
    ) -> np.ndarray:
        """Return the slot of each key, given the index of the shard it belongs to.

        Raises:
            KeyError: If a key is not among those that the function was built for.
        """
        hashes = mixed(keys)
        sizes = np.diff(self.key_offsets)[shard_indices]
        if len(keys) and not np.all(sizes):
            raise KeyError("a key belongs to an empty shard")
        seeds = self.seeds[
            self.seed_offsets[shard_indices]
            + _hash_to_range(hashes, np.diff(self.seed_offsets)[shard_indices])
        ]
        slots = self.key_offsets[shard_indices] + np.where(
            seeds < 0, ~seeds, _compute_slots(hashes, seeds, sizes)
        )
        if len(unknown_keys := keys[self.keys[slots] != keys]):
            raise KeyError(int(unknown_keys[0]))
        return slots


def _find_bucket_seeds(
    key_indices: np.ndarray, hashes: np.ndarray, slot_to_key: np.ndarray
) -> np.ndarray:
    """Find seeds for equal-sized buckets, one per row of `key_indices`.

    Each seed is tried on all pending buckets at once. Updates `slot_to_key` in place.
    """
    seeds = np.zeros(len(key_indices), np.int32)
    pending = np.arange(len(key_indices))
    for seed in count():
        if not len(pending):
            return seeds
        slots = _compute_slots(
            hashes[key_indices[pending]], np.int32(seed), len(slot_to_key)
        )
        candidates = np.flatnonzero((slot_to_key[slots] < 0).all(axis=1))
        # Resolve slot collisions in favour of the first key.
        _, first_indices = np.unique(slots[candidates], return_index=True)
        slot_counts = np.bincount(
            first_indices // key_indices.shape[1], minlength=len(candidates)
        )
        assigned = candidates[slot_counts == key_indices.shape[1]]
        slot_to_key[slots[assigned]], seeds[pending[assigned]] = (
            key_indices[pending[assigned]],
            seed,
        )
        pending = np.delete(pending, assigned)


def _compute_slots(
    hashes: np.ndarray, seeds: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    return _hash_to_range(mixed(hashes + seeds.astype(np.uint64)), sizes)


def _hash_to_range(hashes: np.ndarray, limits: np.ndarray | int) -> np.ndarray:
    return (hashes >> 1).view(np.int64) % limits
