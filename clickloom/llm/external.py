"""Arrays and a priority queue that spill to disk when they exceed a task's memory budget.

Spill files are anonymous temporary files in Spark's local directories and are private to the task attempt.
"""

import os
import tempfile
from collections import defaultdict
from contextlib import AbstractContextManager
from dataclasses import dataclass

import numpy as np

from clickloom.llm.arrays import find_run_offsets

PREFIX_TYPE = np.int16
_CACHE_BLOCK_SIZE = 2**16
_RANKS_PER_BATCH = 2**14


def index_type(length: int) -> type:
    """Return int32 if it can index `length` items, otherwise int64."""
    return np.int32 if length < 2**31 else np.int64


@dataclass(frozen=True)
class Workspace:
    """Allocates arrays of up to `capacity` items in memory, and larger ones in memory-mapped files."""

    capacity: int

    @property
    def block_size(self) -> int:
        return min(self.capacity, _CACHE_BLOCK_SIZE)

    def blocks(self, length: int) -> list[slice]:
        """Return slices for processing an array of `length` items block by block."""
        return [
            slice(start, min(start + self.block_size, length))
            for start in range(0, length, self.block_size)
        ]

    def zeros(self, length: int, dtype: np.dtype) -> np.ndarray:
        if length <= self.capacity:
            return np.zeros(length, dtype)
        with tempfile.TemporaryFile(dir=_get_spill_folder()) as file:
            return np.memmap(file, dtype, "w+", shape=length).view(np.ndarray)

    def growing(self, dtype: np.dtype) -> "GrowingArray":
        return GrowingArray(np.dtype(dtype), self.capacity)


class GrowingArray(AbstractContextManager):
    """An append-only array that spills to disk once it exceeds `capacity` items."""

    def __init__(self, dtype: np.dtype, capacity: int) -> None:
        self._dtype = dtype
        self._capacity = capacity
        self._length = 0
        self._file = tempfile.SpooledTemporaryFile(
            capacity * dtype.itemsize, dir=_get_spill_folder()
        )

    def __exit__(self, *_: object) -> None:
        self._file.close()

    def append(self, values: np.ndarray) -> None:
        self._file.write(values.astype(self._dtype, copy=False).tobytes())
        self._length += len(values)

    def finish(self) -> np.ndarray:
        """Return the items appended so far as a read-only array."""
        self._file.seek(0)
        if self._length <= self._capacity:
            return np.frombuffer(self._file.read(), self._dtype)
        return np.memmap(self._file, self._dtype, "r").view(np.ndarray)


class SuffixQueue(AbstractContextManager):
    """A priority queue of suffix tuples (rank, position, common prefix) with distinct ranks from 0 to `size`.

    Implemented as a radix queue. The current segment of ranks is held in memory and indexed by rank. Tuples for later
    segments are buffered, spilled to disk in sorted runs, and read back when their segment becomes current.
    """

    def __init__(
        self, size: int, position_type: np.dtype, workspace: Workspace
    ) -> None:
        self.served = 0
        self._size = size
        self._tuple = np.dtype(
            [
                ("rank", position_type),
                ("position", position_type),
                ("prefix", PREFIX_TYPE),
            ]
        )
        self._span = min(size, workspace.capacity)
        self._base = 0
        self._positions = np.full(self._span, -1, position_type)
        self._prefixes = np.zeros(self._span, PREFIX_TYPE)
        self._buffer: list[np.ndarray] = []
        self._buffered = 0
        self._runs: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._file = (
            tempfile.TemporaryFile(dir=_get_spill_folder())
            if size > self._span
            else None
        )

    def __exit__(self, *_: object) -> None:
        if self._file:
            self._file.close()

    def push(
        self, ranks: np.ndarray, positions: np.ndarray, prefixes: np.ndarray | int
    ) -> None:
        if not self._file:
            self._place(ranks, positions, prefixes)
            return
        tuples = np.empty(len(ranks), self._tuple)
        tuples["rank"], tuples["position"], tuples["prefix"] = (
            ranks,
            positions,
            prefixes,
        )
        in_current_segment = ranks < self._base + self._span
        self._place_tuples(tuples[in_current_segment])
        self._buffer.append(tuples[~in_current_segment])
        self._buffered += len(self._buffer[-1]) + 1
        if self._buffered * self._tuple.itemsize >= self._span:
            self._flush()

    def peek(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and prefixes for the next batch of ranks. Ranks not yet pushed have position -1."""
        if self.served == self._base + self._span:
            self._load_next_segment()
        start = self.served - self._base
        batch_slice = slice(
            start, start + min(_RANKS_PER_BATCH, self._size - self.served)
        )
        return (
            self._positions[batch_slice].astype(np.int64),
            self._prefixes[batch_slice].copy(),
        )

    def pop(self, count: int) -> None:
        """Remove the first `count` entries returned by `peek`."""
        self.served += count

    def _place(
        self, slots: np.ndarray, positions: np.ndarray, prefixes: np.ndarray | int
    ) -> None:
        self._positions[slots], self._prefixes[slots] = positions, prefixes

    def _place_tuples(self, tuples: np.ndarray) -> None:
        self._place(tuples["rank"] - self._base, tuples["position"], tuples["prefix"])

    def _flush(self) -> None:
        tuples = np.concatenate([np.zeros(0, self._tuple), *self._buffer])
        tuples = tuples[np.argsort(tuples["rank"])]
        self._buffer, self._buffered = [], 0
        segments = tuples["rank"] // self._span
        run_offsets = find_run_offsets(segments)
        for start, end in zip(run_offsets[:-1], run_offsets[1:]):
            run = tuples[start:end].tobytes()
            self._runs[int(segments[start])].append(
                (self._file.seek(0, os.SEEK_END), len(run))
            )
            self._file.write(run)

    def _load_next_segment(self) -> None:
        self._flush()
        self._base += self._span
        self._positions[:], self._prefixes[:] = -1, 0
        for offset, length in self._runs.pop(self._base // self._span, ()):
            self._file.seek(offset)
            self._place_tuples(np.frombuffer(self._file.read(length), self._tuple))


def _get_spill_folder() -> str | None:
    folders = [
        folder
        for folder in os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
        if os.path.isdir(folder)
    ]
    return folders[os.getpid() % len(folders)] if folders else None
