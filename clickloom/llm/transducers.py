"""Count transducers: minimal acyclic automata that read a phrase and output the count of each of its prefixes.

A phrase is a sequence of symbols, which are byte strings. Phrases with a common prefix share a path, and those with
identical suffixes and counts share states. A transducer is built incrementally from sorted phrases (Daciuk, Mihov,
Watson and Watson, 2000). Union and composition are product constructions that advance all paths a symbol at a time.

This module operates on one task's size-bounded partition; `phrase_counts` splits a corpus into such partitions.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from clickloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    find_run_offsets,
    segment_sums,
)
from clickloom.llm.texts import Texts

# Padding value for phrases shorter than the row width.
END = -1
ARC = np.dtype([("label", "<i4"), ("target", "<i4"), ("weight", "<i8")])
BLOCK_PHRASES = 2**16

_SIZE = np.dtype("<i4")


class _TrieLevel(NamedTuple):
    """Sorted paths at one trie depth. Path i extends path `parents[i]` of the previous level with `labels[i]`."""

    parents: np.ndarray
    labels: np.ndarray
    weights: np.ndarray


class Windows(NamedTuple):
    """Unsorted phrases. Each row of `keys` encodes one as indices into `symbols`, which may contain duplicates."""

    symbols: pa.Array
    keys: np.ndarray

    @classmethod
    def of(cls, phrases: pa.Array) -> Self:
        """Build windows from lists of byte strings."""
        lengths = phrases.value_lengths().to_numpy()
        keys = np.full((len(lengths), lengths.max(initial=1)), END, np.int32)
        keys[np.arange(keys.shape[1]) < lengths[:, None]] = np.arange(lengths.sum())
        return cls(phrases.flatten().cast(pa.large_binary()), keys)

    def size(self) -> int:
        """Return the in-memory size in bytes."""
        return self.symbols.nbytes + self.keys.nbytes


class Phrases(NamedTuple):
    """Distinct phrases in ascending order with their `counts`. `keys` holds indices into the sorted `symbols`."""

    symbols: pa.Array
    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def counted(cls, windows: Sequence[Windows], min_length: int = 1) -> Self:
        """Count every prefix in `windows` that has at least `min_length` symbols."""
        symbols, ranks = _merge_alphabets([batch.symbols for batch in windows])
        lookups = [np.append(rank, np.int32(END)) for rank in ranks]
        rows = np.arange(sum(len(batch.keys) for batch in windows), dtype=np.int32)
        levels, paths = [], np.zeros(len(rows), np.int32)
        for depth in range(max(batch.keys.shape[1] for batch in windows)):
            labels = np.concatenate(
                [
                    lookup[_labels_at_depth(batch.keys, depth)]
                    for lookup, batch in zip(lookups, windows)
                ]
            )[rows]
            active = labels != END
            rows = rows[active]
            level, paths = _merge_transitions(
                paths[active],
                labels[active],
                np.full(len(rows), depth + 1 >= min_length),
            )
            levels.append(level)
        return _listed(symbols, levels)

    def spelt(self, row: int) -> list[bytes]:
        return [
            self.symbols[label].as_py()
            for label in self.keys[row].tolist()
            if label != END
        ]

    def part(self, start: int, end: int) -> Self:
        return type(self)(self.symbols, self.keys[start:end], self.counts[start:end])

    def to_arrow(self) -> pa.Array:
        """Convert the phrases to Arrow lists of byte strings."""
        present = self.keys != END
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(present.sum(axis=1)),
            self.symbols.take(self.keys[present]),
        )


class Transducer(NamedTuple):
    """A count transducer in which state s has the outgoing arcs `arcs[offsets[s]:offsets[s + 1]]`, sorted by label.

    State 0 has no outgoing arcs, and the last state is the start state. A label is an index into the sorted `symbols`.
    A weight is the count of the phrase that ends with the arc, or 0.
    """

    symbols: pa.Array
    arcs: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, phrases: Phrases, block_size: int = BLOCK_PHRASES) -> Self:
        builder = _TransducerBuilder(phrases.keys.shape[1])
        for start in range(0, len(phrases.keys), block_size):
            builder.add(phrases.part(start, start + block_size))
        arcs, offsets = builder.finish()
        used_labels, arcs["label"] = np.unique(arcs["label"], return_inverse=True)
        return cls(phrases.symbols.take(used_labels), arcs, offsets)

    @classmethod
    def from_bytes(cls, compressed: bytes) -> Self:
        content = np.frombuffer(zstandard.decompress(compressed), np.uint8)
        header, body = np.split(content, [3 * _SIZE.itemsize])
        lengths, degrees, arcs, symbol_bytes = np.split(
            body, np.cumsum(header.view(_SIZE))
        )
        symbols = Texts(
            symbol_bytes.copy(), lengths_to_offsets(_from_byte_planes(lengths, _SIZE))
        )
        return cls(
            symbols.to_arrow(),
            _from_byte_planes(arcs, ARC),
            lengths_to_offsets(_from_byte_planes(degrees, _SIZE)),
        )

    def to_bytes(self) -> bytes:
        symbols = Texts.of(self.symbols)
        sizes = (
            np.diff(offsets).astype(_SIZE)
            for offsets in (symbols.offsets, self.offsets)
        )
        sections = [*map(_to_byte_planes, sizes), _to_byte_planes(self.arcs)]
        header = np.array(list(map(len, sections)), _SIZE)
        return zstandard.compress(b"".join([header, *sections, symbols.data]), 1)

    @property
    def start(self) -> int:
        return len(self.offsets) - 2

    def phrases(self) -> Phrases:
        return union([self])


def union(transducers: Sequence[Transducer], min_count: int = 1) -> Phrases:
    """Sum phrase weights across `transducers` and return the phrases whose total is at least `min_count`."""
    symbols, ranks = _merge_alphabets(
        [transducer.symbols for transducer in transducers]
    )
    state_offsets = lengths_to_offsets(
        [transducer.start + 1 for transducer in transducers]
    ).astype(np.int32)
    offsets = lengths_to_offsets(
        np.concatenate([np.diff(transducer.offsets) for transducer in transducers])
    )
    labels = np.concatenate(
        [rank[transducer.arcs["label"]] for rank, transducer in zip(ranks, transducers)]
    )
    targets = np.concatenate(
        [
            base + transducer.arcs["target"]
            for base, transducer in zip(state_offsets, transducers)
        ]
    )
    weights = np.concatenate([transducer.arcs["weight"] for transducer in transducers])

    levels = []
    states = state_offsets[1:] - 1
    paths = np.zeros(len(transducers), np.int32)
    while len(states):
        arc_ids, sources = _outgoing_arcs(offsets, states)
        level, paths = _merge_transitions(
            paths[sources], labels[arc_ids], weights[arc_ids]
        )
        levels.append(
            level._replace(
                weights=np.where(level.weights >= min_count, level.weights, 0)
            )
        )
        states = targets[arc_ids]
        active = offsets[states + 1] > offsets[states]
        states, paths = states[active], paths[active]
    return _listed(symbols, levels)


def compose(query: Transducer, counts: Transducer) -> Phrases:
    """Return the paths and path prefixes of `query` that have a weight in `counts`, with those weights."""
    label_map = pc.index_in(query.symbols, counts.symbols).fill_null(END).to_numpy()
    count_keys = np.append(
        _pack_transition_keys(
            offsets_to_segment_ids(counts.offsets), counts.arcs["label"]
        ),
        np.iinfo(np.int64).max,
    )
    levels = []
    query_states = np.array([query.start])
    count_states = np.array([counts.start])
    while len(query_states):
        arc_ids, sources = _outgoing_arcs(query.offsets, query_states)
        query_keys = _pack_transition_keys(
            count_states[sources], label_map[query.arcs["label"][arc_ids]]
        )
        indices = np.searchsorted(count_keys, query_keys)
        is_match = count_keys[indices] == query_keys
        matched_arcs = counts.arcs[indices[is_match]]
        levels.append(
            _TrieLevel(sources[is_match], matched_arcs["label"], matched_arcs["weight"])
        )
        query_states = query.arcs["target"][arc_ids[is_match]]
        count_states = matched_arcs["target"]
    return _listed(counts.symbols, levels)


class _TransducerBuilder:
    """Builds a transducer incrementally from blocks of sorted phrases.

    Only the states along the latest phrase can still gain arcs. All others are looked up in a register, deepest first,
    and replaced by an equivalent state if one exists. This keeps the automaton minimal except for that one path.
    """

    def __init__(self, depth: int) -> None:
        self._register = {b"": 0}
        self._latest = np.full((1, depth), END, np.int32)
        self._open = [np.zeros(0, ARC)] * depth

    def add(self, phrases: Phrases) -> None:
        keys = phrases.keys
        previous = np.concatenate([self._latest, phrases.keys[:-1]])
        diverged, sources = np.zeros(len(keys), bool), []
        pending_source = 0
        row_sources = np.zeros(len(keys), np.int64)
        for depth, pending in enumerate(self._open):
            diverged |= keys[:, depth] != previous[:, depth]
            needs_arc = diverged & (keys[:, depth] != END)
            rows = np.flatnonzero(needs_arc)
            arcs = np.zeros(len(pending) + len(rows), ARC)
            arcs[: len(pending)] = pending
            arcs["label"][len(pending) :] = keys[rows, depth]
            arcs["weight"][len(pending) :] = phrases.counts[rows] * (
                _labels_at_depth(keys, depth + 1)[rows] == END
            )
            self._open[depth] = arcs
            sources.append(
                np.concatenate(
                    [np.full(len(pending), pending_source), row_sources[rows]]
                )
            )
            pending_source = len(pending) - 1
            row_sources = pending_source + np.cumsum(needs_arc)
        self._latest = keys[-1:]
        self._close(sources, np.count_nonzero(self._latest != END))

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """Register the remaining states and return all arcs with each state's arc offsets."""
        incoming_arcs = [[], *self._open[:-1]]
        self._close(
            [
                np.full(len(arcs), len(incoming) - 1)
                for arcs, incoming in zip(self._open, incoming_arcs)
            ],
            0,
        )
        self._register.setdefault(self._open[0].tobytes(), len(self._register))
        states = Texts.of(list(self._register))
        return states.data.view(ARC).copy(), states.offsets // ARC.itemsize

    def _close(self, sources: list[np.ndarray], open_depth: int) -> None:
        """Register the states in `sources` (keyed by incoming arc), except the last per level up to `open_depth`."""
        for depth in range(len(sources) - 1, 0, -1):
            arcs = self._open[depth]
            incoming = self._open[depth - 1]
            finished = sources[depth][
                : np.searchsorted(sources[depth], len(incoming) - (depth <= open_depth))
            ]
            run_offsets = find_run_offsets(finished)
            states = Texts(arcs.view(np.uint8), run_offsets * ARC.itemsize).to_list()
            state_ids = [
                self._register.setdefault(state, len(self._register))
                for state in states
            ]
            incoming["target"][finished[run_offsets[:-1]]] = state_ids
            self._open[depth] = arcs[len(finished) :]


def _merge_alphabets(
    alphabets: Sequence[pa.Array],
) -> tuple[pa.Array, list[np.ndarray]]:
    """Return the distinct symbols in byte order, and each alphabet's indices into that merged array."""
    encoded = pa.concat_arrays(alphabets).dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.arange(len(order))
    ends = np.cumsum(list(map(len, alphabets)))
    return encoded.dictionary.take(order), np.split(
        ranks[encoded.indices.to_numpy()], ends[:-1]
    )


def _labels_at_depth(keys: np.ndarray, depth: int) -> np.ndarray:
    return (
        keys[:, depth] if depth < keys.shape[1] else np.full(len(keys), END, np.int32)
    )


def _outgoing_arcs(
    offsets: np.ndarray, states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the outgoing arcs of `states`, and the index in `states` of each arc's source."""
    degrees = offsets[states + 1] - offsets[states]
    return ranges(offsets[states], degrees), offsets_to_segment_ids(
        lengths_to_offsets(degrees)
    )


def _pack_transition_keys(sources: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return sources.astype(np.int64) << 32 | labels


def _merge_transitions(
    paths: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[_TrieLevel, np.ndarray]:
    """Sum weights by (path, label). Return the resulting trie level and each input transition's index in it."""
    keys = _pack_transition_keys(paths, labels)
    order = np.argsort(keys)
    run_offsets = find_run_offsets(keys[order])
    group_ids = np.empty(len(order), np.int32)
    first_indices = order[run_offsets[:-1]]
    group_ids[order] = offsets_to_segment_ids(run_offsets)
    return (
        _TrieLevel(
            paths[first_indices],
            labels[first_indices],
            segment_sums(weights[order], run_offsets),
        ),
        group_ids,
    )


def _listed(symbols: pa.Array, levels: list[_TrieLevel]) -> Phrases:
    """Return the trie paths with a positive weight in preorder, so each is followed by its extensions."""
    subtree_sizes = [(level.weights > 0).astype(np.int64) for level in levels]
    for depth in range(len(levels) - 1, 0, -1):
        np.add.at(subtree_sizes[depth - 1], levels[depth].parents, subtree_sizes[depth])
    rows = np.arange(subtree_sizes[0].sum())
    keys = np.full((len(rows), len(levels)), END, np.int32)
    counts = np.zeros(len(rows), np.int64)
    for depth, (level, sizes) in enumerate(zip(levels, subtree_sizes)):
        keys[rows, depth] = np.repeat(level.labels, sizes)
        terminal_indices = lengths_to_offsets(sizes)[:-1][level.weights > 0]
        counts[rows[terminal_indices]] = level.weights[level.weights > 0]
        rows = np.delete(rows, terminal_indices)
    return Phrases(symbols, keys, counts)


def _to_byte_planes(values: np.ndarray) -> bytes:
    """Byte-shuffle `values`: all first bytes, then all second bytes, etc. Most planes are zero and compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _from_byte_planes(planes: np.ndarray, dtype: np.dtype) -> np.ndarray:
    return planes.reshape(dtype.itemsize, -1).T.flatten().view(dtype)
