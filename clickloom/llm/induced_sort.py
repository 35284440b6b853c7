"""Suffix array and longest common prefix (LCP) array construction by external-memory induced sorting.

Implements SA-IS (Nong, Zhang and Chan, 2009) with the queues and LCP induction of Bingmann, Fischer and Osipov (2013).
A suffix is *L-type* if it is greater than the next suffix, *S-type* otherwise, and *LMS* (leftmost S-type) if it is
S-type and follows an L-type suffix. Given the sorted LMS suffixes, an ascending scan induces the order of the L-type
suffixes: whenever a suffix is dequeued, the suffix starting one symbol earlier is enqueued at the next free rank in its
first symbol's bucket. A descending scan induces the S-type suffixes in the same way. The LMS suffixes are sorted by
recursing on a reduced text at most half as long.

Tuples are dequeued in batches so that each step takes only a few array operations. When the workspace's capacity is
exceeded, the queues spill to disk and the text and arrays are stored in memory-mapped files.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from clickloom.llm.arrays import ranges, find_run_offsets
from clickloom.llm.external import PREFIX_TYPE, SuffixQueue, Workspace, index_type

_GAP_ROUNDS = 64
# Enough bits for an index within a block or a batch of ranks.
_POSITION_BITS = 20


class SuffixOrder(NamedTuple):
    """Start positions of sorted suffixes, and each suffix's LCP length with the previous one, capped at a limit."""

    positions: np.ndarray
    prefixes: np.ndarray


def sort_suffixes(data: np.ndarray, limit: int, workspace: Workspace) -> SuffixOrder:
    """Build the suffix array and LCP array of a byte array, capping LCP lengths at `limit`."""
    text = workspace.zeros(len(data) + 1, np.int16)
    text[:-1] = data
    text[:-1] += 1
    positions, lcps = _sort(text, 257, limit, workspace)
    return SuffixOrder(positions[1:], lcps[1:])


def select(order: SuffixOrder, mask: np.ndarray, workspace: Workspace) -> SuffixOrder:
    """Keep the suffixes whose position is set in `mask`. Each new LCP is the range minimum between two kept suffixes."""
    size = np.count_nonzero(mask)
    selected = SuffixOrder(
        workspace.zeros(size, order.positions.dtype), workspace.zeros(size, PREFIX_TYPE)
    )
    offset = 0
    carry_lcp = 0
    sentinel = PREFIX_TYPE(np.iinfo(PREFIX_TYPE).max)
    for block in workspace.blocks(len(order.positions)):
        indices = np.flatnonzero(mask.take(order.positions[block]))
        min_lcps = np.minimum.reduceat(
            np.append(order.prefixes[block], sentinel), np.append(0, indices + 1)
        )
        min_lcps[0] = min(min_lcps[0], carry_lcp)
        selected.positions[offset : offset + len(indices)] = order.positions[block][
            indices
        ]
        selected.prefixes[offset : offset + len(indices)] = min_lcps[:-1]
        offset = offset + len(indices)
        carry_lcp = min_lcps[-1]
    return selected


def _sort(
    text: np.ndarray, alphabet_size: int, limit: int, workspace: Workspace
) -> SuffixOrder:
    """Sort the suffixes of `text`, which must have symbols below `alphabet_size` and end in a unique 0 sentinel."""
    is_l_type, is_lms = _classify_suffixes(text, workspace)
    with workspace.growing(index_type(len(text))) as builder:
        for block in workspace.blocks(len(text)):
            builder.append(np.flatnonzero(is_lms[block]) + block.start)
        lms_positions = builder.finish()

    # Inducing from unsorted LMS suffixes sorts them by LMS substring (the text up to the next LMS position).
    unsorted = SuffixOrder(
        lms_positions, workspace.zeros(len(lms_positions), PREFIX_TYPE)
    )
    substring_order = select(
        _induce_all(text, alphabet_size, is_l_type, unsorted, 0, workspace),
        is_lms,
        workspace,
    ).positions
    names, n_names = _name_lms_substrings(
        text, lms_positions, substring_order, workspace
    )
    if n_names < len(names):
        reduced = _sort(names, n_names, (limit + 1) // 2, workspace)
    else:
        reduced = SuffixOrder(
            workspace.zeros(len(names), names.dtype), unsorted.prefixes
        )
        for block in workspace.blocks(len(names)):
            reduced.positions[names[block]] = np.arange(block.start, block.stop)
    lms_order = _expand_lms_order(text, lms_positions, reduced, limit, workspace)
    del is_lms, lms_positions, unsorted, substring_order, names, reduced
    return _induce_all(text, alphabet_size, is_l_type, lms_order, limit, workspace)


def _classify_suffixes(
    text: np.ndarray, workspace: Workspace
) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks of the L-type and LMS suffixes. The last suffix is always LMS."""
    is_l_type = workspace.zeros(len(text), bool)
    is_lms = workspace.zeros(len(text), bool)
    is_lms[-1] = True
    for block in reversed(workspace.blocks(len(text) - 1)):
        shifted = slice(block.start + 1, block.stop + 1)
        diffs = np.append(
            text[block] - text[shifted], 1 if is_l_type[block.stop] else -1
        )
        changes = np.flatnonzero(diffs)
        is_l_type[block] = np.repeat(diffs[changes] > 0, np.diff(changes, prepend=-1))[
            :-1
        ]
        is_lms[shifted] = is_l_type[block] & ~is_l_type[shifted]
    return is_l_type, is_lms


def _name_lms_substrings(
    text: np.ndarray,
    lms_positions: np.ndarray,
    substring_order: np.ndarray,
    workspace: Workspace,
) -> tuple[np.ndarray, int]:
    """Return the reduced text, with one symbol per LMS substring, and its alphabet size."""
    lms_index_lookup = workspace.zeros(len(text) // 2 + 1, lms_positions.dtype)
    for block in workspace.blocks(len(lms_positions)):
        lms_index_lookup[lms_positions[block] // 2] = np.arange(block.start, block.stop)
    names = workspace.zeros(len(lms_positions), lms_positions.dtype)
    last_name = 0
    for window in _overlapping_blocks(len(lms_positions), workspace):
        starts = substring_order[window]
        lms_indices = lms_index_lookup[starts // 2]
        lengths = lms_positions.take(lms_indices + 1, mode="clip") - starts + 1
        limits = np.where(lengths[:-1] == lengths[1:], lengths[1:], 0)
        new_names = last_name + np.cumsum(
            _common_prefix_lengths(text, starts[:-1], starts[1:], limits) < lengths[1:]
        )
        names[lms_indices[1:]], last_name = new_names, int(new_names[-1])
    return names, last_name + 1


def _expand_lms_order(
    text: np.ndarray,
    lms_positions: np.ndarray,
    reduced: SuffixOrder,
    limit: int,
    workspace: Workspace,
) -> SuffixOrder:
    """Map the reduced text's suffix order back to LMS suffixes, comparing only the first differing LMS substring."""
    order = SuffixOrder(
        workspace.zeros(len(lms_positions), lms_positions.dtype),
        workspace.zeros(len(lms_positions), PREFIX_TYPE),
    )
    order.positions[0] = lms_positions[-1]
    for window in _overlapping_blocks(len(lms_positions), workspace):
        lms_indices = reduced.positions[window]
        starts = order.positions[window] = lms_positions[lms_indices]
        known_lcps = np.minimum(
            lms_positions[lms_indices[1:] + reduced.prefixes[window][1:]] - starts[1:],
            limit,
        )
        extra_lcps = _common_prefix_lengths(
            text, starts[:-1] + known_lcps, starts[1:] + known_lcps, limit - known_lcps
        )
        order.prefixes[window][1:] = known_lcps + extra_lcps
    return order


def _overlapping_blocks(length: int, workspace: Workspace) -> Iterator[slice]:
    """Yield slices that overlap by one element, so each adjacent pair falls in exactly one slice."""
    return (
        slice(block.start, block.stop + 1) for block in workspace.blocks(length - 1)
    )


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of distinct suffixes, capped at that pair's limit."""
    lcps = np.zeros(len(left), np.int64)
    active = np.flatnonzero(limits > 0)
    depth = 0
    while len(active):
        active = active[
            text[depth:].take(left[active]) == text[depth:].take(right[active])
        ]
        depth += 1
        lcps[active] = depth
        active = active[limits[active] > depth]
    return lcps


def _induce_all(
    text: np.ndarray,
    alphabet_size: int,
    is_l_type: np.ndarray,
    lms: SuffixOrder,
    limit: int,
    workspace: Workspace,
) -> SuffixOrder:
    """Induce the full suffix order from the LMS order. The descending scan is an ascending scan on the inverted alphabet."""
    is_seed = workspace.zeros(len(text), bool)
    inverted_text = workspace.zeros(len(text), text.dtype)
    is_seed[:-1], is_seed[-1] = is_l_type[:-1], True
    np.subtract(alphabet_size - 1, text, out=inverted_text)
    seeds = _reverse_order(
        select(
            _scan(text, alphabet_size, is_l_type, lms, limit, workspace),
            is_seed,
            workspace,
        ),
        workspace,
    )
    is_s_type = np.logical_not(is_seed, out=is_seed)
    return _reverse_order(
        _scan(inverted_text, alphabet_size, is_s_type, seeds, limit, workspace),
        workspace,
    )


def _reverse_order(order: SuffixOrder, workspace: Workspace) -> SuffixOrder:
    lcps = workspace.zeros(len(order.prefixes), PREFIX_TYPE)
    lcps[1:] = order.prefixes[:0:-1]
    return SuffixOrder(order.positions[::-1], lcps)


def _scan(
    text: np.ndarray,
    alphabet_size: int,
    is_induced: np.ndarray,
    seeds: SuffixOrder,
    limit: int,
    workspace: Workspace,
) -> SuffixOrder:
    """Return the `seeds` and the suffixes induced from them in sorted order. Seeds come last in each bucket."""
    induced_ranks, seed_ranks, size = _compute_bucket_starts(
        text, alphabet_size, is_induced, seeds.positions, workspace
    )
    order = SuffixOrder(
        workspace.zeros(size, index_type(len(text))), workspace.zeros(size, PREFIX_TYPE)
    )
    minima = _PrefixMinima(alphabet_size if limit else 0, limit, workspace)
    with SuffixQueue(size, order.positions.dtype, workspace) as queue:
        for block in workspace.blocks(len(seeds.positions)):
            positions, lcps = seeds.positions[block], seeds.prefixes[block]
            indices, symbols, offsets = _group_by_symbol(
                text.take(positions), np.arange(len(positions))
            )
            queue.push(
                _allocate_ranks(seed_ranks, symbols, offsets),
                positions[indices],
                lcps[indices],
            )

        while (first_rank := queue.served) < size:
            positions, lcps = queue.peek()
            n_final = _fill_gaps(text, is_induced, induced_ranks, first_rank, positions)
            queue.pop(n_final)
            positions, lcps = positions[:n_final], lcps[:n_final]
            order.positions[first_rank : queue.served] = positions
            prev_positions = positions - 1
            indices = is_induced[prev_positions].nonzero()[0]
            indices, symbols, offsets = _group_by_symbol(
                text[prev_positions[indices]], indices
            )
            induced_lcps = 0
            if limit:
                # The first seed in a bucket and suffixes that fill gaps have not been compared with their neighbours yet.
                unresolved = (lcps == 0).nonzero()[0][first_rank == 0 :]
                neighbours = order.positions[unresolved + (first_rank - 1)]
                lcps[unresolved] = _common_prefix_lengths(
                    text,
                    neighbours,
                    positions[unresolved],
                    np.full(len(unresolved), limit),
                )
                order.prefixes[first_rank : queue.served] = lcps
                induced_lcps = minima.advance(
                    first_rank, lcps, indices, symbols, offsets
                )
            queue.push(
                _allocate_ranks(induced_ranks, symbols, offsets),
                prev_positions[indices],
                induced_lcps,
            )
    return order


def _fill_gaps(
    text: np.ndarray,
    is_induced: np.ndarray,
    next_ranks: np.ndarray,
    first_rank: int,
    positions: np.ndarray,
) -> int:
    """Fill gaps in `positions` with suffixes induced by the same batch, and return how many leading entries are final.

    With a large alphabet, stopping at every gap would shrink batches to a few tuples. Instead, induction is repeated
    within the batch, which starts at `first_rank`. A rank depends only on smaller ranks, so all entries up to the first
    change are correct.
    """

    def filter_sources(indices: np.ndarray) -> np.ndarray:
        prev_positions = positions[indices] - 1
        return indices[
            is_induced[prev_positions]
            & (next_ranks[text[prev_positions]] < first_rank + len(positions))
        ]

    occupied = (positions >= 0).nonzero()[0]
    if len(occupied) == len(positions):
        return len(positions)
    sources = filter_sources(occupied)
    filled = occupied[:0]
    for _ in range(_GAP_ROUNDS):
        indices = np.concatenate([sources, filter_sources(filled)])
        indices, symbols, offsets = _group_by_symbol(
            text[positions[indices] - 1], indices
        )
        filled = ranges(next_ranks[symbols] - first_rank, offsets[1:] - offsets[:-1])
        filled = filled[: filled.searchsorted(len(positions))]
        candidates = positions[indices[: len(filled)]] - 1
        changed = filled[positions[filled] != candidates]
        if not len(changed):
            return len(positions)
        positions[filled] = candidates
    return int(changed[0]) + 1


def _compute_bucket_starts(
    text: np.ndarray,
    alphabet_size: int,
    is_induced: np.ndarray,
    seeds: np.ndarray,
    workspace: Workspace,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each bucket's first induced rank and first seed rank, and the total number of suffixes in the scan."""
    induced_ranks = workspace.zeros(alphabet_size, np.int64)
    seed_ranks = workspace.zeros(alphabet_size, np.int64)
    total = 0
    for block in workspace.blocks(len(text)):
        np.add.at(induced_ranks, text[block], is_induced[block].astype(np.int64))
    for block in workspace.blocks(len(seeds)):
        np.add.at(seed_ranks, text.take(seeds[block]), 1)
    for block in workspace.blocks(alphabet_size):
        ends = total + np.cumsum(induced_ranks[block] + seed_ranks[block])
        seed_ranks[block] = ends - seed_ranks[block]
        induced_ranks[block] = seed_ranks[block] - induced_ranks[block]
        total = int(ends[-1])
    return induced_ranks, seed_ranks, total


def _group_by_symbol(
    symbols: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return `indices` grouped by symbol, the symbol of each group, and the group offsets."""
    keys = symbols.astype(np.int64) << _POSITION_BITS | indices
    keys.sort()
    symbols = keys >> _POSITION_BITS
    offsets = find_run_offsets(symbols)
    return keys & (2**_POSITION_BITS - 1), symbols[offsets[:-1]], offsets


def _allocate_ranks(
    next_ranks: np.ndarray, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Assign each group the next free ranks in its symbol's bucket, advancing `next_ranks` in place."""
    starts = next_ranks[symbols]
    counts = offsets[1:] - offsets[:-1]
    next_ranks[symbols] = starts + counts
    return ranges(starts, counts)


class _PrefixMinima:
    """Track range minima during a scan to compute the LCPs of induced suffixes.

    The LCP of adjacent suffixes in a bucket is one more than the LCP of the suffixes that induced them, which is the
    minimum LCP scanned between those two. Because LCPs are capped, it is enough to store, for each value, when an LCP
    less than or equal to it was last scanned.
    """

    def __init__(self, alphabet_size: int, limit: int, workspace: Workspace) -> None:
        self._limit = limit
        self._induced_at = workspace.zeros(alphabet_size, np.int64)
        self._passed_at = np.zeros(limit + 1, np.int64)

    def advance(
        self,
        first_rank: int,
        lcps: np.ndarray,
        indices: np.ndarray,
        symbols: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Consume a batch of `lcps` and return the LCPs of the suffixes induced by its grouped `indices`."""
        heads = offsets[:-1]
        steps = np.arange(first_rank + 1, first_rank + 1 + len(lcps))
        starts = np.empty_like(indices)
        starts[1:] = indices[:-1] + 1
        starts[heads] = 0
        min_lcps = _range_minima(lcps, starts, indices + 1)
        last_step = self._induced_at[symbols]
        min_lcps[heads] = np.where(
            last_step > 0,
            np.minimum(
                min_lcps[heads], self._passed_at.searchsorted(last_step, "right")
            ),
            -1,
        )

        self._induced_at[symbols] = steps[indices[offsets[1:] - 1]]
        np.maximum.at(self._passed_at, lcps, steps)
        np.maximum.accumulate(self._passed_at, out=self._passed_at)
        return np.minimum(min_lcps + 1, self._limit)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of `values[start:end]` for each range, using a sparse table."""
    length = len(values)
    table = np.empty((length.bit_length(), length), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    levels = np.frexp(ends - starts)[1] - 1
    row_offsets = levels * length
    return np.minimum(
        table.take(row_offsets + starts), table.take(row_offsets + ends - (1 << levels))
    )
