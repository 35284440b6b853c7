"""NumPy helpers for ragged arrays: variable-length segments stored in a flat array and delimited by offsets."""

import numpy as np

# An odd multiplier for polynomial hashes (2^64 divided by the golden ratio), and the SplitMix64 finaliser multipliers.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    shifts = (starts + lengths - lengths.cumsum()).repeat(lengths)
    return shifts + np.arange(len(shifts))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    totals = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty_ids = np.flatnonzero(np.diff(offsets))
    totals[non_empty_ids] = np.add.reduceat(
        values, offsets[non_empty_ids], dtype=totals.dtype
    )
    return totals


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first element and wherever any key differs from the previous element."""
    mask = np.zeros(len(keys[0]), bool)
    mask[:1] = True
    for key in keys:
        mask[1:] |= key[1:] != key[:-1]
    return mask


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal keys."""
    return np.concatenate([is_run_start(*keys), [True]]).nonzero()[0]


def mixed(values: np.ndarray) -> np.ndarray:
    """Hash integers to pseudo-random 64-bit values with SplitMix64, which is collision-free."""
    values = values.astype(np.uint64) + HASH_MULTIPLIER
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the polynomial hash of each sliding window of `width` unsigned values, in about log2(width) passes."""
    if width == 1 or len(values) < width:
        return values[: max(len(values) - width + 1, 0)]
    suffix_width = 1 if width % 2 else width // 2
    prefix_hashes = rolling_hashes(values, width - suffix_width)
    factor = values.dtype.type(
        pow(int(HASH_MULTIPLIER), suffix_width, 256**values.itemsize)
    )
    hashes = prefix_hashes[:-suffix_width] * factor
    hashes += (values if width % 2 else prefix_hashes)[width - suffix_width :]
    return hashes
