"""Flat array representations of a batch of texts and their words."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from clickloom.llm.arrays import mixed, lengths_to_offsets, ranges

SHORT_BYTES = 64
_HASH_BY_POSITION_AND_BYTE = mixed(np.arange(SHORT_BYTES * 256))


@dataclass(frozen=True)
class Texts:
    """Byte strings stored in one contiguous buffer: string i is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array | list) -> Self:
        """Build a batch from strings or bytes. Nulls become empty strings."""
        array = (
            values.cast(pa.large_binary())
            if isinstance(values, pa.Array)
            else pa.array(values, pa.large_binary())
        )
        array = array.fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_list(self) -> list[bytes]:
        content = self.data.tobytes()
        bounds = self.offsets.tolist()
        return [content[start:end] for start, end in zip(bounds, bounds[1:])]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each string. Short strings use vectorized tabulation hashing."""
        lengths = np.diff(self.offsets)
        hashes = np.zeros(len(self), np.uint64)
        nonempty = np.flatnonzero(lengths)
        positions = ranges(0, lengths) & (SHORT_BYTES - 1)
        hashes[nonempty] = np.add.reduceat(
            _HASH_BY_POSITION_AND_BYTE.take(positions << 8 | self.data),
            self.offsets[nonempty],
        )
        for index in np.flatnonzero(lengths > SHORT_BYTES):
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.offsets[index] : self.offsets[index + 1]]
            )
        return hashes

    def take(self, indices: np.ndarray | pa.Array) -> Self:
        return self.of(self.to_arrow().take(indices))

    def ascii_lower(self) -> Self:
        """Lowercase the ASCII letters A-Z, leaving all other bytes unchanged."""
        return type(self)(
            self.data + (self.data - np.uint8(ord("A")) < 26) * np.uint8(32),
            self.offsets,
        )

    def cut(self, is_segment_start: np.ndarray) -> tuple[Self, np.ndarray]:
        """Split before every flagged byte, returning the segments and each text's offsets into them."""
        is_boundary = np.append(is_segment_start, True)
        is_boundary[self.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return type(self)(self.data, bounds), np.searchsorted(bounds, self.offsets)


def is_char_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 code point."""
    return data & 0xC0 != 0x80


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text i consists of `vocabulary[code] for code in codes[offsets[i]:offsets[i + 1]]`."""

    vocabulary: Texts
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> Self:
        """Split texts into words on ASCII whitespace (space, and tab through carriage return)."""
        word_lists = pc.ascii_split_whitespace(texts.to_arrow().view(pa.large_string()))
        encoded = word_lists.flatten().dictionary_encode()
        vocabulary = Texts.of(encoded.dictionary)
        codes = encoded.indices.to_numpy()
        is_word = (np.diff(vocabulary.offsets) > 0)[codes]
        return cls(
            vocabulary,
            codes[is_word],
            lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)
