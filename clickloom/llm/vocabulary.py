"""Batch encoding and decoding with a tokenizer file from the `tokenizers` library."""

import json
import os
from array import array
from collections.abc import Callable
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from clickloom.llm.arrays import lengths_to_offsets, ranges
from clickloom.llm.texts import SHORT_BYTES, Texts

# Packed ids are contiguous little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_MEMO_SLOTS = 2**21
_MEMO_IDS = 2**23
_WORD_ENDS = b"!#$%&*,.:;?"
_IS_WORD_END = np.isin(np.arange(256), list(_WORD_ENDS))

# Tokenizer steps that never cross the boundary between a visible character and whitespace, or
# between a letter and punctuation.
_WORD_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_LOCAL_SPLITTERS = (
    {"type": "Whitespace"},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer definition to the executors. Its size depends only on the vocabulary."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def load_vocabulary(definition: str) -> "Vocabulary":
    """Load the vocabulary for a definition. Each Python worker reuses it and its word cache across tasks."""
    return Vocabulary(definition)


def is_word_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces and line feeds that directly follow a character known not to be whitespace."""
    after_visible = np.zeros(len(data), bool)
    after_visible[1:] = (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    # The ranges U+00C0 to U+07FF, U+0800 to U+0FFF and U+4000 to U+FFFF contain no whitespace.
    after_visible[2:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    after_visible[3:] |= (data[:-3] == 0xE0) | (
        (data[:-3] >= 0xE4) & (data[:-3] <= 0xEF)
    )
    return after_visible & ((data == ord(" ")) | (data == ord("\n")))


def unpack_ids(packed: Texts) -> pa.Array:
    """Convert packed token ids to Arrow lists of integers."""
    return pa.LargeListArray.from_arrays(
        packed.offsets // ID_TYPE.itemsize, packed.data.view("<i4")
    )


class Vocabulary:
    """Batch tokenizer matching the library's `encode(text, add_special_tokens=False)`, without truncation or padding.

    The library spends most of its time splitting and aligning text, so each distinct word is encoded only once when
    the definition shows that words are tokenized independently. Otherwise, whole texts are passed to the library.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_local = _is_word_local(json.loads(definition))
        self._memo = WordTokenCache(np.min_scalar_type(self.largest_id))

    def encode(self, texts: Texts) -> Texts:
        """Encode each text as packed token ids."""
        if not self._word_local:
            return self._ask_library(texts)
        words, word_offsets = texts.cut(self.word_cuts(texts.data))
        encoded = words.to_arrow().dictionary_encode()
        packed = self._memo.encode(
            Texts.of(encoded.dictionary), self._ask_library
        ).take(encoded.indices)
        return Texts(packed.data, packed.offsets[word_offsets])

    def word_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes before which a text can be split without changing its token ids."""
        if not self._word_local:
            return np.zeros(len(data), bool)
        is_boundary = is_word_start(data)
        is_boundary[1:] |= _IS_WORD_END.take(data[1:]) & (
            (data[:-1] | 0x20) - np.uint8(ord("a")) < 26
        )
        return is_boundary

    def decode(self, packed: Texts) -> pa.Array:
        """Decode packed token ids, matching the library's `decode(ids, skip_special_tokens=False)`."""
        id_lists = unpack_ids(packed)
        if self._tokenizer.decoder is not None:
            return pa.array(
                [
                    self._tokenizer.decode(ids.as_py(), skip_special_tokens=False)
                    for ids in id_lists
                ]
            )
        tokens = pa.LargeListArray.from_arrays(
            id_lists.offsets, self._tokens.take(id_lists.values)
        )
        return pc.binary_join(tokens, " ")

    @cached_property
    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    @cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(
            map(self._tokenizer.id_to_token, range(self.largest_id + 1)), pa.string()
        )

    def _ask_library(self, texts: Texts) -> Texts:
        ids, offsets = array("I"), [0]
        for text in texts.to_list():
            ids.fromlist(
                self._tokenizer.encode(
                    text.decode(errors="replace"), add_special_tokens=False
                ).ids
            )
            offsets.append(len(ids))
        return Texts(
            np.array(ids, ID_TYPE).view(np.uint8), np.array(offsets) * ID_TYPE.itemsize
        )


class WordTokenCache:
    """Direct-mapped cache of token ids for up to two million words (about 45 MB). Slots point into an id buffer."""

    def __init__(self, id_type: np.dtype) -> None:
        self._slots = np.zeros(
            _MEMO_SLOTS,
            [("hash", np.uint64), ("start", np.int32), ("length", np.uint8)],
        )
        self._ids = np.zeros(_MEMO_IDS, id_type)
        self._used = 0

    def encode(self, words: Texts, encode_fn: Callable[[Texts], Texts]) -> Texts:
        """Return the packed token ids of distinct words, calling `encode_fn` for cache misses."""
        hashes = words.hashes()
        is_hit, cached = self._recall(hashes)
        computed = encode_fn(words.take(np.flatnonzero(~is_hit)))
        self._remember(hashes[~is_hit], computed)
        indices = (
            np.where(is_hit, np.cumsum(is_hit), len(cached) + np.cumsum(~is_hit)) - 1
        )
        return Texts.of(
            pa.concat_arrays([cached.to_arrow(), computed.to_arrow()])
        ).take(indices)

    def _recall(self, hashes: np.ndarray) -> tuple[np.ndarray, Texts]:
        """Look up word hashes and return the cache hit mask and the packed token ids of the hits."""
        slots = self._slots.take(hashes.view(np.int64) & (_MEMO_SLOTS - 1))
        is_hit = slots["hash"] == hashes
        starts = slots["start"][is_hit]
        lengths = slots["length"][is_hit].astype(np.int64)
        ids = self._ids[ranges(starts, lengths)].astype(ID_TYPE)
        return is_hit, Texts(
            ids.view(np.uint8), lengths_to_offsets(lengths) * ID_TYPE.itemsize
        )

    def _remember(self, hashes: np.ndarray, packed: Texts) -> None:
        """Cache the short words, evicting any entries in the same slots. Clear the cache if the id buffer is full."""
        sizes = np.diff(packed.offsets) // ID_TYPE.itemsize
        cacheable = np.flatnonzero(
            (sizes <= SHORT_BYTES) & (np.cumsum(sizes) <= _MEMO_IDS)
        )
        ids = packed.take(cacheable).data.view(ID_TYPE)
        if self._used + len(ids) > _MEMO_IDS:
            self._slots[:], self._used = 0, 0
        entries = np.empty(len(cacheable), self._slots.dtype)
        entries["hash"], entries["length"] = hashes[cacheable], sizes[cacheable]
        entries["start"] = self._used + lengths_to_offsets(sizes[cacheable])[:-1]
        self._slots[hashes[cacheable].view(np.int64) & (_MEMO_SLOTS - 1)] = entries
        self._ids[self._used : self._used + len(ids)] = ids
        self._used += len(ids)


def _is_word_local(definition: dict) -> bool:
    def get_steps(section: str, steps_key: str) -> list[dict]:
        return (
            definition[section].get(steps_key, [definition[section]])
            if definition.get(section)
            else []
        )

    first, *rest = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    return (
        all(
            step in _WORD_LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and any(
            all(first.get(key) == value for key, value in splitter.items())
            for splitter in _WORD_LOCAL_SPLITTERS
        )
        and all(step["type"] == "ByteLevel" for step in rest)
        and not any(map(_spans_words, definition.get("added_tokens", ())))
    )


def _spans_words(added_token: dict) -> bool:
    is_separator = (
        character.isspace() or character in _WORD_ENDS.decode()
        for character in added_token["content"]
    )
    return added_token["lstrip"] or added_token["rstrip"] or any(is_separator)
