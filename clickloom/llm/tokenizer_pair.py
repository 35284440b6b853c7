"""Byte-level token alignment between two tokenizers: a byte-level BPE file (A) and a SentencePiece model (B)."""

import json
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from clickloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
)
from clickloom.llm.pair_counts import pack_pairs
from clickloom.llm.texts import Texts
from clickloom.llm.vocabulary import ID_TYPE, Vocabulary, WordTokenCache

# A byte-level vocabulary maps these bytes to themselves, and the rest, in order, to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_PIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"

# Id prefixes in a serialized alignment: ";" for a group's first A id, "|" for its first B id, and "," for the rest.
_SEPARATORS = ",;|"
_A_ENDS, _B_ENDS = 1, 2


class Alignment(NamedTuple):
    """Aligned tokens for the distinct words in a batch. Text i has the words `codes[offsets[i]:offsets[i + 1]]`.

    Splitting the words at the token boundaries of both tokenizers yields one byte span per link. `endings` is a
    bitmask of the tokenizers whose token ends at each link, and `link_offsets` delimits each word's links.
    """

    codes: np.ndarray
    offsets: np.ndarray
    a_ids: np.ndarray
    b_ids: np.ndarray
    endings: np.ndarray
    link_offsets: np.ndarray

    def pairs(self) -> np.ndarray:
        """Return the packed (A, B) token id pair for each link."""
        a_indices, b_indices = (
            lengths_to_offsets(self.endings & flag > 0)[:-1]
            for flag in (_A_ENDS, _B_ENDS)
        )
        return pack_pairs(self.a_ids[a_indices], self.b_ids[b_indices])

    def occurrences(self) -> np.ndarray:
        """Count the occurrences of each link across all texts."""
        return np.repeat(
            np.bincount(self.codes, minlength=len(self.link_offsets) - 1),
            np.diff(self.link_offsets),
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-link `values` for each text."""
        return segment_sums(
            segment_sums(values, self.link_offsets)[self.codes], self.offsets
        )

    def sizes(self) -> list[np.ndarray]:
        """Count the A tokens, B tokens, groups and links in each text."""
        return [
            self.per_text(self.endings & flags == flags)
            for flags in (_A_ENDS, _B_ENDS, _A_ENDS | _B_ENDS, 0)
        ]


class TokenizerPair:
    """Aligns texts, splitting at boundaries both tokenizers guarantee so each distinct word is processed only once."""

    def __init__(self, definition: str, model: bytes) -> None:
        self._a = _ByteLevelTokenizer(definition)
        self._b = _SentencePieceTokenizer(model)
        self._n_ids = max(len(self._a.spellings), len(self._b.spellings))
        self._written = Texts.of(
            [
                f"{sep}{token_id}"
                for sep in _SEPARATORS
                for token_id in range(self._n_ids)
            ]
        )

    def align(self, texts: Texts) -> Alignment:
        """Align each text with a space prepended. Texts that are empty or fail either round trip have no words."""
        prefixed = Texts(
            np.insert(texts.data, texts.offsets[:-1], ord(" ")),
            texts.offsets + np.arange(len(texts) + 1),
        )
        is_boundary = self._a.vocabulary.word_cuts(prefixed.data)
        positions = np.flatnonzero(is_boundary)
        is_boundary[positions] = ~self._b.joins[
            prefixed.data[positions - 1], prefixed.data[positions]
        ]
        occurrences, offsets = prefixed.cut(is_boundary)
        encoded = occurrences.to_arrow().dictionary_encode()
        words = Texts.of(encoded.dictionary)
        codes = encoded.indices.to_numpy()

        encodings = [
            (self._a.vocabulary.encode(words), self._a.spellings),
            (self._b.encode(words), self._b.spellings),
        ]
        lossless = np.logical_and(
            *(
                _decodes_to_words(packed, token_bytes, words)
                for packed, token_bytes in encodings
            )
        )
        aligned = (segment_sums(~lossless[codes], offsets) == 0) & (
            np.diff(texts.offsets) > 0
        )
        codes = codes[aligned[offsets_to_segment_ids(offsets)]]
        offsets = lengths_to_offsets(np.diff(offsets) * aligned)
        is_used = np.bincount(codes, minlength=len(words)) > 0
        word_offsets = lengths_to_offsets(np.diff(words.offsets) * is_used)

        ids = []
        end_flags = np.zeros(word_offsets[-1] + 1, np.uint8)
        for flag, (packed, token_bytes) in zip((_A_ENDS, _B_ENDS), encodings):
            ids.append(packed.take(np.flatnonzero(is_used)).data.view(ID_TYPE))
            end_flags[np.cumsum(np.diff(token_bytes.offsets)[ids[-1]])] |= flag
        ends = np.flatnonzero(end_flags)
        return Alignment(
            codes,
            offsets,
            *ids,
            end_flags[ends],
            np.searchsorted(ends, word_offsets, side="right"),
        )

    def groups(self, alignment: Alignment) -> pa.Array:
        """Serialize each text's token id groups in the format `a1,a2|b1;a3|b2,b3`."""
        a_offsets, b_offsets = (
            lengths_to_offsets(alignment.endings & flag > 0)
            for flag in (_A_ENDS, _B_ENDS)
        )
        group_offsets = np.flatnonzero(
            np.append(True, alignment.endings == _A_ENDS | _B_ENDS)
        )
        runs = np.column_stack(
            [np.diff(a_offsets[group_offsets]), np.diff(b_offsets[group_offsets])]
        ).ravel()
        is_b = np.repeat(np.arange(len(runs)) % 2 == 1, runs)
        run_starts = lengths_to_offsets(runs)[:-1]

        entries = np.empty(len(is_b), np.int32)
        entries[~is_b], entries[is_b] = alignment.a_ids, alignment.b_ids
        entries[run_starts[0::2]] += self._n_ids
        entries[run_starts[1::2]] += 2 * self._n_ids
        words = _joined(
            self._written.take(entries), (a_offsets + b_offsets)[alignment.link_offsets]
        )
        texts = _joined(words.take(alignment.codes), alignment.offsets)
        return pc.binary_replace_slice(texts.to_arrow(), 0, 1, b"")


@lru_cache(maxsize=1)
def load_tokenizer_pair(definition: str, model: bytes) -> TokenizerPair:
    """Load a tokenizer pair. Each Python worker reuses the pair and its word caches across tasks."""
    return TokenizerPair(definition, model)


class _ByteLevelTokenizer:
    """A vocabulary that treats special tokens as plain text, with a lookup from token id to bytes."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        config["added_tokens"] = [
            token for token in config.get("added_tokens", ()) if not token["special"]
        ]
        self.vocabulary = Vocabulary(json.dumps(config))

        non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        unicode_to_byte = {
            0x100 + index: byte for index, byte in enumerate(non_printable)
        }
        token_bytes = [b""] * (self.vocabulary.largest_id + 1)
        for entry, token_id in config["model"]["vocab"].items():
            token_bytes[token_id] = entry.translate(unicode_to_byte).encode(
                "latin-1", errors="replace"
            )
        for token in config["added_tokens"]:
            token_bytes[token["id"]] = token["content"].encode()
        self.spellings = Texts.of(token_bytes)


class _SentencePieceTokenizer:
    """A SentencePiece model with a lookup from token id to bytes. `joins` flags byte pairs adjacent in any piece."""

    def __init__(self, model: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=model)
        self.spellings = Texts.of(
            list(map(self._spelling, range(self._processor.get_piece_size())))
        )
        self._memo = WordTokenCache(np.min_scalar_type(len(self.spellings)))

        data = self.spellings.data
        piece_ids = offsets_to_segment_ids(self.spellings.offsets)
        pair_starts = np.flatnonzero(piece_ids[:-1] == piece_ids[1:])
        self.joins = np.zeros((256, 256), bool)
        self.joins[data[pair_starts], data[pair_starts + 1]] = True
        # The model prepends a space to its input. A guard character that never merges separates it from the word.
        self._guard = chr(np.flatnonzero(~self.joins[:128].any(axis=1))[0])
        self._guard_ids = len(self._processor.encode(self._guard))

    def encode(self, words: Texts) -> Texts:
        """Return the packed token ids of each distinct word as it would be encoded within a text."""
        return self._memo.encode(words, self._ask_library)

    def _ask_library(self, words: Texts) -> Texts:
        prefixed = [
            self._guard + word.decode(errors="replace") for word in words.to_list()
        ]
        id_lists = [
            ids[self._guard_ids :]
            for ids in self._processor.encode(prefixed, num_threads=1)
        ]
        ids = np.fromiter(chain.from_iterable(id_lists), ID_TYPE)
        return Texts(
            ids.view(np.uint8),
            lengths_to_offsets(list(map(len, id_lists))) * ID_TYPE.itemsize,
        )

    def _spelling(self, token_id: int) -> bytes:
        piece = self._processor.id_to_piece(token_id)
        if self._processor.is_byte(token_id):
            return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
        return piece.replace(_PIECE_SPACE, " ").encode()


def _decodes_to_words(packed: Texts, token_bytes: Texts, words: Texts) -> np.ndarray:
    """Return a mask of the words whose tokens decode back to the original bytes."""
    decoded = _joined(
        token_bytes.take(packed.data.view(ID_TYPE)), packed.offsets // ID_TYPE.itemsize
    )
    return pc.equal(decoded.to_arrow(), words.to_arrow()).to_numpy(zero_copy_only=False)


def _joined(parts: Texts, offsets: np.ndarray) -> Texts:
    return Texts(parts.data, parts.offsets[offsets])
