"""Feature hashing for words. A model scores each distinct word in a batch once, regardless of its frequency."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from clickloom.llm.arrays import HASH_MULTIPLIER, mixed, rolling_hashes
from clickloom.llm.texts import Texts

BUCKET_BITS = 22
BUCKETS = 2**BUCKET_BITS

_WORDS_PER_BATCH = 10_000


class WordFeatures(NamedTuple):
    """Parallel arrays where word `words[i]` has feature `buckets[i]`. Whole-word features come first, one per word, in order."""

    words: np.ndarray
    buckets: np.ndarray


def hashes_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes * HASH_MULTIPLIER >> (64 - BUCKET_BITS)).astype(np.int32)


def word_features(
    vocabulary: Texts, ngram_sizes: Sequence[int], fold_case: bool
) -> WordFeatures:
    """Hash each word and its character n-grams into feature buckets, using spaces to mark word boundaries in n-grams."""
    whole_words, ngrams = [], []
    for start in range(0, max(len(vocabulary), 1), _WORDS_PER_BATCH):
        word_ids = np.arange(
            start, min(start + _WORDS_PER_BATCH, len(vocabulary)), dtype=np.int32
        )
        line = b" ".join([b"", *vocabulary.take(word_ids).to_list(), b""]).decode(
            errors="replace"
        )
        line = line.casefold() if fold_case else line
        whole_words.append(
            WordFeatures(
                word_ids, hashes_to_buckets(Texts.of(line.split(" ")[1:-1]).hashes())
            )
        )
        ngrams += _extract_ngrams(line, start, ngram_sizes)
    return WordFeatures(*map(np.concatenate, zip(*whole_words, *ngrams)))


def dense_weights(buckets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Expand sparse weights into a dense array, with 0 for unlisted buckets."""
    dense = np.zeros(BUCKETS, np.float32)
    dense[buckets] = weights
    return dense


def _extract_ngrams(
    line: str, first_word_id: int, ngram_sizes: Sequence[int]
) -> Iterator[WordFeatures]:
    """Yield character n-gram features from a line that has a space before and after each word."""
    code_points = np.frombuffer(line.encode("utf-32-le"), np.uint32)
    char_word_ids = np.cumsum(code_points == ord(" "), dtype=np.int32) + (
        first_word_id - 1
    )
    char_hashes = mixed(code_points)
    for size in ngram_sizes:
        hashes = rolling_hashes(char_hashes, size)
        word_ids = char_word_ids[: len(hashes)]
        within_word = (
            code_points != ord(" ")
            if size == 1
            else word_ids == char_word_ids[size - 2 :][: len(hashes)]
        )
        yield WordFeatures(
            word_ids[within_word], hashes_to_buckets(hashes[within_word])
        )
