"""Exact counts of the frequent phrases in a corpus, stored as one count transducer per range of phrases.

A *key* is a language followed by the words of a phrase; a language-only key holds that language's total word count.
Each task sorts the n-grams of a shard of its text and builds transducers from them. Transducers in the same range are
merged by a union that sums their weights.

The corpus is counted in two passes: unigrams and bigrams first, then longer phrases. A phrase cannot be more frequent
than any of its bigrams, so the second pass prunes phrases containing a rare bigram, which eliminates most of them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from clickloom.distributed.joins import get_max_bloom_filter_bytes
from clickloom.functions.columns import aggregate
from clickloom.llm.arrays import mixed, offsets_to_segment_ids
from clickloom.llm.prefix_ranges import PrefixRanges, deserialize_transducers
from clickloom.llm.tables import checkpoint_rows
from clickloom.llm.tasks import chunk_by_size, map_partitions, split_batches
from clickloom.llm.texts import Texts, Words
from clickloom.llm.transducers import END, Phrases, Transducer, Windows, compose, union

UNKNOWN_LANGUAGE = "und"

# Phrases never span these delimiters.
_IS_SEGMENT_DELIMITER = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_NORMALISED_BYTES = np.where(
    _IS_SEGMENT_DELIMITER,
    ord(" "),
    list(bytes(range(256)).lower().replace(b"\t", b" ")),
).astype(np.uint8)

_COUNT_SCHEMA = "key array<binary>, count long"
_SAMPLE_KEYS_PER_RANGE = 1024
_EXCERPT_BYTES = 256
_PAIRS_PER_FILTER_WORD = 4


@dataclass(frozen=True)
class PartitionSizing:
    """Partition size settings. They do not affect the result.

    A task sorts `shard_bytes` of n-grams at a time. A range holds up to about `range_phrases` phrases, and a shard or
    range is split into at most `fan_out` subranges at once.
    """

    shard_bytes: int = 24 * 1024**2
    range_phrases: int = 2_500_000
    fan_out: int = 256


@dataclass(frozen=True)
class PhraseCounts:
    """Counts of the frequent keys, stored as checkpointed `transducers` (`range`, `transducer`)."""

    ranges: PrefixRanges
    transducers: DataFrame

    def entries(self) -> DataFrame:
        """Return every frequent `key`, as an array of UTF-8 byte strings, with its `count`."""
        return map_partitions(self.transducers, _iter_transducer_entries, _COUNT_SCHEMA)

    def look_up(
        self, wanted: DataFrame, sizing: PartitionSizing = PartitionSizing()
    ) -> DataFrame:
        """Return the `count` of each distinct frequent `key` that is in `wanted` or is a prefix of a key in it.

        The lookup keys are also compiled into automata, so even a hot key is shuffled only once per shard.
        Each range's automaton is then composed with its transducer.
        """

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Phrases]:
            windows = (Windows.of(batch["key"]) for batch in batches)
            return map(
                Phrases.counted,
                chunk_by_size(windows, Windows.size, sizing.shard_bytes),
            )

        slices = self.ranges.deal(wanted.select("key"), build_shards)
        return self.ranges.gather(
            slices, _compose_range, _COUNT_SCHEMA, beside=self.transducers
        )


def count_phrases(
    documents: DataFrame,
    max_words: int,
    min_count: int,
    sizing: PartitionSizing = PartitionSizing(),
) -> PhraseCounts:
    """Count keys of up to `max_words` words that occur at least `min_count` times in `documents` (`text`, `lang`)."""
    texts = documents.selectExpr(
        f"binary(coalesce(string(lang), '{UNKNOWN_LANGUAGE}')) AS lang",
        "binary(coalesce(text, '')) AS text",
    )
    ranges = _compute_balanced_ranges(texts, max_words, sizing)

    def merge_range(slices: pa.Table) -> Iterator[list]:
        frequent = Transducer.of(union(deserialize_transducers(slices), min_count))
        yield [[slices["range"][0].as_py()], [frequent.to_bytes()]]

    def aggregate_counts(slices: DataFrame) -> PhraseCounts:
        return PhraseCounts(
            ranges,
            checkpoint_rows(
                ranges.gather(slices, merge_range, "range long, transducer binary")
            ),
        )

    short_counts = aggregate_counts(
        ranges.deal(
            texts,
            partial(_iter_sorted_shards, sizing=sizing, max_words=min(max_words, 2)),
        )
    )
    if max_words <= 2:
        return short_counts
    bigram_filter = documents.sparkSession.sparkContext.broadcast(
        _PairBloomFilter.of(short_counts.entries().filter("size(key) = 3"))
    )
    long_slices = ranges.deal(
        texts,
        partial(
            _iter_sorted_shards,
            sizing=sizing,
            min_words=3,
            max_words=max_words,
            pairs=bigram_filter,
        ),
    )
    return aggregate_counts(long_slices.union(short_counts.transducers))


class _PairBloomFilter(NamedTuple):
    """A Bloom filter of bigram keys, capped at the broadcast limit. It prunes fewer phrases as it saturates."""

    words: np.ndarray

    @classmethod
    def of(cls, pairs: DataFrame) -> Self:
        pairs = checkpoint_rows(pairs.select("key"))
        size = min(
            pairs.count() // _PAIRS_PER_FILTER_WORD + 1,
            get_max_bloom_filter_bytes(pairs.sparkSession) // 8,
        )

        def compute_bit_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in batches:
                yield cls._places(
                    *Texts.of(batch["key"].flatten()).hashes().reshape(-1, 3).T, size
                )

        masks = map_partitions(pairs, compute_bit_masks, "word long, bits long")
        merged_masks = aggregate(masks, ["word"], {"bits": "bit_or(bits)"}).toArrow()
        words = np.zeros(size, np.int64)
        words[merged_masks["word"].to_numpy()] = merged_masks["bits"].to_numpy()
        return cls(words)

    def may_hold(
        self,
        lang_hashes: np.ndarray,
        first_hashes: np.ndarray,
        second_hashes: np.ndarray,
    ) -> np.ndarray:
        """Test keys for membership by their symbol hashes. False positives are possible; false negatives are not."""
        word_indices, masks = self._places(
            lang_hashes, first_hashes, second_hashes, len(self.words)
        )
        return self.words[word_indices] & masks == masks

    @staticmethod
    def _places(
        lang_hashes: np.ndarray,
        first_hashes: np.ndarray,
        second_hashes: np.ndarray,
        size: int,
    ) -> tuple[np.ndarray, ...]:
        hashes = mixed(mixed(lang_hashes ^ first_hashes) + second_hashes).view(np.int64)
        return (hashes >> 12) % size, 1 << (hashes & 63) | 1 << (hashes >> 6 & 63)


def _compute_balanced_ranges(
    texts: DataFrame, max_words: int, sizing: PartitionSizing
) -> PrefixRanges:
    """Compute range boundaries from the n-grams of excerpts, sampled from each text in proportion to its length."""
    stride = max(sizing.range_phrases // _SAMPLE_KEYS_PER_RANGE, 1)
    sample_units_expr = (
        f"int(greatest(length(text) / {_EXCERPT_BYTES}, 1) / {stride} + rand(0))"
    )
    sampled_texts = texts.selectExpr(
        "*", f"{sample_units_expr} * {_EXCERPT_BYTES} AS length"
    ).filter("length > 0")
    start_expr = "int(rand(1) * greatest(length(text) - length, 0)) + 1"
    excerpts = sampled_texts.selectExpr(
        "lang", f"substring(text, {start_expr}, length) AS text"
    )

    def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for phrases in _iter_sorted_shards(batches, sizing, max_words):
            yield [phrases.to_arrow()]

    sample = map_partitions(excerpts, extract_keys, "key array<binary>")
    return PrefixRanges(sample, sizing.range_phrases // stride, sizing.fan_out)


def _iter_sorted_shards(
    batches: Iterator[pa.RecordBatch],
    sizing: PartitionSizing,
    max_words: int,
    min_words: int = 0,
    pairs: Broadcast | None = None,
) -> Iterator[Phrases]:
    """Yield shards of sorted keys with `min_words` to `max_words` words, pruned by the optional bigram filter `pairs`."""
    windows = (
        _windows(batch, min_words, max_words, pairs and pairs.value)
        for batch in split_batches(batches, "text")
    )
    for shard in chunk_by_size(windows, Windows.size, sizing.shard_bytes):
        yield Phrases.counted(shard, 1 + min_words)


def _windows(
    batch: pa.RecordBatch,
    min_words: int,
    max_words: int,
    pairs: _PairBloomFilter | None,
) -> Windows:
    """Return the longest key starting at each word, skipping keys with fewer than `min_words` words."""
    words, is_boundary = _tokenize_segments(Texts.of(batch["text"]))
    symbols = pa.concat_arrays(
        [words.vocabulary.to_arrow(), Texts.of(batch["lang"]).to_arrow()]
    )
    lang_codes = len(words.vocabulary) + offsets_to_segment_ids(words.offsets)
    if pairs:
        hashes = Texts.of(symbols).hashes()
        is_boundary[1:-1] |= ~pairs.may_hold(
            hashes[lang_codes[1:]], hashes[words.codes[:-1]], hashes[words.codes[1:]]
        )

    offsets = np.flatnonzero(is_boundary)
    n_remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(words.codes))
    starts = np.flatnonzero(n_remaining >= min_words)
    keys = np.empty((len(starts), 1 + max_words), np.int32, order="F")
    keys[:, 0], n_remaining = lang_codes[starts], n_remaining[starts]
    for step in range(max_words):
        keys[:, 1 + step] = np.where(
            n_remaining > step, words.codes.take(starts + step, mode="clip"), END
        )
    return Windows(symbols, keys)


def _tokenize_segments(texts: Texts) -> tuple[Words, np.ndarray]:
    """Return the words of `texts` and a mask of segment starts, with a trailing sentinel that ends the last segment."""
    normalised = Texts(_NORMALISED_BYTES.take(texts.data), texts.offsets)
    after_separator = np.append(True, normalised.data == ord(" "))
    in_word = ~after_separator[1:]
    after_separator[texts.offsets] = True
    word_starts = np.flatnonzero(in_word & after_separator[:-1])

    words = Words.of(normalised)
    is_boundary = np.zeros(len(word_starts) + 1, bool)
    is_boundary[words.offsets] = True
    is_boundary[
        np.searchsorted(
            word_starts, np.flatnonzero(_IS_SEGMENT_DELIMITER.take(texts.data))
        )
    ] = True
    return words, is_boundary


def _iter_transducer_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in split_batches(batches, "transducer"):
        for phrases in map(Transducer.phrases, deserialize_transducers(batch)):
            yield [phrases.to_arrow(), phrases.counts]


def _compose_range(wanted: pa.Table, stored: pa.Table) -> Iterator[list]:
    for transducer in deserialize_transducers(stored):
        matches = compose(
            Transducer.of(union(deserialize_transducers(wanted))), transducer
        )
        yield [matches.to_arrow(), matches.counts]
