"""Corpus-wide counts of token id pairs, stored as dense vectors indexed by a minimal perfect hash.

Each pair is packed into one integer, with the first id in the high 32 bits. Pairs are sharded by their second id, so
shard size is bounded by the vocabularies regardless of corpus size, and all pairs with the same second id are
co-located. A frequent pair takes a single vector entry like any other, so there are no hot keys.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from clickloom.distributed.joins import join_lookup
from clickloom.llm.arrays import find_run_offsets, segment_sums
from clickloom.llm.perfect_hash import PerfectHash
from clickloom.llm.tables import checkpoint_rows
from clickloom.llm.tasks import chunk_by_size, map_groups

PARTIAL_COUNTS_SCHEMA = "shard int, lane long, pairs array<long>, counts array<long>"
LANE_KEYS = ["shard", "lane"]

_SECOND_ID_MASK = 2**32 - 1
_PAIRS_PER_BATCH = 2**20
# Key (8 bytes), count (8), flag (1) and half of a bucket seed (2).
_BYTES_PER_PAIR = 19

PartialCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class AggregationTree:
    """Tree aggregation settings: pairs are split into `shards`, whose vectors are summed `fan_in` at a time."""

    shards: int = 32
    fan_in: int = 16

    def __post_init__(self) -> None:
        if self.shards < 1 or self.fan_in < 2:
            raise ValueError(f"out of range: {self}")

    def shard_of(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs & _SECOND_ID_MASK) % self.shards

    def narrowed(self, df: DataFrame) -> DataFrame:
        """Map every `fan_in` consecutive lanes to a single lane for the next aggregation level."""
        return df.selectExpr("* EXCEPT (lane)", f"lane div {self.fan_in} AS lane")


class PairTable(NamedTuple):
    """In-memory lookup table for a set of shards: each slot's count, and whether it is the maximum for its second id."""

    tree: AggregationTree
    shards: np.ndarray
    function: PerfectHash
    counts: np.ndarray
    is_best: np.ndarray

    @classmethod
    def of(cls, shards: pa.Table, tree: AggregationTree) -> Self:
        shards = shards.sort_by("shard")
        perfect_hash = _load_perfect_hash(shards)
        counts = np.concatenate(_to_numpy_arrays(shards["counts"]))
        second_ids = perfect_hash.keys & _SECOND_ID_MASK
        max_counts = np.zeros(second_ids.max(initial=0) + 1, np.int64)
        np.maximum.at(max_counts, second_ids, counts)
        return cls(
            tree,
            shards["shard"].to_numpy(),
            perfect_hash,
            counts,
            counts == max_counts[second_ids],
        )

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the `is_best` flag and count of each pair. Raises `KeyError` for a pair that was not counted."""
        shard_indices = np.searchsorted(self.shards[:-1], np.arange(self.tree.shards))
        slots = self.function.slots(pairs, shard_indices[self.tree.shard_of(pairs)])
        return self.is_best[slots], self.counts[slots]


@dataclass(frozen=True)
class PairCounts:
    """Checkpointed counts with one row per `shard`: its perfect hash `keys` and `seeds`, and per-slot `counts`."""

    shards: DataFrame
    tree: AggregationTree

    @classmethod
    def summed(cls, tallies: DataFrame, tree: AggregationTree) -> Self:
        """Merge the partial counts produced by `aggregate_partial_counts` across all tasks."""
        tallies = checkpoint_rows(tallies)
        distinct_pairs = tallies.selectExpr(
            "shard", "explode(pairs) AS pair"
        ).distinct()
        shard_ids = tallies.sparkSession.range(tree.shards, numPartitions=1).selectExpr(
            "int(id) AS shard"
        )
        schema = "shard int, keys array<long>, seeds array<int>"
        perfect_hashes = checkpoint_rows(
            map_groups(
                shard_ids, ["shard"], _build_perfect_hash, schema, beside=distinct_pairs
            )
        )

        leaves = tree.narrowed(tallies)
        schema = "shard int, lane long, counts array<long>"
        vectors = map_groups(
            leaves,
            LANE_KEYS,
            _densify,
            schema,
            beside=replicate_per_lane(perfect_hashes, leaves),
        )
        max_lane = leaves.selectExpr("max(lane)").first()[0]
        while max_lane:
            vectors = map_groups(
                tree.narrowed(vectors), LANE_KEYS, _add_vectors, schema
            )
            max_lane //= tree.fan_in
        shards = perfect_hashes.join(vectors, "shard", "left")
        return cls(
            checkpoint_rows(
                shards.selectExpr(
                    *perfect_hashes.columns, "coalesce(counts, array()) AS counts"
                )
            ),
            tree,
        )

    def table_bytes(self) -> int:
        """Estimate the size in bytes of a `PairTable` holding all shards."""
        return _BYTES_PER_PAIR * self.shards.selectExpr("sum(size(keys))").first()[0]

    def rows(self) -> DataFrame:
        """Return one row per pair: `a_id`, `b_id` and `count`."""
        pairs = self.shards.selectExpr("inline(arrays_zip(keys, counts))")
        id_exprs = (
            "int(shiftright(keys, 32)) AS a_id",
            f"int(keys & {_SECOND_ID_MASK}) AS b_id",
        )
        return pairs.selectExpr(*id_exprs, "counts AS count")


def pack_pairs(first_ids: np.ndarray, second_ids: np.ndarray) -> np.ndarray:
    return first_ids.astype(np.int64) << 32 | second_ids


def aggregate_partial_counts(
    tallies: Iterable[PartialCounts], tree: AggregationTree
) -> Iterator[list]:
    """Pre-aggregate a task's pair counts and yield them by shard as columns matching `PARTIAL_COUNTS_SCHEMA`."""
    for chunk in chunk_by_size(
        map(_sum_by_pair, tallies), lambda tally: len(tally[0]), _PAIRS_PER_BATCH
    ):
        pairs, counts = _sum_by_pair(tuple(map(np.concatenate, zip(*chunk))))
        order = np.argsort(tree.shard_of(pairs), kind="stable")
        shards = tree.shard_of(pairs[order])
        offsets = find_run_offsets(shards)
        list_arrays = (
            pa.LargeListArray.from_arrays(offsets, values[order])
            for values in (pairs, counts)
        )
        yield [
            shards[offsets[:-1]],
            np.full(len(offsets) - 1, TaskContext.get().partitionId()),
            *list_arrays,
        ]


def replicate_per_lane(shards: DataFrame, df: DataFrame) -> DataFrame:
    """Replicate each shard's row once for every lane that shard has in `df`."""
    return join_lookup(
        checkpoint_rows(df.select(LANE_KEYS).distinct().repartition(*LANE_KEYS)),
        shards,
        ["shard"],
        "inner",
    )


def _sum_by_pair(tally: PartialCounts) -> PartialCounts:
    pairs, counts = tally
    order = np.argsort(pairs)
    offsets = find_run_offsets(pairs[order])
    return pairs[order[offsets[:-1]]], segment_sums(counts[order], offsets)


def _build_perfect_hash(shard: pa.Table, pairs: pa.Table) -> Iterator[list]:
    perfect_hash = PerfectHash.of(pairs["pair"].to_numpy())
    yield [shard["shard"].to_numpy(), [perfect_hash.keys], [perfect_hash.seeds]]


def _densify(tallies: pa.Table, shard: pa.Table) -> Iterator[list]:
    perfect_hash = _load_perfect_hash(shard)
    vector = np.zeros(len(perfect_hash.keys), np.int64)
    for pairs, counts in zip(
        _to_numpy_arrays(tallies["pairs"]), _to_numpy_arrays(tallies["counts"])
    ):
        vector[perfect_hash.slots(pairs)] += counts
    yield [*_get_lane_keys(tallies), [vector]]


def _add_vectors(vectors: pa.Table) -> Iterator[list]:
    yield [*_get_lane_keys(vectors), [sum(_to_numpy_arrays(vectors["counts"]))]]


def _load_perfect_hash(shards: pa.Table) -> PerfectHash:
    return PerfectHash.joined(
        _to_numpy_arrays(shards["keys"]), _to_numpy_arrays(shards["seeds"])
    )


def _get_lane_keys(group: pa.Table) -> list[np.ndarray]:
    return [group[key].to_numpy()[:1] for key in LANE_KEYS]


def _to_numpy_arrays(list_column: pa.ChunkedArray) -> list[np.ndarray]:
    return [entry.values.to_numpy() for entry in list_column]
