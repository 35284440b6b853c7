"""Range partitioning of transducers by phrase, so that all counts of a phrase go to one task of bounded size.

Range boundaries are quantiles of whole phrases, so even phrases sharing a frequent prefix are spread across ranges.
Splitting every shard directly into every range would fragment a large corpus into tiny slices. Instead, each shard is
split into a bounded number of coarse ranges, and successive rounds union the slices of several shards and split them
into finer ranges.
"""

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from itertools import count, pairwise

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from clickloom.distributed.ordering import add_row_numbers
from clickloom.llm.tables import checkpoint_rows
from clickloom.llm.tasks import map_groups, map_partitions
from clickloom.llm.transducers import Phrases, Transducer, union

# A range's id is the id of its first leaf range. A coarse range's slices are spread over several parallel lanes.
_SLICE_SCHEMA = "range long, lane long, transducer binary"


class PrefixRanges:
    """A range partitioner with `keys_per_range` rows of `sample` (`key`) per range.

    Each task splits its phrases at most `fan_out` ways.
    """

    def __init__(self, sample: DataFrame, keys_per_range: int, fan_out: int) -> None:
        if fan_out < 2:
            raise ValueError("fan_out must be 2 or more")
        numbered, n_keys = add_row_numbers(checkpoint_rows(sample), ["key"], "place")
        boundaries = numbered.filter(f"place % {keys_per_range} = 0")
        self._cuts = checkpoint_rows(
            boundaries.selectExpr(f"place div {keys_per_range} AS opens", "key")
        )
        self._count = n_keys // keys_per_range + 1
        n_rounds = next(
            n_rounds for n_rounds in count(1) if fan_out**n_rounds >= self._count
        )
        fan_out = math.ceil(self._count ** (1 / n_rounds))
        self._widths = [fan_out**level for level in reversed(range(n_rounds))]

    def deal(
        self,
        df: DataFrame,
        build_shards: Callable[[Iterator[pa.RecordBatch]], Iterator[Phrases]],
    ) -> DataFrame:
        """Apply `build_shards` to each partition and split the phrases into `transducer` slices by leaf `range`."""
        boundaries = [
            (row.opens, list(map(bytes, row.key)))
            for row in sorted(self._cuts_every(self._widths[0]).collect())
        ]

        def split_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for phrases in build_shards(batches):
                yield _build_range_transducers(
                    phrases, 0, TaskContext.get().partitionId(), boundaries
                )

        slices = map_partitions(df, split_shards, _SLICE_SCHEMA)
        for width, next_width in pairwise(self._widths):
            lanes = slices.selectExpr("range", f"lane % {width} AS lane", "transducer")
            inner_boundaries = self._cuts_every(next_width).selectExpr(
                f"opens - opens % {width} AS range",
                f"explode(sequence(0L, {width - 1}L)) AS lane",
                "opens",
                "key",
            )
            keys = ["range", "lane"]
            slices = map_groups(
                lanes.repartition(self._count, *keys),
                keys,
                _split_into_subranges,
                _SLICE_SCHEMA,
                inner_boundaries,
            )
        return slices.drop("lane")

    def gather(
        self,
        pieces: DataFrame,
        func: Callable,
        schema: str,
        beside: DataFrame | None = None,
    ) -> DataFrame:
        """Repartition `pieces` by range and apply `func` to each range with `map_groups`."""
        return map_groups(
            pieces.repartition(self._count, "range"), ["range"], func, schema, beside
        )

    def _cuts_every(self, width: int) -> DataFrame:
        return self._cuts.filter(f"opens % {width} = 0")


def deserialize_transducers(pieces: pa.Table | pa.RecordBatch) -> list[Transducer]:
    return [
        Transducer.from_bytes(serialized.as_py()) for serialized in pieces["transducer"]
    ]


def _split_into_subranges(pieces: pa.Table, cuts: pa.Table) -> Iterator[list]:
    boundaries = sorted(zip(cuts["opens"].to_pylist(), cuts["key"].to_pylist()))
    yield _build_range_transducers(
        union(deserialize_transducers(pieces)),
        pieces["range"][0].as_py(),
        pieces["lane"][0].as_py(),
        boundaries,
    )


def _build_range_transducers(
    phrases: Phrases,
    first_range: int,
    lane: int,
    cuts: Sequence[tuple[int, list[bytes]]],
) -> list[list]:
    """Build a transducer for each non-empty range of `phrases`. `cuts` holds (range id, start key) boundaries."""
    row_indices = range(len(phrases.counts))
    offsets = [
        0,
        *(bisect_left(row_indices, key, key=phrases.spelt) for _, key in cuts),
        len(row_indices),
    ]
    serialized = {
        range_id: Transducer.of(phrases.part(start, end)).to_bytes()
        for range_id, (start, end) in zip(
            [first_range, *(next_range for next_range, _ in cuts)], pairwise(offsets)
        )
        if start < end
    }
    return [list(serialized), [lane] * len(serialized), list(serialized.values())]
