"""Mergeable quantile summaries of many columns at once, with an error bound that holds for any data.

A summary is a short list of weighted values. Compression retains a value wherever the cumulative weight crosses a
multiple of the step size, and adds to it the weight of the values dropped before it. The cumulative weight at any point
can therefore only decrease, by less than one step, and frequent values are always retained. Summaries are merged by
concatenation, and their errors are additive.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickloom.distributed.matrices import packed, unpacked
from clickloom.distributed.parallel import limit_partitions
from clickloom.distributed.workers import ship_library

# A value is compressed at most once per level: per batch, per merge of _FAN_IN summaries, and finally per task.
_LEVELS = 4
_FAN_IN = 8


class _QuantileSummary(NamedTuple):
    """Ascending `values` with their `weights`."""

    values: np.ndarray
    weights: np.ndarray


def summarise_columns(
    df: DataFrame, columns: Sequence[str], relative_error: float
) -> DataFrame:
    """Return quantile summaries as rows of `place` (the column index), `value` and `weight`.

    Each task emits at most about 4 / `relative_error` rows per column. A column's weights sum to the row count. NaN is
    treated as null, and null weights are exact. The cumulative weight at any value underestimates its true rank by
    less than `relative_error` times the row count.
    """

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sketches = [_QuantileSketch(relative_error / _LEVELS) for _ in columns]
        for batch in batches:
            for sketch, values in zip(
                sketches, unpacked(batch["numbers"].flatten(), len(batch))
            ):
                sketch.add(values)
        tables = (
            sketch.to_arrow(col_index) for col_index, sketch in enumerate(sketches)
        )
        yield from pa.concat_tables(tables).combine_chunks().to_batches()

    ship_library(df.sparkSession)
    packed_df = df.selectExpr(f"{packed(columns)} AS numbers")
    return limit_partitions(packed_df).mapInArrow(
        summarise_partition, "place int, value double, weight long"
    )


class _QuantileSketch:
    def __init__(self, error_per_level: float) -> None:
        self._error = error_per_level
        self._levels: list[list[_QuantileSummary]] = [[] for _ in range(_LEVELS - 1)]
        self._nulls = 0

    def add(self, values: np.ndarray) -> None:
        sorted_values = np.sort(values[~np.isnan(values)])
        self._nulls += len(values) - len(sorted_values)
        self._levels[0].append(
            self._thinned_run(sorted_values, np.arange(1, len(sorted_values) + 1))
        )
        for level, next_level in zip(self._levels, self._levels[1:]):
            if len(level) == _FAN_IN:
                next_level.append(self._thinned(level))
                level.clear()

    def to_arrow(self, col_index: int) -> pa.Table:
        values, weights = self._thinned(
            summary for level in self._levels for summary in level
        )
        values = pa.array(np.append(values, np.nan), from_pandas=True)
        weights = np.append(weights, self._nulls)
        return pa.table(
            {
                "place": np.full(len(weights), col_index, np.int32),
                "value": values,
                "weight": weights,
            }
        )

    def _thinned(self, summaries: Iterable[_QuantileSummary]) -> _QuantileSummary:
        values, weights = map(
            np.concatenate,
            zip(_QuantileSummary(np.zeros(0), np.zeros(0, np.int64)), *summaries),
        )
        order = np.argsort(values)
        return self._thinned_run(values[order], np.cumsum(weights[order]))

    def _thinned_run(
        self, values: np.ndarray, cum_weights: np.ndarray
    ) -> _QuantileSummary:
        is_run_end = np.append(values[1:], np.nan) != values
        values = values[is_run_end]
        cum_weights = cum_weights[is_run_end]
        keep_mask = (
            np.diff(
                cum_weights // max(int(self._error * cum_weights.max(initial=0)), 1),
                prepend=0,
            )
            > 0
        )
        keep_mask[-1:] = True
        return _QuantileSummary(
            values[keep_mask], np.diff(cum_weights[keep_mask], prepend=0)
        )
