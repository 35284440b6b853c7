"""Apply Python functions to size-bounded Arrow batches or groups of rows."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom.distributed.workers import ship_library
from clickloom.llm.arrays import find_run_offsets

BATCH_BYTES = 2 * 1024**2
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Iterable[pa.Array | np.ndarray | list]
Task = Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]]


def map_partitions(df: DataFrame, func: Task, schema: str | StructType) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. It must yield each output batch as columns in `schema` order.

    Sets the session's Arrow batch size limit to `BATCH_BYTES` unless one is already configured. Spark's default would
    keep several hundred megabytes of text in flight per executor, off-heap.
    """
    spark_schema, arrow_schema = _prepare_schemas(df.sparkSession, schema)
    return df.mapInArrow(
        lambda batches: _to_record_batches(func(batches), arrow_schema), spark_schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[..., Iterator[Columns]],
    schema: str,
    beside: DataFrame | None = None,
) -> DataFrame:
    """Apply `func` to each group of `df`. A group is loaded as one Arrow table, so the caller must bound its size.

    If `beside` is given, it is cogrouped on `keys` and `func` also receives its matching rows, which may be empty.
    """
    spark_schema, arrow_schema = _prepare_schemas(df.sparkSession, schema)

    def process_group(group: pa.Table, *others: pa.Table) -> pa.Table:
        results = func(group, *others) if len(group) else ()
        return pa.Table.from_batches(
            _to_record_batches(results, arrow_schema), arrow_schema
        )

    if beside is None:
        return df.groupBy(*keys).applyInArrow(
            lambda group: process_group(group), spark_schema
        )
    cogrouped = df.groupBy(*keys).cogroup(beside.groupBy(*keys))
    return cogrouped.applyInArrow(
        lambda group, other: process_group(group, other), spark_schema
    )


def with_text_bytes(documents: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select `doc_id`, `text` as UTF-8 bytes (empty if null), and any `extra_exprs`."""
    return documents.selectExpr(
        "bigint(doc_id) AS doc_id", "binary(coalesce(text, '')) AS text", *extra_exprs
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most `max_bytes` of `column`, plus one value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        bounds = find_run_offsets((np.cumsum(sizes) - sizes) // max_bytes)
        for start, end in zip(bounds[:-1], bounds[1:]):
            yield batch.slice(start, end - start)


def chunk_by_size[Item](
    items: Iterable[Item], size_of: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Yield chunks of consecutive items, ending each chunk once its total size reaches `target_size`."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_of(item)
        if size >= target_size:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _prepare_schemas(
    spark: SparkSession, schema: str | StructType
) -> tuple[StructType, pa.Schema]:
    ship_library(spark)
    spark.conf.set(
        _ARROW_BATCH_BYTES_KEY, spark.conf.get(_ARROW_BATCH_BYTES_KEY, str(BATCH_BYTES))
    )
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark_schema, to_arrow_schema(spark_schema)


def _to_record_batches(
    results: Iterable[Columns], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for columns in results:
        arrays = [
            _to_arrow_array(column, data_type)
            for column, data_type in zip(columns, schema.types, strict=True)
        ]
        yield pa.record_batch(arrays, schema=schema)
    # The Python worker is reused across tasks and would otherwise retain its peak memory allocation.
    pa.default_memory_pool().release_unused()


def _to_arrow_array(
    column: pa.Array | np.ndarray | list, data_type: pa.DataType
) -> pa.Array:
    return (
        column.cast(data_type)
        if isinstance(column, pa.Array)
        else pa.array(column, data_type)
    )
