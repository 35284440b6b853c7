"""Materialization of intermediate results in the shared checkpoint directory, where they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from clickloom.distributed.files import ScratchFolder

SINGLE_TASK_BYTES = 2 * 1024**2
_SINGLE_TASK_FILES = 8

_application_folders: dict[tuple[str, str], ScratchFolder] = {}
_block_folder: ContextVar[ScratchFolder | None] = ContextVar(
    "block_folder", default=None
)
_written: WeakKeyDictionary[DataFrame, tuple[ScratchFolder, str]] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickloom-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage and read them back, truncating the lineage.

    Parquet is used rather than `checkpoint()` because it computes the data only once, supports column pruning and
    gives the planner size statistics.
    """
    return materialize_with_size(rows)[0]


def materialize_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the number of bytes written."""
    spark = rows.sparkSession
    scratch_dir = _block_folder.get() or _get_application_folder(spark)
    path = scratch_dir.new_path()
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _written[materialized_df] = scratch_dir, path
    return materialized_df, scratch_dir.size(path)


def materialize_ids(rows: DataFrame) -> DataFrame:
    """Materialize narrow numeric rows, coalescing to one partition if they take at most `SINGLE_TASK_BYTES`.

    Spark groups and joins single-partition tables without a shuffle, whose task overhead would dominate at this size.
    """
    materialized_df, size_bytes = materialize_with_size(rows)
    if size_bytes > SINGLE_TASK_BYTES:
        return materialized_df
    if len(materialized_df.inputFiles()) > _SINGLE_TASK_FILES:
        uncompacted_df = materialized_df
        materialized_df = materialize(materialized_df.repartition(1))
        release(uncompacted_df)
    coalesced_df = materialized_df.coalesce(1)
    _written[coalesced_df] = _written.pop(materialized_df)
    return coalesced_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`. No pending computation may still read them."""
    for df in dfs:
        scratch_dir, path = _written.pop(df)
        scratch_dir.discard_entry(path)


def new_scratch_path(spark: SparkSession) -> str:
    """Return an unused path in the shared scratch directory. Its contents are deleted on application exit."""
    return _get_application_folder(spark).new_path()


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the `with` block when the block exits, rather than on application exit."""
    scratch_dir = ScratchFolder(spark, get_checkpoint_dir(spark))
    token = _block_folder.set(scratch_dir)
    try:
        yield
    finally:
        _block_folder.reset(token)
        scratch_dir.discard()


def _get_application_folder(spark: SparkSession) -> ScratchFolder:
    checkpoint_dir = get_checkpoint_dir(spark)
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    if key not in _application_folders:
        _application_folders[key] = ScratchFolder(spark, checkpoint_dir)
    return _application_folders[key]
