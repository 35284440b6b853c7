"""Helpers for running independent Spark jobs concurrently and matching scan parallelism to the cluster's cores."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_JOBS = 4
SUMMARIES_PER_CORE = 2

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run `jobs` in a thread pool and return their results in order.

    This keeps the cluster busy while a job is being planned or is waiting on its last few tasks.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def limit_partitions(df: DataFrame) -> DataFrame:
    """Coalesce `df` so that the number of per-task summaries scales with the core count rather than the row count."""
    return df.coalesce(
        SUMMARIES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )
