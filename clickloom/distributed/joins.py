"""Joins and merges that tolerate key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from clickloom.distributed.bloom import BloomFilter
from clickloom.distributed.scratch import materialize_with_size
from clickloom.functions.columns import aggregate, project

BROADCAST_SETTING = "spark.clickloom.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024**2
SMALLEST_FILTER_BYTES = 4096


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed `rows` to `lookup_df`, which has one row per key, using null-safe equality.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a shuffle. A lookup
    that was just aggregated by the same keys would skip its shuffle, pinning each hot key to a single task.
    Null-safe equality hashes differently from the aggregate, which forces a separate shuffle of the lookup. It also
    adds no `IS NOT NULL` filters, so branches derived from the same aggregate still reuse its exchange.

    Two such joins on the same keys would share their partitioning again, so combine lookups on the same key with
    regular joins first and call this function once.
    """
    aliases = {key: f"lookup_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    return rows.join(lookup_df.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum on-disk size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def get_max_bloom_filter_bytes(spark: SparkSession) -> int:
    """Return the maximum size of a Bloom filter used in place of a table that exceeds `broadcast_limit`."""
    return max(broadcast_limit(spark), SMALLEST_FILTER_BYTES)


def fits_broadcast(spark: SparkSession, stored_bytes: int) -> bool:
    """Return whether a table of this on-disk size is within the broadcast limit."""
    return stored_bytes <= broadcast_limit(spark)


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if it fits the limit; otherwise joins with it shuffle.

    Without this, Spark learns a derived table's size only after it has started shuffling the other side of the join.
    """
    materialized_df, size_bytes = materialize_with_size(lookup_df)
    return (
        broadcast(materialized_df)
        if fits_broadcast(lookup_df.sparkSession, size_bytes)
        else materialized_df
    )


def add_might_match_flag(
    rows: DataFrame, lookup_df: DataFrame, key: str, name: str
) -> DataFrame:
    """Add the boolean column `name`, which is false only if the non-null expression `key` has no match in `lookup_df`.

    The flag lets unmatched rows skip a join's shuffle. It takes one scan and one broadcast within the limit: the
    distinct keys if they fit, otherwise a Bloom filter built from them.
    """
    spark = rows.sparkSession
    keys_df, size_bytes = materialize_with_size(
        lookup_df.selectExpr(f"{key} AS screened_key").distinct()
    )
    if fits_broadcast(spark, size_bytes):
        joined_df = rows.join(broadcast(keys_df), expr(f"{key} = screened_key"), "left")
        return project(joined_df, rows.columns, {name: "screened_key IS NOT NULL"})
    return BloomFilter(keys_df, "screened_key", get_max_bloom_filter_bytes(spark)).test(
        rows, key, name
    )


def narrowed(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Prefilter `rows` to those whose ID `key` is in `lookup_df`. Null keys match, and false positives may remain."""
    return (
        add_might_match_flag(
            rows, lookup_df, f"coalesce(bigint({key}), 0)", "may_match"
        )
        .filter("may_match")
        .drop("may_match")
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns in any order, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, dfs)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order` values for each key, dropping the `order` columns.

    Uses an aggregate rather than a ranking window, so each key's versions are partially aggregated before the shuffle.
    """
    value_cols = [column for column in rows.columns if column not in (*keys, *order)]
    latest_expr = f"max_by(struct({', '.join(value_cols)}), struct({', '.join(order)}))"
    return aggregate(rows, keys, {"latest": latest_expr}).selectExpr(*keys, "latest.*")
