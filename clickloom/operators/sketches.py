"""Approximate aggregations using mergeable sketches, which avoid shuffling every id or value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from clickloom.functions.actions import (
    INTEREST_TYPES,
    IS_PURCHASE,
    PAIR_KEYS,
    PURCHASE,
    SKU_KEYS,
)
from clickloom.functions.columns import aggregate, project
from clickloom.operators.cleaning import ENTITY_KEYS, compute_entity_stats
from clickloom.operators.gaps import lead_time

# 2^14 HyperLogLog buckets have a standard error of 0.8%. Small sets are stored sparsely and counted exactly.
DISTINCT_SKETCH_BITS = 14

# Per-partition sketches are first merged in this many groups, so that no single task merges them all.
MERGE_GROUPS = 512


def _user_sketch_expr(user_expr: str = "user_id") -> str:
    return f"hll_sketch_agg({user_expr}, {DISTINCT_SKETCH_BITS})"


def approx_sku_audience(actions: DataFrame) -> DataFrame:
    """Return each product's exact action count and approximate distinct visitor and buyer counts."""
    user_exprs = {"visitors": "user_id", "buyers": f"IF({IS_PURCHASE}, user_id, NULL)"}
    estimates = {
        name: f"hll_sketch_estimate({_user_sketch_expr(expr)})"
        for name, expr in user_exprs.items()
    }
    return aggregate(actions, SKU_KEYS, {"row_count": "count(*)"} | estimates)


def approx_rolling_active_users(
    actions: DataFrame, lookback_days: Sequence[int] = (1, 7, 32)
) -> DataFrame:
    """Estimate distinct users per category and active day over each rolling window in `lookback_days`.

    A single scan builds one sketch per category and day; each rolling window is the union of its daily sketches.
    """
    dated_df = project(
        actions, ["cate", "user_id"], {"action_date": "to_date(action_time)"}
    )
    daily_df = aggregate(
        dated_df,
        ["cate", "action_date"],
        {"row_count": "count(*)", "users": _user_sketch_expr()},
    )
    window_spec = "PARTITION BY cate ORDER BY unix_date(action_date) RANGE {} PRECEDING"
    estimates = {
        f"users_{days}d": f"hll_sketch_estimate(hll_union_agg(users) OVER ({window_spec.format(days - 1)}))"
        for days in lookback_days
    }
    return project(daily_df, ["cate", "action_date", "row_count"], estimates)


def approx_activity_quantiles(
    log: DataFrame, permilles: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Estimate quantiles of actions per user and per product, split by purchase status, to tune outlier thresholds."""
    entity_stats = project(
        compute_entity_stats(log),
        ["entity", "row_count"],
        {"has_purchase": "purchases > 0"},
    )
    return _approx_quantiles(
        entity_stats, ["entity", "has_purchase"], "row_count", permilles, accuracy=5_000
    )


def approx_purchase_gap_quantiles(
    actions: DataFrame, permilles: Sequence[int] = (250, 500, 750, 900, 990)
) -> DataFrame:
    """Estimate quantiles of days from a pair's first action of each interest type to its first purchase.

    Useful for choosing window lengths.
    """
    lead_times = {}
    for action_type in INTEREST_TYPES:
        lead_times |= lead_time(action_type, PURCHASE)
    gaps = aggregate(actions, PAIR_KEYS, lead_times).unpivot(
        [], list(lead_times), "gap_name", "gap_days"
    )
    return _approx_quantiles(
        gaps.filter("gap_days IS NOT NULL"),
        ["gap_name"],
        "gap_days",
        permilles,
        accuracy=1_000,
    )


def _approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    permilles: Sequence[int],
    accuracy: int,
) -> DataFrame:
    """Return one row per group and permille, holding an observed value with a rank error of at most n / accuracy."""
    fractions = ", ".join(f"{permille / 1000}D" for permille in permilles)
    aggs = {
        "population": "count(*)",
        "quantiles": f"approx_percentile({column}, array({fractions}), {accuracy})",
    }
    explode_expr = f"explode(map_from_arrays(array({', '.join(map(str, permilles))}), quantiles)) AS (permille, {column})"
    quantiles = aggregate(df, keys, aggs).selectExpr("*", explode_expr)
    return quantiles.selectExpr(*keys, "permille", "population", column)


def approx_heavy_hitters(log: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find users and products with at least `min_share` of the log's rows, in one pass that shuffles only sketches.

    The frequent-items sketch is sized to keep the count error below a quarter of the threshold (`min_share` times
    the total row count). Filtering at three quarters of the threshold therefore misses no heavy hitter and returns
    nothing below half of the threshold.
    """
    max_tracked = int(20 / min_share)
    top_k = int(2 / min_share)
    keyed_df = project(
        log,
        ENTITY_KEYS.values(),
        {"merge_group": f"spark_partition_id() % {MERGE_GROUPS}"},
    )
    sketches = {
        key: f"approx_top_k_accumulate({key}, {max_tracked})"
        for key in ENTITY_KEYS.values()
    }
    estimates = {
        key: f"approx_top_k_estimate(approx_top_k_combine({key}, {max_tracked}), {top_k})"
        for key in sketches
    }
    partial_df = aggregate(
        keyed_df,
        ["merge_group"],
        sketches | {"row_count": "count(*)", "whole_log": "true"},
    )
    merged_df = aggregate(
        partial_df, ["whole_log"], estimates | {"total_rows": "sum(row_count)"}
    )

    stack_args = ", ".join(f"'{entity}', {key}" for entity, key in ENTITY_KEYS.items())
    return (
        merged_df.selectExpr(
            f"stack({len(ENTITY_KEYS)}, {stack_args}) AS (entity, top)", "total_rows"
        )
        .selectExpr(
            "entity", "inline(top) AS (entity_id, estimated_rows)", "total_rows"
        )
        .filter(f"estimated_rows >= {0.75 * min_share}D * total_rows")
    )
