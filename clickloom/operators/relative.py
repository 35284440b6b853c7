"""Features that compare a pair's activity with its user's other products and its product's other visitors."""

from pyspark.sql import DataFrame

from clickloom.distributed.joins import join_lookup
from clickloom.distributed.scratch import materialize
from clickloom.functions.actions import (
    ACTION_COUNTS,
    PAIR_KEYS,
    SKU_KEYS,
    USER_KEYS,
    sum_over_action_types,
    expand_per_action_type,
)
from clickloom.functions.columns import (
    Expressions,
    aggregate,
    null_unless,
    project,
    unchanged,
)
from clickloom.functions.ratios import share, statistic_exprs
from clickloom.operators.counts import pair_counts, target_count_columns
from clickloom.operators.pairs import PairFeatures
from clickloom.settings import DEFAULTS, Settings


def _count_statistics(prefix: str) -> Expressions:
    aggs = {}
    for count_col in ACTION_COUNTS:
        aggs |= statistic_exprs(
            f"{prefix}_{count_col}", count_col, ("avg", "min", "max", "std")
        )
    return aggs


# Aggregates over pair counts. A pair with no actions of a given type counts as zero for that type.
AUDIENCE_STATISTICS = _count_statistics("product") | {"user_count": "count(*)"}
BREADTH_STATISTICS = _count_statistics("user")

# Aggregates over one row per user and brand, where `skus` is the distinct product count.
BRAND_STATISTICS = {
    "product_count": "sum(skus)",
    "brand_count": "count(*)",
    **statistic_exprs("sku_brand", "skus", ("mean", "max", "min", "std")),
}

# A pair's counts, their shares of the user's totals, and its rank. Requires columns from `with_user_totals_and_rank`.
ATTENTION_FEATURES = PairFeatures(
    per_pair=ACTION_COUNTS,
    columns=expand_per_action_type(
        "ui_action_{t}_ratio", share("action_{t}", "user_total_{t}")
    )
    | expand_per_action_type("ui_action_{t}", "action_{t}")
    | unchanged("ui_action_all", "ui_rank"),
)


def sku_audience_stats(actions: DataFrame) -> DataFrame:
    """Compute each product's visitor count and the mean, min, max and standard deviation of actions per visitor."""
    return aggregate(pair_counts(actions), SKU_KEYS, AUDIENCE_STATISTICS)


def brand_breadth(actions: DataFrame) -> DataFrame:
    """Compute each user's brand count and distinct products per brand. Users with no known brand are omitted."""
    branded_pairs = (
        actions.filter("brand IS NOT NULL").selectExpr(*PAIR_KEYS, "brand").distinct()
    )
    sku_counts = aggregate(branded_pairs, [*USER_KEYS, "brand"], {"skus": "count(*)"})
    return aggregate(sku_counts, USER_KEYS, BRAND_STATISTICS)


def user_breadth_stats(actions: DataFrame) -> DataFrame:
    """Compute user statistics of actions per product and products per brand. Users with no known brand are omitted."""
    return aggregate(pair_counts(actions), USER_KEYS, BREADTH_STATISTICS).join(
        brand_breadth(actions), "user_id"
    )


def with_user_totals_and_rank(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the pair's total action count, its user's totals and `ui_rank` to `pairs`, a subset of the pair `counts`.

    The rank is the number of the user's pairs whose total is at most this pair's. To limit skew, the window runs over
    a histogram of totals: a user with n actions has at most sqrt(2n) + 1 distinct totals, regardless of product count.
    """
    total_expr = {"ui_action_all": sum_over_action_types("action_{t}")}
    keys = [*USER_KEYS, *total_expr]
    aggs = {"pairs": "count(*)"} | expand_per_action_type(
        "action_{t}", "sum(action_{t})"
    )
    histogram = aggregate(project(counts, ["*"], total_expr), keys, aggs)
    window_prefix = "PARTITION BY user_id ORDER BY ui_action_all ROWS BETWEEN UNBOUNDED PRECEDING AND"
    window_exprs = {"ui_rank": f"sum(pairs) OVER ({window_prefix} CURRENT ROW)"}
    window_exprs |= expand_per_action_type(
        "user_total_{t}",
        f"sum(action_{{t}}) OVER ({window_prefix} UNBOUNDED FOLLOWING)",
    )
    return join_lookup(
        project(pairs, ["*"], total_expr), project(histogram, keys, window_exprs), keys
    )


def pair_share_and_rank(actions: DataFrame) -> DataFrame:
    """Compute each pair's counts, their shares of the user's totals, and its ascending rank among the user's pairs."""
    return shares_and_ranks(pair_counts(actions))


def shares_and_ranks(counts: DataFrame) -> DataFrame:
    """Compute `pair_share_and_rank` from precomputed `pair_counts`."""
    return project(
        with_user_totals_and_rank(counts, counts), PAIR_KEYS, ATTENTION_FEATURES.columns
    )


def sku_deviation_features(settings: Settings = DEFAULTS) -> PairFeatures:
    """Define a pair's target-category counts minus the product's mean per visitor; null outside the category."""
    deviations = expand_per_action_type(
        "ui_action_{t}_normal_product", "target_{t} - sku_mean_{t}"
    )
    return PairFeatures(
        per_pair=ACTION_COUNTS | target_count_columns(settings),
        per_sku=expand_per_action_type("sku_mean_{t}", "sum(action_{t}) / count(*)"),
        columns=null_unless("in_target", deviations),
    )


def user_deviation_features(settings: Settings = DEFAULTS) -> PairFeatures:
    """Define differences and ratios between a pair's target-category counts and the user's mean per product.

    The mean covers all categories. Features are null outside the target category and for users with no
    `user_breadth_stats` baseline.
    """
    differences = expand_per_action_type(
        "ui_action_{t}_normal_user", "target_{t} - user_mean_{t}"
    )
    ratios = expand_per_action_type(
        "ui_action_{t}_normal_ratio_user", share("target_{t}", "user_mean_{t}")
    )
    return PairFeatures(
        per_pair=ACTION_COUNTS
        | target_count_columns(settings)
        | {"branded": "max(brand IS NOT NULL)"},
        per_user=expand_per_action_type("user_mean_{t}", "sum(action_{t}) / count(*)")
        | {"user_branded": "max(branded)"},
        columns=null_unless("in_target AND user_branded", differences | ratios),
    )


def pair_vs_sku_mean(actions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the deviation of each target-category pair's counts from the product's mean per visitor."""
    return _compute_target_pair_features(sku_deviation_features(settings), actions)


def pair_vs_user_mean(actions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compare each target-category pair's counts with the user's mean per product."""
    return _compute_target_pair_features(user_deviation_features(settings), actions)


def _compute_target_pair_features(
    features: PairFeatures, actions: DataFrame
) -> DataFrame:
    # Materialize once: pairs and baselines need different measures, so each would otherwise scan and shuffle actions.
    measures = materialize(features.measure(actions))
    return features.finish(measures, measures.filter("in_target"))
