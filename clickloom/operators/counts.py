"""Counts, shares and conversion rates of the six action types.

The `*_columns` functions return aggregate expressions. Their `count_template` argument is a SQL template for the number
of actions of type `{t}`, so one definition works on both a table of actions and a table of pair counts.
"""

from pyspark.sql import DataFrame

from clickloom.functions.actions import (
    ACTION_COUNTS,
    CLICK,
    IS_PURCHASE,
    PAIR_KEYS,
    SKU_KEYS,
    USER_KEYS,
    count_where,
    in_target,
    expand_per_action_type,
    action_count_template,
)
from clickloom.functions.columns import Expressions, aggregate, null_unless
from clickloom.functions.ratios import action_mix, conversion_exprs
from clickloom.operators.pairs import PairFeatures
from clickloom.settings import DEFAULTS, Settings
from clickloom.sources.shop import ACTION_COLUMNS


def pair_counts(actions: DataFrame) -> DataFrame:
    """Count each user-product pair's actions by type, as `action_1` to `action_6`."""
    return aggregate(actions, PAIR_KEYS, ACTION_COUNTS)


def target_count_columns(settings: Settings = DEFAULTS) -> Expressions:
    """Build the target-category counts `target_1` to `target_6`, and an `in_target` flag for any action there."""
    return expand_per_action_type(
        "target_{t}", action_count_template(in_target(settings))
    ) | {"in_target": f"max({in_target(settings)})"}


def user_funnel_columns(count_template: str, suffix: str = "") -> Expressions:
    """Build aggregates for a user's action counts, their total and shares, and four conversion rates."""
    return action_mix("user_action_{t}" + suffix, count_template) | conversion_exprs(
        "user_o2{step}" + suffix, count_template
    )


def user_funnel(actions: DataFrame) -> DataFrame:
    """Compute each user's action counts and shares, and purchases per browse, cart add, favourite and click."""
    return aggregate(actions, USER_KEYS, user_funnel_columns(action_count_template()))


def user_category_funnel(
    actions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the funnel within the target category, for users active in that category."""
    return aggregate(
        actions.filter(in_target(settings)),
        USER_KEYS,
        user_funnel_columns(action_count_template(), "_cate"),
    )


def sku_mix_columns(count_template: str) -> Expressions:
    """Build aggregates for a product's action counts, their total and their shares."""
    return action_mix("product_action_{t}", count_template)


def sku_action_mix(actions: DataFrame) -> DataFrame:
    """Compute each product's action counts and shares by action type."""
    return aggregate(actions, SKU_KEYS, sku_mix_columns(action_count_template()))


def sku_conversion_columns(count_template: str) -> Expressions:
    """Build aggregates for a product's four conversion rates."""
    return conversion_exprs("product_o2{step}", count_template)


def sku_conversion(actions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute purchases per funnel step for each target-category product. Rates count actions and can exceed 1."""
    return aggregate(
        actions.filter(in_target(settings)),
        SKU_KEYS,
        sku_conversion_columns(action_count_template()),
    )


def click_mix_features(settings: Settings = DEFAULTS) -> PairFeatures:
    """Define a pair's click shares by page module. All columns are null for a pair without clicks."""
    is_click = f"action_type = {CLICK}"
    module_counts = {
        f"clicks_{m}": count_where(f"{is_click} AND model_id = {m}")
        for m in settings.click_modules
    }
    module_shares = {
        f"modelid_{m}": f"clicks_{m} / clicks" for m in settings.click_modules
    }
    other_and_total = {
        "modelid_other": f"(clicks - {' - '.join(module_counts)}) / clicks",
        "modelid_all": "clicks",
    }
    return PairFeatures(
        module_counts | {"clicks": count_where(is_click)},
        columns=null_unless("clicks > 0", module_shares | other_and_total),
    )


def click_model_mix(actions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute click shares by main page module for each pair with a click. Unknown modules count as other."""
    return click_mix_features(settings).compute(
        actions.filter(f"action_type = {CLICK}")
    )


def distinct_target_purchases(
    actions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the deduplicated purchases in the target category."""
    return (
        actions.filter(f"{IS_PURCHASE} AND {in_target(settings)}")
        .selectExpr(*ACTION_COLUMNS)
        .distinct()
    )


def count_repeat_purchases(
    purchases: DataFrame, extra_aggs: Expressions | None = None
) -> DataFrame:
    """Return `repeat_buynum` (purchases after the first) and any `extra_aggs` per pair with several distinct `purchases`."""
    return aggregate(
        purchases, PAIR_KEYS, {"repeat_buynum": "count(*) - 1"} | (extra_aggs or {})
    ).filter("repeat_buynum > 0")


def repeat_purchases(actions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count repeat purchases for each pair in which the user bought the same target-category product more than once."""
    return count_repeat_purchases(distinct_target_purchases(actions, settings))
