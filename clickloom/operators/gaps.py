"""Funnel timing features: days between showing interest in a product and buying it or adding it to the cart."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from clickloom.functions.actions import ACTION_NAMES, CART_ADD, INTEREST_TYPES, PURCHASE
from clickloom.functions.columns import Expressions
from clickloom.functions.ratios import statistic_exprs
from clickloom.functions.times import days_between
from clickloom.operators.pairs import PairFeatures
from clickloom.settings import DEFAULTS, Settings


def lead_time(interest_type: int, anchor_type: int) -> Expressions:
    """Build the aggregate for days from a pair's first `interest_type` action to its first `anchor_type` action."""
    return _gap_agg("min", interest_type, anchor_type)


def trail_time(interest_type: int, anchor_type: int) -> Expressions:
    """Build the aggregate for days from a pair's last `anchor_type` action to its last `interest_type` action."""
    return _gap_agg("max", anchor_type, interest_type)


def _gap_agg(agg_func: str, from_type: int, to_type: int) -> Expressions:
    """Build the aggregate for days between two action types; null if either is missing or they are out of order."""
    start, end = (
        f"{agg_func}(IF(action_type = {t}, action_time, NULL))"
        for t in (from_type, to_type)
    )
    name = f"{ACTION_NAMES[from_type]}_to_{ACTION_NAMES[to_type]}"
    return {name: f"IF({start} <= {end}, {days_between(start, end)}, NULL)"}


def gap_features(
    anchor_type: int, user_statistics: Sequence[str], settings: Settings = DEFAULTS
) -> PairFeatures:
    """Define lead and trail times around the `anchor_type` action, with statistics of each over the user's pairs.

    Statistics ignore null gaps. Nulls are filled with `settings.missing` after aggregation.
    """
    gap_aggs, user_aggs = {}, {}
    for interest_type in INTEREST_TYPES:
        if interest_type != anchor_type:
            gap_aggs |= lead_time(interest_type, anchor_type) | trail_time(
                interest_type, anchor_type
            )
    for statistic in user_statistics:
        for gap_col in gap_aggs:
            user_aggs |= statistic_exprs(gap_col, gap_col, [statistic])
    filled_exprs = {
        name: f"coalesce({name}, {settings.missing}D)" for name in gap_aggs | user_aggs
    }
    return PairFeatures(gap_aggs, user_aggs, columns=filled_exprs)


def purchase_gap_features(settings: Settings = DEFAULTS) -> PairFeatures:
    return gap_features(PURCHASE, ["mean"], settings)


def cart_gap_features(settings: Settings = DEFAULTS) -> PairFeatures:
    return gap_features(CART_ADD, ["mean", "std", "min", "max"], settings)


def purchase_gaps(actions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute per-pair days from first interest to purchase and from purchase to last interest, with user means."""
    return purchase_gap_features(settings).compute(actions)


def cart_gaps(actions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute per-pair days from first interest to cart add and from cart add to last interest, with user stats."""
    return cart_gap_features(settings).compute(actions)
