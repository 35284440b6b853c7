"""Recency and tenure features: time since the last or first action."""

from pyspark.sql import DataFrame

from clickloom.functions.actions import (
    CART_ADD,
    CART_REMOVE,
    IS_PURCHASE,
    PAIR_KEYS,
    PURCHASE,
    USER_KEYS,
    count_where,
)
from clickloom.functions.columns import Expressions, aggregate, null_unless, project
from clickloom.operators.pairs import PairFeatures
from clickloom.operators.products import filter_to_catalog
from clickloom.settings import DEFAULTS, Settings
from clickloom.windows import DateWindow


def recency_features(window: DateWindow) -> PairFeatures:
    """Define features for the fractional days since the last action of the pair, its user and its product."""
    return PairFeatures(
        per_pair={"last_time": "max(action_time)"},
        per_user={"user_last_time": "max(last_time)"},
        per_sku={"sku_last_time": "max(last_time)"},
        columns={
            "days_togo": window.age("last_time"),
            "days_togo_user": window.age("user_last_time"),
            "days_togo_product": window.age("sku_last_time"),
        },
    )


def recency(actions: DataFrame, window: DateWindow) -> DataFrame:
    """Compute, for each pair, the days from the last pair, user and product action to the window end."""
    return recency_features(window).compute(actions)


def newcomer_features(
    window: DateWindow, settings: Settings = DEFAULTS
) -> PairFeatures:
    """Define flags per lookback period: 1 if it contains the pair's or user's first action in `window`, else null."""
    flags = {}
    for flag, tenure_col in (("new_ui", "tenure"), ("new_user", "user_tenure")):
        for days in range(1, settings.newcomer_days + 1):
            flags |= null_unless(
                f"{tenure_col} <= {days}",
                {flag if days == 1 else f"{flag}_{days}_days_before": "1"},
            )
    return PairFeatures(
        per_pair={"tenure": window.calendar_age("min(action_time)")},
        per_user={"user_tenure": "max(tenure)"},
        columns=flags,
    )


def newcomer_flags(
    actions: DataFrame, window: DateWindow, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the new-pair and new-user flags for pairs first seen within the longest lookback period."""
    features = newcomer_features(window, settings)
    measures = features.measure(actions)
    return features.finish(
        measures, measures.filter(f"tenure <= {settings.newcomer_days}")
    )


def purchase_time_columns(window: DateWindow) -> Expressions:
    """Build aggregates of purchase day offsets from the window end (at most -1); null if there are no purchases.

    `var_time` is the sample standard deviation of the offsets.
    """
    offset = f"IF({IS_PURCHASE}, -{window.calendar_age()}, NULL)"
    return {
        "aver_time": f"avg({offset})",
        # Merging partial aggregates adds floating-point error; the sign factor forces 0 when all offsets are equal.
        "var_time": f"stddev_samp({offset}) * sign(max({offset}) - min({offset}))",
        "min_time": f"min({offset})",
        "max_time": f"max({offset})",
    }


def purchase_time_stats(actions: DataFrame, window: DateWindow) -> DataFrame:
    """Compute the mean, standard deviation, min and max of each buyer's purchase day offsets from the window end."""
    return aggregate(
        actions.filter(IS_PURCHASE), USER_KEYS, purchase_time_columns(window)
    )


def open_carts(actions: DataFrame, catalog: DataFrame, window: DateWindow) -> DataFrame:
    """Return the catalog pairs with no cart removal or purchase at or after their latest cart add."""
    is_cart_add = f"action_type = {CART_ADD}"
    carts = aggregate(
        actions.filter(f"action_type IN ({CART_ADD}, {CART_REMOVE}, {PURCHASE})"),
        PAIR_KEYS,
        {
            "cart_adds": count_where(is_cart_add),
            "last_cart_time": f"max(IF({is_cart_add}, action_time, NULL))",
            "last_emptied": f"max(IF({is_cart_add}, NULL, action_time))",
        },
    )
    pending = filter_to_catalog(
        carts.filter("last_emptied IS NULL OR last_emptied < last_cart_time"), catalog
    )
    return project(
        pending,
        [*PAIR_KEYS, "cart_adds", "last_cart_time"],
        {"days_in_cart": window.age("last_cart_time")},
    )
