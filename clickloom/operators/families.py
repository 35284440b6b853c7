"""Registry of the feature families that need only a window's cleaned actions, keyed by name with a common signature."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from clickloom.functions.actions import PAIR_KEYS, SKU_KEYS, USER_KEYS
from clickloom.operators import counts, decay, gaps, recency, relative, rhythm
from clickloom.settings import Settings
from clickloom.windows import DateWindow

FeatureFamily = Callable[[DataFrame, DateWindow, Settings], DataFrame]


def _make_decayed_family(keys: Sequence[str]) -> FeatureFamily:
    def compute_decayed_counts(
        actions: DataFrame, window: DateWindow, settings: Settings
    ) -> DataFrame:
        bounds = [window.end - timedelta(days) for days in settings.decay_span]
        span = DateWindow(*bounds) if bounds else window
        return decay.decayed_counts(
            decay.decayed_events(actions, window, settings), keys, span
        )

    return compute_decayed_counts


FAMILIES: dict[str, FeatureFamily] = {
    "pair_counts": lambda actions, window, settings: counts.pair_counts(actions),
    "user_funnel": lambda actions, window, settings: counts.user_funnel(actions),
    "user_category_funnel": lambda actions, window, settings: counts.user_category_funnel(
        actions, settings
    ),
    "sku_action_mix": lambda actions, window, settings: counts.sku_action_mix(actions),
    "sku_conversion": lambda actions, window, settings: counts.sku_conversion(
        actions, settings
    ),
    "click_model_mix": lambda actions, window, settings: counts.click_model_mix(
        actions, settings
    ),
    "repeat_purchases": lambda actions, window, settings: counts.repeat_purchases(
        actions, settings
    ),
    "user_hour_profile": lambda actions, window, settings: rhythm.user_hour_profile(
        actions
    ),
    "user_weekday_profile": lambda actions, window, settings: rhythm.user_weekday_profile(
        actions
    ),
    "active_days": rhythm.active_days,
    "user_peak_days": rhythm.user_peak_days,
    "sku_peak_day": rhythm.sku_peak_day,
    "decayed_events": decay.decayed_events,
    "pair_decayed_counts": _make_decayed_family(PAIR_KEYS),
    "user_decayed_counts": _make_decayed_family(USER_KEYS),
    "sku_decayed_counts": _make_decayed_family(SKU_KEYS),
    "recency": lambda actions, window, settings: recency.recency(actions, window),
    "newcomer_flags": recency.newcomer_flags,
    "purchase_time_stats": lambda actions, window, settings: recency.purchase_time_stats(
        actions, window
    ),
    "sku_audience_stats": lambda actions, window, settings: relative.sku_audience_stats(
        actions
    ),
    "user_breadth_stats": lambda actions, window, settings: relative.user_breadth_stats(
        actions
    ),
    "pair_vs_sku_mean": lambda actions, window, settings: relative.pair_vs_sku_mean(
        actions, settings
    ),
    "pair_vs_user_mean": lambda actions, window, settings: relative.pair_vs_user_mean(
        actions, settings
    ),
    "pair_share_and_rank": lambda actions, window, settings: relative.pair_share_and_rank(
        actions
    ),
    "purchase_gaps": lambda actions, window, settings: gaps.purchase_gaps(
        actions, settings
    ),
    "cart_gaps": lambda actions, window, settings: gaps.cart_gaps(actions, settings),
}
