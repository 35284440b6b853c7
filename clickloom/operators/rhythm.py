"""Temporal activity features: hour-of-day and day-of-week distributions, active days and peak days."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from clickloom.functions.actions import (
    PAIR_KEYS,
    SKU_KEYS,
    USER_KEYS,
    count_where,
    in_target,
)
from clickloom.functions.columns import (
    Expressions,
    aggregate,
    null_unless,
    project,
    unchanged,
)
from clickloom.functions.times import time_slot
from clickloom.operators.pairs import PairFeatures
from clickloom.settings import DEFAULTS, Settings
from clickloom.windows import DateWindow

_WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
_DAYS_PER_WORD = 64
_PEAKS = {USER_KEYS: ("user_first_peak", "user_second_peak"), SKU_KEYS: ("sku_peak",)}


def _conditional_share_expr(condition: str, weight_expr: str) -> str:
    if weight_expr == "1":
        return f"{count_where(condition)} / count(*)"
    return f"sum(IF({condition}, {weight_expr}, 0)) / sum({weight_expr})"


def hour_shares(weight_expr: str = "1") -> Expressions:
    """Build aggregates for the share of actions in each hour of the day. Each row counts as `weight_expr` actions."""
    return {
        f"hour_{hour:02d}_ratio": _conditional_share_expr(
            f"hour(action_time) = {hour}", weight_expr
        )
        for hour in range(24)
    }


def weekday_shares(weight_expr: str = "1") -> Expressions:
    """Build aggregates for the weighted share of actions on each day of the week, on weekdays and on weekends."""
    conditions = {
        f"weekday_{day}_ratio": f"= {index}" for index, day in enumerate(_WEEKDAYS)
    }
    conditions |= {"weekday_ratio": "< 5", "weekend_ratio": ">= 5"}
    return {
        name: _conditional_share_expr(f"weekday(action_time) {cond}", weight_expr)
        for name, cond in conditions.items()
    }


HOUR_SHARES = hour_shares()
WEEKDAY_SHARES = weekday_shares()


def hourly_activity(actions: DataFrame) -> DataFrame:
    """Aggregate actions by pair, brand and hour into a count (`volume`) and the earliest `action_time`."""
    slotted_df = project(actions, ["*"], {"slot": time_slot("action_time", 60)})
    aggs = {"action_time": "min(action_time)", "volume": "count(*)"}
    return aggregate(slotted_df, [*PAIR_KEYS, "brand", "slot"], aggs).drop("slot")


def user_hour_profile(actions: DataFrame) -> DataFrame:
    """Compute the share of each user's actions in each hour of the day."""
    return aggregate(actions, USER_KEYS, HOUR_SHARES)


def user_weekday_profile(actions: DataFrame) -> DataFrame:
    """Compute the share of each user's actions on each day of the week, on weekdays and on weekends."""
    return aggregate(actions, USER_KEYS, WEEKDAY_SHARES)


def _day_bitmap_aggs(window: DateWindow, condition: str = "true") -> Expressions:
    """Build bitmap aggregates with one bit per day of the window, set if an action that day meets `condition`."""
    day_index = f"({window.calendar_age()} - 1)"
    bit_mask = f"shiftleft(1L, {day_index} % {_DAYS_PER_WORD})"
    return {
        f"days_{word}": f"bit_or(IF({day_index} div {_DAYS_PER_WORD} = {word} AND {condition}, {bit_mask}, 0L))"
        for word in range((window.days - 1) // _DAYS_PER_WORD + 1)
    }


def active_day_features(
    window: DateWindow, settings: Settings = DEFAULTS
) -> PairFeatures:
    """Define distinct active-day counts per pair, per user, and per user in the target category.

    All three are null if the user has no activity in the target category. Days are stored as bitmaps and merged
    with `bit_or`, so the three exact distinct counts need no extra shuffle.
    """
    bitmaps = _day_bitmap_aggs(window)
    target_bitmaps = {
        f"target_{name}": expr
        for name, expr in _day_bitmap_aggs(window, in_target(settings)).items()
    }

    def count_bits(template: str) -> str:
        return " + ".join(
            f"bigint(bit_count({template.format(name)}))" for name in bitmaps
        )

    user_aggs = {
        "user_active_days": count_bits("bit_or({})"),
        "user_cate_active_days": count_bits("bit_or(target_{})"),
    }
    columns = {"ui_active_days": count_bits("{}")} | unchanged(*user_aggs)
    return PairFeatures(
        bitmaps | target_bitmaps,
        user_aggs,
        columns=null_unless("user_cate_active_days > 0", columns),
    )


def active_days(
    actions: DataFrame, window: DateWindow, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count active days for users active in the target category, with one row per pair and logged category."""
    bitmaps = _day_bitmap_aggs(window)
    # Grouping by category lets us derive the target bitmaps, so output rows and user totals share one aggregation.
    target_bitmaps = {
        f"target_{name}": f"IF({in_target(settings)}, {name}, 0L)" for name in bitmaps
    }
    measures = project(
        aggregate(actions, [*PAIR_KEYS, "cate"], bitmaps), ["*"], target_bitmaps
    )
    return (
        active_day_features(window, settings)
        .finish(measures)
        .filter("user_cate_active_days > 0")
    )


def peak_columns(keys: Sequence[str], settings: Settings = DEFAULTS) -> Expressions:
    """Build aggregates that extract each peak day's age and action count from a user's or product's ranked days."""
    return {
        f"{prefix}_{suffix}": f"coalesce(max(IF(place = {rank}, {value_col}, NULL)), {settings.missing})"
        for rank, prefix in enumerate(_PEAKS[tuple(keys)], start=1)
        for suffix, value_col in (("time", "age"), ("action", "volume"))
    }


def user_peak_days(
    actions: DataFrame, window: DateWindow, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the age and action count of each user's two busiest days, using `settings.missing` if no second exists."""
    return peak_days(actions, USER_KEYS, window, settings)


def sku_peak_day(
    actions: DataFrame, window: DateWindow, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the age and action count of each product's busiest day."""
    return peak_days(actions, SKU_KEYS, window, settings)


def peak_days(
    actions: DataFrame,
    keys: Sequence[str],
    window: DateWindow,
    settings: Settings = DEFAULTS,
    weight_expr: str = "1",
) -> DataFrame:
    """Compute `peak_columns` per user or product. Each input row counts as `weight_expr` actions.

    Actions are aggregated by day before ranking, so each key has at most one row per day. Ties go to the earlier day.
    """
    weighted_df = project(
        actions, keys, {"age": window.calendar_age(), "volume": weight_expr}
    )
    daily_counts = aggregate(weighted_df, [*keys, "age"], {"volume": "sum(volume)"})
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY volume DESC, age DESC)"
    return aggregate(
        project(daily_counts, ["*"], {"place": rank_expr}),
        keys,
        peak_columns(keys, settings),
    )
