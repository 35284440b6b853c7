"""Time-decayed activity features, which weight recent actions more heavily than old ones."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from clickloom.functions.actions import (
    PAIR_KEYS,
    SKU_KEYS,
    USER_KEYS,
    expand_per_action_type,
)
from clickloom.functions.columns import Expressions, aggregate, project, unchanged
from clickloom.functions.times import decay_weight
from clickloom.operators.pairs import PairFeatures
from clickloom.settings import DEFAULTS, Settings
from clickloom.windows import DateWindow

_SUM_NAMES = {
    PAIR_KEYS: "ui_decayed_{t}",
    USER_KEYS: "user_decayed_{t}",
    SKU_KEYS: "product_decayed_{t}",
}


def _type_weight_expr(age_expr: str, settings: Settings) -> str:
    return (
        f"IF(action_type = {{t}}, {decay_weight(age_expr, settings.daily_decay)}, 0D)"
    )


def decayed_events(
    actions: DataFrame, window: DateWindow, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each action's age at the window's end (`days_togo`) and its decay weight in its type's `action_<t>` column."""
    with_age = project(actions, ["*"], {"days_togo": window.age()})
    weight_exprs = expand_per_action_type(
        "action_{t}", _type_weight_expr("days_togo", settings)
    )
    return project(with_age, [*PAIR_KEYS, "action_time", "days_togo"], weight_exprs)


def decayed_counts(
    events: DataFrame, keys: Sequence[str], span: DateWindow
) -> DataFrame:
    """Sum `decayed_events` within `span` per pair, user or product. Weights keep their original reference date."""
    return aggregate(
        events.filter(span.holds()),
        keys,
        expand_per_action_type(_SUM_NAMES[tuple(keys)], "sum(action_{t})"),
    )


def decayed_features(window: DateWindow, settings: Settings = DEFAULTS) -> PairFeatures:
    """Define a pair's decayed counts over the whole window."""
    sum_aggs = expand_per_action_type(
        _SUM_NAMES[PAIR_KEYS], f"sum({_type_weight_expr(window.age(), settings)})"
    )
    return PairFeatures(sum_aggs, columns=unchanged(*sum_aggs))


def decayed_total_columns(keys: Sequence[str]) -> Expressions:
    """Build aggregates that roll up pair-level decayed counts to the grain of `keys`."""
    return expand_per_action_type(
        _SUM_NAMES[tuple(keys)], f"sum({_SUM_NAMES[PAIR_KEYS]})"
    )


def multi_horizon_decayed_counts(
    actions: DataFrame,
    window: DateWindow,
    horizons: Iterable[int],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute decayed counts per pair and lookback horizon, given in days before the window's end.

    Each action is aggregated once, under the shortest horizon that contains it. Only these partial sums, not the
    actions, are then exploded across the longer horizons.
    """
    horizons = sorted(set(horizons))
    horizon_cases = " ".join(
        f"WHEN {DateWindow.ending(window.end, days).holds()} THEN {days}"
        for days in horizons
    )
    recent_actions = actions.filter(DateWindow.ending(window.end, horizons[-1]).holds())
    partial_sums = aggregate(
        project(recent_actions, ["*"], {"shortest": f"CASE {horizon_cases} END"}),
        [*PAIR_KEYS, "shortest"],
        decayed_features(window, settings).per_pair,
    )
    exploded = project(
        partial_sums,
        ["*"],
        {"horizon_days": f"explode(array({', '.join(map(str, horizons))}))"},
    )
    return aggregate(
        exploded.filter("horizon_days >= shortest"),
        [*PAIR_KEYS, "horizon_days"],
        decayed_total_columns(PAIR_KEYS),
    )
