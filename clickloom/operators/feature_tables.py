"""Wide feature tables, one per grain: 118 user features, 54 product features and 131 user-product pair features.

They are built from three reduced views of the log: `pair_measures`, `rhythm.hourly_activity`, and the purchases. A
feature family with no row for a key, such as purchase times for a user who bought nothing, produces nulls.
"""

from datetime import date
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame

from clickloom.distributed.joins import join_lookup, broadcast_if_small, narrowed
from clickloom.functions.actions import (
    PAIR_KEYS,
    SKU_KEYS,
    USER_KEYS,
    expand_per_action_type,
)
from clickloom.functions.columns import (
    Expressions,
    aggregate,
    null_unless,
    project,
    unchanged,
)
from clickloom.operators import (
    counts,
    decay,
    gaps,
    products,
    profiles,
    recency,
    relative,
    rhythm,
)
from clickloom.operators.pairs import PairFeatures
from clickloom.settings import DEFAULTS, Settings
from clickloom.windows import DateWindow

# Shares and rates are computed from these totals in a separate projection. Computing them in the aggregation would
# make its generated code too large for the JVM to compile.
_COUNT, _TARGET_COUNT = "action_{t}", "target_{t}"
_TOTALS = expand_per_action_type(_COUNT, f"sum({_COUNT})") | expand_per_action_type(
    _TARGET_COUNT, f"sum(IF(in_target, {_TARGET_COUNT}, NULL))"
)


class Feature(NamedTuple):
    """Metadata for a training set column: its name, grain (`user`, `sku` or `pair`) and feature family."""

    name: str
    grain: str
    family: str


def feature_catalog(settings: Settings = DEFAULTS) -> list[Feature]:
    """List all features in the column order of the training and scoring sets. Names do not depend on the window."""
    window = DateWindow.ending(date.max, 1)
    families_by_grain = {
        "user": _user_families(window, settings),
        "sku": _sku_families(settings),
        "pair": {
            family: features.columns
            for family, features in _pair_families(window, settings).items()
        },
    }
    return [
        Feature(name, grain, family)
        for grain, families in families_by_grain.items()
        for family, columns in families.items()
        for name in columns
    ]


def pair_measures(
    actions: DataFrame,
    purchases: DataFrame,
    window: DateWindow,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate a window's `actions` to one row per pair, with the measures needed by the three feature tables.

    The actions are shuffled before aggregation because they are much narrower than their partial aggregates. Range
    partitioning by pair spreads a skewed user, such as a reseller, across partitions but co-locates other users' pairs,
    so partial aggregation reduces the data shuffled for per-user totals.
    """
    # Put the columns that are constant within a pair first, so they compress as one contiguous run.
    reordered = actions.select(
        sorted(
            actions.columns,
            key=lambda column: column not in (*PAIR_KEYS, "cate", "brand"),
        )
    )
    measures = _combined_pair_features(window, settings).measure(
        reordered.repartitionByRange(*PAIR_KEYS)
    )
    repeat_counts = broadcast_if_small(
        counts.repeat_purchases(purchases.filter(window.holds()), settings)
    )
    return measures.join(repeat_counts, list(PAIR_KEYS), "left")


def pair_features(
    measures: DataFrame, window: DateWindow, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build one feature row per active pair. `measures` is read four times and should be materialized."""
    return _combined_pair_features(window, settings).finish(
        measures, relative.with_user_totals_and_rank(measures, measures)
    )


def candidate_features(
    measures: DataFrame,
    users: DataFrame,
    skus: DataFrame,
    window: DateWindow,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return user, product and pair features for pairs whose product is in `skus`, keeping `label` if present.

    Only these pairs are shuffled, three times: first for the rank join, while the rows are narrowest, then once for
    all product-level columns and once for all user-level columns.
    """
    features = _combined_pair_features(window, settings)
    candidates = narrowed(measures, skus, "sku_id")
    df = relative.with_user_totals_and_rank(candidates, measures)
    df = join_lookup(
        df,
        aggregate(candidates, SKU_KEYS, features.per_sku).join(skus, "sku_id"),
        SKU_KEYS,
        "inner",
    )
    df = join_lookup(
        df,
        aggregate(measures, USER_KEYS, features.per_user).join(users, "user_id"),
        USER_KEYS,
        "inner",
    )
    label_expr = unchanged("label") if "label" in measures.columns else {}
    return project(
        df,
        [*PAIR_KEYS, *users.columns[1:], *skus.columns[1:]],
        features.columns | label_expr,
    )


def user_features(
    activity: DataFrame,
    measures: DataFrame,
    purchases: DataFrame,
    accounts: DataFrame,
    window: DateWindow,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build one feature row per active user, including users without an account."""
    families = _user_families(window, settings)
    df = aggregate(
        measures, USER_KEYS, _TOTALS | families["decay"] | families["breadth"]
    )
    # Each join input has one row per user, and all except the profiles are already partitioned by user.
    for family_df in (
        aggregate(activity, USER_KEYS, families["hours"] | families["weekdays"]),
        recency.purchase_time_stats(purchases.filter(window.holds()), window),
        relative.brand_breadth(activity),
        rhythm.peak_days(activity, USER_KEYS, window, settings, "volume"),
        profiles.user_profile(accounts, window.end),
    ):
        df = df.join(family_df, "user_id", "left")
    breadth = null_unless("brand_count IS NOT NULL", unchanged(*families["breadth"]))
    return project(
        df,
        USER_KEYS,
        _ordered_feature_columns(families)
        | families["funnel"]
        | families["category_funnel"]
        | breadth,
    )


def sku_features(
    activity: DataFrame,
    measures: DataFrame,
    purchases: DataFrame,
    catalog: DataFrame,
    reviews: DataFrame,
    window: DateWindow,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build one feature row per catalog product, active or not. Brand sales include `purchases` outside the window."""
    families = _sku_families(settings)
    activity, measures = (
        narrowed(input_df, catalog, "sku_id") for input_df in (activity, measures)
    )
    df = products.sku_brand_sales(purchases, catalog.distinct(), settings)
    for family_df in (
        aggregate(
            measures, SKU_KEYS, _TOTALS | families["decay"] | families["audience"]
        ),
        rhythm.peak_days(activity, SKU_KEYS, window, settings, "volume"),
        products.latest_reviews(reviews, window.end, settings),
    ):
        df = df.join(family_df, "sku_id", "left")
    return project(
        df,
        SKU_KEYS,
        _ordered_feature_columns(families)
        | families["action_mix"]
        | families["conversion"],
    )


def _ordered_feature_columns(families: dict[str, Expressions]) -> Expressions:
    return unchanged(*reduce(or_, families.values()))


def _user_families(window: DateWindow, settings: Settings) -> dict[str, Expressions]:
    return {
        "profile": profiles.profile_columns(window.end),
        "funnel": counts.user_funnel_columns(_COUNT),
        "category_funnel": counts.user_funnel_columns(_TARGET_COUNT, "_cate"),
        "hours": rhythm.hour_shares("volume"),
        "weekdays": rhythm.weekday_shares("volume"),
        "decay": decay.decayed_total_columns(USER_KEYS),
        "purchase_times": recency.purchase_time_columns(window),
        "breadth": relative.BREADTH_STATISTICS,
        "brands": relative.BRAND_STATISTICS,
        "peaks": rhythm.peak_columns(USER_KEYS, settings),
    }


def _sku_families(settings: Settings) -> dict[str, Expressions]:
    return {
        "action_mix": counts.sku_mix_columns(_COUNT),
        "conversion": counts.sku_conversion_columns(_TARGET_COUNT),
        "decay": decay.decayed_total_columns(SKU_KEYS),
        "audience": relative.AUDIENCE_STATISTICS,
        "peaks": rhythm.peak_columns(SKU_KEYS, settings),
        "brand_sales": unchanged("brand_sales"),
        "reviews": unchanged(*products.REVIEW_MEASURES),
    }


def _combined_pair_features(window: DateWindow, settings: Settings) -> PairFeatures:
    return reduce(or_, _pair_families(window, settings).values())


def _pair_families(window: DateWindow, settings: Settings) -> dict[str, PairFeatures]:
    return {
        "attention": relative.ATTENTION_FEATURES,
        "click_mix": counts.click_mix_features(settings),
        "repeats": PairFeatures(columns=unchanged("repeat_buynum")),
        "active_days": rhythm.active_day_features(window, settings),
        "decay": decay.decayed_features(window, settings),
        "recency": recency.recency_features(window),
        "newcomers": recency.newcomer_features(window, settings),
        "sku_deviation": relative.sku_deviation_features(settings),
        "user_deviation": relative.user_deviation_features(settings),
        "purchase_gaps": gaps.purchase_gap_features(settings),
        "cart_gaps": gaps.cart_gap_features(settings),
    }
