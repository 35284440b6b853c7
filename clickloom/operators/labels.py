"""Purchase labels and candidate pair generation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from clickloom.distributed.joins import join_lookup
from clickloom.functions.actions import (
    IS_PURCHASE,
    PAIR_KEYS,
    SKU_KEYS,
    USER_KEYS,
    count_where,
)
from clickloom.functions.columns import aggregate, project
from clickloom.functions.ratios import share
from clickloom.operators.cleaning import clean_window
from clickloom.operators.products import filter_to_catalog
from clickloom.settings import DEFAULTS, Settings
from clickloom.windows import DateWindow

# Mutually exclusive categories for whether a purchased pair, its user or its product appears in the feature window.
_COVERAGE_CONDITIONS = {
    "pair_seen": "pair_seen IS TRUE",
    "both_seen": "pair_seen IS NULL AND user_seen AND sku_seen",
    "user_seen": "user_seen AND sku_seen IS NULL",
    "sku_seen": "sku_seen AND user_seen IS NULL",
    "none_seen": "user_seen IS NULL AND sku_seen IS NULL",
}


def purchase_labels(
    log: DataFrame, catalog: DataFrame, label_window: DateWindow
) -> DataFrame:
    """Return the distinct pairs with a purchase of a catalog product in `label_window`, each with `label` 1.

    Cleaning never removes a purchase, so `log` can be the raw log.
    """
    purchased_pairs = (
        log.filter(f"{IS_PURCHASE} AND {label_window.holds()}")
        .selectExpr(*PAIR_KEYS)
        .distinct()
    )
    return project(
        filter_to_catalog(purchased_pairs, catalog), PAIR_KEYS, {"label": "1"}
    )


def with_labels(
    df: DataFrame, positives: DataFrame, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Append a `label` column: 1 if the row matches `positives` on `keys`, else 0. `df` must be unique on `keys`."""
    labels = aggregate(positives, keys, {"bought": "max(label)"})
    return project(
        df.join(labels, list(keys), "left"),
        ["* EXCEPT (bought)"],
        {"label": "coalesce(bought, 0)"},
    )


def labelled_candidates(
    log: DataFrame,
    catalog: DataFrame,
    window: DateWindow,
    label_window: DateWindow,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the catalog pairs active in `window`, with their `last_time` in that window and their `label`."""
    actions = clean_window(log, window, settings, as_of=window.end)
    pairs = aggregate(actions, PAIR_KEYS, {"last_time": "max(action_time)"})
    return filter_to_catalog(
        with_labels(pairs, purchase_labels(log, catalog, label_window)), catalog
    )


def label_coverage(actions: DataFrame, positives: DataFrame) -> DataFrame:
    """Count positive labels in five categories, by whether their pair, user or product appears in `actions`.

    A model that scores candidate pairs can only predict the positives whose pair appears in `actions`.
    """
    pairs = actions.selectExpr(*PAIR_KEYS).distinct()
    for flag, keys in (
        ("pair_seen", PAIR_KEYS),
        ("user_seen", USER_KEYS),
        ("sku_seen", SKU_KEYS),
    ):
        positives = join_lookup(
            positives, aggregate(pairs, keys, {flag: "count(*) > 0"}), keys
        )
    count_aggs = {
        category: count_where(condition)
        for category, condition in _COVERAGE_CONDITIONS.items()
    }
    totals = aggregate(positives, [], count_aggs | {"labels": "count(*)"})
    report = totals.unpivot("labels", list(count_aggs), "coverage", "label_count")
    return project(
        report,
        ["coverage", "label_count"],
        {"label_share": share("label_count", "labels")},
    )
