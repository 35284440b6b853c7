"""Persisted feature tables for an observation window, and the training and scoring sets built from them."""

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame

from clickloom.distributed.joins import broadcast_if_small
from clickloom.distributed.parallel import run_concurrently
from clickloom.functions.actions import IS_PURCHASE, PAIR_KEYS, USER_KEYS
from clickloom.operators import feature_tables
from clickloom.operators.cleaning import filter_as_of
from clickloom.operators.labels import purchase_labels, with_labels
from clickloom.operators.rhythm import hourly_activity
from clickloom.plans.clean_log import get_or_compute_outliers
from clickloom.plans.stamps import build_cache_stamp
from clickloom.session import WIDE_ROW_SETTINGS
from clickloom.settings import DEFAULTS, Settings
from clickloom.sources.shop import (
    ACTION_COLUMNS,
    FEATURE_INPUTS,
    SchemaMismatchError,
    ShopTables,
)
from clickloom.sources.store import TableStore
from clickloom.windows import DateWindow

PAIR_TRAINING_SET = "pair_training_set"
USER_TRAINING_SET = "user_training_set"
PAIR_SCORING_SET = "pair_scoring_set"

# Input dependencies of each per-window table. A change to any of them invalidates the table.
_INPUTS = {
    "hourly_activity": ("action_log",),
    "pair_measures": ("action_log",),
    "labelled_pair_measures": ("action_log", "product_catalog"),
    "pair_features": ("action_log",),
    "user_features": ("action_log", "user_accounts"),
    "sku_features": ("action_log", "product_catalog", "review_snapshots"),
}


class WindowFeatures:
    """Feature tables for one window, each built lazily and reused until its inputs change.

    With `point_in_time`, features use only log data from before the window's end. Without it, cleaning and
    brand sales use the full log, which is fine for reporting but would leak future purchases into a training set.
    """

    def __init__(
        self,
        shop: ShopTables,
        store: TableStore,
        window: DateWindow,
        settings: Settings = DEFAULTS,
        point_in_time: bool = True,
    ) -> None:
        self._shop = shop
        self._store = store
        self._window = window
        self._settings = settings
        self._as_of = window.end if point_in_time else None

    def users(self, measures: DataFrame | None = None) -> DataFrame:
        """Return `user_features`, one row per active user. If `measures` is omitted, compute only those needed."""

        def build() -> DataFrame:
            inputs = *self._reductions(measures), self._shop.accounts
            return feature_tables.user_features(*inputs, self._window, self._settings)

        return self._stored("user_features", build)

    def skus(self, measures: DataFrame | None = None) -> DataFrame:
        """Return `sku_features`, one row per catalogue product. If `measures` is omitted, compute only those needed."""

        def build() -> DataFrame:
            inputs = *self._reductions(measures), self._shop.catalog, self._shop.reviews
            return feature_tables.sku_features(*inputs, self._window, self._settings)

        return self._stored("sku_features", build)

    def pairs(self) -> DataFrame:
        """Return `pair_features`, one row per active user-product pair."""
        return self._stored(
            "pair_features",
            lambda: feature_tables.pair_features(
                self._stored_measures(), self._window, self._settings
            ),
        )

    def candidates(self, label_window: DateWindow | None = None) -> DataFrame:
        """Return user, product and pair features for each candidate pair, plus `label` if `label_window` is given.

        This scans the log four times: once for outliers, once for purchases, and twice for the window. Spark reads
        the window once more to sample boundaries for range-partitioning the pairs.
        """
        spark = self._store.spark
        run_concurrently(spark, [lambda: self._actions, lambda: self._purchases])
        measures, _ = run_concurrently(
            spark,
            [partial(self._stored_measures, label_window), lambda: self._activity],
        )
        users, skus = run_concurrently(
            spark, [partial(self.users, measures), partial(self.skus, measures)]
        )
        return feature_tables.candidate_features(
            measures, users, skus, self._window, self._settings
        )

    @cached_property
    def _actions(self) -> DataFrame:
        outliers = get_or_compute_outliers(
            self._shop, self._store, self._settings, self._as_of
        )
        return outliers.clean(self._shop.log, self._window)

    @cached_property
    def _purchases(self) -> DataFrame:
        return filter_as_of(
            get_or_compute_purchases(self._shop, self._store), self._as_of
        )

    @cached_property
    def _activity(self) -> DataFrame:
        return self._stored("hourly_activity", lambda: hourly_activity(self._actions))

    def _measures(self) -> DataFrame:
        return feature_tables.pair_measures(
            self._actions, self._purchases, self._window, self._settings
        )

    def _reductions(
        self, measures: DataFrame | None
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        return (
            self._activity,
            self._measures() if measures is None else measures,
            self._purchases,
        )

    def _stored_measures(self, label_window: DateWindow | None = None) -> DataFrame:
        """Return the persisted pair measures. Any labels are joined here, while the rows are still narrow."""
        if label_window is None:
            return self._stored("pair_measures", self._measures)

        def build() -> DataFrame:
            positive_labels = broadcast_if_small(
                get_or_compute_labels(self._shop, self._store, label_window)
            )
            return with_labels(self._measures(), positive_labels)

        return self._stored("labelled_pair_measures", build, labels=label_window.label)

    def _stored(
        self, table: str, build: Callable[[], DataFrame], **params: str
    ) -> DataFrame:
        stamp = build_cache_stamp(
            self._shop, self._settings, _INPUTS[table], as_of=self._as_of, **params
        )
        with WIDE_ROW_SETTINGS.applied(self._store.spark):
            return self._store.ensure(table, build, self._window.label, stamp=stamp)


def get_or_compute_purchases(shop: ShopTables, store: TableStore) -> DataFrame:
    """Return the log's purchase rows, stored as `purchases`.

    Cleaning never removes purchases, and several features need only this small subset of the log.
    """
    stamp = shop.fingerprint("action_log")
    return store.ensure(
        "purchases",
        lambda: shop.log.filter(IS_PURCHASE).selectExpr(*ACTION_COLUMNS),
        stamp=stamp,
    )


def get_or_compute_labels(
    shop: ShopTables, store: TableStore, label_window: DateWindow
) -> DataFrame:
    """Return the positive labels for `label_window`, stored as `purchase_labels`."""

    def build() -> DataFrame:
        return purchase_labels(
            get_or_compute_purchases(shop, store), shop.catalog, label_window
        )

    stamp = shop.fingerprint("action_log", "product_catalog")
    return store.ensure("purchase_labels", build, label_window.label, stamp=stamp)


def pair_training_set(
    shop: ShopTables,
    store: TableStore,
    window: DateWindow,
    label_window: DateWindow,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store and return all 303 features of each candidate pair, labelled by a purchase in `label_window`.

    Candidates are the pairs of a user and a catalogue product that were active in `window`. Actions after the
    window are used only for labels.
    """
    _check_no_label_leakage(window, label_window)
    shop.check(*FEATURE_INPUTS)

    def build() -> DataFrame:
        training_df = WindowFeatures(shop, store, window, settings).candidates(
            label_window
        )
        _check_columns(training_df.columns, [*_candidate_columns(settings), "label"])
        return training_df

    stamp = build_cache_stamp(shop, settings, FEATURE_INPUTS, labels=label_window.label)
    with WIDE_ROW_SETTINGS.applied(store.spark):
        return store.ensure(PAIR_TRAINING_SET, build, window.label, stamp=stamp)


def user_training_set(
    shop: ShopTables,
    store: TableStore,
    window: DateWindow,
    label_window: DateWindow,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store and return all 118 features of each active user, labelled by a purchase of any catalogue product."""
    _check_no_label_leakage(window, label_window)
    shop.check("action_log", "user_accounts", "product_catalog")
    positive_labels = get_or_compute_labels(shop, store, label_window)
    training_df = with_labels(
        WindowFeatures(shop, store, window, settings).users(),
        positive_labels,
        USER_KEYS,
    )
    return store.save(
        USER_TRAINING_SET,
        training_df,
        window.label,
        stamp={"label_window": label_window.label},
    )


def pair_scoring_set(
    shop: ShopTables,
    store: TableStore,
    window: DateWindow,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store and return the features of a window's candidate pairs, for predicting purchases after the window.

    Raises:
        SchemaMismatchError: If the columns do not match the training schema for these settings or the schema
            of the latest training set in the store. A model trained on that set could not score this one.
    """
    shop.check(*FEATURE_INPUTS)
    scoring_df = WindowFeatures(shop, store, window, settings).candidates()
    _check_columns(scoring_df.columns, _candidate_columns(settings))
    training_parts = store.parts(PAIR_TRAINING_SET)
    if training_parts:
        _check_columns(
            scoring_df.dtypes,
            store.read(PAIR_TRAINING_SET, training_parts[-1]).drop("label").dtypes,
        )
    with WIDE_ROW_SETTINGS.applied(store.spark):
        return store.save(PAIR_SCORING_SET, scoring_df, window.label)


def _candidate_columns(settings: Settings) -> list[str]:
    return [
        *PAIR_KEYS,
        *(feature.name for feature in feature_tables.feature_catalog(settings)),
    ]


def _check_columns(actual: list, expected: list) -> None:
    if actual != expected:
        mismatched_cols = sorted(set(actual) ^ set(expected))
        raise SchemaMismatchError(
            f"the features differ from the training set's in {mismatched_cols or 'their order'}"
        )


def _check_no_label_leakage(window: DateWindow, label_window: DateWindow) -> None:
    if label_window.start < window.end:
        raise ValueError(
            f"labels from {label_window.start} would leak into features that run until {window.end}"
        )
