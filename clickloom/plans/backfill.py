"""Jobs that backfill a table over multiple date windows."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame

from clickloom.distributed.parallel import run_concurrently
from clickloom.distributed.scratch import materialize
from clickloom.functions.actions import (
    ACTION_COUNTS,
    PAIR_KEYS,
    PURCHASE,
    expand_per_action_type,
)
from clickloom.functions.columns import aggregate, project
from clickloom.functions.times import midnight
from clickloom.operators.cleaning import outliers_by_cutoff
from clickloom.operators.families import FAMILIES
from clickloom.operators.products import filter_to_catalog
from clickloom.plans.clean_log import get_or_compute_outliers
from clickloom.plans.stamps import build_cache_stamp
from clickloom.settings import DEFAULTS, Settings
from clickloom.sources.shop import ShopTables
from clickloom.sources.store import TableStore
from clickloom.windows import DateWindow

ROLLING_TABLE = "rolling_training_windows"


def backfill(
    shop: ShopTables,
    store: TableStore,
    name: str,
    windows: Sequence[DateWindow],
    settings: Settings = DEFAULTS,
) -> list[DateWindow]:
    """Write the feature family `FAMILIES[name]` to the table `name` for each missing or stale window.

    Outlier detection runs once for all windows. Returns the windows that had to be computed.
    """
    compute_features = FAMILIES[name]
    stamp = build_cache_stamp(shop, settings)
    stale_windows = _find_stale_windows(store, name, windows, stamp)
    if not stale_windows:
        return []
    actions = get_or_compute_outliers(shop, store, settings).clean(
        shop.log, reduce(DateWindow.through, stale_windows)
    )

    def write_window(window: DateWindow) -> None:
        store.save(
            name,
            compute_features(actions.filter(window.holds()), window, settings),
            window.label,
            stamp=stamp,
        )

    run_concurrently(
        store.spark, [partial(write_window, window) for window in stale_windows]
    )
    return stale_windows


def rolling_training_windows(
    shop: ShopTables,
    store: TableStore,
    windows: Sequence[DateWindow],
    label_days: int,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store and return labelled counts and recency of catalogue pairs, with each window's end as a `cutoff`.

    Each window is cleaned using only data available at its cutoff and labelled from the following `label_days`.
    Because the windows overlap, the log is pre-aggregated by pair and interval between consecutive window
    boundaries; each window then sums its intervals.
    """
    stamp = build_cache_stamp(
        shop, settings, ("action_log", "product_catalog"), label_days=label_days
    )
    stale_windows = _find_stale_windows(store, ROLLING_TABLE, windows, stamp)
    if stale_windows:
        boundaries = {
            day
            for w in stale_windows
            for day in (w.start, w.end, w.following(label_days).end)
        }
        outliers, interval_counts = run_concurrently(
            store.spark,
            [
                lambda: outliers_by_cutoff(
                    shop.log, [window.end for window in stale_windows], settings
                ),
                lambda: materialize(
                    filter_to_catalog(
                        _aggregate_pairs_by_interval(shop.log, sorted(boundaries)),
                        shop.catalog,
                    )
                ),
            ],
        )

        def write_window(window: DateWindow) -> None:
            labelled_df = _labelled_counts(
                interval_counts, window, window.following(label_days)
            )
            store.save(
                ROLLING_TABLE,
                outliers[window.end].removed_from(labelled_df),
                window.label,
                stamp=stamp,
            )

        run_concurrently(
            store.spark, [partial(write_window, window) for window in stale_windows]
        )
    return store.read_parts(
        ROLLING_TABLE, sorted({window.label for window in windows})
    ).drop("part")


def _find_stale_windows(
    store: TableStore, table: str, windows: Sequence[DateWindow], stamp: Mapping
) -> list[DateWindow]:
    return [
        window
        for window in sorted(set(windows))
        if not store.is_current(table, window.label, stamp)
    ]


def _aggregate_pairs_by_interval(
    log: DataFrame, boundaries: Sequence[date]
) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN action_time < {midnight(end)} THEN {i}"
        for i, end in enumerate(boundaries[1:])
    )
    actions = log.filter(DateWindow(boundaries[0], boundaries[-1]).holds())
    return aggregate(
        project(actions, ["*"], {"stretch": f"CASE {when_clauses} END"}),
        [*PAIR_KEYS, "stretch"],
        ACTION_COUNTS | {"last_time": "max(action_time)"},
    )


def _labelled_counts(
    interval_counts: DataFrame, window: DateWindow, label_window: DateWindow
) -> DataFrame:
    in_window = window.holds("last_time")
    aggs = expand_per_action_type(
        "ui_action_{t}", f"sum(IF({in_window}, action_{{t}}, 0))"
    ) | {
        "days_togo": window.age(f"max(IF({in_window}, last_time, NULL))"),
        "label": f"max(int({label_window.holds('last_time')} AND action_{PURCHASE} > 0))",
    }
    pairs = aggregate(
        interval_counts.filter(window.through(label_window).holds("last_time")),
        PAIR_KEYS,
        aggs,
    )
    return pairs.filter("days_togo IS NOT NULL").selectExpr(
        f"DATE '{window.end}' AS cutoff", "*"
    )
