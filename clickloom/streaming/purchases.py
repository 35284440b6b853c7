"""Streaming jobs for purchase labels, repeat purchases and cart-to-purchase attribution."""

from pyspark.sql import DataFrame

from clickloom.distributed.joins import join_lookup
from clickloom.distributed.scratch import materialize, short_lived_scratch
from clickloom.functions.actions import IS_PURCHASE, PAIR_KEYS
from clickloom.functions.columns import aggregate, project
from clickloom.operators.counts import count_repeat_purchases, distinct_target_purchases
from clickloom.operators.products import filter_to_catalog
from clickloom.operators.timelines import (
    CART_DAYS,
    distinct_cart_events,
    cart_to_purchase,
)
from clickloom.settings import DEFAULTS, Settings
from clickloom.sources.store import TableStore
from clickloom.streaming.base import DeduplicatingAppendJob, UpsertJob, first_day
from clickloom.streaming.tables import AppendTable
from clickloom.windows import DateWindow


class PurchaseLabels(DeduplicatingAppendJob):
    """Generates positive labels for tumbling windows with the length and alignment of `label_window`."""

    name = "live_purchase_labels"
    partition_by = ("window_start",)
    time_column = "window_start"

    def __init__(
        self,
        store: TableStore,
        catalog: DataFrame,
        label_window: DateWindow,
        settings: Settings = DEFAULTS,
    ) -> None:
        super().__init__(store, settings)
        self._catalog = catalog
        self._window = label_window

    def parameters(self) -> dict:
        return super().parameters() | {"label_window": self._window.label}

    def distinct_rows(self, actions_df: DataFrame) -> DataFrame:
        day_offset = f"pmod(datediff(action_time, DATE '{self._window.start}'), {self._window.days})"
        window_start = f"date_sub(to_date(action_time), {day_offset})"
        purchases_df = project(
            actions_df.filter(IS_PURCHASE), PAIR_KEYS, {"window_start": window_start}
        ).distinct()
        label_exprs = {
            "window_end": f"date_add(window_start, {self._window.days})",
            "label": "1",
        }
        return project(
            filter_to_catalog(purchases_df, self._catalog),
            ["window_start", *PAIR_KEYS],
            label_exprs,
        )


class RepeatPurchases(DeduplicatingAppendJob):
    """Counts repeat purchases per user-product pair. The table stores deduplicated target-category purchases."""

    name = "live_distinct_purchases"
    time_column = "action_time"

    def distinct_rows(self, actions_df: DataFrame) -> DataFrame:
        return distinct_target_purchases(actions_df, self.settings)

    def result(self) -> DataFrame:
        time_range_exprs = {
            "first_buy_time": "min(action_time)",
            "last_buy_time": "max(action_time)",
        }
        return count_repeat_purchases(super().result(), time_range_exprs)


class CartToPurchase(UpsertJob):
    """Matches each purchase to the pair's latest add-to-cart event in the preceding five days, if any.

    A stream-stream join would need a watermark to emit unmatched purchases, and could not retract a match. Instead,
    add-to-cart and purchase events are stored, and each batch recomputes the matches that its rows could affect.
    """

    name = "live_cart_to_purchase"
    keys = (*PAIR_KEYS, "buy_time")

    @property
    def steps(self) -> AppendTable:
        return AppendTable(self.store, "live_cart_steps")

    def tables(self) -> list[AppendTable]:
        return [self.table, self.steps]

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(self.store.spark):
            new_df = materialize(distinct_cart_events(batch_df))
            self.steps.append(batch_id, new_df)
            self.table.upsert(
                batch_id,
                (
                    self._rematched(new_df, batch_id)
                    if batch_id
                    else cart_to_purchase(new_df)
                ),
            )

    def _rematched(self, new_df: DataFrame, batch_id: int) -> DataFrame:
        attribution_window = f"INTERVAL '{CART_DAYS}' DAY"
        lower_bound = f"{first_day(new_df, 'action_time')} - {attribution_window}"
        events_df = self.steps.after(batch_id).filter(f"action_time >= {lower_bound}")
        bounds_df = aggregate(
            new_df,
            PAIR_KEYS,
            {"first_fresh": "min(action_time)", "last_fresh": "max(action_time)"},
        )
        candidates_df = join_lookup(events_df, bounds_df, PAIR_KEYS, "inner").filter(
            f"action_time BETWEEN first_fresh - {attribution_window} AND last_fresh + {attribution_window}"
        )
        matches_df = join_lookup(
            cart_to_purchase(distinct_cart_events(candidates_df)),
            bounds_df,
            PAIR_KEYS,
            "inner",
        )
        return matches_df.filter("buy_time >= first_fresh").drop(
            "first_fresh", "last_fresh"
        )
