"""Streaming activity aggregates per user-product pair, product, user and session."""

import math
from datetime import date

from pyspark.sql import DataFrame

from clickloom.distributed.scratch import materialize, short_lived_scratch
from clickloom.functions.actions import (
    ACTION_COUNTS,
    BROWSE,
    PAIR_KEYS,
    SKU_KEYS,
    USER_KEYS,
    expand_per_action_type,
    action_count_template,
)
from clickloom.functions.columns import aggregate, project
from clickloom.functions.ratios import conversion_exprs
from clickloom.functions.times import days_between, decay_weight, midnight, time_slot
from clickloom.operators.cleaning import ENTITY, compute_entity_stats, verdict
from clickloom.operators.timelines import (
    SESSION_GAP_MINUTES,
    merge_sessions,
    session_fragments,
)
from clickloom.streaming.base import AggregateJob, UpsertJob
from clickloom.streaming.tables import BUCKET_ROWS, BucketedUpsertTable

# Within an era (see UserDecayedCounts), decay weights differ by a factor of at most exp(_ERA_EXPONENT).
_ERA_EXPONENT = 200
_MAX_ERA_DAYS = 36_500
_LONG_SESSION_THRESHOLD = "INTERVAL '6' HOUR"


class PairCounts(AggregateJob):
    """Maintains action counts and the latest action time for each user-product pair."""

    name = "live_pair_counts"
    keys = PAIR_KEYS

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return aggregate(
            stream_df,
            self.keys,
            ACTION_COUNTS | {"last_action_time": "max(action_time)"},
        )


class SkuDailyFunnel(AggregateJob):
    """Maintains daily action counts and purchases per browse by product. Late actions update their event date."""

    name = "live_sku_daily_funnel"
    keys = (*SKU_KEYS, "action_date")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        dated_df = project(stream_df, ["*"], {"action_date": "to_date(action_time)"})
        return aggregate(
            dated_df,
            self.keys,
            ACTION_COUNTS
            | conversion_exprs("o2{step}", action_count_template(), [BROWSE]),
        )


class OutlierWatch(AggregateJob):
    """Tracks users and products above their cleaning threshold, reclassifying them as their actions arrive."""

    name = "live_outliers"
    keys = ENTITY

    def transform(self, stream_df: DataFrame) -> DataFrame:
        classified_df = project(
            compute_entity_stats(stream_df), ["*"], {"verdict": verdict(self.settings)}
        )
        # Counts only increase, so a flagged entity never needs to be deleted from the table.
        return classified_df.filter("verdict <> 'below_limit'")


class DailyNewcomers(AggregateJob):
    """Counts new users and pairs per day. Stores each pair's first-seen date, which late data can move earlier."""

    name = "live_first_days"
    keys = PAIR_KEYS

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return aggregate(
            stream_df, self.keys, {"first_day": "to_date(min(action_time))"}
        )

    def result(self) -> DataFrame:
        pairs_df = super().result()
        users_df = aggregate(pairs_df, USER_KEYS, {"first_day": "min(first_day)"})
        first_seen_df = users_df.selectExpr("first_day", "1 AS is_user").union(
            pairs_df.selectExpr("first_day", "0")
        )
        return aggregate(
            first_seen_df,
            ["first_day"],
            {"new_users": "sum(is_user)", "new_pairs": "sum(1 - is_user)"},
        )


class UserDecayedCounts(AggregateJob):
    """Maintains each user's time-decayed action counts as of that user's latest action.

    When weighted relative to a fixed reference time, decayed counts are plain sums. They can therefore be kept in
    streaming state, which a batch loads only for its own users, and the table is never read back. To prevent overflow
    in a long-running stream, the reference time resets at the start of each era, a fixed period of about ten years
    with the default decay.
    """

    name = "live_user_decayed_counts"
    keys = (*USER_KEYS, "era_start")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        decay_rate = max(
            -math.log(self.settings.daily_decay), _ERA_EXPONENT / _MAX_ERA_DAYS
        )
        era_minutes = int(_ERA_EXPONENT / decay_rate * 24 * 60)
        era_start = f"{midnight(date.min)} + {time_slot('action_time', era_minutes)} * INTERVAL '{era_minutes}' MINUTE"
        weighted_sum = f"sum(IF(action_type = {{t}}, {self._decay('action_time', 'era_start')}, 0D))"
        sum_exprs = expand_per_action_type(
            "user_decayed_{t}",
            f"{weighted_sum} * {self._decay('era_start', 'max(action_time)')}",
        )
        with_era_df = project(stream_df, ["*"], {"era_start": era_start})
        return aggregate(
            with_era_df, self.keys, {"last_action_time": "max(action_time)"} | sum_exprs
        )

    def result(self) -> DataFrame:
        latest_time = "max(last_action_time) OVER (PARTITION BY user_id)"
        weighted_df = project(
            super().result(),
            ["*"],
            {"kept": self._decay("last_action_time", latest_time)},
        )
        sum_exprs = expand_per_action_type(
            "user_decayed_{t}", "sum(user_decayed_{t} * kept)"
        )
        return aggregate(
            weighted_df,
            USER_KEYS,
            {"last_action_time": "max(last_action_time)"} | sum_exprs,
        )

    def _decay(self, start_time: str, end_time: str) -> str:
        return decay_weight(
            days_between(start_time, end_time), self.settings.daily_decay
        )


class UserSessions(UpsertJob):
    """Maintains each user's sessions, including open ones. A late action can extend a session or merge two.

    A stateful function keyed by user would send all actions of a hot key to one task. Instead, actions are
    pre-aggregated into session fragments, which are merged with nearby stored sessions. Sessions are partitioned by
    start date, so a batch reads only its users' buckets for the relevant dates and for the few long sessions.
    """

    name = "live_user_sessions"
    keys = (*USER_KEYS, "session_start")
    bucket_rows = BUCKET_ROWS

    @property
    def table(self) -> BucketedUpsertTable:
        zone_expr = f"IF(session_end > session_start + {_LONG_SESSION_THRESHOLD}, 'long', string(to_date(session_start)))"
        return BucketedUpsertTable(
            self.store, self.name, self.keys, zone_expr, self.bucket_rows
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(self.store.spark):
            if batch_id == 0:
                self.table.upsert(batch_id, merge_sessions(session_fragments(batch_df)))
                return
            fragments_df = materialize(session_fragments(batch_df))
            existing_df = materialize(
                self.table.look_up(batch_id - 1, self._zones_within_reach(fragments_df))
            )
            merged_df = materialize(
                merge_sessions(existing_df.unionByName(fragments_df))
            )
            changed_df = merged_df.join(existing_df, merged_df.columns, "left_anti")
            self.table.upsert(
                batch_id,
                changed_df,
                retired=existing_df.join(merged_df, list(self.keys), "left_anti"),
            )

    @staticmethod
    def _zones_within_reach(fragments_df: DataFrame) -> DataFrame:
        gap = f"INTERVAL '{SESSION_GAP_MINUTES}' MINUTE"
        start = f"to_date(session_start - {gap} - {_LONG_SESSION_THRESHOLD})"
        end = f"to_date(session_end + {gap})"
        dates_expr = f"transform(sequence(0, datediff({end}, {start})), days -> string(date_add({start}, days)))"
        return project(
            fragments_df,
            USER_KEYS,
            {"zone": f"explode(array_append({dates_expr}, 'long'))"},
        ).distinct()
