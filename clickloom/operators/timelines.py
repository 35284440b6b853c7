"""Operators that depend on event order: sessionization and cart-to-purchase attribution."""

from pyspark.sql import DataFrame

from clickloom.functions.actions import (
    CART_ADD,
    IS_PURCHASE,
    PAIR_KEYS,
    PURCHASE,
    USER_KEYS,
    count_where,
)
from clickloom.functions.columns import aggregate, project
from clickloom.functions.times import days_between, time_slot

SESSION_GAP_MINUTES = 30
CART_DAYS = 5


def session_fragments(
    actions: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Pre-aggregate actions by user and time slot of `gap_minutes`.

    A slot is too short to contain an inactivity gap, so its actions belong to one session. The number of rows per
    user is bounded by the number of slots, however active the user is.
    """
    aggs = {
        "session_start": "min(action_time)",
        "session_end": "max(action_time)",
        "row_count": "count(*)",
        "cart_adds": count_where(f"action_type = {CART_ADD}"),
        "purchases": count_where(IS_PURCHASE),
    }
    slotted_df = project(
        actions, ["*"], {"slot": time_slot("action_time", gap_minutes)}
    )
    return aggregate(slotted_df, [*USER_KEYS, "slot"], aggs).drop("slot")


def merge_sessions(
    fragments: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Merge each user's sessions or fragments that overlap or are at most `gap_minutes` apart."""
    window_spec = "PARTITION BY user_id ORDER BY session_start"
    prev_end = f"max(session_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged_df = project(
        fragments,
        ["*"],
        {"opens": f"session_start > {prev_end} + INTERVAL '{gap_minutes}' MINUTE"},
    )
    sessionized_df = project(
        flagged_df, ["*"], {"session": f"{count_where('opens')} OVER ({window_spec})"}
    )
    boundary_aggs = {
        "session_start": "min(session_start)",
        "session_end": "max(session_end)",
    }
    count_aggs = {
        name: f"sum({name})" for name in ("row_count", "cart_adds", "purchases")
    }
    return aggregate(
        sessionized_df, [*USER_KEYS, "session"], boundary_aggs | count_aggs
    ).drop("session")


def user_sessions(
    actions: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Return one row per user session. A new session starts after more than `gap_minutes` of inactivity."""
    return merge_sessions(session_fragments(actions, gap_minutes), gap_minutes)


def distinct_cart_events(actions: DataFrame) -> DataFrame:
    """Return cart-add and purchase events, deduplicated by pair, timestamp and action type."""
    events = actions.filter(f"action_type IN ({CART_ADD}, {PURCHASE})")
    return events.selectExpr(*PAIR_KEYS, "action_time", "action_type").distinct()


def cart_to_purchase(events: DataFrame, max_days: int = CART_DAYS) -> DataFrame:
    """Match each purchase in `distinct_cart_events` to the pair's latest cart add in the preceding `max_days`.

    Both bounds are inclusive. This uses a window partitioned by pair and day, because a join would match every
    purchase of a hot pair with each of its cart adds. Each day's last cart add is carried forward to the next
    `max_days` days.
    """
    dated_df = project(events, ["*"], {"day": "to_date(action_time)"})
    daily_last_adds = aggregate(
        dated_df.filter(f"action_type = {CART_ADD}"),
        [*PAIR_KEYS, "action_type", "day"],
        {"action_time": "max(action_time)"},
    )
    next_days_expr = f"explode(sequence(date_add(day, 1), date_add(day, {max_days})))"
    replicated_adds = project(
        daily_last_adds,
        [*PAIR_KEYS, "action_time", "action_type"],
        {"day": next_days_expr},
    )

    over_clause = "OVER (PARTITION BY user_id, sku_id, day ORDER BY action_time)"
    last_add_expr = (
        f"max(IF(action_type = {CART_ADD}, action_time, NULL)) {over_clause}"
    )
    purchases = project(
        dated_df.unionByName(replicated_adds), ["*"], {"last_add": last_add_expr}
    ).filter(IS_PURCHASE)
    cart_time = (
        f"IF(last_add >= action_time - INTERVAL '{max_days}' DAY, last_add, NULL)"
    )
    return project(
        purchases,
        PAIR_KEYS,
        {
            "buy_time": "action_time",
            "cart_time": cart_time,
            "gap_days": days_between(cart_time, "action_time"),
        },
    )
