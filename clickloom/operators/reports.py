"""Business and data quality reports for shop operators and feature maintainers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from clickloom.distributed.joins import union_by_name
from clickloom.distributed.ordering import add_running_totals
from clickloom.functions.actions import (
    ACTION_COUNTS,
    ACTION_TYPES,
    BROWSE,
    CART_ADD,
    CLICK,
    IS_PURCHASE,
    PAIR_KEYS,
    PURCHASE,
    SKU_KEYS,
    USER_KEYS,
    count_where,
    in_target,
    expand_per_action_type,
)
from clickloom.functions.columns import Expressions, aggregate, project
from clickloom.functions.ratios import conversion, conversion_exprs
from clickloom.operators.profiles import AGE_BAND
from clickloom.settings import DEFAULTS, Settings
from clickloom.sources.shop import ACTION_COLUMNS

_DAY = {"day": "to_date(action_time)"}


def daily_volumes(log: DataFrame) -> DataFrame:
    """Compute the row count, distinct user count, and first and last timestamps per day and action type."""
    aggs = {
        "row_count": "count(*)",
        "active_users": "count(DISTINCT user_id)",
        "first_time": "min(action_time)",
        "last_time": "max(action_time)",
    }
    with_date = project(log, ["*"], {"action_date": "to_date(action_time)"})
    return aggregate(with_date, ["action_date", "action_type"], aggs)


def daily_reach(clean_log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the rows, distinct users and distinct products in a cleaned log, grouped by day and the `by` columns."""
    with_date = project(
        clean_log, [*by, *PAIR_KEYS], {"action_date": "to_date(action_time)"}
    )
    unpivoted = with_date.selectExpr(
        "*", "stack(2, true, bigint(user_id), false, bigint(sku_id)) AS (is_user, id)"
    )
    entity_counts = aggregate(
        unpivoted, [*by, "action_date", "is_user", "id"], {"actions": "count(*)"}
    )
    aggs = {
        "clean_rows": "sum(IF(is_user, actions, 0))",
        "active_users": "count(IF(is_user, id, NULL))",
        "active_skus": "count(IF(is_user, NULL, id))",
    }
    return aggregate(entity_counts, [*by, "action_date"], aggs)


def click_model_vocabulary(
    actions: DataFrame, frequency_threshold: int = 5000
) -> DataFrame:
    """Rank page modules by click count, for updating `Settings.click_modules`.

    The denominator of `click_share` includes clicks with a null `model_id`.
    """
    click_counts = aggregate(
        actions.filter(f"action_type = {CLICK}"),
        ["model_id"],
        {"click_count": "count(*)"},
    )
    ranked, totals = add_running_totals(
        click_counts,
        ["click_count DESC", "model_id"],
        {"place": "int(model_id IS NOT NULL)", "clicks": "click_count"},
    )
    output_exprs = {
        "click_share": f"click_count / {totals['clicks']}",
        "model_rank": "int(place)",
        "in_top_twenty": "place <= 20",
        "is_frequent": f"click_count >= {frequency_threshold}",
    }
    return project(
        ranked.filter("model_id IS NOT NULL"), ["model_id", "click_count"], output_exprs
    )


def brand_funnel_rollup(actions: DataFrame) -> DataFrame:
    """Roll up the funnel by category and brand, with category subtotals and a grand total identified by `grain`.

    Visitor and buyer counts are exact at every grain, because each grain is first aggregated to one row per user.
    """
    sums = expand_per_action_type("action_{t}", "sum(action_{t})")
    keys = ["grain", "cate", "brand"]
    grains = "stack(3, 'brand', cate, brand, 'cate', cate, NULL, 'total', NULL, NULL) AS (grain, cate, brand)"
    counts = aggregate(actions, ["cate", "brand", *USER_KEYS], ACTION_COUNTS)
    per_user = aggregate(
        counts.selectExpr(grains, *USER_KEYS, *sums),
        [*keys, *USER_KEYS],
        sums | {"visitor": "1"},
    )
    # Add a row of zeros so the grand total is still reported when the window has no actions.
    zero_exprs = {"grain": "'total'", "visitor": "0"} | dict.fromkeys(sums, "0L")
    zero_row = project(actions.sparkSession.range(1, numPartitions=1), [], zero_exprs)
    user_aggs = {
        "visitors": "sum(visitor)",
        "buyers": count_where(f"action_{PURCHASE} > 0"),
    }
    rate_aggs = conversion_exprs("o2{step}", "sum(action_{t})", (BROWSE, CART_ADD))
    return aggregate(
        per_user.unionByName(zero_row, allowMissingColumns=True),
        keys,
        sums | user_aggs | rate_aggs,
    )


def segment_conversion(
    actions: DataFrame, accounts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count target-category visitors and buyers by age band, sex and level (all null for users without an account)."""
    visitors = aggregate(
        actions.filter(in_target(settings)),
        USER_KEYS,
        {"bought": count_where(IS_PURCHASE)},
    )
    segments = project(accounts, [*USER_KEYS, "sex", "user_lv_cd"], {"age": AGE_BAND})
    buyers = count_where("bought > 0")
    return aggregate(
        visitors.join(segments, "user_id", "left"),
        ["age", "sex", "user_lv_cd"],
        {
            "visitors": "count(*)",
            "buyers": buyers,
            "purchases": "sum(bought)",
            "buyer_rate": f"{buyers} / count(*)",
        },
    )


def conversion_by_review_state(actions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count browses and purchases by the product's review metrics as of the previous day.

    This is an as-of join: actions and snapshots are each reduced to one row per product and day and unioned, then
    the latest snapshot is forward-filled. Pre-aggregating keeps popular products from skewing the window partitions.
    """
    count_aggs = {
        "browses": count_where(f"action_type = {BROWSE}"),
        "purchases": count_where(IS_PURCHASE),
    }
    funnel_actions = actions.filter(f"action_type IN ({BROWSE}, {PURCHASE})")
    daily = aggregate(
        project(funnel_actions, ["*"], _DAY), [*SKU_KEYS, "day"], count_aggs
    )
    snapshots = reviews.selectExpr(
        *SKU_KEYS, "dt", "comment_num", "has_bad_comment"
    ).distinct()
    review_states = project(
        snapshots,
        SKU_KEYS,
        {"day": "dt", "snapshot": "struct(comment_num, has_bad_comment)"},
    )

    ffill_expr = "last(snapshot, true) OVER (PARTITION BY sku_id ORDER BY day, browses IS NULL ROWS UNBOUNDED PRECEDING)"
    timeline = project(
        daily.unionByName(review_states, allowMissingColumns=True),
        count_aggs,
        {"state": ffill_expr},
    )
    state_exprs = {
        "has_snapshot": "state IS NOT NULL",
        "comment_num": "state.comment_num",
        "has_bad_comment": "state.has_bad_comment",
    }
    aggs = {name: f"sum({name})" for name in count_aggs} | {
        "o2browsing": conversion("sum(purchases)", "sum(browses)")
    }
    return aggregate(
        project(timeline.filter("browses IS NOT NULL"), count_aggs, state_exprs),
        state_exprs,
        aggs,
    )


def input_integrity_report(
    log: DataFrame,
    accounts: DataFrame,
    catalog: DataFrame,
    reviews: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run ten data quality checks within and across the raw inputs and return the violation count for each."""
    distinct_actions = aggregate(log, ACTION_COLUMNS, {"copies": "count(*)"})
    action_checks = {
        "repeated_actions": "sum(copies - 1)",
        "unknown_action_type": f"sum(IF(action_type IN {ACTION_TYPES}, 0, copies))",
        "missing_brand": "sum(IF(brand IS NULL, copies, 0))",
    }

    user_days = aggregate(
        project(log, USER_KEYS, _DAY), [*USER_KEYS, "day"], {"actions": "count(*)"}
    )
    registrations = project(
        accounts, [*USER_KEYS, "user_reg_tm"], {"registered": "true"}
    )
    users = aggregate(
        user_days.join(registrations, "user_id", "left"),
        USER_KEYS,
        {
            "early_actions": "sum(IF(day < user_reg_tm, actions, 0))",
            "registered": "max(registered)",
        },
    )
    user_checks = {
        "actions_before_registration": "sum(early_actions)",
        "users_without_account": count_where("registered IS NULL"),
    }

    listing_counts = aggregate(catalog, SKU_KEYS, {"listings": "count(*)"})
    sku_aggs = {
        "in_target": f"max({in_target(settings)})",
        "changed_category": "min(cate) < max(cate)",
        "changed_brand": "min(brand) < max(brand)",
    }
    skus = aggregate(log, SKU_KEYS, sku_aggs).join(listing_counts, "sku_id", "left")
    sku_checks = {
        "target_skus_not_in_catalog": count_where("in_target AND listings IS NULL"),
        "skus_in_several_categories": count_where("changed_category"),
        "skus_with_several_brands": count_where("changed_brand"),
    }

    date_literals = ", ".join(f"DATE '{day}'" for day in settings.review_calendar)
    is_off_calendar = f"dt NOT IN ({date_literals})" if date_literals else "false"
    return union_by_name(
        [
            _count_violations(distinct_actions, action_checks),
            _count_violations(users, user_checks),
            _count_violations(skus, sku_checks),
            _count_violations(
                listing_counts, {"repeated_catalog_rows": "sum(listings - 1)"}
            ),
            _count_violations(
                reviews, {"off_calendar_reviews": count_where(is_off_calendar)}
            ),
        ]
    )


def _count_violations(df: DataFrame, checks: Expressions) -> DataFrame:
    counts = aggregate(
        df,
        [],
        {name: f"coalesce({count_expr}, 0)" for name, count_expr in checks.items()},
    )
    return counts.unpivot([], list(checks), "check_name", "violations")
