"""DuckDB SQL equivalents of the feature queries. `*_ROWS` statements read the `used` CTE from `with_window_ctes`."""

from clickloom.queries.standard_sql import (
    ACTION_COUNTS,
    AGE_BAND,
    END,
    days,
    each,
    n,
    with_window_ctes,
    purchase_labels_sql,
    conversion_rate_sql,
)

_STEPS = {"browsing": 1, "addcart": 2, "favor": 5, "click": 6}
_MODULES = (
    0,
    216,
    217,
    27,
    26,
    218,
    211,
    24,
    29,
    21,
    111,
    17,
    210,
    219,
    222,
    23,
    19,
    31,
    220,
    13,
)
_TYPED = "count(*) FILTER (WHERE action_type BETWEEN 1 AND 6)"


def _action_mix_sql(name: str) -> str:
    shares = each(f"{n('#')} / nullif({_TYPED}, 0) AS {name}_ratio")
    return f"{each(n('#') + ' AS ' + name)}, {_TYPED} AS {name.replace('#', 'all')}, {shares}"


def _conversion_rates_sql(name: str) -> str:
    return ", ".join(
        f"{conversion_rate_sql(action_type)} AS {name.replace('#', step)}"
        for step, action_type in _STEPS.items()
    )


def _count_statistics_sql(prefix: str) -> str:
    aggregations = {"avg": "avg", "min": "min", "max": "max", "std": "stddev_samp"}
    return each(
        ", ".join(
            f"{agg_func}(action_#) AS {prefix}_action_#_{name}"
            for name, agg_func in aggregations.items()
        )
    )


def _gap_features_sql(
    anchor: str, anchor_type: int, aggregations: dict[str, str]
) -> str:
    def action_time_sql(agg_func: str, action_type: int) -> str:
        return f"{agg_func}(action_time) FILTER (WHERE action_type = {action_type})"

    gaps = {}
    for step, action_type in _STEPS.items():
        if action_type != anchor_type:
            gaps[f"{step}_to_{anchor}"] = days(
                action_time_sql("min", action_type), action_time_sql("min", anchor_type)
            )
            gaps[f"{anchor}_to_{step}"] = days(
                action_time_sql("max", anchor_type), action_time_sql("max", action_type)
            )
    valid_gap = "CASE WHEN g.# >= 0 THEN g.# END"
    user_stats = ", ".join(
        each(
            f"coalesce({agg_func}({valid_gap}) OVER (PARTITION BY user_id), 9999) AS #_{name}",
            gaps,
        )
        for name, agg_func in aggregations.items()
    )
    return f"""
        SELECT user_id, sku_id, {each("CASE WHEN g.# >= 0 THEN g.# ELSE 9999 END AS #", gaps)}, {user_stats}
        FROM (SELECT user_id, sku_id, {", ".join(f"{gap} AS {name}" for name, gap in gaps.items())}
              FROM used GROUP BY user_id, sku_id) g"""


def decayed_counts_sql(keys: str, prefix: str, rows: str = "used") -> str:
    sums = each(
        f"coalesce(sum(pow(0.95, days_ago)) FILTER (WHERE action_type = #), 0) AS {prefix}_decayed_#"
    )
    return f"SELECT {keys}, {sums} FROM {rows} GROUP BY {keys}"


def user_profile_sql(
    end: str, accounts: str = "user_accounts", extra_columns: str = ""
) -> str:
    return f"""
        SELECT user_id, {AGE_BAND} AS age, (DATE '{end}' - user_reg_tm) / 30 AS account_age, user_lv_cd,
               {each("CASE WHEN sex = # THEN 1 ELSE 0 END AS sex_#", range(3))},
               account_age / nullif(user_lv_cd, 0) AS user_activity{extra_columns}
        FROM {accounts}"""


def brand_sales_sql(log: str) -> str:
    return f"""
        SELECT sku_id, (SELECT count(*) FROM {log} a WHERE action_type = 4 AND cate = 8 AND a.brand = p.brand)
               AS brand_sales
        FROM product_catalog p"""


PAIR_COUNT_ROWS = (
    f"SELECT user_id, sku_id, {ACTION_COUNTS} FROM used GROUP BY user_id, sku_id"
)
_TARGET_PAIRS = f"SELECT user_id, sku_id, {ACTION_COUNTS} FROM used WHERE cate = 8 GROUP BY user_id, sku_id"

USER_FUNNEL_ROWS = f"SELECT user_id, {_action_mix_sql('user_action_#')}, {_conversion_rates_sql('user_o2#')} FROM used GROUP BY user_id"
USER_CATEGORY_FUNNEL_ROWS = f"""
    SELECT user_id, {_action_mix_sql("user_action_#_cate")}, {_conversion_rates_sql("user_o2#_cate")} FROM used WHERE cate = 8 GROUP BY user_id"""
SKU_MIX_ROWS = (
    f"SELECT sku_id, {_action_mix_sql('product_action_#')} FROM used GROUP BY sku_id"
)
SKU_CONVERSION_ROWS = f"SELECT sku_id, {_conversion_rates_sql('product_o2#')} FROM used WHERE cate = 8 GROUP BY sku_id"

CLICK_MIX_ROWS = f"""
    SELECT user_id, sku_id, {each("count(*) FILTER (WHERE model_id = #) / count(*) AS modelid_#", _MODULES)},
           count(*) FILTER (WHERE model_id IS NULL OR model_id NOT IN {_MODULES}) / count(*) AS modelid_other,
           count(*) AS modelid_all
    FROM used WHERE action_type = 6 GROUP BY user_id, sku_id"""

REPEAT_ROWS = """
    SELECT user_id, sku_id, count(*) - 1 AS repeat_buynum
    FROM (SELECT DISTINCT user_id, sku_id, action_time, model_id, brand FROM used WHERE action_type = 4 AND cate = 8)
    GROUP BY user_id, sku_id HAVING count(*) > 1"""

_HOUR_SHARES = each(
    "avg((strftime(action_time, '%H') = '#')::INT) AS hour_#_ratio",
    (f"{h:02d}" for h in range(24)),
)
HOUR_ROWS = f"SELECT user_id, {_HOUR_SHARES} FROM used GROUP BY user_id"

_DAY_NAMES = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
WEEKDAY_ROWS = f"""
    SELECT user_id, {each("avg((lower(strftime(action_time, '%a')) = '#')::INT) AS weekday_#_ratio", _DAY_NAMES)},
           avg((isodow(action_time) <= 5)::INT) AS weekday_ratio, avg((isodow(action_time) > 5)::INT) AS weekend_ratio
    FROM used GROUP BY user_id"""


def active_days_sql(keys: str) -> str:
    return f"""
        SELECT user_id, sku_id, ui_active_days, user_active_days, user_cate_active_days
        FROM (SELECT {keys}, count(DISTINCT action_time::DATE) AS ui_active_days FROM used GROUP BY {keys})
        JOIN (SELECT user_id, count(DISTINCT action_time::DATE) AS user_active_days FROM used GROUP BY user_id)
            USING (user_id)
        JOIN (SELECT user_id, count(DISTINCT action_time::DATE) AS user_cate_active_days FROM used
              WHERE cate = 8 GROUP BY user_id) USING (user_id)"""


USER_PEAK_ROWS = """
    WITH ranked AS (
        SELECT user_id, calendar_days_ago, count(*) AS volume,
               row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, calendar_days_ago DESC) AS place
        FROM used GROUP BY user_id, calendar_days_ago)
    SELECT a.user_id, a.calendar_days_ago AS user_first_peak_time, a.volume AS user_first_peak_action,
           coalesce(b.calendar_days_ago, 9999) AS user_second_peak_time,
           coalesce(b.volume, 9999) AS user_second_peak_action
    FROM ranked a LEFT JOIN ranked b ON a.user_id = b.user_id AND b.place = 2 WHERE a.place = 1"""

SKU_PEAK_ROWS = """
    SELECT sku_id, calendar_days_ago AS sku_peak_time, count(*) AS sku_peak_action
    FROM used GROUP BY sku_id, calendar_days_ago
    QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY count(*) DESC, calendar_days_ago DESC) = 1"""

RECENCY_ROWS = """
    SELECT user_id, sku_id, min(days_ago) AS days_togo,
           min(min(days_ago)) OVER (PARTITION BY user_id) AS days_togo_user,
           min(min(days_ago)) OVER (PARTITION BY sku_id) AS days_togo_product
    FROM used GROUP BY user_id, sku_id"""

NEWCOMER_ROWS = f"""
    SELECT user_id, sku_id,
           CASE WHEN pair_days <= 1 THEN 1 END AS new_ui,
           {each("CASE WHEN pair_days <= # THEN 1 END AS new_ui_#_days_before", range(2, 10))},
           CASE WHEN user_days <= 1 THEN 1 END AS new_user,
           {each("CASE WHEN user_days <= # THEN 1 END AS new_user_#_days_before", range(2, 10))}
    FROM (SELECT user_id, sku_id, max(calendar_days_ago) AS pair_days FROM used GROUP BY user_id, sku_id)
    JOIN (SELECT user_id, max(calendar_days_ago) AS user_days FROM used GROUP BY user_id) USING (user_id)
    WHERE pair_days <= 9"""

PURCHASE_TIME_ROWS = """
    SELECT user_id, avg(-calendar_days_ago) AS aver_time, stddev_samp(-calendar_days_ago) AS var_time,
           min(-calendar_days_ago) AS min_time, max(-calendar_days_ago) AS max_time
    FROM used WHERE action_type = 4 GROUP BY user_id"""

AUDIENCE_ROWS = f"""
    SELECT sku_id, {_count_statistics_sql("product")}, count(DISTINCT user_id) AS user_count
    FROM ({PAIR_COUNT_ROWS}) GROUP BY sku_id"""

BREADTH_ROWS = f"""
    SELECT * FROM (SELECT user_id, {_count_statistics_sql("user")} FROM ({PAIR_COUNT_ROWS}) GROUP BY user_id)
    JOIN (SELECT user_id, sum(skus)::BIGINT AS product_count, count(*) AS brand_count, avg(skus) AS sku_brand_mean,
                 max(skus) AS sku_brand_max, min(skus) AS sku_brand_min, stddev_samp(skus) AS sku_brand_std
          FROM (SELECT user_id, count(DISTINCT sku_id) AS skus FROM used
                WHERE brand IS NOT NULL GROUP BY user_id, brand)
          GROUP BY user_id) USING (user_id)"""

SKU_DEVIATION_ROWS = f"""
    SELECT user_id, sku_id, {each("action_# - product_action_#_avg AS ui_action_#_normal_product")}
    FROM ({_TARGET_PAIRS}) LEFT JOIN ({AUDIENCE_ROWS}) USING (sku_id)"""

USER_DEVIATION_ROWS = f"""
    SELECT user_id, sku_id, {each("action_# - user_action_#_avg AS ui_action_#_normal_user")},
           {each("action_# / nullif(user_action_#_avg, 0) AS ui_action_#_normal_ratio_user")}
    FROM ({_TARGET_PAIRS}) LEFT JOIN ({BREADTH_ROWS}) USING (user_id)"""

ATTENTION_ROWS = f"""
    SELECT user_id, sku_id,
           {each("action_# / nullif(sum(action_#) OVER (PARTITION BY user_id), 0) AS ui_action_#_ratio")},
           {each("action_# AS ui_action_#")}, total AS ui_action_all,
           count(*) OVER (PARTITION BY user_id ORDER BY total) AS ui_rank
    FROM (SELECT user_id, sku_id, {ACTION_COUNTS}, {_TYPED} AS total FROM used GROUP BY user_id, sku_id)"""

PURCHASE_GAP_ROWS = _gap_features_sql("buy", 4, {"mean": "avg"})
CART_GAP_ROWS = _gap_features_sql(
    "addcart", 2, {"mean": "avg", "std": "stddev_samp", "min": "min", "max": "max"}
)

_DECAY_SPAN = "(SELECT * FROM used WHERE action_time >= DATE '2016-03-31' AND action_time < DATE '2016-04-09')"
_HORIZONS = """(
    SELECT * FROM (SELECT *, unnest([1, 3, 7, 15, 32]) AS horizon_days FROM used) WHERE days_ago <= horizon_days)"""

PAIR_COUNTS = with_window_ctes(PAIR_COUNT_ROWS)
USER_FUNNEL = with_window_ctes(USER_FUNNEL_ROWS)
USER_CATEGORY_FUNNEL = with_window_ctes(USER_CATEGORY_FUNNEL_ROWS)
SKU_ACTION_MIX = with_window_ctes(SKU_MIX_ROWS)
SKU_CONVERSION = with_window_ctes(SKU_CONVERSION_ROWS)
CLICK_MODEL_MIX = with_window_ctes(CLICK_MIX_ROWS)
REPEAT_PURCHASES = with_window_ctes(REPEAT_ROWS)
USER_HOUR_PROFILE = with_window_ctes(HOUR_ROWS)
USER_WEEKDAY_PROFILE = with_window_ctes(WEEKDAY_ROWS)
ACTIVE_DAYS = with_window_ctes(active_days_sql("user_id, sku_id, cate"))
USER_PEAK_DAYS = with_window_ctes(USER_PEAK_ROWS)
SKU_PEAK_DAY = with_window_ctes(SKU_PEAK_ROWS)
DECAYED_EVENTS = with_window_ctes(f"""
    SELECT user_id, sku_id, action_time, days_ago AS days_togo,
           {each("CASE WHEN action_type = # THEN pow(0.95, days_ago) ELSE 0 END AS action_#")}
    FROM used""")
PAIR_DECAYED_COUNTS = with_window_ctes(
    decayed_counts_sql("user_id, sku_id", "ui", _DECAY_SPAN)
)
USER_DECAYED_COUNTS = with_window_ctes(
    decayed_counts_sql("user_id", "user", _DECAY_SPAN)
)
SKU_DECAYED_COUNTS = with_window_ctes(
    decayed_counts_sql("sku_id", "product", _DECAY_SPAN)
)
MULTI_HORIZON_DECAYED_COUNTS = with_window_ctes(
    decayed_counts_sql("user_id, sku_id, horizon_days", "ui", _HORIZONS)
)
RECENCY = with_window_ctes(RECENCY_ROWS)
NEWCOMER_FLAGS = with_window_ctes(NEWCOMER_ROWS)
PURCHASE_TIME_STATS = with_window_ctes(PURCHASE_TIME_ROWS)
SKU_AUDIENCE_STATS = with_window_ctes(AUDIENCE_ROWS)
USER_BREADTH_STATS = with_window_ctes(BREADTH_ROWS)
PAIR_VS_SKU_MEAN = with_window_ctes(SKU_DEVIATION_ROWS)
PAIR_VS_USER_MEAN = with_window_ctes(USER_DEVIATION_ROWS)
PAIR_SHARE_AND_RANK = with_window_ctes(ATTENTION_ROWS)
PURCHASE_GAPS = with_window_ctes(PURCHASE_GAP_ROWS)
CART_GAPS = with_window_ctes(CART_GAP_ROWS)
AGE_BANDS = f"SELECT user_id, {AGE_BAND} AS age FROM user_accounts"
USER_PROFILE = user_profile_sql(END)
SKU_BRAND_SALES = brand_sales_sql("action_log")
REVIEW_SNAPSHOT = """
    SELECT sku_id, has_bad_comment, bad_comment_rate, comment_num FROM review_snapshots
    WHERE dt >= DATE '2016-04-04' AND dt < DATE '2016-04-11'"""
PURCHASE_LABELS = purchase_labels_sql()
