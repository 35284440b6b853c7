"""DuckDB SQL equivalents of the stored tables. Wide tables are left joins of the individual feature families."""

from datetime import date, timedelta

from clickloom.queries import features_sql as family
from clickloom.queries.standard_sql import (
    END,
    LABEL_END,
    START,
    clean_log_sql,
    each,
    log_before_sql,
    n,
    with_window_ctes,
    purchase_labels_sql,
)
from clickloom.queries.tables import (
    CANDIDATE_HIGHLIGHTS,
    PAIR_HIGHLIGHTS,
    USER_HIGHLIGHTS,
)


def _joined(join_keys: str, base_query: str, *queries: str) -> str:
    return f"SELECT * FROM ({base_query}) " + " ".join(
        f"LEFT JOIN ({query}) USING ({join_keys})" for query in queries
    )


def _user_features_sql(end: str) -> str:
    return _joined(
        "user_id",
        "SELECT DISTINCT user_id FROM used",
        family.user_profile_sql(end),
        family.USER_FUNNEL_ROWS,
        family.USER_CATEGORY_FUNNEL_ROWS,
        family.HOUR_ROWS,
        family.WEEKDAY_ROWS,
        family.decayed_counts_sql("user_id", "user"),
        family.PURCHASE_TIME_ROWS,
        family.BREADTH_ROWS,
        family.USER_PEAK_ROWS,
    )


def _sku_features_sql(snapshot_date: str, end: str) -> str:
    return _joined(
        "sku_id",
        "SELECT DISTINCT sku_id FROM product_catalog",
        family.SKU_MIX_ROWS,
        family.SKU_CONVERSION_ROWS,
        family.decayed_counts_sql("sku_id", "product"),
        family.AUDIENCE_ROWS,
        family.SKU_PEAK_ROWS,
        f"SELECT DISTINCT * FROM ({family.brand_sales_sql('history')})",
        f"""SELECT sku_id, has_bad_comment, bad_comment_rate, comment_num FROM review_snapshots
            WHERE dt >= DATE '{snapshot_date}' AND dt < DATE '{end}'
            QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY dt DESC) = 1""",
    )


_PAIR_FEATURES_SQL = _joined(
    "user_id, sku_id",
    family.ATTENTION_ROWS,
    family.CLICK_MIX_ROWS,
    family.REPEAT_ROWS,
    family.active_days_sql("user_id, sku_id"),
    family.decayed_counts_sql("user_id, sku_id", "ui"),
    family.RECENCY_ROWS,
    family.NEWCOMER_ROWS,
    family.SKU_DEVIATION_ROWS,
    family.USER_DEVIATION_ROWS,
    family.PURCHASE_GAP_ROWS,
    family.CART_GAP_ROWS,
)


def _candidate_features_sql(start: str, end: str, snapshot_date: str) -> str:
    query = f"""
        SELECT p.user_id, p.sku_id, u.* EXCLUDE (user_id), s.* EXCLUDE (sku_id), p.* EXCLUDE (user_id, sku_id)
        FROM ({_PAIR_FEATURES_SQL}) p
        JOIN ({_user_features_sql(end)}) u ON u.user_id = p.user_id
        JOIN ({_sku_features_sql(snapshot_date, end)}) s ON s.sku_id = p.sku_id"""
    return with_window_ctes(query, start, end, log_before_sql(end))


def _select_columns(query: str, *columns: str) -> str:
    return f"SELECT {', '.join(columns)} FROM ({query})"


def _union_windows(query: str, end_dates: list[date]) -> str:
    windows = [(str(end - timedelta(32)), str(end)) for end in end_dates]
    return " UNION ALL ".join(
        f"""SELECT DATE '{start}' AS window_start, DATE '{end}' AS window_end, *
            FROM ({with_window_ctes(query, start, end)})""" for start, end in windows
    )


def _training_window_sql(cutoff: date) -> str:
    counts_sql = f"""
        SELECT user_id, sku_id, {each(n("#") + " AS ui_action_#")}, min(days_ago) AS days_togo
        FROM used WHERE sku_id IN (SELECT sku_id FROM product_catalog) GROUP BY user_id, sku_id"""
    return f"""
        SELECT DATE '{cutoff}' AS cutoff, * REPLACE (coalesce(label, 0) AS label)
        FROM ({with_window_ctes(counts_sql, str(cutoff - timedelta(32)), str(cutoff), log_before_sql(str(cutoff)))})
        LEFT JOIN ({purchase_labels_sql(str(cutoff), str(cutoff + timedelta(5)))}) USING (user_id, sku_id)"""


_CUTOFFS = [date(2016, 3, 7) + timedelta(5 * step) for step in range(8)]

CLEAN_EVENTS = clean_log_sql()
WINDOW_EVENTS = with_window_ctes(
    "SELECT user_id, sku_id, action_time, model_id, action_type, cate, brand FROM used"
)
MONTHLY_CLEAN_LOG_MERGE = f"""
    WITH known AS (
        SELECT m.log_month, a.* EXCLUDE (log_month)
        FROM (SELECT DISTINCT log_month FROM action_log) m JOIN action_log a ON a.log_month <= m.log_month)
    SELECT log_month, action_time::DATE AS action_date, count(*) AS clean_rows,
           count(DISTINCT user_id) AS active_users, count(DISTINCT sku_id) AS active_skus
    FROM known
    ANTI JOIN (SELECT log_month, user_id FROM known GROUP BY ALL
               HAVING count(*) >= 2500 AND {n(4)} = 0 AND min(action_time) < DATE '2016-04-07')
        USING (log_month, user_id)
    ANTI JOIN (SELECT log_month, sku_id FROM known GROUP BY ALL HAVING count(*) >= 5000 AND {n(4)} = 0)
        USING (log_month, sku_id)
    GROUP BY ALL"""
FEATURE_TABLE_SINK = _union_windows(family.PAIR_COUNT_ROWS, _CUTOFFS[-2:])
FEATURE_BACKFILL_RESUME = _union_windows(
    family.decayed_counts_sql("user_id", "user"), _CUTOFFS[-5:]
)
ROLLING_TRAINING_WINDOWS = " UNION ALL ".join(map(_training_window_sql, _CUTOFFS))

ALL_USER_FEATURES = with_window_ctes(_user_features_sql(END))
ALL_PAIR_FEATURES = with_window_ctes(_PAIR_FEATURES_SQL)
FULL_PAIR_TRAINING_SET = f"""
    SELECT * REPLACE (coalesce(label, 0) AS label)
    FROM ({_candidate_features_sql(START, END, "2016-04-04")}) LEFT JOIN ({purchase_labels_sql()}) USING (user_id, sku_id)"""
FULL_USER_TRAINING_SET = f"""
    SELECT *, (user_id IN (SELECT user_id FROM ({purchase_labels_sql()})))::INT AS label
    FROM ({with_window_ctes(_user_features_sql(END), log=log_before_sql(END))})"""
FULL_PAIR_SCORING_SET = _candidate_features_sql("2016-03-15", LABEL_END, "2016-04-15")

USER_FEATURE_TABLE = _select_columns(ALL_USER_FEATURES, "user_id", *USER_HIGHLIGHTS)
SKU_FEATURE_TABLE = with_window_ctes(_sku_features_sql("2016-04-04", END))
PAIR_FEATURE_TABLE = _select_columns(
    ALL_PAIR_FEATURES, "user_id", "sku_id", *PAIR_HIGHLIGHTS
)
PAIR_TRAINING_SET = _select_columns(
    FULL_PAIR_TRAINING_SET, "user_id", "sku_id", *CANDIDATE_HIGHLIGHTS, "label"
)
USER_TRAINING_SET = _select_columns(
    FULL_USER_TRAINING_SET, "user_id", *USER_HIGHLIGHTS, "label"
)
PAIR_SCORING_SET = _select_columns(
    FULL_PAIR_SCORING_SET, "user_id", "sku_id", *CANDIDATE_HIGHLIGHTS
)
