"""DuckDB SQL equivalents of the streaming jobs' final results."""

from clickloom.queries.loading_sql import LOAD_ACTION_FILES
from clickloom.queries.reports_sql import ENTITY_STATS
from clickloom.queries.standard_sql import (
    ACTION_COUNTS,
    days,
    each,
    n,
    conversion_rate_sql,
)

STREAM_LOG_INGEST = f"""
    SELECT action_time::DATE AS action_date, action_type, count(*) AS row_count,
           count(DISTINCT user_id) AS active_users, min(action_time) AS first_time, max(action_time) AS last_time
    FROM ({LOAD_ACTION_FILES}) GROUP BY ALL"""

STREAM_PAIR_COUNTS = f"""
    SELECT user_id, sku_id, {ACTION_COUNTS}, max(action_time) AS last_action_time FROM action_log GROUP BY ALL"""

STREAM_SKU_DAILY_FUNNEL = f"""
    SELECT sku_id, action_time::DATE AS action_date, {ACTION_COUNTS}, {conversion_rate_sql(1)} AS o2browsing
    FROM action_log GROUP BY ALL"""

STREAM_USER_DECAYED_COUNTS = f"""
    SELECT user_id, max(action_time) AS last_action_time,
           {each("coalesce(sum(pow(0.95, days_ago)) FILTER (WHERE action_type = #), 0) AS user_decayed_#")}
    FROM (SELECT *, {days("action_time", "max(action_time) OVER (PARTITION BY user_id)")} AS days_ago FROM action_log)
    GROUP BY user_id"""

STREAM_OUTLIER_WATCH = f"""
    SELECT entity, entity_id, row_count, purchases, first_seen,
           CASE WHEN purchases > 0 THEN 'cleared'
                WHEN entity = 'user' AND first_seen >= DATE '2016-04-07' THEN 'spared_new'
                ELSE 'dropped' END AS verdict
    FROM ({ENTITY_STATS}) WHERE over_limit"""

STREAM_DAILY_NEWCOMERS = """
    SELECT first_day, coalesce(new_users, 0) AS new_users, new_pairs
    FROM (SELECT first_day, count(*) AS new_pairs
          FROM (SELECT min(action_time)::DATE AS first_day FROM action_log GROUP BY user_id, sku_id) GROUP BY first_day)
    LEFT JOIN (SELECT first_day, count(*) AS new_users
               FROM (SELECT min(action_time)::DATE AS first_day FROM action_log GROUP BY user_id) GROUP BY first_day)
        USING (first_day)"""

STREAM_USER_SESSIONS = f"""
    SELECT user_id, min(action_time) AS session_start, max(action_time) AS session_end, count(*) AS row_count,
           {n(2)} AS cart_adds, {n(4)} AS purchases
    FROM (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY user_id ORDER BY action_time) AS visit
          FROM (SELECT *, action_time > lag(action_time) OVER (PARTITION BY user_id ORDER BY action_time)
                                        + INTERVAL 30 MINUTE AS opens
                FROM action_log))
    GROUP BY user_id, visit"""

STREAM_REPEAT_PURCHASES = """
    SELECT user_id, sku_id, count(*) - 1 AS repeat_buynum,
           min(action_time) AS first_buy_time, max(action_time) AS last_buy_time
    FROM (SELECT DISTINCT user_id, sku_id, action_time, model_id, brand FROM action_log
          WHERE action_type = 4 AND cate = 8)
    GROUP BY user_id, sku_id HAVING count(*) > 1"""

STREAM_CART_TO_PURCHASE = f"""
    SELECT b.user_id, b.sku_id, b.action_time AS buy_time, max(c.action_time) AS cart_time,
           {days("max(c.action_time)", "b.action_time")} AS gap_days
    FROM (SELECT * FROM action_log WHERE action_type = 4) b
    LEFT JOIN (SELECT * FROM action_log WHERE action_type = 2) c
        ON c.user_id = b.user_id AND c.sku_id = b.sku_id
        AND c.action_time BETWEEN b.action_time - INTERVAL 5 DAY AND b.action_time
    GROUP BY b.user_id, b.sku_id, b.action_time"""

STREAM_PURCHASE_LABELS = """
    SELECT DISTINCT DATE '2016-04-11' + 5 * floor((action_time::DATE - DATE '2016-04-11') / 5)::INT AS window_start,
           user_id, sku_id, window_start + 5 AS window_end, 1 AS label
    FROM action_log WHERE action_type = 4 AND sku_id IN (SELECT sku_id FROM product_catalog)"""
