"""DuckDB SQL equivalents of the report queries."""

from clickloom.queries.standard_sql import (
    ACTION_COUNTS,
    AGE_BAND,
    END,
    log_before_sql,
    n,
    with_window_ctes,
    purchase_labels_sql,
    conversion_rate_sql,
)

ENTITY_STATS = " UNION ALL ".join(
    f"""SELECT '{entity}' AS entity, {entity}_id AS entity_id, count(*) AS row_count, {n(4)} AS purchases,
               min(action_time) AS first_seen, count(*) >= {threshold} AS over_limit
        FROM action_log GROUP BY {entity}_id"""
    for entity, threshold in (("user", 2500), ("sku", 5000))
)

OUTLIER_AUDIT = f"""
    SELECT entity, entity_id, row_count, first_seen,
           CASE WHEN NOT over_limit THEN 'below_limit'
                WHEN entity = 'user' AND first_seen >= DATE '2016-04-07' THEN 'spared_new'
                ELSE 'dropped' END AS verdict
    FROM ({ENTITY_STATS}) WHERE purchases = 0"""

INPUT_INTEGRITY_REPORT = """
    SELECT 'repeated_actions' AS check_name,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (log_month) FROM action_log)) AS violations
        FROM action_log
    UNION ALL SELECT 'unknown_action_type', count(*) FROM action_log WHERE action_type NOT BETWEEN 1 AND 6
    UNION ALL SELECT 'missing_brand', count(*) FROM action_log WHERE brand IS NULL
    UNION ALL SELECT 'actions_before_registration', count(*)
        FROM action_log JOIN user_accounts USING (user_id) WHERE action_time::DATE < user_reg_tm
    UNION ALL SELECT 'users_without_account', count(DISTINCT user_id)
        FROM action_log ANTI JOIN user_accounts USING (user_id)
    UNION ALL SELECT 'target_skus_not_in_catalog', count(DISTINCT sku_id)
        FROM action_log ANTI JOIN product_catalog USING (sku_id) WHERE cate = 8
    UNION ALL SELECT 'skus_in_several_categories', count(*)
        FROM (SELECT sku_id FROM action_log GROUP BY sku_id HAVING count(DISTINCT cate) > 1)
    UNION ALL SELECT 'skus_with_several_brands', count(*)
        FROM (SELECT sku_id FROM action_log GROUP BY sku_id HAVING count(DISTINCT brand) > 1)
    UNION ALL SELECT 'repeated_catalog_rows', count(*) - count(DISTINCT sku_id) FROM product_catalog
    UNION ALL SELECT 'off_calendar_reviews', count(*) FROM review_snapshots
        WHERE dt <> DATE '2016-04-15' AND NOT (isodow(dt) = 1 AND dt BETWEEN DATE '2016-02-01' AND DATE '2016-04-11')"""

CLICK_MODEL_VOCABULARY = with_window_ctes(
    """
    SELECT *, model_rank <= 20 AS in_top_twenty, click_count >= 5000 AS is_frequent
    FROM (SELECT model_id, count(*) AS click_count,
                 count(*) / (SELECT count(*) FROM used WHERE action_type = 6) AS click_share,
                 row_number() OVER (ORDER BY count(*) DESC, model_id)::INT AS model_rank
          FROM used WHERE action_type = 6 AND model_id IS NOT NULL GROUP BY model_id)"""
)

LABEL_COVERAGE = with_window_ctes(
    f"""
    SELECT coverage, count(label) AS label_count, count(label) / nullif(sum(count(label)) OVER (), 0) AS label_share
    FROM (SELECT unnest(['pair_seen', 'both_seen', 'user_seen', 'sku_seen', 'none_seen']) AS coverage)
    LEFT JOIN (
        SELECT label, CASE
            WHEN EXISTS (SELECT 1 FROM used WHERE used.user_id = b.user_id AND used.sku_id = b.sku_id) THEN 'pair_seen'
            WHEN user_id IN (SELECT user_id FROM used) AND sku_id IN (SELECT sku_id FROM used) THEN 'both_seen'
            WHEN user_id IN (SELECT user_id FROM used) THEN 'user_seen'
            WHEN sku_id IN (SELECT sku_id FROM used) THEN 'sku_seen'
            ELSE 'none_seen' END AS coverage
        FROM ({purchase_labels_sql()}) b) USING (coverage)
    GROUP BY coverage""",
    log=log_before_sql(END),
)

BRAND_FUNNEL_ROLLUP = with_window_ctes(f"""
    SELECT CASE grouping(cate, brand) WHEN 0 THEN 'brand' WHEN 1 THEN 'cate' ELSE 'total' END AS grain, cate, brand,
           {ACTION_COUNTS}, count(DISTINCT user_id) AS visitors,
           count(DISTINCT user_id) FILTER (WHERE action_type = 4) AS buyers,
           {conversion_rate_sql(1)} AS o2browsing, {conversion_rate_sql(2)} AS o2addcart
    FROM used GROUP BY ROLLUP (cate, brand)""")

SEGMENT_CONVERSION = with_window_ctes(f"""
    SELECT age, sex, user_lv_cd, count(DISTINCT user_id) AS visitors,
           count(DISTINCT user_id) FILTER (WHERE action_type = 4) AS buyers, {n(4)} AS purchases,
           buyers / visitors AS buyer_rate
    FROM used LEFT JOIN (SELECT user_id, {AGE_BAND} AS age, sex, user_lv_cd FROM user_accounts) USING (user_id)
    WHERE cate = 8 GROUP BY age, sex, user_lv_cd""")

CONVERSION_BY_REVIEW_STATE = with_window_ctes(f"""
    SELECT r.dt IS NOT NULL AS has_snapshot, comment_num, has_bad_comment,
           {n(1)} AS browses, {n(4)} AS purchases, {conversion_rate_sql(1)} AS o2browsing
    FROM used ASOF LEFT JOIN (SELECT DISTINCT * FROM review_snapshots) r
        ON used.sku_id = r.sku_id AND action_time::DATE > r.dt
    WHERE action_type IN (1, 4) GROUP BY 1, 2, 3""")

OPEN_CARTS = with_window_ctes(
    """
    SELECT * FROM (
        SELECT user_id, sku_id, count(*) AS cart_adds, max(action_time) AS last_cart_time, min(days_ago) AS days_in_cart
        FROM used WHERE action_type = 2 AND sku_id IN (SELECT sku_id FROM product_catalog) GROUP BY user_id, sku_id) c
    WHERE NOT EXISTS (SELECT 1 FROM used WHERE used.user_id = c.user_id AND used.sku_id = c.sku_id
                                           AND action_type IN (3, 4) AND action_time >= last_cart_time)"""
)
