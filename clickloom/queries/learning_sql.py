"""DuckDB SQL for the labelled candidates and their precision-recall curve."""

from clickloom.queries.standard_sql import (
    END,
    log_before_sql,
    with_window_ctes,
    purchase_labels_sql,
)

LABELLED_CANDIDATES = with_window_ctes(
    f"""
    SELECT user_id, sku_id, max(action_time) AS last_time, coalesce(max(label), 0) AS label
    FROM used LEFT JOIN ({purchase_labels_sql()}) USING (user_id, sku_id)
    WHERE sku_id IN (SELECT sku_id FROM product_catalog) GROUP BY user_id, sku_id""",
    log=log_before_sql(END),
)

RECENCY_PRECISION_RECALL = f"""
    SELECT *, row_number() OVER (ORDER BY f1 DESC, threshold DESC) = 1 AS is_best
    FROM (SELECT threshold, predicted, hits, hits / predicted AS precision, hits / nullif(positives, 0) AS recall,
                 2 * hits / (predicted + positives) AS f1
          FROM (SELECT DISTINCT last_time AS threshold, count(*) OVER (ORDER BY last_time DESC) AS predicted,
                       (sum(label) OVER (ORDER BY last_time DESC))::BIGINT AS hits, sum(label) OVER () AS positives
                FROM ({LABELLED_CANDIDATES})))"""
