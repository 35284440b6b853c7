"""DuckDB SQL equivalents of the browsing queries."""

from clickloom.queries.standard_sql import with_window_ctes

_TRANSITIONS = """
    SELECT user_id, sku_id, lead(sku_id) OVER path AS next_sku_id
    FROM (SELECT DISTINCT user_id, sku_id, action_time FROM used WHERE action_type = 1)
    WINDOW path AS (PARTITION BY user_id ORDER BY action_time, sku_id)
    QUALIFY next_sku_id <> sku_id AND lead(action_time) OVER path <= action_time + INTERVAL 30 MINUTE"""

BROWSE_LINKS = with_window_ctes(
    f"SELECT sku_id, next_sku_id, count(DISTINCT user_id) AS movers FROM ({_TRANSITIONS}) GROUP BY sku_id, next_sku_id"
)

SKU_NEXT_BROWSED = f"""
    SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY movers DESC, next_sku_id)::INT AS next_rank
    FROM ({BROWSE_LINKS}) QUALIFY next_rank <= 5"""

SKU_SUBSTITUTE_GROUPS = with_window_ctes(
    f"""
    WITH RECURSIVE
    moves AS ({_TRANSITIONS}),
    browsed AS (SELECT sku_id, count(DISTINCT user_id) AS browsers FROM used WHERE action_type = 1 GROUP BY sku_id),
    links AS (
        SELECT m.sku_id, m.next_sku_id
        FROM (SELECT * FROM moves UNION SELECT user_id, next_sku_id, sku_id FROM moves) m
        JOIN browsed a ON a.sku_id = m.sku_id JOIN browsed b ON b.sku_id = m.next_sku_id
        GROUP BY m.sku_id, m.next_sku_id, a.browsers, b.browsers
        HAVING count(*) >= 2 AND 20 * count(*) >= a.browsers AND 20 * count(*) >= b.browsers),
    reached (sku_id, other) AS (
        SELECT sku_id, sku_id FROM browsed
        UNION SELECT reached.sku_id, links.next_sku_id FROM reached JOIN links ON links.sku_id = reached.other)
    SELECT sku_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY sku_id"""
)
