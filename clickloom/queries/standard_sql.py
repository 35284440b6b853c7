"""SQL fragments and builders shared by the DuckDB queries."""

from collections.abc import Iterable

START = "2016-03-10"
END = "2016-04-11"
LABEL_END = "2016-04-16"


def each(template: str, values: Iterable = range(1, 7)) -> str:
    """Substitute each value (the action types by default) for `#` in `template` and join the results with commas."""
    return ", ".join(template.replace("#", str(value)) for value in values)


def n(action_type: int | str) -> str:
    """Build a SQL expression that counts rows of the given action type."""
    return f"count(*) FILTER (WHERE action_type = {action_type})"


def conversion_rate_sql(action_type: int) -> str:
    """Build a SQL expression for the ratio of purchases to actions of the given type."""
    return f"CASE WHEN {n(action_type)} = 0 AND {n(4)} > 0 THEN -1 ELSE {n(4)} / nullif({n(action_type)}, 0) END"


def days(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 86400e6)"


def log_before_sql(cutoff_date: str) -> str:
    return f"(SELECT * FROM action_log WHERE action_time < DATE '{cutoff_date}')"


def clean_log_sql(log: str = "action_log") -> str:
    return f"""
        SELECT * FROM {log}
        WHERE user_id NOT IN (SELECT user_id FROM {log} GROUP BY user_id
                              HAVING count(*) >= 2500 AND {n(4)} = 0 AND min(action_time) < DATE '2016-04-07')
          AND sku_id NOT IN (SELECT sku_id FROM {log} GROUP BY sku_id HAVING count(*) >= 5000 AND {n(4)} = 0)"""


def with_window_ctes(
    statement: str, start: str = START, end: str = END, log: str = "action_log"
) -> str:
    """Wrap `statement` with the CTEs `history` (raw log) and `used` (cleaned window rows with their age in days)."""
    return f"""
        WITH history AS (SELECT * FROM {log}),
        used AS (
            SELECT *, {days("action_time", f"TIMESTAMP '{end}'")} AS days_ago,
                   (DATE '{end}' - action_time::DATE)::INT AS calendar_days_ago
            FROM ({clean_log_sql("history")}) WHERE action_time >= DATE '{start}' AND action_time < DATE '{end}')
        SELECT * FROM ({statement})"""


def purchase_labels_sql(
    start: str = END,
    end: str = LABEL_END,
    log: str = "action_log",
    catalog: str = "product_catalog",
) -> str:
    return f"""
        SELECT DISTINCT user_id, sku_id, 1 AS label FROM {log}
        WHERE action_type = 4 AND action_time >= DATE '{start}' AND action_time < DATE '{end}'
          AND sku_id IN (SELECT sku_id FROM {catalog})"""


ACTION_COUNTS = each(f"{n('#')} AS action_#")

AGE_BAND = """coalesce(
    list_position(['-1', '15岁以下', '16-25岁', '26-35岁', '36-45岁', '46-55岁', '56岁以上'], age) - 1, -1)"""
