"""DuckDB SQL equivalents of the UTF-8 ingestion queries. DuckDB cannot decode the GB18030 user files."""

from clickloom.queries.features_sql import ATTENTION_ROWS
from clickloom.queries.standard_sql import with_window_ctes, purchase_labels_sql

_CELLS = (
    "[nullif(trim(cell, ' ' || chr(13)), '') FOR cell IN string_split(line_text, ',')]"
)
_CAST_TEMPLATES = {
    "INT": r"CASE WHEN regexp_full_match(#, '[0-9]+(\.0)?') THEN try_cast(split_part(#, '.', 1) AS INT) END",
    "BIGINT": r"CASE WHEN regexp_full_match(#, '[0-9]+(\.0)?') THEN try_cast(split_part(#, '.', 1) AS BIGINT) END",
    "DOUBLE": r"CASE WHEN regexp_full_match(#, '[0-9]+(\.[0-9]+)?') THEN try_cast(# AS DOUBLE) END",
    "DATE": "CASE WHEN strftime(try_cast(# AS DATE), '%Y-%m-%d') = # AND # >= '0001' THEN try_cast(# AS DATE) END",
    "TIMESTAMP": """CASE WHEN strftime(try_cast(# AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = # AND # >= '0001'
                         THEN try_cast(# AS TIMESTAMP) END""",
}


def _valid_lines_sql(
    export_table: str, schema: dict[str, str], optional: tuple[str, ...]
) -> str:
    cell_exprs = {name: f"cells[list_position(header, '{name}')]" for name in schema}
    typed_columns = ", ".join(
        f'{_CAST_TEMPLATES[sql_type].replace("#", cell_exprs[name])} AS "{name}"'
        for name, sql_type in schema.items()
    )
    valid_condition = " AND ".join(
        (
            f'("{name}" IS NOT NULL OR {cell_exprs[name]} IS NULL)'
            if name in optional
            else f'"{name}" IS NOT NULL'
        )
        for name in schema
    )
    return f"""
        SELECT file_name, line_no, {typed_columns}
        FROM (SELECT file_name, line_no, {_CELLS} AS cells FROM {export_table} WHERE line_no <> 1)
        JOIN (SELECT file_name, {_CELLS} AS header FROM {export_table} WHERE line_no = 1) USING (file_name)
        WHERE list_sort(header) = {sorted(schema)} AND len(cells) = {len(schema)} AND {valid_condition}"""


_ACTION_FIELDS = {
    "user_id": "BIGINT",
    "sku_id": "BIGINT",
    "time": "TIMESTAMP",
    "model_id": "INT",
    "type": "INT",
    "cate": "INT",
    "brand": "BIGINT",
}
_REVIEW_MEASURES = {
    "comment_num": "INT",
    "has_bad_comment": "INT",
    "bad_comment_rate": "DOUBLE",
}
_REVIEW_LINES = _valid_lines_sql(
    "review_export",
    {"dt": "DATE", "sku_id": "BIGINT"} | _REVIEW_MEASURES,
    optional=tuple(_REVIEW_MEASURES),
)

CSV_SCAN = _valid_lines_sql(
    "product_export", {"sku_id": "BIGINT", "brand": "BIGINT"}, optional=("brand",)
)

LOAD_ACTION_FILES = f"""
    SELECT file_name, line_no, user_id, sku_id, "time" AS action_time, model_id, "type" AS action_type, cate, brand
    FROM ({_valid_lines_sql("action_export", _ACTION_FIELDS, optional=("model_id", "brand"))})"""

UNION_EVENT_LOGS = f"""
    SELECT * EXCLUDE (log_month) FROM action_log
    UNION ALL SELECT * EXCLUDE (file_name, line_no) FROM ({LOAD_ACTION_FILES})"""

ACTION_FILE_AUDIT = f"""
    SELECT file_name, count(outcome) AS data_lines,
           count(*) FILTER (WHERE outcome = 'blank') AS blank_lines,
           count(*) FILTER (WHERE outcome = 'wrong_width') AS wrong_width_lines,
           count(*) FILTER (WHERE outcome = 'valid') AS valid_lines,
           count(*) FILTER (WHERE outcome = 'bad_value') AS bad_value_lines,
           min(action_time) AS first_time, max(action_time) AS last_time
    FROM (SELECT file_name, action_time,
                 CASE WHEN line_no = 1 THEN NULL
                      WHEN trim(line_text, ' ' || chr(13)) = '' THEN 'blank'
                      WHEN len(string_split(line_text, ',')) <> 7 THEN 'wrong_width'
                      WHEN user_id IS NOT NULL THEN 'valid'
                      ELSE 'bad_value' END AS outcome
          FROM action_export LEFT JOIN ({LOAD_ACTION_FILES}) USING (file_name, line_no))
    GROUP BY file_name"""

MERGE_REVIEW_FILES = f"""
    SELECT dt, sku_id, comment_num, has_bad_comment, bad_comment_rate
    FROM (SELECT * FROM ({_REVIEW_LINES}) UNION ALL BY NAME SELECT * FROM review_snapshots)
    QUALIFY row_number() OVER (PARTITION BY dt, sku_id ORDER BY file_name DESC NULLS LAST, line_no DESC) = 1"""

LABELS_FROM_FILES = purchase_labels_sql(
    log=f"({LOAD_ACTION_FILES})", catalog=f"({CSV_SCAN})"
)
PAIR_RANKS_FROM_FILES = with_window_ctes(ATTENTION_ROWS, log=f"({LOAD_ACTION_FILES})")
