"""Parse and validate the shop's CSV input files.

Files are comma-separated unless a `Dialect` specifies otherwise, and column order varies by file. Spark's CSV
source assumes one order for all files, does not expose line numbers and silently replaces undecodable bytes.
Files are therefore read as numbered lines (see `lines.read_lines`) and parsed here with built-in expressions.
"""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame

from clickloom.distributed.joins import join_lookup, broadcast_if_small
from clickloom.functions.actions import count_where
from clickloom.functions.columns import (
    aggregate,
    prevent_inlining,
    null_unless,
    project,
    unchanged,
)
from clickloom.session import configured
from clickloom.sources.dialects import Dialect, trim_sql

LINE_KEY_COLUMNS = ("file_name", "line_no")
VALID = "valid"
SKIPPED = "skipped"
QUARANTINED = "quarantined"

# Validation patterns by SQL type. Exports write integers as floats ("216.0") when a column contains nulls.
_INTEGER_PATTERN = r"[0-9]+(\.0)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r"[0-9]+(\.[0-9]+)?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}",
}

# Allow `decode` to use any Java charset and replace malformed bytes. An expression captures these settings when it
# is added to a DataFrame.
_LEGACY_CHARSET_CONF = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}


@dataclass(frozen=True)
class Field:
    """A CSV column definition. `header` is the source column name, if it differs from `name`."""

    name: str
    sql_type: str
    required: bool = False
    header: str | None = None

    def converted(self, cell: str) -> str:
        """Build SQL that casts a trimmed cell to this field's type, or to null if it is invalid or out of range."""
        if self.sql_type == "string":
            return cell
        pattern = _TYPE_PATTERNS[self.sql_type]
        cast_input = (
            f"substring_index({cell}, '.', 1)" if pattern == _INTEGER_PATTERN else cell
        )
        return rf"IF({cell} RLIKE r'\A{pattern}\z', try_cast({cast_input} AS {self.sql_type}), NULL)"


@dataclass(frozen=True)
class CsvLayout:
    """The schema, encoding, dialect and target table for one type of CSV file."""

    table: str
    fields: tuple[Field, ...]
    encoding: str = "utf-8"
    dialect: Dialect = Dialect()

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    def written_in(self, dialect: Dialect) -> Self:
        return replace(self, dialect=dialect)


ACTION_LAYOUT = CsvLayout(
    "delivered_actions",
    (
        Field("user_id", "bigint", required=True),
        Field("sku_id", "bigint", required=True),
        Field("action_time", "timestamp_ntz", required=True, header="time"),
        Field("model_id", "int"),
        Field("action_type", "int", required=True, header="type"),
        Field("cate", "int", required=True),
        Field("brand", "bigint"),
    ),
)
USER_LAYOUT = CsvLayout(
    "delivered_users",
    (
        Field("user_id", "bigint", required=True),
        Field("age", "string"),
        Field("sex", "int"),
        Field("user_lv_cd", "int", required=True),
        Field("user_reg_tm", "date"),
    ),
    encoding="gb18030",
)
PRODUCT_LAYOUT = CsvLayout(
    "delivered_products",
    (Field("sku_id", "bigint", required=True), Field("brand", "bigint")),
)
REVIEW_LAYOUT = CsvLayout(
    "delivered_reviews",
    (
        Field("dt", "date", required=True),
        Field("sku_id", "bigint", required=True),
        Field("comment_num", "int"),
        Field("has_bad_comment", "int"),
        Field("bad_comment_rate", "double"),
    ),
)


def parse_lines(
    lines: DataFrame, layout: CsvLayout, headers_from: DataFrame | None = None
) -> DataFrame:
    """Parse CSV lines into typed columns and assign each line a validation status.

    Args:
        lines: Rows with `file_name`, `line_no` and either `line_text` or the raw `line_bytes`.
        layout: The expected schema and file format.
        headers_from: The lines to read each file's header from, if `lines` may contain partial files.

    Returns:
        One row per line: `file_name`, `line_no`, the layout's columns (null unless the line is valid), a `reason`
        for a line that is not valid, the `line_bytes` of a quarantined line, and its `status`. Headers and blank
        lines are `skipped`. Every other line is `valid` or `quarantined`. A file with an invalid header has no
        valid lines.
    """
    headers = _resolve_column_positions(
        lines if headers_from is None else headers_from, layout
    )
    joined_df = join_lookup(
        _decode_lines(lines, layout), broadcast_if_small(headers), ["file_name"]
    )
    separator = f"coalesce(separator, '{layout.dialect.separators[0]}')"
    split_df = project(
        joined_df,
        ["*"],
        {"cells": prevent_inlining(layout.dialect.cells("text", separator))},
    )
    cell_exprs = {
        f"{name}_cell": trim_sql(f"get(cells, positions[{i}])")
        for i, name in enumerate(layout.names)
    }
    cast_exprs = {
        field.name: field.converted(f"nullif({field.name}_cell, '')")
        for field in layout.fields
    }
    typed_df = project(project(split_df, ["*"], cell_exprs), ["*"], cast_exprs)

    reason_conditions = {
        "undecodable": "text IS NULL",
        "blank": f"{trim_sql('text')} = ''",
        "header": "line_no = 1 AND positions IS NOT NULL",
        "stray_quote": "cells IS NULL",
        "wrong_width": f"line_no <> 1 AND size(cells) <> coalesce(width, {len(layout.fields)})",
        "invalid_header": "positions IS NULL",
    }
    for field in layout.fields:
        if field.required:
            reason_conditions[f"missing_{field.name}"] = f"{field.name}_cell = ''"
        reason_conditions[f"bad_{field.name}"] = (
            f"{field.name}_cell <> '' AND {field.name} IS NULL"
        )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in reason_conditions.items()
    )
    validated_df = project(
        typed_df, ["*"], {"reason": prevent_inlining(f"CASE {when_clauses} END")}
    )

    is_skipped = "reason IN ('blank', 'header')"
    status_exprs = {
        "reason": "reason",
        "line_bytes": f"IF(NOT {is_skipped}, line_bytes, NULL)",
        "status": f"CASE WHEN reason IS NULL THEN '{VALID}' WHEN {is_skipped} THEN '{SKIPPED}' ELSE '{QUARANTINED}' END",
    }
    return project(
        validated_df,
        LINE_KEY_COLUMNS,
        null_unless("reason IS NULL", unchanged(*layout.names)) | status_exprs,
    )


def select_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the typed columns of valid lines, with `file_name` and `line_no`."""
    return parsed_df.filter(f"status = '{VALID}'").drop(
        "reason", "line_bytes", "status"
    )


def select_quarantined_lines(parsed_df: DataFrame) -> DataFrame:
    """Return `file_name`, `line_no`, `reason` and the original `line_bytes` for each quarantined line."""
    return parsed_df.filter(f"status = '{QUARANTINED}'").selectExpr(
        *LINE_KEY_COLUMNS, "reason", "line_bytes"
    )


def audit_action_files(parsed_df: DataFrame) -> DataFrame:
    """Count each action file's non-header lines by validation result and report the time range of its valid rows."""
    conditions = {
        "blank_lines": "reason = 'blank'",
        "wrong_width_lines": "reason = 'wrong_width'",
        "valid_lines": "reason IS NULL",
        "bad_value_lines": "reason NOT IN ('blank', 'wrong_width')",
    }
    counts = {
        name: count_where(f"line_no <> 1 AND {condition}")
        for name, condition in conditions.items()
    }
    time_range = {"first_time": "min(action_time)", "last_time": "max(action_time)"}
    return aggregate(
        parsed_df,
        ["file_name"],
        {"data_lines": count_where("line_no <> 1")} | counts | time_range,
    )


def _resolve_column_positions(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return the `separator`, `width` and zero-based field `positions` for each file with a valid header."""
    dialect = layout.dialect
    expected_names = [f"'{field.header or field.name}'" for field in layout.fields]
    header_lines = project(
        _decode_lines(lines.filter("line_no = 1"), layout),
        ["*"],
        {"separator": dialect.separator("text")},
    )
    names_expr = (
        f"transform({dialect.cells('text', 'separator')}, name -> {trim_sql('name')})"
    )
    headers = project(
        header_lines,
        ["file_name", "separator"],
        {"names": prevent_inlining(names_expr)},
    )
    positions = ", ".join(
        f"int(array_position(names, {name})) - 1" for name in expected_names
    )
    positions_df = project(
        headers, ["*"], {"width": "size(names)", "positions": f"array({positions})"}
    )
    names_to_count = (
        f"filter(names, name -> name IN ({', '.join(expected_names)}))"
        if dialect.extra_columns
        else "names"
    )
    return positions_df.filter(
        f"size({names_to_count}) = {len(expected_names)} AND array_min(positions) >= 0"
    ).drop("names")


def _decode_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return lines with their `line_bytes` and decoded `text`, which is null if decoding fails."""
    if "line_text" in lines.columns:
        return project(
            lines,
            LINE_KEY_COLUMNS,
            {"line_bytes": "binary(line_text)", "text": "line_text"},
        )
    if layout.encoding == "utf-8":
        return project(
            lines,
            [*LINE_KEY_COLUMNS, "line_bytes"],
            {"text": "try_validate_utf8(string(line_bytes))"},
        )
    # Only valid bytes are unchanged by a decode/encode round trip.
    decoded_text = f"decode(line_bytes, '{layout.encoding}')"
    validated_text = f"IF(encode({decoded_text}, '{layout.encoding}') = line_bytes, {decoded_text}, NULL)"
    with configured(lines.sparkSession, _LEGACY_CHARSET_CONF):
        return project(
            lines, [*LINE_KEY_COLUMNS, "line_bytes"], {"text": validated_text}
        )
