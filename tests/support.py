"""Helpers for building small shop datasets and comparing tables."""

import os
from collections.abc import Callable, Hashable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from clickloom.session import build_session
from clickloom.sources.shop import SCHEMAS
from clickloom.sources.store import TableStore

_TEST_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:+ExitOnOutOfMemoryError"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def data_dir(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def build_local_session(checkpoint_dir: Path) -> SparkSession:
    """Build a small local SparkSession.

    The session time zone has a DST transition on 2016-03-13, which must not affect any result.
    """
    session = build_session(
        "clickloom-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _TEST_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(checkpoint_dir),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def at(timestamp: str) -> datetime:
    """Parse a string such as "04-01" or "04-01 12:30" as a datetime in 2016."""
    return datetime.fromisoformat(f"2016-{timestamp}")


def action(
    user_id,
    sku_id,
    event_time,
    action_type=1,
    *,
    module=None,
    cate=8,
    brand=100,
    month=None,
) -> tuple:
    """Build one action log row."""
    event_time = at(event_time) if isinstance(event_time, str) else event_time
    return (
        user_id,
        sku_id,
        event_time,
        module,
        action_type,
        cate,
        brand,
        month or f"{event_time:%Y-%m}",
    )


def make_export_rows(lines_by_file: dict[str, list]) -> list[tuple]:
    """Build (file name, line number, line) rows for an export table."""
    return [
        (name, line_no, line)
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def make_arrow_table(columns: dict[str, str], rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame. `schema` is an input table name or a DDL string such as "a int, b string"."""
    columns = SCHEMAS.get(schema) or dict(
        column.split() for column in schema.split(",")
    )
    ddl = ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())
    return spark.createDataFrame(make_arrow_table(columns, rows), ddl)


def write_shop(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write a shop dataset to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(columns, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


@contextmanager
def failing_once(
    store: TableStore, table: str, published: bool = False
) -> Iterator[None]:
    """Inject a failure when `table` is saved and assert that the block raises it.

    The failure occurs once the rows are written: after the commit if `published` is true, otherwise before it.
    """
    original_finish = store._finish

    def finish_with_injected_failure(folder: str, marker: dict) -> None:
        if published or f"/{table}/" not in folder:
            original_finish(folder, marker)
        if f"/{table}/" in folder:
            raise OSError("simulated crash")

    with patch.object(store, "_finish", finish_with_injected_failure), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield


def run_concurrently(jobs: dict[Hashable, Callable]) -> dict[Hashable, Future]:
    """Run jobs in a thread pool, since one small Spark job leaves most cores idle."""
    with ThreadPoolExecutor(5) as pool:
        return {key: pool.submit(job) for key, job in jobs.items()}


def get_selected_cases(
    request: pytest.FixtureRequest, test_func: Callable, param_name: str
) -> list:
    """Return the values of a test parameter that are selected in the current pytest session."""
    return [
        item.callspec.params[param_name]
        for item in request.session.items
        if item.function is test_func
    ]


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a DuckDB statement against the shop tables in `folder` and return the result."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(statement))


def to_sorted_rows(table: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, table.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def index_by_key(table: DataFrame, num_key_columns: int = 1) -> dict:
    """Collect rows into a dict keyed by the first `num_key_columns` columns, which must form a unique key."""
    rows = table.collect()
    rows_by_key = {
        row[0] if num_key_columns == 1 else row[:num_key_columns]: row for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and within floating-point tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name, left, right in zip(
        actual.column_names, _sort_table(actual).columns, _sort_table(expected).columns
    ):
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), f"nulls differ in {name}"
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            assert left.equals(right), f"values differ in {name}"


def _sort_table(table: pa.Table) -> pa.Table:
    non_float_columns = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    sort_columns = non_float_columns + [
        name for name in table.column_names if name not in non_float_columns
    ]
    return table.take(
        pc.sort_indices(table, [(name, "ascending") for name in sort_columns])
    )
