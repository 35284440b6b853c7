"""Helpers for building named SQL expressions and applying them as aggregations or projections."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

# Maps output column names to Spark SQL expressions, in column order. Combine mappings with `|`.
Expressions = dict[str, str]


def aggregate(
    df: DataFrame, keys: Sequence[str], expressions: Expressions
) -> DataFrame:
    """Group by `keys` and compute the aggregate `expressions`."""
    return df.groupBy(*keys).agg(*map(expr, _alias_expressions(expressions)))


def project(
    df: DataFrame, keep_cols: Sequence[str], expressions: Expressions
) -> DataFrame:
    """Select `keep_cols` followed by the row-level `expressions`."""
    return df.selectExpr(*keep_cols, *_alias_expressions(expressions))


def unchanged(*names: str) -> Expressions:
    """Return pass-through expressions for existing columns."""
    return {name: name for name in names}


def null_unless(condition: str, expressions: Expressions) -> Expressions:
    """Wrap each expression so that it evaluates to null unless `condition` is true."""
    return {
        name: f"IF({condition}, {expression}, NULL)"
        for name, expression in expressions.items()
    }


def prevent_inlining(expression: str) -> str:
    """Wrap a large expression in a single-row generator so that Spark cannot inline it into downstream filters."""
    return f"explode(array({expression}))"


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, e.g. one per feature. Arrow avoids starting Python workers."""
    fields = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table([pa.array(column) for column in zip(*rows)], names=fields.names),
        fields,
    )


def _alias_expressions(expressions: Expressions) -> list[str]:
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]
