"""Rankings and running totals that avoid shuffling all rows, or all rows of a key, to a single task."""

from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc

from clickloom.distributed.scratch import materialize
from clickloom.functions.columns import Expressions, aggregate, project


def add_running_totals(
    df: DataFrame, order_by: Sequence[str], amounts: Expressions
) -> tuple[DataFrame, dict[str, int]]:
    """Add inclusive running totals of the integer `amounts`, and return the result with the grand totals.

    `order_by` lists columns, each optionally followed by ` DESC`, and must have no ties. The rows are range
    partitioned, and each partition's cumulative sum is offset by the total of the preceding partitions. Only the
    subtotals, one row per shuffle partition, are collected to the driver.
    """
    ranged_df = _assign_range_ids(df, order_by)
    subtotals_df = aggregate(
        ranged_df,
        ["range_id"],
        {name: f"sum({amount})" for name, amount in amounts.items()},
    )
    subtotals = {row.range_id: row for row in subtotals_df.collect()}
    range_ids = range(max(subtotals, default=0) + 1)

    over_clause = f"OVER (PARTITION BY range_id ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING)"
    running_exprs, totals = {}, {}
    for name, amount in amounts.items():
        *offsets, totals[name] = accumulate(
            (subtotals[i][name] if i in subtotals else 0 for i in range_ids), initial=0
        )
        running_exprs[name] = (
            f"array({', '.join(map(str, offsets))})[range_id] + sum({amount}) {over_clause}"
        )
    return (
        project(
            ranged_df.repartitionById(len(range_ids), "range_id"),
            df.columns,
            running_exprs,
        ),
        totals,
    )


def with_previous_row(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a `previous` struct with the preceding row's `order_by` columns, which sort ascending and must have no ties.

    The rows are range partitioned, splitting hot keys if necessary. The last sort key of each partition is copied
    into the next so that `lag` works across partition boundaries.
    """
    ranged_df = _assign_range_ids(df, order_by)
    sort_key = f"struct({', '.join(order_by)})"
    range_ids = sorted(
        row.range_id for row in ranged_df.select("range_id").distinct().collect()
    ) or [0]
    successors = ", ".join(
        f"{prev_id}, {next_id}" for prev_id, next_id in pairwise([-1, *range_ids])
    )
    boundary_df = aggregate(
        ranged_df.filter(f"range_id < {range_ids[-1]}"),
        ["range_id"],
        {"last": f"max({sort_key})"},
    )
    boundary_df = boundary_df.selectExpr(
        "last.*", f"map({successors})[range_id] AS range_id", "true AS handed_over"
    )
    union_df = ranged_df.unionByName(
        boundary_df, allowMissingColumns=True
    ).repartitionById(range_ids[-1] + 1, "range_id")
    lag_expr = (
        f"lag({sort_key}) OVER (PARTITION BY range_id ORDER BY {', '.join(order_by)})"
    )
    lagged_df = project(union_df, ["*"], {"previous": lag_expr})
    return lagged_df.filter("handed_over IS NULL").selectExpr(*df.columns, "previous")


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Add a global 1-based row number by `order_by` as `output_col`, and return the result with the row count."""
    numbered_df, totals = add_running_totals(df, order_by, {output_col: "1"})
    return numbered_df, totals[output_col]


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int, output_col: str
) -> DataFrame:
    """Return the first `n` rows per key by `order_by`, with a 1-based row number in `output_col`.

    Spark applies limits of up to 1,000 within each input partition before the shuffle, so a hot key sends at most
    `n` rows per partition to its final task.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    return project(df, ["*"], {output_col: row_number_expr}).filter(
        f"{output_col} <= {n}"
    )


def _assign_range_ids(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range partition by `order_by` and add `range_id`. Materialize the result, as a retry could change the bounds."""
    sort_keys = [
        desc(key.removesuffix(" DESC")) if key.endswith(" DESC") else asc(key)
        for key in order_by
    ]
    return materialize(
        df.repartitionByRange(*sort_keys).selectExpr(
            "*", "spark_partition_id() AS range_id"
        )
    )
