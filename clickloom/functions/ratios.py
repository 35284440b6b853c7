"""Ratio and summary statistic expressions, with the library's conventions for zero denominators."""

from collections.abc import Iterable

from clickloom.functions.actions import (
    ACTION_NAMES,
    INTEREST_TYPES,
    PURCHASE,
    sum_over_action_types,
    expand_per_action_type,
)
from clickloom.functions.columns import Expressions

# Aggregate function for each statistic suffix. Standard deviation uses n - 1 and is null for a single value.
STATISTICS = {
    "avg": "avg",
    "mean": "avg",
    "min": "min",
    "max": "max",
    "std": "stddev_samp",
}


def share(numerator: str, denominator: str) -> str:
    """Return a division expression that is null if `denominator` is zero."""
    return f"try_divide({numerator}, {denominator})"


def conversion(purchase_count: str, step_count: str) -> str:
    """Return a funnel step's conversion rate expression: -1 if only purchases occurred, null if both counts are 0."""
    return f"CASE WHEN {step_count} > 0 THEN {purchase_count} / {step_count} WHEN {purchase_count} > 0 THEN -1D END"


def conversion_exprs(
    name_template: str, count_template: str, steps: Iterable[int] = INTEREST_TYPES
) -> Expressions:
    """Build one conversion rate expression per funnel step.

    `name_template` contains `{step}`, and `count_template` counts the actions of type `{t}`.
    """
    purchase_count = count_template.format(t=PURCHASE)
    return {
        name_template.format(step=ACTION_NAMES[t]): conversion(
            purchase_count, count_template.format(t=t)
        )
        for t in steps
    }


def action_mix(name_template: str, count_template: str) -> Expressions:
    """Build expressions for the six action counts, their total (named with `all` for `{t}`) and their shares of it."""
    total = sum_over_action_types(count_template)
    return (
        expand_per_action_type(name_template, count_template)
        | {name_template.format(t="all"): total}
        | expand_per_action_type(f"{name_template}_ratio", share(count_template, total))
    )


def statistic_exprs(
    prefix: str, value_expr: str, suffixes: Iterable[str]
) -> Expressions:
    """Build aggregate expressions over `value_expr`, named `<prefix>_<suffix>`."""
    return {
        f"{prefix}_{suffix}": f"{STATISTICS[suffix]}({value_expr})"
        for suffix in suffixes
    }
