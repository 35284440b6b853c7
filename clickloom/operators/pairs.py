"""Declarative definition of user-product pair features that depend on user-level or product-level aggregates."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from clickloom.distributed.joins import join_lookup
from clickloom.functions.actions import PAIR_KEYS, SKU_KEYS, USER_KEYS
from clickloom.functions.columns import Expressions, aggregate, project


@dataclass(frozen=True)
class PairFeatures:
    """A family of pair features. Families combined with `|` share a single pass over the actions.

    Per-user and per-product aggregates are computed separately and joined back. A window function would be shorter,
    but would send all rows of a skewed key, such as a best-selling product or a reseller, to a single task.

    Attributes:
        per_pair: Aggregates over a pair's actions, called its measures.
        per_user: Aggregates over the measures of a user's pairs.
        per_sku: Aggregates over the measures of a product's pairs.
        columns: Output feature expressions, computed from all three sets of aggregates.
    """

    per_pair: Expressions = field(default_factory=dict)
    per_user: Expressions = field(default_factory=dict)
    per_sku: Expressions = field(default_factory=dict)
    columns: Expressions = field(default_factory=dict)

    def __or__(self, other: PairFeatures) -> PairFeatures:
        return PairFeatures(
            _merge_expressions(self.per_pair, other.per_pair),
            _merge_expressions(self.per_user, other.per_user),
            _merge_expressions(self.per_sku, other.per_sku),
            _merge_expressions(self.columns, other.columns),
        )

    def measure(self, actions: DataFrame) -> DataFrame:
        """Aggregate `actions` to one row of measures per pair."""
        return aggregate(actions, PAIR_KEYS, self.per_pair)

    def finish(self, measures: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
        """Compute features for `pairs`, a subset of `measures` (default: all). Aggregates always use all `measures`."""
        pairs = measures if pairs is None else pairs
        for keys, aggs in ((SKU_KEYS, self.per_sku), (USER_KEYS, self.per_user)):
            if aggs:
                pairs = join_lookup(pairs, aggregate(measures, keys, aggs), keys)
        return project(pairs, PAIR_KEYS, self.columns)

    def compute(self, actions: DataFrame) -> DataFrame:
        """Compute one feature row per pair from `actions`."""
        return self.finish(self.measure(actions))


def _merge_expressions(left: Expressions, right: Expressions) -> Expressions:
    conflicts = sorted(
        name for name in left.keys() & right.keys() if left[name] != right[name]
    )
    if conflicts:
        raise ValueError(
            f"two feature families define these columns differently: {', '.join(conflicts)}"
        )
    return left | right
