"""Removal of high-volume traffic that never converts: crawler-like users and dead product listings."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from clickloom.distributed.bloom import BloomFilter
from clickloom.distributed.joins import get_max_bloom_filter_bytes, fits_broadcast
from clickloom.distributed.scratch import materialize_with_size
from clickloom.functions.actions import IS_PURCHASE, count_where
from clickloom.functions.columns import aggregate, project, unchanged
from clickloom.functions.times import midnight
from clickloom.settings import DEFAULTS, Settings
from clickloom.windows import DateWindow

ENTITY_KEYS = {"user": "user_id", "sku": "sku_id"}
ENTITY = ("entity", "entity_id")

# Aggregates for outlier detection: the first set computes stats from actions, the second merges partial stats.
ENTITY_STATS_AGGS = {
    "row_count": "count(*)",
    "purchases": count_where(IS_PURCHASE),
    "first_seen": "min(action_time)",
}
MERGE_STATS_AGGS = {
    "row_count": "sum(row_count)",
    "purchases": "sum(purchases)",
    "first_seen": "min(first_seen)",
}


def compute_entity_stats(log: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Compute row count, purchase count and first action time per user and per product, split by any `extra_keys`."""
    unpivoted = log.selectExpr(
        "*",
        "stack(2, true, bigint(user_id), false, bigint(sku_id)) AS (is_user, entity_id)",
    )
    stats = aggregate(
        unpivoted, ["is_user", "entity_id", *extra_keys], ENTITY_STATS_AGGS
    )
    return project(
        stats,
        [],
        {"entity": "IF(is_user, 'user', 'sku')"}
        | unchanged("entity_id", *extra_keys, *ENTITY_STATS_AGGS),
    )


def verdict(settings: Settings = DEFAULTS) -> str:
    """Build SQL that classifies an entity as `below_limit`, `cleared` (has a purchase), `spared_new` or `dropped`."""
    return f"""CASE
        WHEN row_count < IF(entity = 'user', {settings.user_row_limit}, {settings.sku_row_limit}) THEN 'below_limit'
        WHEN purchases > 0 THEN 'cleared'
        WHEN entity = 'user' AND first_seen >= {midnight(settings.new_user_since)} THEN 'spared_new'
        ELSE 'dropped' END"""


def dropped(stats: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the users and products that cleaning removes, without their stats columns."""
    return stats.filter(f"{verdict(settings)} = 'dropped'").drop(*ENTITY_STATS_AGGS)


@dataclass(frozen=True)
class Outliers:
    """The materialized list of users and products to drop.

    Its size is measured before use. A small enough list is broadcast, so the log is filtered during the scan without
    a shuffle. For a larger list, a Bloom filter identifies nearly all rows as clean during the scan, and only the
    possible matches are shuffled and checked exactly.
    """

    entities: DataFrame
    broadcast: bool

    @classmethod
    def among(cls, stats: DataFrame, settings: Settings = DEFAULTS) -> "Outliers":
        return cls.measured(dropped(stats, settings))

    @classmethod
    def measured(cls, entities: DataFrame) -> "Outliers":
        materialized, size = materialize_with_size(entities)
        return cls(materialized, fits_broadcast(entities.sparkSession, size))

    def removed_from(self, df: DataFrame) -> DataFrame:
        """Return the rows in which neither the user nor the product is an outlier."""
        if self.broadcast:
            return self._joined(df, "left_anti")
        clean_rows, possible_outliers = self._screened(df)
        return clean_rows.union(self._joined(possible_outliers, "left_anti"))

    def clean(self, log: DataFrame, window: DateWindow) -> DataFrame:
        """Filter the log to `window` and remove outliers."""
        return self.removed_from(log.filter(window.holds()))

    def flagged_in(self, df: DataFrame, flag_column: str) -> DataFrame:
        """Add a boolean `flag_column` that is true where the row's user or product is an outlier."""
        flag_exprs = {
            flag_column: "dropped_user IS NOT NULL OR dropped_sku IS NOT NULL"
        }
        if self.broadcast:
            return project(self._joined(df, "left"), df.columns, flag_exprs)
        clean_rows, possible_outliers = self._screened(df)
        checked_rows = project(
            self._joined(possible_outliers, "left"), df.columns, flag_exprs
        )
        return project(clean_rows, ["*"], {flag_column: "false"}).union(checked_rows)

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        for entity, key in ENTITY_KEYS.items():
            ids = self.entities.filter(f"entity = '{entity}'").selectExpr(
                f"entity_id AS dropped_{entity}"
            )
            df = df.join(
                F.broadcast(ids) if self.broadcast else ids,
                expr(f"{key} = dropped_{entity}"),
                how,
            )
        return df

    @cached_property
    def _bloom(self) -> BloomFilter:
        return BloomFilter(
            self.entities,
            ", ".join(ENTITY),
            get_max_bloom_filter_bytes(self.entities.sparkSession),
        )

    def _screened(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Use the Bloom filter to split `df` into definitely clean rows and possible outliers."""
        probed = df
        for entity, key in ENTITY_KEYS.items():
            probed = self._bloom.test(
                probed, f"'{entity}', bigint({key})", f"suspect_{entity}"
            )
        might_match = "(suspect_user OR suspect_sku)"
        return probed.filter(f"NOT {might_match}").selectExpr(
            *df.columns
        ), probed.filter(might_match).selectExpr(*df.columns)


def outliers_by_cutoff(
    log: DataFrame, cutoffs: Iterable[date], settings: Settings = DEFAULTS
) -> dict[date, Outliers]:
    """Compute point-in-time outliers for each cutoff date in a single pass over the log."""
    cutoffs = sorted(set(cutoffs))
    first_cutoff_cases = " ".join(
        f"WHEN action_time < {midnight(day)} THEN DATE '{day}'" for day in cutoffs
    )
    cutoff_literals = ", ".join(f"DATE '{day}'" for day in cutoffs)
    bucketed = project(
        filter_as_of(log, cutoffs[-1]),
        ["*"],
        {"known_from": f"CASE {first_cutoff_cases} END"},
    )
    exploded = project(
        compute_entity_stats(bucketed, ["known_from"]),
        ["*"],
        {"cutoff": f"explode(array({cutoff_literals}))"},
    )
    stats = aggregate(
        exploded.filter("cutoff >= known_from"), [*ENTITY, "cutoff"], MERGE_STATS_AGGS
    )
    entities, size = materialize_with_size(dropped(stats, settings))
    can_broadcast = fits_broadcast(log.sparkSession, size)
    return {
        day: Outliers(entities.filter(f"cutoff = DATE '{day}'"), can_broadcast)
        for day in cutoffs
    }


def filter_as_of(log: DataFrame, as_of: date | None) -> DataFrame:
    """Return the actions before the start of `as_of`, or the whole log if it is None."""
    return log if as_of is None else log.filter(f"action_time < {midnight(as_of)}")


def clean_log(log: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Remove outliers from the log. Users and products are classified once and independently, so no purchase is lost."""
    return Outliers.among(compute_entity_stats(log), settings).removed_from(log)


def clean_window(
    log: DataFrame,
    window: DateWindow,
    settings: Settings = DEFAULTS,
    as_of: date | None = None,
) -> DataFrame:
    """Return the cleaned actions of one window, the input to nearly every feature.

    Outliers are detected on the whole log. Pass `as_of` to use only earlier actions. Training sets must do so to avoid
    label leakage: otherwise a purchase in the label window would keep its user from being dropped.
    """
    return Outliers.among(
        compute_entity_stats(filter_as_of(log, as_of)), settings
    ).clean(log, window)


def outlier_audit(log: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return every user and product without a purchase, with its row count, first action time and verdict."""
    unconverted = compute_entity_stats(log).filter("purchases = 0")
    return project(
        unconverted,
        ENTITY,
        unchanged("row_count", "first_seen") | {"verdict": verdict(settings)},
    )
