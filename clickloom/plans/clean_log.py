"""The persisted clean log, either built in full or updated incrementally with each delivery.

Both variants are partitioned by week, so reading a window scans little data outside its date range. Logs arrive
roughly in time order, so each task writes to only a few partitions and no shuffle is needed before the write.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clickloom.distributed.joins import fits_broadcast
from clickloom.functions.columns import Expressions, aggregate, project
from clickloom.operators.cleaning import (
    ENTITY,
    ENTITY_KEYS,
    MERGE_STATS_AGGS,
    Outliers,
    dropped,
    compute_entity_stats,
    filter_as_of,
    verdict,
)
from clickloom.plans.stamps import build_cache_stamp
from clickloom.session import SharedSettings
from clickloom.settings import DEFAULTS, Settings
from clickloom.sources.shop import ACTION_COLUMNS, ShopTables
from clickloom.sources.store import (
    DEFAULT_PARTITION,
    StoreMismatch,
    TableStore,
    numbered_part,
)
from clickloom.windows import DateWindow

_WEEK = {"action_week": "trunc(to_date(action_time), 'week')"}
# Each task covers few weeks, so keep a writer open per partition to avoid a sort. Above this limit, Spark sorts.
_UNSORTED_WRITES = SharedSettings({"spark.sql.maxConcurrentOutputFileWriters": "32"})


def get_or_compute_outliers(
    shop: ShopTables,
    store: TableStore,
    settings: Settings = DEFAULTS,
    as_of: date | None = None,
) -> Outliers:
    """Return the log's outliers, using only rows before `as_of` if given.

    Detection scans the full history, so the result is stored as `outliers` and shared by jobs using the same store.
    """
    part = DEFAULT_PARTITION if as_of is None else as_of.isoformat()
    stamp = build_cache_stamp(shop, settings)
    entities = store.ensure(
        "outliers",
        lambda: dropped(compute_entity_stats(filter_as_of(shop.log, as_of)), settings),
        part,
        stamp=stamp,
    )
    return Outliers(entities, fits_broadcast(store.spark, store.size("outliers", part)))


class CleanLog:
    """A shop's persisted clean log, built lazily and reused until the source log or settings change."""

    def __init__(
        self, shop: ShopTables, store: TableStore, settings: Settings = DEFAULTS
    ) -> None:
        self._shop = shop
        self._store = store
        self._settings = settings
        self._stamp = build_cache_stamp(shop, settings)

    def rows(self) -> DataFrame:
        """Return all clean rows with the source log's columns."""
        return self._table().drop(*_WEEK)

    def extract(self, window: DateWindow) -> DataFrame:
        """Return the clean actions in `window`, stored as `window_events`."""

        def build() -> DataFrame:
            week_filter = f"action_week > DATE '{window.start - timedelta(weeks=1)}' AND action_week < DATE '{window.end}'"
            return (
                self._table()
                .filter(f"{week_filter} AND {window.holds()}")
                .selectExpr(*ACTION_COLUMNS)
            )

        return self._store.ensure(
            "window_events", build, window.label, stamp=self._stamp
        )

    def _table(self) -> DataFrame:
        def build() -> DataFrame:
            outliers = get_or_compute_outliers(self._shop, self._store, self._settings)
            return project(outliers.removed_from(self._shop.log), ["*"], _WEEK)

        return self._store.ensure(
            "clean_log", build, stamp=self._stamp, partition_by=list(_WEEK)
        )


class IncrementalCleanLog:
    """An incrementally updated clean log that matches a full rebuild after every delivery.

    Each merge updates the running entity statistics from the new rows only, then appends those rows. Outlier rows
    go to separate `withheld` files. Outlier status can change either way, so a merge rewrites just the affected files:

    - clean files containing a new outlier, to withhold its history;
    - withheld files containing a former outlier, to restore its history.

    A merge records the files it replaces in the same commit that publishes its new files, so `files` always lists
    plain Parquet files containing exactly the clean rows, usable by any reader.
    """

    TABLE = "running_clean_log"
    TALLIES = "running_tallies"
    OUTLIERS = "running_outliers"

    def __init__(self, store: TableStore, settings: Settings = DEFAULTS) -> None:
        self._store = store
        self._settings = settings
        store.claim(self.TABLE, {"verdict": verdict(settings)})

    def deliveries(self) -> list[str]:
        """Return the names of the merged deliveries, in merge order."""
        return list(self._state()["deliveries"])

    def files(self, after: str | None = None) -> list[str]:
        """List the clean files in the current snapshot, or in the snapshot right `after` the given delivery."""
        num_merges = (
            len(self.deliveries())
            if after is None
            else self.deliveries().index(after) + 1
        )
        return self._paths(self._live_files(num_merges, withheld=False))

    def rows(self, after: str | None = None) -> DataFrame:
        """Read the rows in `files`. Earlier snapshots stay readable until their `obsolete` files are removed."""
        return self._read(self.files(after))

    def obsolete(self) -> list[str]:
        """List the files replaced by later merges, which a retention job may remove."""
        return self._paths(self._replaced_files(len(self.deliveries())))

    def merge_months(self, log: DataFrame) -> list[str]:
        """Merge each `log_month` of a log as one delivery, in order, and return the months."""
        checksums = dict(
            sorted(aggregate(log, ["log_month"], _checksum_agg(log)).collect())
        )
        for month, checksum in checksums.items():
            self._merge(month, log.filter(col("log_month") == month), checksum)
        return list(checksums)

    def merge(self, delivery: str, df: DataFrame) -> None:
        """Merge a delivery idempotently, skipping it if one with the same name was already merged.

        Raises:
            StoreMismatch: If the previously merged delivery had different rows.
        """
        self._merge(delivery, df, aggregate(df, [], _checksum_agg(df)).first().digest)

    def _merge(self, delivery: str, df: DataFrame, checksum: str) -> None:
        known_checksums = self._state()["deliveries"]
        if known_checksums.get(delivery, checksum) != checksum:
            raise StoreMismatch(
                f"{delivery} was merged with {known_checksums[delivery]}, and now has {checksum}"
            )
        if delivery in known_checksums:
            return
        version = len(known_checksums)
        part = numbered_part(len(known_checksums))

        stats = compute_entity_stats(df)
        if known_checksums:
            prev_stats = self._store.read(self.TALLIES, numbered_part(version - 1))
            stats = aggregate(stats.unionByName(prev_stats), ENTITY, MERGE_STATS_AGGS)
        stats = self._store.save(self.TALLIES, stats, part)
        outliers = self._store.save(self.OUTLIERS, dropped(stats, self._settings), part)

        stale_files = set()
        if known_checksums:
            prev_outliers = self._outliers(version - 1).entities
            stale_files |= self._holding(
                outliers.subtract(prev_outliers),
                self._live_files(version, withheld=False),
            )
            stale_files |= self._holding(
                prev_outliers.subtract(outliers),
                self._live_files(version, withheld=True),
            )
            df = df.unionByName(self._read(self._paths(stale_files)))
        with _UNSORTED_WRITES.applied(self._store.spark):
            self._store.save(
                self.TABLE,
                self._outliers(version).flagged_in(
                    project(df, ["*"], _WEEK), "withheld"
                ),
                part,
                stamp={
                    "deliveries": known_checksums | {delivery: checksum},
                    "replaces": sorted(stale_files),
                },
                partition_by=[*_WEEK, "withheld"],
            )

    def _holding(self, entities: DataFrame, files: set[str]) -> set[str]:
        """Return the `files` containing rows for any of `entities`. Only the user and product id columns are read."""
        lookup = Outliers.measured(entities)
        if not files or lookup.entities.isEmpty():
            return set()
        ids_df = self._read(self._paths(files)).select(
            *ENTITY_KEYS.values(), "_metadata.file_path"
        )
        matched_files = (
            lookup.flagged_in(ids_df, "is_wanted")
            .filter("is_wanted")
            .select("file_path")
            .distinct()
        )
        return {self._name_of(row.file_path) for row in matched_files.collect()}

    def _live_files(self, num_merges: int, withheld: bool) -> set[str]:
        all_paths = self._store.read_parts(
            self.TABLE, map(numbered_part, range(num_merges))
        ).inputFiles()
        names = {
            name
            for name in map(self._name_of, all_paths)
            if ("/withheld=true/" in name) == withheld
        }
        return names - self._replaced_files(num_merges)

    def _replaced_files(self, num_merges: int) -> set[str]:
        stamps = (
            self._store.stamp(self.TABLE, numbered_part(version))
            for version in range(num_merges)
        )
        return {name for stamp in stamps for name in stamp["replaces"]}

    def _name_of(self, path: str) -> str:
        return path.rsplit(f"/{self.TABLE}/", 1)[1]

    def _paths(self, names: set[str]) -> list[str]:
        return [f"{self._store.root}/{self.TABLE}/{name}" for name in sorted(names)]

    def _read(self, paths: list[str]) -> DataFrame:
        schema = (
            self._store.read(self.TABLE, numbered_part(0))
            .drop(*_WEEK, "withheld")
            .schema
        )
        return self._store.spark.read.schema(schema).parquet(*paths)

    def _state(self) -> dict:
        latest_part = max(self._store.parts(self.TABLE), default=None)
        return (
            self._store.stamp(self.TABLE, latest_part)
            if latest_part
            else {"deliveries": {}}
        )

    def _outliers(self, version: int) -> Outliers:
        store, part = self._store, numbered_part(version)
        return Outliers(
            store.read(self.OUTLIERS, part),
            fits_broadcast(store.spark, store.size(self.OUTLIERS, part)),
        )


def _checksum_agg(df: DataFrame) -> Expressions:
    """Build a checksum aggregate that is sensitive to row values and duplicates, but not to row or column order."""
    hash_args = ", ".join(f"`{name}`, `{name}` IS NULL" for name in sorted(df.columns))
    # Sum the hashes in 16-bit chunks to avoid overflow without per-row decimal arithmetic.
    hash_chunks = {
        shift: f"shiftright(xxhash64({hash_args}), {shift})"
        for shift in (0, 16, 32, 48)
    }
    sums = {
        shift: f"sum({bits})" if shift == 48 else f"sum({bits} & 65535)"
        for shift, bits in hash_chunks.items()
    }
    total = " + ".join(
        f"CAST({chunk_sum} AS decimal(19)) * {2**shift}BD"
        for shift, chunk_sum in sums.items()
    )
    return {"digest": f"concat(count(*), ' rows of digest ', coalesce({total}, 0))"}
