"""Streaming sink tables that write one store partition per micro-batch."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from clickloom.distributed.joins import join_lookup, latest_per_key
from clickloom.distributed.scratch import materialize
from clickloom.functions.columns import project, create_small_dataframe
from clickloom.sources.store import TableStore, numbered_part

MAX_PARTS = 16
BUCKET_ROWS = 100_000

_BUCKET_PATH_PATTERN = re.compile(r"/bucket=([^/_]+)_(\d+)_\d+/[^/]+$")


class AppendTable:
    """An append-only table with exactly-once writes: a replayed batch overwrites its own partition.

    Each partition lists the earlier ones that are still live. Once there are `max_parts` of them, the next batch
    compacts the most recent into its own, stopping at a partition much larger than those selected so far combined.
    This size-tiered compaction bounds the number of partitions a reader merges, and rewrites a large old partition
    only after a comparable amount of data has been added.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        partition_by: Sequence[str] = (),
        max_parts: int = MAX_PARTS,
    ) -> None:
        self._store = store
        self._name = name
        self._partition_by = partition_by
        self._max_parts = max_parts

    def append(self, batch_id: int, df: DataFrame) -> None:
        retained = self._live_parts(batch_id - 1)
        to_compact = []
        partition = numbered_part(batch_id)
        if len(retained) >= self._max_parts:
            sizes = {label: self._store.size(self._name, label) for label in retained}
            while retained and (
                len(to_compact) < 2
                or sizes[retained[-1]] <= 2 * sum(map(sizes.get, to_compact))
            ):
                to_compact.append(retained.pop())
            history_df = self._store.read_parts(self._name, to_compact).unionByName(
                df.withColumn("part", lit(partition))
            )
            df = self._combined(history_df, is_everything=not retained)
        self._store.save(
            self._name,
            self._arranged(df),
            partition,
            stamp={"kept": retained},
            partition_by=self._partition_by,
        )

    def read(self) -> DataFrame:
        """Read the latest snapshot of the table."""
        return self.after(int(max(self._store.parts(self._name), default=0)))

    def after(self, batch_id: int) -> DataFrame:
        """Read the snapshot of the table as of `batch_id`, inclusive."""
        return self._store.read_parts(self._name, self._live_parts(batch_id)).drop(
            "part"
        )

    def obsolete(self) -> list[str]:
        """List the directories of partitions no longer needed for reads or for replaying the latest batch."""
        partitions = self._store.parts(self._name)
        referenced = {
            label
            for recent in partitions[-2:]
            for label in self._live_parts(int(recent))
        }
        return [
            self._store.location(self._name, partition)
            for partition in partitions
            if partition not in referenced
        ]

    def _live_parts(self, batch_id: int) -> list[str]:
        partition = numbered_part(batch_id)
        return (
            [*self._store.stamp(self._name, partition)["kept"], partition]
            if batch_id >= 0
            else []
        )

    def _combined(self, history_df: DataFrame, is_everything: bool) -> DataFrame:
        """Compact rows from several partitions, identified by the `part` column, into the contents of one."""
        return history_df.drop("part")

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df


class UpsertTable(AppendTable):
    """A merge-on-read table: each batch writes only changed rows, and reads return the latest row per key."""

    def __init__(
        self,
        store: TableStore,
        name: str,
        keys: Sequence[str],
        max_parts: int = MAX_PARTS,
    ) -> None:
        super().__init__(store, name, max_parts=max_parts)
        self._keys = keys

    def upsert(
        self, batch_id: int, df: DataFrame, retired: DataFrame | None = None
    ) -> None:
        """Upsert `df` and write tombstones for the keys in `retired`, which must not also appear in `df`."""
        delta_df = project(df, ["*"], {"is_retired": "false"})
        if retired is not None:
            delta_df = delta_df.unionByName(
                project(retired, ["*"], {"is_retired": "true"}),
                allowMissingColumns=True,
            )
        self.append(batch_id, delta_df)

    def after(self, batch_id: int) -> DataFrame:
        partitions = self._live_parts(batch_id)
        return self._current(
            self._store.read_parts(self._name, partitions), len(partitions)
        )

    def _current(self, history_df: DataFrame, num_partitions: int) -> DataFrame:
        latest_df = (
            latest_per_key(history_df, self._keys, ["part"])
            if num_partitions > 1
            else history_df
        )
        return latest_df.filter("NOT is_retired").drop(
            "part", "is_retired", *self._partition_by
        )

    def _combined(self, history_df: DataFrame, is_everything: bool) -> DataFrame:
        latest_df = latest_per_key(history_df, self._keys, ["part"])
        return latest_df.filter("NOT is_retired") if is_everything else latest_df


class BucketedUpsertTable(UpsertTable):
    """An `UpsertTable` whose lookups scan a bounded number of rows per key, regardless of table size.

    Each partition is subpartitioned by the string expression `zone`, such as a row's date. Each zone is hash-bucketed
    on the first key into enough buckets to keep each under roughly `bucket_rows` rows. Deletes passed as `retired`
    must include the full row, not just the key.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        keys: Sequence[str],
        zone: str,
        bucket_rows: int,
    ) -> None:
        super().__init__(store, name, keys)
        self._partition_by = ["bucket"]
        self._zone = {"zone": zone}
        self._bucket_rows = bucket_rows

    def append(self, batch_id: int, df: DataFrame) -> None:
        super().append(batch_id, project(df, ["*"], {"bucket": "string(NULL)"}))

    def look_up(self, batch_id: int, keys_df: DataFrame) -> DataFrame:
        """Return the rows as of `batch_id` that match `keys_df` on the first key and `zone`.

        If a row may have moved to another zone, the result is correct only if `keys_df` also includes that zone.
        """
        partitions = self._live_parts(batch_id)
        history_df = self._store.read_parts(self._name, partitions)
        bucket_specs = {
            _BUCKET_PATH_PATTERN.search(path).groups()
            for path in history_df.inputFiles()
        }
        buckets = [
            row.bucket
            for row in self._in_buckets(keys_df, bucket_specs)
            .select("bucket")
            .distinct()
            .collect()
        ]
        pruned_df = project(
            history_df.filter(col("bucket").isin(buckets)), ["*"], self._zone
        )
        return self._current(
            join_lookup(pruned_df, keys_df, keys_df.columns, "left_semi").drop("zone"),
            len(partitions),
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        zoned_df = materialize(project(df.drop("bucket"), ["*"], self._zone))
        bucket_specs = {
            (zone, count // self._bucket_rows + 1)
            for zone, count in zoned_df.groupBy("zone").count().collect()
        }
        # Without the rebalance hint, every task would write a file to every bucket.
        return (
            self._in_buckets(zoned_df, bucket_specs)
            .drop("zone")
            .hint("rebalance", "bucket")
        )

    def _in_buckets(self, df: DataFrame, bucket_specs: set[tuple]) -> DataFrame:
        """Add a `bucket` column, emitting each row once per (zone, bucket count) spec that matches its zone."""
        spec_rows = [
            (zone, int(num_buckets)) for zone, num_buckets in bucket_specs
        ] or [("", 1)]
        # Small enough to broadcast: there is at most one spec per zone and partition.
        joined_df = df.join(
            broadcast(
                create_small_dataframe(
                    df.sparkSession, spec_rows, "zone string, buckets long"
                )
            ),
            "zone",
        )
        bucket_expr = (
            f"concat_ws('_', zone, buckets, pmod(xxhash64({self._keys[0]}), buckets))"
        )
        return project(joined_df, df.columns, {"bucket": bucket_expr})
