"""Base classes for streaming jobs, providing checkpoints in the table store and idempotent batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clickloom.distributed.joins import join_lookup
from clickloom.distributed.scratch import materialize, short_lived_scratch
from clickloom.functions.columns import aggregate
from clickloom.session import configured
from clickloom.settings import DEFAULTS, Settings
from clickloom.sources.shop import Shop
from clickloom.sources.store import TableStore
from clickloom.streaming.sources import read_table_stream
from clickloom.streaming.tables import AppendTable, UpsertTable

# Without a watermark, state grows with the number of keys. Keep it on disk in RocksDB with changelog
# checkpointing, unless the Spark session is configured otherwise.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that maintains the table `name`. Restarted on the same store, it resumes from its checkpoint."""

    name: str
    output_mode = "append"

    def __init__(self, store: TableStore, settings: Settings = DEFAULTS) -> None:
        self.store = store
        self.settings = settings

    @property
    @abstractmethod
    def table(self) -> AppendTable:
        """The job's output table."""

    def tables(self) -> list[AppendTable]:
        """Return the output table and any auxiliary tables the job maintains."""
        return [self.table]

    def parameters(self) -> dict:
        """Return the parameters that affect the stored output. The job cannot resume if they have changed."""
        return asdict(self.settings)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one transformed micro-batch. Must be idempotent: a failed batch is replayed with the same arguments."""

    def result(self) -> DataFrame:
        """Read the result of all batches processed so far from the store."""
        return self.table.read()

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the job with the arguments of `DataStreamWriter.trigger`, such as `processingTime="1 minute"`."""
        self.store.claim(self.name, self.parameters())
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.write_batch)
        )
        spark = stream_df.sparkSession
        with configured(
            spark,
            {
                key: spark.conf.get(key, value)
                for key, value in _ROCKSDB_STATE_CONF.items()
            },
        ):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.store.root}/_checkpoints/{self.name}"
            )

    def catch_up(self, stream_df: DataFrame, every: str | None = None) -> DataFrame:
        """Process all new data and return the result. If `every` is set, keep running at that trigger interval."""
        self.start(
            stream_df,
            **({"processingTime": every} if every else {"availableNow": True}),
        ).awaitTermination()
        return self.result()

    def follow(
        self, shop: Shop, table_name: str = "action_log", every: str | None = None
    ) -> DataFrame:
        """Run `catch_up` on a shop table, failing if the source path or any previously read file has changed."""
        self.store.claim_files(self.name, shop.path(table_name))
        return self.catch_up(read_table_stream(shop, table_name), every)


class UpsertJob(StreamJob):
    """A job that upserts into a table whose primary key is `keys`."""

    keys: Sequence[str]

    @property
    def table(self) -> UpsertTable:
        return UpsertTable(self.store, self.name, self.keys)


class AggregateJob(UpsertJob):
    """A job that aggregates by `keys` in `transform` and upserts the groups updated by each batch."""

    output_mode = "update"

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_id, batch_df)


class AppendJob(StreamJob):
    """A job that writes to an append-only table."""

    partition_by: Sequence[str] = ()

    @property
    def table(self) -> AppendTable:
        return AppendTable(self.store, self.name, self.partition_by)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(batch_id, batch_df)


class DeduplicatingAppendJob(AppendJob):
    """An `AppendJob` that deduplicates rows across all batches, however late a duplicate arrives.

    Spark's streaming deduplication shuffles all duplicates of a row to one task, and would keep a second copy of the
    whole table in state. Instead, each batch is deduplicated before the shuffle and then anti-joined against the
    stored rows from the date of its earliest `time_column` value onward.
    """

    time_column: str

    @abstractmethod
    def distinct_rows(self, actions_df: DataFrame) -> DataFrame:
        """Return the deduplicated output rows for the given actions."""

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = self.distinct_rows(batch_df)
        if batch_id == 0:
            super().write_batch(deduped_df, batch_id)
            return
        with short_lived_scratch(self.store.spark):
            deduped_df = materialize(deduped_df)
            snapshot_df = self.table.after(batch_id - 1)
            existing_df = snapshot_df.filter(
                f"{self.time_column} >= {first_day(deduped_df, self.time_column)}"
            )
            super().write_batch(
                join_lookup(deduped_df, existing_df, deduped_df.columns, "left_anti"),
                batch_id,
            )


def first_day(df: DataFrame, time_column: str) -> str:
    """Return the earliest date in `time_column` as a SQL literal, so that history scans can skip older files."""
    min_date = aggregate(df, [], {"day": f"to_date(min({time_column}))"}).first().day
    return f"DATE '{min_date or date.max}'"
