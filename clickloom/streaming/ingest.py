"""Streaming ingestion of action CSV files."""

from pyspark.sql import DataFrame

from clickloom.distributed.scratch import short_lived_scratch
from clickloom.operators.reports import daily_volumes
from clickloom.sources.csv import (
    ACTION_LAYOUT,
    parse_lines,
    select_quarantined_lines,
    select_valid_rows,
)
from clickloom.sources.lines import number_lines
from clickloom.sources.shop import Shop
from clickloom.sources.store import TableStore
from clickloom.streaming.base import AppendJob


class FileIngest(AppendJob):
    """Appends valid lines from `sources.read_line_stream` to a typed log exactly once and quarantines invalid ones."""

    name = "live_actions"
    partition_by = ("status",)

    def parse(self, batch_df: DataFrame) -> DataFrame:
        return parse_lines(number_lines(batch_df), ACTION_LAYOUT)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(self.store.spark):
            super().write_batch(self.parse(batch_df), batch_id)

    def log(self) -> DataFrame:
        """Return the valid, typed actions ingested so far."""
        return select_valid_rows(super().result())

    def quarantine(self) -> DataFrame:
        """Return the lines rejected so far."""
        return select_quarantined_lines(super().result())

    def result(self) -> DataFrame:
        """Return the volume of valid actions per day and action type."""
        return daily_volumes(self.log())


class ExportIngest(FileIngest):
    """A `FileIngest` for files that arrive as numbered lines in the shop's `action_export` table.

    A batch may contain only some of a file's lines, so headers are looked up in the full table.
    """

    def __init__(self, store: TableStore, shop: Shop) -> None:
        super().__init__(store)
        self._shop = shop

    def parse(self, batch_df: DataFrame) -> DataFrame:
        return parse_lines(
            batch_df, ACTION_LAYOUT, headers_from=self._shop.read("action_export")
        )
