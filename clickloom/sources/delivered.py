"""Shop input tables backed by CSV files ingested into a table store."""

from pyspark.sql import DataFrame

from clickloom.distributed.joins import latest_per_key
from clickloom.sources import csv
from clickloom.sources.shop import ShopTables
from clickloom.sources.store import TableStore

LAYOUTS = {
    "action_log": csv.ACTION_LAYOUT,
    "user_accounts": csv.USER_LAYOUT,
    "product_catalog": csv.PRODUCT_LAYOUT,
    "review_snapshots": csv.REVIEW_LAYOUT,
}
_PRIMARY_KEYS = {
    "user_accounts": ["user_id"],
    "product_catalog": ["sku_id"],
    "review_snapshots": ["dt", "sku_id"],
}


class IngestedShop(ShopTables):
    """Exposes the valid rows ingested by `plans.deliveries.load_files` as the four input tables.

    Actions are append-only, with the source file name as `log_month`. Accounts, products and review snapshots are
    deduplicated by primary key, keeping the latest record by file name and line number.
    """

    def __init__(self, store: TableStore) -> None:
        super().__init__()
        self._store = store

    def read(self, table: str) -> DataFrame:
        valid_df = csv.select_valid_rows(
            self._store.read_parts(LAYOUTS[table].table).drop("part")
        )
        if table in _PRIMARY_KEYS:
            return latest_per_key(valid_df, _PRIMARY_KEYS[table], csv.LINE_KEY_COLUMNS)
        return valid_df.selectExpr(*LAYOUTS[table].names, "file_name AS log_month")

    def check(self, *tables: str) -> None:
        """Raise `FileNotFoundError` if a table has no ingested files. Rows were already validated during ingestion."""
        missing = [table for table in tables if not self.state(table)]
        if missing:
            raise FileNotFoundError(
                f"no files have been loaded into {self._store.root} for {', '.join(missing)}"
            )

    def state(self, table: str) -> str:
        """Return the latest load ID, which identifies the table version because loads are append-only."""
        return max(self._store.parts(LAYOUTS[table].table), default="")
