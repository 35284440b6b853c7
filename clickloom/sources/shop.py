"""The shop's input tables and their declared schemas."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from clickloom.distributed.files import FileSystem

_TEXT_LINE_COLUMNS = {"file_name": "string", "line_no": "bigint", "line_text": "string"}

# The columns that identify an action. `log_month` is excluded because it only records the source batch.
ACTION_COLUMNS = {
    "user_id": "bigint",
    "sku_id": "bigint",
    "action_time": "timestamp_ntz",
    "model_id": "int",
    "action_type": "int",
    "cate": "int",
    "brand": "bigint",
}

SCHEMAS = {
    "action_log": ACTION_COLUMNS | {"log_month": "string"},
    "user_accounts": {
        "user_id": "bigint",
        "age": "string",
        "sex": "int",
        "user_lv_cd": "int",
        "user_reg_tm": "date",
    },
    "product_catalog": {"sku_id": "bigint", "brand": "bigint"},
    "review_snapshots": {
        "dt": "date",
        "sku_id": "bigint",
        "comment_num": "int",
        "has_bad_comment": "int",
        "bad_comment_rate": "double",
    },
    "action_export": _TEXT_LINE_COLUMNS,
    "product_export": _TEXT_LINE_COLUMNS,
    "review_export": _TEXT_LINE_COLUMNS,
    "user_export": {"file_name": "string", "line_no": "bigint", "line_bytes": "binary"},
}

FEATURE_INPUTS = ("action_log", "user_accounts", "product_catalog", "review_snapshots")


def get_schema_ddl(table: str) -> str:
    """Return the declared schema of an input table as a DDL string."""
    return ", ".join(
        f"{column} {sql_type}" for column, sql_type in SCHEMAS[table].items()
    )


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an input table or has the wrong type."""


class ShopTables(ABC):
    """Storage-independent interface to the four input tables used to compute features.

    An instance caches each table's file listing, so that all stages of a job read a consistent snapshot. Create a
    new instance to pick up later changes.
    """

    def __init__(self) -> None:
        self._listed: dict[str, DataFrame] = {}
        self._states: dict[str, str] = {}

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read a table with the columns declared in `SCHEMAS`."""

    @abstractmethod
    def check(self, *tables: str) -> None:
        """Fail fast if any of the tables cannot be read with its declared schema."""

    @abstractmethod
    def state(self, table: str) -> str:
        """Return a version string that changes whenever the table changes."""

    def fingerprint(self, *tables: str) -> dict[str, str]:
        """Return the table versions used to detect stale stored results. Call this before reading the tables."""
        for table in tables:
            if table not in self._states:
                self._states[table] = self.state(table)
                # Invalidate the cached file listing, which may be missing rows included in this version.
                self._listed.pop(table, None)
        return {table: self._states[table] for table in tables}

    @property
    def log(self) -> DataFrame:
        """The raw action log, including duplicate, late-arriving and crawler rows."""
        return self._rows("action_log")

    @property
    def accounts(self) -> DataFrame:
        """One row per user account."""
        return self._rows("user_accounts")

    @property
    def catalog(self) -> DataFrame:
        """The products to predict purchases for. May contain duplicate products."""
        return self._rows("product_catalog")

    @property
    def reviews(self) -> DataFrame:
        """Review totals per product and snapshot date. May contain duplicate snapshots."""
        return self._rows("review_snapshots")

    def _rows(self, table: str) -> DataFrame:
        cached_df = self._listed.get(table)
        return (
            self._listed.setdefault(table, self.read(table))
            if cached_df is None
            else cached_df
        )


class Shop(ShopTables):
    """Input tables stored in one directory, each as a Parquet file or subdirectory named `<table>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__()
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema, ignoring extra columns."""
        return self.spark.read.schema(get_schema_ddl(table)).parquet(self.path(table))

    def check(self, *tables: str) -> None:
        """Raise `SchemaMismatchError` on a schema mismatch. A missing column would otherwise be read as null."""
        mismatches = []
        for table in tables:
            actual_types = dict(self.spark.read.parquet(self.path(table)).dtypes)
            mismatches += [
                f"{table}.{column} should be {sql_type} but is {actual_types.get(column, 'missing')}"
                for column, sql_type in SCHEMAS[table].items()
                if actual_types.get(column) != sql_type
            ]
        if mismatches:
            raise SchemaMismatchError("; ".join(mismatches))

    def state(self, table: str) -> str:
        return FileSystem(self.spark, self.folder).fingerprint(self.path(table))
