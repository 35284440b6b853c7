"""Corpus table schemas and helpers for reading tables and checkpointing intermediate results."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.distributed.scratch import materialize, materialize_ids
from clickloom.session import SharedSettings

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# Distinguishes rows with a shared or null id. Rows with the same id and text key are duplicates and get the same result.
TEXT_KEY = "xxhash64(coalesce(text, ''))"

_STAGING = SharedSettings(
    {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.parquet.compression.codec": "zstd",
    }
)


def table_path(corpus_dir: str, name: str) -> str:
    return f"{corpus_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table, which is expected to have at least the columns listed for it in `SCHEMAS`."""
    return spark.read.parquet(table_path(corpus_dir, name))


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Write `df` to the shared checkpoint directory, clean up its shuffle files, and read it back."""
    with _STAGING.applied(df.sparkSession):
        return materialize(df)


def checkpoint_ids(df: DataFrame) -> DataFrame:
    """Like `checkpoint_rows`, for narrow numeric rows. Small results avoid further shuffles (see `materialize_ids`)."""
    with _STAGING.applied(df.sparkSession):
        return materialize_ids(df)


def alias_columns(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Return `df` with collision-free column aliases that need no quoting, and a mapping from name to alias."""
    aliases = [f"given_{index}" for index in range(len(df.columns))]
    return df.toDF(*aliases), dict(zip(df.columns, aliases))
