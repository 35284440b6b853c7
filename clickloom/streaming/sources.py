"""Streaming file sources with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from clickloom.distributed.files import FileSystem
from clickloom.sources.lines import locate_lines
from clickloom.sources.shop import Shop, get_schema_ddl

# Process a backlog in batches of this size to limit the work repeated after a restart.
MAX_BYTES_PER_BATCH = 256 * 1024**3


def read_table_stream(
    shop: Shop, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a shop table as a stream, picking up new files as they arrive."""
    path = shop.path(table_name)
    if not FileSystem(shop.spark, path).is_folder(path):
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        parent_dir, file_name = path.rsplit("/", 1)
        path = f"{parent_dir}/{{{file_name}}}"
    return (
        _create_stream_reader(shop.spark, files_per_batch)
        .schema(get_schema_ddl(table_name))
        .parquet(path)
    )


def read_line_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from text files moved atomically into `input_dir`. Pass each batch to `lines.number_lines`."""
    return locate_lines(
        _create_stream_reader(spark, files_per_batch).text(input_dir, lineSep="\n")
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    if files_per_batch is None:
        return spark.readStream.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
