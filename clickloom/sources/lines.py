"""Read text files as numbered lines, so that a rejected record can be traced to its source file and line."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickloom.distributed.joins import join_lookup, broadcast_if_small
from clickloom.distributed.scratch import materialize
from clickloom.functions.columns import aggregate, project


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read files, directories or globs in any ASCII-compatible encoding as (`file_name`, `line_no`, `line_bytes`).

    Files are identified by base name, so names must be unique across directories.
    """
    return number_lines(locate_lines(spark.read.text(paths, lineSep="\n")))


def locate_lines(text_df: DataFrame) -> DataFrame:
    """Select raw line bytes with file and split metadata from a batch or streaming text source."""
    return text_df.selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_path",
        "_metadata.file_block_start AS split_start",
        "binary(value) AS line_bytes",
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Assign one-based line numbers within each file to the output of `locate_lines`.

    A large file is read by many tasks. Each numbers the lines of its own split, and these numbers are offset by the
    line counts of the preceding splits. This avoids shuffling or sorting the lines themselves.
    """
    split_keys = ["file_path", "split_start"]
    indexed_df = materialize(
        project(lines, ["*"], {"serial": "monotonically_increasing_id()"})
    )
    split_sizes = aggregate(
        indexed_df,
        ["file_name", *split_keys],
        {"first_serial": "min(serial)", "size": "count(*)"},
    )
    window_spec = "OVER (PARTITION BY file_name ORDER BY split_start)"
    offset_expr = f"""IF(file_path = min(file_path) {window_spec}, sum(size) {window_spec} - size - first_serial + 1,
                   raise_error('several files are named ' || file_name))"""
    offsets_df = project(split_sizes, split_keys, {"shift": offset_expr})
    joined_df = join_lookup(indexed_df, broadcast_if_small(offsets_df), split_keys)
    return joined_df.selectExpr("file_name", "serial + shift AS line_no", "line_bytes")
