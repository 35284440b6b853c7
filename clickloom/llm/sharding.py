"""Partition documents into size-bounded shards using extendible hashing.

Each shard is named after the hash prefix its documents share. All documents start in one bucket, and an oversized
bucket splits on the next bit. Adding documents therefore changes only the shards that overflow.

The directory maps hash prefixes to shards. It has one page (a lookup table) per `PAGE_BITS` bits. Later pages cover
only the buckets that are still oversized, so a single deep bucket does not repeatedly double the whole directory.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from clickloom.distributed.joins import join_lookup, broadcast_if_small
from clickloom.functions.columns import aggregate
from clickloom.llm.tables import checkpoint_rows

MAX_SHARD_BYTES = 16 * 1024**2
MIN_TASK_BYTES = 16 * 1024**2
PAGE_BITS = 12
HASH_BITS = 63

_BUCKET_TOTALS = {
    "bytes": "sum(bytes)",
    "lowest": "min(lowest)",
    "highest": "max(highest)",
}


def assign_shards(
    documents: DataFrame, max_shard_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Add `shard` ("s" plus the hash prefix bits), `shard_depth` and `shard_bytes` (the shard's total text size).

    A shard holds at most `max_shard_bytes` of UTF-8 text, except that a longer text gets its own shard. Null text
    counts as empty. Rows are hashed by `doc_id`, so rows with the same id or a null id are co-located; if they do
    not fit in one shard, their hashes are salted. Existing columns with the three new names are overwritten, and all
    others pass through. Empty input produces no shards.
    """
    return _compute_shard_assignments(documents, max_shard_bytes)[0]


def write_shards(
    documents: DataFrame, folder: str, max_shard_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Write the result of `assign_shards` to the new `folder`, one Parquet file per shard, and read it back.

    There is one write task per full shard's worth of text. The hash space is split into equal ranges, and each task
    writes the shards that start in its range, so the data per task does not grow with the corpus.
    """
    sharded_df, sizes_df = _compute_shard_assignments(documents, max_shard_bytes)
    total_bytes = sizes_df.selectExpr("coalesce(sum(bytes), 0)").first()[0]
    n_partitions = total_bytes // max(max_shard_bytes, MIN_TASK_BYTES) + 1
    range_start = "bigint(conv(replace(shard, 's', '0'), 2, 10)) / pow(2, shard_depth)"
    repartitioned_df = sharded_df.repartitionById(
        n_partitions, expr(f"int({range_start} * {n_partitions})")
    )
    repartitioned_df.write.partitionBy("shard").parquet(folder, compression="zstd")
    return documents.sparkSession.read.schema(sharded_df.schema).parquet(folder)


def _compute_shard_assignments(
    documents: DataFrame, max_shard_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their shard columns, and a checkpointed DataFrame of each row's `hash` and `bytes`."""
    if max_shard_bytes < 1:
        raise ValueError("max_shard_bytes must be positive")
    rows = documents.select(
        struct("*").alias("document"),
        _hash(col("doc_id")).alias("hash"),
        expr("bigint(coalesce(octet_length(text), 0))").alias("bytes"),
    )
    sizes_df = checkpoint_rows(rows.select("hash", "bytes"))
    oversized_df = aggregate(
        sizes_df,
        ["hash"],
        {"overfull": f"count(*) > 1 AND sum(bytes) > {max_shard_bytes}"},
    )
    oversized_df = broadcast_if_small(oversized_df.filter("overfull").select("hash"))
    if not oversized_df.isEmpty():
        rows = _salt_oversized_hashes(rows, oversized_df)
        sizes_df = checkpoint_rows(rows.select("hash", "bytes"))

    entry_cols = []
    for depth, page_df in _build_shard_directory(sizes_df, max_shard_bytes).items():
        entry_cols.append(f"entry_{depth}")
        rows = join_lookup(
            rows.withColumn("cell", expr(_hash_prefix_expr("hash", depth))),
            page_df,
            ["cell"],
        )
        rows = rows.withColumnRenamed("entry", entry_cols[-1])
    entry = coalesce(*entry_cols)
    document = col("document")
    for field in ("shard", "shard_depth", "shard_bytes"):
        document = document.withField(field, entry[field])
    return rows.select(document.alias("document")).select("document.*"), sizes_df


def _salt_oversized_hashes(rows: DataFrame, overfull: DataFrame) -> DataFrame:
    """Rehash each row whose hash is in `overfull` with a unique salt. Checkpoint them so retries are deterministic."""
    skewed_df = rows.join(overfull, "hash", "left_semi")
    skewed_df = checkpoint_rows(
        skewed_df.withColumn("hash", _hash(col("hash"), monotonically_increasing_id()))
    )
    return rows.join(overfull, "hash", "left_anti").unionByName(skewed_df)


def _build_shard_directory(
    sizes_df: DataFrame, max_shard_bytes: int
) -> dict[int, DataFrame]:
    """Return directory pages keyed by prefix length, each mapping a non-empty `cell` to its shard `entry`."""
    stop_condition = f"(bytes <= {max_shard_bytes} OR lowest = highest)"
    pages = {}
    for first_depth in count(0, PAGE_BITS):
        depth = min(first_depth + PAGE_BITS, HASH_BITS)
        bucketed_df = sizes_df.selectExpr(
            f"{_hash_prefix_expr('hash', depth)} AS cell",
            "bytes",
            "hash AS lowest",
            "hash AS highest",
        )
        cells = checkpoint_rows(aggregate(bucketed_df, ["cell"], _BUCKET_TOTALS))
        pages[depth] = broadcast_if_small(
            _build_directory_page(cells, first_depth, depth, stop_condition)
        )
        oversized_df = cells.filter(f"NOT {stop_condition}").select("cell")
        if oversized_df.isEmpty():
            return pages
        remaining_df = bucketed_df.join(
            broadcast_if_small(oversized_df), "cell", "left_semi"
        )
        sizes_df = checkpoint_rows(remaining_df.selectExpr("lowest AS hash", "bytes"))


def _build_directory_page(
    cells: DataFrame, first_depth: int, last_depth: int, settled: str
) -> DataFrame:
    """Map each cell to its shortest prefix matching the `settled` predicate, where bit-by-bit splitting would stop."""
    ancestors_df = cells.selectExpr(
        "*", f"explode(sequence({first_depth}, {last_depth})) AS depth"
    )
    ancestors_df = ancestors_df.withColumn(
        "prefix", expr(_hash_prefix_expr("lowest", "depth"))
    )
    buckets_df = aggregate(ancestors_df, ["depth", "prefix"], _BUCKET_TOTALS).filter(
        settled
    )
    candidates_df = join_lookup(
        ancestors_df.select("cell", "depth", "prefix"),
        buckets_df,
        ["depth", "prefix"],
        "inner",
    )
    entry_expr = "struct(concat('s', lpad(bin(prefix), depth, '0')) AS shard, depth AS shard_depth, bytes AS shard_bytes)"
    return aggregate(candidates_df, ["cell"], {"entry": f"min_by({entry_expr}, depth)"})


def _hash(*columns: Column) -> Column:
    return shiftrightunsigned(xxhash64(*columns), 64 - HASH_BITS)


def _hash_prefix_expr(hash_column: str, depth: int | str) -> str:
    return f"shiftright({hash_column}, {HASH_BITS} - {depth})"
