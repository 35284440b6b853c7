import re
from collections import Counter
from pathlib import Path

import xxhash

from clickloom.distributed.joins import BROADCAST_SETTING
from clickloom.llm import sharding
from clickloom.llm.sharding import assign_shards, write_shards
from clickloom.session import configured
from tests.llm.support import documents, sort_rows, get_executed_plan
from tests.support import to_sorted_rows

LIMIT = 100


def split_by_bit_prefix(doc_sizes: dict[int, int], prefix: str = "") -> dict[int, str]:
    def hash_to_bits(doc_id: int) -> str:
        return f"{xxhash.xxh64_intdigest(doc_id.to_bytes(8, 'little'), seed=42):064b}"

    if sum(doc_sizes.values()) <= LIMIT or len(doc_sizes) == 1:
        return dict.fromkeys(doc_sizes, f"s{prefix}")
    shards = {}
    for child_prefix in (f"{prefix}0", f"{prefix}1"):
        shards |= split_by_bit_prefix(
            {
                key: size
                for key, size in doc_sizes.items()
                if hash_to_bits(key).startswith(child_prefix)
            },
            child_prefix,
        )
    return shards


def test_splits_only_oversized_buckets_including_deep_prefixes_without_broadcast(spark):
    texts = {
        doc_id: [None, "", "é" * 5, "a" * 60, "b" * LIMIT, "c" * 250][doc_id % 6]
        for doc_id in range(600)
    }
    expected = split_by_bit_prefix(
        {doc_id: len((text or "").encode()) for doc_id, text in texts.items()}
    )
    assert (
        len({len(shard) for shard in expected.values()}) > 8
        and max(map(len, expected.values())) > 14
    )

    docs_df = documents(spark, texts.items())
    with configured(
        spark, {BROADCAST_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        sharded_df = assign_shards(docs_df, LIMIT)
        assert {row.doc_id: row.shard for row in sharded_df.collect()} == expected
    assert sharded_df.columns == [
        *docs_df.columns,
        "shard",
        "shard_depth",
        "shard_bytes",
    ]
    assert not re.search("Python|Arrow", get_executed_plan(sharded_df))


def test_written_shards_respect_size_limit_with_skewed_ids(spark, tmp_path):
    rows = (
        [(7, "a repeated row")] * 30
        + [(None, f"no id {i}") for i in range(20)]
        + [(8, "a"), (8, "b")]
    )
    written_rows = write_shards(
        documents(spark, rows).selectExpr("*", "0 AS shard"),
        f"{tmp_path}/shards",
        LIMIT,
    ).collect()

    shard_sizes = Counter()
    for row in written_rows:
        shard_sizes[row.shard] += len(row.text)
    assert sort_rows((row.doc_id, row.text) for row in written_rows) == sort_rows(rows)
    assert all(
        row.shard_bytes == shard_sizes[row.shard] <= LIMIT
        and row.shard_depth == len(row.shard) - 1
        for row in written_rows
    )
    assert len({row.shard for row in written_rows if row.doc_id == 8}) == 1
    assert not any(
        shard.startswith(prefix)
        for prefix in shard_sizes
        for shard in shard_sizes
        if shard != prefix
    )
    assert len(list(Path(tmp_path).glob("shards/shard=*/*.parquet"))) == len(
        shard_sizes
    )


def test_write_tasks_scale_with_text_size_and_cover_contiguous_shards(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sharding, "MIN_TASK_BYTES", 4 * LIMIT)
    docs_df = documents(spark, [(doc_id, "a" * LIMIT) for doc_id in range(30)])
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        write_shards(docs_df, f"{tmp_path}/shards", LIMIT)
    task_ids = [
        file.name.split("-")[1]
        for file in sorted(Path(tmp_path).glob("shards/shard=*/*.parquet"))
    ]
    assert (
        len(task_ids) == 30
        and 5 < len(set(task_ids)) <= 8
        and task_ids == sorted(task_ids)
    )


def test_small_input_yields_one_shard_and_empty_input_yields_none(spark, tmp_path):
    sharded_df = assign_shards(documents(spark, [(1, "a"), (2, None)]))
    assert (
        to_sorted_rows(sharded_df.select("shard", "shard_depth", "shard_bytes"))
        == [("s", 0, 1)] * 2
    )
    assert write_shards(documents(spark, []), f"{tmp_path}/shards").count() == 0
