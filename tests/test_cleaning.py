from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clickloom import DEFAULTS, DateWindow
from clickloom.distributed import bloom, files, joins
from clickloom.distributed.joins import BROADCAST_SETTING
from clickloom.operators import cleaning
from clickloom.plans.clean_log import CleanLog, IncrementalCleanLog
from clickloom.queries import tables
from clickloom.session import configured
from clickloom.sources.shop import ACTION_COLUMNS, Shop
from clickloom.sources.store import StoreMismatch
from tests.support import (
    action,
    make_arrow_table,
    assert_same_table,
    index_by_key,
    failing_once,
    frame,
    to_sorted_rows,
    write_shop,
)

STRICT_SETTINGS = replace(DEFAULTS, user_row_limit=3, sku_row_limit=4)
APRIL = DateWindow.parse("2016-04-01", "2016-04-11")
LOG = [
    *[action(1, sku, "04-02") for sku in (50, 50, 1)],
    *[action(2, sku, "04-02") for sku in (50, 50)],
    *[action(3, 3, "04-07")] * 3,
    *[action(4, 4, "04-02")] * 3,
    action(4, 4, "04-12", 4),
    *[action(5, 5, "04-02", 7)] * 2,
]


def collect_user_ids(df) -> list[int]:
    return sorted({row.user_id for row in df.collect()})


@pytest.mark.parametrize(
    "broadcast_limit", ["100000", "0"], ids=["broadcast", "screened"]
)
def test_user_and_sku_outliers_are_detected_independently_on_raw_log(
    spark, broadcast_limit
):
    log_df = frame(spark, "action_log", LOG)
    with configured(spark, {BROADCAST_SETTING: broadcast_limit}):
        outliers = cleaning.Outliers.among(
            cleaning.compute_entity_stats(log_df), STRICT_SETTINGS
        )
        assert outliers.broadcast == (broadcast_limit != "0")
        assert [
            row[-1] for row in to_sorted_rows(outliers.flagged_in(log_df, "dropped"))
        ] == [True] * 5 + [False] * 9
        assert to_sorted_rows(cleaning.clean_log(log_df, STRICT_SETTINGS)) == LOG[5:]
        assert cleaning.clean_window(log_df, APRIL, STRICT_SETTINGS).count() == 8


def test_bloom_filter_false_positives_are_not_dropped(spark, monkeypatch):
    monkeypatch.setattr(joins, "SMALLEST_FILTER_BYTES", 64)
    df = spark.range(2000).selectExpr("int(id) AS user_id", "id AS sku_id")
    outliers_df = spark.range(0, 2000, 10).selectExpr(
        "IF(id < 1000, 'user', 'sku') AS entity", "id AS entity_id"
    )
    assert (
        joins.add_might_match_flag(
            df, outliers_df.toDF("entity", "sku_id"), "sku_id", "passes"
        )
        .filter("passes")
        .count()
        == 200
    )
    with configured(spark, {BROADCAST_SETTING: "0"}):
        candidates_df = joins.add_might_match_flag(
            df, outliers_df.toDF("entity", "sku_id"), "sku_id", "passes"
        ).filter("passes")
        assert (
            candidates_df.filter("sku_id % 10 = 0").count()
            == 200
            < candidates_df.count()
            < 2000
        )
        clean_df = cleaning.Outliers(outliers_df, broadcast=False).removed_from(df)
    assert collect_user_ids(clean_df) == [i for i in range(2000) if i % 10]


@pytest.mark.parametrize("listed", [1_000, 300_000])
def test_bloom_filter_size_scales_with_key_count(spark, listed):
    flagged_df = bloom.BloomFilter(spark.range(listed), "id", 2**20).test(
        spark.range(listed + 50_000), "id", "passes"
    )
    assert listed <= flagged_df.filter("passes").count() < listed + 500
    assert flagged_df.filter(f"id < {listed} AND NOT passes").isEmpty()


@pytest.mark.parametrize(
    "few_files", [500, 0], ids=["listed by the application", "listed by a job"]
)
def test_same_size_rewrite_of_partition_file_rebuilds_clean_log(
    spark, store, tmp_path, monkeypatch, few_files
):
    monkeypatch.setattr(files, "FEW_FILES", few_files)
    file = tmp_path / "shop/action_log.parquet/log_month=2016-04/rows.parquet"
    file.parent.mkdir(parents=True)
    file_sizes = set()
    for user_id in (111, 222):
        pq.write_table(
            make_arrow_table(ACTION_COLUMNS, [action(user_id, 1, "04-02")[:-1]]), file
        )
        file_sizes.add(file.stat().st_size)
        assert collect_user_ids(
            CleanLog(Shop(spark, tmp_path / "shop"), store).rows()
        ) == [user_id]
    assert len(file_sizes) == 1


def test_window_events_reuses_materialized_clean_log(spark, tmp_path, caplog):
    shop_dir = write_shop(tmp_path / "shop", action_log=LOG)
    assert (
        tables.clean_events(spark, shop_dir).inputFiles()
        == tables.clean_events(spark, shop_dir).inputFiles()
    )
    with caplog.at_level("INFO", "clickloom"):
        tables.window_events(spark, shop_dir)
    assert "reusing clean_log" in caplog.text


def test_outlier_audit_reports_verdict_per_entity(spark):
    audit = index_by_key(
        cleaning.outlier_audit(frame(spark, "action_log", LOG), STRICT_SETTINGS), 2
    )
    assert {
        key: row.verdict for key, row in audit.items() if row.verdict != "below_limit"
    } == {
        ("user", 1): "dropped",
        ("user", 3): "spared_new",
        ("sku", 50): "dropped",
    }
    assert ("user", 4) not in audit


def test_point_in_time_cleaning_ignores_purchases_after_cutoff(spark):
    log_df = frame(spark, "action_log", LOG)
    assert collect_user_ids(
        cleaning.clean_window(log_df, APRIL, STRICT_SETTINGS, as_of=APRIL.end)
    ) == [3, 5]
    by_cutoff = cleaning.outliers_by_cutoff(
        log_df, [date(2016, 4, 2), APRIL.end, date(2016, 4, 13)], STRICT_SETTINGS
    )
    assert [
        collect_user_ids(outliers.removed_from(log_df))
        for outliers in by_cutoff.values()
    ] == [[1, 2, 3, 4, 5], [3, 5], [3, 4, 5]]


def test_materialized_clean_log_is_reused_until_input_or_settings_change(
    spark, store, tmp_path
):
    def run_cleaning(settings) -> tuple[str, list[int]]:
        clean_df = CleanLog(Shop(spark, tmp_path / "shop"), store, settings).rows()
        return store.location("clean_log"), collect_user_ids(clean_df)

    write_shop(tmp_path / "shop", action_log=LOG)
    assert run_cleaning(STRICT_SETTINGS) == run_cleaning(STRICT_SETTINGS)
    assert run_cleaning(DEFAULTS)[1] == [1, 2, 3, 4, 5]
    write_shop(tmp_path / "shop", action_log=LOG[:1])
    assert run_cleaning(DEFAULTS)[1] == [1]


def test_clean_log_does_not_use_stale_file_listing_after_append(spark, store, tmp_path):
    shop = Shop(spark, tmp_path / "shop")
    frame(spark, "action_log", LOG[:1]).write.parquet(shop.path("action_log"))
    assert shop.log.count() == 1
    frame(spark, "action_log", LOG[1:]).write.parquet(
        shop.path("action_log"), mode="append"
    )
    assert CleanLog(shop, store).rows().count() == len(LOG)


def test_adjacent_window_extracts_reuse_clean_log_and_do_not_overlap(
    spark, store, tmp_path
):
    log_rows = [
        action(1, 1, time)
        for time in (
            "04-02 23:59:59",
            "04-03",
            "04-03 23:59:59",
            "04-04",
            "04-11",
            "04-12",
        )
    ]
    clean_log = CleanLog(
        Shop(spark, write_shop(tmp_path / "shop", action_log=log_rows)), store
    )
    assert to_sorted_rows(
        clean_log.extract(DateWindow.parse("2016-04-03", "2016-04-04"))
    ) == [row[:-1] for row in log_rows[1:3]]
    assert to_sorted_rows(
        clean_log.extract(DateWindow.parse("2016-04-04", "2016-04-12"))
    ) == [row[:-1] for row in log_rows[3:5]]
    assert store.obsolete() == []


def test_incremental_merge_drops_and_restores_history_by_rewriting_only_affected_files(
    spark, store
):
    batches = {
        "february": [
            action(1, 1, "02-02"),
            action(1, 2, "02-03"),
            action(2, 3, "02-10"),
            action(2, 3, "02-25"),
        ],
        "march": [action(1, 1, "03-10"), action(3, 3, "02-26")],
        "april": [action(1, 1, "04-05", 4), action(4, 3, "04-05")],
    }
    incremental_log = IncrementalCleanLog(store, STRICT_SETTINGS)
    for name in ("february", "march"):
        incremental_log.merge(name, frame(spark, "action_log", batches[name]))

    with failing_once(store, incremental_log.TABLE):
        incremental_log.merge("april", frame(spark, "action_log", batches["april"]))
    assert incremental_log.deliveries() == ["february", "march"]
    for name in ("april", "march", "april"):
        IncrementalCleanLog(store, STRICT_SETTINGS).merge(
            name, frame(spark, "action_log", batches[name])
        )

    assert [
        collect_user_ids(incremental_log.rows(after=name))
        for name in incremental_log.deliveries()
    ] == [[1, 2], [2, 3], [1]]
    full_log_df = frame(spark, "action_log", sum(batches.values(), []))
    assert_same_table(
        incremental_log.rows(), cleaning.clean_log(full_log_df, STRICT_SETTINGS)
    )
    row_counts = [
        store.read(incremental_log.TABLE, part).count()
        for part in store.parts(incremental_log.TABLE)
    ]
    assert row_counts == [
        4,
        2 + 2,
        2 + 3 + 3,
    ], "each delivery's rows, and those of the files that change sides"
    user_ids_per_file = [
        pq.ParquetFile(file).read()["user_id"].to_pylist()
        for file in incremental_log.files(after="march")
    ]
    assert sorted(sum(user_ids_per_file, [])) == [2, 2, 3]

    obsolete_paths = (
        *store.obsolete(),
        *(f"file:{file}" for file in incremental_log.obsolete()),
    )
    files_on_disk = Path(store.root, incremental_log.TABLE).rglob(
        "withheld=false/*.parquet"
    )
    assert {
        str(file)
        for file in files_on_disk
        if not f"file:{file}".startswith(obsolete_paths)
    } == set(incremental_log.files())

    incremental_log.merge("march", frame(spark, "action_log", batches["march"][::-1]))
    for modified_batch in (
        batches["march"][:1],
        [action(1, 1, "03-10"), action(222, 3, "02-26")],
    ):
        with pytest.raises(StoreMismatch, match="march"):
            incremental_log.merge("march", frame(spark, "action_log", modified_batch))
    with pytest.raises(StoreMismatch):
        IncrementalCleanLog(store, DEFAULTS)


def test_merge_avoids_sort_and_digest_equals_exact_sum_of_row_hashes(spark, store):
    log_df = frame(spark, "action_log", LOG * 3)
    incremental_log = IncrementalCleanLog(store, STRICT_SETTINGS)
    incremental_log.merge("april", log_df)

    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in sorted(log_df.columns))
    hash_sum = sum(
        row_hash
        for (row_hash,) in log_df.selectExpr(f"xxhash64({hash_args})").collect()
    )
    [part] = store.parts(incremental_log.TABLE)
    assert store.stamp(incremental_log.TABLE, part)["deliveries"] == {
        "april": f"{3 * len(LOG)} rows of digest {hash_sum}"
    }

    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().takeRight(5)
    )
    plans = [
        executions.apply(i).physicalPlanDescription() for i in range(executions.size())
    ]
    [write_plan] = [
        plan for plan in plans if "WriteFiles" in plan and "withheld" in plan
    ]
    assert "Sort" not in write_plan
