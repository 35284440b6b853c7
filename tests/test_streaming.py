"""Test that streaming jobs match their reference SQL regardless of input order, batching or restarts."""

import random
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clickloom import Settings
from clickloom.operators.timelines import user_sessions
from clickloom.queries import streams_sql
from clickloom.queries.standard import LABEL_WINDOW
from clickloom.sources.shop import SCHEMAS, Shop
from clickloom.sources.store import StoreMismatch, TableStore
from clickloom.streaming import activity, purchases
from clickloom.streaming.ingest import ExportIngest, FileIngest
from clickloom.streaming.sources import read_line_stream, read_table_stream
from clickloom.streaming.tables import AppendTable, UpsertTable
from tests.support import (
    action,
    make_arrow_table,
    assert_same_table,
    at,
    failing_once,
    frame,
    to_sorted_rows,
    run_sql,
    run_concurrently,
    get_selected_cases,
)

JOBS = {
    activity.PairCounts: streams_sql.STREAM_PAIR_COUNTS,
    activity.SkuDailyFunnel: streams_sql.STREAM_SKU_DAILY_FUNNEL,
    activity.OutlierWatch: streams_sql.STREAM_OUTLIER_WATCH,
    activity.DailyNewcomers: streams_sql.STREAM_DAILY_NEWCOMERS,
    activity.UserDecayedCounts: streams_sql.STREAM_USER_DECAYED_COUNTS,
    activity.UserSessions: streams_sql.STREAM_USER_SESSIONS,
    purchases.RepeatPurchases: streams_sql.STREAM_REPEAT_PURCHASES,
    purchases.CartToPurchase: streams_sql.STREAM_CART_TO_PURCHASE,
    purchases.PurchaseLabels: streams_sql.STREAM_PURCHASE_LABELS,
    ExportIngest: streams_sql.STREAM_LOG_INGEST,
}


def append_input_file(shop: Shop, table_name: str, arrow_table) -> None:
    folder = Path(shop.path(table_name))
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table, folder / "_arriving")
    (folder / "_arriving").rename(folder / f"{len(list(folder.iterdir()))}.parquet")


def run_with_crashes(kind, spark, awkward_shop: str, folder: Path):
    """Run a job on rows shuffled across three files, failing once after and once before a batch is published."""
    landing = Shop(spark, folder / "landing")
    store = TableStore(spark, folder / "store")
    table_name = "action_export" if kind is ExportIngest else "action_log"
    job_args = {
        purchases.PurchaseLabels: (Shop(spark, awkward_shop).catalog, LABEL_WINDOW),
        ExportIngest: (landing,),
    }

    def run_job():
        return kind(store, *job_args.get(kind, ())).catch_up(
            read_table_stream(landing, table_name, files_per_batch=1)
        )

    source_table = pq.read_table(f"{awkward_shop}/{table_name}.parquet")
    shuffled_indices = random.Random(0).sample(
        range(source_table.num_rows), source_table.num_rows
    )
    for offset in range(3):
        append_input_file(
            landing, table_name, source_table.take(shuffled_indices[offset::3])
        )

    with failing_once(store, f"{kind.name}/part=0000000001", published=True):
        run_job()
    with failing_once(store, f"{kind.name}/part=0000000002"):
        run_job()
    return run_job()


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward_shop, tmp_path_factory):
    kinds = get_selected_cases(
        request, test_shuffled_deliveries_and_crashes_change_nothing, "kind"
    )
    return run_concurrently(
        {
            kind: partial(
                run_with_crashes,
                kind,
                spark,
                awkward_shop,
                tmp_path_factory.mktemp("job"),
            )
            for kind in kinds
        }
    )


@pytest.mark.parametrize("kind", JOBS, ids=lambda kind: kind.__name__)
def test_shuffled_deliveries_and_crashes_change_nothing(kind, outcomes, awkward_shop):
    assert_same_table(outcomes[kind].result(), run_sql(JOBS[kind], awkward_shop))


def test_late_event_merges_sessions_and_writes_only_changed_rows(
    spark, store, tmp_path
):
    def process_rows(*rows):
        append_input_file(
            landing, "action_log", make_arrow_table(SCHEMAS["action_log"], rows)
        )
        return activity.UserSessions(store).catch_up(
            read_table_stream(landing, "action_log")
        )

    landing = Shop(spark, tmp_path / "landing")
    event_times = ("04-01 10:00", "04-01 11:00", "04-01 11:30:01")
    assert (
        process_rows(
            *(action(1, 1, event_time) for event_time in event_times),
            action(2, 1, "04-01"),
        ).count()
        == 4
    )

    sessions_df = process_rows(action(1, 2, "04-01 10:30", 4))
    assert to_sorted_rows(sessions_df)[0] == (
        1,
        at("04-01 10:00"),
        at("04-01 11:00"),
        3,
        0,
        1,
    )
    assert_same_table(sessions_df, user_sessions(landing.log))
    assert store.read(activity.UserSessions.name, "0000000001").count() == 2


def test_running_outlier_monitor_updates_verdict_on_purchase(spark, store, tmp_path):
    def process_and_get_verdicts(*rows) -> list[str]:
        append_input_file(
            landing, "action_log", make_arrow_table(SCHEMAS["action_log"], rows)
        )
        query.processAllAvailable()
        return [row.verdict for row in job.result().collect()]

    landing = Shop(spark, tmp_path / "landing")
    Path(landing.path("action_log")).mkdir(parents=True)
    job = activity.OutlierWatch(store, Settings(user_row_limit=2))
    query = job.start(
        read_table_stream(landing, "action_log"), processingTime="100 milliseconds"
    )
    try:
        assert process_and_get_verdicts(
            action(1, 1, "04-08"), action(1, 1, "04-08")
        ) == ["spared_new"]
        assert process_and_get_verdicts(action(1, 1, "04-01")) == ["dropped"]
        assert process_and_get_verdicts(action(1, 1, "04-09", 4)) == ["cleared"]
    finally:
        query.stop()


def test_new_csv_files_are_ingested_exactly_once(spark, store, tmp_path):
    def ingest_file(filename: str, content: bytes) -> FileIngest:
        (tmp_path / "inbox").mkdir(exist_ok=True)
        (tmp_path / "inbox" / filename).write_bytes(content)
        job = FileIngest(store)
        job.catch_up(read_line_stream(spark, str(tmp_path / "inbox")))
        return job

    # Synthetic input files; the first contains a line with invalid UTF-8.
    ingest_file(
        "b.csv",
        b"user_id,sku_id,time,model_id,type,cate,brand\n\xff\n1,2,2016-04-01 10:00:00,,1,8,\n",
    )
    job = ingest_file(
        "a.csv",
        b"type,cate,brand,user_id,sku_id,time,model_id\r\n\r\n1,8,7.0,3,2,2016-04-01 09:00:00,\r\n",
    )

    assert [row[:3] for row in to_sorted_rows(job.log())] == [
        ("a.csv", 3, 3),
        ("b.csv", 3, 1),
    ]
    assert to_sorted_rows(job.quarantine()) == [("b.csv", 2, "undecodable", b"\xff")]
    assert to_sorted_rows(job.result()) == [
        (at("04-01").date(), 1, 2, 2, at("04-01 09:00"), at("04-01 10:00"))
    ]


def test_compaction_limits_parts_merged_on_read(spark, store):
    table = UpsertTable(store, "letters", ["key"], max_parts=2)
    batches = [
        ([(1, "a"), (2, "b")], []),
        ([(1, None)], [2]),
        ([(3, "c")], []),
        ([(2, "d")], [3]),
    ]
    for batch_id, (rows, deleted_keys) in enumerate(batches):
        table.upsert(
            batch_id,
            frame(spark, "key int, letter string", rows),
            frame(spark, "key int", zip(deleted_keys)),
        )

    assert to_sorted_rows(table.after(2)) == [(1, None), (3, "c")]
    assert to_sorted_rows(table.read()) == [(1, None), (2, "d")]
    assert {path.split("/")[-3] for path in table.read().inputFiles()} == {
        "part=0000000002",
        "part=0000000003",
    }
    assert [folder.split("/")[-2] for folder in table.obsolete()] == [
        "part=0000000000",
        "part=0000000001",
    ]


def test_small_batches_are_compacted_without_rewriting_a_large_part(spark, store):
    append_table = AppendTable(store, "numbers", max_parts=3)
    upsert_table = UpsertTable(store, "keyed", ["id"], max_parts=3)
    for batch_id in range(6):
        df = spark.range(
            -batch_id, 1 - batch_id if batch_id else 50_000, numPartitions=1
        )
        append_table.append(batch_id, df)
        upsert_table.upsert(
            batch_id,
            df,
            retired=(
                spark.range(batch_id, batch_id + 1, numPartitions=1)
                if batch_id
                else None
            ),
        )

    assert (append_table.read().count(), upsert_table.read().count()) == (
        50_005,
        50_000,
    )
    assert upsert_table.read().filter("id BETWEEN 1 AND 5").isEmpty()
    for table_name, table in (("numbers", append_table), ("keyed", upsert_table)):
        assert len({path.split("/")[-3] for path in table.read().inputFiles()}) <= 3
        assert store.read_parts(table_name).filter("part > '0000000000'").count() < 40


def corrupt_files(files) -> None:
    """Overwrite files with invalid Parquet data so that any job reading them fails."""
    for file in files:
        file.write_bytes(b"not Parquet")


def test_session_update_prunes_unaffected_buckets(spark, store, monkeypatch):
    monkeypatch.setattr(activity.UserSessions, "bucket_rows", 1000)
    time_expr = "timestampadd(DAY, int(id div 3500), TIMESTAMP_NTZ '2016-04-01 12:00:00') AS action_time"
    job = activity.UserSessions(store)
    job.write_batch(
        spark.range(30 * 3500).selectExpr(
            "id % 3500 AS user_id", time_expr, "1 AS action_type"
        ),
        0,
    )
    files = list(Path(store.root, job.name).rglob("*.parquet"))
    late_bucket = (
        store.read(job.name, "0000000000")
        .filter("user_id = 7 AND day(session_start) = 10")
        .first()
        .bucket
    )
    required_files = [
        f
        for f in files
        if f.parent.name.startswith(("bucket=2016-04-30", f"bucket={late_bucket}"))
    ]
    assert (len(files), len(required_files)) == (30 * 4, 5)
    corrupt_files(set(files) - set(required_files))

    batch = [action(user_id, 1, "04-30 12:10") for user_id in range(1000)] + [
        action(7, 1, "04-10 12:10")
    ]
    job.write_batch(frame(spark, "action_log", batch), 1)
    assert [row.row_count for row in store.read(job.name, "0000000001").collect()] == [
        2
    ] * 1001


def test_compaction_preserves_sessions_extended_across_days(spark, store, monkeypatch):
    def make_session(user_id: int, start: str, hours: int) -> list[tuple]:
        return [
            action(user_id, 1, at(start) + timedelta(minutes=30 * step))
            for step in range(2 * hours + 1)
        ]

    monkeypatch.setattr(UpsertTable.__init__, "__defaults__", (2,))
    batches = [
        [],
        make_session(1, "04-01 18:00", 6)
        + make_session(2, "04-01", 72)
        + [action(3, 1, "04-02 00:10")],
        [
            action(1, 1, "04-02 00:30"),
            action(2, 1, "04-03 12:01"),
            action(3, 1, "04-01 23:40"),
            action(4, 1, "04-01"),
        ],
        [
            action(1, 1, "04-01 17:30"),
            action(2, 1, "03-31 23:30"),
            action(3, 1, "04-02 00:40"),
            action(4, 1, "04-02"),
        ],
    ]
    job = activity.UserSessions(store)
    for batch_id, rows in enumerate(batches):
        job.write_batch(frame(spark, "action_log", rows), batch_id)
    assert_same_table(
        job.result(), user_sessions(frame(spark, "action_log", sum(batches, [])))
    )
    assert job.result().count() == 5


def test_decayed_counts_update_across_eras_without_reading_stored_state(
    spark, store, tmp_path
):
    def process_rows(*rows) -> None:
        append_input_file(
            landing, "action_log", make_arrow_table(SCHEMAS["action_log"], rows)
        )
        job.start(
            read_table_stream(landing, "action_log"), availableNow=True
        ).awaitTermination()

    landing = Shop(spark, tmp_path / "landing")
    job = activity.UserDecayedCounts(store, Settings(daily_decay=1e-30))
    process_rows(action(1, 1, "04-01"), action(2, 1, "04-01"), action(2, 1, "02-01", 2))
    file_backups = {
        file: file.read_bytes()
        for file in Path(store.root, job.name).rglob("*.parquet")
    }
    corrupt_files(file_backups)
    process_rows(action(1, 1, "04-01"), action(2, 1, "04-09", 4))
    for file, content in file_backups.items():
        file.write_bytes(content)
    weights = [row[2:6] for row in to_sorted_rows(job.result())]
    assert weights == [
        pytest.approx(expected, rel=1e-9, abs=0)
        for expected in ((2, 0, 0, 0), (1e-240, 0, 0, 1))
    ]


def test_resume_rejects_changed_input_or_settings(spark, store, tmp_path):
    landing = Shop(spark, tmp_path / "landing")
    other_shop = Shop(spark, tmp_path / "other")
    for shop in (landing, other_shop):
        append_input_file(
            shop,
            "action_log",
            make_arrow_table(SCHEMAS["action_log"], [action(1, 1, "04-01", 4)]),
        )
    purchases.RepeatPurchases(store).follow(landing)
    append_input_file(
        landing,
        "action_log",
        make_arrow_table(SCHEMAS["action_log"], [action(1, 1, "04-02", 4)]),
    )
    assert purchases.RepeatPurchases(store).follow(landing).first().repeat_buynum == 1

    with pytest.raises(StoreMismatch, match="other"):
        purchases.RepeatPurchases(store).follow(other_shop)
    with pytest.raises(StoreMismatch, match="target_category"):
        purchases.RepeatPurchases(store, Settings(target_category=5)).follow(landing)
    pq.write_table(
        make_arrow_table(SCHEMAS["action_log"], []),
        f"{landing.path('action_log')}/1.parquet",
    )
    with pytest.raises(StoreMismatch, match="1.parquet has changed"):
        purchases.RepeatPurchases(store).follow(landing)
