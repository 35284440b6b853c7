"""Tests for CSV loading. The input lines are synthetic, and many are intentionally malformed."""

import gzip
import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from clickloom import DateWindow
from clickloom.operators.profiles import user_profile
from clickloom.plans import deliveries, from_files
from clickloom.queries import loading, loading_sql, tables_sql
from clickloom.session import configured
from clickloom.sources import csv
from clickloom.sources.dialects import LENIENT, Dialect
from clickloom.sources.lines import read_lines
from clickloom.sources.store import StoreMismatch
from tests.support import (
    action,
    assert_same_table,
    index_by_key,
    failing_once,
    frame,
    make_export_rows,
    to_sorted_rows,
    run_sql,
    write_shop,
)

ACTION_HEADER = "user_id,sku_id,time,model_id,type,cate,brand"
USER_COLUMNS = ["user_id", "age", "sex", "user_lv_cd", "user_reg_tm"]


def parse_users_by_brute_force(shop_dir: str) -> list[tuple]:
    def split_fields(line: bytes) -> list[str]:
        return [field.strip(" \r") for field in line.decode("gb18030").split(",")]

    def parse_int(field: str, bits: int) -> int:
        if not re.fullmatch(r"[0-9]+(\.0)?", field) or int(
            field.split(".")[0]
        ) >= 2 ** (bits - 1):
            raise ValueError(field)
        return int(field.split(".")[0])

    def parse_date(field: str) -> date:
        if str(date.fromisoformat(field)) != field:
            raise ValueError(field)
        return date.fromisoformat(field)

    lines = {
        (name, line_no): line
        for name, line_no, line in read_table_rows(shop_dir, "user_export")
    }
    rows = []
    for (name, line_no), line in sorted(lines.items()):
        try:
            header = split_fields(lines[name, 1])
            values = dict(zip(header, split_fields(line), strict=True))
            if sorted(header) == sorted(USER_COLUMNS):
                user, age, sex, level, reg_date = map(values.get, USER_COLUMNS)
                sex, reg_date = parse_int(sex, 32) if sex else None, (
                    parse_date(reg_date) if reg_date else None
                )
                rows.append(
                    (
                        name,
                        line_no,
                        parse_int(user, 64),
                        age or None,
                        sex,
                        parse_int(level, 32),
                        reg_date,
                    )
                )
        except ValueError:
            continue
    return rows


def read_table_rows(shop_dir: str, table: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{shop_dir}/{table}.parquet").to_pylist()
    ]


def test_user_files_match_brute_force_parser(spark, awkward_shop):
    expected = parse_users_by_brute_force(awkward_shop)
    assert {"𠀀🙂", "�", "NULL", "26-35岁", None} <= {row[3] for row in expected}
    assert to_sorted_rows(loading.load_user_files(spark, awkward_shop)) == expected
    scanned = map(tuple, loading.encoded_csv_scan(spark, awkward_shop).collect())
    assert sorted(scanned, key=repr) == sorted((row[2:] for row in expected), key=repr)


def test_merged_profiles_match_brute_force_merge(spark, awkward_shop):
    stored = {row[0]: row for row in read_table_rows(awkward_shop, "user_accounts")}
    incoming = {row[2]: row[2:] for row in parse_users_by_brute_force(awkward_shop)}
    origins = dict.fromkeys(stored, "kept") | {
        user: "replaced" if user in stored else "inserted" for user in incoming
    }
    profiles = user_profile(
        frame(spark, "user_accounts", (stored | incoming).values()), date(2016, 4, 11)
    )
    expected = [(*profile, origins[profile[0]]) for profile in to_sorted_rows(profiles)]
    assert to_sorted_rows(loading.merge_user_profiles(spark, awkward_shop)) == expected


def test_training_set_from_files_matches_reference_sql_on_latest_records(
    spark, awkward_shop, tmp_path
):
    def query_rows(statement: str, path: str = awkward_shop) -> list[tuple]:
        return sorted(
            (tuple(row.values()) for row in run_sql(statement, path).to_pylist()),
            key=lambda row: row[:2],
        )

    only_reviews = write_shop(
        tmp_path / "reviews",
        review_export=read_table_rows(awkward_shop, "review_export"),
    )
    reference_shop = write_shop(
        tmp_path / "shop",
        action_log=[
            (*row[2:], row[0]) for row in query_rows(loading_sql.LOAD_ACTION_FILES)
        ],
        user_accounts={
            row[2]: row[2:] for row in parse_users_by_brute_force(awkward_shop)
        }.values(),
        product_catalog={
            row[2]: row[2:] for row in query_rows(loading_sql.CSV_SCAN)
        }.values(),
        review_snapshots=query_rows(loading_sql.MERGE_REVIEW_FILES, only_reviews),
    )
    expected = run_sql(tables_sql.FULL_PAIR_TRAINING_SET, reference_shop)
    assert expected.num_rows > 0
    assert_same_table(loading.training_set_from_files(spark, awkward_shop), expected)


def test_extra_columns_are_ignored_only_when_enabled(spark):
    files = {
        "a.csv": ["size,brand,colour,sku_id", "XL,7,red,1", "7,2"],
        "b.csv": ["sku_id,brand,brand", "3,7,8"],
    }
    lines = frame(spark, "product_export", make_export_rows(files))
    assert (
        to_sorted_rows(
            csv.select_valid_rows(csv.parse_lines(lines, csv.PRODUCT_LAYOUT))
        )
        == []
    )
    lenient_layout = csv.PRODUCT_LAYOUT.written_in(Dialect(extra_columns=True))
    assert to_sorted_rows(
        csv.select_valid_rows(csv.parse_lines(lines, lenient_layout))
    ) == [("a.csv", 2, 1, 7)]


def test_lenient_dialect_parses_quotes_and_detects_delimiters(spark):
    files = {
        "a.csv": [
            '"size, in cm";sku_id; "brand" \r',
            '"1;2 ""wide""";" 1 ";"7.0"\r',
            '1,5;2;""',
            'a"b;3;7',
            '"a;4;7',
        ],
        "b.csv": [
            "note\tsku_id\tnote\tbrand",
            "a;b\t5\t\t8",
            '"a"b\t6\t\t8',
            "7\t8",
            " \r",
        ],
        "c.csv": ['sku_id,"brand', "8,9"],
    }
    parsed = csv.parse_lines(
        frame(spark, "product_export", make_export_rows(files)),
        csv.PRODUCT_LAYOUT.written_in(LENIENT),
    )
    assert to_sorted_rows(csv.select_valid_rows(parsed)) == [
        ("a.csv", 2, 1, 7),
        ("a.csv", 3, 2, None),
        ("b.csv", 2, 5, 8),
    ]
    reasons = [row[2] for row in to_sorted_rows(csv.select_quarantined_lines(parsed))]
    assert reasons == [
        "stray_quote",
        "stray_quote",
        "stray_quote",
        "wrong_width",
        "stray_quote",
        "invalid_header",
    ]


def test_product_merge_upserts_brands_and_refreshes_sales_and_labels(spark, tmp_path):
    files = {
        "1.csv": ["sku_id;brand;size", '2;100;"a;b"', "3;;"],
        "2.csv": ["brand,sku_id", "200,2", "200,4"],
    }
    shop = write_shop(
        tmp_path,
        product_catalog=[(1, 100), (1, 100), (2, 100), (3, 100)],
        product_export=make_export_rows(files),
        action_log=[
            action(1, 4, "04-12", 4, brand=200),
            action(2, 4, "04-12", 4, brand=200),
            action(1, 1, "03-01", 4),
        ],
    )
    for _ in range(2):
        merged = to_sorted_rows(loading.merge_product_files(spark, shop))
        assert merged == [
            (1, 100, 1, 0),
            (2, 200, 2, 0),
            (3, None, 0, 0),
            (4, 200, 2, 2),
        ]


def test_user_files_are_decoded_in_jvm_without_changing_session_conf(
    spark, awkward_shop
):
    users = loading.encoded_csv_scan(spark, awkward_shop)
    assert {
        spark.conf.get(f"spark.sql.legacy.{flag}")
        for flag in ("javaCharsets", "codingErrorAction")
    } == {"false"}
    assert users.filter("age = '26-35岁'").count() > 0
    assert not re.search(
        "Python|Arrow", users._jdf.queryExecution().executedPlan().toString()
    )


def test_quarantine_records_location_reason_and_raw_line(spark):
    header = ",".join(USER_COLUMNS).encode()
    files = {
        "a.csv": [
            header,
            b"1,,,1,",
            b" \r",
            b"1,\xff,,1,",
            b"1,,",
            b",,,1,",
            b"1,,x,1,",
            header,
        ],
        "b.csv": [b"user_id,age", b"1,,,1,", b""],
    }
    parsed = csv.parse_lines(
        frame(spark, "user_export", make_export_rows(files)), csv.USER_LAYOUT
    )
    assert to_sorted_rows(csv.select_quarantined_lines(parsed)) == [
        ("a.csv", 4, "undecodable", b"1,\xff,,1,"),
        ("a.csv", 5, "wrong_width", b"1,,"),
        ("a.csv", 6, "missing_user_id", b",,,1,"),
        ("a.csv", 7, "bad_sex", b"1,,x,1,"),
        ("a.csv", 8, "bad_user_id", header),
        ("b.csv", 1, "invalid_header", b"user_id,age"),
        ("b.csv", 2, "invalid_header", b"1,,,1,"),
    ]


def test_read_lines_preserves_line_numbers_and_bytes_across_splits(spark, tmp_path):
    files = {
        "large.csv": [
            f"{line_no},岁\r".encode("gb18030") * (line_no % 4)
            for line_no in range(1, 3000)
        ],
        "a b+c%.csv": [b"only\rline"],
        "packed.csv.gz": [b"first", b"\xff", b"last"],
    }
    for name, lines in files.items():
        content = b"\n".join(lines)
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4096",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        assert to_sorted_rows(read_lines(spark, str(tmp_path))) == sorted(
            make_export_rows(files)
        )


def test_read_lines_rejects_duplicate_file_names(spark, tmp_path):
    for month in ("march", "april"):
        (tmp_path / month).mkdir()
        (tmp_path / month / "products.csv").write_text("sku_id,brand\n")
    with pytest.raises(Exception, match="several files are named products.csv"):
        read_lines(spark, f"{tmp_path}/*/products.csv")


def test_incremental_load_appends_only_new_files_even_after_failure(spark, store):
    def load(files: dict):
        return deliveries.load_files(
            store,
            frame(spark, "product_export", make_export_rows(files)),
            csv.PRODUCT_LAYOUT,
        )

    initial_files = {"1.csv": ["sku_id,brand", "1,5", "1,5", "x,5"]}
    all_files = initial_files | {"2.csv": ["brand,sku_id", "6.0,2"]}
    load(initial_files)
    with failing_once(store, csv.PRODUCT_LAYOUT.table):
        load(all_files)
    load(all_files)
    table = load(all_files)

    assert to_sorted_rows(csv.select_valid_rows(table)) == [
        ("1.csv", 2, 1, 5),
        ("1.csv", 3, 1, 5),
        ("2.csv", 2, 2, 6),
    ]
    assert csv.select_quarantined_lines(table).count() == 1
    assert len(store.parts(csv.PRODUCT_LAYOUT.table)) == 2
    with pytest.raises(StoreMismatch, match="2.csv"):
        load({"2.csv": ["brand,sku_id", "7.0,2"]})


def test_latest_review_file_takes_precedence_regardless_of_merge_order(spark, store):
    def merge(name: str, *lines: str) -> list[tuple]:
        rows = make_export_rows(
            {name: ["dt,sku_id,comment_num,has_bad_comment,bad_comment_rate", *lines]}
        )
        return to_sorted_rows(
            deliveries.merge_review_files(
                store, stored, frame(spark, "review_export", rows)
            )
        )

    day = date(2016, 4, 4)
    stored = frame(
        spark,
        "review_snapshots",
        [(day, 1, 1, 1, 0.5), (day, 2, 2, 0, 0.0), (day, 2, 2, 0, 0.0)],
    )
    expected = [(day, 1, None, None, None), (day, 2, 2, 0, 0.0), (day, 3, 4, 1, 0.25)]
    assert (
        merge("2.csv", "2016-04-04,1,3,1,1", "2016-04-04,1,,,", "2016-04-04,3,4,1,0.25")
        == expected
    )
    assert merge("1.csv", "2016-04-04,1,2,0,0") == expected


def test_rank_job_resumes_after_last_completed_stage(spark, store):
    def run_job(files: dict) -> dict:
        lines = frame(spark, "action_export", make_export_rows(files))
        ranks = from_files.pair_ranks_from_files(
            store, lines, DateWindow.parse("2016-04-01", "2016-04-11")
        )
        return {pair: row.ui_rank for pair, row in index_by_key(ranks, 2).items()}

    files = {
        "1.csv": [
            ACTION_HEADER,
            *(f"1,{sku},2016-04-02 10:00:00,,1,8," for sku in (5, 5, 6)),
        ]
    }
    for stage in (
        "delivered_actions",
        "clean_log",
        "window_events",
        "pair_counts",
        "pair_share_and_rank",
    ):
        with failing_once(store, stage):
            run_job(files)
    assert run_job(files) == {(1, 5): 2, (1, 6): 1}
    assert (
        len(store.obsolete()) == 6
    ), "only the five interrupted writes were repeated, the load with its digests"

    files["2.csv"] = [ACTION_HEADER, "1,6,2016-04-03 10:00:00,,2,8,"]
    assert run_job(files) == {(1, 5): 2, (1, 6): 2}
