"""Check reports and unioned tables against hand-computed results for the 13-row action log."""

from datetime import date

import pytest

from clickloom.operators import labels, recency, reports
from clickloom.plans.backfill import rolling_training_windows
from clickloom.queries.loading import union_event_logs
from clickloom.sources.shop import Shop
from tests.support import (
    action,
    at,
    frame,
    make_export_rows,
    to_sorted_rows,
    write_shop,
)
from tests.test_features_by_hand import LOG, WINDOW


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    lines = [
        "type,cate,brand,user_id,sku_id,time,model_id",
        "1,8,100.0,1,10,2016-04-01 00:00:00,",
        "cut short",
    ]
    shop_dir = write_shop(
        tmp_path_factory.mktemp("shop"),
        action_log=LOG,
        user_accounts=[
            (1, "26-35岁", 2, 4, date(2016, 4, 3)),
            (2, None, None, 1, None),
        ],
        product_catalog=[(10, 100), (10, 100), (12, 300)],
        review_snapshots=[
            (date(2016, 4, 3), 10, 1, 0, 0.0),
            (date(2016, 4, 4), 10, 2, 1, 0.5),
        ],
        action_export=make_export_rows({"1.csv": lines}),
    )
    return Shop(spark, shop_dir)


@pytest.fixture(scope="module")
def actions(shop):
    return shop.log.filter(WINDOW.holds())


def test_event_logs_are_unioned_by_name_and_keep_duplicates(spark, shop):
    assert to_sorted_rows(union_event_logs(spark, shop.folder)) == sorted(
        row[:-1] for row in [LOG[0], *LOG]
    )


def test_counts_and_labels_are_computed_per_cutoff(shop, store):
    assert to_sorted_rows(
        rolling_training_windows(shop, store, WINDOW.series(2, 5), label_days=5)
    ) == [
        (date(2016, 4, 6), 1, 10, 1, 1, 0, 2, 0, 0, 3, 1),
        (date(2016, 4, 11), 1, 10, 1, 1, 0, 3, 0, 2, 0.5, 0),
        (date(2016, 4, 11), 3, 10, 0, 0, 0, 0, 1, 0, 2, 1),
    ]


def test_integrity_report_counts_violations_per_check(shop):
    report = dict(
        reports.input_integrity_report(
            shop.log, shop.accounts, shop.catalog, shop.reviews
        ).collect()
    )
    assert len(report) == 10
    assert {name: violations for name, violations in report.items() if violations} == {
        "repeated_actions": 1,
        "actions_before_registration": 2,
        "users_without_account": 1,
        "target_skus_not_in_catalog": 1,
        "repeated_catalog_rows": 1,
        "off_calendar_reviews": 1,
    }


def test_click_module_share_is_relative_to_all_clicks(actions):
    assert to_sorted_rows(reports.click_model_vocabulary(actions)) == [
        (216, 1, 0.5, 1, True, False)
    ]


def test_rollup_subtotals_count_distinct_visitors(actions):
    assert to_sorted_rows(reports.brand_funnel_rollup(actions)) == [
        ("brand", 4, 200, 0, 0, 1, 1, 0, 0, 2, 1, -1, -1),
        ("brand", 8, 100, 2, 1, 0, 3, 1, 2, 2, 1, 1.5, 3),
        ("cate", 4, None, 0, 0, 1, 1, 0, 0, 2, 1, -1, -1),
        ("cate", 8, None, 2, 1, 0, 3, 1, 2, 2, 1, 1.5, 3),
        ("total", None, None, 2, 1, 1, 4, 1, 2, 3, 2, 2, 4),
    ]


def test_visitors_without_account_form_separate_segment(actions, shop):
    segments = reports.segment_conversion(actions, shop.accounts)
    assert to_sorted_rows(segments) == [
        (None, None, None, 1, 0, 0, 0),
        (3, 2, 4, 1, 1, 3, 1),
    ]


def test_review_snapshot_takes_effect_next_day(actions, shop):
    states = reports.conversion_by_review_state(actions, shop.reviews)
    assert to_sorted_rows(states) == [
        (False, None, None, 2, 3, 1.5),
        (True, 2, 1, 0, 1, -1),
    ]


def test_label_coverage_groups_purchases_by_keys_seen_in_feature_window(spark, actions):
    purchases = frame(
        spark,
        "user_id bigint, sku_id bigint",
        [(3, 10), (1, 10), (3, 11), (3, 99), (9, 99)],
    )
    assert to_sorted_rows(labels.label_coverage(actions, purchases)) == [
        ("both_seen", 1, 0.2),
        ("none_seen", 1, 0.2),
        ("pair_seen", 2, 0.4),
        ("sku_seen", 0, 0),
        ("user_seen", 1, 0.2),
    ]


def test_cart_is_open_only_if_last_add_follows_all_removals_and_purchases(spark, shop):
    reopened = [
        action(2, 10, "04-02", 2),
        action(2, 10, "04-03", 3),
        action(2, 10, "04-09 12:00", 2),
    ]
    closed = [
        action(3, 10, "04-05", 2),
        action(3, 10, "04-05", 4),
        action(4, 11, "04-05", 2),
    ]
    carts = recency.open_carts(
        frame(spark, "action_log", LOG[:5] + reopened + closed), shop.catalog, WINDOW
    )
    assert to_sorted_rows(carts) == [(2, 10, 2, at("04-09 12:00"), 1.5)]
