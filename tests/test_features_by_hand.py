"""Check features against hand-computed values for a log of thirteen actions."""

from dataclasses import replace
from datetime import date

import pytest
from pytest import approx

from clickloom import DEFAULTS, DateWindow
from clickloom.functions.actions import PAIR_KEYS, SKU_KEYS, USER_KEYS
from clickloom.operators import (
    counts,
    decay,
    gaps,
    labels,
    products,
    profiles,
    recency,
    relative,
    rhythm,
)
from clickloom.operators.cleaning import filter_as_of
from clickloom.operators.families import FAMILIES
from clickloom.operators.pairs import PairFeatures
from clickloom.queries import features_sql
from tests.support import action, index_by_key, frame, to_sorted_rows, run_sql

WINDOW = DateWindow.parse("2016-04-01", "2016-04-11")
LOG = [
    action(1, 10, "04-01", 1),
    action(1, 10, "04-02 12:00", 2),
    action(1, 10, "04-03", 4),
    action(1, 10, "04-03", 4),
    action(1, 10, "04-09", 4),
    action(1, 10, "04-10", 6, module=216),
    action(1, 10, "04-10 12:00", 6),
    action(1, 11, "04-05", 1),
    action(1, 20, "04-06", 3, cate=4, brand=200),
    action(2, 20, "04-10 23:00", 4, cate=4, brand=200),
    action(3, 10, "04-09", 5),
    action(3, 10, "04-11", 4),
    action(2, 20, "04-12", 4, cate=4, brand=200),
]


@pytest.fixture(scope="module")
def log(spark):
    return frame(spark, "action_log", LOG)


@pytest.fixture(scope="module")
def actions(log):
    return log.filter(WINDOW.holds())


@pytest.fixture(scope="module")
def catalog(spark):
    return frame(
        spark,
        "product_catalog",
        [(10, 100), (10, 100), (11, 100), (12, 300), (13, None)],
    )


def test_window_start_is_inclusive_and_end_is_exclusive(actions):
    assert actions.count() == 11


def test_pair_counts_include_duplicate_rows(actions):
    assert index_by_key(counts.pair_counts(actions), 2)[1, 10][2:] == (1, 1, 0, 3, 0, 2)


def test_conversion_is_minus_one_for_skipped_funnel_step_and_null_without_purchases(
    actions,
):
    funnels = index_by_key(counts.user_funnel(actions))
    assert [funnels[user][-4:] for user in (1, 2, 3)] == [
        (1.5, 3, -1, 1.5),
        (-1, -1, -1, -1),
        (None, None, 0, None),
    ]


def test_category_funnel_filters_to_target_category(actions):
    assert to_sorted_rows(counts.user_category_funnel(actions)) == [
        (1, 2, 1, 0, 3, 0, 2, 8, 2 / 8, 1 / 8, 0, 3 / 8, 0, 2 / 8, 1.5, 3, -1, 1.5),
        (3, 0, 0, 0, 0, 1, 0, 1, 0, 0, 0, 0, 1, 0, None, None, 0, None),
    ]


def test_sku_action_mix_covers_all_categories_and_conversion_only_target_category(
    actions,
):
    assert index_by_key(counts.sku_action_mix(actions))[20] == (
        20,
        0,
        0,
        1,
        1,
        0,
        0,
        2,
        0,
        0,
        0.5,
        0.5,
        0,
        0,
    )
    assert to_sorted_rows(counts.sku_conversion(actions)) == [
        (10, 3, 3, 3, 1.5),
        (11, 0, None, None, None),
    ]


def test_audience_stats_count_non_purchasers_as_zero(actions):
    audience = index_by_key(relative.sku_audience_stats(actions))
    purchase_stats = [
        audience[10][f"product_action_4_{statistic}"]
        for statistic in ("avg", "min", "max", "std")
    ]
    assert (purchase_stats, audience[10].user_count) == (
        approx([1.5, 0, 3, 4.5**0.5]),
        2,
    )
    assert (audience[11].product_action_1_avg, audience[11].product_action_1_std) == (
        1,
        None,
    )


def test_decayed_counts_by_user_and_sku(actions):
    decayed_df = decay.decayed_events(actions, WINDOW)
    expected_user_row = (
        1,
        0.95**10 + 0.95**6,
        0.95**8.5,
        0.95**5,
        2 * 0.95**8 + 0.95**2,
        0,
        0.95 + 0.95**0.5,
    )
    assert index_by_key(decay.decayed_counts(decayed_df, USER_KEYS, WINDOW))[
        1
    ] == approx(expected_user_row)
    assert index_by_key(decay.decayed_counts(decayed_df, SKU_KEYS, WINDOW))[
        20
    ] == approx((20, 0, 0, 0.95**5, 0.95 ** (1 / 24), 0, 0))


def test_horizons_are_start_inclusive_and_cumulative(actions):
    sums = index_by_key(
        decay.multi_horizon_decayed_counts(actions, WINDOW, [1, 2, 8]), 3
    )
    assert [sums[1, 10, days].ui_decayed_4 for days in (1, 2, 8)] == approx(
        [0, 0.95**2, 0.95**2 + 2 * 0.95**8]
    )
    assert [days for user, sku, days in sums if (user, sku) == (1, 11)] == [8]


def test_hour_and_weekday_ratios(actions):
    assert index_by_key(rhythm.user_hour_profile(actions))[1].hour_12_ratio == approx(
        2 / 9
    )
    assert index_by_key(rhythm.user_weekday_profile(actions))[
        1
    ].weekend_ratio == approx(6 / 9)


def test_click_with_null_module_counts_as_other(actions):
    mix_df = counts.click_model_mix(actions, replace(DEFAULTS, click_modules=(0, 216)))
    assert mix_df.columns[2:] == [
        "modelid_0",
        "modelid_216",
        "modelid_other",
        "modelid_all",
    ]
    assert to_sorted_rows(mix_df) == [(1, 10, 0, 0.5, 0.5, 2)]


def test_repeat_purchases_ignore_duplicate_events(actions):
    assert to_sorted_rows(counts.repeat_purchases(actions)) == [(1, 10, 1)]


def test_active_days_exclude_users_without_target_category_actions(actions):
    expected = [(1, 10, 5, 7, 6), (1, 11, 1, 7, 6), (1, 20, 1, 7, 6), (3, 10, 1, 1, 1)]
    assert to_sorted_rows(rhythm.active_days(actions, WINDOW)) == expected


def test_active_days_support_windows_longer_than_64_bit_mask(spark):
    window = DateWindow.parse("2016-01-01", "2016-05-10")
    days = ["01-01", "01-02", "03-05", "03-06", "03-06 10:00", "03-07", "05-09"]
    actions_df = frame(
        spark,
        "action_log",
        [action(1, 1, day) for day in days] + [action(1, 1, "02-02", cate=4)],
    )
    assert to_sorted_rows(rhythm.active_days(actions_df, window)) == [
        (1, 1, 1, 7, 6),
        (1, 1, 6, 7, 6),
    ]


def test_decayed_counts_keep_reference_time_in_subwindow(actions):
    decayed_df = decay.decayed_events(actions, WINDOW)
    assert index_by_key(decay.decayed_counts(decayed_df, PAIR_KEYS, WINDOW), 2)[
        1, 10
    ].ui_decayed_6 == approx(0.95 + 0.95**0.5)
    subwindow_counts = index_by_key(
        decay.decayed_counts(
            decayed_df, PAIR_KEYS, DateWindow.parse("2016-04-09", "2016-04-10")
        ),
        2,
    )
    assert subwindow_counts[3, 10].ui_decayed_5 == approx(0.9025)


def test_decayed_counts_equal_raw_counts_without_decay(actions):
    undecayed_df = decay.decayed_events(
        actions, WINDOW, replace(DEFAULTS, daily_decay=1)
    )
    assert to_sorted_rows(
        decay.decayed_counts(undecayed_df, PAIR_KEYS, WINDOW)
    ) == to_sorted_rows(counts.pair_counts(actions))


def test_recency_by_pair_user_and_sku(actions):
    assert index_by_key(recency.recency(actions, WINDOW), 2)[3, 10][2:] == (2, 2, 0.5)


def test_purchase_offsets_are_whole_calendar_days(actions):
    stats = index_by_key(recency.purchase_time_stats(actions, WINDOW))
    assert stats[1][1:] == approx((-6, 12**0.5, -8, -2))
    assert stats[2][1:] == (-1, None, -1, -1)


def test_newcomer_flags_are_cumulative_and_never_zero(actions):
    flags = index_by_key(recency.newcomer_flags(actions, WINDOW), 2)
    assert (1, 10) not in flags
    assert flags[1, 11][2:] == (None,) * 5 + (1,) * 4 + (None,) * 9
    assert flags[2, 20][2:] == (1,) * 18


def test_brand_breadth(actions):
    assert index_by_key(relative.user_breadth_stats(actions))[1][-6:] == approx(
        (3, 2, 1.5, 2, 1, 0.5**0.5)
    )


def test_pair_deviations_from_sku_and_user_means(actions):
    assert (
        index_by_key(relative.pair_vs_sku_mean(actions), 2)[
            1, 10
        ].ui_action_4_normal_product
        == 1.5
    )
    pair_row = index_by_key(relative.pair_vs_user_mean(actions), 2)[1, 10]
    assert (
        pair_row.ui_action_4_normal_user,
        pair_row.ui_action_4_normal_ratio_user,
    ) == (2, 3)
    assert pair_row.ui_action_5_normal_ratio_user is None


def test_tied_pairs_get_max_rank(actions):
    ranks = index_by_key(relative.pair_share_and_rank(actions), 2)
    assert [ranks[1, sku].ui_rank for sku in (10, 11, 20)] == [3, 2, 2]


def test_peak_day_breaks_ties_by_earliest_date(actions):
    user_peaks = index_by_key(rhythm.user_peak_days(actions, WINDOW))
    assert (user_peaks[1][1:], user_peaks[2][1:]) == ((8, 2, 1, 2), (1, 1, 9999, 9999))
    assert index_by_key(rhythm.sku_peak_day(actions, WINDOW))[10][1:] == (8, 2)


def test_negative_gaps_use_missing_sentinel_and_every_pair_has_user_stats(actions):
    purchase_gaps = index_by_key(gaps.purchase_gaps(actions), 2)
    assert (
        purchase_gaps[1, 10].browsing_to_buy,
        purchase_gaps[1, 10].click_to_buy,
        purchase_gaps[1, 10].buy_to_click,
    ) == (2, 9999, 1.5)
    assert (
        purchase_gaps[1, 11].browsing_to_buy,
        purchase_gaps[1, 11].browsing_to_buy_mean,
    ) == (9999, 2)
    cart_row = index_by_key(gaps.cart_gaps(actions), 2)[1, 10]
    assert (cart_row.browsing_to_addcart, cart_row.browsing_to_addcart_std) == (
        1.5,
        9999,
    )


def test_zero_gap_is_preserved(spark):
    actions_df = frame(
        spark, "action_log", [action(1, 1, "04-02", 1), action(1, 1, "04-02", 4)]
    )
    assert gaps.purchase_gaps(actions_df).first()[2:4] == (0, 0)


def test_brand_sales_respect_as_of_cutoff(log, catalog):
    assert to_sorted_rows(products.sku_brand_sales(log, catalog)) == [
        (10, 4),
        (10, 4),
        (11, 4),
        (12, 0),
        (13, 0),
    ]
    assert to_sorted_rows(
        products.sku_brand_sales(filter_as_of(log, WINDOW.end), catalog)
    )[0] == (10, 3)


def test_labels_require_catalog_match_and_ignore_catalog_duplicates(log, catalog):
    assert to_sorted_rows(
        labels.purchase_labels(log, catalog, WINDOW.following(5))
    ) == [(3, 10, 1)]


def test_user_profile_handles_edge_case_accounts(spark):
    accounts = [
        (1, "26-35岁", 2, 4, date(2016, 2, 11)),
        (2, " 26-35岁", None, 0, date(2016, 5, 11)),
        (3, "-1", 7, 1, None),
    ]
    assert to_sorted_rows(
        profiles.user_profile(frame(spark, "user_accounts", accounts), WINDOW.end)
    ) == [
        (1, 3, 2, 4, 0, 0, 1, 0.5),
        (2, -1, -1, 0, 0, 0, 0, None),
        (3, 0, None, 1, 0, 0, 0, None),
    ]


@pytest.mark.parametrize(
    ("as_of", "skus"), [("2016-04-11", [2, 3]), ("2016-04-12", [4]), ("2016-02-01", [])]
)
def test_review_snapshot_is_strictly_before_as_of_date(spark, as_of, skus):
    days = [
        date(2016, 2, 1),
        date(2016, 4, 3),
        date(2016, 4, 4),
        date(2016, 4, 10),
        date(2016, 4, 11),
    ]
    reviews_df = frame(
        spark,
        "review_snapshots",
        [(day, sku, 1, 0, 0.0) for sku, day in enumerate(days)],
    )
    assert (
        sorted(
            index_by_key(
                products.review_snapshot(reviews_df, date.fromisoformat(as_of))
            )
        )
        == skus
    )


def test_review_snapshot_falls_back_to_latest_prior_date_without_calendar(spark):
    reviews_df = frame(
        spark,
        "review_snapshots",
        [(date(2016, 4, day), day, 1, 0, 0.0) for day in (4, 10, 11)],
    )
    assert list(
        index_by_key(
            products.review_snapshot(
                reviews_df, WINDOW.end, replace(DEFAULTS, review_calendar=())
            )
        )
    ) == [10]


@pytest.mark.parametrize("name", FAMILIES)
def test_feature_family_columns_match_reference_sql(name, actions, awkward_shop):
    expected = run_sql(getattr(features_sql, name.upper()), awkward_shop)
    assert FAMILIES[name](actions, WINDOW, DEFAULTS).columns == expected.column_names


def test_combining_families_rejects_conflicting_column_definitions():
    with pytest.raises(ValueError, match="total"):
        PairFeatures({"total": "count(*)"}) | PairFeatures({"total": "sum(cate)"})
