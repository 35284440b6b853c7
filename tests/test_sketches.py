"""Compare sketch estimates with exact results on synthetic data."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from clickloom.operators import sketches
from clickloom.sources.shop import Shop
from tests.awkward_shop import generate_edge_case_actions
from tests.support import action, at, index_by_key, write_shop


@pytest.fixture(scope="module")
def rows():
    """Generate actions with long-tailed users and products, and enough users to put sketches in estimation mode."""
    rng = random.Random(0)
    return generate_edge_case_actions() + [
        action(
            int(rng.paretovariate(0.06)) % 2**62,
            int(rng.paretovariate(0.6)),
            at("03-01")
            + timedelta(days=rng.choice([0, 1, 6, 7, 31, 32, 33]) + rng.random()),
            rng.choice([1, 1, 2, 4, 5, 6, 7]),
            cate=rng.choice([4, 8, 8]),
        )
        for _ in range(100_000)
    ]


@pytest.fixture(scope="module")
def log(spark, rows, tmp_path_factory):
    return Shop(
        spark, write_shop(tmp_path_factory.mktemp("sketched"), action_log=rows)
    ).log.repartition(5)


def assert_quantiles(estimates, groups: dict, permilles: int, slack: float) -> None:
    estimates = estimates.collect()
    assert len(estimates) == len(groups) * permilles
    for *key, permille, population, value in estimates:
        values = sorted(groups[tuple(key)])
        min_rank = bisect_left(values, value - 1e-12) + 1
        max_rank = bisect_right(values, value + 1e-12)
        assert population == len(values) and min_rank <= max_rank
        assert (
            min_rank - slack * population - 1
            <= population * permille / 1000
            <= max_rank + slack * population + 1
        )


def test_audience_estimates_are_within_five_percent(log, rows):
    visitors = defaultdict(set)
    buyers = defaultdict(set)
    for user, sku, _, _, action_type, *_ in rows:
        visitors[sku].add(user)
        buyers[sku].update([user] * (action_type == 4))
    row_counts = Counter(row[1] for row in rows)
    estimates = index_by_key(sketches.approx_sku_audience(log))
    assert {sku: row.row_count for sku, row in estimates.items()} == row_counts
    for sku, row in estimates.items():
        assert (row.visitors, row.buyers) == pytest.approx(
            (len(visitors[sku]), len(buyers[sku])), rel=0.05
        )


def test_rolling_active_users_counts_distinct_users_over_calendar_days(log, rows):
    users = defaultdict(set)
    for user, _, time, _, _, cate, *_ in rows:
        users[cate, time.date()].add(user)
    estimates = index_by_key(sketches.approx_rolling_active_users(log), 2)
    assert estimates.keys() == users.keys()
    for (cate, day), row in estimates.items():
        active = [
            set().union(
                *(users.get((cate, day - timedelta(lag)), ()) for lag in range(n))
            )
            for n in (1, 7, 32)
        ]
        assert row[3:] == pytest.approx(tuple(map(len, active)), rel=0.05)


def test_activity_quantiles_are_observed_values_within_rank_tolerance(log, rows):
    groups = defaultdict(list)
    for key_index, entity in enumerate(["user", "sku"]):
        keys_with_purchase = {row[key_index] for row in rows if row[4] == 4}
        for key, count in Counter(row[key_index] for row in rows).items():
            groups[entity, key in keys_with_purchase].append(count)
    assert_quantiles(
        sketches.approx_activity_quantiles(log), groups, permilles=4, slack=0.0005
    )


def test_gap_quantiles_are_observed_values_within_rank_tolerance(log, rows):
    first_times = {}
    for user, sku, time, _, action_type, *_ in rows:
        first_times[user, sku, action_type] = min(
            time, first_times.get((user, sku, action_type), time)
        )
    gap_names = {
        1: "browsing_to_buy",
        2: "addcart_to_buy",
        5: "favor_to_buy",
        6: "click_to_buy",
    }
    groups = defaultdict(list)
    for (user, sku, action_type), time in first_times.items():
        purchase_time = first_times.get((user, sku, 4))
        if action_type in gap_names and purchase_time and purchase_time >= time:
            groups[gap_names[action_type],].append(
                (purchase_time - time) / timedelta(1)
            )
    assert_quantiles(
        sketches.approx_purchase_gap_quantiles(log), groups, permilles=5, slack=0.005
    )


@pytest.mark.parametrize("in_id_order", [False, True])
def test_all_heavy_hitters_are_found_regardless_of_input_order(log, rows, in_id_order):
    row_counts = Counter(("user", row[0]) for row in rows) + Counter(
        ("sku", row[1]) for row in rows
    )
    found = index_by_key(
        sketches.approx_heavy_hitters(
            log.orderBy("user_id").checkpoint() if in_id_order else log
        ),
        2,
    )
    assert {
        key for key, count in row_counts.items() if count >= 0.001 * len(rows)
    } <= found.keys()
    for key, row in found.items():
        assert row.total_rows == len(rows) and row_counts[key] >= 0.0005 * len(rows)
        assert row.estimated_rows == pytest.approx(
            row_counts[key], abs=0.00025 * len(rows)
        )
