"""Test the physical plan properties that jobs need to scale to a large, skewed log."""

import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr

from clickloom import Settings
from clickloom.distributed.joins import BROADCAST_SETTING
from clickloom.distributed.ordering import add_row_numbers
from clickloom.distributed.scratch import materialize
from clickloom.functions.actions import PAIR_KEYS
from clickloom.operators import feature_tables, gaps, recency, relative, rhythm
from clickloom.operators.browsing import browse_transitions
from clickloom.operators.cleaning import clean_log
from clickloom.plans.clean_log import CleanLog
from clickloom.plans.features import pair_scoring_set, pair_training_set
from clickloom.queries import browsing, features
from clickloom.queries.standard import FEATURE_WINDOW, LABEL_WINDOW
from clickloom.session import configured
from clickloom.sources.shop import Shop
from clickloom.sources.store import STORE_CONF_KEY
from tests.support import data_dir, to_sorted_rows

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
FORCE_SKEW_JOIN_CONF = NO_BROADCAST_CONF | {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def get_executed_plan(df) -> str:
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_log_scans(plans: list[str]) -> int:
    return sum(
        len(re.findall(r"FileScan .*action_log\.parquet", plan)) for plan in plans
    )


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every Parquet write, in order."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield plans


@pytest.fixture(scope="module")
def skewed_actions(spark):
    """Build a skewed log where one user accounts for half of the actions and one product for the rest."""
    return materialize(
        spark.range(40_000, numPartitions=8).selectExpr(
            "IF(id % 2 = 0, 0, id) AS user_id",
            "IF(id % 2 = 1, 0, id) AS sku_id",
            "TIMESTAMP_NTZ '2016-04-10 00:00:00' + id * INTERVAL '1' SECOND AS action_time",
            "1 AS action_type",
            "8 AS cate",
            "1L AS brand",
            "0 AS model_id",
        )
    )


@pytest.mark.parametrize(
    ("operator", "joins"),
    [
        pytest.param(
            lambda actions: recency.recency(actions, FEATURE_WINDOW), 2, id="recency"
        ),
        pytest.param(
            lambda actions: recency.newcomer_flags(actions, FEATURE_WINDOW),
            1,
            id="newcomer_flags",
        ),
        pytest.param(
            lambda actions: rhythm.active_days(actions, FEATURE_WINDOW),
            1,
            id="active_days",
        ),
        (relative.pair_share_and_rank, 1),
        (relative.pair_vs_sku_mean, 1),
        (relative.pair_vs_user_mean, 1),
        (gaps.purchase_gaps, 1),
    ],
)
def test_all_joins_use_skew_join_optimization(spark, skewed_actions, operator, joins):
    with configured(spark, FORCE_SKEW_JOIN_CONF):
        plan = get_executed_plan(operator(skewed_actions))
    assert plan.count("Join") == plan.count("Join(skew=true)") == joins


def test_candidate_features_use_skew_joins_for_all_three_lookups(spark, skewed_actions):
    with configured(spark, FORCE_SKEW_JOIN_CONF):
        measures = materialize(
            feature_tables.pair_measures(skewed_actions, skewed_actions, FEATURE_WINDOW)
        )
        users, skus = (
            materialize(skewed_actions.groupBy(key).count().toDF(key, f"{key}_rows"))
            for key in PAIR_KEYS
        )
        plan = get_executed_plan(
            feature_tables.candidate_features(measures, users, skus, FEATURE_WINDOW)
        )
    assert plan.count("Join(skew=true)") == 3


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (features.decayed_events, 0),
        (features.user_funnel, 1),
        (features.click_model_mix, 1),
        (features.sku_audience_stats, 2),
        (features.user_peak_days, 2),
        (features.cart_gaps, 4),
        (features.newcomer_flags, 4),
        (features.active_days, 4),
        (features.pair_share_and_rank, 5),
        (features.recency, 7),
    ],
)
def test_feature_query_scans_window_once_and_cleans_without_shuffle(
    spark, query, shuffles
):
    with configured(
        spark, NO_BROADCAST_CONF | {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        plan = get_executed_plan(query(spark, data_dir("sf0.01")))
    [scan] = [line for line in plan.splitlines() if "action_log.parquet" in line]
    assert "GreaterThanOrEqual(action_time" in scan and "LessThan(action_time" in scan
    assert "brand" not in scan and "log_month" not in scan
    assert len(re.findall("BroadcastHashJoin.*LeftAnti", plan)) == 2
    assert plan.count("- Exchange hashpartitioning") <= shuffles
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_feature_query_reuses_stored_log_counts_on_rerun(
    spark, tmp_path, written_plans
):
    scan_counts = []
    with configured(spark, {STORE_CONF_KEY: str(tmp_path)}):
        for _ in range(2):
            written_plans.clear()
            materialize(features.pair_counts(spark, data_dir("sf0.001")))
            scan_counts.append(count_log_scans(written_plans))
    assert scan_counts == [2, 1]


def test_training_set_scans_log_four_times_and_shuffles_pairs_three_times(
    spark, store, written_plans
):
    with configured(spark, NO_BROADCAST_CONF):
        pair_training_set(
            Shop(spark, data_dir("sf0.001")), store, FEATURE_WINDOW, LABEL_WINDOW
        )
    assert count_log_scans(written_plans) == 4
    pairs_plan = written_plans[-1].split("FileScan")[0]
    assert pairs_plan.count("Exchange") == 3


def test_pair_measures_colocate_pairs_by_user_but_split_heavy_users(
    spark, skewed_actions
):
    actions = skewed_actions.withColumns(
        {"user_id": expr("user_id % 400"), "sku_id": expr("user_id + sku_id")}
    )
    with configured(spark, FORCE_SKEW_JOIN_CONF):
        measures = feature_tables.pair_measures(actions, actions, FEATURE_WINDOW)
        user_partitions = measures.selectExpr(
            "user_id", "spark_partition_id() AS task"
        ).collect()
    partition_counts = Counter(user for user, _ in set(user_partitions))
    assert len(user_partitions) == 40_000 and partition_counts.pop(0) > 4
    assert partition_counts.total() < len(partition_counts) + 16


def test_scoring_set_filters_products_before_shuffling_pairs(
    spark, store, written_plans
):
    with configured(spark, NO_BROADCAST_CONF):
        scoring_set = pair_scoring_set(
            Shop(spark, data_dir("sf0.001")), store, FEATURE_WINDOW
        )
    pre_shuffle_plan = written_plans[-1].split("FileScan")[0].split("Exchange")[-1]
    assert "screened_key" in pre_shuffle_plan
    assert {file.split(".")[-2] for file in scoring_set.inputFiles()} == {"zstd"}


def test_browse_transitions_shuffle_once_without_heavy_users(spark, skewed_actions):
    with configured(spark, FORCE_SKEW_JOIN_CONF):
        assert (
            get_executed_plan(
                browse_transitions(skewed_actions.filter("user_id > 0"))
            ).count("- Exchange")
            == 1
        )


def test_heavy_user_browses_within_one_hour_are_spread_across_partitions(
    spark, skewed_actions
):
    burst = skewed_actions.withColumn(
        "action_time", expr("make_timestamp_ntz(2016, 4, 10, 0, sku_id % 3, 0)")
    )
    with configured(spark, FORCE_SKEW_JOIN_CONF):
        transitions = (
            browse_transitions(burst)
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
    ordered_skus = sorted(range(0, 40_000, 2), key=lambda sku: (sku % 3, sku))
    assert sorted(row[:3] for row in transitions) == sorted(
        (0, *sku_pair) for sku_pair in pairwise(ordered_skus)
    )
    assert max(Counter(row.task for row in transitions).values()) < 2 * 40_000 / 16


def test_crawler_filter_uses_skew_join_when_too_large_to_broadcast(
    spark, skewed_actions
):
    with configured(spark, FORCE_SKEW_JOIN_CONF | {BROADCAST_SETTING: "0"}):
        clean = clean_log(skewed_actions, Settings(new_user_since=FEATURE_WINDOW.end))
        assert get_executed_plan(clean).count("Join(skew=true)") == 2
        assert clean.count() == 0


def test_row_numbers_are_stable_after_shuffle_output_loss(spark, skewed_actions):
    with configured(spark, FORCE_SKEW_JOIN_CONF):
        numbered, row_count = add_row_numbers(
            skewed_actions.select("action_time"), ["action_time"], "position"
        )
        before = to_sorted_rows(numbered)
        spark_env = spark.sparkContext._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert to_sorted_rows(numbered) == before
    assert [position for _, position in before] == list(range(1, row_count + 1))


def test_top_transitions_are_limited_before_shuffle(spark):
    with configured(spark, FORCE_SKEW_JOIN_CONF):
        plan = get_executed_plan(browsing.sku_next_browsed(spark, data_dir("sf0.001")))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_clean_log_extract_prunes_week_partitions(spark, store, monkeypatch):
    clean = CleanLog(Shop(spark, data_dir("sf0.001")), store)
    clean.rows()
    monkeypatch.setattr(store, "save", lambda name, rows, *args, **kwargs: rows)
    plan = get_executed_plan(clean.extract(FEATURE_WINDOW))
    assert re.search(r"PartitionFilters: \[[^\]]*action_week#\d+ > 2016-03-03", plan)
