import shutil
from datetime import datetime

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from clickloom import DateWindow
from clickloom.plans import features
from clickloom.plans.backfill import backfill
from clickloom.queries import tables_sql
from clickloom.queries.standard import FEATURE_WINDOW, LABEL_WINDOW
from clickloom.sources.shop import SchemaMismatchError, Shop
from clickloom.sources.store import TableStore
from tests.support import (
    action,
    make_arrow_table,
    assert_same_table,
    failing_once,
    to_sorted_rows,
    run_sql,
    write_shop,
)


@pytest.fixture(scope="module")
def built(spark, awkward_shop, tmp_path_factory):
    """Return a store with the pair and user training sets, built by resuming after one injected failure."""
    shop = Shop(spark, awkward_shop)
    store = TableStore(spark, tmp_path_factory.mktemp("training"))
    with failing_once(store, "sku_features"):
        features.pair_training_set(shop, store, FEATURE_WINDOW, LABEL_WINDOW)
    features.pair_training_set(shop, store, FEATURE_WINDOW, LABEL_WINDOW)
    features.user_training_set(shop, store, FEATURE_WINDOW, LABEL_WINDOW)
    return store


def test_all_303_stored_pair_features_match_sql(built, awkward_shop):
    training_df = built.read("pair_training_set", FEATURE_WINDOW.label)
    assert len(set(training_df.columns)) == 2 + 303 + 1
    assert_same_table(
        training_df, run_sql(tables_sql.FULL_PAIR_TRAINING_SET, awkward_shop)
    )


def test_all_118_stored_user_features_match_sql(built, awkward_shop):
    training_df = built.read("user_training_set", FEATURE_WINDOW.label)
    assert len(set(training_df.columns)) == 1 + 118 + 1
    assert_same_table(
        training_df, run_sql(tables_sql.FULL_USER_TRAINING_SET, awkward_shop)
    )


def test_completed_feature_tables_are_reused_after_failure(built):
    rewritten = {folder.split("/")[-3] for folder in built.obsolete()}
    assert "sku_features" in rewritten
    assert not rewritten & {
        "outliers",
        "purchases",
        "hourly_activity",
        "labelled_pair_measures",
        "user_features",
    }


def test_future_data_does_not_leak_into_features(
    spark, built, store, awkward_shop, tmp_path
):
    truncated_dir = shutil.copytree(awkward_shop, tmp_path / "past")
    cutoffs = [
        ("action_log", "action_time", datetime(2016, 4, 11)),
        ("review_snapshots", "dt", FEATURE_WINDOW.end),
    ]
    for table, column, cutoff in cutoffs:
        path = truncated_dir / f"{table}.parquet"
        pq.write_table(pq.read_table(path).filter(pc.field(column) < cutoff), path)
    scoring_df = features.pair_scoring_set(
        Shop(spark, truncated_dir), store, FEATURE_WINDOW
    )
    assert_same_table(
        scoring_df, built.read("pair_training_set", FEATURE_WINDOW.label).drop("label")
    )


def test_scoring_schema_must_match_latest_training_set(spark, built, awkward_shop):
    shop = Shop(spark, awkward_shop)
    training_df = built.read("pair_training_set", FEATURE_WINDOW.label)
    assert (
        features.pair_scoring_set(shop, built, FEATURE_WINDOW).dtypes
        == training_df.drop("label").dtypes
    )
    built.save(
        "pair_training_set",
        training_df.drop("modelid_13").filter("false"),
        FEATURE_WINDOW.shifted(1).label,
    )
    with pytest.raises(SchemaMismatchError, match="modelid_13"):
        features.pair_scoring_set(shop, built, FEATURE_WINDOW)


def test_inputs_are_validated_before_processing(spark, store, tmp_path):
    shop = Shop(spark, write_shop(tmp_path / "shop"))
    pq.write_table(
        make_arrow_table({"sku_id": "string"}, [("1",)]), shop.path("product_catalog")
    )
    with pytest.raises(
        SchemaMismatchError,
        match="sku_id should be bigint but is string.*brand .* is missing",
    ):
        features.pair_training_set(shop, store, FEATURE_WINDOW, LABEL_WINDOW)
    with pytest.raises(ValueError, match="leak"):
        features.user_training_set(
            shop, store, FEATURE_WINDOW, LABEL_WINDOW.shifted(-1)
        )


def test_backfill_computes_only_missing_and_partially_written_windows(
    spark, store, tmp_path
):
    def run_backfill(windows: list[DateWindow]) -> list[DateWindow]:
        return backfill(shop, store, "pair_counts", windows)

    actions = [action(1, 1, f"04-0{day}") for day in (1, 2, 2, 3, 3, 3)]
    shop = Shop(spark, write_shop(tmp_path / "shop", action_log=actions))
    daily_windows = DateWindow.parse("2016-04-03", "2016-04-04").series(3, 1)
    assert run_backfill(daily_windows[:1]) == daily_windows[:1]
    original_location = store.location("pair_counts", daily_windows[0].label)
    with failing_once(store, "pair_counts"):
        run_backfill(daily_windows[:2])

    assert run_backfill(daily_windows) == daily_windows[1:]
    assert run_backfill(daily_windows) == []
    assert store.location("pair_counts", daily_windows[0].label) == original_location
    counts_df = store.read_windows("pair_counts").selectExpr(
        "day(window_start)", "action_1"
    )
    assert to_sorted_rows(counts_df) == [(1, 1), (2, 2), (3, 3)]
