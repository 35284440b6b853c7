"""Queries that materialize tables: the clean log, wide feature tables, training sets and backfills."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clickloom.distributed.joins import union_by_name
from clickloom.functions.actions import PAIR_KEYS, USER_KEYS
from clickloom.operators.counts import pair_counts
from clickloom.operators.reports import daily_reach
from clickloom.plans import backfill, features
from clickloom.plans.clean_log import (
    CleanLog,
    IncrementalCleanLog,
    get_or_compute_outliers,
)
from clickloom.queries.standard import (
    FEATURE_WINDOW,
    LABEL_WINDOW,
    SCORING_WINDOW,
    get_incremental_store,
)
from clickloom.sources.shop import Shop
from clickloom.sources.store import TableStore

# The stored tables contain every feature. The queries return these subsets, with a few columns per feature family.
USER_HIGHLIGHTS = """
    age account_age user_lv_cd sex_0 sex_1 sex_2 user_activity
    user_action_4 user_action_all user_action_4_ratio user_o2browsing user_o2addcart user_o2favor user_o2click
    user_action_4_cate user_action_all_cate user_action_4_cate_ratio
    user_o2browsing_cate user_o2addcart_cate user_o2favor_cate user_o2click_cate
    hour_00_ratio hour_12_ratio hour_23_ratio weekday_mon_ratio weekday_ratio weekend_ratio
    user_decayed_1 user_decayed_2 user_decayed_4 aver_time var_time min_time max_time
    user_action_4_avg user_action_4_min user_action_4_max user_action_4_std
    product_count brand_count sku_brand_mean sku_brand_std
    user_first_peak_time user_first_peak_action user_second_peak_time user_second_peak_action
""".split()
PAIR_HIGHLIGHTS = """
    ui_action_4_ratio ui_action_1 ui_action_2 ui_action_3 ui_action_4 ui_action_5 ui_action_6 ui_action_all ui_rank
    modelid_0 modelid_216 modelid_other modelid_all repeat_buynum
    ui_active_days user_active_days user_cate_active_days ui_decayed_1 ui_decayed_2 ui_decayed_4
    days_togo days_togo_user days_togo_product new_ui new_ui_9_days_before new_user new_user_9_days_before
    ui_action_1_normal_product ui_action_4_normal_product ui_action_4_normal_user ui_action_4_normal_ratio_user
    browsing_to_buy buy_to_browsing addcart_to_buy browsing_to_buy_mean browsing_to_addcart addcart_to_browsing
    browsing_to_addcart_mean browsing_to_addcart_std browsing_to_addcart_min browsing_to_addcart_max
""".split()
CANDIDATE_HIGHLIGHTS = """
    age account_age user_action_all user_o2addcart user_action_all_cate user_o2addcart_cate
    hour_12_ratio weekend_ratio user_decayed_1 aver_time var_time user_action_4_avg product_count
    user_first_peak_time user_second_peak_action
    product_action_all product_action_4_ratio product_o2addcart product_decayed_1 product_action_4_avg user_count
    sku_peak_time brand_sales has_bad_comment bad_comment_rate comment_num
    ui_action_4_ratio ui_action_all ui_rank modelid_other modelid_all repeat_buynum
    ui_active_days user_cate_active_days ui_decayed_1 days_togo days_togo_user days_togo_product
    new_ui_9_days_before new_user_9_days_before ui_action_4_normal_product ui_action_4_normal_ratio_user
    browsing_to_buy browsing_to_buy_mean browsing_to_addcart browsing_to_addcart_std
""".split()


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored log without outlier users and products. It is built once and reused until the log changes."""
    return _get_clean_log(spark, data_dir).rows()


def window_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the materialized extract of the clean log for the feature window."""
    return _get_clean_log(spark, data_dir).extract(FEATURE_WINDOW)


def monthly_clean_log_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each month into the incremental clean log and report its daily counts after each merge."""
    shop = Shop(spark, data_dir)
    store = get_incremental_store(spark, data_dir, "from_log")
    store.claim_files(IncrementalCleanLog.TABLE, shop.path("action_log"))
    log = shop.log
    clean_log = IncrementalCleanLog(store)
    snapshots = [
        clean_log.rows(after=month).withColumn("log_month", lit(month))
        for month in clean_log.merge_months(log)
    ]
    return daily_reach(union_by_name(snapshots or [log]), by=["log_month"])


def feature_table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pair counts for two windows, rewrite the later window, and read back the full table."""
    shop = Shop(spark, data_dir)
    store = TableStore.for_shop(spark, data_dir)
    earlier, later = FEATURE_WINDOW.series(2, LABEL_WINDOW.days)
    actions = get_or_compute_outliers(shop, store).clean(
        shop.log, earlier.through(later)
    )
    for window in (earlier, later, later):
        store.save(
            "pair_counts", pair_counts(actions.filter(window.holds())), window.label
        )
    return store.read_windows("pair_counts")


def feature_backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill per-user decayed counts for two of five windows, then resume to complete the rest."""
    shop = Shop(spark, data_dir)
    store = TableStore.for_shop(spark, data_dir)
    windows = FEATURE_WINDOW.series(5, LABEL_WINDOW.days)
    for run_windows in (windows[:2], windows):
        backfill.backfill(shop, store, "user_decayed_counts", run_windows)
    return store.read_windows("user_decayed_counts")


def rolling_training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled, point-in-time pair counts and recency features for eight cutoffs."""
    shop = Shop(spark, data_dir)
    store = TableStore.for_shop(spark, data_dir)
    windows = FEATURE_WINDOW.series(8, LABEL_WINDOW.days)
    return backfill.rolling_training_windows(shop, store, windows, LABEL_WINDOW.days)


def user_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize all 118 features for each active user."""
    return (
        _get_window_features(spark, data_dir)
        .users()
        .selectExpr(*USER_KEYS, *USER_HIGHLIGHTS)
    )


def sku_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize all 54 features for each catalogue product."""
    return _get_window_features(spark, data_dir).skus()


def pair_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize all 131 features for each active user-product pair."""
    return (
        _get_window_features(spark, data_dir)
        .pairs()
        .selectExpr(*PAIR_KEYS, *PAIR_HIGHLIGHTS)
    )


def pair_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize all 303 features and the purchase label for each candidate pair."""
    shop = Shop(spark, data_dir)
    store = TableStore.for_shop(spark, data_dir)
    training_df = features.pair_training_set(shop, store, FEATURE_WINDOW, LABEL_WINDOW)
    return training_df.selectExpr(*PAIR_KEYS, *CANDIDATE_HIGHLIGHTS, "label")


def user_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize all 118 features and the purchase label for each active user."""
    shop = Shop(spark, data_dir)
    store = TableStore.for_shop(spark, data_dir)
    training_df = features.user_training_set(shop, store, FEATURE_WINDOW, LABEL_WINDOW)
    return training_df.selectExpr(*USER_KEYS, *USER_HIGHLIGHTS, "label")


def pair_scoring_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize all 303 features for each candidate pair in the log's last 32 days."""
    shop = Shop(spark, data_dir)
    store = TableStore.for_shop(spark, data_dir)
    return features.pair_scoring_set(shop, store, SCORING_WINDOW).selectExpr(
        *PAIR_KEYS, *CANDIDATE_HIGHLIGHTS
    )


def _get_clean_log(spark: SparkSession, data_dir: str) -> CleanLog:
    shop = Shop(spark, data_dir)
    return CleanLog(shop, TableStore.for_shop(spark, data_dir))


def _get_window_features(spark: SparkSession, data_dir: str) -> features.WindowFeatures:
    shop = Shop(spark, data_dir)
    store = TableStore.for_shop(spark, data_dir)
    return features.WindowFeatures(shop, store, FEATURE_WINDOW, point_in_time=False)
