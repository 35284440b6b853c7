"""Streaming queries that run until all available log files have been processed."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.queries.standard import LABEL_WINDOW, get_incremental_store
from clickloom.sources.shop import Shop
from clickloom.streaming import activity, purchases
from clickloom.streaming.base import StreamJob
from clickloom.streaming.ingest import ExportIngest


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new action files exactly once and return the parsed log's row counts by day and action type."""
    shop = Shop(spark, data_dir)
    return ExportIngest(
        get_incremental_store(spark, data_dir, "from_files"), shop
    ).follow(shop, "action_export")


def stream_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track running action counts and the latest action for each user-product pair."""
    return _run_log_stream(activity.PairCounts, spark, data_dir)


def stream_sku_daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily action counts and conversion per product."""
    return _run_log_stream(activity.SkuDailyFunnel, spark, data_dir)


def stream_user_decayed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's time-decayed action counts as of their latest action."""
    return _run_log_stream(activity.UserDecayedCounts, spark, data_dir)


def stream_outlier_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users and products that have reached their outlier threshold, with their current status."""
    return _run_log_stream(activity.OutlierWatch, spark, data_dir)


def stream_daily_newcomers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users and pairs first seen on each day."""
    return _run_log_stream(activity.DailyNewcomers, spark, data_dir)


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's actions into sessions separated by more than 30 minutes of inactivity."""
    return _run_log_stream(activity.UserSessions, spark, data_dir)


def stream_repeat_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs with repeat purchases after deduplicating purchase events."""
    return _run_log_stream(purchases.RepeatPurchases, spark, data_dir)


def stream_cart_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each purchase to the cart add that preceded it within five days."""
    return _run_log_stream(purchases.CartToPurchase, spark, data_dir)


def stream_purchase_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate positive labels for five-day tumbling windows."""
    shop = Shop(spark, data_dir)
    job = purchases.PurchaseLabels(
        get_incremental_store(spark, data_dir, "from_log"), shop.catalog, LABEL_WINDOW
    )
    return job.follow(shop)


def _run_log_stream(
    job: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    return job(get_incremental_store(spark, data_dir, "from_log")).follow(
        Shop(spark, data_dir)
    )
