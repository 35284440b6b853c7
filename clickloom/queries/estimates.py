"""Approximate aggregations computed with sketches."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import sketches
from clickloom.plans.clean_log import get_or_compute_outliers
from clickloom.queries.standard import get_feature_window_actions
from clickloom.sources.shop import Shop
from clickloom.sources.store import TableStore


def approx_sku_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors and buyers per product in the feature window."""
    return sketches.approx_sku_audience(get_feature_window_actions(spark, data_dir))


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 1-, 7- and 32-day distinct users per category for each day of the log."""
    shop = Shop(spark, data_dir)
    outliers = get_or_compute_outliers(shop, TableStore.for_shop(spark, data_dir))
    return sketches.approx_rolling_active_users(outliers.removed_from(shop.log))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the action counts per user and per product in the raw log."""
    return sketches.approx_activity_quantiles(Shop(spark, data_dir).log)


def approx_purchase_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the days from first interaction to purchase."""
    return sketches.approx_purchase_gap_quantiles(
        get_feature_window_actions(spark, data_dir)
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and products that account for at least 0.1% of the raw log."""
    return sketches.approx_heavy_hitters(Shop(spark, data_dir).log)
