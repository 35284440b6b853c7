"""Data quality, outlier and conversion funnel reports."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import cleaning, labels, recency, reports
from clickloom.queries.standard import (
    FEATURE_WINDOW,
    LABEL_WINDOW,
    get_feature_window_actions,
)
from clickloom.sources.shop import Shop


def outlier_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List users and products with no purchases and whether each is dropped as an outlier."""
    return cleaning.outlier_audit(Shop(spark, data_dir).log)


def input_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality violations in the four input tables that would distort features."""
    shop = Shop(spark, data_dir)
    return reports.input_integrity_report(
        shop.log, shop.accounts, shop.catalog, shop.reviews
    )


def click_model_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank page modules by click count."""
    return reports.click_model_vocabulary(get_feature_window_actions(spark, data_dir))


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive labels by whether their pair, user or product appears in the feature window."""
    shop = Shop(spark, data_dir)
    actions = get_feature_window_actions(spark, data_dir, point_in_time=True)
    return labels.label_coverage(
        actions, labels.purchase_labels(shop.log, shop.catalog, LABEL_WINDOW)
    )


def brand_funnel_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up funnel metrics by category and brand, with subtotals and a grand total."""
    return reports.brand_funnel_rollup(get_feature_window_actions(spark, data_dir))


def segment_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report target-category conversion by age band, sex and user level."""
    return reports.segment_conversion(
        get_feature_window_actions(spark, data_dir), Shop(spark, data_dir).accounts
    )


def conversion_by_review_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report browse-to-purchase conversion by the product's review metrics as of each action."""
    return reports.conversion_by_review_state(
        get_feature_window_actions(spark, data_dir), Shop(spark, data_dir).reviews
    )


def open_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue products still in each user's cart at the end of the window."""
    return recency.open_carts(
        get_feature_window_actions(spark, data_dir),
        Shop(spark, data_dir).catalog,
        FEATURE_WINDOW,
    )
