"""Standalone queries for each feature family over the standard feature window."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.actions import PAIR_KEYS, SKU_KEYS, USER_KEYS
from clickloom.operators import (
    counts,
    decay,
    gaps,
    labels,
    products,
    profiles,
    relative,
    rhythm,
)
from clickloom.operators import recency as recent
from clickloom.queries.standard import (
    DECAY_SPAN,
    FEATURE_WINDOW,
    LABEL_WINDOW,
    get_feature_window_actions,
)
from clickloom.sources.shop import Shop


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions by type for each user-product pair."""
    return counts.pair_counts(get_feature_window_actions(spark, data_dir))


def user_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute action counts, shares and conversion rates per user."""
    return counts.user_funnel(get_feature_window_actions(spark, data_dir))


def user_category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute action counts, shares and conversion rates per user within the target category."""
    return counts.user_category_funnel(get_feature_window_actions(spark, data_dir))


def sku_action_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of each action type per product."""
    return counts.sku_action_mix(get_feature_window_actions(spark, data_dir))


def sku_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute browse, cart add, favourite and click conversion rates per target-category product."""
    return counts.sku_conversion(get_feature_window_actions(spark, data_dir))


def click_model_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's click distribution across the main page modules."""
    return counts.click_model_mix(get_feature_window_actions(spark, data_dir))


def repeat_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs with repeat purchases. Outlier removal is skipped because it never drops purchases."""
    return counts.repeat_purchases(
        Shop(spark, data_dir).log.filter(FEATURE_WINDOW.holds())
    )


def user_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's activity distribution by hour of day."""
    return rhythm.user_hour_profile(get_feature_window_actions(spark, data_dir))


def user_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's activity distribution by day of week."""
    return rhythm.user_weekday_profile(get_feature_window_actions(spark, data_dir))


def active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's distinct active days per product, overall and in the target category."""
    return rhythm.active_days(
        get_feature_window_actions(spark, data_dir), FEATURE_WINDOW
    )


def user_peak_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recency and action count of each user's two most active days."""
    return rhythm.user_peak_days(
        get_feature_window_actions(spark, data_dir), FEATURE_WINDOW
    )


def sku_peak_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recency and action count of each product's most active day."""
    return rhythm.sku_peak_day(
        get_feature_window_actions(spark, data_dir), FEATURE_WINDOW
    )


def decayed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each action with its age in days and time-decayed weight."""
    return decay.decayed_events(
        get_feature_window_actions(spark, data_dir), FEATURE_WINDOW
    )


def pair_decayed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-decayed action counts per pair over `DECAY_SPAN`."""
    return decay.decayed_counts(decayed_events(spark, data_dir), PAIR_KEYS, DECAY_SPAN)


def user_decayed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-decayed action counts per user over `DECAY_SPAN`."""
    return decay.decayed_counts(decayed_events(spark, data_dir), USER_KEYS, DECAY_SPAN)


def sku_decayed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-decayed action counts per product over `DECAY_SPAN`."""
    return decay.decayed_counts(decayed_events(spark, data_dir), SKU_KEYS, DECAY_SPAN)


def multi_horizon_decayed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-decayed action counts per pair over the last 1, 3, 7, 15 and 32 days."""
    return decay.multi_horizon_decayed_counts(
        get_feature_window_actions(spark, data_dir), FEATURE_WINDOW, (1, 3, 7, 15, 32)
    )


def recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days since the last action for each pair, its user and its product."""
    return recent.recency(get_feature_window_actions(spark, data_dir), FEATURE_WINDOW)


def newcomer_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag pairs and users first seen in the last one to nine days of the window."""
    return recent.newcomer_flags(
        get_feature_window_actions(spark, data_dir), FEATURE_WINDOW
    )


def purchase_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise purchase recency per buyer. Outlier removal is skipped because it never drops purchases."""
    return recent.purchase_time_stats(
        Shop(spark, data_dir).log.filter(FEATURE_WINDOW.holds()), FEATURE_WINDOW
    )


def sku_audience_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's distinct visitor count and statistics of its actions per visitor."""
    return relative.sku_audience_stats(get_feature_window_actions(spark, data_dir))


def user_breadth_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics of each user's actions per product and products per brand."""
    return relative.user_breadth_stats(get_feature_window_actions(spark, data_dir))


def pair_vs_sku_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each target-category pair's action counts with the product's mean per visitor."""
    return relative.pair_vs_sku_mean(get_feature_window_actions(spark, data_dir))


def pair_vs_user_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each target-category pair's action counts with the user's mean per product."""
    return relative.pair_vs_user_mean(get_feature_window_actions(spark, data_dir))


def pair_share_and_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's share of a user's actions and its rank by action count."""
    return relative.pair_share_and_rank(get_feature_window_actions(spark, data_dir))


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days between interactions and purchases for each pair, with per-user means."""
    return gaps.purchase_gaps(get_feature_window_actions(spark, data_dir))


def cart_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days between interactions and cart adds for each pair, with per-user statistics."""
    return gaps.cart_gaps(get_feature_window_actions(spark, data_dir))


def age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each account's age label as an ordinal age band."""
    return profiles.age_bands(Shop(spark, data_dir).accounts)


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's profile features as of the end of the window."""
    return profiles.user_profile(Shop(spark, data_dir).accounts, FEATURE_WINDOW.end)


def sku_brand_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count target-category purchases of each catalogue product's brand over the full log."""
    shop = Shop(spark, data_dir)
    return products.sku_brand_sales(shop.log, shop.catalog)


def review_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review metrics as of the end of the window."""
    return products.review_snapshot(Shop(spark, data_dir).reviews, FEATURE_WINDOW.end)


def purchase_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user-product pairs with a purchase in the label window, limited to catalogue products."""
    shop = Shop(spark, data_dir)
    return labels.purchase_labels(shop.log, shop.catalog, LABEL_WINDOW)
