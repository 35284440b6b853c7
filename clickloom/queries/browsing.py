"""Product queries based on transitions between product pages in the feature window."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import browsing
from clickloom.queries.standard import get_feature_window_actions


def sku_next_browsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products browsed immediately after each product."""
    return browsing.sku_next_browsed(get_feature_window_actions(spark, data_dir))


def sku_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the browse transition graph."""
    return browsing.sku_browse_rank(get_feature_window_actions(spark, data_dir))


def sku_substitute_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group substitute products by connected component of the co-browsing graph."""
    return browsing.sku_substitute_groups(get_feature_window_actions(spark, data_dir))
