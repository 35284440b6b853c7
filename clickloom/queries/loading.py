"""CSV ingestion queries over the raw lines in the shop's four `*_export` tables."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.distributed.joins import union_by_name
from clickloom.plans import deliveries, features, from_files
from clickloom.queries.standard import (
    FEATURE_WINDOW,
    LABEL_WINDOW,
    get_incremental_store,
)
from clickloom.sources import csv
from clickloom.sources.shop import Shop
from clickloom.sources.store import TableStore


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the product files and return the valid rows without persisting them."""
    return csv.select_valid_rows(
        csv.parse_lines(
            Shop(spark, data_dir).read("product_export"), csv.PRODUCT_LAYOUT
        )
    )


def encoded_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and parse the GB18030 user files and return the valid accounts without persisting them."""
    parsed_df = csv.parse_lines(
        Shop(spark, data_dir).read("user_export"), csv.USER_LAYOUT
    )
    return csv.select_valid_rows(parsed_df).drop(*csv.LINE_KEY_COLUMNS)


def union_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the action log and the monthly action files by column name, keeping duplicates."""
    shop = Shop(spark, data_dir)
    file_actions_df = csv.select_valid_rows(
        csv.parse_lines(shop.read("action_export"), csv.ACTION_LAYOUT)
    )
    return union_by_name(
        [shop.log.drop("log_month"), file_actions_df.drop(*csv.LINE_KEY_COLUMNS)]
    )


def load_action_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the monthly action files to a typed table, quarantining invalid lines."""
    lines = Shop(spark, data_dir).read("action_export")
    return csv.select_valid_rows(
        deliveries.load_files(_store(spark, data_dir), lines, csv.ACTION_LAYOUT)
    )


def load_user_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the GB18030 user files to a typed table, quarantining undecodable and invalid lines."""
    lines = Shop(spark, data_dir).read("user_export")
    return csv.select_valid_rows(
        deliveries.load_files(_store(spark, data_dir), lines, csv.USER_LAYOUT)
    )


def action_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each action file's line counts by parse status and its event time range."""
    return csv.audit_action_files(
        csv.parse_lines(Shop(spark, data_dir).read("action_export"), csv.ACTION_LAYOUT)
    )


def merge_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the review files into the stored snapshots and return the merged table."""
    shop = Shop(spark, data_dir)
    return deliveries.merge_review_files(
        _store(spark, data_dir), shop.reviews, shop.read("review_export")
    )


def merge_product_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the product files and return each product's brand, brand sales and buyers."""
    shop = Shop(spark, data_dir)
    return deliveries.merge_product_files(
        _store(spark, data_dir), shop, shop.read("product_export"), LABEL_WINDOW
    )


def merge_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert accounts from the user files and return profile features for all users."""
    shop = Shop(spark, data_dir)
    store = _store(spark, data_dir)
    return deliveries.merge_user_files(
        store, shop.accounts, shop.read("user_export"), FEATURE_WINDOW.end
    )


def labels_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and persist purchase labels from the action and product files."""
    shop = Shop(spark, data_dir)
    store = _store(spark, data_dir)
    return from_files.labels_from_files(
        store, shop.read("action_export"), shop.read("product_export"), LABEL_WINDOW
    )


def pair_ranks_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's product shares and ranks from the action files, persisting every stage."""
    lines = Shop(spark, data_dir).read("action_export")
    return from_files.pair_ranks_from_files(
        _store(spark, data_dir), lines, FEATURE_WINDOW
    )


def training_set_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all 303 features and the label for each candidate pair using only the four CSV exports."""
    shop = Shop(spark, data_dir)
    store = _store(spark, data_dir)
    lines_by_table = {
        "action_log": shop.read("action_export"),
        "user_accounts": shop.read("user_export"),
        "product_catalog": shop.read("product_export"),
        "review_snapshots": shop.read("review_export"),
    }
    return features.pair_training_set(
        deliveries.load_shop(store, lines_by_table), store, FEATURE_WINDOW, LABEL_WINDOW
    )


def _store(spark: SparkSession, data_dir: str) -> TableStore:
    return get_incremental_store(spark, data_dir, "from_files")
