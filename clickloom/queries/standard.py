"""Date windows and table stores shared by the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.distributed.files import FileSystem
from clickloom.plans.clean_log import get_or_compute_outliers
from clickloom.sources.shop import Shop
from clickloom.sources.store import STORE_CONF_KEY, TableStore
from clickloom.windows import DateWindow

# Features use 32 days of actions; labels use the following five days, which are the last in the log.
FEATURE_WINDOW = DateWindow.parse("2016-03-10", "2016-04-11")
LABEL_WINDOW = FEATURE_WINDOW.following(5)

# The latest 32 days, used to predict purchases after the end of the log.
SCORING_WINDOW = FEATURE_WINDOW.shifted(LABEL_WINDOW.days)

# Subrange of the feature window used by the standalone decayed count queries.
DECAY_SPAN = DateWindow.parse("2016-03-31", "2016-04-09")

# Source tables for each incremental section of a shop's store.
_STORE_SECTION_INPUTS = {
    "from_log": ("action_log", "product_catalog"),
    "from_files": ("action_export", "user_export", "product_export", "review_export"),
}


def get_feature_window_actions(
    spark: SparkSession, data_dir: str, point_in_time: bool = False
) -> DataFrame:
    """Return cleaned actions in the feature window. With `point_in_time`, detect outliers as of the window end."""
    shop = Shop(spark, data_dir)
    store = TableStore.for_shop(spark, data_dir)
    outliers = get_or_compute_outliers(
        shop, store, as_of=FEATURE_WINDOW.end if point_in_time else None
    )
    return outliers.clean(shop.log, FEATURE_WINDOW)


def get_incremental_store(
    spark: SparkSession, data_dir: str, section: str
) -> TableStore:
    """Return the `from_log` or `from_files` section of the shop's store for incremental jobs.

    If the store is set in the session config, these jobs reject rewritten input. The default store is only a cache,
    so jobs that use it recompute from scratch instead.
    """
    shop = Shop(spark, data_dir)
    store = TableStore.for_shop(spark, data_dir)
    if spark.conf.get(STORE_CONF_KEY, None):
        return store.section(section)
    fs = FileSystem(spark, shop.folder)
    existing_tables = [
        table for table in _STORE_SECTION_INPUTS[section] if fs.exists(shop.path(table))
    ]
    return store.edition(
        section, {table: shop.path(table) for table in existing_tables}
    )
