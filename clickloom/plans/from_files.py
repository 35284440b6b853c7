"""End-to-end jobs that turn delivered CSV files into persisted tables."""

from pyspark.sql import DataFrame

from clickloom.operators.counts import pair_counts
from clickloom.operators.relative import shares_and_ranks
from clickloom.plans.clean_log import CleanLog
from clickloom.plans.deliveries import load_shop
from clickloom.plans.features import get_or_compute_labels
from clickloom.plans.stamps import build_cache_stamp
from clickloom.settings import DEFAULTS, Settings
from clickloom.sources.dialects import Dialect
from clickloom.sources.store import TableStore
from clickloom.windows import DateWindow


def labels_from_files(
    store: TableStore,
    action_lines: DataFrame,
    product_lines: DataFrame,
    label_window: DateWindow,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Load action and product files, and store the positive labels of `label_window` as `purchase_labels`."""
    shop = load_shop(
        store, {"action_log": action_lines, "product_catalog": product_lines}, dialect
    )
    return get_or_compute_labels(shop, store, label_window)


def pair_ranks_from_files(
    store: TableStore,
    action_lines: DataFrame,
    window: DateWindow,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load action files, and store each user's product shares and ranks in `window` as `pair_share_and_rank`.

    The parsed log, clean log, window events and pair counts are stored as intermediate tables. A restarted run
    resumes after the last completed stage; new files or changed settings invalidate all stages after the load.
    """
    shop = load_shop(store, {"action_log": action_lines})
    stamp = build_cache_stamp(shop, settings)

    def build_counts() -> DataFrame:
        return pair_counts(CleanLog(shop, store, settings).extract(window))

    def build_ranks() -> DataFrame:
        return shares_and_ranks(
            store.ensure("pair_counts", build_counts, window.label, stamp=stamp)
        )

    return store.ensure("pair_share_and_rank", build_ranks, window.label, stamp=stamp)
