"""Ingest delivered CSV files into the store and upsert them into the shop's tables."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from clickloom.distributed.joins import join_lookup, broadcast_if_small, latest_per_key
from clickloom.distributed.parallel import run_concurrently
from clickloom.distributed.scratch import materialize
from clickloom.functions.actions import SKU_KEYS, USER_KEYS
from clickloom.functions.columns import aggregate, project, unchanged
from clickloom.operators.labels import purchase_labels
from clickloom.operators.products import sku_brand_sales
from clickloom.operators.profiles import profile_columns
from clickloom.settings import DEFAULTS, Settings
from clickloom.sources.csv import (
    LINE_KEY_COLUMNS,
    PRODUCT_LAYOUT,
    REVIEW_LAYOUT,
    USER_LAYOUT,
    CsvLayout,
    parse_lines,
    select_valid_rows,
)
from clickloom.sources.delivered import LAYOUTS, IngestedShop
from clickloom.sources.dialects import LENIENT, Dialect
from clickloom.sources.shop import ShopTables
from clickloom.sources.store import StoreMismatch, TableStore, numbered_part
from clickloom.windows import DateWindow


def load_files(store: TableStore, lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Append files that have not been loaded yet to the layout's table, and return the full table.

    Each load writes its valid, skipped and quarantined lines as partitions of a single part, so they are committed
    atomically. Use `csv.select_valid_rows` and `csv.select_quarantined_lines` on the result.

    Raises:
        StoreMismatch: If a file with the same name was loaded with different content. A corrected file needs
            a new name.
    """
    loaded_parts = store.parts(layout.table)
    checksum_table = f"{layout.table}_files"
    content_expr = (
        "line_bytes" if "line_bytes" in lines.columns else "binary(line_text)"
    )
    files = aggregate(
        lines,
        ["file_name"],
        {"digest": f"bit_xor(xxhash64(bigint(line_no), {content_expr}))"},
    )
    if loaded_parts:
        loaded_files = store.read_parts(checksum_table, loaded_parts).selectExpr(
            "file_name", "digest AS known_digest"
        )
        joined_df = materialize(files.join(loaded_files, "file_name", "left"))
        if changed_file := joined_df.filter("digest <> known_digest").first():
            raise StoreMismatch(
                f"{changed_file.file_name} was loaded into {store.root} with other content"
            )
        files = joined_df.filter("known_digest IS NULL").drop("known_digest")
        lines = join_lookup(
            lines, broadcast_if_small(files.drop("digest")), ["file_name"], "left_semi"
        )
    if not loaded_parts or not files.isEmpty():
        part = numbered_part(len(loaded_parts))
        # Compute checksums while the headers are read. They only take effect once the load's lines are committed too.
        tasks = [
            partial(store.save, checksum_table, files, part),
            partial(parse_lines, lines, layout),
        ]
        _, parsed_df = run_concurrently(store.spark, tasks)
        store.save(layout.table, parsed_df, part, partition_by=["status"])
    return store.read_parts(layout.table).drop("part")


def load_shop(
    store: TableStore, lines: Mapping[str, DataFrame], dialect: Dialect = Dialect()
) -> IngestedShop:
    """Load CSV `lines`, keyed by input table name, and return a shop backed by the ingested tables."""
    tasks = [
        partial(load_files, store, lines[table], LAYOUTS[table].written_in(dialect))
        for table in lines
    ]
    run_concurrently(store.spark, tasks)
    return IngestedShop(store)


def upsert(target_df: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Return one row per key: the latest update by file name and line number, or else the existing row.

    `origin` marks each row as `inserted`, `replaced` or `kept`. Rows of `target_df` may share a key only if they
    are exact duplicates.
    """
    value_cols = [column for column in target_df.columns if column not in keys]
    old_df = project(
        target_df.distinct(), keys, {"old": f"struct({', '.join(value_cols)})"}
    )
    new_df = project(
        latest_per_key(updates, keys, LINE_KEY_COLUMNS),
        keys,
        {"new": f"struct({', '.join(value_cols)})"},
    )
    origin_expr = "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'kept' ELSE 'replaced' END"
    merged_cols = {column: f"coalesce(new, old).{column}" for column in value_cols}
    return project(
        old_df.join(new_df, keys, "full"), keys, merged_cols | {"origin": origin_expr}
    )


def merge_review_files(
    store: TableStore, reviews: DataFrame, lines: DataFrame
) -> DataFrame:
    """Load review files, upsert them into `reviews`, and store the result as `review_snapshots`.

    All files loaded so far are applied, so the result does not depend on the order or number of runs.
    """
    updates = select_valid_rows(load_files(store, lines, REVIEW_LAYOUT))
    return store.save(
        "review_snapshots", upsert(reviews, updates, ["dt", "sku_id"]).drop("origin")
    )


def merge_product_files(
    store: TableStore,
    shop: ShopTables,
    lines: DataFrame,
    label_window: DateWindow,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load product files of any dialect, and store the merged `product_catalog` with its brand sales and labels.

    Returns each product's `brand`, `brand_sales` and `label_count` (its number of buyers in `label_window`).
    """
    layout = replace(PRODUCT_LAYOUT, table="delivered_product_sheets", dialect=LENIENT)
    updates = select_valid_rows(load_files(store, lines, layout))
    catalog = store.save(
        "product_catalog", upsert(shop.catalog, updates, list(SKU_KEYS)).drop("origin")
    )
    sales = store.save(
        "merged_brand_sales", sku_brand_sales(shop.log, catalog, settings)
    )
    labels = store.save(
        "merged_purchase_labels",
        purchase_labels(shop.log, catalog, label_window),
        label_window.label,
    )
    products = catalog.join(sales, "sku_id").join(
        aggregate(labels, SKU_KEYS, {"buyers": "count(*)"}), "sku_id", "left"
    )
    return project(
        products,
        [*SKU_KEYS, "brand", "brand_sales"],
        {"label_count": "coalesce(buyers, 0)"},
    )


def merge_user_files(
    store: TableStore, accounts: DataFrame, lines: DataFrame, as_of: date
) -> DataFrame:
    """Load user files, store the merged `user_accounts`, and store and return `user_profiles` for the `as_of` date."""
    updates = select_valid_rows(load_files(store, lines, USER_LAYOUT))
    merged_df = store.save(
        "user_accounts",
        upsert(accounts.selectExpr(*USER_LAYOUT.names), updates, list(USER_KEYS)),
    )
    profiles = project(
        merged_df, USER_KEYS, profile_columns(as_of) | unchanged("origin")
    )
    return store.save("user_profiles", profiles, as_of.isoformat())
