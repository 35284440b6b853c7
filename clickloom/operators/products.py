"""Product features derived from the catalog and reviews."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clickloom.distributed.joins import join_lookup
from clickloom.functions.actions import IS_PURCHASE, SKU_KEYS, in_target
from clickloom.functions.columns import aggregate, project
from clickloom.settings import DEFAULTS, Settings

REVIEW_MEASURES = ("has_bad_comment", "bad_comment_rate", "comment_num")


def catalog_skus(catalog: DataFrame) -> DataFrame:
    """Return the distinct catalog SKUs, for a one-to-one join with another product-level table."""
    return catalog.selectExpr(*SKU_KEYS).distinct()


def filter_to_catalog(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep rows whose product is in the catalog. Duplicate catalog entries do not duplicate rows."""
    return join_lookup(df, catalog_skus(catalog), SKU_KEYS, "left_semi")


def sku_brand_sales(
    log: DataFrame, catalog: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count target-category purchases in `log` for each catalog row's brand; 0 if none or the brand is unknown."""
    purchases = log.filter(
        f"{IS_PURCHASE} AND {in_target(settings)} AND brand IS NOT NULL"
    )
    sales = aggregate(purchases, ["brand"], {"brand_sales": "count(*)"})
    return project(
        join_lookup(catalog, sales, ["brand"]),
        SKU_KEYS,
        {"brand_sales": "coalesce(brand_sales, 0)"},
    )


def review_snapshot(
    reviews: DataFrame, as_of: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the review rows dated from the last snapshot date before `as_of` up to, but excluding, `as_of`.

    The snapshot date is the same for all products, so products with only older snapshots are omitted.
    """
    return _filter_reviews_as_of(reviews, as_of, settings).selectExpr(
        *SKU_KEYS, *REVIEW_MEASURES
    )


def latest_reviews(
    reviews: DataFrame, as_of: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest `review_snapshot` row for each product, so the join key is unique."""
    latest_aggs = {measure: f"max_by({measure}, dt)" for measure in REVIEW_MEASURES}
    return aggregate(
        _filter_reviews_as_of(reviews, as_of, settings), SKU_KEYS, latest_aggs
    )


def _filter_reviews_as_of(
    reviews: DataFrame, as_of: date, settings: Settings
) -> DataFrame:
    calendar = settings.review_calendar
    prior_reviews = reviews.filter(f"dt < DATE '{as_of}'")
    if not calendar:
        return prior_reviews.filter(
            col("dt")
            == aggregate(prior_reviews, [], {"snapshot_day": "max(dt)"}).scalar()
        )
    snapshot_date = max((day for day in calendar if day < as_of), default=min(calendar))
    return prior_reviews.filter(f"dt >= DATE '{snapshot_date}'")
