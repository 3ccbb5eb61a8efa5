"""Queries for dashboard KPIs, governed metrics and price history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfscope.operators.analytics import (
    estimates,
    history,
    metrics,
    rankings,
    summaries,
)
from shelfscope.operators.analytics.filters import FILTERED_ATTRIBUTES, ListingFilter
from shelfscope.operators.cleaning.chain import clean_listings
from shelfscope.operators.relational import conform_to_schema
from shelfscope.operators.warehouse.star import GRAIN, build_star
from shelfscope.operators.warehouse.wide import PLATFORM_SOURCE, wide_listings
from shelfscope.queries.inputs import (
    cleaning_rules,
    read_table_parallel,
    staged_listings,
    staged_star,
)
from shelfscope.schemas import TABLE_SCHEMAS
from shelfscope.sources.tables import read_table
from shelfscope.sources.workspace import materialize

SAVED_VIEWS = {
    "all": ListingFilter(),
    "spring_deals": ListingFilter(
        start=date(2026, 3, 1), end=date(2026, 5, 31), discounted=True, in_stock=True
    ),
    "tech_direct": ListingFilter(
        categories=("electronics", "appliances", "Unknown"), platform=False
    ),
    "platform_gaps": ListingFilter(platform=True, in_stock=False),
    "unbranded_full_price": ListingFilter(
        brands=("Unbranded", "unbranded"),
        sellers=("dukkanix", "voltessar"),
        discounted=False,
    ),
    "far_future": ListingFilter(start=date(2030, 1, 1)),
}
ACTIVE_FILTER = ListingFilter(start=date(2026, 4, 1), in_stock=True)


def _load_wide_listings(
    spark: SparkSession, data_dir: str, *attributes: str
) -> DataFrame:
    return wide_listings(staged_star(spark, data_dir), attributes)


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize market size, prices, discounts, stock and observation period in one row."""
    return summaries.market_summary(
        _load_wide_listings(spark, data_dir, PLATFORM_SOURCE, "date")
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, views: dict[str, ListingFilter] = SAVED_VIEWS
) -> DataFrame:
    """Compute the headline KPIs for each saved dashboard filter."""
    return summaries.view_summaries(
        _load_wide_listings(spark, data_dir, *FILTERED_ATTRIBUTES), views
    )


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the listing count, mean price, mean discount and in-stock rate per category."""
    return summaries.category_summary(
        _load_wide_listings(spark, data_dir, "product_category")
    )


def category_summary_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category summary from raw listings by cleaning, modelling and aggregating them in one run.

    The fact table and product dimension both read the cleaned rows, so the required columns are materialized once.
    """
    cleaned = clean_listings(
        read_table_parallel(spark, data_dir, "raw_listings"),
        cleaning_rules(spark, data_dir),
    )
    projected = cleaned.select(
        col("listing_id").alias("row_id"),
        *GRAIN,
        *summaries.MEASURE_INPUT_COLUMNS,
        "product_category"
    )
    staged = conform_to_schema(
        materialize(projected, "cleaned"), TABLE_SCHEMAS["staged_listings"]
    )
    return summaries.category_summary(
        wide_listings(build_star(staged, prunable=True), ["product_category"])
    )


def seller_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each seller's size, assortment, prices and in-stock rate relative to other sellers."""
    sellers = summaries.seller_summary(
        _load_wide_listings(spark, data_dir, "product_seller", PLATFORM_SOURCE)
    )
    return summaries.seller_positioning(sellers)


def band_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings in each price band and discount band."""
    return summaries.band_distributions(_load_wide_listings(spark, data_dir))


def holiday_discount_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's holiday and weekend discounts with its workday discounts."""
    holidays = read_table(spark, data_dir, "holiday_calendar")
    return summaries.holiday_discount_effect(
        _load_wide_listings(spark, data_dir, "product_category", "date"), holidays
    )


def dashboard_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top categories, sellers and brands for the dashboard."""
    return rankings.dashboard_rankings(
        _load_wide_listings(spark, data_dir, *rankings.LABELS.values(), PLATFORM_SOURCE)
    )


def seller_source_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down listings by source: the delivery platform, the six largest other sellers and the rest."""
    return rankings.seller_source_split(
        _load_wide_listings(spark, data_dir, "product_seller", PLATFORM_SOURCE)
    )


def filter_options(
    spark: SparkSession, data_dir: str, active: ListingFilter = ACTIVE_FILTER
) -> DataFrame:
    """Return the dashboard's filter options with their counts."""
    return rankings.filter_options(
        _load_wide_listings(spark, data_dir, *FILTERED_ATTRIBUTES), active
    )


def semantic_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the governed metrics by each fact, product and seller dimension."""
    return metrics.metrics_by_each(staged_star(spark, data_dir))


def metrics_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the governed metrics by day, week, month, quarter and year of observation."""
    return metrics.metrics_over_time(staged_star(spark, data_dir))


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct product count per seller and month, with totals."""
    return estimates.approx_distinct_products(staged_listings(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per category. Unlike the mean, these are robust to outliers."""
    return estimates.approx_price_quantiles(
        _load_wide_listings(spark, data_dir, "product_category")
    )


def price_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every price increase and decrease per seller and product."""
    return history.price_change_events(staged_listings(spark, data_dir))


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end of each out-of-stock period per seller and product."""
    return history.stockout_spells(staged_listings(spark, data_dir))


def cross_seller_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's latest prices across sellers and identify the cheapest offer."""
    return history.cross_seller_price_comparison(staged_listings(spark, data_dir))


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index per category from like-for-like offers."""
    return history.category_price_index(staged_listings(spark, data_dir))
