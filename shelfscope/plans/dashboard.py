"""Job that builds all dashboard tables for a given filter."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from shelfscope.operators.analytics import rankings, summaries
from shelfscope.operators.analytics.filters import (
    FILTERED_ATTRIBUTES,
    ListingFilter,
    filter_listings,
)
from shelfscope.operators.warehouse.star import StarSchema
from shelfscope.operators.warehouse.wide import wide_listings
from shelfscope.sources.stored import BatchTable
from shelfscope.sources.workspace import run_concurrently, materialize


def refresh_dashboard(
    star: StarSchema, listing_filter: ListingFilter, folder: str
) -> dict[str, DataFrame]:
    """Overwrite the dashboard tables in ``folder`` and return them by name. The star schema is joined only once."""
    joined = wide_listings(star, FILTERED_ATTRIBUTES)
    wide = materialize(
        joined.select(
            "product_sk",
            "seller_sk",
            *summaries.MEASURE_INPUT_COLUMNS,
            *FILTERED_ATTRIBUTES,
        ),
        "listings",
    )
    filtered = filter_listings(wide, listing_filter)
    tables = {
        "market": summaries.market_summary(filtered),
        "categories": summaries.category_summary(filtered),
        "sellers": summaries.seller_positioning(summaries.seller_summary(filtered)),
        "bands": summaries.band_distributions(filtered),
        "rankings": rankings.dashboard_rankings(filtered),
        "sources": rankings.seller_source_split(filtered),
        "options": rankings.filter_options(
            wide, replace(listing_filter, platform=None)
        ),
    }
    spark = wide.sparkSession
    writes = [
        partial(BatchTable(spark, f"{folder}/{name}").replace, df)
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, writes), strict=True))
