"""Deduplicate listings by product within each seller's daily batch."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, to_date, when

from shelfscope.functions.text import replace_placeholder
from shelfscope.operators.cleaning.defaults import UNKNOWN, UNKNOWN_PRODUCT
from shelfscope.operators.cleaning.profiles import has_setting
from shelfscope.operators.relational import latest_per_key

BATCH_DEDUP_KEYS = ("seller", "batch_date", "dedup_value")
RECENCY_ORDER = ("event_time", "listing_id")


def filter_known_feeds(listings: DataFrame) -> DataFrame:
    """Drop listings whose source feed (``seller``) is null or empty."""
    return listings.where(col("seller") != "")


def dedup_listings(listings: DataFrame, *, prunable: bool = False) -> DataFrame:
    """Keep the latest record per product, seller and ingestion date, with the group's row count in ``copies``.

    Requires ``event_time`` and the seller profile, whose ``dedup_key`` selects URL or title as the product key.
    Set ``prunable`` when downstream queries read only a few columns; see ``latest_per_key``.
    """
    by_title = has_setting("dedup_key", "product_name")
    title = replace_placeholder("title", UNKNOWN_PRODUCT)
    url = replace_placeholder("product_url", UNKNOWN)
    keys = {
        "batch_date": to_date("datetimezone"),
        "dedup_value": when(by_title, title).otherwise(url),
    }
    keyed = listings.withColumns(keys).drop("datetimezone", "dedup_key")
    return latest_per_key(
        keyed,
        BATCH_DEDUP_KEYS,
        RECENCY_ORDER,
        count("*").alias("copies"),
        prunable=prunable,
    )
