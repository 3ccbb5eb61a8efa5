"""Resolve seller names, fill missing text and add presence flags for listings joined to their seller profile."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, when

from shelfscope.functions.text import replace_placeholder
from shelfscope.market import DEFAULT_MARKET, Market
from shelfscope.operators.cleaning.profiles import has_setting

UNKNOWN = "unknown"
UNKNOWN_PRODUCT = "unknown_product"
UNKNOWN_SELLER = "unknown_seller"
MISSING_IMAGE = "missing_url"


def name_sellers(listings: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Set ``product_seller`` to the feed name, except in multi-vendor feeds, and flag listings sold by the platform."""
    raw_seller = when(has_setting("keep_row_seller"), col("product_seller")).otherwise(
        col("seller")
    )
    seller = replace_placeholder(raw_seller, UNKNOWN_SELLER)
    is_platform = seller == market.platform_feed
    return listings.withColumns(
        {"product_seller": seller, "product_is_platform_seller": is_platform}
    )


def fill_defaults(listings: DataFrame) -> DataFrame:
    """Add ``product_name`` from the title, and replace placeholder names, URLs and time zones with defaults."""
    return listings.withColumns(
        {
            "product_name": replace_placeholder("title", UNKNOWN_PRODUCT),
            "product_url": replace_placeholder("product_url", UNKNOWN),
            "timestamp_timezone": replace_placeholder("timestamp_timezone", UNKNOWN),
        }
    )


def flag_attribute_presence(listings: DataFrame) -> DataFrame:
    """Add presence flags for image, RAM and storage, and fill missing values with sentinels.

    The ``image_handling`` setting specifies which placeholder a seller uses for a missing image.
    """
    image = col("product_image_url")
    image_is_missing = (
        image.isNull()
        | (
            has_setting("image_handling", "placeholder")
            & lower(image).contains("placeholder")
        )
        | (has_setting("image_handling", "unknown") & (image == UNKNOWN))
    )
    columns = {
        "product_image_url": when(image_is_missing, MISSING_IMAGE).otherwise(image),
        "product_has_image_url": when(image_is_missing | (image == "N/A"), 0).otherwise(
            1
        ),
    }
    for attribute in ("ram", "storage"):
        size = coalesce(f"product_{attribute}", lit(UNKNOWN))
        columns |= {
            f"product_{attribute}": size,
            f"product_has_{attribute}": (lower(size) != UNKNOWN).cast("int"),
        }
    return listings.withColumns(columns)
