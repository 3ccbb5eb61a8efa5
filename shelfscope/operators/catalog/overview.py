"""Summary statistics and sample listings for each seller's collected data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lower,
)

from shelfscope.functions.numbers import amount, parse_numeral
from shelfscope.functions.stock import IN_STOCK
from shelfscope.functions.text import (
    ARABIC,
    clean_or_null,
    is_blank,
    is_placeholder,
    replace_placeholder,
    null_to_empty,
)
from shelfscope.functions.urls import web_url
from shelfscope.operators.relational import (
    earliest_per_key,
    filter_without_pushdown,
    top_per_key,
)

SAMPLE_COLUMNS = (
    "name",
    "price",
    "old_price",
    "discount",
    "category",
    "brand",
    "url",
    "image_url",
    "availability",
    "seller",
)


def catalog_profile(listings: DataFrame) -> DataFrame:
    """Compute price statistics, distinct counts and optional field coverage for each seller."""
    distinct_count_columns = {
        "distinct_urls": replace_placeholder("product_url"),
        "distinct_brands": replace_placeholder("product_brand"),
        "distinct_categories": replace_placeholder("product_category"),
    }
    count_conditions = {
        "with_old_price": ~is_placeholder("product_old_price"),
        "with_discount": ~is_placeholder("product_discount"),
        "in_stock": lower("product_availability") == IN_STOCK,
        "arabic_titles": col("title").rlike(f"[{ARABIC}]"),
        "absolute_urls": col("product_url").rlike(r"\Ahttps?://"),
    }
    price = parse_numeral("product_current_price")
    return (
        listings.withColumns(
            {
                "seller": null_to_empty("seller"),
                "price": price,
                **distinct_count_columns,
                **count_conditions,
            }
        )
        .groupBy("seller")
        .agg(
            count("*").alias("listings"),
            count("price").alias("valid_prices"),
            F.min("price").alias("min_price"),
            avg("price").alias("avg_price"),
            F.max("price").alias("max_price"),
            *(count_distinct(name).alias(name) for name in distinct_count_columns),
            *(count_if(name).alias(name) for name in count_conditions),
        )
    )


def curate_samples(listings: DataFrame, per_seller: int = 10) -> DataFrame:
    """Return each seller's first ``per_seller`` distinct listings with a name and price, in the sample schema.

    Listings are deduplicated by URL, or by name and price when the URL is missing.
    """
    key_columns = {
        "name": clean_or_null("title"),
        "price": amount("product_current_price"),
        "url": web_url("product_url"),
    }
    parsed = listings.where(~is_blank("seller")).withColumns(key_columns)
    valid = filter_without_pushdown(parsed, isnotnull("name") & isnotnull("price"))
    keyed = valid.withColumn(
        "_identity", coalesce("url", concat_ws(" ", "price", "name"))
    )
    deduplicated = earliest_per_key(keyed, ["seller", "_identity"], ["listing_id"])
    detail_columns = {
        "old_price": amount("product_old_price"),
        "discount": amount("product_discount"),
        "category": clean_or_null("product_category"),
        "brand": clean_or_null("product_brand"),
        "image_url": web_url("product_image_url"),
        "availability": col("product_availability"),
    }
    samples = top_per_key(deduplicated, ["seller"], ["listing_id"], per_seller)
    return samples.withColumns(detail_columns).select("listing_id", *SAMPLE_COLUMNS)
