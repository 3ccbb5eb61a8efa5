"""Queries for each cleaning step from raw listings to staging rows, and for the full pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfscope.functions.stock import parse_flag
from shelfscope.operators.cleaning import (
    calendar,
    chain,
    dedup,
    defaults,
    measures,
    prices,
    taxonomy,
)
from shelfscope.operators.cleaning.profiles import apply_seller_profiles
from shelfscope.queries.inputs import (
    RUN_TIME,
    cleaning_rules,
    load_taxonomy,
    profiled_listings,
    read_table_parallel,
)
from shelfscope.schemas import CALENDAR_COLUMNS, TIME_COLUMNS, STAGING_COLUMNS
from shelfscope.sources.tables import read_table


def _load_normalized_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return taxonomy.normalize_labels(
        read_table_parallel(spark, data_dir, "raw_listings")
    )


def _load_localized_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.localize_event_time(
        read_table(spark, data_dir, "raw_listings"), RUN_TIME
    )


def repair_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each listing's prices using its seller's strategy and derive the discount."""
    return prices.derive_discount(
        prices.repair_prices(profiled_listings(spark, data_dir))
    ).select(
        "listing_id",
        "product_current_price",
        "product_old_price",
        "product_discount_amount",
        "product_discount_percentage",
        "product_has_discount",
    )


def derive_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each listing's availability using its seller's strategy, alongside the flag parsed from its stock text."""
    listings = profiled_listings(spark, data_dir).withColumn(
        "stated_flag", parse_flag("product_availability")
    )
    derived = prices.derive_availability(prices.repair_prices(listings))
    return derived.select("listing_id", "product_availability", "stated_flag")


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each listing's category, subcategory, brand and title for alias and rule matching."""
    return _load_normalized_labels(spark, data_dir).select(
        "listing_id", *taxonomy.NORMALIZED_LABEL_COLUMNS
    )


def lookup_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each listing's category by alias only, to show alias coverage without any rules."""
    aliases = read_table(spark, data_dir, "taxonomy_rules").where(
        col("kind") == "category_alias"
    )
    resolved = taxonomy.lookup_aliases(
        _load_normalized_labels(spark, data_dir), aliases, "category_form", "category"
    )
    return resolved.select("listing_id", "category_form", "category")


def resolve_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each listing's canonical category and subcategory, or null if no alias or rule matches."""
    resolved = taxonomy.resolve_taxonomy(
        _load_normalized_labels(spark, data_dir), load_taxonomy(spark, data_dir)
    )
    return resolved.select("listing_id", "product_category", "product_subcategory")


def unresolved_category_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller category labels that the taxonomy cannot resolve, with the number of affected listings."""
    return taxonomy.unresolved_labels(
        read_table_parallel(spark, data_dir, "raw_listings"),
        load_taxonomy(spark, data_dir),
    )


def resolve_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's brand and the source it was resolved from."""
    listings = apply_seller_profiles(
        _load_normalized_labels(spark, data_dir),
        read_table(spark, data_dir, "seller_profiles"),
    )
    resolved = taxonomy.resolve_brand(listings, load_taxonomy(spark, data_dir))
    return resolved.select("listing_id", "product_brand", "product_brand_source")


def extract_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each listing's unit, weight and piece count."""
    listings = measures.extract_measure(
        read_table_parallel(spark, data_dir, "raw_listings")
    )
    return listings.select(
        "listing_id", "product_measuring_unit", "product_weight", "product_count"
    )


def fill_listing_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve seller names, replace placeholder text with defaults, and flag the presence of image, RAM and storage."""
    listings = defaults.fill_defaults(
        defaults.name_sellers(profiled_listings(spark, data_dir))
    )
    return defaults.flag_attribute_presence(listings).select(
        "listing_id",
        "product_name",
        "product_url",
        "timestamp_timezone",
        "product_seller",
        "product_is_platform_seller",
        "product_image_url",
        "product_has_image_url",
        "product_ram",
        "product_has_ram",
        "product_storage",
        "product_has_storage",
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's local observation date with its calendar, season and holiday attributes."""
    listings = calendar.calendar_features(_load_localized_listings(spark, data_dir))
    holidays = read_table(spark, data_dir, "holiday_calendar")
    return calendar.holiday_features(listings, holidays).select(
        "listing_id", *CALENDAR_COLUMNS
    )


def clock_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's local observation time with its time-of-day attributes."""
    return calendar.clock_features(_load_localized_listings(spark, data_dir)).select(
        "listing_id", *TIME_COLUMNS
    )


def dedup_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each seller's daily batch to one listing per product, with its occurrence count."""
    listings = calendar.localize_event_time(
        dedup.filter_known_feeds(profiled_listings(spark, data_dir)), RUN_TIME
    )
    return dedup.dedup_listings(listings, prunable=True).select(
        *dedup.BATCH_DEDUP_KEYS, "listing_id", "copies"
    )


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate raw listings into the staging schema, skipping model-based imputation."""
    cleaned = chain.clean_listings(
        read_table(spark, data_dir, "raw_listings"), cleaning_rules(spark, data_dir)
    )
    return cleaned.select("listing_id", *STAGING_COLUMNS)
