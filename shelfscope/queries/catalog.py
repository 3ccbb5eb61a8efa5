"""Queries that standardize, validate and export collected catalogs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from shelfscope.functions.urls import canonical_url
from shelfscope.operators.catalog import (
    attributes,
    identity,
    offers,
    overview,
    storefronts,
    titles,
)
from shelfscope.operators.cleaning.profiles import apply_seller_profiles
from shelfscope.operators.relational import ensure_parallelism, union_all
from shelfscope.plans import collection
from shelfscope.queries.inputs import load_taxonomy, read_table_parallel
from shelfscope.sources.exports import export_csv_per_seller
from shelfscope.sources.rejects import quarantine_invalid_rows
from shelfscope.sources.tables import read_table
from shelfscope.sources.workspace import materialize, new_folder


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_parallel(spark, data_dir, "raw_listings")


def clean_catalog_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean markup, entities and mojibake from titles and storefront descriptions, and add a version without Arabic."""
    listing_titles = read_table(spark, data_dir, "raw_listings").select(
        lit("title"), "listing_id", "title"
    )
    snapshots = read_table(spark, data_dir, "storefront_products")
    texts = listing_titles.union(
        snapshots.select(lit("description"), "snapshot_id", "body_html")
    )
    return titles.clean_catalog_text(
        ensure_parallelism(texts.toDF("origin", "source_id", "text")), "text"
    ).drop("text")


def standardize_price_and_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing's prices and discount as numbers and standardize its stock status."""
    listings = offers.standardize_stock(
        offers.standardize_prices(read_table(spark, data_dir, "raw_listings"))
    )
    return listings.select(
        "listing_id", "current_price", "old_price", "discount_percent", "stock_status"
    )


def canonicalize_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's canonical absolute URL, without fragment, tracking parameters or locale."""
    listings = apply_seller_profiles(
        _listings(spark, data_dir), read_table(spark, data_dir, "seller_profiles")
    )
    return listings.select(
        "listing_id", canonical_url("product_url", "site_url").alias("canonical_url")
    )


def labels_from_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a handle, title and category path from each worklist URL without fetching the page."""
    urls = read_table(spark, data_dir, "url_worklist").select("feed", "url").distinct()
    return titles.labels_from_urls(urls).select(
        "feed", "url", "handle", "title", "category_path", "category_slug"
    )


def extract_memory_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract RAM and storage from each listing's title."""
    listings = attributes.extract_memory_storage(_listings(spark, data_dir))
    return listings.select("listing_id", "ram_gb", "storage_gb", "storage_type")


def extract_pack_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the pack count and net content from each listing's title."""
    listings = attributes.extract_pack_size(_listings(spark, data_dir))
    return listings.select(
        "listing_id",
        "pack_count",
        "unit_size",
        "unit",
        "total_size",
        "display_size",
        "display_unit",
    )


def match_brand_and_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each listing's brand and colour to their canonical spellings in the taxonomy."""
    taxonomy = load_taxonomy(spark, data_dir)
    listings = attributes.extract_color(
        attributes.match_known_brands(_listings(spark, data_dir), taxonomy), taxonomy
    )
    return listings.select("listing_id", "brand", "brand_source", "color")


def split_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each listing's title into base name, specifications and colour suffix."""
    listings = titles.split_titles(_listings(spark, data_dir))
    return listings.select("listing_id", "base_name", "specifications", "color_suffix")


def shorten_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a short display name for each listing."""
    return titles.shorten_names(_listings(spark, data_dir)).select(
        "listing_id", "short_name"
    )


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings across colours and sellers into product families with stable IDs."""
    return identity.product_families(
        _listings(spark, data_dir), load_taxonomy(spark, data_dir)
    )


def dedup_by_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the first listing of each product. Retained and duplicate rows are written separately with all columns."""
    flagged = identity.dedup_by_identity(_listings(spark, data_dir))
    flagged = flagged.withColumn("problem", when(~col("is_kept"), "duplicate"))
    deduplicated, duplicates, _ = quarantine_invalid_rows(
        flagged, new_folder(spark, "identities"), "duplicate listings"
    )
    return union_all([deduplicated, duplicates]).select(
        "listing_id", "identity_kind", "kept_listing_id", "is_kept"
    )


def validate_catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's issues and export eligibility. Write valid and invalid rows separately, with a summary."""
    accepted, rejected, _ = collection.validate_and_export_catalog(
        _listings(spark, data_dir), new_folder(spark, "validation")
    )
    return union_all([accepted, rejected]).select(
        "listing_id", "issues", isnull("problem").alias("accepted")
    )


def catalog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the prices, variety and completeness of each seller's collected catalog."""
    return overview.catalog_profile(_listings(spark, data_dir))


def curate_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten clean, distinct sample listings per seller and export them as one CSV per seller."""
    samples = materialize(
        overview.curate_samples(_listings(spark, data_dir)), "samples"
    )
    export_csv_per_seller(samples.drop("listing_id"), new_folder(spark, "sample-files"))
    return samples


def primary_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each product's storefront collections and select the most specific one as its category."""
    return storefronts.primary_collection(
        read_table(spark, data_dir, "storefront_products")
    )


def categories_from_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each storefront product's subcategory from tags, collections or text, and its canonical category."""
    snapshots = read_table(spark, data_dir, "storefront_products")
    return storefronts.categories_from_tags(snapshots, load_taxonomy(spark, data_dir))


def storefront_catalog_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one listing per valid storefront variant and export the result as CSV and JSON."""
    snapshots, profiles = (
        read_table(spark, data_dir, name)
        for name in ("storefront_products", "seller_profiles")
    )
    return collection.export_storefronts(
        snapshots, profiles, new_folder(spark, "storefronts")
    ).accepted
