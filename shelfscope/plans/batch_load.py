"""Batch jobs that load seller files, saved pages and storefront feeds directly into staging, bypassing the topic.

Each job appends one load and writes its intermediate data to a new ``folder``. Pass a ``load_number`` to make retries
with the same number idempotent.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfscope.functions.temporal import run_time
from shelfscope.operators.catalog.storefronts import (
    categories_from_tags,
    observed_variants,
    variants_as_raw_listings,
)
from shelfscope.operators.cleaning.chain import CleaningRules, clean_listings
from shelfscope.operators.extraction.site_rules import (
    SiteRule,
    as_raw_listings,
    extract_by_site_rules,
)
from shelfscope.operators.extraction.specifications import AttributeRule
from shelfscope.operators.numbering import assign_listing_ids
from shelfscope.operators.relational import conform_to_schema
from shelfscope.schemas import LISTING_FIELDS, to_ddl
from shelfscope.sources.feeds import conform_feed_records
from shelfscope.sources.files import read_seller_files
from shelfscope.sources.rejects import quarantine_invalid_rows
from shelfscope.sources.staging import Staging
from shelfscope.sources.workspace import run_concurrently

log = logging.getLogger(__name__)

_SELLER_RECORDS_SCHEMA = f"seller string, feed_number int, position bigint, {to_ddl(dict.fromkeys(LISTING_FIELDS, 'string'))}"


class BulkLoadResult(NamedTuple):
    """The ``staged`` rows of a load, the ``loaded`` sellers, and the error message for each ``failed`` seller."""

    staged: DataFrame
    loaded: list[str]
    failed: dict[str, str]


class StorefrontLoadResult(NamedTuple):
    """The ``staged`` rows of a load, the valid ``variants`` with their ``listing_id``, and the ``dropped`` count."""

    staged: DataFrame
    variants: DataFrame
    dropped: int


def batch_load(
    files: DataFrame,
    rules: CleaningRules,
    staging: Staging,
    folder: str,
    load_number: int | None = None,
) -> DataFrame:
    """Conform and clean files of any layout and return the staged rows. Unreadable input is quarantined."""
    valid_records = quarantine_invalid_rows(
        conform_feed_records(files), folder, "unreadable files and records"
    ).accepted
    with_ids = assign_listing_ids(valid_records, "file_id", "record_index")
    raw = with_ids.withColumnsRenamed({"feed": "seller", "landed_at": "datetimezone"})
    return staging.append(clean_listings(raw, rules), rules.as_of, load_number)


def bulk_load(
    spark: SparkSession,
    seller_files: Mapping[str, str | list[str]],
    rules: CleaningRules,
    staging: Staging,
    folder: str,
    load_number: int | None = None,
    *,
    id_column: str | None = None,
    skip_model: bool = False,
) -> BulkLoadResult:
    """Load each seller's files, of any size, as one batch. Missing or unreadable files fail only their own seller.

    A separate job writes each seller's records to Parquet, then all records are cleaned in a single plan.

    Args:
        id_column: A source column whose values are unique across sellers and increase in write order.
            If omitted, IDs are assigned in read order.
        skip_model: Fill missing categories and brands with defaults, regardless of ``rules.impute``.
    """
    paths = {
        seller: f"{folder}/{feed_number}"
        for feed_number, seller in enumerate(seller_files)
    }

    def ingest_seller(feed_number: int, seller: str) -> str | None:
        try:
            records = read_seller_files(spark, seller_files[seller], id_column)
            records.withColumns(
                {"seller": lit(seller), "feed_number": lit(feed_number)}
            ).write.parquet(paths[seller])
        except (PySparkException, Py4JJavaError) as error:
            return str(getattr(error, "java_exception", error)).splitlines()[0]
        return None

    errors = run_concurrently(
        spark, [partial(ingest_seller, *args) for args in enumerate(seller_files)]
    )
    failed = {
        seller: message
        for seller, message in zip(seller_files, errors, strict=True)
        if message
    }
    loaded = [seller for seller in seller_files if seller not in failed]
    records = conform_to_schema(spark.range(0).select(), _SELLER_RECORDS_SCHEMA)
    if loaded:
        records = spark.read.schema(_SELLER_RECORDS_SCHEMA).parquet(
            *(paths[seller] for seller in loaded)
        )
    if id_column:
        raw = records.withColumnRenamed("position", "listing_id")
    else:
        raw = assign_listing_ids(records, "feed_number", "position")
    raw = raw.withColumn("datetimezone", run_time(rules.as_of)).drop(
        "feed_number", "position"
    )
    cleaned = clean_listings(raw, rules.without_model() if skip_model else rules)
    staged = staging.append(cleaned, rules.as_of, load_number)
    log.info("Loaded %d sellers: %s", len(loaded), ", ".join(loaded))
    for seller, message in failed.items():
        log.warning("Seller %s was not loaded: %s", seller, message)
    return BulkLoadResult(staged, loaded, failed)


def load_saved_pages(
    payloads: DataFrame,
    site_rules: Sequence[SiteRule],
    rules: CleaningRules,
    staging: Staging,
    folder: str,
    load_number: int | None = None,
    *,
    attribute_rules: Sequence[AttributeRule] = (),
) -> DataFrame:
    """Extract and clean the listings in saved responses and return the staged rows."""
    extracted = extract_by_site_rules(payloads, site_rules, attribute_rules)
    products = quarantine_invalid_rows(
        extracted, folder, "records that are no product"
    ).accepted
    raw = as_raw_listings(assign_listing_ids(products, "fetch_id", "record_index"))
    return staging.append(clean_listings(raw, rules), rules.as_of, load_number)


def load_storefronts(
    snapshots: DataFrame,
    rules: CleaningRules,
    staging: Staging,
    folder: str,
    load_number: int | None = None,
) -> StorefrontLoadResult:
    """Clean and stage all variant observations in storefront feeds, deduplicated to one per variant per day."""
    valid_variants, _, dropped_count = quarantine_invalid_rows(
        observed_variants(snapshots, rules.profiles), folder, "unusable variants"
    )
    variants = assign_listing_ids(valid_variants, "snapshot_id", "variant_index")
    raw = variants_as_raw_listings(
        variants, categories_from_tags(snapshots, rules.taxonomy)
    )
    cleaned = clean_listings(
        raw.withColumn("timestamp_timezone", lit(rules.market.time_zone)), rules
    )
    return StorefrontLoadResult(
        staging.append(cleaned, rules.as_of, load_number), variants, dropped_count
    )
