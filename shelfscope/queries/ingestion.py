"""Queries that ingest seller files and the listing topic into the data lake and warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfscope.operators.extraction.site_rules import load_site_rules
from shelfscope.operators.extraction.specifications import load_attribute_rules
from shelfscope.operators.joins import lookup_join
from shelfscope.operators.warehouse.star import (
    DIMENSION_KEYS,
    fact_product,
    with_surrogate_keys,
)
from shelfscope.plans.batch_load import batch_load, load_saved_pages, load_storefronts
from shelfscope.plans.refresh import daily_refresh
from shelfscope.queries.inputs import (
    RUN_TIME,
    cleaning_rules,
    read_table_parallel,
    staged_listings,
)
from shelfscope.schemas import LISTING_FIELDS, LOAD_REPORT_COLUMNS, STAGING_COLUMNS
from shelfscope.sources import feeds
from shelfscope.sources.rejects import quarantine_invalid_rows
from shelfscope.sources.staging import Staging
from shelfscope.sources.stored import BatchTable
from shelfscope.sources.tables import read_table, stream_table
from shelfscope.sources.topic import FileTopic
from shelfscope.sources.workspace import new_folder
from shelfscope.streaming import live_tables
from shelfscope.streaming.bronze import BronzeTable
from shelfscope.streaming.silver import SilverTable


def _ingest_bronze(spark: SparkSession, data_dir: str) -> BronzeTable:
    bronze = BronzeTable(spark, new_folder(spark, "bronze"))
    bronze.ingest(stream_table(spark, data_dir, "listing_messages"))
    return bronze


def _priced_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles = read_table(spark, data_dir, "seller_profiles")
    return live_tables.enrich_listings(
        stream_table(spark, data_dir, "raw_listings"), profiles, RUN_TIME
    )


def validate_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each seller CSV file and report any rejection reason, without publishing or loading it."""
    return feeds.validate_feed_files(read_table_parallel(spark, data_dir, "feed_files"))


def conform_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform CSV and JSON feed records to the listing schema. Malformed files and records are quarantined."""
    records = feeds.conform_feed_records(
        read_table_parallel(spark, data_dir, "feed_files")
    )
    valid_records = quarantine_invalid_rows(
        records, new_folder(spark, "feed-records"), "unreadable files and records"
    ).accepted
    return valid_records.select("file_id", "feed", *LISTING_FIELDS)


def batch_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-load seller files of all formats into staging, bypassing the topic."""
    folder = new_folder(spark, "batch-load")
    files = read_table_parallel(spark, data_dir, "feed_files")
    rules = cleaning_rules(spark, data_dir)
    return batch_load(
        files, rules, Staging(spark, f"{folder}/staging"), f"{folder}/records"
    ).select(*STAGING_COLUMNS)


def saved_page_load(
    spark: SparkSession, data_dir: str, rules_json: str | None = None
) -> DataFrame:
    """Load landed pages and API responses into staging, using the given or bundled site rules."""
    folder = new_folder(spark, "page-load")
    return load_saved_pages(
        read_table_parallel(spark, data_dir, "landed_payloads"),
        load_site_rules(rules_json),
        cleaning_rules(spark, data_dir),
        Staging(spark, f"{folder}/staging"),
        f"{folder}/records",
        attribute_rules=load_attribute_rules(),
    ).select(*STAGING_COLUMNS)


def storefront_staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load storefront product feeds into staging and join each staged row to its variant and fact table row."""
    folder = new_folder(spark, "storefront-load")
    join_keys = list(DIMENSION_KEYS.values())
    snapshots = read_table_parallel(spark, data_dir, "storefront_products")
    staging = Staging(spark, f"{folder}/staging")
    load_result = load_storefronts(
        snapshots,
        cleaning_rules(spark, data_dir),
        staging,
        f"{folder}/variants",
        load_number=1,
    )
    facts = BatchTable(spark, f"{folder}/fact_product").replace(
        fact_product(staging.read())
    )
    # In the first load of a staging table, row ids equal listing ids.
    variants = load_result.variants.select(
        col("listing_id").alias("row_id"), "snapshot_id", "variant_index"
    )
    staged = lookup_join(
        with_surrogate_keys(load_result.staged),
        facts.select("fact_id", *join_keys),
        join_keys,
        salt_by=["row_id"],
    )
    return lookup_join(staged, variants, ["row_id"]).select(
        "snapshot_id", "variant_index", "fact_id", *LOAD_REPORT_COLUMNS
    )


def publish_listing_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid CSV files to a new topic and return the keyed binary messages."""
    topic = FileTopic(spark, new_folder(spark, "topic"))
    topic.publish(read_table_parallel(spark, data_dir, "feed_files"))
    return topic.read().select(
        "file_id", col("message_key").cast("string"), "message_value"
    )


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the listing topic from the beginning into the bronze table and return its listings."""
    return _ingest_bronze(spark, data_dir).listings()


def stream_silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the listing topic through bronze and the cleaning pipeline, and return the silver table."""
    silver = SilverTable(spark, new_folder(spark, "silver"))
    silver.load(
        _ingest_bronze(spark, data_dir).subscribe(), cleaning_rules(spark, data_dir)
    )
    return silver.listings().select(
        col("listing_id").alias("message_id"), *STAGING_COLUMNS
    )


def stream_daily_seller_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate daily price, discount and stock metrics per seller from the raw listing stream."""
    table = live_tables.track_daily_seller_metrics(
        _priced_stream(spark, data_dir), new_folder(spark, "seller-days")
    )
    return table.read().drop("batch_id")


def stream_latest_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest price and availability per seller and product from the raw listing stream."""
    return live_tables.track_latest_offers(
        _priced_stream(spark, data_dir), new_folder(spark, "offers")
    ).read()


def daily_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after a daily refresh appends seller files to staging. Model imputation is skipped."""
    files = read_table_parallel(spark, data_dir, "feed_files")
    history = staged_listings(spark, data_dir)
    folder = new_folder(spark, "warehouse")
    return daily_refresh(
        files, cleaning_rules(spark, data_dir), folder, history=history
    ).star.fact_product
