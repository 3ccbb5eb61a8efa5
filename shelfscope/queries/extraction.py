"""Queries that extract products, links and URL worklists from landed HTTP responses."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfscope.functions.temporal import utc_literal
from shelfscope.operators.extraction import (
    category_trees,
    json_feeds,
    linked_data,
    links,
    product_pages,
    site_rules,
    sitemaps,
    specifications,
    worklist,
)
from shelfscope.operators.extraction.fetches import filter_successful_fetches
from shelfscope.plans import collection
from shelfscope.queries.inputs import load_taxonomy, read_table_parallel
from shelfscope.sources.exports import export_json
from shelfscope.sources.rejects import quarantine_invalid_rows
from shelfscope.sources.stored import BatchTable
from shelfscope.sources.tables import read_table
from shelfscope.sources.workspace import materialize, new_folder

SECOND_MERGE_FROM = datetime(2026, 11, 15)


def _read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_parallel(spark, data_dir, "landed_payloads")


def _read_product_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_pages.filter_product_pages(_read_payloads(spark, data_dir))


def _read_work_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "url_worklist")


def sitemap_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract page, image and nested sitemap entries from landed robots.txt files and sitemaps."""
    return sitemaps.sitemap_entries(_read_payloads(spark, data_dir))


def sitemap_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sitemaps reachable from robots.txt files, including those that were never fetched."""
    return sitemaps.sitemap_closure(_read_payloads(spark, data_dir))


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract distinct same-site links per page, classified as product, category or pagination."""
    return links.page_links(
        filter_successful_fetches(
            _read_payloads(spark, data_dir), "category_page", "product_page"
        )
    ).drop("feed")


def crawl_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the crawl depth of the sections and products reachable from each home page."""
    return links.crawl_depths(_read_payloads(spark, data_dir))


def page_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, heading, image, brand, price and availability tags from each product page."""
    pages = product_pages.with_metadata(_read_product_pages(spark, data_dir))
    return pages.select("fetch_id", *product_pages.METADATA_COLUMNS)


def jsonld_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract JSON-LD product records from product pages."""
    return linked_data.jsonld_products(_read_payloads(spark, data_dir))


def page_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the current and old price from each product page, with the source of the current price."""
    pages = product_pages.with_prices(_read_product_pages(spark, data_dir))
    return pages.select("fetch_id", "current_price", "old_price", "price_source")


def spec_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse product page specification tables into label-value pairs."""
    return product_pages.spec_attributes(_read_product_pages(spark, data_dir))


def breadcrumb_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each product page's breadcrumb path and map it to a canonical category by keyword."""
    pages = product_pages.with_breadcrumbs(_read_product_pages(spark, data_dir))
    paths = materialize(
        pages.select("fetch_id", "url", "category_path", "root", "leaf"), "breadcrumbs"
    )
    mapped = product_pages.map_category_keywords(paths, load_taxonomy(spark, data_dir))
    return mapped.select("fetch_id", "category_path", "root", "leaf", "mapped_category")


def enrich_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each raw listing with the image, brand, prices and availability from its product page."""
    return product_pages.enrich_from_pages(
        read_table(spark, data_dir, "raw_listings"),
        _read_product_pages(spark, data_dir),
    )


def product_page_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one cleaned listing per product URL from its latest page and export the result as CSV and JSON."""
    folder = new_folder(spark, "product-pages")
    parsed_table = BatchTable(spark, f"{folder}/parsed")
    return collection.export_product_pages(
        _read_payloads(spark, data_dir), parsed_table, f"{folder}/export"
    ).accepted


def listing_page_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest category pages into a catalog table, keeping each product's first card and its worklist category."""
    folder = new_folder(spark, "harvest")
    catalog_table = BatchTable(spark, f"{folder}/catalog")
    processed_table = BatchTable(spark, f"{folder}/done")
    return collection.ingest_listing_pages(
        _read_payloads(spark, data_dir),
        _read_work_log(spark, data_dir),
        catalog_table,
        processed_table,
    )


def catalog_api_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten catalog API responses into items and flag duplicate SKUs. Malformed responses are quarantined."""
    items = json_feeds.flatten_catalog_feed(_read_payloads(spark, data_dir))
    valid_items = quarantine_invalid_rows(
        items, new_folder(spark, "catalog-items"), "unreadable responses"
    ).accepted
    return json_feeds.mark_repeated_skus(valid_items)


def vendor_menu_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten delivery platform menus into items with market, area and country. Malformed menus are quarantined."""
    items = json_feeds.flatten_vendor_menus(_read_payloads(spark, data_dir))
    return quarantine_invalid_rows(
        items, new_folder(spark, "menu-items"), "unreadable menus"
    ).accepted


def embedded_state_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract products from each page's embedded JSON state. Pages with malformed state are quarantined."""
    products = json_feeds.embedded_state_products(_read_payloads(spark, data_dir))
    return quarantine_invalid_rows(
        products, new_folder(spark, "state-products"), "pages with unreadable state"
    ).accepted


def extract_by_site_rules(
    spark: SparkSession, data_dir: str, rules_json: str | None = None
) -> DataFrame:
    """Extract listings from all page and feed types into a common schema, using the given or bundled site rules."""
    rules = (
        site_rules.load_site_rules(rules_json),
        specifications.load_attribute_rules(),
    )
    listings = site_rules.extract_by_site_rules(_read_payloads(spark, data_dir), *rules)
    return quarantine_invalid_rows(
        listings, new_folder(spark, "site-listings"), "records that are no product"
    ).accepted


def harvest_listing_attributes(
    spark: SparkSession, data_dir: str, rules_json: str | None = None
) -> DataFrame:
    """Extract brand, size, RAM, storage and stated discount from pages and API items, using given or bundled rules."""
    rules = specifications.load_attribute_rules(rules_json)
    return specifications.extract_attributes(_read_payloads(spark, data_dir), rules)


def category_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's categories with their depth, full path, root and leaf flag."""
    return category_trees.category_hierarchy(
        read_table(spark, data_dir, "category_nodes")
    )


def category_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up catalog product counts and price ranges for each site category, including its descendants."""
    items = json_feeds.flatten_catalog_feed(_read_payloads(spark, data_dir))
    return category_trees.category_tree_rollup(
        read_table(spark, data_dir, "category_nodes"), items
    )


def discover_product_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write each feed's product URL worklist from sitemaps, category pages and the work log."""
    discovered_urls = worklist.discover_product_urls(
        _read_payloads(spark, data_dir), _read_work_log(spark, data_dir)
    )
    return BatchTable(spark, new_folder(spark, "to-do")).replace(discovered_urls)


def upsert_url_worklist(
    spark: SparkSession, data_dir: str, second_from: datetime = SECOND_MERGE_FROM
) -> DataFrame:
    """Upsert the work log into the worklist table in two batches, the second starting at ``second_from``."""
    work_log = _read_work_log(spark, data_dir)
    table = BatchTable(spark, new_folder(spark, "worklist"))
    is_second_batch = col("logged_at") >= utc_literal(second_from)
    collection.upsert_worklist(table, work_log.where(~is_second_batch), 1)
    return collection.upsert_worklist(table, work_log.where(is_second_batch), 2)


def pending_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs still to be fetched, so that an interrupted crawl can resume."""
    return worklist.pending_urls(
        _read_work_log(spark, data_dir), read_table(spark, data_dir, "landed_payloads")
    )


def collection_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute discovered, fetched, failed and retained counts per feed and export them as a JSON report."""
    payloads, snapshots = (
        read_table(spark, data_dir, name)
        for name in ("landed_payloads", "storefront_products")
    )
    audit = materialize(
        worklist.collection_audit(_read_work_log(spark, data_dir), payloads, snapshots),
        "audit",
    )
    export_json(audit, new_folder(spark, "audit-report"))
    return audit
