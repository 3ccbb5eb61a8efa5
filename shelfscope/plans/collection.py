"""Jobs that turn collector output into stored catalogs and worklists."""

from pyspark.sql import DataFrame

from shelfscope.operators.catalog.storefronts import explode_variants
from shelfscope.operators.extraction.fetches import (
    filter_successful_fetches,
    unprocessed_fetches,
)
from shelfscope.operators.extraction.listing_pages import (
    CARD_KEY,
    extract_card_products,
)
from shelfscope.operators.extraction.product_pages import (
    page_listings,
    filter_product_pages,
)
from shelfscope.operators.extraction.worklist import URL_KEY, merge_worklist
from shelfscope.operators.quality.catalog_rows import (
    issue_counts,
    validate_catalog_rows,
)
from shelfscope.operators.relational import latest_per_key, union_all
from shelfscope.sources.exports import export_catalog, export_json
from shelfscope.sources.rejects import QuarantineResult, quarantine_invalid_rows
from shelfscope.sources.stored import BatchTable


def export_storefronts(
    snapshots: DataFrame, profiles: DataFrame, folder: str
) -> QuarantineResult:
    """Export one listing per valid variant as CSV and JSON to a new folder, and quarantine invalid variants."""
    variants = quarantine_invalid_rows(
        explode_variants(snapshots, profiles), f"{folder}/variants", "unusable variants"
    )
    export_catalog(variants.accepted, folder)
    return variants


def export_product_pages(
    payloads: DataFrame, parsed_pages: BatchTable, folder: str
) -> QuarantineResult:
    """Export one listing per product URL, from its latest fetch, to a new folder, and quarantine failed pages.

    ``parsed_pages`` stores the parse result of every fetch, so a rerun reads only new response bodies.
    """
    pages = filter_product_pages(payloads)
    parsed_pages.append(
        page_listings(
            unprocessed_fetches(pages, parsed_pages.read())
            if parsed_pages.batches()
            else pages
        )
    )
    latest = latest_per_key(parsed_pages.read(), URL_KEY, ["fetch_id"])
    catalog = quarantine_invalid_rows(
        latest, f"{folder}/pages", "pages without a usable product"
    )
    export_catalog(catalog.accepted, folder)
    return catalog


def ingest_listing_pages(
    payloads: DataFrame,
    worklist: DataFrame,
    catalog: BatchTable,
    processed_fetches: BatchTable,
) -> DataFrame:
    """Append new products from unprocessed category pages to the catalog, and return the catalog.

    Pages are marked as processed after their products are written. If the job fails in between, they are reprocessed
    without creating duplicates.
    """
    pages = filter_successful_fetches(payloads, "category_page")
    if processed_fetches.batches():
        pages = unprocessed_fetches(pages, processed_fetches.read())
    products = extract_card_products(pages, worklist)
    if catalog.batches():
        products = products.join(catalog.read(), list(CARD_KEY), "left_anti")
    catalog.append(products)
    processed_fetches.append(pages.select("fetch_id"))
    return catalog.read()


def upsert_worklist(
    worklist: BatchTable, log: DataFrame, merge_number: int
) -> DataFrame:
    """Idempotently upsert a numbered batch of log entries and return the worklist as of that merge."""
    existing = worklist.read() if worklist.batches() else None
    return worklist.replace(merge_worklist(log, existing), merge_number)


def validate_and_export_catalog(listings: DataFrame, folder: str) -> QuarantineResult:
    """Write valid and invalid listings separately to a new folder, with a summary of issue counts."""
    result = quarantine_invalid_rows(
        validate_catalog_rows(listings), f"{folder}/listings", "unusable listings"
    )
    export_json(
        issue_counts(union_all([result.accepted, result.rejected])), f"{folder}/summary"
    )
    return result
