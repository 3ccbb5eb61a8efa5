"""Compare each built-in query with its SQL or brute-force reference on sample, edge-case and empty tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfscope.queries import extraction, ingestion, sql
from shelfscope.queries.directory import all_queries
from shelfscope.schemas import STAGING_COLUMNS
from tests.brute_force import feeds, payloads
from tests.helpers import make_arrow_table, assert_same_rows, assert_same_table, run_sql

QUERIES = all_queries()
BRUTE_FORCE_QUERIES = {
    name: getattr(module, name)
    for module in (feeds, payloads)
    for name in QUERIES
    if hasattr(module, name)
}


@pytest.mark.parametrize("name", [name for name in sql.names() if name in QUERIES])
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_same_table(
        QUERIES[name](spark, data_dir), run_sql(sql.build_statement(name), data_dir)
    )


@pytest.mark.parametrize("name", BRUTE_FORCE_QUERIES)
def test_query_matches_brute_force(spark, data_dir, name):
    assert_same_rows(
        QUERIES[name](spark, data_dir), BRUTE_FORCE_QUERIES[name](data_dir)
    )


def run_clean_listings_sql(raw_rows, data_dir):
    raw_table = make_arrow_table("raw_listings", raw_rows)
    return run_sql(
        sql.build_statement("clean_listings"), data_dir, raw_listings=raw_table
    )


def test_silver_load_cleans_decoded_messages(spark, data_dir):
    expected = run_clean_listings_sql(
        feeds.stream_bronze_ingest(data_dir), data_dir
    ).rename_columns({"listing_id": "message_id"})
    assert_same_table(ingestion.stream_silver_load(spark, data_dir), expected)


def test_batch_load_cleans_and_stages_conformed_records(spark, data_dir):
    records = enumerate(feeds.iter_conformed_records(data_dir))
    raw_rows = [
        (listing_id, file["feed"], file["landed_at"], *fields)
        for listing_id, (file, fields) in records
    ]
    assert_same_table(
        ingestion.batch_feed_load(spark, data_dir),
        run_clean_listings_sql(raw_rows, data_dir).select(STAGING_COLUMNS),
    )


def test_saved_page_load_cleans_and_stages_extracted_records(spark, data_dir):
    extracted_rows = (
        extraction.extract_by_site_rules(spark, data_dir)
        .orderBy("fetch_id", "record_index")
        .collect()
    )
    raw_rows = []
    for listing_id, row in enumerate(extracted_rows):
        category, subcategory, *_ = [
            *(row.category.split(" > ") if row.category else []),
            None,
            None,
        ]
        raw_rows.append(
            {
                "listing_id": listing_id,
                "seller": row.feed,
                "datetimezone": row.fetched_at,
                "title": row.title,
                "product_current_price": f"{row.current_price:.4f}",
                "product_old_price": row.old_price and f"{row.old_price:.4f}",
                "product_availability": {
                    "in_stock": "true",
                    "out_of_stock": "false",
                }.get(row.stock_status),
                "product_category": category,
                "product_subcategory": subcategory,
                "scraping_time": str(row.fetched_at),
                "timestamp_timezone": "UTC",
                **{
                    f"product_{name}": row[name]
                    for name in ("url", "image_url", "seller", "brand")
                },
                **{
                    f"product_{name}": row[name]
                    for name in ("weight", "ram", "storage")
                },
                "product_discount": row.stated_discount,
            }
        )
    assert_same_table(
        ingestion.saved_page_load(spark, data_dir),
        run_clean_listings_sql(raw_rows, data_dir).select(STAGING_COLUMNS),
    )


def test_daily_refresh_builds_facts_from_historical_and_new_rows(spark, data_dir):
    history = pq.read_table(f"{data_dir}/staged_listings.parquet")
    new_batch = run_clean_listings_sql(
        [listing for _, listing in feeds.get_published_listings(data_dir)], data_dir
    )
    row_ids = pa.array(
        [2**60 + listing_id for listing_id in new_batch["listing_id"].to_pylist()],
        pa.int64(),
    )
    staged_table = pa.concat_tables(
        [history, new_batch.append_column("row_id", row_ids)],
        promote_options="permissive",
    )
    expected = run_sql(
        sql.build_statement("fact_product"), data_dir, staged_listings=staged_table
    )
    assert_same_table(ingestion.daily_refresh_run(spark, data_dir), expected)
