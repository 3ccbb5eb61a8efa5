"""Tests for direct loads into staging and catalog tables. All sellers, files and products are synthetic."""

import csv
import json
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from shelfscope.plans.batch_load import batch_load, bulk_load, load_storefronts
from shelfscope.queries import ingestion
from shelfscope.queries.inputs import RUN_TIME, cleaning_rules
from shelfscope.schemas import LISTING_FIELDS
from shelfscope.sources.external import CatalogTable, load_warehouse
from shelfscope.sources.staging import Staging
from shelfscope.sources.tables import read_table
from tests.helpers import assert_same_rows, index_by_key, to_tuples, write_tables

SPECIAL_CHARS_TITLE = ' 43" TV,\r\nback\\slash\\ '


def test_bulk_load_skips_failed_sellers_and_is_idempotent(spark, awkward_dir, tmp_path):
    with (tmp_path / "full.csv").open("w", newline="") as file:
        writer = csv.DictWriter(file, LISTING_FIELDS[::-1], lineterminator="\n")
        writer.writeheader()
        writer.writerows(
            {"title": title, "product_url": "u"}
            for title in ("superseded", SPECIAL_CHARS_TITLE)
        )
    (tmp_path / "short.csv").write_text("name,price,url\n Cola ,5,v\n")
    (tmp_path / "lines.jsonl").write_text(
        json.dumps({"product_name": "Tea", "link": "w"})
    )
    (tmp_path / "cut.jsonl").write_text('{"product_name": "Lost"}\n{"product_na')
    filenames = ("full.csv", "short.csv", "lines.jsonl", "cut.jsonl", "missing.csv")
    files = {name.split(".")[0]: str(tmp_path / name) for name in filenames}
    staging = Staging(spark, str(tmp_path / "s"))
    rules = replace(
        cleaning_rules(spark, awkward_dir),
        impute=lambda _: pytest.fail("the model was asked"),
    )
    for attempt in "ab":
        result = bulk_load(
            spark,
            files,
            rules,
            staging,
            str(tmp_path / attempt),
            load_number=7,
            skip_model=True,
        )
    assert (result.loaded, list(result.failed)) == (
        ["full", "short", "lines"],
        ["cut", "missing"],
    )
    staged = staging.read().select("product_seller", "product_name")
    assert_same_rows(
        staged, [("full", SPECIAL_CHARS_TITLE), ("short", "Cola"), ("lines", "Tea")]
    )


def test_batch_load_of_feed_files_is_idempotent(spark, awkward_dir, tmp_path):
    files = read_table(spark, awkward_dir, "feed_files")
    rules = cleaning_rules(spark, awkward_dir)
    staging = Staging(spark, str(tmp_path / "staging"))
    counts = [
        batch_load(files, rules, staging, str(tmp_path / attempt), 1).count()
        for attempt in "ab"
    ]
    assert staging.read().count() == counts[0] == counts[1] > 0


def test_storefront_variants_are_staged_once_per_day(spark, tmp_path):
    def make_snapshot(snapshot_id, day, microsecond, price):
        prices = {"price": price, "compare_at_price": "5000000000"}
        variants = [
            {"id": 1, "title": "Default Title", "price": "free"},
            {"id": 2, "title": "8/256", **prices, "available": True, "grams": 190},
        ]
        fetched_at = datetime(2026, 11, day, 10, 0, 0, microsecond)
        product = {
            "feed": "shop",
            "shop_url": "https://s.example",
            "handle": "p",
            "title": "<b>Zed</b> One",
        }
        details = {
            "vendor": "zed",
            "tags": ["new", "Phones"],
            "images": ["//s.example/p.png"],
            "variants": variants,
        }
        return {
            "snapshot_id": snapshot_id,
            "fetched_at": fetched_at,
            **product,
            **details,
        }

    rules = [
        (1, "subcategory_alias", "phones", "mobiles"),
        (2, "subcategory_rule", "mobile", "mobiles"),
    ]
    rules += [
        (3, "category_keyword", "mobile", "Tech"),
        (4, "category_alias", "tech", "electronics"),
    ]
    tables = {
        "storefront_products": [
            make_snapshot(1, 1, 9, "1,999"),
            make_snapshot(2, 1, 3, "7"),
            make_snapshot(3, 2, 0, "2500000001"),
        ],
        "seller_profiles": [
            {
                "feed": "shop",
                "minor_units": True,
                "availability_strategy": "stock_string",
            }
        ],
        "taxonomy_rules": rules,
    }
    data_dir = write_tables(tmp_path, tables)
    rows = sorted(ingestion.storefront_staging_load(spark, data_dir).collect())
    daily_prices = [
        (row.snapshot_id, row.product_current_price, row.date_id) for row in rows
    ]
    assert daily_prices == [(1, 19.99, 20261101), (3, 25000000.01, 20261102)]
    common_fields = {
        "variant_index": 1,
        "product_name": "Zed One - 8/256",
        "product_url": "https://s.example/products/p?variant=2",
        "product_image_url": "https://s.example/p.png",
        "product_category": "electronics",
        "product_subcategory": "mobiles",
        "product_brand": "Zed",
        "product_ram": "8GB",
        "product_storage": "256GB",
        "product_measuring_unit": "Gram",
        "product_weight": 190.0,
        "product_old_price": 5e7,
        "product_availability": 1,
        "timestamp_timezone": "Africa/Cairo",
        "time_id": 120000,
    }
    assert [{name: row[name] for name in common_fields} for row in rows] == [
        common_fields
    ] * 2
    assert len({row.fact_id for row in rows} - {None}) == 2

    snapshots = read_table(spark, data_dir, "storefront_products")
    staging = Staging(spark, str(tmp_path / "staging"))
    for attempt in "ab":
        result = load_storefronts(
            snapshots,
            cleaning_rules(spark, data_dir),
            staging,
            str(tmp_path / attempt),
            1,
        )
    assert (result.dropped, staging.read().count()) == (3, 2)


def test_catalog_table_supports_create_append_and_idempotent_retry(spark):
    table = CatalogTable(spark, "lake", "products")
    df = spark.range(2).withColumn("title", lit(SPECIAL_CHARS_TITLE))
    assert [table.deliver(df, load_number) for load_number in (1, 2, 2, 1)] == [
        2,
        2,
        0,
        0,
    ]
    with pytest.raises(PySparkException, match="disk full"):
        table.deliver(
            df.withColumn("title", raise_error("disk full").cast("string")), 3
        )
    assert_same_rows(
        spark.sql("FROM lake.products"),
        [
            (row_id, SPECIAL_CHARS_TITLE, load_number)
            for row_id in (0, 1)
            for load_number in (1, 2)
        ],
    )
    with pytest.raises(ValueError, match="only letters"):
        CatalogTable(spark, "lake", "../products")


def test_warehouse_table_is_replaced_without_removing_files(spark, tmp_path):
    table = CatalogTable(spark, "warehouse", "days", str(tmp_path / "a folder"))
    for load_number, day in ((1, "2026-01-01"), (2, "+20000-01-01"), (1, "2026-01-01")):
        load_warehouse(
            spark.sql(f"SELECT DATE '{day}' AS day"),
            table,
            load_number,
            RUN_TIME,
            "replace",
        )
    assert spark.table("warehouse.days").columns == ["DAY", "LOAD_NUMBER"]
    assert index_by_key(table.read(), "load_number", "day") == {2: date(2027, 1, 5)}
    assert len(to_tuples(spark.read.parquet(str(tmp_path / "a folder" / "days")))) == 2
