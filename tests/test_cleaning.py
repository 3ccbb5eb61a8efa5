"""Example-based tests for the cleaning steps and their options."""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql.functions import col, lit

from shelfscope.market import Market
from shelfscope.operators.cleaning import calendar, prices
from shelfscope.operators.cleaning.chain import clean_listings
from shelfscope.operators.cleaning.measures import extract_measure
from shelfscope.operators.cleaning.taxonomy import normalize_labels, resolve_taxonomy
from shelfscope.queries.inputs import RUN_TIME, cleaning_rules, load_taxonomy
from shelfscope.schemas import STAGING_COLUMNS
from shelfscope.sources.tables import read_table
from tests.helpers import assert_same_rows, index_by_key, make_dataframe, to_tuples


def test_prices_are_repaired_by_strategy(spark):
    cases = {
        (None, "120", "100", None): (100.0, 120.0),
        ("swap_fix", "80", None, "20%"): (80.0, 80.0),
        ("swap_fix", "n/a", "50", None): (0.0, 50.0),
        ("swap_fix", "1,299", None, None): (0.0, 0.0),
        ("discount_text", "80", None, "20 EGP (25%)"): (80.0, 100.0),
        ("discount_text", "60", None, "25%"): (60.0, 80.0),
        ("discount_text", "80", None, "20"): (80.0, 80.0),
        ("discount_text", "80", None, "100%"): (80.0, 80.0),
        ("discount_text", "120", "100", None): (120.0, 100.0),
        ("percent", "88", None, "12.5%"): (88.0, 100.0),
        ("percent", "88", None, "100%"): (88.0, None),
    }
    schema = "price_strategy string, product_current_price string, product_old_price string, product_discount string"
    repaired = prices.repair_prices(make_dataframe(spark, schema, cases))
    assert to_tuples(
        repaired.select("product_current_price", "product_old_price")
    ) == list(cases.values())


def test_only_canonical_strategy_handles_negated_availability(spark):
    cases = {
        ("price_fillna", "out_of_stock", 10.0): 1,
        ("price_fillna", "no", 10.0): 0,
        ("stock_string", "unavailable", 10.0): 1,
        ("stock_string", "In Stock", 10.0): 0,
        ("canonical", "unavailable", 10.0): 0,
        ("canonical", "In Stock", 0.0): 1,
        ("canonical", None, 10.0): 1,
        ("canonical", None, 0.0): 0,
    }
    schema = "availability_strategy string, product_availability string, product_current_price double"
    df = make_dataframe(spark, schema, cases)
    assert [
        row.product_availability for row in prices.derive_availability(df).collect()
    ] == list(cases.values())


def test_extract_measure_accepts_custom_units(spark):
    listings = make_dataframe(
        spark,
        "raw_listings",
        [{"title": "Cable 2m"}, {"title": "Eggs 12 pcs"}, {"title": "Chair"}],
    )
    columns = ("product_measuring_unit", "product_weight", "product_count")
    expected = {
        "Cable 2m": ("Milliliter", 2, 1),
        "Eggs 12 pcs": ("Piece", 0, 12),
        "Chair": ("Piece", 0, 1),
    }
    assert index_by_key(extract_measure(listings), "title", *columns) == expected
    assert index_by_key(extract_measure(listings, {"Meter": ["m"]}), "title", *columns)[
        "Cable 2m"
    ] == ("Meter", 2, 1)


def test_naive_timestamps_use_source_time_zone_when_set(spark):
    timestamp = "2026-06-13 13:40:38"
    rows = [
        (timestamp, "Africa/Cairo"),
        (f"{timestamp}Z", "Africa/Cairo"),
        (timestamp, None),
    ]
    localized = calendar.localize_event_time(
        make_dataframe(spark, "scraping_time string, source_zone string", rows),
        RUN_TIME,
    )
    assert [row.local_time.hour for row in localized.collect()] == [13, 16, 16]


def test_out_of_range_years_are_clamped(spark):
    df = spark.sql(
        "SELECT explode(array(DATE '+12345-01-01', DATE '2026-05-01', NULL)) AS day"
    )
    df = df.withColumn("moment", col("day").cast("timestamp_ntz"))
    expected = [
        (RUN_TIME.date(), RUN_TIME),
        (date(2026, 5, 1), datetime(2026, 5, 1)),
        (None, None),
    ]
    assert to_tuples(calendar.clamp_temporal(df, RUN_TIME)) == expected


def test_unresolved_labels_fall_back_to_given_default(spark, awkward_dir):
    listings = normalize_labels(
        make_dataframe(
            spark,
            "raw_listings",
            [{"title": "Cola can", "product_category": "Hot Deals"}],
        )
    )
    resolved = resolve_taxonomy(
        listings, load_taxonomy(spark, awkward_dir), default="other"
    )
    assert to_tuples(resolved.select("product_category", "product_subcategory")) == [
        ("drinks", "other")
    ]


def test_normalize_labels_can_keep_arabic_and_drop_placeholders(spark):
    listings = make_dataframe(
        spark,
        "raw_listings",
        [{"product_category": "ألعاب/Toys", "product_brand": "N/A"}],
    )
    columns = ("category_form", "brand_form")
    assert to_tuples(normalize_labels(listings).select(*columns)) == [("toys", "n a")]
    normalized = normalize_labels(listings, keep_arabic=True, drop_placeholders=True)
    assert to_tuples(normalized.select(*columns)) == [("ألعاب toys", None)]


def test_cleans_single_listing_end_to_end(spark, awkward_dir):
    listing = {
        "listing_id": 1,
        "seller": "texts",
        "datetimezone": datetime(2026, 6, 14),
        "title": "Milk 1.5 L",
        "product_current_price": "75",
        "product_discount": "Save 25 EGP",
        "product_category": "ACME",
        "scraping_time": "2026-06-13 13:40:38",
    }
    cleaned = clean_listings(
        make_dataframe(spark, "raw_listings", [listing]),
        cleaning_rules(spark, awkward_dir),
    )
    expected = {
        "product_old_price": 100,
        "product_discount_percentage": 25,
        "product_category": "drinks",
        "product_brand": "Acme",
        "product_url": "unknown",
        "product_measuring_unit": "Liter",
        "date_id": 20260613,
        "day_name": "Saturday",
        "holyday_name": "First",
        "time_id": 164038,
        "time_12": "04:40:38",
    }
    assert cleaned.select(*expected).first().asDict() == expected
    assert cleaned.select(*STAGING_COLUMNS).dtypes == list(STAGING_COLUMNS.items())


def test_custom_market_overrides_time_zone_and_platform_feed(spark, awkward_dir):
    listing = {
        "listing_id": 1,
        "seller": "shop",
        "datetimezone": RUN_TIME,
        "scraping_time": "2026-06-13 23:00:00",
    }
    rules = replace(
        cleaning_rules(spark, awkward_dir),
        market=Market("Asia/Dubai", platform_feed="shop"),
    )
    cleaned = clean_listings(make_dataframe(spark, "raw_listings", [listing]), rules)
    assert to_tuples(
        cleaned.select("date_id", "time_id", "product_is_platform_seller")
    ) == [(20260614, 30000, True)]


def test_seller_profile_can_set_source_time_zone(spark, awkward_dir):
    listing = {
        "listing_id": 1,
        "seller": "shop",
        "datetimezone": RUN_TIME,
        "scraping_time": "2026-06-13 23:00:00",
    }
    rules = cleaning_rules(spark, awkward_dir)
    rules = replace(
        rules, profiles=rules.profiles.withColumn("source_zone", lit("Africa/Cairo"))
    )
    cleaned = clean_listings(make_dataframe(spark, "raw_listings", [listing]), rules)
    assert to_tuples(cleaned.select("date_id", "time_id")) == [(20260613, 230000)]


def test_cleaning_is_independent_of_partitioning(spark, awkward_dir):
    raw = read_table(spark, awkward_dir, "raw_listings")
    rules = cleaning_rules(spark, awkward_dir)
    assert_same_rows(
        clean_listings(raw.repartition(7), rules), clean_listings(raw, rules)
    )
