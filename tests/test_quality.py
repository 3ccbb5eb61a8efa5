"""Test that data quality checks detect invalid rows, pass valid data and report accurate failure counts."""

from datetime import date, datetime, timedelta

import pytest

from shelfscope.operators.cleaning.chain import clean_listings
from shelfscope.operators.quality import checks, suites
from shelfscope.operators.quality.audits import source_freshness
from shelfscope.operators.warehouse.star import build_star
from shelfscope.queries.inputs import RUN_TIME, cleaning_rules
from shelfscope.sources.workspace import materialize
from tests.helpers import index_by_key, make_dataframe

EXPECTED_FAILURE_COUNTS = {
    checks.not_null("items", "label"): 1,
    checks.not_blank("items", "label"): 2,
    checks.accepted_values("items", "label", ["o'clock", "a\\b"]): 2,
    checks.valid_url("items", "label"): 3,
    checks.boolean("items", "amount"): 2,
    checks.non_negative("items", "amount"): 1,
    checks.in_range("items", "amount", -1, 1): 1,
    checks.unique("items", "shop"): 1,
    checks.relationship("items", "shop", "shops"): 3,
    checks.ForeignKeyCheck("items", "", "same_under_another_name", "shop", "shops"): 3,
    checks.UniqueCheck("items", "", "grain", ("shop", "amount")): 0,
    checks.RowCountCheck("items", "", "row_count", "shops", ("shop",)): 1,
}


@pytest.fixture(scope="module")
def tables(spark):
    items = [
        (1, "o'clock", 0),
        (9, "a\\b", 1),
        (9, " ", 2),
        (9, "http://a.example", -1),
        (None, None, None),
    ]
    return {
        "items": make_dataframe(spark, "shop int, label string, amount int", items),
        "shops": make_dataframe(spark, "shop int", [(1,), (1,), (None,)]),
    }


@pytest.mark.parametrize("check", EXPECTED_FAILURE_COUNTS, ids=lambda check: check.name)
def test_check_returns_violations(tables, check):
    assert check.violations(tables).count() == EXPECTED_FAILURE_COUNTS[check]


def test_quality_report_counts_violations(tables):
    report_df = checks.quality_report(tables, list(EXPECTED_FAILURE_COUNTS))
    expected = {
        check.name: (count, "fail" if count else "pass")
        for check, count in EXPECTED_FAILURE_COUNTS.items()
    }
    assert index_by_key(report_df, "check_name", "failures", "status") == expected


def test_composite_keys_do_not_collide(spark):
    pairs = [
        ("a", "bc"),
        ("ab", "c"),
        ("1:a", ""),
        (None, "x"),
        (None, "x"),
        ("x", None),
        ("-", "x"),
    ]
    tables = {
        "pairs": make_dataframe(spark, "first string, second string", pairs),
        "six": spark.range(6),
    }
    key = ("first", "second")
    suite = [
        checks.UniqueCheck("pairs", "", "grain", key),
        checks.RowCountCheck("six", "", "rows", "pairs", key),
    ]
    assert index_by_key(
        checks.quality_report(tables, suite), "check_name", "failures"
    ) == {"grain": 0, "rows": 0}


def test_suites_have_no_duplicate_checks():
    sizes = [
        len(suite())
        for suite in (suites.staging_checks, suites.mart_checks, suites.assertions)
    ]
    assert sizes == [117, 142, 17]
    assert len(
        {(check.table, check.column, check.name) for check in suites.warehouse_checks()}
    ) == sum(sizes)


def test_full_year_of_valid_listings_passes_all_checks(spark, awkward_dir):
    raw_rows = [
        {
            "listing_id": day,
            "seller": "shop",
            "datetimezone": RUN_TIME,
            "product_url": f"https://shop.example/products/{day}",
            "product_current_price": "100",
            "product_old_price": str(day),
            "scraping_time": str(
                datetime(2026, 1, 1) + timedelta(days=day, minutes=4 * day)
            ),
        }
        for day in range(365)
    ]
    cleaned_df = clean_listings(
        make_dataframe(spark, "raw_listings", raw_rows),
        cleaning_rules(spark, awkward_dir),
    )
    staged_df = materialize(
        cleaned_df.withColumnRenamed("listing_id", "row_id"), "staged"
    )
    report_df = checks.quality_report(
        {suites.STAGING_TABLE: staged_df, **build_star(staged_df).tables()},
        suites.warehouse_checks(),
    )
    assert [row.status for row in report_df.collect()] == ["pass"] * 276


def test_freshness_thresholds_are_inclusive(spark):
    today = date(2026, 10, 1)
    rows = [
        {"product_seller": str(age), "date": today - timedelta(days=age)}
        for age in (-1, 3, 4, 7, 8)
    ]
    freshness_df = source_freshness(
        make_dataframe(
            spark, "staged_listings", [*rows, {"product_seller": "undated"}]
        ),
        today,
    )
    expected = {
        "": "pass",
        "-1": "pass",
        "3": "pass",
        "4": "warn",
        "7": "warn",
        "8": "error",
        "undated": "error",
    }
    assert index_by_key(freshness_df, "product_seller", "status") == expected
