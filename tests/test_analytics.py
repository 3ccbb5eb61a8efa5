"""Tests for named metric queries, listing filters and the accuracy of approximate aggregations."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import col, concat, lit

from shelfscope.operators.analytics import estimates, metrics, rankings
from shelfscope.operators.analytics.filters import ListingFilter, filter_listings
from shelfscope.operators.warehouse.star import build_star
from shelfscope.operators.warehouse.wide import wide_listings
from shelfscope.queries import analytics, sql
from tests.helpers import (
    assert_same_rows,
    index_by_key,
    make_dataframe,
    read_rows,
    run_sql,
    to_tuples,
)


@pytest.fixture(scope="module")
def star(spark):
    columns = (
        "product_url",
        "product_seller",
        "date_id",
        "product_category",
        "product_current_price",
    )
    observations = [
        ("a", "north", 20260301, "old label", 10.0),
        ("a", "south", 20260302, "toys", 30.0),
        ("b", "south", 20260302, None, None),
        ("c", "Zajelo Mart", 20260401, "food", float("nan")),
    ]
    rows = [dict(zip(columns, values, strict=True)) for values in observations]
    for row_id, row in enumerate(rows):
        row |= {
            "row_id": row_id,
            "time_id": 0,
            "date": date.fromisoformat(str(row["date_id"])),
        }
    return build_star(make_dataframe(spark, "staged_listings", rows))


def test_metrics_group_by_multiple_dimensions_with_filter(star):
    metric_names = ["total_product_listings", "average_product_price"]
    result_df = metrics.query_metrics(
        star,
        metric_names,
        ["seller_name", "scrape_date"],
        {"product_category": ["toys", None]},
    )
    assert_same_rows(
        result_df,
        [("north", date(2026, 3, 1), 1, 10.0), ("south", date(2026, 3, 2), 2, 30.0)],
    )


def test_weeks_start_on_monday(star):
    weekly_df = metrics.metrics_over_time(
        star, ["total_product_listings"], ["week"], {"seller_name": ["north", "south"]}
    )
    assert_same_rows(
        weekly_df, [("week", date(2026, 2, 23), 1), ("week", date(2026, 3, 2), 2)]
    )


@pytest.mark.parametrize(
    "asked",
    [{"metrics": ["profit"]}, {"by": ["planet"]}, {"where": {"planet": ["Mars"]}}],
)
def test_rejects_unknown_metrics_and_dimensions(star, asked):
    with pytest.raises(ValueError, match="unknown"):
        metrics.query_metrics(star, **asked)


@pytest.mark.parametrize(
    ("chosen", "prices"),
    [
        (ListingFilter(), [0, 0, 10, 30]),
        (ListingFilter(start=date(2026, 3, 2), end=date(2026, 3, 2)), [0, 30]),
        (ListingFilter(categories=["toys"], sellers=["north"]), [10]),
        (
            ListingFilter(platform=False, brands=["Unbranded"], in_stock=False),
            [0, 10, 30],
        ),
        (ListingFilter(discounted=True), []),
    ],
)
def test_filters_match_reported_labels(star, chosen, prices):
    assert (
        sorted(
            row.product_current_price
            for row in filter_listings(wide_listings(star), chosen).collect()
        )
        == prices
    )


def test_other_sellers_bucket_is_omitted_when_empty(star):
    def count_by_source(top_n):
        return index_by_key(
            rankings.seller_source_split(wide_listings(star), top_n),
            "source",
            "total_listings",
        )

    assert count_by_source(1) == {"Zajelo": 1, "south": 2, "Other Sellers": 1}
    assert count_by_source(2) == {"Zajelo": 1, "south": 2, "north": 1}


def test_approx_distinct_products_are_close_to_exact_counts(spark, data_dir):
    urls_by_group = defaultdict(list)
    for row in read_rows(data_dir, "staged_listings"):
        seller = row["product_seller"]
        month = row["date_id"] // 100
        for key in [
            ("seller_month", seller, month),
            ("seller", seller, 0),
            ("month", "", month),
            ("all", "", 0),
        ]:
            urls_by_group[key].append(row["product_url"])
    estimated = {
        row[:3]: row[3:]
        for row in to_tuples(analytics.approx_distinct_products(spark, data_dir))
    }
    assert estimated == {
        key: (len(urls), pytest.approx(len(set(urls)), rel=0.05))
        for key, urls in urls_by_group.items()
    }


def test_approx_distinct_products_stay_accurate_at_high_cardinality(spark):
    staged_df = spark.range(900_000).select(
        concat(lit("https://shop.example/"), col("id") % 300_000).alias("product_url"),
        (col("id") % 3).cast("string").alias("product_seller"),
        lit(20260301).alias("date_id"),
    )
    for row in estimates.approx_distinct_products(staged_df).collect():
        assert row.approx_products == pytest.approx(row.staged_rows / 3, rel=0.03)


def test_price_quantile_rank_error_is_within_one_percent(spark, data_dir):
    prices = defaultdict(list)
    for row in (
        run_sql(sql.build_statement("wide_listings"), data_dir)
        .sort_by("product_current_price")
        .to_pylist()
    ):
        if row["product_current_price"] > 0:
            prices[row["product_category"]].append(row["product_current_price"])
    estimated = to_tuples(analytics.approx_price_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in estimated} == {
        category: len(values) for category, values in prices.items()
    }
    for category, count, *quantiles in estimated:
        assert quantiles == sorted(quantiles)
        for percentile, value in zip(estimates.PERCENTILES, quantiles, strict=True):
            ranks = range(
                bisect_left(prices[category], value) + 1,
                bisect_right(prices[category], value) + 1,
            )
            assert any(
                abs(rank - percentile / 100 * count) <= 0.01 * count + 1
                for rank in ranks
            )
