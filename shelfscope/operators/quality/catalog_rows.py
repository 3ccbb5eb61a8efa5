"""Validation of collected catalog rows before export."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, explode, lit, split, when

from shelfscope.functions.numbers import NUMERAL
from shelfscope.functions.text import (
    is_mostly_arabic,
    is_placeholder,
    null_if_empty,
    null_to_empty,
    whole_words,
)
from shelfscope.market import DEFAULT_MARKET, Market

# Title keywords that identify a shop's test products.
TEST_DATA_KEYWORDS = ("test", "dummy", "lorem ipsum")
BLOCKING_ISSUES = ("bad_title", "test_row", "bad_price", "bad_url", "bad_image")


def _issue_conditions(market: Market) -> dict[str, Column]:
    def does_not_match(pattern: str, column: str) -> Column:
        return ~null_to_empty(column).rlike(rf"\A(?:{pattern})\z")

    return {
        "bad_title": is_placeholder("title"),
        "test_row": col("title").rlike("(?i)" + whole_words(TEST_DATA_KEYWORDS)),
        "bad_price": does_not_match(NUMERAL, "product_current_price"),
        "bad_url": ~null_to_empty("product_url").startswith("https://"),
        "bad_image": ~null_to_empty("product_image_url").startswith("https://"),
        "bad_old_price": does_not_match(f"{NUMERAL}|", "product_old_price"),
        "bad_discount": does_not_match(f"{NUMERAL}|", "product_discount"),
        "wrong_zone": null_to_empty("timestamp_timezone") != market.time_zone,
        "arabic_title": is_mostly_arabic("title"),
    }


def validate_catalog_rows(
    listings: DataFrame,
    blocking: Collection[str] = BLOCKING_ISSUES,
    market: Market = DEFAULT_MARKET,
) -> DataFrame:
    """Add a comma-separated ``issues`` column and a ``problem`` column with the row's first ``blocking`` issue."""
    issue_cols = {
        f"_{name}": when(condition, name)
        for name, condition in _issue_conditions(market).items()
    }
    blocking_issue = coalesce(
        *(f"_{name}" for name in blocking), lit(None).cast("string")
    )
    result_cols = {"issues": concat_ws(",", *issue_cols), "problem": blocking_issue}
    return listings.withColumns(issue_cols).withColumns(result_cols).drop(*issue_cols)


def issue_counts(validated: DataFrame) -> DataFrame:
    """Count the rows affected by each issue."""
    combination_counts = validated.groupBy("issues").count()
    issues = combination_counts.select(
        explode(split(null_if_empty("issues"), ",")).alias("issue"), "count"
    )
    return issues.groupBy("issue").agg(F.sum("count").alias("rows"))
