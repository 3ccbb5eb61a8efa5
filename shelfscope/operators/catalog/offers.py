"""Standardization of scraped prices, discounts and stock status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from shelfscope.functions.numbers import (
    NUMERAL,
    amount,
    parse_numeral,
    number,
    percent_off,
)
from shelfscope.functions.stock import stock_status
from shelfscope.functions.text import trim_whitespace


def standardize_prices(
    listings: DataFrame, *, minor_units: bool = False, decimals: int | None = None
) -> DataFrame:
    """Add numeric ``current_price``, ``old_price`` and ``discount_percent`` columns.

    The old price is null unless it exceeds the current price. A listed discount takes precedence over the computed
    one, which is rounded to ``decimals`` places if set. With ``minor_units``, input prices are divided by 100.
    """
    current = col("current_price")
    old = col("old_price")
    listed_discounts = [
        parse_numeral(trim_whitespace("product_discount")),
        number("product_discount", f"({NUMERAL})%", 1),
    ]
    computed_discount = (
        percent_off(current, old)
        if decimals is None
        else F.round(percent_off(current, old), decimals)
    )
    amounts = {
        name: amount(f"product_{name}") / (100 if minor_units else 1)
        for name in ("current_price", "old_price")
    }
    return (
        listings.withColumns(amounts)
        .withColumn("old_price", when(old > current, old))
        .withColumn("discount_percent", coalesce(*listed_discounts, computed_discount))
    )


def standardize_stock(listings: DataFrame) -> DataFrame:
    """Add ``stock_status`` parsed from the seller's availability text."""
    return listings.withColumn("stock_status", stock_status("product_availability"))
