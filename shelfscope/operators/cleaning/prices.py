"""Repair prices and derive discounts and availability for listings joined to their seller profile."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, try_divide, when

from shelfscope.functions.numbers import number, percent_off, signed_number
from shelfscope.functions.stock import IN_STOCK, OUT_OF_STOCK, stock_status
from shelfscope.functions.text import any_of, trim_whitespace
from shelfscope.operators.cleaning.profiles import has_setting

# Keywords that identify a discount as a fixed amount rather than a percentage.
CURRENCY_WORDS = ("egp", "pound", "جنيه")


def _price_before_discount(price: Column, percent: Column) -> Column:
    return try_divide(price, 1 - percent / 100)


def _old_price_from_discount_text(current_price: Column, discount: Column) -> Column:
    """Derive the original price from discount text such as ``Save 20 EGP`` or ``20% Off``."""
    discount_value = number(discount)
    is_fixed_amount = lower(discount).rlike(any_of(CURRENCY_WORDS))
    return when(is_fixed_amount, current_price + discount_value).when(
        discount.contains("%"), _price_before_discount(current_price, discount_value)
    )


def _old_price_from_percent(current_price: Column, discount: Column) -> Column:
    """Derive the original price, treating the first integer in ``discount`` as a percentage."""
    percent = number(discount, "[0-9]+")
    return when(percent.isNull(), current_price).otherwise(
        _price_before_discount(current_price, percent)
    )


def repair_prices(listings: DataFrame) -> DataFrame:
    """Parse the current and old prices and repair them according to the seller's ``price_strategy``.

    ``swap_fix`` (the default) swaps the prices if the old one is lower. ``discount_text`` and ``percent`` never swap,
    and derive a missing old price from ``product_discount``. An unparseable current price defaults to 0.
    """
    price_columns = ("product_current_price", "product_old_price")
    current_price, old_price = map(col, price_columns)
    discount = col("product_discount")
    by_text = has_setting("price_strategy", "discount_text")
    by_percent = has_setting("price_strategy", "percent")
    needs_swap = ~by_text & ~by_percent & (old_price < current_price)
    current_or_zero = coalesce(current_price, lit(0.0))
    inferred_old_price = (
        when(
            by_text,
            coalesce(
                _old_price_from_discount_text(current_price, discount), current_or_zero
            ),
        )
        .when(by_percent, _old_price_from_percent(current_or_zero, discount))
        .otherwise(current_or_zero)
    )
    return listings.withColumns(
        {name: signed_number(name) for name in price_columns}
    ).withColumns(
        {
            "product_current_price": when(needs_swap, old_price).otherwise(
                current_or_zero
            ),
            "product_old_price": when(needs_swap, current_price).otherwise(
                coalesce(old_price, inferred_old_price)
            ),
        }
    )


def derive_discount(listings: DataFrame) -> DataFrame:
    """Derive the discount amount, percentage and flag from the repaired prices."""
    current_price = col("product_current_price")
    old_price = col("product_old_price")
    is_discounted = old_price > current_price
    return listings.withColumns(
        {
            "product_discount_amount": when(
                is_discounted, old_price - current_price
            ).otherwise(0.0),
            "product_discount_percentage": when(
                is_discounted, percent_off(current_price, old_price)
            ).otherwise(0.0),
            "product_has_discount": when(is_discounted, 1).otherwise(0),
        }
    )


def derive_availability(listings: DataFrame) -> DataFrame:
    """Convert availability text to 1 or 0 using the seller's ``availability_strategy``. Requires repaired prices.

    ``price_fillna`` (the default) uses explicit boolean values and otherwise checks for a positive price;
    ``price_positive`` checks only the price. ``stock_string`` matches substrings, so it misclassifies ``unavailable``
    as available. Use ``canonical`` for sellers whose text contains such negations.
    """
    availability_text = lower(trim_whitespace("product_availability"))
    has_price = col("product_current_price") > 0
    status = stock_status("product_availability")
    available_by_status = when(has_price, status != OUT_OF_STOCK).otherwise(
        status == IN_STOCK
    )
    is_available = (
        when(
            has_setting("availability_strategy", "stock_string"),
            availability_text.rlike("in_stock|true|1|available"),
        )
        .when(has_setting("availability_strategy", "price_positive"), has_price)
        .when(has_setting("availability_strategy", "canonical"), available_by_status)
        .when(availability_text.isin("t", "true", "y", "yes", "1"), True)
        .when(availability_text.isin("f", "false", "n", "no", "0"), False)
        .otherwise(has_price)
    )
    return listings.withColumn(
        "product_availability", when(is_available, 1).otherwise(0)
    )
