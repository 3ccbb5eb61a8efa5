"""Dashboard filters for listings."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from shelfscope.operators.warehouse.wide import PLATFORM_SOURCE

FILTERED_ATTRIBUTES = (
    "date",
    "product_category",
    "product_brand",
    "product_seller",
    PLATFORM_SOURCE,
)


@dataclass(frozen=True)
class ListingFilter:
    """Conditions on the wide listings table, combined with AND. Unset fields are ignored and dates are inclusive."""

    start: date | None = None
    end: date | None = None
    categories: Sequence[str] = ()
    brands: Sequence[str] = ()
    sellers: Sequence[str] = ()
    platform: bool | None = None
    in_stock: bool | None = None
    discounted: bool | None = None

    def condition(self) -> Column:
        """Combine the conditions into a single predicate."""
        label_filters = {
            "product_category": self.categories,
            "product_brand": self.brands,
            "product_seller": self.sellers,
        }
        flag_filters = {
            PLATFORM_SOURCE: self.platform,
            "product_availability": self.in_stock,
            "product_has_discount": self.discounted,
        }
        predicate = lit(True)
        if self.start:
            predicate &= col("date") >= self.start
        if self.end:
            predicate &= col("date") <= self.end
        for column, allowed_values in label_filters.items():
            if allowed_values:
                predicate &= col(column).isin(*allowed_values)
        for column, expected in flag_filters.items():
            if expected is not None:
                predicate &= col(column) == expected
        return predicate


def filter_listings(wide_df: DataFrame, listing_filter: ListingFilter) -> DataFrame:
    """Return the listings that match the filter."""
    return wide_df.where(listing_filter.condition())
