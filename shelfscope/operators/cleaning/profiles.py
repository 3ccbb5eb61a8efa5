"""Per-seller cleaning settings, joined to each row so that a single query plan handles all sellers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from shelfscope.operators.joins import lookup_join


def apply_seller_profiles(
    rows: DataFrame, profiles: DataFrame, feed_column: str = "seller"
) -> DataFrame:
    """Join each row to its feed's settings, which are null for feeds without a profile."""
    return lookup_join(
        rows, profiles.withColumnRenamed("feed", feed_column), [feed_column]
    )


def has_setting(name: str, value: str | bool = True) -> Column:
    """Check whether a profile setting equals ``value``. Null or unknown settings never match, so the default applies."""
    return col(name).eqNullSafe(value)
