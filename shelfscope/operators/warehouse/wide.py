"""Facts joined to their dimensions, with the types and labels that reports expect."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, nanvl

from shelfscope.functions.text import any_of, null_if_blank
from shelfscope.market import DEFAULT_MARKET, Market
from shelfscope.operators.warehouse.star import (
    DIMENSION_KEYS,
    FACT_VALUES,
    PRODUCT_ATTRIBUTES,
    StarSchema,
)
from shelfscope.schemas import STAGING_COLUMNS

REPORTED_ATTRIBUTES = {
    "dim_product": tuple(
        name
        for name in PRODUCT_ATTRIBUTES
        if name not in ("product_ram", "product_storage")
    ),
    "dim_seller": ("product_seller", "product_is_platform_seller"),
    "dim_date": (
        "date",
        "day",
        "month",
        "year",
        "quarter",
        "month_name",
        "day_name",
        "season",
        "is_weekend",
    ),
    "dim_time": ("hour_24", "hour_12", "minute", "part_of_day"),
}
DEFAULT_LABELS = {
    "product_category": "Unknown",
    "product_brand": "Unbranded",
    "product_seller": "Unknown Seller",
}
FLAG_COLUMNS = (
    "product_has_discount",
    "product_availability",
    "product_has_image_url",
    "product_has_ram",
    "product_has_storage",
    "product_is_platform_seller",
    "is_weekend",
)
PLATFORM_SOURCE = "product_is_platform_source"
ALL_ATTRIBUTES = (
    *(name for names in REPORTED_ATTRIBUTES.values() for name in names),
    PLATFORM_SOURCE,
)


def coerce_report_types(df: DataFrame) -> DataFrame:
    """Cast flags to boolean, and fill missing numbers with 0 and blank labels with defaults, skipping absent columns."""
    columns = {}
    for name in df.columns:
        if name in FLAG_COLUMNS:
            columns[name] = coalesce(col(name).cast("boolean"), lit(False))
        elif name in DEFAULT_LABELS:
            columns[name] = coalesce(null_if_blank(name), lit(DEFAULT_LABELS[name]))
        elif STAGING_COLUMNS.get(name) == "double":
            columns[name] = coalesce(nanvl(name, lit(0.0)), lit(0.0))
    return df.withColumns(columns)


def _with_platform_source(sellers: DataFrame, market: Market) -> DataFrame:
    matches_platform_name = lower("product_seller").rlike(
        any_of(market.platform_spellings)
    )
    return sellers.withColumn(
        PLATFORM_SOURCE, col("product_is_platform_seller") | matches_platform_name
    )


def wide_listings(
    star: StarSchema,
    attributes: Sequence[str] = ALL_ATTRIBUTES,
    market: Market = DEFAULT_MARKET,
) -> DataFrame:
    """Return one denormalized row per fact, joining only the dimensions that supply the requested attributes.

    Labels are cleaned before the join, so the work is done once per dimension row.
    """
    wide_df = coerce_report_types(star.fact_product)
    for table, join_key in DIMENSION_KEYS.items():
        available_cols = REPORTED_ATTRIBUTES[table] + (
            (PLATFORM_SOURCE,) if table == "dim_seller" else ()
        )
        if selected_cols := [name for name in attributes if name in available_cols]:
            dimension = coerce_report_types(star.tables()[table])
            if PLATFORM_SOURCE in selected_cols:
                dimension = _with_platform_source(dimension, market)
            wide_df = star.describe(
                wide_df, dimension.select(join_key, *selected_cols), join_key
            )
    return wide_df.select(
        "fact_id", "product_sk", "seller_sk", *FACT_VALUES, *attributes
    )
