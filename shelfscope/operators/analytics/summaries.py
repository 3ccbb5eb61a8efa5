"""Market, category and seller summaries for the dashboard, computed from the wide listings table."""

from collections.abc import Mapping
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    weekday,
    when,
)

from shelfscope.operators.analytics.filters import ListingFilter
from shelfscope.operators.cleaning.calendar import DAY_NAMES, WEEKEND_DAYS
from shelfscope.operators.joins import lookup_join
from shelfscope.operators.warehouse.wide import PLATFORM_SOURCE
from shelfscope.sources.workspace import materialize

MEASURE_INPUT_COLUMNS = (
    "product_current_price",
    "product_discount_percentage",
    "product_has_discount",
    "product_availability",
)
MEASURES = {
    "total_listings": "count(*)",
    "unique_products": "count(DISTINCT product_sk)",
    "total_sellers": "count(DISTINCT seller_sk)",
    "platform_sellers": f"count(DISTINCT seller_sk) FILTER (WHERE {PLATFORM_SOURCE})",
    "avg_price": "avg(product_current_price)",
    "min_price": "min(product_current_price)",
    "max_price": "max(product_current_price)",
    "price_range": "max(product_current_price) - min(product_current_price)",
    "avg_discount": "avg(product_discount_percentage)",
    "discounted": "count_if(product_has_discount)",
    "availability_rate": "avg(int(product_availability)) * 100",
    "out_of_stock": "count_if(NOT product_availability)",
    "first_date": "min(date)",
    "last_date": "max(date)",
}
POSITIONING_MEASURES = ("avg_price", "avg_discount", "availability_rate")

# Per measure: source column, exclusive lower bound, and the inclusive upper bound of each band.
BANDS = {
    "price": (
        "product_current_price",
        None,
        {
            "Under 50 EGP": 50,
            "50-100 EGP": 100,
            "100-250 EGP": 250,
            "250-500 EGP": 500,
            "500-1000 EGP": 1000,
            "Over 1000 EGP": inf,
        },
    ),
    "discount": (
        "product_discount_percentage",
        -0.001,
        {"No Discount": 0, "1-10%": 10, "10-25%": 25, "25-50%": 50, "50%+": inf},
    ),
}
MIN_MARKER_SIZE = 10
MARKER_SIZE_RANGE = 42


def measures(*names: str) -> list[Column]:
    """Return aggregate expressions for the named :data:`MEASURES`."""
    return [expr(MEASURES[name]).alias(name) for name in names]


def market_summary(wide_df: DataFrame) -> DataFrame:
    """Return a single row of market KPIs. Empty input yields zeros and null dates."""
    return wide_df.agg(*measures(*MEASURES)).fillna(0)


def view_summaries(wide_df: DataFrame, views: Mapping[str, ListingFilter]) -> DataFrame:
    """Compute :func:`market_summary` for each named filter in a single pass over the listings."""
    matching_views = array_compact(
        array(*(when(view.condition(), name) for name, view in views.items()))
    )
    summaries = (
        wide_df.withColumn("view_name", explode(matching_views))
        .groupBy("view_name")
        .agg(*measures(*MEASURES))
    )
    view_names = wide_df.sparkSession.tvf.explode(lit(list(views))).toDF("view_name")
    return lookup_join(view_names, summaries, ["view_name"]).fillna(0)


def category_summary(wide_df: DataFrame) -> DataFrame:
    """Return listing count, mean price, mean discount, availability rate and discounted count per category."""
    categories = wide_df.groupBy(col("product_category").alias("category"))
    summary = categories.agg(
        *measures("total_listings", *POSITIONING_MEASURES, "discounted")
    )
    return summary.withColumnRenamed("discounted", "discounted_count")


def seller_summary(wide_df: DataFrame) -> DataFrame:
    """Return listing count, distinct product count, mean price, mean discount and availability rate per seller."""
    sellers = wide_df.groupBy(
        col("product_seller").alias("seller"),
        col(PLATFORM_SOURCE).alias("is_platform_source"),
    )
    return sellers.agg(
        *measures("total_listings", "unique_products", *POSITIONING_MEASURES)
    )


def seller_positioning(summary: DataFrame) -> DataFrame:
    """Add chart marker size, a top-seller flag and mean products per seller to the :func:`seller_summary` output."""
    sellers = materialize(summary, "sellers")
    listing_count = col("total_listings")
    sort_key = struct(
        (-listing_count).alias("most_first"), "seller", "is_platform_source"
    )
    global_stats = struct(
        F.max(listing_count).alias("listings"),
        F.min(sort_key).alias("leader"),
        avg("unique_products").alias("products"),
    )
    return sellers.withColumn("_all", sellers.agg(global_stats).scalar()).select(
        *summary.columns,
        (
            listing_count / col("_all.listings") * MARKER_SIZE_RANGE + MIN_MARKER_SIZE
        ).alias("marker_size"),
        (sort_key == col("_all.leader")).alias("is_top_seller"),
        col("_all.products").alias("avg_products_per_seller"),
    )


def band_distributions(wide_df: DataFrame) -> DataFrame:
    """Count listings in each price band and discount band, including empty bands."""
    band_structs = []
    for measure, (column, lower, bands) in BANDS.items():
        for order, (band, upper) in enumerate(bands.items(), start=1):
            in_band = (col(column) <= upper) & (
                lit(True) if lower is None else col(column) > lower
            )
            band_structs.append(
                struct(lit(measure), lit(order), lit(band), count_if(in_band))
            )
            lower = upper
    counts = wide_df.agg(array(*band_structs).alias("bands"))
    return counts.select(inline("bands")).toDF(
        "measure", "band_order", "band", "listings"
    )


def holiday_discount_effect(wide_df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compute each category's mean discount on holidays, weekends and workdays, and its ratio to the workday mean."""
    holiday_dates = holidays.groupBy(col("holiday_date").alias("date")).agg(
        count("*").alias("holidays")
    )
    is_weekend = weekday("date").isin([DAY_NAMES.index(day) for day in WEEKEND_DAYS])
    day_type = (
        when(isnotnull("holidays"), "holiday")
        .when(is_weekend, "weekend")
        .otherwise("workday")
    )
    workday_discount = when(col("day_type") == "workday", col("avg_discount"))
    return (
        lookup_join(wide_df.where(isnotnull("date")), holiday_dates, ["date"])
        .groupBy(col("product_category").alias("category"), day_type.alias("day_type"))
        .agg(
            count("*").alias("listings"),
            *measures("avg_discount"),
            (avg(col("product_has_discount").cast("int")) * 100).alias(
                "discounted_rate"
            ),
        )
        .withColumn(
            "discount_ratio",
            try_divide(
                "avg_discount",
                F.max(workday_discount).over(Window.partitionBy("category")),
            ),
        )
    )
