"""Sketch-based approximate aggregations whose shuffle size scales with group count rather than row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

PERCENTILES = (5, 25, 50, 75, 95)


def approx_distinct_products(staged: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct product URL counts per seller and month, per seller, per month and overall.

    One HyperLogLog sketch is built per seller and month, then merged for the totals. The standard error is about
    ``1.04 / sqrt(2 ** precision)``: 0.8% by default.
    """
    # Hash URLs first because HLL sketches ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("product_url"), precision)
    scope = get(
        lit(["seller_month", "seller", "month", "all"]), grouping_id().cast("int")
    )
    return (
        staged.groupBy("product_seller", floor(col("date_id") / 100).alias("month_id"))
        .agg(count("*").alias("rows"), sketch.alias("sketch"))
        .cube("product_seller", "month_id")
        .agg(
            scope.alias("scope"),
            F.sum("rows").alias("staged_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_products"),
        )
        .fillna({"product_seller": "", "month_id": 0})
        .select("scope", "product_seller", "month_id", "staged_rows", "approx_products")
    )


def approx_price_quantiles(wide_df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate percentiles of positive prices per category, with a relative rank error of at most ``1 / accuracy``."""
    price = col("product_current_price")
    quantiles = percentile_approx(
        price, [percent / 100 for percent in PERCENTILES], accuracy
    )
    columns = [
        col("quantiles")[index].alias(f"p{percent:02d}")
        for index, percent in enumerate(PERCENTILES)
    ]
    return (
        wide_df.where(price > 0)
        .groupBy(col("product_category").alias("category"))
        .agg(count("*").alias("priced_listings"), quantiles.alias("quantiles"))
        .select("category", "priced_listings", *columns)
    )
