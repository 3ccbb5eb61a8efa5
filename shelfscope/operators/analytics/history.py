"""Price history, stock history and cross-seller comparisons from staged observations.

A series is one product at one seller. Rows with a placeholder URL identify no product and are excluded.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    floor,
    lag,
    lit,
    ln,
    regexp_replace,
    struct,
    trunc,
    when,
)

from shelfscope.functions.text import is_blank, is_placeholder
from shelfscope.functions.title_keys import name_key
from shelfscope.operators.joins import lookup_join
from shelfscope.operators.relational import filter_without_pushdown, latest_per_key
from shelfscope.operators.series import (
    RunningAggregate,
    in_long_series,
    with_running_aggregates,
)
from shelfscope.operators.warehouse.star import (
    OBSERVATION_ORDER,
    dim_product,
    fact_product,
)
from shelfscope.operators.warehouse.wide import coerce_report_types

SERIES_KEYS = ("product_sk", "seller_sk")
TIME_KEYS = ("date_id", "time_id")


def _observations(staged: DataFrame, *values: str) -> DataFrame:
    return fact_product(
        staged.where(~is_placeholder("product_url")), prunable=True
    ).select(*SERIES_KEYS, *TIME_KEYS, *values)


def _with_history(
    observations: DataFrame,
    running_aggs: Mapping[str, RunningAggregate],
    is_long_series: Column | None = None,
) -> DataFrame:
    """Add running aggregates in ten-day buckets: at most 864,000 rows per task, at one fact per series per second."""
    return with_running_aggregates(
        observations,
        SERIES_KEYS,
        TIME_KEYS,
        floor(col("date_id") / 10),
        running_aggs,
        is_long_series,
    )


def price_change_events(staged: DataFrame) -> DataFrame:
    """Return changes between consecutive positive prices in each series, flagging new lows."""
    price = col("product_current_price")
    previous_price = col("previous.product_current_price")
    running_aggs = {
        "previous": (F.max, struct(*TIME_KEYS, price)),
        "lowest": (F.min, price),
    }
    valid_prices = _observations(staged, "product_current_price").where(price > 0)
    return (
        _with_history(valid_prices, running_aggs)
        .where(price != previous_price)
        .select(
            *SERIES_KEYS,
            *TIME_KEYS,
            col("previous.date_id").alias("previous_date_id"),
            previous_price.alias("previous_price"),
            price.alias("new_price"),
            ((price - previous_price) / previous_price * 100).alias("change_percent"),
            (price < col("lowest")).alias("is_new_low"),
        )
    )


def stockout_spells(staged: DataFrame) -> DataFrame:
    """Return each run of consecutive out-of-stock observations with its restock date.

    Gaps and islands: a run and the observation that ends it share the same preceding in-stock timestamp, which is
    the grouping key. Most other observations do not follow a stock-out and are filtered out before grouping.
    """
    is_out_of_stock = col("product_availability") == 0
    observed_at = struct(*TIME_KEYS)
    stock_observations = _observations(staged, "product_availability").where(
        is_out_of_stock.isNotNull()
    )
    running_aggs = {
        "last_in_stock": (F.max, when(~is_out_of_stock, observed_at)),
        "last_day_out": (F.max, when(is_out_of_stock, col("date_id"))),
    }
    is_restock_candidate = col("last_day_out") >= coalesce(
        "last_in_stock.date_id", "last_day_out"
    )
    return (
        _with_history(
            stock_observations,
            running_aggs,
            in_long_series(staged, SERIES_KEYS, _observations),
        )
        .where(is_out_of_stock | is_restock_candidate)
        .groupBy(*SERIES_KEYS, "last_in_stock")
        .agg(
            F.min(when(is_out_of_stock, observed_at)).alias("start"),
            F.max(when(is_out_of_stock, col("date_id"))).alias("last_date_id"),
            count_if(is_out_of_stock).alias("observations"),
            F.max(when(~is_out_of_stock, col("date_id"))).alias("restocked_date_id"),
        )
        .where(col("observations") > 0)
        .select(
            *SERIES_KEYS,
            col("start.date_id").alias("start_date_id"),
            col("start.time_id").alias("start_time_id"),
            "last_date_id",
            "observations",
            "restocked_date_id",
        )
    )


def cross_seller_price_comparison(staged: DataFrame) -> DataFrame:
    """Return the latest price spread and cheapest offer for products in stock at multiple sellers, matched by name."""
    offer_keys = ("product_url", "product_seller")
    price = col("product_current_price")
    min_price = col("min_price")
    max_price = col("max_price")
    valid_df = staged.where(
        ~is_placeholder("product_url") & ~is_blank("product_seller")
    )
    observations = valid_df.select(
        *offer_keys, *OBSERVATION_ORDER, "product_name", price, "product_availability"
    )
    in_stock_offers = latest_per_key(observations, offer_keys, OBSERVATION_ORDER).where(
        (price > 0) & (col("product_availability") == 1)
    )
    return (
        filter_without_pushdown(
            in_stock_offers.withColumn("name_key", name_key("product_name")),
            col("name_key") != "",
        )
        .groupBy("name_key")
        .agg(
            count_distinct("product_seller").alias("sellers"),
            count("*").alias("offers"),
            F.min(price).alias("min_price"),
            avg(price).alias("avg_price"),
            F.max(price).alias("max_price"),
            F.min(struct(price, "product_seller", "product_url")).alias("cheapest"),
        )
        .where(col("sellers") >= 2)
        .withColumns(
            {
                "spread_percent": (max_price - min_price) / min_price * 100,
                "cheapest_seller": col("cheapest.product_seller"),
                "cheapest_url": col("cheapest.product_url"),
            }
        )
        .drop("cheapest")
    )


def category_price_index(staged: DataFrame) -> DataFrame:
    """Compute a chained monthly price index (base 100) per category from offers priced in consecutive months.

    Each monthly ratio is the geometric mean of the matched offers' price ratios, so assortment changes are not
    mistaken for price trends. An offer's monthly price is the latest one observed in that month.
    """
    price = col("product_current_price")
    month = col("month_start")
    observation_date = regexp_replace(
        col("date_id").cast("string"), r"(\d\d)(\d\d)\z", "-$1-$2"
    ).try_cast("date")
    valid_prices = _observations(staged, "product_current_price").where(
        (price > 0) & (price < float("inf"))
    )
    with_month = valid_prices.where(
        col("date_id").between(10**7, 10**8 - 1)
    ).withColumn("month_start", trunc(observation_date, "month"))
    monthly_prices = latest_per_key(
        with_month.where(month.isNotNull()), [*SERIES_KEYS, "month_start"], TIME_KEYS
    )

    previous = lag(struct(month, price)).over(
        Window.partitionBy(*SERIES_KEYS).orderBy(month)
    )
    log_change = when(
        add_months(previous.month_start, 1) == month,
        ln(price) - ln(previous.product_current_price),
    )
    categories = coerce_report_types(
        dim_product(staged, prunable=True).select("product_sk", "product_category")
    )
    offers = lookup_join(
        monthly_prices.withColumn("change", log_change),
        categories,
        ["product_sk"],
        salt_by=["seller_sk"],
    )
    monthly_stats = offers.groupBy(
        col("product_category").alias("category"), month
    ).agg(
        count("*").alias("offers"),
        count("change").alias("matched_offers"),
        avg("change").alias("change"),
    )
    cumulative_log_change = coalesce(
        F.sum("change").over(Window.partitionBy("category").orderBy(month)), lit(0.0)
    )
    return monthly_stats.withColumns(
        {
            "monthly_ratio": exp("change"),
            "price_index": 100 * exp(cumulative_log_change),
        }
    ).drop("change")
