"""Tables updated incrementally from the raw listing stream. Neither uses a watermark, as all late data must count."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit, to_date

from shelfscope.functions.text import is_placeholder
from shelfscope.market import DEFAULT_MARKET, Market
from shelfscope.operators.cleaning.calendar import localize_event_time
from shelfscope.operators.cleaning.dedup import RECENCY_ORDER, filter_known_feeds
from shelfscope.operators.cleaning.prices import (
    derive_availability,
    derive_discount,
    repair_prices,
)
from shelfscope.operators.cleaning.profiles import apply_seller_profiles
from shelfscope.operators.relational import latest_per_key
from shelfscope.sources.stored import BatchTable
from shelfscope.streaming.runner import run_stream
from shelfscope.streaming.upserts import UpsertTable

OFFER_KEY = ("seller", "product_url")
SELLER_DAY_KEY = ("seller", "event_date")


def enrich_listings(
    raw_df: DataFrame,
    profiles_df: DataFrame,
    as_of: datetime | None = None,
    market: Market = DEFAULT_MARKET,
) -> DataFrame:
    """Add event time, repaired prices, discount and availability to batch or streaming raw listings.

    Event times are capped at ``as_of``, so leave it unset for a long-running stream.
    """
    return (
        apply_seller_profiles(filter_known_feeds(raw_df), profiles_df)
        .transform(localize_event_time, as_of, market)
        .transform(repair_prices)
        .transform(derive_discount)
        .transform(derive_availability)
    )


def track_daily_seller_metrics(
    priced: DataFrame, folder: str, every: str | None = None
) -> UpsertTable:
    """Maintain daily price, discount and stock metrics for each seller.

    Running aggregates are held in streaming state, one small row per seller and day. Each batch upserts changed rows.
    """
    metrics_df = priced.groupBy(
        "seller", to_date("local_time").alias("event_date")
    ).agg(
        count("*").alias("listings"),
        avg("product_current_price").alias("avg_price"),
        avg("product_discount_percentage").alias("avg_discount"),
        F.sum("product_has_discount").alias("discounted_listings"),
        F.sum("product_availability").alias("in_stock_listings"),
    )

    def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn("batch_id", lit(batch_id).cast("long"))

    batch_table = BatchTable(
        priced.sparkSession, f"{folder}/table", with_batch_id(metrics_df, 0).schema
    )
    table = UpsertTable(batch_table, SELLER_DAY_KEY, ["batch_id"])

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if any(batch.number == batch_id for batch in batch_table.batches()):
            # A replayed batch is already stored, but Spark only commits the aggregation state once its rows are read.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.merge(with_batch_id(batch_df, batch_id), batch_id)

    run_stream(
        metrics_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        f"{folder}/progress",
        every,
    )
    return table


def track_latest_offers(
    priced: DataFrame, folder: str, every: str | None = None
) -> UpsertTable:
    """Maintain the latest price and stock per seller and product. Late-arriving rows never overwrite newer ones.

    The stored table is the only state, so the number of offers is bounded by storage rather than executor memory.
    """
    offers_df = priced.where(~is_placeholder("product_url")).select(
        *OFFER_KEY,
        "listing_id",
        "event_time",
        "product_current_price",
        "product_old_price",
        "product_availability",
    )
    table = UpsertTable(
        BatchTable(priced.sparkSession, f"{folder}/table", offers_df.schema),
        OFFER_KEY,
        RECENCY_ORDER,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(latest_per_key(batch_df, OFFER_KEY, RECENCY_ORDER), batch_id)

    run_stream(
        offers_df.writeStream.foreachBatch(upsert_batch), f"{folder}/progress", every
    )
    return table
