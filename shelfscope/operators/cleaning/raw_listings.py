"""Map collected data to the raw listing schema, the input to the cleaning pipeline."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from shelfscope.schemas import LISTING_FIELDS


def fetches_to_raw_listings(rows: DataFrame, fields: Mapping[str, Column]) -> DataFrame:
    """Convert rows to raw listings, using ``feed`` as the seller and ``fetched_at`` as the scrape and ingestion time.

    Requires a ``listing_id`` column. Listing fields that are not provided are set to null.
    """
    fields = {"scraping_time": col("fetched_at"), **fields}
    metadata_columns = [
        "listing_id",
        col("feed").alias("seller"),
        col("fetched_at").alias("datetimezone"),
    ]
    return rows.select(
        *metadata_columns,
        *(
            fields.get(name, lit(None)).cast("string").alias(name)
            for name in LISTING_FIELDS
        )
    )
