"""Filter saved responses and explode their records into rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    transform,
)

from shelfscope.functions.binding import make_struct

HTTP_OK = 200


def is_successful_fetch() -> Column:
    """Return whether a fetch has HTTP status 200 and a non-null body."""
    return (col("http_status") == HTTP_OK) & isnotnull("body")


def filter_successful_fetches(payloads: DataFrame, *kinds: str) -> DataFrame:
    """Return successful fetches, optionally restricted to the given kinds."""
    successful = payloads.where(is_successful_fetch())
    return successful.where(col("kind").isin(*kinds)) if kinds else successful


def unprocessed_fetches(fetches: DataFrame, processed: DataFrame) -> DataFrame:
    """Return the fetches whose ``fetch_id`` is not in ``processed``.

    An anti join on IDs alone finds the lowest unprocessed ID, which is then pushed down to the scan. This avoids
    reading or shuffling the bodies of older fetches, which make up nearly all the input on a rerun.
    """
    processed_ids = processed.select("fetch_id")
    if processed_ids.isEmpty():
        return fetches
    min_new_id = (
        fetches.join(processed_ids, "fetch_id", "left_anti")
        .agg(F.min("fetch_id"))
        .first()[0]
    )
    is_recent = col("fetch_id") >= lit(min_new_id)
    return fetches.where(is_recent).join(
        processed_ids.where(is_recent), "fetch_id", "left_anti"
    )


def explode_records(
    documents: DataFrame, records: Column, error_message: str
) -> DataFrame:
    """Explode an array into rows with ``record`` and ``record_index`` columns.

    A null array indicates a parse failure and yields one row with a null record and ``error_message`` in ``problem``.
    """
    entries = transform(
        records,
        lambda record, index: make_struct(
            record=record, record_index=index, problem=lit(None)
        ),
    )
    error_entry = make_struct(
        record=lit(None), record_index=lit(None), problem=lit(error_message)
    )
    return documents.select("*", inline(coalesce(entries, array(error_entry))))
