"""The silver table: raw listings cleaned as they arrive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from shelfscope.operators.cleaning.chain import CleaningRules, clean_listings
from shelfscope.operators.cleaning.dedup import BATCH_DEDUP_KEYS, RECENCY_ORDER
from shelfscope.operators.relational import latest_per_key
from shelfscope.schemas import STAGING_COLUMNS, TABLE_SCHEMAS, to_ddl
from shelfscope.sources.staging import Staging
from shelfscope.sources.stored import BatchTable
from shelfscope.streaming.runner import run_stream

_SCHEMA = (
    "seller string, dedup_value string, event_time timestamp_ntz, listing_id bigint, stream_batch bigint, "
    f"{to_ddl(STAGING_COLUMNS)}, batch_date date"
)


class SilverTable:
    """Cleaned listings deduplicated by seller, product and arrival date, regardless of micro-batch boundaries.

    Each micro-batch writes a new version of only the affected date partitions and readers use the latest version of
    each, so neither has to shuffle historical data. A failed batch stops the stream and is retried. Listings without
    a seller cannot be cleaned and are quarantined in ``rejected``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = BatchTable(
            spark, f"{folder}/table", _SCHEMA, partition_by=["batch_date"]
        )
        self.rejected = BatchTable(
            spark, f"{folder}/rejected", TABLE_SCHEMAS["raw_listings"]
        )
        self._checkpoint = f"{folder}/progress"

    def _merge(self, raw_df: DataFrame, rules: CleaningRules, batch_id: int) -> None:
        is_missing_seller = coalesce("seller", lit("")) == ""
        partition_name = concat(lit("batch_date="), to_date("datetimezone"))
        incoming_partitions, has_rejects = raw_df.agg(
            collect_set(partition_name), bool_or(is_missing_seller)
        ).first()
        if has_rejects:
            self.rejected.append(raw_df.where(is_missing_seller), batch_id)
        df = clean_listings(raw_df, rules).withColumn(
            "stream_batch", lit(batch_id).cast("bigint")
        )
        if affected_partitions := {
            name: batch
            for name, batch in self.table.latest_partitions().items()
            if name in incoming_partitions
        }:
            df = latest_per_key(
                df.unionByName(self.table.read_partitions(affected_partitions)),
                BATCH_DEDUP_KEYS,
                RECENCY_ORDER,
            )
        self.table.append(df.hint("rebalance", "batch_date"), batch_id)

    def load(
        self, raw_df: DataFrame, rules: CleaningRules, every: str | None = None
    ) -> StreamingQuery:
        """Clean and merge the streamed listings not processed by earlier runs."""
        writer = raw_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: self._merge(batch_df, rules, batch_id)
        )
        return run_stream(writer, self._checkpoint, every)

    def listings(self, after_batch: int = -1) -> DataFrame:
        """Return the current listings, optionally only those from micro-batches later than ``after_batch``."""
        partitions = {
            name: batch
            for name, batch in self.table.latest_partitions().items()
            if batch.number > after_batch
        }
        return self.table.read_partitions(partitions).where(
            col("stream_batch") > after_batch
        )

    def stage(self, staging: Staging, loaded_at: datetime) -> None:
        """Append the current listings that are not yet staged to the staging table as a single load.

        Staging is append-only, so a listing superseded by a later run on the same day remains a fact, recording the
        earlier observation. A listing that arrives after a newer version is never staged.
        """
        last_staged_batch = staging.last_stream_batch()
        if pending_batches := [
            batch for batch in self.table.batches() if batch.number > last_staged_batch
        ]:
            pending_df = self.listings(last_staged_batch)
            zero_based_id = (
                col("listing_id") - pending_df.agg(F.min("listing_id")).scalar()
            )
            staging.append_streamed(
                pending_df.withColumn("listing_id", zero_based_id),
                loaded_at,
                pending_batches[-1].number,
            )
