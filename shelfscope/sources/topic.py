"""Publish and consume the listing topic. Messages are keyed by seller and contain Avro-encoded listing fields."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, when

from shelfscope.functions.avro import decode_record, encode_record
from shelfscope.functions.temporal import to_utc
from shelfscope.operators.cleaning.defaults import UNKNOWN_SELLER
from shelfscope.operators.joins import broadcast_if_small
from shelfscope.operators.numbering import running_offsets
from shelfscope.operators.relational import next_id
from shelfscope.schemas import LISTING_FIELDS, TABLE_SCHEMAS
from shelfscope.sources.feeds import explode_listing_records, validate_feed_files
from shelfscope.sources.stored import BatchTable
from shelfscope.sources.tables import MAX_BYTES_PER_BATCH
from shelfscope.sources.workspace import materialize

log = logging.getLogger(__name__)

MAX_KAFKA_PARTITIONS = 2**16


def listing_messages(
    files_df: DataFrame, validation_df: DataFrame | None = None
) -> DataFrame:
    """Build one message per record of each valid CSV file, with the file's arrival time and IDs from 0 in file order.

    If ``validation_df`` provides a stored report, validation is skipped and only the files it marks valid are used.
    """
    report_df = (
        materialize(validate_feed_files(files_df), "validation")
        if validation_df is None
        else validation_df
    )
    offsets_df = running_offsets(
        report_df.where(col("status") == "valid"), "file_id", "row_count"
    )
    seller = coalesce(
        col("fields")[LISTING_FIELDS.index("product_seller")], lit(UNKNOWN_SELLER)
    )
    return explode_listing_records(
        files_df.join(broadcast_if_small(offsets_df), "file_id")
    ).select(
        (col("offset") + col("record_index")).alias("message_id"),
        seller.cast("binary").alias("message_key"),
        encode_record("fields").alias("message_value"),
        col("landed_at").alias("broker_time"),
        "file_id",
    )


def decode_messages(messages_df: DataFrame) -> DataFrame:
    """Decode messages to bronze rows. On failure ``decoded`` is false, fields are null and ``raw_value`` has the bytes."""
    fields = col("_fields")
    return messages_df.withColumn(
        "_fields", decode_record("message_value", len(LISTING_FIELDS))
    ).select(
        "message_id",
        make_valid_utf8(col("message_key").cast("string")).alias("seller"),
        col("broker_time").alias("datetimezone"),
        *(fields[index].alias(name) for index, name in enumerate(LISTING_FIELDS)),
        when(fields.isNull(), col("message_value")).alias("raw_value"),
        fields.isNotNull().alias("decoded"),
    )


class FileTopic:
    """A topic backed by Parquet files in shared storage, for deployments without a broker."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = BatchTable(
            spark, path, f"{TABLE_SCHEMAS['listing_messages']}, file_id bigint"
        )

    def unpublished(self, files_df: DataFrame) -> DataFrame:
        """Return the files that have no messages in the topic."""
        return files_df.join(
            self.read().select("file_id").distinct(), "file_id", "left_anti"
        )

    def publish(
        self, files_df: DataFrame, validation_df: DataFrame | None = None
    ) -> int:
        """Atomically publish the valid files that are not yet in the topic and return the message count.

        Message IDs increase by file, then by record. ``validation_df`` is the report for the :meth:`unpublished` files.
        """
        messages_df = listing_messages(
            self.unpublished(files_df) if validation_df is None else files_df,
            validation_df,
        )
        messages_df = messages_df.withColumn(
            "message_id", next_id(self.read(), "message_id") + col("message_id")
        )
        count = self._table.append(messages_df).count()
        log.info("Published %d messages to %s", count, self._table.path)
        return count

    def read(self) -> DataFrame:
        """Return all published messages."""
        return self._table.read()

    def subscribe(self, max_bytes: int = MAX_BYTES_PER_BATCH) -> DataFrame:
        """Stream messages from the beginning of the topic."""
        reader = self._table.spark.readStream.schema(self._table.schema)
        return reader.options(
            recursiveFileLookup=True, maxBytesPerTrigger=max_bytes
        ).parquet(self._table.path)


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to the schema of Spark's Kafka sink."""
    return messages_df.select(
        col("message_key").alias("key"), col("message_value").alias("value")
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to messages. A seller's messages share a partition, so their IDs preserve order."""
    return records_df.select(
        (col("offset") * MAX_KAFKA_PARTITIONS + col("partition")).alias("message_id"),
        col("key").alias("message_key"),
        col("value").alias("message_value"),
        to_utc("timestamp").alias("broker_time"),
    )


class KafkaTopic:
    """A topic on a Kafka broker. Requires the ``spark-sql-kafka`` package.

    ``options`` are passed to the connector: ``kafka.bootstrap.servers`` and any ``kafka.sasl.*`` settings.
    """

    def __init__(self, spark: SparkSession, name: str, options: Mapping[str, str]):
        self._spark = spark
        self._name = name
        self._options = options

    def unpublished(self, files_df: DataFrame) -> DataFrame:
        """Return all files. The broker does not track published files, so callers must pass only new ones."""
        return files_df

    def publish(
        self, files_df: DataFrame, validation_df: DataFrame | None = None
    ) -> None:
        """Publish the valid files, raising on delivery errors. Records resent on retry are deduplicated into one fact."""
        records_df = to_kafka_records(listing_messages(files_df, validation_df))
        records_df.write.format("kafka").options(
            topic=self._name, **self._options
        ).save()

    def subscribe(self) -> DataFrame:
        """Stream messages from the earliest offset. A high-volume seller's partition is split across tasks."""
        parallelism = self._spark.sparkContext.defaultParallelism
        options = {
            "subscribe": self._name,
            "startingOffsets": "earliest",
            "minPartitions": parallelism,
            **self._options,
        }
        return from_kafka_records(
            self._spark.readStream.format("kafka").options(**options).load()
        )
