"""The bronze table: every message from the topic, decoded but otherwise unchanged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from shelfscope.schemas import LISTING_FIELDS, to_ddl
from shelfscope.sources.tables import MAX_BYTES_PER_BATCH
from shelfscope.sources.topic import decode_messages
from shelfscope.streaming.runner import run_stream

BRONZE_COLUMNS = {
    "message_id": "bigint",
    "seller": "string",
    "datetimezone": "timestamp_ntz",
    **dict.fromkeys(LISTING_FIELDS, "string"),
}
_STORED_SCHEMA = to_ddl(
    {**BRONZE_COLUMNS, "raw_value": "binary", "run_number": "int", "decoded": "boolean"}
)


class BronzeTable:
    """Decoded listings, with undecodable messages stored in a separate partition.

    A single file sink writes both, so each message is decoded once and the sink's commit log makes replays idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._path = f"{folder}/table"
        self._checkpoint = f"{folder}/progress"

    def ingest(
        self, messages_df: DataFrame, run_number: int = 1, every: str | None = None
    ) -> StreamingQuery:
        """Append the messages not ingested by earlier runs, tagging them with ``run_number``."""
        bronze_df = decode_messages(messages_df).withColumn(
            "run_number", lit(run_number)
        )
        writer = (
            bronze_df.writeStream.format("parquet")
            .partitionBy("decoded")
            .option("path", self._path)
        )
        return run_stream(writer, self._checkpoint, every)

    def _stored(self) -> DataFrame:
        return self._spark.read.schema(_STORED_SCHEMA).parquet(self._path)

    def listings(self) -> DataFrame:
        """Return the successfully decoded messages."""
        return self._stored().where("decoded").select(*BRONZE_COLUMNS)

    def rejects(self) -> DataFrame:
        """Return the messages that failed to decode, with their raw bytes."""
        return (
            self._stored()
            .where("NOT decoded")
            .select("message_id", "seller", "datetimezone", "raw_value")
        )

    def subscribe(self, max_bytes: int = MAX_BYTES_PER_BATCH) -> DataFrame:
        """Stream the decoded messages as raw listings."""
        reader = self._spark.readStream.schema(_STORED_SCHEMA).option(
            "maxBytesPerTrigger", max_bytes
        )
        listings_df = (
            reader.parquet(self._path).where("decoded").select(*BRONZE_COLUMNS)
        )
        return listings_df.withColumnRenamed("message_id", "listing_id")

    def run_report(self) -> DataFrame:
        """Return decoded and rejected row counts and the message ID range per run and seller."""
        return (
            self._stored()
            .fillna({"seller": ""})
            .groupBy("run_number", "seller")
            .agg(
                count_if("decoded").alias("bronze_rows"),
                count_if(~col("decoded")).alias("rejected_rows"),
                F.min("message_id").alias("first_message_id"),
                F.max("message_id").alias("last_message_id"),
            )
        )
