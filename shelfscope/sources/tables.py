"""Read input tables from ``<data_dir>/<name>.parquet``, which may be a single file or a folder."""

import re

from pyspark.sql import DataFrame, SparkSession

from shelfscope.schemas import TABLE_SCHEMAS

MAX_BYTES_PER_BATCH = 64 * 1024**3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_bytes: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Read an input table as a stream, taking about ``max_bytes`` of files per micro-batch."""
    # The file stream source rejects a path to a single file but accepts a glob that matches it.
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(data_dir))
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", max_bytes
    )
    return reader.parquet(f"{escaped_dir}/{{{name}.parquet}}")
