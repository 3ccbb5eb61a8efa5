"""Corpus table schemas and readers, and the invariants that document comparison operators rely on."""

import os
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, octet_length, struct

from shelfscope.jvm import input_bytes

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
REPARTITION_THRESHOLD_BYTES = 64 * 1024**2
MIN_TASK_BYTES = 512 * 1024


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input of a few small files to avoid idle cores. Larger inputs are returned unchanged."""
    n_bytes = input_bytes(df)
    n_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, n_bytes // MIN_TASK_BYTES
    )
    return (
        df.repartition(n_tasks)
        if n_bytes < REPARTITION_THRESHOLD_BYTES and len(df.inputFiles()) < n_tasks
        else df
    )


class Corpus(NamedTuple):
    """Documents with exactly one row per ``doc_id``, and their total text size in bytes."""

    rows: DataFrame
    n_bytes: int

    @classmethod
    def of(cls, docs: DataFrame) -> "Corpus":
        """Build a corpus, computing its size in a single pass.

        Rows with a null ``doc_id`` cannot be referenced and are dropped. The rest are deduplicated by ``doc_id``,
        keeping the row whose text sorts last and breaking ties on the other columns.
        """
        df = docs.where(col("doc_id").isNotNull())
        id_stats = df.groupBy("doc_id").agg(
            count("*").alias("rows"), F.max(octet_length("text")).alias("bytes")
        )
        max_rows_per_id, n_bytes = id_stats.agg(F.max("rows"), F.sum("bytes")).first()
        if (max_rows_per_id or 0) > 1:
            nested_df = df.select("doc_id", "text", struct("*").alias("row"))
            last_row = max_by("row", struct("text", col("row").cast("string")))
            df = nested_df.groupBy("doc_id").agg(last_row.alias("row")).select("row.*")
        return cls(df, n_bytes or 0)

    @property
    def texts(self) -> DataFrame:
        """The corpus projected to ``doc_id`` and ``text``."""
        return self.rows.select(
            col("doc_id").cast("bigint"), col("text").cast("string")
        )

    def shares(self, bytes_per_partition: int) -> int:
        """Return a partition count that averages at most ``bytes_per_partition`` of text per partition."""
        parallelism = self.rows.sparkSession.sparkContext.defaultParallelism
        return max(
            self.n_bytes // bytes_per_partition + 1,
            min(parallelism, self.n_bytes // MIN_TASK_BYTES),
        )
