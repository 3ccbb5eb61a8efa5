"""Intermediate tables materialized to shared storage, so that they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from shelfscope.sources.workspace import new_folder

WRITE_SETTINGS = {
    # Delete shuffle files when the query ends instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: several off-heap copies of each exist during transfer to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
# Rows can be megabytes in size. Small row groups and early size checks bound writer and reader memory.
SMALL_ROW_GROUPS = {
    "parquet.block.size": str(16 * 1024**2),
    "parquet.page.size.row.check.min": "1",
}


@contextmanager
def _write_settings(spark: SparkSession) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in WRITE_SETTINGS}
    try:
        for key, value in WRITE_SETTINGS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _materialize(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with _write_settings(spark):
        df.write.options(**SMALL_ROW_GROUPS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def store_result(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back. The files are retained so that a returned DataFrame can use them."""
    return _materialize(df, new_folder(df.sparkSession, label))


class Scratch:
    """Temporary directory for intermediate tables, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_folder(spark, "scratch")
        self._numbers = count()

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it back to truncate its lineage and give the planner size statistics."""
        return _materialize(df, f"{self._folder}/{next(self._numbers)}")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
