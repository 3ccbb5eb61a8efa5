"""SparkSession builder with the recommended configuration for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Writes are partitioned by only a few outcome values, so concurrent writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Capturing the Python call site of every expression doubles the time it takes to build these wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The warehouse checks alone generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession; ``settings`` override ``RECOMMENDED_SETTINGS``.

    If ``master`` is omitted, the one passed to ``spark-submit`` is used.
    """
    builder = SparkSession.builder.appName("shelfscope").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
