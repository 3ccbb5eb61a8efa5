"""Global sequential numbering, computed from narrow key columns to avoid sorting the full rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from shelfscope.operators.joins import lookup_join
from shelfscope.sources.workspace import materialize


def running_offsets(df: DataFrame, key: str, size_col: str) -> DataFrame:
    """Materialize each distinct ``key`` with its ``offset``, the sum of ``size_col`` over all lower keys.

    Cumulative sums are computed within range partitions. Only one total per partition goes through a single task.
    """
    partitioned = df.select(key, col(size_col).alias("size")).repartitionByRange(key)
    sizes = materialize(partitioned.withColumn("range", spark_partition_id()), "sizes")
    totals = sizes.groupBy("range").agg(F.sum("size").alias("size"))
    range_offsets = totals.select(
        "range",
        (F.sum("size").over(Window.orderBy("range")) - col("size")).alias("earlier"),
    )
    local_offset = F.sum("size").over(Window.partitionBy("range").orderBy(key)) - col(
        "size"
    )
    return materialize(
        sizes.join(range_offsets, "range").select(
            key, (col("earlier") + local_offset).alias("offset")
        ),
        "offsets",
    )


def assign_listing_ids(
    records: DataFrame, source_col: str, index_col: str
) -> DataFrame:
    """Add a ``listing_id`` to materialized records, ordered by source file or page and then by ``index_col``.

    The ids are deterministic and independent of how the records are partitioned.
    """
    sizes = records.groupBy(source_col).agg((F.max(index_col) + 1).alias("records"))
    joined = lookup_join(
        records,
        running_offsets(sizes, source_col, "records"),
        [source_col],
        salt_by=[index_col],
    )
    return joined.withColumn("listing_id", col("offset") + col(index_col)).drop(
        "offset"
    )
