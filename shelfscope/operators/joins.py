"""Skew-resistant left joins to lookup tables with unique keys, balanced even if one key has a third of the rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shelfscope.jvm import input_bytes

SMALL_INPUT_BYTES = 8 * 1024**2
SAMPLE_BYTES = 1024**2
MIN_SAMPLE_FRACTION = 1e-5
# A key is hot if it accounts for at least 1 / MAX_HOT_KEYS of the rows, which also caps the number of hot keys.
MAX_HOT_KEYS = 200
SALTS_PER_PARTITION = 8


def is_small(rows: DataFrame) -> bool:
    """Return whether the input files are small enough to broadcast or to process in a single task."""
    return input_bytes(rows) <= SMALL_INPUT_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint only if the measured size of the input files is small."""
    return broadcast(rows) if is_small(rows) else rows


def detect_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    derive: Callable[[DataFrame], DataFrame] | None = None,
) -> list[int]:
    """Return the hashes of the keys that are frequent in a sample of the rows, for :func:`lookup_join`.

    Hot keys only affect partitioning, so an inaccurate estimate cannot change a result. Use ``derive`` to compute
    expensive key columns on the sample only.
    """
    if is_small(rows):
        return []
    sample = rows.sample(
        min(1.0, max(SAMPLE_BYTES / input_bytes(rows), MIN_SAMPLE_FRACTION)), seed=0
    )
    hashes = (derive(sample) if derive else sample).select(xxhash64(*keys).alias("key"))
    counts = dict(
        hashes.rollup("key")
        .count()
        .orderBy(desc("count"), "key")
        .take(MAX_HOT_KEYS + 1)
    )
    total = counts.pop(None, 0)
    return [key for key, count in counts.items() if count * MAX_HOT_KEYS >= total]


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    salt_by: Sequence[str] = (),
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Left join ``rows`` to a lookup table of any size.

    A table that :func:`is_small` is broadcast to avoid shuffling ``rows``. Otherwise, a hash of the key is added to
    the join keys. This forces a separate shuffle even if the table was just grouped by the key, which adaptive query
    execution needs in order to measure it and split skewed partitions.

    Args:
        salt_by: Columns that vary within a key, used for salting. Pass them whenever ``rows`` may have duplicate keys.
            Rows with a hot key, and rows that cannot match because their last key is null, are spread across all tasks.
        hot: Precomputed :func:`detect_hot_keys` result, for when there is a cheaper source than ``rows``.
    """
    if is_small(table):
        return rows.join(broadcast(table), list(keys), "left")
    left_shuffle_key = right_shuffle_key = xxhash64(*keys)
    if salt_by:
        salt_hash = xxhash64(*salt_by)
        hot = detect_hot_keys(rows, keys) if hot is None else hot
        if hot:
            num_salts = SALTS_PER_PARTITION * int(
                rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            num_replicas = when(left_shuffle_key.isin(list(hot)), num_salts).otherwise(
                1
            )
            table = table.withColumn(
                "_salt", explode(sequence(lit(0), num_replicas - 1))
            )
            right_shuffle_key = right_shuffle_key.bitwiseXOR(col("_salt"))
            left_shuffle_key = left_shuffle_key.bitwiseXOR(
                pmod(salt_hash, num_replicas)
            )
        left_shuffle_key = when(isnull(keys[-1]), salt_hash).otherwise(left_shuffle_key)
    lookup_df = table.withColumn("_route", right_shuffle_key).drop("_salt")
    return (
        rows.withColumn("_route", left_shuffle_key)
        .join(lookup_df, ["_route", *keys], "left")
        .drop("_route")
    )
