"""Relational building blocks that tolerate key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelfscope.functions.binding import ColumnOrName


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select exactly the schema's columns, filling missing ones with nulls."""
    return df.to(StructType.fromDDL(schema) if isinstance(schema, str) else schema)


def _aggregate_by_keys(
    df: DataFrame, keys: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    # Lead with a hash: Spark first sorts on an 8-byte prefix of the first key, and feeds and URLs share that prefix.
    hash_prefix = [xxhash64(*keys).alias("_lead")] if len(keys) > 1 else []
    return df.groupBy(*hash_prefix, *keys).agg(*aggregates).drop("_lead")


def _sort_key_sql(order: Sequence[str]) -> str:
    return f"struct({', '.join(order)})" if len(order) > 1 else order[0]


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: str,
    order: Sequence[str],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    values_sql = ", ".join(f"`{name}`" for name in df.columns if name not in keys)
    grouped = _aggregate_by_keys(
        df,
        keys,
        [
            expr(f"{agg_func}(struct({values_sql}), {_sort_key_sql(order)}) AS _row"),
            *extra_aggs,
        ],
    )
    return grouped.select(
        *("_row.*" if name == "_row" else name for name in grouped.columns)
    )


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *extra_aggs: Column,
    prunable: bool = False,
) -> DataFrame:
    """Deduplicate to the row with the highest ``order`` per key, with key columns first and ``extra_aggs`` last.

    Partial aggregation reduces rows before the shuffle, so a hot key shuffles only one row per task.

    With ``prunable``, each column is aggregated separately so that Spark can prune unused columns from the scan and
    the shuffle. This is slower when all columns are read.
    """
    if prunable:
        column_aggs = [
            expr(f"max_by(`{name}`, {_sort_key_sql(order)}) AS `{name}`")
            for name in df.columns
            if name not in keys
        ]
        return _aggregate_by_keys(df, keys, [*column_aggs, *extra_aggs])
    return _select_row_per_key(df, keys, "max_by", order, extra_aggs)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Deduplicate to the row with the lowest ``order`` per key; see :func:`latest_per_key`."""
    return _select_row_per_key(df, keys, "min_by", order, extra_aggs)


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in ``place``.

    Spark applies limits below ``spark.sql.optimizer.windowGroupLimitThreshold`` in every task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).where(col("place") <= limit)


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns while preventing predicate pushdown.

    Spark pushes an ordinary filter below projections by inlining their expressions, which parses every page or title
    again. A filter on the output of ``explode`` cannot be pushed down.
    """
    return (
        df.withColumn("_keep", explode(array(condition))).where("_keep").drop("_keep")
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the input has at most half that many partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def next_id(existing: DataFrame, column: str) -> Column:
    """Return a scalar subquery for the column's maximum id plus one, or 0 if there are no ids."""
    return existing.agg(coalesce(F.max(column) + 1, lit(0))).scalar()


def with_ids(
    df: DataFrame, id_col: str, order: Sequence[str], start_id: Column
) -> DataFrame:
    """Add ids from ``start_id`` that increase with ``order``. Gaps are allowed to avoid coordination between tasks."""
    return (df.orderBy(*order) if order else df).withColumn(
        id_col, start_id + monotonically_increasing_id()
    )
