"""Running aggregates over series that may be too long for one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, when, xxhash64

from shelfscope.operators.joins import is_small

RunningAggregate = tuple[Callable[[str], Column], Column]

# Approximate threshold for a long series: still small for one task, but enough to yield about 20 sampled rows.
LONG_SERIES_ROWS = 20_000
SAMPLE_FRACTION = 0.001
MAX_LISTED_SERIES = 1000


def in_long_series(
    rows: DataFrame, keys: Sequence[str], derive: Callable[[DataFrame], DataFrame]
) -> Column:
    """Return a predicate matching long series detected by sampling, or all series if there are too many to list.

    This is only a performance hint for :func:`with_running_aggregates`, so sampling error cannot affect results.
    ``derive`` transforms the sample into series rows.
    """
    if is_small(rows):
        return lit(False)
    series_hash = xxhash64(*keys)
    sample_counts = (
        derive(rows.sample(SAMPLE_FRACTION, seed=0))
        .groupBy(series_hash.alias("series"))
        .count()
    )
    long_series = sample_counts.where(
        col("count") >= LONG_SERIES_ROWS * SAMPLE_FRACTION
    ).take(MAX_LISTED_SERIES + 1)
    return (
        lit(True)
        if len(long_series) > MAX_LISTED_SERIES
        else series_hash.isin([row.series for row in long_series])
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    period: Column,
    aggregates: Mapping[str, RunningAggregate],
    is_long_series: Column | None = None,
) -> DataFrame:
    """Add running aggregates over all preceding rows in each series, excluding the current row.

    Long series are partitioned by period so that no task holds one in full. Period totals are accumulated, and each
    period starts with a temporary carry-forward row that aggregates all earlier periods.

    Args:
        keys: Columns that identify a series.
        order: Columns that order a series, without nulls or ties.
        period: An expression that is non-decreasing in ``order``.
        aggregates: Maps each output column to ``F.min``, ``F.max`` or ``F.sum`` and the expression to aggregate.
        is_long_series: Predicate from :func:`in_long_series` selecting the series to split; defaults to all. Other
            series skip the period totals, which for a sparse series have nearly as many rows as the input.
    """

    def aggregate_preceding(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return {
            name: agg_func(name).over(window)
            for name, (agg_func, _) in aggregates.items()
        }

    should_split = lit(True) if is_long_series is None else is_long_series
    values_df = rows.withColumns(
        {
            "_period": when(should_split, period),
            **{name: value for name, (_, value) in aggregates.items()},
        }
    )
    period_groups = values_df.where(should_split).groupBy(*keys, "_period")
    period_totals = period_groups.agg(
        *(agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items())
    )
    carry_forward_df = period_totals.withColumns(aggregate_preceding(keys, ["_period"]))
    return (
        values_df.unionByName(carry_forward_df, allowMissingColumns=True)
        .withColumns(aggregate_preceding([*keys, "_period"], order))
        .where(col(order[0]).isNotNull())
        .drop("_period")
    )
