"""Governed metrics, defined once and queried by name across any dimension of the star schema."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnull, lit, trunc

from shelfscope.functions.binding import make_struct
from shelfscope.functions.temporal import date_of_id
from shelfscope.operators.relational import filter_without_pushdown
from shelfscope.operators.warehouse.star import DIMENSION_KEYS, StarSchema

# Additive partial aggregates, followed by the metrics derived from them.
_SUBTOTALS = {
    "facts": "count(*)",
    "price_sum": "sum(product_current_price)",
    "prices": "count(product_current_price)",
    "discount_sum": "sum(product_discount_percentage)",
    "discounts": "count(product_discount_percentage)",
    "in_stock": "sum(product_availability)",
    "discounted": "sum(product_has_discount)",
}
METRICS = {
    "total_product_listings": "coalesce(sum(facts), 0)",
    "average_product_price": "try_divide(sum(price_sum), sum(prices))",
    "discount_rate": "try_divide(sum(discount_sum), sum(discounts))",
    "in_stock_listings": "sum(in_stock)",
    "discounted_listings": "sum(discounted)",
}

# Source table and column for each dimension.
DIMENSIONS = {
    "has_discount": ("fact_product", "product_has_discount"),
    "availability": ("fact_product", "product_availability"),
    "measuring_unit": ("fact_product", "product_measuring_unit"),
    "product_name": ("dim_product", "product_name"),
    "product_category": ("dim_product", "product_category"),
    "product_subcategory": ("dim_product", "product_subcategory"),
    "product_brand": ("dim_product", "product_brand"),
    "seller_name": ("dim_seller", "product_seller"),
    "is_platform": ("dim_seller", "product_is_platform_seller"),
}
TIME_DIMENSION = "scrape_date"
GRAINS = ("day", "week", "month", "quarter", "year")

Where = Mapping[str, Sequence] | None


def _validate_names(
    names: Iterable[str], valid_names: Iterable[str], kind: str
) -> None:
    if unknown := sorted(set(names) - set(valid_names)):
        raise ValueError(
            f"unknown {kind} {', '.join(unknown)}; choose from {', '.join(valid_names)}"
        )


def _aggregates(metrics: Sequence[str]) -> list[Column]:
    _validate_names(metrics, METRICS, "metric")
    return [F.expr(METRICS[name]).alias(name) for name in metrics]


def _subtotals(star: StarSchema, dimensions: Sequence[str], where: Where) -> DataFrame:
    """Return subtotals of the facts that match the filter, with the dimensions as columns.

    Facts are pre-aggregated by the required keys before joining, and only the required dimension tables are joined.
    """
    where = where or {}
    sources = {**DIMENSIONS, TIME_DIMENSION: ("fact_product", "date_id")}
    _validate_names([*dimensions, *where], sources, "dimension")
    required_dims = {name: sources[name] for name in (*dimensions, *where)}
    group_keys = sorted(
        {DIMENSION_KEYS.get(table, column) for table, column in required_dims.values()}
    )
    totals = star.fact_product.groupBy(*group_keys).agg(
        *(F.expr(expr).alias(name) for name, expr in _SUBTOTALS.items())
    )
    for table, key in DIMENSION_KEYS.items():
        if columns := [
            column for source, column in required_dims.values() if source == table
        ]:
            totals = star.describe(
                totals, star.tables()[table].select(key, *columns), key, salted=False
            )
    totals = totals.withColumns(
        {
            name: date_of_id(column) if name == TIME_DIMENSION else col(column)
            for name, (_, column) in required_dims.items()
        }
    )
    for name, allowed_values in where.items():
        totals = totals.where(
            col(name).isin(list(allowed_values))
            | (isnull(name) & lit(None in allowed_values))
        )
    return totals


def query_metrics(
    star: StarSchema,
    metrics: Sequence[str] = tuple(METRICS),
    by: Sequence[str] = (),
    where: Where = None,
) -> DataFrame:
    """Compute metrics grouped by the dimensions in ``by``; ``where`` maps any dimension to its allowed values.

    For example ``query_metrics(star, ["discount_rate"], ["seller_name"], {"product_category": ["toys"]})``.
    """
    return _subtotals(star, by, where).groupBy(*by).agg(*_aggregates(metrics))


def metrics_by_each(
    star: StarSchema,
    metrics: Sequence[str] = tuple(METRICS),
    dimensions: Sequence[str] = tuple(DIMENSIONS),
    where: Where = None,
) -> DataFrame:
    """Compute metrics for each dimension separately, in a single pass over the fact table."""
    groups = [
        make_struct(dimension_name=lit(name), dimension_value=col(name).cast("string"))
        for name in dimensions
    ]
    totals = _subtotals(star, dimensions, where).select("*", inline(array(*groups)))
    return totals.groupBy("dimension_name", "dimension_value").agg(
        *_aggregates(metrics)
    )


def metrics_over_time(
    star: StarSchema,
    metrics: Sequence[str] = tuple(METRICS),
    grains: Sequence[str] = GRAINS,
    where: Where = None,
) -> DataFrame:
    """Compute metrics per period at each time grain, omitting periods without facts. Weeks start on Monday."""
    _validate_names(grains, GRAINS, "grain")
    day = col(TIME_DIMENSION)
    period_starts = {
        grain: day if grain == "day" else trunc(day, grain) for grain in grains
    }
    periods = array(
        *(
            make_struct(grain=lit(grain), period_start=start)
            for grain, start in period_starts.items()
        )
    )
    daily_totals = filter_without_pushdown(
        _subtotals(star, [TIME_DIMENSION], where), day.isNotNull()
    )
    return (
        daily_totals.select("*", inline(periods))
        .groupBy("grain", "period_start")
        .agg(*_aggregates(metrics))
    )
