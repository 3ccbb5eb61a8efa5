"""The star schema: one fact per price observation, described by product, seller, date and time of day.

Ask for ``prunable`` tables when only a few of their columns will be read; see ``latest_per_key``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, md5, when

from shelfscope.operators.joins import detect_hot_keys, is_small, lookup_join
from shelfscope.operators.relational import latest_per_key
from shelfscope.schemas import CALENDAR_COLUMNS, TIME_COLUMNS
from shelfscope.sources.workspace import materialize

GRAIN = ("product_url", "product_seller", "date_id", "time_id")
OBSERVATION_ORDER = ("date_id", "time_id", "row_id")
DIMENSION_KEYS = {
    "dim_product": "product_sk",
    "dim_seller": "seller_sk",
    "dim_date": "date_id",
    "dim_time": "time_id",
}
TABLE_KEYS = {"fact_product": "fact_id", **DIMENSION_KEYS, "time_spine": "date_day"}
FACT_VALUES = (
    "product_current_price",
    "product_old_price",
    "product_discount_amount",
    "product_discount_percentage",
    "product_has_discount",
    "product_availability",
    "product_count",
    "product_weight",
    "product_measuring_unit",
)
PRODUCT_ATTRIBUTES = (
    "product_name",
    "product_brand",
    "product_category",
    "product_subcategory",
    "product_url",
    "product_has_image_url",
    "product_image_url",
    "product_has_ram",
    "product_has_storage",
    "product_ram",
    "product_storage",
)
MART_COLUMNS = {
    "fact_product": ("fact_id", *DIMENSION_KEYS.values(), *FACT_VALUES),
    "dim_product": ("product_sk", *PRODUCT_ATTRIBUTES),
    "dim_seller": ("seller_sk", "product_seller", "product_is_platform_seller"),
    "dim_date": tuple(CALENDAR_COLUMNS),
    "dim_time": (*TIME_COLUMNS, "timestamp_timezone"),
}


@dataclass(frozen=True)
class StarSchema:
    """The fact table and its four dimensions, and ``staged`` where they are plans over it instead of stored tables."""

    fact_product: DataFrame
    dim_product: DataFrame
    dim_seller: DataFrame
    dim_date: DataFrame
    dim_time: DataFrame
    staged: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        """The five tables by name."""
        return {name: getattr(self, name) for name in MART_COLUMNS}

    def describe(
        self, facts: DataFrame, dimension: DataFrame, key: str, *, salted: bool = True
    ) -> DataFrame:
        """Add columns of one of the star's dimensions to rows of its fact table.

        Sellers, dates and times are few, but while they are plans over a large staging table their size is unknown, so
        they are stored first, which saves shuffling the facts. Hot keys are looked for in staging if there is one,
        which saves building the facts twice. Facts that are already totalled per key need not be ``salted``.
        """
        if self.staged is not None and key != "product_sk" and not is_small(dimension):
            dimension = materialize(dimension, "dimension")
        if not salted or is_small(dimension):
            return lookup_join(facts, dimension, [key])
        hot = detect_hot_keys(
            (
                self.fact_product
                if self.staged is None
                else with_surrogate_keys(self.staged)
            ),
            [key],
        )
        other_keys = [name for name in DIMENSION_KEYS.values() if name != key]
        return lookup_join(
            facts, dimension, [key], salt_by=other_keys if hot else [], hot=hot
        )


def with_surrogate_keys(rows: DataFrame) -> DataFrame:
    """Add the keys of the product and seller dimensions to staged rows."""
    return rows.withColumns(
        {"product_sk": md5("product_url"), "seller_sk": md5("product_seller")}
    )


def fact_product(staged: DataFrame, *, prunable: bool = False) -> DataFrame:
    """One row per product, seller and second; where staging has several, the last one loaded counts."""
    fact_id = md5(concat_ws("", "product_url", "date_id", "time_id", "product_seller"))
    latest = latest_per_key(
        staged.select(*GRAIN, "row_id", *FACT_VALUES),
        GRAIN,
        ["row_id"],
        prunable=prunable,
    )
    return with_surrogate_keys(latest).select(
        fact_id.alias("fact_id"), *DIMENSION_KEYS.values(), *FACT_VALUES
    )


def merge_facts(stored: DataFrame, load: DataFrame) -> DataFrame:
    """Stored facts and those of rows that were staged after them, which win where both have the same grain."""
    rows = stored.withColumn("_load", lit(0)).unionByName(
        fact_product(load).withColumn("_load", lit(1))
    )
    return latest_per_key(rows, list(DIMENSION_KEYS.values()), ["_load"]).select(
        *stored.columns
    )


def _product_observations(staged: DataFrame) -> DataFrame:
    return with_surrogate_keys(staged).select(
        "product_sk", *PRODUCT_ATTRIBUTES, *OBSERVATION_ORDER
    )


def last_observations(staged: DataFrame, *, prunable: bool = False) -> DataFrame:
    """:func:`dim_product` with the date, time and ``row_id`` of the observation that describes each product."""
    return latest_per_key(
        _product_observations(staged),
        ["product_sk"],
        OBSERVATION_ORDER,
        prunable=prunable,
    )


def dim_product(staged: DataFrame, *, prunable: bool = False) -> DataFrame:
    """Each product URL as it was last observed, whenever that observation was loaded."""
    return last_observations(staged, prunable=prunable).drop(*OBSERVATION_ORDER)


def merge_dim_product(
    stored: DataFrame | None, load: DataFrame, load_number: int
) -> DataFrame:
    """Merge a load of staged rows into an earlier result of this function, without reading earlier loads.

    Besides the dimension's columns the result keeps when each product was observed, which tells late rows from new
    ones, and the loads that first brought it and last changed it. Merging a load again changes nothing.
    """
    number = lit(load_number)
    rows = _product_observations(load).withColumns(
        {"first_load": number, "last_load": number}
    )
    rows = rows if stored is None else rows.unionByName(stored)
    latest = latest_per_key(
        rows.withColumn("_seniority", -col("last_load")),
        ["product_sk"],
        [*OBSERVATION_ORDER, "_seniority"],
        F.min("first_load").alias("_first_load"),
    )
    return latest.withColumn("first_load", col("_first_load")).select(*rows.columns)


def with_merge_outcome(merged: DataFrame, load_number: int) -> DataFrame:
    """The dimension from :func:`merge_dim_product`, saying whether a load inserted, updated or kept each product."""
    outcome = (
        when(col("first_load") == load_number, "inserted")
        .when(col("last_load") == load_number, "updated")
        .otherwise("kept")
    )
    return merged.select("product_sk", *PRODUCT_ATTRIBUTES, outcome.alias("outcome"))


def dim_seller(staged: DataFrame) -> DataFrame:
    """Each seller, flagged as the delivery platform if any of its rows is."""
    flag = F.max("product_is_platform_seller").alias("product_is_platform_seller")
    sellers = staged.groupBy("product_seller").agg(flag)
    return sellers.select(md5("product_seller").alias("seller_sk"), "*")


def dim_date(staged: DataFrame, *, prunable: bool = False) -> DataFrame:
    """Each observed date with its attributes as last staged. They are not recomputed, so that tests see faults."""
    dates = staged.select(*CALENDAR_COLUMNS, "row_id")
    return latest_per_key(dates, ["date_id"], ["row_id"], prunable=prunable).drop(
        "row_id"
    )


def dim_time(staged: DataFrame, *, prunable: bool = False) -> DataFrame:
    """Each observed second of the day with its attributes as last staged."""
    seconds = staged.select(*TIME_COLUMNS, "timestamp_timezone", "row_id")
    return latest_per_key(seconds, ["time_id"], ["row_id"], prunable=prunable).drop(
        "row_id"
    )


def time_spine(dates: DataFrame) -> DataFrame:
    """The days along which metrics are reported: one per row of the date dimension, without filling gaps."""
    return dates.select(col("date").alias("date_day"))


def build_star(staged: DataFrame, *, prunable: bool = False) -> StarSchema:
    """The star schema as plans over staging."""
    return StarSchema(
        fact_product(staged, prunable=prunable),
        dim_product(staged, prunable=prunable),
        dim_seller(staged),
        dim_date(staged, prunable=prunable),
        dim_time(staged, prunable=prunable),
        staged,
    )
