"""Queries that build the star schema and run its data quality checks."""

import uuid
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, octet_length

from shelfscope.functions.temporal import utc_literal
from shelfscope.operators.quality import audits, suites
from shelfscope.operators.quality.checks import quality_report
from shelfscope.operators.relational import union_all
from shelfscope.operators.warehouse import star, wide
from shelfscope.plans import marts
from shelfscope.queries.inputs import RUN_TIME, staged_listings, staged_star
from shelfscope.sources.external import CatalogTable, load_warehouse
from shelfscope.sources.stored import BatchTable
from shelfscope.sources.tables import read_table
from shelfscope.sources.workspace import new_folder

SECOND_LOAD_FROM = datetime(2026, 7, 1)
DIMENSIONS_BUILT_AT = datetime(2026, 9, 1)
FRESHNESS_CHECKED_ON = date(2026, 10, 1)


def _loaded_before(cutoff: datetime) -> Column:
    return col("loaded_at") < utc_literal(cutoff)


def _build_marts(spark: SparkSession, data_dir: str) -> marts.Marts:
    data_marts = marts.Marts(spark, new_folder(spark, "marts"))
    data_marts.rebuild(staged_listings(spark, data_dir))
    return data_marts


def fact_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table at a grain of one price observation per product, seller and second."""
    return star.fact_product(staged_listings(spark, data_dir))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension with the latest attributes for each product URL."""
    return star.dim_product(staged_listings(spark, data_dir))


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each seller with its platform flag."""
    return star.dim_seller(staged_listings(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension with calendar attributes for each observed date."""
    return star.dim_date(staged_listings(spark, data_dir))


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension with attributes for each observed second of the day."""
    return star.dim_time(staged_listings(spark, data_dir))


def time_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time spine of observed dates used for reporting metrics."""
    return star.time_spine(staged_star(spark, data_dir).dim_date)


def wide_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the facts and their four dimensions into a wide table, typed and labelled for reporting."""
    return wide.wide_listings(staged_star(spark, data_dir))


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all six star schema tables and report row and key counts for each."""
    return _build_marts(spark, data_dir).inventory()


def upsert_dim_product(
    spark: SparkSession, data_dir: str, second_from: datetime = SECOND_LOAD_FROM
) -> DataFrame:
    """Upsert staged rows into the product dimension in two batches, the second starting at ``second_from``."""
    staged = staged_listings(spark, data_dir)
    table = BatchTable(spark, new_folder(spark, "dim-product"))
    marts.upsert_dim_product(table, staged.where(_loaded_before(second_from)), 1)
    return star.with_merge_outcome(
        marts.upsert_dim_product(table, staged.where(~_loaded_before(second_from)), 2),
        2,
    )


def warehouse_load(
    spark: SparkSession, data_dir: str, second_from: datetime = SECOND_LOAD_FROM
) -> DataFrame:
    """Summarize one lake table and two warehouse tables after loading two staging batches and retrying the second."""
    staged = staged_listings(spark, data_dir)
    namespace = f"loads_{uuid.uuid4().hex}"
    folder = new_folder(spark, "loads")
    tables = {
        name: CatalogTable(spark, namespace, name, folder)
        for name in ("lake", "warehouse", "warehouse_replace")
    }
    batches = {
        1: staged.where(_loaded_before(second_from)),
        2: staged.where(~_loaded_before(second_from)),
    }
    for load_number in (1, 2, 2):
        tables["lake"].deliver(batches[load_number], load_number)
        load_warehouse(batches[load_number], tables["warehouse"], load_number, RUN_TIME)
        load_warehouse(
            batches[load_number],
            tables["warehouse_replace"],
            load_number,
            RUN_TIME,
            "replace",
        )
    loaded_rows = union_all(
        table.read().withColumn("target", lit(name)) for name, table in tables.items()
    )
    return loaded_rows.groupBy("target", "load_number", "product_seller").agg(
        count("*").alias("stored_rows"),
        count_distinct("row_id").alias("distinct_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.sum("product_current_price").alias("price_total"),
        F.sum(octet_length("product_name")).alias("name_bytes"),
    )


def staging_column_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows that fail each column check."""
    report = quality_report(
        {suites.STAGING_TABLE: staged_listings(spark, data_dir)},
        suites.staging_checks(),
    )
    return report.drop("table_name", "status")


def check_mart_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts and count the failures for each column, uniqueness and referential integrity check."""
    return quality_report(
        _build_marts(spark, data_dir).read().tables(), suites.mart_checks()
    ).drop("status")


def run_warehouse_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts and return the results of all staging and mart checks, including those that pass."""
    return _build_marts(spark, data_dir).run_tests(staged_listings(spark, data_dir))


def find_discount_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows whose discount flag, amount or percentage is inconsistent with their prices."""
    return audits.discount_rule_violations(staged_star(spark, data_dir).fact_product)


def find_dimension_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date, time and product dimension rows with inconsistent attributes."""
    return audits.dimension_rule_violations(staged_star(spark, data_dir))


def orphan_facts(
    spark: SparkSession,
    data_dir: str,
    dimensions_built_at: datetime = DIMENSIONS_BUILT_AT,
) -> DataFrame:
    """Find fact rows that would be orphaned if the dimensions were last built at ``dimensions_built_at``."""
    staged = staged_listings(spark, data_dir)
    stale_star = star.build_star(
        staged.where(_loaded_before(dimensions_built_at)), prunable=True
    )
    return audits.orphan_facts(
        replace(
            stale_star,
            fact_product=star.fact_product(staged, prunable=True),
            staged=staged,
        )
    )


def find_invalid_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid product and image URLs in bronze, staging and the product dimension."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("raw_listings", "staged_listings")
    }
    return audits.invalid_urls(
        {**tables, "dim_product": staged_star(spark, data_dir).dim_product}
    )


def grain_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staging and fact row counts per seller, and count duplicate and conflicting observations."""
    return audits.grain_reconciliation(staged_listings(spark, data_dir))


def check_source_freshness(
    spark: SparkSession, data_dir: str, today: date = FRESHNESS_CHECKED_ON
) -> DataFrame:
    """Check the freshness of staged observations, overall and per seller."""
    return audits.source_freshness(staged_listings(spark, data_dir), today)
