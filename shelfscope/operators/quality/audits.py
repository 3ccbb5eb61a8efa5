"""Audit queries for investigating data quality failures in the warehouse."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    when,
)

from shelfscope.functions.binding import make_struct
from shelfscope.operators.quality.checks import Tables, find_rule_violations, valid_url
from shelfscope.operators.quality.suites import (
    CONSISTENCY_RULES,
    FACT_TABLE,
    consistency_checks,
)
from shelfscope.operators.relational import union_all
from shelfscope.operators.warehouse.star import DIMENSION_KEYS, GRAIN, StarSchema

URL_COLUMNS = ("product_url", "product_image_url")
FACT_KEYS = ("fact_id", "product_sk", "seller_sk")


def discount_rule_violations(facts: DataFrame) -> DataFrame:
    """Return facts whose discount is inconsistent with their prices, one row per violated rule."""
    return find_rule_violations(facts, consistency_checks(FACT_TABLE)).select(
        "check_name",
        *FACT_KEYS,
        "product_current_price",
        "product_old_price",
        "product_discount_amount",
        "product_discount_percentage",
    )


def dimension_rule_violations(star: StarSchema) -> DataFrame:
    """Return the keys of dimension rows with inconsistent attributes, one row per violated rule."""
    return union_all(
        find_rule_violations(star.tables()[table], consistency_checks(table)).select(
            lit(table).alias("table_name"),
            "check_name",
            col(key).cast("string").alias("row_key"),
        )
        for table, key in DIMENSION_KEYS.items()
        if table in CONSISTENCY_RULES
    )


def orphan_facts(star: StarSchema) -> DataFrame:
    """Return one row per fact and unmatched dimension key, in a single pass over the facts."""
    facts, missing_keys = star.fact_product, []
    for table, key in DIMENSION_KEYS.items():
        facts = star.describe(
            facts, star.tables()[table].select(key, lit(True).alias(f"in_{table}")), key
        )
        missing_key = make_struct(
            table_name=lit(table), missing_key=col(key).cast("string")
        )
        missing_keys.append(when(isnull(f"in_{table}"), missing_key))
    orphans = facts.select(*FACT_KEYS, inline(array_compact(array(*missing_keys))))
    return orphans.select("table_name", *FACT_KEYS, "missing_key")


def grain_reconciliation(staged: DataFrame) -> DataFrame:
    """Reconcile staged and fact row counts per seller, counting observations with duplicates or conflicting prices."""
    price_col = "product_current_price"
    grain_stats = staged.groupBy(*GRAIN).agg(
        count("*").alias("rows"),
        count_distinct("row_id").alias("distinct_rows"),
        (F.min(price_col) != F.max(price_col)).alias("conflicts"),
    )
    return grain_stats.groupBy("product_seller").agg(
        F.sum("rows").alias("staged_rows"),
        F.sum("distinct_rows").alias("distinct_rows"),
        count("*").alias("fact_rows"),
        count_if(col("rows") > 1).alias("repeated_grains"),
        count_if("conflicts").alias("conflicting_grains"),
    )


def source_freshness(
    staged: DataFrame, today: date, warn_after_days: int = 3, fail_after_days: int = 7
) -> DataFrame:
    """Return the age and freshness status of the latest observation, per seller and for the whole table."""
    latest_by_seller = staged.groupBy("product_seller").agg(
        F.max("date").alias("newest_date")
    )
    latest_overall = latest_by_seller.agg(
        lit("").alias("product_seller"), F.max("newest_date").alias("newest_date")
    )
    age = datediff(lit(today), "newest_date")
    status = (
        when(age <= warn_after_days, "pass")
        .when(age <= fail_after_days, "warn")
        .otherwise("error")
    )
    return union_all(
        df.select(
            lit(scope).alias("scope"),
            "*",
            age.alias("age_days"),
            status.alias("status"),
        )
        for scope, df in {"seller": latest_by_seller, "table": latest_overall}.items()
    )


def invalid_urls(tables: Tables) -> DataFrame:
    """Return each invalid product or image URL with its row count per table and column."""

    def extract_invalid_urls(table: str) -> DataFrame:
        url_structs = [
            make_struct(
                column_name=lit(column),
                url_value=when(expr(valid_url(table, column).failing), col(column)),
            )
            for column in URL_COLUMNS
        ]
        return tables[table].select(
            lit(table).alias("table_name"), inline(array(*url_structs))
        )

    invalid_df = union_all(map(extract_invalid_urls, tables)).where(
        isnotnull("url_value")
    )
    return invalid_df.groupBy("table_name", "column_name", "url_value").agg(
        count("*").alias("failures")
    )
