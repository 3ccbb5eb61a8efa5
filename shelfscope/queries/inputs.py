"""Shared inputs and settings for the built-in queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators.cleaning.chain import CleaningRules
from shelfscope.operators.cleaning.profiles import apply_seller_profiles
from shelfscope.operators.cleaning.taxonomy import Taxonomy
from shelfscope.operators.relational import ensure_parallelism
from shelfscope.operators.warehouse.star import StarSchema, build_star
from shelfscope.sources.tables import read_table

# Run timestamp in UTC, fixed so that results are reproducible.
RUN_TIME = datetime(2027, 1, 5)


def read_table_parallel(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table for expensive per-row processing, partitioned across all cores even if it is one small file."""
    return ensure_parallelism(read_table(spark, data_dir, table_name))


def profiled_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw listings joined with their seller profiles."""
    listings, profiles = (
        read_table(spark, data_dir, name)
        for name in ("raw_listings", "seller_profiles")
    )
    return apply_seller_profiles(listings, profiles)


def load_taxonomy(spark: SparkSession, data_dir: str) -> Taxonomy:
    """Load the dictionaries and rules for categories, brands and colours."""
    return Taxonomy(read_table(spark, data_dir, "taxonomy_rules"))


def cleaning_rules(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> CleaningRules:
    """Build cleaning rules from the seller profiles, taxonomy and holiday calendar, without an imputation model."""
    profiles, holidays = (
        read_table(spark, data_dir, name)
        for name in ("seller_profiles", "holiday_calendar")
    )
    return CleaningRules(profiles, load_taxonomy(spark, data_dir), holidays, as_of)


def staged_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse staging table."""
    return read_table(spark, data_dir, "staged_listings")


def staged_star(spark: SparkSession, data_dir: str) -> StarSchema:
    """Build the star schema from staging, allowing column pruning for reports that read only a few columns."""
    return build_star(staged_listings(spark, data_dir), prunable=True)
