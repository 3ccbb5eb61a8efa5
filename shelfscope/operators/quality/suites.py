"""Warehouse data quality suites. A column rule applies to every staging or mart table that has the column."""

from collections.abc import Collection, Iterable, Iterator

from shelfscope.operators.cleaning.calendar import (
    DAY_NAMES,
    DAY_PART_HOURS,
    MONTH_NAMES,
    SEASON_MONTHS,
    WEEKEND_DAYS,
)
from shelfscope.operators.cleaning.defaults import MISSING_IMAGE
from shelfscope.operators.quality import checks
from shelfscope.operators.quality.checks import (
    Check,
    ForeignKeyCheck,
    RowCheck,
    RowCountCheck,
    UniqueCheck,
)
from shelfscope.operators.warehouse.star import DIMENSION_KEYS, GRAIN, MART_COLUMNS
from shelfscope.schemas import STAGING_COLUMNS

STAGING_TABLE = "staged_listings"
FACT_TABLE = "fact_product"

UNIQUE_COLUMNS = {
    FACT_TABLE: ("fact_id",),
    "dim_product": ("product_sk", "product_url"),
    "dim_seller": ("seller_sk", "product_seller"),
    "dim_date": ("date_id", "date"),
    "dim_time": ("time_id",),
}
NULLABLE_MART_COLUMNS = (
    "product_category",
    "product_subcategory",
    "product_brand",
    "holyday_name",
)
NULLABLE_STAGING_COLUMNS = (
    *NULLABLE_MART_COLUMNS,
    "product_measuring_unit",
    "product_ram",
    "product_storage",
    "time_12",
    "time_24",
)
NON_BLANK_COLUMNS = ("product_name", "product_url", "product_seller")
FLAG_PREFIXES = ("product_availability", "product_has_", "product_is_", "is_")
ACCEPTED_VALUES = {
    "month_name": MONTH_NAMES,
    "day_name": DAY_NAMES,
    "season": tuple(SEASON_MONTHS),
    "meridiem": ("AM", "PM"),
    "part_of_day": tuple(DAY_PART_HOURS),
}
VALID_RANGES = {
    "product_discount_percentage": (0, 100),
    "day": (1, 31),
    "month": (1, 12),
    "quarter": (1, 4),
    "day_of_week": (1, 7),
    "day_of_year": (1, 366),
    "week_of_year": (1, 53),
    "hour_24": (0, 23),
    "hour_12": (0, 12),
    "minute": (0, 59),
    "second": (0, 59),
}
QUARTER_MONTHS = {1: (1, 2, 3), 2: (4, 5, 6), 3: (7, 8, 9), 4: (10, 11, 12)}


def _not_exactly_one(flags: Iterable[str]) -> str:
    return " + ".join(f"int(is_{flag.lower()} IS TRUE)" for flag in flags) + " != 1"


def _month_mismatch_sql(column: str, months_by_value: dict) -> str:
    return " OR ".join(
        f"({column} = {value!r} AND month NOT IN {months})"
        for value, months in months_by_value.items()
    )


_DISCOUNT_AMOUNT_SQL = "(product_old_price - product_current_price)"

# SQL conditions, by table, that are true when a row's values are inconsistent.
CONSISTENCY_RULES = {
    FACT_TABLE: {
        "discount_amount": f"product_has_discount = 1 AND abs(product_discount_amount - {_DISCOUNT_AMOUNT_SQL}) > 0.01",
        "discount_percentage": (
            "product_has_discount = 1 AND product_old_price > 0 "
            f"AND abs(product_discount_percentage - try_divide({_DISCOUNT_AMOUNT_SQL}, product_old_price) * 100) > 0.5"
        ),
        "discount_positive": (
            "product_has_discount = 1 AND (product_discount_amount <= 0 OR product_discount_percentage <= 0)"
        ),
        "no_discount_zero": (
            "product_has_discount = 0 AND (product_discount_amount != 0 OR product_discount_percentage != 0)"
        ),
    },
    "dim_time": {
        "am_pm": "is_am = is_pm OR (meridiem = 'AM' AND NOT is_am) OR (meridiem = 'PM' AND NOT is_pm)",
        "one_part_of_day": _not_exactly_one(DAY_PART_HOURS),
    },
    "dim_date": {
        "one_season": _not_exactly_one(SEASON_MONTHS),
        "quarter": _month_mismatch_sql("quarter", QUARTER_MONTHS),
        "season": _month_mismatch_sql("season", SEASON_MONTHS),
        "weekend": f"is_weekend != (day_name IN {WEEKEND_DAYS})",
    },
    "dim_product": {
        "image_flag": f"product_has_image_url = int(lower(product_image_url) = '{MISSING_IMAGE}')"
    },
}


def _column_checks(
    table: str,
    columns: Iterable[str],
    nullable_columns: Collection[str],
    years: tuple[int, int],
) -> Iterator[Check]:
    ranges = {**VALID_RANGES, "year": years}
    for column in columns:
        if column not in nullable_columns:
            yield checks.not_null(table, column)
        if column in NON_BLANK_COLUMNS:
            yield checks.not_blank(table, column)
        if STAGING_COLUMNS.get(column) == "double" and column != "product_old_price":
            yield checks.non_negative(table, column)
        if column.startswith(FLAG_PREFIXES):
            yield checks.boolean(table, column)
        if column in ACCEPTED_VALUES:
            yield checks.accepted_values(table, column, ACCEPTED_VALUES[column])
        if column in ranges:
            yield checks.in_range(table, column, *ranges[column])


def staging_checks(years: tuple[int, int] = (2026, 2028)) -> list[Check]:
    """Return the column checks for the staging table."""
    return list(
        _column_checks(STAGING_TABLE, STAGING_COLUMNS, NULLABLE_STAGING_COLUMNS, years)
    )


def mart_checks(years: tuple[int, int] = (2024, 2030)) -> list[Check]:
    """Return the column, uniqueness and foreign key checks for the star schema."""
    suite = [checks.not_blank("dim_product", "product_sk")]
    for table, columns in MART_COLUMNS.items():
        suite += _column_checks(table, columns, NULLABLE_MART_COLUMNS, years)
        suite += [checks.unique(table, column) for column in UNIQUE_COLUMNS[table]]
    return suite + [
        checks.relationship(FACT_TABLE, key, dimension)
        for dimension, key in DIMENSION_KEYS.items()
    ]


def consistency_checks(table: str) -> list[RowCheck]:
    """Return the cross-column consistency checks for a mart table."""
    return [
        RowCheck(table, "", name, failure_condition)
        for name, failure_condition in CONSISTENCY_RULES[table].items()
    ]


def assertions() -> list[Check]:
    """Return the checks that span multiple columns or tables."""
    return [
        *(check for table in CONSISTENCY_RULES for check in consistency_checks(table)),
        *(
            ForeignKeyCheck(
                FACT_TABLE, "", dimension.replace("dim_", "matching_"), key, dimension
            )
            for dimension, key in DIMENSION_KEYS.items()
        ),
        UniqueCheck(FACT_TABLE, "", "duplicate_grain", tuple(DIMENSION_KEYS.values())),
        RowCountCheck(FACT_TABLE, "", "row_count", STAGING_TABLE, GRAIN),
    ]


def warehouse_checks() -> list[Check]:
    """Return all checks for staging and the marts."""
    return [*staging_checks(), *mart_checks(), *assertions()]
