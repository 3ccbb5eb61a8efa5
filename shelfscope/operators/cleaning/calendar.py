"""Derive event time, local date and time-of-day attributes for listings."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    convert_timezone,
    isnotnull,
    least,
    lit,
    when,
    year,
)

from shelfscope.functions.temporal import parse_utc, run_time
from shelfscope.market import DEFAULT_MARKET, Market
from shelfscope.operators.joins import lookup_join
from shelfscope.operators.relational import earliest_per_key

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
WEEKEND_DAYS = ("Friday", "Saturday")
SEASON_MONTHS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Autumn": (9, 10, 11),
}
DAY_PART_HOURS = {
    "morning": tuple(range(5, 12)),
    "afternoon": tuple(range(12, 17)),
    "evening": tuple(range(17, 21)),
    "night": (*range(21, 24), *range(5)),
}


def _group_lookup_sql(column: str, groups: dict[str, tuple[int, ...]]) -> str:
    """Build SQL that maps the column's value to its group name. The groups must cover a contiguous range."""
    group_by_value = {
        value: name for name, values in groups.items() for value in values
    }
    return f"array{tuple(group_by_value[value] for value in sorted(group_by_value))}[{column} - {min(group_by_value)}]"


_DATE_PARTS = {
    "day": "day(date)",
    "year": "year(date)",
    "month": "month(date)",
    "quarter": "quarter(date)",
    "month_name": f"array{MONTH_NAMES}[month(date) - 1]",
    "day_name": f"array{DAY_NAMES}[weekday(date)]",
    "day_of_week": "weekday(date) + 1",
    "day_of_year": "dayofyear(date)",
    "week_of_year": "weekofyear(date)",
    "season": _group_lookup_sql("month(date)", SEASON_MONTHS),
}
_DATE_ATTRIBUTES = {
    "date_id": "year * 10000L + month * 100 + day",
    "is_weekend": f"day_name IN {WEEKEND_DAYS}",
    "is_workday": f"day_name NOT IN {WEEKEND_DAYS}",
    "is_leap_year": "dayofyear(make_date(year, 12, 31)) = 366",
    "is_month_start": "day = 1",
    "is_month_end": "date = last_day(date)",
    "is_quarter_start": "month % 3 = 1 AND day = 1",
    "is_quarter_end": "month % 3 = 0 AND date = last_day(date)",
    "is_year_start": "day_of_year = 1",
    "is_year_end": "month = 12 AND day = 31",
    "is_week_start": "day_of_week = 1",
    "is_week_end": "day_of_week = 7",
    **{f"is_{season.lower()}": f"season = '{season}'" for season in SEASON_MONTHS},
}

_CLOCK_PARTS = {
    "hour_24": "hour(local_time)",
    "hour_12": "(hour(local_time) + 11) % 12 + 1",
    "minute": "minute(local_time)",
    "second": "second(local_time)",
    "time_id": "hour(local_time) * 10000 + minute(local_time) * 100 + second(local_time)",
    "time_24": "substring(string(local_time), 12, 8)",
    "part_of_day": _group_lookup_sql("hour(local_time)", DAY_PART_HOURS),
}
_CLOCK_ATTRIBUTES = {
    "time_12": "lpad(hour_12, 2, '0') || substring(time_24, 3)",
    "meridiem": "if(hour_24 < 12, 'AM', 'PM')",
    "is_am": "hour_24 < 12",
    "is_pm": "hour_24 >= 12",
    **{f"is_{part}": f"part_of_day = '{part}'" for part in DAY_PART_HOURS},
    "is_noon": "time_id = 120000",
    "is_midday": "time_id = 120000",
    "is_midnight": "time_id = 0",
}


def _with_expressions(rows: DataFrame, *projections: dict[str, str]) -> DataFrame:
    for projection in projections:
        replaced_columns = ", ".join(
            name for name in rows.columns if name.lower() in projection
        )
        select_exprs = (
            f"{expression} AS `{name}`" for name, expression in projection.items()
        )
        rows = rows.selectExpr(
            f"* EXCEPT ({replaced_columns})" if replaced_columns else "*", *select_exprs
        )
    return rows


def with_event_time(listings: DataFrame, as_of: datetime | None) -> DataFrame:
    """Add ``event_time`` by parsing ``scraping_time`` and converting it to UTC.

    Timestamps that are unparseable or later than ``as_of`` are set to ``as_of`` (the current time if None). Those
    without an offset are treated as UTC, unless a ``source_zone`` column (e.g. from the seller profile) gives a zone.
    """
    source_zone = (
        coalesce("source_zone", lit("UTC"))
        if "source_zone" in listings.columns
        else None
    )
    return listings.withColumn(
        "event_time", least(parse_utc("scraping_time", source_zone), run_time(as_of))
    )


def with_local_time(listings: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Add ``local_time`` by converting ``event_time`` to the market's time zone, accounting for daylight saving."""
    return listings.withColumn(
        "local_time", convert_timezone(lit("UTC"), lit(market.time_zone), "event_time")
    )


def localize_event_time(
    listings: DataFrame, as_of: datetime | None, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Add both ``event_time`` and ``local_time``."""
    return with_local_time(with_event_time(listings, as_of), market)


def calendar_features(listings: DataFrame) -> DataFrame:
    """Derive the date, date parts, and weekend, period and season attributes from ``local_time``."""
    return _with_expressions(
        listings, {"date": "to_date(local_time)"}, _DATE_PARTS, _DATE_ATTRIBUTES
    )


def holiday_features(rows: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add a holiday flag and name for ``date``, using the first calendar entry if a date has several."""
    holiday_lookup = holidays.select(
        col("holiday_date").alias("date"), "holiday_id", "holiday_name"
    )
    columns = {
        "is_holyday": isnotnull("holiday_id").cast("int"),
        "holyday_name": coalesce("holiday_name", lit("N/A")),
    }
    joined = lookup_join(
        rows, earliest_per_key(holiday_lookup, ["date"], ["holiday_id"]), ["date"]
    )
    return joined.withColumns(columns).drop("holiday_id", "holiday_name")


def clock_features(listings: DataFrame) -> DataFrame:
    """Derive the time of day from ``local_time`` at second precision, including 12-hour format and part of day."""
    return _with_expressions(listings, _CLOCK_PARTS, _CLOCK_ATTRIBUTES)


def clamp_temporal(rows: DataFrame, as_of: datetime | None) -> DataFrame:
    """Replace dates and timestamps outside years 1 to 9999 with ``as_of``, since warehouses reject them."""
    now = run_time(as_of)
    fallback_by_type = {
        "date": now.cast("date"),
        "timestamp_ntz": now,
        "timestamp": concat(now.cast("string"), lit("Z")).cast("timestamp"),
    }
    return rows.withColumns(
        {
            name: when(
                ~year(name).between(1, 9999), fallback_by_type[data_type]
            ).otherwise(col(name))
            for name, data_type in rows.dtypes
            if data_type in fallback_by_type
        }
    )
