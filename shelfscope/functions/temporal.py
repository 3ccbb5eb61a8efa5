"""Date and time helpers. Timestamps are ``timestamp_ntz`` in UTC, so results do not depend on the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    convert_timezone,
    current_timestamp,
    lit,
    make_dt_interval,
    regexp_replace,
    substring,
    timestamp_add,
    unix_micros,
    when,
)

from shelfscope.functions.binding import ColumnOrName, as_column

_DATE_AND_TIME = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"
)
_ZONE = r"Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9]"


def utc_literal(dt: datetime) -> Column:
    """Convert a datetime to a UTC ``timestamp_ntz`` literal. Naive datetimes are assumed to be UTC."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return lit(dt.isoformat()).cast("timestamp_ntz")


def to_utc(timestamp: ColumnOrName) -> Column:
    """Convert a timezone-aware timestamp to ``timestamp_ntz`` in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), utc_literal(datetime(1970, 1, 1))
    )


def run_time(as_of: datetime | None) -> Column:
    """Return ``as_of`` in UTC, defaulting to the execution time of the query or micro-batch."""
    return to_utc(current_timestamp()) if as_of is None else utc_literal(as_of)


def parse_utc(text: ColumnOrName, source_zone: ColumnOrName | None = None) -> Column:
    """Parse an ISO timestamp and convert it to UTC, returning null for invalid input.

    Timestamps without an offset are interpreted in ``source_zone``, which defaults to UTC.
    """
    text = as_column(text)
    local_time = text.try_cast("timestamp_ntz")
    sign = substring(text, -6, 1)
    hours, minutes = (
        concat(sign, substring(text, start, 2)).cast("int") for start in (-5, -2)
    )
    utc = when(
        sign.isin("+", "-"), local_time - make_dt_interval(hours=hours, mins=minutes)
    )
    if source_zone is not None:
        utc = utc.when(
            ~text.endswith("Z"),
            convert_timezone(as_column(source_zone), lit("UTC"), local_time),
        )
    return when(
        text.rlike(rf"\A{_DATE_AND_TIME}(?:{_ZONE})?\z"), utc.otherwise(local_time)
    )


def date_of_id(date_id: ColumnOrName) -> Column:
    """Convert a ``yyyyMMdd`` integer to a date, or null if it is invalid."""
    date_id = as_column(date_id)
    iso_date = regexp_replace(date_id.cast("string"), "(....)(..)(..)", "$1-$2-$3")
    return when(date_id.between(1000_01_01, 9999_12_31), iso_date.try_cast("date"))
