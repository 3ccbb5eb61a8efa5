"""Parse numbers from text. Input is regex-matched before casting, so invalid values are null in any ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import format_string, try_divide, when

from shelfscope.functions.binding import ColumnOrName, as_column
from shelfscope.functions.text import extract, replace

NUMERAL = r"[0-9]++(?:\.[0-9]++)?+"
NUMERAL_START = r"(?=[0-9])(?<![0-9])(?<![0-9]\.)"


def number(text: ColumnOrName, pattern: str = NUMERAL, group: int = 0) -> Column:
    """Extract the first match of ``pattern`` (an unsigned number by default) as a double."""
    return extract(text, pattern, group).cast("double")


def amount(text: ColumnOrName) -> Column:
    """Extract the first number after removing commas, e.g. 1299.5 from ``EGP 1,299.50``."""
    return number(replace(text, ",", ""))


def parse_numeral(text: ColumnOrName) -> Column:
    """Parse text that consists of exactly one unsigned number."""
    return number(text, rf"\A{NUMERAL}\z")


def signed_number(text: ColumnOrName) -> Column:
    """Parse text that consists of one number, allowing a sign and surrounding spaces."""
    return number(text, rf"\A *([+-]?{NUMERAL}) *\z", 1)


def format_plain_number(value: ColumnOrName) -> Column:
    """Format a double without scientific notation so that it round-trips through :func:`signed_number`."""
    return when(as_column(value).isNotNull(), format_string("%.30f", value))


def percent_off(current_price: ColumnOrName, old_price: ColumnOrName) -> Column:
    """Return the discount as a percentage of the old price, or null if the old price is 0."""
    return try_divide(as_column(old_price) - as_column(current_price), old_price) * 100
