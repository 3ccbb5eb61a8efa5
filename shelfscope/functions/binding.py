"""Helpers for composing expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, get, sort_array, struct, transform

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def make_struct(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def singleton(value: ColumnOrName) -> Column:
    """Build a single-element array. ``array`` is much slower inside lambdas, where Spark interprets expressions."""
    return array_repeat(value, 1)


def bind(value: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, which can reference it any number of times.

    Spark inlines an expression at every reference and does not eliminate common subexpressions across conditional
    branches, so a parsed document that is referenced ten times would otherwise be parsed ten times.
    """
    return transform(singleton(value), lambda x: func(x))[0]


def first_per_key(entries: Column, key: str) -> Column:
    """Deduplicate an array of structs, keeping the smallest per ``key``. The key must be the first struct field.

    This removes duplicates within a row, such as repeated entries on one page, without a shuffle.
    """

    def deduplicate(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: ~entry[key].eqNullSafe(get(sorted_entries, i - 1)[key]),
        )

    return bind(sort_array(entries), deduplicate)
