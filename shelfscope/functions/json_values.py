"""Typed access to untrusted JSON through Spark's variant type.

A value of the wrong type is read as null instead of being coerced, and does not affect other fields.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_replace,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

from shelfscope.functions.binding import ColumnOrName, bind
from shelfscope.functions.numbers import amount

ALLOW_DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"

_END_SENTINEL = "end of document"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"


def parse_json(text: ColumnOrName) -> Column:
    """Parse text into a variant. Return null unless the entire text is a single JSON value.

    ``try_parse_json`` ignores anything after the first value, so a sentinel is appended to detect trailing content.

    For duplicate keys, the last value is kept. Spark only supports this through a session config that it reads again at
    execution time, so this function enables the config and does not restore it.
    """
    SparkSession.active().conf.set(ALLOW_DUPLICATE_KEYS, "true")
    with_sentinel = try_parse_json(concat(lit("["), text, lit(f', "{_END_SENTINEL}"]')))
    return bind(
        with_sentinel,
        lambda pair: when(
            as_text(pair, "$[1]") == _END_SENTINEL, variant_at(pair, "$[0]")
        ),
    )


def quote_numbers(text: ColumnOrName) -> Column:
    """Quote the numbers in JSON text so that parsing preserves their formatting, e.g. ``12.50``."""
    return regexp_replace(
        text, rf'\G((?:{_STRING}|[^"0-9-]++)*+)({_NUMBER})(?=\s*[,}}\]])', '$1"$2"'
    )


def variant_at(value: ColumnOrName, path: str) -> Column:
    """Return the variant at a path such as ``$.image.url``. The result is SQL null only if the path is missing."""
    return try_variant_get(value, path, "variant")


def object_at(value: ColumnOrName, path: str = "$") -> Column:
    """Return the object at ``path`` as a map of variants."""
    return try_variant_get(value, path, "map<string, variant>")


def elements(value: ColumnOrName, path: str = "$") -> Column:
    """Return the array at ``path`` as an array of variants."""
    return try_variant_get(value, path, "array<variant>")


def is_object(value: ColumnOrName) -> Column:
    """Check whether the variant is a JSON object."""
    return try_variant_get(value, "$", "struct<any_member: variant>").isNotNull()


def is_scalar(value: ColumnOrName) -> Column:
    """Check whether the variant is a string, number or boolean."""
    return ~schema_of_variant(value).rlike("^(?:OBJECT|ARRAY|VOID)")


def as_text(value: ColumnOrName, path: str = "$") -> Column:
    """Cast the value at ``path`` to a string, regardless of its type."""
    return try_variant_get(value, path, "string")


def _is_string(value: Column) -> Column:
    return schema_of_variant(value) == "STRING"


def _is_number(value: Column) -> Column:
    return schema_of_variant(value).rlike("^(?:BIGINT|DECIMAL|DOUBLE)")


def string_at(value: ColumnOrName, path: str = "$") -> Column:
    """Return the string at ``path``."""
    return bind(
        variant_at(value, path), lambda x: when(_is_string(x), x.cast("string"))
    )


def number_at(value: ColumnOrName, path: str = "$") -> Column:
    """Return the number at ``path`` as a double."""
    return bind(
        variant_at(value, path), lambda x: when(_is_number(x), x.cast("double"))
    )


def amount_at(value: ColumnOrName, path: str = "$") -> Column:
    """Return the number at ``path``, or parse an amount from the value if it is a string."""

    def parse_amount(col: Column) -> Column:
        return when(_is_string(col), amount(col.cast("string"))).when(
            _is_number(col), col.cast("double")
        )

    return bind(variant_at(value, path), parse_amount)
