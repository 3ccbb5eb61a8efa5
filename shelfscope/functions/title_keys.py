"""Normalized keys for matching different spellings of the same product title."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lower, regexp_replace, trim

from shelfscope.functions.binding import ColumnOrName
from shelfscope.functions.text import (
    ARABIC,
    ASCII_WORD,
    collapse_spaces,
    null_if_empty,
    null_to_empty,
    replace,
    with_word_boundaries,
)

# Tokens that distinguish product variants: sizes, pack counts and standalone numbers, removed in this order.
_VARIANT_PATTERNS = (
    with_word_boundaries("[0-9]+ *(?:kg|g|gm|ml|l|m|cm|mm|inch|oz)", initials="0-9"),
    with_word_boundaries("(?:pack|set|bundle|box) *(?:of)? *[0-9]+", initials="psb"),
    with_word_boundaries("[0-9]+", initials="0-9"),
)


def name_key(title: ColumnOrName) -> Column:
    """Normalize a title to lowercase English and Arabic words, stripping most punctuation. Never returns null."""
    key = regexp_replace(lower(null_to_empty(title)), "&amp;(?:amp;)?", "&")
    return trim(
        regexp_replace(replace(key, "+", " plus "), f"[^{ASCII_WORD}_&'{ARABIC}]+", " ")
    )


def classification_key(key: ColumnOrName) -> Column:
    """Strip sizes and counts from a :func:`name_key` so that all pack sizes of a product share one key.

    ``cola 330ml pack of 6`` becomes ``cola``. Fall back to the original key if the result is empty.
    """
    stripped = key
    for pattern in _VARIANT_PATTERNS:
        stripped = regexp_replace(stripped, pattern, " ")
    return coalesce(null_if_empty(collapse_spaces(stripped)), key)
