"""Split, shorten and clean product titles, and derive labels when only a URL is available."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    initcap,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    rtrim,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from shelfscope.functions.numbers import NUMERAL
from shelfscope.functions.text import (
    any_of,
    clean_text,
    collapse_spaces,
    extract,
    extract_all,
    null_if_empty,
    slug,
    trim_whitespace,
    with_word_boundaries,
    whole_words,
    strip_accents,
    without_arabic,
)
from shelfscope.functions.urls import url_path

MAX_NAME_LENGTH = 120

# Features and units that mark the start of the specifications in a title.
FEATURE_WORDS = ("Dual SIM", "Single SIM", "Smart TV", "Wi-Fi", "Bluetooth")
SPECIFICATION_UNITS = (
    "GB",
    "TB",
    "MB",
    "KG",
    "Liter",
    "Liters",
    "L",
    "W",
    "Watt",
    "Hz",
    "mAh",
)

# Colours and units to strip from display names.
COLOR_WORDS = (
    "black",
    "white",
    "silver",
    "gray",
    "grey",
    "red",
    "blue",
    "green",
    "pink",
    "orange",
    "gold",
)
SIZE_UNITS = ("ml", "l", "g", "kg", "pcs", "pc", "oz")

_MEASUREMENT_PATTERN = with_word_boundaries(
    rf"[48]K|[0-9]+\s*{any_of(SPECIFICATION_UNITS)}|{NUMERAL}\s*(?:Inch|cm)",
    initials="0-9",
)
_SPECIFICATION_PATTERN = f"(?:{any_of(FEATURE_WORDS)}|{_MEASUREMENT_PATTERN})"


def clean_catalog_text(
    rows: DataFrame, column: str, *, fold_accents: bool = False
) -> DataFrame:
    """Add ``clean_text`` (``column`` with markup removed) and ``latin_text`` (with Arabic also removed)."""
    text = strip_accents(clean_text(column)) if fold_accents else clean_text(column)
    return rows.withColumn("clean_text", text).withColumn(
        "latin_text", without_arabic("clean_text")
    )


def split_titles(listings: DataFrame) -> DataFrame:
    """Split the title into ``base_name``, ``specifications`` and ``color_suffix`` columns.

    The suffix follows the last `` - ``. Specifications start at the first feature or measurement, or after the first
    comma if neither is found.
    """
    head = col("_head")
    spec_match = col("_from_mark")
    before_specs = rtrim(left(head, length(head) - length(spec_match)), lit(",- "))
    parts = {
        "base_name": when(spec_match.isNull(), substring_index(head, ",", 1)).otherwise(
            before_specs
        ),
        "specifications": coalesce(spec_match, extract(head, "(?s),(.*)", 1)),
        "color_suffix": substr("title", length(head) + len(" - ") + 1),
    }
    return (
        listings.withColumn("_head", regexp_replace("title", r"(?s)\A(.*) - .*", "$1"))
        .withColumn("_from_mark", extract(head, f"(?is){_SPECIFICATION_PATTERN}.*"))
        .withColumns(
            {name: null_if_empty(trim_whitespace(part)) for name, part in parts.items()}
        )
        .drop("_head", "_from_mark")
    )


def shorten_names(listings: DataFrame, max_length: int = MAX_NAME_LENGTH) -> DataFrame:
    """Add ``short_name``: the title without its brand prefix, variant suffix, sizes and colours.

    Names longer than ``max_length`` are truncated at a word boundary.
    """
    head = substring_index("_title", " - ", 1)
    brand = col("_brand")
    starts_with_brand = (brand != "") & lower(head).startswith(
        concat(lower(brand), lit(" "))
    )
    name = when(starts_with_brand, substr(head, length(brand) + 2)).otherwise(head)
    name = regexp_replace(
        name,
        "(?i)"
        + with_word_boundaries(f"{NUMERAL} ?{any_of(SIZE_UNITS)}", initials="0-9"),
        "",
    )
    name = regexp_replace(name, "(?i)" + whole_words(COLOR_WORDS), "")
    name = coalesce(null_if_empty(btrim(collapse_spaces(name), lit(", "))), "_title")
    truncated = regexp_replace(substring("_name", 1, max_length), r" [^ ]*\z", "")
    return (
        listings.withColumns(
            {"_title": clean_text("title"), "_brand": clean_text("product_brand")}
        )
        .withColumn("_name", name)
        .withColumn(
            "short_name",
            null_if_empty(
                when(length("_name") > max_length, truncated).otherwise(col("_name"))
            ),
        )
        .drop("_title", "_brand", "_name")
    )


def _slug_to_label(segment: Column) -> Column:
    return initcap(trim_whitespace(regexp_replace(segment, "[-_]+", " ")))


def labels_from_urls(rows: DataFrame) -> DataFrame:
    """Derive ``handle``, ``title``, ``category_path`` and ``category_slug`` from ``url``."""
    handle = regexp_replace(
        regexp_extract("_path", r"([^/]++)/*+\z", 1), r"\.html\z", ""
    )
    collection_path = regexp_extract(
        "_path", r"(?s)(?:\A|/)collections(?=/)(.*?)(?:/products(?:/|\z)|\z)", 1
    )
    labels = transform(
        array_remove(extract_all(collection_path, "[^/]+"), "all"), _slug_to_label
    )
    return (
        rows.withColumn("_path", url_path("url"))
        .withColumns(
            {
                "handle": null_if_empty(handle),
                "category_path": null_if_empty(array_join(labels, " > ")),
            }
        )
        .withColumns(
            {
                "title": null_if_empty(_slug_to_label(col("handle"))),
                "category_slug": slug("category_path"),
            }
        )
        .drop("_path")
    )
