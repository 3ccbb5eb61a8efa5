"""Extract the unit of measure, weight and piece count from listings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, initcap, lit, lower, when

from shelfscope.functions.matching import map_lookup
from shelfscope.functions.numbers import NUMERAL, number
from shelfscope.functions.text import WORD_END, any_of, extract, replace_placeholder

PIECE = "Piece"

# Canonical unit names and the aliases sellers use for them.
UNIT_ALIASES = {
    "Kilogram": ("kg", "kilogram", "kilograms"),
    "Gram": ("g", "gm", "gram", "grams"),
    "Milliliter": ("m", "ml", "milliliter"),
    "Liter": ("l", "liter", "liters"),
    PIECE: ("pc", "pcs", "piece"),
}


def extract_first_size(
    column: str, units: Mapping[str, Sequence[str]] = UNIT_ALIASES
) -> Column:
    """Extract the first substring consisting of a number and a unit, without normalizing it."""
    aliases = [alias for unit_aliases in units.values() for alias in unit_aliases]
    return extract(column, rf"(?i){NUMERAL}\s*{any_of(aliases)}{WORD_END}")


def extract_measure(
    listings: DataFrame, units: Mapping[str, Sequence[str]] = UNIT_ALIASES
) -> DataFrame:
    """Parse unit, weight and count from ``product_weight``, falling back to the first size in the title.

    Units are not converted. Items sold by the piece get a count and a weight of 0; others get a weight and a count of 1.
    """
    unit_by_alias = {
        alias: unit for unit, aliases in units.items() for alias in aliases
    }
    unit = coalesce(
        map_lookup("_letters", unit_by_alias), initcap("_letters"), lit(PIECE)
    )
    is_piece = unit == PIECE
    quantity = col("_quantity")
    return (
        listings.withColumn(
            "_size",
            coalesce(
                replace_placeholder("product_weight"),
                extract_first_size("title", units),
            ),
        )
        .withColumns(
            {
                "_letters": lower(extract("_size", "[A-Za-z]+")),
                "_quantity": number("_size"),
            }
        )
        .withColumns(
            {
                "product_measuring_unit": unit,
                "product_weight": coalesce(when(~is_piece, quantity), lit(0.0)),
                "product_count": coalesce(when(is_piece, quantity), lit(1.0)),
            }
        )
        .drop("_size", "_letters", "_quantity")
    )
