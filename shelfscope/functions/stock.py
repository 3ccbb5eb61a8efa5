"""Normalize sellers' availability text to standard stock statuses."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, when

from shelfscope.functions.binding import ColumnOrName, bind
from shelfscope.functions.text import trim_whitespace

IN_STOCK = "in_stock"
OUT_OF_STOCK = "out_of_stock"

# English and Arabic flag values that are parsed as true.
AFFIRMATIVES = (
    "true",
    "yes",
    "y",
    "available",
    "in stock",
    "متوفر",
    "متاح",
    "موجود",
    "عندنا",
)


def stock_status(wording: ColumnOrName) -> Column:
    """Map availability text, a vocabulary URL or a quantity to ``in_stock``, ``out_of_stock`` or ``unknown``.

    Out-of-stock terms are checked first because they can contain an in-stock term, e.g. ``unavailable``.
    """

    def classify(normalized: Column) -> Column:
        is_out_of_stock = normalized.rlike(
            r"outofstock|unavailable|notavailable|غيرمتوفر|\A(?:false|no|0+)\z"
        )
        is_in_stock = normalized.rlike(
            r"instock|available|متوفر|\A(?:true|yes|[0-9]+)\z"
        )
        return (
            when(is_out_of_stock, OUT_OF_STOCK)
            .when(is_in_stock, IN_STOCK)
            .otherwise("unknown")
        )

    return bind(regexp_replace(lower(wording), r"[\s_-]+", ""), classify)


def parse_flag(wording: ColumnOrName) -> Column:
    """Return 1 for an affirmative word, the parsed value for an unsigned integer, and 0 otherwise."""
    word = lower(trim_whitespace(wording))
    return (
        when(word.isin(*AFFIRMATIVES), 1)
        .when(word.rlike(r"\A[0-9]{1,9}\z"), word.cast("int"))
        .otherwise(0)
    )
