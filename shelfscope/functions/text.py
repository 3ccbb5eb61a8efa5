"""Clean and normalize English and Arabic listing text."""

import re
import string
import unicodedata
from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
    when,
)

from shelfscope.functions.binding import ColumnOrName, as_column, bind, singleton

WHITE_SPACE = " \t\n\x0b\f\r"
ARABIC = r"\u0600-\u06FF"
# Listed explicitly because Java 17 matches a negated character class of three or more ranges about 30x slower.
ASCII_WORD = string.ascii_lowercase + string.digits
WORD_START = r"(?<![\p{L}\p{N}_])"
WORD_END = r"(?![\p{L}\p{N}_])"

# Placeholders that sellers use for missing values, in addition to the empty string.
PLACEHOLDERS = (
    "nan",
    "none",
    "null",
    "na",
    "n/a",
    "n\\a",
    "undefined",
    "unknown",
    "not available",
    "n.a",
    "-",
    "--",
)

# HTML entities, then UTF-8 punctuation misread as Windows-1252. The ampersand is the last entity so that text is
# decoded only once.
_TEXT_REPLACEMENTS = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&nbsp;": " ",
    "&amp;": "&",
    "â€“": "-",
    "â€™": "'",
}
_LATIN_EXTENSIONS = range(0xC0, 0x250)
_INVISIBLE_MARKS = r"Â\uFFFD\u200B-\u200F\u202A-\u202E"
_OTHER_SPACES = r"\t\n\x0B\f\r\xA0"


def any_of(phrases: Iterable[str]) -> str:
    """Build a regex alternation of the literal phrases, in the given order."""
    return "(?:" + "|".join(re.escape(phrase) for phrase in phrases) + ")"


def with_word_boundaries(pattern: str, initials: str = "") -> str:
    """Wrap a regex so that it only matches when not adjacent to a Unicode letter, digit or underscore.

    Pass a match's possible first characters as ``initials`` to skip the expensive boundary check at other positions.
    """
    lookahead = f"(?=[{initials}])" if initials else ""
    return f"{lookahead}{WORD_START}(?:{pattern}){WORD_END}"


def whole_words(words: Collection[str]) -> str:
    """Build a regex matching any of the literal words, using :func:`with_word_boundaries`."""
    return with_word_boundaries(
        any_of(words), re.escape("".join(sorted({word[0] for word in words})))
    )


def replace(text: ColumnOrName, old: str, new: str) -> Column:
    """Replace literal text."""
    return F.replace(text, lit(old), lit(new))


def trim_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace. Spark's ``trim`` only removes spaces."""
    return btrim(text, lit(WHITE_SPACE))


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null. Unlike ``nullif``, this never evaluates its argument twice."""
    return get(array_remove(singleton(text), ""), 0)


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return trim_whitespace(null_to_empty(text)) == ""


def null_if_blank(text: ColumnOrName) -> Column:
    """Replace blank text with null, leaving other values unchanged."""
    return when(~is_blank(text), as_column(text))


def is_placeholder(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or a missing-value placeholder, ignoring case and surrounding spaces."""
    return null_to_empty(text).rlike(rf"(?iu)\A *+{any_of(PLACEHOLDERS)}? *+\z")


def replace_placeholder(text: ColumnOrName, default: str | None = None) -> Column:
    """Replace placeholders with ``default``, leaving other values unchanged."""
    return when(is_placeholder(text), lit(default)).otherwise(as_column(text))


def extract(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """Extract a capture group from the first match, or null if there is no match or the group is empty."""
    return null_if_empty(regexp_extract(text, pattern, group))


def extract_all(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """Extract a capture group from every match, from left to right."""
    return regexp_extract_all(text, lit(pattern), group)


def collapse_spaces(text: ColumnOrName) -> Column:
    """Collapse consecutive spaces and trim the result."""
    return trim(regexp_replace(text, "  +", " "))


def _normalize_text(text: Column) -> Column:
    text = regexp_replace(text, r"(?is)<(script|style)\b[^>]*>.*?</\1\s*>", " ")
    text = regexp_replace(text, "<[^>]++>", " ")
    for old, new in _TEXT_REPLACEMENTS.items():
        text = replace(text, old, new)
    text = regexp_replace(text, f"[{_INVISIBLE_MARKS}]", "")
    return trim(regexp_replace(text, f"[ {_OTHER_SPACES}]+", " "))


def clean_text(text: ColumnOrName) -> Column:
    """Strip markup and invisible characters, decode HTML entities and fix mojibake. Null becomes an empty string.

    Most text is already clean, so a quick scan decides whether full normalization is needed.
    """
    initials = "".join(sorted({old[0] for old in _TEXT_REPLACEMENTS}))
    dirty_pattern = f"[<{initials}{_OTHER_SPACES}{_INVISIBLE_MARKS}]"

    def clean(col: Column) -> Column:
        return when(
            col.rlike(dirty_pattern) | col.contains("  "), _normalize_text(col)
        ).otherwise(trim(col))

    return bind(null_to_empty(text), clean)


def clean_or_null(text: ColumnOrName) -> Column:
    """Apply :func:`clean_text`, returning null if the result is empty."""
    return null_if_empty(clean_text(text))


def without_arabic(text: ColumnOrName) -> Column:
    """Remove Arabic characters. Return an empty string if no ASCII letter or digit remains."""
    stripped = collapse_spaces(regexp_replace(text, f"[{ARABIC}]+", ""))
    return regexp_replace(stripped, r"\A\P{Alnum}*+\z", "")


def strip_accents(text: ColumnOrName) -> Column:
    """Replace accented Latin letters with their ASCII base letters."""
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0]
        for letter in map(chr, _LATIN_EXTENSIONS)
    }
    ascii_mapping = {
        letter: base for letter, base in base_letters.items() if base.isascii()
    }
    return translate(text, "".join(ascii_mapping), "".join(ascii_mapping.values()))


def is_mostly_arabic(text: ColumnOrName) -> Column:
    """Check whether the Arabic character count exceeds both five and a third of the text length."""
    return bind(
        text,
        lambda x: regexp_count(x, lit(f"[{ARABIC}]")) > greatest(lit(5), length(x) / 3),
    )


def matching_form(label: ColumnOrName, *, keep_arabic: bool = False) -> Column:
    """Normalize a label to lowercase ASCII words for matching against aliases and rules.

    ``+`` becomes ``plus`` and ``&`` becomes a separate token, so ``Health&amp;Beauty`` becomes ``health & beauty``.
    Return null if the result is empty or just a placeholder word.
    """
    allowed_chars = ASCII_WORD + ARABIC if keep_arabic else ASCII_WORD
    normalized = regexp_replace(lower(trim(label)), "&(?:amp;){0,2}", " & ")
    normalized = regexp_replace(
        replace(normalized, "+", " plus "), f"[^{allowed_chars}&']+", " "
    )
    return null_if_empty(
        trim(regexp_replace(normalized, rf"\A{any_of(PLACEHOLDERS)}\z", ""))
    )


def slug(text: ColumnOrName) -> Column:
    """Convert text to lowercase ASCII words joined by underscores, or null if there are none."""
    return null_if_empty(
        btrim(regexp_replace(lower(text), f"[^{ASCII_WORD}]+", "_"), lit("_"))
    )
