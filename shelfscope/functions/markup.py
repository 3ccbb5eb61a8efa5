"""Regex-based element extraction from saved HTML and XML.

The patterns target generated shop pages: they assume lowercase tags and no nesting of elements with the same tag.
Possessive quantifiers prevent backtracking and stack overflows on long pages.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, transform, trim, when

from shelfscope.functions.binding import ColumnOrName, make_struct
from shelfscope.functions.text import any_of, clean_or_null, extract, extract_all

_QUOTED = r"""(?:"[^"]*+"|'[^']*+')"""
_REST_OF_TAG = rf"(?:[^>=]++|=\s*+{_QUOTED}?+)*+>"
_ATTRIBUTE = rf"[^\s=>]++(?:\s*+=\s*+(?>{_QUOTED}|[^\s>]*+))?+"
# Captures an attribute value without its quotes. Does not match if the closing quote is missing.
_VALUE = r"""["']?+((?<=")[^"]*+(?=")|(?<=')[^']*+(?=')|(?<!["'])[^\s>]*+)"""
# Captures the content up to the closing tag named by group 1. Does not match truncated elements.
_CONTENT = r"((?:[^<]++|<(?!/?\1[\s/>]))*+)</\1\s*+>"


def _words(value: str | Sequence[str]) -> Sequence[str]:
    return [value] if isinstance(value, str) else value


def _tag_name(tags: Sequence[str]) -> str:
    """Build a regex for ``<`` followed by one of ``tags`` (any tag if empty), capturing the name as group 1.

    Java's regex engine skips ahead to a pattern's literal prefix, but a group ends that prefix and forces it to try
    every position. A single tag is therefore matched as a literal first and then captured in a lookbehind.
    """
    if tags and len(tags) == 1:
        return f"<{re.escape(tags[0])}(?<=({re.escape(tags[0])}))"
    return f"<({any_of(tags) if tags else '[a-z][a-z0-9:-]*+'})"


def _attribute_prefix_pattern(attribute: str) -> str:
    name_pattern = rf"{re.escape(attribute)}\s*+="
    return rf"(?:\s*+(?!{name_pattern}){_ATTRIBUTE})*+\s*+{name_pattern}\s*+"


@dataclass(frozen=True)
class Selector:
    """Select elements by tag name, CSS class and the value of one attribute. Each filter is optional."""

    tag: str | tuple[str, ...] = ()
    css_class: str | tuple[str, ...] | None = None
    having: tuple[str, str] | None = None

    def _searchable(self, markup: ColumnOrName) -> ColumnOrName:
        """Replace markup that lacks the class name with an empty string, to avoid scanning every tag's attributes.

        Column expressions are returned unchanged, because this prefilter would evaluate them twice.
        """
        if not self.css_class or not isinstance(markup, str):
            return markup
        contains_class = reduce(or_, map(col(markup).contains, _words(self.css_class)))
        return when(~contains_class, "").otherwise(col(markup))

    def _start(self) -> str:
        """Build a regex for the start of the opening tag, capturing the tag name as group 1."""
        pattern = rf"{_tag_name(_words(self.tag))}(?=[\s/>])"
        if self.css_class:
            class_pattern = (
                rf"""(?:["'](?:[^"']*\s)?)?{any_of(_words(self.css_class))}[\s"'>]"""
            )
            pattern += f"(?={_attribute_prefix_pattern('class')}{class_pattern})"
        if self.having:
            name, value = self.having
            pattern += (
                rf"""(?={_attribute_prefix_pattern(name)}["']{re.escape(value)}["'])"""
            )
        return pattern

    def opening_tags(self, markup: ColumnOrName) -> Column:
        """Return the opening tag of every match."""
        return extract_all(self._searchable(markup), self._start() + _REST_OF_TAG)

    def elements(self, markup: ColumnOrName) -> Column:
        """Return every matching element, including its opening and closing tags."""
        return extract_all(
            self._searchable(markup), self._start() + _REST_OF_TAG + _CONTENT
        )

    def contents(self, markup: ColumnOrName) -> Column:
        """Return the inner markup of every match."""
        return extract_all(
            self._searchable(markup), self._start() + _REST_OF_TAG + _CONTENT, 2
        )

    def content(self, markup: ColumnOrName) -> Column:
        """Return the inner markup of the first match, or null if empty or missing."""
        return extract(
            self._searchable(markup), self._start() + _REST_OF_TAG + _CONTENT, 2
        )

    def text(self, markup: ColumnOrName) -> Column:
        """Return the cleaned text of the first match, or null if empty or missing."""
        return clean_or_null(self.content(markup))

    def attributes(self, markup: ColumnOrName, name: str) -> Column:
        """Return the raw attribute value from every match that has the attribute."""
        return extract_all(
            self._searchable(markup),
            self._start() + _attribute_prefix_pattern(name) + _VALUE,
            2,
        )

    def attribute(self, markup: ColumnOrName, name: str) -> Column:
        """Return the raw attribute value from the first match that has the attribute, or null if empty or missing."""
        return extract(
            self._searchable(markup),
            self._start() + _attribute_prefix_pattern(name) + _VALUE,
            2,
        )


def meta_tags(markup: ColumnOrName) -> Column:
    """Parse ``meta`` tags into structs of ``property``, ``name`` and ``content`` for use with :func:`meta_content`."""
    meta = Selector("meta")

    def parse_tag(tag: Column) -> Column:
        attrs = {
            key: when(tag.contains(key), trim(meta.attribute(tag, key)))
            for key in ("property", "name")
        }
        return make_struct(
            **attrs, content=clean_or_null(meta.attribute(tag, "content"))
        )

    return F.filter(
        transform(meta.opening_tags(markup), parse_tag),
        lambda tag: tag["content"].isNotNull(),
    )


def meta_content(tags: ColumnOrName, name: str) -> Column:
    """Return the first non-empty content among the :func:`meta_tags` with a matching ``property`` or ``name``."""
    return get(
        F.filter(tags, lambda tag: (tag["property"] == name) | (tag["name"] == name)), 0
    )["content"]
