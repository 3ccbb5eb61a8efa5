"""Compile small lookup tables and ordered rules into column expressions to avoid joins."""

import json
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_min,
    array_position,
    coalesce,
    from_json,
    lit,
    transform,
    try_element_at,
    when,
)

from shelfscope.functions.binding import ColumnOrName, as_column
from shelfscope.functions.text import any_of, extract_all

_PHRASE = r"[a-z0-9]+(?:[ &']+[a-z0-9]+)*(?:[a-z]\?)?"
_PHRASE_LIST = re.compile(
    rf"\\b(?:({_PHRASE})|\((?:\?:)?({_PHRASE}(?:\|{_PHRASE})*)\))\\b"
)


def constant(value: Mapping | Sequence, data_type: str) -> Column:
    """Build a map or array literal that is sent to the JVM in one call instead of one per element."""
    return from_json(lit(json.dumps(value, ensure_ascii=False)), data_type)


def sql_text(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_list(values: Iterable[str]) -> str:
    """Format strings as a parenthesized list of SQL literals."""
    return f"({', '.join(map(sql_text, values))})"


def map_lookup(key: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Look up ``key`` in ``mapping``, returning null if it is missing."""
    return try_element_at(
        constant(dict(mapping), "map<string, string>"), as_column(key)
    )


def _build_phrase_pattern(phrases: Iterable[str]) -> str:
    """Build a regex for the first matching phrase, grouped by first character so fewer alternatives are tried."""
    suffixes = defaultdict(list)
    for phrase in phrases:
        suffixes[phrase[:1]].append(phrase[1:])
    return "|".join(
        re.escape(prefix) + any_of(suffixes[prefix])
        for prefix in sorted(suffixes, reverse=True)
    )


def _first_matching_phrase_label(
    text: ColumnOrName, labels: Mapping[str, str]
) -> Column:
    """Return the label of the first phrase, in ``labels`` order, that matches on word boundaries, or null.

    The text is scanned once regardless of the number of phrases. A lookahead finds the highest-priority phrase at each
    position, so overlapping matches are not missed.
    """
    matches = extract_all(text, rf"\b(?=({_build_phrase_pattern(labels)})\b)", 1)
    phrases = constant(list(labels), "array<string>")
    best_rank = array_min(
        transform(matches, lambda phrase: array_position(phrases, phrase))
    )
    return try_element_at(
        constant(list(labels.values()), "array<string>"), best_rank.cast("int")
    )


def _extract_literal_phrases(pattern: str) -> list[str]:
    r"""Expand a regex such as ``\b(cat food|pets?)\b`` into literal phrases. Return an empty list for other forms."""
    match = _PHRASE_LIST.fullmatch(pattern)
    alternatives = (match[1] or match[2]).split("|") if match else []
    return [
        phrase
        for alt in alternatives
        for phrase in ((alt[:-1], alt[:-2]) if alt.endswith("?") else (alt,))
    ]


def first_matching_rule(text: ColumnOrName, rules: Iterable[tuple[str, str]]) -> Column:
    """Return the label of the first ``(regex, label)`` rule that matches anywhere in the text, or null.

    Most rules are lists of literal phrases. Consecutive rules of that form are combined into a single scan of the text.
    """
    text = as_column(text)
    candidates = []
    for is_literal, rule_group in groupby(
        rules, key=lambda rule: bool(_extract_literal_phrases(rule[0]))
    ):
        if is_literal:
            labels = {}
            for pattern, label in rule_group:
                labels |= {
                    phrase: label
                    for phrase in _extract_literal_phrases(pattern)
                    if phrase not in labels
                }
            candidates.append(_first_matching_phrase_label(text, labels))
        else:
            candidates += [
                when(text.rlike(pattern), label) for pattern, label in rule_group
            ]
    return coalesce(*candidates, lit(None).cast("string"))
