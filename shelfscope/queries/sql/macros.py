"""Shared DuckDB SQL macros; ``$1``, ``$2`` and ``$3`` are positional argument placeholders."""

MACROS = {
    "trim": r"regexp_replace($1, '^[ \t-\r]+|[ \t-\r]+$', '', 'g')",
    "blank": r"regexp_full_match(coalesce($1, ''), '[ \t-\r]*')",
    "squeeze": "trim(regexp_replace($1, ' +', ' ', 'g'), ' ')",
    "placeholder_word": (
        r"$1 IN ('', 'nan', 'none', 'null', 'na', 'n/a', 'n\a', 'undefined', 'unknown', 'not available', 'n.a', "
        "'-', '--')"
    ),
    "placeholder": "{{ placeholder_word(lower(trim(coalesce($1, ''), ' '))) }}",
    "numeral": r"TRY_CAST(regexp_extract($1, '\d+(\.\d+)?') AS DOUBLE)",
    "is_numeral": r"regexp_full_match($1, '\d+(\.\d+)?')",
    "amount": "{{ numeral(replace($1, ',', '')) }}",
    "capitalize": "array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN string_split($1, ' ')], ' ')",
    "slug": "nullif(trim(regexp_replace(lower($1), '[^a-z0-9]+', '_', 'g'), '_'), '')",
    "untag": (
        r"regexp_replace(regexp_replace(coalesce($1, ''), "
        r"'<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>', ' ', 'gis'), '<[^>]+>', ' ', 'g')"
    ),
    "decode": (
        "array_to_string([coalesce(MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '\"', '&#39;': '''', "
        "'&nbsp;': ' '}[piece], piece) FOR piece IN regexp_extract_all($1, '&[a-z0-9#]+;|&|[^&]+')], '')"
    ),
    "clean": (
        "trim(regexp_replace(regexp_replace(replace(replace(coalesce({{ decode({{ untag($1) }}) }}, ''), "
        r"'â€“', '-'), 'â€™', ''''), '[Â\x{FFFD}\x{200B}-\x{200F}\x{202A}-\x{202E}]', '', 'g'), "
        r"'[ \t-\r\x{A0}]+', ' ', 'g'), ' ')"
    ),
    "spelled_out": "replace(regexp_replace(lower($1), '&amp;amp;|&amp;', '&', 'g'), '+', ' plus ')",
    "form": (
        "[CASE WHEN form <> ' ' AND NOT {{ placeholder_word(form) }} THEN trim(form, ' ') END FOR form IN "
        "[regexp_replace(replace({{ spelled_out(trim($1, ' ')) }}, '&', ' & '), '[^a-z0-9&'']+', ' ', 'g')]][1]"
    ),
    "name_key": (
        r"{{ squeeze(regexp_replace({{ spelled_out(coalesce($1, '')) }}, '[^a-z0-9_&''\x{600}-\x{6FF}]', ' ', 'g')) }}"
    ),
    # RE2 does not support lookarounds, so the word boundaries are captured as groups 1 and 2.
    "whole": r"'(^|[^\pL\pN_])(?:' || $1 || ')($|[^\pL\pN_])'",
    # Two passes handle matches that share a boundary; a chr(1) sentinel stops the first pass from creating new matches.
    "replace_whole": (
        r"replace(regexp_replace(regexp_replace($1, {{ whole($2) }}, '\1' || chr(1) || '\2', 'gi'), "
        r"{{ whole($2) }}, '\1' || chr(1) || '\2', 'gi'), chr(1), $3)"
    ),
    "without_sizes": r"{{ replace_whole($1 ;; '\d+ *(?:kg|g|gm|ml|l|m|cm|mm|inch|oz)' ;; ' ') }}",
    "without_packs": r"{{ replace_whole($1 ;; '(?:pack|set|bundle|box) *(?:of)? *\d+' ;; ' ') }}",
    "without_numbers": r"{{ replace_whole($1 ;; '\d+' ;; ' ') }}",
    "classification_key": (
        "coalesce(nullif({{ squeeze({{ without_numbers({{ without_packs({{ without_sizes($1) }}) }}) }}) }}, ''), $1)"
    ),
    "segment_label": "{{ capitalize({{ trim(regexp_replace($1, '[-_]+', ' ', 'g')) }}) }}",
    "or_zero": "if(NOT isnan($1), $1, 0)",
    # Unpivot all values as text. A dummy row (is_row = false) preserves the column names when the table is empty.
    "cells": (
        "FROM (SELECT COLUMNS(*)::TEXT, true AS is_row FROM $1 UNION ALL BY NAME SELECT false AS is_row) "
        "UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (is_row))))"
    ),
    "repeats": "SELECT count(*) FROM (SELECT $2 FROM $1 WHERE $2 IS NOT NULL GROUP BY ALL HAVING count(*) > 1)",
}
