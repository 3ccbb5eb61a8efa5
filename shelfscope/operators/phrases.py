"""Dictionary phrase matching, implemented as an n-gram join so that it scales to any dictionary size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    get,
    isnotnull,
    length,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    struct,
)

from shelfscope.functions.text import extract_all
from shelfscope.operators.joins import detect_hot_keys, lookup_join
from shelfscope.operators.relational import earliest_per_key

_WORD_PATTERN = r"[\p{L}\p{N}_]+"


def _tokenize(text_col: str, whole: bool) -> Column:
    """Split text into single characters, keeping each word as one token if ``whole`` is set."""
    return extract_all(text_col, f"(?s){_WORD_PATTERN}|." if whole else "(?s).")


def _explode_ngrams(
    df: DataFrame,
    keys: Sequence[str],
    texts: Sequence[Column],
    ngram_sizes: Column,
    whole: bool,
) -> DataFrame:
    """Explode each text into token n-grams of the given sizes, in a ``pattern`` column."""
    tokens = col("_tokens")
    start = col("_start")
    size = col("_size")

    def is_word(position: Column) -> Column:
        return (
            coalesce(get(tokens, position).rlike(_WORD_PATTERN), lit(False))
            if whole
            else lit(False)
        )

    return (
        df.select(*keys, posexplode(array(*texts)).alias("_preference", "_text"))
        .withColumn("_tokens", _tokenize("_text", whole))
        .select(
            *keys,
            "_preference",
            tokens,
            posexplode_outer(tokens).alias("_start", "_first"),
        )
        .where(~is_word(start - 1))
        .withColumn("_size", explode(ngram_sizes))
        .where((start + size <= F.size(tokens)) & ~is_word(start + size))
        .select(
            *keys,
            "_preference",
            concat_ws("", F.slice(tokens, start + 1, size)).alias("pattern"),
        )
    )


def label_by_phrase(
    df: DataFrame,
    keys: Sequence[str],
    texts: Sequence[Column],
    phrases: DataFrame,
    output_col: str,
    *,
    whole: bool = False,
    longest: bool = True,
) -> DataFrame:
    """Add the label of the best phrase from the first of ``texts`` with a match, or null if nothing matches.

    Args:
        keys: Columns that uniquely identify a row.
        phrases: Lookup table with ``rule_id``, a literal ``pattern`` and its ``label``.
        whole: Match only at word boundaries, with no adjacent letter, digit or underscore.
        longest: Prefer the longest phrase. Otherwise, and on ties, prefer the lowest ``rule_id``.
    """
    unique_phrases = earliest_per_key(
        phrases.where(col("pattern") != ""), ["pattern"], ["rule_id"]
    )
    ngram_sizes = lit(
        sorted(
            unique_phrases.agg(
                collect_set(F.size(_tokenize("pattern", whole)))
            ).first()[0]
        )
    ).cast("array<int>")

    def generate_ngrams(source_df: DataFrame) -> DataFrame:
        return _explode_ngrams(source_df, keys, texts, ngram_sizes, whole)

    candidates = lookup_join(
        generate_ngrams(df),
        unique_phrases,
        ["pattern"],
        salt_by=keys,
        hot=detect_hot_keys(df, ["pattern"], generate_ngrams),
    )
    rank = struct("_preference", -length("pattern") if longest else lit(0), "rule_id")
    best_matches = (
        candidates.where(isnotnull("rule_id"))
        .groupBy(*keys)
        .agg(min_by("label", rank).alias(output_col))
    )
    return df.drop(output_col).join(best_matches, list(keys), "left")
