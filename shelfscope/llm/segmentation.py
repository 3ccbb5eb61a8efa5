"""Unigram word segmentation for strings without spaces, such as hostnames."""

import re
from collections.abc import Iterable, Mapping
from itertools import accumulate
from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    length,
    lit,
    lower,
    regexp_extract_all,
)

from shelfscope.llm.scratch import Scratch

MAX_WORD_LETTERS = 24
# Per-letter penalty (negative log probability) for out-of-vocabulary words.
UNKNOWN_LETTER_COST = log(26)
# Minimum relative frequency of caller-supplied words.
LISTED_WORD_SHARE = 1e-5


class Segmenter:
    """Finds the most likely word segmentation with the Viterbi algorithm, given word frequencies."""

    def __init__(self, counts: Mapping[str, float]):
        self._surprise = log(sum(counts.values()) + 2)
        self._costs = {
            word: self._surprise - log(count) for word, count in counts.items()
        }

    def _cost(self, word: str) -> float:
        return self._costs.get(word) or self._surprise + UNKNOWN_LETTER_COST * len(word)

    def _split_letters(self, letters: str) -> list[str]:
        best = [(0.0, 0)]
        for end in range(1, len(letters) + 1):
            starts = range(max(0, end - MAX_WORD_LETTERS), end)
            best.append(
                min(
                    (best[start][0] + self._cost(letters[start:end]), start)
                    for start in starts
                )
            )
        words, end = [], len(letters)
        while end:
            words.append(letters[best[end][1] : end])
            end = best[end][1]
        return words[::-1]

    def split(self, text: str) -> list[str]:
        """Split ``text`` into lowercase words. Non-letter characters act as delimiters and are dropped."""
        return [
            word
            for letters in re.findall(r"[^\W\d_]+", text.lower())
            for word in self._split_letters(letters)
        ]


def _most_frequent_words(counts_df: DataFrame, max_words: int) -> dict[str, int]:
    """Collect at most ``max_words`` top words, never splitting a tie. The cutoff is applied before collecting."""
    histogram = (
        counts_df.groupBy("count")
        .agg(F.count("*"))
        .orderBy(desc("count"))
        .take(max_words + 1)
    )
    running_totals = accumulate(n_words for _, n_words in histogram)
    cutoff = next(
        (
            count
            for (count, _), total in zip(histogram, running_totals)
            if total > max_words
        ),
        0,
    )
    return dict(counts_df.where(col("count") > cutoff).collect())


def fit_segmenter(
    texts: DataFrame, extra_words: Iterable[str] = (), max_words: int = 100_000
) -> Segmenter:
    """Fit a segmenter on all of ``texts.text``. Its vocabulary is the most frequent words plus ``extra_words``."""
    words_df = texts.select(
        explode(regexp_extract_all(lower("text"), lit(r"[a-z\p{L}]+"), 0)).alias("word")
    )
    counts_df = (
        words_df.where(length("word") <= MAX_WORD_LETTERS).groupBy("word").count()
    )
    with Scratch(texts.sparkSession) as scratch:
        counts = _most_frequent_words(scratch.store(counts_df), max_words)
    min_count = max(1.0, LISTED_WORD_SHARE * sum(counts.values()))
    return Segmenter(
        counts | {word: max(counts.get(word, 0), min_count) for word in extra_words}
    )
