"""Tests for substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfscope.llm import queries
from shelfscope.llm.arrays import to_byte_buffers
from shelfscope.llm.prefix_free import Parser, dictionary_suffix_ranks
from shelfscope.llm.suffix_dedup import mark_repeats
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    read_column_by_id,
    with_conflicting_columns,
    with_duplicates_and_nulls,
)


def brute_force_span_dedup(texts, window):
    """Yield the duplicate byte spans and the retained segments for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + window] for data in encoded for i in range(len(data) - window + 1)
    )
    for data in encoded:
        mask = bytearray(b"." * len(data))
        for i in range(len(data) - window + 1):
            if counts[data[i : i + window]] > 1:
                mask[i : i + window] = b"x" * window
        segments = [data[slice(*match.span())] for match in re.finditer(rb"\.+", mask)]
        yield [match.span() for match in re.finditer(b"x+", mask)], segments


def assert_matches_brute_force(docs_df, texts, window, **options):
    rows = mark_repeats(docs_df, window, **options).orderBy("doc_id").collect()
    for row, text, (spans, segments) in zip(
        rows, texts, brute_force_span_dedup(texts, window), strict=True
    ):
        assert list(map(tuple, row.removed)) == spans
        assert row.kept_bytes == b"".join(segments)
        assert row.kept_text == (
            text and "".join(segment.decode(errors="ignore") for segment in segments)
        )


@settings(max_examples=100, deadline=None, database=None)
@given(st.text("ab", max_size=300) | st.text(max_size=300), st.integers(4, 60))
def test_every_window_contains_a_phrase_and_phrase_suffixes_are_prefix_free(
    text, window
):
    parser, data = Parser(window), text.encode()
    parsed = parser.parse(*to_byte_buffers(pa.array([text])))
    assert all(
        ((i <= parsed.starts) & (parsed.ends <= i + window)).any()
        for i in range(len(data) - window + 1)
    )
    phrases = {data[start:end] for start, end in zip(parsed.starts, parsed.ends)}
    suffixes = sorted(
        {phrase[i:] for phrase in phrases for i in range(len(phrase) - parser.width)}
    )
    assert not any(
        next_suffix.startswith(suffix)
        for suffix, next_suffix in zip(suffixes, suffixes[1:])
    )


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.text("abc", max_size=6), min_size=1, max_size=12))
def test_dictionary_suffixes_are_ranked_lexicographically(entries):
    for length, ranks in enumerate(dictionary_suffix_ranks(pa.array(entries))):
        valid_indices = [i for i, entry in enumerate(entries) if len(entry) >= length]
        suffixes = [entries[i][len(entries[i]) - length :] for i in valid_indices]
        dense_ranks = [
            np.unique(values, return_inverse=True)[1].tolist()
            for values in (ranks[valid_indices], suffixes)
        ]
        assert dense_ranks[0] == dense_ranks[1]


def test_sample_matches_brute_force(spark, sample_dir):
    texts = read_column_by_id(sample_dir, "documents", "text")
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, segments) in zip(
            texts.items(), brute_force_span_dedup(texts.values(), 200)
        )
        for n_bytes, retained_bytes in [(len(text.encode()), b"".join(segments))]
    ]
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)


def test_handles_boundaries_overlaps_edge_cases_and_conflicting_columns(spark):
    passage, other_passage, long_text = (
        prose(n, n).replace("é", "e") for n in (100, 101, 40_000)
    )
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            f"{delimiter}{passage[:199]}{delimiter}{passage[250:450]}{delimiter}"
            for delimiter in "12"
        ),
        other_passage[:150],
        other_passage[150:300],
        other_passage[:300],
        *(
            f"{prefix}{prose(60, 5)}{suffix}"
            for prefix, suffix in (("é", "é"), ("ĩ", "è"))
        ),
        *("a" * 200, "b" * 201, "c" * 5000, "pattern " * 26),
        long_text,
        long_text[65_000:66_000] + long_text[-300:],
    ]
    docs_df = with_conflicting_columns(
        with_duplicates_and_nulls(make_documents(spark, texts)),
        "removed",
        "places",
        "kept_text",
        "start",
    )
    assert_matches_brute_force(docs_df, texts, 200)


@pytest.mark.parametrize("window", [6, 24, 200])
def test_sharding_skewed_phrases_preserves_results(spark, window):
    rng = random.Random(window)
    shared_text = "".join(rng.choices("abcdefgh", k=window - 8)) if window > 8 else ""
    texts = [
        shared_text.join(
            "".join(rng.choices("abc", k=rng.randint(0, 9))) for _ in range(2)
        )
        for _ in range(150)
    ]
    assert_matches_brute_force(
        make_documents(spark, texts), texts, window, shard_suffixes=40
    )


@pytest.mark.parametrize("texts", [[], [None, "", "short", "short"]])
def test_handles_empty_corpus_and_texts_shorter_than_window(spark, texts):
    assert_matches_brute_force(make_documents(spark, texts), texts, 200)
