"""Tests for quality rules against a pure Python reference implementation and quality labels."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from shelfscope.llm import queries
from shelfscope.llm.quality_rules import (
    RuleSettings,
    apply_quality_rules,
    jensen_shannon,
    profile_documents,
)
from tests.helpers import assert_same_rows, index_by_key, evaluate_expression
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    has_python_operator,
    read_column_by_id,
    make_file_backed_df,
    with_conflicting_columns,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def expected_base_counts(doc_id, text):
    words = WORD_PATTERN.findall(text or "")
    lines = list(filter(WORD_PATTERN.search, (text or "").split("\n")))
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


@pytest.fixture(scope="module")
def verdicts(spark, sample_dir):
    return queries.quality_rule_verdicts(spark, sample_dir).collect()


def test_sample_counts_match_reference(verdicts, sample_dir):
    texts = read_column_by_id(sample_dir, "documents", "text")
    assert_same_rows(
        [row[: len(BASE_COLUMNS)] for row in verdicts],
        [expected_base_counts(*item) for item in texts.items()],
    )
    assert not any(row.kept and row.base_failed for row in verdicts)


def test_divergence_filter_separates_high_and_low_quality_documents(
    verdicts, sample_dir
):
    labels = read_column_by_id(sample_dir, "labels", "quality")
    langs = read_column_by_id(sample_dir, "documents", "lang")
    base_passed_rows = [row for row in verdicts if not row.base_failed]
    assert (
        np.mean([row.kept for row in base_passed_rows if labels.get(row.doc_id) == 1])
        >= 0.99
    )
    assert (
        np.mean([row.kept for row in base_passed_rows if labels.get(row.doc_id) == 0])
        <= 0.05
    )
    assert (
        np.mean(
            [
                row.nearest_lang == langs[row.doc_id]
                for row in base_passed_rows
                if row.kept and row.n_words > 50
            ]
        )
        > 0.95
    )


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark):
    ngram = "a b c d e"
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 5,
        "x " * 6,
        "a\n \na\n\n \na\r\na\n",
        "<#*$%&|> \u2028 \x85\n\x85\n\x85",
    ]
    texts += [prose(30_000, 1)]
    texts += [f"{ngram} {prose(n, 2)} {ngram}" for n in (39, 40)] + [
        f"{ngram} f {prose(20_000, 3)} {ngram} f {ngram}"
    ]
    rows = [
        (n or None, text, None if n % 2 else "en", None, None)
        for n, text in enumerate(texts)
    ]
    docs_df = with_conflicting_columns(
        make_file_backed_df(spark, "documents", 2 * rows),
        "words",
        "kept",
        "n_words",
        "spaced",
        "nearest",
    )
    assert_same_rows(
        apply_quality_rules(docs_df).select(*BASE_COLUMNS),
        [expected_base_counts(*row[:2]) for row in 2 * rows],
    )
    assert apply_quality_rules(make_documents(spark, [])).collect() == []


def test_length_guards_exempt_short_texts(spark):
    clean_texts = [
        " the ".join(prose(2, 100 * seed + n) for n in range(60)) for seed in range(12)
    ]
    no_common_words = prose(200, 1)
    uppercase_text = clean_texts[0].upper()
    texts = [
        *clean_texts,
        no_common_words,
        prose(12, 1),
        uppercase_text,
        "A B C D E F G H I J",
    ]
    is_retained = index_by_key(
        apply_quality_rules(make_documents(spark, texts)), "doc_id", "kept"
    )
    assert [is_retained[doc_id] for doc_id in range(len(texts))] == [True] * 12 + [
        False,
        True,
        False,
        True,
    ]


def test_jensen_shannon_distance(spark):
    histograms = [[10**8, 10**8, 0], [0, 0, 5], [7, 0, 0], [0, 0, 0]]
    distances = evaluate_expression(
        spark,
        jensen_shannon(col("value"), lit([0.5, 0.5, 0.0])),
        histograms,
        "array<int>",
    )
    assert distances == [0, 1, pytest.approx(0.557923), None]


def test_profiling_uses_no_python_udfs(spark):
    assert not has_python_operator(
        profile_documents(make_documents(spark, ["a"]), ["a"], RuleSettings())
    )
