"""Tests for token counts, using the SentencePiece library as the reference."""

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfscope.llm import queries
from shelfscope.llm.corpus import tokenizer_file
from shelfscope.llm.token_counts import PieceMerger, count_tokens, load_merger
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    read_column_by_id,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model_path():
    return tokenizer_file(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def merger(model_path):
    return load_merger(model_path)


def expected_rows(tokenizer, texts):
    counts = {
        doc_id: len(tokenizer.encode(text or "")) for doc_id, text in texts.items()
    }
    return [
        (doc_id, len((texts[doc_id] or "").encode()), n, n > 4096)
        for doc_id, n in counts.items()
    ]


def test_sample_counts_match_sentencepiece(spark, sample_dir, library):
    texts = read_column_by_id(sample_dir, "documents", "text")
    assert_same_rows(
        queries.token_counts(spark, sample_dir), expected_rows(library, texts)
    )


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.text() | st.text("ab ▁\n=-.", max_size=400), min_size=1, max_size=5))
def test_arbitrary_text_counts_match_sentencepiece(merger, library, texts):
    assert merger.count(pa.array(texts)).tolist() == [
        len(ids) for ids in library.encode(texts)
    ]


def test_long_pre_token_counts_match_sentencepiece(merger, library):
    texts = [
        "a" * 200_001,
        " " * 100_003,
        "x" + "=" * 9999,
        "ab" * 5000,
        prose(3000, 1).replace(" ", ""),
    ]
    assert merger.count(pa.array(texts)).tolist() == [
        len(ids) for ids in library.encode(texts)
    ]


def test_blocks_grow_when_pre_token_suffix_affects_prefix_merges():
    chars = [chr(0x4E00 + i) for i in range(301)]
    pair_scores = {
        left + right: float(i) for i, (left, right) in enumerate(zip(chars, chars[1:]))
    }
    # Merges run right to left, and only the resulting pairs can merge into the last vocabulary piece.
    merger = PieceMerger(
        dict.fromkeys([" ", *chars], -9.0) | pair_scores | {"".join(chars[1:5]): -1.0}
    )
    assert merger.count(pa.array(["".join(chars)])).tolist() == [1 + 1 + 150 - 1]


def test_handles_edge_cases_duplicates_and_conflicting_columns(
    spark, model_path, library
):
    texts = [*EDGE_CASE_TEXTS, prose(20_000, 2)]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts), "n_tokens", "n_bytes", "over_limit"
    )
    counts_df = count_tokens(docs_df.union(docs_df), model_path).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit"
    )
    assert_same_rows(counts_df, 2 * expected_rows(library, dict(enumerate(texts))))
    assert count_tokens(make_documents(spark, []), model_path).collect() == []
