"""Tests for Huffman codes against a brute-force reference, and for token file round trips."""

import zlib
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfscope.llm import queries, token_files, token_ids
from shelfscope.llm.corpus import tokenizer_file
from shelfscope.llm.huffman import HuffmanCode, limited_code_lengths
from shelfscope.llm.token_files import read_token_files, write_token_files
from shelfscope.llm.token_ids import TextEncoder, Vocabulary
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    read_column_by_id,
    with_conflicting_columns,
    with_duplicates_and_nulls,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u3000",
    "\x1c",
    "'s",
    "'",
    "a",
    "é",
    "1",
    "!",
    "<",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[queries.BYTE_TOKENIZER, "word_bpe_49k.json"])
def encoder_and_library(request):
    tokenizer_json = Path(tokenizer_file(request.param)).read_text(encoding="utf-8")
    return TextEncoder(Vocabulary(tokenizer_json)), Tokenizer.from_str(tokenizer_json)


def expected_rows(texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.BYTE_TOKENIZER))
    start = 0
    for doc_id, text in sorted(texts.items()):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        yield doc_id, start, len(ids), ids.tobytes()
        start += len(ids)


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.integers(1, 200), min_size=2, max_size=6), st.integers(3, 4))
def test_length_limited_code_is_optimal(counts, max_bits):
    lengths = limited_code_lengths(np.array(counts), max_bits).astype(int)
    valid_lengths = [
        candidate
        for candidate in product(range(1, max_bits + 1), repeat=len(counts))
        if sum(0.5**n for n in candidate) <= 1
    ]
    assert tuple(lengths) in valid_lengths
    assert lengths @ counts == (np.array(valid_lengths) @ counts).min()


def test_codes_are_canonical():
    stream, _ = HuffmanCode(np.array([2, 1, 0, 3, 3]), 4).encode(np.array([1, 0, 3, 4]))
    assert f"{int.from_bytes(stream[:2]):016b}" == "0" + "10" + "110" + "111" + "0" * 7


def test_blocks_decode_independently():
    counts = 2 ** np.arange(40)
    code = HuffmanCode(limited_code_lengths(counts, 9), 16)
    ids = np.random.default_rng(0).integers(40, size=1000)
    stream, checkpoints = code.encode(ids)
    assert code.lengths.max() == 9
    assert (
        code.decode(stream, checkpoints[[7]]).ravel().tolist()
        == ids[7 * 16 : 8 * 16].tolist()
    )
    assert code.decode(stream, checkpoints).ravel()[:1000].tolist() == ids.tolist()


def test_rejects_insufficient_max_bits():
    with pytest.raises(ValueError, match="enough for 5 ids"):
        limited_code_lengths(np.ones(5, int), 2)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoder_and_library, texts):
    encoder, tokenizer = encoder_and_library
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_word_cache_eviction_preserves_token_ids(encoder_and_library, monkeypatch):
    monkeypatch.setattr(token_ids, "REMEMBERED_BYTES", 100)
    encoder, tokenizer = encoder_and_library
    for text in (prose(50, 1), prose(80, 1)):
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_sample_round_trips(spark, sample_dir):
    expected = expected_rows(read_column_by_id(sample_dir, "documents", "text"))
    assert_same_rows(
        queries.token_file_index(spark, sample_dir),
        [(*row[:3], zlib.crc32(row[3])) for row in expected],
    )


def test_edge_case_rows_round_trip_across_multiple_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "TASK_BYTES", 40_000)
    monkeypatch.setattr(token_files, "IDS_PER_FILE", 30_000)
    texts = [*EDGE_CASE_TEXTS, prose(30_000, 1), *EDGE_CASE_TEXTS]
    docs_df = with_conflicting_columns(
        with_duplicates_and_nulls(make_documents(spark, texts)), "ids", "start", "row"
    )
    write_token_files(
        docs_df, str(tmp_path), tokenizer_file(queries.BYTE_TOKENIZER), block_ids=64
    )
    assert_same_rows(
        read_token_files(spark, str(tmp_path)), expected_rows(dict(enumerate(texts)))
    )
    segments = pq.read_table(tmp_path / "segments").to_pydict()
    assert len(segments["start"]) > 2 and sum(segments["doc_ids"], []) == list(
        range(len(texts))
    )
    assert sum(map(len, segments["stream"])) < 1.5 * sum(map(sum, segments["n_tokens"]))


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_text_round_trips(spark, tmp_path, texts):
    write_token_files(
        make_documents(spark, texts),
        str(tmp_path),
        tokenizer_file(queries.BYTE_TOKENIZER),
    )
    assert_same_rows(
        read_token_files(spark, str(tmp_path)), expected_rows(dict(enumerate(texts)))
    )
