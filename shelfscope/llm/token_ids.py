"""Encode text to token ids with the ``tokenizers`` library, using a per-task cache of distinct words."""

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelfscope.llm.arrays import (
    binary_column,
    to_byte_buffers,
    lengths_to_offsets,
    concat_ranges,
)

REMEMBERED_BYTES = 24 * 1024**2
WORDS_PER_CALL = 64
# UTF-8 lead bytes of the non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def _splits_at_spaces(config: dict) -> bool:
    """Check for a plain byte-level tokenizer, where a space before a visible character starts a new pre-token."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            config["model"].get(key)
            for key in ("continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
    )


class Vocabulary:
    """The contents of a ``tokenizer.json`` and the metadata needed before a task loads the tokenizer."""

    def __init__(self, definition: str):
        self.definition = definition
        config = json.loads(definition)
        added_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        id_to_token = {
            i: token for token, i in Tokenizer.from_str(definition).get_vocab().items()
        } | added_tokens
        self.size = max(id_to_token) + 1
        self.dtype = np.dtype("<u2" if self.size <= 2**16 else "<u4")
        self.by_words = _splits_at_spaces(config)
        self.token_bytes = np.array(
            [len(id_to_token.get(i, "")) for i in range(self.size)], np.int32
        )
        self.opens_word = np.arange(256) > ord(" ")
        self.opens_word[
            [*UNICODE_SPACE_LEAD_BYTES, *(token[0] for token in added_tokens.values())]
        ] = False


class TextEncoder:
    """Encodes full texts without special tokens, truncation or padding, using a bounded word cache."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.post_processor = None
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids, self._offsets = np.empty(0, self._vocabulary.dtype), np.zeros(
            1, np.int64
        )

    def _ask(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lengths = []

        def tokenize(text: str) -> list[int]:
            token_ids = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )[0].ids
            lengths.append(len(token_ids))
            return token_ids

        token_ids = np.fromiter(
            chain.from_iterable(map(tokenize, texts)), self._vocabulary.dtype
        )
        return token_ids, lengths_to_offsets(np.array(lengths, np.int64))

    def _learn(self, words: pa.Array) -> None:
        """Tokenize new words in concatenated chunks and cache them, recovering boundaries from token byte lengths."""
        data, offsets = to_byte_buffers(words)
        starts = offsets[:-1]
        second_bytes = data.take(starts + 1, mode="clip")
        can_concat = (
            (np.diff(offsets) > 1)
            & (data[starts] == ord(" "))
            & self._vocabulary.opens_word[second_bytes]
        )
        can_concat[::WORDS_PER_CALL] = False
        chunks = binary_column(data, np.append(starts[~can_concat], len(data)))
        token_ids, _ = self._ask(chunks.view(pa.string()).to_pylist())
        ends = np.searchsorted(
            lengths_to_offsets(self._vocabulary.token_bytes[token_ids]), offsets[1:]
        )
        self._words = pa.concat_arrays([self._words, words])
        self._offsets = np.concatenate([self._offsets, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, token_ids])

    def _entries(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, tokenizing and caching any misses."""
        if self._words.nbytes > REMEMBERED_BYTES:
            self._forget()
        word_indices = pc.fill_null(
            pc.index_in(self._words, value_set=distinct_words), -1
        ).to_numpy()
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[word_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(distinct_words.take(misses))
        return cache_indices

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. A null text is treated as empty."""
        if not self._vocabulary.by_words:
            return self._ask(pc.fill_null(texts, "").to_pylist())
        data, offsets = to_byte_buffers(texts)
        space_positions = np.flatnonzero(data[:-1] == ord(" "))
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[space_positions] = self._vocabulary.opens_word.take(
            data[1:].take(space_positions)
        )
        is_word_start[offsets] = True
        starts = np.flatnonzero(is_word_start)
        words = binary_column(data, starts).dictionary_encode()
        cache_indices = self._entries(words.dictionary)
        word_indices = words.indices.to_numpy()
        token_starts = self._offsets[cache_indices]
        lengths = (self._offsets[cache_indices + 1] - token_starts).take(word_indices)
        token_ids = self._ids.take(
            concat_ranges(token_starts.take(word_indices), lengths)
        )
        return token_ids, lengths_to_offsets(lengths)[np.searchsorted(starts, offsets)]
