"""Compute the distinct word shingles of a batch of texts as 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfscope.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
    mix64,
    segment_sums,
)
from shelfscope.llm.census import KeyOccurrences


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and the word count of each text."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = tokens.values.dictionary_encode()
    distinct_words = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return hashes[words.indices.to_numpy()[is_word]], segment_sums(
        is_word, tokens.offsets.to_numpy()
    )


def shingle_sets(texts: pa.Array, width: int) -> KeyOccurrences:
    """Return each text's distinct shingles of ``width`` words, sorted by hash.

    Words are split on ASCII whitespace and only ASCII letters are lowercased. A text with fewer than ``width`` words
    produces a single shingle of all its words, and a text with no words produces none.
    """
    word_hashes, n_words = _word_hashes(texts)
    counts = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    # Zero-pad each text so that short texts still fill one shingle.
    starts = lengths_to_offsets(n_words + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = word_hashes
    hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        hashes = mix64(hashes ^ padded[shift : shift + len(hashes)])
    keys = hashes[concat_ranges(starts[:-1], counts)]
    rows = segment_ids(counts)
    offsets = lengths_to_offsets(counts).tolist()
    for start, end in zip(offsets, offsets[1:]):
        keys[start:end].sort()
    distinct_mask = run_start_mask(keys, rows)
    return KeyOccurrences(keys[distinct_mask], rows[distinct_mask])
