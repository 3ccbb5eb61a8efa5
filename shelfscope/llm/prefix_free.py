"""Prefix-free parsing and suffix sorting based on the parse (Boucher et al., 2019).

A trigger is a fixed-width string selected by its own rolling hashes. Each phrase spans from one trigger through the
next, so no phrase suffix longer than a trigger is a prefix of another. Corpus suffixes can therefore be ordered by
their first phrase suffix in the dictionary, with ties broken by the parse suffix that follows.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from shelfscope.llm.arrays import (
    to_byte_buffers,
    lengths_to_offsets,
    run_start_mask,
    mix64,
)

MAX_TRIGGER_GAP = 64
HASH_BASE = 0x9E3779B1
BYTES_IN_CACHE = 64 * 1024


class Parse(NamedTuple):
    """The complete phrases in a batch of texts, in order. Positions are relative to the start of the batch."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


class Parser:
    """Splits texts into phrases so that every window of ``window`` bytes contains a complete phrase.

    A string is a trigger if its minimum rolling hash is at the first or last position. Unlike a ``hash % p == 0``
    test, this bounds the gap between triggers for any input.
    """

    def __init__(self, window: int):
        if window < 4:
            raise ValueError("repeats must be at least 4 bytes long")
        self.gram = 8 if window >= 32 else 2
        self.gap = min(MAX_TRIGGER_GAP, (window - self.gram + 1) // 3)
        self.width = self.gap + self.gram
        self._byte_hashes = mix64(np.arange(256)).astype(np.uint32)

    def _rolling_hashes(self, data: np.ndarray) -> np.ndarray:
        """Compute the Karp-Rabin hash of the ``gram`` bytes at each position."""
        hashes, length = self._byte_hashes.take(data), 1
        while length < self.gram:
            hashes = (
                hashes[:-length] * np.uint32(pow(HASH_BASE, length, 2**32))
                + hashes[length:]
            )
            length *= 2
        return hashes

    def _triggers(self, hashes: np.ndarray) -> np.ndarray:
        rolling_min, span = hashes, 1
        while span <= self.gap:
            step = min(span, self.gap + 1 - span)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            span = span + step
        return np.flatnonzero(
            (rolling_min == hashes[: len(rolling_min)])
            | (rolling_min == hashes[self.gap :])
        )

    def parse(self, data: np.ndarray, offsets: np.ndarray) -> Parse:
        """Split the texts into phrases. Identical phrases have the same hash."""
        trigger_blocks = [np.empty(0, np.int64)]
        trigger_sums = [np.empty(0, np.int64)]
        carry = np.zeros(1, np.int64)
        for block_start in range(0, len(data) - self.width + 1, BYTES_IN_CACHE):
            hashes = self._rolling_hashes(
                data[block_start : block_start + BYTES_IN_CACHE + self.width - 1]
            )
            triggers = self._triggers(hashes)
            prefix_sums = lengths_to_offsets((hashes ^ hashes >> 15)[:BYTES_IN_CACHE])
            trigger_blocks.append(block_start + triggers)
            trigger_sums.append(carry + prefix_sums[triggers])
            carry += prefix_sums[-1]
        triggers = np.concatenate(trigger_blocks)
        trigger_sums = np.concatenate(trigger_sums)
        rows = np.searchsorted(offsets, triggers[:-1], side="right") - 1
        complete = np.flatnonzero(triggers[1:] + self.width <= offsets[rows + 1])
        starts = triggers[complete]
        ends = triggers[complete + 1] + self.width
        hashes = mix64(trigger_sums[complete + 1] - trigger_sums[complete])
        # The hash so far covers n-grams starting before the closing trigger. Mix in that trigger eight bytes at a time.
        words = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=1)
        for offset_from_end in range(8, self.width + 1, 8):
            hashes = mix64(hashes ^ words[ends - offset_from_end])
        return Parse(rows[complete], starts, ends, hashes)


def _lcp_array(strings: pa.ChunkedArray) -> np.ndarray:
    """Return the longest common prefix (LCP) length, in bytes, of each string and its predecessor."""
    data, offsets = to_byte_buffers(strings)
    lengths = np.diff(offsets)
    width = int(lengths.max()) + 1
    rows = sliding_window_view(np.pad(data, (0, width)), width)[offsets[:-1]]
    mismatches = rows[1:] != rows[:-1]
    mismatches[np.arange(len(mismatches)), np.minimum(lengths[1:], lengths[:-1])] = True
    return np.append(0, mismatches.argmax(axis=1))


def parse_suffix_array(suffixes: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Sort the parse suffixes and return them with their LCP array, in bytes.

    Each suffix has the id of its first ``phrase``, that phrase's length ``phrase_bytes``, and a ``tail`` of subsequent
    phrases truncated to the window. Phrases are prefix-free, so comparing tails compares those phrases in order.
    """
    sorted_suffixes = suffixes.sort_by([("phrase", "ascending"), ("tail", "ascending")])
    is_new_phrase = run_start_mask(
        pc.dictionary_encode(
            sorted_suffixes["phrase"].combine_chunks()
        ).indices.to_numpy()
    )
    return sorted_suffixes, np.where(
        is_new_phrase,
        0,
        sorted_suffixes["phrase_bytes"].to_numpy()
        + _lcp_array(sorted_suffixes["tail"]),
    )


def dictionary_suffix_ranks(dictionary: pa.Array) -> Iterator[np.ndarray]:
    """Yield the rank of every dictionary entry's suffix for each suffix length, starting from 0.

    Each length's order is induced from the previous one by a stable sort on the preceding byte. Equal suffixes share a
    rank. The rank is undefined for entries shorter than the current length.
    """
    data, offsets = to_byte_buffers(dictionary)
    ends, lengths = offsets[1:], np.diff(offsets)
    order = np.arange(len(dictionary))
    ranks = np.zeros(len(dictionary), np.int64)
    yield ranks
    for length in range(1, int(lengths.max()) + 1):
        order = order[lengths[order] >= length]
        first_bytes = data[ends[order] - length]
        sort_indices = np.argsort(first_bytes, kind="stable")
        order = order[sort_indices]
        ranks[order] = np.cumsum(
            run_start_mask(first_bytes[sort_indices], ranks[order])
        )
        yield ranks


def corpus_suffix_order(
    sorted_suffixes: pa.Table, lcp: np.ndarray, window: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Derive the corpus suffix order from :func:`parse_suffix_array` and the dictionary's suffix ranks.

    Each parse suffix includes the ``head`` of the preceding phrase, up to their shared trigger. For each ``lead``,
    yields the lead, the row indices sorted by the suffix starting that many bytes before the trigger, and a mask
    marking the start of each run of identical windows. Identical windows have the same lead, so no match is missed.
    """
    encoded_heads = pc.dictionary_encode(sorted_suffixes["head"].combine_chunks())
    head_indices = encoded_heads.indices.to_numpy()
    max_lead = pc.binary_length(sorted_suffixes["head"]).to_numpy()
    min_lead = (
        window
        - sorted_suffixes["phrase_bytes"].to_numpy()
        - pc.binary_length(sorted_suffixes["tail"]).to_numpy()
    )
    for lead, ranks in enumerate(dictionary_suffix_ranks(encoded_heads.dictionary)):
        parse_ranks = np.flatnonzero((min_lead <= lead) & (lead <= max_lead))
        sort_keys = np.sort(ranks[head_indices[parse_ranks]] << 32 | parse_ranks)
        rows = sort_keys & 0xFFFFFFFF
        lcp_intervals = np.cumsum(lcp < window - lead, dtype=np.int32)
        yield lead, rows, run_start_mask(sort_keys >> 32, lcp_intervals[rows])
