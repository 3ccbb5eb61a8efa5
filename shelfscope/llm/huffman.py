"""Length-limited canonical Huffman coding for streams of token ids."""

from functools import cached_property

import numpy as np

from shelfscope.llm.arrays import lengths_to_offsets, run_start_mask

MAX_CODE_BITS = 24


def limited_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` using the package-merge algorithm.

    Ids with a count of 0 get length 0 (no code). Ties are broken by id, so the result depends only on the counts.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"max_bits must be at most {MAX_CODE_BITS} and enough for {len(used_ids)} ids"
        )
    lengths = np.zeros(len(counts), np.uint8)
    if len(used_ids) < 2:
        lengths[used_ids] = 1
        return lengths
    ids_by_count = used_ids[np.argsort(counts[used_ids], kind="stable")]
    levels, weights = [], np.empty(0, np.int64)
    for _ in range(max_bits):
        weights = np.concatenate([counts[ids_by_count], weights[:-1:2] + weights[1::2]])
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        levels.append(order < len(used_ids))
    n_selected = 2 * len(used_ids) - 2
    for is_leaf in reversed(levels):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[ids_by_count[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from code lengths, with codes assigned in order of length and then id.

    Codes are bit-packed, most significant bit first, and the stream is zero-padded to whole 32-bit words. Each block
    of ``block_ids`` ids has a checkpoint (its starting bit offset), so it can be decoded independently.
    """

    def __init__(self, lengths: np.ndarray, block_ids: int):
        self.lengths = lengths.astype(np.uint8)
        self.block_ids = block_ids
        self.width = int(self.lengths.max(initial=1))
        self._ids = np.argsort(self.lengths, kind="stable")[
            np.count_nonzero(self.lengths == 0) :
        ]
        self._table_rows = 1 << (self.width - self.lengths[self._ids].astype(np.int64))
        self._top_aligned = np.zeros(len(lengths), np.uint64)
        self._top_aligned[self._ids] = lengths_to_offsets(self._table_rows)[:-1].view(
            np.uint64
        ) << (64 - self.width)

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table mapping each ``width``-bit pattern to the id whose code is its prefix."""
        return np.repeat(self._ids.astype(np.int32), self._table_rows)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Encode a non-empty array of ids and return the bitstream and its checkpoints."""
        bit_offsets = lengths_to_offsets(self.lengths.take(ids))[:-1]
        shifted_codes = self._top_aligned.take(ids) >> (bit_offsets & 31).view(
            np.uint64
        )
        # At least one code starts in every word, and the last one may overflow into the next word.
        spans = np.bitwise_or.reduceat(
            shifted_codes, np.flatnonzero(run_start_mask(bit_offsets >> 5))
        )
        words = np.zeros(len(spans) + 1, np.uint32)
        words[:-1] = spans >> 32
        words[1:] |= spans.astype(np.uint32)
        return words.astype(">u4").tobytes(), bit_offsets[:: self.block_ids].copy()

    def decode(self, stream: bytes, checkpoints: np.ndarray) -> np.ndarray:
        """Decode the blocks at the given checkpoints into one row of ids each, vectorized across blocks.

        The stream's last block may be partial, in which case its trailing values are undefined.
        """
        words = np.frombuffer(stream, ">u4").astype(np.uint64)
        spans = words[:-1] << 32 | words[1:]
        bit_offsets = checkpoints.astype(np.int64)
        ids = np.empty((self.block_ids, len(bit_offsets)), np.int32)
        for step_ids in ids:
            lookahead = (
                spans.take(bit_offsets >> 5, mode="clip")
                << (bit_offsets & 31).view(np.uint64)
                >> (64 - self.width)
            )
            self._table.take(lookahead.view(np.int64), mode="clip", out=step_ids)
            bit_offsets += self.lengths.take(step_ids)
        return ids.T
