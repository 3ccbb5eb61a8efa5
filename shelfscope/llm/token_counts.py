"""Exact SentencePiece BPE token counts, with merges vectorized across all pre-tokens in a batch.

A batch's distinct pre-tokens are stored in one ragged array. In each round every sequence merges its lowest-ranked
pair (the leftmost on ties), and sequences with no merges left are dropped. Their remaining symbols are the tokens.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, octet_length

from shelfscope.llm.arrays import (
    binary_column,
    to_byte_buffers,
    lengths_to_offsets,
    slice_by_bytes,
    segment_sums,
)

SPACE_MARKER = "▁"
# Sentinel that never merges. Marks the end of a sequence, an unknown character, or a pair with no merge rule.
EMPTY_SYMBOL = 0
# Each merge takes one round, so pre-tokens longer than this are processed in blocks.
BLOCK_SYMBOLS = 128
SEQUENCES_PER_BATCH = 16384
PROBE_TEXT = (
    "  Tokenizers disagree:\tﬁne ½ <s> naïve 12345 \U0001fae0\U0001fae0\r\n"
    + " " * 40
    + "unbelievably"
)


class PieceMerger:
    """BPE merge table built from piece scores. Two pieces can merge if their concatenation is in the vocabulary."""

    def __init__(self, scores: dict[str, float]):
        symbols = {piece: symbol for symbol, piece in enumerate(scores, start=1)}
        self.widths = np.array([0, *map(len, scores)])
        ranks = np.unique(-np.array(list(scores.values())), return_inverse=True)[1]
        self.priorities = np.append(len(ranks), ranks).astype(np.int64) << 32
        char_symbols = {
            ord(piece): symbol for piece, symbol in symbols.items() if len(piece) == 1
        }
        self.letters = np.zeros(max(char_symbols) + 2, np.int32)
        self.letters[list(char_symbols)] = list(char_symbols.values())
        merges, char_bigrams = {}, set()
        for piece, symbol in symbols.items():
            for split in range(1, len(piece)):
                char_bigrams.add(
                    symbols[piece[split - 1]] << 32 | symbols[piece[split]]
                )
                if piece[:split] in symbols and piece[split:] in symbols:
                    merges[symbols[piece[:split]] << 32 | symbols[piece[split:]]] = (
                        symbol
                    )
        self.pairs = pd.Index(list(merges), dtype=np.int64)
        self.results = np.array([*merges.values(), EMPTY_SYMBOL], np.int32)
        self.neighbours = pd.Index(sorted(char_bigrams), dtype=np.int64)

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.results[self.pairs.get_indexer(left.astype(np.int64) << 32 | right)]

    def _rounds(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run merge rounds on all sequences, yielding the ids and symbols of the active ones before each round."""
        symbols = np.insert(symbols, np.cumsum(lengths), EMPTY_SYMBOL)
        lengths, sequence_ids = lengths + 1, np.arange(len(lengths))
        positions = np.arange(len(symbols))
        candidates = self._merged(symbols, np.roll(symbols, -1))
        while len(sequence_ids):
            yield sequence_ids, symbols
            rank_keys = self.priorities.take(candidates)
            rank_keys += positions[: len(rank_keys)]
            best_keys = np.minimum.reduceat(rank_keys, lengths_to_offsets(lengths)[:-1])
            can_merge = best_keys < self.priorities[EMPTY_SYMBOL]
            merge_positions = best_keys[can_merge] & 0xFFFFFFFF
            symbols[merge_positions] = merged = candidates[merge_positions]
            candidates[merge_positions - 1] = self._merged(
                symbols[merge_positions - 1], merged
            )
            candidates[merge_positions] = self._merged(
                merged, symbols[merge_positions + 2]
            )
            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[merge_positions + 1] = False
            keep_indices = np.flatnonzero(keep_mask)
            symbols = symbols.take(keep_indices)
            candidates = candidates.take(keep_indices)
            lengths = lengths[can_merge] - 1
            sequence_ids = sequence_ids[can_merge]

    def _count_short(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Count the tokens in each sequence. A sequence loses one symbol in every active round except its last."""
        counts = lengths + 1
        offsets = lengths_to_offsets(lengths)
        for start in range(0, len(lengths), SEQUENCES_PER_BATCH):
            end = min(start + SEQUENCES_PER_BATCH, len(lengths))
            for sequence_ids, _ in self._rounds(
                symbols[offsets[start] : offsets[end]], lengths[start:end]
            ):
                counts[start + sequence_ids] -= 1
        return counts

    def _count_long(self, symbols: np.ndarray, block_size: int = BLOCK_SYMBOLS) -> int:
        """Count the tokens in one long sequence using overlapping blocks.

        A token list is the BPE encoding of its text if and only if every adjacent pair is the encoding of its own
        text. Each block therefore starts at a token of the previous block and must reproduce that token. If it does
        not, counting restarts with double the block size.
        """
        cache: dict[bytes, np.ndarray] = {}
        start, count, expected_token = 0, 0, None
        while True:
            block = symbols[start : start + block_size]
            if (key := block.tobytes()) not in cache:
                *_, (_, final_symbols) = self._rounds(block, np.array([len(block)]))
                cache[key] = final_symbols[:-1]
            tokens = cache[key]
            if expected_token not in (None, tokens[0]):
                return self._count_long(symbols, 2 * block_size)
            if start + block_size >= len(symbols):
                return count + len(tokens)
            if (n_accepted := 3 * len(tokens) // 4) == 0:
                return self._count_long(symbols, 2 * block_size)
            start = start + self.widths[tokens[:n_accepted]].sum()
            count = count + n_accepted
            expected_token = tokens[n_accepted]

    def _count_words(self, words: pa.Array) -> np.ndarray:
        """Count the tokens in each word, splitting it into pre-tokens at character bigrams that no piece contains."""
        data, _ = to_byte_buffers(words)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        word_offsets = lengths_to_offsets(
            pc.utf8_length(words.view(pa.string())).to_numpy()
        )
        symbols = self.letters.take(code_points, mode="clip")
        is_start = (
            self.neighbours.get_indexer(
                np.roll(symbols, 1).astype(np.int64) << 32 | symbols
            )
            < 0
        )
        is_start[word_offsets[:-1]] = True
        starts = np.flatnonzero(is_start)
        lengths = np.diff(starts, append=len(symbols))
        is_short = lengths <= BLOCK_SYMBOLS
        counts = np.empty(len(starts), np.int64)
        counts[is_short] = self._count_short(
            symbols[np.repeat(is_short, lengths)], lengths[is_short]
        )
        counts[~is_short] = [
            self._count_long(symbols[i : i + n])
            for i, n in zip(starts[~is_short], lengths[~is_short])
        ]
        is_unknown = symbols[starts] == EMPTY_SYMBOL
        # Byte fallback: one token per UTF-8 byte. The thresholds are the first code points of 1, 2, 3 and 4 bytes.
        counts[is_unknown] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], code_points[starts[is_unknown]], side="right"
        )
        return segment_sums(counts, np.searchsorted(starts, word_offsets))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text, or 0 for null."""
        prefixed_texts = [
            " " + text.replace(SPACE_MARKER, " ") if text else ""
            for text in texts.to_pylist()
        ]
        data, offsets = to_byte_buffers(pa.array(prefixed_texts, pa.string()))
        is_space = data == ord(" ")
        is_word_start = is_space & ~np.roll(is_space, 1)
        is_word_start[offsets[offsets < len(data)]] = True
        starts = np.flatnonzero(np.append(is_word_start, True))
        words = binary_column(data, starts).dictionary_encode()
        return segment_sums(
            self._count_words(words.dictionary)[words.indices.to_numpy()],
            np.searchsorted(starts, offsets),
        )


def load_merger(model_path: str) -> PieceMerger:
    """Load a SentencePiece BPE model. It must use byte fallback, never merge across words and not normalize text."""
    model = sentencepiece.SentencePieceProcessor(
        model_proto=Path(model_path).read_bytes()
    )
    piece_ids = [
        i
        for i in range(len(model))
        if not (model.IsControl(i) or model.IsUnknown(i) or model.IsByte(i))
    ]
    scores = {
        model.IdToPiece(i).replace(SPACE_MARKER, " "): model.GetScore(i)
        for i in piece_ids
    }
    if all(
        " " not in piece.lstrip(" ") and all(char in scores for char in piece)
        for piece in scores
    ):
        merger = PieceMerger(scores)
        if merger.count(pa.array([PROBE_TEXT]))[0] == len(model.encode(PROBE_TEXT)):
            return merger
    raise ValueError(
        f"{model_path} is not a BPE model over unnormalized words with byte fallback"
    )


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` to every row, without a shuffle.

    Counts cover the full ``text`` and exclude BOS and EOS tokens. A null text is treated as empty and has no tokens.
    Duplicate rows are each counted, and existing columns with these names are replaced. The model file is read once,
    on the driver.
    """
    merger = load_merger(model_path)

    @arrow_udf("bigint")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [merger.count(texts[rows]) for rows in slice_by_bytes(texts)]
            )
        )

    text = coalesce(col("text").cast("string"), lit(""))
    counts_df = docs.withColumns(
        {
            "n_bytes": octet_length(text).cast("bigint"),
            "n_tokens": count_tokens_udf(text),
        }
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)
