"""Read and write a tokenized corpus as Huffman-coded files with independently decodable blocks.

A dataset is a directory of two Parquet tables, so Spark can commit it on any file system and retries leave no partial
output:

``code``
    A single row with the code ``lengths`` by token id and ``block_ids``, which together define a
    :class:`~shelfscope.llm.huffman.HuffmanCode`. It is written last and acts as the completion marker.
``segments``
    One row per group of consecutive documents: ``start`` (global token offset), ``doc_ids``, ``n_tokens`` per
    document, the encoded ``stream`` of their token ids and its bit-offset ``checkpoints``. Files, and the rows within
    them, are in ascending ``doc_id`` order.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, expr, inline, lit

from shelfscope.llm.arrays import (
    binary_column,
    to_byte_buffers,
    list_column,
    lengths_to_offsets,
    split_batches,
)
from shelfscope.llm.corpus import Corpus
from shelfscope.llm.huffman import HuffmanCode, limited_code_lengths
from shelfscope.llm.scratch import SMALL_ROW_GROUPS, Scratch
from shelfscope.llm.token_ids import TextEncoder, Vocabulary
from shelfscope.operators.joins import lookup_join
from shelfscope.operators.numbering import running_offsets

TASK_BYTES = 80 * 1024**2
IDS_PER_FILE = 32 * 1024**2
INDEX_SCHEMA = "doc_ids array<bigint>, n_tokens array<bigint>"
RAW_SEGMENT_SCHEMA = f"first_doc bigint, size bigint, {INDEX_SCHEMA}, ids binary, used array<bigint>, counts array<bigint>"
ENCODED_SEGMENT_SCHEMA = (
    f"start bigint, {INDEX_SCHEMA}, checkpoints array<bigint>, stream binary"
)
CODEBOOK_SCHEMA = "lengths binary, block_ids int"


def _single_row_list(values: np.ndarray) -> pa.Array:
    return list_column(values, np.array([0, len(values)]))


def _build_raw_segments(
    corpus: Corpus, vocabulary: Vocabulary, end_id: int
) -> DataFrame:
    """Tokenize the corpus into segments of consecutive documents, with raw token ids and token frequencies."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(vocabulary)
        for batch in split_batches(batches):
            token_ids, offsets = encoder.encode(batch["text"])
            token_ids = np.insert(token_ids, offsets[1:], end_id)
            doc_ids = batch["doc_id"].to_numpy()
            counts = np.bincount(token_ids)
            yield pa.record_batch(
                {
                    "first_doc": doc_ids[:1],
                    "size": [len(token_ids)],
                    "doc_ids": _single_row_list(doc_ids),
                    "n_tokens": _single_row_list(np.diff(offsets) + 1),
                    "ids": [token_ids.tobytes()],
                    "used": _single_row_list(np.flatnonzero(counts)),
                    "counts": _single_row_list(counts[counts > 0]),
                }
            )

    sorted_df = corpus.texts.repartitionByRange(
        corpus.shares(TASK_BYTES), "doc_id"
    ).sortWithinPartitions("doc_id")
    return sorted_df.mapInArrow(tokenize, RAW_SEGMENT_SCHEMA)


def _global_counts(segments_df: DataFrame, vocab_size: int) -> np.ndarray:
    """Return the corpus-wide frequency of each token id. Collects at most one row per vocabulary entry."""
    totals = (
        segments_df.select(inline(arrays_zip("used", "counts")))
        .groupBy("used")
        .sum("counts")
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 0,
    max_bits: int = 18,
    block_ids: int = 512,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id`` to each document and write the dataset to a new directory.

    A null text is treated as empty and produces only ``end_id``. Null and duplicate document ids are handled by
    :meth:`Corpus.of`. Other columns are ignored, and empty input produces a dataset with no segments.

    Args:
        tokenizer_path: Path to a ``tokenizer.json``, read once on the driver.
        max_bits: Maximum code length. The decoder's lookup table has ``2**max_bits`` entries.
        block_ids: Number of token ids between checkpoints.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary(Path(tokenizer_path).read_text(encoding="utf-8"))
    if not 0 <= end_id < vocabulary.size:
        raise ValueError(f"end_id {end_id} is not in the vocabulary")
    with Scratch(spark) as scratch:
        raw_df = scratch.store(_build_raw_segments(Corpus.of(docs), vocabulary, end_id))
        counts = _global_counts(raw_df, vocabulary.size)
        id_dtype = vocabulary.dtype
        codebook = HuffmanCode(limited_code_lengths(counts, max_bits), block_ids)

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for segment in (
                batch.slice(row, 1) for batch in batches for row in range(len(batch))
            ):
                stream, checkpoints = codebook.encode(
                    to_byte_buffers(segment["ids"])[0].view(id_dtype)
                )
                index = segment.drop_columns("ids").append_column(
                    "checkpoints", _single_row_list(checkpoints)
                )
                yield index.append_column("stream", pa.array([stream]))

        offsets_df = running_offsets(raw_df, "first_doc", "size").withColumnRenamed(
            "offset", "start"
        )
        joined_df = lookup_join(raw_df, offsets_df, ["first_doc"]).select(
            "start", "doc_ids", "n_tokens", "ids"
        )
        n_files = int(counts.sum()) // IDS_PER_FILE + 1
        file_id = expr(f"int(start div {IDS_PER_FILE})")
        segments_df = (
            joined_df.mapInArrow(encode, ENCODED_SEGMENT_SCHEMA)
            .repartitionById(n_files, file_id)
            .sortWithinPartitions("start")
        )
        segments_df.write.options(**SMALL_ROW_GROUPS).parquet(
            f"{path}/segments", compression="none"
        )
    codebook_df = spark.range(1, numPartitions=1).select(
        lit(codebook.lengths.tobytes()), lit(block_ids)
    )
    codebook_df.toDF("lengths", "block_ids").write.parquet(f"{path}/code")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode a dataset to ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed little-endian 32-bit integers)."""
    lengths, block_ids = (
        spark.read.schema(CODEBOOK_SCHEMA).parquet(f"{path}/code").first()
    )
    codebook = HuffmanCode(np.frombuffer(lengths, np.uint8), block_ids)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, n_tokens, checkpoints, stream in zip(*batch.columns):
                offsets = lengths_to_offsets(n_tokens.values.to_numpy())
                token_ids = codebook.decode(
                    stream.as_buffer(), checkpoints.values.to_numpy()
                ).astype("<u4", order="C")
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.values,
                        "start": start.as_py() + offsets[:-1],
                        "n_tokens": n_tokens.values,
                        "ids": binary_column(token_ids.ravel(), offsets),
                    }
                )

    segments_df = spark.read.schema(ENCODED_SEGMENT_SCHEMA).parquet(f"{path}/segments")
    return segments_df.mapInArrow(
        decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
