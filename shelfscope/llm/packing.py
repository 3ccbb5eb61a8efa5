"""Best-fit bin packing of documents into training sequences, keeping related documents apart.

A sequence (bin) never contains two pieces from the same source or duplicate cluster. Open bins are sorted by remaining
capacity and track their sources and clusters in two bitmaps. Each piece is assigned to the first bin with enough
capacity and no bitmap conflict, which is the tightest compatible fit.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelfscope.llm.scratch import store_result
from shelfscope.llm.token_counts import count_tokens


def best_fit(
    lengths: Sequence[int],
    sources: Sequence[int],
    clusters: Sequence[int],
    capacity: int,
) -> Iterator[tuple[int, int]]:
    """Assign pieces to bins in input order, yielding each piece's bin index and offset within the bin.

    Sources and clusters are one-hot bitmaps, or 0 for a piece that never conflicts.
    """
    open_bins: list[tuple[int, int, int, int]] = []
    n_bins = 0
    for length, source, cluster in zip(lengths, sources, clusters):
        for i in range(bisect_left(open_bins, (length,)), len(open_bins)):
            remaining, bin_index, source_mask, cluster_mask = open_bins[i]
            if not (source_mask & source or cluster_mask & cluster):
                del open_bins[i]
                break
        else:
            remaining = capacity
            bin_index = n_bins
            source_mask = 0
            cluster_mask = 0
            n_bins += 1
        yield bin_index, capacity - remaining
        if remaining > length:
            insort(
                open_bins,
                (
                    remaining - length,
                    bin_index,
                    source_mask | source,
                    cluster_mask | cluster,
                ),
            )


def _one_hot_bitmaps(values: pa.ChunkedArray) -> list[int]:
    indices = pc.dictionary_encode(values.combine_chunks()).indices.to_pylist()
    return [0 if index is None else 1 << index for index in indices]


def _split_documents(sizes: DataFrame, capacity: int) -> DataFrame:
    """Deduplicate by ``doc_id``, then split each document into pieces of ``capacity`` tokens plus any remainder."""
    size = greatest(col("n_tokens").cast("bigint"), lit(0)).alias("size")
    valid_docs = sizes.where(col("doc_id").isNotNull())
    deduplicated = valid_docs.groupBy("doc_id").agg(
        F.max(struct(size, "source", "cluster_id")).alias("doc")
    )
    starts = sequence(lit(0), greatest(col("doc.size") - 1, lit(0)), lit(capacity))
    pieces = deduplicated.select(
        "doc_id", "doc", posexplode(starts).alias("piece", "token_start")
    )
    length = least(col("doc.size") - col("token_start"), lit(capacity))
    return pieces.select(
        "doc_id",
        "piece",
        "token_start",
        length.alias("n_tokens"),
        "doc.source",
        "doc.cluster_id",
    )


def pack_documents(
    sizes: DataFrame, capacity: int = 2048, shard_pieces: int = 4096
) -> DataFrame:
    """Assign every token of every document to a bin of at most ``capacity`` tokens.

    Reads ``doc_id``, ``n_tokens``, ``source`` and ``cluster_id`` and ignores other columns. Returns one row per piece
    with those four columns (``n_tokens`` is the piece's length), ``piece`` and ``token_start`` within the document,
    ``bin_id`` (unique but not consecutive) and ``bin_offset``. Only documents longer than ``capacity`` are split.

    Pieces are hash-partitioned by id into shards of about ``shard_pieces`` rows, so a large source or cluster is spread
    across all shards. Each shard is packed by descending length, then by id, regardless of input partitioning.

    A null source or cluster never conflicts. A document with a zero or null token count produces one empty piece with
    no bin. Rows with a null id are dropped, and duplicate ids keep the row with the most tokens.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [
                ("n_tokens", "descending"),
                ("doc_id", "ascending"),
                ("piece", "ascending"),
            ]
        )
        lengths = shard["n_tokens"].to_numpy()
        assignments = best_fit(
            lengths.tolist(),
            _one_hot_bitmaps(shard["source"]),
            _one_hot_bitmaps(shard["cluster_id"]),
            capacity,
        )
        bin_indices, offsets = np.array(list(assignments), np.int64).T
        bin_ids = pa.array(
            shard["shard"].to_numpy() << 32 | bin_indices, mask=lengths == 0
        )
        packed = shard.drop_columns("shard").append_column("bin_id", bin_ids)
        return packed.append_column("bin_offset", pa.array(offsets, mask=lengths == 0))

    pieces = store_result(_split_documents(sizes, capacity), "pieces")
    shard_id = pmod(
        xxhash64("doc_id", "piece"), lit(pieces.count() // shard_pieces + 1)
    )
    schema = StructType(
        [*pieces.schema, *StructType.fromDDL("bin_id bigint, bin_offset bigint")]
    )
    return (
        pieces.withColumn("shard", shard_id)
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )


def pack_texts(docs: DataFrame, model_path: str, capacity: int = 2048) -> DataFrame:
    """Run :func:`pack_documents` on ``doc_id``, ``text`` and ``source`` rows, treating identical texts as a cluster."""
    token_counts = count_tokens(docs.select("doc_id", "text", "source"), model_path)
    return pack_documents(
        token_counts.withColumn("cluster_id", xxhash64("text")), capacity
    )
