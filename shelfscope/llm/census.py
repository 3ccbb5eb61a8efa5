"""Find singleton keys: shingles, phrases or other keys that occur exactly once in a corpus.

With hundreds of keys per document, one Spark row per key is too expensive. Keys are shuffled as packed arrays instead,
one row per document slice and hash bucket. A key that repeats within a slice is emitted once, without document ids,
so hot keys cannot skew a bucket. Results are packed the same way and shuffled back by document.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfscope.llm.arrays import (
    binary_column,
    to_byte_buffers,
    list_column,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    mix64,
    split_batches,
)

PACKED_KEYS_SCHEMA = (
    "bucket bigint, keys binary, doc_ids binary, places binary, repeated binary"
)
SINGLETON_RUNS_SCHEMA = "bucket bigint, doc_ids binary, counts binary, places binary"


class KeyOccurrences(NamedTuple):
    """Uniformly distributed 64-bit ``keys``, their source ``rows`` (ascending) and optional positions (``places``)."""

    keys: np.ndarray
    rows: np.ndarray
    places: np.ndarray | None = None


def _singleton_mask(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    is_run_start = run_start_mask(keys[order])
    is_singleton = np.empty(len(keys), bool)
    is_singleton[order] = is_run_start & np.roll(is_run_start, -1)
    return is_singleton


def _assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(n_buckets) >> 32).astype(
        np.min_scalar_type(n_buckets)
    )


def _pack_occurrences(
    occurrences: KeyOccurrences, doc_ids: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    def group_by_bucket(indexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        indexes = indexes[np.argsort(buckets[indexes], kind="stable")]
        return indexes, np.append(
            np.searchsorted(buckets[indexes], used_buckets), len(indexes)
        )

    buckets = _assign_buckets(occurrences.keys, n_buckets)
    used_buckets = np.unique(buckets)
    is_singleton = _singleton_mask(occurrences.keys)
    dupes = np.flatnonzero(~is_singleton)
    singletons, offsets = group_by_bucket(np.flatnonzero(is_singleton))
    repeated, repeated_offsets = group_by_bucket(
        dupes[np.unique(occurrences.keys[dupes], return_index=True)[1]]
    )
    truncated_keys = occurrences.keys.astype(np.uint32)
    nulls = pa.nulls(len(used_buckets), pa.binary())
    return pa.record_batch(
        {
            "bucket": used_buckets.astype(np.int64),
            "keys": binary_column(truncated_keys[singletons], offsets),
            "doc_ids": binary_column(doc_ids[occurrences.rows[singletons]], offsets),
            "places": (
                nulls
                if occurrences.places is None
                else binary_column(occurrences.places[singletons], offsets)
            ),
            "repeated": binary_column(truncated_keys[repeated], repeated_offsets),
        }
    )


def _unpack_column(packed: pa.Table, name: str, dtype: type) -> np.ndarray:
    return to_byte_buffers(packed[name])[0].view(dtype)


def _find_bucket_singletons(packed: pa.Table, n_buckets: int) -> pa.Table:
    """Find a bucket's singleton keys and repack them as per-document runs, bucketed by a hash of ``doc_id``."""
    keys = _unpack_column(packed, "keys", np.uint32)
    positions = _unpack_column(packed, "places", np.int32)
    is_singleton = _singleton_mask(
        np.concatenate([keys, _unpack_column(packed, "repeated", np.uint32)])
    )[: len(keys)]
    doc_ids = _unpack_column(packed, "doc_ids", np.int64)[is_singleton]
    starts = np.flatnonzero(run_start_mask(doc_ids))
    buckets = _assign_buckets(mix64(doc_ids[starts]), n_buckets)
    order = np.argsort(buckets, kind="stable")
    counts, starts = np.diff(starts, append=len(doc_ids))[order], starts[order]
    used_buckets, bucket_starts = np.unique(buckets[order], return_index=True)
    offsets = np.append(bucket_starts, len(order))
    pos_col = pa.nulls(len(used_buckets), pa.binary())
    if len(positions):
        pos_col = binary_column(
            positions[is_singleton][concat_ranges(starts, counts)],
            lengths_to_offsets(counts)[offsets],
        )
    runs = [
        binary_column(values, offsets)
        for values in (doc_ids[starts], counts.astype(np.int32))
    ]
    return pa.table(
        [used_buckets.astype(np.int64), *runs, pos_col],
        names=["bucket", "doc_ids", "counts", "places"],
    )


def _group_by_document(replies: pa.Table) -> pa.Table:
    doc_ids = _unpack_column(replies, "doc_ids", np.int64)
    counts = _unpack_column(replies, "counts", np.int32)
    order = np.argsort(doc_ids)
    starts = np.flatnonzero(run_start_mask(doc_ids[order]))
    offsets = lengths_to_offsets(counts[order])[np.append(starts, len(order))]
    pos_col = pa.nulls(len(starts), pa.list_(pa.int32()))
    if len(positions := _unpack_column(replies, "places", np.int32)):
        pos_col = list_column(
            positions[concat_ranges(lengths_to_offsets(counts)[order], counts[order])],
            offsets,
        )
    return pa.table(
        {
            "doc_id": doc_ids[order[starts]],
            "n_sole": np.diff(offsets),
            "places": pos_col,
        }
    )


def find_singleton_keys(
    texts: DataFrame, key_fn: Callable[[pa.Array], KeyOccurrences], n_buckets: int
) -> DataFrame:
    """For each document with singleton keys, return ``doc_id``, their count ``n_sole`` and 32-bit positions ``places``.

    Keys within a bucket are compared on 32 bits. A hash collision can cause a false negative but never a false
    positive, so every reported key is a true singleton and is safe to prune.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield _pack_occurrences(
                key_fn(batch["text"]), batch["doc_id"].to_numpy(), n_buckets
            )

    by_key_bucket = texts.mapInArrow(pack_batches, PACKED_KEYS_SCHEMA).groupBy("bucket")
    by_doc_bucket = by_key_bucket.applyInArrow(
        lambda packed: _find_bucket_singletons(packed, n_buckets), SINGLETON_RUNS_SCHEMA
    ).groupBy("bucket")
    return by_doc_bucket.applyInArrow(
        _group_by_document, "doc_id bigint, n_sole bigint, places array<int>"
    )
