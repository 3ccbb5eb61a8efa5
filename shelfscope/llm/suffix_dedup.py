"""Exact substring deduplication using suffix arrays built by prefix-free parsing.

A window is a duplicate if and only if it is a common prefix of two adjacent suffixes in the corpus's suffix order.
Suffixes are sorted only up to the window length, and in shards (see :mod:`shelfscope.llm.prefix_free`):

1. Parse the texts and count the phrases. A window containing a singleton phrase cannot repeat and is not sorted.
2. Partition the remaining parse suffixes by their first phrase, which equal windows share. Each shard builds the
   suffix arrays of its parse and its dictionary and combines them.
3. Salt skewed phrases to spread their suffixes over many shards. Each shard emits one representative per distinct
   window. The representatives are partitioned by their full content and sorted the same way in a second pass.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    md5,
    pmod,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from shelfscope.llm.arrays import to_byte_buffers, split_batches, substrings
from shelfscope.llm.census import KeyOccurrences, find_singleton_keys
from shelfscope.llm.corpus import Corpus, repartition_small_input
from shelfscope.llm.prefix_free import Parser, corpus_suffix_order, parse_suffix_array
from shelfscope.llm.scratch import Scratch, store_result
from shelfscope.operators.joins import broadcast_if_small, lookup_join

BUCKET_BYTES = 64 * 1024**2
ROWS_PER_BATCH = 16384
SUFFIX_SCHEMA = "doc_id bigint, position int, phrase binary, phrase_bytes int, head binary, tail binary"
# Each output row is either a duplicate span (start and end are set) or a representative suffix (both are null).
SHARD_RESULT_SCHEMA = f"{SUFFIX_SCHEMA}, start int, end int"
SHARD_RESULT_ARROW_TYPES = {
    "doc_id": pa.int64(),
    "position": pa.int32(),
    "phrase": pa.binary(),
    "phrase_bytes": pa.int32(),
    "head": pa.binary(),
    "tail": pa.binary(),
    "start": pa.int32(),
    "end": pa.int32(),
}


def _find_singleton_phrases(corpus: Corpus, parser: Parser) -> DataFrame:
    """Return, per document, the byte offsets (``places``) of phrases that occur only once in the corpus."""

    def extract_phrases(texts: pa.Array) -> KeyOccurrences:
        data, offsets = to_byte_buffers(texts)
        parse = parser.parse(data, offsets)
        return KeyOccurrences(
            parse.hashes,
            parse.rows,
            (parse.starts - offsets[parse.rows]).astype(np.int32),
        )

    return find_singleton_keys(
        repartition_small_input(corpus.texts),
        extract_phrases,
        corpus.shares(BUCKET_BYTES),
    ).drop("n_sole")


def _candidate_suffixes(
    texts: DataFrame, singletons_df: DataFrame, parser: Parser, window_size: int
) -> DataFrame:
    """Return the parse suffixes that start at the first complete phrase of a potentially duplicate window."""

    def extract_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            data, offsets = to_byte_buffers(batch["text"])
            rows, starts, ends, _ = parser.parse(data, offsets)
            singleton_starts = (
                batch["places"].flatten().to_numpy()
                + offsets[pc.list_parent_indices(batch["places"]).to_numpy()]
            )
            singleton_indices = np.searchsorted(starts, singleton_starts)
            limits = offsets[rows + 1]
            limits[singleton_indices] = ends[singleton_indices] - 1
            tail_ends = np.minimum(
                np.minimum.accumulate(limits[::-1])[::-1], starts + window_size
            )
            head_starts = np.maximum(np.append(0, starts + 1)[:-1], offsets[rows])
            candidates = np.flatnonzero(tail_ends - head_starts >= window_size)
            for batch_start in range(0, len(candidates), ROWS_PER_BATCH):
                indices = candidates[batch_start : batch_start + ROWS_PER_BATCH]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(rows[indices]),
                        "position": (starts[indices] - offsets[rows[indices]]).astype(
                            np.int32
                        ),
                        "phrase": substrings(data, starts[indices], ends[indices]),
                        "phrase_bytes": (ends[indices] - starts[indices]).astype(
                            np.int32
                        ),
                        "head": substrings(data, head_starts[indices], starts[indices]),
                        "tail": substrings(data, ends[indices], tail_ends[indices]),
                    }
                )

    suffixes_df = texts.join(singletons_df, "doc_id", "left").mapInArrow(
        extract_suffixes, SUFFIX_SCHEMA
    )
    return suffixes_df.withColumn("phrase", unhex(md5("phrase")))


def _to_result_batches(**columns: pa.Array | np.ndarray) -> list[pa.RecordBatch]:
    nulls = pa.nulls(len(columns["doc_id"]))
    table = pa.table(
        {name: columns.get(name, nulls) for name in SHARD_RESULT_ARROW_TYPES}
    )
    return table.cast(pa.schema(SHARD_RESULT_ARROW_TYPES)).to_batches()


def _trim_to_window(
    suffixes: pa.Table, head_length: int, window_size: int
) -> list[pa.RecordBatch]:
    """Trim each suffix to the window that starts ``head_length`` bytes before its trigger."""
    (heads, head_offsets), (tails, tail_offsets) = to_byte_buffers(
        suffixes["head"]
    ), to_byte_buffers(suffixes["tail"])
    tail_ends = (
        tail_offsets[:-1]
        + window_size
        - head_length
        - suffixes["phrase_bytes"].to_numpy()
    )
    return _to_result_batches(
        **{
            name: suffixes[name]
            for name in ("doc_id", "position", "phrase", "phrase_bytes")
        },
        head=substrings(heads, head_offsets[1:] - head_length, head_offsets[1:]),
        tail=substrings(tails, tail_offsets[:-1], tail_ends),
    )


def _find_shard_repeats(
    suffixes_df: DataFrame, shard_key: Column, n_shards: int, window_size: int
) -> DataFrame:
    """Return the duplicate spans within each shard, plus representatives of its skewed (``crowded``) suffixes."""

    def process_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_suffixes, lcp = parse_suffix_array(pa.Table.from_batches(batches))
        is_skewed = sorted_suffixes["crowded"].to_numpy()
        min_head = np.full(len(sorted_suffixes), window_size)
        max_head = np.full(len(sorted_suffixes), -1)
        for head_length, rows, is_run_start in corpus_suffix_order(
            sorted_suffixes, lcp, window_size
        ):
            duplicate_rows = rows[~(is_run_start & np.roll(is_run_start, -1))]
            min_head[duplicate_rows[max_head[duplicate_rows] < 0]] = head_length
            max_head[duplicate_rows] = head_length
            if len(representatives := rows[is_run_start & is_skewed[rows]]):
                yield from _trim_to_window(
                    sorted_suffixes.take(representatives), head_length, window_size
                )
        # Windows with the same trigger overlap, so the first and last duplicates cover all the others.
        matched_rows = np.flatnonzero(max_head >= 0)
        positions = sorted_suffixes["position"].to_numpy()[matched_rows]
        starts = positions - max_head[matched_rows]
        ends = positions - min_head[matched_rows] + window_size
        yield from _to_result_batches(
            doc_id=sorted_suffixes["doc_id"].take(matched_rows), start=starts, end=ends
        )

    sharded_df = suffixes_df.withColumn("shard", pmod(shard_key, lit(n_shards)))
    return sharded_df.groupBy("shard").applyInArrow(process_shard, SHARD_RESULT_SCHEMA)


def _find_repeated_spans(
    suffixes_df: DataFrame, window_size: int, shard_suffixes: int, scratch: Scratch
) -> DataFrame:
    """Return possibly overlapping spans that together cover every duplicate window."""
    suffixes_per_salt = max(1, shard_suffixes // 4)
    keyed_df = suffixes_df.withColumn("route", xxhash64("phrase"))
    skewed_keys_df = scratch.store(
        keyed_df.groupBy("route").count().where(col("count") > suffixes_per_salt)
    )
    joined_df = lookup_join(
        keyed_df, skewed_keys_df, ["route"], salt_by=["doc_id", "position"]
    ).drop("route")
    salt = pmod(xxhash64("doc_id", "position"), ceil(col("count") / suffixes_per_salt))
    flagged_df = joined_df.withColumn("crowded", col("count").isNotNull())
    n_shards = suffixes_df.count() // shard_suffixes + 1
    first_pass_df = scratch.store(
        _find_shard_repeats(flagged_df, xxhash64("phrase", salt), n_shards, window_size)
    )

    representatives_df = first_pass_df.where(col("start").isNull()).withColumn(
        "crowded", lit(False)
    )
    n_shards = representatives_df.count() // shard_suffixes + 1
    second_pass_df = _find_shard_repeats(
        representatives_df, xxhash64("phrase", "head", "tail"), n_shards, window_size
    )
    return (
        first_pass_df.where(col("start").isNotNull())
        .union(second_pass_df)
        .select("doc_id", "start", "end")
    )


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = coalesce(col("start") > prev_max_end, lit(True))
    runs_df = spans_df.withColumn("opens", is_run_start).withColumn(
        "run", count_if("opens").over(window_spec)
    )
    merged_df = runs_df.groupBy("doc_id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged_df.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("removed")
    )


def _retained_segments(texts: pa.Array, removed: pa.Array) -> Iterator[list[bytes]]:
    for text, spans in zip(texts.to_pylist(), removed.to_pylist()):
        boundaries = [
            0,
            *(offset for span in spans for offset in (span["start"], span["end"])),
            None,
        ]
        yield [
            (text or b"")[start:end]
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ]


def mark_repeats(
    docs: DataFrame, min_bytes: int = 200, shard_suffixes: int = 65536
) -> DataFrame:
    """Mark every occurrence of duplicate substrings of at least ``min_bytes`` bytes, within or across documents.

    Texts are compared as UTF-8 and phrases by a 128-bit digest. Matches never cross document boundaries. Adds
    ``removed`` (the maximal duplicate spans, as ``start`` and ``end``), ``kept_bytes`` (all remaining bytes) and
    ``kept_text`` (the remaining text, without characters split by a span boundary). Existing columns with these names
    are replaced.

    A null text is treated as empty, but its ``kept_text`` stays null. Null and duplicate ids are handled by
    :meth:`Corpus.of`. ``shard_suffixes`` controls per-task memory and does not affect the result.
    """
    corpus = Corpus.of(docs)
    parser = Parser(min_bytes)
    with Scratch(docs.sparkSession) as scratch:
        singletons_df = scratch.store(_find_singleton_phrases(corpus, parser))
        suffixes_df = scratch.store(
            _candidate_suffixes(
                repartition_small_input(corpus.texts), singletons_df, parser, min_bytes
            )
        )
        spans_df = store_result(
            _merge_spans(
                _find_repeated_spans(suffixes_df, min_bytes, shard_suffixes, scratch)
            ),
            "repeats",
        )

    @arrow_udf("binary")
    def extract_kept_bytes(texts: pa.Array, removed: pa.Array) -> pa.Array:
        return pa.array(map(b"".join, _retained_segments(texts, removed)), pa.binary())

    @arrow_udf("string")
    def extract_kept_text(texts: pa.Array, removed: pa.Array) -> pa.Array:
        decoded = [
            "".join(part.decode(errors="ignore") for part in parts)
            for parts in _retained_segments(texts, removed)
        ]
        return pc.if_else(texts.is_null(), None, pa.array(decoded, pa.string()))

    marked_df = corpus.rows.drop("removed").join(
        broadcast_if_small(spans_df), "doc_id", "left"
    )
    marked_df = marked_df.withColumn("removed", coalesce("removed", array()))
    inputs = col("text").cast("binary"), col("removed")
    return marked_df.withColumns(
        {
            "kept_bytes": extract_kept_bytes(*inputs),
            "kept_text": extract_kept_text(*inputs),
        }
    )
