"""Quality classifier: a byte-level convolutional network trained on a bounded sample and applied to the full corpus."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, xxhash64

from shelfscope.llm.arrays import (
    binary_column,
    to_byte_buffers,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    slice_by_bytes,
)
from shelfscope.llm.byte_network import CHUNK_BYTES, ByteNetwork, chunk_texts, train


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4096,
    max_chunks: int = 32,
    steps: int = 500,
    seed: int = 0,
) -> ByteNetwork:
    """Train a classifier to predict ``labels.quality`` (0 or 1) using only the text of the labelled documents.

    The sample is capped at ``max_examples`` documents selected by id hash, with up to ``max_chunks`` evenly spaced
    chunks from each (at most 32 MB by default). Sampling does not depend on input partitioning.

    Null labels and documents with conflicting labels are skipped, null text is treated as empty, and examples are
    deduplicated by id. Unless both classes are present, the model gives every text the same score.
    """

    @arrow_udf("binary")
    def sample_chunks(texts: pa.Array) -> pa.Array:
        chunks, counts = chunk_texts(*to_byte_buffers(texts))
        n_sampled = np.minimum(counts, max_chunks)
        row_ids = segment_ids(n_sampled)
        chunk_indices = (
            lengths_to_offsets(counts)[row_ids]
            + concat_ranges(0, n_sampled) * counts[row_ids] // n_sampled[row_ids]
        )
        return binary_column(
            chunks[chunk_indices].ravel(), lengths_to_offsets(n_sampled) * CHUNK_BYTES
        )

    mean_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    valid_labels = mean_labels.where(col("label").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sample = valid_labels.orderBy(xxhash64("doc_id", lit(seed)), "doc_id").limit(
        max_examples
    )
    chunked = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    chunked = chunked.select(
        "doc_id", "label", sample_chunks(col("text").cast("string")).alias("chunks")
    )
    table = (
        chunked.groupBy("doc_id", "label")
        .agg(F.max("chunks").alias("chunks"))
        .toArrow()
        .sort_by("doc_id")
    )
    examples = [
        np.frombuffer(chunks, np.uint8).reshape(-1, CHUNK_BYTES)
        for chunks in table["chunks"].to_pylist()
    ]
    return train(examples, table["label"].to_numpy(), steps, seed)


def score_quality(
    docs: DataFrame, model: ByteNetwork, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is high quality, and the ``predicted`` label.

    ``predicted`` is 1 if ``score >= threshold`` and 0 otherwise. All rows, including duplicates, are scored without a
    shuffle. Null text is treated as empty, and existing columns with these names are overwritten.
    """

    @arrow_udf("double")
    def predict_proba(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    model.score(*chunk_texts(*to_byte_buffers(texts[rows])))
                    for rows in slice_by_bytes(texts)
                ]
            )
        )

    scored = docs.withColumn("score", predict_proba(col("text").cast("string")))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
