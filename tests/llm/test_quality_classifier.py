"""Tests for byte network gradients and the quality classifier's held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from shelfscope.llm import queries
from shelfscope.llm.arrays import to_byte_buffers
from shelfscope.llm.byte_network import FILTER_BYTES, ByteNetwork, chunk_texts
from shelfscope.llm.quality_classifier import fit_quality_model, score_quality
from tests.helpers import index_by_key
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    read_column_by_id,
    make_file_backed_df,
    with_conflicting_columns,
    with_duplicates_and_nulls,
)


def junk(n_words, seed):
    return prose(n_words, seed).replace(" ", "### ")


def test_held_out_recall_meets_per_class_thresholds(spark, sample_dir):
    labels = read_column_by_id(sample_dir, "labels", "quality")
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        read_column_by_id(sample_dir, "documents", "text")
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for label, min_recall in ((1, 0.97), (0, 0.85)):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= min_recall


@pytest.mark.parametrize("length", [0, 1, 255, 256, 257, 496, 497, 3000])
def test_chunks_cover_every_filter_window(length):
    text = prose(1000, 1).encode()[:length]
    chunks, counts = chunk_texts(*to_byte_buffers(pa.array([text])))
    assert counts.tolist() == [len(chunks)]
    joined = b"\n".join(map(bytes, chunks))
    assert all(
        text[offset : offset + FILTER_BYTES] in joined for offset in range(length)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(rng.normal(0, 0.2, weights.shape) for weights in ByteNetwork.untrained(rng))
    )
    batch = chunk_texts(*to_byte_buffers(pa.array([prose(150, 1), junk(20, 2), ""])))
    labels = np.array([1, 0, 0])

    def compute_loss(param_name, delta):
        scores = network._replace(
            **{param_name: getattr(network, param_name) + delta}
        ).score(*batch)
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for param_name, gradient in network.gradients(*batch, labels)._asdict().items():
        delta = rng.normal(0, 1e-7, gradient.shape)
        assert (
            compute_loss(param_name, delta) - compute_loss(param_name, -delta)
        ) / 2 == pytest.approx((gradient * delta).sum(), rel=1e-4)


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark):
    labelled_texts = [
        make_text(60, seed) for seed in range(10) for make_text in (junk, prose)
    ]
    labels = [(doc_id, doc_id % 2, 0) for doc_id in range(20)] + [
        (20, None, 0),
        (21, 0, 0),
        (21, 1, 0),
        (None, 1, 0),
    ]
    texts = [
        *labelled_texts,
        *EDGE_CASE_TEXTS,
        prose(20_000, 30),
        prose(20_000, 30) + junk(200, 31),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts), "score", "predicted", "label", "chunks", "quality"
    )
    model = fit_quality_model(
        docs_df, make_file_backed_df(spark, "labels", labels), steps=40
    )
    refit_model = fit_quality_model(
        docs_df.union(docs_df).repartition(5),
        make_file_backed_df(spark, "labels", 2 * labels),
        steps=40,
    )
    assert all(map(np.array_equal, model, refit_model))

    scores = index_by_key(score_quality(docs_df, model), "doc_id", "score")
    assert [scores[doc_id] > 0.5 for doc_id in range(20)] == [False, True] * 10
    assert scores[20] == scores[21] and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[len(texts) - 1] < scores[len(texts) - 2]
    assert len(
        score_quality(with_duplicates_and_nulls(docs_df), model).collect()
    ) == 4 * len(texts)


def test_model_fit_without_labels_retains_all_documents(spark):
    model = fit_quality_model(
        make_documents(spark, []), make_file_backed_df(spark, "labels", [])
    )
    assert {
        row[-2:]
        for row in score_quality(
            make_documents(spark, EDGE_CASE_TEXTS), model
        ).collect()
    } == {(0.5, 1)}
    assert score_quality(make_documents(spark, []), model).collect() == []
