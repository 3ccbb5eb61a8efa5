"""End-to-end pipeline tests on a synthetic corpus with a test case injected for each stage."""

import os
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelfscope.llm.corpus import SCHEMAS, read_corpus_table
from shelfscope.llm.scratch import store_result
from shelfscope.sources.workspace import get_checkpoint_root
from tests.helpers import make_arrow_table, index_by_key
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
    with_duplicates_and_nulls,
)

ITEM, PASSAGE = prose(30, 100), prose(60, 101)
CLEAN_TEXTS = [prose(120, seed) for seed in range(30)]
# Synthetic text, deliberately corrupted for the test.
LOW_QUALITY_TEXTS = [
    prose(120, seed).upper().replace(" ", "!! ") for seed in range(30, 40)
]
INJECTED_TEXTS = {
    40: CLEAN_TEXTS[0],
    41: CLEAN_TEXTS[1] + " more",
    42: f"{prose(90, 42)} 1{PASSAGE}1",
    43: f"2{PASSAGE}2 {prose(90, 43)}",
    44: PASSAGE,
    45: f"{prose(90, 45)} {ITEM} {prose(20, 46)}",
}


def write_corpus(output_dir, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    texts = dict(enumerate(CLEAN_TEXTS + LOW_QUALITY_TEXTS)) | INJECTED_TEXTS
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (doc_id, text, "en", f"site{doc_id % 7}", len(text))
            for doc_id, text in texts.items()
        ],
        labels=[(doc_id, int(doc_id < 30), 0) for doc_id in range(10, 36)],
        benchmark=[(1, ITEM)],
    )


def test_each_stage_drops_expected_documents(spark, corpus_dir):
    docs_df = read_corpus_table(spark, corpus_dir, "documents")
    dropped_ids = []
    expected_dtypes = docs_df.dtypes
    previous_ids = set(range(46))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store_result(stage(spark, docs_df, corpus_dir), name)
        retained_docs = index_by_key(docs_df, "doc_id", "text", "n_chars")
        assert docs_df.dtypes == expected_dtypes
        dropped_ids.append(previous_ids - set(retained_docs))
        previous_ids = set(retained_docs)
    assert dropped_ids == [set(range(30, 40)), {40, 41}, {44}, {45}]
    expected_texts = dict(enumerate(CLEAN_TEXTS)) | {
        doc_id: INJECTED_TEXTS[doc_id].replace(PASSAGE, "") for doc_id in (42, 43)
    }
    assert retained_docs == {
        doc_id: (text, len(text)) for doc_id, text in expected_texts.items()
    }


def test_run_packs_retained_documents_and_cleans_up_scratch_tables(spark, corpus_dir):
    pieces = corpus_pipeline.run(spark, corpus_dir).collect()
    assert sorted(piece.doc_id for piece in pieces) == [*range(30), 42, 43]
    assert not [
        name
        for name in os.listdir(urlparse(get_checkpoint_root(spark)).path)
        if name.startswith("scratch")
    ]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows(spark, corpus_dir, name):
    docs_df = with_conflicting_columns(
        with_duplicates_and_nulls(make_documents(spark, EDGE_CASE_TEXTS)),
        "score",
        "removed",
        "contaminated",
        "cluster_id",
    )
    doc_ids = [
        row.doc_id
        for row in dict(corpus_pipeline.STAGES)[name](
            spark, docs_df, corpus_dir
        ).collect()
    ]
    if name == "quality_classifier":
        assert set(doc_ids) <= {None, *range(len(EDGE_CASE_TEXTS))}
    else:
        assert sorted(doc_ids) == list(range(len(EDGE_CASE_TEXTS)))


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
