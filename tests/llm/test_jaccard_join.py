"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest

from shelfscope.llm import jaccard_join, queries
from shelfscope.llm.components import connected_components
from shelfscope.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from shelfscope.llm.scratch import Scratch
from shelfscope.operators import joins
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    read_column_by_id,
    make_file_backed_df,
    with_conflicting_columns,
    with_duplicates_and_nulls,
)


def brute_force_jaccard_clusters(texts, width=5, threshold_pct=80):
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles[doc_id] = {
            b" ".join(words[start : start + width])
            for start in range(max(1, len(words) - width + 1))
        } - {b""}
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if left and 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            if right_id not in clusters[left_id] and 100 * overlap >= threshold_pct * (
                len(left) + len(right) - overlap
            ):
                clusters.update(
                    dict.fromkeys(
                        merged := clusters[left_id] | clusters[right_id], merged
                    )
                )
    return [
        (doc_id, len(shingles[doc_id]), min(clusters[doc_id])) for doc_id in shingles
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = rng.choices(
            ["x", "y"], k=rng.randint(0, 1)
        )
    return " ".join(words)


def test_sample_clusters_match_brute_force(spark, sample_dir):
    texts = read_column_by_id(sample_dir, "documents", "text")
    assert_same_rows(
        queries.near_duplicates(spark, sample_dir), brute_force_jaccard_clusters(texts)
    )


def test_handles_threshold_ties_chains_edge_cases_and_conflicting_columns(spark):
    words = prose(200, 1).split()
    long_text = prose(30_000, 2)
    chain = [" ".join(words[start : start + 49]) for start in range(0, 150, 5)]
    boundary_texts = [prose(12, 3), prose(14, 3), prose(11, 4), prose(13, 4)]
    short_texts = ["a b", "A\tB ", "b a", "a b c d", "a b c d e", "École", "école"]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *chain,
        *boundary_texts,
        *short_texts,
        long_text,
        long_text + " more",
    ]
    docs = with_conflicting_columns(
        with_duplicates_and_nulls(make_documents(spark, texts)),
        "size",
        "n_sole",
        "component_id",
        "digest",
    )
    assert_same_rows(
        cluster_near_duplicates(docs),
        brute_force_jaccard_clusters(dict(enumerate(texts))),
    )


@pytest.mark.parametrize(
    ("width", "percent", "small_bytes"), [(5, 80, joins.SMALL_INPUT_BYTES), (2, 65, 0)]
)
def test_clusters_of_randomly_edited_documents_match_brute_force(
    spark, monkeypatch, width, percent, small_bytes
):
    monkeypatch.setattr(joins, "SMALL_INPUT_BYTES", small_bytes)
    rng = random.Random(width)
    texts = [prose(12 * width, seed) for seed in range(3)]
    while len(texts) < 300:
        texts.append(apply_random_edits(rng.choice(texts), rng.randint(0, 5), rng))
    rng.shuffle(texts)
    actual = cluster_near_duplicates(make_documents(spark, texts), width, percent)
    assert_same_rows(
        actual, brute_force_jaccard_clusters(dict(enumerate(texts)), width, percent)
    )


def test_large_cluster_verifies_few_candidate_pairs(spark, monkeypatch):
    candidate_counts = []
    original_merge = jaccard_join._GroupedPrefixJoin._merged

    def count_and_merge(join, members, candidates):
        candidate_counts.append(candidates.distinct().count())
        return original_merge(join, members, candidates)

    monkeypatch.setattr(jaccard_join._GroupedPrefixJoin, "_merged", count_and_merge)
    words = prose(150, 1).split()
    texts = [
        " ".join([*words[: n % 150], f"own{n}", *words[n % 150 + 1 :]])
        for n in range(1500)
    ]
    assert [
        row.doc_id
        for row in drop_near_duplicates(
            make_documents(spark, texts + texts[:1] * 700)
        ).collect()
    ] == [0]
    assert sum(candidate_counts) < 10 * len(texts)


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_handles_empty_and_blank_corpora(spark, texts):
    assert_same_rows(
        cluster_near_duplicates(make_documents(spark, texts)),
        brute_force_jaccard_clusters(dict(enumerate(texts))),
    )


def test_connected_components_on_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((300, leaf) for leaf in range(200, 300)),
        (400, 400),
    ]
    with Scratch(spark) as scratch:
        roots = dict(
            connected_components(
                make_file_backed_df(spark, "a bigint, b bigint", edges), scratch
            ).collect()
        )
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        range(201, 301), 200
    )
