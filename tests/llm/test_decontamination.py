"""Test benchmark decontamination against a brute-force comparison of every window with every benchmark item."""

import random
import re

import xxhash
from pyspark.sql.functions import arrays_overlap, col

from shelfscope.llm import queries
from shelfscope.llm.decontamination import (
    MatchSettings,
    benchmark_matches,
    block_keys,
    flag_contamination,
)
from tests.helpers import assert_same_rows, index_by_key, make_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    read_column_by_id,
    make_file_backed_df,
    with_conflicting_columns,
    with_duplicates_and_nulls,
)

SPARK_HASH_SEED = 42


def words_of(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def get_shingles(words):
    return {
        " ".join(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    }


def compute_simhash(shingles):
    hashes = {
        shingle: xxhash.xxh64_intdigest(shingle.encode(), SPARK_HASH_SEED)
        for shingle in shingles
    }
    bit_weights = [
        sum(
            len(shingle) * (2 * (digest >> bit & 1) - 1)
            for shingle, digest in hashes.items()
        )
        for bit in range(64)
    ]
    return sum(1 << bit for bit, weight in enumerate(bit_weights) if weight > 0)


def brute_force_window_matches(texts, items, settings):
    for doc_id, words in enumerate(map(words_of, texts)):
        for item_id, item_words in enumerate(map(words_of, items)):
            for start in range(
                max(1, len(words) - len(item_words) + 1) if item_words else 0
            ):
                window_shingles = get_shingles(words[start : start + len(item_words)])
                item_shingles = get_shingles(item_words)
                similarity = sum(map(len, window_shingles & item_shingles)) / sum(
                    map(len, window_shingles | item_shingles)
                )
                if similarity >= settings.threshold:
                    distance = (
                        compute_simhash(window_shingles)
                        ^ compute_simhash(item_shingles)
                    ).bit_count()
                    if distance <= settings.radius:
                        yield doc_id, item_id, start, len(
                            item_words
                        ), distance, similarity


def test_flags_only_sample_documents_containing_benchmark_items(spark, sample_dir):
    texts, items = (
        read_column_by_id(sample_dir, table, "text")
        for table in ("documents", "benchmark")
    )
    texts, items = (
        {key: f" {' '.join(words_of(text))} " for key, text in texts_by_id.items()}
        for texts_by_id in (texts, items)
    )
    expected_item_ids = {
        doc_id: [item_id for item_id, item in items.items() if item in text]
        for doc_id, text in texts.items()
    }
    assert any(expected_item_ids.values())
    actual = index_by_key(
        queries.benchmark_contamination(spark, sample_dir),
        "doc_id",
        "contaminated",
        "item_ids",
    )
    assert actual == {
        doc_id: (bool(item_ids), item_ids)
        for doc_id, item_ids in expected_item_ids.items()
    }


def test_benchmark_matches_agree_with_brute_force(spark):
    items = [
        prose(60, 1),
        prose(14, 2),
        prose(150, 3),
        "Two words",
        "la " * 12,
        prose(14, 2),
        None,
        "",
        "?!",
    ]
    edited_words = items[2].split()
    edited_words[40], edited_words[90:91] = "other", []
    texts = [
        *EDGE_CASE_TEXTS,
        items[0],
        prose(58, 1),
        f"{prose(30, 4)} {items[0].upper().replace(' ', ',  ')}\n{prose(5, 5)} {items[1]}",
        f"{prose(9, 6)} {' '.join(edited_words)} {prose(9, 7)}",
        f"{prose(30, 1)} {prose(100, 8)} {prose(56, 1)} {prose(20, 9)}",
        "only two, WORDS! " + "la " * 14,
        f"{prose(3000, 10)} {items[1]}",
    ]
    docs = with_conflicting_columns(
        with_duplicates_and_nulls(make_documents(spark, texts)),
        "words",
        "size",
        "item_id",
        "start",
    )
    benchmark = with_conflicting_columns(
        make_file_backed_df(spark, "benchmark", 2 * list(enumerate(items))),
        "doc_id",
        "words",
    )
    for settings in (MatchSettings(), MatchSettings(threshold=0.6, radius=8, blocks=4)):
        expected = list(brute_force_window_matches(texts, items, settings))
        assert {row[0] for row in expected} == set(
            range(len(EDGE_CASE_TEXTS), len(texts))
        )
        assert_same_rows(benchmark_matches(docs, benchmark, settings), expected)


def test_block_keys_overlap_for_fingerprints_within_hamming_radius(spark):
    rng, settings = random.Random(0), MatchSettings()
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), settings.radius))
        for _ in range(3000)
    ]
    pairs = [
        (base - 2**63, (base ^ mask) - 2**63)
        for mask in flip_masks
        for base in [rng.getrandbits(64)]
    ]
    item_keys = block_keys(
        col("item"), settings.blocks, settings.radius // settings.blocks
    )
    keys_overlap = arrays_overlap(block_keys(col("window"), settings.blocks), item_keys)
    assert make_dataframe(spark, "item bigint, window bigint", pairs).where(
        keys_overlap
    ).count() == len(pairs)


def test_handles_empty_tables_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        make_documents(spark, [None, prose(20, 1)]),
        "similarity",
        "item_ids",
        "contaminated",
    )
    flagged = flag_contamination(docs, make_file_backed_df(spark, "benchmark", []))
    assert index_by_key(
        flagged, "doc_id", "contaminated", "item_ids", "similarity"
    ) == dict.fromkeys([0, 1], (False, [], 0))
    assert (
        flag_contamination(
            make_documents(spark, []),
            make_file_backed_df(spark, "benchmark", [(1, prose(20, 1))]),
        ).collect()
        == []
    )
