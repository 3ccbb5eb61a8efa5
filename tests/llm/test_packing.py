"""Tests for sequence packing, using a brute-force best-fit reference and invariant checks."""

from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfscope.llm import queries
from shelfscope.llm.packing import best_fit, pack_documents
from tests.helpers import assert_same_rows, index_by_key
from tests.llm.corpora import make_file_backed_df, with_conflicting_columns

DOC_SIZES_SCHEMA = "doc_id bigint, n_tokens bigint, source string, cluster_id bigint"
BITMASK_STRATEGY = st.sampled_from([0, 1, 2, 4, 8])


def assert_valid_packing(pieces, n_tokens, capacity):
    """Assert that each token is packed once, with no gaps, overflow or conflicts in any bin. Return the bin count."""
    packed_tokens = dict.fromkeys(n_tokens, 0)
    bins = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.doc_id, piece.piece)):
        assert piece.token_start == packed_tokens[piece.doc_id] and (
            piece.bin_id is None
        ) == (piece.n_tokens == 0)
        packed_tokens[piece.doc_id] += piece.n_tokens
        bins[piece.bin_id].append(piece)
    assert packed_tokens == n_tokens and {piece.doc_id for piece in pieces} == set(
        n_tokens
    )
    bins.pop(None, None)
    for bin_pieces in bins.values():
        offset = 0
        for piece in sorted(bin_pieces, key=lambda piece: piece.bin_offset):
            assert piece.bin_offset == offset
            offset += piece.n_tokens
        assert offset <= capacity
        for column in ("source", "cluster_id"):
            values = [
                piece[column] for piece in bin_pieces if piece[column] is not None
            ]
            assert len(values) == len(set(values))
    return len(bins)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 10), BITMASK_STRATEGY, BITMASK_STRATEGY),
        min_size=1,
        max_size=40,
    )
)
def test_best_fit_selects_fullest_compatible_bin(pieces):
    bins = []
    for (length, source_mask, cluster_mask), actual in zip(
        pieces, best_fit(*zip(*pieces), capacity=10), strict=True
    ):
        candidates = [
            (-sum(piece[0] for piece in bin_pieces), bin_id)
            for bin_id, bin_pieces in enumerate([*bins, []])
            if sum(piece[0] for piece in bin_pieces) + length <= 10
            and not any(
                piece[1] & source_mask or piece[2] & cluster_mask
                for piece in bin_pieces
            )
        ]
        negated_offset, bin_id = min(candidates)
        assert actual == (bin_id, -negated_offset)
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append((length, source_mask, cluster_mask))


def test_sample_packing_has_high_bin_utilization(spark, sample_dir):
    n_tokens = index_by_key(
        queries.token_counts(spark, sample_dir), "doc_id", "n_tokens"
    )
    n_bins = assert_valid_packing(
        queries.packed_sequences(spark, sample_dir).collect(), n_tokens, 2048
    )
    assert sum(n_tokens.values()) > 0.95 * 2048 * n_bins


def test_handles_skewed_keys_and_edge_case_rows(spark):
    rows = [
        (n, 10 + n % 70, "hot" if n % 3 == 0 else f"s{n % 17}", 0 if n % 3 == 1 else n)
        for n in range(1, 900)
    ]
    rows += [
        (900, 0, None, None),
        (901, None, "hot", 0),
        (902, 100, None, None),
        (903, 1234, None, None),
    ]
    dirty_rows = [*rows, *rows[:50], (903, 5, "other", 1), (None, 7, "hot", 0)]
    sizes_df = with_conflicting_columns(
        make_file_backed_df(spark, DOC_SIZES_SCHEMA, dirty_rows),
        "shard",
        "piece",
        "bin_id",
        "doc",
        "size",
    )
    packed_df = pack_documents(sizes_df, capacity=100, shard_pieces=128)
    assert_valid_packing(
        pieces := packed_df.collect(), {row[0]: row[1] or 0 for row in rows}, 100
    )
    assert (
        len(
            {
                piece.bin_id >> 32
                for piece in pieces
                if piece.source == "hot" and piece.n_tokens
            }
        )
        == 8
    )
    assert_same_rows(
        pack_documents(
            make_file_backed_df(spark, DOC_SIZES_SCHEMA, rows[::-1]),
            capacity=100,
            shard_pieces=128,
        ),
        packed_df,
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(make_file_backed_df(spark, DOC_SIZES_SCHEMA, [])).collect() == []
    )
