"""Tests for preference pair formatting, using synthetic conversations with hand-computed results."""

from shelfscope.llm.preferences import ChatTemplate, format_preferences
from tests.helpers import index_by_key
from tests.llm.corpora import (
    has_python_operator,
    make_file_backed_df,
    with_conflicting_columns,
)

TEMPLATE = ChatTemplate(
    before_role="[", after_role="]", end_of_turn=";", trained_role="a", missing_role="?"
)


def make_conversations(spark, conversations, *extra_rows):
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return with_conflicting_columns(
        make_file_backed_df(spark, "conversations", [*rows, *rows, *extra_rows]),
        "chosen",
        "side",
        "fork",
        "prompt",
    )


def extract_span_texts(text, spans):
    return [text[span["start"] : span["end"]] for span in spans]


def test_formats_prompts_completions_and_loss_masks(spark):
    user_turn = ("u", "hi")
    long_text = "\U0001f600" * 300_000
    chosen = {
        1: [
            user_turn,
            ("a", "yes"),
            ("u", "why"),
            ("a", "so"),
            ("u", "ok"),
            ("a", "[u]x;"),
        ],
        2: [user_turn, ("a", "same")],
        3: [user_turn, ("a", "alone")],
        4: [(None, None), ("a", long_text)],
        5: [("s", "hi"), ("a", "x")],
        6: [user_turn],
    }
    rejected = {
        1: [user_turn, ("a", "yes"), ("u", "why"), ("a", "no"), ("u", "ok")],
        2: chosen[2],
        4: [(None, ""), ("a", None)],
        5: [user_turn, ("a", "x")],
        6: [user_turn, ("a", "more")],
    }
    dirty_rows = [
        (None, 0, "u", "no id"),
        (2, None, "a", "no turn"),
        (2, 1, "a", "a lesser text"),
    ]
    pairs_df = format_preferences(
        make_conversations(spark, chosen, *dirty_rows),
        make_conversations(spark, rejected),
        TEMPLATE,
    )
    assert index_by_key(
        pairs_df,
        "conv_id",
        "part",
        "n_prompt_turns",
        "prompt",
        "chosen",
        "rejected",
        "usable",
    ) == {
        1: (
            0,
            3,
            "[u]hi;[a]yes;[u]why;",
            "[a]so;[u]ok;[a][u]x;;",
            "[a]no;[u]ok;",
            True,
        ),
        2: (0, 2, "[u]hi;[a]same;", "", "", False),
        3: (0, 0, "", "[u]hi;[a]alone;", "", False),
        4: (0, 1, "[?];", f"[a]{long_text};", "[a];", True),
        5: (0, 0, "", "[s]hi;[a]x;", "[u]hi;[a]x;", True),
        6: (0, 1, "[u]hi;", "", "[a]more;", False),
    }
    loss_span_texts = {
        row.conv_id: (
            extract_span_texts(row.chosen, row.chosen_loss_spans),
            extract_span_texts(row.rejected, row.rejected_loss_spans),
        )
        for row in pairs_df.collect()
    }
    assert loss_span_texts[1] == (["so;", "[u]x;;"], ["no;"])
    assert loss_span_texts[2] == ([], []) and loss_span_texts[4] == (
        [f"{long_text};"],
        [";"],
    )
    assert not has_python_operator(pairs_df)


def test_splits_long_conversation_without_data_loss(spark):
    turns = [("ua"[i % 2], f"t{i}") for i in range(100)]
    input_dfs = make_conversations(spark, {1: turns}), make_conversations(
        spark, {1: [*turns[:45], ("a", "other"), *turns[46:80]]}
    )
    unsplit = format_preferences(*input_dfs).first()
    parts = format_preferences(*input_dfs, turns_per_row=16).orderBy("part").collect()
    assert (
        len(parts) == 7
        and sum(part.n_prompt_turns for part in parts) == unsplit.n_prompt_turns == 45
    )
    assert all(
        "".join(part[column] for part in parts) == unsplit[column]
        for column in ("prompt", "chosen", "rejected")
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        format_preferences(
            make_conversations(spark, {}), make_conversations(spark, {})
        ).collect()
        == []
    )
