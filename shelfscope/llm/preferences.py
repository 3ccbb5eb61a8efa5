"""Preference pairs as a shared prompt and two masked completions, with built-in functions only."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shelfscope.functions.binding import make_struct
from shelfscope.llm.scratch import store_result
from shelfscope.operators.joins import lookup_join

SIDES = ("chosen", "rejected")
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as ``before_role``, its role, ``after_role``, its text and ``end_of_turn``."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def _header(self, turn: Column) -> Column:
        return concat(lit(self.before_role), turn.role, lit(self.after_role))

    def _body(self, turn: Column) -> Column:
        return concat(turn.text, lit(self.end_of_turn))

    def render(self, turns: Column) -> Column:
        """The text of an array of turns."""
        return array_join(
            transform(turns, lambda turn: concat(self._header(turn), self._body(turn))),
            "",
        )

    def loss_spans(self, turns: Column) -> Column:
        """Where the trained role's texts and their end marks lie in :meth:`render`, in code points from 0.

        Spans come from lengths, so marks that occur inside a text cannot move them.
        """

        def advance(state: Column, turn: Column) -> Column:
            start = state.at + length(self._header(turn))
            end = start + length(self._body(turn))
            longer = array_append(state.spans, make_struct(start=start, end=end))
            return make_struct(
                at=end,
                spans=when(turn.role == self.trained_role, longer).otherwise(
                    state.spans
                ),
            )

        empty = make_struct(at=lit(0).cast("bigint"), spans=array().cast(SPANS_TYPE))
        return aggregate(turns, empty, advance, lambda state: state.spans)


def _align_turns(
    chosen: DataFrame, rejected: DataFrame, template: ChatTemplate
) -> DataFrame:
    """A row per conversation and turn number, with each side's turn or null."""
    role = coalesce(col("role").cast("string"), lit(template.missing_role))
    said = make_struct(role=role, text=coalesce(col("text").cast("string"), lit("")))
    one, other = (
        turns.select(
            "conv_id",
            col("turn").cast("bigint"),
            lit(side).alias("side"),
            said.alias("said"),
        )
        for side, turns in zip(SIDES, (chosen, rejected))
    )
    placed = (
        one.union(other).dropna(subset=["conv_id", "turn"]).groupBy("conv_id", "turn")
    )
    return placed.agg(
        *(F.max(when(col("side") == side, col("said"))).alias(side) for side in SIDES)
    )


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1024,
) -> DataFrame:
    """Render pairs of conversations, given as ``conv_id``, ``turn``, ``role`` and ``text``, for preference training.

    The sides are compared by turn number, and all turns before the first difference are the prompt. Returns
    ``conv_id``, ``part``, ``n_prompt_turns``, ``prompt``, the completions ``chosen`` and ``rejected``, their masks
    ``chosen_loss_spans`` and ``rejected_loss_spans``, and ``usable``: whether both have something to train on.

    A pair is one row with ``part`` 0. Only turns numbered from ``turns_per_row`` on go into further parts, so that no
    conversation has to fit in one task; each column's text is then that of its parts in order.

    Equal sides give empty completions, and a missing side an empty prompt; neither is usable. A null text is empty and
    a null role is the template's ``missing_role``. Rows without an id or a turn number are left out, of rows that share
    both the greatest role and text count, and other columns are ignored.
    """
    turns = store_result(_align_turns(chosen, rejected, template), "turns")
    fork = F.min(when(~col("chosen").eqNullSafe(col("rejected")), col("turn")))
    answers = [
        F.max(when(col(side).role == template.trained_role, col("turn"))) >= fork
        for side in SIDES
    ]
    usable = coalesce(answers[0] & answers[1], lit(False))
    forks = turns.groupBy("conv_id").agg(fork.alias("fork"), usable.alias("usable"))
    placed = lookup_join(
        turns, store_result(forks, "forks"), ["conv_id"], salt_by=["turn"]
    )

    def in_order(side: str, wanted: Column) -> Column:
        numbered = when(wanted & col(side).isNotNull(), struct("turn", side))
        return sort_array(collect_list(numbered))[side]

    shared = coalesce(col("turn") < col("fork"), lit(True))
    parts = placed.groupBy(
        "conv_id", expr(f"turn div {turns_per_row}").alias("part"), "usable"
    ).agg(
        in_order("chosen", shared).alias("prompt"),
        *(in_order(side, ~shared).alias(side) for side in SIDES),
    )
    return parts.select(
        "conv_id",
        "part",
        size("prompt").alias("n_prompt_turns"),
        *(template.render(col(name)).alias(name) for name in ("prompt", *SIDES)),
        *(template.loss_spans(col(side)).alias(f"{side}_loss_spans") for side in SIDES),
        "usable",
    )
