"""Preference pairs for training: one prompt and two masked completions.

A pair holds a chosen and a rejected conversation that begin alike. Their longest
common beginning, in whole turns, is rendered once as the prompt. What follows is
rendered for each side as segments that say whether they count in the loss: only
what the assistant wrote does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rendering of a turn: a header with the role, the text, and an end mark.
HEADER, END = "<|{}|>\n", "<|end|>\n"
#: Turn numbers that share an output row; longer conversations go on in further rows.
TURNS_PER_ROW = 1_000


def _header(turn: Column) -> Column:
    before, after = HEADER.split("{}")
    return F.concat(F.lit(before), F.coalesce(turn.role, F.lit("")), F.lit(after))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn.text, F.lit("")), F.lit(END))


def _segments(turn: Column) -> Column:
    """A turn's header, never in the loss, and its body, in the loss if the assistant wrote it."""
    trained = F.coalesce(turn.role == "assistant", F.lit(False))
    return F.array(
        F.struct(_header(turn).alias("text"), F.lit(False).alias("in_loss")),
        F.struct(_body(turn).alias("text"), trained.alias("in_loss")),
    )


def format_preferences(turns: DataFrame) -> DataFrame:
    """Rows ``pair_id, part, prompt_turns, prompt, chosen, rejected`` from rows of turns.

    ``turns`` has the columns ``pair_id, chosen`` (boolean), ``turn, role, text``.
    ``prompt`` is text; ``chosen`` and ``rejected`` are arrays of ``(text, in_loss)``
    whose texts, joined, continue the prompt. A conversation beyond
    ``TURNS_PER_ROW`` turns goes on in the parts 1, 2 and so on.

    Turns are compared by role and text, null equal to null. Of several rows for one
    turn the smallest role and text counts, so repeated rows change nothing. Equal
    conversations are all prompt; a missing side has an empty completion. Rows
    without a pair, side or turn number belong to no conversation and are left out.
    """
    said = F.struct("role", "text")
    both = (
        turns.where("pair_id is not null and chosen is not null and turn is not null")
        .groupBy("pair_id", "turn")
        .agg(F.min(F.when(F.col("chosen"), said)).alias("yes"), F.min(F.when(~F.col("chosen"), said)).alias("no"))
    )
    splits = both.groupBy("pair_id").agg(F.min(F.when(~F.col("yes").eqNullSafe(F.col("no")), F.col("turn"))).alias("split"))
    # ``split`` is null for equal conversations: every turn is then common.
    common = F.coalesce(F.col("turn") < F.col("split"), F.lit(True))
    rows = (
        both.join(splits, "pair_id")
        .groupBy("pair_id", F.floor(F.col("turn") / TURNS_PER_ROW).alias("part"))
        .agg(F.sort_array(F.collect_list(F.struct("turn", common.alias("common"), "yes", "no"))).alias("turns"))
    )
    shared = F.filter("turns", lambda t: t.common)

    def completion(side: str) -> Column:
        own = F.filter("turns", lambda t: ~t.common & t[side].isNotNull())
        return F.flatten(F.transform(own, lambda t: _segments(t[side])))

    return rows.select(
        "pair_id",
        "part",
        F.size(shared).alias("prompt_turns"),
        F.array_join(F.transform(shared, lambda t: F.concat(_header(t.yes), _body(t.yes))), "").alias("prompt"),
        completion("yes").alias("chosen"),
        completion("no").alias("rejected"),
    )
