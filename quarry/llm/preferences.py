"""Preference pairs for training on chosen and rejected answers.

Both conversations of a pair share their first turns. Those are rendered once, as the prompt;
what follows in each conversation is its completion, with a mask of the parts to learn from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


HEADER = "concat('<|', coalesce({turn}.role, ''), '|>\\n')"
BODY = "concat(coalesce({turn}.text, ''), '<|end|>\\n')"


def rendered(turns: str) -> str:
    """SQL for the text of an array of turns."""
    return f"array_join(transform({turns}, t -> concat({HEADER}, {BODY})), '')".format(turn="t")


def loss_spans(turns: str, role: str) -> str:
    """SQL for the character spans of the bodies that ``role`` wrote, within the text of the
    turns."""
    start, end = f"done.at + length({HEADER})", f"done.at + length({HEADER}) + length({BODY})"
    step = (f"named_struct('at', {end}, 'spans', if(t.role <=> {role}, "
            f"concat(done.spans, array(named_struct('start', {start}, 'end', {end}))), done.spans))")
    none = "named_struct('at', 0, 'spans', cast(array() as array<struct<start: int, end: int>>))"
    return f"aggregate({turns}, {none}, (done, t) -> {step}, done -> done.spans)".format(turn="t")


def format_preferences(chosen: DataFrame, rejected: DataFrame, id_column: str = "conv_id",
                       trained_role: str = "assistant") -> DataFrame:
    """Format pairs of conversations, each given as rows (id, ``turn``, ``role``, ``text``).

    The prompt is the longest run of first turns with the same role and text in both; when one
    conversation is contained in the other, its completion is empty. Returns one row for each id
    of either table: id, ``prompt_turns``, ``prompt``, ``chosen``, ``rejected``, and
    ``chosen_mask`` and ``rejected_mask``, which list the character spans ``start`` (from 0) to
    ``end`` of the completion that a loss covers: body and end mark of each ``trained_role``
    turn. Turns follow each other by number, nulls first; of turns with the same number the one
    with the smaller role, then text, comes first. Rows with a null id are left out, as they
    belong to no pair; other columns are ignored.
    """
    sides = [turns.select(F.col(id_column).alias("id"), F.lit(side).alias("side"), F.struct("turn", "role", "text").alias("said"))
             for side, turns in enumerate((chosen, rejected))]
    pairs = sides[0].unionByName(sides[1]).where("id is not null").groupBy("id").agg(
        F.expr("sort_array(collect_list(said) filter (where side = 0))").alias("c"),
        F.expr("sort_array(collect_list(said) filter (where side = 1))").alias("r"))
    same = "zip_with(c, r, (a, b) -> a is not null and b is not null and a.role <=> b.role and a.text <=> b.text)"
    cut = (pairs.withColumn("same", F.expr(same))
           .withColumn("prompt_turns", F.expr("if(array_contains(same, false), cast(array_position(same, false) as int) - 1, size(same))"))
           .selectExpr("id", "prompt_turns", "slice(c, 1, prompt_turns) as shared",
                       "slice(c, prompt_turns + 1, size(c)) as c", "slice(r, prompt_turns + 1, size(r)) as r"))
    role = "'" + trained_role.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return cut.selectExpr(
        f"id as `{id_column}`", "prompt_turns", f"{rendered('shared')} as prompt", f"{rendered('c')} as chosen", f"{rendered('r')} as rejected",
        f"{loss_spans('c', role)} as chosen_mask", f"{loss_spans('r', role)} as rejected_mask")
