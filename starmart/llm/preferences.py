"""Preference pairs for training: one prompt, and two completions with loss masks.

Of a chosen and a rejected conversation, the longest common beginning in whole turns is
rendered once, as the prompt. What follows in each is its completion: a list of pieces, of
which only the assistant's words and the mark that ends its turn count for the loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role: string, text: string>>"
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"


def preference_examples(pairs: DataFrame) -> DataFrame:
    """Training examples from rows of ``pair_id``, ``chosen`` and ``rejected``.

    Both conversations are arrays of turns (``role``, ``text``) in order. Returns
    ``pair_id``, ``n_shared`` (turns in the prompt), ``prompt``, and ``chosen`` and
    ``rejected`` as arrays of ``text`` and ``in_loss``. Concatenated, the prompt and a
    completion are the whole rendered conversation.

    Pairs that say nothing have no row: equal conversations, and those where either has no
    assistant turn after the common part. A NULL conversation is an empty one; a NULL role
    or text counts as an empty string. Equal pairs have a row each.
    """
    known = pairs.select("pair_id", *[_clean(side).alias(side) for side in ("chosen", "rejected")])
    length = F.least(F.size("chosen"), F.size("rejected"))
    same = F.zip_with(F.slice("chosen", 1, length), F.slice("rejected", 1, length), lambda a, b: a == b)
    differs = F.array_position(same, False)
    split = known.withColumn("n_shared", F.when(differs > 0, differs - 1).otherwise(length).cast("int"))
    rest = {side: F.slice(side, F.col("n_shared") + 1, F.greatest(F.size(side) - F.col("n_shared"), F.lit(0)))
            for side in ("chosen", "rejected")}
    answered = [F.exists(turns, lambda turn: turn["role"] == "assistant") for turns in rest.values()]
    return (split.where(answered[0] & answered[1])
            .select("pair_id", "n_shared",
                    F.array_join(F.transform(F.slice("chosen", 1, F.col("n_shared")), _rendered), "").alias("prompt"),
                    *[F.flatten(F.transform(turns, _pieces)).alias(side) for side, turns in rest.items()]))


def _clean(side: str) -> Column:
    turns = F.coalesce(F.col(side).cast(TURNS), F.array().cast(TURNS))
    return F.transform(turns, lambda turn: F.struct(
        F.coalesce(turn["role"], F.lit("")).alias("role"), F.coalesce(turn["text"], F.lit("")).alias("text")))


def _header(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), turn["role"], F.lit("\n"))


def _rendered(turn: Column) -> Column:
    return F.concat(_header(turn), turn["text"], F.lit(TURN_END))


def _pieces(turn: Column) -> Column:
    """The turn's header, never in the loss, and its words, in it for the assistant."""
    return F.array(
        F.struct(_header(turn).alias("text"), F.lit(False).alias("in_loss")),
        F.struct(F.concat(turn["text"], F.lit(TURN_END)).alias("text"), (turn["role"] == "assistant").alias("in_loss")))
