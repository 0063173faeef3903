"""Format preference data: one prompt with a chosen and a rejected completion.

The two conversations of a pair start alike. Their longest common prefix of turns
becomes the prompt and is rendered once; the remaining turns of each side become
its completion. Only what the assistant says in a completion is trained on, so
each completion comes with the places of those parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def format_preferences(turns: DataFrame) -> DataFrame:
    """Render pairs given as rows ``pair_id, side, turn, role, text``; ``side`` is ``chosen`` or ``rejected``.

    Returns one row per pair: ``pair_id, prompt, chosen, rejected, chosen_spans,
    rejected_spans``. Spans are ``start, end`` code points of the assistant's words
    and their end mark. A pair is one training example, so however long it is, its
    completions stay with their whole prompt.

    Rows without a pair, a turn or a known side are left out. Of several texts for
    one turn the smallest counts. Null roles read as ``user``, null texts as empty.
    Sides that are equal throughout give empty completions.
    """
    rows = (turns.where(F.col("pair_id").isNotNull() & F.col("turn").isNotNull() & F.col("side").isin("chosen", "rejected"))
            .select("pair_id", "side", "turn", F.struct(F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("said")))
    side = lambda name: F.min(F.when(F.col("side") == name, F.col("said"))).alias(name)
    paired = rows.groupBy("pair_id", "turn").agg(side("chosen"), side("rejected"))
    forks = paired.groupBy("pair_id").agg(F.min(F.when(~F.col("chosen").eqNullSafe(F.col("rejected")), F.col("turn"))).alias("fork"))
    placed = paired.join(forks, "pair_id").withColumn("shared", F.col("fork").isNull() | (F.col("turn") < F.col("fork")))
    part = lambda name, shared: F.sort_array(F.collect_list(F.when((F.col("shared") == shared) & F.col(name).isNotNull(), F.struct("turn", F.col(name).alias("said")))))
    whole = placed.groupBy("pair_id").agg(part("chosen", True).alias("p"), part("chosen", False).alias("c"), part("rejected", False).alias("r"))
    return whole.select("pair_id", _rendered(F.col("p")).alias("prompt"), _rendered(F.col("c")).alias("chosen"),
                           _rendered(F.col("r")).alias("rejected"), _spoken(F.col("c")).alias("chosen_spans"), _spoken(F.col("r")).alias("rejected_spans"))


def _opening(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), turn["said"]["role"], F.lit("\n"))


def _turn(turn: Column) -> Column:
    return F.concat(_opening(turn), turn["said"]["text"], F.lit(f"{TURN_END}\n"))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, _turn), "")


def _spoken(turns: Column) -> Column:
    """Places of the assistant's words, each with its end mark."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("found"))

    def step(done: Column, turn: Column) -> Column:
        end = done["at"] + F.length(_turn(turn))
        span = F.struct((done["at"] + F.length(_opening(turn))).alias("start"), (end - 1).alias("end"))
        return F.struct(end.alias("at"), F.when(turn["said"]["role"] == "assistant", F.concat(done["found"], F.array(span))).otherwise(done["found"]).alias("found"))

    return F.aggregate(turns, start, step, lambda done: done["found"])
