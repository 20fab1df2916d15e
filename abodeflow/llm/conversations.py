"""Chat logs as training text, with cumulative snapshots folded into the longest one.

Chat services often log a conversation again after each turn, so one log entry is the
beginning of the next.  A rolling hash over its turns names every beginning of every
conversation; a conversation that is the beginning of a longer one is left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from abodeflow.sources.workspace import written

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns`` and ``n_logged`` of the conversations that begin no longer one.

    ``turns``: ``conv_id``, ``turn``, ``role``, ``text``.  Turns are compared by role and
    text in their order.  Of equal conversations the one with the smallest id stays, and
    ``n_logged`` counts them.
    """
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "a", "b")
    rolling = by_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefixes = written(
        turns.select("conv_id", "turn", F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "text", "role").alias("b"))
        .withColumn("turns", F.row_number().over(by_turn)).withColumn("size", F.count("*").over(Window.partitionBy("conv_id")))
        # Hashes carry the turn's place, so their running XOR depends on the order.
        .select("conv_id", "turns", "size", F.bit_xor(F.xxhash64("turns", "a")).over(rolling).alias("a"),
                F.bit_xor(F.xxhash64("turns", "b")).over(rolling).alias("b")), "conversations")
    prefix = ["turns", "a", "b"]
    whole = prefixes.where("turns = size").groupBy(*prefix).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_logged"))
    beginnings = prefixes.where("turns < size").select(*prefix).distinct()
    return whole.join(beginnings, prefix, "left_anti").select("conv_id", F.col("turns").alias("n_turns"), "n_logged")


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns``, ``n_logged`` and ``text``, one row a maximal conversation.

    ``text`` has each turn between markers, after its role.  Markers that a turn's own text
    holds are broken up by a space.  Repeated rows count once; turns with the same number
    stand in the order of role and text; null roles and texts are empty; turns without a
    ``conv_id`` form one conversation.  Other columns are left out.
    """
    said = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    kept = maximal_conversations(said).withColumnRenamed("conv_id", "kept_id")
    safe = F.replace(F.col("t.text"), F.lit("<|im_"), F.lit("<| im_"))
    line = F.concat(F.lit(TURN_START), "t.role", F.lit("\n"), safe, F.lit(TURN_END + "\n"))
    lines = said.select("conv_id", F.struct("turn", F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "text", "role").alias("b"), "role", "text").alias("t"))
    return (
        lines.select("conv_id", F.struct("t.turn", "t.a", "t.b", line.alias("line")).alias("said"))
        .join(kept, F.col("conv_id").eqNullSafe(F.col("kept_id")))
        .groupBy("conv_id", "n_turns", "n_logged").agg(F.array_join(F.sort_array(F.collect_list("said"))["line"], "").alias("text"))
    )
