"""Chat transcripts for training: drop logged snapshots of longer conversations, then render.

A chat service that logs a conversation after every turn leaves its beginning behind as
separate conversations. A hash that rolls over the turns gives every prefix of a conversation
a value of its own, so joins on those values find the snapshots without comparing texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabstack.sources.sinks import materialize

PREFIX = ["turns", "hash_a", "hash_b"]


def _turn_hashes() -> list[Column]:
    """Two independent hashes of a turn's role and text, in which null differs from empty."""
    content = [F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    return [F.xxhash64(F.lit(salt), *content).alias(name) for salt, name in ((1, "turn_a"), (2, "turn_b"))]


def turn_prefixes(conversations: DataFrame) -> DataFrame:
    """A row for each prefix of each conversation: conv_id, its PREFIX columns, is_whole.

    A prefix hash is the sum, over its turns, of a hash of their place and content, so a
    running sum in turn order yields all of them in one pass. Texts are hashed before they
    would have to be moved. Repeated rows count once; rows of one turn that differ stand in
    the order of their hashes.
    """
    rows = conversations.select("conv_id", "turn", *_turn_hashes()).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "turn_a", "turn_b")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumns({"turns": F.row_number().over(order), "is_whole": F.lead(F.lit(False), 1, True).over(order)})
    sums = [F.sum(F.xxhash64("turns", c).cast("decimal(20,0)")).over(upto).alias(h) for c, h in (("turn_a", "hash_a"), ("turn_b", "hash_b"))]
    return placed.select("conv_id", "turns", *sums, "is_whole")


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns, copies) of the conversations that no longer one begins with.

    Of conversations with the same turns the smallest conv_id stays; ``copies`` counts them.
    """
    prefixes = materialize(turn_prefixes(conversations), "chat-prefixes")
    whole = prefixes.where("is_whole").groupBy(*PREFIX).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    continued = prefixes.where("not is_whole").select(*PREFIX).distinct()
    return whole.join(continued, PREFIX, "left_anti").select("conv_id", "turns", "copies")


def render_conversations(conversations: DataFrame) -> DataFrame:
    """(conv_id, n_turns, n_copies, text) of each maximal conversation, in ChatML.

    Each turn reads ``<|im_start|>role``, its text and ``<|im_end|>`` on lines of their own.
    A null role is written as ``unknown``, a null text as an empty one. Repeated rows are
    written once; rows with a null conv_id belong to one conversation. Other columns are
    ignored and an empty table gives an empty result.
    """
    kept = materialize(maximal_conversations(conversations), "chat-maximal").withColumnRenamed("conv_id", "kept_id")
    rows = conversations.select("conv_id", "turn", *_turn_hashes(), "role", "text").join(kept, F.col("conv_id").eqNullSafe(F.col("kept_id")))
    turn = F.struct("turn", "turn_a", "turn_b", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = rows.groupBy("conv_id", "turns", "copies").agg(F.sort_array(F.collect_set(turn)).alias("said"))
    lines = F.transform("said", lambda t: F.concat(F.lit("<|im_start|>"), t["role"], F.lit("\n"), t["text"], F.lit("<|im_end|>\n")))
    return grouped.select("conv_id", F.col("turns").alias("n_turns"), F.col("copies").alias("n_copies"), F.array_join(lines, "").alias("text"))
