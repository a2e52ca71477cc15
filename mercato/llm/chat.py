"""Chat logs as training texts, each conversation once and in full.

Chat systems often log a conversation again after every turn. Each turn gets a
hash of all turns up to it; a conversation whose last hash occurs within a
longer one is a snapshot of that and is left out. Everything runs on DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.storage import keep

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _plain(text: Column) -> Column:
    """Text in which turn markers are broken up, so that it cannot pose as a turn."""
    return F.replace(F.replace(text, F.lit(TURN_START), F.lit("< |im_start|>")), F.lit(TURN_END), F.lit("< |im_end|>"))


def collapse_conversations(conversations: DataFrame) -> DataFrame:
    """One row per longest conversation: ``conv_id``, ``n_turns``, ``n_copies`` and the rendered ``text``.

    Turns are taken in the order of ``turn``. A row that repeats another one
    counts once; of equal conversations the smallest ``conv_id`` stays, and
    ``n_copies`` counts them. A null role is written as ``unknown`` and a null
    text is empty. Rows without a ``conv_id`` are conversations of a single turn.
    """
    role, text = F.coalesce("role", F.lit("unknown")), F.coalesce("text", F.lit(""))
    turns = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    turns = turns.withColumn("lone", F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text")))
    order = Window.partitionBy("conv_id", "lone").orderBy("turn", "role", "text")
    turn = F.struct("turn", "role", "text")
    turns = turns.withColumn("again", turn.eqNullSafe(F.lag(turn).over(order))).where("not again")
    turns = turns.withColumn("place", F.row_number().over(order))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for name, salt in (("hash_a", 1), ("hash_b", 2)):
        turns = turns.withColumn(name, F.bit_xor(F.xxhash64(F.lit(salt), "place", "role", "text")).over(so_far))
    turns = turns.withColumn("last", F.lead("place").over(order).isNull())
    turns = keep(turns.select("conv_id", "lone", "place", "role", "text", "hash_a", "hash_b", "last"), "turns")
    inner = turns.where("not last").select("hash_a", "hash_b").distinct()
    ends = turns.where("last").groupBy("hash_a", "hash_b").agg(F.min(F.struct("conv_id", "lone")).alias("first"), F.count("*").alias("n_copies"))
    longest = ends.join(inner, ["hash_a", "hash_b"], "left_anti")
    chosen = longest.select(F.col("first.conv_id").alias("id"), F.col("first.lone").alias("alone"), "n_copies")
    stay = turns.join(chosen, F.col("conv_id").eqNullSafe(F.col("id")) & F.col("lone").eqNullSafe(F.col("alone")))
    rendered = F.concat(F.lit(TURN_START), _plain(F.col("role")), F.lit("\n"), _plain(F.col("text")), F.lit(TURN_END + "\n"))
    parts = F.sort_array(F.collect_list(F.struct("place", rendered.alias("text"))))
    whole = stay.groupBy("conv_id", "lone", "n_copies").agg(parts.alias("parts"))
    return whole.select("conv_id", F.size("parts").alias("n_turns"), "n_copies", F.array_join("parts.text", "").alias("text"))
