"""Chat logs to training texts, without the snapshots that a longer log of the same conversation contains."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Turns of a conversation that are summed, sorted or rendered together.
BLOCK = 256


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Two 64-bit hashes of each conversation up to and including each turn.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returns
    ``conv_id``, ``turn``, ``a``, ``b`` and ``last`` (whether the turn is the
    conversation's last). Each turn's hash covers its number, role and text, and
    the hashes add up along the conversation: first within blocks of turns,
    then over the blocks, so a very long conversation is no single task.
    """
    number = F.coalesce(F.col("turn"), F.lit(-1))
    parts = [F.xxhash64(F.lit(seed), number, F.col("role").isNull(), "role", F.col("text").isNull(), "text").cast("decimal(38,0)") for seed in (1, 2)]
    each = turns.select("conv_id", number.alias("turn"), parts[0].alias("a"), parts[1].alias("b")).distinct()
    each = each.groupBy("conv_id", "turn").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    each = each.withColumn("_block", F.floor(F.col("turn") / BLOCK))
    blocks = each.groupBy("conv_id", "_block").agg(F.sum("a").alias("_a"), F.sum("b").alias("_b"), F.max("turn").alias("_last"))
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("decimal(38,0)")
    blocks = blocks.select(
        "conv_id",
        "_block",
        F.coalesce(F.sum("_a").over(earlier), zero).alias("_a"),
        F.coalesce(F.sum("_b").over(earlier), zero).alias("_b"),
        F.max("_last").over(whole).alias("_last"),
    )
    inside = Window.partitionBy("conv_id", "_block").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    return each.join(blocks, ["conv_id", "_block"]).select(
        "conv_id",
        "turn",
        (F.sum("a").over(inside) + F.col("_a")).alias("a"),
        (F.sum("b").over(inside) + F.col("_b")).alias("b"),
        (F.col("turn") == F.col("_last")).alias("last"),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The ``conv_id`` of conversations that no longer one begins with; of equal ones, the smallest id stays.

    Rows that repeat a turn count once; turns that share a number belong
    together whatever their order. A conversation without an id is left out.
    """
    hashes = prefix_hashes(turns.filter("conv_id is not null"))
    ends = hashes.filter("last").groupBy("a", "b").agg(F.min("conv_id").alias("conv_id"))
    inner = hashes.filter("not last").select("a", "b").distinct()
    return ends.join(inner, ["a", "b"], "left_anti").select("conv_id")


def rendered_chats(turns: DataFrame, start: str = "<|im_start|>", end: str = "<|im_end|>") -> DataFrame:
    """Every maximal conversation as one training text: ``conv_id``, ``n_turns`` and ``text``.

    A turn becomes its role and text between the two markers; a null role is
    "user", a null text is empty, and markers inside a text are taken out, so
    no turn can pose as another. Turns are sorted and joined BLOCK at a time,
    and the blocks then make up the conversation.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    for marker in (start, end):
        text = F.replace(text, F.lit(marker), F.lit(""))
    number = F.coalesce(F.col("turn"), F.lit(-1))
    part = F.greatest(F.floor(number / BLOCK), F.lit(0)).cast("int")
    shown = F.concat(F.lit(start), F.coalesce("role", F.lit("user")), F.lit("\n"), text, F.lit(end), F.lit("\n"))
    kept = turns.join(maximal_conversations(turns), "conv_id", "left_semi")
    rows = kept.select("conv_id", part.alias("part"), number.alias("turn"), shown.alias("shown")).distinct()
    sorted_ = F.array_sort(F.collect_list(F.struct("turn", "shown")))
    blocks = rows.groupBy("conv_id", "part").agg(sorted_.alias("_turns")).select(
        "conv_id", F.size("_turns").alias("n"), F.struct("part", F.array_join(F.transform("_turns", lambda t: t["shown"]), "").alias("text")).alias("block")
    )
    whole = blocks.groupBy("conv_id").agg(F.sum("n").cast("int").alias("n_turns"), F.array_sort(F.collect_list("block")).alias("blocks"))
    return whole.select("conv_id", "n_turns", F.array_join(F.col("blocks.text"), "").alias("text"))
