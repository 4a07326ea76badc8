"""Mixing sources to target weights, by budgets that flow down a tree such as domain, language, source."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caregraph.llm.tables import broadcast_if_small
from caregraph.session import checkpointed

Weights = Mapping[str, Mapping[str, float]]


def word_count(text: str = "text") -> Column:
    """Blanks and line ends plus one, 0 for an empty or null text: cheap enough to count anew in each pass."""
    without = F.replace(F.replace(F.col(text), F.lit(" "), F.lit("")), F.lit("\n"), F.lit(""))
    return F.when(F.octet_length(text) > 0, F.octet_length(text) - F.octet_length(without) + 1).otherwise(0).cast("long")


def _weight(level: str, weights: Weights) -> Column:
    given = weights.get(level) or {}
    if not given:
        return F.lit(1.0)
    pairs = [F.lit(x) for name, weight in given.items() for x in (name, float(weight))]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), F.col(level)), F.lit(1.0))


def budgets(leaves: DataFrame, levels: Sequence[str], weights: Weights, share: float, epochs: int) -> DataFrame:
    """``leaves`` (levels and ``tokens``) with the ``budget`` of each.

    Going down the tree, a node's budget is divided among its children by
    weight. A child never gets more than it can give (its tokens times
    ``epochs``); what it cannot use goes to its siblings by their weights, and
    only what all of them together cannot use was never given to the parent,
    so it went to the parent's siblings. With the children sorted by capacity
    per weight, the level that all unfilled children reach is a maximum over
    running sums, so each tree level is one window over its nodes.
    """
    above = leaves.agg((F.sum("tokens") * F.lit(min(float(share), float(epochs)))).alias("budget"))
    for depth in range(1, len(levels) + 1):
        parents, level = list(levels[: depth - 1]), levels[depth - 1]
        nodes = leaves.groupBy(*parents, level).agg((F.sum("tokens") * F.lit(float(epochs))).alias("_room"))
        nodes = nodes.withColumn("_weight", _weight(level, weights))
        nodes = nodes.join(above.withColumnRenamed("budget", "_given"), parents) if parents else nodes.crossJoin(F.broadcast(above.withColumnRenamed("budget", "_given")))
        family = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(0))
        order = family.orderBy((F.col("_weight") <= 0), F.try_divide("_room", "_weight"), level)
        filled = F.coalesce(F.sum("_room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        unfilled = F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("_height", F.try_divide(F.col("_given") - filled, unfilled))
        height = F.coalesce(F.max("_height").over(family), F.lit(0.0))
        above = nodes.withColumn("budget", F.least("_room", F.col("_weight") * height)).select(*parents, level, "budget")
    return leaves.join(above, list(levels))


def mixed(
    docs: DataFrame,
    levels: Sequence[str],
    weights: Weights,
    share: float = 1.0,
    epochs: int = 1,
    seed: int = 0,
    tokens: Column | None = None,
) -> DataFrame:
    """``docs`` with its rows chosen so that each leaf of the tree has its budget of tokens.

    ``levels`` names string columns from the root down, ``weights`` the weight
    of their values (1 if not given, 0 for none), ``share`` the wanted size as
    a part of all tokens. Each epoch has its own seeded order of documents; a
    leaf takes whole epochs while its budget lasts, then those documents of
    the next one that begin within what is left. Adds ``epoch`` (from 0) and
    ``tokens`` (words, if no expression is given). A null level is a value of
    its own. Documents without tokens cost nothing and stay with their leaf.
    The order falls into as many slices as the root of the leaf's size: sums
    per slice find the one where the budget ends, and only its rows are sorted.
    """
    names = [f"_level{n}" for n in range(len(levels))]
    tree = [F.coalesce(F.col(level).cast("string"), F.lit("")).alias(name) for level, name in zip(levels, names)]
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns if c not in ("epoch", "tokens")]).alias("_row"), *tree, (word_count() if tokens is None else tokens).alias("_tokens"))
    renamed = {name: weights.get(level, {}) for level, name in zip(levels, names)}

    leaves = checkpointed(rows.groupBy(*names).agg(F.sum("_tokens").alias("tokens"), F.count(F.lit(1)).alias("_rows")))
    plan = budgets(leaves, names, renamed, share, epochs)
    whole = F.when(F.col("tokens") == 0, F.lit(1)).otherwise(F.floor(F.round(F.try_divide("budget", "tokens"), 9))).cast("int")
    plan = plan.withColumn("_whole", whole).withColumn("_rest", F.greatest(F.col("budget") - F.col("_whole") * F.col("tokens"), F.lit(0.0)))
    plan = checkpointed(plan.select(*names, "_whole", "_rest", F.ceil(F.sqrt("_rows")).alias("_slices")))

    place = F.xxhash64(F.lit(seed), F.col("_whole"), F.col("_row.doc_id"))
    slice_ = F.floor(F.shiftrightunsigned("_place", 11) / F.lit(float(1 << 53)) * F.col("_slices"))
    placed = lambda table: rows.join(broadcast_if_small(table), names).withColumn("_place", place).withColumn("_slice", slice_)

    sums = placed(plan).groupBy(*names, "_slice", "_rest").agg(F.sum("_tokens").alias("_sum"))
    before = F.sum("_sum").over(Window.partitionBy(*names).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1))
    last = sums.withColumn("_before", F.coalesce(before, F.lit(0))).filter("_before < _rest").groupBy(*names)
    ends = last.agg(F.max("_slice").alias("_end"), F.max("_before").alias("_before"))
    plan = checkpointed(plan.join(ends, names, "left").fillna({"_end": -1, "_before": 0}))

    chosen = placed(plan)
    sure = chosen.filter("_slice <> _end").withColumn("_taken", F.col("_slice") < F.col("_end"))
    earlier = F.sum("_tokens").over(Window.partitionBy(*names).orderBy("_place", "_row.doc_id").rowsBetween(Window.unboundedPreceding, -1))
    sorted_ = chosen.filter("_slice = _end").withColumn("_taken", F.col("_before") + F.coalesce(earlier, F.lit(0)) < F.col("_rest"))
    times = F.col("_whole") + F.col("_taken").cast("int")
    both = sure.unionByName(sorted_).withColumn("_times", times).filter("_times > 0")
    kept = both.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_times") - 1)))
    return kept.select("_row.*", "epoch", F.col("_tokens").alias("tokens"))
