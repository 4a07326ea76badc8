"""Merkle manifests: digests of every document, combined into one root, and proofs that a document belongs to it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregraph.operators.relational import number_within_groups
from caregraph.session import checkpointed

# Children of a node.
FAN = 8


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)


def record_digest(fields: Sequence[Column]) -> Column:
    """The digest of a record: each field as its length in UTF-8 bytes, a colon and its value, a null as ``-``."""
    parts = [F.coalesce(F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"), f.cast("string")), F.lit("-")) for f in fields]
    return _digest(F.concat(*parts))


@dataclass
class Manifest:
    """A root over one tree per group of documents.

    ``leaves``: ``tree``, ``rank`` (from 0 within its tree), ``leaf`` and the columns asked for.
    ``levels``: for each height from 1 on, the ``children`` (digests) of every ``digest``.
    ``tops``: ``tree``, ``group``, ``subroot`` and ``height`` of each tree.
    ``upper``: as ``levels``, for the tree over the subroots, with ``root`` (one row; none without documents).
    """

    leaves: DataFrame
    tops: DataFrame
    root: DataFrame
    levels: list[DataFrame] = field(default_factory=list)
    upper: list[DataFrame] = field(default_factory=list)


def _tree(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Joins runs of FAN nodes until each tree has one left.

    ``nodes`` has ``tree``, ``n`` (nodes of that tree), ``rank`` and
    ``digest``. Returns the levels above them and the last node of each tree.
    Each level has an eighth of the rows below it and is written before the
    next one reads it; only the size of the largest tree reaches the driver.
    """
    levels = []
    tops = nodes.filter("n = 1").select("tree", F.lit(0).alias("height"), "digest")
    most = nodes.agg(F.max("n")).first()[0] or 0
    while most > 1:
        runs = nodes.filter("n > 1").groupBy("tree", "n", F.expr(f"rank div {FAN}").alias("run"))
        joined = runs.agg(F.sort_array(F.collect_list(F.struct("rank", "digest"))).alias("nodes")).withColumn("children", F.col("nodes.digest"))
        nodes = checkpointed(
            joined.select("tree", F.ceil(F.col("n") / FAN).alias("n"), F.col("run").alias("rank"), _digest(F.array_join("children", "")).alias("digest"), "children")
        )
        levels.append(nodes)
        tops = tops.union(nodes.filter("n = 1").select("tree", F.lit(len(levels)), "digest"))
        most = -(-most // FAN)
    return levels, tops


def build_manifest(docs: DataFrame, fields: Sequence[str], group: str, order: str, keep: Sequence[str] = ()) -> Manifest:
    """The manifest of ``docs``: a leaf per row from ``fields``, a tree per ``group``, leaves in ``order``.

    Rows with equal ``order`` follow their digests, so the root does not
    depend on how rows are stored; a null comes before any value, as row and
    as group. Equal rows are leaves of their own. Columns in ``keep`` stay
    beside each leaf, all others are left behind.
    """
    rows = docs.select(F.col(group).cast("string").alias("group"), F.col(order).alias("order"), record_digest([docs[f] for f in fields]).alias("leaf"), *keep)
    placed = number_within_groups(rows, ["group"], ["order", "leaf"])
    sizes = checkpointed(placed.groupBy("group").agg(F.count(F.lit(1)).alias("n")))
    trees = sizes.count()
    named = number_within_groups(sizes.withColumn("all", F.lit(0)), ["all"], ["group"]).select((F.col("position") - 1).alias("tree"), F.col("group").alias("name"), "n")
    leaves = placed.join(named, placed["group"].eqNullSafe(named["name"])).select("tree", "n", (F.col("position") - 1).alias("rank"), "leaf", *keep)
    levels, tops = _tree(leaves.select("tree", "n", "rank", F.col("leaf").alias("digest")))
    tops = checkpointed(tops.join(named.drop("n"), "tree").select("tree", F.col("name").alias("group"), F.col("digest").alias("subroot"), "height"))
    upper, root = _tree(tops.select(F.lit(0).alias("tree"), F.lit(trees).cast("long").alias("n"), F.col("tree").alias("rank"), F.col("subroot").alias("digest")))
    return Manifest(leaves.drop("n"), tops, root.select(F.col("digest").alias("root")), levels, upper)


def _others(children: Column, chosen: Column) -> Column:
    """What stands before and after a child in its run, each as one text."""
    return F.struct(
        F.array_join(F.slice(children, F.lit(1), chosen.cast("int")), "").alias("before"),
        F.array_join(F.slice(children, (chosen + 2).cast("int"), F.lit(FAN)), "").alias("after"),
    )


def _descended(nodes: DataFrame, level: DataFrame) -> DataFrame:
    """From ``nodes`` (``digest``, ``rank``, ``path``) to all their children, each with its siblings added to the path.

    Children are looked up by digest alone: nodes of equal content share one record.
    """
    records = level.groupBy("digest").agg(F.first("children").alias("children"))
    rest = [c for c in nodes.columns if c not in ("digest", "rank", "path")]
    opened = nodes.join(records, "digest").select(*rest, "rank", "path", "children", F.posexplode("children").alias("digit", "digest"))
    path = F.concat("path", F.array(_others(F.col("children"), F.col("digit"))))
    return opened.select(*rest, "digest", (F.col("rank") * FAN + F.col("digit")).alias("rank"), path.alias("path"))


def proofs(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """``requests`` (rows of ``manifest.leaves``) with ``subroot``, ``root`` and ``path``.

    ``path`` holds the siblings at each level from the leaf up to the root, as
    ``before`` and ``after``. The way down from the root to the runs of leaves
    is walked once for all requests that share it, digit by digit of the rank;
    a request then picks its place in the last run. Only paths of runs are
    shuffled, an eighth as many as there are leaves.
    """
    none = F.array().cast("array<struct<before:string,after:string>>")
    nodes = manifest.root.select(F.col("root").alias("digest"), "root", F.lit(0).cast("long").alias("rank"), none.alias("path"))
    for level in reversed(manifest.upper):
        nodes = _descended(nodes, level)
    starts = checkpointed(nodes.withColumnRenamed("rank", "tree").join(manifest.tops.select("tree", "subroot", "height"), "tree").withColumn("rank", F.lit(0).cast("long")))
    columns = ["tree", "root", "subroot", "digest", "rank", "path"]
    alone = starts.filter("height = 0").select(*columns, F.lit(None).cast("array<string>").alias("children"))
    runs = alone
    if manifest.levels:
        nodes = starts.filter(F.col("height") == len(manifest.levels)).select(columns)
        for height in range(len(manifest.levels) - 1, 0, -1):
            nodes = _descended(nodes, manifest.levels[height]).select(columns).union(starts.filter(F.col("height") == height).select(columns))
        last = manifest.levels[0].groupBy("digest").agg(F.first("children").alias("children"))
        runs = nodes.join(last, "digest").select(*columns, "children").union(alone)
    runs = runs.select("tree", F.col("rank").alias("run"), "root", "subroot", "path", "children")
    found = requests.withColumn("run", F.expr(f"rank div {FAN}")).join(runs, ["tree", "run"])
    last = F.when(F.col("children").isNull(), none).otherwise(F.array(_others(F.col("children"), F.col("rank") % FAN)))
    return found.select(*requests.columns, "subroot", "root", F.reverse(F.concat("path", last)).alias("path"))


def siblings_digest(path: Column) -> Column:
    """One digest over all siblings of a path, from the leaf up, left to right."""
    return _digest(F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), ""))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to: the manifest's own, if neither was changed."""
    return F.aggregate(path, leaf, lambda node, run: _digest(F.concat(run["before"], node, run["after"])))
