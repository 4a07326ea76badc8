"""Deterministic upserts of keyed node and edge tables.

A table receives *writes*: DataFrames of rows that each carry the key and some
of the table's properties, stamped with an order number ``ord``. Stored rows
rank lowest. For each key, every property group takes its values from the
latest write that carries the group; within one write the row whose properties
are greatest, compared in column order, wins. Exact repeats therefore collapse,
and the result depends neither on row order nor on partitioning.

All of it is one ``groupBy(key).agg(max(struct(...)))``: ``max`` aggregates
partially before the shuffle, so a key holding a large share of the rows is
combined map-side instead of landing whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caregraph.functions.scalar import UNKNOWN

OVERWRITE = "overwrite"
KEEP_KNOWN = "keep_known"
INSERT_IF_ABSENT = "insert_if_absent"
STORED_ORD = 0


@dataclass(frozen=True)
class TableSpec:
    """A keyed table: its key columns, property columns in ranking order, and
    property groups that writes patch independently (default: one group)."""

    name: str
    key: tuple[str, ...]
    props: tuple[str, ...] = ()
    groups: tuple[tuple[str, ...], ...] = ()
    kind: str = "node"
    src: tuple[str, tuple[str, ...]] | None = None
    dst: tuple[str, tuple[str, ...]] | None = None

    @property
    def columns(self) -> tuple[str, ...]:
        return self.key + self.props

    @property
    def prop_groups(self) -> tuple[tuple[str, ...], ...]:
        return self.groups or ((self.props,) if self.props else ())


@dataclass
class Write:
    """Rows written to one table at position ``ord`` of a load."""

    table: str
    rows: DataFrame
    ord: int
    policy: str = OVERWRITE
    meta: dict = field(default_factory=dict)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name; duplicates stay."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def _prop_types(spec: TableSpec, frames: Sequence[DataFrame]) -> dict[str, T.DataType]:
    types: dict[str, T.DataType] = {}
    for df in frames:
        for f in df.schema.fields:
            types.setdefault(f.name, f.dataType)
    # A property no write carries stays null; the load time keeps its own type.
    for p in spec.props:
        types.setdefault(p, T.TimestampType() if p == "currenttimestamp" else T.StringType())
    return types


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def key_not_null(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows with a null key form no node or edge."""
    cond = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    return df.filter(cond)


def resolve(
    spec: TableSpec,
    writes: Sequence[tuple[DataFrame, int]],
    stored: DataFrame | None = None,
    stored_ord: int = STORED_ORD,
) -> DataFrame:
    """Resolves writes (and stored rows, ranked at ``stored_ord``, lowest by default) into one row per key.

    Giving stored rows the same rank as a table's only write makes the merge
    depend on values alone, so batches may arrive in any order.
    """
    frames = [(stored, stored_ord)] if stored is not None else []
    frames += list(writes)
    types = _prop_types(spec, [df for df, _ in frames])
    groups = spec.prop_groups
    if not groups:
        parts = [key_not_null(df.select(*spec.key), spec.key) for df, _ in frames]
        return union_all(parts).distinct()

    parts = []
    not_null = " AND ".join(f"{_q(k)} IS NOT NULL" for k in spec.key)
    for df, ord_ in frames:
        present = set(df.columns)
        row = f"named_struct('_ord', {ord_}, " + ", ".join(
            f"'{p}', {_q(p) if p in present else f'CAST(NULL AS {types[p].simpleString()})'}" for p in spec.props
        ) + ")"
        cols = [_q(k) for k in spec.key]
        for i, group in enumerate(groups):
            carried = all(p in present for p in group)
            cols.append(f"{row if carried else 'CAST(NULL AS ' + row_type(spec, types).simpleString() + ')'} AS _g{i}")
        parts.append(df.filter(not_null).selectExpr(*cols))
    merged = union_all(parts).groupBy(*spec.key).agg(*[F.max(f"_g{i}").alias(f"_g{i}") for i in range(len(groups))])
    owner = {p: i for i, g in enumerate(groups) for p in g}
    return merged.select(*spec.key, *[F.col(f"_g{owner[p]}")[p].alias(p) for p in spec.props])


def row_type(spec: TableSpec, types: dict[str, T.DataType]) -> T.StructType:
    return T.StructType(
        [T.StructField("_ord", T.IntegerType(), False)] + [T.StructField(p, types[p], True) for p in spec.props]
    )


def resolve_codes(
    writes: Sequence[tuple[DataFrame, int, str]],
    key: Sequence[str] = ("CODE",),
    stored: DataFrame | None = None,
    description: str = "DESCRIPTION",
) -> DataFrame:
    """Resolves a code dictionary written under three policies.

    ``overwrite`` replaces the description, ``keep_known`` inserts new codes
    but replaces a description only with one other than 'UNKNOWN', and
    ``insert_if_absent`` only adds unseen codes. Within one write the greatest
    eligible description wins. The final description is the one of the last
    write that set it; a code never set keeps what its first write inserted.
    """
    key = list(key)
    frames = [(stored, STORED_ORD, OVERWRITE)] if stored is not None else []
    frames += list(writes)
    parts = []
    for df, ord_, policy in frames:
        d = F.col(description)
        if policy == OVERWRITE:
            sets = F.lit(True)
        elif policy == KEEP_KNOWN:
            sets = d.isNotNull() & (d != UNKNOWN)
        else:
            sets = F.lit(False)
        parts.append(
            key_not_null(df, key).select(
                *key,
                F.when(sets, F.struct(F.lit(ord_).alias("o"), d.alias("d"))).alias("_set"),
                F.struct(F.lit(-ord_).alias("o"), d.alias("d")).alias("_first"),
            )
        )
    merged = union_all(parts).groupBy(*key).agg(F.max("_set").alias("_set"), F.max("_first").alias("_first"))
    return merged.select(*key, F.coalesce(F.col("_set.d"), F.col("_first.d")).alias(description))


def match_endpoints(
    edges: DataFrame,
    src_nodes: DataFrame | None,
    src_key: Sequence[str],
    dst_nodes: DataFrame | None,
    dst_key: Sequence[str],
) -> DataFrame:
    """Keeps edges whose two endpoints exist (two left semi joins on the typed key columns)."""
    out = edges
    for nodes, node_key, prefix in ((src_nodes, src_key, "src_"), (dst_nodes, dst_key, "dst_")):
        if nodes is None:
            continue
        keys = nodes.select(*[F.col(k).alias(prefix + k) for k in node_key])
        out = out.join(keys, [prefix + k for k in node_key], "left_semi")
    return out


def match_partial_key(rows: DataFrame, nodes: DataFrame, on: dict[str, str], node_key: Sequence[str], prefix: str) -> DataFrame:
    """Matches rows to every node sharing part of its key, returning the node's full key.

    ``on`` maps row columns to node key columns; each match yields one row.
    """
    renamed = nodes.select(*[F.col(k).alias(prefix + k) for k in node_key]).distinct()
    cond = reduce(lambda a, b: a & b, [rows[r] == renamed[prefix + n] for r, n in on.items()])
    return rows.join(renamed, cond, "inner")
