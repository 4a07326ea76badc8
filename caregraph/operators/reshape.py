"""Reshaping: repeated columns into rows, roles into typed edges, edges reversed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_columns(df: DataFrame, ids: Sequence[str], columns: Sequence[str], value: str) -> DataFrame:
    """Turns ``columns`` into rows of (ids..., value); slot position is not kept, nulls are."""
    return df.unpivot(list(ids), list(columns), "_slot", value).drop("_slot")


def unpivot_groups(df: DataFrame, ids: Sequence[str], slots: Sequence[Mapping[str, str]]) -> DataFrame:
    """Turns each slot (a mapping output name -> column) into a row, in one pass over ``df``.

    Every slot must map the same output names.
    """
    structs = [F.struct(*[F.col(src).alias(dst) for dst, src in slot.items()]) for slot in slots]
    return df.select(*ids, F.inline(F.array(*structs)))


def role_edges(
    df: DataFrame, dst: Mapping[str, str], roles: Sequence[tuple[str, str]], role_column: str = "TYPE"
) -> DataFrame:
    """One row per (row, role): ``src_Id`` from the role's column, ``dst`` columns, and the role tag.

    ``position`` records the role's order, so the last role written can win.
    """
    entries = [
        F.struct(F.lit(i).alias("position"), F.col(col).alias("src_Id"), F.lit(role).alias(role_column))
        for i, (col, role) in enumerate(roles)
    ]
    return df.select(*[F.col(s).alias(t) for t, s in dst.items()], F.inline(F.array(*entries)))


def reverse_edges(edges: DataFrame, drop: Sequence[str] = ()) -> DataFrame:
    """Swaps source and target of edge rows, dropping the listed properties."""
    renamed = {}
    for c in edges.columns:
        if c.startswith("src_"):
            renamed[c] = "dst_" + c[4:]
        elif c.startswith("dst_"):
            renamed[c] = "src_" + c[4:]
    out = edges.drop(*drop)
    return out.select(*[F.col(c).alias(renamed.get(c, c)) for c in out.columns])


def unwind(df: DataFrame, column: str, optional: bool = False) -> DataFrame:
    """One row per element of a list; an empty or null list gives none, or one with a null if ``optional``."""
    return df.withColumn(column, F.explode_outer(column) if optional else F.explode(column))
