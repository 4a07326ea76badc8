"""Graph pattern hops expressed as joins against keyed edge tables.

Edge tables only hold edges whose endpoints exist, so a hop needs no node
table unless it reads the target's properties. Joins use plain equality: a
null never matches.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


_HOPS = count()


def _hop(bound: DataFrame, edges: DataFrame, on: Mapping[str, str], take: Mapping[str, str], how: str) -> DataFrame:
    # Alias the matched edge columns uniquely so nothing clashes with the bound side's names.
    tag = f"_e{next(_HOPS)}_"
    picked = edges.select(
        *[F.col(c).alias(tag + c) for c in on.values()], *[F.col(c).alias(out) for c, out in take.items()]
    )
    cond = reduce(lambda a, b: a & b, [bound[b] == picked[tag + e] for b, e in on.items()])
    joined = bound.join(picked, cond, how)
    return joined.drop(*[tag + c for c in on.values()])


def expand(bound: DataFrame, edges: DataFrame, on: Mapping[str, str], take: Mapping[str, str]) -> DataFrame:
    """Required hop: rows without a matching edge vanish; several matches give several rows."""
    return _hop(bound, edges, on, take, "inner")


def optional_expand(bound: DataFrame, edges: DataFrame, on: Mapping[str, str], take: Mapping[str, str]) -> DataFrame:
    """Optional hop: a row without a match stays, with nulls in the taken columns."""
    return _hop(bound, edges, on, take, "left")


def optional_chain(bound: DataFrame, hops) -> DataFrame:
    """Successive optional hops; a null carries forward and earlier hops stay bound."""
    return reduce(lambda acc, hop: optional_expand(acc, *hop), hops, bound)


def path_value(source: str, source_key: Column, type_: str, target: str, target_key: Column) -> Column:
    """An edge as a value: the labels and keys of both ends, keys as text, and its type."""
    return F.struct(
        F.lit(source).alias("source"),
        source_key.cast("string").alias("source_key"),
        F.lit(type_).alias("type"),
        F.lit(target).alias("target"),
        target_key.cast("string").alias("target_key"),
    )
