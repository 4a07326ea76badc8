"""Relational building blocks: key restriction, counts, ranking and ordered numbering."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def restrict_to_keys(df: DataFrame, keys: DataFrame, on: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Keeps rows of ``df`` whose key appears in ``keys`` (a left semi join, never a driver-side list).

    ``on`` maps columns of ``df`` to columns of ``keys``.
    """
    mapping = dict(on) if isinstance(on, Mapping) else {c: c for c in on}
    cond = reduce(lambda a, b: a & b, [df[l] == keys[r] for l, r in mapping.items()])
    return df.join(keys, cond, "left_semi")


def join_all(dfs: Sequence[DataFrame], key: str) -> DataFrame:
    """Inner-joins any number of tables on one key."""
    return reduce(lambda a, b: a.join(b, key, "inner"), dfs)


# Tasks that share the rows of a frequent key.
SPREAD = 16


def join_shared(df: DataFrame, shared: DataFrame, column: str, key: str, by: str) -> DataFrame:
    """Left join with ``shared``, of which few rows belong to many of ``df``; its ``key`` is dropped.

    The rows of a key are dealt out by a hash of ``by``, and each part meets a
    copy of the shared row, so no task gets all rows of a frequent key or of none.
    """
    parts = df.withColumn("_part", F.pmod(F.xxhash64(by), F.lit(SPREAD)).cast("int"))
    copies = shared.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return parts.join(copies, (parts[column] == copies[key]) & (parts["_part"] == copies["_copy"]), "left").drop(key, "_part", "_copy")


# Rows that one task holds in memory while it joins or compares them.
ROWS_PER_TASK = 250_000


def spread_by_key(df: DataFrame, key: Sequence[str], rows: int) -> DataFrame:
    """``df`` partitioned by ``key`` for a join with ``rows`` rows, so that a task's share of them stays the same however many there are.

    The other side of the join moves into these partitions, and an
    aggregation of the result on the key, or on more columns, keeps them.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, -(-rows // ROWS_PER_TASK)), *key)


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*columns).distinct()


def record_counts(tables: Mapping[str, DataFrame], name: str = "table_name", count: str = "rows") -> DataFrame:
    """Row count of each table, one row per table, zero counts included."""
    parts = [df.agg(F.count(F.lit(1)).alias(count)).select(F.lit(t).alias(name), count) for t, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def count_by_key(df: DataFrame, key: str | Sequence[str], column: str, alias: str = "count") -> DataFrame:
    """Grouped count of non-null values; aggregated partially before the shuffle."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(column).alias(alias))


def collect_by_key(df: DataFrame, key: str | Sequence[str], value: Column, alias: str) -> DataFrame:
    """Gathers distinct values of each key into one sorted list."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.sort_array(F.collect_set(value)).alias(alias))


def sort_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.orderBy(*columns)


def preview(df: DataFrame, n: int = 20, order: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows, ordered by ``order`` (default: every column) so the preview is repeatable."""
    return df.orderBy(*(order or df.columns)).limit(n)


def top_k(df: DataFrame, order: Sequence[Column], k: int = 20, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 1.

    ``orderBy().limit()`` plans as a per-partition top-k merged once, so only
    ``k`` rows per partition ever move.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column], k: int = 3, rank: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each key in ``order``, numbered from 1.

    Filtering on ``row_number`` lets Spark insert a partial group limit before
    the shuffle, so a key with very many rows sends at most ``k`` per partition.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("bigint")).filter(F.col(rank) <= k)


def number_within_groups(
    df: DataFrame, group: Sequence[str], order: Sequence[str], name: str = "position"
) -> DataFrame:
    """Numbers each group's rows from 1 in ``order`` without gathering a group in one task.

    Rows are range-partitioned on (group, order), so a very large group spans
    several sorted partitions. Each row's number is its offset within its
    partition plus the count of the group's rows in earlier partitions, taken
    from a small per-(group, partition) summary. Ties in ``order`` are broken
    by the remaining columns, so the numbering is repeatable.

    The range-partitioned rows are checkpointed into the session's shared
    checkpoint folder, so the numbering and the summary read the very same
    partitions (a second range shuffle could sample different bounds), and a
    lost executor is recovered from the checkpoint rather than recomputed.
    """
    from caregraph.session import work_dir

    spark = df.sparkSession
    work_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = df.columns
    tie_break = [c for c in columns if c not in set(group) | set(order)]
    sort_cols = [F.col(c).asc_nulls_first() for c in [*group, *order, *tie_break]]
    ranged = (
        df.repartitionByRange(parts, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    summary = ranged.groupBy(*group, "_part").agg(F.min("_mono").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(
        *[F.col(g).alias("_o_" + g) for g in group],
        F.col("_part").alias("_o_part"),
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
    )
    cond = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col("_o_" + g)) for g in group]) & (
        F.col("_part") == F.col("_o_part")
    )
    joined = ranged.join(offsets, cond, "inner").select(
        *columns,
        (F.col("_mono") - F.col("_first") + F.col("_before") + 1).cast("bigint").alias(name),
    )
    return joined


def union_tagged(tables: Mapping[str, DataFrame], key: str, tag: str = "table_name", alias: str | None = None) -> DataFrame:
    """Distinct keys of each table, tagged with the table's name, in one bag."""
    out = alias or key
    parts = [df.select(F.col(key).alias(out)).distinct().withColumn(tag, F.lit(name)) for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)
