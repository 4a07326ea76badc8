"""Cleaning operators: projections, fills, recodes and upper-casing.

They find columns by type, so one operator serves every source. The usual
order is casts, then fills, then renames and recodes, then upper-casing.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caregraph.functions.scalar import MISSING_NUMBER, MISSING_TIME, UNKNOWN

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def columns_of_type(df: DataFrame, types: tuple, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, types) and f.name not in skip]


def project(df: DataFrame, columns: Mapping[str, str] | Iterable[str]) -> DataFrame:
    """Selects columns; a mapping gives each selected column its output name."""
    if isinstance(columns, Mapping):
        return df.select(*[F.col(src).alias(dst) for src, dst in columns.items()])
    return df.select(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    columns = set(df.columns)
    present = {k: v for k, v in mapping.items() if k in columns}
    return df.withColumnsRenamed(present) if present else df


def cast_matching(df: DataFrame, pattern: str, data_type: T.DataType) -> DataFrame:
    """Casts every column whose name matches ``pattern``; unreadable values become null."""
    regex = re.compile(pattern)
    targets = {c: F.col(c).try_cast(data_type) for c in df.columns if regex.fullmatch(c)}
    return df.withColumns(targets) if targets else df


def fill_strings(df: DataFrame, value: str = UNKNOWN, exclude: Iterable[str] = ()) -> DataFrame:
    cols = columns_of_type(df, (T.StringType,), exclude)
    return df.fillna(value, subset=cols) if cols else df


def fill_numerics(df: DataFrame, value: int = MISSING_NUMBER, exclude: Iterable[str] = ()) -> DataFrame:
    cols = columns_of_type(df, _NUMERIC, exclude)
    return df.fillna(value, subset=cols) if cols else df


def fill_amounts(df: DataFrame, columns: Iterable[str], value: float = 0) -> DataFrame:
    present = set(df.columns)
    cols = [c for c in columns if c in present]
    return df.fillna(value, subset=cols) if cols else df


def fill_timestamps(df: DataFrame, default: str = MISSING_TIME) -> DataFrame:
    """Null timestamps (with or without time zone) become ``default``; dates are left alone."""
    targets = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            targets[f.name] = F.coalesce(F.col(f.name), F.lit(default).cast(f.dataType))
    return df.withColumns(targets) if targets else df


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def uppercase_strings(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Upper-cases every string column in one projection; nulls stay null."""
    skip = set(exclude)
    exprs = [
        f"upper({_q(f.name)}) AS {_q(f.name)}" if isinstance(f.dataType, T.StringType) and f.name not in skip else _q(f.name)
        for f in df.schema.fields
    ]
    return df.selectExpr(*exprs)


def replace_values(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Exact, case-sensitive replacement of whole values in one column."""
    return df.replace(dict(mapping), subset=[column])


def add_constant(df: DataFrame, name: str, value) -> DataFrame:
    return df.withColumn(name, F.lit(value))


def stamp_load_time(df: DataFrame, at: str | None = None, name: str = "currenttimestamp") -> DataFrame:
    """Adds the load time; a fixed ``at`` makes a load repeatable."""
    stamp = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(name, stamp)


def filter_id_ignore_case(df: DataFrame, column: str, value: str) -> DataFrame:
    return df.filter(F.upper(F.col(column)) == F.upper(F.lit(value)))


def filter_in(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    return df.filter(F.col(column).isin(list(values)))


def drop_missing(df: DataFrame, column: str) -> DataFrame:
    """Drops null and -999 codes."""
    return df.filter(F.col(column).isNotNull() & (F.col(column) != MISSING_NUMBER))
