"""Reading sources by column name with their declared types.

Parquet and CSV exports are both read into the declared schema. Columns are
picked by name (order in the file does not matter); a column that is missing
or whose stored type cannot become the declared type fails the read, naming
the table and column. CSV text is cast with ``try_cast``; a value that does not
parse becomes null, which ``validate_sources`` reports.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caregraph.sources.schemas import DECLARED


class SourceSchemaError(ValueError):
    """A source lacks a declared column or stores it in an unreadable type."""


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_TIMESTAMPS = (T.TimestampType, T.TimestampNTZType)


def _readable(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared or isinstance(stored, T.StringType) or isinstance(stored, T.NullType):
        return True
    if isinstance(declared, T.LongType):
        return isinstance(stored, (T.ByteType, T.ShortType, T.IntegerType))
    if isinstance(declared, T.DoubleType):
        return isinstance(stored, _NUMERIC)
    if isinstance(declared, T.TimestampType):
        return isinstance(stored, _TIMESTAMPS + (T.DateType,))
    if isinstance(declared, T.DateType):
        return isinstance(stored, _TIMESTAMPS)
    if isinstance(declared, T.StringType):
        return not isinstance(stored, (T.StructType, T.ArrayType, T.MapType, T.BinaryType))
    return False


def conform(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Selects the declared columns by name and casts them to their declared types."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    columns = []
    for field in schema.fields:
        if field.name not in stored:
            raise SourceSchemaError(f"{table}: declared column {field.name} is missing")
        if not _readable(stored[field.name], field.dataType):
            raise SourceSchemaError(
                f"{table}: column {field.name} is stored as {stored[field.name].simpleString()}, "
                f"which cannot be read as {field.dataType.simpleString()}"
            )
        column = F.col(field.name)
        if stored[field.name] != field.dataType:
            column = column.try_cast(field.dataType)
        columns.append(column.alias(field.name))
    return df.select(*columns)


# What an empty text is read as before it becomes empty again: the reader would take it for null, like a missing value.
_EMPTY = "\ue000empty\ue000"
# Blanks, quotes and line breaks inside values are data.
_CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Reads a CSV with a header, every column as text and just as it was written.

    An empty field is null, a quoted empty one is an empty text. Values may
    hold line breaks, so a file is read by one task: deliver large exports as
    several files in one folder.
    """
    rows = spark.read.options(**_CSV, multiLine=True, emptyValue=_EMPTY).csv(path)
    return rows.select(*[F.when(rows[c] == _EMPTY, "").otherwise(rows[c]).alias(c) for c in rows.columns])


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, table: str = "csv") -> DataFrame:
    """Reads a CSV with a header; columns are matched by name and cast to the types of ``schema``."""
    return conform(read_csv_strings(spark, path), schema, table)


def write_csv(df: DataFrame, path: str) -> None:
    """Writes ``df`` as gzipped CSV files that ``read_csv_typed`` reads back without loss.

    Null stays apart from empty text, and instants carry their microseconds and offset.
    """
    instant = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    kinds = dict(df.dtypes)
    texts = [(F.date_format(c, instant) if kinds[c] == "timestamp" else F.col(c).cast("string")).alias(c) for c in df.columns]
    df.select(*texts).write.options(**_CSV, emptyValue='""', compression="gzip").csv(path)


def source_path(source_dir: str, table: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{table}.{fmt}"


def _missing(error: AnalysisException) -> bool:
    return error.getCondition() == "PATH_NOT_FOUND"


# Sources that an export may deliver together in one table, told apart by its SOURCE column.
SHARED_TABLES = {
    "procedures": "treatments",
    "devices": "treatments",
    "immunizations": "treatments",
    "careplans": "care_items",
    "supplies": "care_items",
}


def read_source(spark: SparkSession, source_dir: str, table: str, fmt: str | None = None) -> DataFrame:
    """Reads one source table from ``source_dir`` into its declared schema.

    Without ``fmt``, the table's Parquet is read where the folder has it, and its CSV otherwise.
    A source without a file of its own is taken from the table it shares with others.
    """
    names = [table] + ([SHARED_TABLES[table]] if table in SHARED_TABLES else [])
    places = [(name, kind) for name in names for kind in ([fmt] if fmt else ["parquet", "csv"])]
    for name, kind in places:
        path = source_path(source_dir, name, kind)
        try:
            raw = read_csv_strings(spark, path) if kind == "csv" else spark.read.format(kind).load(path)
        except AnalysisException as error:
            if not _missing(error) or (name, kind) == places[-1]:
                raise
            continue
        return conform(raw if name == table else raw.filter(F.col("SOURCE") == table), DECLARED[table], table)


def read_sources(spark: SparkSession, source_dir: str, tables, fmt: str | None = None) -> dict[str, DataFrame]:
    return {t: read_source(spark, source_dir, t, fmt) for t in tables}


def read_present_sources(spark: SparkSession, source_dir: str, tables) -> dict[str, DataFrame]:
    """Those of the tables that ``source_dir`` holds."""
    found = {}
    for table in tables:
        try:
            found[table] = read_source(spark, source_dir, table)
        except AnalysisException as error:
            if not _missing(error):
                raise
    return found
