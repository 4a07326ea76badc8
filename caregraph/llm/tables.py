"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a lookup side that may be sent to every executor: at 16 bytes a row, 64 MB.
BROADCAST_ROWS = 4_000_000


def id_and_text(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id``, ``text`` (null as empty) and ``more``; any other column is left behind, so no name can clash."""
    return docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), *more)


def each_text(column: pa.Array) -> Iterator[str]:
    """The texts of an Arrow column, one at a time: the batch is never held a second time as strings."""
    return (text.as_py() or "" for text in column)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Marks ``df`` for a broadcast join if it has at most ``rows`` rows; a larger one is shuffled as usual."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
