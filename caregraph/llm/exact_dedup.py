"""Exact duplicates: documents whose whole texts are the same."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregraph.llm.tables import id_and_text
from caregraph.session import checkpointed

# Groups a repeated text is spread over before its winners are combined.
SALTS = 16
# A group is large if it holds more than this part of all rows, so there are fewer large groups than 10,000.
LARGE = 1 / 10_000


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _combined(rows: DataFrame, value: Column, again) -> DataFrame:
    """One row per distinct text, combined in three steps, each of which compares digest and text.

    The aggregation first combines within each task, then per salt, then over
    all salts, so a text that a third of all rows share reaches no task more
    than once from each task before it. The salt is that of the task which
    read the row: all copies in a task are combined before they move.
    """
    salted = rows.withColumn("_salt", F.spark_partition_id() % SALTS)
    local = salted.groupBy("_digest", "_salt", "_text").agg(value.alias("_keep"), F.count(F.lit(1)).alias("_n"))
    return local.groupBy("_digest", "_text").agg(again("_keep").alias("_keep"), F.sum("_n").alias("_n"))


def _with_winners(members: DataFrame, winners: DataFrame) -> DataFrame:
    """Joins each document to the winner of its digest; the members of a large group are spread over several tasks."""
    winners = winners.withColumn("_large", F.col("_n") > winners.agg(F.sum("_n") * F.lit(LARGE)).scalar())
    large = F.broadcast(winners.filter("_large").select("_digest", "_large"))
    salt = F.when(F.col("_large"), F.pmod(F.hash("doc_id"), F.lit(SALTS))).otherwise(0)
    salts = F.when(F.col("_large"), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    members = members.join(large, "_digest", "left").withColumn("_salt", salt).drop("_large")
    return members.join(winners.withColumn("_salt", F.explode(salts)).drop("_large"), ["_digest", "_salt"]).drop("_salt")


def duplicate_groups(docs: DataFrame, digest_bits: int = 256) -> DataFrame:
    """Every document with the one of its group that stays.

    Returns ``doc_id``, ``keep_id`` (the largest id among equal texts),
    ``group_size``, ``kept`` and ``text_sha256``. A null text equals an empty
    one; a null id never wins over another. Rows that repeat an id with the
    same text are members of one group and count one by one. Texts are equal
    only when their content is: a digest that distinct texts share (shorter
    ``digest_bits`` make that likely) is resolved by joining on the text.
    """
    rows = id_and_text(docs).select(
        F.col("doc_id"),
        F.col("text").alias("_text"),
        F.sha2("text", 256).alias("text_sha256"),
    )
    rows = rows.withColumn("_digest", F.unhex(F.substring("text_sha256", 1, digest_bits // 4)))
    groups = _combined(rows, F.max("doc_id"), F.max)
    narrow = checkpointed(groups.select("_digest", "_keep", "_n"))
    shared = narrow.groupBy("_digest").count().filter("count > 1").select("_digest")
    members = rows.drop("_text")
    if shared.isEmpty():
        found = _with_winners(members, narrow)
    else:
        alone = narrow.join(shared, "_digest", "left_anti")
        apart = groups.join(shared, "_digest", "left_semi")
        found = _with_winners(members, alone).unionByName(rows.join(apart, ["_digest", "_text"]).drop("_text"))
    return found.select(
        "doc_id",
        F.col("_keep").alias("keep_id"),
        F.col("_n").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("_keep")).alias("kept"),
        "text_sha256",
    )


def distinct_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, that of the largest id, all columns as they were."""
    # max_by passes over rows whose order is null; this one never is, and a missing id comes last.
    order = F.struct(F.col("doc_id").isNotNull().alias("there"), F.col("doc_id").alias("id"))
    row = F.struct(order.alias("order"), F.struct(*[docs[c] for c in docs.columns if c != "text"], F.col("text").isNull().alias("_null")).alias("row"))
    rows = docs.select(_text().alias("_text"), row.alias("_row")).withColumn("_digest", F.unhex(F.sha2("_text", 256)))
    kept = _combined(rows, F.max_by("_row", "_row.order"), lambda c: F.max_by(c, f"{c}.order"))
    text = F.when(~F.col("_keep.row._null"), F.col("_text"))
    return kept.select(*[(text if c == "text" else F.col("_keep.row")[c]).alias(c) for c in docs.columns])
