"""Recorded facts as edges of their own: two readings of one code in one encounter both stay."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregraph.operators.clean import add_constant
from caregraph.operators.relational import restrict_to_keys, spread_by_key

# Properties of all kinds of facts; those that a kind lacks are null.
PROPERTIES = {
    "at": "timestamp", "until": "timestamp", "category": "string", "value": "string", "units": "string", "quantity": "bigint", "cost": "double",
}
# By source: the type of the edge, the vocabulary of its code, and the cleaned columns of its properties.
FACTS = {
    "conditions": ("RECORDED_CONDITION", "SNOMEDCT", {"at": "CONDITION_STARTED_ON", "until": "CONDITION_STOPPED_ON"}),
    "observations": ("RECORDED_OBSERVATION", "LOINC", {"at": "DATE", "category": "CATEGORY", "value": "VALUE", "units": "UNITS"}),
    "supplies": ("USED_SUPPLY", "SNOMEDCT", {"at": "DATE", "quantity": "QUANTITY"}),
    "immunizations": ("ADMINISTERED_IMMUNIZATION", "CVX", {"at": "DATE_IMMUNIZATION_WAS_ADMINISTERED", "cost": "IMMUNIZATION_BASE_COST"}),
}


def fact_table(source: str) -> str:
    """The name of the table that holds every fact of ``source``; the graph's own edges keep one per encounter and code."""
    type_, vocabulary, _ = FACTS[source]
    return f"Encounter-EVERY_{type_}-{vocabulary}"


def facts(source: str, rows: DataFrame, encounters: DataFrame) -> DataFrame:
    """One edge per distinct fact of the cleaned ``rows`` whose encounter exists, identified by its ends and all properties."""
    _, _, names = FACTS[source]
    kinds = dict(rows.dtypes)

    def taken(name: str, kind: str):
        column = names.get(name)
        if column is None:
            return F.lit(None).cast(kind)
        # A date is midnight UTC, whatever the session's time zone.
        return F.timestamp_seconds(F.unix_date(column) * 86400) if kinds[column] == "date" else F.col(column).cast(kind)

    edges = rows.select(
        F.col("ENCOUNTER").alias("src_Id"), F.col("CODE").cast("string").alias("dst_CODE"), *[taken(n, k).alias(n) for n, k in PROPERTIES.items()]
    )
    # The facts follow the encounters into their partitions, and stay there while repeats are dropped.
    known = spread_by_key(encounters.select(F.col("Id").alias("src_Id")), ["src_Id"], rows.count())
    return restrict_to_keys(edges.filter("dst_CODE is not null"), known, ["src_Id"]).distinct()


def all_facts(stored: Mapping[str, DataFrame]) -> DataFrame:
    """The stored facts of all sources in one table, with the type of each."""
    out = None
    for source, edges in stored.items():
        typed = add_constant(edges, "type", FACTS[source][0])
        part = typed.select("type", F.col("src_Id").alias("encounter_id"), F.col("dst_CODE").alias("code"), *PROPERTIES)
        out = part if out is None else out.unionByName(part)
    return out
