"""Per-patient and per-encounter slices of the sources, coverage reports, ledgers and timelines.

Key sets stay DataFrames: every slice is a join against the ids it is about,
so the same plan serves one patient or the whole population.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.functions.scalar import utc_midnight
from caregraph.operators.relational import join_all, number_within_groups, top_k, union_tagged
from caregraph.sources.schemas import CLINICAL_TABLES

U = F.upper


def _upper_key(df: DataFrame, column: str, alias: str) -> DataFrame:
    return df.select(U(F.col(column)).alias(alias))


# Coverage of encounters by the clinical tables ----------------------------------


def common_encounters(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Encounters present in every given clinical table; a null never matches."""
    sets = [
        _upper_key(df, "ENCOUNTER", "encounter_id").filter(F.col("encounter_id").isNotNull()).distinct()
        for df in tables.values()
    ]
    return join_all(sets, "encounter_id")


def encounter_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """How many of the clinical tables mention each encounter, and which; null is its own row."""
    tagged = union_tagged({name: _upper_key(df, "ENCOUNTER", "encounter_id") for name, df in tables.items()}, "encounter_id")
    return tagged.groupBy("encounter_id").agg(
        F.count(F.lit(1)).alias("tables"), F.sort_array(F.collect_list("table_name")).alias("table_names")
    )


def top_covered_encounters(coverage: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` encounters mentioned by the most tables, ties by id with null last."""
    order = [F.col("tables").desc(), F.col("encounter_id").asc_nulls_last()]
    return top_k(coverage.select("encounter_id", "tables"), order, k).select("rank", "encounter_id", "tables")


# Slices --------------------------------------------------------------------------

HISTORY_TABLES = (
    "patients",
    "encounters",
    "payer_transitions",
    "claims",
    "claims_transactions",
    "organizations",
    "providers",
    "payers",
    "observations",
    "medications",
    "allergies",
)


def _tagged(df: DataFrame, column: str, owner: str) -> DataFrame:
    """All source columns plus the owning id, from the upper-cased ``column``."""
    return df.withColumn(owner, U(F.col(column)))


def _via(df: DataFrame, column: str, links: DataFrame, owner: str) -> DataFrame:
    """Rows of ``df`` whose upper-cased ``column`` is a linked id of some owner, tagged with that owner.

    ``links`` holds distinct (owner, _link) pairs; a row linked to several
    owners appears once per owner.
    """
    keyed = df.withColumn("_link", U(F.col(column)))
    return keyed.join(links, "_link").drop("_link")


def _only(df: DataFrame, column: str, ids: DataFrame | None) -> DataFrame:
    """Rows whose upper-cased ``column`` is among ``ids`` (one column), or all rows without ids."""
    if ids is None:
        return df
    wanted = ids.select(U(F.col(ids.columns[0])).alias("_wanted")).distinct()
    return df.join(wanted, U(F.col(column)) == wanted["_wanted"], "left_semi")


def patient_slices(sources: Mapping[str, DataFrame], patients: DataFrame | None = None) -> dict[str, DataFrame]:
    """Each table's rows that belong to each patient, with all source columns and ``patient_id``.

    Patients, encounters and payer transitions go by patient id, claims and
    transactions by PATIENTID; organizations, providers and payers by the
    patient's encounters, and the clinical tables by those encounters' ids.
    ``patients`` (one column of ids) restricts the slices to those patients.
    """
    owner = "patient_id"
    sources = dict(sources)
    for table, column in (
        ("patients", "Id"), ("encounters", "PATIENT"), ("payer_transitions", "PATIENT"),
        ("claims", "PATIENTID"), ("claims_transactions", "PATIENTID"),
    ):
        sources[table] = _only(sources[table], column, patients)
    enc = sources["encounters"]
    slices = {
        "patients": _tagged(sources["patients"], "Id", owner),
        "encounters": _tagged(enc, "PATIENT", owner),
        "payer_transitions": _tagged(sources["payer_transitions"], "PATIENT", owner),
        "claims": _tagged(sources["claims"], "PATIENTID", owner),
        "claims_transactions": _tagged(sources["claims_transactions"], "PATIENTID", owner),
    }
    for table, column in (("organizations", "ORGANIZATION"), ("providers", "PROVIDER"), ("payers", "PAYER")):
        links = enc.select(U(F.col("PATIENT")).alias(owner), U(F.col(column)).alias("_link")).distinct()
        slices[table] = _via(sources[table], "Id", links, owner)
    visits = enc.select(U(F.col("PATIENT")).alias(owner), U(F.col("Id")).alias("_link")).distinct()
    for table in CLINICAL_TABLES:
        slices[table] = _via(sources[table], "ENCOUNTER", visits, owner)
    return slices


def encounter_slices(sources: Mapping[str, DataFrame], encounters: DataFrame | None = None) -> dict[str, DataFrame]:
    """Each table's rows that belong to each encounter, with all source columns and ``encounter_id``.

    The patient and its coverage periods are patient-wide; claims go by
    APPOINTMENTID and transactions by those claims' ids. ``encounters`` (one
    column of ids) restricts the slices to those encounters.
    """
    owner = "encounter_id"
    sources = dict(sources)
    sources["encounters"] = _only(sources["encounters"], "Id", encounters)
    sources["claims"] = _only(sources["claims"], "APPOINTMENTID", encounters)
    for table in CLINICAL_TABLES:
        sources[table] = _only(sources[table], "ENCOUNTER", encounters)
    enc = sources["encounters"]
    slices = {"encounters": _tagged(enc, "Id", owner)}
    for table, column in (("patients", "PATIENT"), ("organizations", "ORGANIZATION"), ("providers", "PROVIDER"), ("payers", "PAYER")):
        links = enc.select(U(F.col("Id")).alias(owner), U(F.col(column)).alias("_link")).distinct()
        slices[table] = _via(sources[table], "Id", links, owner)
    patient_of = enc.select(U(F.col("Id")).alias(owner), U(F.col("PATIENT")).alias("_link")).distinct()
    slices["payer_transitions"] = _via(sources["payer_transitions"], "PATIENT", patient_of, owner)
    slices["claims"] = _tagged(sources["claims"], "APPOINTMENTID", owner)
    claim_of = sources["claims"].select(U(F.col("APPOINTMENTID")).alias(owner), U(F.col("Id")).alias("_link")).distinct()
    slices["claims_transactions"] = _via(sources["claims_transactions"], "CLAIMID", claim_of, owner)
    for table in CLINICAL_TABLES:
        slices[table] = _tagged(sources[table], "ENCOUNTER", owner)
    return slices


def slice_counts(slices: Mapping[str, DataFrame], owners: DataFrame, owner: str) -> DataFrame:
    """Rows per (owner, table), one row for every owner and table, zeros kept.

    Every owner gets all table names by exploding a literal list, not by a
    join; counts are aggregated partially before the shuffle.
    """
    counted = None
    for table, df in slices.items():
        part = df.filter(F.col(owner).isNotNull()).groupBy(owner).agg(F.count(F.lit(1)).alias("rows"))
        part = part.withColumn("table_name", F.lit(table))
        counted = part if counted is None else counted.unionByName(part)
    grid = owners.select(owner, F.explode(F.array(*[F.lit(t) for t in slices])).alias("table_name"))
    out = grid.join(counted, [owner, "table_name"], "left")
    return out.select(owner, "table_name", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def write_slices(slices: Mapping[str, DataFrame], owner: str, out_dir: str, name: str) -> dict[str, DataFrame]:
    """Writes each table's slice with all its source columns as the catalog table ``<name>_<table>``; returns these tables.

    Each is a folder of ``out_dir``, bucketed and sorted by ``owner``: one owner's rows
    are read from one bucket, and counts or joins by owner need no shuffle. There
    are as many buckets as shuffle partitions. A bucket that one owner fills is
    written by several tasks, and several tables are written at a time.
    """

    def stored(item: tuple[str, DataFrame]) -> DataFrame:
        table, df = item
        buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        clustered = df.hint("rebalance", buckets, F.col(owner)).write.bucketBy(buckets, owner).sortBy(owner)
        clustered.option("path", f"{out_dir.rstrip('/')}/{table}").saveAsTable(f"{name}_{table}")
        return df.sparkSession.table(f"{name}_{table}")

    with ThreadPoolExecutor(max_workers=8) as pool:
        return dict(zip(slices, pool.map(stored, slices.items())))


def open_slices(spark: SparkSession, out_dir: str, owner: str, buckets: int, name: str, tables: Sequence[str] = HISTORY_TABLES) -> dict[str, DataFrame]:
    """Slices that another session wrote to ``out_dir`` in so many buckets, entered in this session's catalog under ``name``."""
    found = {}
    for table in tables:
        path = f"{out_dir.rstrip('/')}/{table}"
        columns = ", ".join(f"`{c}` {kind}" for c, kind in spark.read.parquet(path).dtypes)
        place = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE `{name}_{table}` ({columns}) USING parquet "
            f"CLUSTERED BY (`{owner}`) SORTED BY (`{owner}`) INTO {buckets} BUCKETS LOCATION '{place}'"
        )
        found[table] = spark.table(f"{name}_{table}")
    return found


# Ledger and timeline --------------------------------------------------------------

LEDGER_COLUMNS = [
    "claim_id", "position", "CHARGEID", "transaction_id", "TYPE", "AMOUNT", "METHOD", "FROMDATE", "TODATE",
    "PAYMENTS", "ADJUSTMENTS", "TRANSFERS", "OUTSTANDING",
]


def claim_ledger(claims: DataFrame, transactions: DataFrame) -> DataFrame:
    """Every known claim's transactions, numbered per claim by charge line, time, type and id."""
    known = claims.select(U(F.col("Id")).alias("claim_id")).distinct()
    tx = transactions.select(
        U(F.col("CLAIMID")).alias("claim_id"),
        "CHARGEID",
        F.col("ID").alias("transaction_id"),
        *[c for c in LEDGER_COLUMNS[4:]],
    ).join(known, "claim_id", "left_semi")
    numbered = number_within_groups(tx, ["claim_id"], ["CHARGEID", "FROMDATE", "TYPE", "transaction_id"])
    return numbered.select(*LEDGER_COLUMNS)


def patient_timeline(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Each patient's dated facts from five sources as one numbered, time-ordered history."""

    def facts(df, kind, patient, at, ref, desc):
        return df.select(
            U(F.col(patient)).alias("patient_id"),
            at.alias("at"),
            F.lit(kind).alias("kind"),
            U(ref.cast("string")).alias("ref"),
            F.coalesce(U(desc), F.lit("UNKNOWN")).alias("description"),
        )

    parts = [
        facts(sources["encounters"], "ENCOUNTER", "PATIENT", F.col("START"), F.col("Id"), F.col("DESCRIPTION")),
        facts(sources["claims"], "CLAIM", "PATIENTID", F.col("SERVICEDATE"), F.col("Id"), F.col("STATUS1")),
        facts(sources["observations"], "OBSERVATION", "PATIENT", F.col("DATE"), F.col("CODE"), F.col("DESCRIPTION")),
        facts(sources["medications"], "MEDICATION", "PATIENT", F.col("START"), F.col("CODE"), F.col("DESCRIPTION")),
        facts(
            sources["allergies"], "ALLERGY", "PATIENT", utc_midnight(F.col("START")), F.col("CODE"), F.col("DESCRIPTION")
        ),
    ]
    all_facts = parts[0]
    for p in parts[1:]:
        all_facts = all_facts.unionByName(p)
    known = sources["patients"].select(U(F.col("Id")).alias("patient_id")).distinct()
    distinct = all_facts.filter(F.col("at").isNotNull()).join(known, "patient_id", "left_semi").distinct()
    numbered = number_within_groups(distinct, ["patient_id"], ["at", "kind", "ref", "description"], "seq")
    return numbered.select("patient_id", "seq", "at", "kind", "ref", "description")
