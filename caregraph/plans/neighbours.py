"""What lies around the nodes of a graph: paths to draw, and counts of linked records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregraph.operators.traverse import path_value
from caregraph.plans.catalog import node_spec
from caregraph.plans.queries import HAD


def _key_column(label: str, prefix: str) -> str:
    """The key column by which a node is shown: its code, if its key has several columns."""
    key = node_spec(label).key
    return prefix + ("CODE" if len(key) > 1 and "CODE" in key else key[0])


def paths_around(g, label: str) -> DataFrame:
    """Every node of ``label`` (``Id``) with its ``paths``: each distinct edge at it, in either direction.

    A path is (source, source_key, type, target, target_key), with labels and
    keys as text; ``paths`` is sorted and empty for a node without edges. The
    edge tables are read once each and gathered in one aggregation, which
    drops repeats before anything moves.
    """
    found = []
    for name in g.tables():
        if name.count("-") < 2:
            continue
        source, type_, target = name.split("-", 2)
        ends = (F.col(_key_column(source, "src_")), F.col(_key_column(target, "dst_")))
        path = path_value(source, ends[0], type_, target, ends[1])
        found += [g[name].select(end.alias("Id"), path.alias("path")) for end, at in zip(ends, (source, target)) if at == label]
    nodes = g[label].select("Id", F.lit(None).cast(dict(found[0].dtypes)["path"]).alias("path"))
    rows = reduce(lambda a, b: a.unionByName(b), found, nodes)
    return rows.groupBy("Id").agg(F.sort_array(F.collect_set("path")).alias("paths"))


# Records that encounters link to: shared nodes count once per patient, edges once per encounter and code.
LINKED_NODES = {
    "claims": "Encounter-HAS_CLAIM-Claim",
    "procedures": "Encounter-PERFORMED_PROCEDURE-Procedure",
    "devices": "Encounter-USED_DEVICE-Device",
    "medications": "Encounter-PRESCRIBED_MEDICINE-Medication",
    "allergies": "Encounter-RECORDED_ALLERGY-Allergy",
    "imaging_studies": "Encounter-PERFORMED_IMAGING_STUDY-ImagingStudy",
    "careplans": "Encounter-IMPLEMENTED_CAREPLAN-Careplan",
}
LINKED_EDGES = {
    "conditions": "Encounter-RECORDED_CONDITION-SNOMEDCT",
    "observations": "Encounter-RECORDED_OBSERVATION-LOINC",
    "supplies": "Encounter-USED_SUPPLY-SNOMEDCT",
    "immunizations": "Encounter-ADMINISTERED_IMMUNIZATION-CVX",
}


def linked_records(g) -> DataFrame:
    """Every Patient node with how many records of each kind its encounters lead to, 0 where there are none.

    Edges are counted per encounter before they meet the patients. Nodes that
    several encounters share are told apart by their whole key and count once
    for each patient, as do the transactions of their claims.
    """
    had = g[HAD].select(F.col("src_Id").alias("patient_id"), F.col("dst_Id").alias("encounter_id"))

    def ends(name: str):
        edges = g[name]
        return edges.select(F.col("src_Id").alias("encounter_id"), F.struct(*[F.col(c).alias(c) for c in edges.columns if c.startswith("dst_")]).alias("node"))

    counts = [had.groupBy("patient_id").agg(F.count(F.lit(1)).alias("encounters"))]
    for kind, name in LINKED_EDGES.items():
        each = g[name].groupBy(F.col("src_Id").alias("encounter_id")).agg(F.count(F.lit(1)).alias("n"))
        counts.append(had.join(each, "encounter_id").groupBy("patient_id").agg(F.sum("n").alias(kind)))
    for kind, name in LINKED_NODES.items():
        nodes = had.join(ends(name), "encounter_id").select("patient_id", "node").distinct()
        counts.append(nodes.groupBy("patient_id").agg(F.count(F.lit(1)).alias(kind)))
        if kind == "claims":
            posted = g["Claim-HAS_TRANSACTION-ClaimTransaction"].select(F.col("src_Id").alias("claim_id"), F.col("dst_Id").alias("transaction_id"))
            paid = nodes.select("patient_id", F.col("node.dst_Id").alias("claim_id")).join(posted, "claim_id").select("patient_id", "transaction_id").distinct()
            counts.append(paid.groupBy("patient_id").agg(F.count(F.lit(1)).alias("transactions")))
    kinds = ["encounters", "claims", "transactions", *list(LINKED_NODES)[1:], *LINKED_EDGES]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts)
    each = rows.groupBy("patient_id").agg(*[F.max(kind).alias(kind) for kind in kinds])
    patients = g["Patient"].select(F.col("Id").alias("patient_id"), "FIRST", "LAST", "ZIPCODE", "BIRTHDATE")
    return patients.join(each, "patient_id", "left").select(*patients.columns, *[F.coalesce(kind, F.lit(0)).cast("bigint").alias(kind) for kind in kinds])
