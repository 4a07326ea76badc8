"""Runnable jobs: each takes a session and the folder holding the source tables.

Read-only questions resolve the graph lazily from the sources they need, so
Catalyst sees one plan from the Parquet scans to the answer. Loads write the
graph into a store under the session's checkpoint directory and return the
stored table they are about.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.plans import chat as C
from caregraph.plans import facts as X
from caregraph.plans import history as H
from caregraph.plans import insights as I
from caregraph.plans import neighbours as N
from caregraph.plans import quality as QA
from caregraph.plans import queries as Q
from caregraph.plans.graph import Sources, add_facts, build_graph, lazy_graph
from caregraph.plans.loads import LOADS
from caregraph.plans.loads import allergy_reactions as _allergy_reactions
from caregraph.session import work_dir
from caregraph.sources.schemas import CLINICAL_TABLES, HEALTH_TABLES, SOURCE_TABLES
from caregraph.sources.store import GraphStore
from caregraph.sources.tables import read_present_sources, read_source, read_sources
from caregraph.streaming import upserts as S

# Loads each load depends on: its edges need these node tables to exist. Others need the encounters only.
PREREQUISITES = {
    "patients": [],
    "organizations": ["patients"],
    "providers": ["patients", "organizations"],
    "payers": ["patients", "organizations", "providers"],
    "encounters": ["patients", "organizations", "providers", "payers"],
    "claims": ["patients", "organizations", "providers", "payers", "encounters"],
    "observations": ["encounters"],
    "medications": ["encounters", "payers"],
    "allergies": ["encounters"],
    "payer_transitions": ["patients", "payers"],
    "claims_transactions": ["patients", "organizations", "providers", "payers", "encounters", "claims"],
}


def new_store(spark: SparkSession, name: str = "graph", buckets: int = 1) -> GraphStore:
    """A fresh graph store in the session's shared working folder."""
    return GraphStore(spark, f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}", buckets)


def graph_at(spark: SparkSession, place: str, loads: list[str]):
    """The graph to ask: the stored one if ``place`` is its folder, else the one that ``loads`` make of the sources there."""
    stored = GraphStore(spark, place)
    return stored.graph() if stored.exists else lazy_graph(spark, place, loads)


# Stores fed by streams are split into buckets, so a micro-batch rewrites only the buckets it touches.
STREAM_BUCKETS = 8


def stored_load(spark: SparkSession, source_dir: str, load: str, loaded_at: str | None = None) -> GraphStore:
    """Runs ``load`` after the loads it depends on into a fresh store."""
    loads = PREREQUISITES.get(load, ["encounters"]) + [load]
    sources = Sources.read(spark, source_dir, loads, loaded_at)
    store = new_store(spark)
    build_graph(store, sources, loads, run="load")
    return store


def _edge(store: GraphStore, name: str, columns: dict) -> DataFrame:
    return store.read(name).select(*[F.col(c).alias(a) for c, a in columns.items()])


# Loads ---------------------------------------------------------------------


def load_patients(spark, source_dir):
    return stored_load(spark, source_dir, "patients").read("Patient")


def load_organizations(spark, source_dir):
    return stored_load(spark, source_dir, "organizations").read("Organization")


def load_providers(spark, source_dir):
    return stored_load(spark, source_dir, "providers").read("Provider")


def load_payers(spark, source_dir):
    return stored_load(spark, source_dir, "payers").read("Payer")


def load_encounters(spark, source_dir):
    return stored_load(spark, source_dir, "encounters").read("Encounter")


def load_claims(spark, source_dir):
    return stored_load(spark, source_dir, "claims").read("Claim")


def load_claim_transactions(spark, source_dir):
    return stored_load(spark, source_dir, "claims_transactions").read("ClaimTransaction")


def load_medications(spark, source_dir):
    return stored_load(spark, source_dir, "medications").read("Medication")


def load_allergies(spark, source_dir):
    return stored_load(spark, source_dir, "allergies").read("Allergy")


def load_observations(spark, source_dir):
    store = stored_load(spark, source_dir, "observations")
    return _edge(
        store,
        "Encounter-RECORDED_OBSERVATION-LOINC",
        {"src_Id": "encounter_id", "dst_CODE": "CODE", "OBSERVED_AT": "OBSERVED_AT", "CATEGORY": "CATEGORY", "VALUE": "VALUE", "UNITS": "UNITS"},
    )


def load_conditions(spark, source_dir):
    return stored_load(spark, source_dir, "conditions").read("Encounter-RECORDED_CONDITION-SNOMEDCT")


def load_supplies(spark, source_dir):
    return stored_load(spark, source_dir, "supplies").read("Encounter-USED_SUPPLY-SNOMEDCT")


def load_procedures(spark, source_dir):
    return stored_load(spark, source_dir, "procedures").read("Procedure")


def load_devices(spark, source_dir):
    return stored_load(spark, source_dir, "devices").read("Device")


def load_immunizations(spark, source_dir):
    return stored_load(spark, source_dir, "immunizations").read("Encounter-ADMINISTERED_IMMUNIZATION-CVX")


def load_imaging_studies(spark, source_dir):
    return stored_load(spark, source_dir, "imaging_studies").read("ImagingStudy")


def load_careplans(spark, source_dir):
    return stored_load(spark, source_dir, "careplans").read("Careplan")


_MEMBERSHIP = ["MEMBERSHIP_START_DATE", "MEMBERSHIP_END_DATE", "MEMBERID", "PLAN_OWNERSHIP", "OWNER_NAME"]


def load_payer_transitions(spark, source_dir):
    store = stored_load(spark, source_dir, "payer_transitions")
    return _edge(
        store,
        "Patient-HAS_PAYER-Payer",
        {"src_Id": "patient_id", "dst_Id": "payer_id", "TYPE": "TYPE", **{c: c for c in _MEMBERSHIP}},
    )


def payer_customer_edges(spark, source_dir):
    g = graph_at(spark, source_dir, ["patients", "payers", "payer_transitions"])
    return g["Payer-HAS_CUSTOMER-Patient"].select(
        F.col("src_Id").alias("payer_id"), F.col("dst_Id").alias("patient_id"), *_MEMBERSHIP
    )


def medication_coverage_edges(spark, source_dir):
    g = graph_at(spark, source_dir, ["payers", "medications"])
    key = ["MEDICATION_STARTED_ON", "MEDICATION_STOPPED_ON", "PAYER", "ENCOUNTER", "CODE"]
    return g["Medication-COVERED_BY_PAYER-Payer"].select(
        *[F.col("src_" + k).alias(k) for k in key], "MEDICATION_PAYER_COVERAGE_AMOUNT"
    )


def build_health_graph(spark, source_dir):
    """Runs every load present in ``source_dir`` into a fresh store; returns each stored table's size."""
    sources = Sources(read_present_sources(spark, source_dir, [load.source for load in LOADS]))
    store = new_store(spark)
    build_graph(store, sources, run="full")
    return graph_table_counts(store)


def load_into(spark, source_dir: str, store_path: str, loads: list[str] | None = None) -> GraphStore:
    """Upserts sources of ``source_dir`` into the lasting graph at ``store_path``.

    ``loads`` names the sources to load, by default all present. Loads may come
    in separate runs, each after those its edges need. Loading one again changes nothing but load times.
    """
    names = loads or [load.source for load in LOADS]
    raw = read_sources(spark, source_dir, names) if loads else read_present_sources(spark, source_dir, names)
    store = GraphStore(spark, store_path)
    build_graph(store, Sources(raw), run=f"update-{uuid.uuid4().hex}")
    return store


def update_graph(spark, source_dir: str, store_path: str, loads: list[str] | None = None) -> DataFrame:
    """As ``load_into``; returns each stored table's size."""
    return graph_table_counts(load_into(spark, source_dir, store_path, loads))


def graph_table_counts(store: GraphStore) -> DataFrame:
    """One row per stored table with its row count."""
    parts = [store.read(t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows") for t in store.tables()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Graph questions -------------------------------------------------------------

CONTEXT_LOADS = ["patients", "organizations", "providers", "payers", "encounters"]


def encounter_context(spark, source_dir):
    return Q.encounter_context(graph_at(spark, source_dir, CONTEXT_LOADS))


def stored_graph(spark, place: str, leave_out=()):
    """The stored graph at ``place``, or one built of all its sources but ``leave_out`` into a fresh store."""
    store = GraphStore(spark, place)
    if not store.exists:
        raw = read_present_sources(spark, place, [load.source for load in LOADS if load.source not in leave_out])
        store = new_store(spark)
        build_graph(store, Sources(raw), run="full")
    return store.graph()


def encounter_paths(spark, source_dir):
    """Every encounter with all its edges as paths, ready to be drawn."""
    g = stored_graph(spark, source_dir, leave_out=("payer_transitions", "claims_transactions"))
    return N.paths_around(g, "Encounter").withColumnRenamed("Id", "encounter_id")


def linked_records(spark, source_dir):
    """Every patient with the number of records of each kind that its encounters lead to."""
    return N.linked_records(stored_graph(spark, source_dir))


def latest_encounters(spark, source_dir):
    return Q.latest_encounters(graph_at(spark, source_dir, ["patients", "organizations", "providers", "encounters"]))


def encounter_digest(spark, source_dir):
    return Q.encounter_digest(latest_encounters(spark, source_dir))


def patient_encounters(spark, source_dir):
    return Q.patient_encounters(graph_at(spark, source_dir, ["patients", "encounters"]))


def patient_encounter_lists(spark, source_dir):
    s = Sources.read(spark, source_dir, ["patients", "encounters"])
    return Q.patient_encounter_lists(s["patients"], s["encounters"])


def encounter_summary(spark, source_dir):
    loads = ["patients", "organizations", "providers", "encounters", "claims", "observations", "medications", "allergies"]
    return Q.encounter_summary(graph_at(spark, source_dir, loads))


def patient_claims(spark, source_dir):
    loads = ["patients", "providers", "payers", "encounters", "claims", "claims_transactions"]
    return Q.patient_claims(graph_at(spark, source_dir, loads))


def scope_to_patient(spark, source_dir):
    loads = ["patients", "encounters", "claims", "claims_transactions"]
    return Q.scope_to_patient(graph_at(spark, source_dir, loads))


def claim_diagnosis_edges(spark, source_dir):
    return Q.claim_diagnosis_edges(graph_at(spark, source_dir, ["claims"]))


def claim_provider_roles(spark, source_dir):
    return Q.claim_provider_roles(graph_at(spark, source_dir, ["providers", "claims"]))


def claim_payer_roles(spark, source_dir):
    return Q.claim_payer_roles(graph_at(spark, source_dir, ["payers", "claims"]))


def dimension_nodes(spark, source_dir):
    return Q.dimension_nodes(graph_at(spark, source_dir, ["patients", "providers", "encounters"]))


def geography_hierarchy(spark, source_dir):
    return Q.geography_hierarchy(graph_at(spark, source_dir, ["patients", "organizations", "providers", "payers"]))


def address_nodes(spark, source_dir):
    g = graph_at(spark, source_dir, ["patients", "organizations", "providers", "payers"])
    return g["Address"].select("NAME", "ZIPCODE", "LATITUDE", "LONGITUDE")


def organization_address_links(spark, source_dir):
    g = graph_at(spark, source_dir, ["patients", "organizations"])
    return g["Organization-HAS_ADDRESS-Address"].select(
        F.col("src_Id").alias("organization_id"),
        F.col("dst_NAME").alias("address_name"),
        F.col("dst_ZIPCODE").alias("address_zipcode"),
    )


def snomed_code_dictionary(spark, source_dir):
    return graph_at(spark, source_dir, ["encounters", "claims", "medications", "allergies"])["SNOMEDCT"]


def rxnorm_code_dictionary(spark, source_dir):
    return graph_at(spark, source_dir, ["medications", "allergies"])["RXNORM"]


def loinc_code_dictionary(spark, source_dir):
    return graph_at(spark, source_dir, ["observations"])["LOINC"]


def allergy_reactions(spark, source_dir):
    a = Sources.read(spark, source_dir, ["allergies"])["allergies"]
    out = _allergy_reactions(a, ["ENCOUNTER", "CODE", "TYPE", "CATEGORY"])
    return out.select("ENCOUNTER", "CODE", "REACTION", "DESCRIPTION", "SEVERITY", "TYPE", "CATEGORY")


def allergy_code_routing(spark, source_dir):
    a = Sources.read(spark, source_dir, ["allergies"])["allergies"]
    key = ["ALLERGY_STARTED_ON", "ALLERGY_STOPPED_ON", "ENCOUNTER", "CODE", "SYSTEM"]
    d = F.col("DESCRIPTION")
    return a.groupBy(F.col("SYSTEM").alias("vocabulary"), "CODE").agg(
        F.coalesce(F.max(F.when(d != "UNKNOWN", d)), F.lit("UNKNOWN")).alias("DESCRIPTION"),
        F.count_distinct(F.when(F.col("ALLERGY_STARTED_ON").isNotNull(), F.struct(*key))).alias("allergy_nodes"),
    )


# Coverage, slices, ledgers and timelines -------------------------------------------



def _clinical(spark, source_dir):
    return read_sources(spark, source_dir, CLINICAL_TABLES)


def common_encounters(spark, source_dir):
    return H.common_encounters(_clinical(spark, source_dir))


def encounter_coverage(spark, source_dir):
    return H.encounter_coverage(_clinical(spark, source_dir))


def top_covered_encounters(spark, source_dir):
    return H.top_covered_encounters(H.encounter_coverage(_clinical(spark, source_dir)))


def patient_history(spark, source_dir):
    """Writes each patient's slice of the eleven tables, clustered by patient, and returns the slice sizes."""
    sources = read_sources(spark, source_dir, HEALTH_TABLES)
    owners = sources["patients"].select(F.upper("Id").alias("patient_id")).distinct()
    name = f"patient_history_{uuid.uuid4().hex[:12]}"
    slices = H.write_slices(H.patient_slices(sources), "patient_id", f"{work_dir(spark)}/{name}", name)
    return H.slice_counts(slices, owners, "patient_id")


def encounter_history(spark, source_dir):
    """Writes each encounter's slice of the eleven tables, clustered by encounter, and returns the slice sizes."""
    sources = read_sources(spark, source_dir, HEALTH_TABLES)
    owners = sources["encounters"].select(F.upper("Id").alias("encounter_id")).distinct()
    name = f"encounter_history_{uuid.uuid4().hex[:12]}"
    slices = H.write_slices(H.encounter_slices(sources), "encounter_id", f"{work_dir(spark)}/{name}", name)
    return H.slice_counts(slices, owners, "encounter_id")


def claim_ledger(spark, source_dir):
    s = read_sources(spark, source_dir, ["claims", "claims_transactions"])
    return H.claim_ledger(s["claims"], s["claims_transactions"])


def patient_timeline(spark, source_dir):
    tables = ["patients", "encounters", "claims", "observations", "medications", "allergies"]
    return H.patient_timeline(read_sources(spark, source_dir, tables))


# Populations ----------------------------------------------------------------------


def billed_membership_audit(spark, source_dir):
    """Stores every coverage period as an edge, then checks each encounter's billed payer against them."""
    s = read_sources(spark, source_dir, ["encounters", "payer_transitions"])
    periods = add_facts(new_store(spark, "coverage"), I.COVERAGE_PERIODS, I.coverage_periods(s["payer_transitions"]), run="coverage")
    return I.billed_membership(s["encounters"], periods)


def measurement_trends(spark, source_dir):
    """Stores every distinct reading as an edge, then follows the numeric ones over time."""
    observations = Sources.read(spark, source_dir, ["observations"])["observations"]
    return I.measurement_trends(add_facts(new_store(spark, "readings"), I.READINGS, I.readings(observations), run="readings"))


def load_repeated_facts(spark, source_dir):
    """Stores every distinct condition, reading, supply and immunization of an encounter as an edge of its own."""
    s = Sources.read(spark, source_dir, ["encounters", *X.FACTS])
    store = new_store(spark, "facts")
    build_graph(store, s, ["encounters"], run="facts")
    known = store.read("Encounter")
    return X.all_facts({source: add_facts(store, X.fact_table(source), X.facts(source, s[source], known), run=f"facts-{source}") for source in X.FACTS})


def insured_periods(spark, source_dir):
    s = read_sources(spark, source_dir, ["payer_transitions", "payers"])
    return I.insured_periods(s["payer_transitions"], s["payers"])


def condition_pairs(spark, source_dir):
    return I.condition_pairs(read_source(spark, source_dir, "conditions"))


def treatment_pathways(spark, source_dir):
    return I.treatment_pathways(read_source(spark, source_dir, "medications"))


def same_person_records(spark, source_dir):
    return I.same_person(read_source(spark, source_dir, "patients"))


def provider_referral_rank(spark, source_dir):
    s = read_sources(spark, source_dir, ["claims", "providers"])
    return I.referral_rank(s["claims"], s["providers"], f"{work_dir(spark)}/referrals-{uuid.uuid4().hex[:12]}")


# Data quality ---------------------------------------------------------------------


def source_record_counts(spark, source_dir):
    return QA.source_record_counts(read_sources(spark, source_dir, SOURCE_TABLES))


def validate_sources(spark, source_dir):
    raw = {t: spark.read.parquet(f"{source_dir.rstrip('/')}/{t}.parquet") for t in SOURCE_TABLES}
    return QA.validate_sources(raw)


def dangling_references(spark, source_dir):
    return QA.dangling_references(read_sources(spark, source_dir, HEALTH_TABLES))


# Chat -----------------------------------------------------------------------------


def _chat(spark, source_dir):
    return read_source(spark, source_dir, "chat_turns")


def validate_login_names(spark, source_dir):
    return C.validate_login_names(_chat(spark, source_dir))


def find_patient(spark, source_dir):
    return C.find_patient(_chat(spark, source_dir), read_source(spark, source_dir, "patients"))


def classify_messages(spark, source_dir):
    return C.classify_messages(_chat(spark, source_dir))


def extract_followups(spark, source_dir):
    return C.extract_followups(_chat(spark, source_dir))


def summary_request_access(spark, source_dir):
    return C.summary_request_access(
        _chat(spark, source_dir), read_source(spark, source_dir, "patients"), read_source(spark, source_dir, "encounters")
    )


def session_welcome(spark, source_dir):
    latest = latest_encounters(spark, source_dir)
    return C.session_welcome(_chat(spark, source_dir), read_source(spark, source_dir, "patients"), latest)


# Streams --------------------------------------------------------------------------


def stream_store(spark, source_dir, loads, buckets: int = STREAM_BUCKETS, store_path: str | None = None):
    """A bucketed store holding the loads a stream's edges need, and a folder for its checkpoints.

    Both last under ``store_path``, if one is given: a stream that is called
    again with it goes on where it stopped.
    """
    store = GraphStore(spark, store_path, buckets) if store_path else new_store(spark, "stream-graph", buckets)
    build_graph(store, Sources.read(spark, source_dir, loads), loads, run="base")
    return store, f"{store.root}/_checkpoints"


def stream_encounter_upserts(spark, source_dir, store_path=None):
    store, ckpt = stream_store(spark, source_dir, ["patients", "organizations", "providers", "payers"], store_path=store_path)
    return S.stream_encounters(spark, S.table_path(source_dir, "encounters"), store, f"{ckpt}/encounters")


def stream_observation_edges(spark, source_dir, store_path=None):
    store, ckpt = stream_store(spark, source_dir, ["encounters"], store_path=store_path)
    edges = S.stream_observations(spark, S.table_path(source_dir, "observations"), store, f"{ckpt}/observations")
    return edges.select(
        F.col("src_Id").alias("encounter_id"), F.col("dst_CODE").alias("CODE"), "OBSERVED_AT", "CATEGORY", "VALUE", "UNITS"
    )


def stream_transaction_upserts(spark, source_dir, store_path=None):
    store, ckpt = stream_store(spark, source_dir, ["claims"], store_path=store_path)
    return S.stream_transactions(spark, S.table_path(source_dir, "claims_transactions"), store, f"{ckpt}/transactions")


def stream_message_routing(spark, source_dir, store_path=None):
    root = store_path or f"{work_dir(spark)}/message-routes-{uuid.uuid4().hex[:12]}"
    return S.stream_message_routes(spark, S.table_path(source_dir, "chat_turns"), f"{root}/routes", f"{root}/_checkpoint")


# Successive loads into one store -------------------------------------------------------


def load_encounter_batches(spark, source_dir: str, batches: list[DataFrame]) -> DataFrame:
    """Applies encounter rows to a stored graph in successive batches; returns the Encounter nodes.

    The graph first receives patients, organizations, providers and payers.
    Each batch is one upsert into the stored graph: an encounter in a later
    batch takes that batch's values, and edges are written only where both
    ends exist.
    """
    from caregraph.plans.graph import apply_load
    from caregraph.plans.loads import LOADS_BY_NAME

    base = ["patients", "organizations", "providers", "payers"]
    store = new_store(spark)
    build_graph(store, Sources.read(spark, source_dir, base), base, run="base")
    for i, batch in enumerate(batches):
        apply_load(store, Sources({"encounters": batch}), LOADS_BY_NAME["encounters"], run=f"batch-{i}")
    return store.read("Encounter")


def resume_graph_load(spark, store: GraphStore, source_dir: str, run: str) -> DataFrame:
    """Completes ``run`` in ``store`` after a stop and returns each stored table's size.

    Loads the run committed are skipped; a load that stopped half way is
    written again into fresh folders, since uncommitted folders are never read.
    """
    sources = Sources.read(spark, source_dir, list(PREREQUISITES))
    build_graph(store, sources, run=run)
    return graph_table_counts(store)


def graph_integrity(spark, source_dir):
    """Builds the graph from ``source_dir`` into a fresh store and checks every stored table."""
    store = new_store(spark)
    build_graph(store, Sources(read_present_sources(spark, source_dir, [load.source for load in LOADS])), run="full")
    return QA.graph_integrity(store)


def route_patient_questions(spark, source_dir):
    sources = read_sources(spark, source_dir, list(C.PATIENT_RECORD_TEXT))
    return C.route_patient_questions(_chat(spark, source_dir), read_source(spark, source_dir, "patients"), sources)
