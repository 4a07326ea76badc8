"""Questions answered over the health graph with joins and aggregations.

Each query takes a graph (anything that returns a table by name, lazily
resolved or stored) and optionally a one-column DataFrame of patient ids, so
one plan answers for one patient or for all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregraph.functions.scalar import utc_text
from caregraph.operators.relational import collect_by_key, join_shared, latest_per_key, restrict_to_keys
from caregraph.operators.reshape import unwind
from caregraph.operators.traverse import expand, optional_chain, optional_expand

HAD = "Patient-HAD_ENCOUNTER-Encounter"


def given_patients(patients: DataFrame) -> DataFrame:
    """The given ids as the graph has them: exports deliver lower-case ones."""
    return patients.select(F.upper(F.col(patients.columns[0])).alias("patient_id"))


def patient_encounter_edges(g, patients: DataFrame | None = None) -> DataFrame:
    """(patient_id, encounter_id) of every HAD_ENCOUNTER edge, optionally for some patients."""
    had = g[HAD].select(F.col("src_Id").alias("patient_id"), F.col("dst_Id").alias("encounter_id"))
    if patients is not None:
        had = restrict_to_keys(had, given_patients(patients), ["patient_id"])
    return had


ENCOUNTER_LINKS = {
    "patient_id": HAD,
    "encounter_class": "Encounter-HAS_ENCOUNTER_CLASS-EncounterClass",
    "encounter_code": "Encounter-HAS_ENCOUNTER_CODE-SNOMEDCT",
    "diagnosis_code": "Encounter-HAS_DIAGNOSIS_CODE-SNOMEDCT",
    "provider_id": "Provider-WAS_PROVIDER_FOR_ENCOUNTER-Encounter",
    "organization_id": "Organization-WAS_ORGANIZATION_FOR_ENCOUNTER-Encounter",
    "payer_id": "Encounter-BILLED_TO-Payer",
}


def linked_encounters(g, links: dict[str, str], patients: DataFrame | None = None) -> DataFrame:
    """``encounter_id`` of every patient's encounters with the other end of each of ``links``, all resolved together.

    Several ends of one kind give several rows, none gives null; only the
    patient is required.
    """
    found = g.linked("Encounter", links).withColumnRenamed("Id", "encounter_id")
    for out in links:
        found = unwind(found, out, optional=out != "patient_id")
        if out == "patient_id" and patients is not None:
            found = restrict_to_keys(found, given_patients(patients), ["patient_id"])
    return found


def encounter_context(g, patients: DataFrame | None = None) -> DataFrame:
    """Every patient encounter with its class, codes, and the patient, provider,
    organization and payer context with their places.

    Optional hops multiply rows when several nodes match and give nulls when
    none does; duplicates stay. The patient, provider and payer contexts are
    built once per patient, provider and payer, then joined to encounters, so
    each place hop runs over the small side. The counties and states of a city
    stay lists until all is joined: they multiply no rows that still have to move.
    """
    states = collect_by_key(g["City-IS_PART_OF-State"], "src_NAME", F.col("dst_NAME"), "states")
    county_states = optional_expand(
        g["City-IS_PART_OF-County"], g["County-IS_PART_OF-State"], {"dst_NAME": "src_NAME"}, {"dst_NAME": "state"}
    )
    counties = collect_by_key(county_states.toDF("city", "county", "state"), "city", F.struct("county", "state"), "counties")
    enc = linked_encounters(g, ENCOUNTER_LINKS, patients)
    patient_ids = g["Patient"].select(F.col("Id").alias("pid"))
    if patients is not None:
        patient_ids = restrict_to_keys(patient_ids, given_patients(patients).withColumnRenamed("patient_id", "pid"), ["pid"])
    patient = optional_chain(
        patient_ids,
        [
            (g["Patient-LIVES_IN_CITY-City"], {"pid": "src_Id"}, {"dst_NAME": "patient_city"}),
            (counties, {"patient_city": "city"}, {"counties": "patient_counties"}),
            (g["Patient-HAS_GENDER-Gender"], {"pid": "src_Id"}, {"dst_NAME": "patient_gender"}),
            (g["Patient-HAS_RACE-Race"], {"pid": "src_Id"}, {"dst_NAME": "patient_race"}),
            (g["Patient-HAS_ETHNICITY-Ethnicity"], {"pid": "src_Id"}, {"dst_NAME": "patient_ethnicity"}),
            (g["Patient-HAS_ADDRESS-Address"], {"pid": "src_Id"}, {"dst_NAME": "patient_address", "dst_ZIPCODE": "patient_address_zip"}),
            (
                g["Address-IS_LOCATED_IN_CITY-City"],
                {"patient_address": "src_NAME", "patient_address_zip": "src_ZIPCODE"},
                {"dst_NAME": "patient_address_city"},
            ),
        ],
    )

    provider_ids = g["Provider"].select(F.col("Id").alias("vid"))
    provider = optional_chain(
        provider_ids,
        [
            (g["Provider-HAS_GENDER-Gender"], {"vid": "src_Id"}, {"dst_NAME": "provider_gender"}),
            (g["Provider-HAS_ADDRESS-Address"], {"vid": "src_Id"}, {"dst_NAME": "provider_address", "dst_ZIPCODE": "provider_address_zip"}),
            (g["Provider-LIVES_IN_CITY-City"], {"vid": "src_Id"}, {"dst_NAME": "provider_primary_city"}),
            (
                g["Address-IS_LOCATED_IN_CITY-City"],
                {"provider_address": "src_NAME", "provider_address_zip": "src_ZIPCODE"},
                {"dst_NAME": "provider_address_city"},
            ),
            (states, {"provider_primary_city": "src_NAME"}, {"states": "provider_primary_city_state"}),
            (states, {"provider_address_city": "src_NAME"}, {"states": "provider_address_city_state"}),
            (g["Provider-BELONGS_TO-Organization"], {"vid": "src_Id"}, {"dst_Id": "provider_organization"}),
        ],
    )
    payer_ids = g["Payer"].select(F.col("Id").alias("yid"))
    payer = optional_chain(
        payer_ids,
        [
            (g["Payer-HAS_ADDRESS-Address"], {"yid": "src_Id"}, {"dst_NAME": "payer_address", "dst_ZIPCODE": "payer_address_zip"}),
            (g["Payer-IS_LOCATED_IN_CITY-City"], {"yid": "src_Id"}, {"dst_NAME": "payer_city"}),
            (
                g["Address-IS_LOCATED_IN_CITY-City"],
                {"payer_address": "src_NAME", "payer_address_zip": "src_ZIPCODE"},
                {"dst_NAME": "address_city"},
            ),
            (states, {"payer_city": "src_NAME"}, {"states": "payer_city_state"}),
            (states, {"address_city": "src_NAME"}, {"states": "address_city_state"}),
            (g["Payer-IS_HEADQUARTERED_IN_STATE-State"], {"yid": "src_Id"}, {"dst_NAME": "headquarters_state"}),
        ],
    )
    out = enc.join(patient, enc["patient_id"] == patient["pid"], "inner").drop("pid")
    out = join_shared(out, provider, "provider_id", "vid", by="encounter_id")
    out = join_shared(out, payer, "payer_id", "yid", by="encounter_id")
    # The lists make many rows of one: encounters are dealt out evenly before that.
    out = out.repartition(int(out.sparkSession.conf.get("spark.sql.shuffle.partitions")), "encounter_id")
    out = unwind(out, "patient_counties", optional=True)
    for states_of in ("provider_primary_city_state", "provider_address_city_state", "payer_city_state", "address_city_state"):
        out = unwind(out, states_of, optional=True)
    out = out.withColumns({"patient_county": F.col("patient_counties.county"), "patient_state": F.col("patient_counties.state")})
    return out.select(*ENCOUNTER_CONTEXT_COLUMNS)


ENCOUNTER_CONTEXT_COLUMNS = [
    "patient_id", "encounter_id", "encounter_class", "encounter_code", "diagnosis_code",
    "patient_city", "patient_county", "patient_state", "patient_gender", "patient_race", "patient_ethnicity",
    "patient_address", "patient_address_zip", "patient_address_city",
    "provider_id", "provider_gender", "provider_address", "provider_address_zip", "provider_primary_city",
    "provider_address_city", "provider_primary_city_state", "provider_address_city_state", "provider_organization",
    "organization_id",
    "payer_id", "payer_address", "payer_address_zip", "payer_city", "address_city", "payer_city_state",
    "address_city_state", "headquarters_state",
]


def _named(g, edge: str, label: str, on_col: str, out: str) -> DataFrame:
    """(encounter column, name) for the node of ``label`` linked to an encounter by ``edge`` (incoming)."""
    links = g[edge].select(F.col("dst_Id").alias(on_col), F.col("src_Id").alias("_node"))
    nodes = g[label].select(F.col("Id").alias("_node"), F.col("NAME").alias(out))
    return links.join(nodes, "_node").drop("_node")


def latest_encounters(g, patients: DataFrame | None = None, k: int = 3) -> DataFrame:
    """Each patient's ``k`` latest encounters (ties broken by id) with organization and provider names."""
    had = patient_encounter_edges(g, patients)
    enc = had.join(g["Encounter"].select(F.col("Id").alias("encounter_id"), F.col("START").alias("start_date")), "encounter_id")
    ranked = latest_per_key(enc, ["patient_id"], [F.col("start_date").desc_nulls_last(), F.col("encounter_id").asc()], k)
    org = _named(g, "Organization-WAS_ORGANIZATION_FOR_ENCOUNTER-Encounter", "Organization", "encounter_id", "organization")
    prov = _named(g, "Provider-WAS_PROVIDER_FOR_ENCOUNTER-Encounter", "Provider", "encounter_id", "provider")
    out = ranked.join(org, "encounter_id", "left").join(prov, "encounter_id", "left")
    return out.select("patient_id", "rank", "encounter_id", "start_date", "organization", "provider")


DIGEST_HEADER = "List of latest 3 encounters/appointments:\n\n\n"


def encounter_digest(latest: DataFrame) -> DataFrame:
    """One plain-text message per patient listing its latest encounters in rank order."""
    line = F.concat(
        F.lit("Encounter Id: "), F.col("encounter_id"),
        F.lit("\n\n Date: "), F.coalesce(utc_text(F.col("start_date"), "yyyy-MM-dd HH:mm:ss"), F.lit("None")),
        F.lit("\n\n Occured At: "), F.coalesce(F.col("organization"), F.lit("None")),
        F.lit("\n\n Treated By: "), F.coalesce(F.col("provider"), F.lit("None")),
        F.lit("\n\n\n"),
    )
    lines = latest.groupBy("patient_id").agg(F.sort_array(F.collect_list(F.struct("rank", line.alias("line")))).alias("_l"))
    return lines.select(
        "patient_id", F.concat(F.lit(DIGEST_HEADER), F.array_join(F.transform("_l", lambda x: x["line"]), "")).alias("digest")
    )


def patient_encounters(g, patients: DataFrame | None = None) -> DataFrame:
    """Each patient's encounters with start and stop times (stop is null while open)."""
    had = patient_encounter_edges(g, patients)
    enc = g["Encounter"].select(F.col("Id").alias("encounter_id"), F.col("START").alias("start"), F.col("STOP").alias("stop"))
    return had.join(enc, "encounter_id").select("patient_id", "encounter_id", "start", "stop")


def patient_encounter_lists(patients: DataFrame, encounters: DataFrame) -> DataFrame:
    """Each patient's distinct (start, encounter_id) pairs as one list sorted by start, then id.

    ``patients`` and ``encounters`` are cleaned sources. Distinct pairs are
    gathered with a partial aggregation, so a patient with many encounters
    is combined map-side before the shuffle.
    """
    ids = patients.select(F.col("Id").alias("patient_id")).distinct()
    pairs = encounters.select(
        F.col("PATIENT").alias("patient_id"), F.struct(F.col("START").alias("start"), F.col("Id").alias("encounter_id")).alias("p")
    )
    pairs = pairs.join(ids, "patient_id", "left_semi")
    lists = pairs.groupBy("patient_id").agg(F.sort_array(F.collect_set("p")).alias("encounters"))
    return lists.select("patient_id", F.size("encounters").cast("bigint").alias("encounter_count"), "encounters")


def _codes_per_encounter(g, edge: str, code_col: str, out: str) -> DataFrame:
    if edge not in g:
        return None
    return collect_by_key(g.from_known(edge).withColumnRenamed("src_Id", "encounter_id"), "encounter_id", F.col(code_col), out)


def encounter_summary(g, patients: DataFrame | None = None) -> DataFrame:
    """The facts recorded for each patient encounter, one row per encounter, without prose.

    Every list is gathered per encounter before joining, so nothing multiplies.
    """
    links = {out: ENCOUNTER_LINKS[out] for out in ("patient_id", "encounter_class", "provider_id", "organization_id")}
    enc = g["Encounter"].select(F.col("Id").alias("encounter_id"), F.col("START").alias("start"))
    out = linked_encounters(g, links, patients).join(enc, "encounter_id")
    for label, name in (("Provider", "provider"), ("Organization", "organization")):
        names = g[label].select(F.col("Id").alias(f"{name}_id"), F.col("NAME").alias(name))
        out = out.join(names, f"{name}_id", "left")
    lists = [
        ("Encounter-RECORDED_OBSERVATION-LOINC", "dst_CODE", "observation_codes", "array<string>"),
        ("Encounter-PRESCRIBED_MEDICINE-Medication", "dst_CODE", "medication_codes", "array<bigint>"),
        ("Encounter-RECORDED_ALLERGY-Allergy", "dst_CODE", "allergy_codes", "array<bigint>"),
        ("Encounter-HAS_CLAIM-Claim", "dst_Id", "claim_ids", "array<string>"),
    ]
    for edge, col, name, type_ in lists:
        per = _codes_per_encounter(g, edge, col, name)
        if per is None:
            out = out.withColumn(name, F.array().cast(type_))
        else:
            out = out.join(per, "encounter_id", "left").withColumn(name, F.coalesce(F.col(name), F.array().cast(type_)))
    return out.select(
        "patient_id", "encounter_id", "start", "encounter_class", "provider", "organization",
        "observation_codes", "medication_codes", "allergy_codes", "claim_ids",
    )


def claim_diagnosis_edges(g) -> DataFrame:
    return g.from_known("Claim-HAS_DIAGNOSIS_CODE-SNOMEDCT").select(F.col("src_Id").alias("claim_id"), F.col("dst_CODE").alias("CODE"))


def claim_provider_roles(g) -> DataFrame:
    return g["Provider-WAS_PROVIDER_FOR-Claim"].select(
        F.col("src_Id").alias("provider_id"), F.col("dst_Id").alias("claim_id"), "TYPE"
    )


def claim_payer_roles(g) -> DataFrame:
    return g["Payer-IS_PAYER_FOR-Claim"].select(F.col("src_Id").alias("payer_id"), F.col("dst_Id").alias("claim_id"), "TYPE")


def patient_claims(g, patients: DataFrame | None = None) -> DataFrame:
    """Each patient's claims, reached through its encounters, with status, balances and
    per-claim lists of diagnoses, payers and providers, and a transaction count."""
    had = patient_encounter_edges(g, patients)
    paths = expand(had, g.from_known("Encounter-HAS_CLAIM-Claim"), {"encounter_id": "src_Id"}, {"dst_Id": "claim_id"})
    claim_cols = ["SERVICEDATE", "STATUS1", "STATUS2", "STATUSP", "OUTSTANDING1", "OUTSTANDING2", "OUTSTANDINGP"]
    claims = g["Claim"].select(F.col("Id").alias("claim_id"), *claim_cols)
    out = paths.join(claims, "claim_id")
    diag = claim_diagnosis_edges(g).groupBy("claim_id").agg(F.sort_array(F.collect_set("CODE")).alias("diagnosis_codes"))
    payers = claim_payer_roles(g).groupBy("claim_id").agg(
        F.sort_array(F.collect_set(F.concat_ws(":", "TYPE", "payer_id"))).alias("payers")
    )
    providers = claim_provider_roles(g).groupBy("claim_id").agg(
        F.sort_array(F.collect_set(F.concat_ws(":", "TYPE", "provider_id"))).alias("providers")
    )
    out = out.join(diag, "claim_id", "left").join(payers, "claim_id", "left").join(providers, "claim_id", "left")
    tx_edge = "Claim-HAS_TRANSACTION-ClaimTransaction"
    if tx_edge in g:
        tx = g.from_known(tx_edge).groupBy(F.col("src_Id").alias("claim_id")).agg(F.count(F.lit(1)).alias("transactions"))
        out = out.join(tx, "claim_id", "left")
    else:
        out = out.withColumn("transactions", F.lit(None).cast("bigint"))
    return out.select(
        "patient_id", "encounter_id", "claim_id", *claim_cols,
        F.coalesce("diagnosis_codes", F.array().cast("array<bigint>")).alias("diagnosis_codes"),
        F.coalesce("payers", F.array().cast("array<string>")).alias("payers"),
        F.coalesce("providers", F.array().cast("array<string>")).alias("providers"),
        F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
    )


def scope_to_patient(g, patients: DataFrame | None = None) -> DataFrame:
    """A patient's own records: itself, its encounters, their claims and those claims'
    transactions. Shared nodes (payers, places, codes) are never expanded."""
    had = patient_encounter_edges(g, patients)
    nodes = g["Patient"].select(F.col("Id").alias("patient_id"))
    if patients is not None:
        nodes = restrict_to_keys(nodes, given_patients(patients), ["patient_id"])
    parts = [
        nodes.select("patient_id", F.lit("PATIENT").alias("record_kind"), F.col("patient_id").alias("record_id")),
        had.select("patient_id", F.lit("ENCOUNTER").alias("record_kind"), F.col("encounter_id").alias("record_id")),
    ]
    claims = expand(had, g.from_known("Encounter-HAS_CLAIM-Claim"), {"encounter_id": "src_Id"}, {"dst_Id": "claim_id"})
    parts.append(claims.select("patient_id", F.lit("CLAIM").alias("record_kind"), F.col("claim_id").alias("record_id")))
    tx_edge = "Claim-HAS_TRANSACTION-ClaimTransaction"
    if tx_edge in g:
        tx = expand(claims, g.from_known(tx_edge), {"claim_id": "src_Id"}, {"dst_Id": "tx_id"})
        parts.append(tx.select("patient_id", F.lit("CLAIM_TRANSACTION").alias("record_kind"), F.col("tx_id").alias("record_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def dimension_nodes(g) -> DataFrame:
    """The name-keyed dimension nodes (race, ethnicity, gender, encounter class), labelled."""
    labels = ["Race", "Ethnicity", "Gender", "EncounterClass"]
    parts = [g[label].select(F.lit(label).alias("label"), "NAME") for label in labels if label in g]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def geography_hierarchy(g) -> DataFrame:
    """The City, County and State part-of edges between place names."""
    parts = []
    for child, parent in (("City", "County"), ("County", "State"), ("City", "State")):
        name = f"{child}-IS_PART_OF-{parent}"
        if name in g:
            parts.append(
                g[name].select(
                    F.lit(child).alias("child_label"), F.col("src_NAME").alias("child_name"),
                    F.lit(parent).alias("parent_label"), F.col("dst_NAME").alias("parent_name"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
