"""The eighteen source loads, declared as writes to the graph's tables.

A load reads one cleaned source and emits writes: node rows, code dictionary
rows under an update policy, and edge rows naming their endpoints by key.
Nothing is resolved here; ``caregraph.plans.graph`` resolves each table once
(or against a stored graph), and keeps only edges whose two endpoints exist.

Writes are numbered by load position and order within the load, so "the last
write wins" is a property of the plan, never of task scheduling.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregraph.functions.scalar import UNKNOWN
from caregraph.operators.clean import drop_missing
from caregraph.operators.reshape import reverse_edges, role_edges, unpivot_columns, unpivot_groups
from caregraph.operators.upsert import INSERT_IF_ABSENT, KEEP_KNOWN, OVERWRITE, Write, match_partial_key
from caregraph.plans.catalog import TS, edge_name, node_spec

Cols = Mapping[str, str] | Sequence[str]


def _mapping(cols: Cols) -> dict[str, str]:
    return dict(cols) if isinstance(cols, Mapping) else {c: c for c in cols}


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _pick(pairs) -> list[str]:
    """SQL projections 'source AS target' for (target, source) pairs."""
    return [f"{_q(s)} AS {_q(t)}" for t, s in pairs]


class Writer:
    """Collects the writes of one load, numbering them in order.

    ``stored`` gives a table of the graph that the load goes into, or None.
    """

    def __init__(self, step: int, stored: Callable[[str], DataFrame | None] = lambda table: None):
        self.step = step
        self.stored = stored
        self.writes: list[Write] = []
        # (label, source frame, key mapping) of every node write, to spot implied edge endpoints.
        self._written: set[tuple] = set()
        # Those frames themselves: an id is only unique while its object lives.
        self._frames: list[DataFrame] = []

    def _remember(self, label: str, df: DataFrame, mapping: dict[str, str]) -> None:
        key = node_spec(label).key
        if all(k in mapping for k in key):
            self._frames.append(df)
            self._written.add((label, id(df), tuple((k, mapping[k]) for k in key)))

    def _implied(self, label: str, df: DataFrame, cols: Cols) -> bool:
        """True when this load writes ``label`` nodes from the same rows and key columns.

        Such an endpoint exists whenever the edge row does (both drop null
        keys), so matching it against the node table would change nothing.
        """
        mapping = _mapping(cols)
        key = node_spec(label).key
        return all(k in mapping for k in key) and (label, id(df), tuple((k, mapping[k]) for k in key)) in self._written

    def _next(self) -> int:
        return self.step * 100 + len(self.writes) + 1

    def node(self, label: str, df: DataFrame, cols: Cols) -> None:
        mapping = _mapping(cols)
        rows = df.selectExpr(*_pick(mapping.items()))
        self._remember(label, df, mapping)
        self.writes.append(Write(label, rows, self._next()))

    def codes(self, label: str, df: DataFrame, code: str, desc: str | None, policy: str, system: str | None = None) -> None:
        description = _q(desc) if desc else f"'{UNKNOWN}'"
        key = {"CODE": code} if system is None else {"SYSTEM": system, "CODE": code}
        rows = df.selectExpr(*_pick(key.items()), f"{description} AS DESCRIPTION")
        self._remember(label, df, key)
        self.writes.append(Write(label, rows, self._next(), policy))

    def edge(
        self,
        src: str,
        type_: str,
        dst: str,
        df: DataFrame,
        src_cols: Cols,
        dst_cols: Cols,
        props: Cols = (),
    ) -> None:
        pairs = [("src_" + k, s) for k, s in _mapping(src_cols).items()]
        pairs += [("dst_" + k, s) for k, s in _mapping(dst_cols).items()]
        pairs += list(_mapping(props).items())
        implied = {"src": self._implied(src, df, src_cols), "dst": self._implied(dst, df, dst_cols)}
        ends = {"frame": df, "src": _mapping(src_cols), "dst": _mapping(dst_cols)}
        self.edge_rows(src, type_, dst, df.selectExpr(*_pick(pairs)), implied, ends)

    def edge_rows(self, src: str, type_: str, dst: str, rows: DataFrame, implied: dict | None = None, ends: dict | None = None) -> None:
        """``ends``: the source rows of the edges, with the columns that name either end."""
        meta = {"implied": implied or {"src": False, "dst": False}, "ends": ends}
        self.writes.append(Write(edge_name(src, type_, dst), rows, self._next(), meta=meta))


def _key(label: str) -> dict[str, str]:
    return {k: k for k in node_spec(label).key}


def _props(label: str) -> list[str]:
    spec = node_spec(label)
    return list(spec.key + spec.props)


ADDRESS = {"NAME": "ADDRESS", "ZIPCODE": "ZIPCODE"}
COORDS = {"LATITUDE": "LATITUDE", "LONGITUDE": "LONGITUDE"}
ID = {"Id": "Id"}


def load_patients(s, w: Writer) -> None:
    p = s["patients"]
    w.node("Patient", p, _props("Patient"))
    w.node("Race", p, {"NAME": "RACE"})
    w.node("Ethnicity", p, {"NAME": "ETHNICITY"})
    w.node("Gender", p, {"NAME": "GENDER"})
    w.node("Address", p, {**ADDRESS, **COORDS})
    w.node("City", p, {"NAME": "CITY"})
    w.node("State", p, {"NAME": "STATE"})
    w.node("County", p, {"NAME": "COUNTY"})
    w.edge("Patient", "HAS_RACE", "Race", p, ID, {"NAME": "RACE"})
    w.edge("Patient", "HAS_ETHNICITY", "Ethnicity", p, ID, {"NAME": "ETHNICITY"})
    w.edge("Patient", "HAS_GENDER", "Gender", p, ID, {"NAME": "GENDER"})
    w.edge("Patient", "HAS_ADDRESS", "Address", p, ID, ADDRESS)
    w.edge("Patient", "LIVES_IN_CITY", "City", p, ID, {"NAME": "CITY"})
    w.edge("City", "IS_PART_OF", "County", p, {"NAME": "CITY"}, {"NAME": "COUNTY"})
    w.edge("County", "IS_PART_OF", "State", p, {"NAME": "COUNTY"}, {"NAME": "STATE"})
    w.edge("City", "IS_PART_OF", "State", p, {"NAME": "CITY"}, {"NAME": "STATE"})
    w.edge("Address", "IS_LOCATED_IN_CITY", "City", p, ADDRESS, {"NAME": "CITY"})


def organization_address_links(patients: DataFrame, organizations: DataFrame) -> DataFrame:
    """Organization-to-Address edges matched on street text alone, whatever the postal code.

    The candidates are the addresses of patients and organizations only, so
    loading organizations again after providers and payers changes nothing.
    """
    addresses = (
        patients.select(F.col("ADDRESS").alias("NAME"), "ZIPCODE")
        .unionByName(organizations.select(F.col("ADDRESS").alias("NAME"), "ZIPCODE"))
        .filter("NAME is not null and ZIPCODE is not null")
    )
    orgs = organizations.select(F.col("Id").alias("src_Id"), "ADDRESS").distinct()
    return match_partial_key(orgs, addresses, {"ADDRESS": "NAME"}, ["NAME", "ZIPCODE"], "dst_").drop("ADDRESS")


def load_organizations(s, w: Writer) -> None:
    o = s["organizations"]
    w.node("Organization", o, _props("Organization"))
    w.node("Address", o, {**ADDRESS, **COORDS})
    w.node("City", o, {"NAME": "CITY"})
    w.node("State", o, {"NAME": "STATE"})
    w.edge("Organization", "IS_LOCATED_IN_CITY", "City", o, ID, {"NAME": "CITY"})
    w.edge("City", "IS_PART_OF", "State", o, {"NAME": "CITY"}, {"NAME": "STATE"})
    w.edge("Address", "IS_LOCATED_IN_CITY", "City", o, ADDRESS, {"NAME": "CITY"})
    homes = None if "patients" in s else w.stored("Patient-HAS_ADDRESS-Address")
    if homes is not None:
        patients = homes.select(F.col("dst_NAME").alias("ADDRESS"), F.col("dst_ZIPCODE").alias("ZIPCODE"))
    else:
        patients = s["patients"] if "patients" in s else o.limit(0)
    w.edge_rows("Organization", "HAS_ADDRESS", "Address", organization_address_links(patients, o))


def load_providers(s, w: Writer) -> None:
    v = s["providers"]
    w.node("Provider", v, _props("Provider"))
    w.node("Gender", v, {"NAME": "GENDER", TS: TS})
    w.node("Address", v, {**ADDRESS, **COORDS, TS: TS})
    w.node("City", v, {"NAME": "CITY", TS: TS})
    w.node("State", v, {"NAME": "STATE", TS: TS})
    w.edge("Provider", "HAS_GENDER", "Gender", v, ID, {"NAME": "GENDER"})
    w.edge("Provider", "HAS_ADDRESS", "Address", v, ID, ADDRESS)
    w.edge("Provider", "LIVES_IN_CITY", "City", v, ID, {"NAME": "CITY"})
    w.edge("Address", "IS_LOCATED_IN_CITY", "City", v, ADDRESS, {"NAME": "CITY"})
    w.edge("City", "IS_PART_OF", "State", v, {"NAME": "CITY"}, {"NAME": "STATE"})
    w.edge("Provider", "BELONGS_TO", "Organization", v, ID, {"Id": "ORGANIZATION"})


def load_payers(s, w: Writer) -> None:
    y = s["payers"]
    w.node("Payer", y, _props("Payer"))
    w.node("Address", y, {**ADDRESS, TS: TS})
    w.node("City", y, {"NAME": "CITY", TS: TS})
    w.node("State", y, {"NAME": "STATE_HEADQUARTERED", TS: TS})
    w.edge("Payer", "HAS_ADDRESS", "Address", y, ID, ADDRESS)
    w.edge("Payer", "IS_LOCATED_IN_CITY", "City", y, ID, {"NAME": "CITY"})
    w.edge("Address", "IS_LOCATED_IN_CITY", "City", y, ADDRESS, {"NAME": "CITY"})
    w.edge("City", "IS_PART_OF", "State", y, {"NAME": "CITY"}, {"NAME": "STATE_HEADQUARTERED"})
    w.edge("Payer", "IS_HEADQUARTERED_IN_STATE", "State", y, ID, {"NAME": "STATE_HEADQUARTERED"})


def load_encounters(s, w: Writer) -> None:
    e = s["encounters"]
    w.node("Encounter", e, _props("Encounter"))
    w.node("EncounterClass", e, {"NAME": "ENCOUNTERCLASS", TS: TS})
    w.codes("SNOMEDCT", e, "ENCOUNTER_CODE", "ENCOUNTER_DESCRIPTION", OVERWRITE)
    w.codes("SNOMEDCT", e, "DIAGNOSIS_CODE", "DIAGNOSIS_DESCRIPTION", OVERWRITE)
    w.edge("Encounter", "HAS_ENCOUNTER_CLASS", "EncounterClass", e, ID, {"NAME": "ENCOUNTERCLASS"})
    w.edge("Encounter", "HAS_ENCOUNTER_CODE", "SNOMEDCT", e, ID, {"CODE": "ENCOUNTER_CODE"})
    w.edge("Encounter", "HAS_DIAGNOSIS_CODE", "SNOMEDCT", e, ID, {"CODE": "DIAGNOSIS_CODE"})
    w.edge("Patient", "HAD_ENCOUNTER", "Encounter", e, {"Id": "PATIENT"}, ID)
    w.edge("Provider", "WAS_PROVIDER_FOR_ENCOUNTER", "Encounter", e, {"Id": "PROVIDER"}, ID)
    w.edge("Organization", "WAS_ORGANIZATION_FOR_ENCOUNTER", "Encounter", e, {"Id": "ORGANIZATION"}, ID)
    w.edge("Encounter", "BILLED_TO", "Payer", e, ID, {"Id": "PAYER"})


DIAGNOSIS_COLUMNS = [f"DIAGNOSIS{i}" for i in range(1, 9)]

# Claim columns that name a payer or provider. Of several roles of one, the later one here wins;
# that is also the greatest by name, as which it wins within one write.
CLAIM_PAYER_ROLES = (("PRIMARYPATIENTINSURANCEID", "PRIMARY"), ("SECONDARYPATIENTINSURANCEID", "SECONDARY"))
CLAIM_PROVIDER_ROLES = (
    ("PROVIDERID", "PRIMARY"),
    ("REFERRINGPROVIDERID", "REFERRING"),
    ("SUPERVISINGPROVIDERID", "SUPERVISING"),
)


def claim_diagnoses(claims: DataFrame) -> DataFrame:
    """(Id, CODE) for every diagnosis slot of every claim row, slot position dropped."""
    return unpivot_columns(claims, ["Id"], DIAGNOSIS_COLUMNS, "CODE")


def load_claims(s, w: Writer) -> None:
    c = s["claims"]
    w.node("Claim", c, _props("Claim"))
    diagnoses = claim_diagnoses(c)
    w.codes("SNOMEDCT", diagnoses, "CODE", None, INSERT_IF_ABSENT)
    w.edge("Encounter", "HAS_CLAIM", "Claim", c, {"Id": "APPOINTMENTID"}, ID)
    # Every row names a claim written above, so only the payer or provider needs to be looked up.
    for label, type_, roles in (
        ("Payer", "IS_PAYER_FOR", CLAIM_PAYER_ROLES),
        ("Provider", "WAS_PROVIDER_FOR", CLAIM_PROVIDER_ROLES),
    ):
        w.edge_rows(label, type_, "Claim", role_edges(c, {"dst_Id": "Id"}, roles).drop("position"), {"src": False, "dst": True})
    coded = drop_missing(diagnoses, "CODE").select(F.col("Id").alias("src_Id"), F.col("CODE").alias("dst_CODE"))
    w.edge_rows("Claim", "HAS_DIAGNOSIS_CODE", "SNOMEDCT", coded, {"src": True, "dst": True})


def load_conditions(s, w: Writer) -> None:
    c = s["conditions"]
    w.codes("SNOMEDCT", c, "CODE", "DESCRIPTION", KEEP_KNOWN)
    w.edge(
        "Encounter",
        "RECORDED_CONDITION",
        "SNOMEDCT",
        c,
        {"Id": "ENCOUNTER"},
        {"CODE": "CODE"},
        ["CONDITION_STARTED_ON", "CONDITION_STOPPED_ON"],
    )


def load_observations(s, w: Writer) -> None:
    o = s["observations"]
    w.codes("LOINC", o, "CODE", "DESCRIPTION", KEEP_KNOWN)
    w.edge(
        "Encounter",
        "RECORDED_OBSERVATION",
        "LOINC",
        o,
        {"Id": "ENCOUNTER"},
        {"CODE": "CODE"},
        {"OBSERVED_AT": "DATE", "CATEGORY": "CATEGORY", "VALUE": "VALUE", "UNITS": "UNITS"},
    )


def load_supplies(s, w: Writer) -> None:
    u = s["supplies"]
    w.codes("SNOMEDCT", u, "CODE", "DESCRIPTION", KEEP_KNOWN)
    w.edge(
        "Encounter",
        "USED_SUPPLY",
        "SNOMEDCT",
        u,
        {"Id": "ENCOUNTER"},
        {"CODE": "CODE"},
        {"QUANTITY": "QUANTITY", "USED_AT": "DATE"},
    )


def load_procedures(s, w: Writer) -> None:
    p = s["procedures"]
    w.node("Procedure", p, _props("Procedure"))
    w.codes("SNOMEDCT", p, "CODE", "DESCRIPTION", KEEP_KNOWN)
    w.codes("SNOMEDCT", p, "REASONCODE", "REASONDESCRIPTION", KEEP_KNOWN)
    key = _key("Procedure")
    w.edge("Encounter", "PERFORMED_PROCEDURE", "Procedure", p, {"Id": "ENCOUNTER"}, key)
    w.edge("Procedure", "HAS_PROCEDURE_CODE", "SNOMEDCT", p, key, {"CODE": "CODE"})
    w.edge("Procedure", "IS_REASON_FOR_PROCEDURE", "SNOMEDCT", p, key, {"CODE": "REASONCODE"})


def load_devices(s, w: Writer) -> None:
    d = s["devices"]
    w.node("Device", d, _props("Device"))
    w.codes("SNOMEDCT", d, "CODE", "DESCRIPTION", KEEP_KNOWN)
    key = _key("Device")
    w.edge("Encounter", "USED_DEVICE", "Device", d, {"Id": "ENCOUNTER"}, key)
    w.edge("Device", "HAS_DEVICE_CODE", "SNOMEDCT", d, key, {"CODE": "CODE"})


def load_immunizations(s, w: Writer) -> None:
    i = s["immunizations"]
    w.codes("CVX", i, "CODE", "DESCRIPTION", KEEP_KNOWN)
    w.edge(
        "Encounter",
        "ADMINISTERED_IMMUNIZATION",
        "CVX",
        i,
        {"Id": "ENCOUNTER"},
        {"CODE": "CODE"},
        ["DATE_IMMUNIZATION_WAS_ADMINISTERED", "IMMUNIZATION_BASE_COST"],
    )


def load_medications(s, w: Writer) -> None:
    m = s["medications"]
    w.node("Medication", m, _props("Medication"))
    w.codes("RXNORM", m, "CODE", "DESCRIPTION", KEEP_KNOWN)
    w.codes("SNOMEDCT", m, "REASONCODE", "REASONDESCRIPTION", KEEP_KNOWN)
    key = _key("Medication")
    w.edge("Encounter", "PRESCRIBED_MEDICINE", "Medication", m, {"Id": "ENCOUNTER"}, key)
    w.edge("Medication", "HAS_MEDICATION_CODE", "RXNORM", m, key, {"CODE": "CODE"})
    w.edge("Medication", "IS_REASON_FOR_PRESCRIPTION", "SNOMEDCT", m, key, {"CODE": "REASONCODE"})
    w.edge(
        "Medication", "COVERED_BY_PAYER", "Payer", m, key, {"Id": "PAYER"}, ["MEDICATION_PAYER_COVERAGE_AMOUNT"]
    )


ALLERGY_REACTION_SLOTS = 2


def allergy_reactions(allergies: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per recorded reaction slot: ``keep`` columns plus REACTION, DESCRIPTION, SEVERITY."""
    slots = [
        {"REACTION": f"REACTION{i}", "DESCRIPTION": f"DESCRIPTION{i}", "SEVERITY": f"SEVERITY{i}"}
        for i in range(1, ALLERGY_REACTION_SLOTS + 1)
    ]
    return drop_missing(unpivot_groups(allergies, keep, slots), "REACTION")


# Vocabularies of allergy codes with a dictionary of their own.
ALLERGY_VOCABULARIES = ("SNOMEDCT", "RXNORM")


def load_allergies(s, w: Writer) -> None:
    a = s["allergies"]
    key = _key("Allergy")
    w.node("Allergy", a, _props("Allergy"))
    by_label = {label: a.filter(F.col("SYSTEM") == label) for label in ALLERGY_VOCABULARIES}
    for label, rows in by_label.items():
        w.codes(label, rows, "CODE", "DESCRIPTION", KEEP_KNOWN)
    others = a.filter(~F.col("SYSTEM").isin(*ALLERGY_VOCABULARIES))
    w.codes("OtherCode", others, "CODE", "DESCRIPTION", KEEP_KNOWN, system="SYSTEM")
    reactions = allergy_reactions(a, list(key))
    w.codes("SNOMEDCT", reactions, "REACTION", "DESCRIPTION", KEEP_KNOWN)
    w.edge("Encounter", "RECORDED_ALLERGY", "Allergy", a, {"Id": "ENCOUNTER"}, key)
    for label, rows in by_label.items():
        w.edge("Allergy", "HAS_ALLERGY_CODE", label, rows, key, {"CODE": "CODE"})
    w.edge("Allergy", "HAS_ALLERGY_CODE", "OtherCode", others, key, ["SYSTEM", "CODE"])
    w.edge(
        "Allergy", "HAS_REACTION_CODE", "SNOMEDCT", reactions, key, {"CODE": "REACTION"}, {"REACTION_SEVERITY": "SEVERITY"}
    )


def load_imaging_studies(s, w: Writer) -> None:
    i = s["imaging_studies"]
    w.node("ImagingStudy", i, _props("ImagingStudy"))
    w.codes("SNOMEDCT", i, "BODYSITE_CODE", "BODYSITE_DESCRIPTION", KEEP_KNOWN)
    w.codes("SNOMEDCT", i, "PROCEDURE_CODE", None, KEEP_KNOWN)
    w.codes("DICOMDCM", i, "MODALITY_CODE", "MODALITY_DESCRIPTION", KEEP_KNOWN)
    w.codes("DICOMSOP", i, "SOP_CODE", "SOP_DESCRIPTION", KEEP_KNOWN)
    w.edge("Encounter", "PERFORMED_IMAGING_STUDY", "ImagingStudy", i, {"Id": "ENCOUNTER"}, ID)
    w.edge("ImagingStudy", "HAS_PROCEDURE_CODE", "SNOMEDCT", i, ID, {"CODE": "PROCEDURE_CODE"})
    w.edge("ImagingStudy", "HAS_BODYSITE_CODE", "SNOMEDCT", i, ID, {"CODE": "BODYSITE_CODE"})
    w.edge("ImagingStudy", "HAS_MODALITY_CODE", "DICOMDCM", i, ID, {"CODE": "MODALITY_CODE"})
    w.edge("ImagingStudy", "HAS_SOP_CODE", "DICOMSOP", i, ID, {"CODE": "SOP_CODE"})


def load_careplans(s, w: Writer) -> None:
    c = s["careplans"]
    w.node("Careplan", c, _props("Careplan"))
    w.codes("SNOMEDCT", c, "CODE", "DESCRIPTION", KEEP_KNOWN)
    w.codes("SNOMEDCT", c, "REASONCODE", "REASONDESCRIPTION", KEEP_KNOWN)
    w.edge("Encounter", "IMPLEMENTED_CAREPLAN", "Careplan", c, {"Id": "ENCOUNTER"}, ID)
    w.edge("Careplan", "HAS_CAREPLAN_CODE", "SNOMEDCT", c, ID, {"CODE": "CODE"})
    w.edge("Careplan", "IS_REASON_FOR_CAREPLAN", "SNOMEDCT", c, ID, {"CODE": "REASONCODE"})


MEMBERSHIP_DATES = ["MEMBERSHIP_START_DATE", "MEMBERSHIP_END_DATE"]
MEMBERSHIP_DETAILS = ["MEMBERID", "PLAN_OWNERSHIP", "OWNER_NAME"]


def membership_writes(transitions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Primary memberships with all details, then secondary ones with dates only (HAS_PAYER rows)."""
    primary = transitions.select(
        F.col("PATIENT").alias("src_Id"),
        F.col("PAYER").alias("dst_Id"),
        F.lit("PRIMARY").alias("TYPE"),
        *MEMBERSHIP_DATES,
        *MEMBERSHIP_DETAILS,
    )
    secondary = transitions.select(
        F.col("PATIENT").alias("src_Id"),
        F.col("SECONDARY_PAYER").alias("dst_Id"),
        F.lit("SECONDARY").alias("TYPE"),
        *MEMBERSHIP_DATES,
    )
    return primary, secondary


def load_payer_transitions(s, w: Writer) -> None:
    primary, secondary = membership_writes(s["payer_transitions"])
    w.edge_rows("Patient", "HAS_PAYER", "Payer", primary)
    w.edge_rows("Patient", "HAS_PAYER", "Payer", secondary)
    w.edge_rows("Payer", "HAS_CUSTOMER", "Patient", reverse_edges(primary, drop=["TYPE"]))
    w.edge_rows("Payer", "HAS_CUSTOMER", "Patient", reverse_edges(secondary, drop=["TYPE"]))


def load_claim_transactions(s, w: Writer) -> None:
    x = s["claims_transactions"]
    w.node("ClaimTransaction", x, _props("ClaimTransaction"))
    w.edge("Claim", "HAS_TRANSACTION", "ClaimTransaction", x, {"Id": "CLAIMID"}, ID)


@dataclass(frozen=True)
class Load:
    name: str
    source: str
    step: int
    plan: Callable


# Every load in its run order; the step number fixes each write's rank.
LOADS = (
    Load("patients", "patients", 1, load_patients),
    Load("organizations", "organizations", 2, load_organizations),
    Load("providers", "providers", 3, load_providers),
    Load("payers", "payers", 4, load_payers),
    Load("encounters", "encounters", 5, load_encounters),
    Load("claims", "claims", 6, load_claims),
    Load("conditions", "conditions", 7, load_conditions),
    Load("observations", "observations", 8, load_observations),
    Load("supplies", "supplies", 9, load_supplies),
    Load("procedures", "procedures", 10, load_procedures),
    Load("devices", "devices", 11, load_devices),
    Load("immunizations", "immunizations", 12, load_immunizations),
    Load("medications", "medications", 13, load_medications),
    Load("allergies", "allergies", 14, load_allergies),
    Load("imaging_studies", "imaging_studies", 15, load_imaging_studies),
    Load("careplans", "careplans", 16, load_careplans),
    Load("payer_transitions", "payer_transitions", 17, load_payer_transitions),
    Load("claims_transactions", "claims_transactions", 18, load_claim_transactions),
)
LOADS_BY_NAME = {ld.name: ld for ld in LOADS}


def plan_load(load: Load, sources, stored: Callable[[str], DataFrame | None] = lambda table: None) -> list[Write]:
    w = Writer(load.step, stored)
    load.plan(sources, w)
    return w.writes
