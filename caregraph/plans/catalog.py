"""The health graph's catalogue: node labels, their keys and properties, and edge tables.

Every table of the graph is keyed. A node table is named by its label; an edge
table by ``SOURCE-TYPE-TARGET`` and keyed by the endpoint keys, prefixed
``src_`` and ``dst_``, plus any edge key columns.
"""

from __future__ import annotations

from caregraph.operators.upsert import TableSpec

TS = "currenttimestamp"


def _node(label, key, props=(), groups=()):
    return TableSpec(label, tuple(key), tuple(props), tuple(tuple(g) for g in groups))


_NODES = [
    _node(
        "Patient",
        ["Id"],
        "BIRTHDATE DEATHDATE SSN DRIVERS PASSPORT PREFIX FIRST MIDDLE LAST SUFFIX MAIDEN MARITAL FIPS ZIPCODE "
        "LATITUDE LONGITUDE HEALTHCARE_EXPENSES HEALTHCARE_COVERAGE INCOME currenttimestamp".split(),
    ),
    _node("Race", ["NAME"]),
    _node("Ethnicity", ["NAME"]),
    _node("Gender", ["NAME"], [TS]),
    _node("Address", ["NAME", "ZIPCODE"], ["LATITUDE", "LONGITUDE", TS], [["LATITUDE", "LONGITUDE"], [TS]]),
    _node("City", ["NAME"], [TS]),
    _node("State", ["NAME"], [TS]),
    _node("County", ["NAME"]),
    _node("Organization", ["Id"], ["NAME", "PHONE", "REVENUE", "UTILIZATION", TS]),
    _node(
        "Provider",
        ["Id"],
        ["NAME", "SPECIALITY", "COUNT_OF_ENCOUNTERS_PERFORMED", "COUNT_OF_PROCEDURES_PERFORMED", TS],
    ),
    _node(
        "Payer",
        ["Id"],
        "NAME OWNERSHIP PHONE AMOUNT_COVERED AMOUNT_UNCOVERED REVENUE COVERED_ENCOUNTERS UNCOVERED_ENCOUNTERS "
        "COVERED_MEDICATIONS UNCOVERED_MEDICATIONS COVERED_PROCEDURES UNCOVERED_PROCEDURES COVERED_IMMUNIZATIONS "
        "UNCOVERED_IMMUNIZATIONS UNIQUE_CUSTOMERS QOLS_AVG MEMBER_MONTHS currenttimestamp".split(),
    ),
    _node("Encounter", ["Id"], ["START", "STOP", "BASE_ENCOUNTER_COST", "TOTAL_CLAIM_COST", "PAYER_COVERAGE", TS]),
    _node("EncounterClass", ["NAME"], [TS]),
    _node(
        "Claim",
        ["Id"],
        "DEPARTMENTID PATIENTDEPARTMENTID CURRENTILLNESSDATE SERVICEDATE STATUS1 STATUS2 STATUSP OUTSTANDING1 "
        "OUTSTANDING2 OUTSTANDINGP LASTBILLEDDATE1 LASTBILLEDDATE2 LASTBILLEDDATEP HEALTHCARECLAIMTYPEID1 "
        "HEALTHCARECLAIMTYPEID2 currenttimestamp".split(),
    ),
    _node(
        "ClaimTransaction",
        ["Id"],
        "CLAIMID CHARGEID TYPE AMOUNT METHOD FROMDATE TODATE PLACEOFSERVICE PROCEDURECODE UNITS DEPARTMENTID NOTES "
        "UNITAMOUNT TRANSFEROUTID TRANSFERTYPE PAYMENTS ADJUSTMENTS TRANSFERS OUTSTANDING LINENOTE FEESCHEDULEID "
        "currenttimestamp".split(),
    ),
    _node(
        "Procedure",
        ["PROCEDURE_STARTED_ON", "PROCEDURE_STOPPED_ON", "ENCOUNTER", "CODE"],
        ["PROCEDURE_BASE_COST", TS],
    ),
    _node("Device", ["DEVICE_USAGE_STARTED_ON", "DEVICE_USAGE_STOPPED_ON", "ENCOUNTER", "CODE", "UDI"], [TS]),
    _node(
        "Medication",
        ["MEDICATION_STARTED_ON", "MEDICATION_STOPPED_ON", "PAYER", "ENCOUNTER", "CODE"],
        ["MEDICATION_BASE_COST", "MEDICATION_TOTAL_COST", "MEDICATION_DISPENSE_QUANTITY", TS],
    ),
    _node("Allergy", ["ALLERGY_STARTED_ON", "ALLERGY_STOPPED_ON", "ENCOUNTER", "CODE", "SYSTEM"], [TS]),
    _node("ImagingStudy", ["Id"], ["IMAGING_STUDY_CONDUCTED_ON", "SERIES_UID", "INSTANCE_UID", TS]),
    _node("Careplan", ["Id"], ["CAREPLAN_STARTED_ON", "CAREPLAN_STOPPED_ON", TS]),
]

# Code vocabularies: one (CODE, DESCRIPTION) dictionary each.
CODE_LABELS = ("SNOMEDCT", "RXNORM", "LOINC", "CVX", "DICOMDCM", "DICOMSOP")
for _label in CODE_LABELS:
    _NODES.append(TableSpec(_label, ("CODE",), ("DESCRIPTION",), kind="code"))

NODES: dict[str, TableSpec] = {n.name: n for n in _NODES}

# Codes of every vocabulary that has no dictionary of its own; SYSTEM names the vocabulary.
OTHER_CODES = TableSpec("OtherCode", ("SYSTEM", "CODE"), ("DESCRIPTION",), kind="code")


def node_spec(label: str) -> TableSpec:
    return OTHER_CODES if label == OTHER_CODES.name else NODES[label]


def edge_name(src: str, type_: str, dst: str) -> str:
    return f"{src}-{type_}-{dst}"


def edge_spec(src: str, type_: str, dst: str, props=(), groups=(), edge_keys=()) -> TableSpec:
    src_key = node_spec(src).key
    dst_key = node_spec(dst).key
    key = tuple("src_" + k for k in src_key) + tuple("dst_" + k for k in dst_key) + tuple(edge_keys)
    return TableSpec(
        edge_name(src, type_, dst),
        key,
        tuple(props),
        tuple(tuple(g) for g in groups),
        kind="edge",
        src=(src, src_key),
        dst=(dst, dst_key),
    )


_MEMBERSHIP = ["MEMBERSHIP_START_DATE", "MEMBERSHIP_END_DATE", "MEMBERID", "PLAN_OWNERSHIP", "OWNER_NAME"]

_EDGES = [
    edge_spec("Patient", "HAS_RACE", "Race"),
    edge_spec("Patient", "HAS_ETHNICITY", "Ethnicity"),
    edge_spec("Patient", "HAS_GENDER", "Gender"),
    edge_spec("Provider", "HAS_GENDER", "Gender"),
    edge_spec("Patient", "HAS_ADDRESS", "Address"),
    edge_spec("Provider", "HAS_ADDRESS", "Address"),
    edge_spec("Payer", "HAS_ADDRESS", "Address"),
    edge_spec("Organization", "HAS_ADDRESS", "Address"),
    edge_spec("Patient", "LIVES_IN_CITY", "City"),
    edge_spec("Provider", "LIVES_IN_CITY", "City"),
    edge_spec("City", "IS_PART_OF", "County"),
    edge_spec("County", "IS_PART_OF", "State"),
    edge_spec("City", "IS_PART_OF", "State"),
    edge_spec("Address", "IS_LOCATED_IN_CITY", "City"),
    edge_spec("Organization", "IS_LOCATED_IN_CITY", "City"),
    edge_spec("Payer", "IS_LOCATED_IN_CITY", "City"),
    edge_spec("Provider", "BELONGS_TO", "Organization"),
    edge_spec("Payer", "IS_HEADQUARTERED_IN_STATE", "State"),
    edge_spec("Encounter", "HAS_ENCOUNTER_CLASS", "EncounterClass"),
    edge_spec("Encounter", "HAS_ENCOUNTER_CODE", "SNOMEDCT"),
    edge_spec("Encounter", "HAS_DIAGNOSIS_CODE", "SNOMEDCT"),
    edge_spec("Claim", "HAS_DIAGNOSIS_CODE", "SNOMEDCT"),
    edge_spec("Patient", "HAD_ENCOUNTER", "Encounter"),
    edge_spec("Provider", "WAS_PROVIDER_FOR_ENCOUNTER", "Encounter"),
    edge_spec("Organization", "WAS_ORGANIZATION_FOR_ENCOUNTER", "Encounter"),
    edge_spec("Encounter", "BILLED_TO", "Payer"),
    edge_spec("Encounter", "HAS_CLAIM", "Claim"),
    edge_spec("Payer", "IS_PAYER_FOR", "Claim", ["TYPE"]),
    edge_spec("Provider", "WAS_PROVIDER_FOR", "Claim", ["TYPE"]),
    edge_spec("Encounter", "RECORDED_CONDITION", "SNOMEDCT", ["CONDITION_STARTED_ON", "CONDITION_STOPPED_ON"]),
    edge_spec("Encounter", "RECORDED_OBSERVATION", "LOINC", ["OBSERVED_AT", "CATEGORY", "VALUE", "UNITS"]),
    edge_spec("Encounter", "USED_SUPPLY", "SNOMEDCT", ["QUANTITY", "USED_AT"]),
    edge_spec("Encounter", "PERFORMED_PROCEDURE", "Procedure"),
    edge_spec("Procedure", "HAS_PROCEDURE_CODE", "SNOMEDCT"),
    edge_spec("ImagingStudy", "HAS_PROCEDURE_CODE", "SNOMEDCT"),
    edge_spec("Procedure", "IS_REASON_FOR_PROCEDURE", "SNOMEDCT"),
    edge_spec("Encounter", "USED_DEVICE", "Device"),
    edge_spec("Device", "HAS_DEVICE_CODE", "SNOMEDCT"),
    edge_spec(
        "Encounter",
        "ADMINISTERED_IMMUNIZATION",
        "CVX",
        ["DATE_IMMUNIZATION_WAS_ADMINISTERED", "IMMUNIZATION_BASE_COST"],
    ),
    edge_spec("Encounter", "PRESCRIBED_MEDICINE", "Medication"),
    edge_spec("Medication", "HAS_MEDICATION_CODE", "RXNORM"),
    edge_spec("Medication", "IS_REASON_FOR_PRESCRIPTION", "SNOMEDCT"),
    edge_spec("Medication", "COVERED_BY_PAYER", "Payer", ["MEDICATION_PAYER_COVERAGE_AMOUNT"]),
    edge_spec("Encounter", "RECORDED_ALLERGY", "Allergy"),
    edge_spec("Allergy", "HAS_ALLERGY_CODE", "SNOMEDCT"),
    edge_spec("Allergy", "HAS_ALLERGY_CODE", "RXNORM"),
    edge_spec("Allergy", "HAS_REACTION_CODE", "SNOMEDCT", ["REACTION_SEVERITY"]),
    edge_spec("Encounter", "PERFORMED_IMAGING_STUDY", "ImagingStudy"),
    edge_spec("ImagingStudy", "HAS_BODYSITE_CODE", "SNOMEDCT"),
    edge_spec("ImagingStudy", "HAS_MODALITY_CODE", "DICOMDCM"),
    edge_spec("ImagingStudy", "HAS_SOP_CODE", "DICOMSOP"),
    edge_spec("Encounter", "IMPLEMENTED_CAREPLAN", "Careplan"),
    edge_spec("Careplan", "HAS_CAREPLAN_CODE", "SNOMEDCT"),
    edge_spec("Careplan", "IS_REASON_FOR_CAREPLAN", "SNOMEDCT"),
    edge_spec(
        "Patient",
        "HAS_PAYER",
        "Payer",
        ["TYPE"] + _MEMBERSHIP,
        [["TYPE", "MEMBERSHIP_START_DATE", "MEMBERSHIP_END_DATE"], ["MEMBERID", "PLAN_OWNERSHIP", "OWNER_NAME"]],
    ),
    edge_spec(
        "Payer",
        "HAS_CUSTOMER",
        "Patient",
        _MEMBERSHIP,
        [["MEMBERSHIP_START_DATE", "MEMBERSHIP_END_DATE"], ["MEMBERID", "PLAN_OWNERSHIP", "OWNER_NAME"]],
    ),
    edge_spec("Claim", "HAS_TRANSACTION", "ClaimTransaction"),
]

EDGES: dict[str, TableSpec] = {e.name: e for e in _EDGES}
EDGE_TYPES = sorted({name.split("-")[1] for name in EDGES})


def table_spec(name: str) -> TableSpec:
    """The spec of a node or edge table by name; edges outside the catalogue have no properties."""
    if name in EDGES:
        return EDGES[name]
    if name.count("-") >= 2:
        src, type_, dst = name.split("-", 2)
        return edge_spec(src, type_, dst)
    return node_spec(name)
