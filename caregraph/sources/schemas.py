"""Declared schemas of the health-record sources.

Each source is one flat table named as the patient-record export names it.
Columns are matched by name, never by position, and every column is nullable.
Types are declared rather than inferred, so ZIP codes keep their leading zeros
and an all-null column keeps its real type.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}


def _schema(spec: str) -> T.StructType:
    """Builds a schema from 'NAME type, NAME, ...'; a bare name is a string."""
    fields = []
    for item in spec.split(","):
        parts = item.split()
        name, type_name = parts[0], (parts[1] if len(parts) > 1 else "string")
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


DECLARED = {
    "patients": _schema(
        "Id, BIRTHDATE date, DEATHDATE date, SSN, DRIVERS, PASSPORT, PREFIX, FIRST, MIDDLE, LAST, "
        "SUFFIX, MAIDEN, MARITAL, RACE, ETHNICITY, GENDER, ADDRESS, CITY, STATE, COUNTY, FIPS bigint, "
        "ZIP, LAT double, LON double, HEALTHCARE_EXPENSES double, HEALTHCARE_COVERAGE double, INCOME bigint"
    ),
    "organizations": _schema(
        "Id, NAME, ADDRESS, CITY, STATE, ZIP, LAT double, LON double, PHONE, REVENUE double, UTILIZATION bigint"
    ),
    "providers": _schema(
        "Id, ORGANIZATION, NAME, GENDER, SPECIALITY, ADDRESS, CITY, STATE, ZIP, LAT double, LON double, "
        "ENCOUNTERS bigint, PROCEDURES bigint"
    ),
    "payers": _schema(
        "Id, NAME, OWNERSHIP, ADDRESS, CITY, STATE_HEADQUARTERED, ZIP, PHONE, AMOUNT_COVERED double, "
        "AMOUNT_UNCOVERED double, REVENUE double, COVERED_ENCOUNTERS bigint, UNCOVERED_ENCOUNTERS bigint, "
        "COVERED_MEDICATIONS bigint, UNCOVERED_MEDICATIONS bigint, COVERED_PROCEDURES bigint, "
        "UNCOVERED_PROCEDURES bigint, COVERED_IMMUNIZATIONS bigint, UNCOVERED_IMMUNIZATIONS bigint, "
        "UNIQUE_CUSTOMERS bigint, QOLS_AVG double, MEMBER_MONTHS bigint"
    ),
    "encounters": _schema(
        "Id, START timestamp, STOP timestamp, PATIENT, ORGANIZATION, PROVIDER, PAYER, ENCOUNTERCLASS, "
        "CODE bigint, DESCRIPTION, BASE_ENCOUNTER_COST double, TOTAL_CLAIM_COST double, "
        "PAYER_COVERAGE double, REASONCODE bigint, REASONDESCRIPTION"
    ),
    "claims": _schema(
        "Id, PATIENTID, PROVIDERID, PRIMARYPATIENTINSURANCEID, SECONDARYPATIENTINSURANCEID, "
        "DEPARTMENTID bigint, PATIENTDEPARTMENTID bigint, DIAGNOSIS1 bigint, DIAGNOSIS2 bigint, "
        "DIAGNOSIS3 bigint, DIAGNOSIS4 bigint, DIAGNOSIS5 bigint, DIAGNOSIS6 bigint, DIAGNOSIS7 bigint, "
        "DIAGNOSIS8 bigint, REFERRINGPROVIDERID, APPOINTMENTID, CURRENTILLNESSDATE timestamp, "
        "SERVICEDATE timestamp, SUPERVISINGPROVIDERID, STATUS1, STATUS2, STATUSP, OUTSTANDING1 double, "
        "OUTSTANDING2 double, OUTSTANDINGP double, LASTBILLEDDATE1 timestamp, LASTBILLEDDATE2 timestamp, "
        "LASTBILLEDDATEP timestamp, HEALTHCARECLAIMTYPEID1 bigint, HEALTHCARECLAIMTYPEID2 bigint"
    ),
    "claims_transactions": _schema(
        "ID, CLAIMID, CHARGEID bigint, PATIENTID, TYPE, AMOUNT double, METHOD, FROMDATE timestamp, "
        "TODATE timestamp, PLACEOFSERVICE, PROCEDURECODE bigint, UNITS bigint, DEPARTMENTID bigint, NOTES, "
        "UNITAMOUNT double, TRANSFEROUTID bigint, TRANSFERTYPE, PAYMENTS double, ADJUSTMENTS double, "
        "TRANSFERS double, OUTSTANDING double, LINENOTE, FEESCHEDULEID bigint"
    ),
    "payer_transitions": _schema(
        "PATIENT, MEMBERID, START_DATE timestamp, END_DATE timestamp, PAYER, SECONDARY_PAYER, "
        "PLAN_OWNERSHIP, OWNER_NAME"
    ),
    "observations": _schema(
        "DATE timestamp, PATIENT, ENCOUNTER, CATEGORY, CODE, DESCRIPTION, VALUE, UNITS, TYPE"
    ),
    "medications": _schema(
        "START timestamp, STOP timestamp, PATIENT, PAYER, ENCOUNTER, CODE bigint, DESCRIPTION, "
        "BASE_COST double, PAYER_COVERAGE double, DISPENSES bigint, TOTALCOST double, REASONCODE bigint, "
        "REASONDESCRIPTION"
    ),
    "allergies": _schema(
        "START date, STOP, PATIENT, ENCOUNTER, CODE bigint, SYSTEM, DESCRIPTION, TYPE, CATEGORY, "
        "REACTION1 bigint, DESCRIPTION1, SEVERITY1, REACTION2 bigint, DESCRIPTION2, SEVERITY2"
    ),
    "chat_turns": _schema(
        "session_id, turn bigint, first_name, last_name, role, content, sent_at timestamp"
    ),
    # Clinical sources that some exports carry as well.
    "conditions": _schema("START date, STOP date, PATIENT, ENCOUNTER, CODE bigint, DESCRIPTION"),
    "supplies": _schema("DATE date, PATIENT, ENCOUNTER, CODE bigint, DESCRIPTION, QUANTITY bigint"),
    "procedures": _schema(
        "START timestamp, STOP timestamp, PATIENT, ENCOUNTER, CODE bigint, DESCRIPTION, BASE_COST double, "
        "REASONCODE bigint, REASONDESCRIPTION"
    ),
    "devices": _schema(
        "START timestamp, STOP timestamp, PATIENT, ENCOUNTER, CODE bigint, DESCRIPTION, UDI"
    ),
    "immunizations": _schema(
        "DATE timestamp, PATIENT, ENCOUNTER, CODE bigint, DESCRIPTION, BASE_COST double"
    ),
    "imaging_studies": _schema(
        "Id, DATE timestamp, PATIENT, ENCOUNTER, SERIES_UID, INSTANCE_UID, BODYSITE_CODE bigint, "
        "BODYSITE_DESCRIPTION, MODALITY_CODE, MODALITY_DESCRIPTION, SOP_CODE, SOP_DESCRIPTION, "
        "PROCEDURE_CODE bigint"
    ),
    "careplans": _schema(
        "Id, START date, STOP date, PATIENT, ENCOUNTER, CODE bigint, DESCRIPTION, REASONCODE bigint, "
        "REASONDESCRIPTION"
    ),
}

# The eleven health tables a full graph load reads, in load order.
HEALTH_TABLES = (
    "patients",
    "organizations",
    "providers",
    "payers",
    "encounters",
    "claims",
    "claims_transactions",
    "payer_transitions",
    "observations",
    "medications",
    "allergies",
)

# Every source the export delivers, chat log included.
SOURCE_TABLES = HEALTH_TABLES + ("chat_turns",)

# Clinical tables that point at encounters, used by the coverage reports.
CLINICAL_TABLES = ("observations", "medications", "allergies")
