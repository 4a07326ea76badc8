"""How each source is cleaned before it is written into the graph.

Common ("base") cleaning fills null strings with 'UNKNOWN' and null numbers
with -999 and upper-cases every string, ids included. Sources add their own
steps: money columns filled with 0, missing timestamps set to 1900-01-01,
gender and state recodes, and renames to graph property names. Every cleaned
table carries the load time in ``currenttimestamp``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregraph.functions.scalar import UNKNOWN, expand_state, parse_timestamp, recode_gender
from caregraph.operators.clean import (
    cast_matching,
    fill_amounts,
    fill_numerics,
    fill_strings,
    fill_timestamps,
    rename_columns,
    replace_values,
    stamp_load_time,
    uppercase_strings,
)

PATIENT_GENDER_DEFAULT = "OTHERWISE"
PROVIDER_GENDER_DEFAULT = "OTHER"


def _base(df: DataFrame) -> DataFrame:
    return fill_numerics(fill_strings(df))


def clean_patients(df: DataFrame, at: str | None = None) -> DataFrame:
    df = _base(df).withColumn("GENDER", recode_gender(F.col("GENDER"), PATIENT_GENDER_DEFAULT))
    df = rename_columns(df, {"ZIP": "ZIPCODE", "LAT": "LATITUDE", "LON": "LONGITUDE"})
    return stamp_load_time(uppercase_strings(df), at)


def clean_organizations(df: DataFrame, at: str | None = None) -> DataFrame:
    df = _base(df).withColumn("STATE", expand_state(F.col("STATE")))
    df = rename_columns(df, {"ZIP": "ZIPCODE", "LAT": "LATITUDE", "LON": "LONGITUDE"})
    return stamp_load_time(uppercase_strings(df), at)


def clean_providers(df: DataFrame, at: str | None = None) -> DataFrame:
    df = _base(df).withColumns(
        {
            "STATE": expand_state(F.col("STATE")),
            "GENDER": recode_gender(F.col("GENDER"), PROVIDER_GENDER_DEFAULT),
        }
    )
    df = rename_columns(
        df,
        {
            "ENCOUNTERS": "COUNT_OF_ENCOUNTERS_PERFORMED",
            "PROCEDURES": "COUNT_OF_PROCEDURES_PERFORMED",
            "ZIP": "ZIPCODE",
            "LAT": "LATITUDE",
            "LON": "LONGITUDE",
        },
    )
    return stamp_load_time(uppercase_strings(df), at)


def clean_payers(df: DataFrame, at: str | None = None) -> DataFrame:
    df = _base(df).withColumn("STATE_HEADQUARTERED", expand_state(F.col("STATE_HEADQUARTERED"), keep=(UNKNOWN,)))
    df = rename_columns(df, {"ZIP": "ZIPCODE"})
    return stamp_load_time(uppercase_strings(df), at)


def clean_encounters(df: DataFrame, at: str | None = None) -> DataFrame:
    df = rename_columns(
        _base(df),
        {
            "CODE": "ENCOUNTER_CODE",
            "DESCRIPTION": "ENCOUNTER_DESCRIPTION",
            "REASONCODE": "DIAGNOSIS_CODE",
            "REASONDESCRIPTION": "DIAGNOSIS_DESCRIPTION",
        },
    )
    return stamp_load_time(uppercase_strings(df), at)


CLAIM_AMOUNTS = ("OUTSTANDING1", "OUTSTANDING2", "OUTSTANDINGP")


def clean_claims(df: DataFrame, at: str | None = None) -> DataFrame:
    df = cast_matching(df, r"DIAGNOSIS\d+", "bigint")
    df = fill_numerics(fill_strings(fill_amounts(df, CLAIM_AMOUNTS)))
    return stamp_load_time(uppercase_strings(df), at)


def clean_claims_transactions(df: DataFrame, at: str | None = None) -> DataFrame:
    """Only upper-cases: in this source a null means 'does not apply' and is kept."""
    df = rename_columns(df, {"ID": "Id"})
    return stamp_load_time(uppercase_strings(df), at)


def clean_observations(df: DataFrame, at: str | None = None) -> DataFrame:
    return stamp_load_time(uppercase_strings(_base(df)), at)


MEDICATION_AMOUNTS = ("BASE_COST", "TOTALCOST", "PAYER_COVERAGE")


def clean_medications(df: DataFrame, at: str | None = None) -> DataFrame:
    df = fill_timestamps(fill_numerics(fill_strings(fill_amounts(df, MEDICATION_AMOUNTS))))
    df = rename_columns(
        df,
        {
            "START": "MEDICATION_STARTED_ON",
            "STOP": "MEDICATION_STOPPED_ON",
            "BASE_COST": "MEDICATION_BASE_COST",
            "TOTALCOST": "MEDICATION_TOTAL_COST",
            "DISPENSES": "MEDICATION_DISPENSE_QUANTITY",
            "PAYER_COVERAGE": "MEDICATION_PAYER_COVERAGE_AMOUNT",
        },
    )
    return stamp_load_time(uppercase_strings(df), at)


# In the allergy source the text 'Unknown' names the clinical-terms vocabulary.
ALLERGY_SYSTEM_NAMES = {"Unknown": "SNOMEDCT"}


def clean_allergies(df: DataFrame, at: str | None = None) -> DataFrame:
    df = df.withColumn("STOP", parse_timestamp(F.col("STOP")))
    df = replace_values(_base(df), "SYSTEM", ALLERGY_SYSTEM_NAMES)
    df = rename_columns(fill_timestamps(df), {"START": "ALLERGY_STARTED_ON", "STOP": "ALLERGY_STOPPED_ON"})
    return stamp_load_time(uppercase_strings(df), at)


def clean_payer_transitions(df: DataFrame, at: str | None = None) -> DataFrame:
    df = rename_columns(
        fill_timestamps(_base(df)),
        {"START_DATE": "MEMBERSHIP_START_DATE", "END_DATE": "MEMBERSHIP_END_DATE"},
    )
    return stamp_load_time(uppercase_strings(df), at)


def clean_conditions(df: DataFrame, at: str | None = None) -> DataFrame:
    df = rename_columns(_base(df), {"START": "CONDITION_STARTED_ON", "STOP": "CONDITION_STOPPED_ON"})
    return stamp_load_time(uppercase_strings(df), at)


def clean_supplies(df: DataFrame, at: str | None = None) -> DataFrame:
    return stamp_load_time(uppercase_strings(_base(df)), at)


def clean_procedures(df: DataFrame, at: str | None = None) -> DataFrame:
    """Missing stop times are not filled, so a procedure without one forms no node."""
    df = fill_numerics(fill_strings(fill_amounts(df, ("BASE_COST",))))
    df = rename_columns(
        df,
        {"START": "PROCEDURE_STARTED_ON", "STOP": "PROCEDURE_STOPPED_ON", "BASE_COST": "PROCEDURE_BASE_COST"},
    )
    return stamp_load_time(uppercase_strings(df), at)


def clean_devices(df: DataFrame, at: str | None = None) -> DataFrame:
    df = rename_columns(
        fill_timestamps(_base(df)), {"START": "DEVICE_USAGE_STARTED_ON", "STOP": "DEVICE_USAGE_STOPPED_ON"}
    )
    return stamp_load_time(uppercase_strings(df), at)


def clean_immunizations(df: DataFrame, at: str | None = None) -> DataFrame:
    df = fill_timestamps(fill_numerics(fill_strings(fill_amounts(df, ("BASE_COST",)))))
    df = rename_columns(
        df, {"DATE": "DATE_IMMUNIZATION_WAS_ADMINISTERED", "BASE_COST": "IMMUNIZATION_BASE_COST"}
    )
    return stamp_load_time(uppercase_strings(df), at)


def clean_imaging_studies(df: DataFrame, at: str | None = None) -> DataFrame:
    df = rename_columns(fill_timestamps(_base(df)), {"DATE": "IMAGING_STUDY_CONDUCTED_ON"})
    return stamp_load_time(uppercase_strings(df), at)


def clean_careplans(df: DataFrame, at: str | None = None) -> DataFrame:
    df = rename_columns(
        fill_timestamps(_base(df)), {"START": "CAREPLAN_STARTED_ON", "STOP": "CAREPLAN_STOPPED_ON"}
    )
    return stamp_load_time(uppercase_strings(df), at)


CLEANERS = {
    "patients": clean_patients,
    "organizations": clean_organizations,
    "providers": clean_providers,
    "payers": clean_payers,
    "encounters": clean_encounters,
    "claims": clean_claims,
    "claims_transactions": clean_claims_transactions,
    "observations": clean_observations,
    "medications": clean_medications,
    "allergies": clean_allergies,
    "payer_transitions": clean_payer_transitions,
    "conditions": clean_conditions,
    "supplies": clean_supplies,
    "procedures": clean_procedures,
    "devices": clean_devices,
    "immunizations": clean_immunizations,
    "imaging_studies": clean_imaging_studies,
    "careplans": clean_careplans,
}
