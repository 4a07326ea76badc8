"""Each job agrees with its reference SQL, run by DuckDB over the same tables."""

import os

import pytest

from caregraph import jobs
from caregraph.plans import reference_sql as R
from caregraph.sources.schemas import DECLARED

from .compare import diff, duck_rows, spark_rows
from .conftest import data_dir

CASES = {
    "load_patients": R.LOAD_PATIENTS,
    "load_organizations": R.LOAD_ORGANIZATIONS,
    "load_providers": R.LOAD_PROVIDERS,
    "load_payers": R.LOAD_PAYERS,
    "load_encounters": R.LOAD_ENCOUNTERS,
    "load_claims": R.LOAD_CLAIMS,
    "load_claim_transactions": R.LOAD_CLAIM_TRANSACTIONS,
    "load_medications": R.LOAD_MEDICATIONS,
    "load_allergies": R.LOAD_ALLERGIES,
    "load_observations": R.LOAD_OBSERVATIONS,
    "load_payer_transitions": R.LOAD_PAYER_TRANSITIONS,
    "payer_customer_edges": R.PAYER_CUSTOMER_EDGES,
    "medication_coverage_edges": R.MEDICATION_COVERAGE_EDGES,
    "loinc_code_dictionary": R.LOINC_CODE_DICTIONARY,
    "address_nodes": R.ADDRESS_NODES,
    "dimension_nodes": R.DIMENSION_NODES,
    "geography_hierarchy": R.GEOGRAPHY_HIERARCHY,
    "organization_address_links": R.ORGANIZATION_ADDRESS_LINKS,
    "claim_diagnosis_edges": R.CLAIM_DIAGNOSIS_EDGES,
    "claim_provider_roles": R.CLAIM_PROVIDER_ROLES,
    "claim_payer_roles": R.CLAIM_PAYER_ROLES,
    "snomed_code_dictionary": R.SNOMED_CODE_DICTIONARY,
    "rxnorm_code_dictionary": R.RXNORM_CODE_DICTIONARY,
    "allergy_reactions": R.ALLERGY_REACTIONS,
    "allergy_code_routing": R.ALLERGY_CODE_ROUTING,
    "latest_encounters": R.LATEST_ENCOUNTERS,
    "encounter_digest": R.ENCOUNTER_DIGEST,
    "patient_encounters": R.PATIENT_ENCOUNTERS,
    "patient_encounter_lists": R.PATIENT_ENCOUNTER_LISTS,
    "encounter_context": R.ENCOUNTER_CONTEXT,
    "encounter_summary": R.ENCOUNTER_SUMMARY,
    "patient_claims": R.PATIENT_CLAIMS,
    "scope_to_patient": R.SCOPE_TO_PATIENT,
    "common_encounters": R.COMMON_ENCOUNTERS,
    "encounter_coverage": R.ENCOUNTER_COVERAGE,
    "top_covered_encounters": R.TOP_COVERED_ENCOUNTERS,
    "source_record_counts": R.SOURCE_RECORD_COUNTS,
    "validate_sources": R.VALIDATE_SOURCES,
    "dangling_references": R.DANGLING_REFERENCES,
    "patient_history": R.PATIENT_HISTORY,
    "encounter_history": R.ENCOUNTER_HISTORY,
    "claim_ledger": R.CLAIM_LEDGER,
    "patient_timeline": R.PATIENT_TIMELINE,
    "validate_login_names": R.VALIDATE_LOGIN_NAMES,
    "find_patient": R.FIND_PATIENT,
    "classify_messages": R.CLASSIFY_MESSAGES,
    "extract_followups": R.EXTRACT_FOLLOWUPS,
    "summary_request_access": R.SUMMARY_REQUEST_ACCESS,
    "session_welcome": R.SESSION_WELCOME,
    "route_patient_questions": R.ROUTE_PATIENT_QUESTIONS,
    "billed_membership_audit": R.BILLED_MEMBERSHIP_AUDIT,
    "measurement_trends": R.MEASUREMENT_TRENDS,
    "condition_pairs": R.CONDITION_PAIRS,
    "treatment_pathways": R.TREATMENT_PATHWAYS,
    "same_person_records": R.SAME_PERSON_RECORDS,
}

# "odd" is a small copy of the tables with nulls, repeated rows and repeated keys.
SCALES = ["sf0.01"] + (["odd"] if os.path.isdir(data_dir("odd")) else [])
# More scales, e.g. CAREGRAPH_EXTRA_SCALES=sf0.1, for a longer run.
SCALES += [s for s in os.environ.get("CAREGRAPH_EXTRA_SCALES", "").split(",") if s]


def _dir(scale):
    return data_dir(scale)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, scale):
    source_dir = _dir(scale)
    tables = [t for t in DECLARED if os.path.exists(f"{source_dir}/{t}.parquet")]
    df = getattr(jobs, name)(spark, source_dir)
    cols, expected = duck_rows(CASES[name], source_dir, tables)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    actual = spark_rows(df)
    if "currenttimestamp" in cols:  # the time of either run
        at = cols.index("currenttimestamp")
        expected, actual = [[row[:at] + row[at + 1 :] for row in rows] for rows in (expected, actual)]
    missing, extra = diff(expected, actual)
    assert not missing and not extra, f"missing {missing}\nextra {extra}"
