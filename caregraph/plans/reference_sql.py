"""Reference SQL (DuckDB dialect) for the queries whose result can be stated in SQL.

Each constant computes one query's result directly from the source tables,
registered as views under their own names. Tests compare the Spark jobs with
them. The cleaning rules are spelled out once here as SQL, separately from
the Spark code, so a slip in either shows up as a mismatch.
"""

from __future__ import annotations

from caregraph.functions.scalar import US_STATES
from caregraph.plans.chat import GENERAL_WORDS
from caregraph.sources.schemas import DECLARED

LOAD_TIME = "CAST(now() AS TIMESTAMP)"

_AMOUNTS = {
    "claims": {"OUTSTANDING1", "OUTSTANDING2", "OUTSTANDINGP"},
    "medications": {"BASE_COST", "TOTALCOST", "PAYER_COVERAGE"},
}
_FILL_TIMESTAMPS = {"medications", "allergies", "payer_transitions"}
_RENAMES = {
    "patients": {"ZIP": "ZIPCODE", "LAT": "LATITUDE", "LON": "LONGITUDE"},
    "organizations": {"ZIP": "ZIPCODE", "LAT": "LATITUDE", "LON": "LONGITUDE"},
    "providers": {
        "ZIP": "ZIPCODE", "LAT": "LATITUDE", "LON": "LONGITUDE",
        "ENCOUNTERS": "COUNT_OF_ENCOUNTERS_PERFORMED", "PROCEDURES": "COUNT_OF_PROCEDURES_PERFORMED",
    },
    "payers": {"ZIP": "ZIPCODE"},
    "encounters": {
        "CODE": "ENCOUNTER_CODE", "DESCRIPTION": "ENCOUNTER_DESCRIPTION",
        "REASONCODE": "DIAGNOSIS_CODE", "REASONDESCRIPTION": "DIAGNOSIS_DESCRIPTION",
    },
    "claims_transactions": {"ID": "Id"},
    "medications": {
        "START": "MEDICATION_STARTED_ON", "STOP": "MEDICATION_STOPPED_ON", "BASE_COST": "MEDICATION_BASE_COST",
        "TOTALCOST": "MEDICATION_TOTAL_COST", "DISPENSES": "MEDICATION_DISPENSE_QUANTITY",
        "PAYER_COVERAGE": "MEDICATION_PAYER_COVERAGE_AMOUNT",
    },
    "allergies": {"START": "ALLERGY_STARTED_ON", "STOP": "ALLERGY_STOPPED_ON"},
    "payer_transitions": {"START_DATE": "MEMBERSHIP_START_DATE", "END_DATE": "MEMBERSHIP_END_DATE"},
}


def _state_case(col: str, keep_unknown: bool) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in US_STATES.items())
    extra = " WHEN 'UNKNOWN' THEN 'UNKNOWN'" if keep_unknown else ""
    return f"(CASE coalesce({col}, 'UNKNOWN') {whens}{extra} ELSE NULL END)"


def _gender_case(col: str, other: str) -> str:
    return f"(CASE WHEN {col} = 'F' THEN 'FEMALE' WHEN {col} = 'M' THEN 'MALE' ELSE '{other}' END)"


def clean_select(table: str) -> str:
    """A SELECT producing the cleaned rows of ``table`` with the load time."""
    items = []
    for f in DECLARED[table].fields:
        c, t = f.name, f.dataType.simpleString()
        out = _RENAMES.get(table, {}).get(c, c)
        if table == "claims_transactions":
            expr = f"upper({c})" if t == "string" else c
        elif table == "allergies" and c == "STOP":
            expr = (
                "coalesce(try_strptime(STOP, '%Y-%m-%d %H:%M:%S'), try_strptime(STOP, '%Y-%m-%dT%H:%M:%SZ'), "
                "try_strptime(STOP, '%Y-%m-%d'), TIMESTAMP '1900-01-01 00:00:00')"
            )
        elif table == "allergies" and c == "SYSTEM":
            expr = "upper(CASE WHEN SYSTEM = 'Unknown' THEN 'SNOMEDCT' ELSE coalesce(SYSTEM, 'UNKNOWN') END)"
        elif c == "GENDER" and table in ("patients", "providers"):
            expr = _gender_case(f"coalesce({c}, 'UNKNOWN')", "OTHERWISE" if table == "patients" else "OTHER")
        elif c == "STATE" and table in ("organizations", "providers"):
            expr = _state_case(c, False)
        elif c == "STATE_HEADQUARTERED":
            expr = _state_case(c, True)
        elif t == "string":
            expr = f"upper(coalesce({c}, 'UNKNOWN'))"
        elif t in ("bigint", "double"):
            fill = 0 if c in _AMOUNTS.get(table, ()) else -999
            expr = f"coalesce({c}, {fill})"
        elif t == "timestamp":
            expr = f"coalesce({c}, TIMESTAMP '1900-01-01 00:00:00')" if table in _FILL_TIMESTAMPS else c
            expr = f"CAST({expr} AS TIMESTAMP)"
        else:
            expr = c
        items.append(f"{expr} AS {out}")
    items.append(f"{LOAD_TIME} AS currenttimestamp")
    return f"SELECT {', '.join(items)} FROM {table}"


def with_clean(*tables: str) -> str:
    return "WITH " + ", ".join(f"c_{t} AS ({clean_select(t)})" for t in tables)


def _greatest(table: str, key: str, props: list[str]) -> str:
    order = ", ".join(f"{p} DESC NULLS LAST" for p in props)
    cols = ", ".join([key] + props + ["currenttimestamp"])
    return (
        f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn "
        f"FROM {table} WHERE {key.split(',')[0]} IS NOT NULL) WHERE rn = 1"
    )


_PATIENT_PROPS = (
    "BIRTHDATE DEATHDATE SSN DRIVERS PASSPORT PREFIX FIRST MIDDLE LAST SUFFIX MAIDEN MARITAL FIPS ZIPCODE "
    "LATITUDE LONGITUDE HEALTHCARE_EXPENSES HEALTHCARE_COVERAGE INCOME"
).split()

LOAD_PATIENTS = with_clean("patients") + " " + _greatest("c_patients", "Id", _PATIENT_PROPS)

LOAD_ORGANIZATIONS = with_clean("organizations") + " " + _greatest(
    "c_organizations", "Id", ["NAME", "PHONE", "REVENUE", "UTILIZATION"]
)

LOAD_PROVIDERS = with_clean("providers") + " " + _greatest(
    "c_providers", "Id", ["NAME", "SPECIALITY", "COUNT_OF_ENCOUNTERS_PERFORMED", "COUNT_OF_PROCEDURES_PERFORMED"]
)

_PAYER_PROPS = (
    "NAME OWNERSHIP PHONE AMOUNT_COVERED AMOUNT_UNCOVERED REVENUE COVERED_ENCOUNTERS UNCOVERED_ENCOUNTERS "
    "COVERED_MEDICATIONS UNCOVERED_MEDICATIONS COVERED_PROCEDURES UNCOVERED_PROCEDURES COVERED_IMMUNIZATIONS "
    "UNCOVERED_IMMUNIZATIONS UNIQUE_CUSTOMERS QOLS_AVG MEMBER_MONTHS"
).split()

LOAD_PAYERS = with_clean("payers") + " " + _greatest("c_payers", "Id", _PAYER_PROPS)

_ENCOUNTER_PROPS = ["START", "STOP", "BASE_ENCOUNTER_COST", "TOTAL_CLAIM_COST", "PAYER_COVERAGE"]
LOAD_ENCOUNTERS = with_clean("encounters") + " " + _greatest("c_encounters", "Id", _ENCOUNTER_PROPS)

_CLAIM_PROPS = (
    "DEPARTMENTID PATIENTDEPARTMENTID CURRENTILLNESSDATE SERVICEDATE STATUS1 STATUS2 STATUSP OUTSTANDING1 "
    "OUTSTANDING2 OUTSTANDINGP LASTBILLEDDATE1 LASTBILLEDDATE2 LASTBILLEDDATEP HEALTHCARECLAIMTYPEID1 "
    "HEALTHCARECLAIMTYPEID2"
).split()
LOAD_CLAIMS = with_clean("claims") + " " + _greatest("c_claims", "Id", _CLAIM_PROPS)

_TX_PROPS = (
    "CLAIMID CHARGEID TYPE AMOUNT METHOD FROMDATE TODATE PLACEOFSERVICE PROCEDURECODE UNITS DEPARTMENTID NOTES "
    "UNITAMOUNT TRANSFEROUTID TRANSFERTYPE PAYMENTS ADJUSTMENTS TRANSFERS OUTSTANDING LINENOTE FEESCHEDULEID"
).split()
LOAD_CLAIM_TRANSACTIONS = with_clean("claims_transactions") + " " + _greatest(
    "c_claims_transactions", "Id", _TX_PROPS
)

_MED_KEY = "MEDICATION_STARTED_ON, MEDICATION_STOPPED_ON, PAYER, ENCOUNTER, CODE"
LOAD_MEDICATIONS = with_clean("medications") + f"""
SELECT {_MED_KEY}, MEDICATION_BASE_COST, MEDICATION_TOTAL_COST, MEDICATION_DISPENSE_QUANTITY, currenttimestamp
FROM (SELECT *, row_number() OVER (PARTITION BY {_MED_KEY} ORDER BY MEDICATION_BASE_COST DESC NULLS LAST,
      MEDICATION_TOTAL_COST DESC NULLS LAST, MEDICATION_DISPENSE_QUANTITY DESC NULLS LAST) AS rn
      FROM c_medications) WHERE rn = 1
"""

MEDICATION_COVERAGE_EDGES = with_clean("medications", "payers") + f"""
SELECT {_MED_KEY}, max(MEDICATION_PAYER_COVERAGE_AMOUNT) AS MEDICATION_PAYER_COVERAGE_AMOUNT
FROM c_medications WHERE PAYER IN (SELECT Id FROM c_payers)
GROUP BY {_MED_KEY}
"""

LOAD_ALLERGIES = with_clean("allergies") + """
SELECT DISTINCT ALLERGY_STARTED_ON, ALLERGY_STOPPED_ON, ENCOUNTER, CODE, SYSTEM, currenttimestamp
FROM c_allergies WHERE ALLERGY_STARTED_ON IS NOT NULL
"""

LOAD_OBSERVATIONS = with_clean("observations", "encounters") + """
SELECT encounter_id, CODE, OBSERVED_AT, CATEGORY, VALUE, UNITS FROM (
  SELECT ENCOUNTER AS encounter_id, CODE, DATE AS OBSERVED_AT, CATEGORY, VALUE, UNITS,
         row_number() OVER (PARTITION BY ENCOUNTER, CODE ORDER BY DATE DESC NULLS LAST, CATEGORY DESC NULLS LAST,
                            VALUE DESC NULLS LAST, UNITS DESC NULLS LAST) AS rn
  FROM c_observations WHERE ENCOUNTER IN (SELECT Id FROM c_encounters)
) WHERE rn = 1
"""

LOINC_CODE_DICTIONARY = with_clean("observations") + """
SELECT CODE, coalesce(max(CASE WHEN DESCRIPTION <> 'UNKNOWN' THEN DESCRIPTION END), 'UNKNOWN') AS DESCRIPTION
FROM c_observations GROUP BY CODE
"""

_MEMBERSHIP_ORDER = (
    "MEMBERSHIP_START_DATE DESC NULLS LAST, MEMBERSHIP_END_DATE DESC NULLS LAST, MEMBERID DESC NULLS LAST, "
    "PLAN_OWNERSHIP DESC NULLS LAST, OWNER_NAME DESC NULLS LAST"
)

_MEMBERSHIPS = with_clean("payer_transitions", "patients", "payers") + f""",
prim AS (
  SELECT * FROM (SELECT PATIENT AS patient_id, PAYER AS payer_id, MEMBERSHIP_START_DATE, MEMBERSHIP_END_DATE,
         MEMBERID, PLAN_OWNERSHIP, OWNER_NAME,
         row_number() OVER (PARTITION BY PATIENT, PAYER ORDER BY {_MEMBERSHIP_ORDER}) AS rn
         FROM c_payer_transitions) WHERE rn = 1),
sec AS (
  SELECT * FROM (SELECT PATIENT AS patient_id, SECONDARY_PAYER AS payer_id, MEMBERSHIP_START_DATE, MEMBERSHIP_END_DATE,
         row_number() OVER (PARTITION BY PATIENT, SECONDARY_PAYER ORDER BY MEMBERSHIP_START_DATE DESC NULLS LAST,
                            MEMBERSHIP_END_DATE DESC NULLS LAST) AS rn
         FROM c_payer_transitions) WHERE rn = 1),
pairs AS (SELECT patient_id, payer_id FROM prim UNION SELECT patient_id, payer_id FROM sec),
resolved AS (
  SELECT p.patient_id, p.payer_id,
         CASE WHEN s.payer_id IS NOT NULL THEN 'SECONDARY' ELSE 'PRIMARY' END AS TYPE,
         CASE WHEN s.payer_id IS NOT NULL THEN s.MEMBERSHIP_START_DATE ELSE pr.MEMBERSHIP_START_DATE END AS MEMBERSHIP_START_DATE,
         CASE WHEN s.payer_id IS NOT NULL THEN s.MEMBERSHIP_END_DATE ELSE pr.MEMBERSHIP_END_DATE END AS MEMBERSHIP_END_DATE,
         pr.MEMBERID, pr.PLAN_OWNERSHIP, pr.OWNER_NAME
  FROM pairs p
  LEFT JOIN prim pr ON pr.patient_id = p.patient_id AND pr.payer_id = p.payer_id
  LEFT JOIN sec s ON s.patient_id = p.patient_id AND s.payer_id = p.payer_id
  WHERE p.patient_id IN (SELECT Id FROM c_patients) AND p.payer_id IN (SELECT Id FROM c_payers)
)
"""

LOAD_PAYER_TRANSITIONS = _MEMBERSHIPS + """
SELECT patient_id, payer_id, TYPE, MEMBERSHIP_START_DATE, MEMBERSHIP_END_DATE, MEMBERID, PLAN_OWNERSHIP, OWNER_NAME
FROM resolved
"""

PAYER_CUSTOMER_EDGES = _MEMBERSHIPS + """
SELECT payer_id, patient_id, MEMBERSHIP_START_DATE, MEMBERSHIP_END_DATE, MEMBERID, PLAN_OWNERSHIP, OWNER_NAME
FROM resolved
"""


# Places and dimensions -------------------------------------------------------------------

ADDRESS_NODES = with_clean("patients", "organizations", "providers", "payers") + """,
w AS (
  SELECT ADDRESS AS NAME, ZIPCODE, LATITUDE, LONGITUDE, 1 AS ord FROM c_patients
  UNION ALL SELECT ADDRESS, ZIPCODE, LATITUDE, LONGITUDE, 2 FROM c_organizations
  UNION ALL SELECT ADDRESS, ZIPCODE, LATITUDE, LONGITUDE, 3 FROM c_providers
  UNION ALL SELECT ADDRESS, ZIPCODE, NULL, NULL, 4 FROM c_payers),
keys AS (SELECT DISTINCT NAME, ZIPCODE FROM w),
coords AS (
  SELECT NAME, ZIPCODE, LATITUDE, LONGITUDE FROM (
    SELECT *, row_number() OVER (PARTITION BY NAME, ZIPCODE
                                 ORDER BY ord DESC, LATITUDE DESC NULLS LAST, LONGITUDE DESC NULLS LAST) AS rn
    FROM w WHERE ord < 4) WHERE rn = 1)
SELECT k.NAME, k.ZIPCODE, c.LATITUDE, c.LONGITUDE FROM keys k LEFT JOIN coords c USING (NAME, ZIPCODE)
"""

DIMENSION_NODES = with_clean("patients", "providers", "encounters") + """
SELECT 'Race' AS label, RACE AS NAME FROM c_patients
UNION SELECT 'Ethnicity', ETHNICITY FROM c_patients
UNION SELECT 'Gender', GENDER FROM c_patients
UNION SELECT 'Gender', GENDER FROM c_providers
UNION SELECT 'EncounterClass', ENCOUNTERCLASS FROM c_encounters
"""

GEOGRAPHY_HIERARCHY = with_clean("patients", "organizations", "providers", "payers") + """
SELECT 'City' AS child_label, CITY AS child_name, 'County' AS parent_label, COUNTY AS parent_name FROM c_patients
UNION SELECT 'County', COUNTY, 'State', STATE FROM c_patients
UNION SELECT 'City', CITY, 'State', STATE FROM c_patients
UNION SELECT 'City', CITY, 'State', STATE FROM c_organizations WHERE STATE IS NOT NULL
UNION SELECT 'City', CITY, 'State', STATE FROM c_providers WHERE STATE IS NOT NULL
UNION SELECT 'City', CITY, 'State', STATE_HEADQUARTERED FROM c_payers WHERE STATE_HEADQUARTERED IS NOT NULL
"""

ORGANIZATION_ADDRESS_LINKS = with_clean("patients", "organizations") + """,
addr AS (SELECT ADDRESS AS NAME, ZIPCODE FROM c_patients UNION SELECT ADDRESS, ZIPCODE FROM c_organizations)
SELECT DISTINCT o.Id AS organization_id, a.NAME AS address_name, a.ZIPCODE AS address_zipcode
FROM c_organizations o JOIN addr a ON o.ADDRESS = a.NAME
"""

# Claims ----------------------------------------------------------------------------------

_DIAGNOSES = " UNION ALL ".join(f"SELECT Id, DIAGNOSIS{i} AS CODE FROM c_claims" for i in range(1, 9))

CLAIM_DIAGNOSIS_EDGES = with_clean("claims") + f""",
d AS ({_DIAGNOSES})
SELECT DISTINCT Id AS claim_id, CODE FROM d WHERE CODE IS NOT NULL AND CODE <> -999
"""

CLAIM_PROVIDER_ROLES = with_clean("claims", "providers") + """,
r AS (
  SELECT PROVIDERID AS pid, Id AS cid, 1 AS pos, 'PRIMARY' AS t FROM c_claims
  UNION ALL SELECT REFERRINGPROVIDERID, Id, 2, 'REFERRING' FROM c_claims
  UNION ALL SELECT SUPERVISINGPROVIDERID, Id, 3, 'SUPERVISING' FROM c_claims)
SELECT provider_id, claim_id, TYPE FROM (
  SELECT pid AS provider_id, cid AS claim_id, t AS TYPE,
         row_number() OVER (PARTITION BY pid, cid ORDER BY pos DESC) AS rn
  FROM r WHERE pid IN (SELECT Id FROM c_providers)) WHERE rn = 1
"""

CLAIM_PAYER_ROLES = with_clean("claims", "payers") + """,
r AS (
  SELECT PRIMARYPATIENTINSURANCEID AS yid, Id AS cid, 1 AS pos, 'PRIMARY' AS t FROM c_claims
  UNION ALL SELECT SECONDARYPATIENTINSURANCEID, Id, 2, 'SECONDARY' FROM c_claims)
SELECT payer_id, claim_id, TYPE FROM (
  SELECT yid AS payer_id, cid AS claim_id, t AS TYPE,
         row_number() OVER (PARTITION BY yid, cid ORDER BY pos DESC) AS rn
  FROM r WHERE yid IN (SELECT Id FROM c_payers)) WHERE rn = 1
"""

# Code dictionaries, applied one write at a time -------------------------------------------


def _apply(prev: str | None, write: str, policy: str) -> str:
    """SQL for the dictionary after applying ``write`` (CODE, DESCRIPTION rows) to ``prev``."""
    known = f"(SELECT CODE, max(DESCRIPTION) AS d FROM {write} WHERE DESCRIPTION <> 'UNKNOWN' GROUP BY CODE)"
    if prev is None:
        prev = "(SELECT NULL::BIGINT AS CODE, NULL::VARCHAR AS DESCRIPTION WHERE false)"
    new_codes = f"CODE NOT IN (SELECT CODE FROM {prev})"
    if policy == "overwrite":
        return (
            f"SELECT CODE, DESCRIPTION FROM {prev} WHERE CODE NOT IN (SELECT CODE FROM {write}) "
            f"UNION ALL SELECT CODE, max(DESCRIPTION) FROM {write} GROUP BY CODE"
        )
    if policy == "insert":
        return (
            f"SELECT CODE, DESCRIPTION FROM {prev} "
            f"UNION ALL SELECT CODE, max(DESCRIPTION) FROM {write} WHERE {new_codes} GROUP BY CODE"
        )
    return (
        f"SELECT p.CODE, coalesce(k.d, p.DESCRIPTION) AS DESCRIPTION FROM {prev} p LEFT JOIN {known} k USING (CODE) "
        f"UNION ALL SELECT CODE, coalesce(max(CASE WHEN DESCRIPTION <> 'UNKNOWN' THEN DESCRIPTION END), 'UNKNOWN') "
        f"FROM {write} WHERE {new_codes} GROUP BY CODE"
    )


def _dictionary(writes: list[tuple[str, str, str]]) -> str:
    """CTEs naming each write, then each state after applying it; ends with a SELECT of the last."""
    ctes = [f"w{i} AS ({sql})" for i, (_, sql, _) in enumerate(writes)]
    prev = None
    for i, (_, _, policy) in enumerate(writes):
        ctes.append(f"s{i} AS ({_apply(prev, f'w{i}', policy)})")
        prev = f"s{i}"
    return ", " + ", ".join(ctes) + f" SELECT CODE, DESCRIPTION FROM {prev}"


_REACTIONS = (
    "SELECT REACTION1 AS CODE, DESCRIPTION1 AS DESCRIPTION FROM c_allergies WHERE REACTION1 <> -999 "
    "UNION ALL SELECT REACTION2, DESCRIPTION2 FROM c_allergies WHERE REACTION2 <> -999"
)

SNOMED_CODE_DICTIONARY = with_clean("encounters", "claims", "medications", "allergies") + _dictionary(
    [
        ("encounter codes", "SELECT ENCOUNTER_CODE AS CODE, ENCOUNTER_DESCRIPTION AS DESCRIPTION FROM c_encounters", "overwrite"),
        ("encounter reasons", "SELECT DIAGNOSIS_CODE AS CODE, DIAGNOSIS_DESCRIPTION AS DESCRIPTION FROM c_encounters", "overwrite"),
        ("claim diagnoses", _DIAGNOSES.replace("SELECT Id, ", "SELECT ").replace(" AS CODE FROM", " AS CODE, 'UNKNOWN' AS DESCRIPTION FROM"), "insert"),
        ("medication reasons", "SELECT REASONCODE AS CODE, REASONDESCRIPTION AS DESCRIPTION FROM c_medications", "keep"),
        ("allergy codes", "SELECT CODE, DESCRIPTION FROM c_allergies WHERE SYSTEM = 'SNOMEDCT'", "keep"),
        ("allergy reactions", _REACTIONS, "keep"),
    ]
)

RXNORM_CODE_DICTIONARY = with_clean("medications", "allergies") + _dictionary(
    [
        ("medication codes", "SELECT CODE, DESCRIPTION FROM c_medications", "keep"),
        ("allergy codes", "SELECT CODE, DESCRIPTION FROM c_allergies WHERE SYSTEM = 'RXNORM'", "keep"),
    ]
)

# Allergies -------------------------------------------------------------------------------

ALLERGY_REACTIONS = with_clean("allergies") + """
SELECT ENCOUNTER, CODE, REACTION1 AS REACTION, DESCRIPTION1 AS DESCRIPTION, SEVERITY1 AS SEVERITY, TYPE, CATEGORY
FROM c_allergies WHERE REACTION1 <> -999
UNION ALL
SELECT ENCOUNTER, CODE, REACTION2, DESCRIPTION2, SEVERITY2, TYPE, CATEGORY FROM c_allergies WHERE REACTION2 <> -999
"""

ALLERGY_CODE_ROUTING = with_clean("allergies") + """,
d AS (SELECT SYSTEM AS vocabulary, CODE,
             coalesce(max(CASE WHEN DESCRIPTION <> 'UNKNOWN' THEN DESCRIPTION END), 'UNKNOWN') AS DESCRIPTION
      FROM c_allergies GROUP BY SYSTEM, CODE),
k AS (SELECT DISTINCT SYSTEM, CODE, ALLERGY_STARTED_ON, ALLERGY_STOPPED_ON, ENCOUNTER FROM c_allergies
      WHERE ALLERGY_STARTED_ON IS NOT NULL),
n AS (SELECT SYSTEM, CODE, count(*) AS c FROM k GROUP BY SYSTEM, CODE)
SELECT d.vocabulary, d.CODE, d.DESCRIPTION, coalesce(n.c, 0) AS allergy_nodes
FROM d LEFT JOIN n ON n.SYSTEM = d.vocabulary AND n.CODE = d.CODE
"""


# Encounters as the graph links them ----------------------------------------------------------

_ENCOUNTER_GRAPH = """,
had AS (SELECT DISTINCT PATIENT AS patient_id, Id AS encounter_id FROM c_encounters
        WHERE PATIENT IN (SELECT Id FROM c_patients)),
enc AS (SELECT Id, START, STOP FROM (
          SELECT *, row_number() OVER (PARTITION BY Id ORDER BY START DESC NULLS LAST, STOP DESC NULLS LAST,
            BASE_ENCOUNTER_COST DESC NULLS LAST, TOTAL_CLAIM_COST DESC NULLS LAST, PAYER_COVERAGE DESC NULLS LAST) AS rn
          FROM c_encounters) WHERE rn = 1)"""

_NAMED_LINKS = """,
org_node AS (SELECT Id, NAME FROM (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY NAME DESC NULLS LAST,
               PHONE DESC NULLS LAST, REVENUE DESC NULLS LAST, UTILIZATION DESC NULLS LAST) AS rn
             FROM c_organizations) WHERE rn = 1),
prov_node AS (SELECT Id, NAME FROM (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY NAME DESC NULLS LAST,
               SPECIALITY DESC NULLS LAST, COUNT_OF_ENCOUNTERS_PERFORMED DESC NULLS LAST,
               COUNT_OF_PROCEDURES_PERFORMED DESC NULLS LAST) AS rn FROM c_providers) WHERE rn = 1),
org_of AS (SELECT DISTINCT e.Id AS encounter_id, o.NAME AS organization FROM c_encounters e
           JOIN org_node o ON o.Id = e.ORGANIZATION),
prov_of AS (SELECT DISTINCT e.Id AS encounter_id, p.NAME AS provider FROM c_encounters e
            JOIN prov_node p ON p.Id = e.PROVIDER)"""

_LATEST = with_clean("patients", "organizations", "providers", "encounters") + _ENCOUNTER_GRAPH + _NAMED_LINKS + """,
ranked AS (SELECT h.patient_id, h.encounter_id, e.START AS start_date,
                  row_number() OVER (PARTITION BY h.patient_id ORDER BY e.START DESC NULLS LAST, h.encounter_id) AS rank
           FROM had h JOIN enc e ON e.Id = h.encounter_id),
latest AS (SELECT r.patient_id, r.rank, r.encounter_id, r.start_date, o.organization, p.provider
           FROM ranked r LEFT JOIN org_of o USING (encounter_id) LEFT JOIN prov_of p USING (encounter_id)
           WHERE r.rank <= 3)"""

LATEST_ENCOUNTERS = _LATEST + " SELECT patient_id, rank, encounter_id, start_date, organization, provider FROM latest"

_NL = "chr(10)"
_DIGEST = f"""
SELECT patient_id,
  'List of latest 3 encounters/appointments:' || repeat({_NL}, 3) ||
  string_agg('Encounter Id: ' || encounter_id || repeat({_NL}, 2) ||
             ' Date: ' || coalesce(strftime(start_date, '%Y-%m-%d %H:%M:%S'), 'None') || repeat({_NL}, 2) ||
             ' Occured At: ' || coalesce(organization, 'None') || repeat({_NL}, 2) ||
             ' Treated By: ' || coalesce(provider, 'None') || repeat({_NL}, 3), '' ORDER BY rank) AS digest
FROM latest GROUP BY patient_id"""

ENCOUNTER_DIGEST = _LATEST + _DIGEST

PATIENT_ENCOUNTERS = with_clean("patients", "encounters") + _ENCOUNTER_GRAPH + """
SELECT h.patient_id, h.encounter_id, e.START AS start, e.STOP AS stop FROM had h JOIN enc e ON e.Id = h.encounter_id
"""

PATIENT_ENCOUNTER_LISTS = with_clean("patients", "encounters") + """,
pairs AS (SELECT DISTINCT PATIENT AS patient_id, START, Id FROM c_encounters WHERE PATIENT IN (SELECT Id FROM c_patients))
SELECT patient_id, count(*) AS encounter_count,
       list({'start': START, 'encounter_id': Id} ORDER BY START NULLS FIRST, Id NULLS FIRST) AS encounters
FROM pairs GROUP BY patient_id
"""

ENCOUNTER_CONTEXT = with_clean("patients", "organizations", "providers", "payers", "encounters") + _ENCOUNTER_GRAPH + """,
cls AS (SELECT DISTINCT Id, ENCOUNTERCLASS FROM c_encounters),
ecode AS (SELECT DISTINCT Id, ENCOUNTER_CODE FROM c_encounters),
dcode AS (SELECT DISTINCT Id, DIAGNOSIS_CODE FROM c_encounters),
p_city AS (SELECT DISTINCT Id, CITY FROM c_patients),
city_county AS (SELECT DISTINCT CITY, COUNTY FROM c_patients),
county_state AS (SELECT DISTINCT COUNTY, STATE FROM c_patients),
city_state AS (SELECT CITY, STATE FROM c_patients
               UNION SELECT CITY, STATE FROM c_organizations WHERE STATE IS NOT NULL
               UNION SELECT CITY, STATE FROM c_providers WHERE STATE IS NOT NULL
               UNION SELECT CITY, STATE_HEADQUARTERED FROM c_payers WHERE STATE_HEADQUARTERED IS NOT NULL),
p_gender AS (SELECT DISTINCT Id, GENDER FROM c_patients),
p_race AS (SELECT DISTINCT Id, RACE FROM c_patients),
p_eth AS (SELECT DISTINCT Id, ETHNICITY FROM c_patients),
p_addr AS (SELECT DISTINCT Id, ADDRESS, ZIPCODE FROM c_patients),
addr_city AS (SELECT ADDRESS, ZIPCODE, CITY FROM c_patients UNION SELECT ADDRESS, ZIPCODE, CITY FROM c_organizations
              UNION SELECT ADDRESS, ZIPCODE, CITY FROM c_providers UNION SELECT ADDRESS, ZIPCODE, CITY FROM c_payers),
v_enc AS (SELECT DISTINCT PROVIDER, Id FROM c_encounters WHERE PROVIDER IN (SELECT Id FROM c_providers)),
v_gender AS (SELECT DISTINCT Id, GENDER FROM c_providers),
v_addr AS (SELECT DISTINCT Id, ADDRESS, ZIPCODE FROM c_providers),
v_city AS (SELECT DISTINCT Id, CITY FROM c_providers),
v_org AS (SELECT DISTINCT Id, ORGANIZATION FROM c_providers WHERE ORGANIZATION IN (SELECT Id FROM c_organizations)),
o_enc AS (SELECT DISTINCT ORGANIZATION, Id FROM c_encounters WHERE ORGANIZATION IN (SELECT Id FROM c_organizations)),
billed AS (SELECT DISTINCT Id, PAYER FROM c_encounters WHERE PAYER IN (SELECT Id FROM c_payers)),
y_addr AS (SELECT DISTINCT Id, ADDRESS, ZIPCODE FROM c_payers),
y_city AS (SELECT DISTINCT Id, CITY FROM c_payers),
hq AS (SELECT DISTINCT Id, STATE_HEADQUARTERED FROM c_payers WHERE STATE_HEADQUARTERED IS NOT NULL)
SELECT h.patient_id, h.encounter_id, cls.ENCOUNTERCLASS AS encounter_class, ecode.ENCOUNTER_CODE AS encounter_code,
  dcode.DIAGNOSIS_CODE AS diagnosis_code, pc.CITY AS patient_city, cc.COUNTY AS patient_county,
  cs.STATE AS patient_state, pg.GENDER AS patient_gender, pr.RACE AS patient_race, pe.ETHNICITY AS patient_ethnicity,
  pa.ADDRESS AS patient_address, pa.ZIPCODE AS patient_address_zip, pac.CITY AS patient_address_city,
  ve.PROVIDER AS provider_id, vg.GENDER AS provider_gender, va.ADDRESS AS provider_address,
  va.ZIPCODE AS provider_address_zip, vc.CITY AS provider_primary_city, vac.CITY AS provider_address_city,
  vcs.STATE AS provider_primary_city_state, vacs.STATE AS provider_address_city_state,
  vo.ORGANIZATION AS provider_organization, oe.ORGANIZATION AS organization_id,
  b.PAYER AS payer_id, ya.ADDRESS AS payer_address, ya.ZIPCODE AS payer_address_zip, yc.CITY AS payer_city,
  yac.CITY AS address_city, ycs.STATE AS payer_city_state, yacs.STATE AS address_city_state,
  hq.STATE_HEADQUARTERED AS headquarters_state
FROM had h
LEFT JOIN cls ON cls.Id = h.encounter_id
LEFT JOIN ecode ON ecode.Id = h.encounter_id
LEFT JOIN dcode ON dcode.Id = h.encounter_id
LEFT JOIN p_city pc ON pc.Id = h.patient_id
LEFT JOIN city_county cc ON cc.CITY = pc.CITY
LEFT JOIN county_state cs ON cs.COUNTY = cc.COUNTY
LEFT JOIN p_gender pg ON pg.Id = h.patient_id
LEFT JOIN p_race pr ON pr.Id = h.patient_id
LEFT JOIN p_eth pe ON pe.Id = h.patient_id
LEFT JOIN p_addr pa ON pa.Id = h.patient_id
LEFT JOIN addr_city pac ON pac.ADDRESS = pa.ADDRESS AND pac.ZIPCODE = pa.ZIPCODE
LEFT JOIN v_enc ve ON ve.Id = h.encounter_id
LEFT JOIN v_gender vg ON vg.Id = ve.PROVIDER
LEFT JOIN v_addr va ON va.Id = ve.PROVIDER
LEFT JOIN v_city vc ON vc.Id = ve.PROVIDER
LEFT JOIN addr_city vac ON vac.ADDRESS = va.ADDRESS AND vac.ZIPCODE = va.ZIPCODE
LEFT JOIN city_state vcs ON vcs.CITY = vc.CITY
LEFT JOIN city_state vacs ON vacs.CITY = vac.CITY
LEFT JOIN v_org vo ON vo.Id = ve.PROVIDER
LEFT JOIN o_enc oe ON oe.Id = h.encounter_id
LEFT JOIN billed b ON b.Id = h.encounter_id
LEFT JOIN y_addr ya ON ya.Id = b.PAYER
LEFT JOIN y_city yc ON yc.Id = b.PAYER
LEFT JOIN addr_city yac ON yac.ADDRESS = ya.ADDRESS AND yac.ZIPCODE = ya.ZIPCODE
LEFT JOIN city_state ycs ON ycs.CITY = yc.CITY
LEFT JOIN city_state yacs ON yacs.CITY = yac.CITY
LEFT JOIN hq ON hq.Id = b.PAYER
"""

_CLAIM_GRAPH = """,
hc AS (SELECT DISTINCT APPOINTMENTID AS encounter_id, Id AS claim_id FROM c_claims
       WHERE APPOINTMENTID IN (SELECT Id FROM c_encounters)),
tx AS (SELECT DISTINCT CLAIMID AS claim_id, Id AS tx_id FROM c_claims_transactions
       WHERE CLAIMID IN (SELECT Id FROM c_claims) AND Id IS NOT NULL)"""

ENCOUNTER_SUMMARY = (
    with_clean("patients", "organizations", "providers", "encounters", "claims", "observations", "medications", "allergies")
    + _ENCOUNTER_GRAPH
    + _NAMED_LINKS
    + """,
cls AS (SELECT DISTINCT Id, ENCOUNTERCLASS FROM c_encounters),
obs AS (SELECT ENCOUNTER AS encounter_id, list_sort(list_distinct(list(CODE))) AS codes FROM c_observations
        WHERE ENCOUNTER IN (SELECT Id FROM c_encounters) GROUP BY ENCOUNTER),
med AS (SELECT ENCOUNTER AS encounter_id, list_sort(list_distinct(list(CODE))) AS codes FROM c_medications
        WHERE ENCOUNTER IN (SELECT Id FROM c_encounters) GROUP BY ENCOUNTER),
alg AS (SELECT ENCOUNTER AS encounter_id, list_sort(list_distinct(list(CODE))) AS codes FROM c_allergies
        WHERE ENCOUNTER IN (SELECT Id FROM c_encounters) AND ALLERGY_STARTED_ON IS NOT NULL GROUP BY ENCOUNTER),
clm AS (SELECT APPOINTMENTID AS encounter_id, list_sort(list_distinct(list(Id))) AS ids FROM c_claims
        WHERE APPOINTMENTID IN (SELECT Id FROM c_encounters) GROUP BY APPOINTMENTID)
SELECT h.patient_id, h.encounter_id, e.START AS start, cls.ENCOUNTERCLASS AS encounter_class, p.provider, o.organization,
  coalesce(obs.codes, []::VARCHAR[]) AS observation_codes, coalesce(med.codes, []::BIGINT[]) AS medication_codes,
  coalesce(alg.codes, []::BIGINT[]) AS allergy_codes, coalesce(clm.ids, []::VARCHAR[]) AS claim_ids
FROM had h JOIN enc e ON e.Id = h.encounter_id
LEFT JOIN cls ON cls.Id = h.encounter_id
LEFT JOIN prov_of p ON p.encounter_id = h.encounter_id
LEFT JOIN org_of o ON o.encounter_id = h.encounter_id
LEFT JOIN obs ON obs.encounter_id = h.encounter_id
LEFT JOIN med ON med.encounter_id = h.encounter_id
LEFT JOIN alg ON alg.encounter_id = h.encounter_id
LEFT JOIN clm ON clm.encounter_id = h.encounter_id
"""
)

_ROLES = """,
prov_roles AS (
  SELECT pid, cid, t FROM (
    SELECT pid, cid, t, row_number() OVER (PARTITION BY pid, cid ORDER BY pos DESC) AS rn FROM (
      SELECT PROVIDERID AS pid, Id AS cid, 1 AS pos, 'PRIMARY' AS t FROM c_claims
      UNION ALL SELECT REFERRINGPROVIDERID, Id, 2, 'REFERRING' FROM c_claims
      UNION ALL SELECT SUPERVISINGPROVIDERID, Id, 3, 'SUPERVISING' FROM c_claims)
    WHERE pid IN (SELECT Id FROM c_providers)) WHERE rn = 1),
pay_roles AS (
  SELECT yid, cid, t FROM (
    SELECT yid, cid, t, row_number() OVER (PARTITION BY yid, cid ORDER BY pos DESC) AS rn FROM (
      SELECT PRIMARYPATIENTINSURANCEID AS yid, Id AS cid, 1 AS pos, 'PRIMARY' AS t FROM c_claims
      UNION ALL SELECT SECONDARYPATIENTINSURANCEID, Id, 2, 'SECONDARY' FROM c_claims)
    WHERE yid IN (SELECT Id FROM c_payers)) WHERE rn = 1)"""

PATIENT_CLAIMS = (
    with_clean("patients", "providers", "payers", "encounters", "claims", "claims_transactions")
    + _ENCOUNTER_GRAPH
    + _CLAIM_GRAPH
    + _ROLES
    + f""",
claim AS ({_greatest("c_claims", "Id", _CLAIM_PROPS)}),
d AS ({_DIAGNOSES}),
diag AS (SELECT Id AS claim_id, list_sort(list_distinct(list(CODE))) AS codes FROM d WHERE CODE <> -999 GROUP BY Id),
pay AS (SELECT cid AS claim_id, list_sort(list(t || ':' || yid)) AS l FROM pay_roles GROUP BY cid),
prov AS (SELECT cid AS claim_id, list_sort(list(t || ':' || pid)) AS l FROM prov_roles GROUP BY cid),
ntx AS (SELECT claim_id, count(*) AS n FROM tx GROUP BY claim_id)
SELECT h.patient_id, h.encounter_id, hc.claim_id, c.SERVICEDATE, c.STATUS1, c.STATUS2, c.STATUSP,
  c.OUTSTANDING1, c.OUTSTANDING2, c.OUTSTANDINGP,
  coalesce(diag.codes, []::BIGINT[]) AS diagnosis_codes, coalesce(pay.l, []::VARCHAR[]) AS payers,
  coalesce(prov.l, []::VARCHAR[]) AS providers, coalesce(ntx.n, 0) AS transactions
FROM had h JOIN hc ON hc.encounter_id = h.encounter_id
JOIN claim c ON c.Id = hc.claim_id
LEFT JOIN diag ON diag.claim_id = hc.claim_id
LEFT JOIN pay ON pay.claim_id = hc.claim_id
LEFT JOIN prov ON prov.claim_id = hc.claim_id
LEFT JOIN ntx ON ntx.claim_id = hc.claim_id
"""
)

SCOPE_TO_PATIENT = (
    with_clean("patients", "encounters", "claims", "claims_transactions")
    + _ENCOUNTER_GRAPH
    + _CLAIM_GRAPH
    + """
SELECT DISTINCT Id AS patient_id, 'PATIENT' AS record_kind, Id AS record_id FROM c_patients
UNION SELECT patient_id, 'ENCOUNTER', encounter_id FROM had
UNION SELECT h.patient_id, 'CLAIM', hc.claim_id FROM had h JOIN hc USING (encounter_id)
UNION SELECT h.patient_id, 'CLAIM_TRANSACTION', tx.tx_id FROM had h JOIN hc USING (encounter_id) JOIN tx USING (claim_id)
"""
)

# Coverage ----------------------------------------------------------------------------------

_TAGGED = """
WITH t AS (
  SELECT DISTINCT upper(ENCOUNTER) AS encounter_id, 'observations' AS table_name FROM observations
  UNION ALL SELECT DISTINCT upper(ENCOUNTER), 'medications' FROM medications
  UNION ALL SELECT DISTINCT upper(ENCOUNTER), 'allergies' FROM allergies),
coverage AS (SELECT encounter_id, count(*) AS tables, list_sort(list(table_name)) AS table_names FROM t GROUP BY encounter_id)
"""

COMMON_ENCOUNTERS = _TAGGED + " SELECT encounter_id FROM coverage WHERE tables = 3 AND encounter_id IS NOT NULL"

ENCOUNTER_COVERAGE = _TAGGED + " SELECT encounter_id, tables, table_names FROM coverage"

TOP_COVERED_ENCOUNTERS = _TAGGED + """
SELECT row_number() OVER (ORDER BY tables DESC, encounter_id ASC NULLS LAST) AS rank, encounter_id, tables
FROM coverage ORDER BY tables DESC, encounter_id ASC NULLS LAST LIMIT 20
"""

# Data quality --------------------------------------------------------------------------------

_SOURCE_TABLES = (
    "patients organizations providers payers encounters claims claims_transactions payer_transitions "
    "observations medications allergies chat_turns"
).split()

SOURCE_RECORD_COUNTS = " UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in _SOURCE_TABLES)

VALIDATE_SOURCES = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
    f"count(*) AS rows, count(*) - count({f.name}) AS null_values FROM {t}"
    for t in _SOURCE_TABLES
    for f in DECLARED[t].fields
)

_REFERENCE_COLUMNS = [
    ("providers", "ORGANIZATION", "organizations"), ("encounters", "PATIENT", "patients"),
    ("encounters", "ORGANIZATION", "organizations"), ("encounters", "PROVIDER", "providers"),
    ("encounters", "PAYER", "payers"), ("claims", "PATIENTID", "patients"), ("claims", "APPOINTMENTID", "encounters"),
    ("claims", "PROVIDERID", "providers"), ("claims", "REFERRINGPROVIDERID", "providers"),
    ("claims", "SUPERVISINGPROVIDERID", "providers"), ("claims", "PRIMARYPATIENTINSURANCEID", "payers"),
    ("claims", "SECONDARYPATIENTINSURANCEID", "payers"), ("claims_transactions", "CLAIMID", "claims"),
    ("claims_transactions", "PLACEOFSERVICE", "organizations"), ("payer_transitions", "PATIENT", "patients"),
    ("payer_transitions", "PAYER", "payers"), ("payer_transitions", "SECONDARY_PAYER", "payers"),
    ("observations", "ENCOUNTER", "encounters"), ("medications", "ENCOUNTER", "encounters"),
    ("allergies", "ENCOUNTER", "encounters"), ("medications", "PAYER", "payers"),
]

DANGLING_REFERENCES = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{target}' AS target_table, "
    f"count(*) AS missing_rows, count(DISTINCT upper({c})) AS missing_values FROM {t} "
    f"WHERE {c} IS NOT NULL AND upper({c}) NOT IN (SELECT upper(Id) FROM {target} WHERE Id IS NOT NULL)"
    for t, c, target in _REFERENCE_COLUMNS
)

# Slices -----------------------------------------------------------------------------------

_TABLE_NAMES = (
    "patients encounters payer_transitions claims claims_transactions organizations providers payers "
    "observations medications allergies"
).split()
_GRID_NAMES = ", ".join(f"('{t}')" for t in _TABLE_NAMES)

PATIENT_HISTORY = f"""
WITH owners AS (SELECT DISTINCT upper(Id) AS patient_id FROM patients),
visits AS (SELECT DISTINCT upper(PATIENT) AS patient_id, upper(Id) AS eid, upper(ORGANIZATION) AS oid,
           upper(PROVIDER) AS vid, upper(PAYER) AS yid FROM encounters),
counts AS (
  SELECT upper(Id) AS patient_id, 'patients' AS table_name, count(*) AS n FROM patients GROUP BY 1
  UNION ALL SELECT upper(PATIENT), 'encounters', count(*) FROM encounters GROUP BY 1
  UNION ALL SELECT upper(PATIENT), 'payer_transitions', count(*) FROM payer_transitions GROUP BY 1
  UNION ALL SELECT upper(PATIENTID), 'claims', count(*) FROM claims GROUP BY 1
  UNION ALL SELECT upper(PATIENTID), 'claims_transactions', count(*) FROM claims_transactions GROUP BY 1
  UNION ALL SELECT v.patient_id, 'organizations', count(*) FROM (SELECT DISTINCT patient_id, oid FROM visits) v
            JOIN organizations o ON upper(o.Id) = v.oid GROUP BY 1
  UNION ALL SELECT v.patient_id, 'providers', count(*) FROM (SELECT DISTINCT patient_id, vid FROM visits) v
            JOIN providers o ON upper(o.Id) = v.vid GROUP BY 1
  UNION ALL SELECT v.patient_id, 'payers', count(*) FROM (SELECT DISTINCT patient_id, yid FROM visits) v
            JOIN payers o ON upper(o.Id) = v.yid GROUP BY 1
  UNION ALL SELECT v.patient_id, 'observations', count(*) FROM (SELECT DISTINCT patient_id, eid FROM visits) v
            JOIN observations x ON upper(x.ENCOUNTER) = v.eid GROUP BY 1
  UNION ALL SELECT v.patient_id, 'medications', count(*) FROM (SELECT DISTINCT patient_id, eid FROM visits) v
            JOIN medications x ON upper(x.ENCOUNTER) = v.eid GROUP BY 1
  UNION ALL SELECT v.patient_id, 'allergies', count(*) FROM (SELECT DISTINCT patient_id, eid FROM visits) v
            JOIN allergies x ON upper(x.ENCOUNTER) = v.eid GROUP BY 1)
SELECT o.patient_id, g.table_name, coalesce(c.n, 0) AS rows
FROM owners o CROSS JOIN (VALUES {_GRID_NAMES}) g(table_name)
LEFT JOIN counts c ON c.patient_id = o.patient_id AND c.table_name = g.table_name
"""

ENCOUNTER_HISTORY = f"""
WITH owners AS (SELECT DISTINCT upper(Id) AS encounter_id FROM encounters),
links AS (SELECT DISTINCT upper(Id) AS encounter_id, upper(PATIENT) AS pid, upper(ORGANIZATION) AS oid,
          upper(PROVIDER) AS vid, upper(PAYER) AS yid FROM encounters),
claim_of AS (SELECT DISTINCT upper(APPOINTMENTID) AS encounter_id, upper(Id) AS cid FROM claims),
counts AS (
  SELECT upper(Id) AS encounter_id, 'encounters' AS table_name, count(*) AS n FROM encounters GROUP BY 1
  UNION ALL SELECT l.encounter_id, 'patients', count(*) FROM (SELECT DISTINCT encounter_id, pid FROM links) l
            JOIN patients p ON upper(p.Id) = l.pid GROUP BY 1
  UNION ALL SELECT l.encounter_id, 'payer_transitions', count(*) FROM (SELECT DISTINCT encounter_id, pid FROM links) l
            JOIN payer_transitions t ON upper(t.PATIENT) = l.pid GROUP BY 1
  UNION ALL SELECT upper(APPOINTMENTID), 'claims', count(*) FROM claims GROUP BY 1
  UNION ALL SELECT c.encounter_id, 'claims_transactions', count(*) FROM claim_of c
            JOIN claims_transactions x ON upper(x.CLAIMID) = c.cid GROUP BY 1
  UNION ALL SELECT l.encounter_id, 'organizations', count(*) FROM (SELECT DISTINCT encounter_id, oid FROM links) l
            JOIN organizations o ON upper(o.Id) = l.oid GROUP BY 1
  UNION ALL SELECT l.encounter_id, 'providers', count(*) FROM (SELECT DISTINCT encounter_id, vid FROM links) l
            JOIN providers o ON upper(o.Id) = l.vid GROUP BY 1
  UNION ALL SELECT l.encounter_id, 'payers', count(*) FROM (SELECT DISTINCT encounter_id, yid FROM links) l
            JOIN payers o ON upper(o.Id) = l.yid GROUP BY 1
  UNION ALL SELECT upper(ENCOUNTER), 'observations', count(*) FROM observations GROUP BY 1
  UNION ALL SELECT upper(ENCOUNTER), 'medications', count(*) FROM medications GROUP BY 1
  UNION ALL SELECT upper(ENCOUNTER), 'allergies', count(*) FROM allergies GROUP BY 1)
SELECT o.encounter_id, g.table_name, coalesce(c.n, 0) AS rows
FROM owners o CROSS JOIN (VALUES {_GRID_NAMES}) g(table_name)
LEFT JOIN counts c ON c.encounter_id = o.encounter_id AND c.table_name = g.table_name
"""

# Ledgers and timelines ------------------------------------------------------------------------

CLAIM_LEDGER = """
WITH t AS (
  SELECT upper(CLAIMID) AS claim_id, CHARGEID, ID AS transaction_id, TYPE, AMOUNT, METHOD, FROMDATE, TODATE,
         PAYMENTS, ADJUSTMENTS, TRANSFERS, OUTSTANDING
  FROM claims_transactions WHERE upper(CLAIMID) IN (SELECT upper(Id) FROM claims))
SELECT claim_id,
  row_number() OVER (PARTITION BY claim_id ORDER BY CHARGEID NULLS FIRST, FROMDATE NULLS FIRST, TYPE NULLS FIRST,
    transaction_id NULLS FIRST, AMOUNT NULLS FIRST, METHOD NULLS FIRST, TODATE NULLS FIRST, PAYMENTS NULLS FIRST,
    ADJUSTMENTS NULLS FIRST, TRANSFERS NULLS FIRST, OUTSTANDING NULLS FIRST) AS position,
  CHARGEID, transaction_id, TYPE, AMOUNT, METHOD, FROMDATE, TODATE, PAYMENTS, ADJUSTMENTS, TRANSFERS, OUTSTANDING
FROM t
"""

PATIENT_TIMELINE = """
WITH f AS (
  SELECT upper(PATIENT) AS patient_id, START AS "at", 'ENCOUNTER' AS kind, upper(Id) AS ref,
         coalesce(upper(DESCRIPTION), 'UNKNOWN') AS description FROM encounters
  UNION ALL SELECT upper(PATIENTID), SERVICEDATE, 'CLAIM', upper(Id), coalesce(upper(STATUS1), 'UNKNOWN') FROM claims
  UNION ALL SELECT upper(PATIENT), DATE, 'OBSERVATION', upper(CODE), coalesce(upper(DESCRIPTION), 'UNKNOWN') FROM observations
  UNION ALL SELECT upper(PATIENT), START, 'MEDICATION', CAST(CODE AS VARCHAR), coalesce(upper(DESCRIPTION), 'UNKNOWN') FROM medications
  UNION ALL SELECT upper(PATIENT), CAST(START AS TIMESTAMP), 'ALLERGY', CAST(CODE AS VARCHAR),
            coalesce(upper(DESCRIPTION), 'UNKNOWN') FROM allergies),
d AS (SELECT DISTINCT * FROM f WHERE "at" IS NOT NULL AND patient_id IN (SELECT upper(Id) FROM patients))
SELECT patient_id,
  row_number() OVER (PARTITION BY patient_id ORDER BY "at" NULLS FIRST, kind NULLS FIRST, ref NULLS FIRST,
                     description NULLS FIRST) AS seq,
  "at", kind, ref, description
FROM d
"""

# Chat ---------------------------------------------------------------------------------------

_NAME_STATUS = r"""CASE WHEN first_name IS NULL OR last_name IS NULL OR first_name = '' OR last_name = '' THEN 'missing'
  WHEN NOT regexp_full_match(first_name, '\p{L}+') OR NOT regexp_full_match(last_name, '\p{L}+') THEN 'non_alphabetic'
  ELSE 'valid' END"""

VALIDATE_LOGIN_NAMES = f"""
SELECT first_name, last_name, {_NAME_STATUS} AS status FROM (SELECT DISTINCT first_name, last_name FROM chat_turns)
"""

_FIND = """
pairs AS (SELECT DISTINCT first_name, last_name FROM chat_turns),
people AS (SELECT DISTINCT upper(FIRST) AS f, upper(LAST) AS l, upper(Id) AS patient_id FROM patients),
found AS (SELECT p.first_name, p.last_name, x.patient_id FROM pairs p LEFT JOIN people x
          ON upper(p.first_name) = x.f AND upper(p.last_name) = x.l AND p.first_name <> '' AND p.last_name <> '')"""

FIND_PATIENT = "WITH " + _FIND + " SELECT first_name, last_name, patient_id FROM found"

_SUMMARY = r"Encounter Summary = ''([a-fA-F0-9\-]+)''"

CLASSIFY_MESSAGES = f"""
SELECT session_id, turn,
  CASE WHEN regexp_matches(content, '{_SUMMARY}') THEN 'summary' ELSE 'query' END AS kind,
  CASE WHEN regexp_matches(content, '{_SUMMARY}') THEN regexp_extract(content, '{_SUMMARY}', 1) END AS encounter_id
FROM chat_turns WHERE role = 'user'
"""

EXTRACT_FOLLOWUPS = r"""
WITH r AS (
  SELECT session_id, turn, content,
         CASE WHEN coalesce(json_valid(content), false) THEN json_type(content) = 'OBJECT' ELSE false END AS parsed
  FROM chat_turns WHERE role = 'assistant'),
q AS (SELECT *, CASE WHEN parsed THEN json_extract_string(content, '$.follow_up_question.choices[0].message.content') END AS text
      FROM r)
SELECT session_id, turn, parsed,
  CASE WHEN parsed THEN (CASE WHEN json_exists(content, '$.data') THEN json_extract_string(content, '$.data')
                         ELSE 'No specific answer found in API response' END) END AS answer,
  CASE WHEN text IS NULL THEN []::VARCHAR[]
       ELSE list_transform(regexp_extract_all(text, '(?:^|[^\p{L}\p{N}_])([abc]) - (.*?)\?', 2), lambda x: x || '?') END AS questions
FROM q
"""

_SESSIONS = _FIND + """,
matches AS (SELECT first_name, last_name, count(DISTINCT patient_id) AS n, max(patient_id) AS pid FROM found
            GROUP BY first_name, last_name),
sessions AS (SELECT DISTINCT session_id, first_name, last_name FROM chat_turns),
who AS (SELECT s.session_id, """ + _NAME_STATUS.replace("first_name", "s.first_name").replace("last_name", "s.last_name") + """ AS status,
               CASE WHEN m.n = 1 THEN m.pid END AS patient_id
        FROM sessions s LEFT JOIN matches m
        ON m.first_name IS NOT DISTINCT FROM s.first_name AND m.last_name IS NOT DISTINCT FROM s.last_name)"""

SUMMARY_REQUEST_ACCESS = "WITH " + _SESSIONS + f""",
req AS (SELECT session_id, turn, upper(regexp_extract(content, '{_SUMMARY}', 1)) AS encounter_id FROM chat_turns
        WHERE role = 'user' AND regexp_matches(content, '{_SUMMARY}')),
owned AS (SELECT DISTINCT upper(Id) AS encounter_id, upper(PATIENT) AS owner FROM encounters)
SELECT r.session_id, r.turn, r.encounter_id, w.patient_id,
  EXISTS (SELECT 1 FROM owned o WHERE o.encounter_id = r.encounter_id AND o.owner = w.patient_id) AS allowed
FROM req r LEFT JOIN who w USING (session_id)
"""

SESSION_WELCOME = (
    _LATEST
    + ", "
    + _SESSIONS
    + ", digest AS ("
    + _DIGEST
    + """)
SELECT w.session_id, w.patient_id, d.digest AS greeting FROM who w LEFT JOIN digest d USING (patient_id)
WHERE w.status = 'valid' AND w.patient_id IS NOT NULL
"""
)


_GENERAL = ", ".join(f"'{word}'" for word in GENERAL_WORDS)


def _terms_sql(text: str) -> str:
    return rf"list_filter(string_split_regex(lower({text}), '[^\p{{L}}\p{{N}}]+'), lambda x: regexp_matches(x, '\p{{L}}') AND x NOT IN ({_GENERAL}))"


_RECORD_TEXT = [
    ("encounters", "DESCRIPTION"), ("encounters", "REASONDESCRIPTION"), ("observations", "DESCRIPTION"),
    ("medications", "DESCRIPTION"), ("medications", "REASONDESCRIPTION"), ("allergies", "DESCRIPTION"),
    ("allergies", "DESCRIPTION1"), ("allergies", "DESCRIPTION2"),
]

ROUTE_PATIENT_QUESTIONS = "WITH " + _SESSIONS + f""",
users AS (SELECT DISTINCT session_id, turn, content FROM chat_turns WHERE role = 'user'),
q AS (SELECT u.session_id, u.turn, u.content, w.patient_id FROM users u LEFT JOIN who w USING (session_id)
      WHERE NOT regexp_matches(u.content, '{_SUMMARY}')),
words AS (SELECT DISTINCT session_id, turn, patient_id, unnest({_terms_sql("content")}) AS term FROM q),
rt AS ({" UNION ".join(f"SELECT DISTINCT upper(PATIENT) AS patient_id, unnest({_terms_sql(c)}) AS term FROM {t}" for t, c in _RECORD_TEXT)}),
hits AS (SELECT w.session_id, w.turn, list_sort(list_distinct(list(w.term))) AS terms FROM words w
          JOIN rt ON rt.patient_id = w.patient_id AND rt.term = w.term GROUP BY w.session_id, w.turn)
SELECT q.session_id, q.turn, q.patient_id,
  CASE WHEN f.terms IS NOT NULL THEN 'history' ELSE 'general' END AS route,
  coalesce(f.terms, []::VARCHAR[]) AS matched_terms
FROM q LEFT JOIN hits f ON f.session_id = q.session_id AND f.turn = q.turn
"""


BILLED_MEMBERSHIP_AUDIT = """
WITH e AS (SELECT DISTINCT upper(Id) encounter_id, upper(PATIENT) patient_id, upper(PAYER) payer_id, START FROM encounters WHERE Id IS NOT NULL),
p AS (
  SELECT upper(PATIENT) patient, upper(PAYER) payer, START_DATE, END_DATE FROM payer_transitions
  UNION SELECT upper(PATIENT), upper(SECONDARY_PAYER), START_DATE, END_DATE FROM payer_transitions
),
m AS (
  SELECT encounter_id, list_sort(list(DISTINCT payer)) member_of
  FROM e JOIN p ON patient = patient_id AND START >= START_DATE AND (END_DATE IS NULL OR START < END_DATE)
  WHERE payer IS NOT NULL GROUP BY ALL
)
SELECT encounter_id, patient_id, payer_id, coalesce(member_of, []) member_of,
  CASE WHEN payer_id IS NULL THEN 'NOT_BILLED' WHEN list_contains(member_of, payer_id) THEN 'MEMBER'
       WHEN member_of IS NOT NULL THEN 'OTHER_PAYER' ELSE 'NO_MEMBERSHIP' END status
FROM e LEFT JOIN m USING (encounter_id)
"""

MEASUREMENT_TRENDS = r"""
WITH r AS (
  SELECT DISTINCT upper(coalesce(PATIENT, 'UNKNOWN')) patient_id, upper(coalesce(CODE, 'UNKNOWN')) CODE,
    upper(coalesce(UNITS, 'UNKNOWN')) UNITS, DATE OBSERVED_AT, TRY_CAST(trim(VALUE) AS DOUBLE) "value"
  FROM observations WHERE regexp_full_match(trim(VALUE), '-?[0-9]+(\.[0-9]+)?')
)
SELECT patient_id, CODE, UNITS, row_number() OVER w seq, OBSERVED_AT, "value", "value" - lag("value") OVER w change
FROM r WINDOW w AS (PARTITION BY patient_id, CODE, UNITS ORDER BY OBSERVED_AT NULLS FIRST, "value")
"""

CONDITION_PAIRS = """
WITH h AS (SELECT DISTINCT upper(PATIENT) p, CODE c FROM conditions WHERE PATIENT IS NOT NULL),
n AS (SELECT c, count(*) k FROM h WHERE c IS NOT NULL GROUP BY c)
SELECT a.c code_a, b.c code_b, any_value(na.k) patients_a, any_value(nb.k) patients_b, count(*) patients_both,
  count(*) * (SELECT count(DISTINCT p) FROM h)::DOUBLE / (any_value(na.k)::DOUBLE * any_value(nb.k)) lift
FROM h a JOIN h b ON a.p = b.p AND a.c < b.c JOIN n na ON na.c = a.c JOIN n nb ON nb.c = b.c
GROUP BY a.c, b.c
"""

TREATMENT_PATHWAYS = """
WITH b AS (SELECT REASONCODE, upper(PATIENT) p, CODE, min("START") s FROM medications WHERE REASONCODE IS NOT NULL GROUP BY ALL),
w AS (SELECT REASONCODE, p, list(CODE ORDER BY s, CODE) pathway FROM b GROUP BY ALL)
SELECT REASONCODE, pathway, count(*) patients FROM w GROUP BY ALL
"""

SAME_PERSON_RECORDS = """
WITH RECURSIVE n AS (
  SELECT DISTINCT id, BIRTHDATE born, kind, upper(trim(v)) v
  FROM (SELECT upper(Id) id, BIRTHDATE, unnest(['SSN', 'DRIVERS', 'PASSPORT']) kind, unnest([SSN, DRIVERS, PASSPORT]) v FROM patients)
  WHERE BIRTHDATE IS NOT NULL AND trim(v) <> ''
),
l AS (SELECT DISTINCT x.id a, y.id b FROM n x JOIN n y ON x.born = y.born AND x.kind = y.kind AND x.v = y.v),
r AS (SELECT DISTINCT upper(Id) a, upper(Id) b FROM patients UNION SELECT r.a, l.b FROM r JOIN l ON r.b = l.a)
SELECT a patient_id, min(b) person_id, count(*) records FROM r GROUP BY a
"""
