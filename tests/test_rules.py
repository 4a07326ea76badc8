"""Hand-built cases for the cleaning and upsert rules, each with a few rows the test makes.

All ids, names, places and codes in these rows are made up for the tests.
"""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from caregraph import jobs
from caregraph.functions.scalar import expand_state, parse_timestamp, recode_gender, utc_midnight, utc_text
from caregraph.operators.relational import join_shared, latest_per_key, number_within_groups
from caregraph.operators.upsert import INSERT_IF_ABSENT, KEEP_KNOWN, OVERWRITE, resolve_codes
from caregraph.plans.catalog import CODE_LABELS, EDGE_TYPES, EDGES, NODES
from caregraph.plans.cleaning import clean_medications, clean_payers
from caregraph.plans.graph import LazyGraph, Sources, build_graph
from caregraph.sources.schemas import DECLARED
from caregraph.sources.store import GraphStore

from .conftest import data_dir

# A fixed load time, for results that are compared as a whole.
LOADED = "2027-01-01 00:00:00"


def frame(spark, table, rows):
    """A source table of ``table``'s declared schema from dicts; absent columns are null."""
    schema = DECLARED[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_catalogue_sizes():
    assert len(NODES) == 27
    assert len(EDGES) == 57
    assert len(EDGE_TYPES) == 45
    assert set(CODE_LABELS) <= set(NODES)


def test_fills_for_medications(spark):
    med = frame(spark, "medications", [{"START": dt.datetime(2020, 1, 1), "PATIENT": "p", "CODE": 5}])
    row = clean_medications(med, "2027-01-01 00:00:00").first()
    assert row.DESCRIPTION == "UNKNOWN"
    assert row.MEDICATION_DISPENSE_QUANTITY == -999
    assert row.MEDICATION_TOTAL_COST == 0
    assert row.MEDICATION_STOPPED_ON == dt.datetime(1900, 1, 1)


def test_gender_and_state_recodes(spark):
    df = spark.createDataFrame([("F", "MA"), ("M", "DC"), ("f", None), (None, "ma")], "g string, s string")
    out = df.select(
        recode_gender(F.coalesce("g", F.lit("UNKNOWN")), "OTHERWISE").alias("g"),
        expand_state(F.col("s")).alias("s"),
        expand_state(F.coalesce("s", F.lit("UNKNOWN")), keep=("UNKNOWN",)).alias("p"),
    ).collect()
    assert [r.g for r in out] == ["FEMALE", "MALE", "OTHERWISE", "OTHERWISE"]
    assert [r.s for r in out] == ["MASSACHUSETTS", None, None, None]
    assert [r.p for r in out] == ["MASSACHUSETTS", None, "UNKNOWN", None]


def test_payer_state_unknown_maps_to_itself(spark):
    payers = frame(spark, "payers", [{"Id": "y1", "NAME": "NO_INSURANCE"}])
    assert clean_payers(payers).first().STATE_HEADQUARTERED == "UNKNOWN"


def test_stop_text_parsing(spark):
    df = spark.createDataFrame(
        [("2020-01-02",), ("2020-01-02T00:00:00Z",), ("2020-01-02 08:30:00",), ("n/a",), (None,)], "t string"
    )
    out = [r[0] for r in df.select(parse_timestamp(F.col("t"))).collect()]
    assert out == [dt.datetime(2020, 1, 2), dt.datetime(2020, 1, 2), dt.datetime(2020, 1, 2, 8, 30), None, None]


def test_code_policies(spark):
    """One code in three successive writes: UNKNOWN, Asthma, UNKNOWN."""

    def w(desc):
        return spark.createDataFrame([(1, desc)], "CODE bigint, DESCRIPTION string")

    writes = [w("UNKNOWN"), w("ASTHMA"), w("UNKNOWN")]
    for policy, expected in ((KEEP_KNOWN, "ASTHMA"), (INSERT_IF_ABSENT, "UNKNOWN"), (OVERWRITE, "UNKNOWN")):
        out = resolve_codes([(df, i + 1, policy) for i, df in enumerate(writes)]).first()
        assert out.DESCRIPTION == expected, policy


def _graph(spark, tables, loads):
    raw = {name: frame(spark, name, rows) for name, rows in tables.items()}
    return LazyGraph(Sources(raw, LOADED), loads)


def test_claim_roles_and_diagnoses(spark):
    g = _graph(
        spark,
        {
            "providers": [{"Id": "v1"}, {"Id": "v2"}],
            "payers": [{"Id": "y1"}],
            "claims": [
                {
                    "Id": "c1", "PROVIDERID": "v1", "SUPERVISINGPROVIDERID": "v1", "REFERRINGPROVIDERID": "v2",
                    "PRIMARYPATIENTINSURANCEID": "y1", "SECONDARYPATIENTINSURANCEID": "y1",
                    "DIAGNOSIS1": 10, "DIAGNOSIS3": 10, "DIAGNOSIS4": 20,
                },
                {"Id": "c2", "PROVIDERID": "v1", "PRIMARYPATIENTINSURANCEID": "y1"},
            ],
        },
        ["providers", "payers", "claims"],
    )
    roles = {(r.src_Id, r.dst_Id): r.TYPE for r in g["Provider-WAS_PROVIDER_FOR-Claim"].collect()}
    assert roles == {("V1", "C1"): "SUPERVISING", ("V2", "C1"): "REFERRING", ("V1", "C2"): "PRIMARY"}
    payers = {(r.src_Id, r.dst_Id): r.TYPE for r in g["Payer-IS_PAYER_FOR-Claim"].collect()}
    assert payers == {("Y1", "C1"): "SECONDARY", ("Y1", "C2"): "PRIMARY"}
    diagnoses = sorted((r.src_Id, r.dst_CODE) for r in g["Claim-HAS_DIAGNOSIS_CODE-SNOMEDCT"].collect())
    assert diagnoses == [("C1", 10), ("C1", 20)]
    codes = {r.CODE: r.DESCRIPTION for r in g["SNOMEDCT"].collect()}
    assert codes == {10: "UNKNOWN", 20: "UNKNOWN", -999: "UNKNOWN"}


def test_secondary_membership_keeps_primary_details(spark):
    when = dt.datetime(2020, 1, 1)
    g = _graph(
        spark,
        {
            "patients": [{"Id": "p1"}],
            "payers": [{"Id": "y1"}, {"Id": "y2"}],
            "payer_transitions": [
                {"PATIENT": "p1", "PAYER": "y1", "MEMBERID": "m1", "START_DATE": when},
                {"PATIENT": "p1", "PAYER": "y2", "SECONDARY_PAYER": "y1", "START_DATE": when + dt.timedelta(days=1)},
                {"PATIENT": "p1", "PAYER": "y2", "SECONDARY_PAYER": None, "START_DATE": when},
            ],
        },
        ["patients", "payers", "payer_transitions"],
    )
    edges = {r.dst_Id: r for r in g["Patient-HAS_PAYER-Payer"].collect()}
    assert set(edges) == {"Y1", "Y2"}
    assert edges["Y1"].TYPE == "SECONDARY" and edges["Y1"].MEMBERID == "M1"
    assert edges["Y1"].MEMBERSHIP_START_DATE == when + dt.timedelta(days=1)
    reverse = {(r.src_Id, r.dst_Id) for r in g["Payer-HAS_CUSTOMER-Patient"].collect()}
    assert reverse == {("Y1", "P1"), ("Y2", "P1")}


def test_address_patching_and_street_links(spark):
    g = _graph(
        spark,
        {
            "patients": [{"Id": "p1", "ADDRESS": "1 Main", "ZIP": "01000", "LAT": 1.0, "LON": 2.0}],
            "organizations": [{"Id": "o1", "ADDRESS": "1 Main", "ZIP": "02000", "LAT": 3.0, "LON": 4.0}],
            "providers": [{"Id": "v1", "ADDRESS": "9 Elm", "ZIP": "03000", "LAT": 5.0, "LON": 6.0}],
            "payers": [{"Id": "y1", "ADDRESS": "9 Elm", "ZIP": "03000"}, {"Id": "y2", "ADDRESS": "7 Oak", "ZIP": "04000"}],
        },
        ["patients", "organizations", "providers", "payers"],
    )
    addresses = {(r.NAME, r.ZIPCODE): (r.LATITUDE, r.LONGITUDE) for r in g["Address"].collect()}
    assert addresses[("9 ELM", "03000")] == (5.0, 6.0)
    assert addresses[("7 OAK", "04000")] == (None, None)
    links = {(r.dst_NAME, r.dst_ZIPCODE) for r in g["Organization-HAS_ADDRESS-Address"].collect()}
    assert links == {("1 MAIN", "01000"), ("1 MAIN", "02000")}


def test_allergy_vocabularies_and_reactions(spark):
    day = dt.date(2020, 1, 1)
    g = _graph(
        spark,
        {
            "encounters": [{"Id": "e1", "PATIENT": "p1"}],
            "allergies": [
                {"START": day, "ENCOUNTER": "e1", "CODE": 1, "SYSTEM": "Unknown", "REACTION1": 7, "SEVERITY1": "MILD"},
                {"START": day, "ENCOUNTER": "e1", "CODE": 2, "SYSTEM": "RxNorm", "REACTION1": 7, "REACTION2": 8},
                {"START": day, "ENCOUNTER": "e1", "CODE": 3, "SYSTEM": None},
                {"START": None, "ENCOUNTER": "e1", "CODE": 4, "SYSTEM": "RxNorm"},
                {"START": day, "ENCOUNTER": "e1", "CODE": 5, "SYSTEM": "ICD-10-CM"},
                {"START": day, "ENCOUNTER": "e1", "CODE": 5, "SYSTEM": " "},
            ],
        },
        ["encounters", "allergies"],
    )
    own = {(label, r.dst_CODE) for label in ("SNOMEDCT", "RXNORM") for r in g[f"Allergy-HAS_ALLERGY_CODE-{label}"].collect()}
    assert own == {("SNOMEDCT", 1), ("RXNORM", 2)}
    other = {("UNKNOWN", 3), ("ICD-10-CM", 5), (" ", 5)}
    assert {(r.dst_SYSTEM, r.dst_CODE) for r in g["Allergy-HAS_ALLERGY_CODE-OtherCode"].collect()} == other
    assert {(r.SYSTEM, r.CODE) for r in g["OtherCode"].collect()} == other
    assert g["Allergy"].count() == 5
    reactions = sorted((r.dst_CODE, r.REACTION_SEVERITY) for r in g["Allergy-HAS_REACTION_CODE-SNOMEDCT"].collect())
    assert reactions == [(7, "MILD"), (7, "UNKNOWN"), (8, "UNKNOWN")]


def test_open_procedure_forms_no_node(spark):
    start = dt.datetime(2020, 1, 1)
    g = _graph(
        spark,
        {
            "encounters": [{"Id": "e1", "PATIENT": "p1"}],
            "procedures": [
                {"START": start, "STOP": None, "ENCOUNTER": "e1", "CODE": 5},
                {"START": start, "STOP": start, "ENCOUNTER": "e1", "CODE": 6},
            ],
        },
        ["encounters", "procedures"],
    )
    assert [r.CODE for r in g["Procedure"].collect()] == [6]
    assert {r.CODE for r in g["SNOMEDCT"].collect()} >= {5, 6}


def test_latest_per_key_breaks_ties_by_id(spark):
    t = dt.datetime(2020, 1, 1)
    df = spark.createDataFrame(
        [("p", "e4", t), ("p", "e3", t), ("p", "e2", t - dt.timedelta(1)), ("p", "e1", t - dt.timedelta(2))],
        "patient_id string, encounter_id string, start timestamp",
    )
    out = latest_per_key(df, ["patient_id"], [F.col("start").desc(), F.col("encounter_id")], 3)
    assert [r.encounter_id for r in out.orderBy("rank").collect()] == ["e3", "e4", "e2"]


def test_numbering_matches_row_number_with_a_hot_group(spark):
    """A third of the rows share one group; numbering must equal a plain row_number."""
    rows = [("hot", i % 50, f"t{i}") for i in range(3000)] + [(f"g{i % 200}", i % 7, f"u{i}") for i in range(6000)]
    rows += [("hot", 3, "t3"), (None, 1, "n1")]
    df = spark.createDataFrame(rows, "g string, k int, id string").repartition(7)
    got = number_within_groups(df, ["g"], ["k", "id"], "pos")
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy("k", "id")).cast("bigint"))
    assert got.count() == df.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_loading_twice_equals_loading_once(spark, tmp_path):
    tables = {
        "patients": [{"Id": "p1", "GENDER": "F", "CITY": "A"}, {"Id": "p1", "GENDER": "F", "CITY": "A"}],
        "encounters": [{"Id": "e1", "PATIENT": "p1", "CODE": 1, "DESCRIPTION": "x"}],
    }
    raw = {name: frame(spark, name, rows) for name, rows in tables.items()}
    store = GraphStore(spark, str(tmp_path / "graph"))
    build_graph(store, Sources(raw, LOADED), run="first")
    once = {t: sorted(map(tuple, store.read(t).collect())) for t in store.tables()}
    build_graph(store, Sources(raw, LOADED), run="second")
    twice = {t: sorted(map(tuple, store.read(t).collect())) for t in store.tables()}
    assert once == twice
    assert build_graph(store, Sources(raw, LOADED), run="second") == []


def test_result_ignores_row_order(spark):
    rows = [{"Id": "p1", "SSN": s, "CITY": c} for s, c in (("1", "A"), ("2", "B"), ("1", "C"))]
    a = _graph(spark, {"patients": rows}, ["patients"])["Patient"].collect()
    b = _graph(spark, {"patients": list(reversed(rows))}, ["patients"])["Patient"].collect()
    assert a == b and a[0].SSN == "2"


def test_encounters_of_one_payer_are_spread_over_tasks(spark):
    context = jobs.encounter_context(spark, data_dir("sf0.01")).withColumn("task", F.spark_partition_id())
    tasks = context.groupBy("payer_id").agg(F.count_distinct("encounter_id").alias("n"), F.count_distinct("task").alias("tasks"))
    found = tasks.filter("n > 100").collect()
    assert found and all(r.tasks > 2 for r in found)


def test_shared_rows_meet_all_their_rows(spark):
    df = spark.range(300).selectExpr("id", "if(id % 3 = 0, null, if(id % 3 = 1, 'a', 'b')) AS k")
    shared = spark.createDataFrame([("a", 1), ("a", 2), ("c", 3)], "key string, v int")
    found = join_shared(df, shared, "k", "key", by="id")
    assert found.columns == ["id", "k", "v"]
    assert sorted((r.k or "", r.v or 0) for r in found.collect()) == [("", 0)] * 100 + [("a", 1)] * 100 + [("a", 2)] * 100 + [("b", 0)] * 100


def test_encounter_context_fan_out_and_missing_links(spark):
    from caregraph.plans.queries import encounter_context

    t = dt.datetime(2020, 1, 1)
    g = _graph(
        spark,
        {
            "patients": [
                {"Id": "p1", "CITY": "Springfield", "COUNTY": "North", "STATE": "Ohio", "ADDRESS": "1 A", "ZIP": "1"},
                {"Id": "p2", "CITY": "Springfield", "COUNTY": "South", "STATE": "Ohio", "ADDRESS": "2 B", "ZIP": "2"},
                {"Id": "p3", "CITY": "Elsewhere", "COUNTY": "West", "STATE": "Ohio", "ADDRESS": "3 C", "ZIP": "3"},
            ],
            "providers": [{"Id": "v1", "CITY": "Elsewhere", "STATE": "OH", "ADDRESS": "4 D", "ZIP": "4"}],
            "encounters": [
                {"Id": "e1", "PATIENT": "p1", "PROVIDER": "v1", "START": t, "CODE": 1},
                {"Id": "e2", "PATIENT": "p2", "PROVIDER": "nobody", "START": t, "CODE": 1},
            ],
        },
        ["patients", "providers", "encounters"],
    )
    rows = encounter_context(g).collect()
    by_encounter = {}
    for r in rows:
        by_encounter.setdefault(r.encounter_id, []).append(r)
    assert set(by_encounter) == {"E1", "E2"}
    assert sorted(r.patient_county for r in by_encounter["E1"]) == ["NORTH", "SOUTH"]
    assert {r.provider_id for r in by_encounter["E1"]} == {"V1"}
    assert {r.provider_primary_city_state for r in by_encounter["E1"]} == {"OHIO"}
    assert all(r.provider_id is None and r.provider_gender is None for r in by_encounter["E2"])


def _apply_one_at_a_time(writes):
    """Code dictionary state after applying (policy, [(code, description)]) writes in order."""
    state = {}
    for policy, rows in writes:
        by_code = {}
        for code, desc in rows:
            by_code.setdefault(code, []).append(desc)
        for code, descs in by_code.items():
            known = [d for d in descs if d != "UNKNOWN"]
            if policy == OVERWRITE:
                state[code] = max(descs)
            elif policy == INSERT_IF_ABSENT:
                state.setdefault(code, max(descs))
            elif known:
                state[code] = max(known)
            else:
                state.setdefault(code, "UNKNOWN")
    return state


def test_code_resolution_matches_sequential_writes(spark):
    import random

    rng = random.Random(11)
    policies = [OVERWRITE, KEEP_KNOWN, INSERT_IF_ABSENT]
    histories = []
    for _ in range(300):
        writes = []
        for _ in range(rng.randint(1, 5)):
            rows = [(rng.randint(1, 4), rng.choice(["UNKNOWN", "A", "B", "C"])) for _ in range(rng.randint(1, 6))]
            writes.append((rng.choice(policies), rows))
        histories.append(writes)
    frames = []
    for position in range(5):
        for policy in policies:
            rows = [
                (h, code, desc)
                for h, writes in enumerate(histories)
                if position < len(writes) and writes[position][0] == policy
                for code, desc in writes[position][1]
            ]
            if rows:
                df = spark.createDataFrame(rows, "h int, CODE bigint, DESCRIPTION string")
                frames.append((df, position + 1, policy))
    got = {(r.h, r.CODE): r.DESCRIPTION for r in resolve_codes(frames, key=("h", "CODE")).collect()}
    want = {(h, code): d for h, writes in enumerate(histories) for code, d in _apply_one_at_a_time(writes).items()}
    assert got == want


def test_node_resolution_with_a_hot_key(spark):
    from caregraph.operators.upsert import TableSpec, resolve

    rows = [("hot", i % 97, None if i % 13 == 0 else f"v{i % 31}") for i in range(3000)]
    rows += [(f"k{i % 500}", i % 7, f"w{i % 3}") for i in range(6000)] + [(None, 1, "x")]
    df = spark.createDataFrame(rows, "k string, a int, b string").repartition(6)
    got = {r.k: (r.a, r.b) for r in resolve(TableSpec("T", ("k",), ("a", "b")), [(df, 1)]).collect()}
    want = {}
    for k, a, b in rows:
        if k is None:
            continue
        rank = (a, (b is not None, b or ""))
        if k not in want or rank > want[k][0]:
            want[k] = (rank, (a, b))
    assert got == {k: v for k, (_, v) in want.items()}


def test_numbering_does_not_depend_on_exchange_reuse(spark):
    rows = [("hot", i % 40, f"t{i}") for i in range(2000)] + [(f"g{i % 90}", i % 5, f"u{i}") for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, k int, id string").repartition(5)
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy("k", "id")).cast("bigint"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = number_within_groups(df, ["g"], ["k", "id"], "pos")
        assert got.exceptAll(want.select(*got.columns)).count() == 0
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")


def test_times_are_utc_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        med = clean_medications(frame(spark, "medications", [{"PATIENT": "p", "CODE": 5}]))
        rows = med.select("MEDICATION_STOPPED_ON", parse_timestamp(F.lit("2020-01-01")), utc_midnight(F.lit("2020-01-01").cast("date")))
        seconds = rows.select(*[F.unix_seconds(F.col(f"`{c}`")) for c in rows.columns]).first()
        text = rows.select(utc_text(F.col("MEDICATION_STOPPED_ON"), "yyyy-MM-dd HH:mm")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(seconds) == (-2208988800, 1577836800, 1577836800)
    assert text == "1900-01-01 00:00"


def test_one_load_time_for_all_tables_of_a_run(spark):
    before = dt.datetime.now(dt.timezone.utc)
    s = Sources({"payers": frame(spark, "payers", [{"Id": "y1"}]), "encounters": frame(spark, "encounters", [{"Id": "e1"}])})
    stamps = {s[t].select(F.unix_micros("currenttimestamp")).first()[0] for t in ("payers", "encounters", "payers")}
    assert len(stamps) == 1
    assert before.timestamp() <= stamps.pop() / 1e6 <= dt.datetime.now(dt.timezone.utc).timestamp()
