"""Paths, linked records, repeated facts and insured periods, on rows made up for each test and on whole loads."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from caregraph import jobs
from caregraph.plans.facts import facts
from caregraph.plans.insights import insured_periods, same_person, treatment_pathways
from caregraph.plans.neighbours import linked_records, paths_around
from caregraph.sources.schemas import DECLARED
from caregraph.sources.store import GraphStore
from caregraph.sources.tables import read_csv_typed, write_csv

from .conftest import data_dir


class Tables(dict):
    """Edge and node tables given by hand, in place of a stored graph."""

    def tables(self):
        return sorted(self)


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """A graph filled by two separate runs."""
    path = str(tmp_path_factory.mktemp("lasting") / "graph")
    jobs.load_into(spark, data_dir("sf0.001"), path, ["patients", "organizations", "providers", "payers", "encounters"])
    jobs.load_into(spark, data_dir("sf0.001"), path, ["claims", "medications"])
    return path


def test_paths_hold_every_edge_once_in_both_directions(spark):
    edge = "src_Id string, dst_{} string"
    g = Tables(
        {
            "Encounter": spark.createDataFrame([("E1",), ("E2",)], "Id string"),
            "Patient-HAD_ENCOUNTER-Encounter": spark.createDataFrame([("P1", "E1"), ("P1", "E1")], edge.format("Id")),
            "Encounter-HAS_ENCOUNTER_CLASS-EncounterClass": spark.createDataFrame([("E1", "WELLNESS")], edge.format("NAME")),
            "Patient-HAS_RACE-Race": spark.createDataFrame([("P1", "X")], edge.format("NAME")),
        }
    )
    found = {r.Id: [tuple(p) for p in r.paths] for r in paths_around(g, "Encounter").collect()}
    assert found == {
        "E1": [("Encounter", "E1", "HAS_ENCOUNTER_CLASS", "EncounterClass", "WELLNESS"), ("Patient", "P1", "HAD_ENCOUNTER", "Encounter", "E1")],
        "E2": [],
    }


def test_questions_answer_from_a_stored_graph(spark, stored):
    for question in (jobs.encounter_context, jobs.latest_encounters, jobs.patient_encounters):
        rows = question(spark, data_dir("sf0.001"))
        again = question(spark, stored)
        assert again.columns == rows.columns
        assert rows.count() == again.count() > 0
        assert rows.exceptAll(again).isEmpty()


def test_linked_records_count_shared_nodes_once(spark, stored):
    g = GraphStore(spark, stored).graph()
    kinds = {"Encounter-IMPLEMENTED_CAREPLAN-Careplan": "dst_Id string", "Claim-HAS_TRANSACTION-ClaimTransaction": "dst_Id string"}
    names = [n for n in (*jobs.N.LINKED_NODES.values(), *jobs.N.LINKED_EDGES.values(), *kinds) if n not in g]
    tables = Tables({n: g[n] for n in ("Patient", "Patient-HAD_ENCOUNTER-Encounter", "Encounter-HAS_CLAIM-Claim", "Encounter-PRESCRIBED_MEDICINE-Medication")})
    tables |= {n: spark.createDataFrame([], f"src_Id string, {kinds.get(n, 'dst_CODE string')}") for n in names}
    had = g["Patient-HAD_ENCOUNTER-Encounter"].collect()
    patient, visits = max(((p, [e.dst_Id for e in had if e.src_Id == p]) for p in {e.src_Id for e in had}), key=lambda x: len(x[1]))
    # One made-up care plan in all encounters of one patient.
    tables["Encounter-IMPLEMENTED_CAREPLAN-Careplan"] = spark.createDataFrame([(v, "PLAN") for v in visits], "src_Id string, dst_Id string")
    row = linked_records(tables).filter(F.col("patient_id") == patient).first()
    assert (row.encounters, row.careplans, row.observations) == (len(visits), 1, 0)
    assert linked_records(tables).count() == g["Patient"].count()


def test_every_distinct_fact_stays(spark):
    at = datetime(2020, 1, 1)
    rows = [("E1", "C1", at, "a", "1", "u"), ("E1", "C1", at, "a", "1", "u"), ("E1", "C1", at, "a", "2", "u"), ("E1", "C1", None, "a", "1", "u"), ("E9", "C1", at, "a", "1", "u")]
    observed = spark.createDataFrame(rows, "ENCOUNTER string, CODE string, DATE timestamp, CATEGORY string, VALUE string, UNITS string")
    found = facts("observations", observed, spark.createDataFrame([("E1",)], "Id string"))
    assert sorted((r.value, r["at"] is None) for r in found.collect()) == [("1", False), ("1", True), ("2", False)]


def test_insured_periods_join_what_overlaps_or_touches(spark):
    day = lambda d: datetime(2020, 1, d)
    rows = [
        ("p", "a", None, day(1), day(5)), ("P", "b", None, day(3), day(4)), ("p", "a", None, day(5), day(6)),  # one period, twice the same person
        ("p", "none", "A", day(9), None), ("p", "a", None, day(20), day(21)),  # insured by the second payer, for ever
        ("p", "none", None, day(7), day(8)), ("p", "b", None, day(8), day(8)), ("q", "x", None, day(1), day(2)),  # insure nobody
    ]
    members = spark.createDataFrame(rows, "PATIENT string, PAYER string, SECONDARY_PAYER string, START_DATE timestamp, END_DATE timestamp")
    payers = spark.createDataFrame([("a", "A"), ("b", "B"), ("none", "no_insurance")], "Id string, NAME string")
    found = sorted(map(tuple, insured_periods(members.unionAll(members), payers).collect()))
    assert found == [("P", 1, day(1), day(6), ["A", "B"], None), ("P", 2, day(9), None, ["A"], 3)]


def test_csv_exports_keep_every_value(spark, tmp_path):
    # Made-up texts that CSV readers tend to damage.
    texts = ["", None, " blanks ", "0012", 'say "hi"', '"', '""', "a,b", "line\nbreak", "cr\r\nlf", "back\\slash\\", '\\"', "#x", "é漢🙂", "null", '1,"2"\n3']
    rows = [(i, text, datetime(2020, 1, 2, 3, 4, 5, i), i / 7) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "i long, text string, at timestamp, x double")
    write_csv(df, str(tmp_path / "rows.csv"))
    assert sorted(map(tuple, read_csv_typed(spark, str(tmp_path / "rows.csv"), df.schema).collect())) == rows


def test_csv_exports_are_compressed(spark, tmp_path):
    write_csv(spark.range(20_000).selectExpr("'patient-' || id AS id"), str(tmp_path / "rows.csv"))
    files = list((tmp_path / "rows.csv").glob("part-*"))
    assert files and sum(f.stat().st_size for f in files) < 20_000 * len("patient-10000") / 2


def test_a_csv_export_loads_like_the_table_itself(spark, stored, tmp_path):
    sources = ["patients", "encounters"]
    for name in sources:
        write_csv(jobs.read_source(spark, data_dir("sf0.001"), name), str(tmp_path / f"{name}.csv"))
        back = jobs.read_source(spark, str(tmp_path), name)
        assert back.schema.simpleString() == DECLARED[name].simpleString()
        assert back.exceptAll(jobs.read_source(spark, data_dir("sf0.001"), name)).isEmpty()


def test_a_stream_with_a_lasting_store_goes_on_where_it_stopped(spark, tmp_path):
    path = str(tmp_path / "graph")
    first = jobs.stream_transaction_upserts(spark, data_dir("sf0.001"), path).count()
    runs = len(GraphStore(spark, path).log())
    again = jobs.stream_transaction_upserts(spark, data_dir("sf0.001"), path).count()
    assert first == again > 0
    assert len(GraphStore(spark, path).log()) == runs


def test_ids_of_one_person_are_found_through_chains_of_numbers(spark):
    # Made-up people. P1 and P2 share a licence, P2 and P3 a passport (P3's older row), so all three are one person.
    rows = [
        ("p3", "1970-01-01", "3", None, None),
        ("P3", "1970-01-01", None, "", "x9 "),
        ("p2", "1970-01-01", "2", " d7", "X9"),
        ("p1", "1970-01-01", "1", "D7\t", None),
        ("p4", "1971-01-01", "1", "D7", None),  # the same numbers, another birth date
        ("p5", None, "5", None, None),
        ("p6", None, "5", None, None),
        ("p7", "1970-01-01", "D7", " ", None),  # equal to another kind of number
        ("p8", "1970-01-01", None, " ", ""),
    ]
    patients = spark.createDataFrame(rows, "Id string, BIRTHDATE string, SSN string, DRIVERS string, PASSPORT string")
    found = {r.patient_id: (r.person_id, r.records) for r in same_person(patients.unionAll(patients)).collect()}
    alone = {f"P{i}": (f"P{i}", 1) for i in range(4, 9)}
    assert found == {"P1": ("P1", 3), "P2": ("P1", 3), "P3": ("P1", 3)} | alone
    assert same_person(patients.limit(0)).count() == 0


def test_pathways_list_each_medicine_once_in_order_of_its_first_start(spark):
    rows = [
        ("a", 1, 20, 1), ("A", 2, 10, 1), ("a", 3, 20, 1),  # 20 is taken up again
        ("b", 5, 20, 1), ("b", 6, 10, 1),
        ("c", 1, 20, 1), ("c", 1, 10, 1),  # both at once
        ("c", 1, 20, 2), ("c", 1, 30, None),
    ]
    medications = spark.createDataFrame(rows, "PATIENT string, START int, CODE long, REASONCODE long")
    found = sorted((r.REASONCODE, r.pathway, r.patients) for r in treatment_pathways(medications.unionAll(medications)).collect())
    assert found == [(1, [10, 20], 1), (1, [20, 10], 2), (2, [20], 1)]
