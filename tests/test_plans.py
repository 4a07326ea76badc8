"""Plan properties that keep the queries scalable: JVM-only expressions, no pairwise joins,
per-key limits before the shuffle, filters pushed into Parquet scans."""

import pytest
from pyspark.sql import functions as F

from caregraph import jobs
from caregraph.plans.graph import Sources, build_graph
from caregraph.sources.store import GraphStore

from .conftest import data_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "encounter_context", "latest_encounters", "encounter_summary", "patient_claims", "scope_to_patient",
        "snomed_code_dictionary", "claim_ledger", "patient_timeline", "dangling_references", "patient_history",
        "find_patient", "extract_followups", "route_patient_questions",
    ],
)
def test_no_python_evaluation_or_pairwise_joins(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not [op for op in FORBIDDEN if op in plan]


def test_latest_encounters_limit_each_patient_before_the_shuffle(spark):
    plan = _plan(jobs.latest_encounters(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_stored_graph_lookups_reach_the_scan(spark, tmp_path):
    store = GraphStore(spark, str(tmp_path / "graph"))
    build_graph(store, Sources.read(spark, data_dir("sf0.001"), ["patients", "encounters"]), run="full")
    edges = store.graph()["Patient-HAD_ENCOUNTER-Encounter"].filter(F.col("src_Id") == "SOMEONE")
    plan = _plan(edges)
    assert "PushedFilters: [IsNotNull(src_Id), EqualTo(src_Id,SOMEONE)]" in plan
    assert "ReadSchema: struct<src_Id:string,dst_Id:string>" in plan


def test_source_scans_read_only_needed_columns(spark):
    plan = _plan(jobs.common_encounters(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<ENCOUNTER:string>" in plan
