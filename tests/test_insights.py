"""Clinical sources delivered in shared tables, facts kept one by one, and the referral network."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from caregraph import jobs
from caregraph.operators import relational
from caregraph.plans.facts import facts
from caregraph.plans.graph import add_facts
from caregraph.plans.insights import referral_rank
from caregraph.sources.store import GraphStore
from caregraph.sources.tables import read_source

from .conftest import data_dir


@pytest.mark.parametrize("table", ["conditions", "supplies", "immunizations"])
def test_one_edge_per_encounter_and_code(spark, table):
    source = data_dir("sf0.01")
    known = read_source(spark, source, "encounters").select(F.upper("Id").alias("src_Id")).distinct()
    rows = read_source(spark, source, table).select(F.upper("ENCOUNTER").alias("src_Id"), F.col("CODE").alias("dst_CODE"))
    expected = sorted(map(tuple, rows.distinct().join(known, "src_Id", "left_semi").collect()))
    edges = getattr(jobs, f"load_{table}")(spark, source).select("src_Id", "dst_CODE")
    assert expected and sorted(map(tuple, edges.collect())) == expected


@pytest.mark.parametrize(
    "table, key",
    [
        ("procedures", ["START", "STOP", "ENCOUNTER", "CODE"]),
        ("devices", ["START", "STOP", "ENCOUNTER", "CODE", "UDI"]),
        ("imaging_studies", ["Id"]),
        ("careplans", ["Id"]),
    ],
)
def test_one_node_per_key(spark, table, key):
    source = data_dir("sf0.01")
    rows = read_source(spark, source, table)
    if table == "procedures":  # one that has no end forms no node
        rows = rows.filter("STOP IS NOT NULL")
    nodes = getattr(jobs, f"load_{table}")(spark, source)
    assert 0 < nodes.count() == rows.select(*key).distinct().count()


def test_facts_stay_apart_and_repeats_do_not(spark, tmp_path):
    store = GraphStore(spark, str(tmp_path / "facts"), buckets=2)
    first = spark.createDataFrame([("E", "C", 1), ("E", "C", 2)], "src_Id string, dst_Id string, v int")
    add_facts(store, "A-HAS-B", first, "one")
    more = spark.createDataFrame([("E", "C", 2), ("E", "C", None)], first.schema)
    assert sorted(r.v or 0 for r in add_facts(store, "A-HAS-B", more, "two").collect()) == [0, 1, 2]


def test_many_facts_go_to_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 10)
    rows = spark.range(400).selectExpr(
        "'E' || id % 100 AS ENCOUNTER", "id % 200 AS CODE", "date'2020-01-01' AS CONDITION_STARTED_ON", "date'2020-02-01' AS CONDITION_STOPPED_ON"
    )
    encounters = spark.range(90).selectExpr("'E' || id AS Id")
    sizes = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    for size in sizes:
        spark.conf.set(size, -1)
    try:
        found = facts("conditions", rows, encounters).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for size in sizes:
            spark.conf.unset(size)
    assert len(found) == 180 and len({r.task for r in found}) > 20


def _exact_rank(n, links, follow=0.85):
    step = np.full((n, n), 1 / n)
    for i in range(n):
        out = [b for a, b in links if a == i]
        if out:
            step[i] = (1 - follow) / n + follow * np.bincount(out, minlength=n) / len(out)
    return np.linalg.solve(np.vstack([(step.T - np.eye(n))[:-1], np.ones(n)]), np.eye(n)[-1])


@pytest.mark.parametrize(
    "n, links",
    [
        (4, []),
        (5, [(0, 1), (1, 0), (0, 2), (2, 0), (0, 3), (3, 0), (0, 1)]),  # a star, whose walks alternate
        (30, [(i * 7 % 30, i * i % 29) for i in range(400) if i * 7 % 30 != i * i % 29]),
    ],
)
def test_referral_rank_is_the_long_run_share_of_steps(spark, tmp_path, n, links):
    providers = spark.createDataFrame([(f"p{i}",) for i in range(n)] + [("p0",)], "Id string")
    claims = [(f"c{k}", f"P{a}", f"p{b}") for k, (a, b) in enumerate(links)]
    claims += claims[:1] + [("x", "p0", "p0"), ("y", "p0", "nobody"), ("z", None, "p1")]
    claims = spark.createDataFrame(claims, "Id string, REFERRINGPROVIDERID string, PROVIDERID string")
    found = {r.provider_id: r for r in referral_rank(claims, providers, str(tmp_path / "walk")).collect()}
    exact = _exact_rank(n, links)
    assert len(found) == n and sum(r.referrals_made for r in found.values()) == len(links)
    for i in range(n):
        assert found[f"P{i}"]["rank"] == pytest.approx(exact[i], rel=1e-4)
