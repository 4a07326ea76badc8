"""The stored graph: sound after a full load, and blind to folders no commit names.

The extra patient row written without a commit is made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from caregraph import jobs
from caregraph.plans import quality
from caregraph.plans.graph import Sources, build_graph
from caregraph.sources.store import GraphStore

from .conftest import data_dir


def test_full_load_has_unique_keys_and_no_dangling_edges(spark, tmp_path):
    store = GraphStore(spark, str(tmp_path / "graph"))
    build_graph(store, Sources.read(spark, data_dir("sf0.001"), list(jobs.PREREQUISITES)), run="full")
    report = quality.graph_integrity(store).collect()
    assert len(report) == len(store.tables()) > 50
    assert all(r.repeated_keys == 0 and r.dangling_edges == 0 for r in report), [r for r in report if r.dangling_edges]


def test_integrity_counts_repeated_keys_and_dangling_edges_of_compact_tables(spark, tmp_path):
    # Made-up ids. E3 and C2 don't exist, E1 is stored twice, and so is the edge from E3.
    store = GraphStore(spark, str(tmp_path / "graph"))
    edges = [("E1", "C1"), ("E2", "C2"), ("E3", "C1"), ("E3", "C1")]
    tables = {
        "Encounter": spark.createDataFrame([("E1",), ("E1",), ("E2",)], "Id string"),
        "Claim": spark.createDataFrame([("C1",)], "Id string"),
        "Encounter-HAS_CLAIM-Claim": spark.createDataFrame(edges, "src_Id string, dst_Id string"),
    }
    version = store.begin()
    version.write(tables)
    store.commit(version, "run", "load")
    assert sorted(map(tuple, quality.graph_integrity(store).collect())) == [
        ("Claim", 1, 0, 0), ("Encounter", 3, 1, 0), ("Encounter-HAS_CLAIM-Claim", 4, 1, 3)
    ]
    assert all(file.endswith(".zstd.parquet") for name in tables for file in store.read(name).inputFiles())


def test_uncommitted_folders_stay_invisible(spark, tmp_path):
    store = GraphStore(spark, str(tmp_path / "graph"))
    sources = Sources.read(spark, data_dir("sf0.001"), ["patients"])
    build_graph(store, sources, ["patients"], run="a")
    before = store.table_paths()
    version = store.begin()
    version.write({"Patient": spark.createDataFrame([("X",)], "Id string")})
    fresh = GraphStore(spark, store.root)
    assert fresh.table_paths() == before
    assert fresh.read("Patient").count() == store.read("Patient").count()


def test_queries_read_a_stored_graph_like_a_lazy_one(spark, tmp_path):
    from caregraph.plans import queries as Q
    from caregraph.plans.graph import lazy_graph

    loads = ["patients", "organizations", "providers", "payers", "encounters"]
    store = GraphStore(spark, str(tmp_path / "graph"))
    build_graph(store, Sources.read(spark, data_dir("sf0.01"), loads), loads, run="full")
    stored = Q.encounter_context(store.graph())
    lazy = Q.encounter_context(lazy_graph(spark, data_dir("sf0.01"), loads))
    assert stored.count() == lazy.count() > 0
    assert stored.exceptAll(lazy).count() == 0 and lazy.exceptAll(stored).count() == 0


def _rows(store, table):
    return sorted(map(tuple, store.read(table).drop("currenttimestamp").collect()), key=repr)


def test_bucketed_store_equals_plain_store_and_rewrites_only_touched_buckets(spark, tmp_path):
    source = data_dir("sf0.001")
    loads = ["patients", "organizations", "providers", "payers", "encounters"]
    sources = Sources.read(spark, source, loads)
    plain = GraphStore(spark, str(tmp_path / "plain"))
    split = GraphStore(spark, str(tmp_path / "split"), buckets=4)
    build_graph(plain, sources, loads, run="full")
    build_graph(split, sources, loads, run="full")
    assert plain.tables() == split.tables()
    for table in plain.tables():
        assert _rows(plain, table) == _rows(split, table), table
    # Re-sending two encounters touches at most two buckets of the stored tables.
    from caregraph.plans.graph import apply_load
    from caregraph.plans.loads import LOADS_BY_NAME
    from caregraph.sources.tables import read_source

    two = read_source(spark, source, "encounters").orderBy("Id").limit(2)
    apply_load(split, Sources({"encounters": two}), LOADS_BY_NAME["encounters"], run="again")
    last = max(r.seq for r in split.log())
    rewritten = [r for r in split.log() if r.seq == last and r.table == "Encounter"]
    assert 1 <= len(rewritten) <= 2
    assert _rows(split, "Encounter") == _rows(plain, "Encounter")


def test_reopened_store_keeps_its_buckets(spark, tmp_path):
    sources = Sources.read(spark, data_dir("sf0.001"), ["patients"])
    store = GraphStore(spark, str(tmp_path / "graph"), buckets=4)
    build_graph(store, sources, ["patients"], run="a")
    again = GraphStore(spark, store.root)
    build_graph(again, sources, ["patients"], run="b")
    patients = again.read("Patient")
    assert again.buckets == 4 and patients.count() == patients.select("Id").distinct().count() > 0
    with pytest.raises(ValueError):
        GraphStore(spark, store.root, buckets=2)


def test_separate_runs_into_a_lasting_graph_equal_one_and_repeat_safely(spark, tmp_path):
    source = data_dir("sf0.001")
    table = "Organization-HAS_ADDRESS-Address"
    apart, together = str(tmp_path / "apart"), str(tmp_path / "together")
    jobs.update_graph(spark, source, together, ["patients", "organizations"])
    expected = sorted(GraphStore(spark, together).read(table).collect())
    for load in ("patients", "organizations", "payers", "organizations"):
        jobs.update_graph(spark, source, apart, [load])
    assert expected and sorted(GraphStore(spark, apart).read(table).collect()) == expected


def test_organizations_alone_link_to_stored_patient_addresses(spark, tmp_path):
    """One street under two postal codes; names and places are made up for the test."""
    store = GraphStore(spark, str(tmp_path / "graph"))
    patients = spark.read.parquet(f"{data_dir('sf0.001')}/patients.parquet").limit(1)
    organizations = spark.read.parquet(f"{data_dir('sf0.001')}/organizations.parquet").limit(1)
    patients = patients.withColumns({"ADDRESS": F.lit("1 Long Street"), "ZIP": F.lit("00001")})
    organizations = organizations.withColumns({"ADDRESS": F.lit("1 Long Street"), "ZIP": F.lit("00002")})
    build_graph(store, Sources({"patients": patients}), run="first")
    build_graph(store, Sources({"organizations": organizations}), run="second")
    links = store.read("Organization-HAS_ADDRESS-Address").collect()
    assert sorted(r.dst_ZIPCODE for r in links) == ["00001", "00002"]
