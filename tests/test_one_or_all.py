"""One plan answers for one patient or for all: the one-patient result is that patient's part of the whole."""

from pyspark.sql import functions as F

from caregraph.plans import history as H
from caregraph.plans import queries as Q
from caregraph.plans.graph import lazy_graph
from caregraph.sources.schemas import HEALTH_TABLES
from caregraph.sources.tables import read_sources

from .conftest import data_dir


def _busiest_patient(spark, source):
    enc = spark.read.parquet(f"{source}/encounters.parquet")
    top = enc.groupBy(F.upper("PATIENT").alias("p")).count().orderBy(F.desc("count"), "p").first()
    return spark.createDataFrame([(top.p.lower(),)], "patient_id string")


def test_patient_slices_for_one_patient(spark):
    source = data_dir("sf0.01")
    sources = read_sources(spark, source, HEALTH_TABLES)
    one = _busiest_patient(spark, source)
    everyone = sources["patients"].select(F.upper("Id").alias("patient_id")).distinct()
    all_counts = H.slice_counts(H.patient_slices(sources), everyone, "patient_id")
    owner = one.select(F.upper("patient_id").alias("patient_id"))
    one_counts = H.slice_counts(H.patient_slices(sources, one), owner, "patient_id")
    expected = all_counts.join(owner, "patient_id", "left_semi")
    assert one_counts.count() == 11
    assert one_counts.exceptAll(expected).count() == 0 and expected.exceptAll(one_counts).count() == 0


def test_stored_slices_read_one_bucket_per_patient_and_count_without_a_shuffle(spark, tmp_path):
    sources = read_sources(spark, data_dir("sf0.001"), HEALTH_TABLES)
    slices = H.patient_slices(sources)
    stored = H.write_slices(slices, "patient_id", str(tmp_path / "it's here"), "patient_slices_test")
    # As another session would open them.
    opened = H.open_slices(spark, str(tmp_path / "it's here"), "patient_id", 4, "patient_slices_opened")
    patient = _busiest_patient(spark, data_dir("sf0.001")).select(F.upper("patient_id")).first()[0]
    for tables in (stored, opened):
        for table, rows in slices.items():
            assert tables[table].exceptAll(rows).count() == 0 and rows.exceptAll(tables[table]).count() == 0
        one = tables["observations"].filter(F.col("patient_id") == patient).groupBy("patient_id").count()
        assert one.first()["count"] == slices["observations"].filter(F.col("patient_id") == patient).count() > 0
        plan = one._jdf.queryExecution().toString()
        assert "SelectedBucketsCount: 1 out of 4" in plan and "Exchange" not in plan


def test_scope_for_one_patient(spark):
    source = data_dir("sf0.01")
    g = lazy_graph(spark, source, ["patients", "encounters", "claims", "claims_transactions"])
    one = _busiest_patient(spark, source).select(F.upper("patient_id").alias("patient_id"))
    whole = Q.scope_to_patient(g)
    part = Q.scope_to_patient(g, one)
    expected = whole.join(one, "patient_id", "left_semi")
    assert part.count() > 1
    assert part.exceptAll(expected).count() == 0 and expected.exceptAll(part).count() == 0
    shared = whole.groupBy("record_kind", "record_id").agg(F.count_distinct("patient_id").alias("n"))
    assert shared.filter("n > 1").count() == 0
