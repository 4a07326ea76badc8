"""Streams in several shuffled batches, stopped and restarted, end equal to the batch load."""

import os

from pyspark.sql import functions as F

from caregraph import jobs
from caregraph.sources.store import GraphStore
from caregraph.streaming import upserts as S

from .conftest import data_dir


def _write_batches(df, folder, parts):
    """Writes ``df`` as ``parts`` single files in a shuffled order, plus one file of re-delivered rows."""
    shuffled = df.withColumn("_r", F.rand(7)).orderBy("_r").drop("_r")
    pieces = [shuffled.filter(F.abs(F.xxhash64(*df.columns)) % parts == i) for i in range(parts)]
    pieces.append(df.limit(20))
    os.makedirs(folder, exist_ok=True)
    for i, piece in enumerate(pieces):
        name = f"part{i}" if i < parts else "again"
        staging = f"{folder}/_{name}"
        piece.coalesce(1).write.parquet(staging)
        (written,) = [f for f in os.listdir(staging) if f.endswith(".parquet")]
        os.rename(f"{staging}/{written}", f"{folder}/{name}.parquet")


def test_encounter_stream_restarts_and_equals_batch(spark, tmp_path):
    source = data_dir("sf0.01")
    encounters = spark.read.parquet(f"{source}/encounters.parquet")
    feed = str(tmp_path / "feed")
    _write_batches(encounters, feed, 3)
    store, ckpt = jobs.stream_store(spark, source, ["patients", "organizations", "providers", "payers"])
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    # The first run sees two of the files; the restart with the same checkpoint picks up the rest.
    for name in ("part0.parquet", "part1.parquet"):
        os.rename(f"{feed}/{name}", f"{landing}/{name}")
    S.stream_encounters(spark, landing, store, f"{ckpt}/enc", files_per_batch=1)
    first = store.read("Encounter").count()
    for name in ("part2.parquet", "again.parquet"):
        os.rename(f"{feed}/{name}", f"{landing}/{name}")
    streamed = S.stream_encounters(spark, landing, store, f"{ckpt}/enc", files_per_batch=1).drop("currenttimestamp")
    batch = jobs.load_encounters(spark, source).drop("currenttimestamp")
    assert 0 < first < batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    edges = store.read("Patient-HAD_ENCOUNTER-Encounter")
    assert edges.groupBy("dst_Id").count().filter("count > 1").count() == 0


def test_observation_stream_keeps_latest_reading(spark, tmp_path):
    source = data_dir("sf0.01")
    obs = spark.read.parquet(f"{source}/observations.parquet")
    feed = str(tmp_path / "obs")
    _write_batches(obs, feed, 4)
    landing = str(tmp_path / "obs-landing")
    os.makedirs(landing)
    for name in sorted(os.listdir(feed)):
        if name.endswith(".parquet"):
            os.rename(f"{feed}/{name}", f"{landing}/{name}")
    store, ckpt = jobs.stream_store(spark, source, ["encounters"])
    streamed = S.stream_observations(spark, landing, store, f"{ckpt}/obs", files_per_batch=2)
    batch = jobs.load_observations(spark, source)
    streamed = streamed.select(
        F.col("src_Id").alias("encounter_id"), F.col("dst_CODE").alias("CODE"), "OBSERVED_AT", "CATEGORY", "VALUE", "UNITS"
    )
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_two_feeds_into_one_store_both_stay(spark, tmp_path):
    encounters = spark.read.parquet(f"{data_dir('sf0.001')}/encounters.parquet").dropDuplicates(["Id"]).orderBy("Id")
    store = GraphStore(spark, str(tmp_path / "graph"), buckets=2)
    for n, rows in enumerate((encounters.limit(5), encounters.offset(5).limit(5))):
        rows.coalesce(1).write.parquet(str(tmp_path / f"feed{n}"))
        found = S.stream_encounters(spark, str(tmp_path / f"feed{n}"), store, str(tmp_path / f"checkpoint{n}"))
    assert found.count() == 10


def test_code_descriptions_do_not_depend_on_the_order_of_batches(spark, tmp_path):
    # Made-up descriptions of one code and of one that stays unknown.
    observations = spark.read.parquet(f"{data_dir('sf0.001')}/observations.parquet").limit(1)
    texts = [("1-1", "Weight"), ("1-1", "UNKNOWN"), ("1-1", "Body weight"), ("2-2", "UNKNOWN")]
    batches = [observations.withColumn("CODE", F.lit(code)).withColumn("DESCRIPTION", F.lit(text)) for code, text in texts]
    found = []
    for n, order in enumerate(([0, 1, 2, 3], [3, 2, 1, 0], [1, 2, 0, 3])):
        store = GraphStore(spark, str(tmp_path / f"graph{n}"), buckets=2)
        for k in order:
            batches[k].coalesce(1).write.mode("append").parquet(str(tmp_path / f"feed{n}"))
            S.stream_observations(spark, str(tmp_path / f"feed{n}"), store, str(tmp_path / f"checkpoint{n}"))
        found.append(sorted(map(tuple, store.read("LOINC").collect())))
    assert found == [[("1-1", "WEIGHT"), ("2-2", "UNKNOWN")]] * 3
