"""Continuous loads: sources read as streams, each micro-batch upserted into the graph store.

A stream keeps its progress in a checkpoint folder, and every micro-batch is
committed to the store under a run named by the checkpoint and batch id. A batch
replayed after a failure finds its run already committed and is skipped, so a
restart neither repeats nor loses rows. Stored rows compete with new ones on
their values alone, so the result does not depend on batch boundaries or on
arrival order, and equals the batch load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caregraph.plans.chat import classify_messages
from caregraph.plans.graph import Sources, apply_load
from caregraph.plans.loads import LOADS_BY_NAME
from caregraph.sources.schemas import DECLARED
from caregraph.sources.store import GraphStore
from caregraph.sources.tables import conform, source_path


def read_stream(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A streaming read of a Parquet source (a file or a folder of files), conformed by column name."""
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(batch.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = batch.inputFiles()
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        # A single-file source: stream its folder, keeping only that file.
        folder = path.rstrip("/").rsplit("/", 1)[0]
        stream = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        stream = reader.parquet(path)
    return conform(stream, DECLARED[table], table)


def upsert_stream(
    stream: DataFrame,
    store: GraphStore,
    load: str,
    checkpoint: str,
    name: str,
    loaded_at: str | None = None,
) -> None:
    """Drains ``stream`` into ``store`` with the named load, one committed run per micro-batch.

    Runs are named by the id that Spark keeps in the checkpoint, so batches of
    another feed, or of a new checkpoint, are never taken for ones already stored.
    """

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        feed = store.spark.read.json(f"{checkpoint.rstrip('/')}/metadata").first().id
        run = f"{name}-{feed}-{batch_id}"
        if load in store.committed_loads(run):
            return
        apply_load(store, Sources({LOADS_BY_NAME[load].source: batch}, loaded_at), LOADS_BY_NAME[load], run, as_peer=True)

    query = (
        stream.writeStream.foreachBatch(upsert_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_encounters(spark, source_path_: str, store: GraphStore, checkpoint: str, files_per_batch=None) -> DataFrame:
    """Upserts Encounter nodes and their edges as encounter rows arrive."""
    upsert_stream(read_stream(spark, source_path_, "encounters", files_per_batch), store, "encounters", checkpoint, "encounters")
    return store.read("Encounter")


def stream_observations(spark, source_path_: str, store: GraphStore, checkpoint: str, files_per_batch=None) -> DataFrame:
    """Keeps one observation edge per encounter and code, the latest reading winning whenever it arrives."""
    upsert_stream(
        read_stream(spark, source_path_, "observations", files_per_batch), store, "observations", checkpoint, "observations"
    )
    return store.read("Encounter-RECORDED_OBSERVATION-LOINC")


def stream_transactions(spark, source_path_: str, store: GraphStore, checkpoint: str, files_per_batch=None) -> DataFrame:
    """Upserts claim transaction nodes as postings arrive, late postings included."""
    upsert_stream(
        read_stream(spark, source_path_, "claims_transactions", files_per_batch),
        store,
        "claims_transactions",
        checkpoint,
        "claims_transactions",
    )
    return store.read("ClaimTransaction")


def stream_message_routes(spark, source_path_: str, output: str, checkpoint: str, files_per_batch=None) -> DataFrame:
    """Routes user chat turns to the summary or free-question path as they arrive.

    The routes go to a Parquet folder through the file sink, which commits
    each micro-batch exactly once against the checkpoint.
    """
    routes = classify_messages(read_stream(spark, source_path_, "chat_turns", files_per_batch))
    query = (
        routes.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(output)


def table_path(source_dir: str, table: str) -> str:
    return source_path(source_dir, table)
