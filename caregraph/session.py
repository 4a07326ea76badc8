"""Session settings and the shared working folder jobs write to."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC time, adaptive execution with runtime
# broadcast of small join sides and splitting of skewed partitions.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


# Target bytes per task, for scans and after shuffles: large enough to keep task
# overhead low, small enough that sorts and aggregations rarely spill.
PARTITION_BYTES = 256 * 1024 * 1024


def cluster_settings(input_bytes: int, cores: int) -> dict[str, str]:
    """Settings for a cluster run over ``input_bytes`` of sources on ``cores`` cores.

    Shuffle partitions start at one per partition-sized slice of the input
    (never fewer than twice the cores), and adaptive execution coalesces small
    ones and splits skewed ones at run time.
    """
    partitions = max(2 * cores, -(-input_bytes // PARTITION_BYTES))
    return {
        **SESSION_SETTINGS,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    }


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "caregraph") -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in {**SESSION_SETTINGS, "spark.sql.shuffle.partitions": str(shuffle_partitions)}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored graphs: the session's checkpoint directory.

    In local mode, where no checkpoint directory is set, a fresh temporary
    folder is made and set as the checkpoint directory. A cluster session
    without one is refused, since a machine-local folder would not survive
    the loss of an executor.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir (sparkContext.setCheckpointDir) to a shared folder")
    folder = tempfile.mkdtemp(prefix="caregraph-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so lost executors cost no recomputation."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
