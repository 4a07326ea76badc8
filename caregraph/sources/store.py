"""A graph stored as keyed Parquet tables, upserted one load at a time.

Each load writes every table it touches to a fresh folder, then records those
folders in a small commit log. Readers only follow the log, so a load that
stops part way leaves folders nobody reads, and a restarted load simply writes
new ones: nothing is overwritten or deleted, and no reader ever sees a
half-written table. Loads belong to a *run*; re-running a run skips the loads
it has already committed, while a new run upserts everything again.

A store made with ``buckets`` > 1 splits every table by a hash of its key into
that many bucket folders. An upsert then rereads and rewrites only the buckets
its new rows fall in; the other buckets stay where earlier versions wrote them.
That keeps small, frequent upserts (stream micro-batches) from rewriting a
large table whole.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("run", T.StringType()),
        T.StructField("load", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)

# Every upsert writes a table anew, so tables take as little room as they can.
COMPRESSION = "zstd"

# The bucket a table with no rows records, pointing at an empty file that carries its columns.
EMPTY_BUCKET = -1


def bucket_of(key: Sequence[str], buckets: int):
    """The bucket of each row: a hash of its typed key columns, modulo the bucket count."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(buckets)).cast("int")


class GraphStore:
    """A store at ``root``. Its bucket count is fixed when it is first written; give none to reopen it.

    A store has one writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        stored = self._stored_buckets()
        if stored and buckets and stored != buckets:
            raise ValueError(f"{root} has {stored} buckets, not {buckets}")
        self.buckets = stored or buckets or 1
        self.exists = bool(stored)
        self._log: list | None = None
        self._frames: dict[tuple, DataFrame] = {}

    def _stored_buckets(self) -> int | None:
        try:
            return self.spark.read.schema("buckets int").json(f"{self.root}/layout").first().buckets
        except AnalysisException:
            return None

    def log(self) -> list:
        """Committed entries: one per (load, table written). A few rows per load.

        Read once per store object; this process's own commits are appended.
        """
        if self._log is None:
            self._log = self._read_log()
        return list(self._log)

    def _read_log(self) -> list:
        try:
            rows = (
                self.spark.read.schema(LOG_SCHEMA)
                .option("recursiveFileLookup", "true")
                .json(f"{self.root}/log")
                .collect()
            )
        except AnalysisException:
            return []
        return sorted(rows, key=lambda r: (r.seq, r.table))

    def table_paths(self) -> dict[str, dict[int, str]]:
        """The latest committed folder of every bucket of every table."""
        paths: dict[str, dict[int, str]] = defaultdict(dict)
        for r in self.log():
            if r.table:
                paths[r.table][r.bucket if r.bucket is not None else 0] = r.path
        return dict(paths)

    def tables(self) -> list[str]:
        return sorted(self.table_paths())

    def read(self, table: str, paths: dict | None = None, buckets=None) -> DataFrame | None:
        """A committed table (or only the given buckets of it); None when nothing is stored."""
        by_bucket = (paths if paths is not None else self.table_paths()).get(table)
        if not by_bucket:
            return None
        chosen = tuple(
            sorted(p for b, p in by_bucket.items() if buckets is None or b in buckets or b == EMPTY_BUCKET)
        )
        if not chosen:
            return None
        if chosen not in self._frames:
            self._frames[chosen] = self.spark.read.parquet(*chosen)
        return self._frames[chosen]

    def touched_buckets(self, rows: DataFrame, key: Sequence[str]) -> set[int]:
        """The buckets rows with these keys fall in: at most ``buckets`` small integers."""
        if self.buckets == 1:
            return {0}
        return {r[0] for r in rows.select(bucket_of(key, self.buckets)).distinct().collect()}

    def graph(self) -> "StoredGraph":
        """The committed tables as a graph the queries can read, fixed at this moment."""
        return StoredGraph(self, self.table_paths())

    def committed_loads(self, run: str) -> set[str]:
        return {r.load for r in self.log() if r.run == run}

    def begin(self) -> "Version":
        """Starts writing a new version: folders named by the next sequence number and a fresh token."""
        if not self.exists:
            self.spark.createDataFrame([(self.buckets,)], "buckets int").coalesce(1).write.json(f"{self.root}/layout")
            self.exists = True
        seq = max((r.seq for r in self.log()), default=0) + 1
        return Version(self, seq, uuid.uuid4().hex[:12])

    def commit(self, version: "Version", run: str, load: str) -> dict[str, dict[int, str]]:
        """Records the version's folders in one log entry, making them visible to readers."""
        rows = [
            (version.seq, run, load, t, p, b)
            for t, by_bucket in sorted(version.paths.items())
            for b, p in sorted(by_bucket.items())
        ]
        if not rows:
            rows = [(version.seq, run, load, "", "", 0)]
        (
            self.spark.createDataFrame(rows, LOG_SCHEMA)
            .coalesce(1)
            .write.json(f"{self.root}/log/{version.seq:06d}-{version.token}")
        )
        self._log = self.log() + [Row(seq=r[0], run=r[1], load=r[2], table=r[3], path=r[4], bucket=r[5]) for r in rows]
        return dict(version.paths)


def merged(before: dict, version: "Version") -> dict:
    """Table folders as they stand once ``version`` is applied over ``before``."""
    out = {t: dict(b) for t, b in before.items()}
    for table, by_bucket in version.paths.items():
        out.setdefault(table, {}).update(by_bucket)
    return out


class StoredGraph:
    """Read access to one committed state of a store, table by name."""

    def __init__(self, store: GraphStore, paths: dict[str, dict[int, str]]):
        self.store, self.paths = store, paths

    def __contains__(self, name: str) -> bool:
        return name in self.paths

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.paths:
            raise KeyError(name)
        return self.store.read(name, self.paths)

    def tables(self) -> list[str]:
        return sorted(self.paths)

    def from_known(self, name: str) -> DataFrame:
        """An edge table, as stored: all its ends exist."""
        return self[name]

    def linked(self, label: str, edges: Mapping[str, str]) -> DataFrame:
        """``Id`` of each node of ``label`` with the set of other ends of each edge table, gathered in one aggregation."""
        parts = []
        for out, name in edges.items():
            here, there = ("src_", "dst_") if name.startswith(f"{label}-") else ("dst_", "src_")
            (other,) = [c for c in self[name].columns if c.startswith(there)]
            parts.append(self[name].select(F.col(f"{here}Id").alias("Id"), F.col(other).alias(out)))
        rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
        return rows.groupBy("Id").agg(*[F.collect_set(out).alias(out) for out in edges])


class Version:
    """Tables being written for one load; invisible until committed."""

    def __init__(self, store: GraphStore, seq: int, token: str):
        self.store, self.seq, self.token = store, seq, token
        self.paths: dict[str, dict[int, str]] = {}

    def write(self, frames: dict[str, DataFrame], keys: dict[str, Sequence[str]] | None = None, workers: int = 8) -> None:
        """Writes independent tables concurrently; each is one Spark job.

        In a bucketed store each table is split by ``bucket_of`` its key
        (``keys`` names the key columns) into one folder per bucket present.
        """
        buckets = self.store.buckets

        def one(item):
            table, df = item
            path = f"{self.store.root}/tables/{table}/{self.seq:06d}-{self.token}"
            if buckets == 1:
                df.write.parquet(path, compression=COMPRESSION)
                return table, {0: path}
            # Rows are gathered by bucket, and a large bucket is split over several tasks.
            split = df.withColumn("_bucket", bucket_of(keys[table], buckets)).hint("rebalance", F.col("_bucket"))
            split.write.partitionBy("_bucket").parquet(path, compression=COMPRESSION)
            found = self.store.spark.read.parquet(path).inputFiles() if _has_rows(self.store.spark, path) else []
            written = {int(b) for f in found for b in re.findall(r"/_bucket=(\d+)/", f)}
            if not written:
                df.limit(0).write.parquet(f"{path}/_empty")
                return table, {EMPTY_BUCKET: f"{path}/_empty"}
            return table, {b: f"{path}/_bucket={b}" for b in written}

        if not frames:
            return
        with ThreadPoolExecutor(max_workers=min(workers, len(frames))) as pool:
            for table, by_bucket in pool.map(one, frames.items()):
                self.paths[table] = by_bucket


def _has_rows(spark: SparkSession, path: str) -> bool:
    """Whether a partitioned write produced any data folder (an empty one leaves none)."""
    try:
        spark.read.parquet(path)
    except AnalysisException:
        return False
    return True


def group_by_table(writes) -> dict[str, list]:
    grouped = defaultdict(list)
    for w in writes:
        grouped[w.table].append(w)
    return grouped
