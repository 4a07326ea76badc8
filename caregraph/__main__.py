"""Runs one job from the command line and writes its result as Parquet.

    spark-submit --py-files caregraph.zip caregraph/__main__.py encounter_context /data/export /data/out/context

or, on one machine, ``python -m caregraph <job> <source_dir> <output_dir> [--local N]``.
``update_graph`` loads into a lasting graph: ``--store`` names its folder, ``--loads`` the sources to load (default: all present).
Questions to the graph take that folder in place of ``source_dir`` and answer from what is stored.
Stream jobs take ``--store`` too, and go on where the last call with it stopped.
``--where``, ``--id``, ``--columns``, ``--distinct``, ``--count-by``, ``--sort`` and ``--first`` shape the result before it is written.
Jobs that persist a graph need ``spark.checkpoint.dir`` set to a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph import jobs
from caregraph.operators.clean import filter_id_ignore_case, filter_in, project
from caregraph.operators.relational import count_by_key, distinct_rows, preview, sort_rows
from caregraph.session import SESSION_SETTINGS, local_session


def runnable_jobs() -> dict:
    """Every job taking (spark, source_dir), and perhaps a store."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params in (["spark", "source_dir"], ["spark", "source_dir", "store_path"]):
            found[name] = fn
    return found


def shaped(result: DataFrame, args: argparse.Namespace) -> DataFrame:
    """The part of a result that was asked for: rows first, then columns, then order."""
    for column, *values in args.where or []:
        result = filter_in(result, column, values)
    if args.id:
        result = filter_id_ignore_case(result, *args.id)
    if args.count_by:
        result = count_by_key(result.withColumn("row", F.lit(1)), args.count_by, "row")
    if args.columns:
        result = distinct_rows(result, args.columns) if args.distinct else project(result, args.columns)
    if args.first:
        return preview(result, args.first, args.sort)
    return sort_rows(result, args.sort) if args.sort else result


def main(argv=None) -> None:
    available = runnable_jobs()
    parser = argparse.ArgumentParser(prog="caregraph", description="Run one caregraph job and write its result.")
    parser.add_argument("job", choices=sorted([*available, "update_graph"]))
    parser.add_argument("source_dir", help="folder holding one <table>.parquet or <table>.csv per source, or a stored graph")
    parser.add_argument("output_dir", help="where the result is written as Parquet")
    parser.add_argument("--local", type=int, metavar="CORES", help="run in a local session with this many cores")
    parser.add_argument("--store", help="folder of the lasting graph that update_graph or a stream job loads into")
    parser.add_argument("--loads", nargs="+", metavar="SOURCE", help="sources that update_graph loads")
    parser.add_argument("--where", nargs="+", action="append", metavar=("COLUMN", "VALUE"), help="keep rows whose column has one of the values")
    parser.add_argument("--id", nargs=2, metavar=("COLUMN", "VALUE"), help="keep rows with this id, in any case")
    parser.add_argument("--columns", nargs="+", help="keep these columns")
    parser.add_argument("--distinct", action="store_true", help="with --columns: each combination once")
    parser.add_argument("--count-by", nargs="+", metavar="COLUMN", help="count rows by these columns")
    parser.add_argument("--sort", nargs="+", metavar="COLUMN")
    parser.add_argument("--first", type=int, metavar="N", help="keep the first N rows in order")
    args = parser.parse_args(argv)
    takes_store = args.job == "update_graph" or "store_path" in inspect.signature(available[args.job]).parameters
    if args.store and not takes_store or args.job == "update_graph" and not args.store:
        parser.error("update_graph needs --store; besides it, only stream jobs take one")
    if args.local:
        spark = local_session(cores=args.local, shuffle_partitions=args.local)
    else:
        builder = SparkSession.builder.appName(f"caregraph-{args.job}")
        for key, value in SESSION_SETTINGS.items():
            builder = builder.config(key, value)
        spark = builder.getOrCreate()
    if args.job == "update_graph":
        result = jobs.update_graph(spark, args.source_dir, args.store, args.loads)
    else:
        result = available[args.job](spark, args.source_dir, *([args.store] if args.store else []))
    shaped(result, args).write.parquet(args.output_dir)
    spark.stop()


if __name__ == "__main__":
    main()
