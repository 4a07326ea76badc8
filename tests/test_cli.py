"""The command line runs a job and writes its result."""

import subprocess
import sys

from argparse import Namespace

from caregraph.__main__ import runnable_jobs, shaped

from .conftest import data_dir


def test_every_job_is_runnable_from_the_command_line():
    names = runnable_jobs()
    assert {"encounter_context", "build_health_graph", "validate_sources", "stream_message_routing"} <= set(names)


def test_command_line_writes_the_result(spark, tmp_path):
    out = tmp_path / "out"
    done = subprocess.run(
        [sys.executable, "-m", "caregraph", "dangling_references", data_dir("sf0.001"), str(out), "--local", "2"],
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert spark.read.parquet(str(out)).count() == 21


def test_results_are_shaped_on_request(spark):
    rows = spark.createDataFrame([("a", "X1", 3), ("a", "x1", 1), ("b", "X1", 2), ("c", "Y", 9)], "kind string, id string, n int")

    def ask(**given):
        options = dict.fromkeys(("where", "id", "columns", "distinct", "count_by", "sort", "first"))
        return [tuple(r) for r in shaped(rows, Namespace(**{**options, **given})).collect()]

    assert ask(where=[["kind", "a", "b"]], columns=["n"], sort=["n"]) == [(1,), (2,), (3,)]
    assert ask(id=["id", "x1"], columns=["kind"], distinct=True, sort=["kind"]) == [("a",), ("b",)]
    assert ask(count_by=["kind"], sort=["kind"]) == [("a", 2), ("b", 1), ("c", 1)]
    assert ask(first=1, sort=["n"]) == [("a", "x1", 1)]
