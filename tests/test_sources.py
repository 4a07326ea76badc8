"""Sources are read by column name with their declared types; unreadable ones fail by name.

The payer, chat and transaction rows here are made up for the tests.
"""

import datetime as dt

import pytest

from caregraph.plans import quality
from caregraph.plans.cleaning import clean_claims_transactions
from caregraph.sources.schemas import DECLARED
from caregraph.sources.tables import SourceSchemaError, conform, read_csv_typed

from .test_rules import frame


def test_csv_columns_matched_by_name(spark, tmp_path):
    path = tmp_path / "payers.csv"
    cols = [f.name for f in DECLARED["payers"].fields]
    shuffled = list(reversed(cols))
    values = {c: "" for c in cols}
    values.update({"Id": "y1", "NAME": "Acme", "ZIP": "01234", "REVENUE": "12.5", "MEMBER_MONTHS": "7"})
    path.write_text(",".join(shuffled) + "\n" + ",".join(values[c] for c in shuffled) + "\n")
    row = read_csv_typed(spark, str(path), DECLARED["payers"], "payers").first()
    assert row.Id == "y1" and row.ZIP == "01234" and row.REVENUE == 12.5 and row.MEMBER_MONTHS == 7


def test_missing_column_names_table_and_column(spark):
    df = spark.createDataFrame([("a",)], "Id string")
    with pytest.raises(SourceSchemaError, match="payers: declared column NAME is missing"):
        conform(df, DECLARED["payers"], "payers")


def test_unparseable_text_fails_validation(spark):
    fields = ", ".join(f"{f.name} string" for f in DECLARED["chat_turns"].fields)
    df = spark.createDataFrame([("s", "not a number", "a", "b", "user", "hi", "2026-01-01 00:00:00")], fields)
    with pytest.raises(SourceSchemaError, match="chat_turns: column turn"):
        quality.validate_sources({"chat_turns": df})


def test_transactions_keep_nulls(spark):
    tx = frame(spark, "claims_transactions", [{"ID": "t1", "CLAIMID": "c1", "TYPE": "charge", "FROMDATE": dt.datetime(2020, 1, 1)}])
    row = clean_claims_transactions(tx).first()
    assert row.Id == "T1" and row.TYPE == "CHARGE" and row.METHOD is None and row.AMOUNT is None


def test_csv_export_gives_the_same_graph_as_parquet(spark, tmp_path):
    from caregraph.plans.graph import LazyGraph, Sources
    from caregraph.sources.tables import read_source

    from .conftest import data_dir
    from .test_rules import LOADED

    tables = ["patients", "encounters"]
    for t in tables:
        (
            read_source(spark, data_dir("sf0.001"), t)
            .write.option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(str(tmp_path / f"{t}.csv"))
        )
    from_parquet = LazyGraph(Sources.read(spark, data_dir("sf0.001"), tables, LOADED), tables)
    from_csv = LazyGraph(Sources.read(spark, str(tmp_path), tables, LOADED), tables)
    for name in ("Patient", "Encounter", "Patient-HAD_ENCOUNTER-Encounter", "Address", "SNOMEDCT"):
        a, b = from_parquet[name], from_csv[name]
        assert a.count() == b.count() > 0, name
        assert a.exceptAll(b).count() == 0, name
