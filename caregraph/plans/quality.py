"""Data-quality reports over the sources: sizes, declared schemas and null counts,
and references that name records which do not exist."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregraph.operators.relational import record_counts
from caregraph.sources.schemas import DECLARED
from caregraph.sources.tables import SourceSchemaError


def source_record_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of every source table; repeats and nulls count."""
    return record_counts({name.lower(): df for name, df in tables.items()})


def validate_sources(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Checks each source against its declared schema and counts the nulls of every column.

    ``raw`` holds the tables as stored. A declared column that is missing, or
    stored in a type that cannot be read as the declared one, raises an error
    naming the table and column. Text stored for a typed column must parse:
    values that do not are reported the same way. One pass per table.
    """
    from caregraph.sources.tables import conform

    parts = []
    for table, df in raw.items():
        schema = DECLARED[table]
        typed = conform(df, schema, table)
        text_typed = [
            f.name
            for f in schema.fields
            if str(df.schema[f.name].dataType.simpleString()) == "string" and f.dataType.simpleString() != "string"
        ]
        aggs = [F.count(F.lit(1)).alias("_rows")]
        aggs += [F.count_if(F.col(f.name).isNull()).alias(f.name) for f in schema.fields]
        stats = typed.agg(*aggs)
        if text_typed:
            bad = df.select(
                *[F.count_if(F.col(c).isNotNull() & F.col(c).try_cast(schema[c].dataType).isNull()).alias(c) for c in text_typed]
            ).first()
            for c in text_typed:
                if bad[c]:
                    raise SourceSchemaError(
                        f"{table}: column {c} has {bad[c]} values that cannot be read as {schema[c].dataType.simpleString()}"
                    )
        names = [f.name for f in schema.fields]
        long = stats.select(
            F.col("_rows").alias("rows"),
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit(n).alias("column_name"),
                            F.lit(schema[n].dataType.simpleString()).alias("data_type"),
                            F.col(n).cast("bigint").alias("null_values"),
                        )
                        for n in names
                    ]
                )
            ),
        )
        parts.append(
            long.select(F.lit(table).alias("table_name"), "column_name", "data_type", F.col("rows").cast("bigint"), "null_values")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference columns checked, as (table, column, target table); targets are keyed by Id.
REFERENCES = (
    ("providers", "ORGANIZATION", "organizations"),
    ("encounters", "PATIENT", "patients"),
    ("encounters", "ORGANIZATION", "organizations"),
    ("encounters", "PROVIDER", "providers"),
    ("encounters", "PAYER", "payers"),
    ("claims", "PATIENTID", "patients"),
    ("claims", "APPOINTMENTID", "encounters"),
    ("claims", "PROVIDERID", "providers"),
    ("claims", "REFERRINGPROVIDERID", "providers"),
    ("claims", "SUPERVISINGPROVIDERID", "providers"),
    ("claims", "PRIMARYPATIENTINSURANCEID", "payers"),
    ("claims", "SECONDARYPATIENTINSURANCEID", "payers"),
    ("claims_transactions", "CLAIMID", "claims"),
    ("claims_transactions", "PLACEOFSERVICE", "organizations"),
    ("payer_transitions", "PATIENT", "patients"),
    ("payer_transitions", "PAYER", "payers"),
    ("payer_transitions", "SECONDARY_PAYER", "payers"),
    ("observations", "ENCOUNTER", "encounters"),
    ("medications", "ENCOUNTER", "encounters"),
    ("allergies", "ENCOUNTER", "encounters"),
    ("medications", "PAYER", "payers"),
)


def dangling_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per reference column, the rows and distinct values naming no existing record.

    References to the same target are unioned and anti-joined once against
    that target's ids, so there is one anti join per target, not per column.
    Nulls are not dangling; ids compare upper-cased.
    """
    by_target = defaultdict(list)
    for table, column, target in REFERENCES:
        refs = tables[table].select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.upper(F.col(column)).alias("value")
        ).filter(F.col("value").isNotNull())
        by_target[target].append(refs)
    found = None
    for target, parts in by_target.items():
        refs = parts[0]
        for p in parts[1:]:
            refs = refs.unionByName(p)
        ids = tables[target].select(F.upper(F.col("Id")).alias("value")).distinct()
        missing = refs.join(ids, "value", "left_anti")
        counted = missing.groupBy("table_name", "column_name").agg(
            F.count(F.lit(1)).alias("missing_rows"), F.count_distinct("value").alias("missing_values")
        )
        found = counted if found is None else found.unionByName(counted)
    spark = next(iter(tables.values())).sparkSession
    checks = spark.createDataFrame(list(REFERENCES), "table_name string, column_name string, target_table string")
    out = checks.join(found, ["table_name", "column_name"], "left")
    return out.select(
        "table_name",
        "column_name",
        "target_table",
        F.coalesce("missing_rows", F.lit(0)).cast("bigint").alias("missing_rows"),
        F.coalesce("missing_values", F.lit(0)).cast("bigint").alias("missing_values"),
    )


def _identity(table: DataFrame, key: Sequence[str], like: DataFrame | None = None, names: Sequence[str] = ()) -> list[Column]:
    """A key as 128 bits, which stand for it where keys are only compared; typed as the columns ``names`` of ``like``, if given."""
    typed = [F.col(k) if like is None else F.col(k).cast(like.schema[n].dataType) for k, n in zip(key, names or key)]
    return [F.xxhash64(*typed).alias("_a"), F.xxhash64(F.lit("key"), *reversed(typed)).alias("_b")]


def graph_integrity(store) -> DataFrame:
    """Per stored table: rows, keys held by more than one row, and edges naming a missing node.

    Each table is checked with one aggregation on its key; each edge table
    with an anti join against each endpoint table. Only checksums of the keys
    are moved. A sound graph has zeros in the last two columns.
    """
    from caregraph.plans.catalog import table_spec

    parts = []
    for name in store.tables():
        spec = table_spec(name)
        table = store.read(name)
        per_key = table.select(*_identity(table, spec.key)).groupBy("_a", "_b").agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            per_key.agg(
                F.sum("_n").alias("rows"), F.count_if(F.col("_n") > 1).alias("repeated_keys"), F.lit(0).alias("dangling_edges")
            ).select(F.lit(name).alias("table_name"), "rows", "repeated_keys", "dangling_edges")
        )
        if spec.kind != "edge":
            continue
        for (label, key), prefix in ((spec.src, "src_"), (spec.dst, "dst_")):
            ends = table.select(*[prefix + k for k in key])
            nodes = store.read(label)
            if nodes is not None:
                ends = ends.select(*_identity(ends, ends.columns, nodes, key)).join(nodes.select(*_identity(nodes, key)), ["_a", "_b"], "left_anti")
            parts.append(
                ends.agg(F.lit(0).alias("rows"), F.lit(0).alias("repeated_keys"), F.count(F.lit(1)).alias("dangling_edges"))
                .select(F.lit(name).alias("table_name"), "rows", "repeated_keys", "dangling_edges")
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("table_name").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows", "repeated_keys", "dangling_edges")]
    )
