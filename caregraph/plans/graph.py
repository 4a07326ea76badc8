"""Turning load plans into graph tables, lazily or into a persisted store.

``Sources`` cleans raw source tables on first use. ``LazyGraph`` resolves any
node or edge table on demand from the writes of the requested loads: each
table's writes are unioned and resolved once, and edges are matched against
the resolved endpoint tables. ``build_graph`` applies the same loads to a
``GraphStore`` one load at a time, so each load upserts into what is stored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.operators.upsert import KEEP_KNOWN, Write, match_endpoints, resolve, resolve_codes, union_all
from caregraph.plans.catalog import table_spec
from caregraph.plans.cleaning import CLEANERS
from caregraph.plans.loads import LOADS, LOADS_BY_NAME, Load, plan_load
from caregraph.sources.schemas import DECLARED
from caregraph.sources.store import group_by_table, merged
from caregraph.sources.tables import read_source


class Sources:
    """Cleaned source tables, cleaned once on first use.

    All of them carry one load time: ``loaded_at``, or else the moment at which
    this object was made.
    """

    def __init__(self, raw: Mapping[str, DataFrame], loaded_at: str | None = None):
        self.raw = dict(raw)
        self.loaded_at = loaded_at or datetime.now(timezone.utc).isoformat(" ")
        self._clean: dict[str, DataFrame] = {}

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str, tables: Iterable[str], loaded_at=None, fmt=None):
        return cls({t: read_source(spark, source_dir, t, fmt) for t in tables}, loaded_at)

    def __contains__(self, name: str) -> bool:
        return name in self.raw

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._clean:
            self._clean[name] = CLEANERS[name](self.raw[name], self.loaded_at)
        return self._clean[name]


def loads_for(sources: Sources, names: Iterable[str] | None = None) -> list[Load]:
    """The loads to run, in load order, among those whose source is present."""
    wanted = set(names) if names is not None else None
    return [ld for ld in LOADS if ld.source in sources and (wanted is None or ld.name in wanted)]


def resolve_table(name: str, writes: list[Write], stored: DataFrame | None = None, as_peer: bool = False) -> DataFrame:
    """Resolves one table's writes against its stored rows.

    With ``as_peer``, stored rows of a table written once per load compete
    with the new rows on their values alone, as if all had arrived together.
    A code then has the greatest description known for it, whichever came first.
    """
    spec = table_spec(name)
    if spec.kind == "code" and as_peer:
        found = [(w.rows, 1, w.policy) for w in writes]
        return resolve_codes(found if stored is None else [*found, (stored, 1, KEEP_KNOWN)], spec.key)
    if spec.kind == "code":
        return resolve_codes([(w.rows, w.ord, w.policy) for w in writes], spec.key, stored)
    stored_ord = writes[0].ord if as_peer and len(writes) == 1 else 0
    return resolve(spec, [(w.rows, w.ord) for w in writes], stored, stored_ord)


class LazyGraph:
    """Graph tables resolved on demand from the writes of the given loads."""

    def __init__(self, sources: Sources, loads: Iterable[str] | None = None):
        self.sources = sources
        self.writes: dict[str, list[Write]] = defaultdict(list)
        for load in loads_for(sources, loads):
            for w in plan_load(load, sources):
                self.writes[w.table].append(w)
        self._tables: dict[str, DataFrame] = {}

    def tables(self) -> list[str]:
        return sorted(self.writes)

    def __contains__(self, name: str) -> bool:
        return name in self.writes

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._build(name)
        return self._tables[name]

    def from_known(self, name: str) -> DataFrame:
        """An edge table whose sources are not looked up, for a join with nodes that are known to exist."""
        if name not in self.writes or name in self._tables:
            return self[name]
        return self._build(name, known_source=True)

    def linked(self, label: str, edges: Mapping[str, str]) -> DataFrame:
        """``Id`` of each node of ``label`` with the set of other ends of each edge table, from one pass over the source rows.

        ``edges`` names the column for each edge table. All of them must come
        from rows of the load that writes ``label``. Other ends that do not
        exist are left out.
        """
        ends = {out: self.writes[name][0].meta["ends"] for out, name in edges.items()}
        rows = next(iter(ends.values()))["frame"]
        found = {}
        for out, name in edges.items():
            spec = table_spec(name)
            here, there = ("src", "dst") if spec.src[0] == label else ("dst", "src")
            if len(self.writes[name]) > 1 or ends[out]["frame"] is not rows or list(ends[out][here].values()) != ["Id"]:
                raise ValueError(f"{name} is not written from the rows of {label}")
            (other, (key, *more)), (column,) = getattr(spec, there), ends[out][there].values()
            if more:
                raise ValueError(f"{other} has more than one key column")
            if self.writes[name][0].meta["implied"][there]:
                found[out] = F.col(column)
            elif other in self.writes:
                nodes = self[other].select(F.col(key).alias(f"_{out}"))
                rows_ = rows.join(nodes, rows[column] == nodes[f"_{out}"], "left")
                ends = {o: {**e, "frame": rows_} for o, e in ends.items()}
                rows, found[out] = rows_, F.col(f"_{out}")
            else:
                found[out] = F.lit(None).cast(dict(rows.dtypes)[column])
        return rows.filter("Id is not null").groupBy("Id").agg(*[F.collect_set(c).alias(out) for out, c in found.items()])

    def _build(self, name: str, known_source: bool = False) -> DataFrame:
        spec = table_spec(name)
        if name not in self.writes:
            return empty_table(next(iter(self.sources.raw.values())).sparkSession, name)
        resolved = resolve_table(name, self.writes[name])
        if spec.kind != "edge":
            return resolved
        src_label, src_key = spec.src
        dst_label, dst_key = spec.dst
        src_ok, dst_ok = implied_ends(self.writes[name])
        src_ok = src_ok or known_source
        src_nodes = None if src_ok else self._nodes(src_label, resolved, src_key, "src_")
        dst_nodes = None if dst_ok else self._nodes(dst_label, resolved, dst_key, "dst_")
        return match_endpoints(resolved, src_nodes, src_key, dst_nodes, dst_key)

    def _nodes(self, label, edges, key, prefix) -> DataFrame:
        return self[label] if label in self.writes else _empty_keys(edges, key, prefix)


# Vocabularies whose codes are text; every other CODE key is a number.
_TEXT_CODE_LABELS = {"LOINC", "DICOMDCM", "DICOMSOP"}
# Key columns whose type is not text.
_KEY_TYPES = {
    "PROCEDURE_STARTED_ON": "timestamp", "PROCEDURE_STOPPED_ON": "timestamp", "DEVICE_USAGE_STARTED_ON": "timestamp",
    "DEVICE_USAGE_STOPPED_ON": "timestamp", "MEDICATION_STARTED_ON": "timestamp", "MEDICATION_STOPPED_ON": "timestamp",
    "ALLERGY_STARTED_ON": "date", "ALLERGY_STOPPED_ON": "timestamp", "CODE": "bigint",
}


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty table with the catalogue's columns, for a table no requested load writes."""
    spec = table_spec(name)

    def key_type(label: str, column: str) -> str:
        if column == "CODE":
            return "string" if label in _TEXT_CODE_LABELS else "bigint"
        return _KEY_TYPES.get(column, "string")

    columns = []
    if spec.kind == "edge":
        for (label, key), prefix in ((spec.src, "src_"), (spec.dst, "dst_")):
            columns += [f"{prefix}{k} {key_type(label, k)}" for k in key]
        columns += [f"{k} string" for k in spec.key if not k.startswith(("src_", "dst_"))]
    else:
        columns += [f"{k} {key_type(name, k)}" for k in spec.key]
    columns += [f"{p} {'timestamp' if p == 'currenttimestamp' else 'string'}" for p in spec.props]
    return spark.createDataFrame([], ", ".join(f"`{c.split()[0]}` {c.split()[1]}" for c in columns))


def implied_ends(writes: list[Write]) -> tuple[bool, bool]:
    """Whether every write of an edge table implies its source / target endpoint exists."""
    src = all(w.meta.get("implied", {}).get("src", False) for w in writes)
    dst = all(w.meta.get("implied", {}).get("dst", False) for w in writes)
    return src, dst


def _empty_keys(edges: DataFrame, key, prefix) -> DataFrame:
    """An empty node table: an endpoint label no load wrote has no nodes."""
    return edges.select(*[edges[prefix + k].alias(k) for k in key]).limit(0)


def lazy_graph(spark: SparkSession, source_dir: str, loads: Iterable[str], loaded_at=None) -> LazyGraph:
    """A lazily resolved graph over the sources the named loads read."""
    names = list(loads)
    tables = [LOADS_BY_NAME[n].source for n in names]
    if "organizations" in names and "patients" not in tables:
        tables.append("patients")
    return LazyGraph(Sources.read(spark, source_dir, tables, loaded_at), names)


def declared_sources() -> list[str]:
    return list(DECLARED)


# Nodes with few edges each, unlike payers, providers, places and codes, which many records share.
OWN_RECORDS = ("Encounter", "Claim")


def apply_load(store, sources: Sources, load: Load, run: str, as_peer: bool = False) -> dict:
    """Upserts one load into the store and commits it.

    Node and code tables are resolved against their stored rows (in a
    bucketed store, only the buckets the new rows fall in). Edges are kept
    only where both ends exist: an end implied by this load's own node writes
    needs no check, an end of a label this load does not write is checked
    against the stored table, and an end of a label this load writes is
    checked against the new version. Tables are written concurrently in two
    rounds (everything not waiting on this load's nodes, then the rest); the
    load becomes visible when it is committed.
    """
    before = store.table_paths()
    grouped = group_by_table(plan_load(load, sources, lambda table: store.read(table, before)))
    written_here = {name for name in grouped if table_spec(name).kind != "edge"}
    keys = {name: table_spec(name).key for name in grouped}
    version = store.begin()

    def stored_rows(name, writes):
        if name not in before:
            return None
        if store.buckets == 1:
            return store.read(name, before)
        new_keys = union_all([w.rows.select(*keys[name]) for w in writes])
        return store.read(name, before, store.touched_buckets(new_keys, keys[name]))

    def edge_frame(name, writes, nodes_at):
        spec = table_spec(name)
        stored = stored_rows(name, writes)
        if stored is None and len(writes) == 1 and spec.src[0] in OWN_RECORDS and not implied_ends(writes)[0]:
            # New edges meet their sources before they are resolved: both need them together by source, so they move once.
            (write,) = writes
            known = store.read(spec.src[0], nodes_at)
            if known is not None:
                rows = match_endpoints(write.rows, known, spec.src[1], None, ())
                writes = [replace(write, rows=rows, meta={**write.meta, "implied": {**write.meta["implied"], "src": True}})]
        resolved = resolve_table(name, writes, stored, as_peer)
        ends = []
        for (label, key), prefix, implied in zip((spec.src, spec.dst), ("src_", "dst_"), implied_ends(writes)):
            stored_nodes = None if implied else store.read(label, nodes_at)
            ends.append(stored_nodes if stored_nodes is not None or implied else _empty_keys(resolved, key, prefix))
        return match_endpoints(resolved, ends[0], spec.src[1], ends[1], spec.dst[1])

    def waits(name, writes):
        spec = table_spec(name)
        checked = [label for (label, _), implied in zip((spec.src, spec.dst), implied_ends(writes)) if not implied]
        return any(label in written_here for label in checked)

    first = {
        name: resolve_table(name, writes, stored_rows(name, writes), as_peer)
        for name, writes in grouped.items()
        if name in written_here
    }
    later = {}
    for name, writes in grouped.items():
        if name in written_here:
            continue
        if waits(name, writes):
            later[name] = writes
        else:
            first[name] = edge_frame(name, writes, before)
    version.write(first, keys)
    current = merged(before, version)
    version.write({name: edge_frame(name, writes, current) for name, writes in later.items()}, keys)
    return store.commit(version, run, load.name)


def build_graph(store, sources: Sources, loads: Iterable[str] | None = None, run: str = "full") -> list[str]:
    """Runs the loads in order into the store, skipping those this run already committed.

    Re-running an interrupted run resumes after its last committed load; a new
    run name upserts every load again, which leaves the graph unchanged.
    """
    done = store.committed_loads(run)
    applied = []
    for load in loads_for(sources, loads):
        if load.name in done:
            continue
        apply_load(store, sources, load, run)
        applied.append(load.name)
    return applied


def add_facts(store, table: str, rows: DataFrame, run: str) -> DataFrame:
    """Upserts distinct rows into an edge table in which every row is an edge of its own; returns the stored table."""
    if table not in store.committed_loads(run):
        stored = store.read(table)
        version = store.begin()
        version.write({table: rows if stored is None else stored.unionByName(rows).distinct()}, {table: rows.columns})
        store.commit(version, run, table)
    return store.read(table)
