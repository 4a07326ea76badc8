"""Near duplicates by SimHash: fingerprints that differ in few bits are linked, links form groups."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregraph.llm.tables import broadcast_if_small, id_and_text
from caregraph.operators.components import components
from caregraph.session import checkpointed

SEED = 42


def _fingerprint(text: str, shingle: int) -> int:
    """Bit b is 1 if set in more than half the hashes of the text's word shingles."""
    words = text.encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    size = min(shingle, len(words))
    starts = np.concatenate([[0], ends[: len(words) - size]]).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts, (ends[size - 1 :] - 1).tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, 1 + len(hashes) // 65536):
        ones += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def _digest() -> Column:
    return F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``digest`` and ``bits``, the 64-bit SimHash of every whole text.

    The digest, a plain hash of the text, tells rows with one id apart.

    A-Z are lower-cased, words end at ASCII white space, and all shingles count
    with their repeats. A text of fewer words is one shingle; one without words
    (or a null) has fingerprint 0.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            bits = [_fingerprint(text, shingle) for text in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array(bits, pa.int64())], ["doc_id", "digest", "bits"])

    rows = id_and_text(docs, _digest().alias("digest"))
    return rows.mapInArrow(batches, f"doc_id {dict(rows.dtypes)['doc_id']}, digest long, bits long")


def _bit_counts(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have bits i and j both set, for all i and j, over all rows."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((64, 64))
        for part in parts:
            bits = np.unpackbits(np.asarray(part.column(0)).astype(">i8").view(np.uint8).reshape(-1, 8), axis=1)[:, ::-1].astype(np.float32)
            both += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(4096)), pa.array(both.ravel())], ["cell", "n"])

    sums = prints.select("bits").mapInArrow(batches, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    both = np.zeros(4096)
    both[sums.cell] = sums.n
    return both.reshape(64, 64)


def _grouped_bits(both: np.ndarray, rows: float, parts: int) -> list[list[int]]:
    """Splits the 64 bits into ``parts`` groups of correlated bits: what one of them tells, the others need not tell again."""
    share = np.diag(both) / rows
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    alike = np.abs(both / rows - np.outer(share, share)) / np.outer(spread, spread)
    left, groups = set(range(64)), []
    for part in range(parts):
        size = len(left) // (parts - part)
        group = [max(left, key=lambda b: (spread[b], b))]
        while len(group) < size:
            group.append(max(left - set(group), key=lambda b: (alike[b, group].mean(), b)))
        left -= set(group)
        groups.append(group)
    return groups


def plan_probes(both: np.ndarray, rows: int, distance: int) -> list[tuple[int, int]]:
    """Which bits to match, and within how many differences: (mask, threshold) for each part.

    By the pigeonhole principle two fingerprints within ``distance`` agree
    within ``t`` bits in some part if the parts' ``t + 1`` add up to
    ``distance + 1``. Thresholds may differ and a part may be left out. For
    each number of parts, dynamic programming finds the thresholds with the
    least estimated work: rows to look up and candidates to verify, from how
    often each bit is set in all fingerprints. The plan affects only the time.
    """
    share = np.diag(both) / max(rows, 1)
    differ = 2 * share * (1 - share)
    best = (np.inf, [])
    for parts in range(1, distance + 2):
        plans = {0: (0.0, [])}
        for group in _grouped_bits(both, max(rows, 1), parts):
            chance = np.zeros(distance + 2)
            chance[0] = 1
            for b in group:
                chance[1:] = chance[1:] * (1 - differ[b]) + chance[:-1] * differ[b]
                chance[0] *= 1 - differ[b]
            mask = sum(1 << b for b in group)
            now = dict(plans)
            for used, (cost, chosen) in plans.items():
                for t in range(distance + 1 - used):
                    looked_up = rows * (1 + sum(comb(len(group), k) for k in range(t + 1)))
                    total = cost + looked_up + 0.05 * rows * rows * chance[: t + 1].sum()
                    if total < now.get(used + t + 1, (np.inf,))[0]:
                        now[used + t + 1] = (total, [*chosen, (mask, t)])
            plans = now
        best = min(best, plans.get(distance + 1, (np.inf, [])), key=lambda plan: plan[0])
    return best[1]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_pairs(prints: DataFrame, distance: int = 3) -> DataFrame:
    """All pairs of distinct fingerprints that differ in at most ``distance`` bits.

    ``prints`` has distinct ``bits`` and a ``first`` row each, which no other
    has; returns pairs of these. Each part of the plan is one equi-join on the part's bits; the whole
    fingerprints are compared inside the join.
    """
    rows = prints.count()
    if rows < 2:
        return prints.select(F.col("first").alias("u"), F.col("first").alias("v")).limit(0)
    found = None
    for part, (mask, threshold) in enumerate(plan_probes(_bit_counts(prints), rows, distance)):
        bits = [b for b in range(64) if mask >> b & 1]
        flips = [_signed(sum(1 << b for b in some)) for k in range(threshold + 1) for some in combinations(bits, k)]
        key = F.col("bits").bitwiseAND(F.lit(_signed(mask)))
        there = prints.select(F.col("first").alias("v"), F.col("bits").alias("_v"), key.alias("_key"))
        here = prints.select(F.col("first").alias("u"), F.col("bits").alias("_u"), key.alias("_key"))
        if threshold:
            here = here.withColumn("_flip", F.explode(F.array(*map(F.lit, flips)))).withColumn("_key", F.col("_key").bitwiseXOR(F.col("_flip"))).drop("_flip")
        near = F.bit_count(F.col("_u").bitwiseXOR(F.col("_v"))) <= distance
        pairs = here.join(there, (here["_key"] == there["_key"]) & (F.col("u") < F.col("v")) & near).select("u", "v")
        found = pairs if found is None else found.union(pairs)
    return found


def _with_first(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """The fingerprints of ``docs`` with ``first``: id and digest of the least row in each one's group.

    Links join fingerprints, not ids, so different texts with one id stay apart.
    """
    prints = checkpointed(fingerprints(docs, shingle))
    distinct = checkpointed(prints.filter("doc_id is not null").groupBy("bits").agg(F.min(F.struct("doc_id", "digest")).alias("first")))
    groups = components(near_pairs(distinct, distance))
    of = distinct.join(groups, F.col("first") == F.col("node"), "left").select("bits", F.coalesce("component", "first").alias("first"))
    return prints.join(of, "bits", "left")


def near_groups(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Every document with its fingerprint and its group of near duplicates.

    Returns ``doc_id``, ``bits`` and ``component_id``, the smallest id that can
    be reached over links between fingerprints at most ``distance`` bits apart
    (the document's own id if none). Equal fingerprints are joined first, so
    copies make no pairs. A repeated id belongs to every group its rows fall in.
    """
    return _with_first(docs, shingle, distance).select("doc_id", "bits", F.col("first.doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one document, that of the smallest id, of each group of near duplicates; rows without an id stay."""
    rows = _with_first(docs, shingle, distance).filter("doc_id <> first.doc_id or digest <> first.digest")
    others = broadcast_if_small(rows.select(F.col("doc_id").alias("_other"), F.col("digest").alias("_other_digest")))
    return docs.join(others, (docs["doc_id"] == others["_other"]) & (_digest() == others["_other_digest"]), "left_anti")
