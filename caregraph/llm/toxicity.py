"""Toxic texts, found by comparing how likely their expressions are in toxic and in ordinary texts.

Words, pairs and triples of words and beginnings of words are counted per class,
by the texts that have them. Both classes discount their own counts and back off
to the same shared ones, as in Kneser-Ney smoothing, so an expression that is rare
in both hardly tells them apart. Beginnings stand in for words never seen before.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregraph.llm.scores import fit_logistic, logistic
from caregraph.llm.tables import id_and_text
from caregraph.llm.tokens import Tokens, joined, mixed, tokens_of

# Bytes of the beginnings of words that are counted.
BEGINNINGS = (3, 4, 5, 6, 8, 10)
# A count is trusted beyond so many times its square root: what chance adds to it.
DISCOUNT = 1.5
# The part of each class's probability that is left to the shared counts.
SHARED = 0.05
# Log-likelihood ratios from which an expression tells the classes apart; the others count as 0.
TELLING = 1.0


def expressions(tokens: Tokens) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Checksums of the words, their pairs and triples, and their beginnings; each with the positions of its words' last one."""
    words = np.flatnonzero(tokens.words)
    one, text = tokens.hashes[words], tokens.text[words]
    yield one, words
    two = joined(one[:-1], one[1:])
    yield two[text[1:] == text[:-1]], words[1:][text[1:] == text[:-1]]
    three = joined(two[:-1], one[2:])
    yield three[text[2:] == text[:-2]], words[2:][text[2:] == text[:-2]]
    for length in BEGINNINGS:
        some = tokens.beginnings(length)
        long = np.flatnonzero(some)
        yield some[long], long


class Table:
    """Sorted checksums that are looked up many at a time; most others are told apart by a few of their bits."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = np.sort(keys.astype(np.uint64))
        self.bits = max(16, int(np.log2(max(len(keys), 1))) + 4)
        self.there = np.zeros(1 << self.bits, bool)
        self.there[self._part(self.keys)] = True

    def _part(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``keys`` are in the table, and where there."""
        some = np.flatnonzero(self.there[self._part(keys)])
        if not len(self.keys):
            return some[:0], some[:0]
        at = np.minimum(np.searchsorted(self.keys, keys[some]), len(self.keys) - 1)
        right = self.keys[at] == keys[some]
        return some[right], at[right]


@dataclass
class ToxicityModel:
    """``ratio``: log P(toxic) - log P(ordinary) of each expression in ``table``; ``scale`` turns a text's values into a score."""

    table: Table
    ratio: np.ndarray
    scale: np.ndarray = field(default_factory=lambda: np.zeros(3))

    def values(self, column: pa.Array) -> np.ndarray:
        """For each text the ratio of its most toxic expression, and that of all its words, over their number."""
        out = [np.zeros((0, 2))]
        for tokens in tokens_of(column, fold=True):
            each = np.zeros(len(tokens.text))
            for keys, places in expressions(tokens):
                found, at = self.table.find(keys)
                np.maximum.at(each, places[found], self.ratio[at])
            most = np.zeros(tokens.n)
            telling = np.flatnonzero(each)
            np.maximum.at(most, tokens.text[telling], each[telling])
            whole = np.bincount(tokens.text, each, tokens.n) / np.maximum(np.bincount(tokens.text, minlength=tokens.n), 1)
            out.append(np.column_stack([most, whole]))
        return np.concatenate(out)

    def scores(self, column: pa.Array) -> np.ndarray:
        return logistic(self.values(column) @ self.scale[:-1] + self.scale[-1])


def _each_once(tokens: Tokens) -> np.ndarray:
    """The expressions of each text without repeats."""
    found = [(keys, tokens.text[places]) for keys, places in expressions(tokens)]
    keys, text = (np.concatenate(some) for some in zip(*found))
    return keys[np.unique(mixed(keys + text.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)), return_index=True)[1]]


def _toxic_counts(texts: DataFrame) -> DataFrame:
    """``key`` and ``n``: how many of ``texts`` have each expression, for those that have more than chance explains."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for tokens in tokens_of(part.column(0), fold=True):
                keys, n = np.unique(_each_once(tokens), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n.astype(np.int64))], ["key", "n"])

    counts = texts.select("text").mapInArrow(batches, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return counts.filter(F.col("n") > DISCOUNT**2)


def _counts_in(texts: DataFrame, table: Table) -> np.ndarray:
    """How many of ``texts`` have each expression of ``table``."""
    shared = texts.sparkSession.sparkContext.broadcast(table)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(shared.value.keys), np.int64)
        for part in parts:
            for tokens in tokens_of(part.column(0), fold=True):
                n += np.bincount(shared.value.find(_each_once(tokens))[1], minlength=len(n))
        at = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(n[at])], ["at", "n"])

    sums = texts.select("text").mapInArrow(batches, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(len(table.keys))
    n[sums.column("at").to_numpy()] = sums.column("n").to_numpy()
    return n


def log_ratio(toxic: np.ndarray, ordinary: np.ndarray, toxic_texts: int, ordinary_texts: int) -> np.ndarray:
    """How much likelier each expression is in toxic texts; both classes back off to what they share."""
    shared = SHARED * (toxic + ordinary) / (toxic_texts + ordinary_texts)
    of = lambda n, texts: np.log(np.maximum(n - DISCOUNT * np.sqrt(n), 0) / texts + shared)
    return of(toxic, toxic_texts) - of(ordinary, ordinary_texts)


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learns from all rows of ``text`` and ``toxic`` (0 or 1; rows without a label are left out).

    Three quarters of the texts, chosen by a hash of the text, give the counts;
    the rest, which the counts have not seen, turn values into scores. The
    toxic texts are counted first: only expressions that several of them have
    can tell, and only those are then counted in the ordinary ones. They reach
    the driver (16 bytes each), with a sum per rounded value. Without rows of
    both classes every score is 0.5.
    """
    rows = labelled.filter("toxic in (0, 1)").select(F.coalesce("text", F.lit("")).alias("text"), (F.col("toxic") == 1).alias("toxic"))
    apart = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    learned = rows.filter(~apart)
    texts = {row.toxic: row["count"] for row in learned.groupBy("toxic").count().collect()}
    if len(texts) < 2:
        return ToxicityModel(Table(np.zeros(0)), np.zeros(0))
    counts = _toxic_counts(learned.filter("toxic")).toArrow()
    keys = counts.column("key").to_numpy().view(np.uint64)
    table, toxic = Table(keys), counts.column("n").to_numpy()[np.argsort(keys)]
    ratio = log_ratio(toxic, _counts_in(learned.filter(~F.col("toxic")), table), texts[True], texts[False])
    model = ToxicityModel(Table(table.keys[ratio > TELLING]), ratio[ratio > TELLING])
    seen = _rated(rows.filter(apart), model.values, ["most", "whole"]).groupBy(F.round("most", 1).alias("most"), F.round("whole", 2).alias("whole"))
    seen = seen.agg(F.sum(F.col("toxic").cast("long")).alias("toxic"), F.sum((~F.col("toxic")).cast("long")).alias("ordinary")).toArrow().to_pandas()
    model.scale = fit_logistic(seen[["most", "whole"]].to_numpy(), seen.toxic.to_numpy(float), seen.ordinary.to_numpy(float))
    return model


def _rated(texts: DataFrame, rate, names: list[str], with_text: bool = False) -> DataFrame:
    """``texts`` with what ``rate`` makes of each text, under ``names``; the text itself stays only if asked for."""
    shared = texts.sparkSession.sparkContext.broadcast(rate)
    keep = [c for c in texts.columns if with_text or c != "text"]

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rates = shared.value(part.column("text")).reshape(part.num_rows, -1)
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), *map(pa.array, rates.T.copy())], [*keep, *names])

    kinds = dict(texts.dtypes)
    return texts.mapInArrow(batches, ", ".join([*(f"`{c}` {kinds[c]}" for c in keep), *(f"`{name}` double" for name in names)]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) of every whole text; a null text scores as an empty one."""
    return _rated(id_and_text(docs), model.scores, ["score"])


def without_toxic(docs: DataFrame, model: ToxicityModel, limit: float) -> DataFrame:
    """``docs`` without those that score ``limit`` or more, all columns as they were, whatever their names."""
    score = "_" * max(len(c) + 1 for c in docs.columns)
    return _rated(docs, model.scores, [score], with_text=True).filter(F.col(score) < limit).drop(score)
