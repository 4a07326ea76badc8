"""Text quality by naive Bayes support vectors: n-gram indicators, scaled by class log-count ratios, under a linear hinge-loss model."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregraph.llm.scores import fit_logistic
from caregraph.llm.tables import id_and_text
from caregraph.llm.tokens import joined, tokens_of

# N-grams fall into so many buckets by their checksum.
BUCKETS = 1 << 18
# Stands for a token that repeats one of the last two, so that repetition of any word looks alike.
REPEAT = np.uint64(1)


def ngrams(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The distinct tokens and pairs and triples of tokens of each text, as written: capitals and signs tell much about quality.

    A slice of the texts at a time: their number, and for each n-gram its text (rising) and bucket.
    """
    for tokens in tokens_of(column):
        one, inside, within = tokens.hashes.copy(), tokens.after(1), tokens.after(2)
        again = np.zeros(len(one), bool)
        again[1:] |= (tokens.hashes[1:] == tokens.hashes[:-1]) & inside[1:]
        again[2:] |= (tokens.hashes[2:] == tokens.hashes[:-2]) & within[2:]
        one[again] = REPEAT
        two = joined(one[:-1], one[1:])
        three = joined(two[:-1], one[2:])
        found = np.concatenate([one, two[inside[1:]], three[within[2:]]]) % np.uint64(BUCKETS)
        text = np.concatenate([tokens.text, tokens.text[1:][inside[1:]], tokens.text[2:][within[2:]]])
        keys = np.unique(text * BUCKETS + found.astype(np.int64))
        yield tokens.n, keys // BUCKETS, keys % BUCKETS


@dataclass
class QualityModel:
    """``weight`` of each bucket; ``scale`` turns a text's margin into a score."""

    weight: np.ndarray
    scale: np.ndarray = field(default_factory=lambda: np.zeros(2))

    def margins(self, column: pa.Array) -> np.ndarray:
        """For each text the sum of its weights over the length of its indicator vector."""
        slices = [(np.bincount(text, self.weight[buckets], n), np.bincount(text, minlength=n)) for n, text, buckets in ngrams(column)]
        return np.concatenate([np.zeros(0), *(total / np.sqrt(np.maximum(size, 1)) for total, size in slices)])


def _counts(rows: DataFrame) -> DataFrame:
    """Per bucket the good and the bad texts that have it; bucket -1 counts texts, bucket -2 all entries."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, texts, entries = np.zeros((2, BUCKETS), np.int64), np.zeros(2, np.int64), np.zeros(2, np.int64)
        for part in parts:
            good, first = part.column(1).to_numpy(zero_copy_only=False), 0
            for n, text, buckets in ngrams(part.column(0)):
                kind = good[first : first + n]
                for k in (0, 1):
                    some = buckets[kind[text] == k]
                    seen[k] += np.bincount(some, minlength=BUCKETS)
                    entries[k] += len(some)
                first += n
            texts += np.bincount(good.astype(int), minlength=2)
        there = np.flatnonzero(seen.any(0))
        columns = [np.concatenate([[-1, -2], there]), *(np.concatenate([[texts[k], entries[k]], seen[k, there]]) for k in (1, 0))]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["bucket", "good", "bad"])

    return rows.mapInArrow(batches, "bucket long, good long, bad long").groupBy("bucket").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))


def _indicators(rows: DataFrame) -> DataFrame:
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = [some for n, text, buckets in ngrams(part.column(0)) for some in np.split(buckets.astype(np.int32), np.searchsorted(text, np.arange(1, n)))]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), part.column(1)], ["buckets", "good"])

    return rows.mapInArrow(batches, "buckets array<int>, good boolean")


def dual_coordinate_descent(rows: list[np.ndarray], good: np.ndarray, ratio: np.ndarray, cost: float = 1.0, rounds: int = 30) -> np.ndarray:
    """Weights of a linear hinge-loss model over ``ratio``-scaled indicators of unit length, by its dual.

    Each step solves for one text's multiplier exactly, with the others held,
    and moves the weights at once. Both classes get the same total cost.
    """
    weight, signs = np.zeros(len(ratio)), np.where(good, 1.0, -1.0)
    most = cost * len(good) / (2 * np.where(good, max(good.sum(), 1), max((~good).sum(), 1)))
    values = [ratio[buckets] / np.sqrt(max(len(buckets), 1)) for buckets in rows]
    squares = np.array([x @ x for x in values])
    multiplier, order = np.zeros(len(rows)), np.random.default_rng(0)
    for _ in range(rounds):
        moved = 0.0
        for i in order.permutation(np.flatnonzero(squares)):
            slope = signs[i] * (weight[rows[i]] @ values[i]) - 1
            new = min(max(multiplier[i] - slope / squares[i], 0.0), most[i])
            if (step := new - multiplier[i]) != 0:
                weight[rows[i]] += step * signs[i] * values[i]
                multiplier[i] = new
                moved = max(moved, abs(step) * squares[i])
        if moved < 1e-2:
            break
    return weight


def fit_quality(labelled: DataFrame, entries: int = 8_000_000) -> QualityModel:
    """Learns from rows of ``text`` and ``quality`` (0 or 1; rows without a label are left out).

    The class log-count ratios cover all rows but a quarter, chosen by a hash
    of the text, that turns margins into scores. The hinge-loss model is
    fitted on the driver, on a sample of the counted rows: as many, again by
    the hash, as have about ``entries`` distinct n-grams in all (4 bytes
    each). Besides, the driver receives a sum per bucket. Without rows of both
    classes every score is 0.5.
    """
    hashed = F.pmod(F.xxhash64("text"), F.lit(1 << 20))
    rows = labelled.filter("quality in (0, 1)").select(F.coalesce("text", F.lit("")).alias("text"), (F.col("quality") == 1).alias("good"))
    learned, apart = rows.filter(hashed % 4 > 0), rows.filter(hashed % 4 == 0)
    counts = _counts(learned).toArrow().to_pandas().set_index("bucket")
    if counts.empty or not counts.loc[-1].all():
        return QualityModel(np.zeros(BUCKETS, np.float32))
    seen = np.ones((2, BUCKETS))
    for k, kind in enumerate(("bad", "good")):
        some = counts[counts.index >= 0][kind]
        seen[k, some.index] += some
    ratio = np.log(seen[1] / seen[1].sum()) - np.log(seen[0] / seen[0].sum())
    share = min(1.0, entries / counts.loc[-2].sum())
    sample = _indicators(learned.filter(hashed < int(share * (1 << 20)))).toArrow()
    buckets = [x.values.to_numpy() for x in sample.column(0)]
    weight = dual_coordinate_descent(buckets, np.array(sample.column(1).to_pylist(), bool), ratio)
    model = QualityModel((weight * ratio).astype(np.float32))
    margins = text_margins(apart, model).groupBy(F.round("_margin", 2).alias("margin"))
    found = margins.agg(F.sum(F.col("good").cast("long")).alias("good"), F.sum((~F.col("good")).cast("long")).alias("bad")).toPandas()
    return QualityModel(model.weight, fit_logistic(found[["margin"]].to_numpy(), found.good.to_numpy(float), found.bad.to_numpy(float)))


def text_margins(texts: DataFrame, model: QualityModel) -> DataFrame:
    """The columns of ``texts`` but the text itself, with its ``_margin``."""
    shared = texts.sparkSession.sparkContext.broadcast(model)
    keep = [c for c in texts.columns if c != "text"]

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), pa.array(shared.value.margins(part.column("text")))], [*keep, "_margin"])

    kinds = dict(texts.dtypes)
    return texts.mapInArrow(batches, ", ".join(f"`{c}` {kinds[c]}" for c in keep) + ", _margin double")


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier good) of every whole text; a null text scores as an empty one."""
    slope, constant = (float(x) for x in model.scale)
    return text_margins(id_and_text(docs), model).select("doc_id", (1 / (1 + F.exp(-(F.lit(slope) * F.col("_margin") + F.lit(constant))))).alias("score"))
