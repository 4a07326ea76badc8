"""Spelling variants: words one letter apart, grouped under the form that is written most."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregraph.session import checkpointed

# Runs of letters that count as words.
LETTERS = r"[A-Za-zÀ-ÿ]"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Rows that one place of the index holds; a place with more than twice as many is cut into parts.
PLACED = 32768
# Words that are looked up together.
TOGETHER = 2048
LINKS = {"word": object, "n_near": "int64", "near": object, "near_n": "int64"}


def _lower(word):
    """Only A to Z: other letters stay as written."""
    return F.when(F.length(word) == F.octet_length(word), F.lower(word)).otherwise(F.translate(word, CAPITALS, CAPITALS.lower()))


def count_words(docs: DataFrame, shortest: int, least: int) -> DataFrame:
    """``word`` and ``n`` of all words of at least ``shortest`` letters that occur ``least`` times or more in whole texts."""
    # A greedy run of enough letters is always a whole word: shorter ones match nowhere.
    words = docs.select(F.explode(F.regexp_extract_all(F.col("text").cast("string"), F.lit(f"{LETTERS}{{{shortest},}}"), 0)).alias("word"))
    return words.groupBy(_lower(F.col("word")).alias("word")).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least)


class PositionIndex:
    """For each position and letter, the set of words that have it there, as bits: bit i stands for word i."""

    def __init__(self, words: np.ndarray, length: int) -> None:
        # One position more than any word has: it holds no letter, so it matches nothing.
        codes = np.zeros((len(words), length + 2), np.uint32)
        codes[:, : words.dtype.itemsize // 4] = words.view(np.uint32).reshape(len(words), -1)
        self.letters, self.rows = [], []
        for column in codes.T:
            letters = np.unique(column[column > 0])
            self.letters.append(letters)
            # The last row is empty: no word has any other letter there.
            self.rows.append(np.packbits(np.vstack([column == letters[:, None], np.zeros(len(words), bool)]), axis=1, bitorder="little"))
        self.sizes = (codes > 0).sum(1)

    def having(self, letters: np.ndarray, position: int) -> np.ndarray:
        """For each of ``letters`` the words with that letter at ``position``."""
        known = self.letters[position]
        if not len(known):
            return self.rows[position][np.zeros(len(letters), int)]
        at = np.minimum(np.searchsorted(known, letters), len(known) - 1)
        return self.rows[position][np.where(known[at] == letters, at, len(known))]

    def of_size(self, size: int) -> np.ndarray:
        return np.packbits(self.sizes == size, bitorder="little")


def near_sets(queries: np.ndarray, index: PositionIndex, size: int, head: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query (all of ``size`` letters) the indexed words with exactly one letter inserted, deleted or replaced.

    All queries and all words advance together, one position at a time. ``same``
    holds the words without an error so far; ``replaced``, ``longer`` and
    ``shorter`` those with one, whose letters are compared at this position, the
    next one or the one before. Returned apart: words that share the first
    ``head`` letters with the query, and those that do not.
    """
    letters = queries.view(np.uint32).reshape(len(queries), -1)
    same = np.full((len(queries), index.rows[0].shape[1]), 255, np.uint8)
    replaced, longer, shorter = (np.zeros_like(same) for _ in range(3))
    begun = same
    for i in range(size):
        here, further = index.having(letters[:, i], i), index.having(letters[:, i], i + 1)
        replaced = (replaced & here) | (same & ~here)
        longer = (longer | same) & further
        shorter = (shorter & index.having(letters[:, i], i - 1) if i else shorter) | same
        same = same & here
        if i + 1 == head:
            begun = same
    # A word that goes on after the whole query has its extra letter at the end.
    longer |= same
    near = (replaced & ~same & index.of_size(size)) | (longer & index.of_size(size + 1)) | (shorter & index.of_size(size - 1))
    return near & begun, near & ~begun


def _linked(queries: pd.DataFrame, words: pd.DataFrame, size: int, first: bool) -> Iterator[pd.DataFrame]:
    """What ``words`` hold near each query, where the shorter of the two has ``size`` letters."""
    words = words.sort_values(["n", "word"], ascending=[False, True])
    texts = words.word.to_numpy().astype(str)
    index = PositionIndex(texts, size + 1)
    for length, some in queries.groupby(queries.word.str.len()):
        for start in range(0, len(some), TOGETHER):
            part = some.iloc[start : start + TOGETHER]
            with_head, without = near_sets(part.word.to_numpy().astype(f"U{length}"), index, length, size // 2)
            near = with_head if first else without
            # Two words of the longer size are compared where both count as the shorter.
            near &= index.of_size(size) | (index.of_size(size + 1) if length == size else 0)
            count = np.bitwise_count(near).sum(1, dtype=np.int64)
            found = count > 0
            if found.any():
                # Words lie by falling count, so the lowest bit is the best one.
                best = np.unpackbits(near[found], axis=1, bitorder="little").argmax(1)
                yield pd.DataFrame({"word": part.word.to_numpy()[found], "n_near": count[found], "near": texts[best], "near_n": words.n.to_numpy()[best]})


def _compared(pdf: pd.DataFrame) -> pd.DataFrame:
    """All links of one cell: within its part of the vocabulary, or between its two parts."""
    out = []
    for (first, size), block in pdf.groupby(["first", "size"]):
        parts = [part for _, part in block.groupby("part")]
        pairs = [(parts[0], parts[0])] if block.low.iat[0] == block.high.iat[0] else [(parts[0], parts[-1]), (parts[-1], parts[0])] if len(parts) > 1 else []
        for queries, words in pairs:
            out.extend(_linked(queries, words, int(size), bool(first)))
    return pd.concat(out) if out else pd.DataFrame({c: pd.Series(dtype=t) for c, t in LINKS.items()})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and ``best`` (``near`` and its ``near_n``) of every word with another one a single letter away.

    One error leaves the first or the second half of the shorter word as it
    was. So each word goes to the places of its halves, once as the shorter
    and once as the longer one, and every pair meets in one place that counts
    it. Each place holds about PLACED rows; one that many words share (a very
    common beginning or ending) is cut into parts, and each two parts meet in
    a task of their own, so no task grows with the vocabulary.
    """
    places = max(1, 4 * vocabulary.count() // PLACED)
    half = F.floor(F.col("size") / 2).cast("int")
    sized = vocabulary.withColumn("length", F.length("word")).withColumn("size", F.explode(F.array("length", F.col("length") - 1))).filter("size > 0")
    halves = sized.withColumn("first", F.explode(F.array(F.lit(True), F.lit(False))))
    # As the longer word, an ending is still as long as that of the shorter one.
    key = F.when(F.col("first"), F.substring("word", F.lit(1), half)).otherwise(F.expr("right(word, size - size div 2)"))
    placed = halves.withColumn("place", F.pmod(F.xxhash64("size", "first", key), F.lit(places)))
    crowded = placed.groupBy("place").count().filter(F.col("count") > 2 * PLACED).select("place", F.ceil(F.col("count") / PLACED).alias("parts"))
    parted = placed.join(crowded, "place", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    parted = parted.withColumn("part", F.pmod(F.xxhash64("word"), F.col("parts"))).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    cells = parted.select("word", "n", "size", "first", "place", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    links = cells.groupBy("place", "low", "high").applyInPandas(_compared, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n")).alias("best")
    return links.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)


def _roots(forms: DataFrame) -> DataFrame:
    """Follows ``form`` from every ``word`` to the last one, twice as far each round."""
    reached = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if reached.join(further, "root", "left_semi").isEmpty():
            return reached
        reached = checkpointed(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(docs: DataFrame, shortest: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """Groups the words of all whole texts under their usual spelling.

    Returns a row for each word of at least ``shortest`` letters and ``least``
    occurrences: ``word``, ``n``, ``n_near`` (words exactly one inserted,
    deleted or replaced letter away), ``form`` and ``form_n`` (the most
    frequent of those, ties in code-point order, if it occurs at least
    ``times`` as often; else null) and ``root``, where following the forms
    ends: the word itself if it has none. ``times`` above 1 keeps forms from
    going round in circles. A null or empty text has no words; repeated rows
    count each time.
    """
    vocabulary = checkpointed(count_words(docs, shortest, least))
    usual = F.col("best.near_n") >= times * F.col("n")
    found = checkpointed(
        vocabulary.join(near_words(vocabulary), "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, F.col("best.near")).alias("form"),
            F.when(usual, F.col("best.near_n")).alias("form_n"),
        )
    )
    roots = _roots(found.filter("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
