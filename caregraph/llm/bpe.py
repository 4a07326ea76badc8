"""Byte-level BPE: whole texts to token ids and back, by a public rank file."""

from __future__ import annotations

import base64
import heapq
import struct
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from caregraph.llm.tables import each_text, id_and_text

# Splits a text into the words that are merged separately.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Bytes of words and tokens that a Python worker remembers (each takes about 150 more); beyond that it starts afresh.
REMEMBERED = 10_000_000
# Characters whose words are replayed together.
SLICE = 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file (a base64 token and its rank per line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def replay_merges(words: list[bytes], ranks: dict[bytes, int]) -> list[list[int]]:
    """The token ids of each word, from one replay of the merges over all words at once.

    The words lie side by side as a chain of tokens, and an index holds, for
    each pair that has a rank, the positions where it stands. Merges are
    applied in rank order, each to all its positions; only the neighbours of
    a merged position are looked up again. Where a merge makes a pair of lower
    rank, the rest of that word waits until that pair had its turn.
    """
    tokens: list[bytes | None] = []
    word_of: list[int] = []
    after: list[int] = []
    before: list[int] = []
    starts = []
    letters = [bytes([byte]) for byte in range(256)]
    for n, word in enumerate(words):
        start = len(tokens)
        starts.append(start)
        if word in ranks:
            tokens.append(word)
        else:
            tokens.extend(map(letters.__getitem__, word))
        end = len(tokens)
        word_of.extend([n] * (end - start))
        after.extend(range(start + 1, end))
        after.append(-1)
        before.append(-1)
        before.extend(range(start, end - 1))
    index: defaultdict[int, list[int]] = defaultdict(list)
    rank_of = ranks.get
    for i, j in enumerate(after):
        if j >= 0 and (rank := rank_of(tokens[i] + tokens[j])) is not None:
            index[rank].append(i)
    queue = list(index)
    heapq.heapify(queue)
    while queue:
        rank = heapq.heappop(queue)
        waiting, held = [], -1
        for i in sorted(index.pop(rank, ())):
            token = tokens[i]
            if token is None or (j := after[i]) < 0 or rank_of(token + tokens[j]) != rank:
                continue
            if word_of[i] == held:
                waiting.append(i)
                continue
            tokens[i], tokens[j] = token + tokens[j], None
            after[i] = k = after[j]
            if k >= 0:
                before[k] = i
            for left, right in ((before[i], i), (i, k)):
                if left >= 0 and right >= 0 and (new := rank_of(tokens[left] + tokens[right])) is not None:
                    if new not in index:
                        heapq.heappush(queue, new)
                    index[new].append(left)
                    if new < rank:
                        held = word_of[i]
        if waiting:
            index[rank].extend(waiting)
            heapq.heappush(queue, rank)
    out = []
    for start in starts:
        ids, i = [], start
        while i >= 0:
            ids.append(ranks[tokens[i]])
            i = after[i]
        out.append(ids)
    return out


class Encoder:
    """Ranks with the words that were encoded by them; a worker keeps it from task to task."""

    def __init__(self, ranks: dict[bytes, int], pattern: str) -> None:
        self.ranks, self.pattern, self.known, self.size = ranks, pattern, {}, 0

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Each text's ids, packed as unsigned 32-bit integers."""
        split = regex.compile(self.pattern).findall
        words = [split(text) for text in texts]
        distinct = set().union(*words)
        new = list(distinct - self.known.keys())
        if self.size > REMEMBERED:
            self.known, self.size, new = {}, 0, list(distinct)
        for word, ids in zip(new, replay_merges([w.encode() for w in new], self.ranks)):
            self.known[word] = struct.pack(f"<{len(ids)}I", *ids)
            self.size += len(word) + 4 * len(ids)
        return [b"".join(map(self.known.__getitem__, text)) for text in words]


def _slices(texts: Iterable[str]) -> Iterator[list[str]]:
    some, size = [], 0
    for text in texts:
        some.append(text)
        size += len(text)
        if size >= SLICE:
            yield some
            some, size = [], 0
    yield some


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT) -> DataFrame:
    """Every document's whole text as token ids, without special tokens.

    Returns ``doc_id`` and ``ids``: the ids as little-endian unsigned 32-bit
    integers, as training shards store them. A null or empty text has none.
    Each task replays the merges over the distinct words of its share of the
    corpus, a slice at a time, and no text is shuffled; ``ranks`` has a fixed
    size and is sent to every executor.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(ranks, pattern))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            packed = [ids for some in _slices(each_text(part.column(1))) for ids in shared.value(some)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(packed, pa.binary())], ["doc_id", "ids"])

    rows = id_and_text(docs)
    return rows.mapInArrow(batches, f"doc_id {dict(rows.dtypes)['doc_id']}, ids binary")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``: the bytes that the ids stand for (null ids: null)."""
    shared = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_of = shared.value.__getitem__
        for part in parts:
            texts = [None if x is None else b"".join(map(token_of, np.frombuffer(x, "<u4").tolist())) for x in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(batches, f"doc_id {dict(rows.dtypes)['doc_id']}, ids binary, decoded binary")
