"""Repeated passages: bytes covered by a long string that also starts in an earlier document.

No task sees the whole corpus. Every string of ``length`` bytes has a seed, the
short substring of least hash in it, which depends on nothing but the string
itself. All places of a string therefore have the same seed with the same bytes
beside it. First only hashes of seeds with their surroundings are compared, to
find those that occur more than once. Then the texts around these are cut into
pieces, runs of positions whose strings share a seed; pieces with one seed meet
in one shard, and there a Burrows-Wheeler transform of the distinct pieces
tells which of their strings are equal.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregraph.llm.tables import id_and_text
from caregraph.session import checkpointed

# Bytes of a seed.
SEED = 20
# Text bytes that a task cuts at once.
GROUP_BYTES = 4_000_000
# Positions hashed at once.
BLOCK = 1 << 15
FAR = np.iinfo(np.int64).max
HIGHEST = np.iinfo(np.uint32).max
MIX = [np.uint64(n) for n in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as big-endian numbers (zeros after the end)."""
    out = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):
        out = (out[:-width] << np.uint64(8 * width)) | out[width:]
    return out[: len(data)]


def _mixed(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """A 64-bit hash of some numbers."""
    out = first * MIX[0]
    for n, other in enumerate(others):
        out ^= out >> np.uint64(29)
        out += other
        out *= MIX[1 + n % 2]
    return out ^ out >> np.uint64(32)


def _seed_hashes(data: np.ndarray) -> np.ndarray:
    """A 32-bit hash, at least 1, of the SEED bytes from each position on, computed in blocks that fit the processor's cache."""
    out = np.empty(len(data), np.uint32)
    for start in range(0, len(data), BLOCK):
        n = min(BLOCK, len(data) - start)
        words = _words(np.concatenate([data[start : start + n + SEED], np.zeros(SEED, np.uint8)]))
        out[start : start + n] = _mixed(words[:n], words[8 : n + 8], words[SEED - 8 : n + SEED - 8]) >> np.uint64(32)
    # 0 marks positions outside any string.
    return np.maximum(out, 1, out=out)


def _sliding(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest of ``width`` values from each position on."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = choose(values[:-step], values[step:])
        span += step
    return values


def _heads(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)


def _within(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its stop, one range after the other."""
    sizes = stops - starts
    return np.repeat(starts - _heads(sizes), sizes) + np.arange(sizes.sum()) if len(sizes) else np.zeros(0, np.int64)


def _distinct(data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first of each kind of equal ranges of ``data``, and each range's kind.

    Ranges are matched by a hash and then compared byte by byte; one that only
    shares the hash becomes a kind of its own.
    """
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes, dtype=np.uint64)])
    key = _mixed(total[stops - SEED + 1] - total[starts], hashes[starts].astype(np.uint64), hashes[stops - SEED].astype(np.uint64))
    _, first, kind = np.unique(key, return_index=True, return_inverse=True)
    again = np.flatnonzero(first[kind] != np.arange(len(starts)))
    if len(again):
        model = first[kind[again]]
        same = stops[again] - starts[again] == stops[model] - starts[model]
        differ = again[~same]
        again, model = again[same], model[same]
        unequal = data[_within(starts[again], stops[again])] != data[_within(starts[model], stops[model])]
        if unequal.any():
            differ = np.concatenate([differ, again[np.logical_or.reduceat(unequal, _heads(stops[again] - starts[again]))]])
        kind[differ] = len(first) + np.arange(len(differ))
        first = np.concatenate([first, differ])
    return first, kind


class Group:
    """The texts of some documents by id, side by side, with the seeds of all their strings.

    ``keys`` are hashes of each seed with the bytes on one side of it, as far
    as any string must reach on one side at least. ``offered`` has them sorted
    and without repeats; their upper half is the shard that compares them.
    """

    def __init__(self, rows: pd.DataFrame, length: int, shards: int) -> None:
        rows = rows.sort_values("doc_id", kind="stable")
        self.ids, self.length, self.shards = rows.doc_id.to_numpy(np.int64), length, shards
        texts = [text.encode() for text in rows.text]
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.offered = np.zeros(0, np.uint64)
        self.starts = self.stops = self.kind = self.text = self.first = self.shard = np.zeros(0, np.int64)
        room = np.maximum(np.diff(self.offsets) - length + 1, 0)
        self.begins, room = self.offsets[:-1][room > 0], room[room > 0]
        if not len(room):
            return
        self.width = width = length - SEED + 1
        self.hashes = _seed_hashes(self.data)
        self.least = _sliding(np.minimum, self.hashes, width)
        edges = np.zeros(len(self.least) + 1, np.int8)
        edges[self.begins] += 1
        edges[self.begins + room] -= 1
        self.inside = np.cumsum(edges[:-1], dtype=np.int8) > 0
        # A seed is the least of some string: the greatest of the least hashes around it is its own.
        edge = np.zeros(width - 1, np.uint32)
        around = _sliding(np.maximum, np.concatenate([edge, self.least * self.inside, edge]), width)
        at = np.flatnonzero((around == self.hashes) & (around > 0))
        side = (length - SEED) // 2
        owner = np.searchsorted(self.offsets, at, "right") - 1
        before, after = at - side >= self.offsets[owner], at + SEED + side <= self.offsets[owner + 1]
        word = lambda where: self.data[where[:, None] + np.arange(8)].view(">u8").ravel().astype(np.uint64)
        seeds = self.hashes[at].astype(np.uint64)
        b, a = at[before], at[after]
        keys = np.concatenate([_mixed(word(b - side), word(b - 8), seeds[before]), _mixed(word(a + SEED), word(a + SEED + side - 8), seeds[after] + np.uint64(1 << 32))])
        self.seed_at, owner = np.concatenate([b, a]), np.concatenate([owner[before], owner[after]])
        keys = (keys >> np.uint64(40)) % np.uint64(shards) << np.uint64(32) | keys & np.uint64(HIGHEST)
        self.offered, self.key = np.unique(keys, return_inverse=True)
        first, last = np.full(len(self.offered), len(texts)), np.zeros(len(self.offered), np.int64)
        np.minimum.at(first, self.key, owner)
        np.maximum.at(last, self.key, owner)
        self.shared = first < last

    def by_shard(self) -> dict[int, slice]:
        """Where each shard's keys stand in ``offered``."""
        shards, begins = np.unique(self.offered >> np.uint64(32), return_index=True)
        return {int(s): slice(a, b) for s, a, b in zip(shards, begins, [*begins[1:], len(self.offered)])}

    def cut(self, answers: pd.DataFrame) -> None:
        """Cuts out the pieces whose seeds occur elsewhere, in this group or by ``answers`` in another.

        ``starts``, ``stops`` and ``text`` tell where each piece's strings
        begin and in which text; ``kind`` numbers equal pieces, ``first`` is
        the first piece of each kind and ``shard`` the shard it belongs to.
        """
        if not len(self.offered):
            return
        place = self.by_shard()
        for shard, bits in zip(answers.shard.tolist(), answers.bits):
            where = place[shard]
            self.shared[where] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=where.stop - where.start).astype(bool)
        hashes = np.full(len(self.hashes), HIGHEST, np.uint32)
        chosen = self.seed_at[self.shared[self.key]]
        hashes[chosen] = self.hashes[chosen]
        inside = self.inside & (_sliding(np.minimum, hashes, self.width) == self.least)
        begins = inside.copy()
        begins[1:] &= ~inside[:-1] | (self.least[1:] != self.least[:-1])
        begins[self.begins] = inside[self.begins]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | begins[1:]
        self.starts, self.stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.text = np.searchsorted(self.offsets, self.starts, "right") - 1
        self.first, self.kind = _distinct(self.data, self.hashes, self.starts, self.stops + self.length - 1)
        self.shard = (_mixed(self.least[self.starts[self.first]].astype(np.uint64)) >> np.uint64(20)).astype(np.int64) % self.shards

    def kinds_by_shard(self) -> dict[int, np.ndarray]:
        order = np.argsort(self.shard, kind="stable")
        return {int(self.shard[some[0]]): some for some in np.split(order, np.flatnonzero(np.diff(self.shard[order])) + 1) if len(some)}


def equal_strings(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The positions of ``data`` in suffix order, and a number for each that equal strings of ``length`` bytes share.

    Suffixes are sorted by at least ``length`` bytes. Neighbours in that order
    are then told apart by the length of their common prefix, in increasing
    order: two strings first differ after n + 1 bytes if they begin with the
    same byte and what follows it first differs after n. This backward step is
    the Burrows-Wheeler transform's last-to-first mapping. Only neighbours not
    yet told apart are looked at again, and the search stops at ``length``.
    """
    n, known = len(data), 8
    words = key = _words(data)
    order, sorted_by = np.argsort(key), known
    rank = np.zeros(n + 1, np.uint64)
    while True:
        sorted_key = key[order]
        rank[order] = np.cumsum(np.concatenate([[True], sorted_key[1:] != sorted_key[:-1]]))
        if sorted_by >= length:
            break
        key = rank[:n] << np.uint64(32)
        key[: max(0, n - sorted_by)] |= rank[sorted_by:n]
        order = np.argsort(key)
        sorted_by *= 2
    place = np.zeros(n + 1, np.int32)
    place[order] = np.arange(1, n + 1, dtype=np.int32)
    follows = place[order + 1]  # where the suffix that is one byte shorter stands; 0 for the empty one
    sorted_words = words[order]
    apart = np.concatenate([[True], sorted_words[1:] != sorted_words[:-1]])
    together = np.flatnonzero(~apart).astype(np.int32)
    upper, lower = follows[together - 1], follows[together]
    group = np.zeros(n + 1, np.int32)
    for _ in range(known, length):
        np.cumsum(apart, dtype=np.int32, out=group[1:])
        split = group[upper] != group[lower]
        if not split.any():
            break
        apart[together[split]] = True
        together, upper, lower = together[~split], upper[~split], lower[~split]
    return order, np.cumsum(apart) - 1


def _earliest(data: np.ndarray, sizes: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """For each position of pieces that lie side by side: the least ``first`` of all pieces with the string that begins there, FAR where none fits."""
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    whole = np.arange(len(data)) + length <= ends[owner]
    order, group = equal_strings(data, length)
    valid = whole[order]
    order, group = order[valid], group[valid]
    heads = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    out = np.full(len(data), FAR)
    out[order] = np.repeat(np.minimum.reduceat(first[owner[order]], heads), np.diff(np.append(heads, len(order))))
    return out


def _packed(values: np.ndarray) -> bytes:
    """Values compressed with equal-ranked bytes side by side, after their count of bytes."""
    data = np.ascontiguousarray(values).reshape(-1, 1).view(np.uint8).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _unpacked(packed: bytes, kind: type) -> np.ndarray:
    data = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def repeated_passages(docs: DataFrame, length: int = 50, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Every document without the bytes that repeat an earlier one.

    A byte goes if a string of ``length`` (36 or more) bytes that covers it
    also starts in a document with a smaller ``doc_id``. Texts are UTF-8;
    strings never cross documents and are judged on the texts as given. Returns
    ``doc_id``, ``n_bytes``, ``spans`` (start and stop of the removed runs) and
    ``kept`` (the remaining bytes). A null text is empty; a null id counts as
    the largest, and rows with one id are not earlier than each other.

    Groups of documents send each distinct piece once to its shard, with the
    least id it has there, so a passage that a third of all documents share
    reaches its shard once per group. Only what an earlier document explains
    comes back.
    """
    if length < SEED + 16:
        raise ValueError(f"length must be at least {SEED + 16}")
    rows = id_and_text(docs).select(F.coalesce(F.col("doc_id").cast("long"), F.lit(FAR)).alias("doc_id"), "text")
    groups = max(1, (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // group_bytes)
    grouped = rows.withColumn("_group", F.pmod(F.xxhash64("doc_id"), F.lit(groups))).repartition(groups, "_group").groupBy("_group")

    def offer(rows: pd.DataFrame) -> pd.DataFrame:
        group = Group(rows, length, groups)
        number = rows["_group"].iloc[0]
        # Sorted values are close together, so their differences take fewer bytes.
        out = [(shard, number, _packed(np.diff(group.offered[where].astype(np.uint32), prepend=np.uint32(0)))) for shard, where in group.by_shard().items()]
        return pd.DataFrame(out, columns=["shard", "_group", "keys"])

    def meet(shard: pd.DataFrame) -> pd.DataFrame:
        keys = [np.cumsum(_unpacked(x, np.uint32), dtype=np.uint32) for x in shard["keys"]]
        _, which, times = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
        shared = np.split(times[which] > 1, np.cumsum([len(k) for k in keys])[:-1])
        out = [(s, g, np.packbits(bits).tobytes()) for s, g, bits in zip(shard.shard, shard["_group"], shared) if bits.any()]
        return pd.DataFrame(out, columns=["shard", "_group", "bits"])

    def send(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        group = Group(rows, length, groups)
        group.cut(answers)
        starts, stops = group.starts[group.first], group.stops[group.first] + length - 1
        first = group.ids[group.text[group.first]]
        out = []
        for shard, some in group.kinds_by_shard().items():
            texts = group.data[_within(starts[some], stops[some])]
            out.append((shard, rows["_group"].iloc[0], _packed(texts), _packed((stops - starts)[some]), _packed(first[some])))
        return pd.DataFrame(out, columns=["shard", "_group", "texts", "sizes", "first"])

    def compare(shard: pd.DataFrame) -> pd.DataFrame:
        data = np.concatenate([_unpacked(x, np.uint8) for x in shard.texts])
        sizes = [_unpacked(x, np.int64) for x in shard.sizes]
        first = np.concatenate([_unpacked(x, np.int64) for x in shard["first"]])
        sender = np.repeat(np.arange(len(shard)), [len(s) for s in sizes])
        place = np.concatenate([np.arange(len(s)) for s in sizes])
        sizes = np.concatenate(sizes)
        starts = _heads(sizes)
        hashes = _seed_hashes(data)
        model, kind = _distinct(data, hashes, starts, starts + sizes)
        earliest_piece = np.full(len(model), FAR)
        np.minimum.at(earliest_piece, kind, first)
        # Strings can only be equal in pieces that have the same seed; a distinct piece that is alone with its seed is one run.
        hashes[_within(starts + sizes - SEED + 1, starts + sizes)] = HIGHEST
        _, which, times = np.unique(np.minimum.reduceat(hashes, starts)[model], return_inverse=True, return_counts=True)
        several, alone = np.flatnonzero(times[which] > 1), np.flatnonzero(times[which] == 1)
        runs = np.stack([alone, np.zeros(len(alone), np.int64), sizes[model[alone]] - length + 1, earliest_piece[alone]], 1)
        if len(several):
            own, begin = sizes[model[several]], starts[model[several]]
            earliest = _earliest(data[_within(begin, begin + own)], own, earliest_piece[several], length)
            edge = np.concatenate([[True], earliest[1:] != earliest[:-1]])
            edge[_heads(own)] = True
            lows = np.flatnonzero(edge)
            highs = np.append(lows[1:], len(earliest))
            real = earliest[lows] < FAR
            lows, highs = lows[real], highs[real]
            of = np.searchsorted(_heads(own), lows, "right") - 1
            begin = _heads(own)[of]
            runs = np.concatenate([runs, np.stack([several[of], lows - begin, highs - begin, earliest[lows]], 1)])
        # Every sender learns the runs that a document before its own first one explains.
        runs = runs[np.argsort(runs[:, 0], kind="stable")]
        bounds = np.searchsorted(runs[:, 0], np.arange(len(model) + 1))
        owner = np.repeat(np.arange(len(kind)), np.diff(bounds)[kind])
        run = runs[_within(bounds[:-1][kind], bounds[1:][kind])]
        news = run[:, 3] < first[owner]
        owner, run = owner[news], run[news]
        table = np.concatenate([place[owner][:, None], run[:, 1:]], 1)
        ends = np.searchsorted(sender[owner], np.arange(len(shard) + 1))
        out = [(shard.shard.iloc[0], shard["_group"].iloc[n], _packed(table[a:b].ravel())) for n, (a, b) in enumerate(zip(ends[:-1], ends[1:])) if b > a]
        return pd.DataFrame(out, columns=["shard", "_group", "runs"])

    def remove(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        group = Group(rows, length, groups)
        group.cut(answers[answers.bits.notna()])
        answers = answers[answers.runs.notna()]
        first = group.ids[group.text[group.first]]
        change = np.zeros(group.offsets[-1] + 1, np.int32)

        def cover(starts: np.ndarray, stops: np.ndarray) -> None:
            np.add.at(change, starts, 1)
            np.add.at(change, stops + length - 1, -1)

        here = first[group.kind] < group.ids[group.text]
        cover(group.starts[here], group.stops[here])
        if len(answers):
            sent = group.kinds_by_shard()
            tables = [_unpacked(x, np.int64).reshape(-1, 4) for x in answers.runs]
            kind = np.concatenate([sent[s][t[:, 0]] for s, t in zip(answers.shard.tolist(), tables)])
            table = np.concatenate(tables)
            by_kind = np.argsort(group.kind, kind="stable")
            bounds = np.searchsorted(group.kind[by_kind], np.arange(len(first) + 1))
            owner = np.repeat(np.arange(len(kind)), np.diff(bounds)[kind])
            place = by_kind[_within(bounds[:-1][kind], bounds[1:][kind])]
            earlier = table[owner, 3] < group.ids[group.text[place]]
            owner, place = owner[earlier], place[earlier]
            cover(group.starts[place] + table[owner, 1], group.starts[place] + table[owner, 2])
        gone = np.cumsum(change[:-1]) > 0
        out = []
        for id_, start, stop in zip(group.ids.tolist(), group.offsets.tolist(), group.offsets[1:].tolist()):
            mask = np.concatenate([[False], gone[start:stop], [False]])
            edges = np.flatnonzero(mask[1:] != mask[:-1]).reshape(-1, 2)
            kept = group.data[start:stop]
            kept = kept[~mask[1:-1]].tobytes() if len(edges) else kept.tobytes()
            out.append((None if id_ == FAR else id_, stop - start, [{"start": a, "stop": b} for a, b in edges.tolist()], kept))
        return pd.DataFrame(out, columns=["doc_id", "n_bytes", "spans", "kept"]).astype({"doc_id": "Int64"})

    # A shard is much work though few bytes, so every exchange has as many tasks as shards.
    keys = grouped.applyInPandas(offer, "shard long, _group long, keys binary").repartition(groups, "shard")
    bits = checkpointed(keys.groupBy("shard").applyInPandas(meet, "shard long, _group long, bits binary"))
    pieces = grouped.cogroup(bits.repartition(groups, "_group").groupBy("_group")).applyInPandas(send, "shard long, _group long, texts binary, sizes binary, first binary")
    runs = pieces.repartition(groups, "shard").groupBy("shard").applyInPandas(compare, "shard long, _group long, runs binary")
    answers = bits.unionByName(runs, allowMissingColumns=True).repartition(groups, "_group").groupBy("_group")
    return grouped.cogroup(answers).applyInPandas(remove, "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary")
