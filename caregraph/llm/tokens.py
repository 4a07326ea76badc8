"""Tokens of many texts at once, as checksums: straight from an Arrow column's bytes, without a Python string per word."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes of text that are taken apart together (about 60 times as much memory for a moment); a longer text stands alone.
SLICE = 1 << 20
# Of each byte: white space 0; letters, digits and all of other scripts 1; signs 2.
KIND = np.full(256, 2, np.uint8)
KIND[list(b" \t\n\r\v\f") + list(range(9)) + list(range(14, 32))] = 0
KIND[[b for b in range(256) if b >= 128 or chr(b).isalnum() or chr(b) == "_"]] = 1
FACTOR = 0x9E3779B97F4A7C15


@lru_cache(2)
def _all_powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, modulo 2**64."""
    return _all_powers(base, -(-max(n, 1) // SLICE) * SLICE)[:n]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spreads what differs in high bits over the low ones."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def joined(*hashes: np.ndarray) -> np.ndarray:
    """The checksum of a sequence, from those of its parts."""
    out = hashes[0]
    for other in hashes[1:]:
        out = mixed(out * np.uint64(FACTOR) + other)
    return out


class Tokens:
    """The tokens of some texts: runs of word characters, or of signs.

    ``hashes``: the checksum of each; ``text``: which text it is from, rising;
    ``n``: the number of texts. With ``fold`` A to Z count as a to z.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, fold: bool) -> None:
        size, self.n = len(data), len(starts)
        kind = KIND[data]
        begins = np.ones(size, bool)
        begins[1:] = kind[1:] != kind[:-1]
        begins[starts[starts < size]] = True
        at = np.flatnonzero(begins)
        self.ends = np.append(at[1:], size)[kind[at] > 0]
        self.at = at[kind[at] > 0]
        self.words = kind[self.at] == 1
        self.text = np.searchsorted(starts, self.at, "right") - 1
        value = np.arange(1, 257, dtype=np.uint64)
        if fold:
            value[65:91] = value[97:123]
        # A byte's place in the slice gives its weight; dividing by the weight of the first byte leaves that within the token.
        self._sums = np.zeros(size + 1, np.uint64)
        np.cumsum(mixed(value)[data] * _powers(FACTOR, size), out=self._sums[1:])
        self._unit = _powers(pow(FACTOR, -1, 1 << 64), size)[self.at]
        self.hashes = self._until(self.ends)

    def _until(self, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[self.at]) * self._unit)

    def beginnings(self, length: int) -> np.ndarray:
        """The checksum of each token's first ``length`` bytes, 0 for tokens that are no longer than that."""
        long = self.words & (self.ends - self.at > length)
        return np.where(long, self._until(np.minimum(self.at + length, self.ends)) ^ np.uint64(length), np.uint64(0))

    def after(self, back: int) -> np.ndarray:
        """Whether the token ``back`` places before is from the same text."""
        same = np.zeros(len(self.text), bool)
        same[back:] = self.text[back:] == self.text[:-back]
        return same


def tokens_of(column: pa.Array, fold: bool = False) -> Iterator[Tokens]:
    """The tokens of a column of texts, a slice at a time and in order; a null text has none."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + SLICE, "right")) - 1)
        yield Tokens(data[ends[first] : ends[last]], ends[first:last] - ends[first], fold)
        first = last
