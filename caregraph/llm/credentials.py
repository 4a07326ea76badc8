"""Secrets in texts: known patterns, plus strings formed like the credentials found by them.

The patterns label credentials by kind. For each kind a probabilistic automaton
is inferred from a bounded sample of them: a prefix tree of character classes
whose statistically compatible states are merged. Any other long string whose
likelihood under an automaton is as typical as a real credential's is reported
too, even where no keyword stands beside it. One without digits could be a word
as well, so its letters must also follow one another as in no word of the texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import inf, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caregraph.llm.tables import id_and_text

# A credential's characters and its least length.
VALUE, SHORTEST = "[A-Za-z0-9+/_.=-]", 6
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex")
LETTER, DIGIT = re.compile("[A-Za-z]"), re.compile("[0-9]")
# Runs of such characters are scored whole, then without the dots that end them, then between dots, then between dots and equals signs.
RUN = re.compile(f"{VALUE}{{{SHORTEST},}}")
PARTS = [re.compile(part) for part in (".+", r".*[^.]", r"[^.]+", "[^.=]+")]
# Distinct credentials of each kind that an automaton learns from, those of least hash.
SAMPLE = 2000
# Chance of keeping two states apart although they are alike.
CONFIDENCE = 0.05
# Share of letters in ordinary texts that follow no rule, and how much likelier (as a logarithm) a string without digits must be drawn at random than be a word.
UNRULY, RANDOM = 0.1, 12.0
# Words whose verdict a task remembers, and the longest of them.
REMEMBERED, LONGEST = 100_000, 40

_CLASSES = str.maketrans({c: k for k, chars in {"0": "0123456789", "a": "abcdef", "g": "ghijklmnopqrstuvwxyz", "A": "ABCDEF", "G": "GHIJKLMNOPQRSTUVWXYZ"}.items() for c in chars})


def known_spans(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, credential) of the pattern matches, leftmost and without overlap in each kind."""
    found = []
    lower = text.lower()
    if "passw" in lower or "secret" in lower or "token" in lower or "api" in lower:
        found += [(*m.span(), "assign", m[2]) for m in ASSIGNED.finditer(text) if len(m[2]) >= SHORTEST]
    if "AKIA" in text:
        found += [(*m.span(), "access", m[0]) for m in ACCESS.finditer(text)]
    found += [(*m.span(), "hex", m[0]) for m in HEX.finditer(text)]
    return found


@dataclass
class FormatAutomaton:
    """``steps[state]`` maps a character class (or "" for the end) to (log-likelihood, next state)."""

    steps: list[dict[str, tuple[float, int]]]
    least: float = 0.0
    most: float = 0.0

    def likelihood(self, value: str) -> float:
        """Mean log-likelihood of a character of ``value``."""
        state, total = 0, 0.0
        for kind in value.translate(_CLASSES):
            step = self.steps[state].get(kind)
            if step is None:
                return -99.0
            total += step[0]
            state = step[1]
        return total / len(value)

    def typical(self, value: str) -> bool:
        return self.least <= self.likelihood(value) <= self.most

    def typical_starts(self, value: str) -> list[int]:
        """Where typical strings that reach the end of ``value`` begin: at its start or after any "=".

        One pass from the end gives the likelihoods from every state, and so those of all these strings.
        """
        if "=" not in value:
            return [0] if self.typical(value) else []
        kinds, totals, starts = value.translate(_CLASSES), [0.0] * len(self.steps), []
        for at in range(len(value) - 1, -1, -1):
            found = [steps.get(kinds[at]) for steps in self.steps]
            totals = [step[0] + totals[step[1]] if step else -inf for step in found]
            if max(totals) == -inf:
                break
            if (at == 0 or value[at - 1] == "=") and self.least <= totals[0] / (len(value) - at) <= self.most:
                starts.append(at)
        return starts


@dataclass
class Formats:
    """An automaton for each kind of credential, and for pairs of lower-case letters how much likelier (as a logarithm) chance puts them together than texts do."""

    automata: dict[str, FormatAutomaton]
    pairs: dict[str, float]

    def random_letters(self, value: str) -> bool:
        """Whether ``value`` is no word: each pair of letters counts once, so a repeated letter proves nothing."""
        value = value.lower()
        return sum(self.pairs.get(pair, 0.0) for pair in set(map("".join, zip(value, value[1:])))) > RANDOM


def letter_pairs(texts: list[str]) -> np.ndarray:
    """How often each of 27 x 27 pairs occurs in ``texts``: the letters a to z in either case, and anything else."""
    letters = (np.frombuffer("\n".join(texts).encode(), np.uint8) | 32) - np.uint8(97)
    letters = np.minimum(letters, 26).astype(np.uint16)
    return np.bincount(letters[:-1] * np.uint16(27) + letters[1:], minlength=27 * 27)


def infer_automaton(values: list[str], confidence: float = CONFIDENCE) -> FormatAutomaton:
    """Merges the states of the values' prefix tree whose futures do not differ by more than chance allows.

    States are settled from the root outwards, the most visited first: each is
    merged into the first settled state that it is compatible with, or else is
    settled itself. The range of likelihoods that counts as typical leaves out
    one value in a hundred at either end.
    """
    children: list[dict[str, int]] = [{}]
    visits, ends = [0], [0]
    for value in values:
        node = 0
        visits[0] += 1
        for kind in value.translate(_CLASSES):
            if kind not in children[node]:
                children[node][kind] = len(children)
                children.append({})
                visits.append(0)
                ends.append(0)
            node = children[node][kind]
            visits[node] += 1
        ends[node] += 1
    bound = sqrt(0.5 * log(2 / confidence))

    def differ(a: int, n: int, b: int, m: int) -> bool:
        return abs(a / n - b / m) > bound * (1 / sqrt(n) + 1 / sqrt(m))

    def compatible(a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = visits[a], visits[b]
            if differ(ends[a], n, ends[b], m):
                return False
            for kind in children[a].keys() | children[b].keys():
                x, y = children[a].get(kind), children[b].get(kind)
                if differ(visits[x] if x is not None else 0, n, visits[y] if y is not None else 0, m):
                    return False
                if x is not None and y is not None and x != a:
                    pairs.append((x, y))
        return True

    def fold(a: int, b: int) -> None:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            visits[a] += visits[b]
            ends[a] += ends[b]
            for kind, y in children[b].items():
                x = children[a].setdefault(kind, y)
                if x != y:
                    pairs.append((x, y))

    settled = [0]
    while True:
        open_ = {(state, kind): child for state in settled for kind, child in children[state].items() if child not in settled}
        if not open_:
            break
        (state, kind), child = max(open_.items(), key=lambda item: (visits[item[1]], item[0]))
        match = next((old for old in settled if compatible(old, child)), None)
        if match is None:
            settled.append(child)
        else:
            children[state][kind] = match
            fold(match, child)
    number = {state: n for n, state in enumerate(settled)}
    steps = []
    for state in settled:
        out = {kind: visits[child] for kind, child in children[state].items()}
        total = sum(out.values()) or 1
        # Merged states share visits, so shares are taken of what leaves this state's own transitions.
        steps.append({kind: (log(n / total), number[children[state][kind]]) for kind, n in out.items()})
    automaton = FormatAutomaton(steps)
    scores = sorted(map(automaton.likelihood, values))
    if scores:
        # Sums in another order differ in their last digits.
        automaton.least, automaton.most = scores[len(scores) // 100] - 1e-9, scores[-1 - len(scores) // 100] + 1e-9
    return automaton


def fit_formats(docs: DataFrame, sample: int = SAMPLE) -> Formats:
    """The formats of the credentials that the patterns find in ``docs``, and the letter pairs of all texts outside them."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(27 * 27, np.int64)
        for part in parts:
            texts = part.column(0).to_pylist()
            values = [(kind, value) for text in texts for _, _, kind, value in known_spans(text)]
            # The letters of assigned credentials are not those of words.
            pairs += letter_pairs(texts) - letter_pairs([value for kind, value in values if kind == "assign"])
            found = set(values)
            columns = list(zip(*found)) or [[], []]
            yield pa.RecordBatch.from_arrays([*(pa.array(list(c), pa.string()) for c in columns), pa.array([1] * len(found), pa.int64())], ["kind", "value", "n"])
        seen = [(chr(97 + k // 27) + chr(97 + k % 27), n) for k, n in enumerate(pairs.tolist()) if n > 0 and k // 27 < 26 and k % 27 < 26]
        yield pa.RecordBatch.from_arrays([pa.array(["letters"] * len(seen), pa.string()), pa.array([p for p, _ in seen], pa.string()), pa.array([n for _, n in seen], pa.int64())], ["kind", "value", "n"])

    values = id_and_text(docs).select("text").mapInArrow(batches, "kind string, value string, n long").groupBy("kind", "value").agg(F.sum("n").alias("n"))
    least = Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value")
    # All pairs of letters, 26 x 26 at most. Under a fixed limit each task passes on its first rows alone.
    chosen = values.withColumn("_n", F.row_number().over(least)).filter(F.col("_n") <= max(sample, 26 * 26)).orderBy("kind", "_n").collect()
    by_kind: dict[str, list[str]] = {}
    counts, first = {}, dict.fromkeys("abcdefghijklmnopqrstuvwxyz", 0)
    for row in chosen:
        if row.kind == "letters":
            counts[row.value] = row.n
            first[row.value[0]] += row.n
        elif row._n <= sample:
            by_kind.setdefault(row.kind, []).append(row.value)
    # After a letter that the texts do not have, any other is as likely as by chance.
    pairs = {a + b: -log((1 - UNRULY) * 26 * counts.get(a + b, 0) / n + UNRULY) for a, n in first.items() if n for b in first}
    return Formats({kind: infer_automaton(found) for kind, found in by_kind.items()}, pairs)


def find_secrets(docs: DataFrame, formats: Formats) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, stop in code points) of every whole text, by start, then kind.

    Kinds are those of the patterns, then "format" for strings outside all of
    those spans that an automaton finds typical. One that lacks digits must be
    no word either; numbers alone are no credentials. A null text has no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(formats)
    rank = {kind: n for n, kind in enumerate((*KINDS, "format"))}

    def wordless(value: str) -> bool:
        """Whether a string without digits is a credential."""
        return shared.value.random_letters(value) and any(automaton.typical(value) for automaton in shared.value.automata.values())

    def format_start(value: str, free: int) -> int | None:
        """Where the longest typical string begins that reaches the end of ``value`` and starts at ``free`` or later."""
        if len(value) < SHORTEST or free >= len(value):
            return None
        # The last letter and the last digit: a string that begins later lacks one of them.
        ends = [kind.search(value[::-1]) for kind in (LETTER, DIGIT)]
        if not all(ends):
            return 0 if free <= 0 and wordless(value) else None
        latest = min(len(value) - SHORTEST, *(len(value) - 1 - m.start() for m in ends))
        return min((at for automaton in shared.value.automata.values() for at in automaton.typical_starts(value) if free <= at <= latest), default=None)

    def spans(text: str, judge) -> list[dict]:
        found = [(start, rank[kind], end, kind) for start, end, kind, _ in known_spans(text)]
        taken = bytearray(len(text))
        for start, _, end, _ in found:
            taken[start:end] = b"\1" * (end - start)
        for run in RUN.finditer(text):
            word = run[0].strip(".")
            if not LETTER.search(word) or word.isalpha() and not (judge if len(word) <= LONGEST else wordless)(word):
                continue
            for part in PARTS if "." in run[0] or "=" in run[0] else PARTS[:1]:
                for m in part.finditer(text, *run.span()):
                    start = format_start(m[0], taken.rfind(1, *m.span()) + 1 - m.start())
                    if start is not None:
                        start += m.start()
                        found.append((start, rank["format"], m.end(), "format"))
                        taken[start : m.end()] = b"\1" * (m.end() - start)
        return [{"kind": kind, "start": start, "stop": end} for start, _, end, kind in sorted(found)]

    kind_of = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembered = lru_cache(REMEMBERED)(wordless)
        for part in parts:
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array([spans(text, remembered) for text in part.column(1).to_pylist()], kind_of)], ["doc_id", "spans"])

    rows = id_and_text(docs)
    return rows.mapInArrow(batches, f"doc_id {dict(rows.dtypes)['doc_id']}, spans array<struct<kind: string, start: int, stop: int>>")
