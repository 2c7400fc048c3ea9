"""Find credentials in documents: by fixed patterns, and by formats learned from what those find.

The values that the patterns find are labelled credentials. Their prefix tree is
turned into a probabilistic automaton by merging states whose continuations are
statistically compatible (the ALERGIA method), and so is the prefix tree of
ordinary strings. Every other candidate string is then scored by how much likelier
the credentials' automaton makes its format.

Only the automata are learned from samples, whose size is a parameter. Every
document is scanned whole.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Callable, Iterable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgloom.llm.words import map_text
from kgloom.session import run_dir

#: Kinds of span, in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "format"]

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_KEYWORDS = ["passw", "secret", "token", "api"]
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{12,}")
_SPANS = "array<struct<kind:string,start:int,end:int>>"


def pattern_spans(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, value) of every credential that the fixed patterns find."""
    found = []
    lower = text.lower()
    if any(k in lower for k in _KEYWORDS):
        found += [("assign", m.start(), m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [("access", m.start(), m.end(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    return found + [("hex", m.start(), m.end(), m[0]) for m in _HEX.finditer(text)]


def other_candidates(text: str, known: list[tuple[str, int, int, str]]) -> Iterable[re.Match]:
    """Strings without white space that could be credentials and touch no known span."""
    spans = sorted((start, end) for _, start, end, _ in known)
    starts = [start for start, _ in spans]
    reached = list(accumulate((end for _, end in spans), max))
    for m in _CANDIDATE.finditer(text):
        before = bisect_left(starts, m.end())  # the spans that start before the candidate ends
        if not before or reached[before - 1] <= m.start():
            yield m


def _symbols() -> dict[int, str]:
    """Kinds of character: digit, hex letter, other small letter, capital; punctuation is itself."""
    kinds = {c: "0" for c in "0123456789"} | {c: "a" for c in "abcdef"}
    kinds |= {chr(c): "g" for c in range(ord("g"), ord("z") + 1)} | {chr(c): "A" for c in range(65, 91)}
    return str.maketrans(kinds)


_FORMAT = _symbols()
_ALPHABET = 10


class FormatAutomaton:
    """A probabilistic automaton over kinds of character, inferred from example strings."""

    def __init__(self, examples: Iterable[str], alpha: float = 0.01) -> None:
        self.ends, self.counts, self.arcs = [0], [0], [{}]
        for text in examples:
            state = 0
            self.counts[0] += 1
            for symbol in text.translate(_FORMAT):
                after = self.arcs[state].get(symbol)
                if after is None:
                    after = self.arcs[state][symbol] = len(self.ends)
                    self.ends.append(0)
                    self.counts.append(0)
                    self.arcs.append({})
                self.counts[after] += 1
                state = after
            self.ends[state] += 1
        # How often an arc was taken; a state may have several arcs into it once states merge.
        self.taken = [{s: self.counts[t] for s, t in arcs.items()} for arcs in self.arcs]
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        self._merge_compatible()

    def _merge_compatible(self) -> None:
        kept = {0: None}  # in the order in which states were kept
        while True:
            fringe = [(s, a, t) for s in kept for a, t in self.arcs[s].items() if t not in kept]
            if not fringe:
                return
            state, symbol, new = max(fringe, key=lambda x: (self.counts[x[2]], -x[2]))
            match = next((k for k in kept if self._compatible(k, new)), None)
            if match is None:
                kept[new] = None
            else:
                self.arcs[state][symbol] = match
                self._fold(match, new)

    def _differ(self, f1: int, n1: int, f2: int, n2: int) -> bool:
        return n1 > 0 and n2 > 0 and abs(f1 / n1 - f2 / n2) > self.bound * (1 / math.sqrt(n1) + 1 / math.sqrt(n2))

    def _compatible(self, a: int, b: int) -> bool:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n1, n2 = self.counts[a], self.counts[b]
            if self._differ(self.ends[a], n1, self.ends[b], n2):
                return False
            for symbol in self.arcs[a].keys() | self.arcs[b].keys():
                if self._differ(self.taken[a].get(symbol, 0), n1, self.taken[b].get(symbol, 0), n2):
                    return False
                if symbol in self.arcs[a] and symbol in self.arcs[b]:
                    todo.append((self.arcs[a][symbol], self.arcs[b][symbol]))
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add a subtree's counts to the state it merges with."""
        todo = [(into, state)]
        while todo:
            into, state = todo.pop()
            self.counts[into] += self.counts[state]
            self.ends[into] += self.ends[state]
            for symbol, after in self.arcs[state].items():
                self.taken[into][symbol] = self.taken[into].get(symbol, 0) + self.taken[state][symbol]
                if symbol in self.arcs[into]:
                    todo.append((self.arcs[into][symbol], after))
                else:
                    self.arcs[into][symbol] = after

    def log_likelihood(self, text: str) -> float:
        """Natural logarithm of the probability of the text's format."""
        state: int | None = 0
        total = 0.0
        for symbol in text.translate(_FORMAT):
            if state is None:
                total -= math.log(_ALPHABET + 1)
                continue
            n = self.counts[state] + 0.1 * (_ALPHABET + 1)
            total += math.log((self.taken[state].get(symbol, 0) + 0.1) / n)
            state = self.arcs[state].get(symbol)
        if state is None:
            return total - math.log(_ALPHABET + 1)
        return total + math.log((self.ends[state] + 0.1) / (self.counts[state] + 0.1 * (_ALPHABET + 1)))


class FormatScorer:
    """Tells credentials from ordinary strings by the ratio of two automata's likelihoods.

    The ``ordinary`` examples are unlabelled and may hold credentials. Those that look more like the
    credentials are left out, and the rest is learned again, so that they neither teach nor raise the threshold.
    """

    def __init__(self, credentials: list[str], ordinary: list[str], margin: float = 3.0) -> None:
        self.credentials = FormatAutomaton(credentials)
        self.ordinary = FormatAutomaton(ordinary)
        ordinary = [s for s in ordinary if self.score(s) <= 0]
        self.ordinary = FormatAutomaton(ordinary)
        scores = sorted(self.score(s) for s in ordinary)
        usual = scores[int(0.999 * (len(scores) - 1))] if scores else 0.0
        self.threshold = max(usual, 0.0) + margin
        self.trained = bool(credentials) and bool(ordinary)

    def score(self, text: str) -> float:
        return self.credentials.log_likelihood(text) - self.ordinary.log_likelihood(text)

    def is_credential(self, text: str) -> bool:
        return self.trained and self.score(text) > self.threshold


def _examples(texts: pa.Array) -> list[pa.Array]:
    out = []
    for text in texts.to_pylist():
        known = pattern_spans(text)
        rows = {(kind, value) for kind, _, _, value in known} | {("ordinary", m[0]) for m in other_candidates(text, known)}
        out.append([{"kind": kind, "value": value} for kind, value in rows])
    return [pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())])))]


def learn_formats(docs: DataFrame, text: str = "text", sample: int = 3000, longest: int = 200) -> FormatScorer:
    """Infer the formats of credentials and of ordinary strings from at most ``sample`` distinct ones of each kind.

    The sample holds the values with the smallest hashes, so it is the same on every run.
    Values of more than ``longest`` characters are not learned from, but scored like all others.
    """
    found = map_text(docs, text, [], "found array<struct<kind:string,value:string>>", _examples)
    values = found.select(F.inline("found")).where(F.length("value") <= longest).distinct()
    path = run_dir(docs.sparkSession, "secret-formats")
    values.write.parquet(path)
    values = docs.sparkSession.read.parquet(path)
    picked = [
        values.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(sample)
        for kind in ("assign", "access", "hex", "ordinary")
    ]
    rows = picked[0].unionByName(picked[1]).unionByName(picked[2]).unionByName(picked[3]).collect()
    rows.sort()
    return FormatScorer(
        [r["value"] for r in rows if r["kind"] != "ordinary"], [r["value"] for r in rows if r["kind"] == "ordinary"]
    )


def _scan(scorer) -> Callable[[pa.Array], list[pa.Array]]:
    def run(texts: pa.Array) -> list[pa.Array]:
        out = []
        formats = scorer.value
        for text in texts.to_pylist():
            known = pattern_spans(text)
            spans = [(start, KINDS.index(kind), end) for kind, start, end, _ in known]
            spans += [(m.start(), 3, m.end()) for m in other_candidates(text, known) if formats.is_credential(m[0])]
            out.append([{"kind": KINDS[k], "start": start, "end": end} for start, k, end in sorted(spans)])
        return [pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))]

    return run


def find_secrets(docs: DataFrame, keep: list[str], text: str = "text", formats: FormatScorer | None = None) -> DataFrame:
    """``keep`` columns of every document with its ``secrets``: (kind, start, end) in code points, in order.

    Spans of the fixed patterns may overlap spans of another kind. Spans of kind
    ``format`` come from the learned formats and touch no others. A null or empty text has none.
    Without ``formats``, they are learned from the documents themselves. Repeated rows are scanned each.
    """
    formats = formats or learn_formats(docs, text)
    shared = docs.sparkSession.sparkContext.broadcast(formats)
    return map_text(docs, text, keep, f"secrets {_SPANS}", _scan(shared))
