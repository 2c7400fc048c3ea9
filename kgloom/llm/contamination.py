"""Find passages of evaluation sets inside training documents.

Every run of ``window`` words of a benchmark item is a window; an item with
fewer words is one window as a whole. The windows' keys are broadcast as a
hash set, the documents are scanned once, and each key that is found is
verified against the window's words before it counts.

The hash set is made in blocks of bounded text size. A benchmark of any size is
searched in full: each further block is one more narrow pass in the same stage.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgloom.llm.words import ALPHANUMERIC, chunks, find_words, map_text, runs
from kgloom.session import run_dir

_HITS = "array<struct<item:string,word:int,words:int,start:int,end:int>>"
_FILTER_BITS = 20


class WindowIndex:
    """The windows of some benchmark items, looked up by key and verified by their words."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int) -> None:
        self.items: dict[bytes, set[str | None]] = defaultdict(set)
        keys: dict[int, list[np.ndarray]] = defaultdict(list)
        for item, text in items:
            for chunk in chunks(pa.array([text or ""])):
                words = find_words(chunk, ALPHANUMERIC)
                if not len(words.key):
                    continue
                length = min(window, len(words.key))
                first, key = runs(words, length)
                keys[length].append(key)
                lower = _lower(chunk.data)
                for i in first:
                    self.items[_joined(lower, words, i, length)].add(item)
        self.keys = {length: np.unique(np.concatenate(k)) for length, k in keys.items()}
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        for k in self.keys.values():
            self.filter[k >> np.uint64(64 - _FILTER_BITS)] = True

    def hits(self, words, lower: bytes) -> list[tuple[str | None, int, int]]:
        """(item, first word, number of words) of every occurrence, an item's overlapping ones joined."""
        spans: dict[str | None, list[list[int]]] = defaultdict(list)
        for length, keys in self.keys.items():
            first, key = runs(words, length)
            maybe = self.filter[key >> np.uint64(64 - _FILTER_BITS)]
            first, key = first[maybe], key[maybe]
            for i in first[np.isin(key, keys)].tolist():
                for item in self.items.get(_joined(lower, words, i, length), ()):
                    last = spans[item][-1] if spans[item] else None
                    if last and i <= last[1] and last[0] <= i and words.row[last[0]] == words.row[i]:
                        last[1] = max(last[1], i + length)
                    else:
                        spans[item].append([i, i + length])
        return [(item, a, b - a) for item, found in spans.items() for a, b in found]


def _lower(data: np.ndarray) -> bytes:
    return data.tobytes().lower()


def _joined(lower: bytes, words, first: int, length: int) -> bytes:
    return b" ".join(lower[words.start[i] : words.end[i]] for i in range(first, first + length))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    keep: list[str],
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = 13,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """``keep`` columns of every document with ``n_words`` and the ``hits`` of benchmark items in it.

    A hit has the item's id as a string, the first word and number of words,
    and the code points it spans. Words are runs of digits, ASCII letters in
    either case and non-ASCII characters. A null or empty text has no words and
    no hits; so has every document if the benchmark is empty. An item without
    an id still hits, with a null id. Repeated rows are each judged alone.
    ``block_bytes`` bounds the benchmark text behind one broadcast. No column to
    keep may have the name of a result.
    """
    sc = docs.sparkSession.sparkContext
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    block = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    out = docs.select(*keep, F.col(text).alias("_text"), F.lit(0).alias("n_words"), F.array().cast(_HITS).alias("hits"))
    for i in range(blocks):
        rows = items.where(block == i).collect()
        shared = sc.broadcast(WindowIndex([(r["item"], r["text"]) for r in rows], window))
        again = ["_text"] if i < blocks - 1 else []
        found = map_text(out, "_text", [*keep, *again, "hits"], f"n_words bigint, found {_HITS}", _Scan(shared))
        out = found.select(*keep, *again, "n_words", F.concat("hits", "found").alias("hits"))
        if again and i % 32 == 31:  # keeps the plan short for a very large benchmark
            path = run_dir(docs.sparkSession, "contamination")
            out.write.parquet(path)
            out = docs.sparkSession.read.parquet(path)
    return out


class _Scan:
    """Scans a batch of texts against one block of windows."""

    def __init__(self, index) -> None:
        self.index = index

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        index, counts, hits = self.index.value, [], []
        for chunk in chunks(texts):
            words = find_words(chunk, ALPHANUMERIC)
            counts.append(np.bincount(words.row, minlength=chunk.rows))
            base = np.concatenate(([0], np.cumsum(counts[-1])))
            found: list[list[dict]] = [[] for _ in range(chunk.rows)]
            spans = index.hits(words, _lower(chunk.data))
            if spans:
                points = np.concatenate(([0], np.cumsum((chunk.data & 0xC0) != 0x80)))
            for item, first, n in spans:
                row = int(words.row[first])
                at = points[chunk.offsets[row]]
                start, end = points[words.start[first]] - at, points[words.end[first + n - 1]] - at
                found[row].append(
                    {"item": item, "word": int(first - base[row]), "words": n, "start": int(start), "end": int(end)}
                )
            hits += found
        kind = pa.list_(pa.struct([("item", pa.string()), *((n, pa.int32()) for n in ("word", "words", "start", "end"))]))
        return [pa.array(np.concatenate(counts) if counts else [], pa.int64()), pa.array(hits, kind)]


def hit_words(hits: Column) -> Column:
    """Number of distinct words inside any hit."""
    places = F.transform(hits, lambda h: F.sequence(h["word"], h["word"] + h["words"] - 1))
    return F.size(F.array_distinct(F.flatten(places))).cast("bigint")


def hit_items(hits: Column) -> Column:
    """Ids of the items that hit, each once, in string order."""
    return F.array_sort(F.array_distinct(F.filter(F.transform(hits, lambda h: h["item"]), lambda i: i.isNotNull())))


def is_contaminated(n_words: Column, n_hit: Column, one_in: int = 20) -> Column:
    """True where at least one word in ``one_in`` lies inside a benchmark window."""
    return (n_hit > 0) & (n_hit * one_in >= n_words)

