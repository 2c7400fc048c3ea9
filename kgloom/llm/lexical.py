"""Ranked full-text search of a query set over all documents, exact to the last place.

Every task makes a small inverted index of some thousand documents at a time, with only
the terms that a query asks for. A search mixes two ways of reading such an index:

- Short lists are read term by term and added up in accumulators.
- The accumulators then count as one more list. It is read together with the long
  lists, document by document: each list knows its highest score within each run of
  documents, and runs that cannot reach the best documents so far are skipped.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kgloom.llm.words import ALPHANUMERIC, chunks, find_words
from kgloom.session import run_dir

_RUN = 64
_SEGMENT_DOCS = 8192
_SEGMENT_WORDS = 1 << 21
_FILTER_BITS = 20
_SEGMENT = "docs binary, lengths binary, terms array<int>, found array<int>, places binary, times binary"


class Queries:
    """The terms of some query texts: all distinct ones, and how often each text has which."""

    def __init__(self, texts: dict[object, list[str]]) -> None:
        self.ids = list(texts)
        each = []
        for parts in texts.values():
            counts: Counter[int] = Counter()
            for chunk in chunks(pa.array(parts, pa.string())):
                counts.update(find_words(chunk, ALPHANUMERIC).key.tolist())
            each.append(counts)
        self.vocabulary = np.array(sorted(set().union(*each)), np.uint64)
        self.terms = [np.searchsorted(self.vocabulary, np.array(sorted(c), np.uint64)) for c in each]
        self.times = [np.array([c[k] for k in sorted(c)], np.int64) for c in each]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.vocabulary >> np.uint64(64 - _FILTER_BITS)] = True

    def find(self, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the keys that are terms of a query, and those terms."""
        at = np.flatnonzero(self.filter[key >> np.uint64(64 - _FILTER_BITS)])
        term = np.searchsorted(self.vocabulary, key[at])
        hit = self.vocabulary[np.minimum(term, len(self.vocabulary) - 1)] == key[at] if len(at) else at.astype(bool)
        return at[hit], term[hit]


@dataclass
class _Segment:
    """Documents on their way into one index: ids, lengths, and every occurrence of a query term."""

    ids: list[np.ndarray] = field(default_factory=list)
    lengths: list[np.ndarray] = field(default_factory=list)
    terms: list[np.ndarray] = field(default_factory=list)
    places: list[np.ndarray] = field(default_factory=list)
    docs: int = 0
    words: int = 0

    def add(self, ids: np.ndarray, lengths: np.ndarray, terms: np.ndarray, places: np.ndarray) -> None:
        self.ids.append(ids)
        self.lengths.append(lengths)
        self.terms.append(terms)
        self.places.append(places + self.docs)
        self.docs += len(ids)
        self.words += len(terms)

    def pack(self) -> pa.RecordBatch:
        both = np.concatenate(self.terms) * self.docs + np.concatenate(self.places)
        posting, times = np.unique(both, return_counts=True)
        terms, found = np.unique(posting // self.docs, return_counts=True)
        row = [
            pa.array([np.concatenate(self.ids).astype("<i8").tobytes()]),
            pa.array([np.concatenate(self.lengths).astype("<i8").tobytes()]),
            pa.array([terms.astype(np.int32)], pa.list_(pa.int32())),
            pa.array([found.astype(np.int32)], pa.list_(pa.int32())),
            pa.array([(posting % self.docs).astype("<i4").tobytes()]),
            pa.array([times.astype("<i4").tobytes()]),
        ]
        return pa.RecordBatch.from_arrays(row, ["docs", "lengths", "terms", "found", "places", "times"])


def _indexer(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, segment = shared.value, _Segment()
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for chunk in chunks(batch.column(1)):
                words = find_words(chunk, ALPHANUMERIC)
                at, term = queries.find(words.key)
                lengths = np.bincount(words.row, minlength=chunk.rows)
                segment.add(ids[chunk.first : chunk.first + chunk.rows], lengths, term, words.row[at])
                if segment.docs >= _SEGMENT_DOCS or segment.words >= _SEGMENT_WORDS:
                    yield segment.pack()
                    segment = _Segment()
        if segment.docs:
            yield segment.pack()

    return run


@dataclass(frozen=True)
class Corpus:
    """What a score needs to know of all documents: how many have terms, all their terms, and each term's weight."""

    docs: int
    terms: int
    weights: np.ndarray


def term_weight(docs: int, found: int) -> int:
    return math.floor(1000 * math.log((2 * docs + 2) / (2 * found + 1)))


def scores(corpus: Corpus, weight: np.ndarray, times: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term adds to a document of ``length`` terms that holds it ``times`` times, in whole numbers."""
    m = 25 + (75 * length * corpus.docs) // max(corpus.terms, 1)
    return weight * ((1_000_000_000 * times) // (1000 * times + 8 * m))


class _Index:
    """One segment's lists of (document, score), with the highest score in every run of documents."""

    def __init__(self, row: dict, corpus: Corpus) -> None:
        self.ids = np.frombuffer(row["docs"], "<i8")
        lengths, places = np.frombuffer(row["lengths"], "<i8"), np.frombuffer(row["places"], "<i4")
        self.terms, found = (np.array(row[c], np.int64) for c in ("terms", "found"))
        self.starts = np.concatenate(([0], np.cumsum(found)))
        self.places = places.astype(np.int64)
        times = np.frombuffer(row["times"], "<i4").astype(np.int64)
        self.scores = scores(corpus, np.repeat(corpus.weights[self.terms], found), times, lengths[places])
        self.runs = -(-len(self.ids) // _RUN)
        self.short = self.runs  # a list with fewer documents than there are runs gains nothing from skipping
        self.long = np.flatnonzero(found > self.short)
        self.highest = np.zeros((len(self.long), self.runs), np.int64)
        self.cuts = np.zeros((len(self.long), self.runs + 1), np.int64)
        for i, t in enumerate(self.long):
            a, b = self.starts[t : t + 2]
            cuts = np.searchsorted(self.places[a:b], np.arange(self.runs + 1) * _RUN)
            held = np.flatnonzero(np.diff(cuts))
            self.highest[i, held] = np.maximum.reduceat(self.scores[a:b], cuts[held])
            self.cuts[i] = cuts + a

    def search(self, terms: np.ndarray, times: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents; equal scores go to the smaller id."""
        at = np.searchsorted(self.terms, terms)
        here = at < len(self.terms)
        here[here] = self.terms[at[here]] == terms[here]
        at, times = at[here], times[here]
        row = np.searchsorted(self.long, at)
        is_long = row < len(self.long)
        is_long[is_long] = self.long[row[is_long]] == at[is_long]
        sums = np.zeros(self.runs * _RUN, np.int64)
        for t, n in zip(at[~is_long], times[~is_long], strict=True):
            a, b = self.starts[t : t + 2]
            sums[self.places[a:b]] += n * self.scores[a:b]
        long, often = row[is_long], times[is_long]
        bound = sums.reshape(-1, _RUN).max(axis=1, initial=0) + often @ self.highest[long]
        ids, best, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
        for run in np.argsort(-bound, kind="stable"):
            if bound[run] < least:
                break
            first = run * _RUN
            total = sums[first : first + _RUN]
            for i, n in zip(long, often, strict=True):
                a, b = self.cuts[i, run : run + 2]
                total[self.places[a:b] - first] += n * self.scores[a:b]
            good = np.flatnonzero(total >= least)
            ids, best = np.append(ids, self.ids[first + good]), np.append(best, total[good])
            order = np.lexsort((ids, -best))[:k]
            ids, best = ids[order], best[order]
            least = int(best[-1]) if len(best) == k else 1
        return ids, best


def _searcher(shared, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, corpus = shared.value
        for batch in batches:
            for i in range(batch.num_rows):
                index = _Index(batch.slice(i, 1).to_pylist()[0], corpus)
                found = [index.search(t, n, k) for t, n in zip(queries.terms, queries.times, strict=True)]
                query = np.repeat(np.arange(len(found)), [len(ids) for ids, _ in found])
                columns = [query, *(np.concatenate(c) for c in zip(*found, strict=True))]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])

    return run


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Terms are runs of digits, ASCII letters in either case and non-ASCII
    characters. A term's score falls with the share of documents that hold it, and grows with
    its times in the document, less so in a long one. Equal scores rank by ascending ``doc_id``.

    A null or empty text has no terms: such a document is never found, such an item finds nothing.
    Documents without an id take no part. A repeated document row is a document of its own, a
    repeated item row changes nothing, and different texts of one item are searched as one text.
    ``block_bytes`` bounds the item texts behind one broadcast; more items are further passes.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "ranked-search")
    docs = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    docs = docs.where(F.col("id").isNotNull())
    texts = items.select(F.col(item_id).alias("item_id"), F.col(item_text).cast("string").alias("text"))
    texts = texts.where(F.col("text").isNotNull()).distinct()
    blocks = -(-(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes) or 1
    result = f"item_id {items.schema[item_id].dataType.simpleString()}, rank int, doc_id bigint, score bigint"
    out = spark.createDataFrame([], result)
    for b in range(blocks):
        held: dict[object, list[str]] = {}
        for r in texts.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b).orderBy("item_id", "text").collect():
            held.setdefault(r["item_id"], []).append(r["text"])
        queries = Queries(held)
        if not len(queries.vocabulary):
            continue
        path = f"{folder}/index-{b}"
        docs.mapInArrow(_indexer(spark.sparkContext.broadcast(queries)), _SEGMENT).write.parquet(path)
        index = spark.read.schema(_SEGMENT).parquet(path)
        search = _searcher(spark.sparkContext.broadcast((queries, _corpus(index, len(queries.vocabulary)))), k)
        found = index.mapInArrow(search, "query bigint, doc_id bigint, score bigint")
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id"))
        best = found.withColumn("rank", place).where(F.col("rank") <= k)
        names = spark.createDataFrame(list(enumerate(queries.ids)), f"query bigint, {result.split(',')[0]}")
        out = out.unionByName(best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return out


def _corpus(index: DataFrame, vocabulary: int) -> Corpus:
    """Counts over all segments. As many numbers reach the driver as the queries have terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for raw in batch.column(0).to_pylist():
                lengths = np.frombuffer(raw, "<i8")
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (np.count_nonzero(lengths), lengths.sum())], ["docs", "terms"])

    sizes = index.select("lengths").mapInArrow(run, "docs bigint, terms bigint").agg(F.sum("docs"), F.sum("terms")).first()
    docs, terms = (x or 0 for x in sizes)
    found = np.zeros(vocabulary, np.int64)
    each = index.select(F.explode(F.arrays_zip("terms", "found")).alias("t"))
    for r in each.groupBy("t.terms").agg(F.sum("t.found").alias("found")).toLocalIterator():
        found[r["terms"]] = r["found"]
    return Corpus(docs, terms, np.array([term_weight(docs, n) for n in found.tolist()], np.int64))
