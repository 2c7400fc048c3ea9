"""Score texts by a byte language model and by word frequencies, both learned from the corpus.

Counts are summed in packed form: a task sends each bucket of keys one row with
all its keys and counts. The most frequent words and strings of bytes, up to a
fixed number, are broadcast. Any others of a text are looked up in the buckets
that have their counts, so no vocabulary is too large and nothing is left out.
A bucket's rows are read one after another; only its counts stay in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kgloom.llm.context_tree import NEAR, Branches, Seen, Table, Trunk, log10_chance
from kgloom.llm.words import SPACED, Chunk, Words, chunks, find_words
from kgloom.session import run_dir

_END = np.uint64(0xE2D)
#: Spreads the three bytes that the strings of a branch share evenly over the buckets, and its inverse.
_SPREAD_NEAR = np.uint64(0x9E3779)
_GATHER_NEAR = np.uint64(pow(0x9E3779, -1, 1 << 24))
_LOW = np.uint64((1 << 24) - 1)
_CHUNK = 1 << 18
_COUNTS = "kind int, bucket int, keys binary, counts binary"
_NAMES = ["kind", "bucket", "keys", "counts"]
_ANSWER = ["kind", "bucket", "rows", "known", "logs", "score"]


def _byte_strings(chunk: Chunk, words: Words, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """All strings of ``depth`` + 1 bytes that end in each text, and each text's first one.

    A text is its lower-cased words with one space between and a line feed at
    the end; before it are only line feeds.
    """
    size = words.end - words.start
    in_row = np.bincount(words.row, size + 1, chunk.rows).astype(np.int64)
    length = np.maximum(in_row, 1)
    first = np.cumsum(length + depth) - length
    before = np.cumsum(size + 1) - (size + 1)
    start = first[words.row] + before - (np.cumsum(in_row) - in_row)[words.row]
    text = np.full(int(length.sum()) + depth * chunk.rows, 10, np.uint8)
    inner = np.flatnonzero(words.row[1:] == words.row[:-1])
    text[start[inner] + size[inner]] = 32
    place = np.repeat(start - words.start, size)
    source = np.arange(len(place)) + np.repeat(words.start - (np.cumsum(size) - size), size)
    text[source + place] = SPACED[chunk.data[source]] - 1
    grams = np.zeros(len(text) - depth, np.uint64)
    for j in range(depth + 1):
        grams = (grams << np.uint64(8)) | text[j : len(text) - depth + j]
    own = np.ones(len(grams), bool)
    for j in range(1, depth + 1):  # strings that end in the line feeds before a later text
        own[first[1:] - depth - j] = False
    return grams[own], np.cumsum(length) - length


def _branch_keys(grams: np.ndarray) -> np.ndarray:
    """Strings of bytes as keys whose first 24 bits, and so their bucket, depend on their branch only."""
    near = (grams >> np.uint64(8) & _LOW) * _SPREAD_NEAR & _LOW
    return near << np.uint64(40) | grams >> np.uint64(32) << np.uint64(8) | grams & np.uint64(255)


def _grams(keys: np.ndarray) -> np.ndarray:
    """The strings of bytes of ``_branch_keys``."""
    near = (keys >> np.uint64(40)) * _GATHER_NEAR & _LOW
    return (keys >> np.uint64(8)) << np.uint64(32) | near << np.uint64(8) | keys & np.uint64(255)


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> np.uint64(40)) * np.uint64(buckets) >> np.uint64(24)).astype(np.int64)


def _packed(kind: int, buckets: int, keys: np.ndarray, *values: np.ndarray) -> list[tuple]:
    """Sorted keys and their values of eight bytes, one row for each bucket."""
    cuts = np.searchsorted(_bucket(keys, buckets), np.arange(buckets + 1))
    pairs = [(b, int(i), int(j)) for b, (i, j) in enumerate(zip(cuts, cuts[1:], strict=False)) if j > i]
    return [(kind, b, keys[i:j].tobytes(), *(v[i:j].tobytes() for v in values)) for b, i, j in pairs]


def _rows(rows: list, names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def _by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple]]]:
    """The packed rows of each bucket, as they come; they must be sorted by bucket."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    return groupby(rows, itemgetter(1))


class _Sums:
    """Sums of values by key, added up as soon as there are many of them."""

    def __init__(self, *kinds: str) -> None:
        self.kinds = kinds
        self.parts = [[np.zeros(0, k)] for k in ("<u8", *kinds)]
        self.waiting, self.size = 0, 0

    def add(self, keys: np.ndarray, *values: np.ndarray) -> None:
        for part, new in zip(self.parts, (keys, *values), strict=True):
            part.append(new)
        self.waiting += len(keys)
        if self.waiting > max(1 << 20, self.size):
            self.total()

    def total(self) -> list[np.ndarray]:
        keys, inverse = np.unique(np.concatenate(self.parts[0]), return_inverse=True)
        sums = [np.bincount(inverse, np.concatenate(v), len(keys)) for v in self.parts[1:]]
        out = [keys, *(v.astype(k) for v, k in zip(sums, self.kinds, strict=True))]
        self.parts, self.waiting, self.size = [[a] for a in out], 0, len(keys)
        return out


def _count(depth: int, buckets: int):
    """Texts to packed counts of words (kind 0) and of strings of bytes (kind 1)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [_Sums("<i8"), _Sums("<i8")]
            for chunk in chunks(batch.column(0), _CHUNK):
                words = find_words(chunk, SPACED)
                sums[0].add(*np.unique(np.append(words.key, np.full(chunk.rows, _END)), return_counts=True))
                strings = _branch_keys(_byte_strings(chunk, words, depth)[0])
                sums[1].add(*np.unique(strings, return_counts=True))
            rows = [row for kind in (0, 1) for row in _packed(kind, buckets, *sums[kind].total())]
            yield _rows(rows, _NAMES, [pa.int32(), pa.int32(), pa.binary(), pa.binary()])

    return run


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each bucket and kind, of rows sorted by them."""
    kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.int64()]
    for bucket, rows in _by_bucket(batches):
        for kind, same in groupby(rows, itemgetter(0)):
            sums = _Sums("<i8")
            for _, _, keys, counts in same:
                sums.add(np.frombuffer(keys, "<u8"), np.frombuffer(counts, "<i8"))
            keys, counts = sums.total()
            row = (kind, bucket, keys.tobytes(), counts.tobytes(), len(keys), int(counts.sum()))
            yield _rows([row], [*_NAMES, "distinct", "total"], kinds)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for keys, counts in zip(batch.column(0), batch.column(1), strict=True):
            yield np.frombuffer(keys.as_py(), "<u8"), np.frombuffer(counts.as_py(), "<i8")


def _top(counts: np.ndarray, limit: int) -> np.ndarray:
    return np.sort(np.argsort(-counts, kind="stable")[:limit])


def _frequent_words(limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in _counts(batches):
            top = _top(counts, limit)
            yield pa.record_batch({"key": keys[top].view(np.int64), "value": counts[top].astype(float)})

    return run


def _above_branches(depth: int):
    """What the branches of each bucket leave to the trunk."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in _counts(batches):
            above = Branches(_grams(keys), counts, depth).above
            names = {"key": above.keys.view(np.int64), "zeros": above.zeros, "ones": above.ones, "longer": above.longer}
            yield pa.record_batch(names)

    return run


def _frequent_strings(trunk, depth: int, limit: int):
    """The most frequent strings of each bucket with the logarithms of their last bytes' probabilities."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in _counts(batches):
            grams = _grams(keys)
            top = grams[_top(counts, limit)]
            logs = log10_chance(top, Branches(grams, counts, depth), trunk.value)
            yield pa.record_batch({"key": top.view(np.int64), "value": logs})

    return run


def _table(found: DataFrame) -> Table:
    rows = found.toArrow()
    return Table(rows["key"].to_numpy().view(np.uint64), rows["value"].to_numpy())


@dataclass
class Frequent:
    """What each task needs to score most of every text: counts of words and logarithms for strings of bytes."""

    words: Table
    strings: Table


def _split(keys: np.ndarray, owner: np.ndarray, rows: int) -> list[bytes]:
    """The keys of each row, packed."""
    ends = np.cumsum(np.bincount(owner, minlength=rows))
    return [part.tobytes() for part in np.split(keys[np.argsort(owner, kind="stable")], ends[:-1])]


def _score(frequent, depth: int, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        f: Frequent = frequent.value
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            sums: list[list[np.ndarray]] = [[], [], [], [], []]
            rare: list[list[bytes]] = [[], []]
            for chunk in chunks(batch.column(batch.num_columns - 1), _CHUNK):
                words = find_words(chunk, SPACED)
                keys = np.append(words.key, np.full(chunk.rows, _END))
                owner = np.append(words.row, np.arange(chunk.rows))
                count, known = f.words.find(keys)
                grams, first = _byte_strings(chunk, words, depth)
                size = np.diff(first, append=len(grams))
                logs, seen = f.strings.find(grams)
                sums[0].append(np.bincount(owner, minlength=chunk.rows))
                sums[1].append(np.bincount(owner[known], minlength=chunk.rows))
                sums[2].append(np.bincount(owner[known], np.log10(count[known] + 0.5), chunk.rows))
                sums[3].append(size)
                sums[4].append(np.add.reduceat(logs, first))
                rare[0] += _split(keys[~known], owner[~known], chunk.rows)
                rare[1] += _split(grams[~seen], np.repeat(np.arange(chunk.rows), size)[~seen], chunk.rows)
            new = [np.concatenate(s) if s else np.zeros(0) for s in sums]
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.float64()]
            arrays = [pa.array(a.astype(k.to_pandas_dtype()), k) for a, k in zip(new, kinds, strict=True)]
            ids = pa.array(np.arange(row, row + batch.num_rows), pa.int64())
            row += batch.num_rows
            left = [pa.array(r, pa.binary()) for r in rare]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], ids, *arrays, *left], names)

    return run


def _ask(buckets: int):
    """Words (kind 2) and strings of bytes (kind 3) that were not broadcast, for the buckets with their counts.

    In place of counts come the number of the batch's first row and those of the rows that ask.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed, first = [], batch.column(0).to_numpy()[:1].tobytes()
            for kind in (2, 3):
                rare = batch.column(kind - 1).to_pylist()
                keys = np.frombuffer(b"".join(rare), "<u8")
                keys = _branch_keys(keys) if kind == 3 else keys
                rows = np.repeat(batch.column(0).to_numpy(), [len(r) // 8 for r in rare])
                order = np.argsort(keys, kind="stable")
                asked = _packed(kind, buckets, keys[order], rows[order])
                packed += [(*question, first + asking) for *question, asking in asked]
            yield _rows(packed, _NAMES, [pa.int32(), pa.int32(), pa.binary(), pa.binary()])

    return run


def _answer(trunk, depth: int):
    """For each packed question the sums over each row's words or strings, sent back to the batch that asks.

    The packed rows must be sorted by bucket and kind, so that counts come before questions.
    """
    none = np.zeros(0, "<u8"), np.zeros(0, "<i8")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _by_bucket(batches):
            counts, branches = {0: none, 1: none}, None
            for kind, _, keys, values in rows:
                keys, values = np.frombuffer(keys, "<u8"), np.frombuffer(values, "<i8")
                if kind < 2:
                    counts[kind] = keys, values
                    continue
                asked, inverse = np.unique(keys, return_inverse=True)
                known = logs = score = np.zeros(len(asked))
                if kind == 3:
                    branches = branches or Branches(_grams(counts[1][0]), counts[1][1], depth)
                    score = log10_chance(_grams(asked), branches, trunk.value)
                else:
                    _, at, found = np.intersect1d(counts[0][0], asked, assume_unique=True, return_indices=True)
                    count = np.zeros(len(asked))
                    count[found] = counts[0][1][at]
                    known, logs = np.sign(count), np.log10(count + 0.5)
                sums = _Sums("<i8", "<f8", "<f8")
                sums.add(values[1:].view(np.uint64), known[inverse], logs[inverse], score[inverse])
                answer = (kind, int(values[0]), *(a.tobytes() for a in sums.total()))
                yield _rows([answer], _ANSWER, [pa.int32(), pa.int64(), *[pa.binary()] * 4])

    return run


def _row_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All answers for the rows of one batch together."""
    for _, rows in _by_bucket(batches):
        sums = _Sums("<i8", "<f8", "<f8")
        for _, _, *packed in rows:
            sums.add(*(np.frombuffer(p, k) for p, k in zip(packed, ("<u8", "<i8", "<f8", "<f8"), strict=True)))
        row, known, logs, score = sums.total()
        names = {"row": row.view(np.int64), "more_known": known, "more_logs": logs, "more_score": score}
        yield pa.record_batch(names)


def score_texts(
    docs: DataFrame,
    training: Column,
    keep: list[str],
    text: str = "text",
    depth: int = 5,
    frequent_words: int = 1 << 18,
    frequent_strings: int = 1 << 20,
) -> DataFrame:
    """``keep`` columns of every document with its scores by models learned from the ``training`` ones.

    Tokens are words between white space, A-Z in lower case, and one end.
    ``n_known`` of the ``n_tokens`` occur in the ``train_tokens``. ``base_score`` is the
    base-10 log probability by smoothed word frequencies, ``score`` that by the
    byte model for the same tokens, written with single spaces. ``bits_per_byte`` is
    the length of its code for them.

    A null or empty text is one end token. Repeated rows are scored and counted
    each. With nothing to learn from, every bit is a coin toss. Contexts have
    ``depth`` bytes (3 to 7) at every size of the corpus. How many words and strings
    count as frequent, and are broadcast, changes the work but no score.
    """
    if not NEAR <= depth <= 7:
        raise ValueError(f"contexts have {NEAR} to 7 bytes, not {depth}")
    spark = docs.sparkSession
    folder = run_dir(spark, "text-scores")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    whole = F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text")

    def in_order(packed: DataFrame) -> DataFrame:
        return packed.repartition("bucket").sortWithinPartitions("bucket", "kind")

    counted = docs.where(training).select(whole).mapInArrow(_count(depth, buckets), _COUNTS)
    summed = in_order(counted).mapInArrow(_add_up, f"{_COUNTS}, distinct bigint, total bigint")
    summed.write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    vocabulary, tokens = counts.where("kind = 0").agg(F.sum("distinct"), F.sum("total")).first()
    vocabulary, tokens = vocabulary or 0, tokens or 0

    words = counts.where("kind = 0").select("keys", "counts")
    strings = counts.where("kind = 1").select("keys", "counts")
    above = strings.mapInArrow(_above_branches(depth), "key bigint, zeros double, ones double, longer double")
    above = above.groupBy("key").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "longer")]).toArrow()
    columns = [above[c].to_numpy() for c in ("zeros", "ones", "longer")]
    trunk = spark.sparkContext.broadcast(Trunk(Seen(above["key"].to_numpy().view(np.uint64), *columns)))

    pairs = "key bigint, value double"
    top_words = words.mapInArrow(_frequent_words(-(-frequent_words // buckets)), pairs)
    top_strings = strings.mapInArrow(_frequent_strings(trunk, depth, -(-frequent_strings // buckets)), pairs)
    shared = spark.sparkContext.broadcast(Frequent(_table(top_words), _table(top_strings)))

    narrow = docs.select(*keep, whole)
    new = "row bigint, n_tokens bigint, known bigint, logs double, n_bytes bigint, chance double, rare binary, strings binary"
    schema = T.StructType([*narrow.schema.fields[:-1], *T._parse_datatype_string(new).fields])
    narrow.mapInArrow(_score(shared, depth, schema.names), schema).write.parquet(f"{folder}/scored")
    shared.destroy()
    scored = spark.read.parquet(f"{folder}/scored")

    asked = scored.where("length(rare) + length(strings) > 0").select("row", "rare", "strings")
    both = asked.mapInArrow(_ask(buckets), _COUNTS).unionByName(counts.select(*_NAMES))
    packed = "kind int, bucket bigint, rows binary, known binary, logs binary, score binary"
    rest = in_order(in_order(both).mapInArrow(_answer(trunk, depth), packed))
    rest = rest.mapInArrow(_row_sums, "row bigint, more_known bigint, more_logs double, more_score double")
    scale = float(np.log10(tokens + 0.5 * (vocabulary + 1)))
    score = F.col("chance") + F.coalesce("more_score", F.lit(0.0))
    return scored.join(rest, "row", "left").select(
        *keep,
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - scale * F.col("n_tokens")).alias("base_score"),
        score.alias("score"),
        (-score * float(np.log2(10)) / F.col("n_bytes")).alias("bits_per_byte"),
    )
