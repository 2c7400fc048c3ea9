"""Exact Jaccard similarity join of documents on their word shingles.

The join is size aware. A small set is found by the fixed-size subsets (pairs)
of its first shingles, which two similar small sets must have in common. A large
set is found by scanning the inverted lists of its rarest shingles. The size at
which one way takes over is the one with the lowest cost over the sizes present.

1. Each distinct set gets a fingerprint, so copies are joined once.
2. Shingle keys go to the tasks that hold their inverted lists. Keys with one
   set end there; the others report their list lengths back to their sets.
3. A set with enough shingles of its own has no partner. The others keep their
   rarest shared keys, and sets that meet in one of these form candidate groups.
4. Each candidate group is compared exactly, in blocks of bounded size.

The order of shingles (rarest first, then by key) decides only how much work is
done. Any fixed order finds every pair, so no link is lost to frequent passages.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgloom.llm.words import SPACED, chunks, find_words, map_text, mix, runs
from kgloom.operators.network import connected_components
from kgloom.session import run_dir

#: Part of all shingle keys whose inverted lists are counted, above the fifth that a search can need.
_LISTED = int(0.3 * (1 << 48))
_SMALL = np.int64(0x5DEECE66D)
_SET = np.dtype([("id", "i8"), ("size", "i4"), ("listed", "i4"), ("keys", "i4")])
_PACKED = "bucket int, sets binary, keys binary, lengths binary"
_NAMES = ["bucket", "sets", "keys", "lengths"]
_BLOCK = 1000


def _distinct(keys: np.ndarray) -> np.ndarray:
    """The different keys in order. ``np.unique`` hashes them before it sorts, which takes several times as long."""
    keys = np.sort(keys)
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return keys[new]


def shingle_sets(texts: pa.Array, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each chunk of texts: its first text, the set sizes, and all sets' sorted 48-bit keys in text order.

    A text of fewer than ``length`` words has one shingle of all its words, one without words has none.
    """
    for chunk in chunks(texts, 1 << 18):
        words = find_words(chunk, SPACED)
        count = np.bincount(words.row, minlength=chunk.rows)
        first, key = runs(words, length)
        row = words.row[first]
        for n in range(1, length):
            if (count == n).any():
                start, short = runs(words, n)
                whole = count[words.row[start]] == n
                row, key = np.append(row, words.row[start[whole]]), np.append(key, short[whole])
        both = _distinct((row.astype(np.uint64) << np.uint64(48)) | (key >> np.uint64(16)))
        sizes = np.bincount((both >> np.uint64(48)).astype(np.int64), minlength=chunk.rows)
        yield chunk.first, sizes, both & np.uint64((1 << 48) - 1)


def _fingerprints(sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(keys + np.uint64(1)))))
    ends = np.cumsum(sizes)
    return mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def _prefix(size: np.ndarray, percent: int) -> np.ndarray:
    """Shingles of which a similar set must have at least one: all but the required overlap, plus one."""
    return size - -(-size * percent // 100) + 1


def _set_ids(length: int):
    def run(texts: pa.Array) -> list[pa.Array]:
        found = [(sizes, _fingerprints(sizes, keys)) for _, sizes, keys in shingle_sets(texts, length)]
        sizes, ids = (np.concatenate(x) if found else [] for x in (zip(*found, strict=True) if found else ([], [])))
        return [pa.array(sizes, pa.int64()), pa.array(ids, pa.int64())]

    return run


def size_boundary(histogram: dict[int, int], percent: int) -> int:
    """Largest set size to search by subsets: the one with the fewest keys moved in all.

    A subset key is moved once. A listed shingle is moved up to three times: to its
    list, back to its set, and to the search. Sets just below the boundary are
    searched both ways, because their partners may lie above it.
    """
    size = np.array(sorted(histogram), np.int64)
    if not len(size):
        return 0
    sets = np.array([histogram[int(n)] for n in size], float)
    p = _prefix(size, percent)
    subsets = np.concatenate(([0], np.cumsum(sets * (p + 1) * p / 2)))
    listed = np.concatenate(([0], np.cumsum(sets * size * 3 * _LISTED / (1 << 48))))
    boundaries = np.arange(2 * size[-1])
    below = np.searchsorted(size, boundaries * percent / 100, "right")
    costs = subsets[np.searchsorted(size, boundaries, "right")] + listed[-1] - listed[below]
    return int(np.argmin(costs))


def _pack(owner: np.ndarray, bucket: np.ndarray, sets: np.ndarray, keys: np.ndarray, lengths=None) -> pa.RecordBatch:
    """One row for each bucket: the sets that have keys there, and the keys in the order of the sets."""
    order = np.lexsort((owner, bucket))
    owner, bucket, keys = owner[order], bucket[order], keys[order]
    rows = []
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(bucket)], strict=True):
        if a == b:
            continue
        who, n = np.unique(owner[a:b], return_counts=True)
        part = sets[who]
        part["keys"] = n
        six = np.ascontiguousarray(keys[a:b].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6])
        size = b"" if lengths is None else lengths[order[a:b]].astype("<i4").tobytes()
        rows.append((int(bucket[a]), part.tobytes(), six.tobytes(), size))
    columns = list(zip(*rows, strict=True)) or [[]] * 4
    kinds = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], _NAMES)


def _unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sets, owner of each key, keys and list lengths of one bucket."""

    def whole(name: str) -> bytes:
        return b"".join(table.column(name).to_pylist())

    sets = np.frombuffer(whole("sets"), _SET)
    six = np.frombuffer(whole("keys"), np.uint8).reshape(-1, 6)
    keys = np.zeros((len(six), 8), np.uint8)
    keys[:, :6] = six
    return sets, np.repeat(np.arange(len(sets)), sets["keys"]), keys.view("<u8").ravel(), np.frombuffer(whole("lengths"), "<i4")


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> np.uint64(16)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)


def _search_keys(length: int, percent: int, boundary: int, buckets: int):
    """Texts to packed search keys: subset keys of small sets, listed shingles of large ones."""

    def packed(owner: list[np.ndarray], found: list[np.ndarray], sets: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.concatenate(found)
        return _pack(np.concatenate(owner), _bucket(keys, buckets), np.concatenate(sets), keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, owner, found = [], [], []
            seen: set[int] = set()
            at = 0
            for _, size, keys in shingle_sets(batch.column(0), length):
                ids = _fingerprints(size, keys)
                new = np.zeros(len(ids), bool)
                for i, x in enumerate(ids.tolist()):
                    if x not in seen:
                        seen.add(x)
                        new[i] = True
                start, p = np.cumsum(size) - size, _prefix(size, percent)
                row = np.repeat(np.arange(len(size)), size)
                listed = np.bincount(row[keys < _LISTED], minlength=len(size))
                large = new & (size > boundary * percent / 100) & (size >= 4)
                take = large[row] & (np.arange(len(row)) - start[row] < np.maximum(listed, p)[row])
                for x, low, mask in ((ids, listed, large), (ids ^ _SMALL, np.full(len(ids), -1), new)):
                    part = np.zeros(len(ids), _SET)
                    part["id"], part["size"], part["listed"] = x, size, low
                    sets.append(part)
                owner.append(row[take] + at)
                found.append(keys[take])
                for n in np.unique(size[new & (size >= 4) & (size <= boundary)]):
                    rows = np.flatnonzero(new & (size == n))
                    head = keys[start[rows][:, None] + np.arange(p[rows[0]] + 1)]
                    a, b = np.triu_indices(head.shape[1], 1)
                    owner.append(np.repeat(rows, len(a)) + at + len(ids))
                    found.append((mix(head[:, a] * np.uint64(3) + mix(head[:, b])) >> np.uint64(16)).ravel())
                at += 2 * len(ids)
                if sum(map(len, found)) > 1 << 19:
                    yield packed(owner, found, sets)
                    sets, owner, found, at = [], [], [], 0
            if found:
                yield packed(owner, found, sets)

    return run


def _shared_keys(buckets: int):
    """Inverted lists of one bucket: report keys that several sets have to the buckets of those sets."""

    def run(table: pa.Table) -> pa.Table:
        sets, owner, keys, _ = _unpack(table)
        once = np.zeros(len(sets), bool)
        once[np.unique(sets["id"], return_index=True)[1]] = True
        owner, keys = owner[once[owner]], keys[once[owner]]
        _, inverse, n = np.unique(keys, return_inverse=True, return_counts=True)
        shared = n[inverse] > 1
        owner, keys, n = owner[shared], keys[shared], n[inverse][shared]
        to = _bucket(mix(sets["id"].view(np.uint64)) >> np.uint64(16), buckets)
        return pa.Table.from_batches([_pack(owner, to[owner], sets, keys, n)])

    return run


def _rarest_keys(percent: int, buckets: int):
    """Sets of one bucket: keep the rarest shared keys, as many as a partner could hide behind."""

    def run(table: pa.Table) -> pa.Table:
        sets, owner, keys, lengths = _unpack(table)
        _, first, same = np.unique(sets["id"], return_index=True, return_inverse=True)
        sets, owner = sets[first], same[owner]
        order = np.lexsort((keys, lengths, owner))
        owner, keys = owner[order], keys[order]
        shared = np.bincount(owner, minlength=len(sets))
        place = np.arange(len(owner)) - (np.cumsum(shared) - shared)[owner]
        p = _prefix(sets["size"].astype(np.int64), percent)
        need = np.where(sets["listed"] < p, shared, p - (sets["listed"] - shared))
        take = place < need[owner]
        owner, keys = owner[take], keys[take]
        return pa.Table.from_batches([_pack(owner, _bucket(keys, buckets), sets, keys)])

    return run


def _candidates(percent: int):
    """Lists of one bucket: link the sets of each list whose sizes allow similarity, each to one of them."""

    def run(table: pa.Table) -> pa.Table:
        sets, owner, keys, _ = _unpack(table)
        ids = np.where(sets["listed"] < 0, sets["id"] ^ _SMALL, sets["id"])[owner]
        size = sets["size"][owner].astype(np.int64)
        order = np.lexsort((size, keys))
        ids, size, keys = ids[order], size[order], keys[order]
        if not len(ids):
            return pa.table({"src": pa.array([], pa.int64()), "dst": pa.array([], pa.int64())})
        starts = np.concatenate(([True], (keys[1:] != keys[:-1]) | (size[1:] * percent > size[:-1] * 100)))
        starts[1:] |= size[:-1] * 100 < size[1:] * percent
        low = np.minimum.reduceat(ids, np.flatnonzero(starts))[np.cumsum(starts) - 1]
        pairs = np.unique(np.stack((low, ids))[:, low != ids], axis=1)
        return pa.table({"src": pairs[0], "dst": pairs[1]})

    return run


def _compare(percent: int, most: int = 1 << 18):
    """Compare the sets of one block, or those of two blocks with each other, through their inverted lists.

    A set's lists are read about ``most`` entries at a time, so a long text among many near copies takes no more memory.
    """

    def run(table: pa.Table) -> pa.Table:
        ids = table.column("set_id").to_numpy()
        copies = table.column("copies").to_numpy()
        side = table.column("side").to_numpy()
        sets = [np.frombuffer(b, "<u8") for b in table.column("shingles").to_pylist()]
        size = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), size)
        _, element, length = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        members, first = owner[np.argsort(element, kind="stable")], np.cumsum(length) - length
        # A shingle that no other set has makes nothing similar.
        shared = length[element] > 1
        element = element[shared]
        at = np.concatenate(([0], np.cumsum(np.bincount(owner[shared], minlength=len(sets)))))
        step = max(most // int(length.max()), 1)
        root = list(range(len(sets)))
        links = np.zeros(len(sets), np.int64)

        def top(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        for i in range(len(sets)):
            both = np.zeros(len(sets), np.int64)
            for k in range(at[i], at[i + 1], step):
                part = element[k : min(k + step, at[i + 1])]
                n = length[part]
                entries = np.repeat(first[part] - np.cumsum(n) + n, n) + np.arange(n.sum())
                both += np.bincount(members[entries], minlength=len(sets))
            similar = 100 * both >= percent * (size + size[i] - both)
            similar &= (side != side[i]) | (side < 0)
            similar[i] = False
            near = np.flatnonzero(similar)
            links[i] = copies[near].sum()
            for j in near[near < i].tolist():
                root[top(i)] = top(j)
        heads = ids[[top(i) for i in range(len(sets))]]
        return pa.table({"src": ids, "dst": heads, "links": links})

    return run


def _packed_groups(df: DataFrame, fn, schema: str) -> DataFrame:
    return df.groupBy("bucket").applyInArrow(fn, schema)


def similar_documents(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 5, percent: int = 80, bucket_keys: int = 1 << 19
) -> DataFrame:
    """One row for each document: ``doc_id``, ``n_shingles``, ``n_links`` and ``component_id``.

    Two documents are linked when their sets of ``length``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100 (50 or more). ``n_links`` counts the
    linked documents, ``component_id`` is the smallest id reachable by links,
    the document's own included. Words are split by white space, A-Z in lower case.

    A null, empty or blank text has no shingles and no links. Repeated rows are
    linked as copies. A row without an id takes part only as a copy of a row
    that has one. Sets are told apart by 64-bit fingerprints. The intermediate
    tables are written under the session's checkpoint folder.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "similar-documents")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    ids = kept(map_text(docs, "text", ["doc_id"], "n_shingles bigint, set_id bigint", _set_ids(length)), "ids")
    sets = (
        ids.where("n_shingles > 0")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"), F.first("n_shingles").alias("size"))
    )
    total = sets.agg(F.sum("size")).first()[0] or 0
    small = sets.where("size between 4 and 1000").groupBy("size").count().collect()
    boundary = size_boundary({r["size"]: r["count"] for r in small}, percent)
    buckets = math.ceil(total * _LISTED / (1 << 48) / bucket_keys) or 1

    texts = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    keys = texts.mapInArrow(_search_keys(length, percent, boundary, buckets), _PACKED)
    shared = _packed_groups(keys, _shared_keys(buckets), _PACKED)
    rarest = _packed_groups(shared, _rarest_keys(percent, buckets), _PACKED)
    meet = kept(_packed_groups(rarest, _candidates(percent), "src bigint, dst bigint").distinct(), "meet")
    groups = connected_components(meet).toDF("set_id", "candidate", "members")

    # Small groups share a task; a large one is cut into blocks, and each two blocks meet in one.
    found = groups.join(sets, "set_id").select("doc_id", "set_id", "candidate", "members", "copies")
    texts = found.join(docs, "doc_id")
    own = map_text(
        texts, "text", ["set_id", "candidate", "members", "copies"], "own_id bigint, shingles binary", _raw_sets(length)
    ).where("own_id = set_id").drop("own_id").dropDuplicates(["set_id"])
    compared = _in_blocks(own, groups.count()).groupBy("candidate", "one", "other").applyInArrow(
        _compare(percent), "src bigint, dst bigint, links bigint"
    )
    compared = kept(compared, "compared")
    linked = connected_components(compared.where("src != dst").select("src", "dst")).toDF("set_id", "component", "_n")
    links = compared.groupBy(F.col("src").alias("set_id")).agg(F.sum("links").alias("links"))
    classes = (
        sets.join(linked.drop("_n"), "set_id", "left")
        .join(links, "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id"))
    )
    smallest = classes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    classes = classes.join(smallest, "component").select(
        "set_id", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    classes = kept(classes, "classes")
    linked_docs = ids.where("n_shingles > 0").join(classes, "set_id").select("doc_id", "n_shingles", "n_links", "component_id")
    alone = ids.where("n_shingles = 0").select("doc_id", "n_shingles", F.lit(0).alias("n_links"), F.col("doc_id").alias("component_id"))
    return linked_docs.unionByName(alone)


def _raw_sets(length: int):
    def run(texts: pa.Array) -> list[pa.Array]:
        ids, sets = [], []
        for _, sizes, keys in shingle_sets(texts, length):
            ids.append(_fingerprints(sizes, keys))
            sets += [part.tobytes() for part in np.split(keys, np.cumsum(sizes)[:-1])]
        return [pa.array(np.concatenate(ids) if ids else [], pa.int64()), pa.array(sets, pa.binary())]

    return run


def _in_blocks(sets: DataFrame, total: int) -> DataFrame:
    """Each set once for each pair of blocks that it must be compared in."""
    blocks = F.ceil(F.col("members") / _BLOCK).cast("int")
    shared = F.pmod(F.xxhash64("candidate"), F.lit(math.ceil(total / _BLOCK) or 1))
    placed = sets.withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
    others = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda b: F.struct(
            F.least(b, "own").alias("one"),
            F.greatest(b, "own").alias("other"),
            F.when(b == F.col("own"), -1).when(b > F.col("own"), 0).otherwise(1).alias("side"),
        ),
    )
    return placed.select(
        F.when(F.col("blocks") > 1, F.col("candidate")).otherwise(shared).alias("candidate"),
        "set_id",
        "copies",
        "shingles",
        F.inline(others),
    )
