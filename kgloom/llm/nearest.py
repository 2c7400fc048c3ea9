"""Exact nearest vectors by inner product, found through a small approximation of every vector.

Each entry of a vector falls into one of 256 cells, one byte instead of a whole
number. A scan of the cells bounds every inner product from below and above.
Exact vectors are then read in the order of their bounds, first as many as are
asked for, then only those whose bound still beats what was found. No vector
that could belong to a result is left out.

Equal vectors are searched once, with their smallest ids, so a vector that very many
rows share costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kgloom.llm.vectors import matrix, usual_length
from kgloom.session import run_dir

_PRODUCTS = 1 << 22
_HELD = 1 << 21


@dataclass(frozen=True)
class Cells:
    """The cells of each entry: their start and their width."""

    least: np.ndarray
    width: np.ndarray

    def of(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.least) // self.width).astype(np.uint8)


def _ranges(vectors: DataFrame) -> Cells:
    """Cells that cover all entries, from the smallest and the largest entry at each place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column(0))
                columns = [np.arange(x.shape[1]), x.min(axis=0), x.max(axis=0)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["place", "low", "high"])

    ends = vectors.select("vector").mapInArrow(run, "place bigint, low bigint, high bigint")
    rows = ends.groupBy("place").agg(F.min("low").alias("low"), F.max("high").alias("high")).orderBy("place").collect()
    least, most = (np.array([r[c] for r in rows], np.int64) for c in ("low", "high"))
    return Cells(least, (most - least) // 256 + 1)


def _approximate(vectors: DataFrame, cells: Cells) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cell = pa.array([c.tobytes() for c in cells.of(matrix(batch.column(1)))], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0), cell], ["item", "cells"])

    return vectors.select("item", "vector").mapInArrow(run, "item bigint, cells binary")


class _Scan:
    """Bounds the products of one block of queries with all cells, and keeps what may be among the best ``k``."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, cells: Cells, k: int) -> None:
        self.ids, self.k = ids, k
        self.weights = queries * cells.width
        self.start = queries @ cells.least
        # A cell's own entries lie up to width - 1 above its start.
        self.below = np.minimum(queries, 0) @ (cells.width - 1)
        self.above = np.maximum(queries, 0) @ (cells.width - 1)
        exact_in_single = np.abs(self.weights).sum(axis=1).max(initial=0) * 255 < 1 << 24
        self.kind = np.float32 if exact_in_single else np.float64

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.full((len(self.ids), self.k), -np.inf)
        weights = self.weights.astype(self.kind)
        held: list[tuple[np.ndarray, ...]] = []
        count = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                items = part.column(0).to_numpy()
                cells = np.frombuffer(b"".join(part.column(1).to_pylist()), np.uint8).reshape(len(items), -1)
                cells = cells.astype(self.kind).T
                step = max(1, _PRODUCTS // len(items))
                for q in range(0, len(self.ids), step):
                    held.append(self._best(weights[q : q + step] @ cells, best[q : q + step], q, items))
                    count += len(held[-1][0])
            if count > _HELD:
                held = [self._still_possible(held, best)]
                count = len(held[0][0])
                if count > _HELD // 2:
                    yield self._rows(held[0])
                    held, count = [], 0
        if held:
            yield self._rows(self._still_possible(held, best))

    def _best(self, sums: np.ndarray, best: np.ndarray, first: int, items: np.ndarray) -> tuple[np.ndarray, ...]:
        """Raise the best lower bounds in place; return query, item and sum of what reaches them."""
        k = min(self.k, sums.shape[1])
        top = np.partition(sums, sums.shape[1] - k, axis=1)[:, -k:]
        both = np.concatenate((best, top), axis=1)
        best[:] = np.partition(both, both.shape[1] - self.k, axis=1)[:, -self.k :]
        slack = (self.above - self.below)[first : first + len(best)]
        query, item = np.nonzero(sums >= (best.min(axis=1) - slack)[:, None])
        return query + first, items[item], sums[query, item].astype(np.float64)

    def _still_possible(self, held: list[tuple[np.ndarray, ...]], best: np.ndarray) -> tuple[np.ndarray, ...]:
        query, item, sums = (np.concatenate(x) for x in zip(*held, strict=True))
        keep = sums >= (best.min(axis=1) - (self.above - self.below))[query]
        return query[keep], item[keep], sums[keep]

    def _rows(self, found: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        query, item, sums = found
        low = sums.astype(np.int64) + self.start[query]
        columns = [self.ids[query], item, low + self.below[query], low + self.above[query]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "item", "lower", "upper"])


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    vector_id: str = "vec_id",
    vector: str = "embedding",
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """The ``k`` rows with the largest inner products for each query row: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Vectors are whole numbers (``array<bigint>``), set and complete. All rows are
    candidates but those with the query's own id. Equal scores rank by ascending id. Repeated rows count once.
    Rows without an id, or with a vector longer or shorter than most, take no part. An id that
    stands on several vectors may appear in a result once for each.

    ``block_bytes`` bounds the queries that are held at once, in the driver and in each task; more queries
    are further passes over the cells. Products must stay below 2 ** 53.
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "nearest")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    length = usual_length(vectors.where(F.col(vector_id).isNotNull()), vector)
    rows = vectors.select(F.col(vector_id).cast("bigint").alias("id"), F.col(vector).alias("vector"), is_query.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & (F.size("vector") == length))
    # A query leaves itself out, so one more row than asked for is looked for throughout.
    wanted = k + 1
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    first = rows.select("vector", "id").distinct().withColumn("place", place).where(F.col("place") <= wanted)
    items = first.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    items = kept(items.select(F.col("ids")[0].alias("item"), "vector", "ids"), "items")
    asking = rows.where("asks").select("id", "vector").distinct()
    queries = asking.groupBy("vector").agg(F.min("id").alias("query"))
    blocks = -(-queries.count() * max(length, 1) * 8 // block_bytes) or 1
    block = F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int")
    queries = kept(queries.withColumn("block", block), "queries")
    cells = _ranges(items)
    approximate = kept(_approximate(items, cells), "cells")
    bounds = "query bigint, item bigint, lower bigint, upper bigint"
    spark.createDataFrame([], bounds).write.parquet(f"{folder}/bounds")
    for b in range(blocks):
        held = queries.where(F.col("block") == b).select("query", "vector").toArrow()
        if not held.num_rows:
            continue
        ids, x = held.column(0).to_numpy(), matrix(held.column(1).combine_chunks())
        scan = spark.sparkContext.broadcast(_Scan(ids, x, cells, wanted))
        found = approximate.mapInArrow(_scanner(scan), bounds)
        found.write.mode("append").parquet(f"{folder}/bounds")
        scan.destroy()
    found = spark.read.schema(bounds).parquet(f"{folder}/bounds")
    scores = _read_exact(found, items, queries, wanted, kept)
    return _ranked(scores, queries, asking, wanted, k, kept)


def _scanner(scan):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from scan.value(batches)

    return run


def _read_exact(found: DataFrame, items: DataFrame, queries: DataFrame, wanted: int, kept) -> DataFrame:
    """Exact scores of every item that may be among a query's best: ``query``, ``score`` and the item's ``ids``."""

    def exact(pairs: DataFrame) -> DataFrame:
        both = pairs.select("query", "item").join(items, "item")
        both = both.join(queries.select("query", F.col("vector").alias("asked")), "query")
        product = F.aggregate(F.zip_with("vector", "asked", lambda a, b: a * b), F.lit(0).cast("bigint"), lambda s, x: s + x)
        return both.select("query", product.alias("score"), "ids")

    by_bound = Window.partitionBy("query").orderBy(F.col("upper").desc(), "item")
    near = found.withColumn("place", F.row_number().over(by_bound)).where(F.col("place") <= wanted)
    near = kept(near.select("query", "item"), "near")
    read = kept(exact(near), "near-scores")
    # With fewer items than asked for, nothing is left to read.
    worst = read.groupBy("query").agg(F.min("score").alias("worst"))
    rest = found.join(worst, "query").where(F.col("upper") >= F.col("worst")).join(near, ["query", "item"], "left_anti")
    return read.unionByName(exact(rest))


def _ranked(scores: DataFrame, queries: DataFrame, asking: DataFrame, wanted: int, k: int, kept) -> DataFrame:
    """The best ``k`` of each query row, itself left out, from the best of all rows that share its vector."""
    each = scores.select("query", "score", F.explode("ids").alias("vec_id"))
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "vec_id")
    best = each.withColumn("place", F.row_number().over(order)).where(F.col("place") <= wanted)
    best = best.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("best"))
    best = kept(best.join(queries, "query").select("vector", "best"), "best")
    others = F.filter("best", lambda b: b["vec_id"] != F.col("id"))
    found = asking.join(best, "vector").select("id", F.posexplode(F.slice(others, 1, k)).alias("at", "found"))
    return found.select(F.col("id").alias("query_id"), (F.col("at") + 1).alias("rank"), "found.vec_id", "found.score")
