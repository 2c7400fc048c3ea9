"""Vector columns: which rows can be used, and their entries as matrices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_complete(vector: Column) -> Column:
    """True for a vector that is set and holds only finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def in_steps(vector: Column, steps: int, shift: int = 0) -> Column:
    """Every entry as a whole number of steps of 1 / ``steps``, rounded down, plus ``shift``."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * steps) + shift)


def usual_length(df: DataFrame, vector: str) -> int:
    """The number of entries that most vectors have, the larger one if two are as common; 0 without rows."""
    counts = df.groupBy(F.size(vector).alias("length")).agg(F.count(F.lit(1)).alias("n"))
    most = counts.agg(F.max(F.struct("n", "length"))["length"]).first()[0]
    return most or 0


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def add_up(df: DataFrame, vector: str, fn: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``fn(matrix)`` over all rows, where ``fn`` gives an array whose size depends on the vectors' length only.

    Every task adds up its own rows. ``kind`` is the Spark type of the sums.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = fn(matrix(batch.column(0))).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "part"])

    parts = df.select(vector).mapInArrow(run, f"place bigint, part {kind}")
    rows = parts.groupBy("place").agg(F.sum("part").alias("total")).orderBy("place").collect()
    return np.array([r["total"] for r in rows])
