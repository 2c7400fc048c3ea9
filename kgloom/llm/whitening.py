"""Whiten vectors: uncorrelated components of equal variance, in double precision.

The covariance is summed in the tasks around the rounded mean. Its eigenvectors
are found in single precision and then corrected in double precision by matrix
products alone (Ogita and Aishima, 2018). Eigenvectors whose eigenvalues lie too
close for such a correction are separated by solving the small problem between
them, shifted so that single precision is enough for their differences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kgloom.llm.vectors import add_up, matrix, usual_length

_EPS = np.finfo(np.float64).eps


def refined_eigenvectors(a: np.ndarray, rounds: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and the unit eigenvectors as columns."""
    size = np.abs(a).max(initial=0.0)
    if size == 0:
        return np.zeros(len(a)), np.eye(len(a))
    x = np.linalg.eigh((a / size).astype(np.float32))[1].astype(np.float64)
    last = np.inf
    for _ in range(rounds):
        values, step, far = _correction(a, x)
        x = x + x @ step
        rotated = _separate_clusters(a, x, values, far, size)
        moved = np.abs(step).max()
        if not rotated and (moved < 4 * _EPS or moved >= last):
            break
        last = np.inf if rotated else moved
    for _ in range(2):  # restores what rounding between very close eigenvalues took from the right angles
        x = x + x @ (np.eye(len(a)) - x.T @ x) / 2
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values, kind="stable")
    x = x[:, order]
    return values[order], x * np.where(x[np.abs(x).argmax(axis=0), np.arange(len(a))] < 0, -1.0, 1.0)


def _correction(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Eigenvalues, the correction to ``x`` in terms of its own columns, and the distance from which it separates two."""
    r = np.eye(len(a)) - x.T @ x
    s = x.T @ (a @ x)
    s = (s + s.T) / 2  # unequal halves would be magnified between close eigenvalues
    values = np.diag(s) / (1 - np.diag(r))
    off = s - np.diag(values)
    far = 2 * (np.linalg.norm(off) + np.abs(values).max() * np.linalg.norm(r))
    gap = values[None, :] - values[:, None]
    apart = np.abs(gap) > far
    return values, np.where(apart, (s + values[None, :] * r) / np.where(apart, gap, 1.0), r / 2), far


def _separate_clusters(a: np.ndarray, x: np.ndarray, values: np.ndarray, far: float, size: float) -> bool:
    """Solve the small problem within each run of close eigenvalues; true if one was still coupled."""
    order = np.argsort(values)
    runs = np.split(order, np.flatnonzero(np.diff(values[order]) > far) + 1)
    rotated = False
    for run in runs:
        if len(run) == 1:
            continue
        inner = x[:, run].T @ (a @ x[:, run])
        inner = (inner + inner.T) / 2 - np.eye(len(run)) * np.trace(inner) / len(run)
        coupling = np.abs(inner - np.diag(np.diag(inner))).max()
        if coupling > 8 * len(a) * _EPS * size:
            turn = np.linalg.eigh((inner / np.abs(inner).max()).astype(np.float32))[1]
            x[:, run] = x[:, run] @ turn.astype(np.float64)
            rotated = True
    return rotated


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of a table: row count, sums by entry, and its main components."""

    rows: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    explained: np.ndarray

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """Row count times the distance from the mean: whole numbers."""
        return x * self.rows - self.sums

    def project(self, x: np.ndarray) -> np.ndarray:
        return (self.deviations(x) / self.rows) @ (self.components / np.sqrt(self.variances))


def fit_whitening(vectors: DataFrame, vector: str, components: int = 8) -> Whitening:
    """The largest components of a column of whole-number vectors (``array<bigint>``).

    Vectors must be set and complete. Those that are longer or shorter than
    most take no part. Repeated rows count each. Directions without variance are no
    components, so there may be fewer than asked for, or none: an empty table, or one whose
    vectors are all equal, has none.
    """
    length = usual_length(vectors, vector)
    vectors = vectors.where(F.size(vector) == length)
    if not length:
        return Whitening(0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    counted = add_up(vectors, vector, lambda x: np.append(x.sum(axis=0), len(x)), "bigint")
    sums, rows = counted[:-1], int(counted[-1])
    centre = (sums + rows // 2) // rows

    def scatter(x: np.ndarray) -> np.ndarray:
        y = (x - centre).astype(np.float64)
        return y.T @ y

    left = (sums - centre * rows) / rows
    covariance = add_up(vectors, vector, scatter, "double").reshape(length, length) / rows - np.outer(left, left)
    values, axes = refined_eigenvectors((covariance + covariance.T) / 2)
    kept = np.flatnonzero(values > 16 * length * _EPS * max(values[0], 0))[:components]
    return Whitening(rows, sums, values[kept], axes[:, kept], values[kept] / np.trace(covariance))


def identity_error(vectors: DataFrame, vector: str, model: Whitening) -> float:
    """The largest difference between the covariance of the whitened vectors and the identity matrix."""
    k = len(model.variances)
    if not k:
        return 0.0

    def scatter(x: np.ndarray) -> np.ndarray:
        y = model.project(x)
        return y.T @ y

    same = vectors.where(F.size(vector) == len(model.sums))
    return float(np.abs(add_up(same, vector, scatter, "double").reshape(k, k) / model.rows - np.eye(k)).max())


def whiten(vectors: DataFrame, vector: str, keep: list[str], model: Whitening) -> DataFrame:
    """``keep`` columns of each vector with its ``deviation`` and ``whitened`` components.

    ``deviation`` is the sum of squares of row count times the distance from the mean, an exact whole
    number, or null if 64 bits cannot hold it. Vectors of another length than
    the model's are left out. No column to keep may have the name of a result.
    """
    narrow = vectors.where(F.size(vector) == len(model.sums)).select(*keep, F.col(vector).alias("_vector"))
    new = T._parse_datatype_string("deviation bigint, whitened array<double>")
    schema = T.StructType([*narrow.schema.fields[:-1], *new.fields])
    k = len(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column(batch.num_columns - 1))
            away = model.deviations(x)
            fits = (away.astype(np.float64) ** 2).sum(axis=1) < 2.0**63
            whitened = pa.array(model.project(x).ravel(), pa.float64())
            ends = pa.array(np.arange(len(x) + 1) * k, pa.int32())
            squares = pa.array((away * away).sum(axis=1), mask=~fits)
            columns = [*batch.columns[:-1], squares, pa.ListArray.from_arrays(ends, whitened)]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return narrow.mapInArrow(run, schema)
