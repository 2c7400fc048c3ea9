"""Whitening, nearest vectors and ranked search against plain versions, on odd rows and on empty tables."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from llm.corpora import ODD_DOCS, lower, odd_table, prose
from pyspark.sql import functions as F

from kgloom.llm import lexical, nearest, whitening
from kgloom.llm.vectors import in_steps, is_complete

VECTORS = "vec_id bigint, embedding array<float>, place int, whitened string"


def odd_vectors(spark, n=120, d=6):
    """Made-up vectors: a third equal, some repeated rows, some unusable ones, and two of another length."""
    rng = np.random.default_rng(3)
    x = np.round(rng.normal(size=(n, d)) * [3, 2, 1, 1, 0.5, 0.1], 3)
    x[: n // 3] = x[0]
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)]
    rows += [rows[50], rows[51], (900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * d)]
    rows += [(903, [float("inf")] * d), (904, []), (905, [1.0, 2.0]), (905, [0.0] * 9)]
    return rows, spark.createDataFrame([(*r, 1, "x") for r in rows], VECTORS)


@pytest.mark.parametrize("values", [range(1, 9), [1] * 5 + [1 + 1e-9] * 5 + [3], np.linspace(1, 2, 40), [0, 0, 1e-12, 5], [2]])
def test_eigenvectors_are_right_to_double_precision(values):
    values = np.array(values, float)
    d = len(values)
    turn = np.linalg.qr(np.random.default_rng(d).normal(size=(d, d)))[0]
    a = (turn * values) @ turn.T
    a = (a + a.T) / 2
    found, x = whitening.refined_eigenvectors(a)
    assert np.abs(np.sort(found) - np.sort(values)).max() < 1e-14 * values.max() * d
    assert np.abs(x.T @ x - np.eye(d)).max() < 1e-14
    assert np.abs(a @ x - x * found).max() < 1e-14 * values.max() * d


def test_whitened_vectors_are_uncorrelated(spark):
    rows, df = odd_vectors(spark)
    steps = df.where(is_complete(F.col("embedding"))).withColumn("steps", in_steps(F.col("embedding"), 1024, 100_000))
    model = whitening.fit_whitening(steps, "steps", components=4)
    usable = [(i, v) for i, v in rows if v and len(v) == 6 and all(x is not None and math.isfinite(x) for x in v)]
    x = np.floor(np.array([v for _, v in usable], np.float32).astype(float) * 1024).astype(np.int64) + 100_000
    assert model.rows == len(x) and (model.sums == x.sum(axis=0)).all()
    got = sorted(whitening.whiten(steps, "steps", ["vec_id"], model).collect(), key=lambda r: r["vec_id"])
    away = len(x) * x - x.sum(axis=0)
    assert sorted(r["deviation"] for r in got) == sorted((away**2).sum(axis=1).tolist())
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = away / len(x) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    w = np.array([r["whitened"] for r in got])
    order = np.argsort([i for i, _ in usable], kind="stable")
    assert np.abs(np.abs(w) - np.abs(want[order])).max() < 1e-10
    assert np.abs(w.T @ w / len(w) - np.eye(4)).max() < 1e-12
    assert whitening.identity_error(steps, "steps", model) < 1e-12
    assert np.allclose(model.explained, values[::-1][:4] / values.sum())


def test_tables_without_variance_have_no_components(spark):
    _, df = odd_vectors(spark)
    steps = df.select("vec_id", in_steps(F.col("embedding"), 1).alias("steps"))
    for part, n in ((steps.limit(0), 0), (steps.where("vec_id < 30"), 30)):
        model = whitening.fit_whitening(part, "steps")
        assert (model.rows, len(model.variances)) == (n, 0)
        assert whitening.identity_error(part, "steps", model) == 0
        assert [r["whitened"] for r in whitening.whiten(part, "steps", ["vec_id"], model).collect()] == [[]] * n


def test_nearest_vectors_match_all_products(spark):
    """With cells of one and of many values, and with all queries at once or a few at a time."""
    rows, df = odd_vectors(spark)
    for steps, block_bytes in ((16, 16 << 20), (4000, 200)):
        whole = df.where(is_complete(F.col("embedding"))).select("vec_id", in_steps(F.col("embedding"), steps).alias("embedding"))
        got = nearest.nearest(whole, F.col("vec_id") % 10 == 0, 5, block_bytes=block_bytes)
        usable = {i: v for i, v in rows if v and len(v) == 6 and all(x is not None and math.isfinite(x) for x in v)}
        ids = np.array(list(usable))
        x = np.floor(np.array(list(usable.values()), np.float32).astype(float) * steps).astype(np.int64)
        want = set()
        for i in np.flatnonzero(ids % 10 == 0):
            score = x @ x[i]
            best = [j for j in np.lexsort((ids, -score)) if j != i][:5]
            want |= {(ids[i], rank, ids[j], score[j]) for rank, j in enumerate(best, 1)}
        found = [tuple(r) for r in got.collect()]
        assert set(found) == want and len(found) == len(want)


def test_nearest_of_few_or_no_rows(spark):
    rows = [(1, [1, 2]), (2, [3, -1]), (None, [5, 5])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<bigint>")
    assert [tuple(r) for r in nearest.nearest(df, F.col("vec_id") == 1).collect()] == [(1, 1, 2, 1)]
    assert nearest.nearest(df, F.lit(False)).count() == 0
    assert nearest.nearest(df.limit(0), F.lit(True)).count() == 0


def plain_search(docs, items, k):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    held = [(i, Counter(term.findall(lower(t)))) for i, t in docs if i is not None]
    n = sum(1 for _, c in held if c)
    total = sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items.items():
        ranked = []
        for doc, c in held:
            m = 25 + (75 * c.total() * n) // total
            score = 0
            for t, times in Counter(term.findall(lower(text))).items():
                if t in c:
                    score += times * lexical.term_weight(n, df[t]) * ((10**9 * c[t]) // (1000 * c[t] + 8 * m))
            ranked += [(-score, doc)] * (score > 0)
        out += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(ranked)[:k], 1)]
    return sorted(out)


def test_ranked_search_matches_plain_scores(spark):
    rows = ODD_DOCS + [(100 + i, prose(i % 90, 20 + i % 50)) for i in range(600)]
    items = {"a": prose(4, 40), "b": "two, WORDS two é", "c": "the of", "d": "nowhere§"}
    table = [*items.items(), ("a", prose(4, 40)), ("e", None), ("f", "?!")]
    docs, bench = odd_table(spark, rows).repartition(3), spark.createDataFrame(table, "item_id string, text string")
    want = plain_search(rows, items, 10)
    assert {w[0] for w in want} == {"a", "b", "c"}
    for block_bytes in (1 << 20, 100):
        got = lexical.rank_documents(docs, bench, block_bytes=block_bytes)
        assert sorted(map(tuple, got.collect())) == want
    assert lexical.rank_documents(docs.limit(0), bench).count() == 0
    assert lexical.rank_documents(docs, bench.limit(0)).count() == 0
