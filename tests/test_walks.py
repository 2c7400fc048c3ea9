"""Random walks over links packed by block, against the solved equations."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kgloom.operators import walks


def test_walk_over_many_blocks_with_a_hub_and_an_unreached_part(spark, monkeypatch):
    monkeypatch.setattr(walks, "_BLOCK_ENDS", 100)
    rng = random.Random(5)
    names = [f"n{i:03}" for i in range(120)]
    links = {tuple(sorted(rng.sample(names, 2))) for _ in range(200)} | {("hub", n) for n in names} | {("x", "y"), ("y", "z")}
    place = {n: i for i, n in enumerate(sorted({n for link in links for n in link}))}
    step = np.zeros((len(place), len(place)))
    for a, b in links:
        step[place[a], place[b]] = step[place[b], place[a]] = 1
    step /= step.sum(axis=0)
    seeds = ["n003", "n050", "hub"]
    jump = np.zeros(len(place))
    jump[[place[s] for s in seeds]] = 0.15 / len(seeds)
    want = np.linalg.solve(np.eye(len(place)) - 0.85 * step, jump)
    start = spark.createDataFrame([(s,) for s in seeds], "node string")
    rows = walks.walk_scores(spark.createDataFrame(sorted(links), "a string, b string"), start, F.col("node") > "").collect()
    got = {r["node"]: r["score"] for r in rows}
    assert len(rows) == len(place) and got.keys() == place.keys()
    assert all(got[n] == pytest.approx(want[i], rel=1e-3, abs=1e-15) for n, i in place.items())
    assert got["x"] == got["y"] == got["z"] == 0


def test_walk_without_links_or_seeds(spark):
    none = spark.createDataFrame([], "node string")
    assert walks.walk_scores(spark.createDataFrame([], "a string, b string"), none, F.lit(True)).count() == 0
    alone = walks.walk_scores(spark.createDataFrame([("a", "b")], "a string, b string"), none, F.lit(True))
    assert sorted(map(tuple, alone.collect())) == [("a", 0.0), ("b", 0.0)]
