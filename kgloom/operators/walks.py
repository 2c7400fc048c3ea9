"""Random walks with restarts over an undirected network.

Nodes are dealt into blocks and known by their place there. The links from one
block to another are one row of packed places, so a round moves a few bytes for
each link, and numpy adds up what the links carry.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgloom.operators.network import Rounds

#: Link ends in a block, on average.
_BLOCK_ENDS = 4_000_000

#: Links from the nodes ``places`` of a block, ordered by where they lead: ``counts`` of them to each of the nodes ``into``.
_TILES = "source int, target int, places binary, into binary, counts binary"
_SUMS = "target int, into binary, sums binary"
#: A block's nodes: their number of links, restarts by link, the last two rounds, and which are targets.
_STATE = "block int, degree binary, jump binary, y binary, before binary, wanted binary, missing double, least double, spreading boolean"


def _ints(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(value.as_py(), np.int32)


def _doubles(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(value.as_py(), np.float64)


def _tile(links: pa.Table) -> pa.Table:
    """Pack the links from one block to another."""
    place, to = (links[c].to_numpy() for c in ("place", "to_place"))
    order = np.lexsort((place, to))
    into, counts = np.unique(to, return_counts=True)
    packed = [a.astype(np.int32).tobytes() for a in (place[order], into, counts)]
    ends = {c: pa.array([links[c][0].as_py()], pa.int32()) for c in ("source", "target")}
    return pa.table(ends | {c: pa.array([v], pa.binary()) for c, v in zip(("places", "into", "counts"), packed, strict=True)})


def _state(block: int, arrays: dict[str, np.ndarray], missing: float, least: float, spreading: bool) -> pa.Table:
    packed = {c: pa.array([a.tobytes()], pa.binary()) for c, a in arrays.items()}
    judged = {"missing": [missing], "least": pa.array([least], pa.float64()), "spreading": [spreading]}
    return pa.table({"block": pa.array([block], pa.int32())} | packed | judged)


def _start(nodes: pa.Table) -> pa.Table:
    """Pack the nodes of one block before the first round."""
    nodes = nodes.sort_by("place")
    degree, jump = (nodes[c].to_numpy().astype(np.float64) for c in ("degree", "jump"))
    nothing = np.zeros(len(degree))
    wanted = nodes["wanted"].to_numpy().astype(np.int32)
    arrays = {"degree": degree, "jump": jump, "y": nothing, "before": nothing, "wanted": wanted}
    return _state(nodes["block"][0].as_py(), arrays, 0.0, float("inf"), True)


def _spread(tiles: pa.Table, state: pa.Table) -> pa.Table:
    """What the nodes of one block pass on, added up for each node that it reaches."""
    y = _doubles(state["y"][0])
    sums = []
    for places, counts in zip(tiles["places"], tiles["counts"], strict=True):
        first = np.cumsum(_ints(counts), dtype=np.int64) - _ints(counts)
        sums.append(np.add.reduceat(y[_ints(places)], first).tobytes())
    return pa.table({"target": tiles["target"], "into": tiles["into"], "sums": pa.array(sums, pa.binary())})


def _settle(damping: float, weight: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The next round of one block, from the sums that reach it."""

    def run(sums: pa.Table, state: pa.Table) -> pa.Table:
        degree, jump, y, before = (_doubles(state[c][0]) for c in ("degree", "jump", "y", "before"))
        wanted = _ints(state["wanted"][0])
        around = np.zeros(len(y))
        # The same order in every run, so that rounding is the same.
        for into, part in sorted(zip(sums["into"].to_pylist(), sums["sums"].to_pylist(), strict=True)):
            around[np.frombuffer(into, np.int32)] += np.frombuffer(part, np.float64)
        step = damping * around / degree + jump
        residual = np.abs(step - y)
        arrays = {"degree": degree, "jump": jump, "y": weight * (step - before) + before, "before": y, "wanted": wanted}
        # Judged is the round before this one, whose residual is known now.
        least = np.min(y[(wanted == 1) & (y != 0)], initial=np.inf)
        spreading = bool(np.any((y == 0) & (residual > 0)))
        return _state(state["block"][0].as_py(), arrays, float(residual.max()), float(least), spreading)

    return run


def _scores(batches):
    """``block``, ``place`` and ``score`` of every node."""
    for batch in batches:
        for block, degree, y in zip(batch["block"].to_pylist(), batch["degree"], batch["before"], strict=True):
            score = _doubles(y) * _doubles(degree)
            places = np.arange(len(score), dtype=np.int64)
            blocks = np.full(len(score), block, np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in (blocks, places, score)], ["block", "place", "score"])


def walk_scores(links: DataFrame, seeds: DataFrame, targets: Column, restart: float = 0.15, error: float = 1e-4) -> DataFrame:
    """``node`` and ``score``: the long-run share of steps that a random walk with restarts spends there.

    The walker follows a random undirected link (distinct ``a``, ``b``) of its
    node, or with probability ``restart`` jumps to a random one of the distinct
    ``seeds`` (``node``, each with a link). A node that no seed reaches scores 0. The
    scores of nodes that meet the condition ``targets`` are right to the relative ``error``.

    Scores are solved for as shares by link, ``y``: each is the mean of its
    neighbours' damped, plus its restarts. That step shrinks the largest error by
    ``1 - restart``, so the largest residual bounds what is still missing. Chebyshev
    weights on the last two rounds make do with about a quarter of the rounds.
    """
    spark = links.sparkSession
    keep = Rounds(spark, "walk")
    both = keep(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    blocks = max(spark.sparkContext.defaultParallelism, -(-both.count() // _BLOCK_ENDS))
    jump = F.when(F.col("seed"), restart / max(seeds.count(), 1) / F.col("degree")).otherwise(0.0)
    degree = both.groupBy(F.col("a").alias("node")).agg(F.count(F.lit(1)).alias("degree"))
    known = degree.join(seeds.select("node", F.lit(True).alias("seed")), "node", "left")
    known = known.select("node", "degree", jump.alias("jump"), F.coalesce(targets, F.lit(False)).cast("int").alias("wanted"))
    # The low 33 bits of these ids count the rows of a partition.
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("place")
    nodes = keep(known.repartition(blocks, "node").select("*", F.spark_partition_id().alias("block"), place))
    source = nodes.select(F.col("node").alias("a"), F.col("block").alias("source"), "place")
    target = nodes.select(F.col("node").alias("b"), F.col("block").alias("target"), F.col("place").alias("to_place"))
    # Written in between, as Spark can split a hub only in a join of tables.
    half = keep(both.join(source, "a").select("b", "source", "place"))
    placed = half.join(target, "b").select("source", "target", "place", "to_place")
    tiles = keep(placed.groupBy("source", "target").applyInArrow(_tile, _TILES))
    for used in (both, half):
        keep.remove(used)
    state = keep(nodes.select("block", "place", "degree", "jump", "wanted").groupBy("block").applyInArrow(_start, _STATE))
    damping, weight = 1 - restart, 1.0
    while True:
        sums = tiles.groupBy("source").cogroup(state.groupBy("block")).applyInArrow(_spread, _SUMS)
        last = state
        state = keep(sums.groupBy("target").cogroup(last.groupBy("block")).applyInArrow(_settle(damping, weight), _STATE))
        keep.remove(last)
        judged = state.agg(F.max("missing").alias("missing"), F.min("least").alias("least"), F.max("spreading").alias("spreading")).first()
        if not judged["spreading"] and (judged["missing"] or 0.0) / restart <= error * (judged["least"] or 0.0):
            scores = state.select("block", "degree", "before").mapInArrow(_scores, "block int, place bigint, score double")
            return scores.join(nodes.select("block", "place", "node"), ["block", "place"]).select("node", "score")
        weight = 1 / (1 - damping**2 / 2) if weight == 1.0 else 1 / (1 - damping**2 * weight / 4)
