"""Communities of an undirected network: groups densely linked inside and sparsely to each other.

The measure is modularity: with ``m`` links in all, a community with ``l`` links inside
and ``d`` link ends adds ``l / m - (d / 2m)^2``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kgloom.operators.network import Rounds, connected_components
from kgloom.operators.settling import first_split, numbered_nodes

#: Smaller rises of modularity are rounding.
_LEAST = 1e-12


def communities(links: DataFrame, unsettled: float = 0.01) -> DataFrame:
    """``node``, ``community`` (its smallest node) and ``size`` for every node of the distinct links ``a``, ``b``.

    Starts from a good split, which many quick moves at once have made. Then nodes move to better communities until at
    most the share ``unsettled`` of them would still gain by a move of their own. Communities are
    then parted where no link holds them together, and joined as long as that gains. All of it repeats until nothing changes.

    Each of these later steps raises modularity, so the job ends. Ties are settled by node, so the order of rows never matters.
    """
    keep = Rounds(links.sparkSession, "communities")
    links = keep(links.select("a", "b"))
    names = numbered_nodes(keep, links)
    for end in ("a", "b"):
        links = links.join(names.select(F.col("node").alias(end), F.col("number").alias(f"{end}_number")), end)
    one = F.lit(1).cast("long").alias("weight")
    ways = F.array(*[F.struct(F.col(f"{a}_number").alias("a"), F.col(f"{b}_number").alias("b")) for a, b in ("ab", "ba")])
    both = keep(links.select(F.inline(ways)).select("a", "b", one))
    ends = both.count()
    alone = keep(both.groupBy(F.col("a").alias("node")).agg(F.sum("weight").alias("degree")))
    split = first_split(keep, both, alone, ends, 0.8 * unsettled)
    at = _with_totals(keep(alone.join(split, "node").select("node", "degree", _founded_by("home", 0))), keep)
    nodes, whole = at.count(), False
    while True:
        changed = False
        while True:
            moves = _moves(both, at, ends, keep, _founded_by("node", keep.count))
            if moves.count() <= unsettled * nodes:
                break
            at, changed = _moved(at, _together(moves, ends), keep), True
            keep.remove(moves)
        keep.remove(moves)
        if whole and not changed:
            named = keep(at.join(names.select(F.col("node").alias("name"), F.col("number").alias("node")), "node").select("name", "home"))
            sizes = named.groupBy("home").agg(F.min("name").alias("community"), F.count(F.lit(1)).alias("size"))
            return named.join(sizes, "home").select(F.col("name").alias("node"), "community", "size")
        whole = True
        at = _joined(both, _parted(both, at, keep), ends, keep)


def _founded_by(node: str, time: int) -> Column:
    """Name of the community that a node founds; a node founds one at a time."""
    return F.struct(F.col(node).alias("founder"), F.lit(time).alias("time")).alias("home")


def _moves(both: DataFrame, at: DataFrame, ends: int, keep: Rounds, new: Column | None = None) -> DataFrame:
    """Each node's best move (``node``, ``degree``, ``home``, ``target``, ``gain``), if it raises modularity.

    ``new`` names the community that a node can found; without it, nodes only move to others.
    """
    there = at.select(F.col("node").alias("b"), F.col("home").alias("c"), F.col("total").alias("c_total"))
    near = both.join(there, "b").groupBy(F.col("a").alias("node"), "c").agg(F.sum("weight").alias("k"), F.max("c_total").alias("c_total"))
    inside = F.col("c") == F.col("home")
    # What a node gives up is the same for all its targets.
    pull = 2.0 * F.col("k") / ends - 2.0 * F.col("degree") * F.col("c_total") / ends / ends
    best = near.join(at, "node").groupBy("node", "home", "degree", "total").agg(
        F.max(F.when(~inside, F.struct(pull.alias("pull"), F.col("c").alias("target")))).alias("best"),
        F.coalesce(F.max(F.when(inside, F.col("k"))), F.lit(0)).alias("own"),
    )
    if new is not None:
        best = best.withColumn("best", F.greatest("best", F.struct(F.lit(0.0).alias("pull"), new.alias("target"))))
    given_up = 2.0 * F.col("own") / ends - 2.0 * F.col("degree") * (F.col("total") - F.col("degree")) / ends / ends
    gain = (F.col("best.pull") - given_up).alias("gain")
    return keep(best.select("node", "degree", "home", "best.target", gain).where(F.col("gain") > _LEAST))


def _together(moves: DataFrame, ends: int) -> DataFrame:
    """Of the moves, those that raise modularity even when all are made at once.

    A community either gives or takes nodes, as its best move has it. Links between
    two movers can then only add to what both gain; what they lose is the product of their degrees, where they leave
    or enter the same community. A move is made if it outweighs that for all better moves. The best one always is.
    """
    sides = F.array(
        F.struct(F.col("home").alias("c"), F.lit(True).alias("gives")), F.struct(F.col("target").alias("c"), F.lit(False).alias("gives"))
    )
    touched = moves.select("gain", "node", F.inline(sides))
    roles = touched.groupBy("c").agg(F.max_by("gives", F.struct("gain", "node")).alias("gives"))
    fit = moves.join(roles.where("gives").select(F.col("c").alias("home")), "home", "left_semi")
    fit = fit.join(roles.where("not gives").select(F.col("c").alias("target")), "target", "left_semi")
    for side in ("home", "target"):
        better = Window.partitionBy(side).orderBy(F.desc("gain"), F.desc("node")).rowsBetween(Window.unboundedPreceding, -1)
        fit = fit.withColumn(f"{side}_moved", F.coalesce(F.sum("degree").over(better), F.lit(0)))
    loss = 2.0 * F.col("degree") * (F.col("home_moved") + F.col("target_moved")) / ends / ends
    return fit.where(F.col("gain") - loss > _LEAST).select("node", "target")


def _moved(at: DataFrame, moves: DataFrame, keep: Rounds) -> DataFrame:
    """The nodes after the moves (``node``, ``target``), with the new totals. Uses up ``at``."""
    home = F.coalesce("target", "home").alias("home")
    out = _with_totals(keep(at.join(moves, "node", "left").select("node", "degree", home)), keep)
    keep.remove(at)
    return out


def _with_totals(homes: DataFrame, keep: Rounds) -> DataFrame:
    """Add each community's sum of degrees. Uses up ``homes``, a written table, so that Spark can split a large community."""
    out = keep(homes.join(homes.groupBy("home").agg(F.sum("degree").alias("total")), "home"))
    keep.remove(homes)
    return out


def _parted(both: DataFrame, at: DataFrame, keep: Rounds) -> DataFrame:
    """Make every group that hangs together by links inside its community a community of its own. Uses up ``at``."""
    inner = both.where("a < b")
    for end in ("a", "b"):
        inner = inner.join(at.select(F.col("node").alias(end), F.col("home").alias(f"home_{end}")), end)
    groups = connected_components(inner.where("home_a = home_b").select(F.col("a").alias("src"), F.col("b").alias("dst")))
    named = at.join(groups.withColumnRenamed("protein_id", "node"), "node", "left")
    named = named.withColumn("first", F.coalesce("component", "node"))
    out = _with_totals(keep(named.select("node", "degree", _founded_by("first", keep.count))), keep)
    keep.remove(at)
    return out


def _joined(both: DataFrame, at: DataFrame, ends: int, keep: Rounds) -> DataFrame:
    """Join communities for as long as that raises modularity: the same moves, made by whole communities. Uses up ``at``."""
    while True:
        links = both
        for end in ("a", "b"):
            links = links.join(at.select(F.col("node").alias(end), F.col("home").alias(f"home_{end}")), end)
        links = links.where("home_a != home_b").groupBy(F.col("home_a").alias("a"), F.col("home_b").alias("b"))
        links = keep(links.agg(F.sum("weight").alias("weight")))
        whole = keep(at.groupBy("home").agg(F.sum("degree").alias("degree")).select(F.col("home").alias("node"), "degree", "home", F.col("degree").alias("total")))
        moves = _moves(links, whole, ends, keep)
        done = moves.isEmpty()
        if not done:
            into = _together(moves, ends).select(F.col("node").alias("home"), "target")
            joined = at.join(into, "home", "left").select("node", "degree", F.coalesce("target", "home").alias("home"))
            out = _with_totals(keep(joined), keep)
            keep.remove(at)
            at = out
        for used in (links, whole, moves):
            keep.remove(used)
        if done:
            return at
