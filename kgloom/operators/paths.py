"""Shortest explanations of known pairs through a network, searched from both ends.

A path leads from ``a`` to one of its first nodes, over any number of links to one
of the last nodes of ``b``, and on to ``b``. All pairs are searched at once: in every
round the side with fewer links to follow grows by one step, for the pairs that are
still open only. Each step keeps, for each node reached, how many shortest ways
lead there and the one that sorts first, so nothing is walked twice. Ids are replaced by
numbers in their order meanwhile, as every row of a search holds a whole path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgloom.operators.network import Rounds
from kgloom.operators.records import union_all


#: Links that one task follows in a step.
_TASK_ROWS = 500_000


@dataclass(frozen=True)
class _Meeting:
    """Pairs whose shortest paths meet after so many steps from either end: ``a``, ``b``, ``node``, ``n``, ``path``."""

    ahead: int
    back: int
    found: DataFrame


class _Search:
    """The nodes first reached after each number of links, from every ``a`` and from every ``b``."""

    def __init__(self, pairs: DataFrame, first: DataFrame, links: DataFrame, last: DataFrame) -> None:
        self.keep = Rounds(pairs.sparkSession, "paths")
        # A link is numbered and kept once, and turned both ways when it is read.
        ways = [F.struct(F.col(x).alias("node"), F.col(y).alias("next")) for x, y in ("ab", "ba")]
        self.links = self.keep(links.select("a", "b")).select(F.inline(F.array(*ways)))
        self.degree = self.keep(self.links.groupBy("node").agg(F.count(F.lit(1)).alias("links")))
        self.pairs = self.keep(pairs.distinct())
        starts = first.join(self.pairs.select("a").distinct(), "a", "left_semi").distinct()
        starts = starts.select(F.col("a").alias("end"), "node", F.lit(1).cast("bigint").alias("n"), F.array("a", "node").alias("path"))
        self.last = self.keep(last.join(self.pairs.select("b").distinct(), "b", "left_semi").distinct())
        ends = self.last.groupBy(F.col("b").alias("end"), "node").agg(
            F.count(F.lit(1)).alias("n"), F.min(F.array("node", "via", "b")).alias("path")
        )
        self.ahead, self.back = [self.keep(starts)], [self.keep(ends)]
        self.meetings: list[_Meeting] = []
        self._run()

    def _run(self) -> None:
        left, grown = self.pairs, {"a": self.ahead, "b": self.back}
        work: dict[str, DataFrame] = {}
        while True:
            a, b = (side[-1].select(F.col("end").alias(name), "node", F.col("n").alias(f"n_{name}"), F.col("path").alias(f"path_{name}"))
                    for side, name in ((self.ahead, "a"), (self.back, "b")))
            path = F.concat("path_a", F.slice("path_b", 2, F.size("path_b")))
            met = left.join(a, "a").join(b, ["b", "node"])
            met = self.keep(met.select("a", "b", "node", (F.col("n_a") * F.col("n_b")).alias("n"), path.alias("path")))
            self.meetings.append(_Meeting(len(self.ahead) - 1, len(self.back) - 1, met))
            left = left.select("a", "b").join(met.select("a", "b"), ["a", "b"], "left_anti")
            work |= {name: self._work(side[-1], left.select(F.col(name).alias("end")), name) for name, side in grown.items()}
            # A pair one of whose ends reaches nothing new has no path at all.
            left = self.keep(left.join(work["a"], "a").join(work["b"], "b"))
            ends = F.array(*[F.struct(F.lit(x).alias("side"), F.col(x).alias("end"), F.col(f"links_{x}").alias("links")) for x in "ab"])
            links = dict(left.select(F.inline(ends)).distinct().groupBy("side").agg(F.sum("links")).collect())
            if not links:
                return
            side, name = (self.ahead, "a") if links["a"] <= links["b"] else (self.back, "b")
            side.append(self._step(side, left.select(F.col(name).alias("end")).distinct(), name == "a", links[name]))
            grown = {name: side}

    def _work(self, frontier: DataFrame, ends: DataFrame, name: str) -> DataFrame:
        """How many links the next step follows from each of the ends that reached something new."""
        near = frontier.select("end", "node").join(ends.distinct(), "end", "left_semi").join(self.degree, "node", "left")
        return self.keep(near.groupBy(F.col("end").alias(name)).agg(F.coalesce(F.sum("links"), F.lit(0)).alias(f"links_{name}")))

    def _step(self, side: list[DataFrame], ends: DataFrame, forward: bool, work: int) -> DataFrame:
        grown = side[-1].join(ends, "end", "left_semi").join(self.links, "node")
        path = F.concat("path", F.array("next")) if forward else F.concat(F.array("next"), "path")
        # Paths are sorted to find the first. Tasks of a bounded number of rows keep that small, also at hubs.
        tasks = max(self.keep.spark.sparkContext.defaultParallelism, -(-work // _TASK_ROWS))
        grown = grown.select("end", "next", "n", "path").repartition(tasks, "end", "next")
        reached = grown.groupBy("end", F.col("next").alias("node")).agg(F.sum("n").alias("n"), F.min(path).alias("path"))
        # Links go both ways, so a node seen before was seen in one of the last two steps.
        seen = union_all([s.select("end", "node") for s in side[-2:]])
        return self.keep(reached.join(seen, ["end", "node"], "left_anti"))


def numbered(keep: Rounds, tables: list[DataFrame]) -> tuple[DataFrame, list[DataFrame]]:
    """The ``name`` and ``number`` of every id in the tables, both in the same order, and the tables with numbers for ids."""
    tables = [keep(t) for t in tables]
    ids = keep(union_all([t.select(F.explode(F.array(*t.columns)).alias("name")) for t in tables]).distinct())
    ordered = ids.repartitionByRange("name").sortWithinPartitions("name")
    names = keep(ordered.select("name", F.monotonically_increasing_id().alias("number")))
    out = []
    for table in tables:
        columns = table.columns
        for c in columns:
            table = table.join(names.select(F.col("name").alias(c), F.col("number").alias(f"{c}_number")), c).drop(c)
        out.append(table.select(*[F.col(f"{c}_number").alias(c) for c in columns]))
    return names, out


def _named(keep: Rounds, names: DataFrame, found: DataFrame) -> DataFrame:
    """The ids for the numbers in ``a``, ``b`` and ``path``."""
    rows = keep(found.withColumn("row", F.monotonically_increasing_id()))
    steps = rows.select("row", F.posexplode("path").alias("place", "number")).join(names, "number")
    path = F.array_sort(F.collect_list(F.struct("place", "name")))["name"].alias("path")
    out = rows.drop("path").join(steps.groupBy("row").agg(path), "row", "left")
    for end in ("a", "b"):
        out = out.withColumnRenamed(end, "number").join(names.withColumnRenamed("name", end), "number").drop("number")
    return out.select(*found.columns)


def explain_pairs(pairs: DataFrame, first: DataFrame, links: DataFrame, last: DataFrame) -> DataFrame:
    """Each distinct pair with the length of its shortest paths, their number, and the one that sorts first.

    ``pairs`` has ``a`` and ``b``; ``first`` the first ``node`` after each ``a``; ``links`` undirected
    links ``a`` to ``b``; ``last`` each last ``node`` before ``b`` and the node ``via`` which it leads there. All
    are ids that are set. A pair without a path has null ``steps``, no ``paths`` and a null ``path``.
    """
    keep = Rounds(pairs.sparkSession, "path-ids")
    names, tables = numbered(keep, [pairs.select("a", "b"), first.select("a", "node"), links.select("a", "b"), last.select("node", "via", "b")])
    search = _Search(*tables)
    found = [
        m.found.groupBy("a", "b")
        .agg(F.sum("n").alias("paths"), F.min("path").alias("path"))
        .withColumn("steps", F.lit(m.ahead + m.back + 3))
        for m in search.meetings
    ]
    out = search.pairs.join(union_all(found), ["a", "b"], "left")
    out = out.select("a", "b", "steps", F.coalesce("paths", F.lit(0).cast("bigint")).alias("paths"), "path")
    return _named(keep, names, out)


def all_shortest_paths(pairs: DataFrame, first: DataFrame, links: DataFrame, last: DataFrame) -> DataFrame:
    """One row (``a``, ``b``, ``path``) for every shortest path of each pair; tables as for ``explain_pairs``."""
    keep = Rounds(pairs.sparkSession, "path-ids")
    names, tables = numbered(keep, [pairs.select("a", "b"), first.select("a", "node"), links.select("a", "b"), last.select("node", "via", "b")])
    search = _Search(*tables)
    out = []
    for m in search.meetings:
        paths = m.found.select("a", "b", "node", F.array("node").alias("path"))
        for level in reversed(search.ahead[: m.ahead]):
            paths = _extend(paths, search.links, level.select(F.col("end").alias("a"), F.col("node").alias("next")), "a", before=True)
        paths = paths.select("a", "b", F.element_at("path", -1).alias("node"), F.concat(F.array("a"), "path").alias("path"))
        for level in reversed(search.back[: m.back]):
            paths = _extend(paths, search.links, level.select(F.col("end").alias("b"), F.col("node").alias("next")), "b", before=False)
        paths = paths.join(search.last, ["b", "node"])
        out.append(paths.select("a", "b", F.concat("path", F.array("via", "b")).alias("path")))
    return _named(keep, names, union_all(out))


def _extend(paths: DataFrame, links: DataFrame, level: DataFrame, end: str, before: bool) -> DataFrame:
    path = F.concat(F.array("next"), "path") if before else F.concat("path", F.array("next"))
    longer = paths.join(links, "node").join(level, [end, "next"])
    return longer.select("a", "b", F.col("next").alias("node"), path.alias("path"))
