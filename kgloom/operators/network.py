"""Network analytics over edge records: degrees, hubs, components, ancestors.

Iterative jobs (components, ancestors) cut their lineage every round by
writing the round as a parquet table under the session's shared workspace
(``spark.checkpoint.dir``) and reading it back, so a lost executor
recomputes at most one round and plans stay small.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kgloom.operators.records import union_all
from kgloom.session import hadoop_fs, run_dir


def undirected_links(edges: DataFrame) -> DataFrame:
    """Distinct unordered pairs (a < b) of edges with both ends set, self-pairs excluded."""
    e = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    return e.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()


def degrees(edges: DataFrame) -> DataFrame:
    """Per protein: distinct partners, self-pair flag and rows in which it is an end.

    Both counts are partial aggregations, so a hub that is an end of a third
    of all rows is summed in every task before the shuffle.
    """
    e = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    per_row = e.select(
        F.explode(F.array_distinct(F.array("src", "dst"))).alias("protein_id"),
        (F.col("src") == F.col("dst")).alias("_self"),
    )
    rows = per_row.groupBy("protein_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max("_self").alias("self_loop")
    )
    links = undirected_links(edges)
    partners = (
        links.select(F.explode(F.array("a", "b")).alias("protein_id"))
        .groupBy("protein_id")
        .agg(F.count(F.lit(1)).alias("degree"))
    )
    return rows.join(partners, "protein_id", "left").select(
        "protein_id",
        F.coalesce(F.col("degree"), F.lit(0)).cast("bigint").alias("degree"),
        "self_loop",
        "rows",
    )


def top_by_degree(degree: DataFrame, k: int = 20) -> DataFrame:
    """The k rows of largest degree, ties by id ascending, ranked 1..k.

    ``orderBy().limit()`` keeps k rows per partition before merging, so only
    k rows per task move.
    """
    top = degree.orderBy(F.col("degree").desc(), F.col("protein_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("degree").desc(), F.col("protein_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "protein_id", "degree")


def degree_quantiles(degree: DataFrame, quantiles=(0.5, 0.9, 0.99, 0.999, 1.0), accuracy: int = 10000) -> DataFrame:
    """Approximate degree at each quantile (exact maximum for q = 1.0).

    ``percentile_approx`` keeps a bounded sketch per partition, with rank
    error about 1/accuracy of the row count.
    """
    approx = [F.percentile_approx("degree", q, accuracy).alias(f"q{i}") for i, q in enumerate(quantiles)]
    stats = degree.agg(*approx, F.max("degree").alias("_max"))
    rows = [
        F.struct(F.lit(float(q)).alias("q"), (F.col("_max") if q >= 1.0 else F.col(f"q{i}")).cast("bigint").alias("degree_at_q"))
        for i, q in enumerate(quantiles)
    ]
    return stats.select(F.inline(F.array(*rows)))


class Rounds:
    """Materialises each round of an iterative job as a parquet table in the shared workspace.

    Reading a round back cuts its lineage, and the files stay readable when
    an executor is lost. One write job per round; a checkpoint of an
    uncached frame would compute the round twice. A round table that no
    later plan reads is removed as soon as the job moves past it; only
    tables this object wrote, under its own new folder, are ever removed.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.folder = run_dir(spark, job)
        self.count = 0
        self.paths: dict[int, str] = {}

    def __call__(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.folder}/round-{self.count}"
        df.write.mode("errorifexists").parquet(path)
        self.paths[id(out := self.spark.read.parquet(path))] = path
        return out

    def remove(self, df: DataFrame) -> None:
        """Delete the table behind ``df``, a frame this object returned and no plan still needs."""
        path = self.paths.pop(id(df), None)
        if path is not None:
            fs, jpath = hadoop_fs(self.spark, path)
            fs.delete(jpath, True)


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest member id of the component of every end, and the component size.

    Alternating large-star / small-star rounds (Kiveris et al., 2014) turn
    the graph into stars centred on each component's smallest id in
    O(log^2 n) rounds. Each round is joins and ``min`` aggregations; nothing
    gathers a neighbourhood into one place, so a hub with millions of links
    costs only its partial aggregates. Minima are written before they are joined:
    Spark can split a hot key only in a join whose sides both come straight from
    a table, and in late rounds one centre holds nearly every link. The loop
    stops as soon as the links form stars, checked by one aggregation per round.
    """
    keep = Rounds(edges.sparkSession, "components")
    e = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    vertices = e.select(F.explode(F.array_distinct(F.array("src", "dst"))).alias("v")).distinct()
    # Links run from the larger id to the smaller, as the rounds leave them.
    links = undirected_links(edges).select(F.col("b").alias("u"), F.col("a").alias("v"))
    links = keep(links)
    while not _is_star_forest(links):
        links = _small_star(_large_star(links, keep), keep)
    # After convergence each edge (u, v) has v the smallest id of u's component.
    parents = links.groupBy("u").agg(F.min("v").alias("component"))
    labelled = vertices.join(parents, vertices["v"] == parents["u"], "left").select(
        F.col("v").alias("protein_id"), F.coalesce(F.col("component"), F.col("v")).alias("component")
    )
    labelled = keep(labelled)
    sizes = keep(labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size")))
    return labelled.join(sizes, "component").select("protein_id", "component", "size")


def _is_star_forest(links: DataFrame) -> bool:
    """True when every ``u`` links to exactly one ``v`` and no ``v`` links onward.

    Links always run from the larger id to the smaller, so in such a forest
    each ``v`` is the smallest id of its component: the fixed point of the
    star rounds. One aggregation with map-side combining checks it, however
    many links a hub has.
    """
    roles = links.select(F.col("u").alias("n"), F.lit(1).alias("child"), F.lit(0).alias("parent")).unionByName(
        links.select(F.col("v").alias("n"), F.lit(0).alias("child"), F.lit(1).alias("parent"))
    )
    per_node = roles.groupBy("n").agg(F.sum("child").alias("child"), F.max("parent").alias("parent"))
    broken = per_node.where((F.col("child") > 1) | ((F.col("child") == 1) & (F.col("parent") == 1)))
    return broken.limit(1).count() == 0


def _large_star(links: DataFrame, keep: Rounds) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours. Uses up ``links``."""
    ends = F.array(F.struct(F.col("u").alias("n"), F.col("v").alias("least")), F.struct(F.col("v").alias("n"), F.col("v").alias("least")))
    least = keep(links.select(F.inline(ends)).groupBy("n").agg(F.min("least").alias("least")))
    out = keep(links.join(least, links["v"] == least["n"]).select("u", F.col("least").alias("v")).distinct())
    keep.remove(links)
    keep.remove(least)
    return out


def _small_star(links: DataFrame, keep: Rounds) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them. Uses up ``links``."""
    least = keep(links.groupBy("u").agg(F.min("v").alias("least")))
    moved = links.join(least, "u").where(F.col("v") != F.col("least")).select(F.col("v").alias("u"), F.col("least").alias("v"))
    out = keep(moved.unionByName(least.select("u", F.col("least").alias("v"))).distinct())
    keep.remove(links)
    keep.remove(least)
    return out


def ancestors(edges: DataFrame, compact_every: int = 32) -> DataFrame:
    """Every (node, ancestor) reachable by following edges src -> dst, with the fewest hops.

    Breadth-first: each round extends only the pairs found in the previous
    round and keeps those not seen before (an anti join), so cycles end the
    loop and each pair is found at its smallest depth. Each round's new pairs
    are written once; the pairs seen so far are the union of those round
    tables, folded into one table every ``compact_every`` rounds so the plan
    stays small without rewriting everything found each round.
    """
    keep = Rounds(edges.sparkSession, "ancestors")
    step = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select(
        F.col("src").alias("mid"), F.col("dst").alias("ancestor_id")
    ).distinct()
    step = keep(step)
    frontier = keep(step.select(F.col("mid").alias("disorder_id"), "ancestor_id", F.lit(1).alias("depth")))
    rounds = [frontier]
    for depth in itertools.count(2):
        seen = union_all([r.select("disorder_id", "ancestor_id") for r in rounds])
        nxt = (
            frontier.select("disorder_id", F.col("ancestor_id").alias("mid"))
            .join(step, "mid")
            .select("disorder_id", "ancestor_id")
            .distinct()
            .join(seen, ["disorder_id", "ancestor_id"], "left_anti")
            .select("disorder_id", "ancestor_id", F.lit(depth).alias("depth"))
        )
        nxt = keep(nxt)
        if nxt.limit(1).count() == 0:
            keep.remove(nxt)
            if not any(r is frontier for r in rounds):
                keep.remove(frontier)
            keep.remove(step)
            return union_all(rounds)
        if not any(r is frontier for r in rounds):
            keep.remove(frontier)
        rounds.append(nxt)
        if len(rounds) >= compact_every:
            compacted = keep(union_all(rounds))
            for r in rounds:
                if r is not nxt:
                    keep.remove(r)
            rounds = [compacted]
        frontier = nxt


def triangle_counts(links: DataFrame) -> DataFrame:
    """``node`` and ``triangles`` of every node in at least one triangle of the distinct links ``a``, ``b``.

    Each link points from its end with fewer links to the one with more. No
    node then points at more than the square root of twice the number of links, however many links it has,
    and each triangle is found once, at the node where two of its links start. Joins merge sorted sides, so no table of
    all nodes or links is gathered to be broadcast.
    """
    keep = Rounds(links.sparkSession, "triangles")
    ends = links.select(F.explode(F.array("a", "b")).alias("n"))
    degree = keep(ends.groupBy("n").agg(F.count(F.lit(1)).alias("degree")))
    ranked = links
    for end in ("a", "b"):
        rank = degree.select(F.col("n").alias(end), F.struct("degree", "n").alias(f"rank_{end}"))
        ranked = ranked.join(rank.hint("merge"), end)
    low, high = F.least("rank_a", "rank_b"), F.greatest("rank_a", "rank_b")
    pointed = keep(ranked.select(low["n"].alias("u"), high.alias("v")))
    other = pointed.select("u", F.col("v").alias("w"))
    wedges = pointed.join(other.hint("merge"), "u").where(F.col("v") < F.col("w")).select("u", F.col("v.n").alias("v"), F.col("w.n").alias("w"))
    closing = pointed.select(F.col("u").alias("v"), F.col("v.n").alias("w"))
    corners = wedges.join(closing.hint("merge"), ["v", "w"]).select(F.explode(F.array("u", "v", "w")).alias("node"))
    return corners.groupBy("node").agg(F.count(F.lit(1)).alias("triangles"))


def core_numbers(links: DataFrame) -> DataFrame:
    """``node`` and ``core``: the largest k for which the node is in a group whose members each have k links inside it.

    Starts from the number of links. In each round a node keeps the largest k for
    which k neighbours have at least k themselves (Lü et al., 2016); when no value falls any more,
    they are the core numbers. Neighbours are counted by value before anything is ordered, so a hub costs
    no more rows than there are different values. Joins merge sorted sides: broadcasts would gather all nodes anew in every round.
    """
    keep = Rounds(links.sparkSession, "cores")
    both = keep(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    core = keep(both.groupBy(F.col("a").alias("node")).agg(F.count(F.lit(1)).alias("core")))
    while True:
        # Values above a node's own count as its own: they cannot raise it.
        own = core.select(F.col("node").alias("b"), F.col("core").alias("own"))
        near = both.join(core.select(F.col("node").alias("a"), "core").hint("merge"), "a").groupBy("b", "core").agg(F.count(F.lit(1)).alias("n"))
        near = near.join(own.hint("merge"), "b").groupBy("b", "own", F.least("core", "own").alias("core")).agg(F.sum("n").alias("n"))
        above = F.sum("n").over(Window.partitionBy("b").orderBy(F.col("core").desc()))
        reached = near.withColumn("k", F.least("core", above)).groupBy(F.col("b").alias("node"), "own").agg(F.max("k").alias("core"))
        lower = keep(reached)
        keep.remove(core)
        core = lower
        if core.where("core < own").limit(1).count() == 0:
            return core.select("node", F.col("core").cast("int").alias("core"))


def hierarchy_faults(links: DataFrame) -> DataFrame:
    """Each distinct link ``src`` -> ``dst`` upwards with its ``fault``: 'loop', 'redundant' or null.

    A loop link leads to a node that leads back. A redundant one leads where a way through some
    node strictly between its ends leads as well; without all of these, every node still reaches what it did.
    """
    keep = Rounds(links.sparkSession, "hierarchy")
    links = keep(linked(links).distinct())
    reach = keep(ancestors(links).select(F.col("disorder_id").alias("low"), F.col("ancestor_id").alias("high")))
    back = reach.select(F.col("high").alias("src"), F.col("low").alias("dst"), F.lit(True).alias("back"))
    judged = links.join(back, ["src", "dst"], "left").withColumn("loop", F.col("back").isNotNull() | (F.col("src") == F.col("dst")))
    # Ways up that do not lead back down: from a node to one strictly above it.
    strict = keep(reach.join(reach.select(F.col("high").alias("low"), F.col("low").alias("high")), ["low", "high"], "left_anti"))
    between = links.join(strict.select(F.col("low").alias("src"), F.col("high").alias("third")), "src")
    between = between.join(strict.select(F.col("low").alias("third"), F.col("high").alias("dst")), ["third", "dst"])
    longer = between.select("src", "dst", F.lit(True).alias("longer")).distinct()
    fault = F.when(F.col("loop"), "loop").when(F.col("longer"), "redundant")
    return judged.join(longer, ["src", "dst"], "left").select("src", "dst", fault.alias("fault"))


def linked(edges: DataFrame) -> DataFrame:
    """``src`` and ``dst`` of the edges with both ends set."""
    return edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("src", "dst")
