"""What the graph says about disorders: their protein modules, pathways and candidate drugs."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kgloom.operators import network
from kgloom.operators.walks import walk_scores
from kgloom.plans.inputs import GraphInputs, linked_ends
from kgloom.presets.biomedical import SCHEMA


def _pairs(g: GraphInputs, edge: str, src: str, dst: str) -> DataFrame:
    """The distinct ends of an edge class, under the names given."""
    return linked_ends(g.edges(edge)).select(F.col("src").alias(src), F.col("dst").alias(dst)).distinct()


def disorder_proteins(g: GraphInputs) -> DataFrame:
    """Distinct (disorder_id, protein): the proteins encoded by a gene associated with the disorder."""
    genes = _pairs(g, "gene_associated_with_disorder", "gene", "disorder_id")
    return genes.join(_pairs(g, "protein_encoded_by", "protein", "gene"), "gene").select("disorder_id", "protein").distinct()


def disorder_modules(spark: SparkSession, folder: str) -> DataFrame:
    """For each disorder its proteins, the interactions among them, and the size of their largest connected group.

    The groups of all disorders are found together: a node of that network is a
    protein within a disorder, so only links between a disorder's own proteins count.
    """
    g = GraphInputs(spark, folder, SCHEMA)
    own = disorder_proteins(g)
    links = network.undirected_links(g.edges("protein_interacts_with_protein"))
    first = links.join(own.withColumnRenamed("protein", "a"), "a")
    inner = first.join(own.withColumnRenamed("protein", "b"), ["disorder_id", "b"], "left_semi")
    # No id holds the null character, so it parts the disorder from the protein.
    node = {end: F.concat("disorder_id", F.lit("\0"), end) for end in ("a", "b")}
    groups = network.connected_components(inner.select(node["a"].alias("src"), node["b"].alias("dst")))
    disorder = F.substring_index("component", "\0", 1).alias("disorder_id")
    largest = groups.groupBy(disorder).agg(F.max("size").alias("size"))
    return (
        own.groupBy("disorder_id").agg(F.count(F.lit(1)).alias("proteins"))
        .join(inner.groupBy("disorder_id").agg(F.count(F.lit(1)).alias("links")), "disorder_id", "left")
        .join(largest, "disorder_id", "left")
        .select(
            "disorder_id",
            "proteins",
            F.coalesce("links", F.lit(0)).cast("bigint").alias("links"),
            F.coalesce("size", F.lit(1)).cast("bigint").alias("module_size"),
        )
    )


def overlap_chance(population: int, marked: int, drawn: int, shared: int) -> float:
    """Probability that ``drawn`` of a population, without replacement, include at least ``shared`` of its ``marked``."""

    def log_choose(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    least = max(shared, drawn + marked - population, 0)
    log_term = log_choose(marked, least) + log_choose(population - marked, drawn - least) - log_choose(population, drawn)
    total = math.exp(log_term)
    # Each term follows from the last by a falling ratio; once the terms shrink, negligible ones end the sum.
    for start in range(least, min(marked, drawn), 4096):
        i = np.arange(start, min(start + 4096, marked, drawn), dtype=float)
        ratio = (marked - i) * (drawn - i) / ((i + 1) * (population - marked - drawn + i + 1))
        log_terms = log_term + np.cumsum(np.log(ratio))
        total += float(np.exp(log_terms).sum())
        log_term = float(log_terms[-1])
        if ratio[-1] < 0.5 and math.exp(log_term) <= 1e-17 * total:
            break
    return min(total, 1.0)


@F.pandas_udf(T.DoubleType())
def _overlap_chances(population: pd.Series, marked: pd.Series, drawn: pd.Series, shared: pd.Series) -> pd.Series:
    rows = zip(population.tolist(), marked.tolist(), drawn.tolist(), shared.tolist(), strict=True)
    return pd.Series([overlap_chance(*r) for r in rows], dtype=float)


def pathway_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Pathways that share proteins with a disorder: how likely chance alone shares as many, and that corrected per disorder.

    Proteins in no pathway are left out. The chance is the upper tail of the hypergeometric
    distribution, worked out once for each combination of sizes. ``q_value`` bounds the
    false discoveries among a disorder's pathways (Benjamini-Hochberg).
    """
    g = GraphInputs(spark, folder, SCHEMA)
    members = _pairs(g, "protein_in_pathway", "protein", "pathway_id")
    background = members.select("protein").distinct()
    own = disorder_proteins(g).join(background, "protein", "left_semi")
    one = F.count(F.lit(1))
    found = (
        own.join(members, "protein").groupBy("disorder_id", "pathway_id").agg(one.alias("shared"))
        .join(own.groupBy("disorder_id").agg(one.alias("disorder_proteins")), "disorder_id")
        .join(members.groupBy("pathway_id").agg(one.alias("pathway_proteins")), "pathway_id")
    )
    sizes = ["pathway_proteins", "disorder_proteins", "shared"]
    chance = _overlap_chances(F.lit(background.count()), *sizes).alias("p_value")
    scored = found.join(found.select(*sizes).distinct().select(*sizes, chance), sizes)
    disorder = Window.partitionBy("disorder_id")
    by_p = disorder.orderBy("p_value")
    rank = F.count(F.lit(1)).over(by_p.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = scored.withColumn("bound", F.col("p_value") * F.count(F.lit(1)).over(disorder) / rank)
    q = F.min("bound").over(by_p.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    return ranked.select("disorder_id", "pathway_id", "shared", "disorder_proteins", "pathway_proteins", "p_value", q.alias("q_value"))


def repurposing_candidates(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """For each disorder the ``k`` drugs that target the products of most of its genes, without those already (contra)indicated."""
    g = GraphInputs(spark, folder, SCHEMA)
    targets = _pairs(g, "drug_has_target", "drug_id", "protein")
    drug_genes = targets.join(_pairs(g, "protein_encoded_by", "protein", "gene"), "protein").select("drug_id", "gene").distinct()
    genes = _pairs(g, "gene_associated_with_disorder", "gene", "disorder_id")
    support = drug_genes.join(genes, "gene").groupBy("disorder_id", "drug_id").agg(F.count(F.lit(1)).alias("genes"))
    known = [_pairs(g, c, "drug_id", "disorder_id") for c in ("drug_has_indication", "drug_has_contraindication")]
    new = support.join(known[0].unionByName(known[1]), ["disorder_id", "drug_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("disorder_id").orderBy(F.desc("genes"), "drug_id"))
    return new.withColumn("rank", rank).where(F.col("rank") <= k).select("disorder_id", "rank", "drug_id", "genes")


def drug_network_rank(spark: SparkSession, folder: str, disorder: str | None = None) -> DataFrame:
    """All drugs, scored by how often a random walk from the disorder's proteins over interactions and targets is at them.

    Without a disorder given, that with the most proteins in the network is taken.
    """
    g = GraphInputs(spark, folder, SCHEMA)
    # A leading letter keeps drugs and proteins apart.
    drug, protein = F.concat(F.lit("d"), "src"), F.concat(F.lit("p"), "dst")
    targets = linked_ends(g.edges("drug_has_target")).select(drug.alias("a"), protein.alias("b")).distinct()
    between = network.undirected_links(g.edges("protein_interacts_with_protein"))
    keep = network.Rounds(spark, "drug-network")
    links = keep(targets.unionByName(between.select(*[F.concat(F.lit("p"), c).alias(c) for c in ("a", "b")])))
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    seeds = keep(disorder_proteins(g).select("disorder_id", F.concat(F.lit("p"), "protein").alias("node")).join(nodes, "node", "left_semi"))
    if disorder is None:
        most = seeds.groupBy("disorder_id").count().orderBy(F.desc("count"), "disorder_id").first()
        disorder = most["disorder_id"] if most else ""
    is_drug = F.col("node").startswith("d")
    scores = walk_scores(links, seeds.where(F.col("disorder_id") == disorder).select("node"), is_drug)
    return scores.where(is_drug).select(F.substring("node", 2, 1 << 30).alias("drug_id"), "score")


def expand_module(links: DataFrame, seeds: DataFrame, add: int = 100) -> DataFrame:
    """Add proteins to the ``seeds`` (``node``) one by one, each time the one whose links to the module chance explains least.

    Returns ``round``, ``protein_id``, ``links`` (into the module at that time) and ``p_value`` of up to ``add`` proteins. ``links``
    are distinct pairs ``a``, ``b``. Chances within a billionth of each other tie; the smallest id then wins.

    Each round counts the links to the latest additions on top of a written table, which
    takes them in after ten rounds, and works out one chance for each combination of sizes.
    """
    keep = network.Rounds(links.sparkSession, "module")
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = keep(both.repartitionByRange("a").sortWithinPartitions("a"))  # so that a few proteins' links are found without reading all
    seeds = seeds.select(F.col("node").alias("b"), F.lit(True).alias("seed")).distinct()
    known = both.join(seeds, "b", "left").groupBy(F.col("a").alias("node")).agg(
        F.count(F.lit(1)).alias("degree"), F.count("seed").alias("links")
    )
    known = keep(known.join(seeds.withColumnRenamed("b", "node"), "node", "left"))
    size = known.agg(F.count(F.lit(1)).alias("all"), F.count("seed").alias("module")).first()
    outside = known.where("seed is null").select("node", "degree", "links")
    added, recent = [], []
    while len(added) < add:
        new = both.where(F.col("a").isin(recent)).groupBy(F.col("b").alias("node")).agg(F.count(F.lit(1)).alias("new"))
        total = (F.col("links") + F.coalesce("new", F.lit(0))).alias("links")
        outside_now = outside.where(~F.col("node").isin(recent)).join(new, "node", "left").select("node", "degree", total)
        kinds = outside_now.where("links > 0").groupBy("degree", "links").agg(F.min("node").alias("node"))
        chance = _overlap_chances(F.lit(size["all"]), F.lit(size["module"] + len(added)), "degree", "links")
        best = _least(kinds.withColumn("p_value", chance))
        if best is None:
            break
        if len(recent) == 10:
            outside, recent = keep(outside_now), []
        recent.append(best["node"])
        added.append((len(added) + 1, best["node"], best["links"], best["p_value"]))
    return links.sparkSession.createDataFrame(added, "round int, protein_id string, links bigint, p_value double")


def _least(scored: DataFrame) -> Row | None:
    """The row of smallest ``p_value``; of those within a billionth of it, the one with the smallest ``node``."""
    count = 100
    while True:
        rows = scored.orderBy("p_value").limit(count).collect()
        tied = [r for r in rows if r["p_value"] <= rows[0]["p_value"] * (1 + 1e-9)]
        if len(tied) < count:
            return min(tied, key=lambda r: r["node"], default=None)
        count *= 10


def module_expansion(spark: SparkSession, folder: str, disorder: str | None = None, add: int = 100) -> DataFrame:
    """The proteins most significantly linked to those of a disorder, by default the one with the most proteins, in the order added."""
    g = GraphInputs(spark, folder, SCHEMA)
    own = disorder_proteins(g)
    if disorder is None:
        most = own.groupBy("disorder_id").count().orderBy(F.desc("count"), "disorder_id").first()
        disorder = most["disorder_id"] if most else ""
    seeds = own.where(F.col("disorder_id") == disorder).select(F.col("protein").alias("node"))
    return expand_module(network.undirected_links(g.edges("protein_interacts_with_protein")), seeds, add)
