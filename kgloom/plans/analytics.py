"""Network and path analytics over the built graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kgloom.functions.ids import normalize_id
from kgloom.operators import network
from kgloom.operators.communities import communities
from kgloom.operators.records import union_all
from kgloom.plans.inputs import GraphInputs, linked_ends
from kgloom.presets.biomedical import SCHEMA


def _interactions(spark: SparkSession, folder: str) -> DataFrame:
    return GraphInputs(spark, folder, SCHEMA).edges("protein_interacts_with_protein").select("src", "dst")


def protein_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Degree, self-pair flag and row count of each protein in the undirected interaction network."""
    return network.degrees(_interactions(spark, folder))


def hub_proteins(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k proteins with the most distinct interaction partners."""
    return network.top_by_degree(protein_degrees(spark, folder), k)


def degree_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate interaction degree at the median and upper quantiles."""
    return network.degree_quantiles(protein_degrees(spark, folder))


def interaction_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of the undirected interaction network."""
    return network.connected_components(_interactions(spark, folder))


def protein_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Communities of the interaction network: proteins densely linked among each other and sparsely to the rest."""
    found = communities(network.undirected_links(_interactions(spark, folder)))
    return found.select(F.col("node").alias("protein_id"), "community", "size")


def disorder_ancestors(subtype_edges: DataFrame) -> DataFrame:
    """All ancestors of each disorder through subtype edges (src is a subtype of dst)."""
    return network.ancestors(subtype_edges.select("src", "dst"))


def drug_disorder_links(spark: SparkSession, folder: str) -> DataFrame:
    """Drugs linked to disorders through target proteins, encoding genes and gene-disorder associations.

    Each hop is first reduced to distinct pairs (the association hop to the
    best score per gene and disorder), so the joins see one row per pair.
    The paths are joined once; the two distinct counts and the best score
    come from one aggregation over them.
    """
    g = GraphInputs(spark, folder, SCHEMA)
    targets = linked_ends(g.edges("drug_has_target")).select(F.col("src").alias("drug_id"), F.col("dst").alias("protein")).distinct()
    encoded = linked_ends(g.edges("protein_encoded_by")).select(F.col("src").alias("protein"), F.col("dst").alias("gene")).distinct()
    assoc = (
        linked_ends(g.edges("gene_associated_with_disorder"))
        .groupBy(F.col("src").alias("gene"), F.col("dst").alias("disorder_id"))
        .agg(F.max("score").alias("score"))
    )
    paths = targets.join(encoded, "protein").join(assoc, "gene")
    return paths.groupBy("drug_id", "disorder_id").agg(
        F.count_distinct("protein").alias("proteins"),
        F.count_distinct("gene").alias("genes"),
        F.max("score").alias("max_score"),
    )


def disorder_gene_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Per disorder: its name, distinct associated genes, asserting sources and score summary."""
    g = GraphInputs(spark, folder, SCHEMA)
    assoc = linked_ends(g.edges("gene_associated_with_disorder"))
    stats = assoc.groupBy(F.col("dst").alias("disorder_id")).agg(
        F.count_distinct("src").alias("genes"),
        F.max("score").alias("max_score"),
        F.avg("score").alias("mean_score"),
    )
    sources = (
        assoc.select(F.col("dst").alias("disorder_id"), F.explode("assertedBy").alias("s"))
        .where(F.col("s") != F.lit(""))
        .distinct()
        .groupBy("disorder_id")
        .agg(F.array_sort(F.collect_list("s")).alias("asserted_by"))
    )
    names = g.node_names("disorder").toDF("disorder_id", "name")
    out = stats.join(sources, "disorder_id", "left").join(names, "disorder_id", "left")
    return out.select(
        "disorder_id",
        "name",
        "genes",
        F.coalesce(F.col("asserted_by"), F.array().cast("array<string>")).alias("asserted_by"),
        "max_score",
        "mean_score",
    )


def reciprocal_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Similarity edges aligned both ways, with best e-value and mean identity."""
    g = GraphInputs(spark, folder, SCHEMA)
    e = linked_ends(g.edges("protein_similarity_protein"))
    both = e.where(F.col("blast12_evalue").isNotNull() & F.col("blast21_evalue").isNotNull())
    return both.select(
        "src",
        "dst",
        F.least("blast12_evalue", "blast21_evalue").alias("best_evalue"),
        ((F.col("blast12_identity") + F.col("blast21_identity")) / 2).alias("mean_identity"),
    )


def interaction_method_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct protein interactions per detection method and source database, null where an edge names none."""
    g = GraphInputs(spark, folder, SCHEMA)
    edges = linked_ends(g.edges("protein_interacts_with_protein"))
    pairs = edges.select(
        F.least("src", "dst").alias("a"),
        F.greatest("src", "dst").alias("b"),
        "databases",
        F.explode_outer(F.filter("methods", lambda m: m != "")).alias("method"),
    )
    each = pairs.select("a", "b", "method", F.explode_outer(F.filter("databases", lambda d: d != "")).alias("database"))
    return each.distinct().groupBy("method", "database").agg(F.count(F.lit(1)).alias("interactions"))


def best_similarity_partner(spark: SparkSession, folder: str) -> DataFrame:
    """Each protein's most similar other protein: smallest e-value of either alignment, ties by partner id."""
    edges = linked_ends(GraphInputs(spark, folder, SCHEMA).edges("protein_similarity_protein"))
    scored = edges.select("src", "dst", F.least("blast12_evalue", "blast21_evalue").alias("evalue")).where(
        (F.col("src") != F.col("dst")) & F.col("evalue").isNotNull()
    )
    ends = F.array(
        F.struct(F.col("src").alias("protein_id"), F.col("dst").alias("partner_id")),
        F.struct(F.col("dst").alias("protein_id"), F.col("src").alias("partner_id")),
    )
    best = scored.select("evalue", F.inline(ends)).groupBy("protein_id").agg(F.min(F.struct("evalue", "partner_id")).alias("best"))
    return best.select("protein_id", "best.partner_id", "best.evalue")


def drug_target_overlap(spark: SparkSession, folder: str, cell_drugs: int = 1 << 14, hub_drugs: int = 1000) -> DataFrame:
    """For each drug, how many other drugs share a target protein with it.

    Proteins that more than ``hub_drugs`` drugs target never yield pairs. Drugs
    with the same such hubs have the same drugs beside them there, so these are counted once for each set of hubs, as the
    union of the hubs' bitmaps of drugs. Other proteins yield pairs; those that also meet at a hub are left out.
    """
    keep = network.Rounds(spark, "target-overlap")
    edges = linked_ends(GraphInputs(spark, folder, SCHEMA).edges("drug_has_target"))
    targets = keep(edges.select(F.col("src").alias("drug_id"), F.col("dst").alias("protein")).distinct())
    drugs = targets.select("drug_id").distinct()
    cells = -(-drugs.count() // cell_drugs) or 1
    cell = F.pmod(F.xxhash64("drug_id"), F.lit(cells))
    place = F.row_number().over(Window.partitionBy("cell").orderBy("drug_id"))
    numbered = keep(drugs.withColumn("cell", cell).select("drug_id", (F.col("cell") * (1 << 20) + place).alias("number")))
    hubs = keep(targets.groupBy("protein").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > hub_drugs).select("protein"))
    targets = targets.join(numbered, "drug_id").select("number", "protein")
    at_hubs = keep(targets.join(hubs, "protein", "left_semi"))
    sets = at_hubs.groupBy("number").agg(F.array_sort(F.collect_list("protein")).alias("hubs"))
    known = keep(numbered.join(sets, "number", "left").withColumn("hubs", F.coalesce("hubs", F.array().cast("array<string>"))))

    bitmaps = at_hubs.groupBy("protein", F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits")
    )
    kinds = known.select("hubs").distinct().select("hubs", F.explode("hubs").alias("protein"))
    beside = kinds.join(bitmaps, "protein").groupBy("hubs", "bucket").agg(F.bitmap_count(F.bitmap_or_agg("bits")).alias("n"))
    beside = beside.groupBy("hubs").agg((F.sum("n") - 1).alias("at_hubs"))

    near = keep(targets.join(hubs, "protein", "left_anti").join(known.select("number", "hubs"), "number"))
    other = near.select("protein", F.col("number").alias("number2"), F.col("hubs").alias("hubs2"))
    apart = (F.col("number") != F.col("number2")) & ~F.arrays_overlap("hubs", "hubs2")
    pairs = near.join(other, "protein").where(apart).select("number", "number2").distinct()
    pairs = pairs.groupBy("number").agg(F.count(F.lit(1)).alias("elsewhere"))
    counted = known.join(beside, "hubs", "left").join(pairs, "number", "left").na.fill(0, ["at_hubs", "elsewhere"])
    return counted.select("drug_id", (F.col("at_hubs") + F.col("elsewhere")).alias("overlapping_drugs"))


def disorder_descendant_genes(spark: SparkSession, folder: str) -> DataFrame:
    """Genes associated with each disorder or with any of its subtypes, and whether with the disorder itself."""
    g = GraphInputs(spark, folder, SCHEMA)
    genes = linked_ends(g.edges("gene_associated_with_disorder")).select(F.col("dst").alias("covered"), F.col("src").alias("gene_id")).distinct()
    above = network.ancestors(g.edges("disorder_is_subtype_of_disorder").select("src", "dst"))
    wider = above.select(F.col("disorder_id").alias("covered"), F.col("ancestor_id").alias("disorder_id"))
    inherited = genes.join(wider, "covered").select("disorder_id", "gene_id", F.lit(False).alias("direct"))
    own = genes.select(F.col("covered").alias("disorder_id"), "gene_id", F.lit(True).alias("direct"))
    return own.unionByName(inherited).groupBy("disorder_id", "gene_id").agg(F.max("direct").alias("direct"))


def external_id_index(spark: SparkSession, folder: str) -> DataFrame:
    """Nodes by the outside identifiers listed for them, and how many nodes list each identifier."""
    g = GraphInputs(spark, folder, SCHEMA)
    listed = [
        g.table(t).select(
            F.explode(F.split("domainIds", r"\|")).alias("external_id"),
            F.lit(t).alias("class"),
            normalize_id(F.col("primaryDomainId"), SCHEMA.registry).alias("node_id"),
        )
        for t in ("drug", "disorder", "gene")
    ]
    index = union_all(listed).where((F.col("external_id") != "") & (F.col("node_id") != "")).distinct()
    counts = index.groupBy("external_id").agg(F.count(F.lit(1)).alias("nodes"))
    return index.join(counts, "external_id").select("external_id", "class", "node_id", "nodes")


def protein_cores(spark: SparkSession, folder: str) -> DataFrame:
    """How deep each protein lies in the dense parts of the interaction network, and its triangles."""
    links = network.Rounds(spark, "protein-links")(network.undirected_links(_interactions(spark, folder)))
    cores, triangles = network.core_numbers(links), network.triangle_counts(links)
    found = F.coalesce(F.col("triangles"), F.lit(0)).cast("bigint").alias("triangles")
    return cores.join(triangles.hint("merge"), "node", "left").select(F.col("node").alias("protein_id"), "core", found)


def hierarchy_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Parent links of disorders that form loops, and those that other links make redundant."""
    edges = GraphInputs(spark, folder, SCHEMA).edges("disorder_is_subtype_of_disorder")
    return network.hierarchy_faults(edges).select(F.col("src").alias("subtype_id"), F.col("dst").alias("parent_id"), "fault")


def disorder_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """How alike two disorders with a common gene are: by the disorder with the fewest genes that covers both.

    A disorder weighs the more, the smaller its share of all genes; the result is the
    covering disorder's weight by the mean weight of the two (Lin, 1998).
    """
    g = GraphInputs(spark, folder, SCHEMA)
    keep = network.Rounds(spark, "disorder-similarity")
    genes = linked_ends(g.edges("gene_associated_with_disorder"))
    genes = keep(genes.select(F.col("dst").alias("disorder"), F.col("src").alias("gene")).distinct())
    above = network.ancestors(g.edges("disorder_is_subtype_of_disorder").select("src", "dst"))
    own = genes.select("disorder", F.col("disorder").alias("cover"))
    covers = keep(own.unionByName(above.select(F.col("disorder_id").alias("disorder"), F.col("ancestor_id").alias("cover"))).distinct())
    covered = genes.join(covers, "disorder").groupBy("cover").agg(F.count_distinct("gene").alias("genes"))
    total = genes.select("gene").distinct().count()
    weights = keep(covered.select("cover", "genes", F.log(total / F.col("genes")).alias("weight")))
    pairs = genes.select(F.col("disorder").alias("a"), "gene").join(genes.select(F.col("disorder").alias("b"), "gene"), "gene")
    pairs = keep(pairs.where(F.col("a") < F.col("b")).select("a", "b").distinct())
    up = covers.join(weights, "cover").select("disorder", "cover", F.struct("genes", "cover", "weight").alias("top"))
    both = pairs.join(up.select(F.col("disorder").alias("a"), "cover", "top"), "a")
    both = both.join(covers.select(F.col("disorder").alias("b"), "cover"), ["b", "cover"])
    best = both.groupBy("a", "b").agg(F.min("top").alias("top"))
    out = pairs.join(best, ["a", "b"], "left")
    for end in ("a", "b"):
        out = out.join(weights.select(F.col("cover").alias(end), F.col("weight").alias(f"weight_{end}")), end)
    whole = F.col("weight_a") + F.col("weight_b")
    similarity = F.when(whole > 0, 2 * F.col("top.weight") / whole)
    return out.select(
        F.col("a").alias("disorder_a"),
        F.col("b").alias("disorder_b"),
        F.col("top.cover").alias("ancestor_id"),
        F.coalesce(similarity, F.lit(0.0)).alias("similarity"),
    )
