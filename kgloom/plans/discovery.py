"""What drugs, disorders and proteins have to do with each other, from texts, structures and paths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kgloom.functions.ids import normalize_id
from kgloom.operators import paths
from kgloom.operators.mentions import find_mentions
from kgloom.operators.network import undirected_links
from kgloom.operators.structures import similar_sets, structure_features
from kgloom.plans.inputs import GraphInputs, linked_ends
from kgloom.presets.biomedical import SCHEMA


def _node_id() -> Column:
    return normalize_id(F.col("primaryDomainId"), SCHEMA.registry)


def disorder_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Every place where a drug's indication names a disorder, by its name or a synonym."""
    g = GraphInputs(spark, folder, SCHEMA)
    texts = g.table("drug").select(_node_id().alias("text_id"), F.col("indication").alias("text"))
    names = F.concat(F.array("displayName"), F.coalesce(F.split("synonyms", r"\|"), F.array().cast("array<string>")))
    named = g.table("disorder").select(_node_id().alias("name_id"), F.explode(names).alias("name"))
    found = find_mentions(texts.where(F.col("text_id") != ""), named.where(F.col("name_id") != ""))
    return found.select(F.col("text_id").alias("drug_id"), F.col("name_id").alias("disorder_id"), "name", "position")


def drug_structure_similarity(spark: SparkSession, folder: str, least: float = 0.5) -> DataFrame:
    """Pairs of drugs that share at least half of the atom chains in their structures."""
    drugs = GraphInputs(spark, folder, SCHEMA).table("drug").select(_node_id().alias("id"), F.col("smiles").alias("structure"))
    found = similar_sets(structure_features(drugs.where(F.col("id") != "")), least)
    return found.select(F.col("a").alias("drug_a"), F.col("b").alias("drug_b"), "similarity")


def _explanation_tables(g: GraphInputs) -> tuple[DataFrame, DataFrame, DataFrame]:
    """First proteins of each drug, links between proteins, and last proteins and genes before each disorder."""
    targets = linked_ends(g.edges("drug_has_target")).select(F.col("src").alias("a"), F.col("dst").alias("node"))
    encoded = linked_ends(g.edges("protein_encoded_by")).select(F.col("src").alias("node"), F.col("dst").alias("via")).distinct()
    genes = linked_ends(g.edges("gene_associated_with_disorder")).select(F.col("src").alias("via"), F.col("dst").alias("b")).distinct()
    links = undirected_links(g.edges("protein_interacts_with_protein"))
    return targets, links, encoded.join(genes, "via").select("node", "via", "b")


def indication_paths(spark: SparkSession, folder: str) -> DataFrame:
    """For each drug and its indicated disorder: length and number of the shortest chains between them, and the first chain."""
    g = GraphInputs(spark, folder, SCHEMA)
    known = linked_ends(g.edges("drug_has_indication")).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    found = paths.explain_pairs(known, *_explanation_tables(g))
    return found.select(F.col("a").alias("drug_id"), F.col("b").alias("disorder_id"), "steps", "paths", "path")


def drug_disorder_paths(spark: SparkSession, folder: str, drug_id: str, disorder_id: str) -> DataFrame:
    """All shortest chains from one drug to one disorder, whether indicated or not: one ``path`` per row."""
    pair = spark.createDataFrame([(drug_id, disorder_id)], "a string, b string")
    return paths.all_shortest_paths(pair, *_explanation_tables(GraphInputs(spark, folder, SCHEMA))).select("path")
