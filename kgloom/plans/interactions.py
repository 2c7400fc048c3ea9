"""Jobs over the molecular-interaction evidence graph (``mi_nodes``, ``mi_edges``)
and over interactor records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgloom.operators import patterns, resolve
from kgloom.session import run_dir
from kgloom.sources.catalog import read_table


def _graph(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "mi_nodes"), read_table(spark, folder, "mi_edges")


# Edge labels read by the context pattern, and by those of evidence and its summary.
CONTEXT_LABELS = ["interactorType", "organism", "preferredIdentifier", "database"]
EVIDENCE_LABELS = [
    "identifiers", "database", "interactionType", "interactions", "complexExpansion",
    "interactorA", "interactorB", "interactorType", "preferredIdentifier",
    "BIE_PARTICIPANTA", "BIE_PARTICIPANTB", "biologicalRole", "identificationMethods",
    "experiment", "PUB_EXP", "hostOrganism", "interactionDetectionMethod",
]


def _indexed_graph(spark: SparkSession, folder: str, labels: list[str]) -> tuple[DataFrame, DataFrame]:
    """The graph for patterns of many hops.

    Each hop filters the edges by label and tests their ends, so the edges are
    first written once with what is known of their ends, partitioned by label.
    """
    nodes, edges = _graph(spark, folder)
    return nodes, patterns.edges_by_label(nodes, edges, run_dir(spark, "edges-by-label"), labels)


def interactor_a_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Nodes that are interactor A of some interaction (fetched by id set)."""
    nodes, edges = _graph(spark, folder)
    seeds = edges.where(F.col("label") == "interactorA").select(F.col("dst").alias("id"))
    return patterns.nodes_by_ids(nodes, seeds)


def interaction_identifier_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Each interaction's identifiers and the databases they come from (required path)."""
    nodes, edges = _graph(spark, folder)
    seeds = patterns.with_label(nodes, "GraphBinaryInteractionEvidence")
    return patterns.required_identifier_sources(nodes, edges, seeds)


def interactor_organisms(spark: SparkSession, folder: str) -> DataFrame:
    """Each interactor with its organism, null where none."""
    nodes, edges = _graph(spark, folder)
    return patterns.optional_organism(nodes, edges, patterns.with_label(nodes, "GraphInteractor"))


def interactor_identifier_databases(spark: SparkSession, folder: str) -> DataFrame:
    """Each interactor with the database of its preferred identifier, all or nothing."""
    nodes, edges = _graph(spark, folder)
    return patterns.optional_database_path(nodes, edges, patterns.with_label(nodes, "GraphInteractor"))


def experiment_publications(spark: SparkSession, folder: str) -> DataFrame:
    """Each experiment with the publications pointing at it."""
    nodes, edges = _graph(spark, folder)
    return patterns.incoming_publications(nodes, edges, patterns.with_label(nodes, "GraphExperiment"))


def interaction_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each interaction with its clustered interactions (either edge direction) and score."""
    nodes, edges = _graph(spark, folder)
    return patterns.clusters_either_way(nodes, edges, patterns.with_label(nodes, "GraphBinaryInteractionEvidence"))


def interactor_context(spark: SparkSession, folder: str) -> DataFrame:
    """Each typed interactor with its organism and source database."""
    nodes, edges = _indexed_graph(spark, folder, CONTEXT_LABELS)
    return patterns.interactor_context(nodes, edges)


def interaction_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Every binary interaction flattened into twenty fields."""
    return patterns.interaction_evidence(_indexed_graph(spark, folder, EVIDENCE_LABELS)[1])


def interaction_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct interactions and interactor pairs per source database and interaction type."""
    return patterns.interaction_summary(_indexed_graph(spark, folder, EVIDENCE_LABELS)[1])


# -- interactor records --------------------------------------------------------


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "interactor_records")


def resolved_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical id and refined type of every interactor record."""
    return resolve.resolve_records(_records(spark, folder))


def resolved_protein_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Resolution of protein and peptide records."""
    return resolve.resolve_family(_records(spark, folder), "protein")


def resolved_dna_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Resolution of DNA, gene and nucleic acid records."""
    return resolve.resolve_family(_records(spark, folder), "dna")


def resolved_rna_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Resolution of the RNA kinds."""
    return resolve.resolve_family(_records(spark, folder), "rna")


def resolved_chemical_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Resolution of small molecules, xenobiotics, poly A and bioactive entities."""
    return resolve.resolve_family(_records(spark, folder), "chemical")


def resolved_complex_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Resolution of complexes, molecule sets, phenotypes, stimuli and unknown participants."""
    return resolve.resolve_family(_records(spark, folder), "complex")


def resolved_metadata_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Resolution of publication, organism, experiment and evidence-type records."""
    return resolve.resolve_family(_records(spark, folder), "metadata")


def unresolved_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Records no rule resolves, per input type and source."""
    return resolve.unresolved_counts(_records(spark, folder))


def resolution_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How records resolve, per input type and refined type."""
    return resolve.resolution_profile(_records(spark, folder))
