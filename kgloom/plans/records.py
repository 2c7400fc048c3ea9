"""Jobs that build, view and check graph records from a folder of raw tables.

Every job takes the Spark session and the folder holding the tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgloom.functions.ids import force_namespace, infer_label, licence_lookup, normalize_id
from kgloom.functions.parse import split_list
from kgloom.operators import quality
from kgloom.operators.dedupe import EDGE_KEYS, record_text_map
from kgloom.operators.records import (
    EDGE_PROVENANCE,
    PROVENANCE,
    edge_provenance_columns,
    edge_endpoints,
    sparse_properties,
    unidentified_nodes,
    union_all,
)
from kgloom.operators.schema import class_members, conformance_failures, map_classes
from kgloom.plans.inputs import GraphInputs, linked_ends
from kgloom.presets.biomedical import REGISTRY, SCHEMA
from kgloom.sources.catalog import catalog_stats, header_report, load_catalog, read_raw

# Classes that whole-graph jobs take unless given others; `SCHEMA` has eighteen. A missing table fails the job.
NODE_CLASSES = ("drug", "disorder", "gene", "protein")
EDGE_CLASSES = (
    "drug_has_target",
    "protein_encoded_by",
    "gene_associated_with_disorder",
    "protein_interacts_with_protein",
    "protein_similarity_protein",
)
ID_COLUMNS = ("primaryDomainId", "sourceDomainId", "targetDomainId", "memberOne", "memberTwo")


def _inputs(spark: SparkSession, folder: str) -> GraphInputs:
    return GraphInputs(spark, folder, SCHEMA)


# -- node and edge classes ---------------------------------------------------


def class_nodes(spark: SparkSession, folder: str, cls: str) -> DataFrame:
    return _inputs(spark, folder).nodes(cls)


def drug_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Drug nodes: one per drug row with a usable id, typed and provenance-stamped."""
    return class_nodes(spark, folder, "drug")


def disorder_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Disorder nodes."""
    return class_nodes(spark, folder, "disorder")


def gene_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Gene nodes; ``entrez`` ids become ``ncbigene`` CURIEs."""
    return class_nodes(spark, folder, "gene")


def protein_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Protein nodes with integer taxon ids."""
    return class_nodes(spark, folder, "protein")


def class_edges(spark: SparkSession, folder: str, cls: str) -> DataFrame:
    return _inputs(spark, folder).edges(cls)


def drug_target_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Drug-to-protein target edges, one per relation row."""
    return class_edges(spark, folder, "drug_has_target")


def protein_gene_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Protein-to-gene encoding edges."""
    return class_edges(spark, folder, "protein_encoded_by")


def gene_disorder_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Gene-disorder association edges with asserting sources and scores."""
    return class_edges(spark, folder, "gene_associated_with_disorder")


def protein_interaction_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Protein interaction edges, stored direction kept."""
    return class_edges(spark, folder, "protein_interacts_with_protein")


def protein_similarity_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Protein similarity edges with both typed alignment blocks."""
    return class_edges(spark, folder, "protein_similarity_protein")


# -- flagship ------------------------------------------------------------------


def drug_target_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Which proteins each drug targets, and under which licences.

    Distinct (drug, protein) pairs of target edges whose ends are both
    existing nodes, with the surviving drug node's name. Pairs are reduced
    before the joins, so each join sees one row per pair; the drug side is
    one row per drug id and the protein side a semi join on distinct ids.
    """
    g = _inputs(spark, folder)
    # Licences are a constant of the edge class, so distinct pairs (a hash
    # aggregate) are taken first and the class's licence list added after.
    licences = edge_provenance_columns(SCHEMA.edge("drug_has_target"), SCHEMA.licences)[2]
    pairs = linked_ends(g.edges("drug_has_target")).select("src", "dst").distinct().select("src", "dst", licences.alias("licences"))
    drugs = g.node_names("drug").toDF("src", "drug_name")
    proteins = g.nodes("protein").select(F.col("id").alias("dst")).distinct()
    return (
        pairs.join(drugs, "src")
        .join(proteins, "dst", "left_semi")
        .select(
            F.col("src").alias("drug_id"),
            "drug_name",
            F.col("dst").alias("protein_id"),
            "licences",
        )
    )


# -- identifiers ---------------------------------------------------------------


def _distinct_raw_ids(g: GraphInputs, tables: Iterable[str]) -> DataFrame:
    return union_all([g.table(t).select(F.col("primaryDomainId").alias("raw")) for t in tables]).where(
        F.col("raw").isNotNull()
    ).distinct()


def normalized_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw node id with its canonical CURIE (null when unresolvable)."""
    g = _inputs(spark, folder)
    raw = _distinct_raw_ids(g, ("drug", "gene", "protein", "disorder"))
    return raw.select("raw", normalize_id(F.col("raw"), REGISTRY).alias("id"))


def inferred_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw node id with its lower-cased prefix as label."""
    g = _inputs(spark, folder)
    raw = _distinct_raw_ids(g, ("drug", "gene", "protein", "disorder"))
    return raw.select("raw", infer_label(F.col("raw")).alias("label"))


def forced_namespace_ids(spark: SparkSession, folder: str, namespace: str = "prosite") -> DataFrame:
    """Interaction member-two ids re-prefixed with a forced namespace."""
    g = _inputs(spark, folder)
    raw = g.table("protein_interacts_with_protein").select(F.col("memberTwo").alias("raw")).where(
        F.col("raw").isNotNull()
    ).distinct()
    label = F.when(F.col("raw") != F.lit(""), F.lit(namespace))
    return raw.select("raw", force_namespace(F.col("raw"), namespace, REGISTRY).alias("id"), label.alias("label"))


def asserted_source_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence of each asserting source of gene-disorder rows, as node and as edge source."""
    g = _inputs(spark, folder)
    sources = (
        g.table("gene_associated_with_disorder")
        .select(F.explode(split_list("assertedBy")).alias("source"))
        .where(F.col("source").isNotNull())
        .distinct()
    )
    kinds = F.explode(F.array(F.lit("node"), F.lit("edge"))).alias("kind")
    return sources.select("source", kinds).select(
        "source", "kind", licence_lookup(F.col("source"), F.col("kind"), SCHEMA.licences).alias("licence")
    )


def endpoint_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and normalised ends of target and interaction relation rows."""
    g = _inputs(spark, folder)
    return union_all(
        [edge_endpoints(g.table(c), SCHEMA.edge(c), REGISTRY) for c in ("drug_has_target", "protein_interacts_with_protein")]
    )


def dropped_node_ids(spark: SparkSession, folder: str, node_classes: Iterable[str] = NODE_CLASSES) -> DataFrame:
    """Node rows dropped for lack of a usable id, per table and raw id text."""
    g = _inputs(spark, folder)
    return union_all([unidentified_nodes(g.table(t), SCHEMA.node(t), REGISTRY) for t in node_classes])


# -- loading -------------------------------------------------------------------


def header_names(spark: SparkSession, folder: str) -> DataFrame:
    """Raw headers of three tables with the plain names they normalise to."""
    tables = {t: read_raw(spark, folder, t) for t in ("protein_similarity_protein", "protein", "drug")}
    return header_report(spark, tables)


def catalog(
    spark: SparkSession, folder: str, node_classes: Iterable[str] = NODE_CLASSES, edge_classes: Iterable[str] = EDGE_CLASSES
) -> DataFrame:
    """Every entity and relation table: normalised column names and row count."""
    return catalog_stats(load_catalog(spark, folder, (*node_classes, *edge_classes)))


def node_table_stats(spark: SparkSession, folder: str, node_classes: Iterable[str] = NODE_CLASSES) -> DataFrame:
    """Column names and row count of each node table."""
    return catalog_stats(load_catalog(spark, folder, node_classes))


def edge_partitions(spark: SparkSession, folder: str, edge_classes: Iterable[str] = EDGE_CLASSES) -> DataFrame:
    """Rows per non-empty read partition of each relation table."""
    g = _inputs(spark, folder)
    return quality.partition_profile({t: g.table(t) for t in edge_classes})


def gene_nodes_selected(spark: SparkSession, folder: str, fields: Iterable[str] = ("displayName", "approvedSymbol", "symbols")) -> DataFrame:
    """Gene nodes keeping only the chosen declared properties."""
    return _inputs(spark, folder).nodes("gene", fields)


def drug_present_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Each present (non-null, non-empty) declared property of every drug row."""
    g = _inputs(spark, folder)
    return sparse_properties(g.table("drug"), SCHEMA.node("drug"))


# -- provenance ----------------------------------------------------------------


def node_class_provenance(spark: SparkSession, folder: str, node_classes: Iterable[str] = NODE_CLASSES) -> DataFrame:
    """Version, source and licence of each node class, with its node count."""
    g = _inputs(spark, folder)
    parts = []
    for cls in node_classes:
        parts.append(
            g.nodes(cls)
            .groupBy("version", "source", "licence")
            .agg(F.count(F.lit(1)).alias("nodes"))
            .select(F.lit(cls).alias("class"), "version", "source", "licence", "nodes")
        )
    return union_all(parts)


def edge_class_provenance(spark: SparkSession, folder: str, edge_classes: Iterable[str] = EDGE_CLASSES) -> DataFrame:
    """Source, version and licence lists of each edge class, with its edge count."""
    g = _inputs(spark, folder)
    parts = []
    for cls in edge_classes:
        parts.append(
            g.edges(cls)
            .groupBy("source", "version", "licence")
            .agg(F.count(F.lit(1)).alias("edges"))
            .select(F.lit(cls).alias("class"), "source", "version", "licence", "edges")
        )
    return union_all(parts)


def provenance_check(spark: SparkSession, folder: str) -> DataFrame:
    """Strict mode: records lacking provenance or with misaligned provenance lists."""
    g = _inputs(spark, folder)
    nodes = {c: g.nodes(c) for c in ("drug", "gene")}
    edges = {c: g.edges(c) for c in ("drug_has_target", "gene_associated_with_disorder")}
    return quality.provenance_violations(nodes, edges)


# -- generic views and classes -------------------------------------------------


def all_nodes(spark: SparkSession, folder: str, node_classes: Iterable[str] = NODE_CLASSES) -> DataFrame:
    """All node classes in one generic view with a property map."""
    return _inputs(spark, folder).all_nodes(node_classes)


def all_edges(spark: SparkSession, folder: str, edge_classes: Iterable[str] = EDGE_CLASSES) -> DataFrame:
    """All edge classes in one generic view with a property map."""
    return _inputs(spark, folder).all_edges(edge_classes)


def class_mapping(
    spark: SparkSession, folder: str, node_classes: Iterable[str] = NODE_CLASSES, edge_classes: Iterable[str] = EDGE_CLASSES
) -> DataFrame:
    """Records per input label with the schema class it maps to."""
    g = _inputs(spark, folder)
    return map_classes(spark, SCHEMA, g.all_nodes(node_classes), g.all_edges(edge_classes))


def class_selection(
    spark: SparkSession, folder: str, node_classes: Iterable[str] = NODE_CLASSES, edge_classes: Iterable[str] = EDGE_CLASSES
) -> DataFrame:
    """Records each schema class selects through the ``is_a`` hierarchy, subclasses included."""
    g = _inputs(spark, folder)
    return class_members(spark, SCHEMA, g.all_nodes(node_classes), g.all_edges(edge_classes))


def unmapped_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Input labels with no schema class, with their record counts."""
    return class_mapping(spark, folder).where(F.col("schema_class").isNull()).select("kind", "label", "records")


def schema_conformance(spark: SparkSession, folder: str) -> DataFrame:
    """Property values that cannot take their declared type."""
    g = _inputs(spark, folder)
    nodes = g.all_nodes(("protein",))
    edges = g.all_edges(("gene_associated_with_disorder", "protein_similarity_protein"))
    classes = {"protein": "node", "gene_associated_with_disorder": "edge", "protein_similarity_protein": "edge"}
    return conformance_failures(SCHEMA, nodes, edges, classes)


# -- dedupe and reports --------------------------------------------------------


def deduped_nodes(spark: SparkSession, folder: str, node_classes: Iterable[str] = NODE_CLASSES) -> DataFrame:
    """One node per (class, id), the survivor's properties as a text map."""
    g = _inputs(spark, folder)
    parts = []
    for cls in node_classes:
        df = g.deduped_nodes(cls)
        parts.append(
            df.select(
                F.lit(cls).alias("class"), "id", "label", record_text_map(df, SCHEMA.node(cls), PROVENANCE).alias("properties")
            )
        )
    return union_all(parts)


def deduped_edges(spark: SparkSession, folder: str, edge_classes: Iterable[str] = EDGE_CLASSES) -> DataFrame:
    """One edge per (class, label, src, dst), with the survivor's properties and the rows merged."""
    g = _inputs(spark, folder)
    parts = []
    for cls in edge_classes:
        df = g.deduped_edges(cls)
        parts.append(
            df.select(
                F.lit(cls).alias("class"),
                "label",
                "src",
                "dst",
                record_text_map(df, SCHEMA.edge(cls), EDGE_PROVENANCE).alias("properties"),
                "merged",
            )
        )
    return union_all(parts)


def duplicates(
    spark: SparkSession, folder: str, node_classes: Iterable[str] = NODE_CLASSES, edge_classes: Iterable[str] = EDGE_CLASSES
) -> DataFrame:
    """Repeated node ids and edge keys per class, and whether their rows are identical."""
    g = _inputs(spark, folder)
    nodes = {c: g.nodes(c) for c in node_classes}
    edges = {c: g.edges(c) for c in edge_classes}
    return quality.duplicate_report(nodes, edges)


def dangling_edges(
    spark: SparkSession, folder: str, node_classes: Iterable[str] = NODE_CLASSES, edge_classes: Iterable[str] = EDGE_CLASSES
) -> DataFrame:
    """Per edge class and end: null ends and ends naming no node."""
    g = _inputs(spark, folder)
    edges = {c: g.edges(c) for c in edge_classes}
    return quality.dangling_edge_report(edges, g.node_ids(node_classes))


def id_quality(
    spark: SparkSession, folder: str, node_classes: Iterable[str] = NODE_CLASSES, edge_classes: Iterable[str] = EDGE_CLASSES
) -> DataFrame:
    """Raw identifier problems per table, column and status."""
    g = _inputs(spark, folder)
    tables = {t: g.table(t) for t in (*node_classes, *edge_classes)}
    return quality.id_quality_report(tables, REGISTRY, ID_COLUMNS)


def table_preview(spark: SparkSession, folder: str, node_classes: Iterable[str] = NODE_CLASSES) -> DataFrame:
    """The first row of each node table, one row per column, values cut to 50 characters."""
    g = _inputs(spark, folder)
    return quality.preview_first_rows({t: g.table(t) for t in node_classes}, "primaryDomainId")


def approximate_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact rows and estimated distinct keys per class, for very large inputs."""
    g = _inputs(spark, folder)
    nodes = {c: g.nodes(c) for c in ("drug", "gene", "protein")}
    edges = {c: g.edges(c) for c in ("protein_interacts_with_protein", "drug_has_target")}
    return quality.approx_key_stats(nodes, edges, rsd=0.01)


def licences_by_class(spark: SparkSession, folder: str, edge_classes: Iterable[str] = EDGE_CLASSES) -> DataFrame:
    """Deduplicated edges per class and licence, flagging restricted licences.

    Licences are constant within a class, so only the keys of its edges are shuffled.
    """
    g = _inputs(spark, folder)
    keys = {c: g.edges(c).select(*EDGE_KEYS).distinct() for c in edge_classes}
    return quality.licence_audit({c: k.select(edge_provenance_columns(SCHEMA.edge(c), SCHEMA.licences)[2]) for c, k in keys.items()})
