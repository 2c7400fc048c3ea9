"""Biomedical preset: drugs, disorders, genes, proteins, pathways and signatures.

Everything here is configuration: the classes of the graph, the provenance
stamped on each record, the licence of each source and the prefix registry
used to turn dotted ids into ``prefix:local`` identifiers.
"""

from __future__ import annotations

from kgloom.spec import DOUBLE, LONG, STR, STR_LIST, EdgeSpec, GraphSchema, NodeSpec, Prop

# Licence of each data source, keyed "<source>_node" or "<source>_edge".
# Any key not listed resolves to "Unknown".
LICENCES = {
    "drugbank_node": "CC BY-NC 4.0",
    "mondo_node": "CC BY 4.0",
    "drugcentral_edge": "CC BY-SA 4.0",
    "ctd_edge": "NA",
    "uniprot_node": "CC BY 4.0",
    "ncbi_node": "NA",
    "reactome_node": "CC0 1.0 Universal",
    "mondo_edge": "CC BY 4.0",
    "omim_edge": "https://wolken.zbh.uni-hamburg.de/index.php/s/okAEGrEH3WP5F6w/download/NeDRexDB_v1_license.txt",
    "disgenet_edge": "CC BY-NC-SA 4.0",
    "uniprot_edge": "CC BY 4.0",
    "reactome_edge": "CC0 1.0 Universal",
    "biogrid_edge": "MIT",
    "iid_edge": "NA",
    "intact_edge": "NA",
}

UNKNOWN_LICENCE = "Unknown"

# Prefix registry: lower-cased alias -> canonical CURIE prefix.
REGISTRY = {
    "drugbank": "drugbank",
    "mondo": "mondo",
    "uniprot": "uniprot",
    "reactome": "reactome",
    "prosite": "prosite",
    "entrez": "ncbigene",
}


def _props(*items: str | tuple[str, str]) -> tuple[Prop, ...]:
    out = []
    for item in items:
        if isinstance(item, tuple):
            out.append(Prop(item[0], item[1]))
        else:
            out.append(Prop(item, STR))
    return tuple(out)


DRUG = NodeSpec(
    name="drug",
    schema_class="drug",
    input_label="drugbank",
    source="drugbank",
    version="v5.1",
    properties=_props(
        "displayName",
        ("allDatasets", STR_LIST),
        "casNumber",
        "description",
        ("domainIds", STR_LIST),
        ("drugCategories", STR_LIST),
        ("drugGroups", STR_LIST),
        "indication",
        "iupacName",
        "primaryDataset",
        ("sequences", STR_LIST),
        ("synonyms", STR_LIST),
        "inchi",
        "molecularFormula",
        "smiles",
    ),
)

DISORDER = NodeSpec(
    name="disorder",
    schema_class="disorder",
    input_label="mondo",
    source="mondo",
    version="release 2022-03-01",
    properties=_props(
        "displayName",
        ("domainIds", STR_LIST),
        ("synonyms", STR_LIST),
        ("icd10", STR_LIST),
        "description",
    ),
    is_a="disease",
)

GENE = NodeSpec(
    name="gene",
    schema_class="gene",
    input_label="entrez",
    source="ncbi",
    version="NA",
    properties=_props(
        "displayName",
        ("domainIds", STR_LIST),
        ("synonyms", STR_LIST),
        "approvedSymbol",
        ("symbols", STR_LIST),
        "description",
        "chromosome",
        "mapLocation",
        "geneType",
    ),
)

PROTEIN = NodeSpec(
    name="protein",
    schema_class="protein",
    input_label="uniprot",
    source="uniprot",
    version="release 2022_01",
    properties=_props(
        "displayName",
        "sequence",
        ("synonyms", STR_LIST),
        "comments",
        "geneName",
        ("taxid", LONG),
    ),
)

PATHWAY = NodeSpec(
    name="pathway",
    schema_class="pathway",
    input_label="reactome",
    source="reactome",
    version="v79",
    properties=_props("displayName", ("domainIds", STR_LIST), "species"),
)

SIGNATURE = NodeSpec(
    name="signature",
    schema_class="signature",
    input_label="prosite",
    source="uniprot",
    version="release 2022_01",
    properties=_props("description"),
    forced_namespace="prosite",
    is_a="nucleic acid sequence motif",
)

_DRUG_EDGE_SOURCES = ("drugcentral", "ctd")
_DRUG_EDGE_VERSIONS = ("2021-05-10", "release March 2022")


def _blast_block(prefix: str) -> list[tuple[str, str]]:
    text = [(f"{prefix}_{f}", STR) for f in ("query", "hit", "type")]
    reals = [(f"{prefix}_{f}", DOUBLE) for f in ("bitscore", "evalue", "identity", "queryCover", "hitCover")]
    ints = [
        (f"{prefix}_{f}", LONG)
        for f in ("queryStart", "queryEnd", "hitStart", "hitEnd", "mismatches", "gaps")
    ]
    return text + reals + ints


DRUG_HAS_INDICATION = EdgeSpec(
    name="drug_has_indication",
    schema_class="drug indicated for disease",
    input_label="DrugHasIndication",
    ends="D",
    sources=_DRUG_EDGE_SOURCES,
    versions=_DRUG_EDGE_VERSIONS,
    is_a="chemical or drug or treatment to disease or phenotypic feature association",
)

DISORDER_IS_SUBTYPE_OF_DISORDER = EdgeSpec(
    name="disorder_is_subtype_of_disorder",
    schema_class="disorder is subtype of disorder",
    input_label="DisorderIsSubtypeOfDisorder",
    ends="D",
    sources=("mondo",),
    versions=("release 2022-03-01",),
    is_a="entity to disease association",
)

DRUG_HAS_CONTRAINDICATION = EdgeSpec(
    name="drug_has_contraindication",
    schema_class="drug contraindicated for disease",
    input_label="DrugHasContraindication",
    ends="D",
    sources=_DRUG_EDGE_SOURCES,
    versions=_DRUG_EDGE_VERSIONS,
    is_a="chemical or drug or treatment to disease or phenotypic feature association",
)

DRUG_HAS_TARGET = EdgeSpec(
    name="drug_has_target",
    schema_class="drug has target protein",
    input_label="DrugHasTarget",
    ends="D",
    sources=_DRUG_EDGE_SOURCES,
    versions=_DRUG_EDGE_VERSIONS,
    is_a="drug to gene association",
)

GENE_ASSOCIATED_WITH_DISORDER = EdgeSpec(
    name="gene_associated_with_disorder",
    schema_class="gene associated with disorder",
    input_label="GeneAssociatedWithDisorder",
    ends="D",
    sources=("omim", "disgenet"),
    versions=("release March 21 2022", "v7.0"),
    properties=_props(("assertedBy", STR_LIST), ("score", DOUBLE)),
    is_a="gene to disease association",
)

IS_ISOFORM_OF = EdgeSpec(
    name="is_isoform_of",
    schema_class="protein is isoform of protein",
    input_label="IsIsoformOf",
    ends="D",
    sources=("uniprot",),
    versions=("release 2022_01",),
    is_a="gene to gene association",
)

MOLECULE_SIMILARITY_MOLECULE = EdgeSpec(
    name="molecule_similarity_molecule",
    schema_class="drug similarity",
    input_label="MoleculeSimilarityMolecule",
    ends="M",
    sources=("NA",),
    versions=("NA",),
    properties=_props(
        ("morganR1", DOUBLE),
        ("morganR2", DOUBLE),
        ("morganR3", DOUBLE),
        ("morganR4", DOUBLE),
        ("maccs", DOUBLE),
    ),
    is_a="chemical to chemical association",
)

PROTEIN_ENCODED_BY = EdgeSpec(
    name="protein_encoded_by",
    schema_class="protein is encoded by gene",
    input_label="ProteinEncodedBy",
    ends="D",
    sources=("uniprot",),
    versions=("release 2022_01",),
    is_a="gene to gene product relationship",
)

PROTEIN_HAS_SIGNATURE = EdgeSpec(
    name="protein_has_signature",
    schema_class="protein has signature",
    input_label="ProteinHasSignature",
    ends="D",
    sources=("uniprot",),
    versions=("release 2022_01",),
    dst_namespace="prosite",
    is_a="sequence association",
)

PROTEIN_IN_PATHWAY = EdgeSpec(
    name="protein_in_pathway",
    schema_class="protein is in pathway",
    input_label="ProteinInPathway",
    ends="D",
    sources=("reactome",),
    versions=("v79",),
    is_a="gene to pathway association",
)

PROTEIN_INTERACTS_WITH_PROTEIN = EdgeSpec(
    name="protein_interacts_with_protein",
    schema_class="protein interacts with protein",
    input_label="ProteinInteractsWithProtein",
    ends="M",
    sources=("biogrid", "iid", "intact"),
    versions=("v4.4.207", "v2021-05", "v1.0.3"),
    properties=_props(("methods", STR_LIST), ("databases", STR_LIST), ("evidenceTypes", STR_LIST)),
    is_a="gene to gene association",
)

PROTEIN_SIMILARITY_PROTEIN = EdgeSpec(
    name="protein_similarity_protein",
    schema_class="protein is similar to protein",
    input_label="ProteinSimilarityProtein",
    ends="M",
    sources=("NA",),
    versions=("NA",),
    properties=_props(*_blast_block("blast12"), *_blast_block("blast21")),
    is_a="gene to gene association",
)

NODE_SPECS = (DRUG, DISORDER, GENE, PROTEIN, PATHWAY, SIGNATURE)

EDGE_SPECS = (
    DRUG_HAS_INDICATION,
    DISORDER_IS_SUBTYPE_OF_DISORDER,
    DRUG_HAS_CONTRAINDICATION,
    DRUG_HAS_TARGET,
    GENE_ASSOCIATED_WITH_DISORDER,
    IS_ISOFORM_OF,
    MOLECULE_SIMILARITY_MOLECULE,
    PROTEIN_ENCODED_BY,
    PROTEIN_HAS_SIGNATURE,
    PROTEIN_IN_PATHWAY,
    PROTEIN_INTERACTS_WITH_PROTEIN,
    PROTEIN_SIMILARITY_PROTEIN,
)

SCHEMA = GraphSchema(nodes=NODE_SPECS, edges=EDGE_SPECS, registry=REGISTRY, licences=LICENCES)

# Input tables the preset reads: entity tables first, then relation tables.
NODE_TABLES = tuple(s.name for s in NODE_SPECS)
EDGE_TABLES = tuple(s.name for s in EDGE_SPECS)
