"""Hand-derived interactor records, one per rule behaviour, resolved by the rule pack."""

from kgloom.operators.resolve import resolve_records, resolution_profile, unresolved_counts

COLUMNS = "row_id bigint, type string, source string, preferredIdentifierStr string, uniprotName string, preferredName string, pubmedIdStr string, uniqueKey string, ac string"

# (type, source, identifier, uniprotName, preferredName, pubmedIdStr, uniqueKey, ac, expected id, expected type)
CASES = [
    ("dna", "intact", "\tEBI-1\n", None, None, None, None, None, "intact:EBI-1", "intact_dna"),
    ("dna", "refseq", "bad", None, None, None, None, None, None, "dna"),
    ("dna", "refseq", "NM_0001.2", None, None, None, None, None, "refseq:NM_0001.2", "refseq_dna"),
    ("ds rna", "other", "URS00000000AB", None, None, None, None, None, "URS00000000AB", "rnacentral_dsrna"),
    ("protein", "uniprotkb", "P12345", "N1", None, None, None, None, "uniprot:N1", "uniprot_protein"),
    ("protein", "uniprotkb", "P12345-2", "N2", None, None, None, None, "uniprot:N2", "uniprot_protein_isoform"),
    ("protein", "uniprotkb", "A2BC19-2", "N3", None, None, None, None, "uniprot:N3", "uniprot_protein"),
    ("protein", "uniprotkb", "P12345_PRO_7", None, None, None, None, None, "P12345-PRO_7", "uniprot_protein_precursor"),
    ("protein", "uniprotkb", "P12345-PRO_7", None, None, None, None, None, "P12345-PRO_7", "uniprot_protein_precursor"),
    ("protein", "uniprotkb", "MI0000001", None, None, None, None, None, "mirbase:MI0000001", "mirbase_mirna"),
    ("protein", "uniprotkb", "DB00001", None, None, None, None, None, "drugbank:DB00001", "drugbank_protein"),
    ("protein", "uniprotkb", "P17861_P17861-2", "N4", None, None, None, None, None, "uniprot_protein_isoform"),
    ("protein", "uniprotkb", "P12345", None, None, None, None, None, None, "protein"),
    ("protein", "UniProtKB", "P12345", "N5", None, None, None, None, None, "protein"),
    ("protein", "chembl compound", "CHEMBL12", None, None, None, None, None, "chembl:12", "chembl_protein"),
    ("protein", "intact", "MINT-5", None, None, None, None, None, "intact:MINT-5", "intact_protein"),
    ("protein", "dip", "DIP-17N", None, None, None, None, None, "dip:DIP-17N", "dip_protein"),
    ("ds dna", "pubmed", "UPI00000000AB", None, None, None, None, None, "uniparc:UPI00000000AB", "uniprot_archive_dsdna"),
    ("ds dna", "ensembl", "UPI00000000AB", None, None, None, None, None, "ensembl:UPI00000000AB", "ensembl_dsdna"),
    ("ds dna", "pubmed", "123", None, None, None, None, None, "pubmed:123", "pubmed_dsdna"),
    ("snorna", "rnacentral", "URS00000000AB_9606", None, None, None, None, None, "rnacentral:URS00000000AB_9606", "snorna"),
    ("small molecule", "chebi", "1234567", None, None, None, None, None, None, "chebi_small_molecule"),
    ("small molecule", "chebi", " ", None, None, None, None, None, "chebi:", "chebi_small_molecule"),
    ("small molecule", "chebi", "CHEBI:15377", None, None, None, None, None, "chebi:15377", "chebi_small_molecule"),
    ("small molecule", "pubchem", "SID:9", None, None, None, None, None, "pubchem.substance:9", "pubchem_substance"),
    ("small molecule", "pubchem", "CID:9", None, None, None, None, None, "pubchem.compound:9", "pubchem_compound"),
    ("small molecule", "chembl", "junk", None, None, None, None, None, None, "chembl_small_molecule"),
    ("bioactive entity", "chebi", "CHEBI:1", None, None, None, None, None, "chebi:1", "chebi_small_molecule"),
    ("trna", "chebi", "bad", None, None, None, None, None, None, "trna"),
    ("stable complex", "complexportal", "CPX-1", None, None, None, None, None, None, "stable complex"),
    ("stable complex", "complex portal", "CPX-1", None, None, None, None, None, "complexportal:CPX-1", "complexportal_stable_complex"),
    ("complex", "other", "x", None, "CLOCK/ARNTL2", None, None, None, "complexportal:CPX-3230", "complexportal_complex"),
    ("gene", "anything", "ENSG1", None, None, None, None, None, "exac.gene:ENSG1", "gene"),
    ("molecule set", "intact", "whatever", None, None, None, None, None, "intact:whatever", "intact_molecule_set"),
    ("mirna", "mirbase", "MI000001", None, None, None, None, None, None, "mirna"),
    ("GraphPublication", None, None, None, None, "123", None, None, "pubmed:123", "GraphPublication"),
    ("GraphPublication", None, "x", None, None, "", None, None, None, "GraphPublication"),
    ("GraphOrganism", None, None, None, None, None, "org-1", None, "org-1", "GraphOrganism"),
    ("GraphEvidenceType", None, None, None, None, None, None, "EBI-9", "intact:EBI-9", "GraphEvidenceType"),
    ("GraphEvidenceType", None, None, None, None, None, None, None, None, "GraphEvidenceType"),
    ("dna", "intact", None, None, None, None, None, None, None, "dna"),
    ("dna", "intact", "", None, None, None, None, None, None, "dna"),
    ("no such type", "intact", "EBI-1", None, None, None, None, None, None, "no such type"),
    (None, "intact", "EBI-1", None, None, None, None, None, None, None),
]


def _records(spark):
    rows = [(i, *c[:8]) for i, c in enumerate(CASES)]
    return spark.createDataFrame(rows, COLUMNS)


def test_each_rule_hit_and_miss(spark):
    got = {r.row_id: (r.id, r.type) for r in resolve_records(_records(spark)).collect()}
    for i, case in enumerate(CASES):
        assert got[i] == (case[8], case[9]), case


def test_unresolved_counts_and_profile(spark):
    records = _records(spark)
    unresolved = {(r.type, r.source): r.unresolved for r in unresolved_counts(records).collect()}
    expected = {}
    for c in CASES:
        if c[8] is None:
            expected[(c[0], c[1])] = expected.get((c[0], c[1]), 0) + 1
    assert unresolved == expected
    profile = resolution_profile(records).collect()
    assert sum(r.records for r in profile) == len(CASES)
    assert sum(r.resolved for r in profile) == sum(1 for c in CASES if c[8] is not None)


def test_resolution_and_map_views_plan_without_shuffle_or_python(spark):
    from conftest import data_dir

    from kgloom.plans import interactions, records

    folder = data_dir("sf0.001")
    for df in (interactions.resolved_ids(spark, folder), records.all_edges(spark, folder)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
