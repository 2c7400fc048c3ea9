"""Rule pack resolving raw molecular-interactor records to canonical ids.

A record has an input type, a source database and an identifier ``x`` (the
raw identifier with surrounding white space removed). For each input type
the rules are tried in order; the first whose source test and pattern test
both pass gives the record's id and refined type. The patterns are
identifier formats of the source databases, each matched from the start of
``x``.
"""

from __future__ import annotations

from dataclasses import dataclass

# Identifier formats, as regular expressions matched from the start of the text.
PATTERNS = {
    "EBI": r"^EBI-",
    "CID": r"^CID:",
    "SID": r"^SID:",
    "HGNC": r"^HGNC:",
    "CHEBI": r"^CHEBI:",
    "CHEMBL": r"^CHEMBL",
    "SIGNOR": r"^SIGNOR-",
    "D6": r"^\d{0,6}$",
    "DB": r"^DB\d{5}$",
    "MINT": r"^MINT-",
    "D10": r"^\d{0,10}$",
    "CPX": r"^CPX-[0-9]+$",
    "MI": r"^MI\d{7}$",
    "DIP": r"^DIP(\:)?\-\d{1,}[ENXS]$",
    "UPI": r"^UPI[A-F0-9]{10}$",
    "URS": r"^URS[0-9A-F]{10}(\_\d+)?$",
    "REACT": r"^R-[A-Z]{3}-\d+(-\d+)?(\.\d+)?$",
    # UniProt accessions. The first alternative is anchored at the start only,
    # the second (O, P, Q accessions) at both ends, so "A2BC19-2" is a plain
    # accession while "P12345-2" is not.
    "UP": r"^([A-N,R-Z][0-9]([A-Z][A-Z, 0-9][A-Z, 0-9][0-9]){1,2})|^([O,P,Q][0-9][A-Z, 0-9][A-Z, 0-9][A-Z, 0-9][0-9])(\.\d+)?$",
    "UPBAD": r"^([A-N,R-Z][0-9]([A-Z][A-Z, 0-9][A-Z, 0-9][0-9]){1,2})|^([O,P,Q][0-9][A-Z, 0-9][A-Z, 0-9][A-Z, 0-9][0-9])(\.\d+)?_PRO_\d+$",
    "UPPRO": r"^([A-N,R-Z][0-9]([A-Z][A-Z, 0-9][A-Z, 0-9][0-9]){1,2})|^([O,P,Q][0-9][A-Z, 0-9][A-Z, 0-9][A-Z, 0-9][0-9])(\.\d+)?-PRO_\d+$",
    "UPISO": r"^([A-N,R-Z][0-9]([A-Z][A-Z, 0-9][A-Z, 0-9][0-9]){1,2})|^([O,P,Q][0-9][A-Z, 0-9][A-Z, 0-9][A-Z, 0-9][0-9])(\.\d+)?-\d+$",
    "ENS": r"^((ENS[FPTG]\d{11}(\.\d+)?)|(FB\w{2}\d{7})|(Y[A-Z]{2}\d{3}[a-zA-Z](\-[A-Z])?)|([A-Z_a-z0-9]+(\.)?(t)?(\d+)?([a-z])?))$",
    "REFSEQ": r"^(((AC|AP|NC|NG|NM|NP|NR|NT|NW|WP|XM|XP|XR|YP|ZP)_\d+)|(NZ\_[A-Z]{2,4}\d+))(\.\d+)?$",
}

ANY = None  # any source


@dataclass(frozen=True)
class Rule:
    """One resolution rule.

    ``source`` is one name, a tuple of names, or ``ANY``. ``pattern`` names an
    entry of PATTERNS (``None``: no test); ``equals`` instead requires ``x``
    (or ``column``) to equal a text exactly. ``make`` builds the id:
    ``("prefix", p)`` gives p + x, ``("bare",)`` gives x, ``("replace", a, b)``
    replaces every a in x by b, ``("column", p, c)`` gives p + column c,
    ``("const", v)`` gives v and ``("none",)`` gives null. ``out_type`` of
    ``None`` keeps the input type.
    """

    source: str | tuple[str, ...] | None
    pattern: str | None
    make: tuple
    out_type: str | None
    equals: str | None = None
    column: str | None = None


def _intact(t):
    return Rule("intact", "EBI", ("prefix", "intact:"), f"intact_{t}")


def _mint(t):
    return Rule("intact", "MINT", ("prefix", "intact:"), f"intact_{t}")


def _genbank(t, *sources):
    return Rule(tuple(sources), None, ("prefix", "genbank:"), f"genbank_{t}")


def _by_pattern(db, pattern, prefix, t):
    return Rule(db, pattern, ("prefix", prefix), f"{db}_{t}")


def _ensembl(t):
    return _by_pattern("ensembl", "ENS", "ensembl:", t)


def _reactome(t):
    return _by_pattern("reactome", "REACT", "reactome:", t)


def _refseq(t):
    return _by_pattern("refseq", "REFSEQ", "refseq:", t)


def _rnacentral(t):
    return _by_pattern("rnacentral", "URS", "rnacentral:", t)


def _signor(t):
    return _by_pattern("signor", "SIGNOR", "signor:", t)


def _entrez(t):
    return Rule("entrezgene/locuslink", None, ("prefix", "ncbigene:"), f"entrez_{t}")


def _dip(t):
    return _by_pattern("dip", "DIP", "dip:", t)


def _chebi(t):
    """chebi source: CHEBI: lower-cased, else up to six digits prefixed, else no id; type always refined."""
    return [
        Rule("chebi", "CHEBI", ("replace", "CHEBI:", "chebi:"), f"chebi_{t}"),
        Rule("chebi", "D6", ("prefix", "chebi:"), f"chebi_{t}"),
        Rule("chebi", None, ("none",), f"chebi_{t}"),
    ]


E, I, N, P = "ddbj/embl/genbank", "genbank identifier", "genbank_nucl_gi", "genbank_protein_gi"

RULES: dict[str, list[Rule]] = {
    "dna": [_intact("dna"), _genbank("dna", E, I), _ensembl("dna"), _reactome("dna"), _refseq("dna")],
    "ds rna": [
        Rule("intact", "EBI", ("bare",), "intact_dsrna"),
        Rule(ANY, "URS", ("bare",), "rnacentral_dsrna"),
        _refseq("dsrna"),
    ],
    "protein": [
        Rule("uniprotkb", "UP", ("column", "uniprot:", "uniprotName"), "uniprot_protein"),
        Rule("uniprotkb", "UPISO", ("column", "uniprot:", "uniprotName"), "uniprot_protein_isoform"),
        Rule("uniprotkb", "UPPRO", ("bare",), "uniprot_protein_precursor"),
        Rule("uniprotkb", "DB", ("prefix", "drugbank:"), "drugbank_protein"),
        Rule("uniprotkb", "MI", ("prefix", "mirbase:"), "mirbase_mirna"),
        Rule("uniprotkb", "UPBAD", ("replace", "_PRO", "-PRO"), "uniprot_protein_precursor"),
        Rule("uniprotkb", None, ("none",), "uniprot_protein_isoform", equals="P17861_P17861-2"),
        Rule("chembl compound", "CHEMBL", ("replace", "CHEMBL", "chembl:"), "chembl_protein"),
        Rule("chembl compound", "D10", ("prefix", "chembl:"), "chembl_protein"),
        _intact("protein"),
        _mint("protein"),
        Rule("uniparc", "UPI", ("prefix", "uniparc:"), "uniprot_archive_protein"),
        _entrez("protein"),
        _genbank("protein", P, I, E, N),
        _dip("protein"),
        Rule("ipi", None, ("prefix", "ipi:"), "ipi_protein"),
        _refseq("protein"),
        _ensembl("protein"),
    ],
    "ds dna": [
        _intact("dsdna"),
        _ensembl("dsdna"),
        Rule(ANY, "UPI", ("prefix", "uniparc:"), "uniprot_archive_dsdna"),
        _genbank("dsdna", E),
        Rule("pubmed", None, ("prefix", "pubmed:"), "pubmed_dsdna"),
        _refseq("dsdna"),
    ],
    "ss dna": [_intact("ssdna"), *_chebi("ssdna"), _genbank("ssdna", N, E), _ensembl("ssdna")],
    "snrna": [_intact("snrna"), _rnacentral("snrna"), _ensembl("snrna"), _genbank("snrna", E)],
    "snorna": [Rule("rnacentral", "URS", ("prefix", "rnacentral:"), None)],
    "lncrna": [_intact("lncrna"), _refseq("lncrna"), _rnacentral("lncrna"), _ensembl("lncrna")],
    "xenobiotic": [
        *_chebi("xenobiotic"),
        Rule("pubchem", "CID", ("replace", "CID:", "pubchem.compound:"), "pubchem_xenobiotic"),
    ],
    "poly a": _chebi("poly_a"),
    "rrna": [_intact("rrna"), _rnacentral("rrna"), _genbank("rrna", E), _ensembl("rrna"), _entrez("rrna")],
    "gene": [Rule(ANY, None, ("prefix", "exac.gene:"), None)],
    "phenotype": [_signor("phenotype")],
    "stable complex": [Rule("complex portal", "CPX", ("prefix", "complexportal:"), "complexportal_stable_complex")],
    "grna": [_intact("grna"), _rnacentral("grna")],
    "mrna": [
        _ensembl("mrna"),
        _intact("mrna"),
        _genbank("mrna", E, I),
        _refseq("mrna"),
        Rule("hgnc", "HGNC", ("replace", "HGNC:", "hgnc:"), "hgnc_mrna"),
    ],
    "small molecule": [
        Rule("chebi", "D6", ("prefix", "chebi:"), "chebi_small_molecule"),
        Rule("chebi", "CHEBI", ("replace", "CHEBI:", "chebi:"), "chebi_small_molecule"),
        Rule("chebi", None, ("none",), "chebi_small_molecule"),
        Rule("intact", "EBI", ("bare",), "intact_small_molecule"),
        Rule("pubchem", "CID", ("replace", "CID:", "pubchem.compound:"), "pubchem_compound"),
        Rule("pubchem", "SID", ("replace", "SID:", "pubchem.substance:"), "pubchem_substance"),
        Rule("chembl", "CHEMBL", ("replace", "CHEMBL", "chembl:"), "chembl_small_molecule"),
        Rule("chembl", "D10", ("prefix", "chembl:"), "chembl_small_molecule"),
        Rule("chembl", None, ("none",), "chembl_small_molecule"),
    ],
    "rna": [
        _intact("rna"),
        _rnacentral("rna"),
        _reactome("rna"),
        _genbank("rna", N, E),
        _entrez("rna"),
        _refseq("rna"),
        _ensembl("rna"),
    ],
    "molecule set": [
        Rule("intact", None, ("prefix", "intact:"), "intact_molecule_set"),
        Rule("uniprotkb", None, ("prefix", "uniprot:"), "uniprot_molecule_set"),
        _signor("molecule_set"),
    ],
    "mirna": [_rnacentral("mirna"), _ensembl("mirna"), Rule("mirbase", "MI", ("prefix", "mirbase:"), "mirbase_mirna")],
    "stimulus": [_signor("stimulus")],
    "peptide": [
        _intact("peptide"),
        _mint("peptide"),
        _dip("peptide"),
        Rule("uniprotkb", "UP", ("prefix", "uniprot:"), "uniprot_peptide"),
        Rule("uniprotkb", "UPPRO", ("prefix", "uniprot:"), "uniprot_peptide_precursor"),
    ],
    "complex": [
        _signor("complex"),
        Rule("complexportal", "CPX", ("prefix", "complexportal:"), "complexportal_complex"),
        Rule("complexportal", "SIGNOR", ("prefix", "signor:"), "signor_complex"),
        Rule(ANY, None, ("const", "complexportal:CPX-3230"), "complexportal_complex", equals="CLOCK/ARNTL2", column="preferredName"),
    ],
    "nucleic acid": [_intact("nucleic_acid"), _genbank("nucleic_acid", E, I), _ensembl("nucleic_acid")],
    "bioactive entity": _chebi("small_molecule"),
    "trna": [
        _genbank("trna", E),
        _ensembl("trna"),
        Rule("chebi", "CHEBI", ("replace", "CHEBI:", "chebi:"), "chebi_trna"),
        Rule("chebi", "D6", ("prefix", "chebi:"), "chebi_trna"),
        Rule("chebi", None, ("none",), None),
        _rnacentral("trna"),
    ],
    "unknown participant": [_reactome("unknown_participant"), _signor("unknown_participant")],
}

# Metadata records keyed from their own column rather than the identifier.
METADATA_TYPES = ("GraphPublication", "GraphOrganism", "GraphExperiment", "GraphEvidenceType")

# Input types by family, for the per-family jobs.
FAMILIES = {
    "protein": ("protein", "peptide"),
    "dna": ("dna", "ds dna", "ss dna", "gene", "nucleic acid"),
    "rna": ("ds rna", "snrna", "snorna", "lncrna", "rrna", "grna", "mrna", "rna", "mirna", "trna"),
    "chemical": ("small molecule", "xenobiotic", "poly a", "bioactive entity"),
    "complex": ("complex", "stable complex", "molecule set", "phenotype", "stimulus", "unknown participant"),
    "metadata": METADATA_TYPES,
}
