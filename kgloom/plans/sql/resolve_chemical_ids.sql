-- Resolution of the small molecule, xenobiotic, poly a, bioactive entity records.
SELECT row_id, id, type FROM (SELECT row_id, r.id AS id, r.type AS type, input_type, source FROM (
SELECT row_id, type AS input_type, source,
  CASE WHEN type IN ('GraphPublication', 'GraphOrganism', 'GraphExperiment', 'GraphEvidenceType') THEN CASE type WHEN 'GraphPublication' THEN {'id': CASE WHEN pubmedIdStr <> '' THEN 'pubmed:' || pubmedIdStr END, 'type': type} WHEN 'GraphOrganism' THEN {'id': uniqueKey, 'type': type} WHEN 'GraphExperiment' THEN {'id': uniqueKey, 'type': type} ELSE {'id': CASE WHEN regexp_matches(ac, '^EBI-') THEN 'intact:' || ac END, 'type': type} END
       WHEN preferredIdentifierStr IS NULL OR preferredIdentifierStr = '' THEN {'id': NULL, 'type': type}
       ELSE CASE type WHEN 'dna' THEN (CASE WHEN source = 'intact' AND regexp_matches(x, '^EBI-') THEN {'id': 'intact:' || x, 'type': 'intact_dna'} WHEN source IN ('ddbj/embl/genbank', 'genbank identifier') THEN {'id': 'genbank:' || x, 'type': 'genbank_dna'} WHEN source = 'ensembl' AND regexp_matches(x, '^(?:ENS[FPTG]\d{11}(?:\.\d+)?|FB\w{2}\d{7}|Y[A-Z]{2}\d{3}[a-zA-Z](?:-[A-Z])?|[A-Z_a-z0-9]+\.?t?\d*[a-z]?)$') THEN {'id': 'ensembl:' || x, 'type': 'ensembl_dna'} WHEN source = 'reactome' AND regexp_matches(x, '^R-[A-Z]{3}-\d+(-\d+)?(\.\d+)?$') THEN {'id': 'reactome:' || x, 'type': 'reactome_dna'} WHEN source = 'refseq' AND regexp_matches(x, '^(?:(?:AC|AP|NC|NG|NM|NP|NR|NT|NW|WP|XM|XP|XR|YP|ZP)_\d+|NZ_[A-Z]{2,4}\d+)(?:\.\d+)?$') THEN {'id': 'refseq:' || x, 'type': 'refseq_dna'} ELSE {'id': NULL, 'type': type} END) WHEN 'ds rna' THEN (CASE WHEN source = 'intact' AND regexp_matches(x, '^EBI-') THEN {'id': x, 'type': 'intact_dsrna'} WHEN regexp_matches(x, '^URS[0-9A-F]{10}(_\d+)?$') THEN {'id': x, 'type': 'rnacentral_dsrna'} WHEN source = 'refseq' AND regexp_matches(x, '^(?:(?:AC|AP|NC|NG|NM|NP|NR|NT|NW|WP|XM|XP|XR|YP|ZP)_\d+|NZ_[A-Z]{2,4}\d+)(?:\.\d+)?$') THEN {'id': 'refseq:' || x, 'type': 'refseq_dsrna'} ELSE {'id': NULL, 'type': type} END) WHEN 'protein' THEN (CASE WHEN source = 'uniprotkb' AND regexp_matches(x, '^(?:[A-N,R-Z][0-9](?:[A-Z][A-Z, 0-9][A-Z, 0-9][0-9]){1,2}|[O,P,Q][0-9][A-Z, 0-9]{3}[0-9](?:\.\d+)?$)') THEN {'id': CASE WHEN uniprotName IS NULL THEN NULL ELSE 'uniprot:' || uniprotName END, 'type': CASE WHEN uniprotName IS NULL THEN type ELSE 'uniprot_protein' END} WHEN source = 'uniprotkb' AND regexp_matches(x, '^(?:[A-N,R-Z][0-9](?:[A-Z][A-Z, 0-9][A-Z, 0-9][0-9]){1,2}|[O,P,Q][0-9][A-Z, 0-9]{3}[0-9](?:\.\d+)?-\d+$)') THEN {'id': CASE WHEN uniprotName IS NULL THEN NULL ELSE 'uniprot:' || uniprotName END, 'type': CASE WHEN uniprotName IS NULL THEN type ELSE 'uniprot_protein_isoform' END} WHEN source = 'uniprotkb' AND regexp_matches(x, '^(?:[A-N,R-Z][0-9](?:[A-Z][A-Z, 0-9][A-Z, 0-9][0-9]){1,2}|[O,P,Q][0-9][A-Z, 0-9]{3}[0-9](?:\.\d+)?-PRO_\d+$)') THEN {'id': x, 'type': 'uniprot_protein_precursor'} WHEN source = 'uniprotkb' AND regexp_matches(x, '^DB\d{5}$') THEN {'id': 'drugbank:' || x, 'type': 'drugbank_protein'} WHEN source = 'uniprotkb' AND regexp_matches(x, '^MI\d{7}$') THEN {'id': 'mirbase:' || x, 'type': 'mirbase_mirna'} WHEN source = 'uniprotkb' AND regexp_matches(x, '^(?:[A-N,R-Z][0-9](?:[A-Z][A-Z, 0-9][A-Z, 0-9][0-9]){1,2}|[O,P,Q][0-9][A-Z, 0-9]{3}[0-9](?:\.\d+)?_PRO_\d+$)') THEN {'id': replace(x, '_PRO', '-PRO'), 'type': 'uniprot_protein_precursor'} WHEN source = 'uniprotkb' AND x = 'P17861_P17861-2' THEN {'id': NULL, 'type': 'uniprot_protein_isoform'} WHEN source = 'chembl compound' AND regexp_matches(x, '^CHEMBL') THEN {'id': replace(x, 'CHEMBL', 'chembl:'), 'type': 'chembl_protein'} WHEN source = 'chembl compound' AND regexp_matches(x, '^\d{0,10}$') THEN {'id': 'chembl:' || x, 'type': 'chembl_protein'} WHEN source = 'intact' AND regexp_matches(x, '^EBI-') THEN {'id': 'intact:' || x, 'type': 'intact_protein'} WHEN source = 'intact' AND regexp_matches(x, '^MINT-') THEN {'id': 'intact:' || x, 'type': 'intact_protein'} WHEN source = 'uniparc' AND regexp_matches(x, '^UPI[A-F0-9]{10}$') THEN {'id': 'uniparc:' || x, 'type': 'uniprot_archive_protein'} WHEN source = 'entrezgene/locuslink' THEN {'id': 'ncbigene:' || x, 'type': 'entrez_protein'} WHEN source IN ('genbank_protein_gi', 'genbank identifier', 'ddbj/embl/genbank', 'genbank_nucl_gi') THEN {'id': 'genbank:' || x, 'type': 'genbank_protein'} WHEN source = 'dip' AND regexp_matches(x, '^DIP:?-\d+[ENXS]$') THEN {'id': 'dip:' || x, 'type': 'dip_protein'} WHEN source = 'ipi' THEN {'id': 'ipi:' || x, 'type': 'ipi_protein'} WHEN source = 'refseq' AND regexp_matches(x, '^(?:(?:AC|AP|NC|NG|NM|NP|NR|NT|NW|WP|XM|XP|XR|YP|ZP)_\d+|NZ_[A-Z]{2,4}\d+)(?:\.\d+)?$') THEN {'id': 'refseq:' || x, 'type': 'refseq_protein'} WHEN source = 'ensembl' AND regexp_matches(x, '^(?:ENS[FPTG]\d{11}(?:\.\d+)?|FB\w{2}\d{7}|Y[A-Z]{2}\d{3}[a-zA-Z](?:-[A-Z])?|[A-Z_a-z0-9]+\.?t?\d*[a-z]?)$') THEN {'id': 'ensembl:' || x, 'type': 'ensembl_protein'} ELSE {'id': NULL, 'type': type} END) WHEN 'ds dna' THEN (CASE WHEN source = 'intact' AND regexp_matches(x, '^EBI-') THEN {'id': 'intact:' || x, 'type': 'intact_dsdna'} WHEN source = 'ensembl' AND regexp_matches(x, '^(?:ENS[FPTG]\d{11}(?:\.\d+)?|FB\w{2}\d{7}|Y[A-Z]{2}\d{3}[a-zA-Z](?:-[A-Z])?|[A-Z_a-z0-9]+\.?t?\d*[a-z]?)$') THEN {'id': 'ensembl:' || x, 'type': 'ensembl_dsdna'} WHEN regexp_matches(x, '^UPI[A-F0-9]{10}$') THEN {'id': 'uniparc:' || x, 'type': 'uniprot_archive_dsdna'} WHEN source = 'ddbj/embl/genbank' THEN {'id': 'genbank:' || x, 'type': 'genbank_dsdna'} WHEN source = 'pubmed' THEN {'id': 'pubmed:' || x, 'type': 'pubmed_dsdna'} WHEN source = 'refseq' AND regexp_matches(x, '^(?:(?:AC|AP|NC|NG|NM|NP|NR|NT|NW|WP|XM|XP|XR|YP|ZP)_\d+|NZ_[A-Z]{2,4}\d+)(?:\.\d+)?$') THEN {'id': 'refseq:' || x, 'type': 'refseq_dsdna'} ELSE {'id': NULL, 'type': type} END) WHEN 'ss dna' THEN (CASE WHEN source = 'intact' AND regexp_matches(x, '^EBI-') THEN {'id': 'intact:' || x, 'type': 'intact_ssdna'} WHEN source = 'chebi' AND regexp_matches(x, '^CHEBI:') THEN {'id': replace(x, 'CHEBI:', 'chebi:'), 'type': 'chebi_ssdna'} WHEN source = 'chebi' AND regexp_matches(x, '^\d{0,6}$') THEN {'id': 'chebi:' || x, 'type': 'chebi_ssdna'} WHEN source = 'chebi' THEN {'id': NULL, 'type': 'chebi_ssdna'} WHEN source IN ('genbank_nucl_gi', 'ddbj/embl/genbank') THEN {'id': 'genbank:' || x, 'type': 'genbank_ssdna'} WHEN source = 'ensembl' AND regexp_matches(x, '^(?:ENS[FPTG]\d{11}(?:\.\d+)?|FB\w{2}\d{7}|Y[A-Z]{2}\d{3}[a-zA-Z](?:-[A-Z])?|[A-Z_a-z0-9]+\.?t?\d*[a-z]?)$') THEN {'id': 'ensembl:' || x, 'type': 'ensembl_ssdna'} ELSE {'id': NULL, 'type': type} END) WHEN 'snrna' THEN (CASE WHEN source = 'intact' AND regexp_matches(x, '^EBI-') THEN {'id': 'intact:' || x, 'type': 'intact_snrna'} WHEN source = 'rnacentral' AND regexp_matches(x, '^URS[0-9A-F]{10}(_\d+)?$') THEN {'id': 'rnacentral:' || x, 'type': 'rnacentral_snrna'} WHEN source = 'ensembl' AND regexp_matches(x, '^(?:ENS[FPTG]\d{11}(?:\.\d+)?|FB\w{2}\d{7}|Y[A-Z]{2}\d{3}[a-zA-Z](?:-[A-Z])?|[A-Z_a-z0-9]+\.?t?\d*[a-z]?)$') THEN {'id': 'ensembl:' || x, 'type': 'ensembl_snrna'} WHEN source = 'ddbj/embl/genbank' THEN {'id': 'genbank:' || x, 'type': 'genbank_snrna'} ELSE {'id': NULL, 'type': type} END) WHEN 'snorna' THEN (CASE WHEN source = 'rnacentral' AND regexp_matches(x, '^URS[0-9A-F]{10}(_\d+)?$') THEN {'id': 'rnacentral:' || x, 'type': type} ELSE {'id': NULL, 'type': type} END) WHEN 'lncrna' THEN (CASE WHEN source = 'intact' AND regexp_matches(x, '^EBI-') THEN {'id': 'intact:' || x, 'type': 'intact_lncrna'} WHEN source = 'refseq' AND regexp_matches(x, '^(?:(?:AC|AP|NC|NG|NM|NP|NR|NT|NW|WP|XM|XP|XR|YP|ZP)_\d+|NZ_[A-Z]{2,4}\d+)(?:\.\d+)?$') THEN {'id': 'refseq:' || x, 'type': 'refseq_lncrna'} WHEN source = 'rnacentral' AND regexp_matches(x, '^URS[0-9A-F]{10}(_\d+)?$') THEN {'id': 'rnacentral:' || x, 'type': 'rnacentral_lncrna'} WHEN source = 'ensembl' AND regexp_matches(x, '^(?:ENS[FPTG]\d{11}(?:\.\d+)?|FB\w{2}\d{7}|Y[A-Z]{2}\d{3}[a-zA-Z](?:-[A-Z])?|[A-Z_a-z0-9]+\.?t?\d*[a-z]?)$') THEN {'id': 'ensembl:' || x, 'type': 'ensembl_lncrna'} ELSE {'id': NULL, 'type': type} END) WHEN 'xenobiotic' THEN (CASE WHEN source = 'chebi' AND regexp_matches(x, '^CHEBI:') THEN {'id': replace(x, 'CHEBI:', 'chebi:'), 'type': 'chebi_xenobiotic'} WHEN source = 'chebi' AND regexp_matches(x, '^\d{0,6}$') THEN {'id': 'chebi:' || x, 'type': 'chebi_xenobiotic'} WHEN source = 'chebi' THEN {'id': NULL, 'type': 'chebi_xenobiotic'} WHEN source = 'pubchem' AND regexp_matches(x, '^CID:') THEN {'id': replace(x, 'CID:', 'pubchem.compound:'), 'type': 'pubchem_xenobiotic'} ELSE {'id': NULL, 'type': type} END) WHEN 'poly a' THEN (CASE WHEN source = 'chebi' AND regexp_matches(x, '^CHEBI:') THEN {'id': replace(x, 'CHEBI:', 'chebi:'), 'type': 'chebi_poly_a'} WHEN source = 'chebi' AND regexp_matches(x, '^\d{0,6}$') THEN {'id': 'chebi:' || x, 'type': 'chebi_poly_a'} WHEN source = 'chebi' THEN {'id': NULL, 'type': 'chebi_poly_a'} ELSE {'id': NULL, 'type': type} END) WHEN 'rrna' THEN (CASE WHEN source = 'intact' AND regexp_matches(x, '^EBI-') THEN {'id': 'intact:' || x, 'type': 'intact_rrna'} WHEN source = 'rnacentral' AND regexp_matches(x, '^URS[0-9A-F]{10}(_\d+)?$') THEN {'id': 'rnacentral:' || x, 'type': 'rnacentral_rrna'} WHEN source = 'ddbj/embl/genbank' THEN {'id': 'genbank:' || x, 'type': 'genbank_rrna'} WHEN source = 'ensembl' AND regexp_matches(x, '^(?:ENS[FPTG]\d{11}(?:\.\d+)?|FB\w{2}\d{7}|Y[A-Z]{2}\d{3}[a-zA-Z](?:-[A-Z])?|[A-Z_a-z0-9]+\.?t?\d*[a-z]?)$') THEN {'id': 'ensembl:' || x, 'type': 'ensembl_rrna'} WHEN source = 'entrezgene/locuslink' THEN {'id': 'ncbigene:' || x, 'type': 'entrez_rrna'} ELSE {'id': NULL, 'type': type} END) WHEN 'gene' THEN (CASE WHEN true THEN {'id': 'exac.gene:' || x, 'type': type} ELSE {'id': NULL, 'type': type} END) WHEN 'phenotype' THEN (CASE WHEN source = 'signor' AND regexp_matches(x, '^SIGNOR-') THEN {'id': 'signor:' || x, 'type': 'signor_phenotype'} ELSE {'id': NULL, 'type': type} END) WHEN 'stable complex' THEN (CASE WHEN source = 'complex portal' AND regexp_matches(x, '^CPX-[0-9]+$') THEN {'id': 'complexportal:' || x, 'type': 'complexportal_stable_complex'} ELSE {'id': NULL, 'type': type} END) WHEN 'grna' THEN (CASE WHEN source = 'intact' AND regexp_matches(x, '^EBI-') THEN {'id': 'intact:' || x, 'type': 'intact_grna'} WHEN source = 'rnacentral' AND regexp_matches(x, '^URS[0-9A-F]{10}(_\d+)?$') THEN {'id': 'rnacentral:' || x, 'type': 'rnacentral_grna'} ELSE {'id': NULL, 'type': type} END) WHEN 'mrna' THEN (CASE WHEN source = 'ensembl' AND regexp_matches(x, '^(?:ENS[FPTG]\d{11}(?:\.\d+)?|FB\w{2}\d{7}|Y[A-Z]{2}\d{3}[a-zA-Z](?:-[A-Z])?|[A-Z_a-z0-9]+\.?t?\d*[a-z]?)$') THEN {'id': 'ensembl:' || x, 'type': 'ensembl_mrna'} WHEN source = 'intact' AND regexp_matches(x, '^EBI-') THEN {'id': 'intact:' || x, 'type': 'intact_mrna'} WHEN source IN ('ddbj/embl/genbank', 'genbank identifier') THEN {'id': 'genbank:' || x, 'type': 'genbank_mrna'} WHEN source = 'refseq' AND regexp_matches(x, '^(?:(?:AC|AP|NC|NG|NM|NP|NR|NT|NW|WP|XM|XP|XR|YP|ZP)_\d+|NZ_[A-Z]{2,4}\d+)(?:\.\d+)?$') THEN {'id': 'refseq:' || x, 'type': 'refseq_mrna'} WHEN source = 'hgnc' AND regexp_matches(x, '^HGNC:') THEN {'id': replace(x, 'HGNC:', 'hgnc:'), 'type': 'hgnc_mrna'} ELSE {'id': NULL, 'type': type} END) WHEN 'small molecule' THEN (CASE WHEN source = 'chebi' AND regexp_matches(x, '^\d{0,6}$') THEN {'id': 'chebi:' || x, 'type': 'chebi_small_molecule'} WHEN source = 'chebi' AND regexp_matches(x, '^CHEBI:') THEN {'id': replace(x, 'CHEBI:', 'chebi:'), 'type': 'chebi_small_molecule'} WHEN source = 'chebi' THEN {'id': NULL, 'type': 'chebi_small_molecule'} WHEN source = 'intact' AND regexp_matches(x, '^EBI-') THEN {'id': x, 'type': 'intact_small_molecule'} WHEN source = 'pubchem' AND regexp_matches(x, '^CID:') THEN {'id': replace(x, 'CID:', 'pubchem.compound:'), 'type': 'pubchem_compound'} WHEN source = 'pubchem' AND regexp_matches(x, '^SID:') THEN {'id': replace(x, 'SID:', 'pubchem.substance:'), 'type': 'pubchem_substance'} WHEN source = 'chembl' AND regexp_matches(x, '^CHEMBL') THEN {'id': replace(x, 'CHEMBL', 'chembl:'), 'type': 'chembl_small_molecule'} WHEN source = 'chembl' AND regexp_matches(x, '^\d{0,10}$') THEN {'id': 'chembl:' || x, 'type': 'chembl_small_molecule'} WHEN source = 'chembl' THEN {'id': NULL, 'type': 'chembl_small_molecule'} ELSE {'id': NULL, 'type': type} END) WHEN 'rna' THEN (CASE WHEN source = 'intact' AND regexp_matches(x, '^EBI-') THEN {'id': 'intact:' || x, 'type': 'intact_rna'} WHEN source = 'rnacentral' AND regexp_matches(x, '^URS[0-9A-F]{10}(_\d+)?$') THEN {'id': 'rnacentral:' || x, 'type': 'rnacentral_rna'} WHEN source = 'reactome' AND regexp_matches(x, '^R-[A-Z]{3}-\d+(-\d+)?(\.\d+)?$') THEN {'id': 'reactome:' || x, 'type': 'reactome_rna'} WHEN source IN ('genbank_nucl_gi', 'ddbj/embl/genbank') THEN {'id': 'genbank:' || x, 'type': 'genbank_rna'} WHEN source = 'entrezgene/locuslink' THEN {'id': 'ncbigene:' || x, 'type': 'entrez_rna'} WHEN source = 'refseq' AND regexp_matches(x, '^(?:(?:AC|AP|NC|NG|NM|NP|NR|NT|NW|WP|XM|XP|XR|YP|ZP)_\d+|NZ_[A-Z]{2,4}\d+)(?:\.\d+)?$') THEN {'id': 'refseq:' || x, 'type': 'refseq_rna'} WHEN source = 'ensembl' AND regexp_matches(x, '^(?:ENS[FPTG]\d{11}(?:\.\d+)?|FB\w{2}\d{7}|Y[A-Z]{2}\d{3}[a-zA-Z](?:-[A-Z])?|[A-Z_a-z0-9]+\.?t?\d*[a-z]?)$') THEN {'id': 'ensembl:' || x, 'type': 'ensembl_rna'} ELSE {'id': NULL, 'type': type} END) WHEN 'molecule set' THEN (CASE WHEN source = 'intact' THEN {'id': 'intact:' || x, 'type': 'intact_molecule_set'} WHEN source = 'uniprotkb' THEN {'id': 'uniprot:' || x, 'type': 'uniprot_molecule_set'} WHEN source = 'signor' AND regexp_matches(x, '^SIGNOR-') THEN {'id': 'signor:' || x, 'type': 'signor_molecule_set'} ELSE {'id': NULL, 'type': type} END) WHEN 'mirna' THEN (CASE WHEN source = 'rnacentral' AND regexp_matches(x, '^URS[0-9A-F]{10}(_\d+)?$') THEN {'id': 'rnacentral:' || x, 'type': 'rnacentral_mirna'} WHEN source = 'ensembl' AND regexp_matches(x, '^(?:ENS[FPTG]\d{11}(?:\.\d+)?|FB\w{2}\d{7}|Y[A-Z]{2}\d{3}[a-zA-Z](?:-[A-Z])?|[A-Z_a-z0-9]+\.?t?\d*[a-z]?)$') THEN {'id': 'ensembl:' || x, 'type': 'ensembl_mirna'} WHEN source = 'mirbase' AND regexp_matches(x, '^MI\d{7}$') THEN {'id': 'mirbase:' || x, 'type': 'mirbase_mirna'} ELSE {'id': NULL, 'type': type} END) WHEN 'stimulus' THEN (CASE WHEN source = 'signor' AND regexp_matches(x, '^SIGNOR-') THEN {'id': 'signor:' || x, 'type': 'signor_stimulus'} ELSE {'id': NULL, 'type': type} END) WHEN 'peptide' THEN (CASE WHEN source = 'intact' AND regexp_matches(x, '^EBI-') THEN {'id': 'intact:' || x, 'type': 'intact_peptide'} WHEN source = 'intact' AND regexp_matches(x, '^MINT-') THEN {'id': 'intact:' || x, 'type': 'intact_peptide'} WHEN source = 'dip' AND regexp_matches(x, '^DIP:?-\d+[ENXS]$') THEN {'id': 'dip:' || x, 'type': 'dip_peptide'} WHEN source = 'uniprotkb' AND regexp_matches(x, '^(?:[A-N,R-Z][0-9](?:[A-Z][A-Z, 0-9][A-Z, 0-9][0-9]){1,2}|[O,P,Q][0-9][A-Z, 0-9]{3}[0-9](?:\.\d+)?$)') THEN {'id': 'uniprot:' || x, 'type': 'uniprot_peptide'} WHEN source = 'uniprotkb' AND regexp_matches(x, '^(?:[A-N,R-Z][0-9](?:[A-Z][A-Z, 0-9][A-Z, 0-9][0-9]){1,2}|[O,P,Q][0-9][A-Z, 0-9]{3}[0-9](?:\.\d+)?-PRO_\d+$)') THEN {'id': 'uniprot:' || x, 'type': 'uniprot_peptide_precursor'} ELSE {'id': NULL, 'type': type} END) WHEN 'complex' THEN (CASE WHEN source = 'signor' AND regexp_matches(x, '^SIGNOR-') THEN {'id': 'signor:' || x, 'type': 'signor_complex'} WHEN source = 'complexportal' AND regexp_matches(x, '^CPX-[0-9]+$') THEN {'id': 'complexportal:' || x, 'type': 'complexportal_complex'} WHEN source = 'complexportal' AND regexp_matches(x, '^SIGNOR-') THEN {'id': 'signor:' || x, 'type': 'signor_complex'} WHEN preferredName = 'CLOCK/ARNTL2' THEN {'id': 'complexportal:CPX-3230', 'type': 'complexportal_complex'} ELSE {'id': NULL, 'type': type} END) WHEN 'nucleic acid' THEN (CASE WHEN source = 'intact' AND regexp_matches(x, '^EBI-') THEN {'id': 'intact:' || x, 'type': 'intact_nucleic_acid'} WHEN source IN ('ddbj/embl/genbank', 'genbank identifier') THEN {'id': 'genbank:' || x, 'type': 'genbank_nucleic_acid'} WHEN source = 'ensembl' AND regexp_matches(x, '^(?:ENS[FPTG]\d{11}(?:\.\d+)?|FB\w{2}\d{7}|Y[A-Z]{2}\d{3}[a-zA-Z](?:-[A-Z])?|[A-Z_a-z0-9]+\.?t?\d*[a-z]?)$') THEN {'id': 'ensembl:' || x, 'type': 'ensembl_nucleic_acid'} ELSE {'id': NULL, 'type': type} END) WHEN 'bioactive entity' THEN (CASE WHEN source = 'chebi' AND regexp_matches(x, '^CHEBI:') THEN {'id': replace(x, 'CHEBI:', 'chebi:'), 'type': 'chebi_small_molecule'} WHEN source = 'chebi' AND regexp_matches(x, '^\d{0,6}$') THEN {'id': 'chebi:' || x, 'type': 'chebi_small_molecule'} WHEN source = 'chebi' THEN {'id': NULL, 'type': 'chebi_small_molecule'} ELSE {'id': NULL, 'type': type} END) WHEN 'trna' THEN (CASE WHEN source = 'ddbj/embl/genbank' THEN {'id': 'genbank:' || x, 'type': 'genbank_trna'} WHEN source = 'ensembl' AND regexp_matches(x, '^(?:ENS[FPTG]\d{11}(?:\.\d+)?|FB\w{2}\d{7}|Y[A-Z]{2}\d{3}[a-zA-Z](?:-[A-Z])?|[A-Z_a-z0-9]+\.?t?\d*[a-z]?)$') THEN {'id': 'ensembl:' || x, 'type': 'ensembl_trna'} WHEN source = 'chebi' AND regexp_matches(x, '^CHEBI:') THEN {'id': replace(x, 'CHEBI:', 'chebi:'), 'type': 'chebi_trna'} WHEN source = 'chebi' AND regexp_matches(x, '^\d{0,6}$') THEN {'id': 'chebi:' || x, 'type': 'chebi_trna'} WHEN source = 'chebi' THEN {'id': NULL, 'type': type} WHEN source = 'rnacentral' AND regexp_matches(x, '^URS[0-9A-F]{10}(_\d+)?$') THEN {'id': 'rnacentral:' || x, 'type': 'rnacentral_trna'} ELSE {'id': NULL, 'type': type} END) WHEN 'unknown participant' THEN (CASE WHEN source = 'reactome' AND regexp_matches(x, '^R-[A-Z]{3}-\d+(-\d+)?(\.\d+)?$') THEN {'id': 'reactome:' || x, 'type': 'reactome_unknown_participant'} WHEN source = 'signor' AND regexp_matches(x, '^SIGNOR-') THEN {'id': 'signor:' || x, 'type': 'signor_unknown_participant'} ELSE {'id': NULL, 'type': type} END) ELSE {'id': NULL, 'type': type} END END AS r
FROM (SELECT *, regexp_replace(preferredIdentifierStr, '^[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS x FROM interactor_records))) WHERE input_type IN ('small molecule', 'xenobiotic', 'poly a', 'bioactive entity')
