-- Records each class selects: its own records at distance 0 and its subclasses' records one step up.
WITH selects(kind, label, class, distance) AS (VALUES ('node', 'drugbank', 'drug', 0), ('node', 'mondo', 'disorder', 0), ('node', 'mondo', 'disease', 1), ('node', 'entrez', 'gene', 0), ('node', 'uniprot', 'protein', 0), ('node', 'reactome', 'pathway', 0), ('node', 'prosite', 'signature', 0), ('node', 'prosite', 'nucleic acid sequence motif', 1), ('edge', 'DrugHasIndication', 'drug indicated for disease', 0), ('edge', 'DrugHasIndication', 'chemical or drug or treatment to disease or phenotypic feature association', 1), ('edge', 'DisorderIsSubtypeOfDisorder', 'disorder is subtype of disorder', 0), ('edge', 'DisorderIsSubtypeOfDisorder', 'entity to disease association', 1), ('edge', 'DrugHasContraindication', 'drug contraindicated for disease', 0), ('edge', 'DrugHasContraindication', 'chemical or drug or treatment to disease or phenotypic feature association', 1), ('edge', 'DrugHasTarget', 'drug has target protein', 0), ('edge', 'DrugHasTarget', 'drug to gene association', 1), ('edge', 'GeneAssociatedWithDisorder', 'gene associated with disorder', 0), ('edge', 'GeneAssociatedWithDisorder', 'gene to disease association', 1), ('edge', 'IsIsoformOf', 'protein is isoform of protein', 0), ('edge', 'IsIsoformOf', 'gene to gene association', 1), ('edge', 'MoleculeSimilarityMolecule', 'drug similarity', 0), ('edge', 'MoleculeSimilarityMolecule', 'chemical to chemical association', 1), ('edge', 'ProteinEncodedBy', 'protein is encoded by gene', 0), ('edge', 'ProteinEncodedBy', 'gene to gene product relationship', 1), ('edge', 'ProteinHasSignature', 'protein has signature', 0), ('edge', 'ProteinHasSignature', 'sequence association', 1), ('edge', 'ProteinInPathway', 'protein is in pathway', 0), ('edge', 'ProteinInPathway', 'gene to pathway association', 1), ('edge', 'ProteinInteractsWithProtein', 'protein interacts with protein', 0), ('edge', 'ProteinInteractsWithProtein', 'gene to gene association', 1), ('edge', 'ProteinSimilarityProtein', 'protein is similar to protein', 0), ('edge', 'ProteinSimilarityProtein', 'gene to gene association', 1)),
recs AS (SELECT 'node' AS kind, label FROM (SELECT * FROM (SELECT 'drug' AS class, CASE WHEN primaryDomainId IS NULL OR primaryDomainId = '' THEN NULL WHEN position('.' IN primaryDomainId) = 0 THEN primaryDomainId WHEN lower(split_part(primaryDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(primaryDomainId, '.', 1)) || ':' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1) WHEN lower(split_part(primaryDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1) END AS id, CASE WHEN primaryDomainId <> '' AND position('.' IN primaryDomainId) > 0 THEN lower(split_part(primaryDomainId, '.', 1)) END AS label, map_from_entries(list_filter([{'k': 'displayName', 'v': displayName}, {'k': 'allDatasets', 'v': allDatasets}, {'k': 'casNumber', 'v': casNumber}, {'k': 'description', 'v': description}, {'k': 'domainIds', 'v': domainIds}, {'k': 'drugCategories', 'v': drugCategories}, {'k': 'drugGroups', 'v': drugGroups}, {'k': 'indication', 'v': indication}, {'k': 'iupacName', 'v': iupacName}, {'k': 'primaryDataset', 'v': primaryDataset}, {'k': 'sequences', 'v': sequences}, {'k': 'synonyms', 'v': synonyms}, {'k': 'inchi', 'v': inchi}, {'k': 'molecularFormula', 'v': molecularFormula}, {'k': 'smiles', 'v': smiles}, {'k': 'version', 'v': 'v5.1'}, {'k': 'source', 'v': 'drugbank'}, {'k': 'licence', 'v': 'CC BY-NC 4.0'}], lambda e: e.v IS NOT NULL AND e.v <> '')) AS properties FROM drug) WHERE id IS NOT NULL AND id <> '' UNION ALL SELECT * FROM (SELECT 'disorder' AS class, CASE WHEN primaryDomainId IS NULL OR primaryDomainId = '' THEN NULL WHEN position('.' IN primaryDomainId) = 0 THEN primaryDomainId WHEN lower(split_part(primaryDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(primaryDomainId, '.', 1)) || ':' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1) WHEN lower(split_part(primaryDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1) END AS id, CASE WHEN primaryDomainId <> '' AND position('.' IN primaryDomainId) > 0 THEN lower(split_part(primaryDomainId, '.', 1)) END AS label, map_from_entries(list_filter([{'k': 'displayName', 'v': displayName}, {'k': 'domainIds', 'v': domainIds}, {'k': 'synonyms', 'v': synonyms}, {'k': 'icd10', 'v': icd10}, {'k': 'description', 'v': description}, {'k': 'version', 'v': 'release 2022-03-01'}, {'k': 'source', 'v': 'mondo'}, {'k': 'licence', 'v': 'CC BY 4.0'}], lambda e: e.v IS NOT NULL AND e.v <> '')) AS properties FROM disorder) WHERE id IS NOT NULL AND id <> '' UNION ALL SELECT * FROM (SELECT 'gene' AS class, CASE WHEN primaryDomainId IS NULL OR primaryDomainId = '' THEN NULL WHEN position('.' IN primaryDomainId) = 0 THEN primaryDomainId WHEN lower(split_part(primaryDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(primaryDomainId, '.', 1)) || ':' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1) WHEN lower(split_part(primaryDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1) END AS id, CASE WHEN primaryDomainId <> '' AND position('.' IN primaryDomainId) > 0 THEN lower(split_part(primaryDomainId, '.', 1)) END AS label, map_from_entries(list_filter([{'k': 'displayName', 'v': displayName}, {'k': 'domainIds', 'v': domainIds}, {'k': 'synonyms', 'v': synonyms}, {'k': 'approvedSymbol', 'v': approvedSymbol}, {'k': 'symbols', 'v': symbols}, {'k': 'description', 'v': description}, {'k': 'chromosome', 'v': chromosome}, {'k': 'mapLocation', 'v': mapLocation}, {'k': 'geneType', 'v': geneType}, {'k': 'version', 'v': 'NA'}, {'k': 'source', 'v': 'ncbi'}, {'k': 'licence', 'v': 'NA'}], lambda e: e.v IS NOT NULL AND e.v <> '')) AS properties FROM gene) WHERE id IS NOT NULL AND id <> '' UNION ALL SELECT * FROM (SELECT 'protein' AS class, CASE WHEN primaryDomainId IS NULL OR primaryDomainId = '' THEN NULL WHEN position('.' IN primaryDomainId) = 0 THEN primaryDomainId WHEN lower(split_part(primaryDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(primaryDomainId, '.', 1)) || ':' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1) WHEN lower(split_part(primaryDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1) END AS id, CASE WHEN primaryDomainId <> '' AND position('.' IN primaryDomainId) > 0 THEN lower(split_part(primaryDomainId, '.', 1)) END AS label, map_from_entries(list_filter([{'k': 'displayName', 'v': displayName}, {'k': 'sequence', 'v': sequence}, {'k': 'synonyms', 'v': synonyms}, {'k': 'comments', 'v': comments}, {'k': 'geneName', 'v': geneName}, {'k': 'taxid', 'v': taxid}, {'k': 'version', 'v': 'release 2022_01'}, {'k': 'source', 'v': 'uniprot'}, {'k': 'licence', 'v': 'CC BY 4.0'}], lambda e: e.v IS NOT NULL AND e.v <> '')) AS properties FROM protein) WHERE id IS NOT NULL AND id <> '') UNION ALL SELECT 'edge' AS kind, label FROM (SELECT 'drug_has_target' AS class, CASE WHEN sourceDomainId IS NULL OR sourceDomainId = '' THEN NULL WHEN position('.' IN sourceDomainId) = 0 THEN sourceDomainId WHEN lower(split_part(sourceDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(sourceDomainId, '.', 1)) || ':' || substr(sourceDomainId, position('.' IN sourceDomainId) + 1) WHEN lower(split_part(sourceDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(sourceDomainId, position('.' IN sourceDomainId) + 1) END AS src, CASE WHEN targetDomainId IS NULL OR targetDomainId = '' THEN NULL WHEN position('.' IN targetDomainId) = 0 THEN targetDomainId WHEN lower(split_part(targetDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(targetDomainId, '.', 1)) || ':' || substr(targetDomainId, position('.' IN targetDomainId) + 1) WHEN lower(split_part(targetDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(targetDomainId, position('.' IN targetDomainId) + 1) END AS dst, type AS label, map_from_entries(list_filter([{'k': 'source', 'v': 'drugcentral|ctd'}, {'k': 'version', 'v': '2021-05-10|release March 2022'}, {'k': 'licence', 'v': 'CC BY-SA 4.0|NA'}], lambda e: e.v IS NOT NULL AND e.v <> '')) AS properties FROM drug_has_target UNION ALL SELECT 'protein_encoded_by' AS class, CASE WHEN sourceDomainId IS NULL OR sourceDomainId = '' THEN NULL WHEN position('.' IN sourceDomainId) = 0 THEN sourceDomainId WHEN lower(split_part(sourceDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(sourceDomainId, '.', 1)) || ':' || substr(sourceDomainId, position('.' IN sourceDomainId) + 1) WHEN lower(split_part(sourceDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(sourceDomainId, position('.' IN sourceDomainId) + 1) END AS src, CASE WHEN targetDomainId IS NULL OR targetDomainId = '' THEN NULL WHEN position('.' IN targetDomainId) = 0 THEN targetDomainId WHEN lower(split_part(targetDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(targetDomainId, '.', 1)) || ':' || substr(targetDomainId, position('.' IN targetDomainId) + 1) WHEN lower(split_part(targetDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(targetDomainId, position('.' IN targetDomainId) + 1) END AS dst, type AS label, map_from_entries(list_filter([{'k': 'source', 'v': 'uniprot'}, {'k': 'version', 'v': 'release 2022_01'}, {'k': 'licence', 'v': 'CC BY 4.0'}], lambda e: e.v IS NOT NULL AND e.v <> '')) AS properties FROM protein_encoded_by UNION ALL SELECT 'gene_associated_with_disorder' AS class, CASE WHEN sourceDomainId IS NULL OR sourceDomainId = '' THEN NULL WHEN position('.' IN sourceDomainId) = 0 THEN sourceDomainId WHEN lower(split_part(sourceDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(sourceDomainId, '.', 1)) || ':' || substr(sourceDomainId, position('.' IN sourceDomainId) + 1) WHEN lower(split_part(sourceDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(sourceDomainId, position('.' IN sourceDomainId) + 1) END AS src, CASE WHEN targetDomainId IS NULL OR targetDomainId = '' THEN NULL WHEN position('.' IN targetDomainId) = 0 THEN targetDomainId WHEN lower(split_part(targetDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(targetDomainId, '.', 1)) || ':' || substr(targetDomainId, position('.' IN targetDomainId) + 1) WHEN lower(split_part(targetDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(targetDomainId, position('.' IN targetDomainId) + 1) END AS dst, type AS label, map_from_entries(list_filter([{'k': 'assertedBy', 'v': assertedBy}, {'k': 'score', 'v': score}, {'k': 'source', 'v': 'omim|disgenet'}, {'k': 'version', 'v': 'release March 21 2022|v7.0'}, {'k': 'licence', 'v': 'https://wolken.zbh.uni-hamburg.de/index.php/s/okAEGrEH3WP5F6w/download/NeDRexDB_v1_license.txt|CC BY-NC-SA 4.0'}], lambda e: e.v IS NOT NULL AND e.v <> '')) AS properties FROM gene_associated_with_disorder UNION ALL SELECT 'protein_interacts_with_protein' AS class, CASE WHEN memberOne IS NULL OR memberOne = '' THEN NULL WHEN position('.' IN memberOne) = 0 THEN memberOne WHEN lower(split_part(memberOne, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(memberOne, '.', 1)) || ':' || substr(memberOne, position('.' IN memberOne) + 1) WHEN lower(split_part(memberOne, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(memberOne, position('.' IN memberOne) + 1) END AS src, CASE WHEN memberTwo IS NULL OR memberTwo = '' THEN NULL WHEN position('.' IN memberTwo) = 0 THEN memberTwo WHEN lower(split_part(memberTwo, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(memberTwo, '.', 1)) || ':' || substr(memberTwo, position('.' IN memberTwo) + 1) WHEN lower(split_part(memberTwo, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(memberTwo, position('.' IN memberTwo) + 1) END AS dst, type AS label, map_from_entries(list_filter([{'k': 'methods', 'v': methods}, {'k': 'databases', 'v': databases}, {'k': 'evidenceTypes', 'v': evidenceTypes}, {'k': 'source', 'v': 'biogrid|iid|intact'}, {'k': 'version', 'v': 'v4.4.207|v2021-05|v1.0.3'}, {'k': 'licence', 'v': 'MIT|NA|NA'}], lambda e: e.v IS NOT NULL AND e.v <> '')) AS properties FROM protein_interacts_with_protein UNION ALL SELECT 'protein_similarity_protein' AS class, CASE WHEN memberOne IS NULL OR memberOne = '' THEN NULL WHEN position('.' IN memberOne) = 0 THEN memberOne WHEN lower(split_part(memberOne, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(memberOne, '.', 1)) || ':' || substr(memberOne, position('.' IN memberOne) + 1) WHEN lower(split_part(memberOne, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(memberOne, position('.' IN memberOne) + 1) END AS src, CASE WHEN memberTwo IS NULL OR memberTwo = '' THEN NULL WHEN position('.' IN memberTwo) = 0 THEN memberTwo WHEN lower(split_part(memberTwo, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(memberTwo, '.', 1)) || ':' || substr(memberTwo, position('.' IN memberTwo) + 1) WHEN lower(split_part(memberTwo, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(memberTwo, position('.' IN memberTwo) + 1) END AS dst, type AS label, map_from_entries(list_filter([{'k': 'blast12_query', 'v': blast12_query}, {'k': 'blast12_hit', 'v': blast12_hit}, {'k': 'blast12_type', 'v': blast12_type}, {'k': 'blast12_bitscore', 'v': blast12_bitscore}, {'k': 'blast12_evalue', 'v': blast12_evalue}, {'k': 'blast12_identity', 'v': blast12_identity}, {'k': 'blast12_queryCover', 'v': blast12_queryCover}, {'k': 'blast12_hitCover', 'v': blast12_hitCover}, {'k': 'blast12_queryStart', 'v': blast12_queryStart}, {'k': 'blast12_queryEnd', 'v': blast12_queryEnd}, {'k': 'blast12_hitStart', 'v': blast12_hitStart}, {'k': 'blast12_hitEnd', 'v': blast12_hitEnd}, {'k': 'blast12_mismatches', 'v': blast12_mismatches}, {'k': 'blast12_gaps', 'v': blast12_gaps}, {'k': 'blast21_query', 'v': blast21_query}, {'k': 'blast21_hit', 'v': blast21_hit}, {'k': 'blast21_type', 'v': blast21_type}, {'k': 'blast21_bitscore', 'v': blast21_bitscore}, {'k': 'blast21_evalue', 'v': blast21_evalue}, {'k': 'blast21_identity', 'v': blast21_identity}, {'k': 'blast21_queryCover', 'v': blast21_queryCover}, {'k': 'blast21_hitCover', 'v': blast21_hitCover}, {'k': 'blast21_queryStart', 'v': blast21_queryStart}, {'k': 'blast21_queryEnd', 'v': blast21_queryEnd}, {'k': 'blast21_hitStart', 'v': blast21_hitStart}, {'k': 'blast21_hitEnd', 'v': blast21_hitEnd}, {'k': 'blast21_mismatches', 'v': blast21_mismatches}, {'k': 'blast21_gaps', 'v': blast21_gaps}, {'k': 'source', 'v': 'NA'}, {'k': 'version', 'v': 'NA'}, {'k': 'licence', 'v': 'Unknown'}], lambda e: e.v IS NOT NULL AND e.v <> '')) AS properties FROM protein_similarity_protein)),
counted AS (SELECT kind, label, count(*) AS records FROM recs GROUP BY kind, label)
SELECT s.kind, s.class, c.label, s.distance, c.records FROM counted c JOIN selects s ON s.kind = c.kind AND s.label = c.label
