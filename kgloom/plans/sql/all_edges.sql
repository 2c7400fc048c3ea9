-- All edge classes in one generic view with a property map.
SELECT 'drug_has_target' AS class, CASE WHEN sourceDomainId IS NULL OR sourceDomainId = '' THEN NULL WHEN position('.' IN sourceDomainId) = 0 THEN sourceDomainId WHEN lower(split_part(sourceDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(sourceDomainId, '.', 1)) || ':' || substr(sourceDomainId, position('.' IN sourceDomainId) + 1) WHEN lower(split_part(sourceDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(sourceDomainId, position('.' IN sourceDomainId) + 1) END AS src, CASE WHEN targetDomainId IS NULL OR targetDomainId = '' THEN NULL WHEN position('.' IN targetDomainId) = 0 THEN targetDomainId WHEN lower(split_part(targetDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(targetDomainId, '.', 1)) || ':' || substr(targetDomainId, position('.' IN targetDomainId) + 1) WHEN lower(split_part(targetDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(targetDomainId, position('.' IN targetDomainId) + 1) END AS dst, type AS label, map_from_entries(list_filter([{'k': 'source', 'v': 'drugcentral|ctd'}, {'k': 'version', 'v': '2021-05-10|release March 2022'}, {'k': 'licence', 'v': 'CC BY-SA 4.0|NA'}], lambda e: e.v IS NOT NULL AND e.v <> '')) AS properties FROM drug_has_target UNION ALL SELECT 'protein_encoded_by' AS class, CASE WHEN sourceDomainId IS NULL OR sourceDomainId = '' THEN NULL WHEN position('.' IN sourceDomainId) = 0 THEN sourceDomainId WHEN lower(split_part(sourceDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(sourceDomainId, '.', 1)) || ':' || substr(sourceDomainId, position('.' IN sourceDomainId) + 1) WHEN lower(split_part(sourceDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(sourceDomainId, position('.' IN sourceDomainId) + 1) END AS src, CASE WHEN targetDomainId IS NULL OR targetDomainId = '' THEN NULL WHEN position('.' IN targetDomainId) = 0 THEN targetDomainId WHEN lower(split_part(targetDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(targetDomainId, '.', 1)) || ':' || substr(targetDomainId, position('.' IN targetDomainId) + 1) WHEN lower(split_part(targetDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(targetDomainId, position('.' IN targetDomainId) + 1) END AS dst, type AS label, map_from_entries(list_filter([{'k': 'source', 'v': 'uniprot'}, {'k': 'version', 'v': 'release 2022_01'}, {'k': 'licence', 'v': 'CC BY 4.0'}], lambda e: e.v IS NOT NULL AND e.v <> '')) AS properties FROM protein_encoded_by UNION ALL SELECT 'gene_associated_with_disorder' AS class, CASE WHEN sourceDomainId IS NULL OR sourceDomainId = '' THEN NULL WHEN position('.' IN sourceDomainId) = 0 THEN sourceDomainId WHEN lower(split_part(sourceDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(sourceDomainId, '.', 1)) || ':' || substr(sourceDomainId, position('.' IN sourceDomainId) + 1) WHEN lower(split_part(sourceDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(sourceDomainId, position('.' IN sourceDomainId) + 1) END AS src, CASE WHEN targetDomainId IS NULL OR targetDomainId = '' THEN NULL WHEN position('.' IN targetDomainId) = 0 THEN targetDomainId WHEN lower(split_part(targetDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(targetDomainId, '.', 1)) || ':' || substr(targetDomainId, position('.' IN targetDomainId) + 1) WHEN lower(split_part(targetDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(targetDomainId, position('.' IN targetDomainId) + 1) END AS dst, type AS label, map_from_entries(list_filter([{'k': 'assertedBy', 'v': assertedBy}, {'k': 'score', 'v': score}, {'k': 'source', 'v': 'omim|disgenet'}, {'k': 'version', 'v': 'release March 21 2022|v7.0'}, {'k': 'licence', 'v': 'https://wolken.zbh.uni-hamburg.de/index.php/s/okAEGrEH3WP5F6w/download/NeDRexDB_v1_license.txt|CC BY-NC-SA 4.0'}], lambda e: e.v IS NOT NULL AND e.v <> '')) AS properties FROM gene_associated_with_disorder UNION ALL SELECT 'protein_interacts_with_protein' AS class, CASE WHEN memberOne IS NULL OR memberOne = '' THEN NULL WHEN position('.' IN memberOne) = 0 THEN memberOne WHEN lower(split_part(memberOne, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(memberOne, '.', 1)) || ':' || substr(memberOne, position('.' IN memberOne) + 1) WHEN lower(split_part(memberOne, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(memberOne, position('.' IN memberOne) + 1) END AS src, CASE WHEN memberTwo IS NULL OR memberTwo = '' THEN NULL WHEN position('.' IN memberTwo) = 0 THEN memberTwo WHEN lower(split_part(memberTwo, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(memberTwo, '.', 1)) || ':' || substr(memberTwo, position('.' IN memberTwo) + 1) WHEN lower(split_part(memberTwo, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(memberTwo, position('.' IN memberTwo) + 1) END AS dst, type AS label, map_from_entries(list_filter([{'k': 'methods', 'v': methods}, {'k': 'databases', 'v': databases}, {'k': 'evidenceTypes', 'v': evidenceTypes}, {'k': 'source', 'v': 'biogrid|iid|intact'}, {'k': 'version', 'v': 'v4.4.207|v2021-05|v1.0.3'}, {'k': 'licence', 'v': 'MIT|NA|NA'}], lambda e: e.v IS NOT NULL AND e.v <> '')) AS properties FROM protein_interacts_with_protein UNION ALL SELECT 'protein_similarity_protein' AS class, CASE WHEN memberOne IS NULL OR memberOne = '' THEN NULL WHEN position('.' IN memberOne) = 0 THEN memberOne WHEN lower(split_part(memberOne, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(memberOne, '.', 1)) || ':' || substr(memberOne, position('.' IN memberOne) + 1) WHEN lower(split_part(memberOne, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(memberOne, position('.' IN memberOne) + 1) END AS src, CASE WHEN memberTwo IS NULL OR memberTwo = '' THEN NULL WHEN position('.' IN memberTwo) = 0 THEN memberTwo WHEN lower(split_part(memberTwo, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(memberTwo, '.', 1)) || ':' || substr(memberTwo, position('.' IN memberTwo) + 1) WHEN lower(split_part(memberTwo, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(memberTwo, position('.' IN memberTwo) + 1) END AS dst, type AS label, map_from_entries(list_filter([{'k': 'blast12_query', 'v': blast12_query}, {'k': 'blast12_hit', 'v': blast12_hit}, {'k': 'blast12_type', 'v': blast12_type}, {'k': 'blast12_bitscore', 'v': blast12_bitscore}, {'k': 'blast12_evalue', 'v': blast12_evalue}, {'k': 'blast12_identity', 'v': blast12_identity}, {'k': 'blast12_queryCover', 'v': blast12_queryCover}, {'k': 'blast12_hitCover', 'v': blast12_hitCover}, {'k': 'blast12_queryStart', 'v': blast12_queryStart}, {'k': 'blast12_queryEnd', 'v': blast12_queryEnd}, {'k': 'blast12_hitStart', 'v': blast12_hitStart}, {'k': 'blast12_hitEnd', 'v': blast12_hitEnd}, {'k': 'blast12_mismatches', 'v': blast12_mismatches}, {'k': 'blast12_gaps', 'v': blast12_gaps}, {'k': 'blast21_query', 'v': blast21_query}, {'k': 'blast21_hit', 'v': blast21_hit}, {'k': 'blast21_type', 'v': blast21_type}, {'k': 'blast21_bitscore', 'v': blast21_bitscore}, {'k': 'blast21_evalue', 'v': blast21_evalue}, {'k': 'blast21_identity', 'v': blast21_identity}, {'k': 'blast21_queryCover', 'v': blast21_queryCover}, {'k': 'blast21_hitCover', 'v': blast21_hitCover}, {'k': 'blast21_queryStart', 'v': blast21_queryStart}, {'k': 'blast21_queryEnd', 'v': blast21_queryEnd}, {'k': 'blast21_hitStart', 'v': blast21_hitStart}, {'k': 'blast21_hitEnd', 'v': blast21_hitEnd}, {'k': 'blast21_mismatches', 'v': blast21_mismatches}, {'k': 'blast21_gaps', 'v': blast21_gaps}, {'k': 'source', 'v': 'NA'}, {'k': 'version', 'v': 'NA'}, {'k': 'licence', 'v': 'Unknown'}], lambda e: e.v IS NOT NULL AND e.v <> '')) AS properties FROM protein_similarity_protein
