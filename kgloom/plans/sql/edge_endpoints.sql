-- Raw and normalised ends of target and interaction rows.
SELECT 'drug_has_target' AS class, sourceDomainId AS raw_src, targetDomainId AS raw_dst, CASE WHEN sourceDomainId IS NULL OR sourceDomainId = '' THEN NULL WHEN position('.' IN sourceDomainId) = 0 THEN sourceDomainId WHEN lower(split_part(sourceDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(sourceDomainId, '.', 1)) || ':' || substr(sourceDomainId, position('.' IN sourceDomainId) + 1) WHEN lower(split_part(sourceDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(sourceDomainId, position('.' IN sourceDomainId) + 1) END AS src, CASE WHEN targetDomainId IS NULL OR targetDomainId = '' THEN NULL WHEN position('.' IN targetDomainId) = 0 THEN targetDomainId WHEN lower(split_part(targetDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(targetDomainId, '.', 1)) || ':' || substr(targetDomainId, position('.' IN targetDomainId) + 1) WHEN lower(split_part(targetDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(targetDomainId, position('.' IN targetDomainId) + 1) END AS dst FROM drug_has_target UNION ALL SELECT 'protein_interacts_with_protein' AS class, memberOne AS raw_src, memberTwo AS raw_dst, CASE WHEN memberOne IS NULL OR memberOne = '' THEN NULL WHEN position('.' IN memberOne) = 0 THEN memberOne WHEN lower(split_part(memberOne, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(memberOne, '.', 1)) || ':' || substr(memberOne, position('.' IN memberOne) + 1) WHEN lower(split_part(memberOne, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(memberOne, position('.' IN memberOne) + 1) END AS src, CASE WHEN memberTwo IS NULL OR memberTwo = '' THEN NULL WHEN position('.' IN memberTwo) = 0 THEN memberTwo WHEN lower(split_part(memberTwo, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(memberTwo, '.', 1)) || ':' || substr(memberTwo, position('.' IN memberTwo) + 1) WHEN lower(split_part(memberTwo, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(memberTwo, position('.' IN memberTwo) + 1) END AS dst FROM protein_interacts_with_protein
