-- Other drugs that share a target protein with each drug.
WITH t AS (SELECT DISTINCT CASE WHEN sourceDomainId IS NULL OR sourceDomainId = '' THEN NULL WHEN position('.' IN sourceDomainId) = 0 THEN sourceDomainId WHEN lower(split_part(sourceDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(sourceDomainId, '.', 1)) || ':' || substr(sourceDomainId, position('.' IN sourceDomainId) + 1) WHEN lower(split_part(sourceDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(sourceDomainId, position('.' IN sourceDomainId) + 1) END AS drug, CASE WHEN targetDomainId IS NULL OR targetDomainId = '' THEN NULL WHEN position('.' IN targetDomainId) = 0 THEN targetDomainId WHEN lower(split_part(targetDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(targetDomainId, '.', 1)) || ':' || substr(targetDomainId, position('.' IN targetDomainId) + 1) WHEN lower(split_part(targetDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(targetDomainId, position('.' IN targetDomainId) + 1) END AS protein FROM drug_has_target),
ok AS (SELECT * FROM t WHERE drug IS NOT NULL AND protein IS NOT NULL)
SELECT a.drug AS drug_id, count(DISTINCT b.drug) - 1 AS overlapping_drugs FROM ok a JOIN ok b USING (protein) GROUP BY a.drug
