-- Disorder nodes: rows with a usable id, typed, with provenance.
SELECT * FROM (
SELECT CASE WHEN primaryDomainId IS NULL OR primaryDomainId = '' THEN NULL WHEN position('.' IN primaryDomainId) = 0 THEN primaryDomainId WHEN lower(split_part(primaryDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(primaryDomainId, '.', 1)) || ':' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1) WHEN lower(split_part(primaryDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1) END AS id,
  CASE WHEN primaryDomainId <> '' AND position('.' IN primaryDomainId) > 0 THEN lower(split_part(primaryDomainId, '.', 1)) END AS label,
  nullif(displayName, '') AS displayName,
  CASE WHEN domainIds IS NULL OR domainIds = '' THEN NULL ELSE string_split(domainIds, '|') END AS domainIds,
  CASE WHEN synonyms IS NULL OR synonyms = '' THEN NULL ELSE string_split(synonyms, '|') END AS synonyms,
  CASE WHEN icd10 IS NULL OR icd10 = '' THEN NULL ELSE string_split(icd10, '|') END AS icd10,
  nullif(description, '') AS description,
  'release 2022-03-01' AS version,
  'mondo' AS source,
  'CC BY 4.0' AS licence
FROM disorder
) WHERE id IS NOT NULL AND id <> ''
