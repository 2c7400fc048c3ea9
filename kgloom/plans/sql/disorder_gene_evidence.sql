-- Gene association evidence per disorder.
WITH g AS (SELECT * FROM (SELECT CASE WHEN sourceDomainId IS NULL OR sourceDomainId = '' THEN NULL WHEN position('.' IN sourceDomainId) = 0 THEN sourceDomainId WHEN lower(split_part(sourceDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(sourceDomainId, '.', 1)) || ':' || substr(sourceDomainId, position('.' IN sourceDomainId) + 1) WHEN lower(split_part(sourceDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(sourceDomainId, position('.' IN sourceDomainId) + 1) END AS src, CASE WHEN targetDomainId IS NULL OR targetDomainId = '' THEN NULL WHEN position('.' IN targetDomainId) = 0 THEN targetDomainId WHEN lower(split_part(targetDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(targetDomainId, '.', 1)) || ':' || substr(targetDomainId, position('.' IN targetDomainId) + 1) WHEN lower(split_part(targetDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(targetDomainId, position('.' IN targetDomainId) + 1) END AS dst, CASE WHEN regexp_full_match(regexp_replace(score, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(score, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS score, CASE WHEN assertedBy IS NULL OR assertedBy = '' THEN NULL ELSE string_split(assertedBy, '|') END AS assertedBy FROM gene_associated_with_disorder) WHERE src IS NOT NULL AND dst IS NOT NULL),
d AS (SELECT * FROM (SELECT CASE WHEN primaryDomainId IS NULL OR primaryDomainId = '' THEN NULL WHEN position('.' IN primaryDomainId) = 0 THEN primaryDomainId WHEN lower(split_part(primaryDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(primaryDomainId, '.', 1)) || ':' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1) WHEN lower(split_part(primaryDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1) END AS id,
  CASE WHEN primaryDomainId <> '' AND position('.' IN primaryDomainId) > 0 THEN lower(split_part(primaryDomainId, '.', 1)) END AS label,
  nullif(displayName, '') AS displayName,
  CASE WHEN domainIds IS NULL OR domainIds = '' THEN NULL ELSE string_split(domainIds, '|') END AS domainIds,
  CASE WHEN synonyms IS NULL OR synonyms = '' THEN NULL ELSE string_split(synonyms, '|') END AS synonyms,
  CASE WHEN icd10 IS NULL OR icd10 = '' THEN NULL ELSE string_split(icd10, '|') END AS icd10,
  nullif(description, '') AS description,
  'release 2022-03-01' AS version,
  'mondo' AS source,
  'CC BY 4.0' AS licence
FROM disorder) WHERE id IS NOT NULL AND id <> ''),
ds AS (SELECT id, displayName FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY label NULLS LAST, displayName NULLS LAST, domainIds NULLS LAST, synonyms NULLS LAST, icd10 NULLS LAST, description NULLS LAST) AS rn FROM d) WHERE rn = 1),
stats AS (SELECT dst, count(DISTINCT src) AS genes, max(score) AS max_score, avg(score) AS mean_score FROM g GROUP BY dst),
src AS (SELECT dst, list_sort(list(DISTINCT s)) AS asserted_by FROM (SELECT dst, unnest(assertedBy) AS s FROM g WHERE assertedBy IS NOT NULL) WHERE s <> '' GROUP BY dst)
SELECT stats.dst AS disorder_id, ds.displayName AS name, genes, coalesce(src.asserted_by, []) AS asserted_by, max_score, mean_score
FROM stats LEFT JOIN src ON src.dst = stats.dst LEFT JOIN ds ON ds.id = stats.dst
