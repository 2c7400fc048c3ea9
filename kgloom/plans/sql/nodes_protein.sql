-- Protein nodes: rows with a usable id, typed, with provenance.
SELECT * FROM (
SELECT CASE WHEN primaryDomainId IS NULL OR primaryDomainId = '' THEN NULL WHEN position('.' IN primaryDomainId) = 0 THEN primaryDomainId WHEN lower(split_part(primaryDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(primaryDomainId, '.', 1)) || ':' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1) WHEN lower(split_part(primaryDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1) END AS id,
  CASE WHEN primaryDomainId <> '' AND position('.' IN primaryDomainId) > 0 THEN lower(split_part(primaryDomainId, '.', 1)) END AS label,
  nullif(displayName, '') AS displayName,
  nullif(sequence, '') AS sequence,
  CASE WHEN synonyms IS NULL OR synonyms = '' THEN NULL ELSE string_split(synonyms, '|') END AS synonyms,
  nullif(comments, '') AS comments,
  nullif(geneName, '') AS geneName,
  CASE WHEN regexp_full_match(regexp_replace(taxid, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(taxid, '^\s+|\s+$', '', 'g') AS BIGINT) END AS taxid,
  'release 2022_01' AS version,
  'uniprot' AS source,
  'CC BY 4.0' AS licence
FROM protein
) WHERE id IS NOT NULL AND id <> ''
