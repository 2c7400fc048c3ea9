-- Gene nodes with only displayName, approvedSymbol and symbols.
SELECT id, label, displayName, approvedSymbol, symbols, version, source, licence FROM (SELECT CASE WHEN primaryDomainId IS NULL OR primaryDomainId = '' THEN NULL WHEN position('.' IN primaryDomainId) = 0 THEN primaryDomainId WHEN lower(split_part(primaryDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(primaryDomainId, '.', 1)) || ':' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1) WHEN lower(split_part(primaryDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1) END AS id,
  CASE WHEN primaryDomainId <> '' AND position('.' IN primaryDomainId) > 0 THEN lower(split_part(primaryDomainId, '.', 1)) END AS label,
  nullif(displayName, '') AS displayName,
  CASE WHEN domainIds IS NULL OR domainIds = '' THEN NULL ELSE string_split(domainIds, '|') END AS domainIds,
  CASE WHEN synonyms IS NULL OR synonyms = '' THEN NULL ELSE string_split(synonyms, '|') END AS synonyms,
  nullif(approvedSymbol, '') AS approvedSymbol,
  CASE WHEN symbols IS NULL OR symbols = '' THEN NULL ELSE string_split(symbols, '|') END AS symbols,
  nullif(description, '') AS description,
  nullif(chromosome, '') AS chromosome,
  nullif(mapLocation, '') AS mapLocation,
  nullif(geneType, '') AS geneType,
  'NA' AS version,
  'ncbi' AS source,
  'NA' AS licence
FROM gene) WHERE id IS NOT NULL AND id <> ''
