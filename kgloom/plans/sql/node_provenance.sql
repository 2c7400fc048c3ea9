-- Provenance and node count per node class.
SELECT 'drug' AS class, 'v5.1' AS version, 'drugbank' AS source, 'CC BY-NC 4.0' AS licence, (SELECT count(*) FROM (SELECT CASE WHEN primaryDomainId IS NULL OR primaryDomainId = '' THEN NULL WHEN position('.' IN primaryDomainId) = 0 THEN primaryDomainId WHEN lower(split_part(primaryDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(primaryDomainId, '.', 1)) || ':' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1) WHEN lower(split_part(primaryDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1) END AS id,
  CASE WHEN primaryDomainId <> '' AND position('.' IN primaryDomainId) > 0 THEN lower(split_part(primaryDomainId, '.', 1)) END AS label,
  nullif(displayName, '') AS displayName,
  CASE WHEN allDatasets IS NULL OR allDatasets = '' THEN NULL ELSE string_split(allDatasets, '|') END AS allDatasets,
  nullif(casNumber, '') AS casNumber,
  nullif(description, '') AS description,
  CASE WHEN domainIds IS NULL OR domainIds = '' THEN NULL ELSE string_split(domainIds, '|') END AS domainIds,
  CASE WHEN drugCategories IS NULL OR drugCategories = '' THEN NULL ELSE string_split(drugCategories, '|') END AS drugCategories,
  CASE WHEN drugGroups IS NULL OR drugGroups = '' THEN NULL ELSE string_split(drugGroups, '|') END AS drugGroups,
  nullif(indication, '') AS indication,
  nullif(iupacName, '') AS iupacName,
  nullif(primaryDataset, '') AS primaryDataset,
  CASE WHEN sequences IS NULL OR sequences = '' THEN NULL ELSE string_split(sequences, '|') END AS sequences,
  CASE WHEN synonyms IS NULL OR synonyms = '' THEN NULL ELSE string_split(synonyms, '|') END AS synonyms,
  nullif(inchi, '') AS inchi,
  nullif(molecularFormula, '') AS molecularFormula,
  nullif(smiles, '') AS smiles,
  'v5.1' AS version,
  'drugbank' AS source,
  'CC BY-NC 4.0' AS licence
FROM drug) WHERE id IS NOT NULL AND id <> '') AS nodes UNION ALL SELECT 'disorder' AS class, 'release 2022-03-01' AS version, 'mondo' AS source, 'CC BY 4.0' AS licence, (SELECT count(*) FROM (SELECT CASE WHEN primaryDomainId IS NULL OR primaryDomainId = '' THEN NULL WHEN position('.' IN primaryDomainId) = 0 THEN primaryDomainId WHEN lower(split_part(primaryDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(primaryDomainId, '.', 1)) || ':' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1) WHEN lower(split_part(primaryDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1) END AS id,
  CASE WHEN primaryDomainId <> '' AND position('.' IN primaryDomainId) > 0 THEN lower(split_part(primaryDomainId, '.', 1)) END AS label,
  nullif(displayName, '') AS displayName,
  CASE WHEN domainIds IS NULL OR domainIds = '' THEN NULL ELSE string_split(domainIds, '|') END AS domainIds,
  CASE WHEN synonyms IS NULL OR synonyms = '' THEN NULL ELSE string_split(synonyms, '|') END AS synonyms,
  CASE WHEN icd10 IS NULL OR icd10 = '' THEN NULL ELSE string_split(icd10, '|') END AS icd10,
  nullif(description, '') AS description,
  'release 2022-03-01' AS version,
  'mondo' AS source,
  'CC BY 4.0' AS licence
FROM disorder) WHERE id IS NOT NULL AND id <> '') AS nodes UNION ALL SELECT 'gene' AS class, 'NA' AS version, 'ncbi' AS source, 'NA' AS licence, (SELECT count(*) FROM (SELECT CASE WHEN primaryDomainId IS NULL OR primaryDomainId = '' THEN NULL WHEN position('.' IN primaryDomainId) = 0 THEN primaryDomainId WHEN lower(split_part(primaryDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(primaryDomainId, '.', 1)) || ':' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1) WHEN lower(split_part(primaryDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1) END AS id,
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
FROM gene) WHERE id IS NOT NULL AND id <> '') AS nodes UNION ALL SELECT 'protein' AS class, 'release 2022_01' AS version, 'uniprot' AS source, 'CC BY 4.0' AS licence, (SELECT count(*) FROM (SELECT CASE WHEN primaryDomainId IS NULL OR primaryDomainId = '' THEN NULL WHEN position('.' IN primaryDomainId) = 0 THEN primaryDomainId WHEN lower(split_part(primaryDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(primaryDomainId, '.', 1)) || ':' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1) WHEN lower(split_part(primaryDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1) END AS id,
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
FROM protein) WHERE id IS NOT NULL AND id <> '') AS nodes
