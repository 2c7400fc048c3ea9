-- One node per class and id with the deterministic survivor's properties.
SELECT 'drug' AS class, id, label, map_from_entries(list_filter([{'k': 'displayName', 'v': CAST(displayName AS VARCHAR)}, {'k': 'allDatasets', 'v': array_to_string(allDatasets, '|')}, {'k': 'casNumber', 'v': CAST(casNumber AS VARCHAR)}, {'k': 'description', 'v': CAST(description AS VARCHAR)}, {'k': 'domainIds', 'v': array_to_string(domainIds, '|')}, {'k': 'drugCategories', 'v': array_to_string(drugCategories, '|')}, {'k': 'drugGroups', 'v': array_to_string(drugGroups, '|')}, {'k': 'indication', 'v': CAST(indication AS VARCHAR)}, {'k': 'iupacName', 'v': CAST(iupacName AS VARCHAR)}, {'k': 'primaryDataset', 'v': CAST(primaryDataset AS VARCHAR)}, {'k': 'sequences', 'v': array_to_string(sequences, '|')}, {'k': 'synonyms', 'v': array_to_string(synonyms, '|')}, {'k': 'inchi', 'v': CAST(inchi AS VARCHAR)}, {'k': 'molecularFormula', 'v': CAST(molecularFormula AS VARCHAR)}, {'k': 'smiles', 'v': CAST(smiles AS VARCHAR)}, {'k': 'version', 'v': version}, {'k': 'source', 'v': source}, {'k': 'licence', 'v': licence}], lambda e: e.v IS NOT NULL)) AS properties FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY label NULLS LAST, displayName NULLS LAST, allDatasets NULLS LAST, casNumber NULLS LAST, description NULLS LAST, domainIds NULLS LAST, drugCategories NULLS LAST, drugGroups NULLS LAST, indication NULLS LAST, iupacName NULLS LAST, primaryDataset NULLS LAST, sequences NULLS LAST, synonyms NULLS LAST, inchi NULLS LAST, molecularFormula NULLS LAST, smiles NULLS LAST) AS rn FROM (SELECT CASE WHEN primaryDomainId IS NULL OR primaryDomainId = '' THEN NULL WHEN position('.' IN primaryDomainId) = 0 THEN primaryDomainId WHEN lower(split_part(primaryDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(primaryDomainId, '.', 1)) || ':' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1) WHEN lower(split_part(primaryDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1) END AS id,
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
FROM drug) WHERE id IS NOT NULL AND id <> '') WHERE rn = 1) UNION ALL SELECT 'disorder' AS class, id, label, map_from_entries(list_filter([{'k': 'displayName', 'v': CAST(displayName AS VARCHAR)}, {'k': 'domainIds', 'v': array_to_string(domainIds, '|')}, {'k': 'synonyms', 'v': array_to_string(synonyms, '|')}, {'k': 'icd10', 'v': array_to_string(icd10, '|')}, {'k': 'description', 'v': CAST(description AS VARCHAR)}, {'k': 'version', 'v': version}, {'k': 'source', 'v': source}, {'k': 'licence', 'v': licence}], lambda e: e.v IS NOT NULL)) AS properties FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY label NULLS LAST, displayName NULLS LAST, domainIds NULLS LAST, synonyms NULLS LAST, icd10 NULLS LAST, description NULLS LAST) AS rn FROM (SELECT CASE WHEN primaryDomainId IS NULL OR primaryDomainId = '' THEN NULL WHEN position('.' IN primaryDomainId) = 0 THEN primaryDomainId WHEN lower(split_part(primaryDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(primaryDomainId, '.', 1)) || ':' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1) WHEN lower(split_part(primaryDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1) END AS id,
  CASE WHEN primaryDomainId <> '' AND position('.' IN primaryDomainId) > 0 THEN lower(split_part(primaryDomainId, '.', 1)) END AS label,
  nullif(displayName, '') AS displayName,
  CASE WHEN domainIds IS NULL OR domainIds = '' THEN NULL ELSE string_split(domainIds, '|') END AS domainIds,
  CASE WHEN synonyms IS NULL OR synonyms = '' THEN NULL ELSE string_split(synonyms, '|') END AS synonyms,
  CASE WHEN icd10 IS NULL OR icd10 = '' THEN NULL ELSE string_split(icd10, '|') END AS icd10,
  nullif(description, '') AS description,
  'release 2022-03-01' AS version,
  'mondo' AS source,
  'CC BY 4.0' AS licence
FROM disorder) WHERE id IS NOT NULL AND id <> '') WHERE rn = 1) UNION ALL SELECT 'gene' AS class, id, label, map_from_entries(list_filter([{'k': 'displayName', 'v': CAST(displayName AS VARCHAR)}, {'k': 'domainIds', 'v': array_to_string(domainIds, '|')}, {'k': 'synonyms', 'v': array_to_string(synonyms, '|')}, {'k': 'approvedSymbol', 'v': CAST(approvedSymbol AS VARCHAR)}, {'k': 'symbols', 'v': array_to_string(symbols, '|')}, {'k': 'description', 'v': CAST(description AS VARCHAR)}, {'k': 'chromosome', 'v': CAST(chromosome AS VARCHAR)}, {'k': 'mapLocation', 'v': CAST(mapLocation AS VARCHAR)}, {'k': 'geneType', 'v': CAST(geneType AS VARCHAR)}, {'k': 'version', 'v': version}, {'k': 'source', 'v': source}, {'k': 'licence', 'v': licence}], lambda e: e.v IS NOT NULL)) AS properties FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY label NULLS LAST, displayName NULLS LAST, domainIds NULLS LAST, synonyms NULLS LAST, approvedSymbol NULLS LAST, symbols NULLS LAST, description NULLS LAST, chromosome NULLS LAST, mapLocation NULLS LAST, geneType NULLS LAST) AS rn FROM (SELECT CASE WHEN primaryDomainId IS NULL OR primaryDomainId = '' THEN NULL WHEN position('.' IN primaryDomainId) = 0 THEN primaryDomainId WHEN lower(split_part(primaryDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(primaryDomainId, '.', 1)) || ':' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1) WHEN lower(split_part(primaryDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1) END AS id,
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
FROM gene) WHERE id IS NOT NULL AND id <> '') WHERE rn = 1) UNION ALL SELECT 'protein' AS class, id, label, map_from_entries(list_filter([{'k': 'displayName', 'v': CAST(displayName AS VARCHAR)}, {'k': 'sequence', 'v': CAST(sequence AS VARCHAR)}, {'k': 'synonyms', 'v': array_to_string(synonyms, '|')}, {'k': 'comments', 'v': CAST(comments AS VARCHAR)}, {'k': 'geneName', 'v': CAST(geneName AS VARCHAR)}, {'k': 'taxid', 'v': CAST(taxid AS VARCHAR)}, {'k': 'version', 'v': version}, {'k': 'source', 'v': source}, {'k': 'licence', 'v': licence}], lambda e: e.v IS NOT NULL)) AS properties FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY label NULLS LAST, displayName NULLS LAST, sequence NULLS LAST, synonyms NULLS LAST, comments NULLS LAST, geneName NULLS LAST, taxid NULLS LAST) AS rn FROM (SELECT CASE WHEN primaryDomainId IS NULL OR primaryDomainId = '' THEN NULL WHEN position('.' IN primaryDomainId) = 0 THEN primaryDomainId WHEN lower(split_part(primaryDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(primaryDomainId, '.', 1)) || ':' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1) WHEN lower(split_part(primaryDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1) END AS id,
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
FROM protein) WHERE id IS NOT NULL AND id <> '') WHERE rn = 1)
