-- Null and dangling edge ends per edge class and end.
WITH ids AS (SELECT id FROM (SELECT CASE WHEN primaryDomainId IS NULL OR primaryDomainId = '' THEN NULL WHEN position('.' IN primaryDomainId) = 0 THEN primaryDomainId WHEN lower(split_part(primaryDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(primaryDomainId, '.', 1)) || ':' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1) WHEN lower(split_part(primaryDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1) END AS id,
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
FROM drug) WHERE id IS NOT NULL AND id <> '' UNION SELECT id FROM (SELECT CASE WHEN primaryDomainId IS NULL OR primaryDomainId = '' THEN NULL WHEN position('.' IN primaryDomainId) = 0 THEN primaryDomainId WHEN lower(split_part(primaryDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(primaryDomainId, '.', 1)) || ':' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1) WHEN lower(split_part(primaryDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1) END AS id,
  CASE WHEN primaryDomainId <> '' AND position('.' IN primaryDomainId) > 0 THEN lower(split_part(primaryDomainId, '.', 1)) END AS label,
  nullif(displayName, '') AS displayName,
  CASE WHEN domainIds IS NULL OR domainIds = '' THEN NULL ELSE string_split(domainIds, '|') END AS domainIds,
  CASE WHEN synonyms IS NULL OR synonyms = '' THEN NULL ELSE string_split(synonyms, '|') END AS synonyms,
  CASE WHEN icd10 IS NULL OR icd10 = '' THEN NULL ELSE string_split(icd10, '|') END AS icd10,
  nullif(description, '') AS description,
  'release 2022-03-01' AS version,
  'mondo' AS source,
  'CC BY 4.0' AS licence
FROM disorder) WHERE id IS NOT NULL AND id <> '' UNION SELECT id FROM (SELECT CASE WHEN primaryDomainId IS NULL OR primaryDomainId = '' THEN NULL WHEN position('.' IN primaryDomainId) = 0 THEN primaryDomainId WHEN lower(split_part(primaryDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(primaryDomainId, '.', 1)) || ':' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1) WHEN lower(split_part(primaryDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1) END AS id,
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
FROM gene) WHERE id IS NOT NULL AND id <> '' UNION SELECT id FROM (SELECT CASE WHEN primaryDomainId IS NULL OR primaryDomainId = '' THEN NULL WHEN position('.' IN primaryDomainId) = 0 THEN primaryDomainId WHEN lower(split_part(primaryDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(primaryDomainId, '.', 1)) || ':' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1) WHEN lower(split_part(primaryDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1) END AS id,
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
FROM protein) WHERE id IS NOT NULL AND id <> ''), e AS (SELECT 'drug_has_target' AS class, 'src' AS "end", src AS v FROM (SELECT CASE WHEN sourceDomainId IS NULL OR sourceDomainId = '' THEN NULL WHEN position('.' IN sourceDomainId) = 0 THEN sourceDomainId WHEN lower(split_part(sourceDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(sourceDomainId, '.', 1)) || ':' || substr(sourceDomainId, position('.' IN sourceDomainId) + 1) WHEN lower(split_part(sourceDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(sourceDomainId, position('.' IN sourceDomainId) + 1) END AS src,
  CASE WHEN targetDomainId IS NULL OR targetDomainId = '' THEN NULL WHEN position('.' IN targetDomainId) = 0 THEN targetDomainId WHEN lower(split_part(targetDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(targetDomainId, '.', 1)) || ':' || substr(targetDomainId, position('.' IN targetDomainId) + 1) WHEN lower(split_part(targetDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(targetDomainId, position('.' IN targetDomainId) + 1) END AS dst,
  type AS label,
  ['drugcentral', 'ctd'] AS source,
  ['2021-05-10', 'release March 2022'] AS version,
  ['CC BY-SA 4.0', 'NA'] AS licence
FROM drug_has_target) UNION ALL SELECT 'drug_has_target', 'dst', dst FROM (SELECT CASE WHEN sourceDomainId IS NULL OR sourceDomainId = '' THEN NULL WHEN position('.' IN sourceDomainId) = 0 THEN sourceDomainId WHEN lower(split_part(sourceDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(sourceDomainId, '.', 1)) || ':' || substr(sourceDomainId, position('.' IN sourceDomainId) + 1) WHEN lower(split_part(sourceDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(sourceDomainId, position('.' IN sourceDomainId) + 1) END AS src,
  CASE WHEN targetDomainId IS NULL OR targetDomainId = '' THEN NULL WHEN position('.' IN targetDomainId) = 0 THEN targetDomainId WHEN lower(split_part(targetDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(targetDomainId, '.', 1)) || ':' || substr(targetDomainId, position('.' IN targetDomainId) + 1) WHEN lower(split_part(targetDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(targetDomainId, position('.' IN targetDomainId) + 1) END AS dst,
  type AS label,
  ['drugcentral', 'ctd'] AS source,
  ['2021-05-10', 'release March 2022'] AS version,
  ['CC BY-SA 4.0', 'NA'] AS licence
FROM drug_has_target) UNION ALL SELECT 'protein_encoded_by' AS class, 'src' AS "end", src AS v FROM (SELECT CASE WHEN sourceDomainId IS NULL OR sourceDomainId = '' THEN NULL WHEN position('.' IN sourceDomainId) = 0 THEN sourceDomainId WHEN lower(split_part(sourceDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(sourceDomainId, '.', 1)) || ':' || substr(sourceDomainId, position('.' IN sourceDomainId) + 1) WHEN lower(split_part(sourceDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(sourceDomainId, position('.' IN sourceDomainId) + 1) END AS src,
  CASE WHEN targetDomainId IS NULL OR targetDomainId = '' THEN NULL WHEN position('.' IN targetDomainId) = 0 THEN targetDomainId WHEN lower(split_part(targetDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(targetDomainId, '.', 1)) || ':' || substr(targetDomainId, position('.' IN targetDomainId) + 1) WHEN lower(split_part(targetDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(targetDomainId, position('.' IN targetDomainId) + 1) END AS dst,
  type AS label,
  ['uniprot'] AS source,
  ['release 2022_01'] AS version,
  ['CC BY 4.0'] AS licence
FROM protein_encoded_by) UNION ALL SELECT 'protein_encoded_by', 'dst', dst FROM (SELECT CASE WHEN sourceDomainId IS NULL OR sourceDomainId = '' THEN NULL WHEN position('.' IN sourceDomainId) = 0 THEN sourceDomainId WHEN lower(split_part(sourceDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(sourceDomainId, '.', 1)) || ':' || substr(sourceDomainId, position('.' IN sourceDomainId) + 1) WHEN lower(split_part(sourceDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(sourceDomainId, position('.' IN sourceDomainId) + 1) END AS src,
  CASE WHEN targetDomainId IS NULL OR targetDomainId = '' THEN NULL WHEN position('.' IN targetDomainId) = 0 THEN targetDomainId WHEN lower(split_part(targetDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(targetDomainId, '.', 1)) || ':' || substr(targetDomainId, position('.' IN targetDomainId) + 1) WHEN lower(split_part(targetDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(targetDomainId, position('.' IN targetDomainId) + 1) END AS dst,
  type AS label,
  ['uniprot'] AS source,
  ['release 2022_01'] AS version,
  ['CC BY 4.0'] AS licence
FROM protein_encoded_by) UNION ALL SELECT 'gene_associated_with_disorder' AS class, 'src' AS "end", src AS v FROM (SELECT CASE WHEN sourceDomainId IS NULL OR sourceDomainId = '' THEN NULL WHEN position('.' IN sourceDomainId) = 0 THEN sourceDomainId WHEN lower(split_part(sourceDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(sourceDomainId, '.', 1)) || ':' || substr(sourceDomainId, position('.' IN sourceDomainId) + 1) WHEN lower(split_part(sourceDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(sourceDomainId, position('.' IN sourceDomainId) + 1) END AS src,
  CASE WHEN targetDomainId IS NULL OR targetDomainId = '' THEN NULL WHEN position('.' IN targetDomainId) = 0 THEN targetDomainId WHEN lower(split_part(targetDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(targetDomainId, '.', 1)) || ':' || substr(targetDomainId, position('.' IN targetDomainId) + 1) WHEN lower(split_part(targetDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(targetDomainId, position('.' IN targetDomainId) + 1) END AS dst,
  type AS label,
  CASE WHEN assertedBy IS NULL OR assertedBy = '' THEN NULL ELSE string_split(assertedBy, '|') END AS assertedBy,
  CASE WHEN regexp_full_match(regexp_replace(score, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(score, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS score,
  ['omim', 'disgenet'] AS source,
  ['release March 21 2022', 'v7.0'] AS version,
  ['https://wolken.zbh.uni-hamburg.de/index.php/s/okAEGrEH3WP5F6w/download/NeDRexDB_v1_license.txt', 'CC BY-NC-SA 4.0'] AS licence
FROM gene_associated_with_disorder) UNION ALL SELECT 'gene_associated_with_disorder', 'dst', dst FROM (SELECT CASE WHEN sourceDomainId IS NULL OR sourceDomainId = '' THEN NULL WHEN position('.' IN sourceDomainId) = 0 THEN sourceDomainId WHEN lower(split_part(sourceDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(sourceDomainId, '.', 1)) || ':' || substr(sourceDomainId, position('.' IN sourceDomainId) + 1) WHEN lower(split_part(sourceDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(sourceDomainId, position('.' IN sourceDomainId) + 1) END AS src,
  CASE WHEN targetDomainId IS NULL OR targetDomainId = '' THEN NULL WHEN position('.' IN targetDomainId) = 0 THEN targetDomainId WHEN lower(split_part(targetDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(targetDomainId, '.', 1)) || ':' || substr(targetDomainId, position('.' IN targetDomainId) + 1) WHEN lower(split_part(targetDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(targetDomainId, position('.' IN targetDomainId) + 1) END AS dst,
  type AS label,
  CASE WHEN assertedBy IS NULL OR assertedBy = '' THEN NULL ELSE string_split(assertedBy, '|') END AS assertedBy,
  CASE WHEN regexp_full_match(regexp_replace(score, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(score, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS score,
  ['omim', 'disgenet'] AS source,
  ['release March 21 2022', 'v7.0'] AS version,
  ['https://wolken.zbh.uni-hamburg.de/index.php/s/okAEGrEH3WP5F6w/download/NeDRexDB_v1_license.txt', 'CC BY-NC-SA 4.0'] AS licence
FROM gene_associated_with_disorder) UNION ALL SELECT 'protein_interacts_with_protein' AS class, 'src' AS "end", src AS v FROM (SELECT CASE WHEN memberOne IS NULL OR memberOne = '' THEN NULL WHEN position('.' IN memberOne) = 0 THEN memberOne WHEN lower(split_part(memberOne, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(memberOne, '.', 1)) || ':' || substr(memberOne, position('.' IN memberOne) + 1) WHEN lower(split_part(memberOne, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(memberOne, position('.' IN memberOne) + 1) END AS src,
  CASE WHEN memberTwo IS NULL OR memberTwo = '' THEN NULL WHEN position('.' IN memberTwo) = 0 THEN memberTwo WHEN lower(split_part(memberTwo, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(memberTwo, '.', 1)) || ':' || substr(memberTwo, position('.' IN memberTwo) + 1) WHEN lower(split_part(memberTwo, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(memberTwo, position('.' IN memberTwo) + 1) END AS dst,
  type AS label,
  CASE WHEN methods IS NULL OR methods = '' THEN NULL ELSE string_split(methods, '|') END AS methods,
  CASE WHEN databases IS NULL OR databases = '' THEN NULL ELSE string_split(databases, '|') END AS databases,
  CASE WHEN evidenceTypes IS NULL OR evidenceTypes = '' THEN NULL ELSE string_split(evidenceTypes, '|') END AS evidenceTypes,
  ['biogrid', 'iid', 'intact'] AS source,
  ['v4.4.207', 'v2021-05', 'v1.0.3'] AS version,
  ['MIT', 'NA', 'NA'] AS licence
FROM protein_interacts_with_protein) UNION ALL SELECT 'protein_interacts_with_protein', 'dst', dst FROM (SELECT CASE WHEN memberOne IS NULL OR memberOne = '' THEN NULL WHEN position('.' IN memberOne) = 0 THEN memberOne WHEN lower(split_part(memberOne, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(memberOne, '.', 1)) || ':' || substr(memberOne, position('.' IN memberOne) + 1) WHEN lower(split_part(memberOne, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(memberOne, position('.' IN memberOne) + 1) END AS src,
  CASE WHEN memberTwo IS NULL OR memberTwo = '' THEN NULL WHEN position('.' IN memberTwo) = 0 THEN memberTwo WHEN lower(split_part(memberTwo, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(memberTwo, '.', 1)) || ':' || substr(memberTwo, position('.' IN memberTwo) + 1) WHEN lower(split_part(memberTwo, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(memberTwo, position('.' IN memberTwo) + 1) END AS dst,
  type AS label,
  CASE WHEN methods IS NULL OR methods = '' THEN NULL ELSE string_split(methods, '|') END AS methods,
  CASE WHEN databases IS NULL OR databases = '' THEN NULL ELSE string_split(databases, '|') END AS databases,
  CASE WHEN evidenceTypes IS NULL OR evidenceTypes = '' THEN NULL ELSE string_split(evidenceTypes, '|') END AS evidenceTypes,
  ['biogrid', 'iid', 'intact'] AS source,
  ['v4.4.207', 'v2021-05', 'v1.0.3'] AS version,
  ['MIT', 'NA', 'NA'] AS licence
FROM protein_interacts_with_protein) UNION ALL SELECT 'protein_similarity_protein' AS class, 'src' AS "end", src AS v FROM (SELECT CASE WHEN memberOne IS NULL OR memberOne = '' THEN NULL WHEN position('.' IN memberOne) = 0 THEN memberOne WHEN lower(split_part(memberOne, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(memberOne, '.', 1)) || ':' || substr(memberOne, position('.' IN memberOne) + 1) WHEN lower(split_part(memberOne, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(memberOne, position('.' IN memberOne) + 1) END AS src,
  CASE WHEN memberTwo IS NULL OR memberTwo = '' THEN NULL WHEN position('.' IN memberTwo) = 0 THEN memberTwo WHEN lower(split_part(memberTwo, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(memberTwo, '.', 1)) || ':' || substr(memberTwo, position('.' IN memberTwo) + 1) WHEN lower(split_part(memberTwo, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(memberTwo, position('.' IN memberTwo) + 1) END AS dst,
  type AS label,
  nullif(blast12_query, '') AS blast12_query,
  nullif(blast12_hit, '') AS blast12_hit,
  nullif(blast12_type, '') AS blast12_type,
  CASE WHEN regexp_full_match(regexp_replace(blast12_bitscore, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(blast12_bitscore, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS blast12_bitscore,
  CASE WHEN regexp_full_match(regexp_replace(blast12_evalue, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(blast12_evalue, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS blast12_evalue,
  CASE WHEN regexp_full_match(regexp_replace(blast12_identity, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(blast12_identity, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS blast12_identity,
  CASE WHEN regexp_full_match(regexp_replace(blast12_queryCover, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(blast12_queryCover, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS blast12_queryCover,
  CASE WHEN regexp_full_match(regexp_replace(blast12_hitCover, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(blast12_hitCover, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS blast12_hitCover,
  CASE WHEN regexp_full_match(regexp_replace(blast12_queryStart, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_replace(regexp_replace(blast12_queryStart, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) END AS blast12_queryStart,
  CASE WHEN regexp_full_match(regexp_replace(blast12_queryEnd, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_replace(regexp_replace(blast12_queryEnd, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) END AS blast12_queryEnd,
  CASE WHEN regexp_full_match(regexp_replace(blast12_hitStart, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_replace(regexp_replace(blast12_hitStart, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) END AS blast12_hitStart,
  CASE WHEN regexp_full_match(regexp_replace(blast12_hitEnd, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_replace(regexp_replace(blast12_hitEnd, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) END AS blast12_hitEnd,
  CASE WHEN regexp_full_match(regexp_replace(blast12_mismatches, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_replace(regexp_replace(blast12_mismatches, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) END AS blast12_mismatches,
  CASE WHEN regexp_full_match(regexp_replace(blast12_gaps, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_replace(regexp_replace(blast12_gaps, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) END AS blast12_gaps,
  nullif(blast21_query, '') AS blast21_query,
  nullif(blast21_hit, '') AS blast21_hit,
  nullif(blast21_type, '') AS blast21_type,
  CASE WHEN regexp_full_match(regexp_replace(blast21_bitscore, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(blast21_bitscore, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS blast21_bitscore,
  CASE WHEN regexp_full_match(regexp_replace(blast21_evalue, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(blast21_evalue, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS blast21_evalue,
  CASE WHEN regexp_full_match(regexp_replace(blast21_identity, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(blast21_identity, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS blast21_identity,
  CASE WHEN regexp_full_match(regexp_replace(blast21_queryCover, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(blast21_queryCover, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS blast21_queryCover,
  CASE WHEN regexp_full_match(regexp_replace(blast21_hitCover, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(blast21_hitCover, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS blast21_hitCover,
  CASE WHEN regexp_full_match(regexp_replace(blast21_queryStart, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_replace(regexp_replace(blast21_queryStart, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) END AS blast21_queryStart,
  CASE WHEN regexp_full_match(regexp_replace(blast21_queryEnd, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_replace(regexp_replace(blast21_queryEnd, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) END AS blast21_queryEnd,
  CASE WHEN regexp_full_match(regexp_replace(blast21_hitStart, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_replace(regexp_replace(blast21_hitStart, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) END AS blast21_hitStart,
  CASE WHEN regexp_full_match(regexp_replace(blast21_hitEnd, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_replace(regexp_replace(blast21_hitEnd, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) END AS blast21_hitEnd,
  CASE WHEN regexp_full_match(regexp_replace(blast21_mismatches, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_replace(regexp_replace(blast21_mismatches, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) END AS blast21_mismatches,
  CASE WHEN regexp_full_match(regexp_replace(blast21_gaps, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_replace(regexp_replace(blast21_gaps, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) END AS blast21_gaps,
  ['NA'] AS source,
  ['NA'] AS version,
  ['Unknown'] AS licence
FROM protein_similarity_protein) UNION ALL SELECT 'protein_similarity_protein', 'dst', dst FROM (SELECT CASE WHEN memberOne IS NULL OR memberOne = '' THEN NULL WHEN position('.' IN memberOne) = 0 THEN memberOne WHEN lower(split_part(memberOne, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(memberOne, '.', 1)) || ':' || substr(memberOne, position('.' IN memberOne) + 1) WHEN lower(split_part(memberOne, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(memberOne, position('.' IN memberOne) + 1) END AS src,
  CASE WHEN memberTwo IS NULL OR memberTwo = '' THEN NULL WHEN position('.' IN memberTwo) = 0 THEN memberTwo WHEN lower(split_part(memberTwo, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(memberTwo, '.', 1)) || ':' || substr(memberTwo, position('.' IN memberTwo) + 1) WHEN lower(split_part(memberTwo, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(memberTwo, position('.' IN memberTwo) + 1) END AS dst,
  type AS label,
  nullif(blast12_query, '') AS blast12_query,
  nullif(blast12_hit, '') AS blast12_hit,
  nullif(blast12_type, '') AS blast12_type,
  CASE WHEN regexp_full_match(regexp_replace(blast12_bitscore, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(blast12_bitscore, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS blast12_bitscore,
  CASE WHEN regexp_full_match(regexp_replace(blast12_evalue, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(blast12_evalue, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS blast12_evalue,
  CASE WHEN regexp_full_match(regexp_replace(blast12_identity, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(blast12_identity, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS blast12_identity,
  CASE WHEN regexp_full_match(regexp_replace(blast12_queryCover, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(blast12_queryCover, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS blast12_queryCover,
  CASE WHEN regexp_full_match(regexp_replace(blast12_hitCover, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(blast12_hitCover, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS blast12_hitCover,
  CASE WHEN regexp_full_match(regexp_replace(blast12_queryStart, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_replace(regexp_replace(blast12_queryStart, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) END AS blast12_queryStart,
  CASE WHEN regexp_full_match(regexp_replace(blast12_queryEnd, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_replace(regexp_replace(blast12_queryEnd, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) END AS blast12_queryEnd,
  CASE WHEN regexp_full_match(regexp_replace(blast12_hitStart, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_replace(regexp_replace(blast12_hitStart, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) END AS blast12_hitStart,
  CASE WHEN regexp_full_match(regexp_replace(blast12_hitEnd, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_replace(regexp_replace(blast12_hitEnd, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) END AS blast12_hitEnd,
  CASE WHEN regexp_full_match(regexp_replace(blast12_mismatches, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_replace(regexp_replace(blast12_mismatches, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) END AS blast12_mismatches,
  CASE WHEN regexp_full_match(regexp_replace(blast12_gaps, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_replace(regexp_replace(blast12_gaps, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) END AS blast12_gaps,
  nullif(blast21_query, '') AS blast21_query,
  nullif(blast21_hit, '') AS blast21_hit,
  nullif(blast21_type, '') AS blast21_type,
  CASE WHEN regexp_full_match(regexp_replace(blast21_bitscore, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(blast21_bitscore, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS blast21_bitscore,
  CASE WHEN regexp_full_match(regexp_replace(blast21_evalue, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(blast21_evalue, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS blast21_evalue,
  CASE WHEN regexp_full_match(regexp_replace(blast21_identity, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(blast21_identity, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS blast21_identity,
  CASE WHEN regexp_full_match(regexp_replace(blast21_queryCover, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(blast21_queryCover, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS blast21_queryCover,
  CASE WHEN regexp_full_match(regexp_replace(blast21_hitCover, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(blast21_hitCover, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS blast21_hitCover,
  CASE WHEN regexp_full_match(regexp_replace(blast21_queryStart, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_replace(regexp_replace(blast21_queryStart, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) END AS blast21_queryStart,
  CASE WHEN regexp_full_match(regexp_replace(blast21_queryEnd, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_replace(regexp_replace(blast21_queryEnd, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) END AS blast21_queryEnd,
  CASE WHEN regexp_full_match(regexp_replace(blast21_hitStart, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_replace(regexp_replace(blast21_hitStart, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) END AS blast21_hitStart,
  CASE WHEN regexp_full_match(regexp_replace(blast21_hitEnd, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_replace(regexp_replace(blast21_hitEnd, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) END AS blast21_hitEnd,
  CASE WHEN regexp_full_match(regexp_replace(blast21_mismatches, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_replace(regexp_replace(blast21_mismatches, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) END AS blast21_mismatches,
  CASE WHEN regexp_full_match(regexp_replace(blast21_gaps, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_replace(regexp_replace(blast21_gaps, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) END AS blast21_gaps,
  ['NA'] AS source,
  ['NA'] AS version,
  ['Unknown'] AS licence
FROM protein_similarity_protein)) SELECT class, "end", count(*) AS edges, count(*) FILTER (WHERE v IS NULL) AS null_ends, count(*) FILTER (WHERE v IS NOT NULL AND v NOT IN (SELECT id FROM ids)) AS dangling FROM e GROUP BY class, "end"
