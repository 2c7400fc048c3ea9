-- One edge per class, label, source and target with the survivor's properties.
SELECT 'drug_has_target' AS class, label, src, dst, map_from_entries(list_filter([{'k': 'source', 'v': array_to_string(source, '|')}, {'k': 'version', 'v': array_to_string(version, '|')}, {'k': 'licence', 'v': array_to_string(licence, '|')}], lambda e: e.v IS NOT NULL)) AS properties, merged FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, count(*) OVER (PARTITION BY label, src, dst) AS merged, row_number() OVER (PARTITION BY label, src, dst ORDER BY source NULLS LAST, version NULLS LAST, licence NULLS LAST) AS rn FROM (SELECT CASE WHEN sourceDomainId IS NULL OR sourceDomainId = '' THEN NULL WHEN position('.' IN sourceDomainId) = 0 THEN sourceDomainId WHEN lower(split_part(sourceDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(sourceDomainId, '.', 1)) || ':' || substr(sourceDomainId, position('.' IN sourceDomainId) + 1) WHEN lower(split_part(sourceDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(sourceDomainId, position('.' IN sourceDomainId) + 1) END AS src,
  CASE WHEN targetDomainId IS NULL OR targetDomainId = '' THEN NULL WHEN position('.' IN targetDomainId) = 0 THEN targetDomainId WHEN lower(split_part(targetDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(targetDomainId, '.', 1)) || ':' || substr(targetDomainId, position('.' IN targetDomainId) + 1) WHEN lower(split_part(targetDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(targetDomainId, position('.' IN targetDomainId) + 1) END AS dst,
  type AS label,
  ['drugcentral', 'ctd'] AS source,
  ['2021-05-10', 'release March 2022'] AS version,
  ['CC BY-SA 4.0', 'NA'] AS licence
FROM drug_has_target)) WHERE rn = 1) UNION ALL SELECT 'protein_encoded_by' AS class, label, src, dst, map_from_entries(list_filter([{'k': 'source', 'v': array_to_string(source, '|')}, {'k': 'version', 'v': array_to_string(version, '|')}, {'k': 'licence', 'v': array_to_string(licence, '|')}], lambda e: e.v IS NOT NULL)) AS properties, merged FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, count(*) OVER (PARTITION BY label, src, dst) AS merged, row_number() OVER (PARTITION BY label, src, dst ORDER BY source NULLS LAST, version NULLS LAST, licence NULLS LAST) AS rn FROM (SELECT CASE WHEN sourceDomainId IS NULL OR sourceDomainId = '' THEN NULL WHEN position('.' IN sourceDomainId) = 0 THEN sourceDomainId WHEN lower(split_part(sourceDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(sourceDomainId, '.', 1)) || ':' || substr(sourceDomainId, position('.' IN sourceDomainId) + 1) WHEN lower(split_part(sourceDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(sourceDomainId, position('.' IN sourceDomainId) + 1) END AS src,
  CASE WHEN targetDomainId IS NULL OR targetDomainId = '' THEN NULL WHEN position('.' IN targetDomainId) = 0 THEN targetDomainId WHEN lower(split_part(targetDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(targetDomainId, '.', 1)) || ':' || substr(targetDomainId, position('.' IN targetDomainId) + 1) WHEN lower(split_part(targetDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(targetDomainId, position('.' IN targetDomainId) + 1) END AS dst,
  type AS label,
  ['uniprot'] AS source,
  ['release 2022_01'] AS version,
  ['CC BY 4.0'] AS licence
FROM protein_encoded_by)) WHERE rn = 1) UNION ALL SELECT 'gene_associated_with_disorder' AS class, label, src, dst, map_from_entries(list_filter([{'k': 'assertedBy', 'v': array_to_string(assertedBy, '|')}, {'k': 'score', 'v': CAST(score AS VARCHAR)}, {'k': 'source', 'v': array_to_string(source, '|')}, {'k': 'version', 'v': array_to_string(version, '|')}, {'k': 'licence', 'v': array_to_string(licence, '|')}], lambda e: e.v IS NOT NULL)) AS properties, merged FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, count(*) OVER (PARTITION BY label, src, dst) AS merged, row_number() OVER (PARTITION BY label, src, dst ORDER BY assertedBy NULLS LAST, score NULLS LAST, source NULLS LAST, version NULLS LAST, licence NULLS LAST) AS rn FROM (SELECT CASE WHEN sourceDomainId IS NULL OR sourceDomainId = '' THEN NULL WHEN position('.' IN sourceDomainId) = 0 THEN sourceDomainId WHEN lower(split_part(sourceDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(sourceDomainId, '.', 1)) || ':' || substr(sourceDomainId, position('.' IN sourceDomainId) + 1) WHEN lower(split_part(sourceDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(sourceDomainId, position('.' IN sourceDomainId) + 1) END AS src,
  CASE WHEN targetDomainId IS NULL OR targetDomainId = '' THEN NULL WHEN position('.' IN targetDomainId) = 0 THEN targetDomainId WHEN lower(split_part(targetDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(targetDomainId, '.', 1)) || ':' || substr(targetDomainId, position('.' IN targetDomainId) + 1) WHEN lower(split_part(targetDomainId, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(targetDomainId, position('.' IN targetDomainId) + 1) END AS dst,
  type AS label,
  CASE WHEN assertedBy IS NULL OR assertedBy = '' THEN NULL ELSE string_split(assertedBy, '|') END AS assertedBy,
  CASE WHEN regexp_full_match(regexp_replace(score, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(score, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS score,
  ['omim', 'disgenet'] AS source,
  ['release March 21 2022', 'v7.0'] AS version,
  ['https://wolken.zbh.uni-hamburg.de/index.php/s/okAEGrEH3WP5F6w/download/NeDRexDB_v1_license.txt', 'CC BY-NC-SA 4.0'] AS licence
FROM gene_associated_with_disorder)) WHERE rn = 1) UNION ALL SELECT 'protein_interacts_with_protein' AS class, label, src, dst, map_from_entries(list_filter([{'k': 'methods', 'v': array_to_string(methods, '|')}, {'k': 'databases', 'v': array_to_string(databases, '|')}, {'k': 'evidenceTypes', 'v': array_to_string(evidenceTypes, '|')}, {'k': 'source', 'v': array_to_string(source, '|')}, {'k': 'version', 'v': array_to_string(version, '|')}, {'k': 'licence', 'v': array_to_string(licence, '|')}], lambda e: e.v IS NOT NULL)) AS properties, merged FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, count(*) OVER (PARTITION BY label, src, dst) AS merged, row_number() OVER (PARTITION BY label, src, dst ORDER BY methods NULLS LAST, databases NULLS LAST, evidenceTypes NULLS LAST, source NULLS LAST, version NULLS LAST, licence NULLS LAST) AS rn FROM (SELECT CASE WHEN memberOne IS NULL OR memberOne = '' THEN NULL WHEN position('.' IN memberOne) = 0 THEN memberOne WHEN lower(split_part(memberOne, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(memberOne, '.', 1)) || ':' || substr(memberOne, position('.' IN memberOne) + 1) WHEN lower(split_part(memberOne, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(memberOne, position('.' IN memberOne) + 1) END AS src,
  CASE WHEN memberTwo IS NULL OR memberTwo = '' THEN NULL WHEN position('.' IN memberTwo) = 0 THEN memberTwo WHEN lower(split_part(memberTwo, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(memberTwo, '.', 1)) || ':' || substr(memberTwo, position('.' IN memberTwo) + 1) WHEN lower(split_part(memberTwo, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(memberTwo, position('.' IN memberTwo) + 1) END AS dst,
  type AS label,
  CASE WHEN methods IS NULL OR methods = '' THEN NULL ELSE string_split(methods, '|') END AS methods,
  CASE WHEN databases IS NULL OR databases = '' THEN NULL ELSE string_split(databases, '|') END AS databases,
  CASE WHEN evidenceTypes IS NULL OR evidenceTypes = '' THEN NULL ELSE string_split(evidenceTypes, '|') END AS evidenceTypes,
  ['biogrid', 'iid', 'intact'] AS source,
  ['v4.4.207', 'v2021-05', 'v1.0.3'] AS version,
  ['MIT', 'NA', 'NA'] AS licence
FROM protein_interacts_with_protein)) WHERE rn = 1) UNION ALL SELECT 'protein_similarity_protein' AS class, label, src, dst, map_from_entries(list_filter([{'k': 'blast12_query', 'v': CAST(blast12_query AS VARCHAR)}, {'k': 'blast12_hit', 'v': CAST(blast12_hit AS VARCHAR)}, {'k': 'blast12_type', 'v': CAST(blast12_type AS VARCHAR)}, {'k': 'blast12_bitscore', 'v': CAST(blast12_bitscore AS VARCHAR)}, {'k': 'blast12_evalue', 'v': CAST(blast12_evalue AS VARCHAR)}, {'k': 'blast12_identity', 'v': CAST(blast12_identity AS VARCHAR)}, {'k': 'blast12_queryCover', 'v': CAST(blast12_queryCover AS VARCHAR)}, {'k': 'blast12_hitCover', 'v': CAST(blast12_hitCover AS VARCHAR)}, {'k': 'blast12_queryStart', 'v': CAST(blast12_queryStart AS VARCHAR)}, {'k': 'blast12_queryEnd', 'v': CAST(blast12_queryEnd AS VARCHAR)}, {'k': 'blast12_hitStart', 'v': CAST(blast12_hitStart AS VARCHAR)}, {'k': 'blast12_hitEnd', 'v': CAST(blast12_hitEnd AS VARCHAR)}, {'k': 'blast12_mismatches', 'v': CAST(blast12_mismatches AS VARCHAR)}, {'k': 'blast12_gaps', 'v': CAST(blast12_gaps AS VARCHAR)}, {'k': 'blast21_query', 'v': CAST(blast21_query AS VARCHAR)}, {'k': 'blast21_hit', 'v': CAST(blast21_hit AS VARCHAR)}, {'k': 'blast21_type', 'v': CAST(blast21_type AS VARCHAR)}, {'k': 'blast21_bitscore', 'v': CAST(blast21_bitscore AS VARCHAR)}, {'k': 'blast21_evalue', 'v': CAST(blast21_evalue AS VARCHAR)}, {'k': 'blast21_identity', 'v': CAST(blast21_identity AS VARCHAR)}, {'k': 'blast21_queryCover', 'v': CAST(blast21_queryCover AS VARCHAR)}, {'k': 'blast21_hitCover', 'v': CAST(blast21_hitCover AS VARCHAR)}, {'k': 'blast21_queryStart', 'v': CAST(blast21_queryStart AS VARCHAR)}, {'k': 'blast21_queryEnd', 'v': CAST(blast21_queryEnd AS VARCHAR)}, {'k': 'blast21_hitStart', 'v': CAST(blast21_hitStart AS VARCHAR)}, {'k': 'blast21_hitEnd', 'v': CAST(blast21_hitEnd AS VARCHAR)}, {'k': 'blast21_mismatches', 'v': CAST(blast21_mismatches AS VARCHAR)}, {'k': 'blast21_gaps', 'v': CAST(blast21_gaps AS VARCHAR)}, {'k': 'source', 'v': array_to_string(source, '|')}, {'k': 'version', 'v': array_to_string(version, '|')}, {'k': 'licence', 'v': array_to_string(licence, '|')}], lambda e: e.v IS NOT NULL)) AS properties, merged FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, count(*) OVER (PARTITION BY label, src, dst) AS merged, row_number() OVER (PARTITION BY label, src, dst ORDER BY blast12_query NULLS LAST, blast12_hit NULLS LAST, blast12_type NULLS LAST, blast12_bitscore NULLS LAST, blast12_evalue NULLS LAST, blast12_identity NULLS LAST, blast12_queryCover NULLS LAST, blast12_hitCover NULLS LAST, blast12_queryStart NULLS LAST, blast12_queryEnd NULLS LAST, blast12_hitStart NULLS LAST, blast12_hitEnd NULLS LAST, blast12_mismatches NULLS LAST, blast12_gaps NULLS LAST, blast21_query NULLS LAST, blast21_hit NULLS LAST, blast21_type NULLS LAST, blast21_bitscore NULLS LAST, blast21_evalue NULLS LAST, blast21_identity NULLS LAST, blast21_queryCover NULLS LAST, blast21_hitCover NULLS LAST, blast21_queryStart NULLS LAST, blast21_queryEnd NULLS LAST, blast21_hitStart NULLS LAST, blast21_hitEnd NULLS LAST, blast21_mismatches NULLS LAST, blast21_gaps NULLS LAST, source NULLS LAST, version NULLS LAST, licence NULLS LAST) AS rn FROM (SELECT CASE WHEN memberOne IS NULL OR memberOne = '' THEN NULL WHEN position('.' IN memberOne) = 0 THEN memberOne WHEN lower(split_part(memberOne, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(memberOne, '.', 1)) || ':' || substr(memberOne, position('.' IN memberOne) + 1) WHEN lower(split_part(memberOne, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(memberOne, position('.' IN memberOne) + 1) END AS src,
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
FROM protein_similarity_protein)) WHERE rn = 1)
