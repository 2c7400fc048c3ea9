-- protein_similarity_protein rows as typed edges with provenance lists.
SELECT CASE WHEN memberOne IS NULL OR memberOne = '' THEN NULL WHEN position('.' IN memberOne) = 0 THEN memberOne WHEN lower(split_part(memberOne, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(memberOne, '.', 1)) || ':' || substr(memberOne, position('.' IN memberOne) + 1) WHEN lower(split_part(memberOne, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(memberOne, position('.' IN memberOne) + 1) END AS src,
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
FROM protein_similarity_protein
