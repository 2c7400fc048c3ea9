-- protein_interacts_with_protein rows as typed edges with provenance lists.
SELECT CASE WHEN memberOne IS NULL OR memberOne = '' THEN NULL WHEN position('.' IN memberOne) = 0 THEN memberOne WHEN lower(split_part(memberOne, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(memberOne, '.', 1)) || ':' || substr(memberOne, position('.' IN memberOne) + 1) WHEN lower(split_part(memberOne, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(memberOne, position('.' IN memberOne) + 1) END AS src,
  CASE WHEN memberTwo IS NULL OR memberTwo = '' THEN NULL WHEN position('.' IN memberTwo) = 0 THEN memberTwo WHEN lower(split_part(memberTwo, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(memberTwo, '.', 1)) || ':' || substr(memberTwo, position('.' IN memberTwo) + 1) WHEN lower(split_part(memberTwo, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(memberTwo, position('.' IN memberTwo) + 1) END AS dst,
  type AS label,
  CASE WHEN methods IS NULL OR methods = '' THEN NULL ELSE string_split(methods, '|') END AS methods,
  CASE WHEN databases IS NULL OR databases = '' THEN NULL ELSE string_split(databases, '|') END AS databases,
  CASE WHEN evidenceTypes IS NULL OR evidenceTypes = '' THEN NULL ELSE string_split(evidenceTypes, '|') END AS evidenceTypes,
  ['biogrid', 'iid', 'intact'] AS source,
  ['v4.4.207', 'v2021-05', 'v1.0.3'] AS version,
  ['MIT', 'NA', 'NA'] AS licence
FROM protein_interacts_with_protein
