-- Distinct protein interactions per detection method and source database.
WITH e AS (SELECT CASE WHEN memberOne IS NULL OR memberOne = '' THEN NULL WHEN position('.' IN memberOne) = 0 THEN memberOne WHEN lower(split_part(memberOne, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(memberOne, '.', 1)) || ':' || substr(memberOne, position('.' IN memberOne) + 1) WHEN lower(split_part(memberOne, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(memberOne, position('.' IN memberOne) + 1) END AS src, CASE WHEN memberTwo IS NULL OR memberTwo = '' THEN NULL WHEN position('.' IN memberTwo) = 0 THEN memberTwo WHEN lower(split_part(memberTwo, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(memberTwo, '.', 1)) || ':' || substr(memberTwo, position('.' IN memberTwo) + 1) WHEN lower(split_part(memberTwo, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(memberTwo, position('.' IN memberTwo) + 1) END AS dst,
  list_filter(string_split(methods, '|'), lambda x: x <> '') AS m, list_filter(string_split(databases, '|'), lambda x: x <> '') AS d FROM protein_interacts_with_protein),
ok AS (SELECT least(src, dst) AS a, greatest(src, dst) AS b, CASE WHEN len(m) > 0 THEN m ELSE [NULL] END AS m, CASE WHEN len(d) > 0 THEN d ELSE [NULL] END AS d
  FROM e WHERE src IS NOT NULL AND dst IS NOT NULL),
x AS (SELECT a, b, unnest(m) AS method, d FROM ok),
y AS (SELECT DISTINCT a, b, method, unnest(d) AS database FROM x)
SELECT method, database, count(*) AS interactions FROM y GROUP BY ALL
