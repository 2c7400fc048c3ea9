-- The twenty proteins with most distinct partners.
SELECT CAST(row_number() OVER (ORDER BY degree DESC, protein_id) AS INTEGER) AS rank, protein_id, degree FROM (WITH e AS (SELECT CASE WHEN memberOne IS NULL OR memberOne = '' THEN NULL WHEN position('.' IN memberOne) = 0 THEN memberOne WHEN lower(split_part(memberOne, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(memberOne, '.', 1)) || ':' || substr(memberOne, position('.' IN memberOne) + 1) WHEN lower(split_part(memberOne, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(memberOne, position('.' IN memberOne) + 1) END AS src, CASE WHEN memberTwo IS NULL OR memberTwo = '' THEN NULL WHEN position('.' IN memberTwo) = 0 THEN memberTwo WHEN lower(split_part(memberTwo, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(memberTwo, '.', 1)) || ':' || substr(memberTwo, position('.' IN memberTwo) + 1) WHEN lower(split_part(memberTwo, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(memberTwo, position('.' IN memberTwo) + 1) END AS dst FROM protein_interacts_with_protein), ok AS (SELECT * FROM e WHERE src IS NOT NULL AND dst IS NOT NULL),
ends AS (SELECT src AS p, src = dst AS self FROM ok UNION ALL SELECT dst AS p, false AS self FROM ok WHERE src <> dst),
links AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM ok WHERE src <> dst),
partners AS (SELECT p, count(*) AS degree FROM (SELECT a AS p FROM links UNION ALL SELECT b FROM links) GROUP BY p),
rows_ AS (SELECT p, count(*) AS rows, bool_or(self) AS self_loop FROM ends GROUP BY p)
SELECT r.p AS protein_id, coalesce(partners.degree, 0) AS degree, r.self_loop, r.rows FROM rows_ r LEFT JOIN partners ON partners.p = r.p) ORDER BY degree DESC, protein_id LIMIT 20
