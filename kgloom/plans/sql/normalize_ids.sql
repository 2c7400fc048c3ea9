-- Each distinct raw node id and its canonical CURIE.
SELECT raw, CASE WHEN raw IS NULL OR raw = '' THEN NULL WHEN position('.' IN raw) = 0 THEN raw WHEN lower(split_part(raw, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite') THEN lower(split_part(raw, '.', 1)) || ':' || substr(raw, position('.' IN raw) + 1) WHEN lower(split_part(raw, '.', 1)) = 'entrez' THEN 'ncbigene:' || substr(raw, position('.' IN raw) + 1) END AS id FROM (SELECT DISTINCT raw FROM (SELECT primaryDomainId AS raw FROM drug UNION ALL SELECT primaryDomainId AS raw FROM gene UNION ALL SELECT primaryDomainId AS raw FROM protein UNION ALL SELECT primaryDomainId AS raw FROM disorder) WHERE raw IS NOT NULL)
