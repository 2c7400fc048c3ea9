-- Each distinct raw node id and its lower-cased prefix.
SELECT raw, CASE WHEN raw <> '' AND position('.' IN raw) > 0 THEN lower(split_part(raw, '.', 1)) END AS label FROM (SELECT DISTINCT raw FROM (SELECT primaryDomainId AS raw FROM drug UNION ALL SELECT primaryDomainId AS raw FROM gene UNION ALL SELECT primaryDomainId AS raw FROM protein UNION ALL SELECT primaryDomainId AS raw FROM disorder) WHERE raw IS NOT NULL)
