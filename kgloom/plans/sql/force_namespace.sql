-- Interaction member-two ids with the prefix replaced by prosite.
SELECT raw, CASE WHEN raw <> '' AND position('.' IN raw) > 0 THEN 'prosite:' || split_part(raw, '.', 2) END AS id, CASE WHEN raw <> '' THEN 'prosite' END AS label FROM (SELECT DISTINCT memberTwo AS raw FROM protein_interacts_with_protein WHERE memberTwo IS NOT NULL)
