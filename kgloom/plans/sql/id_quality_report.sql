-- Raw identifier problems per table, column and status.
SELECT "table", "column", status, count(*) AS rows FROM (SELECT 'drug' AS "table", 'primaryDomainId' AS "column", CASE WHEN primaryDomainId IS NULL THEN 'null' WHEN primaryDomainId = '' THEN 'empty' WHEN position('.' IN primaryDomainId) = 0 THEN 'no_dot' WHEN lower(split_part(primaryDomainId, '.', 1)) NOT IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite', 'entrez') THEN 'unknown_prefix' ELSE 'ok' END AS status FROM drug UNION ALL SELECT 'disorder' AS "table", 'primaryDomainId' AS "column", CASE WHEN primaryDomainId IS NULL THEN 'null' WHEN primaryDomainId = '' THEN 'empty' WHEN position('.' IN primaryDomainId) = 0 THEN 'no_dot' WHEN lower(split_part(primaryDomainId, '.', 1)) NOT IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite', 'entrez') THEN 'unknown_prefix' ELSE 'ok' END AS status FROM disorder UNION ALL SELECT 'gene' AS "table", 'primaryDomainId' AS "column", CASE WHEN primaryDomainId IS NULL THEN 'null' WHEN primaryDomainId = '' THEN 'empty' WHEN position('.' IN primaryDomainId) = 0 THEN 'no_dot' WHEN lower(split_part(primaryDomainId, '.', 1)) NOT IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite', 'entrez') THEN 'unknown_prefix' ELSE 'ok' END AS status FROM gene UNION ALL SELECT 'protein' AS "table", 'primaryDomainId' AS "column", CASE WHEN primaryDomainId IS NULL THEN 'null' WHEN primaryDomainId = '' THEN 'empty' WHEN position('.' IN primaryDomainId) = 0 THEN 'no_dot' WHEN lower(split_part(primaryDomainId, '.', 1)) NOT IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite', 'entrez') THEN 'unknown_prefix' ELSE 'ok' END AS status FROM protein UNION ALL SELECT 'drug_has_target' AS "table", 'sourceDomainId' AS "column", CASE WHEN sourceDomainId IS NULL THEN 'null' WHEN sourceDomainId = '' THEN 'empty' WHEN position('.' IN sourceDomainId) = 0 THEN 'no_dot' WHEN lower(split_part(sourceDomainId, '.', 1)) NOT IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite', 'entrez') THEN 'unknown_prefix' ELSE 'ok' END AS status FROM drug_has_target UNION ALL SELECT 'drug_has_target' AS "table", 'targetDomainId' AS "column", CASE WHEN targetDomainId IS NULL THEN 'null' WHEN targetDomainId = '' THEN 'empty' WHEN position('.' IN targetDomainId) = 0 THEN 'no_dot' WHEN lower(split_part(targetDomainId, '.', 1)) NOT IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite', 'entrez') THEN 'unknown_prefix' ELSE 'ok' END AS status FROM drug_has_target UNION ALL SELECT 'protein_encoded_by' AS "table", 'sourceDomainId' AS "column", CASE WHEN sourceDomainId IS NULL THEN 'null' WHEN sourceDomainId = '' THEN 'empty' WHEN position('.' IN sourceDomainId) = 0 THEN 'no_dot' WHEN lower(split_part(sourceDomainId, '.', 1)) NOT IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite', 'entrez') THEN 'unknown_prefix' ELSE 'ok' END AS status FROM protein_encoded_by UNION ALL SELECT 'protein_encoded_by' AS "table", 'targetDomainId' AS "column", CASE WHEN targetDomainId IS NULL THEN 'null' WHEN targetDomainId = '' THEN 'empty' WHEN position('.' IN targetDomainId) = 0 THEN 'no_dot' WHEN lower(split_part(targetDomainId, '.', 1)) NOT IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite', 'entrez') THEN 'unknown_prefix' ELSE 'ok' END AS status FROM protein_encoded_by UNION ALL SELECT 'gene_associated_with_disorder' AS "table", 'sourceDomainId' AS "column", CASE WHEN sourceDomainId IS NULL THEN 'null' WHEN sourceDomainId = '' THEN 'empty' WHEN position('.' IN sourceDomainId) = 0 THEN 'no_dot' WHEN lower(split_part(sourceDomainId, '.', 1)) NOT IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite', 'entrez') THEN 'unknown_prefix' ELSE 'ok' END AS status FROM gene_associated_with_disorder UNION ALL SELECT 'gene_associated_with_disorder' AS "table", 'targetDomainId' AS "column", CASE WHEN targetDomainId IS NULL THEN 'null' WHEN targetDomainId = '' THEN 'empty' WHEN position('.' IN targetDomainId) = 0 THEN 'no_dot' WHEN lower(split_part(targetDomainId, '.', 1)) NOT IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite', 'entrez') THEN 'unknown_prefix' ELSE 'ok' END AS status FROM gene_associated_with_disorder UNION ALL SELECT 'protein_interacts_with_protein' AS "table", 'memberOne' AS "column", CASE WHEN memberOne IS NULL THEN 'null' WHEN memberOne = '' THEN 'empty' WHEN position('.' IN memberOne) = 0 THEN 'no_dot' WHEN lower(split_part(memberOne, '.', 1)) NOT IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite', 'entrez') THEN 'unknown_prefix' ELSE 'ok' END AS status FROM protein_interacts_with_protein UNION ALL SELECT 'protein_interacts_with_protein' AS "table", 'memberTwo' AS "column", CASE WHEN memberTwo IS NULL THEN 'null' WHEN memberTwo = '' THEN 'empty' WHEN position('.' IN memberTwo) = 0 THEN 'no_dot' WHEN lower(split_part(memberTwo, '.', 1)) NOT IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite', 'entrez') THEN 'unknown_prefix' ELSE 'ok' END AS status FROM protein_interacts_with_protein UNION ALL SELECT 'protein_similarity_protein' AS "table", 'memberOne' AS "column", CASE WHEN memberOne IS NULL THEN 'null' WHEN memberOne = '' THEN 'empty' WHEN position('.' IN memberOne) = 0 THEN 'no_dot' WHEN lower(split_part(memberOne, '.', 1)) NOT IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite', 'entrez') THEN 'unknown_prefix' ELSE 'ok' END AS status FROM protein_similarity_protein UNION ALL SELECT 'protein_similarity_protein' AS "table", 'memberTwo' AS "column", CASE WHEN memberTwo IS NULL THEN 'null' WHEN memberTwo = '' THEN 'empty' WHEN position('.' IN memberTwo) = 0 THEN 'no_dot' WHEN lower(split_part(memberTwo, '.', 1)) NOT IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite', 'entrez') THEN 'unknown_prefix' ELSE 'ok' END AS status FROM protein_similarity_protein) GROUP BY ALL
