-- Provenance lists and edge count per edge class.
SELECT 'drug_has_target' AS class, ['drugcentral', 'ctd'] AS source, ['2021-05-10', 'release March 2022'] AS version, ['CC BY-SA 4.0', 'NA'] AS licence, (SELECT count(*) FROM drug_has_target) AS edges UNION ALL SELECT 'protein_encoded_by' AS class, ['uniprot'] AS source, ['release 2022_01'] AS version, ['CC BY 4.0'] AS licence, (SELECT count(*) FROM protein_encoded_by) AS edges UNION ALL SELECT 'gene_associated_with_disorder' AS class, ['omim', 'disgenet'] AS source, ['release March 21 2022', 'v7.0'] AS version, ['https://wolken.zbh.uni-hamburg.de/index.php/s/okAEGrEH3WP5F6w/download/NeDRexDB_v1_license.txt', 'CC BY-NC-SA 4.0'] AS licence, (SELECT count(*) FROM gene_associated_with_disorder) AS edges UNION ALL SELECT 'protein_interacts_with_protein' AS class, ['biogrid', 'iid', 'intact'] AS source, ['v4.4.207', 'v2021-05', 'v1.0.3'] AS version, ['MIT', 'NA', 'NA'] AS licence, (SELECT count(*) FROM protein_interacts_with_protein) AS edges UNION ALL SELECT 'protein_similarity_protein' AS class, ['NA'] AS source, ['NA'] AS version, ['Unknown'] AS licence, (SELECT count(*) FROM protein_similarity_protein) AS edges
