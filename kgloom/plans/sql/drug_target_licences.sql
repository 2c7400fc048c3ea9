-- Distinct (drug, protein) target pairs whose ends are existing nodes, with the surviving drug's name.
WITH drug_nodes AS (
  SELECT
    CASE WHEN primaryDomainId IS NULL OR primaryDomainId = '' THEN NULL
         WHEN position('.' IN primaryDomainId) = 0 THEN primaryDomainId
         WHEN lower(split_part(primaryDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite')
           THEN lower(split_part(primaryDomainId, '.', 1)) || ':' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1)
         WHEN lower(split_part(primaryDomainId, '.', 1)) = 'entrez'
           THEN 'ncbigene:' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1)
    END AS id,
    CASE WHEN primaryDomainId <> '' AND position('.' IN primaryDomainId) > 0 THEN lower(split_part(primaryDomainId, '.', 1)) END AS label,
    nullif(displayName, '') AS displayName,
    CASE WHEN allDatasets IS NULL OR allDatasets = '' THEN NULL ELSE string_split(allDatasets, '|') END AS allDatasets,
    nullif(casNumber, '') AS casNumber,
    nullif(description, '') AS description,
    CASE WHEN domainIds IS NULL OR domainIds = '' THEN NULL ELSE string_split(domainIds, '|') END AS domainIds,
    CASE WHEN drugCategories IS NULL OR drugCategories = '' THEN NULL ELSE string_split(drugCategories, '|') END AS drugCategories,
    CASE WHEN drugGroups IS NULL OR drugGroups = '' THEN NULL ELSE string_split(drugGroups, '|') END AS drugGroups,
    nullif(indication, '') AS indication,
    nullif(iupacName, '') AS iupacName,
    nullif(primaryDataset, '') AS primaryDataset,
    CASE WHEN sequences IS NULL OR sequences = '' THEN NULL ELSE string_split(sequences, '|') END AS sequences,
    CASE WHEN synonyms IS NULL OR synonyms = '' THEN NULL ELSE string_split(synonyms, '|') END AS synonyms,
    nullif(inchi, '') AS inchi,
    nullif(molecularFormula, '') AS molecularFormula,
    nullif(smiles, '') AS smiles
  FROM drug
),
drug_survivor AS (
  SELECT id, displayName FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id ORDER BY label NULLS LAST, displayName NULLS LAST, allDatasets NULLS LAST, casNumber NULLS LAST,
        description NULLS LAST, domainIds NULLS LAST, drugCategories NULLS LAST, drugGroups NULLS LAST,
        indication NULLS LAST, iupacName NULLS LAST, primaryDataset NULLS LAST, sequences NULLS LAST,
        synonyms NULLS LAST, inchi NULLS LAST, molecularFormula NULLS LAST, smiles NULLS LAST) AS rn
    FROM drug_nodes WHERE id IS NOT NULL AND id <> ''
  ) WHERE rn = 1
),
protein_ids AS (
  SELECT DISTINCT
    CASE WHEN primaryDomainId IS NULL OR primaryDomainId = '' THEN NULL
         WHEN position('.' IN primaryDomainId) = 0 THEN primaryDomainId
         WHEN lower(split_part(primaryDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite')
           THEN lower(split_part(primaryDomainId, '.', 1)) || ':' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1)
         WHEN lower(split_part(primaryDomainId, '.', 1)) = 'entrez'
           THEN 'ncbigene:' || substr(primaryDomainId, position('.' IN primaryDomainId) + 1)
    END AS id
  FROM protein
),
edges AS (
  SELECT DISTINCT
    CASE WHEN sourceDomainId IS NULL OR sourceDomainId = '' THEN NULL
         WHEN position('.' IN sourceDomainId) = 0 THEN sourceDomainId
         WHEN lower(split_part(sourceDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite')
           THEN lower(split_part(sourceDomainId, '.', 1)) || ':' || substr(sourceDomainId, position('.' IN sourceDomainId) + 1)
         WHEN lower(split_part(sourceDomainId, '.', 1)) = 'entrez'
           THEN 'ncbigene:' || substr(sourceDomainId, position('.' IN sourceDomainId) + 1)
    END AS src,
    CASE WHEN targetDomainId IS NULL OR targetDomainId = '' THEN NULL
         WHEN position('.' IN targetDomainId) = 0 THEN targetDomainId
         WHEN lower(split_part(targetDomainId, '.', 1)) IN ('drugbank', 'mondo', 'uniprot', 'reactome', 'prosite')
           THEN lower(split_part(targetDomainId, '.', 1)) || ':' || substr(targetDomainId, position('.' IN targetDomainId) + 1)
         WHEN lower(split_part(targetDomainId, '.', 1)) = 'entrez'
           THEN 'ncbigene:' || substr(targetDomainId, position('.' IN targetDomainId) + 1)
    END AS dst
  FROM drug_has_target
)
SELECT e.src AS drug_id, d.displayName AS drug_name, e.dst AS protein_id, ['CC BY-SA 4.0', 'NA'] AS licences
FROM edges e
JOIN drug_survivor d ON d.id = e.src
WHERE e.dst IN (SELECT id FROM protein_ids WHERE id IS NOT NULL AND id <> '')
